"""The dataset manifest against trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from avlflow.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Root of a tree, and each leaf's siblings level by level."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(place):
            first = at - at % 3
            paths[leaf].append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 3])))
            place[leaf] = at // 3
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def plain_record(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_proofs(rows):
    groups = {}
    for number, group, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, plain_record(*r))):
        groups.setdefault(group, []).append((number, plain_record(number, group, text)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for _, leaf in groups[g]]) for g in names]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    return sorted(
        (str(number), leaf, subroot, root, path + top)
        for g, (subroot, paths), top in zip(names, trees, tops)
        for (number, leaf), path in zip(groups[g], paths)
    )


SCHEMA = "n long, part string, text string, tree int, node string, row string"

# One group reaches over several stored levels, others hold one row, two rows, or no name.
ROWS = [(n, "large", f"text {n}\n", 1, "x", "y") for n in range(800)]
ROWS += [(5, None, None, None, None, None), (None, "", "", 2, "a", "b"), (7, "é", "ü" * 50, 3, "", ""), (7, "é", "ü" * 50, 3, "", ""), (8, "z", "long " * 20000, 4, "", "")]


def built(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    return manifest.build(docs, "part", "n", manifest.record_digest("n", "part", "text"), ["n", "text"])


@pytest.mark.parametrize("rows", [ROWS, ROWS[:81], ROWS[:82], ROWS[:1], ROWS[800:]], ids=["all", "one block", "two blocks", "one row", "odd rows"])
def test_proofs_equal_plain_trees(spark, rows):
    found = built(spark, rows).proofs().collect()
    assert sorted((str(r.row.n), r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found) == plain_proofs([r[:3] for r in rows])


def test_paths_lead_to_the_root_unless_a_row_changed(spark):
    proofs = built(spark, ROWS).proofs()
    changed = manifest.record_digest("row.n", F.lit("large"), F.regexp_replace("row.text", "text 7", "text 9"))
    found = proofs.where("row.text LIKE 'text %'").select("row.n", "root", manifest.fold(F.col("leaf"), F.col("path")).alias("sound"), manifest.fold(changed, F.col("path")).alias("now")).collect()
    assert all(r.sound == r.root and (r.now == r.root) == (not str(r.n).startswith("7")) for r in found)


def test_no_rows(spark):
    empty = built(spark, [])
    assert empty.root().collect() == [] and empty.proofs().collect() == []
