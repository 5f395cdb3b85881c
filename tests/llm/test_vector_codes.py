"""Vector compression against plain Lloyd rounds that compute every distance."""

import numpy as np
import pytest

from avlflow.llm import vector_codes as vc


def plain(rows):
    """Codes, errors and codebooks of vectors given as ``(id, whole numbers)`` in order of their ids."""
    parts = np.array([v for _, v in rows]).reshape(len(rows), vc.PARTS, -1)
    books = parts[: vc.ENTRIES].swapaxes(0, 1).copy()

    def assigned():
        return np.stack([((parts[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(vc.PARTS)], 1)

    for _ in range(vc.ROUNDS):
        nearest = assigned()
        for p in range(vc.PARTS):
            for e in set(nearest[:, p]):
                mine = parts[nearest[:, p] == e, p]
                books[p, e] = mine.sum(0) // len(mine)
    nearest = assigned()
    error = sum(((parts[:, p] - books[p][nearest[:, p]]) ** 2).sum(1) for p in range(vc.PARTS))
    return {(i, bytes(n.tolist()).hex(), int(e)) for (i, _), n, e in zip(rows, nearest, error)}, books


SCHEMA = "id long, v array<float>, code string, row int"


def compressed(spark, rows):
    found, books = vc.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), "v", "id", ["id"])
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found))
    return set(found), books


@pytest.mark.parametrize("width,rows", [(16, 900), (24, 40), (8, 5)])
def test_equals_plain_rounds(spark, width, rows):
    rng = np.random.default_rng(width)
    centres = rng.normal(0, 0.2, (12, width))
    vectors = (centres[rng.integers(0, 12, rows)] + rng.normal(0, 0.01, (rows, width))).astype(np.float32)
    vectors[rows // 3 : rows // 2] = vectors[0]  # many copies of one vector
    vectors[-3:] = np.round(vectors[-3:], 1)
    found, books = compressed(spark, [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)])
    want, want_books = plain([(i, np.floor(v.astype(float) * vc.SCALE).astype(np.int64)) for i, v in enumerate(vectors)])
    assert found == want and (books == want_books).all()


def test_odd_vectors(spark):
    """Unusable vectors are left out, short ones are filled up, large components are cut."""
    nan, inf = float("nan"), float("inf")
    rows = [(0, None, "x", 1), (1, [nan] * 9, "x", 1), (2, [inf] * 9, "x", 1), (3, [None] * 9, "x", 1), (4, [], "x", 1), (5, [1.0], "x", 1), (6, [-0.0001] * 9, "x", 1), (7, [1e30] * 3, "x", 1)]
    found, _ = compressed(spark, rows)
    numbers = {4: [0] * 16, 5: [4096] + [0] * 15, 6: [-1] * 9 + [0] * 7, 7: [vc.LARGEST] * 3 + [0] * 13}
    assert found == plain(list(numbers.items()))[0]


def test_no_vectors(spark):
    assert compressed(spark, [])[0] == set() and compressed(spark, [(1, None, "x", 1)])[0] == set()


def test_boxes_rule_out_most_entries():
    rng = np.random.default_rng(1)
    centres = rng.integers(-4000, 4000, (16, 8))
    parts = centres[rng.integers(0, 16, 4000)] + rng.integers(-20, 20, (4000, 8))
    depth = vc._depth(len(parts), vc.LEAF_ROWS)
    found = vc.candidates(vc.boxes(parts[vc.tree_order(parts, depth)], depth), centres)
    # Only leaves that straddle two of the 16 groups stay open: at most one at either end of each group.
    assert (found.sum(1) > 1).sum() <= 2 * 16 and found.sum() < found.size / 4
