"""ARC files to WARC and back: both header versions, digests, revisits, damaged files."""

import gzip
import hashlib

import pytest

from avlflow.llm import arc

HEAD = "HTTP/1.1 200 OK\r\nX-Source-Id: {}\r\n\r\n"


def archive(version, records, cut=0):
    """An ARC file; ``records`` are (source id, payload)."""
    middle = {1: " ", 2: " 200 - - 0 x.arc "}[version]
    about = f"{version} 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    out = f"filedesc://x.arc 0.0.0.0 20080102030405 text/plain{middle}{len(about)}\n{about}\n".encode()
    for source, payload in records:
        block = HEAD.format(source).encode() + payload if source is not None else payload
        out += f"http://a b/{source} 192.0.2.1 20080102030405 text/html{middle}{len(block)}\n".encode() + block + b"\n"
    return out[: len(out) - cut]


@pytest.fixture
def converted(spark, tmp_path):
    def run(*files):
        (tmp_path / "arc").mkdir()
        for i, content in enumerate(files):
            (tmp_path / "arc" / f"{i}.arc").write_bytes(content)
        arc.convert_to_warc(spark.read.format("binaryFile").load(str(tmp_path / "arc")), str(tmp_path / "warc"))
        return arc.read_warc(spark, str(tmp_path / "warc"))

    return run


def test_round_trip_with_revisits(converted):
    same, odd = b"x" * 150, b"WARC/1.1\r\nfiledesc://\n\n\xff\x00\r\n\r\n"
    first = archive(1, [(7, same), (3, odd), (4, b"")])
    second = gzip.compress(archive(2, [(5, same), (9, same), (8, b"short"), (10, b"short")]))
    found = {r.source_id: r for r in arc.payload_report(converted(first, second)).collect()}
    payloads = {7: same, 3: odd, 4: b"", 5: same, 9: same, 8: b"short", 10: b"short"}
    assert {i: (r.payload_bytes, r.payload_sha256) for i, r in found.items()} == {i: (len(p), hashlib.sha256(p).hexdigest()) for i, p in payloads.items()}
    assert {i: r.refers_to_source for i, r in found.items() if r.record_type == "revisit"} == {7: 5, 9: 5}


def test_dates_types_and_ids(converted):
    rows = converted(archive(2, [(None, b"example.org. IN A 192.0.2.1"), (1, b"page")])).collect()
    assert sorted(r.record_type for r in rows) == ["resource", "response"]
    assert {r.date for r in rows} == {"2008-01-02T03:04:05Z"}
    assert len({r.record_id for r in rows}) == 2


def test_cut_off_file_keeps_what_is_there(converted):
    rows = converted(archive(1, [(1, b"whole"), (2, b"cut off here")], cut=6)).collect()
    assert {r.source_id: r.payload_bytes for r in rows} == {1: 5, 2: 7}


def test_damaged_headers_cost_one_record(spark, tmp_path, converted):
    # Made-up damage: a URL with line breaks, lengths too small and too large, and a header without its length.
    good = archive(1, [(i, b"line 1\nline 2 of %d" % i) for i in range(1, 9)])
    lines = good.split(b"\n")
    head = {i: next(n for n, line in enumerate(lines) if line.startswith(b"http://a b/%d " % i)) for i in range(1, 9)}
    lines[head[2]] = lines[head[2]].replace(b"a b", b"a\nb\r\nc")
    for i, size in ((4, b" 3"), (5, b" 150"), (8, b" 99999")):
        lines[head[i]] = lines[head[i]].rsplit(b" ", 1)[0] + size
    lines[head[7]] = lines[head[7]].rsplit(b" ", 1)[0]
    rows = {r.source_id: r for r in converted(b"\n".join(lines)).collect()}
    payloads = {i: b"line 1\nline 2 of %d" % i for i in (1, 2, 3, 4, 5, 6, 8)}
    payloads[8] += b"\n"  # nothing tells the last line feed of a file from content
    assert {i: r.payload_sha256 for i, r in rows.items()} == {i: hashlib.sha256(p).hexdigest() for i, p in payloads.items()}
    assert rows[2].url == "http://a%0Ab%0D%0Ac/2"
    damage = arc.damaged_parts(spark.read.format("binaryFile").load(str(tmp_path / "arc"))).orderBy("place").collect()
    assert [r.damage for r in damage] == ["length", "length", "header", "length"]
