"""Parsers and validation on hand-built lines, including malformed ones.

The reading lines below are made up for the tests.
"""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from avlflow.operators import parsing
from avlflow.functions.timefmt import parse_wallclock

T = "2024-01-01 08:00:05,2024-01-01 08:00:00"
LINES = [
    (1, f"{T},1002,-46.63,-23.55,10001,0,7"),
    (2, f"{T},1002,-46.63,-23.55,10001,0,7\r\n"),
    (3, f"{T},1002,-46.63,-23.55,10001,64,"),
    (4, f"{T}, 1002 ,-46.63,-23.55,10001,0,7"),
    (5, f"{T},1002"),
    (6, f"{T},1002,-46.63,-23.55,10001,0,7,x"),
    (7, ""),
    (8, f"{T},1002,abc,-23.55,10001,0,7"),
    (9, f'{T},1002,"-46,63",-23.55,10001,0,7'),
    (10, f"{T},01002,-46.63,-23.55,10001,0,7"),
    (11, " \t "),
    (12, f"{T},1002,NaN,-23.55,10001,0,7"),
    (13, f"{T},1002,-46.63,-23.55,x1,0,7"),
    (14, "dtservidor,dtavl,idlinha,longitude,latitude,idavl,evento,idponto"),
    (15, f"{T},99999999999,-46.63,-23.55,10001,0,7"),
    (16, f"{T},1002,1e999,-23.55,10001,0,7"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(LINES, "row_id long, value string")


def rows(df, key="row_id"):
    return {r[key]: r for r in df.collect()}


def test_strict_keeps_eight_fields_untrimmed(raw):
    got = rows(parsing.parse_strict(raw))
    assert set(got) == {1, 2, 3, 4, 8, 10, 12, 13, 14, 15, 16}
    assert got[4]["idlinha"] == " 1002 "
    assert got[2]["value"] == f"{T},1002,-46.63,-23.55,10001,0,7"
    assert got[3]["idponto"] == ""
    assert got[10]["idlinha"] == "01002"


def test_padded_drops_no_line(raw):
    got = rows(parsing.parse_padded(raw))
    assert len(got) == len(LINES)
    assert got[2]["idponto"] == "7"
    assert got[3]["idponto"] == ""
    assert got[4]["idlinha"] == "1002"
    assert [got[5][c] for c in ("longitude", "latitude", "idavl", "evento", "idponto")] == ["0"] * 5
    assert got[7]["dtservidor"] == "" and got[7]["dtavl"] == "0"
    assert got[9]["longitude"] == '"-46' and got[9]["latitude"] == '63"'


def test_padded_lat_lon_order(raw):
    got = rows(parsing.parse_padded(raw, coord_order=parsing.LAT_LON))
    assert got[1]["latitude"] == "-46.63" and got[1]["longitude"] == "-23.55"


def test_conform_reasons(raw):
    got = rows(parsing.conform_readings(raw))
    want = {
        1: None, 2: None, 3: None, 4: None, 5: "field_count", 6: "field_count", 7: "blank",
        8: "coordinate", 9: "field_count", 10: None, 11: "blank", 12: "coordinate",
        13: "optional_int", 14: "idlinha", 15: "idlinha", 16: "coordinate",
    }
    assert {k: v["reason"] for k, v in got.items()} == want
    assert got[10]["idlinha"] == 1002
    assert got[3]["idponto"] is None and got[3]["evento"] == 64
    assert got[1]["longitude"] == -46.63 and got[1]["latitude"] == -23.55
    assert all(got[k]["idlinha"] is None for k, v in want.items() if v)


def test_conform_valid_equals_filtered_conform(raw):
    a = sorted(parsing.conform_valid(raw).collect())
    b = sorted(parsing.valid_readings(parsing.conform_readings(raw)).collect())
    assert a == b


def test_wallclock_formats(spark):
    df = spark.createDataFrame(
        [("2026-03-01 10:00:00",), ("01/03/2026 10:00:00",), ("2026-02-30 10:00:00",), ("2026-3-1 10:00:00",), (None,), ("",)],
        "s string",
    )
    got = [r[0] for r in df.select(parse_wallclock("s").cast("string")).collect()]
    assert got == ["2026-03-01 10:00:00", "2026-03-01 10:00:00", None, None, None, None]


# Made-up raw lines: random fields drawn from numbers, text, blanks and separators.
FIELD = st.one_of(
    st.integers(-10**12, 10**12).map(str),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.sampled_from(["", " ", "NaN", "0.0", "1e999", "01234", "+5", "-0", "abc", '"-23', "\t7\r"]),
    st.text(alphabet="0123456789.,-+eE \t\r", max_size=8),
)
LINE = st.lists(FIELD, min_size=0, max_size=10).map(",".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=30))
def test_conform_partitions_every_line(spark, lines):
    raw = spark.createDataFrame(list(enumerate(lines)), "row_id long, value string")
    conformed = parsing.conform_readings(raw).collect()
    assert sorted(r["row_id"] for r in conformed) == list(range(len(lines)))
    for r in conformed:
        assert r["valid"] == (r["reason"] is None)
        if r["valid"]:
            assert r["idlinha"] is not None and r["longitude"] is not None and r["latitude"] is not None
            assert abs(r["longitude"]) < float("inf") and abs(r["latitude"]) < float("inf")
    valid = {r["row_id"] for r in parsing.conform_valid(raw).collect()}
    assert valid == {r["row_id"] for r in conformed if r["valid"]}
    strict = {r["row_id"] for r in parsing.parse_strict(raw).collect()}
    assert valid <= strict
