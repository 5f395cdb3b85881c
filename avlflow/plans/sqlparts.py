"""DuckDB statement fragments shared by the checking statements of the plans.

They state the validation rules of the reading record in SQL so that the
plans can be checked against an independent engine.
"""

WS = "' ' || chr(9) || chr(13) || chr(10)"
INT_RE = "'^[+-]?[0-9]+$'"
DEC_RE = "'^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$'"
ISO_RE = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"
DMY_RE = "'^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"


def wallclock(x: str) -> str:
    """Reading-time text to TIMESTAMP, NULL when unreadable."""
    return (
        f"CASE WHEN regexp_matches({x}, {ISO_RE}) THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_matches({x}, {DMY_RE}) THEN try_strptime({x}, '%d/%m/%Y %H:%M:%S') END"
    )


def _int(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, {INT_RE}) THEN TRY_CAST({x} AS INTEGER) END"


def _dec(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, {DEC_RE}) AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END"


def conform(source: str = "gps_feed", id_cols: str = "row_id, file_name, line_no", value: str = "value") -> str:
    """Rows of ``source`` with valid, reason and the eight typed fields."""
    t = ",\n    ".join(f"trim(f[{i}], {WS}) AS t{i}" for i in range(1, 9))
    return f"""
(WITH s AS (SELECT {id_cols}, trim({value}, {WS}) AS line FROM {source}),
p AS (SELECT *, string_split(line, ',') AS f FROM s),
q AS (SELECT *, len(f) AS nf,
    {t}
  FROM p),
r AS (SELECT *, {_int('t3')} AS c3, {_dec('t4')} AS c4, {_dec('t5')} AS c5,
    {_int('t6')} AS c6, {_int('t7')} AS c7, {_int('t8')} AS c8 FROM q),
c AS (SELECT *, CASE
    WHEN line IS NULL OR line = '' THEN 'blank'
    WHEN nf <> 8 THEN 'field_count'
    WHEN c3 IS NULL THEN 'idlinha'
    WHEN c4 IS NULL OR c5 IS NULL THEN 'coordinate'
    WHEN NOT ((t6 = '' OR c6 IS NOT NULL) AND (t7 = '' OR c7 IS NOT NULL) AND (t8 = '' OR c8 IS NOT NULL)) THEN 'optional_int'
  END AS reason FROM r)
SELECT {id_cols}, reason IS NULL AS valid, reason,
  CASE WHEN reason IS NULL THEN NULLIF(t1, '') END AS dtservidor,
  CASE WHEN reason IS NULL THEN NULLIF(t2, '') END AS dtavl,
  CASE WHEN reason IS NULL THEN c3 END AS idlinha,
  CASE WHEN reason IS NULL THEN c4 END AS longitude,
  CASE WHEN reason IS NULL THEN c5 END AS latitude,
  CASE WHEN reason IS NULL THEN c6 END AS idavl,
  CASE WHEN reason IS NULL THEN c7 END AS evento,
  CASE WHEN reason IS NULL THEN c8 END AS idponto
FROM c)"""


READING_COLS = "dtservidor, dtavl, idlinha, longitude, latitude, idavl, evento, idponto"


def clean(valid_source: str) -> str:
    """clean_readings over a relation of valid typed readings."""
    return f"""
(SELECT idlinha, idavl, {wallclock('dtavl')} AS unit_time, {wallclock('dtservidor')} AS server_time,
        longitude, latitude, evento, idponto, count(*) AS copies
 FROM {valid_source}
 WHERE idavl IS NOT NULL AND NOT (longitude = 0 AND latitude = 0) AND ({wallclock('dtavl')}) IS NOT NULL
 GROUP BY {READING_COLS})"""


VALID_FEED = f"(SELECT * FROM {conform()} WHERE valid)"
CLEAN_FEED = clean(VALID_FEED)
