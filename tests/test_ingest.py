"""Sheet parsing: hand-picked cases, and a brute-force Python parser over whole tables."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from carelog.functions import integer_cell, wall_clock_time
from carelog.operators import ingest
from carelog.plans import checks as jobs
from tests.conftest import data_root
from tests.oracle import assert_matches_sql, duck_rows

# Typed times made up for the test, including deliberately malformed ones.
TIME_CASES = [
    ("2021-05-31 07:12:14", dt.datetime(2021, 5, 31, 7, 12, 14)),
    ("  2021-05-31 07:12:14 ", dt.datetime(2021, 5, 31, 7, 12, 14)),
    ("2021-06-01T08:00:00", dt.datetime(2021, 6, 1, 8)),
    ("2021-06-02", dt.datetime(2021, 6, 2)),
    ("2021-05-31 7:05", dt.datetime(2021, 5, 31, 7, 5)),
    ("2021-05-31 23:59:59.6", dt.datetime(2021, 5, 31, 23, 59, 59, 600000)),
    ("2021-05-31 23:59:59.1234567", dt.datetime(2021, 5, 31, 23, 59, 59, 123456)),
    ("2021-05-31T23:00:00-06:00", dt.datetime(2021, 5, 31, 23)),
    ("2021-05-31T23:00:00+0530", dt.datetime(2021, 5, 31, 23)),
    ("2021/05/31 07:12:14", dt.datetime(2021, 5, 31, 7, 12, 14)),
    ("2021/5/3 7:12", dt.datetime(2021, 5, 3, 7, 12)),
    ("5/31/2021 7:13:16 PM", dt.datetime(2021, 5, 31, 19, 13, 16)),
    ("5/31/2021 12:13 am", dt.datetime(2021, 5, 31, 0, 13)),
    ("5/31/2021 12:13:00 PM", dt.datetime(2021, 5, 31, 12, 13)),
    ("05/06/2021 07:12", dt.datetime(2021, 5, 6, 7, 12)),
    ("31/05/2021 07:12:14", dt.datetime(2021, 5, 31, 7, 12, 14)),
    ("5/31/2021", dt.datetime(2021, 5, 31)),
    ("5/31/21 7:12", None),
    ("44347", None),
    ("44927.5", None),
    ("junk", None),
    ("", None),
    (None, None),
    ("2021-02-30 10:00:00", None),
    ("2021-05-31 24:00:00", None),
    ("13/13/2021 10:00", None),
    ("5/31/2021 13:00 PM", None),
    ("31/05/2021", None),
]


def test_time_cases(spark):
    df = spark.createDataFrame([(r,) for r, _ in TIME_CASES], "raw string")
    got = [r.t for r in df.select(wall_clock_time("raw").alias("t")).collect()]
    assert got == [want for _, want in TIME_CASES]


INT_CASES = [("123", 123), (" 123 ", 123), ("123.0", 123), ("123.000", 123), ("-7", -7),
             ("007", 7), ("123.5", None), ("12a", None), ("", None), (None, None),
             ("abc", None), ("9223372036854775807", 9223372036854775807),
             ("9223372036854775808", None), ("1e3", None), ("+5", None), ("123.", None)]


def test_integer_cells(spark):
    df = spark.createDataFrame([(r,) for r, _ in INT_CASES], "raw string")
    got = [r.v for r in df.select(integer_cell("raw").alias("v")).collect()]
    assert got == [want for _, want in INT_CASES]


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_integer_cells_match_sql(spark, copy):
    root = data_root(copy)
    assert_matches_sql(jobs.cast_integer_cells(spark, root), root, ingest.CAST_INTEGER_CELLS_SQL)


SHEET_SQL = [
    ("normalize_timestamps", ingest.NORMALIZE_TIMESTAMPS_SQL),
    ("parse_activity_sheets", ingest.PARSE_ACTIVITY_SHEETS_SQL),
    ("quarantine_rows", ingest.QUARANTINE_ACTIVITY_ROWS_SQL),
    ("assign_log_ids", ingest.ASSIGN_LOG_IDS_SQL),
    ("union_activity_batches", ingest.UNION_ACTIVITY_BATCHES_SQL),
]


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", SHEET_SQL, ids=[n for n, _ in SHEET_SQL])
def test_sheet_jobs_match_sql(spark, copy, name, sql):
    root = data_root(copy)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, sql)


def brute_force_time(raw):
    """Reference reading of a typed time, by trying formats one at a time."""
    if raw is None:
        return None
    text = raw.strip()
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return dt.datetime.strptime(text, "%Y-%m-%d")
    iso = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[ T](\d{1,2}:\d{2}(:\d{2})?)(\.\d+)?"
                       r"(Z|[+-]\d{2}(:?\d{2})?)?", text)
    if iso:
        fmt = "%Y-%m-%d %H:%M:%S" if iso.group(3) else "%Y-%m-%d %H:%M"
        try:
            value = dt.datetime.strptime(f"{iso.group(1)} {iso.group(2)}", fmt)
        except ValueError:
            return None
        if iso.group(4):
            value = value.replace(microsecond=int(iso.group(4)[1:7].ljust(6, "0")))
        return value
    formats = ["%Y/%m/%d %H:%M:%S", "%Y/%m/%d %H:%M", "%m/%d/%Y %H:%M:%S", "%m/%d/%Y %H:%M",
               "%m/%d/%Y %I:%M:%S %p", "%m/%d/%Y %I:%M %p", "%m/%d/%Y"]
    first = re.match(r"(\d{1,2})/", text)
    if first and int(first.group(1)) > 12 and ":" in text:
        formats = ["%d/%m/%Y %H:%M:%S", "%d/%m/%Y %H:%M"]
    for fmt in formats:
        if "%Y" in fmt and not re.search(r"(^|/)\d{4}( |/|$)", text):
            continue
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    return None


def brute_force_int(raw):
    if raw is None:
        return None
    text = raw.strip()
    m = re.fullmatch(r"(-?\d+)(\.0+)?", text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -2**63 <= value < 2**63 else None


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_parse_matches_brute_force(spark, copy):
    root = data_root(copy)
    raw = {(f, r): (t, p, m, a) for f, r, t, p, m, a in duck_rows(
        root, "SELECT source_file, source_row, timestamp, patient, room, activity "
              "FROM activity_sheet_rows")}
    parsed = jobs.parse_activity_sheets(spark, root).collect()
    assert len(parsed) == len(raw)
    for row in parsed:
        t, p, m, a = raw[(row.source_file, row.source_row)]
        assert row.event_time == brute_force_time(t), t
        assert row.patient_id == brute_force_int(p), p
        assert row.room_id == brute_force_int(m), m
        assert row.activity == a


QUARANTINE_SQL = """
WITH p AS (SELECT * FROM parsed)
SELECT source_file, source_row,
  CASE WHEN event_time IS NULL THEN 'bad_time'
       WHEN patient_id IS NULL THEN 'bad_patient'
       WHEN room_id IS NULL THEN 'bad_room'
       WHEN activity IS NULL OR length(trim(activity)) = 0 OR length(activity) > 255
            THEN 'bad_activity'
       WHEN patient_id NOT IN (SELECT patient_id FROM patients) THEN 'unknown_patient'
       WHEN room_id NOT IN (SELECT room_id FROM rooms) THEN 'unknown_room' END AS reason
FROM p
"""


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_quarantine_and_numbering(spark, copy):
    root = data_root(copy)
    parsed = {(r.source_file, r.source_row): r for r in jobs.parse_activity_sheets(spark, root)
              .collect()}
    patients = {r[0] for r in duck_rows(root, "SELECT patient_id FROM patients")}
    rooms = {r[0] for r in duck_rows(root, "SELECT room_id FROM rooms")}

    def reason(r):
        if r.event_time is None:
            return "bad_time"
        if r.patient_id is None:
            return "bad_patient"
        if r.room_id is None:
            return "bad_room"
        if r.activity is None or not r.activity.strip() or len(r.activity) > 255:
            return "bad_activity"
        if r.patient_id not in patients:
            return "unknown_patient"
        if r.room_id not in rooms:
            return "unknown_room"
        return None

    want = {k: reason(r) for k, r in parsed.items()}
    got = {(r.source_file, r.source_row): r.reason
           for r in jobs.quarantine_rows(spark, root).collect()}
    assert got == {k: v for k, v in want.items() if v is not None}

    top = duck_rows(root, "SELECT COALESCE(MAX(log_id), 0) FROM activity_log")[0][0]
    accepted = sorted(k for k, v in want.items() if v is None)
    ids = {(r.source_file, r.source_row): r.log_id
           for r in jobs.assign_log_ids(spark, root).collect()}
    assert ids == {k: top + i + 1 for i, k in enumerate(accepted)}


def test_numbering_ignores_partitioning(spark):
    rows = [(f"f{i % 3}.xlsx", i) for i in range(2, 200)]
    df = spark.createDataFrame(rows, "source_file string, source_row long")
    a = ingest.number_rows(df, F.lit(10)).collect()
    b = ingest.number_rows(df.repartition(7), F.lit(10)).collect()
    assert sorted(a) == sorted(b)
    assert sorted(r.log_id for r in a) == list(range(11, 11 + len(rows)))


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_union_keeps_every_row(spark, copy):
    root = data_root(copy)
    out = jobs.union_activity_batches(spark, root)
    n_log = duck_rows(root, "SELECT COUNT(*) FROM activity_log")[0][0]
    n_sheet = duck_rows(root, "SELECT COUNT(*) FROM activity_sheet_rows")[0][0]
    counts = {r.batch: r["count"] for r in out.groupBy("batch").count().collect()}
    assert counts == {1: n_log, 2: n_sheet}
    assert out.columns == ["batch", "patient_id", "room_id", "event_time", "activity"]
