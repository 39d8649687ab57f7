"""Late-row detection equals a whole-log running maximum, for any block size."""

import datetime as dt

import pytest

from carelog import schemas
from carelog.operators import lateness
from carelog.plans import reports as jobs
from tests.conftest import data_root
from tests.oracle import assert_matches_sql, spark_rows


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_matches_sql(spark, copy):
    root = data_root(copy)
    assert_matches_sql(jobs.late_rows_per_room_month(spark, root), root,
                       lateness.LATE_ROWS_PER_ROOM_MONTH_SQL)


def test_block_size_does_not_matter(spark):
    t = dt.datetime
    # Log rows made up for the test.
    log = spark.createDataFrame([
        (1, 1, 1, t(2022, 1, 5), "a"), (2, 1, 1, t(2022, 1, 6), "a"),
        (3, 2, 2, t(2022, 1, 4, 23), "b"), (4, 2, 2, None, "c"), (5, 3, 2, t(2022, 1, 2), "d"),
        (7, 3, 1, t(2022, 1, 6, 12), "e"), (8, 4, 1, t(2022, 1, 5, 11), "f"),
    ], schemas.ACTIVITY_LOG)
    expected = [(3, 2, 2, t(2022, 1, 4, 23), t(2022, 1, 6), 25.0),
                (5, 3, 2, t(2022, 1, 2), t(2022, 1, 6), 96.0),
                (8, 4, 1, t(2022, 1, 5, 11), t(2022, 1, 6, 12), 25.0)]
    for block in (1, 2, 3, 100):
        got = sorted(spark_rows(lateness.late_activity_rows(log, 24, block)))
        assert got == expected


def test_lateness_is_wall_clock_in_any_session_zone(spark):
    t = dt.datetime
    # Two made-up rows around a daylight-saving change in New York.
    log = spark.createDataFrame([(1, 1, 1, t(2022, 3, 14, 3, 0), "a"),
                                 (2, 1, 1, t(2022, 3, 13, 1, 30), "b")], schemas.ACTIVITY_LOG)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        (row,) = lateness.late_activity_rows(log, 24).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.log_id == 2 and row.hours_late == 25.5
