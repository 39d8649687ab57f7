"""The hourly room timeline, on rows worked out by hand and against SQL."""

from datetime import datetime

import pytest

from carelog import schemas
from carelog.operators import occupancy
from carelog.plans import reports as jobs
from tests.conftest import data_root
from tests.oracle import assert_matches_sql, spark_rows


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_matches_sql(spark, copy):
    root = data_root(copy)
    assert_matches_sql(jobs.room_occupancy_timeline(spark, root), root,
                       occupancy.ROOM_OCCUPANCY_TIMELINE_SQL)


def test_statuses_hold_until_the_next_change(spark):
    def at(hour, minute=0, second=0):
        return datetime(2024, 3, 10, hour, minute, second)

    # Status rows made up for the test.
    log = spark.createDataFrame([
        (1, 1, at(1), "Libre"), (3, 1, at(3, 10), "Sucia"), (2, 1, at(3, 50), "Ocupada"),
        (5, 1, at(5), None), (4, 1, at(5), "Libre"), (6, 2, at(4, 0, 1), "Libre"),
        (7, 3, at(6, 20), "Libre"), (8, None, at(9), "Libre"), (9, 1, None, "Sucia"),
    ], schemas.ROOM_STATUS_LOG)
    assert sorted(spark_rows(occupancy.room_occupancy_timeline(log)), key=lambda r: r[:2]) == [
        (1, at(1), "Libre"), (1, at(2), "Libre"), (1, at(3), "Libre"), (1, at(4), "Ocupada"),
        (1, at(5), None), (1, at(6), None), (2, at(5), "Libre"), (2, at(6), "Libre")]
    assert occupancy.room_occupancy_timeline(log.limit(0)).count() == 0
