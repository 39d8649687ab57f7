"""Visits split on long gaps, also across midnight and for a patient with many rows."""

import datetime as dt

import pytest

from carelog import schemas
from carelog.operators import visits
from carelog.plans import reports as jobs
from tests.conftest import data_root
from tests.oracle import assert_matches_sql, spark_rows


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_matches_sql(spark, copy):
    root = data_root(copy)
    assert_matches_sql(jobs.patient_visits(spark, root), root, visits.PATIENT_VISITS_SQL)


def test_visit_crossing_midnight_and_ties(spark):
    t = dt.datetime
    # Log rows made up for the test.
    log = spark.createDataFrame([
        (1, 7, 1, t(2022, 1, 1, 23, 30), "a"), (2, 7, 2, t(2022, 1, 2, 0, 40), "b"),
        (3, 7, 2, t(2022, 1, 2, 0, 40), "b"), (4, 7, 3, t(2022, 1, 2, 5, 0), "c"),
        (5, 7, 1, t(2022, 1, 4, 9, 0), "d"), (6, 8, None, t(2022, 1, 4, 9, 0), "e"),
        (7, None, 1, t(2022, 1, 4, 9, 0), "f"), (8, 8, 1, None, "g"),
    ], schemas.ACTIVITY_LOG)
    got = sorted(spark_rows(visits.patient_visits(log)))
    assert got == [
        (7, 1, t(2022, 1, 1, 23, 30), t(2022, 1, 2, 0, 40), 3, 2),
        (7, 2, t(2022, 1, 2, 5, 0), t(2022, 1, 2, 5, 0), 1, 1),
        (7, 3, t(2022, 1, 4, 9, 0), t(2022, 1, 4, 9, 0), 1, 1),
        (8, 1, t(2022, 1, 4, 9, 0), t(2022, 1, 4, 9, 0), 1, 0),
    ]
