"""Forecasts of daily patients, on rows worked out by hand and against SQL."""

from datetime import date, datetime, timedelta

import pytest

from carelog import schemas
from carelog.operators import forecast
from carelog.plans import reports as jobs
from tests.conftest import data_root
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_matches_sql(spark, copy):
    root = data_root(copy)
    assert_matches_sql(jobs.forecast_room_patients(spark, root), root,
                       forecast.FORECAST_ROOM_PATIENTS_SQL)


@pytest.mark.parametrize("copy", ["sf0.001", "sf0.01", "sf0.1"])
def test_better_than_repeating_the_last_four_weeks(spark, copy):
    """Squared errors stay under 0.8 times those of the count 28 days before."""
    root = data_root(copy)
    rows = [r for r in jobs.forecast_room_patients(spark, root).collect()
            if r.patient_count is not None]
    first = min(r.visit_date for r in rows)
    counts = {(r.room_id, r.visit_date): r.patient_count
              for r in jobs.daily_patients_per_room(spark, root).collect()}
    ahead = timedelta(days=forecast.AHEAD)
    error = sum((r.patient_count - r.predicted) ** 2 for r in rows)
    repeated = sum((r.patient_count - counts.get((r.room_id, r.visit_date - ahead), 0)) ** 2
                   for r in rows)
    assert error <= 0.8 * repeated and len({r.visit_date for r in rows}) == 28
    assert first == max(r.visit_date for r in rows) - timedelta(days=27)


def test_weekday_means(spark):
    # Activity made up for the test: a log of 43 days, the last one incomplete.
    start = datetime(2024, 1, 1, 9)
    visits = [(0, 7, 1), (0, 8, 1), (7, 7, 1), (35, 7, 1), (1, None, 1), (42, 7, 1), (42, 7, 2),
              (3, 7, None)]
    log = spark.createDataFrame(
        [(k, patient, room, start + timedelta(days=day), "Consulta")
         for k, (day, patient, room) in enumerate(visits)], schemas.ACTIVITY_LOG)
    found = {r.visit_date: (r.patient_count, r.predicted)
             for r in forecast.forecast_room_patients(log).collect()}
    assert len(found) == 56
    assert found[date(2024, 2, 5)] == (1, 1.5)
    assert found[date(2024, 2, 6)] == (0, 0)
    assert found[date(2024, 2, 12)] == (None, 4 / 6)
    assert forecast.forecast_room_patients(log.limit(0)).count() == 0
