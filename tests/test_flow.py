"""Patients on their way through the rooms, also with days and rooms cut into blocks."""

import datetime as dt

import pytest

from carelog import schemas
from carelog.operators import flow
from carelog.plans import reports as jobs
from tests.conftest import data_root
from tests.oracle import assert_matches_sql, spark_rows

CASES = {
    "activity_by_room_status": flow.ACTIVITY_BY_ROOM_STATUS_SQL,
    "patient_room_moves": flow.PATIENT_ROOM_MOVES_SQL,
    "room_stay_times": flow.ROOM_STAY_TIMES_SQL,
    "peak_room_occupancy": flow.PEAK_ROOM_OCCUPANCY_SQL,
    "patient_return_cohorts": flow.PATIENT_RETURN_COHORTS_SQL,
}
BLOCKS = [1, 3600, 86400 * 1000]


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, name, copy):
    root = data_root(copy)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, CASES[name])


def at(hour, minute=0, day=1):
    return dt.datetime(2022, 5, day, hour, minute)


def log_of(spark, rows):
    """Log rows (patient, room, time) made up for the test, numbered in order."""
    return spark.createDataFrame([(k, p, r, t, "x") for k, (p, r, t) in enumerate(rows)],
                                 schemas.ACTIVITY_LOG)


@pytest.mark.parametrize("seconds", BLOCKS)
def test_status_in_force(spark, seconds):
    status = spark.createDataFrame([
        (1, 1, at(8), "Libre"), (2, 1, at(12), "Ocupada"), (3, 1, at(12), None),
        (4, 1, at(10), "Limpieza"), (5, 2, None, "Libre"), (6, None, at(7), "Libre")],
        schemas.ROOM_STATUS_LOG)
    log = log_of(spark, [(1, 1, at(7)), (1, 1, at(8)), (1, 1, at(9, 59)), (None, 1, at(10)),
                         (2, 1, at(11)), (2, 1, at(11)), (3, 1, at(12)), (3, 1, at(6, day=3)),
                         (3, 2, at(9)), (3, None, at(9)), (3, 1, None)])
    found = flow.activity_by_room_status(log, status, seconds)
    assert sorted(spark_rows(found), key=repr) == sorted([
        (1, None, 3, 2), (1, "Libre", 2, 1), (1, "Limpieza", 3, 1), (2, None, 1, 1)], key=repr)


@pytest.mark.parametrize("seconds", BLOCKS)
def test_moves_of_a_day(spark, seconds):
    log = log_of(spark, [(1, 1, at(9)), (1, 1, at(10)), (1, 2, at(10)), (1, 1, at(8, 30)),
                         (1, 1, at(17)), (1, 3, at(9, day=2)), (2, 1, at(9)), (2, None, at(10)),
                         (2, 2, at(11)), (None, 3, at(12)), (2, 3, None)])
    assert sorted(spark_rows(flow.patient_room_moves(log, seconds))) == [(1, 2, 2, 2), (2, 1, 1, 1)]


@pytest.mark.parametrize("seconds", BLOCKS)
def test_most_patients_at_once(spark, seconds):
    log = log_of(spark, [
        (1, 1, at(9)), (2, 1, at(10)), (1, 2, at(10)),    # patient 1 leaves as patient 2 comes
        (3, 1, at(10, 30)), (2, 1, at(10, 30)),           # both present at 10:30, then gone
        (4, 1, at(11)), (5, 3, at(12)), (5, 4, at(12))])  # patient 5 is only ever in room 4
    assert sorted(spark_rows(flow.peak_room_occupancy(log, seconds))) == [
        (dt.date(2022, 5, 1), 1, 2, at(10, 30)), (dt.date(2022, 5, 1), 2, 1, at(10)),
        (dt.date(2022, 5, 1), 4, 1, at(12))]


def test_stays_and_cohorts(spark):
    log = log_of(spark, [(1, 1, at(9)), (1, 1, at(9, 30)), (1, 2, at(10)), (1, 1, at(10, 1)),
                         (2, 1, at(9)), (2, 2, at(9)), (2, 2, dt.datetime(2023, 1, 31, 5))])
    assert sorted(spark_rows(flow.room_stay_times(log))) == [
        (1, 2, 1800.0, 1800.0, 3240.0), (2, 1, 60.0, 60.0, 60.0)]
    assert sorted(spark_rows(flow.patient_return_cohorts(log))) == [
        ("2022-05", 0, 2), ("2022-05", 8, 1)]


def test_empty_logs(spark):
    log = log_of(spark, [])
    for report in (flow.patient_room_moves, flow.room_stay_times, flow.peak_room_occupancy,
                   flow.patient_return_cohorts):
        assert report(log).collect() == []
    assert flow.activity_by_room_status(
        log, spark.createDataFrame([], schemas.ROOM_STATUS_LOG)).collect() == []


def test_peak_looks_rooms_up_for_both_changes_at_once(spark):
    plan = flow.peak_room_occupancy(log_of(spark, [(1, 1, at(9)), (1, 2, at(10))]))
    shown = plan._jdf.queryExecution().optimizedPlan().toString()
    # The totals take two windows and read the changes twice, which take two windows each time.
    assert shown.count("Window [") == 2 + 2 * 2
