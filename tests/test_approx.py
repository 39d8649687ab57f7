"""Sketch-based counts stay within 5% of the exact counts."""

import pytest

from carelog.operators import reports
from carelog.plans import reports as jobs
from tests.conftest import data_root
from tests.oracle import duck_rows


def within(approx, exact):
    return approx == 0 if exact == 0 else abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_approx_room_and_day_counts(spark, copy):
    root = data_root(copy)
    exact = {(a, b): c for a, b, c in duck_rows(root, reports.PATIENTS_PER_ROOM_SQL)}
    got = {(r.room_id, r.room_name): r.patient_count
           for r in jobs.approx_patients_per_room(spark, root).collect()}
    assert set(got) == set(exact) and all(within(got[k], exact[k]) for k in exact)

    daily = {d: c for d, c in duck_rows(
        root, "SELECT CAST(event_time AS DATE), COUNT(DISTINCT patient_id) FROM activity_log "
              "WHERE event_time IS NOT NULL GROUP BY 1")}
    got = {r.visit_date: r.patient_count for r in jobs.approx_daily_patients(spark, root).collect()}
    assert set(got) == set(daily) and all(within(got[k], daily[k]) for k in daily)

    (best,) = jobs.approx_busiest_day(spark, root).collect()
    assert daily[best.visit_date] >= 0.95 * max(daily.values())
    assert within(best.patient_count, daily[best.visit_date])
