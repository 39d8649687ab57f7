"""Every flat and nested report equals its reference SQL on two copies of the tables."""

import pytest

from carelog.operators import documents, reports
from carelog.plans import reports as jobs
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

CASES = [
    ("age_band_counts", reports.AGE_BAND_COUNTS_SQL, False),
    ("gender_counts", reports.GENDER_COUNTS_SQL, False),
    ("gender_counts_folded", reports.GENDER_COUNTS_FOLDED_SQL, False),
    ("age_band_by_gender", reports.AGE_BAND_BY_GENDER_SQL, False),
    ("most_common_ages", reports.MOST_COMMON_AGES_SQL, True),
    ("least_common_ages", reports.LEAST_COMMON_AGES_SQL, True),
    ("patients_per_room", reports.PATIENTS_PER_ROOM_SQL, False),
    ("busiest_rooms", reports.BUSIEST_ROOMS_SQL, True),
    ("quietest_rooms", reports.QUIETEST_ROOMS_SQL, True),
    ("busiest_rooms_incl_unused", reports.BUSIEST_ROOMS_INCL_UNUSED_SQL, True),
    ("quietest_rooms_incl_unused", reports.QUIETEST_ROOMS_INCL_UNUSED_SQL, True),
    ("busiest_day", reports.BUSIEST_DAY_SQL, True),
    ("top_busy_days", reports.TOP_BUSY_DAYS_SQL, True),
    ("monthly_patients", reports.MONTHLY_PATIENTS_SQL, False),
    ("daily_patients_per_room", reports.DAILY_PATIENTS_PER_ROOM_SQL, False),
    ("room_patients_by_age_band", reports.ROOM_PATIENTS_BY_AGE_BAND_SQL, False),
    ("patient_activity_summary", reports.PATIENT_ACTIVITY_SUMMARY_SQL, False),
    ("latest_room_status", reports.LATEST_ROOM_STATUS_SQL, False),
    ("room_status_counts", reports.ROOM_STATUS_COUNTS_SQL, False),
    ("enrich_room_names", documents.ENRICH_ROOM_NAMES_SQL, False),
    ("nested_age_band_counts", documents.NESTED_AGE_BAND_COUNTS_SQL, False),
    ("nested_gender_counts", documents.NESTED_GENDER_COUNTS_SQL, False),
    ("nested_most_common_ages", documents.NESTED_MOST_COMMON_AGES_SQL, True),
    ("nested_least_common_ages", documents.NESTED_LEAST_COMMON_AGES_SQL, True),
    ("nested_busiest_day", documents.NESTED_BUSIEST_DAY_SQL, True),
    ("unnest_activities", documents.UNNEST_ACTIVITIES_SQL, False),
    ("document_activity_summary", documents.DOCUMENT_ACTIVITY_SUMMARY_SQL, False),
    ("rooms_by_weekday", documents.ROOMS_BY_WEEKDAY_SQL, False),
]

# Reports whose room name is "one of the names seen": compare counts by key only.
NAME_OPEN = [
    ("nested_patients_per_room", documents.NESTED_PATIENTS_PER_ROOM_SQL, True),
    ("nested_busiest_rooms", documents.NESTED_BUSIEST_ROOMS_SQL, True),
    ("nested_quietest_rooms", documents.NESTED_QUIETEST_ROOMS_SQL, True),
]


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, copy, name, sql, ordered):
    root = data_root(copy)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, sql, ordered=ordered)


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", NAME_OPEN, ids=[c[0] for c in NAME_OPEN])
def test_nested_room_report_matches_sql(spark, copy, name, sql, ordered):
    root = data_root(copy)
    df = getattr(jobs, name)(spark, root).select("room_id", "patient_count")
    keyed = f"SELECT room_id, patient_count FROM ({sql}) q"
    assert_matches_sql(df, root, keyed, ordered=ordered)
