"""Plan shape: reports stay on the JVM, scans read only what they use, top-k is
bounded, and the room catalog is broadcast rather than shuffled."""

import contextlib
import io

import pytest

from carelog import schemas
from carelog.operators import quality
from carelog.plans import reports as jobs
from carelog.sources.tables import read_table
from tests.conftest import data_root

JVM_ONLY = ["age_band_counts", "gender_counts", "patients_per_room", "busiest_rooms",
            "busiest_day", "monthly_patients", "room_patients_by_age_band",
            "nested_patients_per_room", "nested_busiest_day", "document_activity_summary",
            "latest_room_status", "approx_patients_per_room"]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_reports(spark, name):
    text = plan(getattr(jobs, name)(spark, data_root("sf0.01")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_folded_genders_fold_distinct_labels_only(spark):
    text = plan(jobs.gender_counts_folded(spark, data_root("sf0.01")))
    python_at = text.index("ArrowEvalPython")
    first_agg_at = text.rindex("HashAggregate")
    assert "ArrowEvalPython" in text and first_agg_at > python_at


@pytest.mark.parametrize("name,expected", [
    ("nested_patients_per_room",
     "activities:array<struct<room:struct<room_id:bigint,room_name:string>>>"),
    ("nested_busiest_day", "activities:array<struct<event_time:timestamp_ntz>>"),
    ("document_activity_summary",
     "activities:array<struct<event_time:timestamp_ntz,room:struct<room_id:bigint>>>"),
])
def test_nested_scans_are_pruned(spark, name, expected):
    assert expected in plan(getattr(jobs, name)(spark, data_root("sf0.01")))


def test_flat_scans_are_pruned_and_filtered(spark):
    text = plan(jobs.monthly_patients(spark, data_root("sf0.01")))
    assert "ReadSchema: struct<patient_id:bigint,event_time:timestamp_ntz>" in text
    assert "PushedFilters: [IsNotNull(event_time)]" in text


@pytest.mark.parametrize("name", ["busiest_rooms", "quietest_rooms", "most_common_ages",
                                  "busiest_day", "nested_busiest_rooms", "nested_busiest_day"])
def test_top_k_is_bounded(spark, name):
    assert "TakeOrderedAndProject" in plan(getattr(jobs, name)(spark, data_root("sf0.01")))


def test_room_catalog_is_broadcast(spark):
    text = plan(jobs.patients_per_room(spark, data_root("sf0.01")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_room_names_are_broadcast_to_the_log(spark):
    text = plan(jobs.enrich_room_names(spark, data_root("sf0.01")))
    assert "BroadcastHashJoin LeftOuter" in text and "SortMergeJoin" not in text


def test_document_rooms_take_one_shuffle(spark):
    root = data_root("sf0.01")
    counted = jobs.nested_busiest_rooms(spark, root)
    assert counted._jdf.queryExecution().executedPlan().toString().count(
        "Exchange hashpartitioning") == 1


def test_column_checks_scan_each_table_once(spark):
    root = data_root("sf0.01")
    tables = {name: read_table(spark, root, name) for name in schemas.FLAT_TABLES}
    assert plan(quality.column_checks(tables)).count("\nLocation: ") == 4
