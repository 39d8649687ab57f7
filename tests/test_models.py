"""Both data models side by side, and one document per id."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelog import schemas
from carelog.operators import documents, models
from carelog.plans import reports as jobs
from tests.conftest import data_root
from tests.oracle import assert_matches_sql, spark_rows

TIME = dt.datetime(2022, 5, 1, 9)


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_comparison_matches_sql(spark, copy):
    root = data_root(copy)
    assert_matches_sql(jobs.compare_models(spark, root), root, models.COMPARE_MODELS_SQL)


def test_where_the_models_differ(spark):
    # Registry, catalog and log made up for the test.
    patients = spark.createDataFrame([(1, None, "Otro"), (1, None, "Otro"), (2, 60, None),
                                      (3, 5, "Otro"), (3, 6, "Otro")], schemas.PATIENTS)
    rooms = spark.createDataFrame([(1, "Caja"), (1, "Otra")], schemas.ROOMS)
    log = spark.createDataFrame([(1, 1, 1, TIME, "a"), (2, 1, 1, None, "a"), (3, 3, 1, TIME, "a"),
                                 (4, 2, 99, TIME, "a"), (5, 2, None, TIME, "a"),
                                 (6, None, 1, TIME, "a")], schemas.ACTIVITY_LOG)
    found = {(r.report, r.group_key): (r.flat_count, r.document_count)
             for r in models.compare_models(patients, log, rooms).collect()}
    assert found == {
        ("age_band", "Pediátrico"): (0, 1), ("age_band", "Geriátrico"): (1, 0),
        ("age_band", "Mediana edad"): (1, 1), ("gender", "Otro"): (1, 1), ("gender", None): (1, 1),
        ("age", None): (1, 1), ("age", "60"): (1, 1), ("room", "1"): (2, 1), ("room", "99"): (0, 1),
        ("room", None): (0, 1), ("day", "2022-05-01"): (3, 2), ("day", None): (1, 1)}


def test_conflicting_rows_give_one_document(spark):
    # Conflicting registry and catalog rows made up for the test.
    patients = spark.createDataFrame([(1, 30, "Otro"), (1, None, "F"), (1, 30, "Otro"),
                                      (2, 8, None)], schemas.PATIENTS)
    rooms = spark.createDataFrame([(8, "Lab"), (8, "Caja"), (9, None)], schemas.ROOMS)
    log = spark.createDataFrame([(2, 1, 8, TIME, "b"), (1, 1, 7, TIME, "a")], schemas.ACTIVITY_LOG)
    docs = documents.nest_patient_activities(patients, log, rooms)
    assert [(r.patient_id, r.age, r.gender, [(a.activity, a.room.room_name) for a in r.activities])
            for r in docs.orderBy("patient_id").collect()] == [
        (1, None, "F", [("a", "Desconocida"), ("b", "Caja")]), (2, 8, None, [])]
    status = spark.createDataFrame([(1, 8, TIME, "Libre")], schemas.ROOM_STATUS_LOG)
    found = documents.nest_room_statuses(rooms, status).orderBy("room_id")
    assert spark_rows(found.select("room_id", "room_name")) == [(8, "Caja"), (9, None)]


def test_documents_are_built_in_pages(spark):
    # Patients and log made up for the test; the log ids of patient 1 lie far apart.
    patients = spark.createDataFrame([(1, 30, "Otro"), (2, 8, None)], schemas.PATIENTS)
    rooms = spark.createDataFrame([(8, "Lab")], schemas.ROOMS)
    log = spark.createDataFrame([(9_000_001, 1, 8, TIME, "c"), (2, 1, 8, TIME, "b"),
                                 (1, 1, 8, TIME, "a"), (3, 5, 8, TIME, "d")], schemas.ACTIVITY_LOG)
    pages = documents.document_pages(patients, log, rooms)
    assert sorted((r.patient_id, [a.activity for a in r.activities]) for r in pages.collect()) == [
        (1, ["a", "b"]), (1, ["c"]), (2, [])]
    counts = {(r.report, r.group_key): r.document_count
              for r in models.document_counts(pages).collect()}
    assert counts["room", "8"] == counts["day", "2022-05-01"] == counts["age", "30"] == 1
    whole = documents.nest_patient_activities(patients, log, rooms).where("patient_id = 1").first()
    assert [a.activity for a in whole.activities] == ["a", "b", "c"]


def test_long_documents_are_joined_from_pages_in_any_batches(spark):
    # Pages made up for the test; those of patient 1 reach the task in several batches.
    page = "struct<patient_id: bigint, age: bigint, gender: string, page: bigint>"
    made = [(1, 30, "Otro", 2), (None, 5, None, 0), (1, 30, "Otro", 0), (2, 8, None, 0),
            (1, 30, "Otro", 1)]
    activities = F.when(F.col("patient_id") == 1, F.array(F.struct(
        F.lit(TIME).cast("timestamp_ntz").alias("event_time"),
        F.col("page").cast("string").alias("activity"),
        F.struct(F.lit(8).cast("bigint").alias("room_id"), F.lit("Lab").alias("room_name"))
        .alias("room")))).otherwise(F.array())
    pages = spark.createDataFrame(made, page).withColumn("activities", activities)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    try:
        for rows in ("1", "2", before):
            spark.conf.set(size, rows)
            whole = documents.whole_documents(pages)
            assert "collect_list" not in whole._jdf.queryExecution().executedPlan().toString()
            assert {r.patient_id: (r.age, [a.activity for a in r.activities])
                    for r in whole.collect()} == {1: (30, ["0", "1", "2"]), 2: (8, []), None: (5, [])}
    finally:
        spark.conf.set(size, before)
