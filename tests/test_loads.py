"""Writing jobs: what is read back equals what was written, repeats are refused,
and a stopped batch load ends like an uninterrupted one."""

import json
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from carelog import schemas
from carelog.operators import ingest
from carelog.plans import loads, sheet_loads
from carelog.sources.batches import AlreadyLoaded, BatchTables
from carelog.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import duck_rows, spark_rows


def fresh_store(spark, name="store"):
    return loads.open_store(spark, os.path.join(tempfile.mkdtemp(prefix="carelog-"), name))


def test_append_matches_columns_by_name(spark):
    store = fresh_store(spark)
    rooms = spark.createDataFrame([("Caja", 20)], "room_name string, room_id int")
    loads.append_tables(store, {"rooms": rooms})
    assert spark_rows(store.read("rooms")) == [(20, "Caja")]
    assert store.read("patients").count() == 0
    assert store.read("patients").schema == schemas.PATIENTS


def test_replace_documents_hides_old_content(spark):
    root = data_root("sf0.01")
    store = fresh_store(spark)
    t = {n: read_table(spark, root, n) for n in schemas.FLAT_TABLES}
    first = {r.collection: r.row_count for r in loads.replace_documents(
        store, t["patients"], t["activity_log"], t["rooms"], t["room_status_log"]).collect()}
    snapshot = loads.current_documents(store)
    small = t["patients"].limit(3)
    second = {r.collection: r.row_count for r in loads.replace_documents(
        store, small, t["activity_log"], t["rooms"].limit(2), t["room_status_log"]).collect()}
    assert first["patient_docs"] == t["patients"].select("patient_id").distinct().count()
    assert second == {"patient_docs": small.select("patient_id").distinct().count(), "room_docs": 2}
    assert loads.current_documents(store).count() == second["patient_docs"]
    assert snapshot.count() == first["patient_docs"]
    empty = spark.createDataFrame([], schemas.PATIENTS)
    loads.replace_documents(store, empty, t["activity_log"], t["rooms"], t["room_status_log"])
    assert loads.current_documents(store).count() == 0


def test_export_keeps_nulls_and_accents(spark):
    # Report rows made up for the test.
    df = spark.createDataFrame([(1, None, 3), (2, "Admisión", 0)],
                               "room_id bigint, room_name string, patient_count bigint")
    path = os.path.join(tempfile.mkdtemp(prefix="carelog-"), "records")
    parsed = [json.loads(r.record) for r in loads.export_json_records(df, path).collect()]
    assert sorted(parsed, key=lambda p: p["room_id"]) == [
        {"room_id": 1, "room_name": None, "patient_count": 3},
        {"room_id": 2, "room_name": "Admisión", "patient_count": 0}]


def seeded_store(spark, root):
    store = fresh_store(spark)
    loads.append_tables(store, {n: read_table(spark, root, n) for n in schemas.FLAT_TABLES})
    return store


def test_append_batch_and_refuse_repeat(spark):
    root = data_root("sf0.01")
    store = seeded_store(spark, root)
    sheets = read_table(spark, root, "activity_sheet_rows")
    expected = ingest.new_activity_rows(sheets, read_table(spark, root, "activity_log"),
                                        read_table(spark, root, "patients"),
                                        read_table(spark, root, "rooms"))
    want = sorted(spark_rows(expected))
    got = sheet_loads.append_activity_sheets(store, sheets)
    assert sorted(spark_rows(got)) == want
    n_log = duck_rows(root, "SELECT COUNT(*) FROM activity_log")[0][0]
    assert store.read("activity_log").count() == n_log + len(want)
    with pytest.raises(AlreadyLoaded):
        sheet_loads.append_activity_sheets(store, sheets)
    assert store.read("activity_log").count() == n_log + len(want)


def stop_after(monkeypatch, writes):
    """Stop the next load after so many written partitions."""
    write = BatchTables._write
    left = iter(range(writes))

    def counted(self, *args):
        if next(left, None) is None:
            raise InterruptedError("stopped by the test")
        write(self, *args)

    monkeypatch.setattr(BatchTables, "_write", counted)


def test_resume_after_stop_equals_clean_run(spark, monkeypatch):
    root = data_root("odd")
    sheets = read_table(spark, root, "activity_sheet_rows")
    clean = sorted(spark_rows(sheet_loads.append_activity_sheets(seeded_store(spark, root), sheets)))
    store = seeded_store(spark, root)
    for writes in range(3):
        with monkeypatch.context() as patch:
            stop_after(patch, writes)
            with pytest.raises(InterruptedError):
                sheet_loads.append_activity_sheets(store, sheets)
    first = sorted(spark_rows(sheet_loads.append_activity_sheets(store, sheets, repeat=True)))
    again = sorted(spark_rows(sheet_loads.append_activity_sheets(store, sheets, repeat=True)))
    assert first == clean == again
    n_log = duck_rows(root, "SELECT COUNT(*) FROM activity_log")[0][0]
    log = store.read("activity_log")
    assert log.count() == n_log + len(clean)
    assert log.select("log_id").distinct().count() == log.count()


def test_load_clinic_counts_and_refusal(spark):
    root = data_root("odd")
    store = fresh_store(spark)
    t = {n: read_table(spark, root, n) for n in schemas.FLAT_TABLES}
    sheets = read_table(spark, root, "activity_sheet_rows")
    out = {r.output: r.row_count for r in loads.load_clinic(
        store, t["patients"], t["rooms"], t["activity_log"], t["room_status_log"],
        sheets).collect()}
    clean_patients = duck_rows(root, """SELECT COUNT(*) FROM (SELECT patient_id FROM
        (SELECT DISTINCT * FROM patients) GROUP BY patient_id HAVING COUNT(*) = 1)""")[0][0]
    clean_rooms = duck_rows(root, """SELECT COUNT(*) FROM rooms WHERE room_id IN
        (SELECT room_id FROM rooms GROUP BY room_id HAVING COUNT(*) = 1)""")[0][0]
    assert sorted(out.items()) == sorted(duck_rows(root, loads.LOAD_CLINIC_SQL))
    assert out["patients"] == clean_patients == out["patient_documents"]
    assert out["rooms"] == clean_rooms == out["room_documents"]
    assert out["room_status_log"] == duck_rows(root, "SELECT COUNT(*) FROM room_status_log")[0][0]
    accepted = out["activity_log"] - duck_rows(root, "SELECT COUNT(*) FROM activity_log")[0][0]
    assert accepted + store.read(loads.REFUSED_ROWS).count() == sheets.count()
    assert store.read(loads.QUALITY_REPORT).count() == 21
    with pytest.raises(AlreadyLoaded):
        loads.load_clinic(store, t["patients"], t["rooms"], t["activity_log"],
                          t["room_status_log"], sheets)


def test_load_clinic_extends_a_store(spark, monkeypatch):
    # Clinic tables and sheet rows made up for the test.
    store = fresh_store(spark)
    log = "log_id long, patient_id long, room_id long, event_time timestamp_ntz, activity string"
    at = datetime(2024, 3, 1, 9, 30)
    rooms = spark.createDataFrame([(1, "Caja"), (2, "Lab"), (2, "Otra")], schemas.ROOMS)
    activity = spark.createDataFrame([(1, 1, 1, at, "Pago"), (2, 1, None, None, None)], log)
    status = spark.createDataFrame([(1, 1, at, "Libre")], schemas.ROOM_STATUS_LOG)

    def load(patients, file, activity=activity):
        sheet = spark.createDataFrame([(file, 1, "2024-03-02 10:00:00", "1", "1", "Pago")],
                                      schemas.TABLES["activity_sheet_rows"])
        return {r.output: r.row_count for r in loads.load_clinic(
            store, spark.createDataFrame(patients, schemas.PATIENTS), rooms, activity, status,
            sheet).collect()}

    for writes in (2, 6, 9, 12):
        with monkeypatch.context() as patch:
            stop_after(patch, writes)
            with pytest.raises(InterruptedError):
                load([(1, 30, "Otro"), (2, 1, None), (2, 2, None)], "a.xlsx")
    first = load([(1, 30, "Otro"), (2, 1, None), (2, 2, None)], "a.xlsx")
    assert first == {"patients": 1, "rooms": 1, "activity_log": 3, "room_status_log": 1,
                     "patient_documents": 1, "room_documents": 1, "rejected": 4}
    clash = activity.union(spark.createDataFrame([(3, 1, 1, at, "Otra")], log))
    second = load([(1, 31, "Otro"), (3, 8, None)], "b.xlsx", clash)
    assert second == {"patients": 1, "rooms": 0, "activity_log": 1, "room_status_log": 0,
                      "patient_documents": 2, "room_documents": 1, "rejected": 4}
    assert sorted(spark_rows(store.read("patients"))) == [(1, 30, "Otro"), (3, 8, None)]
    assert sorted(r.log_id for r in store.read("activity_log").collect()) == [1, 2, 3, 4]
    refused = [(r.table_name, r.key_value, r.reason) for r in store.read(loads.REJECTED).collect()]
    assert sorted(refused) == sorted(
        [("patients", 2, "conflicting_rows")] * 2 + [("rooms", 2, "repeated_key")] * 4
        + [("patients", 1, "stored_with_other_values"),
           ("activity_log", 3, "stored_with_other_values")])


def test_resume_refuses_overlapping_batches(spark):
    root = data_root("sf0.001")
    store = seeded_store(spark, root)
    sheets = read_table(spark, root, "activity_sheet_rows")
    sheet_loads.append_activity_sheets(store, sheets, repeat=True)
    stored = store.read("activity_log").count()
    more = sheets.unionByName(sheets.limit(3).withColumn("source_file", F.lit("new.xlsx")))
    with pytest.raises(AlreadyLoaded):
        sheet_loads.append_activity_sheets(store, more, repeat=True)
    assert store.read("activity_log").count() == stored


def test_upsert_patients(spark):
    # Registry rows made up for the test.
    store = fresh_store(spark)
    stored = spark.createDataFrame([(1, 30, "Femenino"), (2, 40, "Masculino"), (3, 50, "Otro")],
                                   schemas.PATIENTS)
    loads.append_tables(store, {"patients": stored})
    incoming = spark.createDataFrame(
        [(2, 41, "Masculino"), (3, 50, "Otro"), (4, 5, None), (4, 5, None),
         (5, 1, "Otro"), (5, 2, "Otro")], schemas.PATIENTS)
    out = {r.patient_id: (r.age, r.gender, r.change)
           for r in loads.upsert_patients(store, incoming).collect()}
    assert out == {1: (30, "Femenino", "unchanged"), 2: (41, "Masculino", "updated"),
                   3: (50, "Otro", "unchanged"), 4: (5, None, "inserted")}
    assert store.read("patients").count() == 4
    assert store.read(loads.PATIENT_CONFLICTS).count() == 2


def long_history(spark):
    """Flat tables made up for the test; the log ids of the only patient lie far apart."""
    rows = {"patients": [(1, 30, "Otro")], "rooms": [(1, "Caja")],
            "activity_log": [(1, 1, 1, None, "a"), (9_000_000, 1, 1, None, "b")],
            "room_status_log": [(1, 1, None, "Libre")]}
    return {name: spark.createDataFrame(rows[name], schemas.TABLES[name]) for name in rows}


def longest_row(store):
    return max(len(r.activities) for r in store.read("patient_docs").collect())


def test_replaced_documents_are_stored_in_pages(spark):
    store, t = fresh_store(spark), long_history(spark)
    found = loads.replace_documents(store, t["patients"], t["activity_log"], t["rooms"],
                                    t["room_status_log"])
    assert sorted(spark_rows(found)) == [("patient_docs", 1), ("room_docs", 1)]
    assert longest_row(store) == 1


def test_loaded_documents_are_stored_in_pages(spark):
    store, t = fresh_store(spark), long_history(spark)
    sheets = spark.createDataFrame([], schemas.ACTIVITY_SHEET_ROWS)
    counts = dict(spark_rows(loads.load_clinic(store, t["patients"], t["rooms"], t["activity_log"],
                                               t["room_status_log"], sheets)))
    assert counts["patient_documents"] == 1
    assert longest_row(store) == 1
