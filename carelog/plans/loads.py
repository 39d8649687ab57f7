"""Jobs that write: table appends, collection replacement, exports, registry merges, whole loads.

Every job writes to :class:`carelog.sources.batches.BatchTables` and returns what it reads back, so
a result always reflects stored data.  Validation runs before the first write, and a batch whose
source files were loaded before is refused.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelog import schemas
from carelog.operators import documents, ingest, latency, quality, reports
from carelog.plans import sheet_loads
from carelog.plans.sheet_loads import (
    REFUSED_ROWS, VERSION, current_documents, current_pages, keep_judged)
from carelog.sources.batches import BatchTables, batch_of

PATIENT_CONFLICTS = "patient_conflicts"
PATIENT_CHANGES = "patient_changes"
BENCHMARK_REPORT = "benchmark_report"
QUALITY_REPORT = "quality_report"
REJECTED = "rejected_rows"

TABLES = sheet_loads.TABLES | {
    PATIENT_CONFLICTS: schemas.PATIENTS,
    PATIENT_CHANGES: schemas.PATIENT_CHANGES,
    BENCHMARK_REPORT: schemas.BENCHMARK_REPORT,
    QUALITY_REPORT: schemas.QUALITY_REPORT,
    REJECTED: schemas.REJECTED,
}


def open_store(spark: SparkSession, root: str) -> BatchTables:
    """The clinic tables and the report tables under ``root``."""
    return BatchTables(spark, root, TABLES)


def _counts(spark: SparkSession, label: str, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), f"{label} string, row_count bigint")


# ---------------------------------------------------------------- flat tables

def append_tables(store: BatchTables, tables: dict[str, DataFrame]) -> DataFrame:
    """Append the flat tables by column name, parents before logs; counts read back."""
    batch = f"tables-{uuid.uuid4().hex}"
    given = [name for name in schemas.FLAT_TABLES if name in tables]
    for name in given:
        store.write(name, tables[name], batch)
    return _counts(store.spark, "table_name", {name: store.read(name).count() for name in given})


# ---------------------------------------------------------------- documents

def write_patient_documents(store: BatchTables, patients: DataFrame, activity_log: DataFrame,
                            rooms: DataFrame) -> DataFrame:
    pages = documents.document_pages(patients, activity_log, rooms)
    store.replace("patient_docs", pages.withColumn(VERSION, F.lit(0)))
    return current_documents(store)


def write_room_documents(store: BatchTables, rooms: DataFrame,
                         room_status_log: DataFrame) -> DataFrame:
    store.replace("room_docs", documents.nest_room_statuses(rooms, room_status_log))
    return store.read("room_docs")


def replace_documents(store: BatchTables, patients: DataFrame, activity_log: DataFrame,
                      rooms: DataFrame, room_status_log: DataFrame) -> DataFrame:
    """Replace both collections whole; earlier content stays readable until each is complete."""
    write_patient_documents(store, patients, activity_log, rooms)
    room_docs = write_room_documents(store, rooms, room_status_log)
    # Counted by their pages, without putting any document together.
    patient_docs = current_pages(store).select("patient_id").distinct()
    return _counts(store.spark, "collection",
                   {"patient_docs": patient_docs.count(), "room_docs": room_docs.count()})


# ---------------------------------------------------------------- exports and reports

def export_json_records(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON lines (nulls kept as null) and return the records as text."""
    df.write.option("ignoreNullFields", "false").mode("errorifexists").json(path)
    return df.sparkSession.read.text(path).withColumnRenamed("value", "record")


def write_benchmark_report(store: BatchTables, samples: DataFrame) -> DataFrame:
    store.replace(BENCHMARK_REPORT, latency.benchmark_report(samples))
    return store.read(BENCHMARK_REPORT).orderBy("query")


def write_quality_report(store: BatchTables, tables: dict[str, DataFrame]) -> DataFrame:
    store.replace(QUALITY_REPORT, quality.validate_clinic_tables(tables))
    return store.read(QUALITY_REPORT)


def write_patient_registry(store: BatchTables, patients: DataFrame) -> DataFrame:
    """Clean registry rows; all rows of conflicting ids go to the conflicts table."""
    clean, conflicts = quality.dedupe_patient_registry(patients)
    store.replace(PATIENT_CONFLICTS, conflicts)
    store.replace("patients", clean)
    return store.read("patients")


def write_quarantine(store: BatchTables, sheet_rows: DataFrame, patients: DataFrame,
                     rooms: DataFrame) -> DataFrame:
    refused = ingest.quarantine_activity_rows(sheet_rows, patients, rooms)
    store.replace(REFUSED_ROWS, refused.withColumn("kind", F.lit("activity_log")))
    return store.read(REFUSED_ROWS).drop("kind")


# ---------------------------------------------------------------- registry merge

def upsert_patients(store: BatchTables, incoming: DataFrame) -> DataFrame:
    """Merge incoming registry rows: new ids are inserted, changed rows replace stored ones.

    Incoming ids with conflicting rows go to the conflicts table and leave the
    stored rows untouched.  The merged registry, with a ``change`` column
    (inserted, updated or unchanged), is written to the changes table and then
    becomes the registry; returns the changes table.  A merge stopped before
    that leaves the registry as it was.
    """
    clean, conflicts = quality.dedupe_patient_registry(incoming)
    stored = store.read("patients")
    previous = (stored.select("patient_id", F.struct("age", "gender").alias("_old"))
                .groupBy("patient_id").agg(F.collect_set("_old").alias("_old")))
    arriving = clean.join(previous, "patient_id", "left").select(
        "patient_id", "age", "gender",
        F.when(F.col("_old").isNull(), "inserted")
        .when((F.size("_old") == 1) & F.array_contains("_old", F.struct("age", "gender")),
              "unchanged")
        .otherwise("updated").alias("change"))
    kept = stored.join(clean.select("patient_id"), "patient_id", "left_anti").withColumn(
        "change", F.lit("unchanged"))
    store.replace(PATIENT_CHANGES, kept.unionByName(arriving))
    store.write(PATIENT_CONFLICTS, conflicts, f"merge-{uuid.uuid4().hex}")
    changes = store.read(PATIENT_CHANGES)
    store.replace("patients", changes)
    return changes


# ---------------------------------------------------------------- whole load

def _not_stored(rows: DataFrame, stored: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(new, clashing): rows whose key is not stored, and rows whose key is stored with other values.

    Rows equal to a stored one (nulls equal) are in neither part.
    """
    same = [F.col(f"given.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in stored.columns]
    unseen = rows.select(*stored.columns).alias("given").join(stored.alias("stored"), same,
                                                              "left_anti")
    keys = stored.select(key)
    return unseen.join(keys, key, "left_anti"), unseen.join(keys, key, "left_semi")


def _rejected(table: str, rows: DataFrame, reason: str) -> DataFrame:
    record = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return rows.select(F.lit(table).alias("table_name"),
                       F.col(schemas.PRIMARY_KEYS[table]).alias("key_value"),
                       record.alias("record"), F.lit(reason).alias("reason"))


def load_clinic(store: BatchTables, patients: DataFrame, rooms: DataFrame,
                activity_log: DataFrame, room_status_log: DataFrame,
                sheet_rows: DataFrame) -> DataFrame:
    """Validate, then load the flat tables and both collections; row count per output.

    * patients: distinct rows of ids with exactly one distinct row; the other
      ids' rows are rejected;
    * rooms: rows whose room_id occurs once; the others are rejected;
    * activity_log: the given rows plus the sheet rows that pass the
      quarantine rules against the loaded patients and rooms;
    * room_status_log: all rows;
    * patient and room documents built from all stored tables.

    A store that already holds data is extended: rows equal to a stored one are
    skipped, and rows whose key is stored with other values are rejected.
    Rejected rows are kept with their reason in the rejected rows table, faulty
    sheet rows in the quarantine.

    The inputs' quality report (keys, references, nulls, lengths) and the
    fault check of every sheet row are computed before the first write, and the
    report is stored with the load.  A load stopped half-way is run again with
    the same rows, which replaces what it had written.  A second load of the
    same sheet files is refused.
    """
    batch = f"clinic-{batch_of(sheet_rows)}"
    store.refuse_finished(batch, sheet_rows)

    clean_patients, bad_patients = quality.dedupe_patient_registry(patients)
    room_rows = rooms.groupBy("room_id").agg(F.count(F.lit(1)).alias("_n"))
    clean_rooms = rooms.join(room_rows.where(F.col("_n") == 1), "room_id", "left_semi")
    bad_rooms = rooms.join(room_rows.where(F.col("_n") > 1), "room_id", "left_semi")
    rejected = [_rejected("patients", bad_patients, "conflicting_rows"),
                _rejected("rooms", bad_rooms, "repeated_key")]

    given = {"patients": clean_patients, "rooms": clean_rooms, "activity_log": activity_log,
             "room_status_log": room_status_log}
    stored = {name: store.read(name, without=batch) for name in given}
    new = {}
    for name, rows in given.items():
        if not stored[name].isEmpty():
            rows, clashing = _not_stored(rows, stored[name], schemas.PRIMARY_KEYS[name])
            rejected.append(_rejected(name, clashing, "stored_with_other_values"))
        new[name] = rows.select(*stored[name].columns)
    new["patients"], new["rooms"] = keep_judged(new["patients"]), keep_judged(new["rooms"])

    flagged = keep_judged(ingest.flag_faults(ingest.parse_activity_sheets(sheet_rows),
                                             stored["patients"].union(new["patients"]),
                                             stored["rooms"].union(new["rooms"])))
    log_ids = stored["activity_log"].select("log_id").union(activity_log.select("log_id"))
    numbered = ingest.number_rows(flagged.where("reason IS NULL"), ingest.max_log_id(log_ids))
    new["activity_log"] = new["activity_log"].unionByName(
        numbered.select("log_id", *ingest.ACTIVITY_COLUMNS))
    refused = flagged.where("reason IS NOT NULL").withColumn("kind", F.lit("activity_log"))
    left_out = keep_judged(reduce(DataFrame.unionByName, rejected))
    report = keep_judged(quality.validate_clinic_tables(
        {"patients": patients, "rooms": rooms, "activity_log": activity_log,
         "room_status_log": room_status_log}))

    store.write(REFUSED_ROWS, refused, batch)
    store.write(REJECTED, left_out, batch)
    store.replace(QUALITY_REPORT, report)
    for name in schemas.FLAT_TABLES:
        store.write(name, new[name], batch)
    counts = {name: store.read(name, only=batch).count() for name in schemas.FLAT_TABLES}
    built = replace_documents(store, *(store.read(name) for name in (
        "patients", "activity_log", "rooms", "room_status_log")))
    for row in built.collect():
        counts[row.collection.replace("docs", "documents")] = row.row_count
    counts["rejected"] = refused.count() + left_out.count()
    store.finish(batch, sheet_rows)
    return _counts(store.spark, "output", counts)


def room_use_records(activity_log: DataFrame, rooms: DataFrame, path: str) -> DataFrame:
    """The patients-per-room report exported as JSON lines."""
    return export_json_records(reports.patients_per_room(activity_log, rooms), path)


APPEND_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}"
    for name in schemas.FLAT_TABLES)

REPLACE_DOCUMENTS_SQL = """
SELECT 'patient_docs' AS collection, COUNT(DISTINCT patient_id) AS row_count FROM patients
UNION ALL
SELECT 'room_docs', COUNT(DISTINCT room_id) FROM rooms
"""

_CLEAN_PATIENT_IDS = ("SELECT patient_id FROM (SELECT DISTINCT patient_id, age, gender FROM "
                      "patients) d GROUP BY patient_id HAVING COUNT(*) = 1")
_CLEAN_ROOM_IDS = "SELECT room_id FROM rooms GROUP BY room_id HAVING COUNT(*) = 1"

LOAD_CLINIC_SQL = ingest.flagged_sheets_sql(_CLEAN_PATIENT_IDS, _CLEAN_ROOM_IDS) + f"""
SELECT 'patients' AS output, (SELECT COUNT(*) FROM ({_CLEAN_PATIENT_IDS})) AS row_count
UNION ALL SELECT 'rooms', (SELECT COUNT(*) FROM ({_CLEAN_ROOM_IDS}))
UNION ALL SELECT 'activity_log',
  (SELECT COUNT(*) FROM activity_log) + (SELECT COUNT(*) FROM flagged WHERE reason IS NULL)
UNION ALL SELECT 'room_status_log', (SELECT COUNT(*) FROM room_status_log)
UNION ALL SELECT 'patient_documents', (SELECT COUNT(*) FROM ({_CLEAN_PATIENT_IDS}))
UNION ALL SELECT 'room_documents', (SELECT COUNT(*) FROM ({_CLEAN_ROOM_IDS}))
UNION ALL SELECT 'rejected',
  (SELECT COUNT(*) FROM flagged WHERE reason IS NOT NULL)
  + (SELECT COUNT(*) FROM patients WHERE patient_id NOT IN ({_CLEAN_PATIENT_IDS}))
  + (SELECT COUNT(*) FROM rooms WHERE room_id NOT IN ({_CLEAN_ROOM_IDS}))
"""
