"""Loads of sheet batches into tables that grow batch by batch.

Every load judges all rows before it writes any, sets refused rows aside with their reasons, and
lists its files as loaded at the end.  Stopped at any point, it is run again with the same rows and
ends like one clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelog import schemas
from carelog.operators import documents, ingest, sheets
from carelog.session import shared_dir
from carelog.sources.batches import BatchTables, batch_of
from carelog.sources.workbooks import workbook_rows

REFUSED_ROWS = "refused_rows"
"""Refused rows of any sheet: its kind, the row's origin and the reason."""

REFUSED_SCHEMA = T.StructType([T.StructField("kind", T.StringType()), *schemas.QUARANTINE.fields])
VERSION = "version"
"""Of a patient's documents the one with the greatest version counts."""

TABLES = schemas.TABLES | {
    "patient_docs": T.StructType([*schemas.PATIENT_DOCS.fields,
                                  T.StructField("page", T.LongType()),
                                  T.StructField(VERSION, T.LongType())]),
    REFUSED_ROWS: REFUSED_SCHEMA,
}


def keep_judged(flagged: DataFrame) -> DataFrame:
    """The rows with their reasons, kept in the shared work folder: sheets are parsed once."""
    shared_dir(flagged.sparkSession)
    return flagged.checkpoint()


def _refuse(tables: BatchTables, kind: str, flagged: DataFrame, batch: str) -> None:
    refused = flagged.where("reason IS NOT NULL").withColumn("kind", F.lit(kind))
    tables.write(REFUSED_ROWS, refused, batch)


def _append_keys(tables: BatchTables, table: str, sheet_rows: DataFrame, flag) -> DataFrame:
    batch = f"{table}-{batch_of(sheet_rows)}"
    if tables.is_finished(batch, sheet_rows):
        return flag(sheet_rows, tables.read(table))
    flagged = keep_judged(flag(sheet_rows, tables.read(table, without=batch)))
    _refuse(tables, table, flagged, batch)
    tables.write(table, flagged.where("reason IS NULL"), batch)
    tables.finish(batch, sheet_rows)
    return flagged


def append_patient_sheets(tables: BatchTables, sheet_rows: DataFrame) -> DataFrame:
    """Add new patients to the registry; every sheet row with its reason, null where added.

    Loading the same sheets again adds nothing: their patients are stored by then.
    """
    return _append_keys(tables, "patients", sheet_rows, sheets.flag_patient_sheets)


def append_room_sheets(tables: BatchTables, sheet_rows: DataFrame) -> DataFrame:
    """Add new rooms to the catalog; every sheet row with its reason, null where added."""
    return _append_keys(tables, "rooms", sheet_rows, sheets.flag_room_sheets)


def _append_log(tables: BatchTables, table: str, flagged: DataFrame, batch: str) -> DataFrame:
    """Number the accepted rows after the log's greatest id and append them.

    Returns all rows; ``log_id`` is null for refused ones.
    """
    _refuse(tables, table, flagged, batch)
    last = ingest.max_log_id(tables.read(table, without=batch))
    numbered = keep_judged(ingest.number_rows(flagged.where("reason IS NULL"), last))
    tables.write(table, numbered, batch)
    return numbered.unionByName(flagged.where("reason IS NOT NULL"), allowMissingColumns=True)


def append_status_sheets(tables: BatchTables, sheet_rows: DataFrame) -> DataFrame:
    """Append room status changes to their log; every sheet row with its log id or its reason.

    Raises :class:`carelog.sources.batches.AlreadyLoaded` if some of the files were appended before.
    """
    batch = f"statuses-{batch_of(sheet_rows)}"
    tables.refuse_finished(batch, sheet_rows)
    flagged = keep_judged(sheets.flag_status_sheets(sheet_rows, tables.read("rooms")))
    judged = _append_log(tables, "room_status_log", flagged, batch)
    tables.finish(batch, sheet_rows)
    return judged.select(*ingest.ORIGIN, "log_id", "room_id", "event_time", "status", "reason")


def _append_activities(tables: BatchTables, sheet_rows: DataFrame, batch: str) -> DataFrame:
    flagged = keep_judged(ingest.flag_faults(ingest.parse_activity_sheets(sheet_rows),
                                             tables.read("patients"), tables.read("rooms")))
    return _append_log(tables, "activity_log", flagged, batch)


def append_activity_sheets(tables: BatchTables, sheet_rows: DataFrame,
                           repeat: bool = False) -> DataFrame:
    """Append the accepted rows of activity sheets to the log; returns what was appended.

    A batch whose files were appended before is refused, unless ``repeat`` asks for what it had
    appended then.
    """
    batch = f"activities-{batch_of(sheet_rows)}"
    if not repeat:
        tables.refuse_finished(batch, sheet_rows)
    if not tables.is_finished(batch, sheet_rows):
        _append_activities(tables, sheet_rows, batch)
        tables.finish(batch, sheet_rows)
    return tables.read("activity_log", only=batch)


def append_activity_workbooks(tables: BatchTables, workbooks: DataFrame) -> DataFrame:
    """Append the activities of whole workbooks; every row with its log id or its reason.

    Raises :class:`carelog.sources.batches.AlreadyLoaded` if some workbooks were appended before.
    """
    files = workbooks.select(F.col("file_name").alias("source_file"))
    batch = f"workbooks-{batch_of(files)}"
    tables.refuse_finished(batch, files)
    judged = _append_activities(tables, workbook_rows(workbooks), batch)
    tables.finish(batch, files)
    return judged.select(F.col("source_file").alias("file_name"), "source_row", "log_id",
                         *ingest.ACTIVITY_COLUMNS, "reason")


# ---------------------------------------------------------------- patient documents

def write_documents(tables: BatchTables) -> None:
    """Replace the collection by documents of all patients, in their first version."""
    pages = documents.document_pages(tables.read("patients"), tables.read("activity_log"),
                                     tables.read("rooms"))
    tables.replace("patient_docs", pages.withColumn(VERSION, F.lit(0)))


def current_pages(tables: BatchTables) -> DataFrame:
    """The stored pages of every patient's document in its latest version.

    Only patients with new activities have later versions.  Those are few, so they are looked up
    beside the collection, which itself isn't shuffled.
    """
    docs = tables.read("patient_docs")
    later = (docs.where(F.col(VERSION) > 0).groupBy("patient_id")
             .agg(F.max(VERSION).alias("_latest")))
    return (docs.join(later, "patient_id", "left")
            .where(F.col("_latest").isNull() | (F.col("_latest") == F.col(VERSION)))
            .drop("_latest", VERSION))


def current_documents(tables: BatchTables) -> DataFrame:
    """One document per patient: the latest version, put together from its pages."""
    return documents.whole_documents(current_pages(tables))


def refresh_patient_documents(tables: BatchTables, sheet_rows: DataFrame) -> DataFrame:
    """Append a sheet batch to the activity log and to its patients' documents.

    Only documents of patients with new activities are built, from their rows of the log, and
    written as new versions that appear all at once.  Returns those patients with the numbers of
    new and of all activities.  A repeated batch changes nothing.
    """
    batch = f"documents-{batch_of(sheet_rows)}"
    if not tables.is_finished(batch, sheet_rows):
        _append_activities(tables, sheet_rows, batch)
        log = tables.read("activity_log")
        touched = tables.read("activity_log", only=batch).select("patient_id").distinct()
        pages = documents.document_pages(
            tables.read("patients").join(touched, "patient_id", "left_semi"),
            log.join(touched, "patient_id", "left_semi"), tables.read("rooms"))
        tables.write("patient_docs", pages.withColumn(VERSION, ingest.max_log_id(log)), batch)
        tables.finish(batch, sheet_rows)
    counts = (tables.read("activity_log", only=batch).groupBy("patient_id")
              .agg(F.count(F.lit(1)).alias("added_count")))
    sizes = (current_pages(tables).select("patient_id", F.size("activities.event_time").alias("n"))
             .groupBy("patient_id").agg(F.sum("n").alias("activity_count")))
    return counts.join(sizes, "patient_id").select("patient_id", "added_count", "activity_count")
