"""Registry, catalog and room status sheets: typed rows, each with the first reason against it.

All cells arrive as text.  A reason is null for a row that can be loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelog.functions import integer_cell, trimmed, wall_clock_time
from carelog.operators.ingest import ORIGIN, PARSED_SHEETS_SQL, integer_sql

MAX_GENDER_LENGTH = 20
MAX_ROOM_NAME_LENGTH = 100
MAX_STATUS_LENGTH = 100


def unusable_text(column: str, longest: int) -> Column:
    """Whether a text is missing, blank, or longer than ``longest`` code points as it stands."""
    text = F.col(column)
    return text.isNull() | (F.length(trimmed(text)) == 0) | (F.char_length(text) > longest)


def _with_presence(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    ids = stored.select(key).distinct().withColumn("_stored", F.lit(True))
    return rows.join(ids, key, "left")


def flag_new_keys(typed: DataFrame, stored: DataFrame, key: str, values: Sequence[str],
                  fault: Column, noun: str) -> DataFrame:
    """Add ``reason``: the row's own fault, or why its key can't be added to the stored table.

    ``stored_`` keys are in the table already.  All rows of a ``conflicting_`` key are refused,
    since they disagree about its values.  Of equal rows the first by file and row is loaded and
    the others are ``repeated_``.  What a key's rows hold is found by one aggregation, so a key that
    fills a sheet is no burden.
    """
    flagged = _with_presence(typed.withColumn("_fault", fault), stored, key)
    held = F.struct(*values)
    keys = (flagged.where("_fault IS NULL").groupBy(key)
            .agg(F.min(held).alias("_least"), F.max(held).alias("_greatest"),
                 F.min(F.struct(*ORIGIN)).alias("_first")))
    reason = (F.when(F.col("_fault").isNotNull(), F.col("_fault"))
              .when(F.col("_stored"), f"stored_{noun}")
              .when(F.col("_least") != F.col("_greatest"), f"conflicting_{noun}")
              .when(F.col("_first") != F.struct(*ORIGIN), f"repeated_{noun}"))
    return flagged.join(keys, key, "left").select(*ORIGIN, key, *values, reason.alias("reason"))


def flag_patient_sheets(sheet_rows: DataFrame, patients: DataFrame) -> DataFrame:
    """Registry sheet rows: origin, ``patient_id``, ``age``, ``gender`` and ``reason``."""
    typed = sheet_rows.select(*ORIGIN, integer_cell("patient").alias("patient_id"),
                              integer_cell("age").alias("age"), "gender")
    fault = (F.when(F.col("patient_id").isNull(), "bad_patient")
             .when(F.col("age").isNull(), "bad_age")
             .when(unusable_text("gender", MAX_GENDER_LENGTH), "bad_gender"))
    return flag_new_keys(typed, patients, "patient_id", ["age", "gender"], fault, "patient")


def flag_room_sheets(sheet_rows: DataFrame, rooms: DataFrame) -> DataFrame:
    """Catalog sheet rows: origin, ``room_id``, ``room_name`` and ``reason``."""
    typed = sheet_rows.select(*ORIGIN, integer_cell("room").alias("room_id"),
                              F.col("name").alias("room_name"))
    fault = (F.when(F.col("room_id").isNull(), "bad_room")
             .when(unusable_text("room_name", MAX_ROOM_NAME_LENGTH), "bad_name"))
    return flag_new_keys(typed, rooms, "room_id", ["room_name"], fault, "room")


def flag_status_sheets(sheet_rows: DataFrame, rooms: DataFrame) -> DataFrame:
    """Room status sheet rows: origin, ``room_id``, ``event_time``, ``status`` and ``reason``.

    Rows pasted twice are no fault: the log keeps each.
    """
    typed = sheet_rows.select(*ORIGIN, integer_cell("room").alias("room_id"),
                              wall_clock_time("timestamp").alias("event_time"), "status")
    reason = (F.when(F.col("event_time").isNull(), "bad_time")
              .when(F.col("room_id").isNull(), "bad_room")
              .when(unusable_text("status", MAX_STATUS_LENGTH), "bad_status")
              .when(F.col("_stored").isNull(), "unknown_room"))
    return _with_presence(typed, rooms, "room_id").withColumn("reason", reason).drop("_stored")


def _blank_sql(column: str, longest: int) -> str:
    return (f"{column} IS NULL OR length({column}) > {longest} "
            rf"OR length(regexp_replace({column}, '^\s+|\s+$', '', 'g')) = 0")


def _new_keys_sql(typed: str, stored: str, key: str, values: str, fault: str, noun: str) -> str:
    """Typed sheet rows with their reasons, by windows over the rows without faults."""
    return f"""
WITH typed AS ({typed}),
faults AS (SELECT *, CASE {fault} END AS fault FROM typed),
placed AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY fault, {key}, {values}
                               ORDER BY source_file, source_row) AS place
  FROM faults),
disputed AS (
  SELECT {key} FROM (SELECT DISTINCT {key}, {values} FROM faults WHERE fault IS NULL)
  GROUP BY {key} HAVING COUNT(*) > 1)
SELECT source_file, source_row, {key}, {values}, CASE
  WHEN fault IS NOT NULL THEN fault
  WHEN {key} IN (SELECT {key} FROM {stored}) THEN 'stored_{noun}'
  WHEN {key} IN (SELECT {key} FROM disputed) THEN 'conflicting_{noun}'
  WHEN place > 1 THEN 'repeated_{noun}' END AS reason
FROM placed
"""


APPEND_PATIENT_SHEETS_SQL = _new_keys_sql(
    f"SELECT source_file, source_row, {integer_sql('patient')} AS patient_id, "
    f"{integer_sql('age')} AS age, gender FROM patient_sheet_rows",
    "patients", "patient_id", "age, gender",
    "WHEN patient_id IS NULL THEN 'bad_patient' WHEN age IS NULL THEN 'bad_age' "
    f"WHEN {_blank_sql('gender', MAX_GENDER_LENGTH)} THEN 'bad_gender'", "patient")

APPEND_ROOM_SHEETS_SQL = _new_keys_sql(
    f"SELECT source_file, source_row, {integer_sql('room')} AS room_id, name AS room_name "
    "FROM room_sheet_rows", "rooms", "room_id", "room_name",
    "WHEN room_id IS NULL THEN 'bad_room' "
    f"WHEN {_blank_sql('room_name', MAX_ROOM_NAME_LENGTH)} THEN 'bad_name'", "room")

APPEND_STATUS_SHEETS_SQL = PARSED_SHEETS_SQL.replace(
    "FROM activity_sheet_rows", "FROM (SELECT *, CAST(NULL AS VARCHAR) AS patient, "
    "status AS activity FROM status_sheet_rows)") + f""",
judged AS (
  SELECT source_file, source_row, room_id, event_time, activity AS status, CASE
    WHEN event_time IS NULL THEN 'bad_time'
    WHEN room_id IS NULL THEN 'bad_room'
    WHEN {_blank_sql('activity', MAX_STATUS_LENGTH)} THEN 'bad_status'
    WHEN room_id NOT IN (SELECT room_id FROM rooms) THEN 'unknown_room' END AS reason
  FROM parsed)
SELECT source_file, source_row, CASE WHEN reason IS NULL THEN
         (SELECT COALESCE(MAX(log_id), 0) FROM room_status_log) + ROW_NUMBER() OVER (
           PARTITION BY reason IS NULL ORDER BY source_file, source_row) END AS log_id,
       room_id, event_time, status, reason
FROM judged
"""
