"""Activity sheet rows to typed activity log rows.

Sheet rows arrive as text with their file name and sheet row number.  Parsing
is all column expressions; validation joins the batch to the distinct patient
and room ids once each; numbering continues after the highest stored log id in
(file, row) order without funnelling the batch through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelog.functions import integer_cell, trimmed, wall_clock_time
from carelog.session import shared_dir

ORIGIN = ("source_file", "source_row")
ACTIVITY_COLUMNS = ("patient_id", "room_id", "event_time", "activity")
MAX_ACTIVITY_LENGTH = 255
BLOCK_ROWS = 100_000

# Fault codes, in the order they are checked.
REASONS = ("bad_time", "bad_patient", "bad_room", "bad_activity", "unknown_patient",
           "unknown_room")


def normalize_timestamps(sheet_rows: DataFrame) -> DataFrame:
    """(source_file, source_row, raw, event_time) with the typed time parsed."""
    return sheet_rows.select(*ORIGIN, F.col("timestamp").alias("raw"),
                             wall_clock_time("timestamp").alias("event_time"))


def cast_integer_cells(sheet_rows: DataFrame) -> DataFrame:
    """(source_file, source_row, patient_id, room_id) from the typed id cells."""
    return sheet_rows.select(*ORIGIN, integer_cell("patient").alias("patient_id"),
                             integer_cell("room").alias("room_id"))


def parse_activity_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Typed activity rows, one per sheet row, keeping file and row of origin."""
    return sheet_rows.select(*ORIGIN,
                             integer_cell("patient").alias("patient_id"),
                             integer_cell("room").alias("room_id"),
                             wall_clock_time("timestamp").alias("event_time"),
                             F.col("activity"))


def flag_faults(parsed: DataFrame, patients: DataFrame, rooms: DataFrame) -> DataFrame:
    """Parsed rows with ``reason``: the first fault that applies, null when none.

    The registry and catalog are reduced to their distinct ids and joined with
    a presence flag; the planner broadcasts them when small and otherwise
    shuffles, splitting hot ids (the walk-in placeholder) through adaptive
    skew handling.
    """
    patient_ids = patients.select("patient_id").dropDuplicates().withColumn("_patient_known",
                                                                             F.lit(True))
    room_ids = rooms.select("room_id").dropDuplicates().withColumn("_room_known", F.lit(True))
    flagged = (parsed.join(patient_ids, "patient_id", "left")
               .join(room_ids, "room_id", "left"))
    text = F.col("activity")
    bad_activity = (text.isNull() | (F.length(trimmed(text)) == 0)
                    | (F.char_length(text) > MAX_ACTIVITY_LENGTH))
    reason = (F.when(F.col("event_time").isNull(), "bad_time")
              .when(F.col("patient_id").isNull(), "bad_patient")
              .when(F.col("room_id").isNull(), "bad_room")
              .when(bad_activity, "bad_activity")
              .when(F.col("_patient_known").isNull(), "unknown_patient")
              .when(F.col("_room_known").isNull(), "unknown_room"))
    return flagged.select(*ORIGIN, *ACTIVITY_COLUMNS, reason.alias("reason"))


def quarantine_activity_rows(sheet_rows: DataFrame, patients: DataFrame,
                             rooms: DataFrame) -> DataFrame:
    """(source_file, source_row, reason) for each sheet row that cannot be loaded."""
    flagged = flag_faults(parse_activity_sheets(sheet_rows), patients, rooms)
    return flagged.where(F.col("reason").isNotNull()).select(*ORIGIN, "reason")


def accepted_rows(sheet_rows: DataFrame, patients: DataFrame, rooms: DataFrame) -> DataFrame:
    flagged = flag_faults(parse_activity_sheets(sheet_rows), patients, rooms)
    return flagged.where(F.col("reason").isNull()).drop("reason")


def number_rows(accepted: DataFrame, start_after, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``log_id = start_after + n`` for the n-th row in (source_file, source_row) order.

    Files are cut into blocks of ``block_rows`` sheet rows.  Rows are numbered within their block,
    and each block is offset by the row counts of the blocks before it, a table with one row per
    block.  The ids are consecutive and depend neither on the blocks nor on how the input is split.
    ``accepted`` is read twice, so pass stored or cached rows where they are costly to derive.
    """
    blocks = accepted.withColumn("_block", F.floor(F.col("source_row") / block_rows))
    keys = ["source_file", "_block"]
    numbered = blocks.withColumn("_n", F.row_number().over(
        Window.partitionBy(*keys).orderBy("source_row")))
    before = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocks.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
               .select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    return (numbered.join(offsets, keys)
            .withColumn("log_id", (start_after + F.col("_offset") + F.col("_n")).cast("bigint"))
            .drop("_n", "_offset", "_block"))


def max_log_id(activity_log: DataFrame):
    """Scalar subquery: the greatest stored log id, 0 for an empty log."""
    return activity_log.select(F.coalesce(F.max("log_id"), F.lit(0)).cast("bigint")).scalar()


def assign_log_ids(sheet_rows: DataFrame, activity_log: DataFrame, patients: DataFrame,
                   rooms: DataFrame) -> DataFrame:
    """Accepted sheet rows numbered after the highest stored log id.

    Their origins are kept in the shared work folder first, so sheets are parsed once.
    """
    shared_dir(sheet_rows.sparkSession)
    origins = accepted_rows(sheet_rows, patients, rooms).select(*ORIGIN).checkpoint()
    numbered = number_rows(origins, max_log_id(activity_log))
    return numbered.select(*ORIGIN, "log_id")


def new_activity_rows(sheet_rows: DataFrame, activity_log: DataFrame, patients: DataFrame,
                      rooms: DataFrame) -> DataFrame:
    """The log rows a batch adds: (log_id, patient_id, room_id, event_time, activity)."""
    numbered = number_rows(accepted_rows(sheet_rows, patients, rooms), max_log_id(activity_log))
    return numbered.select("log_id", *ACTIVITY_COLUMNS)


def union_activity_batches(activity_log: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Stored rows as batch 1 and every parsed sheet row as batch 2, matched by name."""
    stored = activity_log.select(*ACTIVITY_COLUMNS).withColumn("batch", F.lit(1))
    new = parse_activity_sheets(sheet_rows).select(*ACTIVITY_COLUMNS).withColumn("batch", F.lit(2))
    return stored.unionByName(new, allowMissingColumns=True).select("batch", *ACTIVITY_COLUMNS)


def integer_sql(cell: str) -> str:
    """SQL for the 64-bit integer typed in a text cell."""
    return (rf"TRY_CAST(NULLIF(regexp_extract(regexp_replace({cell}, '^\s+|\s+$', '', 'g'), "
            r"'^(-?[0-9]+)(\.0+)?$', 1), '') AS BIGINT)")


CAST_INTEGER_CELLS_SQL = f"""
SELECT source_file, source_row, {integer_sql("patient")} AS patient_id,
       {integer_sql("room")} AS room_id
FROM activity_sheet_rows
"""


PARSED_SHEETS_SQL = r"""
WITH s AS (
  SELECT source_file, source_row, timestamp AS raw, patient, room, activity,
         regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS t
  FROM activity_sheet_rows),
f AS (
  SELECT *,
    regexp_replace(regexp_replace(regexp_replace(t, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', ''),
                                  'T', ' '), '(\.[0-9]{6})[0-9]+', '\1') AS iso,
    regexp_replace(t, '\s*([AaPp][Mm])$', ' \1') AS twelve
  FROM s),
parsed AS (
  SELECT source_file, source_row, raw, activity,
    TRY_CAST(NULLIF(regexp_extract(regexp_replace(patient, '^\s+|\s+$', '', 'g'),
                                   '^(-?[0-9]+)(\.0+)?$', 1), '') AS BIGINT) AS patient_id,
    TRY_CAST(NULLIF(regexp_extract(regexp_replace(room, '^\s+|\s+$', '', 'g'),
                                   '^(-?[0-9]+)(\.0+)?$', 1), '') AS BIGINT) AS room_id,
    CASE
      WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d')
      WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{1,2}:[0-9]{2}'
                                || '(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
        THEN coalesce(try_strptime(iso, '%Y-%m-%d %H:%M:%S.%f'),
                      try_strptime(iso, '%Y-%m-%d %H:%M:%S'), try_strptime(iso, '%Y-%m-%d %H:%M'))
      WHEN regexp_full_match(t, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
        THEN coalesce(try_strptime(t, '%Y/%m/%d %H:%M:%S'), try_strptime(t, '%Y/%m/%d %H:%M'))
      WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
        THEN CASE WHEN CAST(split_part(t, '/', 1) AS INTEGER) > 12
                  THEN coalesce(try_strptime(t, '%d/%m/%Y %H:%M:%S'),
                                try_strptime(t, '%d/%m/%Y %H:%M'))
                  ELSE coalesce(try_strptime(t, '%m/%d/%Y %H:%M:%S'),
                                try_strptime(t, '%m/%d/%Y %H:%M')) END
      WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?'
                                || '\s*[AaPp][Mm]')
        THEN coalesce(try_strptime(twelve, '%m/%d/%Y %I:%M:%S %p'),
                      try_strptime(twelve, '%m/%d/%Y %I:%M %p'))
      WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(t, '%m/%d/%Y')
    END AS event_time
  FROM f)
"""

NORMALIZE_TIMESTAMPS_SQL = PARSED_SHEETS_SQL + """
SELECT source_file, source_row, raw, event_time FROM parsed
"""

PARSE_ACTIVITY_SHEETS_SQL = PARSED_SHEETS_SQL + """
SELECT source_file, source_row, patient_id, room_id, event_time, activity FROM parsed
"""

def flagged_sheets_sql(patient_ids: str, room_ids: str) -> str:
    """Parsed sheet rows with their first fault, flagged against the given id queries."""
    return PARSED_SHEETS_SQL + rf""",
flagged AS (
  SELECT *, CASE
    WHEN event_time IS NULL THEN 'bad_time'
    WHEN patient_id IS NULL THEN 'bad_patient'
    WHEN room_id IS NULL THEN 'bad_room'
    WHEN activity IS NULL OR length(regexp_replace(activity, '^\s+|\s+$', '', 'g')) = 0
         OR length(activity) > 255 THEN 'bad_activity'
    WHEN patient_id NOT IN ({patient_ids}) THEN 'unknown_patient'
    WHEN room_id NOT IN ({room_ids}) THEN 'unknown_room' END AS reason
  FROM parsed),
numbered AS (
  SELECT *, (SELECT COALESCE(MAX(log_id), 0) FROM activity_log)
            + ROW_NUMBER() OVER (ORDER BY source_file, source_row) AS log_id
  FROM flagged WHERE reason IS NULL)
"""


_FLAGGED_SHEETS_SQL = flagged_sheets_sql(
    "SELECT patient_id FROM patients WHERE patient_id IS NOT NULL",
    "SELECT room_id FROM rooms WHERE room_id IS NOT NULL")

QUARANTINE_ACTIVITY_ROWS_SQL = _FLAGGED_SHEETS_SQL + """
SELECT source_file, source_row, reason FROM flagged WHERE reason IS NOT NULL
"""

ACCEPTED_ACTIVITY_ROWS_SQL = _FLAGGED_SHEETS_SQL + """
SELECT source_file, source_row, patient_id, room_id, event_time, activity FROM numbered
"""

ASSIGN_LOG_IDS_SQL = _FLAGGED_SHEETS_SQL + """
SELECT source_file, source_row, log_id FROM numbered
"""

NEW_ACTIVITY_ROWS_SQL = _FLAGGED_SHEETS_SQL + """
SELECT log_id, patient_id, room_id, event_time, activity FROM numbered
"""

UNION_ACTIVITY_BATCHES_SQL = PARSED_SHEETS_SQL + """
SELECT 1 AS batch, patient_id, room_id, event_time, activity FROM activity_log
UNION ALL
SELECT 2 AS batch, patient_id, room_id, event_time, activity FROM parsed
"""
