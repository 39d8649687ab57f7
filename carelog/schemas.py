"""Declared schemas and constraints of the clinic tables.

The flat tables follow the strict relational model: a key per table, three
references from the logs to the catalogs, required columns and text length
limits.  The document collections nest the logs inside their parents.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
TEXT = T.StringType()
WALL_TIME = T.TimestampNTZType()

PATIENTS = T.StructType([
    T.StructField("patient_id", LONG),
    T.StructField("age", LONG),
    T.StructField("gender", TEXT),
])

ROOMS = T.StructType([
    T.StructField("room_id", LONG),
    T.StructField("room_name", TEXT),
])

ACTIVITY_LOG = T.StructType([
    T.StructField("log_id", LONG),
    T.StructField("patient_id", LONG),
    T.StructField("room_id", LONG),
    T.StructField("event_time", WALL_TIME),
    T.StructField("activity", TEXT),
])

ROOM_STATUS_LOG = T.StructType([
    T.StructField("log_id", LONG),
    T.StructField("room_id", LONG),
    T.StructField("event_time", WALL_TIME),
    T.StructField("status", TEXT),
])

ACTIVITY_SHEET_ROWS = T.StructType([
    T.StructField("source_file", TEXT),
    T.StructField("source_row", LONG),
    T.StructField("timestamp", TEXT),
    T.StructField("patient", TEXT),
    T.StructField("room", TEXT),
    T.StructField("activity", TEXT),
])

PATIENT_SHEET_ROWS = T.StructType([
    T.StructField("source_file", TEXT),
    T.StructField("source_row", LONG),
    T.StructField("patient", TEXT),
    T.StructField("age", TEXT),
    T.StructField("gender", TEXT),
])

ROOM_SHEET_ROWS = T.StructType([
    T.StructField("source_file", TEXT),
    T.StructField("source_row", LONG),
    T.StructField("room", TEXT),
    T.StructField("name", TEXT),
])

STATUS_SHEET_ROWS = T.StructType([
    T.StructField("source_file", TEXT),
    T.StructField("source_row", LONG),
    T.StructField("timestamp", TEXT),
    T.StructField("room", TEXT),
    T.StructField("status", TEXT),
])

ACTIVITY_WORKBOOKS = T.StructType([
    T.StructField("file_name", TEXT),
    T.StructField("content", TEXT),
])

EMBEDDED_ROOM = T.StructType([
    T.StructField("room_id", LONG),
    T.StructField("room_name", TEXT),
])

EMBEDDED_ACTIVITY = T.StructType([
    T.StructField("event_time", WALL_TIME),
    T.StructField("activity", TEXT),
    T.StructField("room", EMBEDDED_ROOM),
])

PATIENT_DOCS = T.StructType([
    T.StructField("patient_id", LONG),
    T.StructField("age", LONG),
    T.StructField("gender", TEXT),
    T.StructField("activities", T.ArrayType(EMBEDDED_ACTIVITY)),
])

EMBEDDED_STATUS = T.StructType([
    T.StructField("event_time", WALL_TIME),
    T.StructField("status", TEXT),
])

ROOM_DOCS = T.StructType([
    T.StructField("room_id", LONG),
    T.StructField("room_name", TEXT),
    T.StructField("statuses", T.ArrayType(EMBEDDED_STATUS)),
])

LATENCY_SAMPLES = T.StructType([
    T.StructField("sample_id", LONG),
    T.StructField("query", TEXT),
    T.StructField("engine", TEXT),
    T.StructField("seconds", T.DoubleType()),
])

TABLES = {
    "patients": PATIENTS,
    "rooms": ROOMS,
    "activity_log": ACTIVITY_LOG,
    "room_status_log": ROOM_STATUS_LOG,
    "activity_sheet_rows": ACTIVITY_SHEET_ROWS,
    "activity_workbooks": ACTIVITY_WORKBOOKS,
    "patient_sheet_rows": PATIENT_SHEET_ROWS,
    "room_sheet_rows": ROOM_SHEET_ROWS,
    "status_sheet_rows": STATUS_SHEET_ROWS,
    "patient_docs": PATIENT_DOCS,
    "room_docs": ROOM_DOCS,
    "latency_samples": LATENCY_SAMPLES,
}

# The four flat tables, parents before the logs that refer to them.
FLAT_TABLES = ("patients", "rooms", "activity_log", "room_status_log")

# Primary keys of the keyed tables.
PRIMARY_KEYS = {
    "patients": "patient_id",
    "rooms": "room_id",
    "activity_log": "log_id",
    "room_status_log": "log_id",
    "patient_docs": "patient_id",
}

# References (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("activity_log", "patient_id", "patients", "patient_id"),
    ("activity_log", "room_id", "rooms", "room_id"),
    ("room_status_log", "room_id", "rooms", "room_id"),
)

# Columns the strict schema declares NOT NULL, besides the keys.
REQUIRED_COLUMNS = (
    ("patients", "age"),
    ("patients", "gender"),
    ("rooms", "room_name"),
    ("activity_log", "patient_id"),
    ("activity_log", "room_id"),
    ("activity_log", "event_time"),
    ("activity_log", "activity"),
    ("room_status_log", "room_id"),
    ("room_status_log", "event_time"),
    ("room_status_log", "status"),
)

# Declared text lengths, in Unicode code points.
MAX_LENGTHS = (
    ("patients", "gender", 20),
    ("rooms", "room_name", 100),
    ("activity_log", "activity", 255),
    ("room_status_log", "status", 100),
)

# Tables written by the load and report jobs.
QUARANTINE = T.StructType([
    T.StructField("source_file", TEXT),
    T.StructField("source_row", LONG),
    T.StructField("reason", TEXT),
])

# Rows that a load left out, as JSON, with their key and the reason.
REJECTED = T.StructType([
    T.StructField("table_name", TEXT),
    T.StructField("key_value", LONG),
    T.StructField("record", TEXT),
    T.StructField("reason", TEXT),
])

BENCHMARK_REPORT = T.StructType(
    [T.StructField("query", TEXT)]
    + [T.StructField(f"{engine}_{stat}", T.DoubleType())
       for engine in ("sql", "document") for stat in ("avg_s", "median_s", "p90_s")]
    + [T.StructField("faster_engine", TEXT), T.StructField("pct_faster", T.DoubleType())])

QUALITY_REPORT = T.StructType([
    T.StructField("check", TEXT),
    T.StructField("table_name", TEXT),
    T.StructField("column_name", TEXT),
    T.StructField("violation_count", LONG),
])

PATIENT_CHANGES = T.StructType(list(PATIENTS.fields) + [T.StructField("change", TEXT)])
