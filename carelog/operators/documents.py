"""Nested documents: build them from the flat tables, flatten them, report on them.

A patient document embeds its activities (each with its room); a room document
embeds its status changes.  Reports over patient documents never join: the room
and the time travel inside each element.  Because a document's patient_id is
its key, per-document ``array_distinct`` followed by a plain count gives exact
distinct-patient counts with one partial-aggregated shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelog import schemas
from carelog.operators import reports
from carelog.operators.topk import top_k

UNKNOWN_ROOM = "Desconocida"
PAGE_LOG_IDS = 1_000_000
"""Log ids that a page of a patient document spans, and so the most activities it can hold."""


# ---------------------------------------------------------------- building

def room_names(rooms: DataFrame) -> DataFrame:
    """One name per catalogued room id (the least of its listed names)."""
    return rooms.groupBy("room_id").agg(F.min("room_name").alias("room_name"),
                                        F.lit(True).alias("_known"))


def enrich_room_names(activity_log: DataFrame, rooms: DataFrame,
                      default: str = UNKNOWN_ROOM) -> DataFrame:
    """Every log row with its room name; ``default`` for null or uncatalogued rooms.

    The catalog side is reduced to one row per room id, so no log row is
    dropped or repeated.  That side is bounded by the catalog, and the planner
    broadcasts it when its estimated size is under the broadcast threshold
    (a sort-merge join with skew splitting otherwise).
    """
    names = room_names(rooms)
    joined = activity_log.join(names, "room_id", "left")
    return joined.select(
        *[c for c in activity_log.columns],
        F.when(F.col("_known"), F.col("room_name")).otherwise(F.lit(default)).alias("room_name"))


ENRICH_ROOM_NAMES_SQL = """
SELECT a.log_id, a.patient_id, a.room_id, a.event_time, a.activity,
       CASE WHEN r.room_id IS NULL THEN 'Desconocida' ELSE r.room_name END AS room_name
FROM activity_log a
LEFT JOIN (SELECT room_id, MIN(room_name) AS room_name FROM rooms GROUP BY room_id) r
  ON a.room_id = r.room_id
"""


def _empty(element: T.DataType) -> F.Column:
    return F.array().cast(T.ArrayType(element))


def one_row_per(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row per key: the least of its rows by the given columns, nulls first."""
    least = df.groupBy(key).agg(F.min(F.struct(*columns)).alias("_least"))
    return least.select(key, "_least.*")


def document_pages(patients: DataFrame, activity_log: DataFrame, rooms: DataFrame) -> DataFrame:
    """The patient documents cut into pages, each small enough for a task.

    A page holds a patient's activities from one stretch of ``PAGE_LOG_IDS`` log ids, in order of
    log_id and each with its room, next to the patient's age and gender.  A patient without activity
    has one empty page.  Where registry rows of one id differ, the document takes age and gender
    from the least of them, nulls first.
    """
    registry = one_row_per(patients, "patient_id", "age", "gender")
    page = F.coalesce(F.expr(f"log_id div {PAGE_LOG_IDS}"), F.lit(0)).alias("page")
    seen = activity_log.where(F.col("patient_id").isNotNull())
    element = F.struct(
        F.col("log_id"),
        F.col("event_time"),
        F.col("activity"),
        F.struct(F.col("room_id"), F.col("room_name")).alias("room"))
    embedded = enrich_room_names(seen, rooms).select("patient_id", page,
                                                     element.alias("_activity"))
    # Each page's owner joins its activities as one more row, so no patient meets in one task.
    owners = registry.join(seen.select("patient_id", page).distinct(), "patient_id", "left").select(
        "patient_id", F.coalesce("page", F.lit(0)).alias("page"),
        F.struct("age", "gender").alias("_owner"))
    pages = (owners.unionByName(embedded, allowMissingColumns=True).groupBy("patient_id", "page")
             .agg(F.max("_owner").alias("_owner"),
                  F.array_sort(F.collect_list("_activity")).alias("_sorted")))
    activities = F.transform(F.col("_sorted"), lambda e: e.dropFields("log_id"))
    return pages.where(F.col("_owner").isNotNull()).select(
        "patient_id", "_owner.age", "_owner.gender", "page", activities.alias("activities"))


def _join_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents from pages that come in order: neighbouring lists become one without a copy."""
    held = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        last = _document_ends(rows)[-2:][0]
        if last:
            yield _documents(rows.slice(0, last))
        held = rows.slice(last)  # the next batch may go on with this document
    if held is not None:
        yield _documents(held)


def _document_ends(pages: pa.RecordBatch) -> list[int]:
    """0, and the number of pages up to the end of each document."""
    return [0, *pc.run_end_encode(pages["patient_id"]).run_ends.to_pylist()]


def _documents(pages: pa.RecordBatch) -> pa.RecordBatch:
    ends = _document_ends(pages)
    activities = pages["activities"]
    whole = pa.ListArray.from_arrays(activities.offsets.take(pa.array(ends)), activities.values,
                                     type=activities.type)
    owners = pages.select(["patient_id", "age", "gender"]).take(pa.array(ends[:-1]))
    return pa.record_batch([*owners.columns, whole], names=schemas.PATIENT_DOCS.names)


def whole_documents(pages: DataFrame) -> DataFrame:
    """One row per document, its pages put together in order.

    Only this step holds all of a patient's activities in one row.  They are joined as Arrow
    columns, which takes far less memory than collecting them again.
    """
    in_order = pages.repartition("patient_id").sortWithinPartitions("patient_id", "page")
    return (in_order.select(*schemas.PATIENT_DOCS.names)
            .mapInArrow(_join_pages, schemas.PATIENT_DOCS))


def nest_patient_activities(patients: DataFrame, activity_log: DataFrame,
                            rooms: DataFrame) -> DataFrame:
    """One document per registered patient, activities ordered by log_id.

    A patient without activity gets an empty array.  A document holds all of one patient's
    activities, so its size grows with that patient's history; jobs that don't need it in one row
    use its pages.
    """
    return whole_documents(document_pages(patients, activity_log, rooms))


def nest_room_statuses(rooms: DataFrame, room_status_log: DataFrame) -> DataFrame:
    """One document per catalogued room, status changes ordered by log_id.

    A room listed with several names takes the least of them, null first.
    """
    element = F.struct("log_id", "event_time", "status")
    grouped = (room_status_log.where(F.col("room_id").isNotNull())
               .groupBy("room_id")
               .agg(F.array_sort(F.collect_list(element)).alias("_sorted")))
    statuses = F.transform(F.col("_sorted"), lambda e: e.dropFields("log_id"))
    docs = one_row_per(rooms, "room_id", "room_name").join(
        grouped.select("room_id", statuses.alias("statuses")), "room_id", "left")
    return docs.select("room_id", "room_name",
                       F.coalesce("statuses", _empty(schemas.EMBEDDED_STATUS)).alias("statuses"))


# ---------------------------------------------------------------- flattening

def unnest_activities(patient_docs: DataFrame) -> DataFrame:
    """One row per array element, with its 0-based position; empty arrays give nothing."""
    return (patient_docs.select("patient_id", F.posexplode("activities").alias("position", "a"))
            .select("patient_id", "position",
                    F.col("a.event_time").alias("event_time"),
                    F.col("a.activity").alias("activity"),
                    F.col("a.room.room_id").alias("room_id"),
                    F.col("a.room.room_name").alias("room_name")))


UNNEST_ACTIVITIES_SQL = """
SELECT patient_id, CAST(pos - 1 AS INTEGER) AS position,
       activities[pos].event_time AS event_time, activities[pos].activity AS activity,
       activities[pos].room.room_id AS room_id, activities[pos].room.room_name AS room_name
FROM patient_docs, range(1, len(activities) + 1) AS t(pos)
"""


def document_activity_summary(patient_docs: DataFrame) -> DataFrame:
    """Per document: activities, distinct rooms and days, first and last time.

    Computed inside each row with array functions: no shuffle.  Only the
    element fields used (times and room ids) are read from the array.
    """
    times = F.col("activities.event_time")
    room_ids = F.filter(F.col("activities.room.room_id"), lambda x: x.isNotNull())
    days = F.filter(F.transform(times, lambda t: F.to_date(t)), lambda x: x.isNotNull())
    return patient_docs.select(
        "patient_id",
        F.size(times).alias("activity_count"),
        F.size(F.array_distinct(room_ids)).cast("bigint").alias("room_count"),
        F.size(F.array_distinct(days)).cast("bigint").alias("day_count"),
        F.array_min(times).alias("first_time"),
        F.array_max(times).alias("last_time"))


DOCUMENT_ACTIVITY_SUMMARY_SQL = """
SELECT d.patient_id, CAST(len(d.activities) AS INTEGER) AS activity_count,
       COALESCE(s.room_count, 0) AS room_count, COALESCE(s.day_count, 0) AS day_count,
       s.first_time, s.last_time
FROM patient_docs d LEFT JOIN (
  SELECT patient_id, COUNT(DISTINCT a.room.room_id) AS room_count,
         COUNT(DISTINCT CAST(a.event_time AS DATE)) AS day_count,
         MIN(a.event_time) AS first_time, MAX(a.event_time) AS last_time
  FROM (SELECT patient_id, unnest(activities) AS a FROM patient_docs) u
  GROUP BY patient_id) s ON d.patient_id = s.patient_id
"""


# ---------------------------------------------------------------- reports

def nested_age_band_counts(patient_docs: DataFrame) -> DataFrame:
    return reports.age_band_counts(patient_docs.select("age"))


def nested_gender_counts(patient_docs: DataFrame) -> DataFrame:
    return reports.gender_counts(patient_docs.select("gender"))


def nested_most_common_ages(patient_docs: DataFrame, k: int = 5) -> DataFrame:
    return reports.most_common_ages(patient_docs.select("age"), k)


def nested_least_common_ages(patient_docs: DataFrame, k: int = 5) -> DataFrame:
    return reports.least_common_ages(patient_docs.select("age"), k)


NESTED_AGE_BAND_COUNTS_SQL = reports.AGE_BAND_COUNTS_SQL.replace("FROM patients", "FROM patient_docs")
NESTED_GENDER_COUNTS_SQL = reports.GENDER_COUNTS_SQL.replace("FROM patients", "FROM patient_docs")
NESTED_MOST_COMMON_AGES_SQL = reports.MOST_COMMON_AGES_SQL.replace(
    "FROM patients", "FROM patient_docs")
NESTED_LEAST_COMMON_AGES_SQL = reports.LEAST_COMMON_AGES_SQL.replace(
    "FROM patients", "FROM patient_docs")


def nested_patients_per_room(patient_docs: DataFrame) -> DataFrame:
    """Distinct documents per embedded room id (null is a group), largest first.

    Each document marks one entry per room id, so adding up the marks counts
    documents in a single shuffle, also where a document spells a room's name
    in several ways.  Extracting the field from the array (``activities.room``)
    lets the scan read only the room.
    """
    per_doc = patient_docs.select(
        F.sort_array(F.array_distinct("activities.room")).alias("rooms"))
    marked = F.transform("rooms", lambda room, i: F.struct(
        room["room_id"].alias("room_id"), room["room_name"].alias("room_name"),
        ((i == 0) | ~F.get("rooms", i - 1)["room_id"].eqNullSafe(room["room_id"]))
        .cast("bigint").alias("is_first")))
    counts = (per_doc.select(F.inline(marked)).groupBy("room_id")
              .agg(F.min("room_name").alias("room_name"),
                   F.sum("is_first").alias("patient_count")))
    return counts.orderBy(F.desc("patient_count"), F.asc_nulls_last("room_id"))


_NESTED_ROOM_USE_SQL = """
SELECT a.room.room_id AS room_id, MIN(a.room.room_name) AS room_name,
       COUNT(DISTINCT patient_id) AS patient_count
FROM (SELECT patient_id, unnest(activities) AS a FROM patient_docs) u
GROUP BY 1
"""

NESTED_PATIENTS_PER_ROOM_SQL = _NESTED_ROOM_USE_SQL + """
ORDER BY patient_count DESC, room_id ASC NULLS LAST
"""


def nested_busiest_rooms(patient_docs: DataFrame, k: int = 5) -> DataFrame:
    return top_k(nested_patients_per_room(patient_docs), "patient_count", k, True, ["room_id"])


def nested_quietest_rooms(patient_docs: DataFrame, k: int = 5) -> DataFrame:
    return top_k(nested_patients_per_room(patient_docs), "patient_count", k, False, ["room_id"])


NESTED_BUSIEST_ROOMS_SQL = _NESTED_ROOM_USE_SQL + """
ORDER BY patient_count DESC, room_id ASC NULLS LAST LIMIT 5
"""

NESTED_QUIETEST_ROOMS_SQL = _NESTED_ROOM_USE_SQL + """
ORDER BY patient_count ASC, room_id ASC NULLS LAST LIMIT 5
"""


def nested_daily_patients(patient_docs: DataFrame) -> DataFrame:
    """Documents with activity per 'yyyy-MM-dd' day; null times form one group."""
    days = F.array_distinct(
        F.transform(F.col("activities.event_time"), lambda t: F.date_format(t, "yyyy-MM-dd")))
    return (patient_docs.select(F.explode(days).alias("visit_date"))
            .groupBy("visit_date").agg(F.count(F.lit(1)).alias("patient_count")))


def nested_busiest_day(patient_docs: DataFrame, k: int = 1) -> DataFrame:
    return top_k(nested_daily_patients(patient_docs), "patient_count", k, True, ["visit_date"])


NESTED_BUSIEST_DAY_SQL = """
SELECT strftime(a.event_time, '%Y-%m-%d') AS visit_date, COUNT(DISTINCT patient_id) AS patient_count
FROM (SELECT patient_id, unnest(activities) AS a FROM patient_docs) u
GROUP BY 1 ORDER BY patient_count DESC, visit_date ASC NULLS LAST LIMIT 1
"""


NEST_PATIENT_ACTIVITIES_SQL = """
WITH names AS (SELECT room_id, MIN(room_name) AS room_name FROM rooms GROUP BY room_id),
acts AS (
  SELECT a.patient_id,
         list(struct_pack(event_time := a.event_time, activity := a.activity,
                          room := struct_pack(room_id := a.room_id,
                                              room_name := CASE WHEN n.room_id IS NULL
                                                  THEN 'Desconocida' ELSE n.room_name END))
              ORDER BY a.log_id) AS activities
  FROM activity_log a LEFT JOIN names n ON a.room_id = n.room_id
  WHERE a.patient_id IS NOT NULL GROUP BY a.patient_id)
SELECT p.patient_id, p.age, p.gender, COALESCE(acts.activities, []) AS activities
FROM (SELECT patient_id, age, gender FROM patients QUALIFY ROW_NUMBER() OVER (
        PARTITION BY patient_id ORDER BY age NULLS FIRST, gender NULLS FIRST) = 1) p
LEFT JOIN acts ON p.patient_id = acts.patient_id
"""

NEST_ROOM_STATUSES_SQL = """
WITH s AS (
  SELECT room_id, list(struct_pack(event_time := event_time, status := status)
                       ORDER BY log_id) AS statuses
  FROM room_status_log WHERE room_id IS NOT NULL GROUP BY room_id)
SELECT r.room_id, r.room_name, COALESCE(s.statuses, []) AS statuses
FROM (SELECT room_id, room_name FROM rooms QUALIFY ROW_NUMBER() OVER (
        PARTITION BY room_id ORDER BY room_name NULLS FIRST) = 1) r
LEFT JOIN s ON r.room_id = s.room_id
"""


def rooms_by_weekday(patient_docs: DataFrame) -> DataFrame:
    """Distinct documents per embedded room id and ISO weekday (1 = Monday ... 7 = Sunday).

    Each document contributes each of its (room, weekday) pairs once, so the
    count is a count of documents; null room ids and null times form their own
    groups.  Only the room ids and times are read from the array.
    """
    pairs = F.arrays_zip(F.col("activities.room.room_id").alias("room_id"),
                         F.col("activities.event_time").alias("event_time"))
    visits = F.array_distinct(F.transform(pairs, lambda p: F.struct(
        p["room_id"].alias("room_id"), (F.weekday(p["event_time"]) + 1).alias("weekday"))))
    return (patient_docs.select(F.explode(visits).alias("v"))
            .groupBy(F.col("v.room_id").alias("room_id"), F.col("v.weekday").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("patient_count")))


ROOMS_BY_WEEKDAY_SQL = """
SELECT a.room.room_id AS room_id, CAST(isodow(a.event_time) AS INTEGER) AS weekday,
       COUNT(DISTINCT patient_id) AS patient_count
FROM (SELECT patient_id, unnest(activities) AS a FROM patient_docs) u
GROUP BY 1, 2
"""
