"""The clinic's questions answered from both data models, side by side.

Each model is read once for all its reports: every row gives the groups it belongs to, one per
report, and one aggregation counts them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelog.functions import AGE_BAND_LABELS, age_band
from carelog.operators.documents import document_pages
from carelog.operators.quality import dedupe_patient_registry


def _group(report: str, key: Column) -> Column:
    return F.struct(F.lit(report).alias("report"), key.cast("string").alias("group_key"))


def _registry_groups(bands: Column) -> list[Column]:
    return [_group("age_band", bands), _group("gender", F.col("gender")),
            _group("age", F.col("age"))]


def _per_group(groups: DataFrame, count: str) -> DataFrame:
    return groups.groupBy("report", "group_key").agg(F.count(F.lit(1)).alias(count))


def flat_counts(patients: DataFrame, activity_log: DataFrame, rooms: DataFrame) -> DataFrame:
    """Patients per report and group from the flat tables; ``patients`` has one row per id.

    The log counts every patient id, registered or not, but only rooms of the catalog.
    """
    registry = _per_group(
        patients.where("patient_id IS NOT NULL")
        .select(F.inline(F.array(*_registry_groups(age_band("age"))))), "flat_count")
    seen = F.array(_group("room", F.col("room_id")), _group("day", F.to_date("event_time")))
    visits = (activity_log.where("patient_id IS NOT NULL").select("patient_id", F.inline(seen))
              .distinct())
    listed = rooms.select(F.lit("room").alias("report"), F.col("room_id").cast("string")
                          .alias("group_key")).distinct()
    use = _per_group(visits, "flat_count")
    return (registry.union(use.where("report <> 'room'"))
            .union(use.join(listed, ["report", "group_key"], "left_semi")))


def document_counts(pages: DataFrame) -> DataFrame:
    """Patients per report and group from the documents alone, given page by page.

    A document counts once per group, so its rooms and days are made distinct inside each page and
    then across its pages.  A null age sorts below all numbers there, which makes it paediatric.
    """
    rooms = F.transform(F.array_distinct("activities.room.room_id"), lambda r: _group("room", r))
    days = F.array_distinct(F.transform("activities.event_time",
                                        lambda t: _group("day", F.to_date(t))))
    bands = age_band("age", null_label=AGE_BAND_LABELS[0])
    groups = F.concat(F.array(*_registry_groups(bands)), rooms, days)
    counted = pages.where("patient_id IS NOT NULL").select("patient_id", F.inline(groups)).distinct()
    return _per_group(counted, "document_count")


def compare_models(patients: DataFrame, activity_log: DataFrame, rooms: DataFrame) -> DataFrame:
    """Both models' patient counts by age band, gender, age, room and day; a missing side is 0.

    Both hold the registry's patients without conflicting rows.
    """
    registry, _ = dedupe_patient_registry(patients)
    flat = flat_counts(registry, activity_log, rooms)
    nested = document_counts(document_pages(registry, activity_log, rooms))
    return (flat.withColumn("document_count", F.lit(0).cast("long"))
            .unionByName(nested.withColumn("flat_count", F.lit(0).cast("long")))
            .groupBy("report", "group_key")
            .agg(F.sum("flat_count").alias("flat_count"),
                 F.sum("document_count").alias("document_count")))


COMPARE_MODELS_SQL = """
WITH p AS (
  SELECT patient_id, MIN(age) AS age, MIN(gender) AS gender
  FROM (SELECT DISTINCT patient_id, age, gender FROM patients) d
  GROUP BY patient_id HAVING COUNT(*) = 1),
own AS (SELECT a.* FROM activity_log a JOIN p ON a.patient_id = p.patient_id),
counts AS (
  SELECT 'age_band' AS report, CASE WHEN age < 18 THEN 'Pediátrico'
         WHEN age <= 60 THEN 'Mediana edad' ELSE 'Geriátrico' END AS group_key,
         COUNT(*) AS flat_count, 0 AS document_count FROM p GROUP BY 2
  UNION ALL
  SELECT 'age_band', CASE WHEN age IS NULL OR age < 18 THEN 'Pediátrico'
         WHEN age <= 60 THEN 'Mediana edad' ELSE 'Geriátrico' END, 0, COUNT(*) FROM p GROUP BY 2
  UNION ALL SELECT 'gender', gender, COUNT(*), COUNT(*) FROM p GROUP BY 2
  UNION ALL SELECT 'age', CAST(age AS VARCHAR), COUNT(*), COUNT(*) FROM p GROUP BY 2
  UNION ALL
  SELECT 'room', CAST(room_id AS VARCHAR), COUNT(DISTINCT patient_id), 0 FROM activity_log
  WHERE room_id IN (SELECT room_id FROM rooms) GROUP BY 2
  UNION ALL
  SELECT 'room', CAST(room_id AS VARCHAR), 0, COUNT(DISTINCT patient_id) FROM own GROUP BY 2
  UNION ALL
  SELECT 'day', CAST(CAST(event_time AS DATE) AS VARCHAR), COUNT(DISTINCT patient_id), 0
  FROM activity_log GROUP BY 2
  UNION ALL
  SELECT 'day', CAST(CAST(event_time AS DATE) AS VARCHAR), 0, COUNT(DISTINCT patient_id)
  FROM own GROUP BY 2)
SELECT report, group_key, CAST(SUM(flat_count) AS BIGINT) AS flat_count,
       CAST(SUM(document_count) AS BIGINT) AS document_count
FROM counts GROUP BY 1, 2 HAVING SUM(flat_count) + SUM(document_count) > 0
"""
