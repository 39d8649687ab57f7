"""Patient visits: a patient's activity split where the gap between rows is long.

Rows of a patient ordered by (event_time, log_id) form one visit until the gap
to the previous row exceeds ``gap_minutes``.  Gaps and visit numbers are found
in blocks of time (:mod:`carelog.operators.sequences`), so the walk-in
placeholder's rows, a tenth of the log, never sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelog.operators.sequences import latest_before, running_total

GAP_MINUTES = 120
BLOCK_SECONDS = 86400


def patient_visits(activity_log: DataFrame, gap_minutes: int = GAP_MINUTES,
                   block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """(patient_id, visit_number, visit_start, visit_end, activity_count, room_count)."""
    rows = (activity_log.where("patient_id IS NOT NULL AND event_time IS NOT NULL")
            .select("patient_id", "room_id", "event_time", "log_id"))
    order = ["event_time", "log_id"]
    seen = latest_before(rows, ["patient_id"], order, F.col("event_time"), "_previous",
                         block_seconds)
    gap = F.timestamp_diff("MICROSECOND", F.col("_previous"), F.col("event_time"))
    starts = seen.withColumn("_starts", F.when(gap <= gap_minutes * 60_000_000, 0).otherwise(1))
    numbered = running_total(starts, ["patient_id"], order, "_starts", "visit_number",
                             block_seconds)
    return (numbered.groupBy("patient_id", "visit_number")
            .agg(F.min("event_time").alias("visit_start"), F.max("event_time").alias("visit_end"),
                 F.count(F.lit(1)).alias("activity_count"),
                 F.countDistinct("room_id").alias("room_count")))


PATIENT_VISITS_SQL = """
WITH r AS (
  SELECT patient_id, room_id, event_time, log_id,
         LAG(event_time) OVER (PARTITION BY patient_id ORDER BY event_time, log_id) AS prev
  FROM activity_log WHERE patient_id IS NOT NULL AND event_time IS NOT NULL),
s AS (
  SELECT *, CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 7200000000
                 THEN 1 ELSE 0 END AS start
  FROM r),
v AS (
  SELECT *, CAST(SUM(start) OVER (PARTITION BY patient_id ORDER BY event_time, log_id
                                  ROWS UNBOUNDED PRECEDING) AS BIGINT) AS visit_number
  FROM s)
SELECT patient_id, visit_number, MIN(event_time) AS visit_start, MAX(event_time) AS visit_end,
       COUNT(*) AS activity_count, COUNT(DISTINCT room_id) AS room_count
FROM v GROUP BY patient_id, visit_number
"""
