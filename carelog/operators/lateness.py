"""Late-loaded activity rows: rows whose time lies well before what was already loaded.

A row is late when its event_time is more than ``tolerance`` earlier than the
latest event_time among the rows loaded before it (smaller log_id).  That
running maximum over the whole log is computed without a single-partition
window: log ids are cut into fixed-size blocks, each block takes its running
maximum with a window over the block only (a bounded group), and each block is
offset by the maximum of all earlier blocks, a table with one row per block.
Choose ``block`` so that one block fits a task and the block table stays
small (one row per ``block`` log ids); the planner decides how to join it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 100_000


def late_activity_rows(activity_log: DataFrame, tolerance_hours: int = 24,
                       block: int = BLOCK) -> DataFrame:
    """(log_id, patient_id, room_id, event_time, loaded_after, hours_late) for late rows."""
    rows = activity_log.select("log_id", "patient_id", "room_id", "event_time").withColumn(
        "_block", F.floor(F.col("log_id") / block))
    within = Window.partitionBy("_block").orderBy("log_id").rowsBetween(
        Window.unboundedPreceding, -1)
    local = rows.withColumn("_prev_local", F.max("event_time").over(within))
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("_block").agg(F.max("event_time").alias("_block_max"))
              .select("_block", F.max("_block_max").over(earlier_blocks).alias("_prev_blocks")))
    latest_before = F.greatest("_prev_local", "_prev_blocks")
    lag_hours = (F.timestamp_diff("MICROSECOND", F.col("event_time"), latest_before)
                 / F.lit(3_600_000_000))
    return (local.join(blocks, "_block")
            .select("log_id", "patient_id", "room_id", "event_time",
                    latest_before.alias("loaded_after"), lag_hours.alias("hours_late"))
            .where(F.col("hours_late") > tolerance_hours))


def late_rows_per_room_month(activity_log: DataFrame, tolerance_hours: int = 24) -> DataFrame:
    """Late rows per room and event month, with the worst lateness in hours."""
    late = late_activity_rows(activity_log, tolerance_hours)
    return (late.groupBy("room_id", F.date_format("event_time", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("late_rows"), F.max("hours_late").alias("max_hours_late")))


LATE_ROWS_PER_ROOM_MONTH_SQL = """
WITH r AS (
  SELECT log_id, room_id, event_time,
         MAX(event_time) OVER (ORDER BY log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS loaded_after
  FROM activity_log),
l AS (
  SELECT room_id, event_time,
         (epoch_us(loaded_after) - epoch_us(event_time)) / 3600000000.0 AS hours_late
  FROM r WHERE (epoch_us(loaded_after) - epoch_us(event_time)) / 3600000000.0 > 24)
SELECT room_id, strftime(event_time, '%Y-%m') AS month, COUNT(*) AS late_rows,
       MAX(hours_late) AS max_hours_late
FROM l GROUP BY 1, 2
"""
