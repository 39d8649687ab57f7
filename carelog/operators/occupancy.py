"""Room statuses hour by hour.

A status holds until the room's next change.  Changes are first reduced to the last one before
each full hour, so what is ordered per room is bounded by the hours covered, not by the size of
the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def full_hour(time: Column) -> Column:
    """The last full hour at or before a wall-clock time, in any session time zone."""
    past = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(time),
                              F.date_part(F.lit("SECOND"), time))
    return time - past


def room_occupancy_timeline(room_status_log: DataFrame) -> DataFrame:
    """The status in force per room and full hour, up to the latest time in the log.

    Rows without room or time are ignored; of changes at the same time the one with the greatest
    ``log_id`` counts.
    """
    hour = F.expr("INTERVAL '1' HOUR")
    changes = room_status_log.where("room_id IS NOT NULL AND event_time IS NOT NULL")
    last = changes.select(full_hour(F.max("event_time"))).scalar()
    before = full_hour(F.col("event_time"))
    per_hour = (changes.withColumn("hour", F.when(before == F.col("event_time"), before)
                                   .otherwise(before + hour))
                .groupBy("room_id", "hour")
                .agg(F.max_by("status", F.struct("event_time", "log_id")).alias("status"))
                .where(F.col("hour") <= last))
    following = F.lead("hour").over(Window.partitionBy("room_id").orderBy("hour"))
    return (per_hour.withColumn("until", F.coalesce(following - hour, last))
            .select("room_id", F.explode(F.sequence("hour", "until", hour)).alias("hour"),
                    "status"))


ROOM_OCCUPANCY_TIMELINE_SQL = """
WITH changes AS (
  SELECT room_id, event_time, status FROM room_status_log
  WHERE room_id IS NOT NULL AND event_time IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY room_id, event_time
                             ORDER BY log_id DESC NULLS LAST) = 1),
hours AS (
  SELECT room_id, unnest(generate_series(
    date_trunc('hour', MIN(event_time) + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND),
    (SELECT date_trunc('hour', MAX(event_time)) FROM changes), INTERVAL 1 HOUR)) AS hour
  FROM changes GROUP BY room_id)
SELECT h.room_id, h.hour, c.status
FROM hours h ASOF JOIN changes c ON h.room_id = c.room_id AND h.hour >= c.event_time
"""
