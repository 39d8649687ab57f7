"""Forecasts of the daily patients of each room.

A day is forecast by the mean of the same weekday in the twelve weeks before the forecast is made;
days without patients count as zero.  Forecasts are made twice: at the end of the log for the next
four weeks, and four weeks earlier, so that they can be held against what happened since.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AHEAD = 28
"""Days that are forecast each time."""
HISTORY = 84
"""Days that a forecast looks back; whole weeks, so that all weekdays count alike."""


def forecast_room_patients(activity_log: DataFrame) -> DataFrame:
    """Distinct patients per room and day, as counted and as forecast, without gaps.

    The last day of the log may be incomplete and is left out.  Rows without room or time are
    ignored.  ``patient_count`` is null for days to come; where nothing is known before a forecast,
    ``predicted`` is 0.  The log is reduced to one row per room and day first.
    """
    rows = activity_log.where("room_id IS NOT NULL AND event_time IS NOT NULL").select(
        "room_id", "patient_id", F.to_date("event_time").alias("visit_date"))
    last = F.date_add(rows.select(F.max("visit_date")).scalar(), -1)
    first = rows.select(F.min("visit_date")).scalar()
    daily = (rows.where(F.col("visit_date") <= last).groupBy("room_id", "visit_date")
             .agg(F.countDistinct("patient_id").alias("patient_count")))

    def known(until: Column) -> Column:
        within = F.col("visit_date").between(F.date_add(until, 1 - HISTORY), until)
        return F.coalesce(F.sum(F.when(within, F.col("patient_count"))), F.lit(0))

    weekdays = (daily.groupBy("room_id", F.weekday("visit_date").alias("weekday"))
                .agg(known(F.date_add(last, -AHEAD)).alias("earlier"), known(last).alias("latest")))
    days = (daily.select("room_id").distinct()
            .withColumn("visit_date", F.explode(F.sequence(F.date_add(last, 1 - AHEAD),
                                                           F.date_add(last, AHEAD))))
            .withColumn("weekday", F.weekday("visit_date"))
            .join(weekdays, ["room_id", "weekday"], "left")
            .join(daily, ["room_id", "visit_date"], "left"))
    to_come = F.col("visit_date") > last
    until = F.when(to_come, last).otherwise(F.date_add(last, -AHEAD))
    start = F.greatest(first, F.date_add(until, 1 - HISTORY))
    weeks_ahead = F.ceil(F.datediff("visit_date", until) / 7)
    weeks = F.floor(F.datediff("visit_date", start) / 7) - weeks_ahead + 1
    total = F.coalesce(F.when(to_come, F.col("latest")).otherwise(F.col("earlier")), F.lit(0))
    return days.select(
        "room_id", "visit_date",
        F.when(~to_come, F.coalesce("patient_count", F.lit(0))).alias("patient_count"),
        F.when(weeks > 0, total / weeks).otherwise(0.0).alias("predicted"))


FORECAST_ROOM_PATIENTS_SQL = """
WITH visits AS (
  SELECT room_id, patient_id, CAST(event_time AS DATE) AS day FROM activity_log
  WHERE room_id IS NOT NULL AND event_time IS NOT NULL),
span AS (SELECT MIN(day) AS first, MAX(day) - 1 AS last FROM visits),
every_day AS (
  SELECT room_id, CAST(unnest(generate_series(first, last + 28, INTERVAL 1 DAY)) AS DATE) AS day
  FROM span, (SELECT DISTINCT room_id FROM visits, span WHERE day <= last)),
counts AS (
  SELECT e.room_id, e.day, COUNT(DISTINCT v.patient_id) AS n
  FROM every_day e LEFT JOIN visits v ON v.room_id = e.room_id AND v.day = e.day
  GROUP BY ALL),
wanted AS (
  SELECT room_id, day, last, CASE WHEN day > last THEN last ELSE last - 28 END AS until
  FROM span, (SELECT DISTINCT room_id FROM every_day),
    (SELECT CAST(unnest(generate_series(last - 27, last + 28, INTERVAL 1 DAY)) AS DATE) AS day
     FROM span))
SELECT w.room_id, w.day AS visit_date,
  CASE WHEN w.day <= ANY_VALUE(w.last) THEN COALESCE(MAX(c.n) FILTER (c.day = w.day), 0) END
    AS patient_count,
  COALESCE(AVG(c.n) FILTER (c.day <= w.until AND c.day > w.until - 84
                            AND dayofweek(c.day) = dayofweek(w.day)), 0) AS predicted
FROM wanted w LEFT JOIN counts c ON c.room_id = w.room_id
GROUP BY w.room_id, w.day
"""
