"""How patients move through the rooms, and what state the rooms are in meanwhile.

All of these look at neighbouring rows of a patient's day or of a room.  They use
:mod:`carelog.operators.sequences`, so neither the walk-in placeholder's day nor the admission room
ever sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelog.operators.quantiles import exact_quantiles
from carelog.operators.sequences import BLOCK_SECONDS, latest_before, running_total
from carelog.session import shared_dir

DAY = ["patient_id", "visit_date"]
IN_ORDER = ["event_time", "log_id"]


def activity_by_room_status(activity_log: DataFrame, room_status_log: DataFrame,
                            block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Activity rows and distinct patients per room and the status in force at that time.

    A status holds from its own time until the room's next one; of several at the same time the
    greatest ``log_id`` counts.  Activity before a room's first status has a null status, like one
    that was stored as null.  Rows without room or time are left out.
    """
    placed = "room_id IS NOT NULL AND event_time IS NOT NULL"
    changes = room_status_log.where(placed).select(
        "room_id", "event_time", F.lit(0).alias("is_activity"), "log_id",
        F.lit(None).cast("bigint").alias("patient_id"), F.struct("status").alias("change"))
    activity = activity_log.where(placed).select(
        "room_id", "event_time", F.lit(1).alias("is_activity"), "log_id", "patient_id",
        F.lit(None).cast(changes.schema["change"].dataType).alias("change"))
    known = latest_before(changes.union(activity), ["room_id"],
                          ["event_time", "is_activity", "log_id"], F.col("change"), "in_force",
                          block_seconds)
    return (known.where("is_activity = 1")
            .groupBy("room_id", F.col("in_force.status").alias("status"), "patient_id")
            .agg(F.count(F.lit(1)).alias("rows")).groupBy("room_id", "status")
            .agg(F.sum("rows").alias("activity_count"), F.count("patient_id").alias("patient_count")))


ACTIVITY_BY_ROOM_STATUS_SQL = """
WITH changes AS (
  SELECT room_id, event_time, status FROM room_status_log
  WHERE room_id IS NOT NULL AND event_time IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY room_id, event_time ORDER BY log_id DESC) = 1)
SELECT a.room_id, c.status, COUNT(*) AS activity_count, COUNT(DISTINCT patient_id) AS patient_count
FROM (SELECT * FROM activity_log WHERE room_id IS NOT NULL AND event_time IS NOT NULL) a
ASOF LEFT JOIN changes c ON a.room_id = c.room_id AND a.event_time >= c.event_time
GROUP BY 1, 2
"""


def room_changes(activity_log: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Rows at which a patient enters a room: the first of a day, and each after another room.

    ``from_room_id`` is the room before, null for the first row of a day.
    """
    rows = (activity_log.where("patient_id IS NOT NULL AND room_id IS NOT NULL "
                               "AND event_time IS NOT NULL")
            .select("patient_id", F.to_date("event_time").alias("visit_date"), "room_id",
                    "event_time", "log_id"))
    seen = latest_before(rows, DAY, IN_ORDER, F.col("room_id"), "from_room_id", block_seconds)
    return seen.where(~F.col("from_room_id").eqNullSafe(F.col("room_id")))


def patient_room_moves(activity_log: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Direct moves between two rooms on one day: how many, and by how many patients."""
    moves = room_changes(activity_log, block_seconds).where("from_room_id IS NOT NULL")
    rooms = ["from_room_id", F.col("room_id").alias("to_room_id")]
    return (moves.groupBy(*rooms, "patient_id").agg(F.count(F.lit(1)).alias("moves"))
            .groupBy("from_room_id", "to_room_id")
            .agg(F.sum("moves").alias("move_count"), F.count("patient_id").alias("patient_count")))


PATIENT_ROOM_MOVES_SQL = """
WITH r AS (
  SELECT patient_id, room_id, LAG(room_id) OVER (
           PARTITION BY patient_id, CAST(event_time AS DATE) ORDER BY event_time, log_id) AS prev
  FROM activity_log
  WHERE patient_id IS NOT NULL AND room_id IS NOT NULL AND event_time IS NOT NULL)
SELECT prev AS from_room_id, room_id AS to_room_id, COUNT(*) AS move_count,
       COUNT(DISTINCT patient_id) AS patient_count
FROM r WHERE prev <> room_id GROUP BY 1, 2
"""


def finished_stays(activity_log: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Stays that end with a move to another room: patient, room, start and end.

    The last stay of a day has no known end and is left out.
    """
    entered = room_changes(activity_log, block_seconds)
    stay = F.struct("room_id", F.col("event_time").alias("start"))
    left = latest_before(entered, DAY, IN_ORDER, stay, "stay", block_seconds)
    return left.where("stay IS NOT NULL").select("patient_id", "stay.*",
                                                 F.col("event_time").alias("end"))


def room_stay_times(activity_log: DataFrame) -> DataFrame:
    """Number of finished stays per room, with mean, median and 90th percentile in seconds.

    The counts per length are kept in the shared work folder, so the log is followed only once.
    """
    stays = finished_stays(activity_log).select(
        "room_id", F.timestamp_diff("MICROSECOND", F.col("start"), F.col("end")).alias("micros"))
    shared_dir(activity_log.sparkSession)
    counted = (stays.groupBy("room_id", "micros").agg(F.count(F.lit(1)).alias("stays"))
               .withColumn("seconds", F.col("micros") / 1e6).checkpoint())
    means = counted.groupBy("room_id").agg(
        F.sum("stays").alias("stay_count"),
        (F.sum(F.col("micros") * F.col("stays")) / F.sum("stays") / 1e6).alias("avg_s"))
    ranks = exact_quantiles(counted, ["room_id"], "seconds", [0.5, 0.9], ["median_s", "p90_s"],
                            weight="stays")
    return means.join(ranks.drop("n"), "room_id")


ROOM_STAY_TIMES_SQL = """
WITH r AS (
  SELECT patient_id, CAST(event_time AS DATE) AS day, room_id, event_time, log_id,
         LAG(room_id) OVER (PARTITION BY patient_id, CAST(event_time AS DATE)
                            ORDER BY event_time, log_id) AS prev
  FROM activity_log
  WHERE patient_id IS NOT NULL AND room_id IS NOT NULL AND event_time IS NOT NULL),
s AS (
  SELECT room_id, (epoch_us(LEAD(event_time) OVER (PARTITION BY patient_id, day
                                                   ORDER BY event_time, log_id))
                   - epoch_us(event_time)) / 1e6 AS seconds
  FROM r WHERE prev IS DISTINCT FROM room_id)
SELECT room_id, COUNT(*) AS stay_count, AVG(seconds) AS avg_s,
       quantile_cont(seconds, 0.5) AS median_s, quantile_cont(seconds, 0.9) AS p90_s
FROM s WHERE seconds IS NOT NULL GROUP BY room_id
"""


def peak_room_occupancy(activity_log: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """The most patients in a room at one moment of each day, and the first such moment.

    A patient is present from the first to the last row of a day, both included, in the room of the
    latest row so far.  Arrivals and departures are added up per moment before they are ordered.
    """
    entered = room_changes(activity_log, block_seconds)
    # Entering one room leaves the one before, so both changes come from the same row.
    both = F.array(F.struct("room_id", F.lit(1).alias("change")),
                   F.struct(F.col("from_room_id").alias("room_id"), F.lit(-1).alias("change")))
    moves = entered.select("visit_date", "event_time", F.inline(both)).where("room_id IS NOT NULL")
    # A patient's last moment still counts, so it ends just after it.
    last = (activity_log.where("patient_id IS NOT NULL AND room_id IS NOT NULL "
                               "AND event_time IS NOT NULL")
            .groupBy("patient_id", F.to_date("event_time").alias("visit_date"))
            .agg(F.max(F.struct("event_time", "log_id", "room_id")).alias("row"))
            .select("visit_date",
                    (F.col("row.event_time") + F.expr("INTERVAL '0.000001' SECOND")),
                    "row.room_id", F.lit(-1)))
    moments = (moves.union(last).groupBy("visit_date", "room_id", "event_time")
               .agg(F.sum("change").alias("change")))
    present = running_total(moments, ["visit_date", "room_id"], ["event_time"], "change",
                            "patients", block_seconds)
    first = F.struct("patients", (-F.timestamp_diff(
        "MICROSECOND", F.col("visit_date").cast("timestamp_ntz"), F.col("event_time")))
        .alias("earliness"), "event_time")
    return (present.groupBy("visit_date", "room_id").agg(F.max(first).alias("peak"))
            .where("peak.patients > 0")
            .select("visit_date", "room_id", F.col("peak.patients").alias("peak_patients"),
                    F.col("peak.event_time").alias("peak_time")))


PEAK_ROOM_OCCUPANCY_SQL = """
WITH a AS (
  SELECT patient_id, CAST(event_time AS DATE) AS day, room_id, event_time AS t, log_id
  FROM activity_log
  WHERE patient_id IS NOT NULL AND room_id IS NOT NULL AND event_time IS NOT NULL),
stays AS (
  SELECT day, room_id, t, LEAD(t) OVER (PARTITION BY patient_id, day ORDER BY t, log_id) AS until
  FROM a),
changes AS (
  SELECT day, room_id, t, 1 AS n FROM stays
  UNION ALL
  SELECT day, room_id, COALESCE(until, t + INTERVAL 1 MICROSECOND), -1 FROM stays),
present AS (
  SELECT day, room_id, t, SUM(SUM(n)) OVER (PARTITION BY day, room_id ORDER BY t) AS patients
  FROM changes GROUP BY day, room_id, t)
SELECT day AS visit_date, room_id, CAST(patients AS BIGINT) AS peak_patients, t AS peak_time
FROM present WHERE patients > 0
QUALIFY ROW_NUMBER() OVER (PARTITION BY day, room_id ORDER BY patients DESC, t) = 1
"""


def patient_return_cohorts(activity_log: DataFrame) -> DataFrame:
    """Patients by the month they were first seen and the months until they were active again."""
    month = F.year("event_time") * 12 + F.month("event_time") - 1
    active = (activity_log.where("patient_id IS NOT NULL AND event_time IS NOT NULL")
              .select("patient_id", month.alias("month")).distinct())
    first = active.groupBy("patient_id").agg(F.min("month").alias("first"))
    name = F.concat_ws("-", F.lpad(F.floor(F.col("first") / 12).cast("string"), 4, "0"),
                       F.lpad((F.col("first") % 12 + 1).cast("string"), 2, "0"))
    return (active.join(first, "patient_id")
            .groupBy("first", (F.col("month") - F.col("first")).cast("bigint").alias("months_later"))
            .agg(F.count(F.lit(1)).alias("patient_count"))
            .select(name.alias("first_month"), "months_later", "patient_count"))


PATIENT_RETURN_COHORTS_SQL = """
WITH m AS (
  SELECT DISTINCT patient_id, date_trunc('month', event_time) AS month FROM activity_log
  WHERE patient_id IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT patient_id, month, MIN(month) OVER (PARTITION BY patient_id) AS first FROM m)
SELECT strftime(first, '%Y-%m') AS first_month, datediff('month', first, month) AS months_later,
       COUNT(*) AS patient_count
FROM f GROUP BY 1, 2
"""
