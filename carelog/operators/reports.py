"""Reports over the flat tables: registry counts, room use and busy days.

Room and day reports count distinct patients.  They aggregate the log first
and join the (small) catalog afterwards, so the join never sees log rows and
the hot keys of the log (a walk-in placeholder patient, the admission room) are
collapsed by map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelog.functions import age_band, fold_case_accents
from carelog.operators.spread import spread
from carelog.operators.topk import top_k

ROOM_KEYS = ("room_id", "room_name")


def _row_count() -> F.Column:
    return F.count(F.lit(1))


# ---------------------------------------------------------------- registry

def age_band_counts(patients: DataFrame, null_label: str | None = None) -> DataFrame:
    """Registry rows per age band; every row counts, repeated ones too.

    A null age is geriatric unless ``null_label`` names another band for it.
    """
    return (patients.groupBy(age_band("age", null_label=null_label).alias("age_band"))
            .agg(_row_count().alias("patient_count")))


AGE_BAND_COUNTS_SQL = """
SELECT CASE WHEN age < 18 THEN 'Pediátrico'
            WHEN age BETWEEN 18 AND 60 THEN 'Mediana edad'
            ELSE 'Geriátrico' END AS age_band,
       COUNT(*) AS patient_count
FROM patients GROUP BY 1
"""


def gender_counts(patients: DataFrame, collation: str | None = None) -> DataFrame:
    """Registry rows per gender label exactly as stored; null is a label.

    With ``collation`` (for example ``'UNICODE_CI_AI'``) labels are grouped
    under that collation instead, so case and accent variants count together.
    """
    label = F.col("gender") if collation is None else F.collate("gender", collation)
    return patients.groupBy(label.alias("gender")).agg(_row_count().alias("patient_count"))


GENDER_COUNTS_SQL = "SELECT gender, COUNT(*) AS patient_count FROM patients GROUP BY gender"


def gender_counts_folded(patients: DataFrame) -> DataFrame:
    """Registry rows per gender with case and accents ignored (white space kept).

    The labels are counted on the JVM first; only the distinct labels go
    through the Python folding function, then the counts are summed per key.
    """
    per_label = patients.groupBy("gender").agg(_row_count().alias("n"))
    return (per_label.select(fold_case_accents("gender").alias("gender_key"), "n")
            .groupBy("gender_key").agg(F.sum("n").cast("bigint").alias("patient_count")))


GENDER_COUNTS_FOLDED_SQL = """
SELECT strip_accents(lower(gender)) AS gender_key, COUNT(*) AS patient_count
FROM patients GROUP BY 1
"""


def age_band_by_gender(patients: DataFrame) -> DataFrame:
    """Registry rows per (age band, gender label)."""
    return (patients.groupBy(age_band("age").alias("age_band"), "gender")
            .agg(_row_count().alias("patient_count")))


AGE_BAND_BY_GENDER_SQL = """
SELECT CASE WHEN age < 18 THEN 'Pediátrico'
            WHEN age BETWEEN 18 AND 60 THEN 'Mediana edad'
            ELSE 'Geriátrico' END AS age_band,
       gender, COUNT(*) AS patient_count
FROM patients GROUP BY 1, 2
"""


def age_counts(patients: DataFrame) -> DataFrame:
    """Registry rows per age value; null is one value."""
    return patients.groupBy("age").agg(_row_count().alias("patient_count"))


def most_common_ages(patients: DataFrame, k: int = 5) -> DataFrame:
    """The k ages with the most registry rows; ties to the lower age, null last."""
    return top_k(age_counts(patients), "patient_count", k, True, ["age"])


MOST_COMMON_AGES_SQL = """
SELECT age, COUNT(*) AS patient_count FROM patients GROUP BY age
ORDER BY patient_count DESC, age ASC NULLS LAST LIMIT 5
"""


def least_common_ages(patients: DataFrame, k: int = 5) -> DataFrame:
    """The k ages that occur with the fewest registry rows; ties as above."""
    return top_k(age_counts(patients), "patient_count", k, False, ["age"])


LEAST_COMMON_AGES_SQL = """
SELECT age, COUNT(*) AS patient_count FROM patients GROUP BY age
ORDER BY patient_count ASC, age ASC NULLS LAST LIMIT 5
"""


# ---------------------------------------------------------------- rooms

def catalog_pairs(rooms: DataFrame) -> DataFrame:
    """The (room_id, room_name) pairs of the catalog.

    A catalog lists each row once, so its rows are already the distinct pairs
    and no de-duplicating shuffle is needed.
    """
    return rooms.select(*ROOM_KEYS)


def distinct_patients_by_room(activity_log: DataFrame) -> DataFrame:
    """(room_id, patient_count) over log rows with a room; nulls never count."""
    return (activity_log.where(F.col("room_id").isNotNull())
            .groupBy("room_id")
            .agg(F.countDistinct("patient_id").alias("patient_count")))


def patients_per_room(activity_log: DataFrame, rooms: DataFrame) -> DataFrame:
    """Distinct patients per catalogued room that has log rows.

    A room id listed twice with two names gives two rows with the same count;
    log rows of uncatalogued or null rooms drop out.
    """
    counts = distinct_patients_by_room(activity_log)
    return catalog_pairs(rooms).join(counts, "room_id", "inner").select(
        *ROOM_KEYS, "patient_count")


PATIENTS_PER_ROOM_SQL = """
SELECT r.room_id, r.room_name, COUNT(DISTINCT a.patient_id) AS patient_count
FROM activity_log a JOIN (SELECT DISTINCT room_id, room_name FROM rooms) r
  ON a.room_id = r.room_id
GROUP BY r.room_id, r.room_name
"""


def room_use(activity_log: DataFrame, rooms: DataFrame, include_unused: bool) -> DataFrame:
    if not include_unused:
        return patients_per_room(activity_log, rooms)
    counts = distinct_patients_by_room(activity_log)
    return (catalog_pairs(rooms).join(counts, "room_id", "left")
            .select(*ROOM_KEYS, F.coalesce("patient_count", F.lit(0)).alias("patient_count")))


def busiest_rooms(activity_log: DataFrame, rooms: DataFrame, k: int = 5,
                  include_unused: bool = False) -> DataFrame:
    """The k rooms with the most distinct patients."""
    return top_k(room_use(activity_log, rooms, include_unused), "patient_count", k, True,
                 ROOM_KEYS)


def quietest_rooms(activity_log: DataFrame, rooms: DataFrame, k: int = 5,
                   include_unused: bool = False) -> DataFrame:
    """The k rooms with the fewest distinct patients (unused rooms first when included)."""
    return top_k(room_use(activity_log, rooms, include_unused), "patient_count", k, False,
                 ROOM_KEYS)


BUSIEST_ROOMS_SQL = PATIENTS_PER_ROOM_SQL + """
ORDER BY patient_count DESC, room_id ASC NULLS LAST, room_name ASC NULLS LAST LIMIT 5
"""

QUIETEST_ROOMS_SQL = PATIENTS_PER_ROOM_SQL + """
ORDER BY patient_count ASC, room_id ASC NULLS LAST, room_name ASC NULLS LAST LIMIT 5
"""

_ROOM_USE_INCL_UNUSED_SQL = """
SELECT r.room_id, r.room_name, COUNT(DISTINCT a.patient_id) AS patient_count
FROM (SELECT DISTINCT room_id, room_name FROM rooms) r
LEFT JOIN activity_log a ON a.room_id = r.room_id
GROUP BY r.room_id, r.room_name
"""

BUSIEST_ROOMS_INCL_UNUSED_SQL = _ROOM_USE_INCL_UNUSED_SQL + """
ORDER BY patient_count DESC, room_id ASC NULLS LAST, room_name ASC NULLS LAST LIMIT 5
"""

QUIETEST_ROOMS_INCL_UNUSED_SQL = _ROOM_USE_INCL_UNUSED_SQL + """
ORDER BY patient_count ASC, room_id ASC NULLS LAST, room_name ASC NULLS LAST LIMIT 5
"""


# ---------------------------------------------------------------- days

def daily_patients(activity_log: DataFrame) -> DataFrame:
    """Distinct patients per calendar date of event_time; null times form one group."""
    return (activity_log.groupBy(F.to_date("event_time").alias("visit_date"))
            .agg(F.countDistinct("patient_id").alias("patient_count")))


def busiest_days(activity_log: DataFrame, k: int = 1) -> DataFrame:
    """The k dates with the most distinct patients; ties to the earlier date, null last."""
    return top_k(daily_patients(activity_log), "patient_count", k, True, ["visit_date"])


def busiest_day(activity_log: DataFrame) -> DataFrame:
    return busiest_days(activity_log, 1)


_DAILY_PATIENTS_SQL = """
SELECT CAST(event_time AS DATE) AS visit_date, COUNT(DISTINCT patient_id) AS patient_count
FROM activity_log GROUP BY 1
"""

BUSIEST_DAY_SQL = _DAILY_PATIENTS_SQL + """
ORDER BY patient_count DESC, visit_date ASC NULLS LAST LIMIT 1
"""

TOP_BUSY_DAYS_SQL = _DAILY_PATIENTS_SQL + """
ORDER BY patient_count DESC, visit_date ASC NULLS LAST LIMIT 10
"""


def monthly_patients(activity_log: DataFrame) -> DataFrame:
    """Distinct patients and activity rows per calendar month ('yyyy-MM')."""
    return (activity_log.where(F.col("event_time").isNotNull())
            .groupBy(F.date_format("event_time", "yyyy-MM").alias("month"))
            .agg(F.countDistinct("patient_id").alias("patient_count"),
                 _row_count().alias("activity_count")))


MONTHLY_PATIENTS_SQL = """
SELECT strftime(event_time, '%Y-%m') AS month, COUNT(DISTINCT patient_id) AS patient_count,
       COUNT(*) AS activity_count
FROM activity_log WHERE event_time IS NOT NULL GROUP BY 1
"""


def daily_patients_per_room(activity_log: DataFrame) -> DataFrame:
    """Distinct patients per (calendar date, room id); no catalog join."""
    return (activity_log.where(F.col("event_time").isNotNull() & F.col("room_id").isNotNull())
            .groupBy(F.to_date("event_time").alias("visit_date"), "room_id")
            .agg(F.countDistinct("patient_id").alias("patient_count")))


DAILY_PATIENTS_PER_ROOM_SQL = """
SELECT CAST(event_time AS DATE) AS visit_date, room_id,
       COUNT(DISTINCT patient_id) AS patient_count
FROM activity_log WHERE event_time IS NOT NULL AND room_id IS NOT NULL GROUP BY 1, 2
"""


def room_patients_by_age_band(activity_log: DataFrame, rooms: DataFrame,
                              patients: DataFrame) -> DataFrame:
    """Distinct registered patients per catalogued room and age band.

    The log is reduced to distinct (patient, room) visits before any join, so a
    patient with many rows (the walk-in placeholder) becomes a handful of rows.
    A patient whose registry rows fall in two bands counts in both.
    """
    visits = (activity_log.where(F.col("patient_id").isNotNull() & F.col("room_id").isNotNull())
              .select("patient_id", "room_id").dropDuplicates())
    room_ids = rooms.select("room_id")
    bands = patients.select("patient_id", age_band("age").alias("age_band")).dropDuplicates()
    return (visits.join(room_ids, "room_id", "left_semi")
            .join(bands, "patient_id", "inner")
            .groupBy("room_id", "age_band")
            .agg(F.count("patient_id").alias("patient_count")))


ROOM_PATIENTS_BY_AGE_BAND_SQL = """
SELECT a.room_id,
       CASE WHEN p.age < 18 THEN 'Pediátrico'
            WHEN p.age BETWEEN 18 AND 60 THEN 'Mediana edad'
            ELSE 'Geriátrico' END AS age_band,
       COUNT(DISTINCT a.patient_id) AS patient_count
FROM activity_log a
JOIN patients p ON a.patient_id = p.patient_id
WHERE a.room_id IN (SELECT room_id FROM rooms)
GROUP BY 1, 2
"""


def patient_activity_summary(activity_log: DataFrame) -> DataFrame:
    """Per patient id in the log: rows, distinct rooms and days, first and last time.

    Rows are added up per patient, room and day first, so distinct counts see few rows, also for a
    patient who holds a large part of the log.
    """
    dated = activity_log.where(F.col("patient_id").isNotNull()).select(
        "patient_id", "room_id", F.to_date("event_time").alias("day"), "event_time")
    visits = (spread(dated, "patient_id", "room_id", "day").groupBy("patient_id", "room_id", "day")
              .agg(_row_count().alias("rows"), F.min("event_time").alias("first_time"),
                   F.max("event_time").alias("last_time")))
    return (visits.groupBy("patient_id")
            .agg(F.sum("rows").alias("activity_count"),
                 F.countDistinct("room_id").alias("room_count"),
                 F.countDistinct("day").alias("day_count"),
                 F.min("first_time").alias("first_time"),
                 F.max("last_time").alias("last_time")))


PATIENT_ACTIVITY_SUMMARY_SQL = """
SELECT patient_id, COUNT(*) AS activity_count, COUNT(DISTINCT room_id) AS room_count,
       COUNT(DISTINCT CAST(event_time AS DATE)) AS day_count,
       MIN(event_time) AS first_time, MAX(event_time) AS last_time
FROM activity_log WHERE patient_id IS NOT NULL GROUP BY patient_id
"""


# ---------------------------------------------------------------- room status

def latest_room_status(room_status_log: DataFrame) -> DataFrame:
    """Each room's row with the greatest event_time, ties to the greatest log_id.

    A max over a (event_time, log_id, status) struct is an ordinary partial
    aggregate: each task keeps one candidate per room, whatever the arrival order.
    """
    latest = (room_status_log
              .where(F.col("room_id").isNotNull() & F.col("event_time").isNotNull())
              .groupBy("room_id")
              .agg(F.max(F.struct("event_time", "log_id", "status")).alias("s")))
    return latest.select("room_id", "s.event_time", "s.status", "s.log_id")


LATEST_ROOM_STATUS_SQL = """
SELECT room_id, event_time, status, log_id FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY room_id ORDER BY event_time DESC, log_id DESC) AS rn
  FROM room_status_log WHERE room_id IS NOT NULL AND event_time IS NOT NULL) t
WHERE rn = 1
"""


def room_status_counts(room_status_log: DataFrame) -> DataFrame:
    """Rows per (room_id, status) as stored; nulls are values."""
    return room_status_log.groupBy("room_id", "status").agg(_row_count().alias("status_count"))


ROOM_STATUS_COUNTS_SQL = """
SELECT room_id, status, COUNT(*) AS status_count FROM room_status_log GROUP BY 1, 2
"""
