"""Approximate distinct-patient reports from HyperLogLog sketches.

``hll_sketch_agg`` keeps a bounded sketch per group (at most 2^lg_k four-bit
registers) and merges the sketches map-side, so a group costs the same memory
whatever its size and the whole report is one partial aggregation; no
(group, patient) pairs are shuffled.  While a group is small the sketch holds
its hashed values themselves, so small counts are exact; with lg_k = 14 the
relative standard error of large counts is about 0.8%, far inside 5%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelog.operators import reports
from carelog.operators.topk import top_k

LG_K = 14


def _approx_patients(lg_k: int) -> F.Column:
    sketch = F.hll_sketch_agg("patient_id", lg_k)
    return F.hll_sketch_estimate(sketch).cast("bigint").alias("patient_count")


def approx_patients_per_room(activity_log: DataFrame, rooms: DataFrame,
                             lg_k: int = LG_K) -> DataFrame:
    """Rows of patients_per_room with an approximate distinct count."""
    counts = (activity_log.where(F.col("room_id").isNotNull())
              .groupBy("room_id").agg(_approx_patients(lg_k)))
    return reports.catalog_pairs(rooms).join(counts, "room_id", "inner").select(
        *reports.ROOM_KEYS, "patient_count")


def approx_daily_patients(activity_log: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Approximate distinct patients per calendar date; null times are ignored."""
    return (activity_log.where(F.col("event_time").isNotNull())
            .groupBy(F.to_date("event_time").alias("visit_date")).agg(_approx_patients(lg_k)))


def approx_busiest_day(activity_log: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """The date with the highest approximate count, with that count."""
    return top_k(approx_daily_patients(activity_log, lg_k), "patient_count", 1, True,
                 ["visit_date"])
