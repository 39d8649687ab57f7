"""Exact quantiles by distributed rank selection.

Spark's ``percentile`` merges a value-to-count map per group in one task, so a
group with many distinct values must fit in one task's memory.  Here a group is
never gathered:

1. values are counted per (group, value), map-side first;
2. the range of all values is cut into ``buckets`` ranges of about as many
   rows each, so no group has more than that share of all rows in a bucket; the
   split points come from one sketch, a short list that a first job returns;
3. running totals over a group's buckets (at most ``buckets`` rows) tell which
   bucket holds each wanted rank;
4. only the values of those buckets are ordered, and the ranks picked from
   them.  Linear interpolation between the two neighbours gives the quantile
   (position ``1 + q (n - 1)``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256
SKETCH_ACCURACY = 2000


def _splits_below(column: str, splits: list, skipped: int = 0) -> str:
    """SQL for how many of the sorted split points lie below the number, by halving the list.

    One text is much faster to hand over than a column expression per split point.
    """
    if not splits:
        return str(skipped)
    middle = len(splits) // 2
    point = f"{splits[middle]!r}D" if isinstance(splits[middle], float) else splits[middle]
    return (f"CASE WHEN {column} > {point} "
            f"THEN {_splits_below(column, splits[middle + 1:], skipped + middle + 1)} "
            f"ELSE {_splits_below(column, splits[:middle], skipped)} END")


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[float],
                    names: Sequence[str], buckets: int = BUCKETS,
                    weight: str | None = None) -> DataFrame:
    """(*keys, n, *names): exact linearly interpolated quantiles of the non-null numbers in ``value``.

    ``weight`` names a column of repeat counts (rows already counted per value);
    without it every row counts once.  Group keys must be non-null.
    """
    keys = list(keys)
    rows = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = (df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v"))
              .agg(rows.cast("bigint").alias("_c")))
    splits = df.agg(F.percentile_approx(
        value, [i / buckets for i in range(1, buckets)], SKETCH_ACCURACY)).first()[0]
    splits = sorted({split for split in splits or [] if math.isfinite(split)})
    counts = counts.withColumn("_b", F.expr(_splits_below("_v", splits)))

    group = Window.partitionBy(*keys)
    totals = (counts.groupBy(*keys, "_b").agg(F.sum("_c").alias("_held"))
              .withColumn("_to", F.sum("_held").over(group.orderBy("_b")))
              .withColumn("n", F.sum("_held").over(group)))

    def position(probability: float) -> Column:
        return F.lit(1.0) + F.lit(float(probability)) * (F.col("n") - 1)

    ranks = F.array(*[F.struct(F.lit(i).alias("side"), side(position(p)).cast("bigint").alias("k"))
                      for i, (p, side) in enumerate((p, side) for p in probabilities
                                                    for side in (F.floor, F.ceil))])
    before = F.col("_to") - F.col("_held")
    wanted = (totals.withColumn("_ranks", F.filter(
                  ranks, lambda r: (r["k"] > before) & (r["k"] <= F.col("_to"))))
              .where(F.size("_ranks") > 0).select(*keys, "_b", "n", before.alias("_before"), "_ranks"))

    last = F.col("_before") + F.sum("_c").over(Window.partitionBy(*keys, "_b").orderBy("_v"))
    found = (counts.join(wanted, [*keys, "_b"]).withColumn("_last", last)
             .select(*keys, "n", "_v", F.inline(F.filter("_ranks", lambda r: (
                 r["k"] <= F.col("_last")) & (r["k"] > F.col("_last") - F.col("_c"))))))

    sides = found.groupBy(*keys, "n").agg(*[
        F.max(F.when(F.col("side") == i, F.col("_v"))).alias(f"_{i}")
        for i in range(2 * len(probabilities))])
    return sides.select(*keys, "n", *[
        (F.col(f"_{2 * i}") + (position(p) - F.floor(position(p)))
         * (F.col(f"_{2 * i + 1}") - F.col(f"_{2 * i}"))).alias(name)
        for i, (p, name) in enumerate(zip(probabilities, names, strict=True))])
