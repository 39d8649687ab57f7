"""Looking back and adding up along a key's rows in order, without gathering a key in one task.

One key may hold a large part of a log: the walk-in placeholder patient, the admission room.  Its
rows are therefore cut into blocks of time.  Each block is ordered by itself, and what earlier
blocks leave behind (their last value, their total) comes from a table with one row per key and
block.  Results don't depend on the length of a block; choose it so that the rows of one key and
block fit a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SECONDS = 3600
BLOCK = "_block"


def _in_blocks(rows: DataFrame, time: str, seconds: int) -> DataFrame:
    since = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))
    return rows.withColumn(BLOCK, F.floor(since / seconds))


def _with_carried(rows: DataFrame, carried: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a table of carried values back to the rows; all keys must be non-null."""
    return rows.join(carried, [*keys, BLOCK])


def latest_before(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
                  name: str, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among the earlier rows of the same keys.

    ``order`` starts with a wall-clock time.  Keys and times must be non-null; ties in ``order``
    come in any order.
    """
    found = _in_blocks(rows.withColumn("_value", value), order[0], block_seconds)
    earlier = Window.partitionBy(*keys, BLOCK).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    at = F.when(F.col("_value").isNotNull(), F.struct(*order))
    carried = (found.groupBy(*keys, BLOCK).agg(F.max_by("_value", at).alias("_last"))
               .withColumn("_carried", F.last("_last", ignorenulls=True).over(blocks)))
    inside = found.withColumn("_inside", F.last("_value", ignorenulls=True).over(earlier))
    return (_with_carried(inside, carried.drop("_last"), keys)
            .withColumn(name, F.coalesce("_inside", "_carried"))
            .drop("_value", "_inside", "_carried", BLOCK))


def running_total(rows: DataFrame, keys: Sequence[str], order: Sequence[str], amount: str,
                  name: str, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the same keys' rows up to and including this one.

    The same rules hold as for :func:`latest_before`.
    """
    found = _in_blocks(rows, order[0], block_seconds)
    so_far = Window.partitionBy(*keys, BLOCK).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    blocks = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = (found.groupBy(*keys, BLOCK).agg(F.sum(amount).alias("_total"))
               .withColumn("_carried", F.coalesce(F.sum("_total").over(blocks), F.lit(0))))
    inside = found.withColumn("_inside", F.sum(amount).over(so_far))
    return (_with_carried(inside, carried.drop("_total"), keys)
            .withColumn(name, F.col("_inside") + F.col("_carried"))
            .drop("_inside", "_carried", BLOCK))
