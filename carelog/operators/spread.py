"""Deal rows out before they are grouped, so that no task's groups outgrow its memory."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt by their keys over all shuffle partitions.

    Meant for groupings with nearly as many keys as rows.  Grouped before the shuffle, a whole
    split's keys are held at once; and adaptive execution merges partitions by their compressed
    size, in which short rows are far smaller than in memory.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
