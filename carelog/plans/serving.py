"""Serve reports from a warm session: the tables are read once and cached.

A reporting service answers the same questions again and again over data that
changes only at load time.  Reading the Parquet files for every request spends
most of the time decoding; instead, :class:`WarmTables` reads each table once,
spreads its rows evenly over the cluster's cores (round-robin, so a hot key
cannot unbalance the cache) and keeps the decoded columns in Spark's
in-memory columnar cache (spilling to disk under memory pressure).  Every
report function takes the cached frames unchanged.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from carelog.sources.tables import read_table


class WarmTables:
    def __init__(self, spark: SparkSession, root: str, names, partitions: int | None = None):
        self.spark = spark
        self.partitions = partitions or spark.sparkContext.defaultParallelism
        self.frames: dict[str, DataFrame] = {}
        for name in names:
            df = read_table(spark, root, name).repartition(self.partitions)
            self.frames[name] = df.persist(StorageLevel.MEMORY_AND_DISK)

    def warm(self) -> "WarmTables":
        """Materialise every cached table now rather than on the first request."""
        for df in self.frames.values():
            df.count()
        return self

    def __getitem__(self, name: str) -> DataFrame:
        return self.frames[name]

    def release(self) -> None:
        for df in self.frames.values():
            df.unpersist()
