"""Tables that grow batch by batch or are rebuilt, in plain Parquet.

Rows lie in partitions by ``build`` and ``batch``.  A load writes the partition of its own batch and
puts it in place when it is complete; run again, it replaces that partition alone.  So a load that
was stopped is simply repeated and ends like one that ran once.  The files of a finished load are
listed last, in ``loaded_files``, where later loads look them up.

Replacing a table's whole content starts a new build.  Readers see the old build until the new one
is complete and listed in ``builds``, and later batches extend the new one.

One load should write at a time.
"""

from __future__ import annotations

import os
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUILD, BATCH = "build", "batch"
LOADED_FILES = "loaded_files"
BUILDS = "builds"
FIRST_BUILD = 0

TEXT_COLUMN = {name: T.StructType([T.StructField(column, T.StringType())])
               for name, column in ((LOADED_FILES, "source_file"), (BUILDS, "table_name"))}


class AlreadyLoaded(RuntimeError):
    """A load names files that an earlier load brought."""


def batch_of(rows: DataFrame) -> str:
    """A name for the load of these rows, made from the set of their source files."""
    names = rows.select("source_file").distinct()
    found = names.agg(F.count(F.lit(1)), *[
        F.hex(F.coalesce(F.bit_xor(F.xxhash64(F.lit(seed), "source_file")), F.lit(0)))
        for seed in (1, 2)]).first()
    return "-".join(map(str, found))


class BatchTables:
    """The tables under a folder that all executors share, created on first use."""

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, T.StructType]):
        self.spark = spark
        self.root = root
        self.schemas = TEXT_COLUMN | dict(schemas)
        self.created: set[str] = set()
        self.builds: dict[str, int] | None = None

    def _path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def _stored_schema(self, table: str) -> T.StructType:
        return T.StructType([*self.schemas[table].fields, T.StructField(BUILD, T.LongType()),
                             T.StructField(BATCH, T.StringType())])

    def _all_builds(self, table: str) -> DataFrame:
        """All stored rows of a table, which is made, empty, unless it is there."""
        schema = self._stored_schema(table)
        if table not in self.created:
            (self.spark.createDataFrame([], schema).write.mode("ignore")
             .partitionBy(BUILD, BATCH).parquet(self._path(table)))
            self.created.add(table)
        return self.spark.read.schema(schema).parquet(self._path(table))

    def _build(self, table: str) -> int:
        """The table's current build; those of all tables are looked up once."""
        if table in TEXT_COLUMN:
            return FIRST_BUILD
        if self.builds is None:
            listed = self._all_builds(BUILDS).groupBy("table_name").agg(
                F.max(F.col(BATCH).cast("long")))
            self.builds = dict(map(tuple, listed.collect()))
        return self.builds.get(table, FIRST_BUILD)

    def read(self, table: str, without: str | None = None, only: str | None = None) -> DataFrame:
        """The table's rows: all, those of the batch ``only``, or all ``without`` one batch."""
        rows = self._all_builds(table).where(F.col(BUILD) == self._build(table))
        if without is not None:
            rows = rows.where(F.col(BATCH) != without)
        if only is not None:
            rows = rows.where(F.col(BATCH) == only)
        return rows.drop(BUILD, BATCH)

    def write(self, table: str, rows: DataFrame, batch: str) -> None:
        """Make these rows, matched by column name, the batch's part of the table."""
        self._write(table, rows, self._build(table), batch)

    def _write(self, table: str, rows: DataFrame, build: int, batch: str) -> None:
        named = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schemas[table].fields]
        (rows.select(*named, F.lit(build).alias(BUILD), F.lit(batch).alias(BATCH))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUILD, BATCH).parquet(self._path(table)))

    def replace(self, table: str, rows: DataFrame) -> None:
        """Make these rows the table's whole content; readers keep the old one until then."""
        build = max(time.time_ns(), self._build(table) + 1)
        self._write(table, rows, build, "whole")
        name = self.spark.createDataFrame([(table,)], TEXT_COLUMN[BUILDS])
        self._write(BUILDS, name, FIRST_BUILD, str(build))
        self.builds[table] = build

    def is_finished(self, batch: str, rows: DataFrame) -> bool:
        """Whether the load of these rows has finished before.

        Raises :class:`AlreadyLoaded` if another load brought some of their files.
        """
        known = self.read(LOADED_FILES, without=batch).join(
            rows.select("source_file").distinct(), "source_file", "left_semi").first()
        if known:
            raise AlreadyLoaded(f"{known.source_file} was loaded before")
        return not self.read(LOADED_FILES, only=batch).isEmpty()

    def refuse_finished(self, batch: str, rows: DataFrame) -> None:
        """Raise :class:`AlreadyLoaded` if any of these rows' files was loaded before."""
        if self.is_finished(batch, rows):
            raise AlreadyLoaded("these files were loaded before")

    def finish(self, batch: str, rows: DataFrame) -> None:
        """List the files of these rows as loaded, which ends the load."""
        self.write(LOADED_FILES, rows.select("source_file").distinct(), batch)
