"""Read clinic tables with their declared schemas.

A table is a Parquet dataset named ``<name>.parquet`` under a root folder.
Reading with the declared schema (instead of inferring it) fixes the column
types and lets the scan prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carelog import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one clinic table under ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))
