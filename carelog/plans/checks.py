"""Latency, data-quality and sheet-parsing jobs over the clinic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelog import schemas
from carelog.operators import ingest, latency, quality
from carelog.sources.tables import read_table
from carelog.sources.workbooks import workbook_rows


def _flat(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in schemas.FLAT_TABLES}


def latency_summary(spark: SparkSession, root: str) -> DataFrame:
    return latency.latency_summary(read_table(spark, root, "latency_samples"))


def latency_side_by_side(spark: SparkSession, root: str) -> DataFrame:
    return latency.latency_side_by_side(read_table(spark, root, "latency_samples"))


def latency_winner(spark: SparkSession, root: str) -> DataFrame:
    return latency.latency_winner(read_table(spark, root, "latency_samples"))


def latency_sample_counts(spark: SparkSession, root: str) -> DataFrame:
    return latency.latency_sample_counts(read_table(spark, root, "latency_samples"))


def approx_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return latency.approx_latency_percentiles(read_table(spark, root, "latency_samples"))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    tables = _flat(spark, root)
    tables["patient_docs"] = read_table(spark, root, "patient_docs")
    return quality.check_primary_key(tables)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(_flat(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_flat(spark, root))


def check_max_length(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_max_length(_flat(spark, root))


def find_repeated_activity_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.find_repeated_activity_rows(read_table(spark, root, "activity_log"))


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return ingest.normalize_timestamps(read_table(spark, root, "activity_sheet_rows"))


def cast_integer_cells(spark: SparkSession, root: str) -> DataFrame:
    return ingest.cast_integer_cells(read_table(spark, root, "activity_sheet_rows"))


def parse_activity_sheets(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_activity_sheets(read_table(spark, root, "activity_sheet_rows"))


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine fault checks without writing them (see plans.loads for the writing job)."""
    return ingest.quarantine_activity_rows(read_table(spark, root, "activity_sheet_rows"),
                                           read_table(spark, root, "patients"),
                                           read_table(spark, root, "rooms"))


def assign_log_ids(spark: SparkSession, root: str) -> DataFrame:
    return ingest.assign_log_ids(read_table(spark, root, "activity_sheet_rows"),
                                 read_table(spark, root, "activity_log"),
                                 read_table(spark, root, "patients"),
                                 read_table(spark, root, "rooms"))


def union_activity_batches(spark: SparkSession, root: str) -> DataFrame:
    return ingest.union_activity_batches(read_table(spark, root, "activity_log"),
                                         read_table(spark, root, "activity_sheet_rows"))


def ingest_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all stored activity workbooks, as text."""
    return workbook_rows(read_table(spark, root, "activity_workbooks"))
