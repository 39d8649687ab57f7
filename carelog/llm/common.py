"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelog.session import shared_dir
from carelog.sources.tables import table_path

SPACES = " \t\n\x0b\f\r"
"""The characters that separate words: ASCII white space."""

TERMS_PER_PASS = 500_000
"""Terms sent to all executors at once; more terms take further passes over the texts."""


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a corpus table (``documents``, ``pages``, ``benchmark``, ``labels``)."""
    return spark.read.parquet(table_path(root, name))


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later jobs read it there, so lost executors never force the whole lineage to run again.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark a settled table for broadcast if it has at most ``max_rows`` rows.

    A larger one is returned as it is, and the planner shuffles both sides of its join.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def broadcast_within(df: DataFrame, max_bytes: int = 16 << 20) -> DataFrame:
    """Mark a settled table of plain columns for broadcast if its values take few enough bytes.

    A larger one is returned as it is, and the planner shuffles both sides of its join.
    """
    size = sum((F.coalesce(F.octet_length(name), F.lit(0)) if kind in ("string", "binary")
                else F.lit(0) for name, kind in df.dtypes), F.lit(16 * len(df.columns)))
    total = df.agg(F.coalesce(F.sum(size.cast("long")), F.lit(0))).first()[0]
    return F.broadcast(df) if total <= max_bytes else df


def in_passes(terms: DataFrame, size: int = TERMS_PER_PASS) -> list[DataFrame]:
    """``terms`` dealt into tables of about ``size`` rows, each marked for broadcast."""
    passes = -(-terms.count() // size) or 1
    return [F.broadcast(terms.where(F.pmod(F.xxhash64("term"), F.lit(passes)) == k))
            for k in range(passes)]


def in_share(hashed: Column, wanted: int, total: int, at_most: float = 1.0) -> Column:
    """Whether a row's hash puts it into a fixed share of about ``wanted`` of ``total`` rows.

    The steps of the share get finer as the table grows, so it never rounds to nothing.
    """
    steps = 1_000_000 * max(1, total // 100_000_000)
    return F.pmod(hashed, F.lit(steps)) < int(min(at_most, wanted / max(total, 1)) * steps)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def bucket_of(key: Column, buckets: int) -> Column:
    """A row's bucket: CRC-32 of the key written as text, modulo ``buckets``; null for null."""
    return F.crc32(key.cast("string").cast("binary")) % buckets


def split_words(text: Column) -> Column:
    """The words of a text: its longest runs without ASCII white space; none for null."""
    trimmed = F.trim(text, F.lit(SPACES))
    return (F.when(text.isNull() | (trimmed == ""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")))
