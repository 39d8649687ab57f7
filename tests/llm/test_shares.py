"""Rows chosen by hash: about as many as wanted, and never none because of rounding."""

from pyspark.sql import functions as F

from carelog.llm.common import in_share


def test_share_of_any_table_size(spark):
    sizes = [0, 1, 10**6, 10**9, 10**12, 10**15]
    row = spark.range(1).select(*[in_share(F.lit(0), 400, size) for size in sizes]).first()
    assert all(row)


def test_share_is_about_what_is_wanted(spark):
    found = spark.range(100_000).where(in_share(F.xxhash64("id"), 5_000, 100_000)).count()
    assert 4_500 < found < 5_500
