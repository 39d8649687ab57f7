"""Latency statistics over a log of timed runs (query, engine, seconds).

A null ``seconds`` is a failed run.  Statistics are per (query, engine), with
names compared exactly.  The exact median and 90th percentile come from
distributed rank selection (:mod:`carelog.operators.quantiles`), so no group is
gathered into one task however many samples it holds.
``approx_latency_percentiles`` is the one-pass form from a quantile sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelog.operators.quantiles import exact_quantiles

ENGINES = ("sql", "document")
STATISTICS = ("avg_s", "median_s", "p90_s")
DECIMALS = 5


def successful(samples: DataFrame) -> DataFrame:
    return samples.where(F.col("seconds").isNotNull())


def summarize(counts: DataFrame, decimals: int = DECIMALS, weight: str | None = None) -> DataFrame:
    """Mean, median and p90 of ``seconds`` per (query, engine), rounded half-even.

    ``weight`` names a column of repeat counts when ``counts`` holds
    (query, engine, seconds) already counted.
    """
    keys = ["query", "engine"]
    ok = successful(counts)
    w = F.lit(1) if weight is None else F.col(weight)
    means = ok.groupBy(*keys).agg((F.sum(F.col("seconds") * w) / F.sum(w)).alias("_avg"))
    quantiles = exact_quantiles(ok, keys, "seconds", [0.5, 0.9], ["_p50", "_p90"],
                                weight=weight)
    return means.join(quantiles, keys).select(
        *keys,
        F.bround("_avg", decimals).alias("avg_s"),
        F.bround("_p50", decimals).alias("median_s"),
        F.bround("_p90", decimals).alias("p90_s"))


def latency_summary(samples: DataFrame, decimals: int = DECIMALS) -> DataFrame:
    """Mean, median and linearly interpolated p90 per (query, engine), rounded half-even."""
    return summarize(samples, decimals)


LATENCY_SUMMARY_SQL = """
SELECT query, engine, round_even(AVG(seconds), 5) AS avg_s,
       round_even(quantile_cont(seconds, 0.5), 5) AS median_s,
       round_even(quantile_cont(seconds, 0.9), 5) AS p90_s
FROM latency_samples WHERE seconds IS NOT NULL GROUP BY query, engine
"""


def side_by_side(summary: DataFrame, engines: Sequence[str] = ENGINES) -> DataFrame:
    """One row per query with each engine's statistics as ``<engine>_<stat>`` columns.

    The engine values are listed, so the pivot needs no extra pass to find them.
    """
    pivoted = (summary.where(F.col("engine").isin(list(engines)))
               .groupBy("query").pivot("engine", list(engines))
               .agg(*[F.first(s).alias(s) for s in STATISTICS]))
    return pivoted.select("query", *[F.col(f"{e}_{s}") for e in engines for s in STATISTICS])


def latency_side_by_side(samples: DataFrame) -> DataFrame:
    return side_by_side(latency_summary(samples))


LATENCY_SIDE_BY_SIDE_SQL = f"""
WITH s AS ({LATENCY_SUMMARY_SQL})
SELECT query,
       MAX(avg_s) FILTER (WHERE engine = 'sql') AS sql_avg_s,
       MAX(median_s) FILTER (WHERE engine = 'sql') AS sql_median_s,
       MAX(p90_s) FILTER (WHERE engine = 'sql') AS sql_p90_s,
       MAX(avg_s) FILTER (WHERE engine = 'document') AS document_avg_s,
       MAX(median_s) FILTER (WHERE engine = 'document') AS document_median_s,
       MAX(p90_s) FILTER (WHERE engine = 'document') AS document_p90_s
FROM s WHERE engine IN ('sql', 'document') GROUP BY query
"""


def with_winner(side: DataFrame, first: str = "sql", second: str = "document") -> DataFrame:
    """Add the engine with the lower mean and ``100 * (slower - faster) / slower``.

    The engine is null on a tie; both are null where one engine has no mean.
    """
    a, b = F.col(f"{first}_avg_s"), F.col(f"{second}_avg_s")
    slower, faster = F.greatest(a, b), F.least(a, b)
    margin = F.when(a == b, F.lit(0.0)).when(
        a != b, F.try_divide(F.lit(100.0) * (slower - faster), slower))
    engine = F.when(a < b, F.lit(first)).when(b < a, F.lit(second))
    return side.withColumns({"faster_engine": engine, "pct_faster": margin})


def latency_winner(samples: DataFrame) -> DataFrame:
    """Per query with a mean on both engines: the faster one and its margin."""
    both = latency_side_by_side(samples).where(
        "sql_avg_s IS NOT NULL AND document_avg_s IS NOT NULL")
    return with_winner(both).select("query", "faster_engine", "pct_faster")


LATENCY_WINNER_SQL = f"""
WITH b AS ({LATENCY_SIDE_BY_SIDE_SQL})
SELECT query,
       CASE WHEN sql_avg_s < document_avg_s THEN 'sql'
            WHEN document_avg_s < sql_avg_s THEN 'document' END AS faster_engine,
       CASE WHEN sql_avg_s = document_avg_s THEN 0.0
            ELSE 100.0 * (GREATEST(sql_avg_s, document_avg_s) - LEAST(sql_avg_s, document_avg_s))
                 / GREATEST(sql_avg_s, document_avg_s) END AS pct_faster
FROM b WHERE sql_avg_s IS NOT NULL AND document_avg_s IS NOT NULL
"""


def benchmark_report(samples: DataFrame) -> DataFrame:
    """Side-by-side statistics plus the faster engine and its margin, ordered by query."""
    return with_winner(latency_side_by_side(samples)).orderBy("query")


BENCHMARK_REPORT_SQL = f"""
WITH b AS ({LATENCY_SIDE_BY_SIDE_SQL}), w AS ({LATENCY_WINNER_SQL})
SELECT b.*, w.faster_engine, w.pct_faster FROM b LEFT JOIN w USING (query) ORDER BY query
"""


def latency_sample_counts(samples: DataFrame) -> DataFrame:
    """Runs, failed runs and successful runs per (query, engine)."""
    return (samples.groupBy("query", "engine")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(F.col("seconds").isNull()).alias("failed_runs"))
            .withColumn("successful_runs", F.col("runs") - F.col("failed_runs")))


LATENCY_SAMPLE_COUNTS_SQL = """
SELECT query, engine, COUNT(*) AS runs, COUNT(*) - COUNT(seconds) AS failed_runs,
       COUNT(seconds) AS successful_runs
FROM latency_samples GROUP BY query, engine
"""


def approx_latency_percentiles(samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and p90 from a quantile sketch: sample values, rank error about n / accuracy."""
    q = F.percentile_approx("seconds", [0.5, 0.9], accuracy)
    return (successful(samples).groupBy("query", "engine").agg(q.alias("_q"))
            .select("query", "engine", F.col("_q")[0].alias("median_s"),
                    F.col("_q")[1].alias("p90_s")))
