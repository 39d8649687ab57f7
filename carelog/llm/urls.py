"""URL filter: explicit rules first, a trained classifier for everything else.

A rule names a host with an optional path prefix and holds for its subdomains too; the longest
rule that fits decides.  Addresses that rules decide are the labelled examples from which a
logistic regression on hashed character n-grams of host and path learns to judge the others.

An address that is null or has no ``://`` has an empty host and path and is judged like any
other.  Repeated rows get the same verdict.  Without examples of both verdicts there is nothing
to learn, and the only verdict seen, or ``allow``, is used.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelog.llm.common import in_share, read_corpus, settle

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 20_000
"""About how many labelled addresses the classifier learns from, chosen by hash."""

FEATURES = 1 << 14


@dataclass(frozen=True)
class UrlRule:
    """``prefix`` is a host followed by the start of a path, such as ``example.org/es/``."""

    verdict: str
    prefix: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, rest = self.prefix.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")


RULES = (
    UrlRule(ALLOW, "org/"),
    UrlRule(BLOCK, "example.org/es/"),
    UrlRule(BLOCK, "example.org/en/1"),
    UrlRule(ALLOW, "com/fr/"),
    UrlRule(BLOCK, "com/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of an address; empty where it has none."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.regexp_extract(F.coalesce(url, F.lit("")), parts, k) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of 3 and 5, those of host and path kept apart by a mark."""
    def cut(text: Column, mark: str, size: int) -> Column:
        edged = F.concat(F.lit("^"), text, F.lit("$"))
        return F.when(F.length(edged) < size, F.array(F.concat(F.lit(mark), edged))).otherwise(
            F.transform(F.sequence(F.lit(1), F.length(edged) - size + 1),
                        lambda i: F.concat(F.lit(mark), F.substring(edged, i, F.lit(size)))))

    return F.concat(*[cut(text, mark, size) for text, mark in ((host, "h"), (path, "p"))
                      for size in (3, 5)])


def learn_verdicts(judged: DataFrame, max_examples: int = MAX_EXAMPLES):
    """A model for ``ngrams`` from rows with a ``verdict``, or the only verdict there is."""
    labelled = judged.where("verdict IS NOT NULL").select("host", "path", "verdict").distinct()
    counts = {row["verdict"]: row["count"] for row in labelled.groupBy("verdict").count().collect()}
    if len(counts) < 2:
        return next(iter(counts), ALLOW)
    chosen = in_share(F.xxhash64("host", "path"), max_examples, sum(counts.values()))
    examples = settle(labelled.where(chosen)
                      .select(ngrams(F.col("host"), F.col("path")).alias("ngrams"),
                              (F.col("verdict") == BLOCK).cast("double").alias("label")))
    return Pipeline(stages=[
        HashingTF(inputCol="ngrams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(maxIter=30, regParam=0.001),
    ]).fit(examples)


def filter_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, id_col: str = "page_id",
                url: str = "url", max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Host, path, deciding rule, verdict and probability of ``block`` for every page.

    The probability is null where a rule decides.
    """
    host, path = host_and_path(pages[url])
    parts = pages.select(pages[id_col].alias(id_col), host.alias("host"), path.alias("path"))
    ranked = sorted(rules, key=lambda rule: -len(rule.prefix))
    none = F.lit(None).cast("string")

    def first_fit(value: str) -> Column:
        return F.coalesce(*[F.when(rule.fits(F.col("host"), F.col("path")),
                                   F.lit(getattr(rule, value))) for rule in ranked], none)

    judged = parts.withColumns({"rule": first_fit("prefix"), "verdict": first_fit("verdict")})
    model = learn_verdicts(judged, max_examples)
    if isinstance(model, str):
        return judged.withColumn("verdict", F.coalesce("verdict", F.lit(model))).withColumn(
            "block_score", F.lit(None).cast("double"))
    open_rows = judged.where("rule IS NULL")
    scored = model.transform(open_rows.withColumn("ngrams", ngrams(F.col("host"), F.col("path"))))
    chance = vector_to_array("probability")[1]
    return judged.where("rule IS NOT NULL").withColumn(
        "block_score", F.lit(None).cast("double")).union(scored.select(
            id_col, "host", "path", "rule",
            F.when(chance >= 0.5, BLOCK).otherwise(ALLOW).alias("verdict"), chance))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """URL verdicts of all pages."""
    return filter_urls(read_corpus(spark, root, "pages"))
