"""Quality rules for documents, with a verdict on whole domains.

Each document is measured and tested against a few rules.  Failures are then counted by
domain (the ``source`` column).  A domain's failure rate is shrunk towards the corpus by a
beta prior fitted to all domains, so a domain with three documents is not condemned by two
bad ones.  Documents of a domain that almost always fails are rejected with it.

Null and empty texts have no words and fail the length rule.  Documents without a domain are
judged by their own rules alone.  Repeated rows are judged, and counted, one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelog.llm.common import let, read_corpus, settle, small_side, split_words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.1
MAX_HOST_FAILURE = 0.9
"""Expected share of failing documents above which a whole domain is rejected."""

SYMBOLS = "#*$%&|<>"
RULES = ("too_short", "repetitive", "symbol_heavy")


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs at least twice.

    Windows are compared by 64-bit hash.  Where some are equal, sorting brings them together;
    the starts of repeated windows, back in text order, then give the covered words.
    """
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - width),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))

    def repeated_starts(ranked: Column) -> Column:
        return F.filter(ranked, lambda x, k: (x.h == F.get(ranked, k - 1).h)
                        | (x.h == F.get(ranked, k + 1).h))

    def covered(starts: Column) -> Column:
        steps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)),
                           lambda a, b: F.least(F.lit(width), F.coalesce(b - a, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        starts = let(F.sort_array(placed), repeated_starts)
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0)
                .otherwise(let(F.sort_array(F.transform(starts, lambda x: x.i)), covered)))

    return F.when(F.size(words) < width, 0).otherwise(let(windows(words), count)).cast("long")


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1),
                     lambda line: F.trim(line, F.lit(" \t\x0b\f\r")) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def measures(text: Column) -> Column:
    """The measures of a text, as one struct; its words are cut once for all of them."""
    value = F.coalesce(text, F.lit(""))
    return let(split_words(value), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.aggregate(words, F.lit(0).cast("long"), lambda total, w: total + F.length(w))
        .alias("word_chars"),
        (F.length(value) - F.length(F.regexp_replace(value, f"[{SYMBOLS}]+", "")))
        .cast("long").alias("n_symbols"),
        repeated_lines(value).alias("n_dup_lines"),
        repeated_window_words(words).alias("n_repeat_words")))


def rule_failures(m: DataFrame | Column) -> dict[str, Column]:
    """Each rule's failure, from the measures held in a table or a struct column."""
    return {
        "too_short": m["n_words"] < MIN_WORDS,
        "repetitive": 100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"],
        "symbol_heavy": m["n_symbols"] > MAX_SYMBOLS_PER_WORD * m["n_words"],
    }


def measure_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                      host: str = "source") -> DataFrame:
    """One row per document: id, ``host``, the measures and ``base_failed``."""
    measured = docs.select(docs[id_col].alias(id_col), docs[host].alias("host"),
                           measures(docs[text]).alias("m")).select(id_col, "host", "m.*")
    fails = rule_failures(measured)
    return measured.withColumn("base_failed", fails["too_short"] | fails["repetitive"])


def judge_hosts(measured: DataFrame, max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """One row per domain: documents, failures by rule, shrunken failure rate, verdict.

    The prior's mean is the corpus failure rate; its weight comes from the spread of the
    domains' rates beyond what chance explains.  Domains that all behave alike give a heavy
    prior, so none of them stands out.
    """
    fails = rule_failures(measured)
    any_failed = fails["too_short"] | fails["repetitive"] | fails["symbol_heavy"]
    hosts = settle(measured.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n_docs"),
        F.count_if(any_failed).alias("n_failed"),
        *[F.count_if(fails[rule]).alias(f"n_{rule}") for rule in RULES]))
    rate = F.col("n_failed") / F.col("n_docs")
    fit = hosts.agg((F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
                    F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"),
                    F.avg(1 / F.col("n_docs")).alias("chance")).first()
    mean = fit["mean"] or 0.0
    excess = (fit["spread"] or 0.0) - mean * (1 - mean) * (fit["chance"] or 0.0)
    weight = min(1000.0, max(2.0, mean * (1 - mean) / excess - 1 if excess > 0 else 1000.0))
    shrunk = (F.col("n_failed") + weight * mean) / (F.col("n_docs") + weight)
    return (hosts.withColumn("failure_rate", shrunk)
            .withColumn("rejected", F.col("failure_rate") > max_failure))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    host: str = "source") -> DataFrame:
    """Measures and verdict of every document; ``kept`` needs a good text and a good domain."""
    measured = settle(measure_documents(docs, id_col, text, host))
    rejected = judge_hosts(measured).where("rejected").select("host", "rejected")
    return (measured.join(small_side(rejected), "host", "left")
            .withColumn("kept", ~F.col("base_failed") & F.col("rejected").isNull())
            .drop("rejected"))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
              host: str = "source") -> DataFrame:
    """The documents that pass, with all their columns.

    Texts are measured again while filtering, which is cheaper than moving them through a join.
    """
    rejected = judge_hosts(measure_documents(docs, id_col, text, host)).where("rejected")
    bad = rule_failures(F.col("m"))
    passed = (docs.select(F.struct("*").alias("doc"), measures(docs[text]).alias("m"))
              .where(~(bad["too_short"] | bad["repetitive"])).select("doc"))
    hosts = small_side(rejected.select(F.col("host").alias("bad_host")))
    return (passed.join(hosts, F.col("doc")[host] == F.col("bad_host"), "left_anti")
            .select("doc.*"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return judge_documents(read_corpus(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host")
