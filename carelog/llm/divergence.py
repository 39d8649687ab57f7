"""How far the sources of each language differ in their use of words.

Terms are runs of letters, with A-Z lower-cased; a language keeps those found in enough of its
documents.  Each source gives each kept term a share, the whole language too, with two added to
every count.  Two shares p and q differ by ``(p - q)^2 / (p + q)``, rounded down.

Most terms are absent from most sources, where the share is the same for all of them.  So a pair of
sources starts from the difference of its shares for absent terms, and only what occurs corrects
it: once per source, share and number of terms for one-sided use, and for joint use by a
frequent-pattern tree.  A term is a path of the sources that use it, in order, with their shares;
equal paths are inserted once with their number, and shared beginnings share nodes.  Each node is
then corrected once against each of its ancestors.  Tasks build trees of neighbouring paths, and
their corrections add up.

Null and empty columns count as the language, source or text ''.  A source without kept terms still
takes part, and a language that keeps no terms has differences of 0.  Texts of any length are
counted whole, and repeated rows count each.  An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelog.llm.common import broadcast_within, read_corpus, settle

MIN_DOCS = 10
TOP_TERMS = 10
WHOLE = 1_000_000_000
"""Shares are integers; they sum to about this number."""

LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32
                for b in range(256))
"""Maps the bytes of a text to lower-case letters and blanks."""

PART_BYTES = 1 << 22
HELD_TERMS = 500_000
"""Distinct terms by language and source that a task counts before it passes them on."""


def text_terms(text: bytes) -> Iterator[list[bytes]]:
    """All terms of a text, in lists of bounded size."""
    text, start = text.translate(LETTERS), 0
    while start < len(text):
        end = text.find(b" ", start + PART_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each term by language and source.

    Each language and source also has a row with a null term.
    """
    names = ["lang", "source", "term", "count", "docs"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, found_in = defaultdict(Counter), defaultdict(Counter)

        def as_batches() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in counts.items():
                size = len(terms) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * size), pa.array([source] * size),
                     pa.array([None, *terms], pa.binary()), pa.array([0, *terms.values()]),
                     pa.array([0, *map(found_in[lang, source].__getitem__, terms)])], names)

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen = set()
                for terms in text_terms(text):
                    counts[lang, source].update(terms)
                    seen.update(terms)
                found_in[lang, source].update(seen)
                counts[lang, source].update(())
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield from as_batches()
                counts.clear()
                found_in.clear()
        yield from as_batches()

    texts = docs.select(*(F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source")),
                        F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"))
    rows = texts.mapInArrow(counted, "lang string, source string, term binary, count long, "
                                     "docs long")
    return (rows.withColumn("term", F.col("term").cast("string")).groupBy("lang", "term", "source")
            .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))


def share(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """A term's share, given its count, that of all kept terms and the number of kept terms."""
    parts = F.lit(WHOLE).cast("decimal(10,0)") * (F.col(count) if isinstance(count, str)
                                                  else count).cast("decimal(20,0)")
    whole = F.col(total) + 2 * F.col(terms)
    return F.when(whole > 0, 1 + F.call_function(
        "div", parts + F.lit(2 * WHOLE), F.nullif(whole, F.lit(0)).cast("decimal(20,0)")))


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def joint_correction(p: np.ndarray, p_absent: np.ndarray, q: np.ndarray,
                     q_absent: np.ndarray) -> np.ndarray:
    """What a term used by both sources adds beyond what each one's use adds alone."""
    def apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a - b) ** 2 // (a + b)

    return apart(p, q) - apart(p, q_absent) - apart(p_absent, q) + apart(p_absent, q_absent)


class PatternTree:
    """Paths of (source, share, share if absent), merged where they begin alike."""

    def __init__(self) -> None:
        self.nodes: dict[tuple, int] = {}
        self.items: list[tuple] = []
        self.parents: list[int] = []
        self.weights: list[int] = []

    def insert(self, lang: str, path: list[tuple], times: int) -> None:
        parent = -1
        for item in path:
            key = (lang if parent < 0 else parent, item)
            node = self.nodes.setdefault(key, len(self.items))
            if node == len(self.items):
                self.items.append((lang, *item))
                self.parents.append(parent)
                self.weights.append(0)
            self.weights[node] += times
            parent = node

    def corrections(self) -> dict[tuple[str, str, str], int]:
        """The sum of joint corrections by language and pair of sources, the lesser first."""
        groups = {}
        place = np.array([groups.setdefault(item[:2], len(groups)) for item in self.items])
        names = list(groups)
        shares, absent = np.array([item[2:] for item in self.items], dtype=np.int64).T
        parents, weights = np.array(self.parents), np.array(self.weights)
        sums = defaultdict(int)
        node = np.flatnonzero(parents >= 0)
        above = parents[node]
        while len(node):
            value = weights[node] * joint_correction(shares[above], absent[above], shares[node],
                                                     absent[node])
            pairs, group = np.unique(place[above] * len(names) + place[node], return_inverse=True)
            total = np.zeros(len(pairs), dtype=np.int64)
            np.add.at(total, group, value)
            for pair, amount in zip(pairs.tolist(), total.tolist(), strict=True):
                sums[divmod(pair, len(names))] += amount
            above = parents[above]
            node, above = node[above >= 0], above[above >= 0]
        return {(*names[a], names[b][1]): value for (a, b), value in sums.items()}


def joint_use(shares: DataFrame) -> DataFrame:
    """Corrections (``lang``, ``source``, ``item``, ``value``) for terms that two sources share."""
    item = F.struct("source", "share", "absent")
    paths = (shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(item)).alias("path"))
             .groupBy("lang", "path").agg(F.count(F.lit(1)).alias("times")))

    def corrected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree = PatternTree()
            for lang, path, times in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                tree.insert(lang, [tuple(step.values()) for step in path], times)
            if tree.items:
                rows = [(*pair, value) for pair, value in tree.corrections().items()]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("lang", "source", "item", "value"), row, strict=True))
                     for row in rows],
                    pa.schema([("lang", pa.string()), ("source", pa.string()),
                               ("item", pa.string()), ("value", pa.int64())]))

    return paths.repartitionByRange("lang", "path").mapInArrow(
        corrected, "lang string, source string, item string, value long")


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS,
                      top_terms: int = TOP_TERMS) -> DataFrame:
    """Differences between sources, and the terms that each source favours.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In the part ``pair``
    the item is another source of the language and the value their difference over all kept terms.
    In the part ``term`` the item is a term more frequent in the source than in its language; only
    the ``top_terms`` with the greatest differences are returned.
    """
    counts = settle(count_terms(docs))
    of_term = Window.partitionBy("lang", "term")
    cells = settle(
        counts.where("term IS NOT NULL").withColumn("in_docs", F.sum("docs").over(of_term))
        .where(F.col("in_docs") >= min_docs)
        .withColumn("in_lang", F.sum("count").over(of_term))
        .withColumn("is_first", F.row_number().over(of_term.orderBy("source")) == 1)
        .drop("docs", "in_docs"))
    langs = cells.groupBy("lang").agg(F.count_if("is_first").alias("terms"),
                                      F.sum("count").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = (counts.where("term IS NULL").select("lang", "source")
              .join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .na.fill(0, ["total", "terms", "lang_total"])
              .withColumn("absent", share(F.lit(0), "total", "terms")))
    groups = broadcast_within(settle(groups))
    shares = (cells.join(groups, ["lang", "source"])
              .withColumn("share", share("count", "total", "terms")))

    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other"))
    apart = F.col("source") != F.col("item")
    start = groups.join(others, "lang").where(apart).select(
        "lang", "source", "item", F.coalesce(
            F.col("terms") * difference(F.col("absent"), F.col("other")), F.lit(0)).alias("value"))
    alone = (shares.groupBy("lang", "source", "share", "absent").agg(
        F.count(F.lit(1)).alias("times")).join(others, "lang").where(apart)
        .groupBy("lang", "source", "item").agg(F.sum(F.col("times") * (
            difference(F.col("share"), F.col("other"))
            - difference(F.col("absent"), F.col("other")))).alias("value")))
    one_way = alone.unionByName(joint_use(shares))
    other_way = one_way.select("lang", F.col("item").alias("source"),
                               F.col("source").alias("item"), "value")
    pairs = (start.unionByName(one_way).unionByName(other_way).groupBy("lang", "source", "item")
             .agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))

    in_lang = share("in_lang", "lang_total", "terms")
    terms = (shares.where(F.col("share") > in_lang)
             .select("lang", "source", F.col("term").alias("item"),
                     difference(F.col("share"), in_lang).alias("value"), F.lit("term").alias("part")))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(
        F.desc("value"), "item"))
    found = pairs.withColumn("rank", ranked).unionByName(
        terms.withColumn("rank", ranked).where(F.col("rank") <= top_terms))
    return found.select("lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Word-use differences between the sources of all documents."""
    return source_divergence(read_corpus(spark, root, "documents"))
