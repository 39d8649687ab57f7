"""Benchmark passages inside training documents, by a positional inverted index.

A benchmark item is looked up by its windows of 13 words.  Every window has a rarest and a
second rarest word, by their counts in the corpus.  Only these words are indexed: a posting
holds document, position and the words around it.  The lists of both words, moved back by their
offsets in the item, are intersected, and the stored surroundings confirm the whole phrase.
Because every window contains its rarest word, no occurrence is missed.

The same postings show edited passages: two indexed words of an item that stand near each other in
the right order, though not in an unchanged phrase.  They are listed, but do not count as hits.
An edit that replaces the indexed words themselves hides the passage.

Null and empty texts have no words and match nothing.  Items with fewer than 13 words are one
window.  Items without an id mark words as hit but are not listed.  Repeated documents are all
reported, repeated items count once.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelog.llm.common import in_passes, let, read_corpus, settle

WINDOW = 13
SLOP = 3
"""Words by which an edited passage may be longer or shorter between two indexed words."""
MAX_SHARE = 20
"""A document is contaminated if at least one word in this many is hit."""


def phrase_words(text: Column) -> Column:
    """Runs of digits, a-z and non-ASCII characters, after lower-casing A-Z."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase,
                          string.ascii_lowercase)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def common_prefix(a: Column, b: Column) -> Column:
    """How many leading elements two arrays share."""
    return let(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), lambda same: F.when(
        F.array_position(same, False) == 0, F.size(same)).otherwise(
            F.array_position(same, False) - 1)).cast("int")


def surroundings(words: Column, pos: Column, width: int) -> tuple[Column, Column]:
    """Up to ``width - 1`` words before a position, nearest first, and as many after it."""
    reach = width - 1
    first = F.greatest(pos - reach, F.lit(0))
    return (F.reverse(F.slice(words, first + 1, pos - first)).alias("before"),
            F.slice(words, pos + 2, F.lit(reach)).alias("after"))


def item_positions(items: DataFrame, id_col: str, text: str) -> DataFrame:
    """One row per word of every distinct item: ``item`` key, ``item_id``, ``words``, ``q``."""
    words = items.select(items[id_col].alias("item_id"), phrase_words(items[text]).alias("words"))
    keyed = words.distinct().withColumn("item", F.xxhash64("item_id", "words"))
    return keyed.select("item", "item_id", "words", F.posexplode("words").alias("q", "term"))


def key_terms(docs_words: DataFrame, positions: DataFrame, width: int) -> DataFrame:
    """For each item the positions ``q``, ``q2`` of the two rarest words of its windows."""
    terms = settle(positions.select("term").distinct())
    words = docs_words.select(F.explode("words").alias("term"))
    counts = reduce(DataFrame.union, [
        words.join(part, "term").groupBy("term").agg(F.count("*").alias("n"))
        for part in in_passes(terms)])
    ranked = positions.join(counts, "term", "left").select(
        "item", "q", F.size("words").alias("length"),
        F.struct(F.coalesce("n", F.lit(0)).alias("n"), "q").alias("rank"))
    ahead = Window.partitionBy("item").orderBy("q").rowsBetween(0, width - 1)
    two = F.slice(F.sort_array(F.collect_list("rank").over(ahead)), 1, 2)
    return (ranked.withColumn("two", two)
            .where(F.col("q") <= F.greatest(F.col("length") - width, F.lit(0)))
            .select("item", F.col("two")[0]["q"].alias("q"),
                    F.coalesce(F.get("two", F.lit(1))["q"], F.col("two")[0]["q"]).alias("q2"))
            .distinct())


def build_postings(docs_words: DataFrame, terms: DataFrame, width: int) -> DataFrame:
    """The index: ``term``, document key, ``pos`` and the words ``before`` and ``after``."""
    placed = docs_words.select("doc_id", "text_key", "words",
                               F.posexplode("words").alias("pos", "term"))
    return reduce(DataFrame.union, [
        placed.join(part, "term").select("term", "doc_id", "text_key", "pos",
                                         *surroundings(F.col("words"), F.col("pos"), width))
        for part in in_passes(terms)])


def aligned_postings(docs_words: DataFrame, items: DataFrame, width: int, id_col: str,
                     text: str) -> tuple[DataFrame, DataFrame]:
    """Postings laid over the items, and the pairs of key positions of each item.

    A row says that item word ``q`` stands at ``pos`` of a document, with ``shift = pos - q``,
    and that the texts agree for ``left`` words before it and ``right`` words after it.
    """
    positions = settle(item_positions(items, id_col, text))
    pairs = settle(key_terms(docs_words, positions, width))
    keys = pairs.select("item", "q").union(pairs.select("item", "q2")).distinct()
    anchors = settle(positions.join(keys, ["item", "q"]).select(
        "term", "item", "item_id", "q", F.size("words").alias("length"),
        F.struct(*surroundings(F.col("words"), F.col("q"), width)).alias("own")))
    postings = settle(build_postings(docs_words, settle(anchors.select("term").distinct()), width))
    aligned = postings.join(anchors, "term").select(
        "doc_id", "text_key", "item", "item_id", "length", "q", "pos",
        (F.col("pos") - F.col("q")).alias("shift"),
        common_prefix(F.col("before"), F.col("own.before")).alias("left"),
        common_prefix(F.col("after"), F.col("own.after")).alias("right"))
    return aligned, pairs


def word_table(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    return docs.select(docs[id_col].alias("doc_id"),
                       F.xxhash64(docs[text]).alias("text_key"),
                       phrase_words(docs[text]).alias("words"))


def phrase_matches(docs: DataFrame, items: DataFrame, width: int = WINDOW,
                   id_col: str = "doc_id", item_col: str = "item_id",
                   text: str = "text") -> DataFrame:
    """Stretches of documents that repeat a window of an item, as word positions.

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``item_id``, ``first`` and ``last``.
    """
    return phrases(*aligned_postings(word_table(docs, id_col, text), items, width, item_col, text),
                   width)


def phrases(aligned: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    second = aligned.select("doc_id", "text_key", "item", "shift", F.col("q").alias("q2"))
    whole = F.col("left") + F.col("right") + 1 >= F.least(F.lit(width), F.col("length"))
    spot = ["text_key", "item", "shift", "q2"]
    both = (aligned.join(pairs, ["item", "q"]).alias("a").join(
        second.alias("b"), [F.col(f"a.{c}") == F.col(f"b.{c}") for c in spot]
        + [F.col("a.doc_id").eqNullSafe(F.col("b.doc_id"))], "left_semi"))
    return both.where(whole).select(
        "doc_id", "text_key", "item_id", (F.col("pos") - F.col("left")).alias("first"),
        (F.col("pos") + F.col("right")).alias("last")).distinct()


def proximity_matches(docs: DataFrame, items: DataFrame, slop: int = SLOP, width: int = WINDOW,
                      id_col: str = "doc_id", item_col: str = "item_id",
                      text: str = "text") -> DataFrame:
    """Places where two key words of an item stand in order, up to ``slop`` words out of place.

    These show edited passages too, which no longer match as phrases.  Columns as in
    ``phrase_matches``; a place covers both key words.
    """
    aligned, _ = aligned_postings(word_table(docs, id_col, text), items, width, item_col, text)
    return proximities(aligned, slop, width)


def proximities(aligned: DataFrame, slop: int, width: int) -> DataFrame:
    """Each posting is compared with all that stand less than ``width + slop`` words before it."""
    ahead = (Window.partitionBy("doc_id", "text_key", "item").orderBy("pos")
             .rangeBetween(1 - width - slop, -1))
    near = aligned.select("doc_id", "text_key", "item_id", "q", "pos", "shift", F.collect_list(
        F.struct("q", "pos")).over(ahead).alias("earlier"))
    fitting = F.filter("earlier", lambda e: (F.col("q") - e.q).between(1, width - 1)
                       & (F.abs(F.col("shift") - (e.pos - e.q)) <= slop))
    return near.select("doc_id", "text_key", "item_id", F.explode(fitting).alias("e"), "pos").select(
        "doc_id", "text_key", "item_id", F.col("e.pos").alias("first"),
        F.col("pos").alias("last")).distinct()


def covered_words(spans: Column) -> Column:
    """How many words the spans ``first`` to ``last`` cover together."""
    start = F.struct(F.lit(0).alias("n"), F.lit(-1).alias("end"))
    return F.aggregate(F.sort_array(spans), start, lambda seen, x: F.struct(
        (seen.n + F.greatest(F.lit(0), x.last - F.greatest(x.first, seen.end + 1) + 1)).alias("n"),
        F.greatest(seen.end, x.last).alias("end")), lambda seen: seen.n)


def contamination(docs: DataFrame, items: DataFrame, width: int = WINDOW,
                  id_col: str = "doc_id", item_col: str = "item_id",
                  text: str = "text", slop: int | None = None) -> DataFrame:
    """For every document: words, words hit, the items found in it and the verdict.

    ``text_key``, a hash of the text, tells documents apart that share an id or have none.  With a
    ``slop``, ``near_items`` lists the items of which only edited passages are found.
    """
    aligned, pairs = aligned_postings(word_table(docs, id_col, text), items, width, item_col, text)
    aligned = settle(aligned)
    item = F.col("item_id").cast("string")
    matches = phrases(aligned, pairs, width).select(
        "doc_id", "text_key", F.struct("first", "last").alias("span"), item.alias("item"),
        F.lit(None).cast("string").alias("near"))
    if slop is not None:
        none = F.lit(None)
        matches = matches.union(proximities(aligned, slop, width).select(
            "doc_id", "text_key", none, none, item).distinct())
    found = settle(matches.groupBy("doc_id", "text_key").agg(
        covered_words(F.collect_list("span")).alias("n_hit"),
        F.sort_array(F.collect_set("item")).alias("items"),
        F.sort_array(F.collect_set("near")).alias("near")))
    found = found.select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"),
                         "n_hit", "items", F.array_except("near", "items").alias("near"))
    counted = word_table(docs, id_col, text).select(
        "doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    none = F.array().cast("array<string>")
    near_items = [] if slop is None else [F.coalesce("near", none).alias("near_items")]
    return counted.join(found, same, "left").select(
        F.col("doc_id").alias(id_col), "text_key", "n_words", hit.alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        ((hit > 0) & (MAX_SHARE * hit >= F.col("n_words"))).alias("contaminated"), *near_items)


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = WINDOW,
                      id_col: str = "doc_id", item_col: str = "item_id",
                      text: str = "text") -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    bad = settle(contamination(docs, items, width, id_col, item_col, text)
                 .where("contaminated").select(F.col(id_col).alias("bad_id"),
                                               F.col("text_key").alias("bad_key")).distinct())
    rows = docs.select(docs[id_col].alias("id"), F.xxhash64(docs[text]).alias("key"),
                       F.struct("*").alias("doc"))
    same = F.col("id").eqNullSafe(F.col("bad_id")) & (F.col("key") == F.col("bad_key"))
    return rows.join(bad, same, "left_anti").select("doc.*")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark contamination of all documents, with a digest of the items found in each.

    ``near_items`` names the items of which a document holds only edited passages.
    """
    found = contamination(read_corpus(spark, root, "documents"),
                          read_corpus(spark, root, "benchmark"), slop=SLOP)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
        F.array_join("near_items", ",").alias("near_items"))
