"""Personal data in documents, and the words that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their form.  They
are the protected entities.  A word next to an entity may reveal it even where the entity itself
was removed: if the entity stands near most occurrences of the word in the whole corpus, reading
the word tells which entity is meant.  The pointwise information between both, over all
documents, measures this.  Words beyond the limits are reported, and removed, like the entities.

Null and empty texts hold nothing.  Positions count code points, ends are exclusive.  Copies of a
whole text count as one piece of evidence; a passage that different texts share counts in each of
them.  Repeated rows get equal results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelog.llm.common import in_passes, let, read_corpus, settle, small_side
from carelog.llm.spans import span_list, without_spans

EMAIL_LOCAL = "A-Za-z0-9._%+-"
KINDS = {
    "email": rf"(?:\G|(?<![{EMAIL_LOCAL}]))[{EMAIL_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
"""Patterns without needless backtracking: a run of characters is tried from its start, or from
where the last match ended, and never given back."""

REACH = 80
"""Characters on either side of an entity whose words are its neighbours."""
MIN_EVIDENCE = 3
"""Different texts in which a word must stand near the same entity."""
MIN_SHARE = 0.5
"""Share of the different texts with a word that must have it near the entity."""
MIN_BITS = 5.0
"""Information, in bits, that the word must give about the entity."""

TERM_GAP = r"[^\p{L}\p{M}]+"
SPAN = "struct<start: int, rank: int, kind: string, end: int>"


def placed(text: Column, pattern: str | Column) -> Column:
    """All matches of a pattern as ``start``, ``end`` and ``value``, left to right.

    Splitting the text at the matches gives the stretches between them, and their lengths the
    positions.
    """
    whole = F.concat(F.lit("("), pattern if isinstance(pattern, Column) else F.lit(pattern),
                     F.lit(")"))
    none = F.array().cast("array<struct<start: int, end: int, value: string>>")

    def locate(found: Column) -> Column:
        parts = F.arrays_zip(found.alias("value"), F.slice(
            F.split(text, whole, -1), 1, F.size(found)).alias("gap"))
        begin = F.struct(F.lit(0).alias("end"), none.alias("done"))

        def add(seen: Column, part: Column) -> Column:
            start = seen.end + F.length(part["gap"])
            end = start + F.length(part["value"])
            return F.struct(end.alias("end"), F.array_append(seen.done, F.struct(
                start.alias("start"), end.alias("end"), part["value"].alias("value")))
                .alias("done"))

        return F.aggregate(parts, begin, add, lambda seen: seen.done)

    return let(F.regexp_extract_all(text, whole, F.lit(1)), lambda found: F.when(
        F.size(found) == 0, none).otherwise(locate(found)))


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    def value(place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(place % 2 == 1, digit).otherwise(
            F.when(doubled > 9, doubled - 9).otherwise(doubled))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0),
                       lambda total, place: total + value(place)) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def entity_spans(text: Column) -> Column:
    """The entities of a text, by start and then by kind."""
    value = F.coalesce(text, F.lit(""))

    def found(rank: int, kind: str) -> Column:
        return F.transform(
            F.filter(placed(value, KINDS[kind]), lambda m: is_valid(kind, m["value"])),
            lambda m: F.struct(m.start.alias("start"), F.lit(rank).alias("rank"),
                               F.lit(kind).alias("kind"), m.end.alias("end")).cast(SPAN))

    return F.sort_array(F.concat(*[found(rank, kind) for rank, kind in enumerate(KINDS)]))


def neighbours(spaced: Column, span: Column) -> Column:
    """The whole words of at least three letters within reach of a span.

    ``spaced`` is the text between two spaces.  One character beyond the reach is read on either
    side, so the outermost piece is empty unless a word is cut there.
    """
    first = F.greatest(span.start - REACH, F.lit(0))
    before = F.split(F.substring(spaced, first + 1, span.start - first + 1), TERM_GAP, -1)
    after = F.split(F.substring(spaced, span.end + 2, F.lit(REACH + 1)), TERM_GAP, -1)
    inner = F.concat(F.slice(before, 2, F.size(before)),
                     F.slice(after, 1, F.greatest(F.size(after) - 1, F.lit(0))))
    return F.array_distinct(F.filter(inner, lambda word: F.length(word) >= 3))


def word_rows(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    return docs.select(docs[id_col].alias("doc_id"), F.xxhash64(docs[text]).alias("text_key"),
                       F.explode(F.split(docs[text], TERM_GAP)).alias("term"))


def disclosing_terms(docs: DataFrame, found: DataFrame, id_col: str, text: str) -> DataFrame:
    """``entity``, ``term`` and ``bits`` for the words that reveal an entity."""
    evidence = (found.select("text_key", F.explode("mentions").alias("m"))
                .select("text_key", "m.entity", F.explode("m.terms").alias("term")).distinct())
    near = settle(evidence.groupBy("entity", "term").agg(F.count("*").alias("n_near"))
                  .where(F.col("n_near") >= MIN_EVIDENCE))
    terms = settle(near.select("term").distinct())
    words = word_rows(docs, id_col, text).select("text_key", "term").where(F.length("term") >= 3)
    counts = reduce(DataFrame.union, [
        words.join(part, "term").distinct().groupBy("term").agg(F.count("*").alias("n_texts"))
        for part in in_passes(terms)])
    entities = found.select(F.explode(F.array_distinct("mentions.entity")).alias("entity")).groupBy(
        "entity").agg(F.count("*").alias("n_entity"))
    total = found.agg(F.count("*").alias("n")).first()["n"]
    share = F.least(F.col("n_near") / F.col("n_texts"), F.lit(1.0))
    return (near.join(counts, "term").join(entities, "entity")
            .withColumn("bits", F.log2(share * total / F.col("n_entity")))
            .where((share >= MIN_SHARE) & (F.col("bits") >= MIN_BITS))
            .select("entity", "term", "bits"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's id, a hash ``text_key`` of its text, and its ``spans``.

    Spans of revealing words have the kind ``term`` and follow the entities that start with them.
    """
    value = F.coalesce(F.col("text"), F.lit(""))
    mentions = let(F.concat(F.lit(" "), value, F.lit(" ")), lambda spaced: F.transform(
        "spans", lambda s: F.struct(
            F.substring(spaced, s.start + 2, s.end - s.start).alias("entity"),
            neighbours(spaced, s).alias("terms"))))
    found = settle(docs.select(docs[id_col].alias("doc_id"), docs[text].alias("text"),
                               entity_spans(docs[text]).alias("spans"))
                   .select("doc_id", F.xxhash64("text").alias("text_key"), "spans",
                           mentions.alias("mentions")))
    terms = settle(disclosing_terms(docs, found, id_col, text).select("term").distinct())
    if terms.isEmpty():
        return found.select(F.col("doc_id").alias(id_col), "text_key", "spans")
    holders = settle(reduce(DataFrame.union, [word_rows(docs, id_col, text).join(part, "term")
                                              for part in in_passes(terms)])
                     .groupBy(F.col("doc_id").alias("holder"), F.col("text_key").alias("held"))
                     .agg(F.array_join(F.collect_set("term"), "|").alias("terms")))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{M}])(?:"), F.col("terms"),
                       F.lit(r")(?![\p{L}\p{M}])"))
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text].alias("text"),
                        F.xxhash64(docs[text]).alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("holder")) & (F.col("text_key") == F.col("held"))
    extra = settle(texts.join(small_side(holders), same).select(
        "holder", "held", F.transform(placed(F.col("text"), pattern), lambda m: F.struct(
            m.start.alias("start"), F.lit(len(KINDS)).alias("rank"), F.lit("term").alias("kind"),
            m.end.alias("end")).cast(SPAN)).alias("more")).dropDuplicates(["holder", "held"]))
    every = F.sort_array(F.concat("spans", F.coalesce("more", F.array().cast(f"array<{SPAN}>"))))
    return found.join(extra, same, "left").select(
        F.col("doc_id").alias(id_col), "text_key", every.alias("spans"))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's id and its text with entities and revealing words replaced by a mark."""
    found = find_personal_data(docs, id_col, text).select(
        F.col(id_col).alias("found_id"), "text_key", "spans").distinct()
    texts = docs.select(docs[id_col].alias(id_col), docs[text].alias(text),
                        F.xxhash64(docs[text]).alias("own_key"))
    same = F.col(id_col).eqNullSafe(F.col("found_id")) & (F.col("own_key") == F.col("text_key"))
    return texts.join(found, same).select(
        id_col, without_spans(F.col(text), F.col("spans")).alias(text))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of all documents: counts by kind, a digest of the entities, all spans."""
    found = find_personal_data(read_corpus(spark, root, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    entities = F.filter("spans", lambda s: s.kind != "term")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(span_list(entities), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
