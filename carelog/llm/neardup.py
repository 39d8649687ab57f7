"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; each is the majority of that bit over the hashes of its
word shingles.  Two fingerprints link if at most ``max_bits`` bits differ.  The pigeonhole
principle finds all links: cut into ``max_bits + 2`` blocks, two linked fingerprints agree on at
least two whole blocks, so it is enough to compare fingerprints within each pair of blocks.

Equal fingerprints are merged first, so thousands of copies cost one row.  A bucket is compared
in chunks of bounded size, and each comparison returns a spanning forest instead of all links:
work is shared out and the output never grows with the square of a group.

Null and empty texts have fingerprint zero and are linked like any other.  Rows with a null id
take part, but never name a component; a component without any id has a null component id.
Repeated rows fall into the same component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelog.llm.common import read_corpus, settle

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
CHUNK = 1024
"""Fingerprints of one bucket that are compared in one go, at most about twice as many."""


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of one text; A-Z are lower-cased."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
                if len(words) >= shingle_words else [b" ".join(words)])
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def block_keys(value: Column, max_bits: int) -> Column:
    """One key for each pair of blocks: the number of the pair and the bits in it."""
    blocks = max_bits + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    keys = []
    for number, pair in enumerate(combinations(range(blocks), 2)):
        mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in pair)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("pair"),
                             value.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def forest(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected in ``values``, each to its group's smallest."""
    rest, links = np.unique(values), []
    while len(rest) > 1:
        group, front, rest = [rest[0]], [rest[0]], rest[1:]
        while front and len(rest):
            near = np.bitwise_count((rest ^ front.pop()).view(np.uint64)) <= max_bits
            if near.any():
                found = rest[near]
                group.extend(found)
                front.extend(found)
                rest = rest[~near]
        links += [(int(v), int(group[0])) for v in group[1:]]
    return links


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS,
                        chunk: int = CHUNK) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct values of ``prints.fingerprint``."""
    @F.pandas_udf("array<struct<a: long, b: long>>")
    def forests(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in forest(np.asarray(g), max_bits)]
                          for g in groups])

    keyed = prints.select("fingerprint", F.explode(block_keys(F.col("fingerprint"), max_bits))
                          .alias("key")).select("fingerprint", "key.*")
    shared = (keyed.groupBy("pair", "bits").agg(F.count("*").alias("n")).where("n > 1")
              .select("pair", "bits", F.ceil(F.col("n") / chunk).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    dealt = (keyed.join(shared, ["pair", "bits"])
             .select("pair", "bits", "fingerprint", own.alias("own"), F.explode(
                 F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")))
    groups = (dealt.groupBy("pair", "bits", F.least("own", "other").alias("x"),
                            F.greatest("own", "other").alias("y"))
              .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1))
    return groups.select(F.explode(forests("members")).alias("link")).select("link.*").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and its component's smallest node ``root``, for all nodes in links ``a``, ``b``.

    Alternates two steps until nothing changes: every node passes its smallest neighbour to its
    larger neighbours, then to its smaller ones.  Each step is a grouping and a join.
    """
    def relink(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.union(edges.select(F.col("b"), F.col("a")))
        low = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn(
            "low", F.least("a", "low"))
        joined = edges.join(low, "a")
        if larger:
            moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
                low.select("a", F.col("low").alias("b")))
        return moved.where("a <> b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")))
                     .first())

    edges = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct())
    before, now = None, state(edges)
    while now != before:
        edges = settle(relink(relink(edges, larger=True), larger=False))
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's id, ``fingerprint`` and ``component_id``, the smallest id it reaches."""
    marked = settle(docs.select(docs[id_col].alias(id_col),
                                fingerprint(docs[text], shingle_words).alias("fingerprint")))
    prints = settle(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    roots = components(linked_fingerprints(prints, max_bits))
    rooted = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (marked.join(rooted.join(named, "root").select("fingerprint", "component_id"),
                        "fingerprint")
            .select(id_col, "fingerprint", "component_id"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id of each component, with all its columns.

    Of repeated rows with that id one stays.  Rows without an id cannot be told apart and stay.
    """
    found = near_duplicates(docs, id_col, text, shingle_words, max_bits)
    first = found.where(F.col(id_col) == F.col("component_id")).select(
        F.col("component_id").alias("first_id")).distinct()
    rows = docs.select(docs[id_col].alias("id"), F.struct("*").alias("doc"))
    once = Window.partitionBy("first_id").orderBy("first_id")
    named = (rows.join(first, rows["id"] == first["first_id"])
             .withColumn("copy", F.row_number().over(once)).where("copy = 1"))
    return named.select("doc").union(rows.where("id IS NULL").select("doc")).select("doc.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and component of all documents."""
    found = near_duplicates(read_corpus(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                        .alias("fingerprint"), "component_id")
