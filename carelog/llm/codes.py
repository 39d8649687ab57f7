"""Short codes for vectors: product quantisation by exact ball k-means.

Every vector is cut into equal parts, and each part position has a codebook of its own.  A part's
code is the index of the nearest codebook entry.  Components are scaled to integers, so results do
not depend on how rows are spread or summed.

The parts that last chose an entry form its ball.  Only entries within twice the ball's radius can
win any of them over; they are the ball's neighbours.  Parts closer to their entry than half the
way to the nearest neighbour are the stable core and keep their code unseen.  Around it, each ring
is compared with those neighbours alone that are near enough to win.

A vector that is null, or holds a null, non-finite or larger component than ``LARGEST``, gets no
code.  Nor does one whose length is not that of the first vector by id, or, for the first, not a
multiple of the number of parts.  Equal distances go to the lower index.  Repeated rows count
each.  An empty table gives empty codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelog.llm.common import broadcast_within, read_corpus, settle

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
LARGEST = 2.0 ** 14
"""Squared distances of scaled parts with up to 1,024 components then fit into 64 bits."""


def usable(vector: Column) -> Column:
    """Whether all components are there, finite and at most ``LARGEST``."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False))),
                      F.lit(False))


def scaled(column: pa.Array, parts: int) -> np.ndarray:
    """Integer components, by row, part and position within the part."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).astype(np.int64).reshape(len(column), parts, -1)


def reassign(points: np.ndarray, codes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray,
                                                                                  np.ndarray]:
    """New codes of one part position and their squared distances, given the last codes.

    All comparisons are between squared distances: an entry j can only win a point of entry i, or
    tie, if the way from i to j is at most twice the point's distance to i.
    """
    gaps = ((entries[:, None] - entries) ** 2).sum(axis=2)
    own = ((points - entries[codes]) ** 2).sum(axis=1)
    chosen, least = codes.copy(), own.copy()
    for i in np.unique(codes):
        ball = np.flatnonzero(codes == i)
        reach = 4 * own[ball]
        neighbours = np.flatnonzero(gaps[i] <= reach.max())
        for j in neighbours[np.argsort(gaps[i][neighbours], kind="stable")]:
            if j == i:
                continue
            outside = reach >= gaps[i, j]
            ball, reach = ball[outside], reach[outside]
            distance = ((points[ball] - entries[j]) ** 2).sum(axis=1)
            wins = (distance < least[ball]) | ((distance == least[ball]) & (j < chosen[ball]))
            chosen[ball[wins]], least[ball[wins]] = j, distance[wins]
    return chosen, least


def assign(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The rows with new ``code`` (a byte per part) and ``error`` under these codebooks."""
    parts, names = len(codebooks), vectors.columns

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = scaled(batch["vector"], parts)
            last = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, parts)
            found = [reassign(points[:, p], last[:, p].astype(np.int64), codebooks[p])
                     for p in range(parts)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            errors = np.sum([least for _, least in found], axis=0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["label"], batch["vector"],
                 pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(errors)], names)

    return vectors.mapInArrow(coded, vectors.schema)


def new_entries(assigned: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry's mean over the parts that chose it, rounded down; unused entries stay.

    Tasks sum their own rows, so what is shuffled and collected has the size of the codebooks.
    """
    parts, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = scaled(batch["vector"], parts)
            codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, parts)
            total = np.zeros((parts, entries, width + 1), dtype=np.int64)
            for p in range(parts):
                order = np.argsort(codes[:, p], kind="stable")
                used, first = np.unique(codes[order, p], return_index=True)
                if len(used):
                    total[p, used, :width] = np.add.reduceat(points[order, p], first)
                    total[p, used, width] = np.diff([*first, len(order)])
            slots = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total.ravel()[slots])],
                                             ["slot", "total"])

    rows = (assigned.mapInArrow(sums, "slot long, total long").groupBy("slot")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    found = {row.slot: int(row.total) for row in rows}
    fresh = codebooks.copy()
    for p, e in np.ndindex(parts, entries):
        start = (p * entries + e) * (width + 1)
        count = found.get(start + width, 0)
        if count:
            fresh[p, e] = [found.get(start + d, 0) // count for d in range(width)]
    return fresh


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding",
                     label: str = "label", parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks by part, entry and position.

    The codes have the columns ``key``, ``label``, ``code`` (a byte per part) and ``error`` (the
    squared distance between the scaled vector and the entries that stand for it).  The codebooks
    start from the ``entries`` first vectors by id, at most 256.
    """
    spark = vectors.sparkSession
    rows = vectors.select(vectors[id_col].alias("key"), vectors[label].alias("label"),
                          vectors[vector].alias("vector"))
    rows = rows.where(usable(F.col("vector")) & (F.size("vector") > 0))
    by_id = [F.col("key").asc_nulls_last(), "vector"]
    first = rows.where(F.size("vector") % parts == 0).orderBy(*by_id).first()
    if first is None:
        coded = StructType(rows.schema.fields[:2]).add("code", "binary").add("error", "long")
        return spark.createDataFrame([], coded), np.empty((parts, 0, 0), dtype=np.int64)
    rows = rows.where(F.size("vector") == len(first.vector))
    start = pa.array([row.vector for row in rows.orderBy(*by_id).limit(entries).collect()])
    codebooks = scaled(start, parts).transpose(1, 0, 2)
    last = rows.select("*", F.lit(bytes(parts)).alias("code"), F.lit(0).cast("long").alias("error"))
    for _ in range(rounds):
        assigned = assign(last, codebooks).persist()
        codebooks = new_entries(assigned, codebooks)
        last.unpersist()
        last = assigned
    coded = settle(assign(last, codebooks).drop("vector"))
    last.unpersist()
    return coded, codebooks


def code_digests(vectors: DataFrame) -> DataFrame:
    """Every vector's code as text, its error and its label's, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(vectors)
    listed = ",".join(map(str, codebooks.ravel().tolist()))
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    errors = broadcast_within(settle(errors.withColumnRenamed("label", "of")))
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("key").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error",
                    "label_error",
                    F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings: 8 parts, 16 entries each."""
    return code_digests(read_corpus(spark, root, "embeddings"))
