"""Packing tokenised examples into training sequences.

A sequence has room for a number of tokens, of segments and of tokens that bear loss.  This is
vector bin packing: of the waiting examples that still fit, the next one is that whose demand has
the largest dot product with the room left, both as shares of the limits.  If none fits whole, one
is cut to use up the room.  A sequence that ends up short is cut at powers of two, so no sequence
needs padding.

Each task tokenises and packs its own part of the table with at most ``WAITING`` examples at hand,
so nothing is shuffled.

A null or empty text is an example of one token, the end mark.  Texts of any length are taken
whole and fill sequences of their own first.  Repeated rows are packed one by one, and null ids are
kept.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelog.llm.common import read_corpus

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
TEXT_END = "<|endoftext|>"
END_ID = 0

WAITING = 256
"""Examples a task holds back to choose from."""

PART_CHARS = 1 << 20
WORD_GAP = re.compile(r"(?<=\S) ")
"""No token reaches across a blank that follows a word, so long texts are encoded up to there."""


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


@dataclass(frozen=True)
class ByteVocabulary:
    """Byte-level BPE: token bytes with their ids; the next free id marks the end of a text."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, ranks_file: str) -> ByteVocabulary:
        with open(ranks_file, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split,
                                                                                  lines)})

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks,
                                 special_tokens={TEXT_END: len(self.ranks)})


def encode(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    """The ids of a whole text."""
    parts, start = [], 0
    while start < len(text):
        gap = WORD_GAP.search(text, start + PART_CHARS)
        end = gap.start() if gap else len(text)
        parts.append(encoding.encode_to_numpy(text[start:end], allowed_special="all"))
        start = end
    return np.concatenate(parts) if parts else np.empty(0, "<u4")


@dataclass
class Example:
    """Token ids of one row; those from ``start`` on wait to be packed, loss begins at ``loss``."""

    key: object
    ids: np.ndarray
    loss: int = 0
    start: int = 0

    def demand(self) -> tuple[int, int, int]:
        end = len(self.ids)
        return end - self.start, 1, end - max(self.start, self.loss)


Piece = tuple[Example, int, int]
"""An example with the start and the end of some of its tokens."""


class SequencePacker:
    """Fills sequences from a pool of waiting examples."""

    def __init__(self, limits: Limits):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens])
        self.waiting: list[Example] = []
        self.demands = np.zeros((WAITING, 3), dtype=np.int64)

    def head(self, example: Example, room: np.ndarray) -> int:
        """How many of the example's next tokens fit into the room."""
        free = max(example.loss - example.start, 0)
        return int(min(len(example.ids) - example.start, room[0], free + room[2]))

    def add(self, example: Example) -> Iterator[list[Piece]]:
        """Take an example in; whole sequences that it fills alone, or that the full pool gives."""
        while self.head(example, self.limits) == self.limits[0]:
            yield [self.cut(example, int(self.limits[0]))]
        if example.start < len(example.ids):
            self.demands[len(self.waiting)] = example.demand()
            self.waiting.append(example)
        while len(self.waiting) == WAITING:
            yield from self.fill()

    def cut(self, example: Example, size: int) -> Piece:
        start = example.start
        example.start += size
        return example, start, example.start

    def take(self, k: int, size: int) -> Piece:
        """The next ``size`` tokens of the k-th waiting example, which leaves when used up."""
        example = self.waiting[k]
        piece = self.cut(example, size)
        if example.start == len(example.ids):
            last = self.waiting.pop()
            if k < len(self.waiting):
                self.waiting[k] = last
                self.demands[k] = self.demands[len(self.waiting)]
        else:
            self.demands[k] = example.demand()
        return piece

    def fill(self) -> Iterator[list[Piece]]:
        """One sequence from the pool, or several if it ends up short."""
        room, pieces = self.limits.copy(), []
        while self.waiting and room[0] and room[1]:
            demands = self.demands[:len(self.waiting)]
            fits = (demands <= room).all(axis=1)
            if fits.any():
                product = demands @ (room / self.limits**2)
                best = int(np.where(fits, product, -1).argmax())
                size = int(demands[best, 0])
            else:
                free = demands[:, 0] - demands[:, 2]
                heads = np.minimum(np.minimum(demands[:, 0], room[0]), free + room[2])
                best = int(heads.argmax())
                size = int(heads[best])
                if not size:
                    break
            before = demands[best].copy()
            stays = size < before[0]
            pieces.append(self.take(best, size))
            after = self.demands[best] if stays else np.zeros(3, dtype=np.int64)
            room -= (size, 1, before[2] - after[2])
        yield from without_padding(pieces, int(self.limits[0]))

    def rest(self) -> Iterator[list[Piece]]:
        while self.waiting:
            yield from self.fill()


def without_padding(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """The pieces as one full sequence, or cut into sequences whose sizes are powers of two."""
    total = sum(end - start for _, start, end in pieces)
    if total == capacity:
        yield pieces
        return
    queue = pieces[::-1]
    for bit in reversed(range(total.bit_length())):
        room, part = total & 1 << bit, []
        while room:
            example, start, end = queue.pop()
            middle = min(end, start + room)
            part.append((example, start, middle))
            room -= middle - start
            if middle < end:
                queue.append((example, middle, end))
        if part:
            yield part


def pack_texts(docs: DataFrame, vocabulary: ByteVocabulary, limits: Limits = Limits(),
               id_col: str = "doc_id", text: str = "text", prompt: str | None = None,
               end_id: int = END_ID) -> DataFrame:
    """One row per piece of an example, with its place in a sequence.

    An example is the text's tokens and ``end_id``.  The tokens of the column ``prompt`` come
    first and bear no loss.  Returns ``id_col``, ``start`` (the example's tokens before the piece),
    ``ids`` (four bytes each, little-endian), ``example_tokens``, ``sequence_id`` and ``offset``
    (the sequence's tokens before the piece).
    """
    asked = F.lit(None).cast("string") if prompt is None else docs[prompt]
    chosen = docs.select(docs[id_col].alias("key"), asked.alias("prompt"), docs[text].alias("text"))
    schema = (StructType().add("key", chosen.schema["key"].dataType).add("start", "long")
              .add("ids", "binary").add("example_tokens", "long").add("sequence_id", "long")
              .add("offset", "long"))
    end = np.array([end_id], "<u4")

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Example]:
        encoding = vocabulary.encoding()
        for batch in batches:
            for key, first, then in zip(*batch.columns, strict=True):
                free = encode(first.as_py() or "", encoding)
                ids = encode(then.as_py() or "", encoding)
                yield Example(key.as_py(), np.concatenate([free, ids, end]), len(free))

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        packer = SequencePacker(limits)
        for example in examples(batches):
            yield from packer.add(example)
        yield from packer.rest()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_type = None
        rows, size = [], 0

        def as_batch() -> pa.RecordBatch:
            kinds = [key_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds,
                                                                strict=True)], schema.names)

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal key_type
            for batch in batches:
                key_type = batch.schema.field(0).type
                yield batch

        first_id = TaskContext.get().partitionId() << 33
        for number, sequence in enumerate(sequences(typed())):
            offset = 0
            for example, start, stop in sequence:
                rows.append((example.key, start, example.ids[start:stop].tobytes(),
                             len(example.ids), first_id + number, offset))
                offset += stop - start
            size += offset
            if size >= 1 << 18:
                yield as_batch()
                rows, size = [], 0
        if rows:
            yield as_batch()

    return chosen.mapInArrow(pieces, schema).withColumnRenamed("key", id_col)


def packed_pieces(docs: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie, with a checksum of every piece's ids."""
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    packed = pack_texts(docs, ByteVocabulary.load(os.path.join(folder, RANKS_FILE)))
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"),
                         F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset")


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packed_pieces(read_corpus(spark, root, "documents"))
