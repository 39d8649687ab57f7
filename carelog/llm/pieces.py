"""Tokenising documents with a SentencePiece BPE vocabulary, and turning ids back into text.

Words that are new to a task are encoded together: their characters lie in one flat array, and
each round finds every word's best pair, merges its occurrences from the left and compacts the
array, until no word has a pair left.  Known words are looked up.  Results are those of the
``sentencepiece`` library for models without text normalisation and with byte fallback.

Null and empty texts have no ids, and no ids give an empty text.  Texts of any length are encoded
whole.  Repeated rows are encoded one by one.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from carelog.llm.common import read_corpus

SPACE = "▁"
"""Stands for a blank in the vocabulary; a text starts with an extra one."""

MODEL_FILE = "piece_bpe_32k.model"
KNOWN_WORDS = 200_000
"""Words a Python worker remembers, the first it meets; frequent words are among them."""

WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
NO_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id with their scores, and the ids of the 256 byte pieces; ``key`` names them."""

    key: str
    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]
    special: frozenset[int]

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        return cls(hashlib.sha256(model.serialized_model_proto()).hexdigest(),
                   [model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids],
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
                   frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i)))

    def decoder(self) -> list[bytes]:
        """The bytes each id stands for."""
        table = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for value, i in enumerate(self.byte_ids):
            table[i] = bytes([value])
        for i in self.special:
            table[i] = b""
        return table


class PieceEncoder:
    """Encodes and decodes batches of texts.

    A symbol is a piece's id.  Characters without a piece get numbers above all ids and end up
    as byte pieces.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.size = len(vocabulary.pieces)
        plain = [i for i in range(self.size)
                 if i not in vocabulary.special and i not in set(vocabulary.byte_ids)]
        self.ids = {vocabulary.pieces[i]: i for i in plain}
        order = sorted({vocabulary.scores[i] for i in plain}, reverse=True)
        rank_of = {score: rank for rank, score in enumerate(order)}
        pairs = []
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self.symbol(piece[:cut]), self.symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((left << 32 | right, rank_of[vocabulary.scores[i]], i))
        self.keys, self.ranks, self.merged = (
            np.array(column, dtype=kind) for column, kind in
            zip(zip(*sorted(pairs), strict=True), (np.int64, np.int32, np.int64), strict=True))
        self.pairs = {key: (rank, i) for key, rank, i in pairs}
        self.ordered = self.order_dependent(pairs, rank_of, len(order))
        self.known: dict[str, int] = {}
        self.flat = np.empty(0, dtype=np.int32)
        self.starts = np.zeros(1, dtype=np.int64)

    def symbol(self, text: str) -> int | None:
        found = self.ids.get(text)
        return self.size + ord(text) if found is None and len(text) == 1 else found

    def order_dependent(self, pairs: list[tuple], rank_of: dict, n_ranks: int) -> np.ndarray:
        """Ranks whose merges can open a pair that is at least as good.

        Their occurrences in a word cannot be merged all at once.
        """
        found = np.zeros(n_ranks, dtype=bool)
        for key, rank, _ in pairs:
            for part in (key >> 32, key & 0xFFFFFFFF):
                if part < self.size:
                    own = rank_of[self.vocabulary.scores[part]]
                    found[own] |= rank <= own
        return found

    def merge_in_order(self, symbols: list[int]) -> list[int]:
        """One merge at a time: the best pair, the leftmost of equals."""
        after = list(range(1, len(symbols))) + [-1]
        before = list(range(-1, len(symbols) - 1))
        waiting: list[tuple] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0:
                key = symbols[at] << 32 | symbols[after[at]]
                if key in self.pairs:
                    heapq.heappush(waiting, (self.pairs[key][0], at, after[at], key))

        for at in range(len(symbols)):
            offer(at)
        while waiting:
            _, at, other, key = heapq.heappop(waiting)
            if after[at] != other or symbols[at] << 32 | symbols[other] != key:
                continue
            symbols[at], symbols[other] = self.pairs[key][1], -1
            after[at] = after[other]
            if after[at] >= 0:
                before[after[at]] = at
            after[other] = -1
            offer(before[at])
            offer(at)
        return [s for s in symbols if s >= 0]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words' symbols in one array, and for each the number of its word.

        Every round merges pairs in all unfinished words at once.
        """
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.int64)
        chars, place = np.unique(points, return_inverse=True)
        symbols = np.array([self.symbol(chr(c)) for c in chars], dtype=np.int64)[place]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done, owners = [symbols[:0]], [owner[:0]]
        while len(symbols):
            key = symbols[:-1] << 32 | symbols[1:]
            spot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            fits = (self.keys[spot] == key) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(fits, self.ranks[spot], NO_RANK), np.int32(NO_RANK))
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            length = np.diff(np.append(first, len(symbols)))
            best = np.minimum.reduceat(rank, first)
            chosen = (rank == np.repeat(best, length)) & (rank < NO_RANK)
            several = np.add.reduceat(chosen.astype(np.int32), first) > 1
            slow = several & self.ordered[np.where(best < NO_RANK, best, 0)]
            for k in np.flatnonzero(slow):
                part = symbols[first[k]:first[k] + length[k]].tolist()
                done.append(np.array(self.merge_in_order(part), dtype=np.int64))
                owners.append(np.full(len(done[-1]), owner[first[k]]))
            ready = np.repeat(best == NO_RANK, length)
            done.append(symbols[ready])
            owners.append(owner[ready])
            stay = np.repeat((best < NO_RANK) & ~slow, length)
            places = np.arange(len(symbols))
            last_free = np.maximum.accumulate(np.where(chosen, -1, places))
            merge = chosen & stay & ((places - last_free) % 2 == 1)
            at = np.flatnonzero(merge)
            symbols = symbols.copy()
            symbols[at] = self.merged[spot[at]]
            stay[at + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(done)[order], owner[order]

    def as_bytes(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same with characters that have no piece spelt in byte pieces."""
        bare = symbols >= self.size
        chars, kind = np.unique(symbols[bare] - self.size, return_inverse=True)
        spelt = [[self.vocabulary.byte_ids[b] for b in chr(c).encode()] for c in chars]
        table = np.array([(s + [0] * 4)[:4] for s in spelt], dtype=np.int64).reshape(-1, 4)
        length = np.ones(len(symbols), dtype=np.int64)
        length[bare] = np.array([len(s) for s in spelt], dtype=np.int64)[kind]
        longer = np.repeat(symbols, length)
        step = np.arange(len(longer)) - np.repeat(np.cumsum(length) - length, length)
        row = np.zeros(len(symbols), dtype=np.int64)
        row[bare] = kind
        inside = np.repeat(bare, length)
        longer[inside] = table[np.repeat(row, length)[inside], step[inside]]
        return longer, np.repeat(owner, length)

    def learn(self, words: list[str]) -> None:
        """Encode new words and remember their ids."""
        ids, owner = self.as_bytes(*self.encode_words(words))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)),
                              strict=True))
        self.flat = np.concatenate([self.flat, ids.astype(np.int32)])
        ends = self.starts[-1] + np.cumsum(np.bincount(owner, minlength=len(words)))
        self.starts = np.concatenate([self.starts, ends])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids start and end in it."""
        cut = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        kept = len(self.known)
        new = list(dict.fromkeys(w for words in cut for w in words if w not in self.known))
        if new:
            self.learn(new)
        n_words = np.array([len(words) for words in cut])
        number = np.fromiter((self.known[w] for words in cut for w in words), dtype=np.int64,
                             count=int(n_words.sum()))
        length = self.starts[number + 1] - self.starts[number]
        ends = np.append(0, np.cumsum(length))
        shift = np.repeat(self.starts[number] - ends[:-1], length)
        ids = self.flat[np.arange(ends[-1]) + shift]
        if len(self.known) > KNOWN_WORDS:
            for word in new:
                del self.known[word]
            self.starts = self.starts[:kept + 1].copy()
            self.flat = self.flat[:self.starts[-1]].copy()
        return ids, ends[np.append(0, np.cumsum(n_words))]


def text_slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[list[str]]:
    """Successive texts, null as empty, in lists of about ``max_bytes``; no text is cut."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= max_bytes:
            yield part
            part, size = [], 0
    if part:
        yield part


ENCODERS: dict[str, PieceEncoder] = {}
"""The encoder of this Python worker, which keeps its known words from task to task."""


def worker_encoder(vocabulary: Vocabulary) -> PieceEncoder:
    if vocabulary.key not in ENCODERS:
        ENCODERS.clear()
        ENCODERS[vocabulary.key] = PieceEncoder(vocabulary)
    return ENCODERS[vocabulary.key]


def decode_ids(flat: np.ndarray, ends: np.ndarray, table: list[bytes]) -> list[str]:
    """The texts of ids that lie in one array, each up to its end."""
    return [b"".join(map(table.__getitem__, flat[start:end].tolist())).decode(errors="replace")
            .removeprefix(" ") for start, end in pairwise(ends.tolist())]


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of a list of ids."""
    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = vocabulary.decoder()
        for lists in batches:
            rows = [np.array(row or [], dtype=np.int64) for row in lists.to_pylist()]
            yield pa.array([decode_ids(r, np.array([0, len(r)]), table)[0] for r in rows],
                           pa.string())

    return texts(ids)


def tokenize(docs: DataFrame, vocabulary: Vocabulary, keep: tuple[str, ...] = ("doc_id",),
             text: str = "text") -> DataFrame:
    """The columns ``keep`` of each document, its ``ids`` and the text ``decoded`` from them.

    Results leave the task slice by slice, so its memory does not grow with a batch of texts.
    """
    chosen = docs.select(*keep, docs[text]).toDF(*[f"c{k}" for k in range(len(keep) + 1)])
    names = [*chosen.columns[:-1], "ids", "decoded"]
    schema = StructType(chosen.schema.fields[:-1]).add("ids", ArrayType(IntegerType())).add(
        "decoded", StringType())

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = worker_encoder(vocabulary), vocabulary.decoder()
        for batch in batches:
            done = 0
            for part in text_slices(batch.column(len(keep))):
                flat, ends = encoder.encode(part)
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
                decoded = pa.array(decode_ids(flat, ends, table), pa.string())
                own = [batch.column(k).slice(done, len(part)) for k in range(len(keep))]
                done += len(part)
                yield pa.RecordBatch.from_arrays([*own, ids, decoded], names)

    return chosen.mapInArrow(tokens, schema).toDF(*keep, "ids", "decoded")


def tokenized_digests(docs: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    folder = model_dir or os.environ["TOKENIZER_DIR"]
    tokens = tokenize(docs, Vocabulary.load(os.path.join(folder, MODEL_FILE)))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(listed, 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return tokenized_digests(read_corpus(spark, root, "documents"))
