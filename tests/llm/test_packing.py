"""Packed sequences hold every token once, within all limits, and ids equal the library's."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from carelog.llm import packing
from carelog.llm.packing import ByteVocabulary, Limits

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.load(os.path.join(FOLDER, packing.RANKS_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def made_texts(count=400, longest=900):
    rng = random.Random(3)
    words = ["the", "Straße", "niño", "don't", "12", "=", "\n", "  ", "日本", packing.TEXT_END]
    return [" ".join(rng.choices(words, k=rng.choice([1, 3, 40, longest]))) for _ in range(count)]


def test_ids_equal_the_library(vocabulary, library, monkeypatch):
    monkeypatch.setattr(packing, "PART_CHARS", 50)
    encoding = vocabulary.encoding()
    for text in [*made_texts(100), "", " " * 999, "x" * 999, "a\x1c b\x85 c  d"]:
        assert packing.encode(text, encoding).tolist() == library.encode(
            text, add_special_tokens=False).ids


def sequences_of(rows):
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        found[row.sequence_id].append(row)
    return found


def check_whole(rows, expected, capacity):
    """Every example's ids lie in exactly one piece each; offsets have no gaps."""
    by_doc = defaultdict(list)
    for row in rows:
        by_doc[row.doc_id].append(row)
    assert set(by_doc) == set(expected)
    for key, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces]).tolist()
        assert ids == expected[key]
        assert [p.start for p in pieces] == [0, *np.cumsum([len(p.ids) // 4 for p in pieces])[:-1]]
        assert {p.example_tokens for p in pieces} == {len(ids)}
    for pieces in sequences_of(rows).values():
        sizes = [len(p.ids) // 4 for p in pieces]
        assert [p.offset for p in pieces] == [0, *np.cumsum(sizes)[:-1]]
        total = sum(sizes)
        assert total == capacity or total & (total - 1) == 0 and total < capacity


def test_all_limits_hold_and_no_token_is_lost(spark, vocabulary, library):
    texts = made_texts()
    prompts = [None if k % 3 else t[:200] for k, t in enumerate(reversed(texts))]
    docs = spark.createDataFrame(list(zip(range(len(texts)), prompts, texts, strict=True)),
                                 "doc_id long, ask string, text string").repartition(3)
    limits = Limits(tokens=512, segments=5, loss_tokens=300)
    rows = packing.pack_texts(docs, vocabulary, limits, prompt="ask").collect()

    def ids(text):
        return library.encode(text or "", add_special_tokens=False).ids

    free = {k: len(ids(p)) for k, p in enumerate(prompts)}
    check_whole(rows, {k: ids(p) + ids(t) + [0] for k, (p, t) in
                       enumerate(zip(prompts, texts, strict=True))}, 512)
    for pieces in sequences_of(rows).values():
        assert len(pieces) <= 5
        assert sum(max(0, p.start + len(p.ids) // 4 - max(p.start, free[p.doc_id]))
                   for p in pieces) <= 300


def test_short_examples_stay_whole_where_they_fit(spark, vocabulary):
    docs = spark.createDataFrame([(k, "the " * (100 + k)) for k in range(64)],
                                 "doc_id long, text string").coalesce(1)
    rows = packing.pack_texts(docs, vocabulary).collect()
    full = [p for p in sequences_of(rows).values() if sum(len(r.ids) for r in p) == 4096]
    assert len(full) >= 8
    assert len(rows) <= 64 + len(full) + 11


def test_digests_of_odd_rows(spark, library):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (None, "same", 5), (3, "same", 5),
                                  (4, "x y " * 5000, 5)], "doc_id long, text string, start long")
    rows = packing.packed_pieces(docs).collect()
    assert sum(r.length for r in rows if r.doc_id == 4) == next(
        r.doc_tokens for r in rows if r.doc_id == 4)
    ends = {r.doc_id: r for r in rows if r.doc_id in (1, 2)}
    assert {(r.length, r.ids_crc32) for r in ends.values()} == {(1, zlib.crc32(bytes(4)))}
    same = library.encode("same", add_special_tokens=False).ids + [0]
    assert sum(r.length for r in rows if r.doc_id is None) == len(same)
    assert packing.packed_pieces(docs.limit(0)).collect() == []
