"""Likelihoods of texts against plain Python counts.  The texts are made up for these tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carelog.llm import bitmix

WORDS = "the ward room nurse takes notes while patients wait near a green door Über été".split()


def made_up_texts(count=120):
    rng = random.Random(3)
    return [" ".join(rng.choices(WORDS, k=rng.randint(0, 40))) for _ in range(count)] + [None, ""]


def scores(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in bitmix.score_texts(docs, F.col("doc_id") % 10 != 0).collect()}


def test_token_scores_equal_plain_counts(spark):
    texts = made_up_texts()
    tokens = [[w.translate({c: c + 32 for c in range(65, 91)})
               for w in re.findall("[^\x20\x09-\x0D]+", t or "")] + [None] for t in texts]
    counts = Counter(t for k, part in enumerate(tokens) if k % 10 for t in part)
    total = counts.total()
    for k, row in scores(spark, texts).items():
        assert (row.n_tokens, row.train_tokens) == (len(tokens[k]), total)
        assert row.n_known == sum(t in counts for t in tokens[k])
        assert row.base_score == pytest.approx(sum(
            math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens[k]))


def test_bits_are_counted_exactly():
    rng = np.random.default_rng(5)
    key = np.unique(rng.integers(0, 1 << 11, 300))
    times = rng.integers(0, 9, len(key))
    for bit in range(8):
        found = zip(*bitmix.node_counts(key, times, bit), strict=True)
        for k, pair in zip(key, found, strict=True):
            same = times[key >> (8 - bit) == k >> (8 - bit)]
            ones = (key[key >> (8 - bit) == k >> (8 - bit)] >> (7 - bit)) & 1
            assert pair == (same[ones == 0].sum(), same[ones == 1].sum())


def test_chances_of_all_bytes_add_up_to_one():
    """After one context, whatever was learned before it."""
    seen, _ = bitmix.stretches(made_up_texts()[:50])
    stretch, times = np.unique(seen, return_counts=True)
    context = stretch[len(stretch) // 2] >> 8 << 8
    every = np.union1d(stretch, context + np.arange(256))
    learned = np.zeros(len(every), dtype=np.int64)
    learned[np.searchsorted(every, stretch)] = times
    short, place = np.unique(every & 0xFFFFFF, return_inverse=True)
    model = bitmix.BitMixture(short, np.bincount(place, learned).astype(np.int64))
    cost = model.costs(every, learned)
    assert (2.0 ** -cost[every >> 8 == context >> 8]).sum() == pytest.approx(1)


def test_rare_parts_count_the_same_when_looked_up(spark):
    texts = [*made_up_texts(30), "the ward", "the ward"]
    docs = spark.createDataFrame([(k, t, k, True) for k, t in enumerate(texts)]
                                 + [(0, texts[0], 0, True)],
                                 "doc_id long, text string, text_key long, learned boolean")
    costs, counts = bitmix.stretch_costs(docs), bitmix.count_tokens(docs.where("doc_id > 3"))
    found = [{r.doc_id: r for r in bitmix.text_likelihoods(docs, costs, counts, a, b).collect()}
             for a, b in ((0, 0), (100, 5), (1_000_000, 1_000_000))]
    assert found[0][0].copies == 2 and len(found[0]) == len(texts)
    for k, row in found[0].items():
        assert tuple(row) == pytest.approx(tuple(found[1][k])) == tuple(found[2][k])


def test_contexts_stay_whole():
    rows = pd.DataFrame({"context": np.repeat(np.arange(40), np.arange(40) % 7 + 1)})
    batches = [rows[k:k + 5] for k in range(0, len(rows), 5)]
    tables = list(bitmix.whole_contexts(batches, size=10))
    assert pd.concat(tables).equals(rows) and len(tables) > 5
    assert sum(t["context"].nunique() for t in tables) == 40


def test_held_out_texts_of_the_same_kind_are_likelier(spark):
    texts = made_up_texts()
    texts[0], texts[10] = "the nurse takes notes near a door", "zq xj kv wq pzx jjq vvk qqz xkcd"
    row = scores(spark, texts)
    assert row[0].bits_per_byte < 2 < row[10].bits_per_byte


def test_nothing_learned_means_even_chances(spark):
    docs = spark.createDataFrame([(1, "abc"), (2, None)], "doc_id long, text string")
    rows = bitmix.score_texts(docs, F.lit(False)).collect()
    assert [r.bits_per_byte for r in rows] == [8, 8]
