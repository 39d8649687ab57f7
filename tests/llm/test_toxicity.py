"""Toxicity scores.  Texts and insults are made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

from carelog.llm import toxicity


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(4)
    plain = [f"word{k}" for k in range(60)]
    rows = []
    for k in range(400):
        words = rng.choices(plain, k=20)
        if k % 4 == 0:
            words.insert(rng.randint(1, 19), "blorghead")
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    copied = "onlyonce " + " ".join(plain)
    rows += [(1000 + k, copied, 1) for k in range(30)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_terms_need_many_contexts(examples):
    assert toxicity.learn_terms(examples) == ["blorghead"]


def test_held_out_texts(spark, examples):
    texts = ["you blorghead go away", "you blorgheed go away", "word1 word2 word3", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scored = toxicity.score_toxicity(docs, examples.where("doc_id < 1000"))
    found = {r.doc_id: r.score for r in scored.collect()}
    assert found[0] > 0.5 and max(found[2], found[3], found[4]) < 0.5
    assert found[3] == found[4]


def test_rare_terms_count_though_few_texts_are_fitted(spark, examples):
    docs = spark.createDataFrame([(1, "such a blorghead")], "doc_id long, text string")
    scored = toxicity.score_toxicity(docs, examples.where("doc_id < 1000"), max_examples=100)
    assert scored.where(F.col("score") > 0.5).count() == 1


def test_unclosed_quotes_quote_nothing():
    automaton = toxicity.TermAutomaton(["blorghead"])
    quoted = toxicity.FEATURES.index("quoted")
    for text, expected in [('he said "blorghead" once', 1), ('5" tall\nblorghead "x" blorghead', 0),
                           ("„blorghead“ and «a blorghead»", 2), ('"a" blorghead "b"', 0)]:
        assert toxicity.term_counts(text, automaton)[quoted] == expected
