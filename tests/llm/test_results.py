"""Corpus operators against plain Python versions.

The texts are made up for these tests, addresses and credentials included.
"""

import os
import random
import re

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from carelog.llm import decontaminate, neardup, pieces, privacy, quality, secrets, toxicity


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def random_texts(letters, count=300, longest=60):
    rng = random.Random(7)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, longest)))
            for _ in range(count)]


def test_tokens_equal_the_library(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = random_texts("aetihnsor  \n.é▁1日=#") + [" " * 50 + "the", "\x00", "thehehe" * 9]
    rows = pieces.tokenize(table(spark, texts), pieces.Vocabulary.load(file)).collect()
    for row in rows:
        expected = library.encode(texts[row.doc_id])
        assert row.ids == expected
        assert row.decoded == library.decode(expected)


def test_repeated_windows(spark):
    texts = random_texts("ab  \n", longest=40)
    rows = quality.measure_documents(table(spark, texts).withColumn("source", F.lit("s")))
    for row in rows.collect():
        words = re.findall("[^\x20\x09-\x0D]+", texts[row.doc_id])
        windows = list(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))


def test_near_copies_form_components(spark):
    base = " ".join(f"w{k}" for k in range(400))
    texts = [base, base + " end", "other words entirely here", base.replace("w7 ", "x "), None, ""]
    found = {r.doc_id: r for r in neardup.near_duplicates(table(spark, texts)).collect()}
    prints = {k: r.fingerprint & (2**64 - 1) for k, r in found.items()}
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    assert {k: r.component_id for k, r in found.items()} == group


def test_chunks_lose_no_link(spark):
    values = [sum(1 << b for b in bits) for bits in [(), (1,), (1, 2), (40,), (40, 41, 42, 43)]]
    values += [(1 << 63) - 1 - v for v in values]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for chunk in (1, 2, 100):
        roots = neardup.components(neardup.linked_fingerprints(prints, chunk=chunk)).collect()
        assert {r.root for r in roots} == {0, min(values[5:])}
        assert len(roots) == len(values) - 2


def test_sign_bit_counts_as_one_bit():
    values = np.array([0, 1 - (1 << 63), 1 << 20, (1 << 20) + 6 - (1 << 63)], dtype=np.int64)
    assert {frozenset(link) for link in neardup.forest(values[:2], 2)} == {frozenset(
        int(v) for v in values[:2])}
    assert len(neardup.forest(values[2:], 3)) == 1
    assert neardup.forest(values[2:], 2) == []


def test_passages_are_found_word_by_word(spark):
    item = " ".join(f"t{k}" for k in range(20))
    texts = [f"a b {item} c", " ".join(item.split()[3:16]), " ".join(item.split()[3:15]), "T1, t2!"]
    items = spark.createDataFrame([(5, item), (6, "t1 t2")], "item_id long, text string")
    rows = decontaminate.contamination(table(spark, texts), items).orderBy("doc_id").collect()
    assert [(r.n_hit, r.items) for r in rows] == [(20, ["5", "6"]), (13, ["5"]), (0, []),
                                                  (2, ["6"])]


def test_secrets_are_redacted(spark):
    text = "é password: hunter22 and AKIA" + "B" * 16 + " but token=abc"
    docs = table(spark, [text]).withColumn("spans", secrets.secret_spans(F.col("text")))
    spans = docs.first().spans
    assert [text[s.start:s.end] for s in spans] == ["password: hunter22", "AKIA" + "B" * 16]
    assert secrets.redact_secrets(docs).first().text == (
        "é [REDACTED] and [REDACTED] but token=abc")


def test_words_that_reveal_an_address(spark):
    fillers = ["red", "green", "blue", "grey", "pink", "black"]
    texts = [f"{c} zanzibar writes ann@example.org about {c} things" for c in fillers]
    texts += [f"{c} things about nothing, he writes" for c in fillers * 40]
    rows = privacy.sanitise(table(spark, texts)).orderBy("doc_id").collect()
    assert "zanzibar" not in rows[0].text and "@" not in rows[0].text
    assert rows[10].text == texts[10]


def test_automaton_equals_edit_distance():
    terms = ["idiot", "trash", "scum"]
    automaton = toxicity.TermAutomaton(terms)

    def edits(term):
        letters = "abcdiotrshum"
        cuts = [(term[:i], term[i:]) for i in range(len(term) + 1)]
        return ({a + b[1:] for a, b in cuts if b} | {a + x + b for a, b in cuts for x in letters}
                | {a + x + b[1:] for a, b in cuts if b for x in letters})

    near = {w for t in terms if len(t) >= 5 for w in edits(t)} - set(terms)
    assert all(automaton.distance(t) == 0 for t in terms)
    assert all(automaton.distance(w) == 1 for w in near)
    assert all(automaton.distance(w) is None for w in ["scam", "idio tt", "", "tras hh", "xtrasx"])
