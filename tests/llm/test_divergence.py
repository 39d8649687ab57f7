"""Source differences equal sums over every term, in plain integers."""

import random
import re
from collections import Counter, defaultdict

import pytest

from carelog.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, count long"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def plain_divergence(docs, min_docs=10, top=10):
    rows, groups, in_docs = [], defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in docs:
        terms = [lower(t) for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))

    def apart(p, q):
        return (p - q) ** 2 // (p + q)

    for lang in {g[0] for g in groups}:
        kept = sorted(t for t, n in in_docs[lang].items() if n >= min_docs)
        own = {s: c for (of, s), c in groups.items() if of == lang}
        own[None] = sum(own.values(), Counter())
        shares = {}
        for source, counts in own.items():
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            shares[source] = [1 + 10**9 * (counts[t] + 2) // total for t in kept]
        for source in own.keys() - {None}:
            pairs = [(-sum(map(apart, shares[source], shares[s])), s)
                     for s in own if s not in (None, source)]
            terms = [(-apart(p, q), t) for t, p, q in
                     zip(kept, shares[source], shares[None], strict=True)
                     if own[source][t] and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows += [(lang, source, part, item, -value, k + 1)
                         for k, (value, item) in enumerate(found)]
    return sorted(rows)


def made_docs(count=500):
    rng = random.Random(count)
    words = ["the", "The", "a1b", "über", "ÜBER", "x_y", "don't", *(f"{a}{b}" for a in "klmnopq"
                                                                   for b in "rstuvwz")]
    sources = [None, "", "big", "big", "big", "tiny", "é", "mid"]
    return [(k, " ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "fr", None]),
             rng.choice(sources), "x", 1) for k in range(count)]


@pytest.mark.parametrize("held,part", [(500_000, 1 << 22), (3, 5)])
def test_equals_sums_over_all_terms(spark, monkeypatch, held, part):
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    monkeypatch.setattr(divergence, "PART_BYTES", part)
    docs = made_docs()
    docs += [*docs[:3], (900, None, "de", "a", "", 0), (901, "seldom", "de", "b", "", 0),
             (902, "", "de", None, "", 0), (903, "the " * 5000, "en", "only", "", 0)]
    found = divergence.source_divergence(spark.createDataFrame(docs, SCHEMA).repartition(4))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in found.collect()) == plain_divergence(docs)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
