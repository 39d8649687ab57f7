"""Toxicity of documents from a lexicon that tolerates misspelling.

The lexicon holds the terms that mark toxic training texts.  It is a trie, and a Levenshtein
automaton runs along it: one pass over a word tells whether it is a term or one edit away from
one.  States of the two together are worked out when first needed and remembered.

Around each term a window of words is looked at.  Terms inside quotation marks, or near words of
reporting, speak of abuse; terms near an address to the reader are abuse.  A logistic regression
weighs these counts.

Null and empty texts have no terms and get the score of a text without any.  If the labels do not
show both classes, every text gets their only value, or 0.  Whole texts are read; repeated rows
get equal scores, and repeated labels count once each.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelog.llm.common import broadcast_within, bucket_of, in_share, read_corpus, settle

MAX_EXAMPLES = 20_000
"""About how many labelled texts the regression is fitted on, chosen by hash."""

MIN_TEXTS = 2
"""A term must occur in at least so many toxic texts, and in more toxic than clean ones."""
MIN_CONTEXTS = 5
"""A term must follow at least so many different words, which copies of one text do not give."""
MIN_PRECISION = 0.9
SHORT_TERM = 5
"""Terms with fewer letters must be spelt exactly."""

WINDOW = 6
ADDRESS = frozenset("you your you're u tu te vous toi du dich dir ihr sie eres usted".split())
REPORT = frozenset("said says called wrote quote quoted term word dit mot sagte wort dijo".split())
QUOTES = "\"“”«»„"

QUOTED = re.compile(f"[{QUOTES}][^{QUOTES}\n]*[{QUOTES}]")
"""Two marks on one line; a mark without a partner quotes nothing."""
WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
FEATURES = ["exact", "misspelt", "quoted", "addressed", "reported"]


class TermAutomaton:
    """Recognises the terms of a lexicon with at most one insertion, deletion or replacement.

    A state is a set of places in the trie, each with the edits made to get there.
    """

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.length = [0]
        self.ends: dict[int, int] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.length.append(self.length[node] + 1)
                node = self.children[node][letter]
            self.ends[node] = len(term)
        self.states: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.places: list[frozenset] = []
        self.edits: list[int | None] = []
        self.start = self.number(self.skipping({(0, 0)}))

    def skipping(self, places: set[tuple[int, int]]) -> frozenset:
        """``places`` and those reached by leaving out a letter of a term."""
        return frozenset(places | {(child, 1) for node, edits in places if edits == 0
                                   for child in self.children[node].values()})

    def number(self, places: frozenset) -> int:
        if places not in self.states:
            self.states[places] = len(self.moves)
            self.moves.append({})
            self.places.append(places)
            found = [edits for node, edits in places if node in self.ends
                     and (edits == 0 or self.ends[node] >= SHORT_TERM)]
            self.edits.append(min(found, default=None))
        return self.states[places]

    def step(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.places[state]:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits))
            if edits == 0:
                reached.add((node, 1))
                reached.update((child, 1) for child in self.children[node].values())
        self.moves[state][letter] = target = self.number(self.skipping(reached))
        return target

    def distance(self, word: str) -> int | None:
        """Edits from ``word`` to the nearest term, or None beyond one."""
        state, moves = self.start, self.moves
        for letter in word:
            following = moves[state].get(letter)
            state = self.step(state, letter) if following is None else following
            if not self.places[state]:
                return None
        return self.edits[state]


def term_counts(text: str | None, automaton: TermAutomaton) -> list[int]:
    """The features of a text, see ``FEATURES``."""
    lowered = (text or "").lower()
    words = WORD.findall(lowered)
    hits = [(k, edits) for k, edits in enumerate(map(automaton.distance, words))
            if edits is not None]
    counts = [sum(edits == 0 for _, edits in hits), sum(edits == 1 for _, edits in hits), 0, 0, 0]
    if hits:
        starts = [m.start() for m in WORD.finditer(lowered)]
        edges = [edge for m in QUOTED.finditer(lowered) for edge in m.span()]
        for k, _ in hits:
            near = words[max(0, k - WINDOW):k] + words[k + 1:k + 1 + WINDOW]
            counts[2] += bisect(edges, starts[k]) % 2
            counts[3] += not ADDRESS.isdisjoint(near)
            counts[4] += not REPORT.isdisjoint(near)
    return counts


def term_features(text: Column, terms: list[str]) -> Column:
    """A struct of the logarithms of one plus each count."""
    @F.pandas_udf(", ".join(f"{name} int" for name in FEATURES))
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = TermAutomaton(terms)
        for texts in batches:
            yield pd.DataFrame([term_counts(t, automaton) for t in texts], columns=FEATURES)

    return F.transform(F.array(counts(text)), lambda c: F.struct(
        *[F.log1p(c[name]).alias(name) for name in FEATURES]))[0]


def learn_terms(examples: DataFrame) -> list[str]:
    """Terms that occur almost only in toxic texts and in many different contexts.

    All rows ``text`` and ``toxic`` count.  Terms of mostly toxic texts are found by counts that
    tasks add up before they move them.  Only for these, distinct pairs of the term and the word
    before it are compared, so copies of a text give no further evidence.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+(?:'[\p{L}\p{N}]+)?)"), 0)
    split = examples.select("toxic", words.alias("w"))
    mostly_toxic = settle(
        split.select("toxic", F.explode(F.array_distinct("w")).alias("term")).groupBy("term")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("n_toxic"))
        .where((F.col("n_toxic") >= MIN_TEXTS) & (2 * F.col("n_toxic") > F.col("n"))
               & (F.length("term") > 2)).select("term"))
    before = F.concat(F.array(F.lit("")), F.slice("w", 1, F.greatest(F.size("w") - 1, F.lit(0))))
    pairs = (split.select("toxic", F.inline(F.arrays_zip(F.col("w").alias("term"),
                                                         before.alias("last"))))
             .join(broadcast_within(mostly_toxic), "term", "left_semi")
             .groupBy("term", "last").agg(F.min("toxic").alias("toxic")))
    found = (pairs.groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("n_toxic"))
             .where((F.col("n_toxic") >= MIN_CONTEXTS)
                    & (F.col("n_toxic") >= MIN_PRECISION * F.col("n"))))
    return [row.term for row in found.orderBy(F.desc("n_toxic"), "term").collect()]


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Rows ``label_id``, ``text`` and ``toxic`` of all labelled texts."""
    known = labels.where("toxic IS NOT NULL").select(labels[id_col].alias("label_id"), "toxic")
    return docs.select(docs[id_col].alias("label_id"), docs[text].alias("text")).join(
        broadcast_within(known), "label_id")


def score_toxicity(docs: DataFrame, examples: DataFrame, id_col: str = "doc_id",
                   text: str = "text", max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Each document's id and ``score``, learned from ``examples`` with ``text`` and ``toxic``.

    All examples count for the lexicon; the regression is fitted on about ``max_examples``.
    """
    classes = [row.toxic for row in examples.select("toxic").distinct().collect()]
    if len(classes) < 2:
        return docs.select(docs[id_col].alias(id_col),
                           F.lit(float(classes[0] if classes else 0)).alias("score"))
    terms = learn_terms(examples)
    chosen = examples.where(in_share(F.xxhash64("text"), max_examples, examples.count()))
    rows = settle(chosen.select("toxic", term_features(F.col("text"), terms).alias("f"))
                  .select("toxic", "f.*"))
    model = LogisticRegression(labelCol="toxic", regParam=0.001, maxIter=50).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
    found = docs.select(docs[id_col].alias(id_col), term_features(docs[text], terms).alias("f"))
    total = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients, strict=True):
        total += float(weight) * F.col("f")[name]
    return found.select(id_col, (1 / (1 + F.exp(-total))).alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents, learned from labels of four fifths of them."""
    docs, labels = read_corpus(spark, root, "documents"), read_corpus(spark, root, "labels")
    held_out = F.coalesce(bucket_of(F.col("doc_id"), 5) == 0, F.lit(False))
    scored = score_toxicity(docs, labelled_texts(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
