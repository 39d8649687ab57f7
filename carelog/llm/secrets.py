"""Secrets in documents: credentials, access keys, tokens.

Every rule is a regular expression.  From its syntax tree follows a Boolean query of trigrams
that any match must contain.  Each batch of texts gets an inverted index of the trigrams that
some rule asks for; posting lists are intersected and united as the query says, and only the
texts that remain are searched with the expression itself.  A rule without a mandatory trigram,
such as a run of hexadecimal digits, searches every text.

Null and empty texts have no secrets.  Positions count code points, ends are exclusive.
Repeated rows are searched one by one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelog.llm.common import read_corpus
from carelog.llm.spans import span_list, without_spans

SPANS = "array<struct<kind: string, start: int, end: int>>"
MAX_SPELLINGS = 64
"""A stretch of an expression with more literal spellings gives no trigrams."""


@dataclass(frozen=True)
class Rule:
    """``accept`` decides whether a match is long enough to be a secret."""

    kind: str
    pattern: str
    accept: Callable[[re.Match], bool] = lambda match: True


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 6),
    Rule("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
"""Reported first where several rules start at one place."""

MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"[sr]k_live_[A-Za-z0-9]{24,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """Trigrams that texts matching ``pattern`` contain, lower-cased.

    The query holds if for each of its clauses at least one set of trigrams is complete.
    An empty query holds for every text.
    """
    clauses: list[list[set[str]]] = []

    def close(spellings: set[str]) -> None:
        sets = [{s[i:i + 3].lower() for i in range(len(s) - 2)} for s in spellings]
        if all(sets) and sets not in clauses:
            clauses.append(sets)

    def extend(spellings: set[str], more: set[str]) -> set[str] | None:
        joined = {a + b for a in spellings for b in more}
        return joined if len(joined) <= MAX_SPELLINGS else None

    def spell(node: tuple) -> set[str] | None:
        """All strings a syntax node can match, or None if there are too many."""
        kind, value = node
        if kind is sre.LITERAL:
            return {chr(value)}
        if kind is sre.IN and all(k is sre.LITERAL for k, _ in value):
            return {chr(v) for _, v in value}
        if kind is sre.SUBPATTERN:
            return spell_all(value[-1])
        if kind is sre.BRANCH:
            parts = [spell_all(branch) for branch in value[1]]
            return None if None in parts else set().union(*parts)
        if kind is sre.MAX_REPEAT and value[1] == 1 and (once := spell_all(value[2])):
            return once | {""} if value[0] == 0 else once
        return None

    def spell_all(nodes: sre_parser.SubPattern) -> set[str] | None:
        found: set[str] | None = {""}
        for node in nodes:
            more = spell(node)
            found = extend(found, more) if more is not None else None
            if found is None:
                return None
        return found

    current = {""}
    for node in sre_parser.parse(pattern):
        more = spell(node)
        longer = extend(current, more) if more is not None else None
        if longer is None:
            close(current)
            longer = more or {""}
        current = longer
    close(current)
    return clauses


class SecretFinder:
    """Finds the spans of all rules in batches of texts."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = [(rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern))
                      for rule in rules]
        self.wanted = np.zeros(1 << 24, dtype=bool)
        for _, _, query in self.rules:
            for trigram in (t for clause in query for grams in clause for t in grams):
                self.wanted[self.code(trigram)] = True

    @staticmethod
    def code(trigram: str) -> int:
        return int.from_bytes(trigram.encode("latin-1"), "big")

    def postings(self, texts: list[str]) -> dict[int, np.ndarray]:
        """The texts, by number, that contain each wanted trigram."""
        encoded = [t.encode().lower() for t in texts]
        data = np.frombuffer(b"\0\0".join(encoded), dtype=np.uint8).astype(np.uint32)
        codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        places = np.flatnonzero(self.wanted[codes])
        starts = np.cumsum([0] + [len(e) + 2 for e in encoded[:-1]])
        owners = np.searchsorted(starts, places, side="right") - 1
        pairs = np.unique((codes[places].astype(np.int64) << 32) | owners)
        grams, first = np.unique(pairs >> 32, return_index=True)
        return dict(zip(grams.tolist(), np.split(pairs & 0xFFFFFFFF, first[1:]), strict=False))

    def candidates(self, query: list[list[set[str]]], index: dict[int, np.ndarray],
                   n_texts: int) -> np.ndarray:
        none = np.empty(0, dtype=np.int64)
        found = np.arange(n_texts)
        for clause in query:
            either = none
            for grams in clause:
                lists = sorted((index.get(self.code(g), none) for g in grams), key=len)
                every = lists[0]
                for other in lists[1:]:
                    every = np.intersect1d(every, other, assume_unique=True)
                either = np.union1d(either, every)
            found = np.intersect1d(found, either, assume_unique=True)
        return found

    def find(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """The spans of each text as kind, start and end, by start and then by rule."""
        spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        index = self.postings(texts) if texts else {}
        for number, (rule, expression, query) in enumerate(self.rules):
            for k in self.candidates(query, index, len(texts)):
                spans[k] += [(m.start(), number, m.end()) for m in expression.finditer(texts[k])
                             if rule.accept(m)]
        return [[(self.rules[number][0].kind, start, end) for start, number, end in sorted(found)]
                for found in spans]


def slices(texts: pd.Series, max_chars: int = 1 << 22) -> Iterator[list[str]]:
    """Successive texts, null as empty, in lists of about ``max_chars``; no text is cut."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= max_chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def secret_spans(text: Column) -> Column:
    """The secrets of a text as an array of ``kind``, ``start`` and ``end``."""
    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = SecretFinder()
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in found]
                             for part in slices(texts) for found in finder.find(part)],
                            dtype=object)

    return spans(text)


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents, in the same columns, with their secrets replaced by a mark."""
    found = docs.select(F.struct("*").alias("doc"), secret_spans(docs[text]).alias("spans"))
    clean = without_spans(F.col("doc")[text], F.col("spans"))
    return found.select(F.col("doc").withField(text, clean).alias("doc")).select("doc.*")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of all documents: counts of the basic kinds, a digest of them, and all spans."""
    found = read_corpus(spark, root, "documents").select(
        "doc_id", secret_spans(F.col("text")).alias("found"))
    base = [rule.kind for rule in BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(span_list(F.filter("found", lambda s: s.kind.isin(base))), 256)
        .alias("base_sha256"),
        span_list(F.col("found")).alias("spans"))
