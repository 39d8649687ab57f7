"""Languages of a document, as a mixture.

Training texts give, for each language, the frequencies of hashed 4-byte sequences.  In a new
text every word has a likelihood under each language; expectation-maximisation finds the
proportions that explain all words best.  Languages are added one at a time, the most likely
first, as long as the likelihood grows by more than a penalty for each further language.

A text that is null or has no letter is ``und`` with score 0, as is every text if there was
nothing to learn from.  Languages with equal proportions are taken in alphabetical order.
Texts are read whole, whatever their length; repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelog.llm.common import bucket_of, read_corpus
from carelog.llm.secrets import slices

UNKNOWN = "und"
BUCKETS = 1 << 16
SMOOTHING = 0.5
ROUNDS = 8
"""Expectation-maximisation steps for each set of languages."""

def sequence_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the 4-byte sequence at each byte but the last three."""
    d = data.astype(np.uint32)
    code = d[:-3] | d[1:-2] << 8 | d[2:-1] << 16 | d[3:] << 24
    return (code * np.uint32(2654435761)) >> np.uint32(16)


def as_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased texts in one array, each framed by blanks, and their starts."""
    framed = [b" " + t.lower().encode() + b"   " for t in texts]
    starts = np.cumsum([0] + [len(f) for f in framed])
    return np.frombuffer(b"".join(framed), dtype=np.uint8), starts


def count_sequences(docs: DataFrame) -> DataFrame:
    """``lang``, ``bucket`` and ``n`` over all rows of ``lang``, ``text``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                total = totals.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                for texts in slices(rows["text"]):
                    data, _ = as_bytes(texts)
                    total += np.bincount(sequence_buckets(data), minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    return (docs.select("lang", "text").mapInPandas(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


class LanguageModel:
    """Log-probabilities of sequences by language; its size is fixed by buckets and languages."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        table = np.full((BUCKETS, len(self.languages)), SMOOTHING)
        for k, lang in enumerate(self.languages):
            own = counts[counts["lang"] == lang]
            table[own["bucket"].to_numpy(), k] += own["n"].to_numpy()
        self.table = np.log(table / table.sum(axis=0)).astype(np.float32)

    def word_likelihoods(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each word its log-likelihood by language, and the first word of each text."""
        data, starts = as_bytes(texts)
        blank = data <= 32
        begins = np.flatnonzero(blank & ~np.append(blank[1:], True))
        begins = np.union1d(begins, starts[:-1])
        scores = np.add.reduceat(self.table[sequence_buckets(data)], begins, axis=0)
        return scores, np.searchsorted(begins, starts[:-1])

    def mixtures(self, texts: list[str]) -> np.ndarray:
        """Language proportions of each text; they are zero outside its selected set."""
        words, first = self.word_likelihoods(texts)
        top = words.max(axis=1, keepdims=True)
        chances = np.exp(words - top)
        n_words = np.diff(np.append(first, len(words)))
        n_langs = len(self.languages)
        result = np.zeros((len(texts), n_langs))
        best = np.full(len(texts), -np.inf)
        everywhere = np.full((len(texts), n_langs), 1 / n_langs)
        order = np.argsort(-self.fit(chances, n_words, everywhere)[0], axis=1, kind="stable")
        active = np.arange(len(texts))
        for size in range(1, n_langs + 1):
            own = np.repeat(np.isin(np.arange(len(texts)), active), n_words)
            start = np.zeros((len(active), n_langs))
            np.put_along_axis(start, order[active, :size], 1 / size, axis=1)
            share, fitted = self.fit(chances[own], n_words[active], start)
            value = fitted - size * np.log(n_words[active] + 1)
            better = value > best[active]
            active, share, value = active[better], share[better], value[better]
            result[active], best[active] = share, value
            if not len(active):
                break
        return result

    @staticmethod
    def fit(chances: np.ndarray, n_words: np.ndarray, share: np.ndarray,
            ) -> tuple[np.ndarray, np.ndarray]:
        """Expectation-maximisation from ``share``; the proportions and their log-likelihood."""
        first = np.cumsum(n_words) - n_words
        for _ in range(ROUNDS if (share > 0).sum(axis=1).max() > 1 else 0):
            parts = np.repeat(share, n_words, axis=0) * chances
            parts /= parts.sum(axis=1, keepdims=True) + 1e-30
            share = np.add.reduceat(parts, first, axis=0) / n_words[:, None]
        total = (np.repeat(share, n_words, axis=0) * chances).sum(axis=1)
        return share, np.add.reduceat(np.log(total + 1e-30), first)


def learn_languages(docs: DataFrame) -> LanguageModel:
    """A model from the rows of ``docs`` with ``text`` and ``lang``."""
    return LanguageModel(count_sequences(docs.where("lang IS NOT NULL AND text IS NOT NULL"))
                         .toArrow().to_pandas())


def language_mixture(text: Column, model: LanguageModel) -> Column:
    """The leading language of a text, its proportion, and the proportions of all."""
    @F.pandas_udf("lang string, score double, mixture map<string, double>")
    def mixtures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for texts in slices(batch):
                shares = (model.mixtures(texts) if model.languages
                          else np.zeros((len(texts), 0)))
                for words, share in zip(texts, shares, strict=True):
                    if not len(share) or not any(map(str.isalpha, words)):
                        rows.append((UNKNOWN, 0.0, {}))
                        continue
                    lead = int(share.argmax())
                    rows.append((model.languages[lead], min(1.0, float(share[lead])),
                                 {model.languages[k]: float(share[k])
                                  for k in np.flatnonzero(share)}))
            yield pd.DataFrame(rows, columns=["lang", "score", "mixture"])

    return mixtures(text)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Each document's id, ``lang_pred``, ``score`` and ``mixture``."""
    found = docs.select(docs[id_col].alias(id_col), language_mixture(docs[text], model).alias("m"))
    return found.select(id_col, F.col("m.lang").alias("lang_pred"), "m.score", "m.mixture")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of them."""
    docs = read_corpus(spark, root, "documents")
    held_out = F.coalesce(bucket_of(F.col("doc_id"), 4) == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture")
