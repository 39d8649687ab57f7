"""Likelihood of documents under a bitwise mixture of context models.

A text is predicted bit by bit.  For each of the last one to five bytes as context, a predictor
knows how often a bit was 0 or 1 in all training texts.  An online logistic mixer combines the
predictors with weights gated by the bit's place and by the longest context seen before; a
refinement table then corrects the mixed prediction where it was wrong on average.  The sum over
all bits is the log-probability of the text and its end, and gives the bits per byte.

The work is done on the distinct stretches of six bytes of all texts.  Spark keeps them in a table
hashed by their last three context bytes, so all stretches that share a longer context meet in one
task, whose size is bounded however large the corpus is.  Counts are exact, and more text gives a
larger model.  Mixer and refinement learn in these tasks from all training texts, each stretch
from counts without one of its own occurrences; what the tasks learned is then averaged.

Null and empty texts consist of their end only.  Repeated rows get equal scores.  Without training
texts every bit has probability one half.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import compress, repeat
from operator import not_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelog.llm.common import bucket_of, read_corpus, settle
from carelog.llm.secrets import slices

ORDERS = 5
SHARED_ORDERS = 2
"""Contexts up to this length are few (below 2**24 with the next byte) and known to every task."""
PRIOR = 0.4
"""Added to both counts of a predictor."""
CHUNK = 1_000_000
"""About how many stretches a task works on at once; those of one context stay together."""
BLOCK = 8192
"""Stretches between two updates of the mixer."""
STEPS = 24
"""Intervals of the mixed prediction in the refinement table."""
LIMIT = 12.0
"""Greatest mixed logit."""

FREQUENT_STRETCHES = 2_000_000
"""At most so many frequent stretches and their costs are sent to all executors."""
FREQUENT_TOKENS = 200_000
"""At most so many frequent tokens and their counts are sent to all executors."""
END = b"\n"
"""Stands for the end of a text, which no word can equal."""


def stretches(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the five before it as one number, and where each text starts.

    A-Z are lower-cased, a zero byte ends each text, and a text starts after zero bytes.  The byte
    itself is the lowest of the number, the one before it the next.
    """
    encoded = [b"\0" * ORDERS + t.encode().lower() + b"\0" for t in texts]
    data = np.frombuffer(b"".join(encoded), dtype=np.uint8).astype(np.int64)
    length = np.array([len(e) for e in encoded])
    value = np.zeros(len(data) - ORDERS, dtype=np.int64)
    for back in range(ORDERS + 1):
        value |= data[ORDERS - back:len(data) - back] << (8 * back)
    first = np.cumsum(length) - length
    inside = np.ones(len(value), dtype=bool)
    for k in range(ORDERS):
        inside[first[1:] - 1 - k] = False
    return value[inside], first - ORDERS * np.arange(len(texts))


def count_stretches(docs: DataFrame) -> DataFrame:
    """How often each ``stretch`` occurs in all rows of ``text``, and in those to be ``learned``.

    All stretches with the same last three context bytes lie side by side in one partition.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for learned, rows in batch.groupby("learned"):
                for texts in slices(rows["text"], 1 << 23):
                    value, times = np.unique(stretches(texts)[0], return_counts=True)
                    yield pd.DataFrame({"stretch": value, "n": times,
                                        "learned": times * int(learned)})

    context = F.shiftright("stretch", 8).bitwiseAND(F.lit(0xFFFFFF)).cast("int")
    return (docs.select("text", "learned")
            .mapInPandas(count, "stretch long, n long, learned long")
            .withColumn("context", context).repartition("context").groupBy("context", "stretch")
            .agg(F.sum("n").alias("n"), F.sum("learned").alias("learned"))
            .sortWithinPartitions("context"))


def whole_contexts(batches: Iterable[pd.DataFrame], size: int = CHUNK) -> Iterator[pd.DataFrame]:
    """The rows of a partition in tables of about ``size`` rows that part no context."""
    held, rows, wanted = [], 0, size
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= wanted:
            table = pd.concat(held)
            last = table["context"].to_numpy() == table["context"].iloc[-1]
            if not last.all():
                yield table[~last]
            held, rows = [table[last]], int(last.sum())
            wanted = max(size, 2 * rows)
    if rows:
        yield pd.concat(held)


def node_counts(key: np.ndarray, times: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """How often a bit was 0 and 1 after each key's context and the bits before it.

    Keys are distinct, sorted, and end in the byte itself.
    """
    node = key >> (8 - bit)
    start = np.flatnonzero(np.diff(node, prepend=-1))
    length = np.diff(start, append=len(node))
    ones = np.add.reduceat(times * (key >> (7 - bit) & 1), start)
    return (np.repeat(np.add.reduceat(times, start) - ones, length), np.repeat(ones, length))


def starting_weights() -> np.ndarray:
    return np.full((8 * (ORDERS + 1), ORDERS), 1.5 / ORDERS)


@dataclass
class BitMixture:
    """Mixer weights by gate, refinement by node and prediction, and counts of short contexts."""

    short: np.ndarray
    short_times: np.ndarray
    weights: np.ndarray = field(default_factory=starting_weights)
    refined: np.ndarray = field(default_factory=lambda: np.zeros(256 * STEPS))

    def predictors(self, stretch: np.ndarray, learned: np.ndarray,
                   ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each order the distinct contexts with their next byte, their counts, and each
        stretch's place among them."""
        found = []
        for order in range(1, ORDERS + 1):
            mask = (1 << 8 * (order + 1)) - 1
            own, times = ((self.short, self.short_times) if order <= SHARED_ORDERS
                          else (stretch, learned))
            key, place = np.unique(own & mask, return_inverse=True)
            times = np.bincount(place, times).astype(np.int64)
            if order <= SHARED_ORDERS:
                place = np.searchsorted(key, stretch & mask)
            found.append((key, times, place))
        return found

    def bits(self, stretch: np.ndarray, learned: np.ndarray, leave_out: int = 0,
             ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Inputs, gate, node and true value of each of the eight bits of the last bytes.

        ``leave_out`` occurrences of the stretch itself are taken off all counts.
        """
        orders = self.predictors(stretch, learned)
        for bit in range(8):
            truth = stretch >> (7 - bit) & 1
            inputs = np.empty((len(stretch), ORDERS))
            seen = np.zeros(len(stretch), dtype=np.int64)
            for k, (key, times, place) in enumerate(orders):
                zeros, ones = node_counts(key, times, bit)
                zero = zeros[place] - leave_out * (1 - truth)
                one = ones[place] - leave_out * truth
                inputs[:, k] = np.log((one + PRIOR) / (zero + PRIOR))
                seen += zero + one > 0
            yield inputs, bit * (ORDERS + 1) + seen, 1 << bit | (stretch & 255) >> (8 - bit), truth

    def mix(self, inputs: np.ndarray, gate: np.ndarray, node: np.ndarray,
            ) -> tuple[np.ndarray, np.ndarray]:
        """The mixed logit of a one, and its cell of the refinement table."""
        logit = np.clip(np.einsum("nk,nk->n", inputs, self.weights[gate]), -LIMIT, LIMIT)
        step = np.minimum((logit + LIMIT) * (STEPS / (2 * LIMIT)), STEPS - 1).astype(np.int64)
        return logit, node * STEPS + step

    def costs(self, stretch: np.ndarray, learned: np.ndarray) -> np.ndarray:
        """Bits needed for the last byte of each stretch."""
        cost = np.zeros(len(stretch))
        for inputs, gate, node, truth in self.bits(stretch, learned):
            logit, cell = self.mix(inputs, gate, node)
            cost += np.logaddexp(0, (1 - 2 * truth) * (logit + self.refined[cell]))
        return cost / np.log(2)


def weight_corrections(model: BitMixture, chunks: Iterable[pd.DataFrame]) -> pd.DataFrame:
    """What the mixer learns online from a partition: changes of its weights times their evidence.

    After each block the weights of a gate take a Newton step with all curvature met so far.
    """
    weights = model.weights.copy()
    curve = np.tile(10.0 * np.eye(ORDERS), (len(weights), 1, 1))
    mass = np.zeros(len(weights))
    for chunk in chunks:
        mixed = chunk[chunk["learned"] > 0].sample(frac=1, random_state=1)
        stretch, times = mixed["stretch"].to_numpy(), mixed["learned"].to_numpy()
        for inputs, gate, _, truth in model.bits(stretch, times, leave_out=1):
            for start in range(0, len(stretch), BLOCK):
                block = slice(start, start + BLOCK)
                for g in np.unique(gate[block]):
                    rows = start + np.flatnonzero(gate[block] == g)
                    x, n = inputs[rows], times[rows]
                    chance = 1 / (1 + np.exp(-np.clip(x @ weights[g], -LIMIT, LIMIT)))
                    spread = n * np.maximum(chance * (1 - chance), 0.01)
                    curve[g] += (x * spread[:, None]).T @ x
                    weights[g] += np.linalg.solve(curve[g], x.T @ (n * (truth[rows] - chance)))
                    mass[g] += n.sum()
    return pd.DataFrame({"cell": np.arange(weights.size),
                         "change": ((weights - model.weights) * mass[:, None]).reshape(-1),
                         "mass": np.repeat(mass, ORDERS)})


def refinement_corrections(model: BitMixture, chunks: Iterable[pd.DataFrame]) -> pd.DataFrame:
    """How far the mixed predictions of a partition are off in each refinement cell."""
    change, mass = np.zeros((2, len(model.refined)))
    for chunk in chunks:
        known = chunk[chunk["learned"] > 0]
        stretch, times = known["stretch"].to_numpy(), known["learned"].to_numpy()
        for inputs, gate, node, truth in model.bits(stretch, times, leave_out=1):
            logit, cell = model.mix(inputs, gate, node)
            chance = 1 / (1 + np.exp(-logit))
            change += np.bincount(cell, times * (truth - chance), len(change))
            mass += np.bincount(cell, times * chance * (1 - chance), len(mass))
    return pd.DataFrame({"cell": np.arange(len(change)), "change": change, "mass": mass})


def average_corrections(counted: DataFrame, model: BitMixture, size: int,
                        learn: Callable[[BitMixture, Iterable[pd.DataFrame]], pd.DataFrame],
                        ) -> np.ndarray:
    """Corrections that ``learn`` finds in all partitions, averaged by their evidence."""
    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = learn(model, whole_contexts(batches))
        yield found[found["mass"] > 0]

    found = (counted.mapInPandas(task, "cell int, change double, mass double").groupBy("cell")
             .agg((F.sum("change") / (F.sum("mass") + 1)).alias("change")).toArrow())
    change = np.zeros(size)
    change[found["cell"].to_numpy()] = found["change"].to_numpy()
    return np.clip(change, -3, 3)


def learn_mixture(counted: DataFrame) -> BitMixture:
    """A mixture that has learned from all rows of ``count_stretches``."""
    short = (counted.groupBy(F.col("stretch").bitwiseAND(F.lit(0xFFFFFF)).alias("key"))
             .agg(F.sum("learned").alias("times")).toArrow())
    model = BitMixture(short["key"].to_numpy(), short["times"].to_numpy())
    model.weights += average_corrections(counted, model, model.weights.size,
                                         weight_corrections).reshape(model.weights.shape)
    model.refined += average_corrections(counted, model, model.refined.size,
                                         refinement_corrections)
    return model


def stretch_costs(docs: DataFrame) -> DataFrame:
    """``stretch``, its number ``n`` and the bits it costs, for all stretches of ``text``.

    The model behind it has learned from the rows where ``learned`` is true.
    """
    counted = settle(count_stretches(docs))
    model = learn_mixture(counted)

    def price(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_contexts(batches):
            cost = model.costs(rows["stretch"].to_numpy(), rows["learned"].to_numpy())
            yield pd.DataFrame({"stretch": rows["stretch"], "n": rows["n"], "cost": cost})

    return settle(counted.mapInPandas(price, "stretch long, n long, cost float"))


def split_by_frequency(counted: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``counted`` with the greatest ``n``, at most ``most``, and all others."""
    level = F.floor(8 * F.log2("n")).cast("int")
    sizes = counted.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    lowest, total = 1 << 30, 0
    for row in sizes:
        total += row["count"]
        if total > most:
            break
        lowest = row.level
    return counted.where(level >= lowest), counted.where(level < lowest)


def split_tokens(text: str) -> list[bytes]:
    """The words of a text with A-Z lower-cased, then its end."""
    return [*text.encode().lower().split(), END]


def count_tokens(docs: DataFrame) -> DataFrame:
    """Each ``token`` of all rows of ``text`` and how often it occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0).to_pandas(), 1 << 23):
                counts = Counter()
                for text in texts:
                    counts.update(split_tokens(text))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                    ["token", "n"])

    return (docs.select("text").mapInArrow(count, "token binary, n long")
            .groupBy("token").agg(F.sum("n").alias("n")))


@dataclass
class PriceList:
    """Costs of frequent stretches, sorted, and values of frequent tokens, none of them zero.

    The last stretch is greater than any in a text.
    """

    stretch: np.ndarray
    cost: np.ndarray
    tokens: dict[bytes, float]

    def bits(self, texts: list[str]) -> tuple[np.ndarray, pa.Array]:
        """For each text the bits of its frequent stretches, and its other stretches."""
        value, first = stretches(texts)
        place, distinct = pd.factorize(value)
        order = np.argsort(distinct)
        spot = np.empty_like(order)
        spot[order] = np.searchsorted(self.stretch, distinct[order])
        found = self.stretch[spot] == distinct
        missing = ~found[place]
        ends = np.cumsum(np.add.reduceat(missing, first, dtype=np.int32), dtype=np.int32)
        bits = np.add.reduceat(np.where(found, self.cost[spot], 0)[place], first, dtype=np.float64)
        return bits, pa.ListArray.from_arrays(np.append(np.int32(0), ends), value[missing])

    def values(self, texts: list[str]) -> tuple[list[int], list[float], list[list[bytes]]]:
        """For each text its number of tokens, the value of frequent ones, and the others."""
        count, value, others = [], [], []
        for text in texts:
            words = split_tokens(text)
            known = list(map(self.tokens.get, words, repeat(0.0)))
            count.append(len(words))
            value.append(sum(known))
            others.append(list(compress(words, map(not_, known))))
        return count, value, others


def price_texts(rows: DataFrame, prices: PriceList) -> DataFrame:
    """``rows`` without their ``text`` but with what ``prices`` says about it."""
    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, done = batch.drop_columns(["text"]), 0
            for texts in slices(batch.column("text").to_pandas()):
                part = kept.slice(done, len(texts))
                done += len(texts)
                bits, others = prices.bits(texts)
                count, value, rare = prices.values(texts)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(bits), others, pa.array(count, pa.int64()),
                     pa.array(value, pa.float64()), pa.array(rare, pa.list_(pa.binary()))],
                    [*part.schema.names, "bits", "stretches", "n_tokens", "value", "tokens"])

    kept = ", ".join(f"{name} {kind}" for name, kind in rows.drop("text").dtypes)
    return rows.mapInArrow(price, f"{kept}, bits double, stretches array<long>, n_tokens long, "
                                  "value double, tokens array<binary>")


def text_likelihoods(rows: DataFrame, costs: DataFrame, counts: DataFrame,
                     most_stretches: int = FREQUENT_STRETCHES,
                     most_tokens: int = FREQUENT_TOKENS) -> DataFrame:
    """Sums over the text of each distinct ``doc_id`` and ``text_key``, with its ``copies``.

    ``bits`` adds up the costs of stretches, ``value`` the logarithms of token counts.  Frequent
    stretches and tokens are priced where the text is; only the others are moved to their prices.
    """
    frequent, other_costs = split_by_frequency(costs, most_stretches)
    common, other_counts = split_by_frequency(counts, most_tokens)
    value = F.log10(F.col("n") + 0.1)
    stretch, cost = frequent.select("stretch", "cost").toArrow().columns
    order = np.argsort(stretch.to_numpy())
    tokens = common.select("token", value.alias("value")).toArrow()
    prices = PriceList(np.append(stretch.to_numpy()[order], np.iinfo(np.int64).max),
                       np.append(cost.to_numpy()[order], np.float32(0)),
                       dict(zip(tokens["token"].to_pylist(), tokens["value"].to_pylist(),
                                strict=True)))
    own = ["doc_id", "text_key"]
    priced = settle(price_texts(rows.select(
        *own, F.octet_length(F.coalesce("text", F.lit(""))).alias("n_bytes"), "text"), prices))
    looked_up = (priced.select(*own, F.explode("stretches").alias("stretch"))
                 .join(other_costs, "stretch").select(*own, F.col("cost").alias("bits")))
    unseen = F.coalesce("n", F.lit(0))
    counted = (priced.select(*own, F.explode("tokens").alias("token"))
               .groupBy(*own, "token").agg(F.count("*").alias("times"))
               .join(other_counts, "token", "left")
               .select(*own, (F.col("times") * F.log10(unseen + 0.1)).alias("value"),
                       F.when(unseen == 0, F.col("times")).alias("n_unknown")))
    every = (priced.select(*own, "n_bytes", "bits", "n_tokens", "value", F.lit(1).alias("copies"))
             .unionByName(looked_up, allowMissingColumns=True)
             .unionByName(counted, allowMissingColumns=True))
    sums = every.groupBy(*own).agg(*[
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("n_bytes", "bits", "n_tokens", "value", "n_unknown", "copies")])
    return sums.select(*own, "copies", *[(F.col(name) / F.col("copies")).alias(name) for name in
                                         ("n_bytes", "bits", "n_tokens", "value", "n_unknown")])


def score_texts(docs: DataFrame, learned: Column, id_col: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Likelihoods of all ``docs``: under smoothed token counts, and under the mixture.

    Both are learned from the rows for which ``learned`` is true.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text].alias("text"),
                       F.coalesce(F.xxhash64(docs[text]), F.lit(0)).alias("text_key"),
                       F.coalesce(learned, F.lit(False)).alias("learned"))
    counts = settle(count_tokens(rows.where("learned")))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    scale = F.log10(F.lit(total["n"] + 0.1 * (total["v"] + 1)))
    each = (text_likelihoods(rows, stretch_costs(rows), counts)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))))
    return each.select(
        F.col("doc_id").alias(id_col), F.col("n_tokens").cast("long").alias("n_tokens"),
        (F.col("n_tokens") - F.col("n_unknown")).cast("long").alias("n_known"),
        F.lit(total["n"]).cast("long").alias("train_tokens"),
        (F.col("value") - F.col("n_tokens") * scale).alias("base_score"),
        (-F.col("bits") * F.log10(F.lit(2.0))).alias("score"),
        (F.col("bits") / (F.col("n_bytes") + 1)).alias("bits_per_byte"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Likelihoods of all documents, learned from nine tenths of them."""
    held_out = F.coalesce(bucket_of(F.col("doc_id"), 10) == 0, F.lit(False))
    scored = score_texts(read_corpus(spark, root, "documents"), ~held_out)
    return scored.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score",
        "bits_per_byte")
