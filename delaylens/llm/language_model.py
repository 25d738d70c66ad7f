"""Scoring texts with a hashed maximum-entropy language model.

A token's probability is factored: first one of ``CLASSES`` classes, then a word group in the class, then the
token in its group.  Class and group come from softmax models over the previous word group, the class
before it (a skip feature) and a hash of both; a token's share in its group is its smoothed frequency.
The most frequent tokens are groups of their own; all others, unseen ones too, are grouped by a hash of
their last two bytes, which keeps words of one language and form together.

The corpus enters through exact counts of (context, group), gathered once over all training
documents.  They stay distributed: each update sums the gradient over all tasks.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.llm.common import store

CLASSES = 16
PER_CLASS = 32
GROUPS = CLASSES * PER_CLASS
OWN_GROUPS = 256
FORMS = GROUPS - OWN_GROUPS
PAIR_FEATURES = 4096
# Frequent tokens that every task knows, at most.
FREQUENT_TOKENS = 100_000
UPDATES = 8
RATE = 0.6
# Weights with few observations hardly move, which keeps them from fitting chance.
DAMPING = 20.0
END = b"\n"

_REMEMBERED = 300_000


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, lower-cased in A-Z, and an end mark that no word equals."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def form(token: bytes) -> int:
    """Number of a token's ending."""
    return zlib.crc32(token[-2:]) % FORMS


def token_counts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """How often each token occurs: ``token`` (its 64-bit hash), its ``form`` and ``n``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        flush = lambda: pd.DataFrame({"token": np.array([xxhash.xxh64_intdigest(t) for t in seen], dtype="u8").view("i8"),
                                      "form": np.fromiter(map(form, seen), dtype="i4", count=len(seen)),
                                      "n": np.fromiter(seen.values(), dtype="i8", count=len(seen))})
        for batch in batches:
            for text in batch["text"]:
                seen.update(tokens(text))
                if len(seen) > _REMEMBERED:
                    yield flush()
                    seen.clear()
        yield flush()

    counted = docs.select("text").mapInPandas(count, "token long, form int, n long").groupBy("token", "form").agg(
        F.sum("n").alias("n"))
    return store(spark, counted, "token-counts")


@dataclass
class Vocabulary:
    """Frequent tokens by hash with their counts and groups, the totals, and what each group weighs.

    A group weighs the counts of its tokens with one added to each, and one more for unseen tokens.
    """

    hashes: np.ndarray
    counts: np.ndarray
    groups: np.ndarray
    total: int
    distinct: int
    sizes: np.ndarray

    @property
    def mass(self) -> np.ndarray:
        return self.sizes / (self.total + self.distinct + 1)

    def groups_of(self, codes: np.ndarray) -> np.ndarray:
        """Group of each token from its code, see ``_Lookup``."""
        frequent = np.append(self.groups, 0)[np.maximum(codes, -1)]
        return np.where(codes < 0, OWN_GROUPS - 1 - codes, frequent)


def frequent_tokens(counts: DataFrame) -> Vocabulary:
    """Tokens that occur at least twice, and so often that at most ``FREQUENT_TOKENS`` of them do."""
    by_count = counts.groupBy("n").agg(F.count("*").alias("tokens")).orderBy(F.desc("n"))
    # Every row stands for a token at least.
    least = by_count.limit(FREQUENT_TOKENS + 1).toArrow().to_pandas()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    fitting = least[(least["tokens"].cumsum() <= FREQUENT_TOKENS) & (least["n"] >= 2)]["n"]
    rows = counts.where(F.col("n") >= int(fitting.min())).toArrow().to_pandas() if len(fitting) else pd.DataFrame({"token": [], "form": [], "n": []})
    rows = rows.astype({"token": "i8", "n": "i8", "form": "i8"}).sort_values(["n", "token"], ascending=[False, True])
    rank = np.arange(len(rows))
    groups = np.where(rank < OWN_GROUPS, rank, OWN_GROUPS + rows["form"].to_numpy())
    sizes = np.ones(GROUPS)
    own = rows.iloc[:OWN_GROUPS]
    sizes[:len(own)] = own["n"] + 1
    forms = counts.groupBy("form").agg(F.sum(F.col("n") + 1).alias("size")).toPandas()
    sizes[OWN_GROUPS + forms["form"].to_numpy(dtype="i8")] += forms["size"].to_numpy(dtype="f8")
    np.subtract.at(sizes, OWN_GROUPS + own["form"].to_numpy(), own["n"].to_numpy() + 1.0)
    order = np.argsort(rows["token"].to_numpy())
    return Vocabulary(rows["token"].to_numpy()[order], rows["n"].to_numpy()[order], groups[order], int(total), int(distinct), sizes)


def _hash(token: bytes) -> int:
    digest = xxhash.xxh64_intdigest(token)
    return digest - (digest >> 63 << 64)


class _Lookup(dict):
    """Place of each frequent token in the vocabulary; -1 - form for any other token."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._places = {h: i for i, h in enumerate(vocabulary.hashes.tolist())}

    def __missing__(self, token: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[token] = code = self._places.get(_hash(token), -1 - form(token))
        return code


def _contexts(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Previous group and the class before it for each token; a text starts after two of the last group."""
    before = np.concatenate([[GROUPS - 1] * 2, groups])
    return before[1:-1], before[:-2] // PER_CLASS


def context_counts(spark: SparkSession, docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Exact counts of (previous group, class before it, group) over all texts, as one number ``cell``."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup = _Lookup(shared.value)
        cells = np.zeros(GROUPS * CLASSES * GROUPS, dtype=np.int32)
        for batch in batches:
            for text in batch["text"]:
                codes = np.fromiter(map(lookup.__getitem__, tokens(text)), dtype=np.int64)
                groups = shared.value.groups_of(codes)
                previous, skipped = _contexts(groups)
                np.add.at(cells, (previous * CLASSES + skipped) * GROUPS + groups, 1)
        used = np.flatnonzero(cells)
        yield pd.DataFrame({"cell": used.astype("i4"), "n": cells[used].astype("i8")})

    summed = docs.select("text").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    return store(spark, summed.repartition(F.expr(f"cell div {CLASSES * GROUPS}")), "context-counts")


@dataclass
class Weights:
    """Class weights by feature (bias, previous group, skipped class, hashed pair) and group weights by previous group."""

    classes: np.ndarray
    groups: np.ndarray

    @staticmethod
    def start(mass: np.ndarray) -> Weights:
        classes = np.zeros((1 + GROUPS + CLASSES + PAIR_FEATURES, CLASSES))
        classes[0] = np.log(mass.reshape(CLASSES, PER_CLASS).sum(axis=1))
        return Weights(classes, np.tile(np.log(mass), (GROUPS, 1)))

    def log_class(self, previous: np.ndarray, skipped: np.ndarray) -> np.ndarray:
        values = self.classes[0] + sum(self.classes[f] for f in features(previous, skipped))
        return values - np.logaddexp.reduce(values, axis=1, keepdims=True)

    def log_group(self) -> np.ndarray:
        """Log-probability of each group within its class, by previous group."""
        by_class = self.groups.reshape(GROUPS, CLASSES, PER_CLASS)
        return (by_class - np.logaddexp.reduce(by_class, axis=2, keepdims=True)).reshape(GROUPS, GROUPS)


def features(previous: np.ndarray, skipped: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pair = (previous * CLASSES + skipped) * 2654435761 % (1 << 32) * PAIR_FEATURES >> 32
    return 1 + previous, 1 + GROUPS + skipped, 1 + GROUPS + CLASSES + pair


def _expected(cells: np.ndarray, n: np.ndarray, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """Observed (first) and expected (second) counts of every weight, class weights before group weights."""
    context, group = np.divmod(cells, GROUPS)
    contexts, place = np.unique(context, return_inverse=True)
    previous, skipped = np.divmod(contexts, CLASSES)
    seen = np.zeros((len(contexts), CLASSES))
    np.add.at(seen, (place, group // PER_CLASS), n)
    expected = np.exp(weights.log_class(previous, skipped)) * seen.sum(axis=1, keepdims=True)
    by_class = np.zeros((2, *weights.classes.shape))
    for f in features(previous, skipped):
        np.add.at(by_class[0], f, seen)
        np.add.at(by_class[1], f, expected)
    by_group = np.zeros((2, GROUPS, GROUPS))
    np.add.at(by_group[0], (context // CLASSES, group), n)
    of_class = by_group[0].reshape(GROUPS, CLASSES, PER_CLASS).sum(axis=2)
    by_group[1] = np.exp(weights.log_group()) * np.repeat(of_class, PER_CLASS, axis=1)
    return tuple(np.concatenate([by_class[i].ravel(), by_group[i].ravel()]) for i in (0, 1))


def train(spark: SparkSession, cells: DataFrame, vocabulary: Vocabulary, updates: int = UPDATES) -> Weights:
    """Fit the weights by full gradient updates, each summed over all tasks.

    A weight moves by the difference between its observed and expected counts, relative to their size.
    """
    weights = Weights.start(vocabulary.mass)
    split = weights.classes.size
    for _ in range(updates):
        current = spark.sparkContext.broadcast(weights)

        def gradient(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            rows = [(b["cell"].to_numpy(dtype="i8"), b["n"].to_numpy(dtype="f8")) for b in batches]
            if rows:
                observed, expected = _expected(*map(np.concatenate, zip(*rows)), current.value)
                used = np.flatnonzero(observed + expected > 1e-3)
                yield pd.DataFrame({"weight": used.astype("i4"), "observed": observed[used], "expected": expected[used]})

        sums = (cells.mapInPandas(gradient, "weight int, observed double, expected double")
                .groupBy("weight").agg(F.sum("observed").alias("observed"), F.sum("expected").alias("expected")).toArrow().to_pandas())
        step = np.zeros(split + weights.groups.size)
        difference, size = sums["observed"] - sums["expected"], np.maximum(sums["observed"], sums["expected"])
        step[sums["weight"]] = RATE * difference / (size + DAMPING)
        weights = Weights(weights.classes + step[:split].reshape(weights.classes.shape),
                          weights.groups + step[split:].reshape(weights.groups.shape))
        current.destroy()
    return weights


def score_texts(spark: SparkSession, docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probabilities of every text, learning from the rows where ``learn`` holds.

    Returns the columns of ``docs`` but ``text``, and a struct ``likelihood``: ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (unigrams with one added to every count) and ``score``
    (the model).  Null and blank texts are a single end mark.
    """
    learned = docs.where(F.coalesce(learn, F.lit(False)))
    counts = token_counts(spark, learned)
    vocabulary = frequent_tokens(counts)
    weights = train(spark, context_counts(spark, learned, vocabulary), vocabulary)
    shared = spark.sparkContext.broadcast((vocabulary, weights))
    schema = "n_tokens long, n_known long, known double, gain double, rare array<long>"

    @F.pandas_udf(schema)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words, fitted = shared.value
        lookup = _Lookup(words)
        frequency = np.log10(words.counts + 1.0)
        # Both tables cover every context, so a token costs two look-ups.
        log_class = fitted.log_class(*np.divmod(np.arange(GROUPS * CLASSES), CLASSES))
        log_group = fitted.log_group() - np.log(words.mass)
        for texts in batches:
            rows = []
            for text in texts:
                parts = tokens(text)
                codes = np.fromiter(map(lookup.__getitem__, parts), dtype=np.int64, count=len(parts))
                rare = codes < 0
                groups = words.groups_of(codes)
                previous, skipped = _contexts(groups)
                gain = float((log_class[previous * CLASSES + skipped, groups // PER_CLASS] + log_group[previous, groups]).sum())
                hashes = [_hash(parts[i]) for i in np.flatnonzero(rare)]
                rows.append((len(parts), len(parts) - len(hashes), float(frequency[codes[~rare]].sum()), gain / np.log(10), hashes))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_known", "known", "gain", "rare"])

    keys = [c for c in docs.columns if c != "text"]
    measured = store(spark, docs.select(F.struct(*keys).alias("keys"), measure("text").alias("m"),
                                        F.monotonically_increasing_id().alias("row")), "text-measures")
    rest = (measured.select("row", F.explode("m.rare").alias("token")).join(counts.select("token", "n"), "token")
            .groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("logs")))
    per_token = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    base = F.col("m.known") + F.coalesce("logs", F.lit(0.0)) - F.col("m.n_tokens") * per_token
    return measured.join(rest, "row", "left").select("keys.*", F.struct(
        F.col("m.n_tokens").alias("n_tokens"), (F.col("m.n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"), base.alias("base_score"),
        (base + F.col("m.gain")).alias("score")).alias("likelihood"))
