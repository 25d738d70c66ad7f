"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled texts, one from the toxic and one from the ordinary ones.  Each holds
the words that recur in whole texts of its own class, whatever the other class says.  Every word of a text is a window
that is compressed with both; a window that the toxic dictionary compresses better by some bytes speaks for toxicity.
How many windows do so, by how much, goes into a calibrated logistic score.

A single word is too short for zstandard to compress.  Both dictionaries therefore end with the same
carrier, and each window is followed by it: that block always compresses, so the two lengths
differ only by what the window itself costs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.7

CARRIER = b"<0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ@>"
EDGE_MARKS = b".,;:!?|*%$#&\"'()[]"
# Shorter words are never worth a match to zstandard.
LEAST_BYTES = 4
# A word recurs among toxic texts when it is in this share of them, and among ordinary texts when it is in two.
# The ordinary dictionary is to know all usual words, so that chance favours no window.
TOXIC_SHARE = 0.015
GAINS = range(1, 9)
REMEMBERED = 400_000


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def windows(text: str | None) -> list[bytes]:
    """The windows of a text: its words, lower-cased in A-Z, without marks at their edges."""
    return [w.strip(EDGE_MARKS) for w in (text or "").encode("utf-8", "surrogatepass").lower().split()]


def dictionary_content(texts: list[set[bytes]], share: float = 0.0, most_bytes: int = 1 << 18) -> bytes:
    """Dictionary of one class from the distinct words of each of its texts: words in two texts and in ``share`` of them.

    The most frequent come last, where zstandard reaches them most cheaply; ``most_bytes`` bounds the
    memory of a task, and the rarest words go first.
    """
    counts = Counter(w for words in texts for w in words if len(w) >= LEAST_BYTES)
    kept = sorted((n, w) for w, n in counts.items() if n >= max(2, share * len(texts)))
    return (b" " + b" ".join(w for _, w in kept) + b" ")[-most_bytes:] + CARRIER


class WindowScorer(dict):
    """Bytes that the toxic dictionary saves on a window; 0 where it saves none.  Remembers windows it has seen."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        super().__init__()
        self._toxic, self._ordinary = self._compressor(toxic), self._compressor(ordinary)
        self._unmatched = len(self._toxic(b"  " + CARRIER))

    @staticmethod
    def _compressor(content: bytes):
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_DFAST, min_match=5, window_log=20, hash_log=17, chain_log=17,
            write_content_size=False, write_dict_id=False)
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=known, compression_params=settings).compress

    def __missing__(self, window: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        block = b" " + window + b" " + CARRIER
        toxic = len(self._toxic(block))
        # A short window that the toxic dictionary does not help costs its full length, the most it can cost.
        helped = toxic < self._unmatched + len(window) or len(window) > 32
        self[window] = gain = max(0, len(self._ordinary(block)) - toxic) if helped else 0
        return gain

    def features(self, words: list[bytes]) -> np.ndarray:
        """Windows with at least each gain: their number, share and presence; and the text's length."""
        gains = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        by_gain = np.bincount(np.minimum(gains, GAINS[-1]), minlength=GAINS[-1] + 1)
        reached = by_gain[::-1].cumsum()[::-1][1:]
        size = max(1, len(words))
        return np.concatenate([np.log1p(reached), np.log1p(1000 * reached / size), reached > 0, [np.log1p(size)]])


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights, intercept last, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w


def _best_cut(margins: np.ndarray, y: np.ndarray) -> float:
    """The margin from which calling a text toxic gives the best F1 score."""
    order = np.argsort(-margins, kind="stable")
    hits = y[order].cumsum()
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    at = int(f1.argmax())
    below = margins[order[min(at + 1, len(y) - 1)]]
    return float((margins[order[at]] + below) / 2)


def train_model(sample: pd.DataFrame, threshold: float = THRESHOLD) -> ToxicityModel | None:
    """Train on rows of ``text`` and ``toxic`` (0 or 1); None without texts of both classes.

    The score is calibrated on texts that the dictionaries they are compressed with have not seen: each
    half of the rows is measured with dictionaries of the other half.  The final dictionaries
    come from all rows.  The best decision lies at ``threshold``.
    """
    words = [windows(t) for t in sample["text"]]
    y = sample["toxic"].to_numpy(dtype=float)
    half = np.zeros(len(y), dtype=bool)
    for label in (0, 1):
        half[np.flatnonzero(y == label)[::2]] = True

    def dictionaries(rows: np.ndarray) -> tuple[bytes, bytes]:
        return tuple(dictionary_content([set(words[i]) for i in np.flatnonzero(rows & (y == label))], share)
                     for label, share in ((1, TOXIC_SHARE), (0, 0.0)))

    if min((y[half] == 1).sum(), (y[half] == 0).sum()) == 0:
        return None
    x = np.zeros((len(y), 3 * len(GAINS) + 1))
    for seen, measured in ((half, ~half), (~half, half)):
        if len(set(y[seen])) < 2:
            seen = half
        scorer = WindowScorer(*dictionaries(seen))
        for i in np.flatnonzero(measured):
            x[i] = scorer.features(words[i])
    toxic, ordinary = dictionaries(np.ones(len(y), dtype=bool))
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    fitted = _fit_logistic((x - mean) / spread, y)
    weights = np.append(fitted[:-1] / spread, fitted[-1] - (fitted[:-1] * mean / spread).sum())
    cut = _best_cut(x @ weights[:-1] + weights[-1], y)
    weights[-1] += np.log(threshold / (1 - threshold)) - cut
    return ToxicityModel(toxic, ordinary, tuple(weights))


def labelled_sample(docs: DataFrame, labels: DataFrame, most_toxic: int = 2000, most_ordinary: int = 4000) -> pd.DataFrame:
    """Texts and labels for training, drawn by a hash of ``doc_id``.

    ``most_toxic`` and ``most_ordinary`` bound the sample: about so many texts of each class, or all if there are fewer.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, F.lit(most_toxic / max(1, counts.get(1, 0)))).otherwise(
        F.lit(most_ordinary / max(1, counts.get(0, 0))))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0 < share)
    # The sample is bounded by the two arguments, so it may be sent to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "toxic")
    return texts.toPandas().sort_values("doc_id", kind="stable").reset_index(drop=True)


def with_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add the score of ``text``, from 0 to 1.

    Null and blank texts are scored by their lack of windows, very long ones word by word like any other; without a
    model every score is 0.  An empty table stays empty.  A column named ``into`` is replaced.
    """
    if model is None:
        return docs.withColumn(into, F.lit(0.0))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer, weights = WindowScorer(model.toxic, model.ordinary), np.array(model.weights)
        for texts in batches:
            margins = np.array([scorer.features(windows(t)) @ weights[:-1] + weights[-1] for t in texts])
            yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -500, 500))), dtype="float64")

    return docs.withColumn(into, score(F.col(text)))
