"""Finding benchmark items in documents, copied or paraphrased, by latent semantic retrieval.

Passages of all documents are weighted by TF-IDF over hashed words.  A distributed randomised SVD of
that matrix gives a latent space; windows of every document whose direction there is close to an
item's are candidates.  A candidate is a leak when the longest common subsequence of words covers most
of the item, or a good part of it and the item's answer too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.llm.common import free_name, plain_words, word_buckets

WORD_BITS = 13
DIMENSIONS = 48
# The leading directions tell languages and everyday words apart, not subjects, and are left out.
LEADING = 12
OVERSAMPLING = 4
# Words in one block; a window is two blocks in a row, a passage of the matrix is one window.
BLOCK_WORDS = 16
MIN_COSINE = 0.42
# Share of an item's words, in order, that makes a leak by itself or together with its answer.
MIN_COMMON = 0.8
MIN_COMMON_WITH_ANSWER = 0.6
# Items compared in one pass over the documents; more take further passes.
ITEMS_AT_ONCE = 4_000

_CHARS_AT_ONCE = 1 << 19
# Bucket that fills up the last block of a text; it has no weight.
_NO_WORD = 1 << WORD_BITS
FOUND = "item_id long, cosine double, common double, answer boolean, start_word int, end_word int"


def _batches(texts: pd.Series) -> Iterator[tuple[list[str | None], np.ndarray, np.ndarray]]:
    """Some texts at a time: the texts, their words' buckets in rows of one block, and the text of each row.

    Blocks never span two texts; a text without words has none.
    """
    texts = [t if isinstance(t, str) else None for t in texts]
    size, start = 0, 0
    for i, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= _CHARS_AT_ONCE or i == len(texts):
            part = texts[start:i]
            ids, counts = word_buckets(part, WORD_BITS)
            per_text = -(-counts // BLOCK_WORDS)
            blocks = np.full(per_text.sum() * BLOCK_WORDS, _NO_WORD, dtype=np.int32)
            shift = (per_text.cumsum() - per_text) * BLOCK_WORDS - (counts.cumsum() - counts)
            blocks[np.arange(len(ids)) + np.repeat(shift, counts)] = ids
            yield part, blocks.reshape(-1, BLOCK_WORDS), np.repeat(np.arange(len(part)), per_text)
            size, start = 0, i


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each bucket over all documents; 0 for the bucket of no word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n = np.zeros(_NO_WORD, dtype=np.int64), 0
        here = np.zeros(_NO_WORD + 1, dtype=bool)
        for batch in batches:
            for part, blocks, owner in _batches(batch["text"]):
                for words in np.split(blocks, np.flatnonzero(np.diff(owner)) + 1):
                    here[:] = False
                    here[words] = True
                    seen += here[:-1]
                n += len(part)
        yield pd.DataFrame({"bucket": np.arange(-1, len(seen)), "n": np.concatenate([[n], seen])})

    rows = docs.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((1 << WORD_BITS) + 1)
    counts[rows["bucket"].to_numpy() + 1] = rows["n"]
    return np.append(np.log((1 + counts[0]) / (1 + counts[1:])), 0).astype(np.float32)


def _gram_product(texts: pd.Series, weights: np.ndarray, probe: np.ndarray) -> np.ndarray:
    """Passages' matrix, transposed, times itself times ``probe``."""
    out = np.zeros(probe.shape)
    for _, blocks, _ in _batches(texts):
        values = weights[blocks]
        values /= np.sqrt(np.maximum((values ** 2).sum(axis=1, keepdims=True), 1e-9))
        projected = np.matmul(values[:, None, :], probe[blocks])[:, 0]
        flat = blocks.ravel()
        for j in range(probe.shape[1]):
            out[:, j] += np.bincount(flat, (values * projected[:, j:j + 1]).ravel(), minlength=len(out))
    return out


def latent_space(docs: DataFrame, weights: np.ndarray, seed: int = 0) -> np.ndarray:
    """Right singular vectors of the passages' TF-IDF matrix, one row for each bucket.

    One pass: every task multiplies its passages with a random probe, the products are summed, and the
    eigenvectors of the matrix follow from them by a Nyström approximation.
    """
    probe = np.linalg.qr(np.random.default_rng(seed).normal(size=(_NO_WORD + 1, LEADING + DIMENSIONS + OVERSAMPLING)))[0]
    narrow = probe.astype(np.float32)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(probe.shape)
        for batch in batches:
            total += _gram_product(batch["text"], weights, narrow)
        yield pd.DataFrame({"column": np.arange(total.shape[1]), "sums": list(total.T)})

    @F.pandas_udf("array<double>")
    def add(parts: pd.Series) -> list[float]:
        return np.sum(np.stack(parts.to_list()), axis=0)

    rows = (docs.select("text").mapInPandas(multiply, "column int, sums array<double>")
            .groupBy("column").agg(add("sums").alias("sums")).toPandas())
    product = np.zeros(probe.shape)
    for column, sums in zip(rows["column"], rows["sums"]):
        product[:, column] = sums
    return _eigenvectors(product, probe)


def _eigenvectors(product: np.ndarray, probe: np.ndarray) -> np.ndarray:
    shift = 1e-9 * max(np.linalg.norm(product), 1e-9)
    shifted = product + shift * probe
    core = probe.T @ shifted
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    kept = values > 1e-12 * max(values.max(), 1e-12)
    factor = shifted @ (vectors[:, kept] / np.sqrt(values[kept]))
    return np.linalg.svd(factor, full_matrices=False)[0][:, LEADING:LEADING + DIMENSIONS].astype(np.float32)


def common_length(item: dict[bytes, int], size: int, words: list[bytes]) -> int:
    """Length of the longest common subsequence; ``item`` maps each word to the bits of its places."""
    open_places = everything = (1 << size) - 1
    for word in words:
        hit = open_places & item.get(word, 0)
        if hit:
            open_places = (open_places + hit | open_places - hit) & everything
    return size - open_places.bit_count()


def _places(words: list[bytes]) -> dict[bytes, int]:
    places: dict[bytes, int] = {}
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    return places


@dataclass
class ItemIndex:
    """Benchmark items in the latent space, and their words and answers for the exact checks."""

    ids: list[int]
    words: list[list[bytes]]
    answers: list[list[bytes]]
    weights: np.ndarray
    space: np.ndarray

    def __post_init__(self):
        self.places = [_places(w) for w in self.words]
        self.answer_places = [_places(w) for w in self.answers]
        ids = [word_buckets([b" ".join(w).decode("utf-8", "surrogatepass")], WORD_BITS)[0] for w in self.words]
        vectors = np.array([self.space[i].T @ self.weights[i] for i in ids], dtype=np.float32)
        self.has_word = np.zeros((len(ids), _NO_WORD + 1), dtype=bool)
        for row, i in zip(self.has_word, ids):
            row[i] = True
        # Words that a window and an item must share: those of a window that lies in the item as far as it can.
        self.least_shared = MIN_COMMON_WITH_ANSWER * np.minimum([len(i) for i in ids], 1.5 * BLOCK_WORDS)
        self.vectors = (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).T

    def matches(self, texts: pd.Series) -> list[list[dict]]:
        """Leaked items of each text."""
        weighted = self.space * self.weights[:, None]
        out: list[list[dict]] = []
        for part, blocks, owner in _batches(texts):
            found: list[dict[int, dict]] = [{} for _ in part]
            words_of = lru_cache(maxsize=2)(lambda doc: plain_words(part[doc]))
            first = np.searchsorted(owner, np.arange(len(part)))
            follows = np.append(owner[1:] == owner[:-1], False)[:len(owner)]
            sums = weighted[blocks].sum(axis=1)
            windows = sums + np.roll(sums, -1, axis=0) * follows[:, None]
            windows /= np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-9)
            w, k = np.nonzero(windows @ self.vectors >= MIN_COSINE)
            shared = self.has_word[k[:, None], blocks[w]].sum(axis=1)
            shared += self.has_word[k[:, None], np.roll(blocks, -1, axis=0)[w]].sum(axis=1) * follows[w]
            likely = shared >= self.least_shared[k]
            for w, k in zip(w[likely].tolist(), k[likely].tolist()):
                doc = int(owner[w])
                if k not in found[doc]:
                    cosine = float(windows[w] @ self.vectors[:, k])
                    leak = self._check(words_of(doc), int(w - first[doc]) * BLOCK_WORDS, k, cosine)
                    if leak:
                        found[doc][k] = leak
            out += [[f[k] for k in sorted(f)] for f in found]
        return out

    def _check(self, words: list[bytes], at: int, k: int, cosine: float) -> dict | None:
        size = len(self.words[k])
        start, end = max(0, at - size), min(len(words), at + 2 * BLOCK_WORDS + size)
        around = words[start:end]
        common = common_length(self.places[k], size, around) / size
        if common < MIN_COMMON_WITH_ANSWER:
            return None
        answer = self.answers[k]
        answered = bool(answer) and common_length(self.answer_places[k], len(answer), around) == len(answer)
        if common < MIN_COMMON and not answered:
            return None
        return {"item_id": self.ids[k], "cosine": cosine, "common": common, "answer": answered,
                "start_word": start, "end_word": end}


def answer_of(text: str | None) -> str:
    """The last sentence of an item's text, which stands in for an answer where none is given."""
    sentences = [s for s in (text or "").replace("\n", ". ").split(". ") if plain_words(s)]
    return sentences[-1] if sentences else ""


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, into: str = "leaks") -> DataFrame:
    """Add an array of the benchmark items that each document contains, copied or paraphrased.

    ``benchmark`` has ``item_id``, ``text`` and maybe ``answer``; without one the item's last sentence stands
    for it.  ``start_word`` and ``end_word`` bound the part of the document that was compared.  Items
    without words match nothing, null texts and an empty benchmark give empty arrays, and repeated
    items count once.
    """
    items = benchmark.where("item_id is not null and text is not null").dropDuplicates(["item_id"])
    passes = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    weights = word_weights(docs)
    space = latent_space(docs, weights)
    found = docs.withColumn(into, F.expr(f"cast(array() as array<struct<{FOUND.replace(' ', ':').replace(',:', ',')}>>)"))
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).toPandas().sort_values("item_id")
        answers = rows["answer"] if "answer" in rows else rows["text"].map(answer_of)
        kept = [(i, w, plain_words(a)) for i, t, a in zip(rows["item_id"], rows["text"], answers) if (w := plain_words(t))]
        if not kept:
            continue
        index = spark.sparkContext.broadcast(tuple(map(list, zip(*kept))))

        @F.pandas_udf(f"array<struct<{FOUND.replace(' ', ':').replace(',:', ',')}>>")
        def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = ItemIndex(*index.value, weights, space)
            for texts in batches:
                yield pd.Series(known.matches(texts))

        found = found.withColumn(into, F.concat(F.col(into), search(F.col("text"))))
    return found


def drop_leaked(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item."""
    leaks = free_name(docs, "leaks")
    return find_leaks(spark, docs, benchmark, leaks).where(F.size(leaks) == 0).drop(leaks)
