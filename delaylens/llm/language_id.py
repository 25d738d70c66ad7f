"""Language identification with a string kernel.

Two texts are as similar as the share of character runs that both contain (a blended-spectrum
presence kernel over runs of one to three bytes of the lower-cased text).  A Nyström approximation on
landmark texts turns the kernel into features, on which one ridge regression per language is
fitted.  As the kernel is a product of presence vectors, landmarks and regressions fold into
one weight matrix, and texts are scored by multiplying batches of presence vectors with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts used for training, at most about so many of each language, and landmarks among them.
SAMPLE_PER_LANGUAGE = 400
LANDMARKS = 256
RIDGE = 0.05
UNKNOWN = "und"

RUN_BITS = 14
_MULTIPLIERS = (40503, 30011, 52711)
_BATCH = 128


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray
    offset: np.ndarray


def presence(texts: list[str | None]) -> np.ndarray:
    """Unit vectors that mark which hashed character runs each text contains."""
    marks = np.zeros((len(texts), 1 << RUN_BITS), dtype=np.float32)
    for row, text in zip(marks, texts):
        codes = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), dtype=np.uint8).astype(np.uint32)
        row[codes] = 1
        pair = codes[:-1] * _MULTIPLIERS[0] + codes[1:] * _MULTIPLIERS[1]
        row[(pair * np.uint32(2654435761)) >> (32 - RUN_BITS)] = 1
        triple = pair[:-1] + codes[2:] * _MULTIPLIERS[2]
        row[(triple * np.uint32(2246822519)) >> (32 - RUN_BITS)] = 1
    return marks / np.sqrt(np.maximum(1, marks.sum(axis=1, keepdims=True)))


def train_model(texts: list[str | None], languages: list[str]) -> LanguageModel | None:
    """Fit the regressions; None without a text."""
    if not texts:
        return None
    names = sorted(set(languages))
    marks = presence(texts)
    # Evenly spread over the rows, which come ordered by language.
    landmarks = marks[np.unique(np.linspace(0, len(texts) - 1, min(LANDMARKS, len(texts))).astype(int))]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    to_features = landmarks.T @ (vectors[:, kept] / np.sqrt(values[kept]))
    x = marks @ to_features
    is_language = np.array([[l == n for n in names] for l in languages], dtype=np.float64)
    # Every language weighs the same, however many of its texts there are.
    weight = (1 / is_language.sum(axis=0))[is_language.argmax(axis=1)][:, None]
    x_mean, y_mean = (x * weight).sum(axis=0) / len(names), (is_language * weight).sum(axis=0) / len(names)
    centred = x - x_mean
    fitted = np.linalg.solve((centred * weight).T @ centred + RIDGE / len(names) * np.eye(x.shape[1]) / 10,
                             (centred * weight).T @ (is_language - y_mean))
    return LanguageModel(tuple(names), (to_features @ fitted).astype(np.float32), y_mean - x_mean @ fitted)


def labelled_sample(docs: DataFrame) -> tuple[list[str], list[str]]:
    """Texts and languages for training, ordered by language: a bounded sample hashed by ``doc_id``."""
    known = docs.where("text is not null and lang is not null")
    counts = known.groupBy("lang").count().collect()
    drawn = F.lit(False)
    for r in counts:
        drawn = drawn | ((F.col("lang") == r["lang"]) & (
            F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0 < SAMPLE_PER_LANGUAGE / r["count"]))
    rows = known.where(drawn).select("doc_id", "text", "lang").toPandas().sort_values(["lang", "doc_id"], kind="stable")
    return list(rows["text"]), list(rows["lang"])


def with_language(docs: DataFrame, model: LanguageModel | None, text: str = "text", into: str = "language") -> DataFrame:
    """Add a struct ``lang_pred``, ``score``: the likeliest language and how clearly it leads, from 0 to 1.

    Texts that are null or have no letter, and all texts without a model, get ``und`` and 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = [], []
            for at in range(0, len(texts), _BATCH):
                part = [t if isinstance(t, str) else None for t in texts[at:at + _BATCH]]
                lettered = np.array([t is not None and any(map(str.isalpha, t)) for t in part])
                if model is None:
                    names += [UNKNOWN] * len(part)
                    scores += [0.0] * len(part)
                    continue
                values = presence(part) @ model.weights + model.offset
                odds = np.exp(5 * (values - values.max(axis=1, keepdims=True)))
                names += [model.languages[k] if ok else UNKNOWN for k, ok in zip(values.argmax(axis=1), lettered)]
                scores += list(np.where(lettered, 1 / odds.sum(axis=1), 0.0))
            yield pd.DataFrame({"lang_pred": names, "score": np.array(scores, dtype="float64")})

    return docs.withColumn(into, predict(F.col(text)))
