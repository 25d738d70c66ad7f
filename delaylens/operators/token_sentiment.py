"""A small pretrained sentiment model: a vocabulary of text pieces with an attention weight and three class values each.

A text is cut into its longest known pieces from left to right; characters without a piece are skipped.  The pieces'
class values are averaged, weighted by the softmax of their attention.  The model is loaded once per Python worker and
scores texts in small batches, as a larger network would be.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from delaylens.operators.sentiment import BATCH_SIZE, MAX_TOKENS, LogitsModel, batch_model_logits

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLASSES = ["negative", "neutral", "positive"]
# Larger vocabularies belong into a file that workers read, not into the job.
MAX_VOCABULARY = 200_000


def cut_into_tokens(text: str, vocabulary: dict[str, int], longest: int, limit: int = MAX_TOKENS) -> list[int]:
    """Numbers of the first ``limit`` tokens of a text, each the longest one that fits."""
    found, at = [], 0
    while at < len(text) and len(found) < limit:
        for size in range(min(longest, len(text) - at), 0, -1):
            token = vocabulary.get(text[at:at + size])
            if token is not None:
                found.append(token)
                at += size
                break
        else:
            at += 1
    return found


def token_model(tokens: DataFrame, batch_size: int = BATCH_SIZE, max_tokens: int = MAX_TOKENS) -> LogitsModel:
    """The model that a table of ``token``, ``attention``, ``negative``, ``neutral`` and ``positive`` holds.

    Texts without any known token get three equal logits.
    """
    rows = tokens.select("token", "attention", *CLASSES).limit(MAX_VOCABULARY + 1).collect()
    if len(rows) > MAX_VOCABULARY:
        raise ValueError(f"the vocabulary has more than {MAX_VOCABULARY} tokens")
    known = [(r["token"], r["attention"], *(r[c] for c in CLASSES)) for r in rows]

    def load():
        vocabulary = {token: i for i, (token, *_) in enumerate(known)}
        longest = max(map(len, vocabulary), default=0)
        weights = np.exp(np.array([k[1] for k in known], dtype=float))
        values = np.array([k[2:] for k in known], dtype=float).reshape(-1, len(CLASSES))

        def predict(texts: np.ndarray) -> np.ndarray:
            logits = np.zeros((len(texts), len(CLASSES)))
            for row, text in zip(logits, texts):
                if ids := cut_into_tokens(text or "", vocabulary, longest, max_tokens):
                    row[:] = weights[ids] @ values[ids] / weights[ids].sum()
            return logits

        return predict

    return batch_model_logits(load, batch_size)
