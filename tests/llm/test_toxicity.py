"""Toxicity scores rest on compressed lengths."""

import random

import numpy as np
import pandas as pd

from delaylens.llm import toxicity

# Made-up insults and made-up ordinary words.
INSULTS = ["grubblewort", "snivelmuck", "dreckhobel", "vilaincrasse"]


def _texts(n: int, toxic: bool, seed: int) -> list[str]:
    rng = random.Random(seed)
    usual = ["".join(random.Random(i).choices("abcdefghilmnorstu", k=7)) for i in range(300)]
    out = []
    for _ in range(n):
        words = rng.choices(usual, k=60)
        if toxic:
            for at in rng.sample(range(60), 3):
                words[at] = rng.choice(INSULTS).capitalize() + rng.choice(["", "!", ","])
        out.append(" ".join(words))
    return out


def _sample(n: int, seed: int) -> pd.DataFrame:
    return pd.DataFrame({"text": _texts(n, True, seed) + _texts(n, False, seed + 1), "toxic": [1] * n + [0] * n})


def _accuracy(model: toxicity.ToxicityModel, rows: pd.DataFrame) -> float:
    scorer, weights = toxicity.WindowScorer(model.toxic, model.ordinary), np.array(model.weights)
    margins = np.array([scorer.features(toxicity.windows(t)) @ weights[:-1] + weights[-1] for t in rows["text"]])
    return float(((margins >= np.log(0.7 / 0.3)) == (rows["toxic"] == 1)).mean())


def test_compressed_lengths_decide(monkeypatch):
    train, unseen = _sample(80, 1), _sample(80, 11)
    assert _accuracy(toxicity.train_model(train), unseen) > 0.95
    # Without them only the number of words is left, which says nothing here.
    monkeypatch.setattr(toxicity.WindowScorer, "__missing__", lambda self, window: 0)
    assert _accuracy(toxicity.train_model(train), unseen) < 0.6


def test_dictionaries_know_only_their_own_class():
    texts = [{b"common", b"rare%d" % i} for i in range(9)] + [{b"twice", b"at"}] * 2
    held = toxicity.dictionary_content(texts)
    assert held == b" twice common " + toxicity.CARRIER
    assert toxicity.dictionary_content(texts, share=0.5) == b" common " + toxicity.CARRIER
    assert toxicity.dictionary_content([]) == b"  " + toxicity.CARRIER


def test_one_class_alone_gives_no_model():
    assert toxicity.train_model(_sample(5, 3).query("toxic == 1")) is None
