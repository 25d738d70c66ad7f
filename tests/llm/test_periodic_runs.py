import random

import numpy as np
from pyspark.sql import functions as F

from delaylens.llm.periodic_runs import MIN_WORDS, find_runs, with_runs


def plain_runs(words):
    """Every run as (start, period, end), by comparing all words at all distances."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(MIN_WORDS, 2 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((start, q, end) for (start, end), q in found.items())


def made_up_text(rng):
    letters = rng.choice([1, 2, 2, 3, 30])
    words = [rng.randrange(letters) for _ in range(rng.randint(0, rng.choice([30, 120, 500])))]
    for _ in range(rng.randint(0, 6) if words else 0):
        at = rng.randrange(len(words))
        stretch = words[at:at + rng.randint(1, 160)]
        words[at:at] = stretch * rng.randint(1, 4)
        if rng.random() < 0.4:
            words[rng.randrange(len(words))] = rng.randrange(letters)
    return words


def test_runs_match_a_plain_search():
    rng = random.Random(5)
    longest = 0
    for _ in range(60):
        texts = [made_up_text(rng) for _ in range(4)]
        start, end, period = find_runs(np.array([w for t in texts for w in t], dtype=np.int64), np.repeat(np.arange(4), list(map(len, texts))))
        expected, offset = [], 0
        for t in texts:
            expected += [(s + offset, q, e + offset) for s, q, e in plain_runs(t)]
            offset += len(t)
        assert list(zip(start.tolist(), period.tolist(), end.tolist())) == expected
        longest = max([longest, *period.tolist()])
    assert longest > 96  # so that several scales took part


def test_runs_of_words_with_many_repetitions():
    a, b = "a", "ab"
    while len(b) < 700:
        a, b = b, b + a
    for text in (b, "a" * 500, "abcab" * 60 + "x" + "abcab" * 60 + "x", ("ab" * 40 + "a") * 6):
        start, end, period = find_runs(np.array(list(map(ord, text))), np.zeros(len(text), dtype=np.int64))
        assert list(zip(start.tolist(), period.tolist(), end.tolist())) == plain_runs(text)


def test_odd_rows_and_collapsed_text(spark, odd_docs, no_docs):
    rows = {r["doc_id"]: r for r in with_runs(odd_docs, into="copy").select("doc_id", "copy.*", "row").collect()}
    assert rows[6]["runs"][0].asDict() == {"start": 0, "length": 60_000, "period": 1} and rows[6]["collapsed"] == "word"
    assert all(rows[i]["runs"] == [] and rows[i]["collapsed"] == "" and rows[i]["row"] == "kept" for i in (1, 2, 3))
    assert with_runs(no_docs).count() == 0
    text = "so " + "we  wait\tat the gate " * 4 + "until we board"
    found = with_runs(spark.range(1).select(F.lit(text).alias("text"))).select("repeats.*").first()
    assert [tuple(r) for r in found["runs"]] == [(1, 20, 5)]
    assert found["collapsed"] == "so we wait at the gate until we board"
