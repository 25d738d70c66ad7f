"""Documents that lack an id or share one with a different text keep what is theirs alone."""

import random

import pytest
from pyspark.sql import functions as F

from delaylens.llm.language_id import labelled_sample, train_model, with_language
from delaylens.llm.repeated_passages import drop_repeated_passages
from delaylens.llm.simhash_groups import keep_one_per_group
from delaylens.llm.source_mixing import mix_sources

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=120):
    """Made-up text that repeats nothing."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t)) for i, t, s in rows], SCHEMA)


def test_passages_are_cut_from_their_own_text_only(spark):
    shared, own = prose(1, 60), prose(2)
    docs = table(spark, [(1, f"{shared}. {prose(3)}", "a"), (2, f"{shared}. {prose(4)}", "a"), (2, own, "a"), (3, own + ".", "b")])
    texts = {r["text"] for r in drop_repeated_passages(spark, docs).collect()}
    assert own in texts or own + "." in texts
    everything = " ".join(texts)
    assert everything.count(shared[:200]) <= 2 and all(prose(s)[100:300] in everything for s in (2, 3, 4))


def test_different_texts_with_one_id_both_stay(spark):
    docs = table(spark, [(5, prose(1), "a"), (5, prose(2), "a"), (6, prose(1), "a"), (None, prose(2), "a"), (None, prose(3), "a"), (None, prose(3), "a")])
    kept = sorted((r["doc_id"] or 0, r["text"]) for r in keep_one_per_group(spark, docs).collect())
    assert kept == sorted([(5, prose(1)), (5, prose(2)), (0, prose(3))])


def test_documents_without_ids_are_drawn_one_by_one(spark):
    docs = table(spark, [(None, prose(i, 5), "b" if i % 10 else "a") for i in range(1000)])
    mixed = mix_sources(spark, docs, {"a": 1.0, "b": 3.0})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["a"] == pytest.approx(250, abs=80) and counts["b"] == pytest.approx(750, abs=120)


def test_marks_and_digits_alone_have_no_language(spark):
    docs = table(spark, [(i, prose(i), "a") for i in range(20)])
    model = train_model(*labelled_sample(docs))
    odd = spark.createDataFrame([("½ ²",), ("12_3 ٣",), ("٣ é",), (None,)], "text string")
    found = [r["language"]["lang_pred"] for r in with_language(odd, model).select("language", F.col("text")).collect()]
    assert found == ["und", "und", "en", "und"]
