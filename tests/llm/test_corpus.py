import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from delaylens.llm import decontaminate, jobs, language_model, repeated_passages, source_mixing


@pytest.fixture(scope="session")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def sentences(start, n):
    return " ".join(f"Word{start + i} goes {start * i} ways over hill{i} and dale{start}." for i in range(n))


def test_repeated_passages(spark, odd_docs, no_docs):
    passage = sentences(500, 8)
    docs = spark.createDataFrame([(1, f"{sentences(1, 4)} {passage} {sentences(2, 3)}"), (2, f"and so {passage} {sentences(3, 3)}"),
                                  (3, sentences(4, 5)), (4, f"{sentences(4, 5)}\nNew end here.")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in repeated_passages.drop_repeated_passages(spark, docs).collect()}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert passage in rows[1]["text"] and not rows[1]["removed"] and not rows[3]["removed"]
    assert passage[:40] not in rows[2]["text"] and rows[2]["text"].endswith(sentences(3, 3))
    assert rows[4]["text"].strip() == "New end here."
    for i, r in rows.items():  # what was removed and what stays make up the original
        at, whole = 0, rows[i]["text"]
        for span in r["removed"]:
            whole = whole[:span["start"]] + texts[i][span["start"]:span["end"]] + whole[span["start"]:]
        assert whole == texts[i]
    odd = repeated_passages.drop_repeated_passages(spark, odd_docs)
    assert odd.count() == odd_docs.count() and odd.where("doc_id = 1 and text is null").count() == 1
    assert repeated_passages.drop_repeated_passages(spark, no_docs).count() == 0


def left_of_copy(spark, passage, before="", after=""):
    """Text of a later document with a passage that an earlier one has in other surroundings."""
    docs = spark.createDataFrame([(1, f"so it began {passage} as we said"), (2, f"{before}{passage}{after}")], "doc_id long, text string")
    rows = {r["doc_id"]: r["text"] for r in repeated_passages.drop_repeated_passages(spark, docs).collect()}
    assert passage in rows[1]
    return rows[2]


def test_passages_within_sentences(spark):
    words = [f"term{i * i % 89}of{i}" for i in range(90)]
    for passage in (words[:50], words[:20] + ["then."] + words[20:55], words):
        left = left_of_copy(spark, " ".join(passage), "others wrote ", " and went on").split()
        assert left[:2] == ["others", "wrote"] and left[-3:] == ["and", "went", "on"]
        assert len(left) - 5 <= len(passage) - 30 and len(left) - 5 <= 20
    few = " ".join(words[:29])
    assert left_of_copy(spark, few, "others wrote ") == f"others wrote {few}"


def test_passages_of_paragraphs_items_and_unspaced_scripts(spark):
    lines = [f"Line{i} has {i * i} words and ends here" for i in range(9)]
    for passage in ("\n\n".join(lines), "\n- ".join(lines), "\n \n* ".join(lines)):
        assert left_of_copy(spark, f"{passage}\n", "Before.\n", "After.").split() == ["Before.", "After."]
    # Letters in a row made up for the test; they are no real sentences.
    for first, size in ((0x4E00, 60), (0x3042, 60), (0x0E01, 120)):
        letters = "".join(chr(first + i * i % 43) for i in range(size))
        assert left_of_copy(spark, f"\n{letters}\n", "Before.", "After.").split() == ["Before.", "After."]
        few = f"\n{letters[:size - 1]}\n"
        assert left_of_copy(spark, few, "Before.", "After.") == f"Before.{few}After."


def test_poisson_table(spark):
    for mean in (0.0, 0.3, 4.0, 900.0):
        table = spark.range(1).select(source_mixing.poisson_table(F.lit(mean))).first()[0]
        expected = sum(math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(3)) if mean else 1.0
        assert table[min(2, len(table) - 1)] == pytest.approx(expected, rel=1e-9)
        assert table[-1] == pytest.approx(1, abs=1e-9)


def test_sources_reach_their_shares(spark, odd_docs, no_docs):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"),
                                      F.when(F.col("id") % 10 == 0, "rare").when(F.col("id") % 10 > 6, None).otherwise("hot").alias("source"))
    mixed = source_mixing.mix_sources(spark, docs, {"rare": 2, "hot": 1, None: 1})
    counts = {r["source"]: r["count"] / 20_000 for r in mixed.groupBy("source").count().collect()}
    assert counts == {"rare": pytest.approx(0.5, abs=0.03), "hot": pytest.approx(0.25, abs=0.02), None: pytest.approx(0.25, abs=0.02)}
    again = source_mixing.mix_sources(spark, docs.repartition(3), {"rare": 2, "hot": 1, None: 1})
    assert mixed.exceptAll(again).count() == 0
    assert "copy_" in source_mixing.mix_sources(spark, odd_docs).columns
    assert source_mixing.mix_sources(spark, no_docs).count() == 0


def test_leaks_and_paraphrases(spark, folder, odd_docs, no_docs):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    item = items.orderBy(F.length("text").desc()).first()
    words = item["text"].split()
    reworded = " ".join(w for i, w in enumerate(words) if i % 9)
    more = spark.createDataFrame([(10_001, f"{sentences(7, 6)} {reworded} {sentences(8, 6)}")], docs.schema)
    found = {(r["doc_id"], r["leak"]["item_id"]) for r in decontaminate.find_leaks(spark, docs.union(more), items)
             .select("doc_id", F.explode("leaks").alias("leak")).collect()}
    plain = lambda t: " ".join(w.decode() for w in decontaminate.plain_words(t))
    bench = [(r["item_id"], plain(r["text"])) for r in items.collect()]
    exact = {(r["doc_id"], i) for r in docs.collect() for i, t in bench if f" {t} " in f" {plain(r['text'])} "}
    assert len(exact & found) >= 0.9 * len(exact) and (10_001, item["item_id"]) in found
    assert len(found) <= 1.3 * len(exact) + 1
    kept = decontaminate.drop_leaked(spark, odd_docs, items)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    assert decontaminate.drop_leaked(spark, no_docs, items).count() == 0
    assert decontaminate.drop_leaked(spark, odd_docs, items.limit(0)).count() == odd_docs.count()


def test_language_model_counts_and_gain(spark, folder, odd_docs, no_docs):
    rows = {r["doc_id"]: r for r in jobs.document_likelihoods(spark, folder).collect()}
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    seen = Counter(t for i, r in rows.items() if not r["held_out"] for t in language_model.tokens(texts[i]))
    total, distinct = sum(seen.values()), len(seen)
    for i, r in list(rows.items())[:200]:
        parts = language_model.tokens(texts[i])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(parts), sum(t in seen for t in parts), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[t] + 1) / (total + distinct + 1)) for t in parts))
    held = [r for r in rows.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > 0.95 * sum(r["base_score"] for r in held)
    scored = language_model.score_texts(spark, odd_docs, F.col("doc_id") < 6)
    assert scored.count() == odd_docs.count() and scored.where("likelihood.score > 0").count() == 0
    assert language_model.score_texts(spark, no_docs, F.lit(True)).count() == 0


def test_held_out_toxicity_and_language(spark, folder, odd_docs, no_docs):
    from delaylens.llm import language_id, toxicity

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    languages = jobs.document_languages(spark, folder).join(docs, "doc_id").where("held_out")
    assert languages.where("lang = lang_pred").count() >= 0.95 * languages.count()
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = jobs.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    toxic, clean = rows[rows["toxic"] == 1]["score"], rows[rows["toxic"] == 0]["score"]
    ahead = sum((t > clean).sum() + (t == clean).sum() / 2 for t in toxic) / (len(toxic) * len(clean))
    assert ahead > 0.75
    assert jobs.document_toxicity(spark, folder).where("score is null or score not between 0 and 1").count() == 0
    model = language_id.train_model(["the cat and the dog", "der hund und die katze"] * 3, ["en", "de"] * 3)
    for scored in (language_id.with_language(odd_docs, model), language_id.with_language(odd_docs, None)):
        assert {r["doc_id"] for r in scored.where("language.lang_pred = 'und'").collect()} >= {1, 2, 3}
    for df in (odd_docs, no_docs):
        scored = toxicity.with_toxicity(df, jobs.train_toxicity(spark, folder), into="tox_score")
        assert scored.count() == df.count() and scored.where("tox_score is null").count() == 0
