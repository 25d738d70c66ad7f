"""Jobs on readers' labels, failed checks, month-by-month drift, serving skew and logged sentiment."""

import json

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from delaylens.operators import drift as D
from delaylens.operators import review_labels as L
from delaylens.operators.drift import DriftProfile
from delaylens.plans import checks, drift, quality, review_model, reviews


def test_agreed_labels_need_a_clear_majority(spark):
    votes = [(1, 1, "Positive "), (2, 1, "positive"), (2, 1, "positive"), (3, 1, "negative"),  # two to one
             (4, 2, "neutral"), (5, 2, "negative"),                                             # tied
             (6, 3, "unsure"), (7, 3, None),                                                    # no votes
             (8, 4, "neutral"), (9, 4, "unsure")]
    found = L.agreed_labels(spark.createDataFrame(votes, "label_id long, review_id long, label string"))
    assert {tuple(r) for r in found.collect()} == {(1, "positive"), (4, "neutral")}


def test_trained_sentiment_agrees_with_readers(spark, sf001):
    rows = review_model.train_review_sentiment(spark, sf001).collect()
    assert len({r["review_id"] for r in rows}) == len(rows) > 50
    assert all(abs(r["score_negative"] + r["score_neutral"] + r["score_positive"] - 1) < 1e-9 for r in rows)
    assert sum(r["actual"] == r["sentiment"] for r in rows) >= 0.7 * len(rows)


def test_failed_checks_match_their_sources(spark, sf0001):
    found = checks.failed_data_checks(spark, sf0001).collect()
    count = lambda source: sum(r["source"] == source for r in found)
    assert count("validation") == quality.validation_summary(spark, sf0001).first()["unsuccessful"]
    assert count("summary") == drift.drift_test_summary(spark, sf0001).first()["n_failed"]
    assert count("drift") == drift.drift_report(spark, sf0001).where("drift OR drift IS NULL").count()
    assert all(1 <= len(r["description"]) <= 80 for r in found)


def test_every_month_is_compared_with_the_one_before(spark, sf0001):
    found = drift.monthly_drift_history(spark, sf0001)
    clean = drift.clean_flights(spark, sf0001)
    assert found.groupBy("Year", "Month").count().count() == clean.select("Year", "Month").distinct().count() - 1
    month = lambda m: clean.where((F.col("Year") == 2024) & (F.col("Month") == m))
    alone = {r["column"]: r["score"] for r in DriftProfile(month(4), month(5)).report().collect()}
    stored = {r["column"]: r["score"] for r in found.where("Year = 2024 AND Month = 5").collect()}
    assert stored.keys() == alone.keys()
    assert all(abs(stored[c] - alone[c]) < 1e-9 for c in alone if alone[c] is not None)


def test_distances_of_small_sides(spark):
    rows = lambda values: spark.createDataFrame([(float(v), "a", None) for v in values], "x double, y string, z string")
    found = {r["column"]: r for r in DriftProfile(rows(range(10)), rows(range(10, 20)), ["x", "y", "z"]).distances().collect()}
    assert found["x"]["method"] == "wasserstein" and abs(found["x"]["score"] - 10 / 8.25 ** 0.5) < 1e-9
    assert found["y"]["method"] == "jensenshannon" and found["y"]["score"] == 0 and found["y"]["drift"] is False
    assert (found["z"]["n_baseline"], found["z"]["score"], found["z"]["drift"]) == (0, None, None)


def test_serving_skew_has_a_row_per_input(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        found = drift.training_serving_skew(spark, folder).collect()
        assert len({r["input"] for r in found}) == 13
        assert all(r["n_serving"] > 0 and r["score"] is not None for r in found)


def test_logged_sentiment_returns_only_its_own_records(spark, odd_dir, tmp_path):
    log = str(tmp_path / "log")
    first = reviews.log_sentiment_predictions(spark, odd_dir, log).count()
    again = reviews.log_sentiment_predictions(spark, odd_dir, log).collect()
    admitted = reviews.admit_review_texts(spark, odd_dir).where("reject_reason IS NULL")
    assert len(again) == first == admitted.count() and spark.read.parquet(log).count() == 2 * first
    texts = {r["text"][:200] for r in spark.read.parquet(f"{odd_dir}/reviews.parquet").where("text IS NOT NULL").collect()}
    for record in again:
        extra = json.loads(record["extra"])
        assert json.loads(record["features"])["text"] in texts
        assert set(extra) == {"confidence", "scores", "inference_time_sec"} and extra["inference_time_sec"] >= 0


def test_each_months_drift_run_reads_its_month_only(spark, sf0001, monkeypatch, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    clean = drift.clean_flights(spark, sf0001)
    monkeypatch.setattr(drift, "clean_flights", lambda *_: clean.mapInArrow(counted, clean.schema))
    assert drift.monthly_drift_history(spark, sf0001, str(tmp_path)).count() > 0
    assert read.value == clean.count()


def test_duplicates_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(D, "GROUPED_ROWS_PER_TASK", 20)
    rows = spark.range(400).select((F.col("id") % 300).alias("x"))
    summary = D.DriftProfile(rows, rows.where("x < 50"), ["x"]).dataset_summary()
    # 400 and 100 rows.
    assert "hashpartitioning(side" in (plan := summary._jdf.queryExecution().toString()) and ", 26)" in plan
    assert {r["side"]: r["n_duplicate_rows"] for r in summary.collect()} == {"baseline": 100, "current": 50}


def test_quarantine_needs_no_sorting_by_verdict(spark, odd_dir, monkeypatch, tmp_path):
    # Writing by partition columns sorts the rows.
    monkeypatch.setattr(DataFrameWriter, "partitionBy", None)
    bad = quality.quarantine_flights(spark, odd_dir, str(tmp_path))
    assert bad.count() + spark.read.parquet(f"{tmp_path}/flights/verdict=accepted").count() == quality.clean_flights(spark, odd_dir).count()
