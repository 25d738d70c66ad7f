"""Streams that keep little or no state give the same results as those that keep all."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from delaylens.operators import token_sentiment as TS
from delaylens.operators.sentiment import score_reviews
from delaylens.plans import streams
from delaylens.streaming import jobs as J


def test_daily_counts_with_a_watermark(spark, tmp_path):
    start = datetime(2025, 2, 1, 12)
    # Made-up log records, some of them a day late.
    batches = [[(start + timedelta(days=d), "m") for d in days] for days in ([0, 0, 1], [1, 0, 2, 2], [3, 2, 3], [6, 6])]
    counts = {}
    for option in (None, "2 days"):
        log, out = str(tmp_path / f"log-{option}"), str(tmp_path / f"out-{option}")
        for batch in batches:
            spark.createDataFrame(batch, "timestamp timestamp, model_type string").coalesce(1).write.mode("append").parquet(log)
            J.daily_counts_query(J.file_stream(spark, log), out, f"{out}-progress", watermark=option).awaitTermination()
        counts[option] = sorted(map(tuple, J.read_daily_counts(spark, out).collect()))
    assert counts[None] == counts["2 days"]
    assert [c[2] for c in counts[None]] == [3, 2, 3, 2, 2]


class ConstantModel:
    """Predicts the distance."""

    def transform(self, df):
        return df.withColumns({"prediction": F.col("Distance").cast("double"), "features": F.lit(0)})


def test_requests_are_scored_once_across_restarts(spark, sf0001, tmp_path):
    requests = spark.read.parquet(os.path.join(sf0001, "delay_requests.parquet")).limit(200).dropDuplicates(["request_id"]).persist()
    carriers = spark.read.parquet(os.path.join(sf0001, "carriers.parquet"))
    summary = spark.createDataFrame([], "airline string, sentiment_score double, n_reviews long, n_positive long, n_neutral long, "
                                        "n_negative long, pct_positive double, pct_negative double")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for part in (requests.where("request_id % 2 = 0"), requests, requests.where("request_id % 3 = 0")):
        part.coalesce(1).write.mode("append").parquet(landing)
        J.request_scoring_query(J.file_stream(spark, landing), ConstantModel(), summary, carriers, out, f"{out}-progress").awaitTermination()
    from delaylens.operators.requests import admitted
    expected = sorted(r["request_id"] for r in admitted(requests).collect())
    assert sorted(r["request_id"] for r in J.read_scored_requests(spark, out).collect()) == expected
    assert J.read_stream_log(spark, out).count() == len(expected)


def test_token_model_scores_longest_pieces(spark):
    tokens = spark.createDataFrame([("late", 0.0, 2.0, 0.0, 0.0), ("la", 0.0, 0.0, 9.0, 0.0), (" ", -50.0, 0.0, 0.0, 0.0), ("nice", 0.0, 0.0, 0.0, 4.0)],
                                   "token string, attention double, negative double, neutral double, positive double")
    rows = [(1, "a", "late"), (2, "a", "late nice!"), (3, "a", ""), (4, "a", "late " * 600 + "nice"), (5, "a", "??")]
    scored = {r["review_id"]: r for r in score_reviews(spark.createDataFrame(rows, "review_id long, airline string, text string"),
                                                       TS.token_model(tokens), max_chars=None).collect()}
    # Half of 2 against half of 4: logits 1, 0 and 2.
    assert scored[1]["sentiment"] == "negative" and scored[2]["sentiment"] == "positive"
    assert abs(scored[2]["confidence"] - 0.66524096) < 1e-6
    assert scored[3]["sentiment"] == "neutral" and scored[4]["sentiment"] == "negative"  # the last word is beyond 512 tokens
    assert abs(scored[5]["confidence"] - 1 / 3) < 1e-9


def test_waiting_files_are_taken_in_one_batch(spark, tmp_path):
    rows = spark.range(60).select(F.timestamp_seconds(F.col("id") * 40_000).alias("timestamp"), F.lit("xgboost_delay").alias("model_type"),
                                  F.lit("12").alias("prediction"), F.lit("{}").alias("features"), F.lit(None).cast("string").alias("extra"))
    rows.repartition(6).write.parquet(str(tmp_path / "prediction_log.parquet"))
    for job, n in ((streams.stream_daily_prediction_counts, 28), (streams.archive_prediction_log, 60)):
        out = tmp_path / job.__name__
        # The archive keeps its progress beside its output.
        assert job(spark, str(tmp_path), str(out)).count() == n
        assert [p.name for p in (out / "checkpoint" / "commits").iterdir() if p.name.isdigit()] == ["0"]
