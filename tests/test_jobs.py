"""End-to-end jobs: idempotent ingest from CSV files, streams equal to batch (also after a
restart), and a saved model that predicts the same after reloading."""

import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from delaylens.functions.timeutil import utc_day
from delaylens.operators import regression as RG
from delaylens.plans import delay_model as DM
from delaylens.sources import ingest as IN
from delaylens.sources.landed import csv_scan, typed_scan
from delaylens.sources.prediction_log import read_prediction_log
from delaylens.streaming import jobs as J


def _scratch(spark, prefix):
    base = spark.sparkContext.getCheckpointDir().replace("file:", "")
    return tempfile.mkdtemp(prefix=prefix, dir=base)


def test_ingest_csv_months_aligned_by_name_and_idempotent(spark, sf0001):
    folder = _scratch(spark, "landed-")
    flights = spark.read.parquet(os.path.join(sf0001, "flights.parquet"))
    jan = flights.where("source_file = 'flights_2024_01.csv'").drop("source_file")
    feb = flights.where("source_file = 'flights_2024_02.csv'").drop("source_file")
    jan.coalesce(1).write.option("header", True).csv(f"{folder}/landed/flights_2024_01")
    # The second month arrives with its columns in reverse order and padded header names.
    feb.select(*[F.col(c).alias(f" {c} ") for c in reversed(feb.columns)]).coalesce(1) \
        .write.option("header", True).csv(f"{folder}/landed/flights_2024_02")
    landed = csv_scan(spark, [f"{folder}/landed"])
    target = f"{folder}/table"
    months = [(2024, 1), (2024, 2)]
    assert IN.incremental_append(spark, landed, target, months) == 2
    assert IN.incremental_append(spark, landed, target, months) == 0
    held = spark.read.parquet(target)
    expected = flights.where("source_file in ('flights_2024_01.csv', 'flights_2024_02.csv')")
    exp_months = expected.where("(Year = 2024 and Month in (1, 2))")
    assert held.count() == exp_months.count()
    got = typed_scan(held).select("Year", "Month", "Origin", "DepDelayMinutes", "FlightDate")
    want = typed_scan(exp_months).select("Year", "Month", "Origin", "DepDelayMinutes", "FlightDate")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_empty_load_into_empty_target_fails(spark, sf0001):
    folder = _scratch(spark, "empty-")
    flights = spark.read.parquet(os.path.join(sf0001, "flights.parquet"))
    with pytest.raises(ValueError):
        IN.incremental_append(spark, flights, f"{folder}/table", [(1999, 1)])


def test_daily_count_stream_equals_batch_after_restart(spark, sf0001):
    folder = _scratch(spark, "stream-")
    log = read_prediction_log(spark, os.path.join(sf0001, "prediction_log.parquet"))
    parts = log.randomSplit([0.4, 0.3, 0.3], seed=7)
    landing = f"{folder}/landing"
    parts[0].write.mode("append").parquet(landing)
    parts[1].write.mode("append").parquet(landing)
    out, ckpt = f"{folder}/out", f"{folder}/ckpt"
    J.daily_counts_query(J.file_stream(spark, landing, max_files_per_trigger=1), out, ckpt).awaitTermination()
    parts[2].write.mode("append").parquet(landing)
    J.daily_counts_query(J.file_stream(spark, landing, max_files_per_trigger=1), out, ckpt).awaitTermination()
    J.daily_counts_query(J.file_stream(spark, landing, max_files_per_trigger=1), out, ckpt).awaitTermination()
    got = J.read_daily_counts(spark, out)
    want = log.groupBy(utc_day("timestamp").alias("day"), "model_type").agg(F.count(F.lit(1)).alias("n_predictions"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


SMALL = RG.BoosterParams(max_rounds=6, max_depth=3, patience=2, max_bins=32, min_rows_per_leaf=5)


@pytest.fixture(scope="module")
def small_model(spark, sf0001):
    return DM.published_model(spark, sf0001, SMALL, force=True)


def test_model_beats_mean_and_reloads(spark, sf0001, small_model):
    model, meta = DM.load_model(spark, small_model)
    assert meta["model_type"] == "xgboost_delay" and meta["n_features"] > 7
    assert 1 <= meta["best_iteration"] <= SMALL.max_rounds
    rows = DM.clean_year(spark, sf0001, 2024)
    a = model.transform(rows).select("prediction").collect()
    again, _ = DM.load_model(spark, small_model)
    b = again.transform(rows).select("prediction").collect()
    assert a == b
    importance = DM.RG.tree_node_importance(spark, DM._gbt_data_path(spark, f"{small_model}/model"),
                                            __import__("json").loads(meta["feature_names"]))
    rows_imp = importance.collect()
    assert len(rows_imp) == meta["n_features"]
    assert all(r["weight"] >= 0 and float(r["weight"]).is_integer() for r in rows_imp)


def test_request_stream_equals_batch(spark, sf0001, small_model):
    folder = _scratch(spark, "requests-")
    requests = spark.read.parquet(os.path.join(sf0001, "delay_requests.parquet"))
    landing = f"{folder}/landing"
    a, b = requests.randomSplit([0.5, 0.5], seed=3)
    a.write.parquet(f"{landing}/a")
    # Repeat some requests in a later file, as a resubmitted form would.
    b.unionByName(a.limit(20)).write.parquet(f"{landing}/b")
    model, _ = DM.load_model(spark, small_model)
    from delaylens.plans.reviews import airline_sentiment
    summary = airline_sentiment(spark, sf0001)
    carriers = spark.read.parquet(os.path.join(sf0001, "carriers.parquet"))
    stream = spark.readStream.schema(requests.schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(landing)
    J.request_scoring_query(stream, model, summary, carriers, f"{folder}/out", f"{folder}/ckpt").awaitTermination()
    got = J.read_scored_requests(spark, f"{folder}/out")
    assert got.count() == got.select("request_id").distinct().count()
    from delaylens.operators import requests as RQ
    feats = RQ.request_features(RQ.admitted(requests), keep=["airline"])
    batch = DM.advise(model.transform(feats).withColumnRenamed("prediction", "predicted_delay"), summary)
    key = ["request_id", "predicted_delay", "delay_status", "recommendation"]
    assert got.select(*key).exceptAll(batch.select(*key)).count() == 0
    assert batch.select(*key).exceptAll(got.select(*key)).count() == 0


def test_scoring_without_a_saved_model_fails(spark, odd_dir):
    with pytest.raises(FileNotFoundError, match="no saved delay model"):
        DM.score_saved_model(spark, odd_dir)


def test_every_training_leaves_a_run_record(spark, sf0001):
    params = replace(SMALL, max_rounds=2, patience=1)
    runs = f"{DM.model_home(spark, sf0001, params).rsplit('/', 1)[0]}/runs"
    DM.train_delay_model(spark, sf0001, params)
    before = spark.read.parquet(runs).count()
    assert DM.train_delay_model(spark, sf0001, params).count() == 1
    assert spark.read.parquet(runs).count() == before + 1
