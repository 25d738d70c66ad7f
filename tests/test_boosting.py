"""Boosting by single rounds, continued models and published versions."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from delaylens.operators import boosting
from delaylens.operators import histogram_trees as trees
from delaylens.operators.boosting import BoosterParams, boost, first_rounds
from delaylens.plans import delay_model as DM
from delaylens.sources import model_store as MS

TINY = BoosterParams(max_rounds=4, max_depth=1, learning_rate=0.5, subsample=1.0, min_rows_per_leaf=1, patience=2)


def errors():
    return {"mse": F.avg((F.col("label") - F.col("fitted")) ** 2)}


@pytest.fixture(scope="module")
def steps(spark):
    rows = [(Vectors.dense([float(x)]), 0.0 if x < 2 else 8.0, True) for x in range(4)]
    return spark.createDataFrame(rows, ["features", "label", "train"])


def test_every_tree_follows_the_learning_rate(steps):
    model, history = boost(steps, 3, TINY, errors())
    # The mean is 4 and every round halves what is left: errors of 4, 2, 1 and 0.5.
    assert [h["mse"] for h in history] == [16.0, 4.0, 1.0, 0.25]
    assert sorted(r["prediction"] for r in model.transform(steps).collect()) == [0.5, 0.5, 7.5, 7.5]
    assert [r["prediction"] for r in first_rounds(model, 0).transform(steps).collect()] == [4.0] * 4


def test_a_continued_model_equals_one_trained_at_once(spark, steps, tmp_path):
    rows = steps.union(steps.withColumn("label", F.col("label") * 3)).repartition(1)
    params = BoosterParams(max_depth=1, learning_rate=0.3, subsample=0.7, min_rows_per_leaf=1)
    whole, history = boost(rows, 12, params, errors())
    first, start = boost(rows, 7, params, errors())
    first.save(str(tmp_path / "model"))
    longer, rest = boost(rows, 5, params, errors(), type(first).load(str(tmp_path / "model")))
    assert all(math.isclose(a["mse"], b["mse"]) for a, b in zip(history, start + rest[1:], strict=True))
    assert longer.trees[3].toDebugString.split("\n", 1)[1] == whole.trees[3].toDebugString.split("\n", 1)[1]


def test_scoring_uses_the_last_complete_version(spark, sf0001, tmp_path):
    home = str(tmp_path / "served")
    assert MS.served_model(spark, home) is None
    params = BoosterParams(max_rounds=3, max_depth=2, patience=2, max_bins=32, min_rows_per_leaf=5)
    MS.publish(spark, home, DM.published_model(spark, sf0001, params))
    before, _ = DM.load_model(spark, MS.served_model(spark, home))
    unfinished = MS.new_version(home)
    before.save(f"{unfinished}/model")
    assert MS.served_model(spark, home) != unfinished
    scored = DM.serve_refreshed_model(spark, sf0001, home, params)
    assert sorted(MS.published_versions(spark, home)) == [1, 2]
    assert {r["train_year"] for r in scored.select("train_year").distinct().collect()} == {2025}
    assert scored.count() == scored.select("request_id").distinct().count() and scored.where("predicted_delay is null").count() == 0
    # The model served before still works for jobs that loaded it.
    assert before.transform(DM.clean_year(spark, sf0001, 2024).limit(5)).count() == 5


def test_continuing_keeps_the_saved_model(spark, sf0001):
    params = BoosterParams(max_rounds=3, max_depth=2, patience=2, max_bins=32, min_rows_per_leaf=5)
    start = DM.published_model(spark, sf0001, params)
    short = DM.continue_delay_model(spark, sf0001, rounds=2, params=params).collect()
    long = DM.continue_delay_model(spark, sf0001, rounds=4, params=params).collect()
    assert [r["round"] for r in long] == [0, 1, 2, 3, 4] and long[4]["n_trees"] - long[0]["n_trees"] == 4
    assert all(math.isclose(a["train_mse"], b["train_mse"]) for a, b in zip(short, long))
    assert long[4]["train_mse"] < long[0]["train_mse"]
    assert DM.published_model(spark, sf0001, params) == start


def test_a_round_takes_one_job_for_each_level(spark):
    rows = spark.range(600).select(F.array(F.col("id") % 25, F.col("id") % 7).cast("array<double>").alias("x"), (F.col("id") % 25 * (F.col("id") % 7)).cast("double").alias("label"))
    rows = rows.select(array_to_vector("x").alias("features"), "label", F.lit(True).alias("train"))
    params, jobs = BoosterParams(max_depth=3, min_rows_per_leaf=5), {}
    for rounds in (2, 22):
        spark.sparkContext.setJobGroup(f"rounds-{rounds}", "boosting")
        boost(rows, rounds, params, errors())
        jobs[rounds] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"rounds-{rounds}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[22] - jobs[2] <= 20 * params.max_depth


def test_levels_that_split_on_expected_features_take_one_job(spark):
    x = F.array(F.col("id") % 5, F.col("id") % 7 % 4, F.hash("id") % 50).cast("array<double>")
    rows = spark.range(2000).select(F.col("id").alias("row"), array_to_vector(x).alias("features"), F.lit(True).alias("train"),
                                    (F.col("id") % 5 * (F.col("id") % 7 % 4) + F.hash("id") % 50 * 0.01).alias("label")).withColumn("rest", F.col("label"))
    bins = trees.value_bins(rows, 256, 1)
    blocks = trees.binned_blocks(rows, bins)
    blocks.count()
    grown, jobs = [], []
    for before in (None, lambda: grown[0]):
        spark.sparkContext.setJobGroup(f"tree-{len(grown)}", "boosting")
        grown.append(trees.grow_tree(blocks, bins, 4, 5, 0.8, 1, 1, before and before()))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"tree-{len(grown) - 1}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    blocks.unpersist()
    assert jobs[0] == 4 and jobs[1] < 4
    # What was expected changes no split.
    for name in grown[0].dtype.names:
        assert np.allclose(grown[0][name], grown[1][name])


def test_measuring_takes_few_jobs(spark, steps, monkeypatch):
    monkeypatch.setattr(boosting, "ROUNDS_PER_PASS", 1)
    jobs = {}
    for rounds in (2, 12):
        spark.sparkContext.setJobGroup(f"measured-{rounds}", "boosting")
        history = boost(steps, rounds, TINY, errors())[1]
        jobs[rounds] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"measured-{rounds}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [h["mse"] for h in history[:3]] == [16.0, 4.0, 1.0]
    # One for the tree, and a few to store what is left to explain and to measure.
    assert jobs[12] - jobs[2] <= 10 * 5


def test_held_out_rows_can_be_measured_alone(spark):
    rows = spark.range(400).select(array_to_vector(F.array((F.col("id") % 20).cast("double"))).alias("features"),
                                   (F.col("id") % 20 % 7).cast("double").alias("label"), (F.col("id") % 5 > 0).alias("train"))
    params = BoosterParams(max_depth=3, min_rows_per_leaf=5)
    measures = {"error": F.avg(F.when(~F.col("train"), F.abs(F.col("label") - F.col("fitted")))), "n": F.count("*")}
    among_all = boost(rows, 4, params, measures)[1]
    alone = boost(rows, 4, params, measures, held_out_only=True)[1]
    assert [h["n"] for h in among_all] == [400] * 5 and [h["n"] for h in alone] == [80] * 5
    assert np.allclose([h["error"] for h in alone], [h["error"] for h in among_all])


def test_a_tree_finds_the_splits_of_a_plain_search(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(0, 9, 500), rng.random(500).round(2), rng.integers(0, 2, 500)]).astype(float)
    y = (x[:, 0] * x[:, 2] + 3 * x[:, 1] + rng.normal(size=500)).round(3)
    rows = spark.createDataFrame([(Vectors.dense(a), float(b), True) for a, b in zip(x, y)], ["features", "label", "train"])
    model, _ = boost(rows, 1, BoosterParams(max_depth=3, learning_rate=1.0, subsample=1.0, min_rows_per_leaf=20), errors())

    def plain(at, depth):
        best = (0.0, None)
        for f in range(3):
            for cut in np.unique(x[at, f])[:-1]:
                left, right = at[x[at, f] <= cut], at[x[at, f] > cut]
                if min(len(left), len(right)) >= 20:
                    gain = y[at].var() * len(at) - y[left].var() * len(left) - y[right].var() * len(right)
                    best = max(best, (gain, (left, right)), key=lambda b: b[0])
        if depth == 0 or best[1] is None:
            return {int(i): y[at].mean() for i in at}
        return plain(best[1][0], depth - 1) | plain(best[1][1], depth - 1)

    expected = plain(np.arange(500), 3)
    got = [r["prediction"] for r in model.transform(rows).collect()]
    assert np.allclose(got, [expected[i] for i in range(500)])
