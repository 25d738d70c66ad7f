"""Gradient boosting of regression trees, one round at a time.

Each round fits one tree to what the model so far leaves unexplained and adds it with the learning rate.  No
round is trained twice: early stopping looks at the measures of the rounds so far, and a saved model is continued by
more rounds on new rows.  The model starts from the mean label, kept as a tree without splits.

Feature values are put into bins once for all rounds.  Rounds are measured some at a time, in one pass over the binned rows;
those after the last one wanted are dropped.  What is left to explain is kept beside the rows and written to the shared
folder as often, so a round costs the same however many trees there are, and a lost executor repeats a few rounds at most.
The grown trees become Spark ML trees once, at the end.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark import SparkContext
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor, GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.operators import histogram_trees as HT
from delaylens.session import new_run_dir

# Rounds measured at a time.
ROUNDS_PER_PASS = 25


@dataclass
class BoosterParams:
    """Tree-ensemble settings; the defaults are the delay model's training configuration."""
    max_rounds: int = 500
    max_depth: int = 8
    learning_rate: float = 0.05
    subsample: float = 0.8
    seed: int = 42
    patience: int = 20
    max_bins: int = 256
    # Leaves are not regularised otherwise; a floor on their rows keeps trees from fitting noise.
    min_rows_per_leaf: int = 100


def ensemble(trees: list[DecisionTreeRegressionModel], weights: list[float]) -> GBTRegressionModel:
    """One model that adds up the weighted predictions of some trees."""
    context = SparkContext._active_spark_context
    jvm, new_array = context._jvm, context._gateway.new_array
    java_trees = new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, len(trees))
    java_weights = new_array(jvm.double, len(trees))
    for i, (tree, weight) in enumerate(zip(trees, weights)):
        java_trees[i], java_weights[i] = tree._java_obj, float(weight)
    uid = f"GBTRegressionModel_{uuid.uuid4().hex[:12]}"
    return GBTRegressionModel(jvm.org.apache.spark.ml.regression.GBTRegressionModel(uid, java_trees, java_weights, trees[0].numFeatures))


def saved_trees(spark: SparkSession, grown: list[np.ndarray], bins: dict, like: DecisionTreeRegressionModel,
                folder: str) -> list[DecisionTreeRegressionModel]:
    """Grown trees as Spark ML trees: saved in the form of a model of the tree ``like``, and loaded."""
    ensemble([like], [1.0]).save(f"{folder}/form")
    about = json.loads(spark.read.text(f"{folder}/form/metadata").first()[0]) | {"numTrees": len(grown)}
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{folder}/model/metadata")
    kinds = spark.read.parquet(f"{folder}/form/treesMetadata")
    one = kinds.first()
    spark.createDataFrame([(i, one[1], 1.0) for i in range(len(grown))], kinds.schema).write.parquet(f"{folder}/model/treesMetadata")
    nodes = [row for i, tree in enumerate(grown) for row in HT.node_rows(tree, i, bins)]
    spark.createDataFrame(nodes, spark.read.parquet(f"{folder}/form/data").schema).write.parquet(f"{folder}/model/data")
    return GBTRegressionModel.load(f"{folder}/model").trees


def first_rounds(model: GBTRegressionModel, rounds: int) -> GBTRegressionModel:
    """The model as it was after some rounds."""
    return ensemble(model.trees[:rounds + 1], list(model.treeWeights)[:rounds + 1])


def boost(rows: DataFrame, rounds: int, params: BoosterParams, measures: dict[str, Column],
          model: GBTRegressionModel | None = None, done: Callable[[list[dict]], bool] = lambda history: False,
          held_out_only: bool = False) -> tuple[GBTRegressionModel, list[dict]]:
    """Add up to ``rounds`` trees to ``model``, or to the mean label, until ``done`` says so.

    ``rows`` holds ``features``, ``label`` and ``train`` (whether trees learn from the row).  ``measures`` are aggregates over
    these and ``fitted``, the model's prediction.  Returns the model and the measures after each round, the start first.
    With ``held_out_only`` the measures see no rows that trees learn from, and there must be others.
    A round's sample depends on its number and the seed only, so more rounds do not change earlier ones.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "boosting")

    if model is None:
        # One row with the mean label makes the same tree as all rows, whose features need not be worked out for it.
        mean = rows.where("train").agg(F.avg("label")).first()[0]
        one = rows.where("train").limit(1).withColumn("label", F.lit(mean))
        trees, weights = [DecisionTreeRegressor(featuresCol="features", labelCol="label", maxDepth=0).fit(one)], [1.0]
    else:
        trees, weights = list(model.trees), list(model.treeWeights)
    start = rows.select("features", "label", "train", F.monotonically_increasing_id().alias("row"))
    predicted = ensemble(trees, weights).transform(start).withColumnRenamed("prediction", "fitted")
    predicted.write.parquet(f"{folder}/start")
    table = spark.read.schema(predicted.schema).parquet(f"{folder}/start").persist()
    aggregates = [m.alias(name) for name, m in measures.items()]
    history = [(table.where(~F.col("train")) if held_out_only else table).agg(*aggregates).first().asDict()]
    bins = HT.value_bins(table.where("train"), params.max_bins, params.seed)
    blocks, before = HT.binned_blocks(table.withColumn("rest", F.col("label") - F.col("fitted")), bins), None
    grown, stop = [], False
    while not stop and len(history) <= rounds:
        for number in range(len(trees) + len(grown), len(trees) + min(len(grown) + ROUNDS_PER_PASS, rounds)):
            grown.append(HT.grow_tree(blocks, bins, params.max_depth, params.min_rows_per_leaf, params.subsample, params.seed, number,
                                      grown[-1] if grown else None))
            if before:
                before.unpersist()
            before, blocks = blocks, HT.without_explained(blocks, grown[-1], params.learning_rate)
        blocks.checkpoint()
        fitted = HT.fitted_by_round(spark, blocks, bins, grown[len(history) - 1:], params.learning_rate, held_out_only)
        by_round = fitted.select("label", "train", F.posexplode("fitted").alias("round", "fitted")).groupBy("round").agg(*aggregates)
        for measured in sorted(by_round.collect(), key=lambda r: r["round"]):
            history.append({name: measured[name] for name in measures})
            if stop := done(history):
                break
    for held in (table, blocks, before):
        if held is not None:
            held.unpersist()
    kept = grown[:len(history) - 1]
    added = saved_trees(spark, kept, bins, trees[0], f"{folder}/trees") if kept else []
    return ensemble(trees + added, weights + [params.learning_rate] * len(added)), history
