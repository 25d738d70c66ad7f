"""Delay regression: boosted trees with patience-based early stopping, metrics and importance.

The delay model's training settings: squared error, up to 500 trees of depth 8, learning rate 0.05, row subsample 0.8 and
seed 42.  Training stops once 20 rounds have not lowered the holdout error, and keeps the best round.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens import schemas as S
from delaylens.operators.boosting import BoosterParams, boost, first_rounds
from delaylens.operators.encoding import FlightFeatureEncoder


def best_round(errors: list[float], patience: int) -> tuple[int, bool]:
    """(1-based best round, whether the patience rule stopped within ``errors``)."""
    best, best_i = float("inf"), -1
    for i, e in enumerate(errors):
        if e < best:
            best, best_i = e, i
        elif i - best_i >= patience:
            return best_i + 1, True
    return best_i + 1, False


@dataclass
class TrainedDelayModel:
    model: PipelineModel
    best_iteration: int
    holdout_curve: list[float]
    feature_names: list[str]


def train_delay_regressor(fit: DataFrame, holdout: DataFrame | None, params: BoosterParams = BoosterParams(),
                          label: str = S.DELAY) -> TrainedDelayModel:
    """Fit encoder and boosted trees on ``fit`` rows; early-stop on ``holdout`` MAE.

    Without a holdout (too few training rows) the full round budget is used.
    """
    encoder = FlightFeatureEncoder().fit(fit)
    encoded = lambda rows, train: encoder.transform(rows).select("features", F.col(label).cast("double").alias("label"), F.lit(train).alias("train"))
    rows = encoded(fit, True) if holdout is None else encoded(fit, True).union(encoded(holdout, False))
    held_out_error = F.avg(F.when(~F.col("train"), F.abs(F.col("label") - F.col("fitted"))))
    errors = lambda history: [h["error"] for h in history[1:]]
    stop = lambda history: holdout is not None and best_round(errors(history), params.patience)[1]
    model, history = boost(rows, params.max_rounds, params, {"error": held_out_error}, done=stop, held_out_only=holdout is not None)
    best = params.max_rounds if holdout is None else best_round(errors(history), params.patience)[0]
    return TrainedDelayModel(PipelineModel(stages=[encoder, first_rounds(model, best)]), best,
                             [] if holdout is None else errors(history), encoder.feature_names())


def regression_metrics(df: DataFrame, label: str = S.DELAY, prediction: str = "prediction") -> DataFrame:
    """``n_rows, test_mae, test_mse, test_rmse, test_r2`` in one aggregate (R² null when the
    label has no spread)."""
    y, p = F.col(label), F.col(prediction)
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg(F.abs(y - p)).alias("test_mae"),
                 F.avg((y - p) ** 2).alias("test_mse"),
                 F.var_pop(y).alias("_var"))
    r2 = F.when(F.col("_var") > 0, 1 - F.col("test_mse") / F.col("_var"))
    return agg.select("n_rows", "test_mae", "test_mse", F.sqrt("test_mse").alias("test_rmse"), r2.alias("test_r2"))


def tree_node_importance(spark, gbt_data_path: str, feature_names: list[str]) -> DataFrame:
    """Per encoded feature from a saved tree ensemble's node table: ``weight`` (splits on it),
    ``gain`` (mean loss reduction, Spark's per-row gain times the rows reaching the node) and
    ``cover`` (mean rows reaching its splits); unused features get zeros; ranked by gain."""
    nodes = spark.read.parquet(gbt_data_path)
    splits = nodes.where(F.col("nodeData.leftChild") >= 0).select(
        F.col("nodeData.split.featureIndex").alias("idx"),
        (F.col("nodeData.gain") * F.col("nodeData.rawCount")).alias("g"),
        F.col("nodeData.rawCount").cast("double").alias("c"))
    per = splits.groupBy("idx").agg(F.avg("g").alias("gain"), F.count(F.lit(1)).cast("double").alias("weight"),
                                    F.avg("c").alias("cover"))
    names = spark.createDataFrame(list(enumerate(feature_names)), "idx int, feature string")
    out = names.join(per, "idx", "left").select(
        "feature", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("gain", "weight", "cover")])
    from delaylens.operators.ordering import rank_small
    return rank_small(out, [F.col("gain").desc(), F.col("feature").asc()])


def top_features(importance: DataFrame, k: int = 20) -> DataFrame:
    """The k features with the largest gain, each measure divided by its largest value among
    those k when that is positive."""
    from delaylens.operators.ordering import top_k
    from pyspark.sql.window import Window
    top = top_k(importance.select("feature", "gain", "weight", "cover"),
                [F.col("gain").desc(), F.col("feature").asc()], k)
    w = Window.partitionBy(F.lit(0))
    cols = []
    for c in ("gain", "weight", "cover"):
        mx = F.max(c).over(w)
        cols.append(F.when(mx > 0, F.col(c) / mx).otherwise(F.col(c)).alias(f"{c}_norm"))
    return top.select("feature", "rank", *cols)
