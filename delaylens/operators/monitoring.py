"""Prediction-log monitoring: statistics, per-model counts, delay and sentiment views.

``as_of`` stands in for the wall clock so results repeat.  Every report is a filter plus a
grouped or global aggregate; only the histogram collects two scalars (the value range) to fix
its bin edges, as a fitted statistic.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from delaylens import schemas as S
from delaylens.functions.text import decimal_value, is_json_object
from delaylens.functions.timeutil import utc_day, utc_timestamp
from delaylens.operators.drift import DISTANCE_THRESHOLD, MIN_STD
from delaylens.operators.ordering import top_k


def log_stats(log: DataFrame, as_of) -> DataFrame:
    """Total, last 24 h and 7 d (strictly after, no upper bound), first/last time, models."""
    now = utc_timestamp(as_of)
    ts = F.col("timestamp")
    return log.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(ts > now - F.expr("INTERVAL 24 HOURS")).alias("last_24h"),
        F.count_if(ts > now - F.expr("INTERVAL 7 DAYS")).alias("last_7d"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.count_distinct("model_type").alias("n_models"),
    )


def predictions_by_model(log: DataFrame) -> DataFrame:
    return log.groupBy("model_type").agg(F.count(F.lit(1)).alias("n_predictions"))


def daily_prediction_counts(log: DataFrame, as_of, hours: int = 168) -> DataFrame:
    """Records per UTC day and model strictly after ``as_of - hours``; empty days absent."""
    now = utc_timestamp(as_of)
    recent = log.where(F.col("timestamp") > now - F.expr(f"INTERVAL {int(hours)} HOURS"))
    return (recent.groupBy(utc_day("timestamp").alias("day"), "model_type")
            .agg(F.count(F.lit(1)).alias("n_predictions")))


def delay_values(log: DataFrame, model_type: str = S.DELAY_MODEL_TYPE) -> DataFrame:
    """The delay model's predictions that are finite decimal numbers, as ``value``."""
    return (log.where(F.col("model_type") == model_type)
            .select(decimal_value(F.col("prediction")).alias("value"))
            .where(F.col("value").isNotNull()))


def daily_output_drift(log: DataFrame, baseline_days: int = 7, error: float = 0.005) -> DataFrame:
    """How far each day's delay predictions lie from those of the log's first days: ``day, n_predictions, score, drift``.

    The score is the Wasserstein distance over the baseline's standard deviation.  Values are counted in cells so narrow
    that it is off by at most ``error``; cells of any number of rows or days can be added up, so no raw values are sorted.
    """
    values = (log.where(F.col("model_type") == S.DELAY_MODEL_TYPE)
              .select(utc_day("timestamp").alias("day"), decimal_value(F.col("prediction")).alias("value")).dropna())
    start = values.agg(F.min("day")).first()[0]
    if start is None:
        return log.sparkSession.createDataFrame([], "day date, n_predictions bigint, score double, drift boolean")
    in_baseline = F.col("day") < F.lit(start + timedelta(days=baseline_days))
    spread = max(values.where(in_baseline).agg(F.stddev_pop("value")).first()[0], MIN_STD)
    width = error * spread
    cells = values.groupBy("day", F.round(F.col("value") / width).alias("cell")).agg(F.count("*").alias("n"))
    # One entry per calendar day; the baseline's cells are laid beside those of each.
    days = [r[0] for r in cells.where(~in_baseline).select("day").distinct().collect()]
    baseline = cells.where(in_baseline).groupBy("cell").agg(F.sum("n").alias("n_b"))
    beside = baseline.select(F.explode(F.array(*map(F.lit, days)).cast("array<date>")).alias("day"), "cell", "n_b", F.lit(0).alias("n_d"))
    both = beside.unionByName(cells.where(~in_baseline).select("day", "cell", F.lit(0).alias("n_b"), F.col("n").alias("n_d")))
    whole = Window.partitionBy("day")
    ordered = whole.orderBy("cell")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda c: F.sum(c).over(so_far) / F.sum(c).over(whole)
    steps = both.groupBy("day", "cell").agg(F.sum("n_b").alias("n_b"), F.sum("n_d").alias("n_d")).select(
        "day", "n_d", (F.abs(share("n_b") - share("n_d")) * (F.lead("cell").over(ordered) - F.col("cell"))).alias("area"))
    score = F.coalesce(F.sum("area"), F.lit(0.0)) * error
    return steps.groupBy("day").agg(F.sum("n_d").alias("n_predictions"), score.alias("score")).withColumn(
        "drift", F.col("score") >= DISTANCE_THRESHOLD)


def delay_prediction_stats(log: DataFrame) -> DataFrame:
    v = delay_values(log)
    return v.agg(F.count(F.lit(1)).alias("n_values"),
                 F.avg("value").alias("mean_delay"),
                 F.median("value").cast("double").alias("median_delay"))


def delay_prediction_histogram(log: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins from the smallest to the largest delay value; empty bins included.

    Bin ``i`` holds ``lower <= v < upper``; the largest value goes to the last bin.  With a
    single distinct value there is one bin; with no values, no rows.
    """
    values = delay_values(log)
    lo, hi = values.agg(F.min("value"), F.max("value")).first()
    spark = log.sparkSession
    schema = "bin int, lower double, upper double, n_values bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        out = values.agg(F.count(F.lit(1)).alias("n_values")).select(
            F.lit(0).alias("bin"), F.lit(float(lo)).alias("lower"), F.lit(float(hi)).alias("upper"), "n_values")
        return out
    width = (hi - lo) / bins
    guess = F.floor((F.col("value") - F.lit(lo)) / F.lit(width)).cast("int")
    # Rounding may put a value on an edge one bin off; the edges decide.
    idx = F.least(guess - (F.col("value") < F.lit(lo) + guess * F.lit(width)).cast("int")
                  + (F.col("value") >= F.lit(lo) + (guess + 1) * F.lit(width)).cast("int"), F.lit(bins - 1))
    counts = values.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n_values"))
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("id") + 1) * F.lit(width)).alias("upper"))
    return (edges.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values")))


def sentiment_prediction_mix(log: DataFrame, model_type: str = S.SENTIMENT_MODEL_TYPE) -> DataFrame:
    """Count and % per non-null label; the % is over all that model's rows, nulls included."""
    per = (log.where(F.col("model_type") == model_type)
           .groupBy("prediction").agg(F.count(F.lit(1)).alias("n_predictions")))
    total = F.sum("n_predictions").over(Window.partitionBy(F.lit(0)))
    return (per.withColumn("pct", F.col("n_predictions") * 100.0 / total)
            .where(F.col("prediction").isNotNull()))


def recent_predictions(log: DataFrame, k: int = 20) -> DataFrame:
    order = [F.col("timestamp").desc_nulls_last(), F.col("model_type").asc_nulls_last(),
             F.col("prediction").asc_nulls_last(), F.col("features").asc_nulls_last()]
    return top_k(log, order, k).select("rank", "timestamp", "model_type", "prediction")


def log_payload_check(log: DataFrame) -> DataFrame:
    """Per model: records, non-object ``features``/``extra`` payloads, invalid predictions."""
    pred = F.col("prediction")
    model = F.col("model_type")
    bad_pred = (pred.isNull()
                | ((model == S.DELAY_MODEL_TYPE) & decimal_value(pred).isNull())
                | ((model == S.SENTIMENT_MODEL_TYPE) & ~pred.isin(*S.REVIEW_LABELS)))
    return log.groupBy("model_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~is_json_object(F.col("features"))).alias("n_bad_features"),
        F.count_if(~is_json_object(F.col("extra"))).alias("n_bad_extra"),
        F.count_if(F.coalesce(bad_pred, F.lit(False))).alias("n_bad_prediction"),
    )
