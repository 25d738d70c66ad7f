"""Streaming jobs run to completion over the tables' files (available-now trigger).

All files that wait at the start are taken in one batch: a batch costs seconds however little it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaylens.plans.delay_model import load_model, published_model
from delaylens.plans.reviews import airline_sentiment
from delaylens.session import new_run_dir
from delaylens.sources.tables import read_table, table_path
from delaylens.streaming import jobs as J


def stream_daily_prediction_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily per-model counts kept up to date from the prediction log read as a stream."""
    out_dir = out_dir or new_run_dir(spark, "daily-counts-stream")
    log = J.file_stream(spark, table_path(data_dir, "prediction_log"))
    query = J.daily_counts_query(log, f"{out_dir}/out", f"{out_dir}/checkpoint")
    query.awaitTermination()
    return J.read_daily_counts(spark, f"{out_dir}/out")


def stream_request_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delay requests scored as they arrive with the published model, airline sentiment and
    recommendations; results and log records per micro-batch."""
    out_dir = out_dir or new_run_dir(spark, "request-stream")
    model, _ = load_model(spark, published_model(spark, data_dir))
    requests = J.file_stream(spark, table_path(data_dir, "delay_requests"))
    # Stored once, or every micro-batch would score all reviews again.
    airline_sentiment(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/airline_sentiment")
    query = J.request_scoring_query(requests, model, spark.read.parquet(f"{out_dir}/airline_sentiment"),
                                    read_table(spark, data_dir, "carriers"), f"{out_dir}/out",
                                    f"{out_dir}/checkpoint")
    query.awaitTermination()
    return J.read_scored_requests(spark, f"{out_dir}/out")


def archive_prediction_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Served delay predictions as a typed table by day, kept up to date from the prediction log read as a stream."""
    out_dir = out_dir or new_run_dir(spark, "prediction-archive")
    log = J.file_stream(spark, table_path(data_dir, "prediction_log"))
    J.archive_query(log, f"{out_dir}/out", f"{out_dir}/checkpoint").awaitTermination()
    return J.read_archive(spark, f"{out_dir}/out")
