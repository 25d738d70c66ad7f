"""Streaming forms of request scoring and log monitoring.

Both read files as they land, keep their progress and state in a checkpoint folder and write
through ``foreachBatch`` sinks that are idempotent per micro-batch (each batch replaces its own
output), so a restart after a failure neither loses nor duplicates results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens import schemas as S
from delaylens.functions.timeutil import utc_day
from delaylens.operators import advice as AD
from delaylens.operators import requests as RQ
from delaylens.operators.log_records import ARCHIVE_SCHEMA, archive_obstacle, archive_records, delay_log_records
from delaylens.operators.monitoring import predictions_by_model
from delaylens.sources.prediction_log import path_exists

RESULT_COLUMNS = ["request_id", "predicted_delay", "delay_status", "sentiment_score", "recommendation"]


def file_stream(spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A file source with the schema of the files already there.

    ``path`` is a folder that files land in, or a single file; for a file the source watches
    its folder for files of that name.
    """
    schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.load(path)


def daily_counts_query(log_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                       watermark: str | None = None):
    """Start the daily per-model count stream.

    By default every record counts toward its UTC day however late it arrives; the state is one row per day and
    model for good.  With ``watermark`` (for example '2 days') days are dropped from the state once no record that is
    late by less can belong to them; each batch writes the counts that changed, and ``read_daily_counts`` takes the last ones.
    """
    stream = log_stream.withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    if watermark:
        by_day = stream.withWatermark("timestamp", watermark).groupBy(F.window("timestamp", "1 day").alias("span"), "model_type")
        counts = by_day.agg(F.count("*").alias("n_predictions")).select(
            F.to_date("span.start").alias("day"), "model_type", "n_predictions")
    else:
        counts = stream.groupBy(utc_day("timestamp").alias("day"), "model_type").agg(F.count("*").alias("n_predictions"))

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_path}/updates/batch={batch_id}" if watermark else f"{out_path}/current"
        batch.write.mode("overwrite").parquet(path)

    writer = (counts.writeStream.outputMode("update" if watermark else "complete")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_daily_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The counts as of the last batch, from either form of the stream."""
    if path_exists(spark, f"{out_path}/current"):
        return spark.read.parquet(f"{out_path}/current").select("day", "model_type", "n_predictions")
    return spark.read.parquet(f"{out_path}/updates").groupBy("day", "model_type").agg(
        F.max_by("n_predictions", "batch").alias("n_predictions"))


def request_scoring_query(requests_stream: DataFrame, model, summary: DataFrame, carriers: DataFrame,
                          out_path: str, checkpoint: str, available_now: bool = True):
    """Start the request-scoring stream.

    Admitted requests are scored with ``model``, banded, joined to the static airline summary and recommended, each
    ``request_id`` once.  The stream keeps no state: a batch leaves out requests whose results earlier batches have written.
    Copies of a request carry the same time, so it looks at the results of the days in the batch only.  Each batch writes its
    results and its prediction-log records under its own batch id, replacing any earlier attempt of the same batch.
    """
    admitted = (requests_stream.withColumn("reject_reason", RQ.reject_reason())
                .where(F.col("reject_reason").isNull()).drop("reject_reason"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(["request_id"]).withColumn("requested_day", utc_day("requested_at"))
        if path_exists(spark, f"{out_path}/results"):
            days = [r[0] for r in fresh.select("requested_day").distinct().collect()]
            written = spark.read.parquet(f"{out_path}/results").where(F.col("requested_day").isin(days) & (F.col("batch") < batch_id))
            fresh = fresh.join(written.select("request_id"), "request_id", "left_anti")
        feats = RQ.request_features(fresh, keep=["requested_at", "flight_date", "dep_time", "airline", "requested_day"])
        scored = model.transform(feats).withColumnRenamed("prediction", "predicted_delay").drop("features")
        advised = (AD.attach_sentiment(scored, summary, airline_col="airline").withColumn("delay_status", AD.delay_status())
                   .withColumn("recommendation", AD.recommendation()).persist())
        delay_log_records(advised, carriers).write.mode("overwrite").parquet(f"{out_path}/log/batch={batch_id}")
        (advised.select(*RESULT_COLUMNS, "requested_day", F.lit(batch_id).alias("batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("requested_day", "batch")
         .parquet(f"{out_path}/results"))
        advised.unpersist()

    writer = admitted.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def archive_query(log_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Start the stream that turns log records into a typed archive and sets unusable ones aside with a reason.

    Each batch writes its own part of both tables, replacing any earlier attempt, so each record is in one of them once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        judged = batch.where(F.col("model_type") == S.DELAY_MODEL_TYPE).withColumn("reason", archive_obstacle())
        (archive_records(judged.where("reason IS NULL")).withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(f"{out_path}/archive"))
        judged.where("reason IS NOT NULL").write.mode("overwrite").parquet(f"{out_path}/quarantine/batch={batch_id}")

    writer = log_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_archive(spark: SparkSession, out_path: str) -> DataFrame:
    """The archived predictions of all batches."""
    columns = ARCHIVE_SCHEMA.fieldNames()
    if not path_exists(spark, f"{out_path}/archive"):
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{out_path}/archive").select(*columns)


def read_scored_requests(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(f"{out_path}/results").select(*RESULT_COLUMNS)


def read_stream_log(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(f"{out_path}/log").drop("batch")


__all__ = ["file_stream", "archive_query", "read_archive", "daily_counts_query", "read_daily_counts", "request_scoring_query",
           "read_scored_requests", "read_stream_log", "predictions_by_model"]
