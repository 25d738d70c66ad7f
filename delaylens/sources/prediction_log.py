"""Reading and appending the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens import schemas as S
from delaylens.functions.text import is_json_object


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_prediction_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The five-column log; an absent log is an empty table with the same columns.

    A CSV log is read with its declared schema (JSON payloads keep their doubled quotes) and
    text timestamps are parsed leniently; unparseable times become null.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], S.PREDICTION_LOG_SCHEMA)
    if fmt == "csv":
        raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
               .schema("timestamp string, model_type string, prediction string, features string, extra string")
               .csv(path))
        return raw.select(F.try_to_timestamp("timestamp").alias("timestamp"),
                          "model_type", "prediction", "features", "extra")
    df = spark.read.parquet(path)
    return df.select(F.col("timestamp").cast("timestamp").alias("timestamp"),
                     "model_type", "prediction", "features", "extra")


def append_prediction_log(records: DataFrame, path: str) -> None:
    """Append five-column records; earlier records are never rewritten."""
    (records.select([f.name for f in S.PREDICTION_LOG_SCHEMA.fields])
     .write.mode("append").parquet(path))


def served_inputs(log: DataFrame) -> DataFrame:
    """The 13 inputs of every logged delay request whose ``features`` hold a JSON object; absent ones are null."""
    kinds = ", ".join(f"{c} {'double' if c in S.NUMERIC_FEATURES else 'string'}" for c in S.MODEL_INPUTS)
    return (log.where((F.col("model_type") == S.DELAY_MODEL_TYPE) & is_json_object("features"))
            .select(F.from_json("features", kinds).alias("inputs")).select("inputs.*"))
