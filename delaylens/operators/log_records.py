"""Building prediction-log records from scored requests and reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaylens import schemas as S
from delaylens.functions.text import decimal_value, is_json_object
from delaylens.functions.timeutil import utc_day
from delaylens.operators.joins import checked_broadcast

_JSON_OPTS = {"ignoreNullFields": "false"}
TEXT_LOG_CHARS = 200

# Archived delay predictions: when, what, and the 13 model inputs.
_REAL_INPUTS = ("Distance", "CRSElapsedTime")
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()), T.StructField("day", T.DateType()), T.StructField("predicted_delay", T.DoubleType()),
    *[T.StructField(c, T.DoubleType() if c in _REAL_INPUTS else T.IntegerType()) for c in S.NUMERIC_FEATURES],
    *[T.StructField(c, T.StringType()) for c in S.CATEGORICAL_FEATURES]])


def delay_log_records(scored: DataFrame, carriers: DataFrame, predicted: str = "predicted_delay",
                      model_type: str = S.DELAY_MODEL_TYPE) -> DataFrame:
    """One log record per scored request.

    ``scored`` has the 13 model inputs plus ``requested_at, flight_date, dep_time, airline``
    and the prediction.  ``features`` holds the 13 inputs (nulls as JSON null), ``extra`` the
    airline name, flight date and departure time; the prediction is rounded to 2 decimals.
    """
    names = checked_broadcast(carriers.select(F.col("code").alias("_code"), F.col("name").alias("_airline_name")))
    joined = scored.join(names, F.col("airline") == F.col("_code"), "left")
    features = F.to_json(F.struct(*[F.col(c) for c in S.MODEL_INPUTS]), _JSON_OPTS)
    extra = F.to_json(F.struct(
        F.col("_airline_name").alias("airline_name"),
        F.date_format(F.col("flight_date"), "yyyy-MM-dd").alias("flight_date"),
        F.col("dep_time").alias("dep_time")), _JSON_OPTS)
    return joined.select(
        F.col("requested_at").cast("timestamp").alias("timestamp"),
        F.lit(model_type).alias("model_type"),
        F.round(F.col(predicted), 2).cast("string").alias("prediction"),
        features.alias("features"),
        extra.alias("extra"))


def sentiment_log_records(scored: DataFrame, seconds: float, when_col: str = "scored_at",
                          model_type: str = S.SENTIMENT_MODEL_TYPE, text_chars: int = TEXT_LOG_CHARS) -> DataFrame:
    """One log record per scored review: the start of its text, scores to 4 decimals, and the
    ``seconds`` that scoring took per review."""
    features = F.to_json(F.struct(F.substring(F.col("text"), 1, text_chars).alias("text")), _JSON_OPTS)
    extra = F.to_json(F.struct(
        F.round("confidence", 4).alias("confidence"),
        F.struct(F.round("score_negative", 4).alias("negative"),
                 F.round("score_neutral", 4).alias("neutral"),
                 F.round("score_positive", 4).alias("positive")).alias("scores"),
        F.lit(round(seconds, 3)).alias("inference_time_sec")), _JSON_OPTS)
    return scored.select(F.col(when_col).cast("timestamp").alias("timestamp"),
                         F.lit(model_type).alias("model_type"),
                         F.col("sentiment").alias("prediction"),
                         features.alias("features"), extra.alias("extra"))


def archive_obstacle() -> Column:
    """Why a delay record cannot be archived; null when it can."""
    return (F.when(decimal_value(F.col("prediction")).isNull(), F.lit("prediction is not a number"))
            .when(~is_json_object("features"), F.lit("features are not a JSON object")))


def archive_records(records: DataFrame) -> DataFrame:
    """Usable delay records as typed rows of ``ARCHIVE_SCHEMA``.

    An input that is absent, null or of another type than its column is null; whole numbers may be written with decimals.
    """
    def typed(field: T.StructField) -> Column:
        found = F.try_variant_get("inputs", f"$.{field.name}", "variant")
        kind = F.schema_of_variant(found)
        if isinstance(field.dataType, T.StringType):
            value = F.when(kind == "STRING", F.try_variant_get("inputs", f"$.{field.name}", "string"))
        else:
            number = F.when(kind.rlike("^(BIGINT|DOUBLE|DECIMAL)"), F.try_variant_get("inputs", f"$.{field.name}", "double"))
            value = number if isinstance(field.dataType, T.DoubleType) else F.when(number == F.floor(number), number.try_cast("int"))
        return value.alias(field.name)

    parsed = records.withColumn("inputs", F.try_parse_json("features"))
    return parsed.select("timestamp", utc_day("timestamp").alias("day"), decimal_value(F.col("prediction")).alias("predicted_delay"),
                         *[typed(f) for f in ARCHIVE_SCHEMA.fields[3:]])
