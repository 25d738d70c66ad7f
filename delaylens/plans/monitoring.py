"""Monitoring jobs over the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.operators import monitoring as M
from delaylens.sources.prediction_log import read_prediction_log
from delaylens.sources.tables import table_path

# The reporting time that replaces the wall clock, in UTC.
DEFAULT_AS_OF = "2025-03-03T00:00:00"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_prediction_log(spark, table_path(data_dir, "prediction_log"))


def prediction_log_stats(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return M.log_stats(_log(spark, data_dir), as_of)


def predictions_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.predictions_by_model(_log(spark, data_dir))


def daily_prediction_counts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return M.daily_prediction_counts(_log(spark, data_dir), as_of)


def delay_prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.delay_prediction_stats(_log(spark, data_dir))


def served_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the delay model's output: each day's predictions against those of the log's first week."""
    return M.daily_output_drift(_log(spark, data_dir))


def delay_prediction_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return M.delay_prediction_histogram(_log(spark, data_dir), bins)


def sentiment_prediction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.sentiment_prediction_mix(_log(spark, data_dir))


def recent_predictions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return M.recent_predictions(_log(spark, data_dir), k)


def log_payload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.log_payload_check(_log(spark, data_dir))


def admin_monitoring_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The whole monitoring page in one refresh, as ``section, item, payload`` rows.

    The log is read once and cached for the refresh; each section's rows are serialised to
    JSON so the sections, whose columns differ, fit one table.
    """
    log = _log(spark, data_dir).persist()
    sections = [
        ("stats", M.log_stats(log, as_of), None),
        ("by_model", M.predictions_by_model(log), "model_type"),
        ("daily", M.daily_prediction_counts(log, as_of), None),
        ("delay_stats", M.delay_prediction_stats(log), None),
        ("delay_histogram", M.delay_prediction_histogram(log), "bin"),
        ("sentiment_mix", M.sentiment_prediction_mix(log), "prediction"),
        ("recent", M.recent_predictions(log), "rank"),
    ]
    out = None
    for name, df, key in sections:
        item = F.col(key).cast("string") if key else F.lit(None).cast("string")
        if name == "daily":
            item = F.concat_ws("|", F.col("day").cast("string"), F.col("model_type"))
        part = df.select(F.lit(name).alias("section"), item.alias("item"),
                         F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("payload"))
        out = part if out is None else out.unionByName(part)
    return out


# DuckDB reference SQL for the reports above, over a ``prediction_log`` view, at the default as_of.
_AS_OF_SQL = "TIMESTAMPTZ '2025-03-03 00:00:00+00'"
_DELAY_VALUES_SQL = r"""
SELECT TRY_CAST(p AS DOUBLE) AS value FROM (
  SELECT regexp_replace(prediction, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS p
  FROM prediction_log WHERE model_type = 'xgboost_delay')
WHERE regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')"""

PREDICTION_LOG_STATS_SQL = f"""
SELECT COUNT(*) AS total,
       COUNT(*) FILTER (WHERE "timestamp" > {_AS_OF_SQL} - INTERVAL 24 HOUR) AS last_24h,
       COUNT(*) FILTER (WHERE "timestamp" > {_AS_OF_SQL} - INTERVAL 7 DAY) AS last_7d,
       timezone('UTC', MIN("timestamp")) AS first_ts, timezone('UTC', MAX("timestamp")) AS last_ts,
       COUNT(DISTINCT model_type) AS n_models
FROM prediction_log"""

PREDICTIONS_BY_MODEL_SQL = "SELECT model_type, COUNT(*) AS n_predictions FROM prediction_log GROUP BY 1"

DAILY_PREDICTION_COUNTS_SQL = f"""
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, model_type, COUNT(*) AS n_predictions
FROM prediction_log WHERE "timestamp" > {_AS_OF_SQL} - INTERVAL 168 HOUR GROUP BY 1, 2"""

DELAY_PREDICTION_STATS_SQL = f"""
SELECT COUNT(*) AS n_values, AVG(value) AS mean_delay, CAST(MEDIAN(value) AS DOUBLE) AS median_delay
FROM ({_DELAY_VALUES_SQL})"""

DELAY_PREDICTION_HISTOGRAM_SQL = f"""
WITH v AS ({_DELAY_VALUES_SQL}),
s AS (SELECT MIN(value) AS lo, MAX(value) AS hi, COUNT(*) AS n FROM v),
b AS (SELECT CAST(i AS INTEGER) AS bin FROM range(30) t(i)),
c AS (SELECT LEAST(CAST(FLOOR((value - lo) / ((hi - lo) / 30)) AS INTEGER), 29) AS bin, COUNT(*) AS n
      FROM v, s WHERE hi > lo GROUP BY 1)
SELECT b.bin, lo + b.bin * ((hi - lo) / 30) AS lower, lo + (b.bin + 1) * ((hi - lo) / 30) AS upper,
       COALESCE(c.n, 0) AS n_values
FROM b CROSS JOIN s LEFT JOIN c ON b.bin = c.bin WHERE s.n > 0 AND s.hi > s.lo
UNION ALL
SELECT 0, lo, hi, n FROM s WHERE n > 0 AND hi = lo"""

SENTIMENT_PREDICTION_MIX_SQL = """
SELECT prediction, n_predictions, pct FROM (
  SELECT prediction, COUNT(*) AS n_predictions, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct
  FROM prediction_log WHERE model_type = 'roberta_sentiment' GROUP BY 1)
WHERE prediction IS NOT NULL"""

RECENT_PREDICTIONS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY "timestamp" DESC NULLS LAST, model_type NULLS LAST,
                                      prediction NULLS LAST, features NULLS LAST) AS INTEGER) AS rank,
       timezone('UTC', "timestamp") AS "timestamp", model_type, prediction
FROM prediction_log
ORDER BY "timestamp" DESC NULLS LAST, model_type NULLS LAST, prediction NULLS LAST, features NULLS LAST
LIMIT 20"""

LOG_PAYLOAD_CHECK_SQL = r"""
SELECT model_type, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE NOT COALESCE(CASE WHEN json_valid(features) THEN json_type(features) = 'OBJECT'
                                                ELSE FALSE END, FALSE)) AS n_bad_features,
       COUNT(*) FILTER (WHERE NOT COALESCE(CASE WHEN json_valid(extra) THEN json_type(extra) = 'OBJECT'
                                                ELSE FALSE END, FALSE)) AS n_bad_extra,
       COUNT(*) FILTER (WHERE prediction IS NULL
           OR (model_type = 'xgboost_delay' AND NOT regexp_full_match(
                 regexp_replace(prediction, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'),
                 '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
           OR (model_type = 'roberta_sentiment' AND prediction NOT IN ('negative', 'neutral', 'positive')))
           AS n_bad_prediction
FROM prediction_log GROUP BY 1"""

DAILY_COUNTS_ALL_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, model_type, COUNT(*) AS n_predictions
FROM prediction_log GROUP BY 1, 2"""
