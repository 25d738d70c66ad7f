"""Request jobs: admission, model inputs, display names, sentiment and advice.

The queries here that take no trained model use the fixed stand-in prediction
``2 * dep_hour - 5`` minutes, which covers every delay band; ``plans.delay_model`` has the
forms that score with the trained regressor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens import schemas as S
from delaylens.operators import advice as AD
from delaylens.operators import requests as RQ
from delaylens.operators.dimensions import airport_dimension as _airport_dimension
from delaylens.operators.dimensions import enrich_names
from delaylens.operators.log_records import delay_log_records
from delaylens.plans.common import clean_flights, with_clean
from delaylens.plans.reviews import _SUMMARY_SQL, airline_sentiment
from delaylens.session import new_run_dir
from delaylens.sources.prediction_log import append_prediction_log, read_prediction_log
from delaylens.sources.tables import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delay_requests")


def admit_delay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.admit_requests(_requests(spark, data_dir)).select("request_id", "reject_reason")


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.request_features(RQ.distinct_requests(_requests(spark, data_dir)))


def _stand_in_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = RQ.request_features(RQ.distinct_requests(_requests(spark, data_dir)), keep=["airline"])
    return feats.withColumn("predicted_delay", RQ.stand_in_delay())


def delay_status_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _stand_in_scored(spark, data_dir)
    return scored.select("request_id", "predicted_delay", AD.delay_status().alias("delay_status"))


def attach_airline_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = RQ.distinct_requests(_requests(spark, data_dir)).select("request_id", "airline")
    out = AD.attach_sentiment(reqs, airline_sentiment(spark, data_dir))
    return out.select("request_id", "airline", "sentiment_score", "n_positive", "n_neutral", "n_negative",
                      "n_total", "positive_share", "negative_share")


def flight_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = AD.attach_sentiment(_stand_in_scored(spark, data_dir), airline_sentiment(spark, data_dir),
                                 airline_col="airline")
    return scored.select("request_id", "predicted_delay", "sentiment_score",
                         AD.recommendation().alias("recommendation"))


def airport_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _airport_dimension(clean_flights(spark, data_dir), read_table(spark, data_dir, "airports"))


def enrich_request_names(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = RQ.distinct_requests(_requests(spark, data_dir)).select("request_id", "airline", "origin", "dest")
    out = enrich_names(reqs, read_table(spark, data_dir, "carriers"), airport_dimension(spark, data_dir))
    return out.select("request_id", "airline_name", "origin_label", "dest_label")


def request_delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past delays of the same carrier on the same route for each admitted request.

    Flights are summed up per carrier and route before the join, so a busy hub costs no more than a quiet one.
    """
    minutes = F.col(S.DELAY)
    route = [S.CARRIER, "Origin", "Dest"]
    past = clean_flights(spark, data_dir).groupBy(*route).agg(
        F.count(F.lit(1)).alias("n"), F.avg(minutes).alias("avg_delay"), F.median(minutes).alias("median_delay"),
        (F.count_if(minutes < 15) * 100.0 / F.count(F.lit(1))).alias("on_time_pct"))
    asked = RQ.admitted(_requests(spark, data_dir)).select(
        "request_id", *[F.col(c).alias(r) for c, r in zip(("airline", "origin", "dest"), route)])
    return asked.join(past, route, "left").select(
        "request_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_flights"), "avg_delay", "median_delay", "on_time_pct")


def log_predictions(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Append one log record per admitted distinct request (stand-in prediction) and return
    those records, without what the log held before."""
    log_path = log_path or f"{new_run_dir(spark, 'prediction-log')}/log"
    reqs = RQ.admitted(_requests(spark, data_dir))
    scored = RQ.request_features(reqs, keep=["requested_at", "flight_date", "dep_time", "airline"]) \
        .withColumn("predicted_delay", RQ.stand_in_delay())
    records = delay_log_records(scored, read_table(spark, data_dir, "carriers"))
    # Written on their own first, so that what is appended and what is returned are the same rows.
    run = f"{new_run_dir(spark, 'logged-predictions')}/records"
    append_prediction_log(records, run)
    logged = read_prediction_log(spark, run)
    append_prediction_log(logged, log_path)
    return logged


# DuckDB reference SQL for the request jobs, over ``delay_requests``, ``reviews``,
# ``carriers``, ``airports`` and ``flights`` views.
_DISTINCT_REQUESTS_SQL = "SELECT DISTINCT * FROM delay_requests"

ADMIT_DELAY_REQUESTS_SQL = f"""
SELECT request_id,
       CASE WHEN distance IS NULL OR distance NOT BETWEEN 50 AND 6000 THEN 'distance_out_of_range'
            WHEN elapsed_time IS NULL OR elapsed_time NOT BETWEEN 20 AND 900 THEN 'duration_out_of_range'
       END AS reject_reason
FROM ({_DISTINCT_REQUESTS_SQL})"""

_FEATURES_SQL = f"""
SELECT request_id,
       CAST(month(flight_date) AS INTEGER) AS Month, CAST(day(flight_date) AS INTEGER) AS DayofMonth,
       CAST(isodow(flight_date) AS INTEGER) AS DayOfWeek,
       CAST(distance AS DOUBLE) AS Distance, CAST(elapsed_time AS DOUBLE) AS CRSElapsedTime,
       CAST(COALESCE(TRY_CAST(split_part(dep_time, ':', 1) AS INTEGER), 0) AS INTEGER) AS dep_hour,
       CAST(CASE WHEN isodow(flight_date) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       airline AS Marketing_Airline_Network,
       CASE WHEN dep_hour BETWEEN 5 AND 11 THEN 'morning' WHEN dep_hour BETWEEN 12 AND 16 THEN 'afternoon'
            WHEN dep_hour BETWEEN 17 AND 20 THEN 'evening' ELSE 'night' END AS time_of_day,
       CASE WHEN Month IN (12, 1, 2) THEN 'winter' WHEN Month IN (3, 4, 5) THEN 'spring'
            WHEN Month IN (6, 7, 8) THEN 'summer' WHEN Month IN (9, 10, 11) THEN 'fall' END AS season,
       CASE WHEN distance IS NULL OR distance <= 0 THEN NULL WHEN distance <= 500 THEN 'short'
            WHEN distance <= 1000 THEN 'medium' WHEN distance <= 2000 THEN 'long' ELSE 'very_long' END
           AS distance_group,
       origin AS Origin, dest AS Dest
FROM ({_DISTINCT_REQUESTS_SQL})"""

REQUEST_FEATURES_SQL = _FEATURES_SQL

DELAY_STATUS_BANDS_SQL = f"""
SELECT request_id, CAST(2 * dep_hour - 5 AS DOUBLE) AS predicted_delay,
       CASE WHEN 2 * dep_hour - 5 < 5 THEN 'on_time' WHEN 2 * dep_hour - 5 < 15 THEN 'minor'
            WHEN 2 * dep_hour - 5 < 30 THEN 'moderate' ELSE 'major' END AS delay_status
FROM ({_FEATURES_SQL})"""

ATTACH_AIRLINE_SENTIMENT_SQL = _SUMMARY_SQL + f""",
req AS (SELECT DISTINCT request_id, airline FROM delay_requests),
att AS (
  SELECT r.request_id, r.airline, s.sentiment_score,
         COALESCE(s.n_positive, 0) AS n_positive, COALESCE(s.n_neutral, 0) AS n_neutral,
         COALESCE(s.n_negative, 0) AS n_negative
  FROM req r LEFT JOIN summary s ON r.airline = s.airline)
SELECT *, n_positive + n_neutral + n_negative AS n_total,
       CASE WHEN n_positive + n_neutral + n_negative = 0 THEN 0.0
            ELSE n_positive / (n_positive + n_neutral + n_negative) END AS positive_share,
       CASE WHEN n_positive + n_neutral + n_negative = 0 THEN 0.0
            ELSE n_negative / (n_positive + n_neutral + n_negative) END AS negative_share
FROM att"""

FLIGHT_RECOMMENDATION_SQL = _SUMMARY_SQL + f""",
f AS ({_FEATURES_SQL}),
r AS (SELECT DISTINCT request_id, airline FROM delay_requests)
SELECT f.request_id, CAST(2 * f.dep_hour - 5 AS DOUBLE) AS predicted_delay, s.sentiment_score,
       CASE WHEN s.sentiment_score IS NULL THEN NULL
            WHEN s.sentiment_score >= 0 THEN
                CASE WHEN 2 * f.dep_hour - 5 < 15 THEN 'excellent_choice'
                     WHEN 2 * f.dep_hour - 5 < 30 THEN 'solid_choice' ELSE 'expect_delay' END
            ELSE CASE WHEN 2 * f.dep_hour - 5 < 15 THEN 'acceptable' ELSE 'consider_alternative' END
       END AS recommendation
FROM f JOIN r ON f.request_id = r.request_id LEFT JOIN summary s ON r.airline = s.airline"""

_AIRPORTS_SQL = """
sides AS (SELECT Origin AS code, 0 AS side, FlightDate AS d, OriginCityName AS city FROM clean
          UNION ALL SELECT Dest, 1, FlightDate, DestCityName FROM clean),
best AS (SELECT code, first(city ORDER BY side, d NULLS FIRST, city) AS city_name
         FROM sides WHERE code IS NOT NULL AND city IS NOT NULL AND city <> '' GROUP BY 1),
dim AS (SELECT * FROM best WHERE (SELECT COUNT(*) FROM best) > 10
        UNION ALL SELECT code, city_name FROM airports WHERE (SELECT COUNT(*) FROM best) <= 10)"""

AIRPORT_DIMENSION_SQL = with_clean(f", {_AIRPORTS_SQL}\nSELECT code, city_name FROM dim")

ENRICH_REQUEST_NAMES_SQL = with_clean(f""", {_AIRPORTS_SQL},
req AS (SELECT DISTINCT request_id, airline, origin, dest FROM delay_requests)
SELECT r.request_id, c.name AS airline_name,
       CASE WHEN r.origin IS NULL THEN NULL WHEN o.city_name IS NOT NULL AND o.city_name <> ''
            THEN r.origin || ' — ' || o.city_name ELSE r.origin END AS origin_label,
       CASE WHEN r.dest IS NULL THEN NULL WHEN d.city_name IS NOT NULL AND d.city_name <> ''
            THEN r.dest || ' — ' || d.city_name ELSE r.dest END AS dest_label
FROM req r LEFT JOIN carriers c ON r.airline = c.code
LEFT JOIN dim o ON r.origin = o.code LEFT JOIN dim d ON r.dest = d.code""")

REQUEST_DELAY_HISTORY_SQL = with_clean(f""",
past AS (SELECT Marketing_Airline_Network AS airline, Origin AS origin, Dest AS dest, COUNT(*) AS n,
                AVG(DepDelayMinutes) AS avg_delay, median(DepDelayMinutes) AS median_delay,
                100.0 * COUNT(*) FILTER (WHERE DepDelayMinutes < 15) / COUNT(*) AS on_time_pct
         FROM clean GROUP BY 1, 2, 3)
SELECT request_id, COALESCE(n, 0) AS n_flights, avg_delay, median_delay, on_time_pct
FROM ({_DISTINCT_REQUESTS_SQL}) LEFT JOIN past USING (airline, origin, dest)
WHERE distance BETWEEN 50 AND 6000 AND elapsed_time BETWEEN 20 AND 900""")
