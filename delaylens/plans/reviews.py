"""Review jobs: text checks, sentiment scoring and airline summaries."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.functions.text import is_blank
from delaylens.operators import sentiment as R
from delaylens.operators.log_records import sentiment_log_records
from delaylens.operators.token_sentiment import token_model
from delaylens.session import new_run_dir
from delaylens.sources.prediction_log import append_prediction_log
from delaylens.sources.sinks import read_csv_table, write_csv
from delaylens.sources.tables import read_table

# The review form's longest accepted text, in characters.
REVIEW_FORM_MAX_CHARS = 500


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def _reject_reason() -> Column:
    text = F.col("text")
    return (F.when(is_blank(text), F.lit("blank"))
            .when(F.length(text) > REVIEW_FORM_MAX_CHARS, F.lit("too_long")))


def admit_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct review with ``reject_reason``: blank, too_long (> 500 characters) or null."""
    return R.distinct_reviews(_reviews(spark, data_dir)).select("review_id", _reject_reason().alias("reject_reason"))


def prepare_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = R.prepare_review_text(R.distinct_reviews(_reviews(spark, data_dir)))
    return prepared.select("review_id", "is_blank", "prepared_text")


def score_reviews(spark: SparkSession, data_dir: str, model: R.LogitsModel = R.hash_logits) -> DataFrame:
    return R.score_reviews(_reviews(spark, data_dir), model)


def review_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct review scored by the pretrained token model, in batches of 16 texts of at most 512 tokens."""
    return R.score_reviews(_reviews(spark, data_dir), token_model(read_table(spark, data_dir, "sentiment_tokens")), max_chars=None)


def log_sentiment_predictions(spark: SparkSession, data_dir: str, log_path: str | None = None,
                              model: R.LogitsModel = R.hash_logits) -> DataFrame:
    """Score the reviews that the form admits, append one log record each, and return those records."""
    run = new_run_dir(spark, "logged-sentiment")
    submitted = _reviews(spark, data_dir).where(_reject_reason().isNull())
    started = time.perf_counter()
    (R.score_reviews(submitted, model, keep_text=True).withColumn("scored_at", F.current_timestamp())
     .write.parquet(f"{run}/scored"))
    seconds = time.perf_counter() - started
    scored = spark.read.parquet(f"{run}/scored")
    records = sentiment_log_records(scored, seconds / max(scored.count(), 1))
    append_prediction_log(records, log_path or f"{run}/log")
    return records


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sentiment_distribution(score_reviews(spark, data_dir))


def airline_sentiment(spark: SparkSession, data_dir: str, model: R.LogitsModel = R.hash_logits) -> DataFrame:
    return R.airline_sentiment(R.score_reviews(_reviews(spark, data_dir), model))


def sentiment_extremes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return R.sentiment_extremes(airline_sentiment(spark, data_dir), k)


def reviews_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = R.score_reviews(_reviews(spark, data_dir), keep_text=True)
    return R.reviews_by_confidence(scored)


def airline_sentiment_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    carriers = read_table(spark, data_dir, "carriers")
    return R.airline_sentiment_tier(carriers, airline_sentiment(spark, data_dir))


SCORED_REVIEW_SCHEMA = ("review_id long, airline string, text string, sentiment string, confidence double, "
                        "score_negative double, score_neutral double, score_positive double")


def review_sentiment_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           model: R.LogitsModel = R.hash_logits, k: int = 3) -> DataFrame:
    """Score all reviews, write scored reviews and the airline summary as header CSV files,
    print the label distribution and the best and worst airlines, and return the scored file
    read back."""
    out_dir = out_dir or new_run_dir(spark, "review-sentiment")
    scored = R.score_reviews(_reviews(spark, data_dir), model, keep_text=True).persist()
    write_csv(scored.select(*[c.split()[0] for c in SCORED_REVIEW_SCHEMA.split(", ")]), f"{out_dir}/scored_reviews")
    summary = R.airline_sentiment(scored).persist()
    write_csv(summary, f"{out_dir}/airline_sentiment")
    dist = {r["sentiment"]: r["n_reviews"] for r in R.sentiment_distribution(scored).collect()}
    ext = R.sentiment_extremes(summary, k).collect()
    print(f"review sentiment: labels {dist}; "
          f"best {[r['airline'] for r in ext if r['side'] == 'best']}; "
          f"worst {[r['airline'] for r in ext if r['side'] == 'worst']}")
    scored.unpersist()
    return read_csv_table(spark, f"{out_dir}/scored_reviews", SCORED_REVIEW_SCHEMA)


# DuckDB reference SQL for the review jobs, over a ``reviews`` view.
_DISTINCT_REVIEWS_SQL = "SELECT DISTINCT review_id, airline, text FROM reviews"
_BLANK_SQL = r"(text IS NULL OR regexp_full_match(text, '[ \t\n\r\f\v]*'))"

ADMIT_REVIEW_TEXTS_SQL = f"""
SELECT review_id, CASE WHEN {_BLANK_SQL} THEN 'blank' WHEN length(text) > 500 THEN 'too_long' END AS reject_reason
FROM ({_DISTINCT_REVIEWS_SQL})"""

PREPARE_REVIEW_TEXT_SQL = f"""
SELECT review_id, {_BLANK_SQL} AS is_blank, CASE WHEN {_BLANK_SQL} THEN '' ELSE substr(text, 1, 1000) END
       AS prepared_text
FROM ({_DISTINCT_REVIEWS_SQL})"""

_SCORED_SQL = f"""
WITH p AS (SELECT review_id, airline, text, {_BLANK_SQL} AS blank,
                  md5(CASE WHEN {_BLANK_SQL} THEN '' ELSE substr(text, 1, 1000) END) AS h
           FROM ({_DISTINCT_REVIEWS_SQL})),
l AS (SELECT *, (('0x' || substr(h, 1, 4))::BIGINT % 400) / 100.0 AS l0,
                (('0x' || substr(h, 5, 4))::BIGINT % 400) / 100.0 AS l1,
                (('0x' || substr(h, 9, 4))::BIGINT % 400) / 100.0 AS l2 FROM p),
x AS (SELECT *, exp(l0 - greatest(l0, l1, l2)) AS e0, exp(l1 - greatest(l0, l1, l2)) AS e1,
                exp(l2 - greatest(l0, l1, l2)) AS e2 FROM l),
e AS (SELECT *, list_sort([e0, e1, e2])[1] + list_sort([e0, e1, e2])[2] + list_sort([e0, e1, e2])[3] AS tot
      FROM x),
scored AS (
  SELECT review_id, airline, text,
         CASE WHEN blank THEN 'neutral' WHEN l0 >= l1 AND l0 >= l2 THEN 'negative'
              WHEN l1 >= l2 THEN 'neutral' ELSE 'positive' END AS sentiment,
         CASE WHEN blank THEN 1.0 ELSE greatest(e0 / tot, e1 / tot, e2 / tot) END AS confidence,
         CASE WHEN blank THEN 0.0 ELSE e0 / tot END AS score_negative,
         CASE WHEN blank THEN 1.0 ELSE e1 / tot END AS score_neutral,
         CASE WHEN blank THEN 0.0 ELSE e2 / tot END AS score_positive
  FROM e)"""

SCORE_REVIEWS_SQL = _SCORED_SQL + """
SELECT review_id, airline, sentiment, confidence, score_negative, score_neutral, score_positive FROM scored"""

SENTIMENT_DISTRIBUTION_SQL = _SCORED_SQL + """
SELECT sentiment, COUNT(DISTINCT review_id) AS n_reviews FROM scored GROUP BY 1"""

_SUMMARY_SQL = _SCORED_SQL + """,
summary AS (
  SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY sentiment_score DESC, airline) AS INTEGER) AS rank FROM (
    SELECT airline, COUNT(DISTINCT review_id) AS n_reviews,
           COUNT(*) FILTER (WHERE sentiment = 'positive') AS n_positive,
           COUNT(*) FILTER (WHERE sentiment = 'neutral') AS n_neutral,
           COUNT(*) FILTER (WHERE sentiment = 'negative') AS n_negative,
           AVG(score_positive) AS avg_positive_score, AVG(score_negative) AS avg_negative_score,
           AVG(score_positive) - AVG(score_negative) AS sentiment_score,
           round_even(100.0 * COUNT(*) FILTER (WHERE sentiment = 'positive') / COUNT(DISTINCT review_id) * 10, 0)
               / 10 AS pct_positive,
           round_even(100.0 * COUNT(*) FILTER (WHERE sentiment = 'negative') / COUNT(DISTINCT review_id) * 10, 0)
               / 10 AS pct_negative
    FROM scored WHERE airline IS NOT NULL GROUP BY 1))"""

AIRLINE_SENTIMENT_SQL = _SUMMARY_SQL + "\nSELECT * FROM summary"

SENTIMENT_EXTREMES_SQL = _SUMMARY_SQL + """
SELECT side, CAST(ROW_NUMBER() OVER (PARTITION BY side ORDER BY sentiment_score DESC, airline) AS INTEGER) AS rank,
       airline, sentiment_score FROM (
  SELECT 'best' AS side, ROW_NUMBER() OVER (ORDER BY sentiment_score DESC, airline) AS rn, airline, sentiment_score
  FROM summary
  UNION ALL
  SELECT 'worst', ROW_NUMBER() OVER (ORDER BY sentiment_score ASC, airline), airline, sentiment_score FROM summary)
WHERE rn <= 3"""

REVIEWS_BY_CONFIDENCE_SQL = _SCORED_SQL + """
SELECT review_id, airline, text, sentiment, confidence,
       CAST(ROW_NUMBER() OVER (ORDER BY confidence DESC, review_id) AS INTEGER) AS rank
FROM scored"""

AIRLINE_SENTIMENT_TIER_SQL = _SUMMARY_SQL + """
SELECT c.code, s.sentiment_score,
       CASE WHEN s.sentiment_score IS NULL THEN 'no_data' WHEN s.sentiment_score >= 0.4 THEN 'excellent'
            WHEN s.sentiment_score >= 0 THEN 'solid' WHEN s.sentiment_score >= -0.3 THEN 'mixed' ELSE 'poor' END
           AS tier
FROM carriers c LEFT JOIN summary s ON s.airline = c.code"""

REVIEW_SENTIMENT_BATCH_SQL = _SCORED_SQL + """
SELECT review_id, airline, text, sentiment, confidence, score_negative, score_neutral, score_positive FROM scored"""
