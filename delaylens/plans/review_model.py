"""Review sentiment against readers' labels: checking a model, and training one."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from delaylens.operators import review_labels as L
from delaylens.operators import sentiment as R
from delaylens.plans.reviews import _SCORED_SQL
from delaylens.session import new_run_dir
from delaylens.sources.tables import read_table


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.labelled_reviews(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "review_labels"))


def sentiment_accuracy_check(spark: SparkSession, data_dir: str,
                             model: R.LogitsModel | PipelineModel = R.hash_logits) -> DataFrame:
    """How often a sentiment model agrees with readers on held-out reviews."""
    held_out = _labelled(spark, data_dir).where("held_out")
    return L.accuracy_by_label(R.score_reviews(held_out, model, keep=["actual"]))


def train_review_sentiment(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train a sentiment model from readers' labels, save it, and score the held-out reviews with the saved one.

    Any review job takes the saved model: ``score_reviews(spark, data_dir, PipelineModel.load(model_dir))``.
    """
    model_dir = model_dir or f"{new_run_dir(spark, 'review-sentiment-model')}/model"
    labelled = _labelled(spark, data_dir)
    L.train_sentiment_model(labelled.where("NOT held_out")).write().overwrite().save(model_dir)
    scored = R.score_reviews(labelled.where("held_out"), PipelineModel.load(model_dir), keep=["actual"])
    return scored.select("review_id", "actual", "sentiment", "confidence",
                         "score_negative", "score_neutral", "score_positive")


def airline_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What passengers complain about and praise: words of each airline's negative and positive reviews."""
    return L.words_by_airline(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "review_labels"))


# DuckDB reference SQL over ``reviews`` and ``review_labels`` views.
_AGREED_SQL = """
votes AS (SELECT review_id, lower(trim(label)) AS label, COUNT(DISTINCT label_id) AS n FROM review_labels
          WHERE lower(trim(label)) IN ('negative', 'neutral', 'positive') GROUP BY ALL),
agreed AS (SELECT review_id, max_by(label, n) AS actual FROM votes v
           WHERE n = (SELECT MAX(n) FROM votes w WHERE w.review_id = v.review_id) GROUP BY 1 HAVING COUNT(*) = 1)"""

SENTIMENT_ACCURACY_SQL = _SCORED_SQL + "," + _AGREED_SQL + """,
held AS (SELECT actual, sentiment FROM scored JOIN agreed USING (review_id) JOIN (SELECT review_id, h FROM p) USING (review_id)
         WHERE h[1] IN ('0', '1', '2')),
sums AS (SELECT l.label, COUNT(*) FILTER (WHERE l.label IN (actual, 'all')) AS n_actual,
                COUNT(*) FILTER (WHERE l.label IN (sentiment, 'all')) AS n_predicted,
                COUNT(*) FILTER (WHERE actual = sentiment AND l.label IN (actual, 'all')) AS n_correct
         FROM (VALUES ('negative'), ('neutral'), ('positive'), ('all')) l(label) LEFT JOIN held ON true GROUP BY 1)
SELECT label, n_actual, n_predicted, n_correct, n_correct / NULLIF(n_predicted, 0) AS precision,
       n_correct / NULLIF(n_actual, 0) AS recall FROM sums"""

AIRLINE_REVIEW_WORDS_SQL = "WITH" + _AGREED_SQL + """,
r AS (SELECT DISTINCT ON (review_id) airline, actual, text FROM reviews JOIN agreed USING (review_id)
      WHERE airline IS NOT NULL AND actual <> 'neutral'),
totals AS (SELECT airline, COUNT(*) FILTER (WHERE actual = 'negative') AS neg, COUNT(*) FILTER (WHERE actual = 'positive') AS pos
           FROM r GROUP BY 1),
w AS (SELECT airline, actual, unnest(list_distinct(list_transform(regexp_extract_all(text, '\\p{L}+'), lambda x: lower(x)))) AS word FROM r),
n AS (SELECT airline, word, COUNT(*) FILTER (WHERE actual = 'negative') AS n_negative,
             COUNT(*) FILTER (WHERE actual = 'positive') AS n_positive FROM w GROUP BY 1, 2)
SELECT airline, word, n_negative, n_positive, n_negative / NULLIF(neg, 0) AS negative_share, n_positive / NULLIF(pos, 0) AS positive_share
FROM n JOIN totals USING (airline)"""
