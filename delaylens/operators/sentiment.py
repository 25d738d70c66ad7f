"""Review sentiment: text preparation, pluggable three-class scoring and airline summaries.

A sentiment model is any function from a text column to an ``array<double>`` column of three
logits (negative, neutral, positive).  ``hash_logits`` is a deterministic stand-in that needs
no weights and stays in the JVM; ``batch_model_logits`` wraps a real model loaded once per
Python worker and fed Arrow batches through ``predict_batch_udf``.  The stand-in checks the
data flow (batching, softmax, aggregation), not sentiment accuracy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.functions.text import is_blank
from delaylens.operators.ordering import global_rank, rank_small, top_k

LABELS = ["negative", "neutral", "positive"]
MAX_CHARS = 1000
BATCH_SIZE = 16
MAX_TOKENS = 512

LogitsModel = Callable[[Column], Column]


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id; rows with equal ids are copies."""
    return reviews.dropDuplicates(["review_id"])


def prepare_review_text(reviews: DataFrame, max_chars: int | None = MAX_CHARS) -> DataFrame:
    """Adds ``is_blank`` and ``prepared_text`` (first ``max_chars`` code points, '' if blank)."""
    text = F.col("text")
    cut = text if max_chars is None else F.substring(text, 1, max_chars)
    return (reviews.withColumn("is_blank", is_blank(text))
            .withColumn("prepared_text", F.when(F.col("is_blank"), F.lit("")).otherwise(cut)))


def hash_logits(text: Column) -> Column:
    """Stand-in model: logit k is hex digits 4k+1..4k+4 of md5(text), as an integer mod 400, / 100."""
    digest = F.md5(F.encode(text, "UTF-8"))
    return F.array(*[
        (F.conv(F.substring(digest, 4 * k + 1, 4), 16, 10).cast("long") % 400 / 100.0).cast("double")
        for k in range(3)])


def batch_model_logits(make_predict_fn, batch_size: int = BATCH_SIZE) -> LogitsModel:
    """Wrap a real model as a logits function scored in Arrow batches on the executors.

    ``make_predict_fn()`` runs once per Python worker and returns a function from a NumPy
    array of texts to an ``(n, 3)`` array of logits (for example a tokenizer truncating at
    512 tokens and an ONNX session).  Blank rows reach the model as empty text; their scores
    are replaced afterwards.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql import types as T

    udf = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.DoubleType()),
                            batch_size=batch_size)
    return lambda text: udf(text)


def softmax_label(logits: Column) -> list[Column]:
    """Softmax probabilities, the first most likely label and its probability.

    The normalising sum adds the three exponentials in ascending order, so logits that are
    permutations of each other give exactly equal probabilities and ties stay ties.
    """
    m = F.array_max(logits)
    exps = [F.exp(logits[k] - m) for k in range(3)]
    ordered = F.array_sort(F.array(*exps))
    total = ordered[0] + ordered[1] + ordered[2]
    probs = [e / total for e in exps]
    label = (F.when((logits[0] >= logits[1]) & (logits[0] >= logits[2]), F.lit(LABELS[0]))
             .when(logits[1] >= logits[2], F.lit(LABELS[1]))
             .otherwise(F.lit(LABELS[2])))
    confidence = F.greatest(*probs)
    return [label, confidence, *probs]


def score_reviews(reviews: DataFrame, model: LogitsModel | PipelineModel = hash_logits,
                  max_chars: int | None = MAX_CHARS, keep_text: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Score each distinct review: ``sentiment, confidence, score_negative/neutral/positive``.

    ``model`` is a function of the text column, or a fitted pipeline that reads ``prepared_text`` and adds
    ``rawPrediction``.  ``keep`` names further columns of ``reviews`` to return.

    Blank reviews are not scored by the model: neutral with confidence 1 and scores 0, 1, 0.
    """
    prepared = prepare_review_text(distinct_reviews(reviews), max_chars)
    if isinstance(model, PipelineModel):
        with_logits = model.transform(prepared).withColumn("_logits", vector_to_array("rawPrediction"))
    else:
        with_logits = prepared.withColumn("_logits", model(F.col("prepared_text")))
    label, conf, p0, p1, p2 = softmax_label(F.col("_logits"))
    blank = F.col("is_blank")
    cols = [F.col("review_id"), F.col("airline")]
    if keep_text:
        cols.append(F.col("text"))
    cols += [F.col(c) for c in keep]
    cols += [
        F.when(blank, F.lit("neutral")).otherwise(label).alias("sentiment"),
        F.when(blank, F.lit(1.0)).otherwise(conf).alias("confidence"),
        F.when(blank, F.lit(0.0)).otherwise(p0).alias("score_negative"),
        F.when(blank, F.lit(1.0)).otherwise(p1).alias("score_neutral"),
        F.when(blank, F.lit(0.0)).otherwise(p2).alias("score_positive"),
    ]
    return with_logits.select(*cols)


def sentiment_distribution(scored: DataFrame) -> DataFrame:
    """Scored reviews per label (input: one row per review id, as ``score_reviews`` gives)."""
    return scored.groupBy("sentiment").agg(F.count("review_id").alias("n_reviews"))


def _round_half_even_1(x: Column) -> Column:
    return F.rint(x * 10.0) / 10.0


def airline_sentiment(scored: DataFrame) -> DataFrame:
    """Per airline (exact value, nulls out): label counts, mean scores, their difference, shares.

    The input has one row per review id (as ``score_reviews`` gives), so reviews are counted
    with a plain count, which aggregates partially before the shuffle even for a hot airline.
    """
    s = F.col("sentiment")
    per = (scored.where(F.col("airline").isNotNull())
           .groupBy("airline")
           .agg(F.count("review_id").alias("n_reviews"),
                F.count_if(s == "positive").alias("n_positive"),
                F.count_if(s == "neutral").alias("n_neutral"),
                F.count_if(s == "negative").alias("n_negative"),
                F.avg("score_positive").alias("avg_positive_score"),
                F.avg("score_negative").alias("avg_negative_score")))
    per = (per.withColumn("sentiment_score", F.col("avg_positive_score") - F.col("avg_negative_score"))
           .withColumn("pct_positive", _round_half_even_1(F.col("n_positive") * 100.0 / F.col("n_reviews")))
           .withColumn("pct_negative", _round_half_even_1(F.col("n_negative") * 100.0 / F.col("n_reviews"))))
    return rank_small(per, [F.col("sentiment_score").desc_nulls_last(), F.col("airline").asc()])


def sentiment_extremes(summary: DataFrame, k: int = 3) -> DataFrame:
    """The k best and k worst airlines by score, best first on each side; an airline may be on both."""
    best = top_k(summary.select("airline", "sentiment_score"),
                 [F.col("sentiment_score").desc_nulls_last(), F.col("airline").asc()], k)
    worst = top_k(summary.select("airline", "sentiment_score"),
                  [F.col("sentiment_score").asc_nulls_last(), F.col("airline").asc()], k)
    worst = rank_small(worst.drop("rank"), [F.col("sentiment_score").desc_nulls_last(), F.col("airline").asc()])
    return (best.select(F.lit("best").alias("side"), "rank", "airline", "sentiment_score")
            .unionByName(worst.select(F.lit("worst").alias("side"), "rank", "airline", "sentiment_score")))


def reviews_by_confidence(scored_with_text: DataFrame) -> DataFrame:
    """Every scored review, ranked by confidence descending then id (distributed ranking)."""
    ranked = global_rank(
        scored_with_text.select("review_id", "airline", "text", "sentiment", "confidence"),
        [F.col("confidence").desc(), F.col("review_id").asc()])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


# Tier names and the smallest sentiment score of each; below the last is poor.
SENTIMENT_TIERS = [("excellent", 0.4), ("solid", 0.0), ("mixed", -0.3)]


def sentiment_tier(score="sentiment_score") -> Column:
    s = F.col(score) if isinstance(score, str) else score
    expr = F.when(s.isNull(), F.lit("no_data"))
    for name, lower in SENTIMENT_TIERS:
        expr = expr.when(s >= lower, F.lit(name))
    return expr.otherwise(F.lit("poor"))


def airline_sentiment_tier(carriers: DataFrame, summary: DataFrame) -> DataFrame:
    """Every carrier code with its airline score (exact match) and tier."""
    scores = summary.select(F.col("airline").alias("code"), "sentiment_score")
    return (carriers.select("code").join(scores, "code", "left")
            .select("code", "sentiment_score", sentiment_tier().alias("tier")))
