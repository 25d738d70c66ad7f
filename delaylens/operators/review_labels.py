"""Readers' votes on reviews: the agreed label, the held-out part, a trained model and its accuracy."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.operators.sentiment import LABELS, distinct_reviews, prepare_review_text

# First hex digits of a text's MD5 that hold a review out of training (3 of 16).
HELD_OUT_DIGITS = ("0", "1", "2")


def agreed_labels(votes: DataFrame) -> DataFrame:
    """``review_id, actual``: the label with most votes; reviews tied for most, or without votes, have none.

    Labels count in any letter case and without surrounding spaces; other words are no votes.
    """
    label = F.lower(F.trim("label"))
    counts = votes.dropDuplicates(["label_id"]).groupBy("review_id").agg(
        *[F.count_if(label == name).alias(name) for name in LABELS])
    most = F.greatest(*LABELS)
    leading = F.filter(F.array(*[F.when(F.col(name) == most, F.lit(name)) for name in LABELS]), lambda x: x.isNotNull())
    return counts.where((most > 0) & (F.size(leading) == 1)).select("review_id", leading[0].alias("actual"))


def labelled_reviews(reviews: DataFrame, votes: DataFrame) -> DataFrame:
    """Distinct reviews with an agreed label: the review, ``prepared_text``, ``actual`` and ``held_out``.

    Equal texts are held out together, so no held-out text is learned from a copy.
    """
    prepared = prepare_review_text(distinct_reviews(reviews))
    digit = F.substring(F.md5(F.encode("prepared_text", "UTF-8")), 1, 1)
    return prepared.join(agreed_labels(votes), "review_id").withColumn("held_out", digit.isin(*HELD_OUT_DIGITS))


def train_sentiment_model(labelled: DataFrame, features: int = 1 << 16, penalty: float = 0.01) -> PipelineModel:
    """A multinomial logistic regression over hashed words of ``prepared_text``.

    ``operators.sentiment.score_reviews`` takes the result as its model.
    """
    classes = {"ml_attr": {"type": "nominal", "name": "label", "vals": LABELS}}
    number = (F.array_position(F.array(*map(F.lit, LABELS)), F.col("actual")) - 1).cast("double")
    rows = labelled.select("prepared_text", number.alias("label", metadata=classes))
    return Pipeline(stages=[
        RegexTokenizer(inputCol="prepared_text", outputCol="words", pattern=r"[^\p{L}\p{N}']+"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=features, binary=True),
        LogisticRegression(family="multinomial", regParam=penalty, maxIter=50),
    ]).fit(rows)


def accuracy_by_label(scored: DataFrame) -> DataFrame:
    """Precision and recall of ``sentiment`` against ``actual``, per label and over all rows."""
    same = F.col("actual") == F.col("sentiment")
    sums = [F.count(F.lit(1)).alias("n_all"), F.count_if(same).alias("ok_all")]
    for name in LABELS:
        sums += [F.count_if(F.col("actual") == name).alias(f"actual_{name}"),
                 F.count_if(F.col("sentiment") == name).alias(f"predicted_{name}"),
                 F.count_if(same & (F.col("actual") == name)).alias(f"ok_{name}")]

    def row(name: str, actual: Column, predicted: Column, ok: Column) -> Column:
        return F.struct(F.lit(name).alias("label"), actual.alias("n_actual"), predicted.alias("n_predicted"),
                        ok.alias("n_correct"), F.try_divide(ok.cast("double"), predicted).alias("precision"),
                        F.try_divide(ok.cast("double"), actual).alias("recall"))

    rows = [row(n, F.col(f"actual_{n}"), F.col(f"predicted_{n}"), F.col(f"ok_{n}")) for n in LABELS]
    rows.append(row("all", F.col("n_all"), F.col("n_all"), F.col("ok_all")))
    return scored.agg(*sums).select(F.inline(F.array(*rows)))


def words_by_airline(reviews: DataFrame, votes: DataFrame) -> DataFrame:
    """In how many, and what share, of an airline's negative and positive reviews each word occurs.

    Words are unbroken runs of letters, in lower case.  A review counts once for a word however often it says it;
    shares are of all reviews of that label, those without words included.
    """
    labelled = distinct_reviews(reviews).where(F.col("airline").isNotNull()).join(agreed_labels(votes), "review_id")
    words = F.transform(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"\p{L}+"), F.lit(0)), F.lower)
    # The empty word stands for the review itself; its counts are the totals.
    counts = (labelled.where(F.col("actual").isin("negative", "positive"))
              .select("airline", "actual", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), words))).alias("word"))
              .groupBy("airline", "word").agg(F.count_if(F.col("actual") == "negative").alias("n_negative"),
                                              F.count_if(F.col("actual") == "positive").alias("n_positive")))
    totals = counts.where("word = ''").select("airline", F.col("n_negative").alias("negatives"), F.col("n_positive").alias("positives"))
    return counts.where("word <> ''").join(totals, "airline").select(
        "airline", "word", "n_negative", "n_positive",
        F.try_divide(F.col("n_negative").cast("double"), "negatives").alias("negative_share"),
        F.try_divide(F.col("n_positive").cast("double"), "positives").alias("positive_share"))
