"""Decision rules that turn a predicted delay and an airline's sentiment into advice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.operators.joins import checked_broadcast

# Delay status bands: name and exclusive upper bound in minutes; from the last bound on, major.
DELAY_STATUS_BANDS = [("on_time", 5), ("minor", 15), ("moderate", 30)]


def delay_status(predicted="predicted_delay") -> Column:
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    expr = None
    for name, upper in DELAY_STATUS_BANDS:
        expr = F.when(p < upper, F.lit(name)) if expr is None else expr.when(p < upper, F.lit(name))
    return expr.otherwise(F.lit("major"))


def recommendation(predicted="predicted_delay", score="sentiment_score") -> Column:
    """Null without a score; score >= 0: excellent_choice < 15 <= solid_choice < 30 <= expect_delay;
    score < 0: acceptable below 15 minutes, else consider_alternative."""
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    s = F.col(score) if isinstance(score, str) else score
    good = (F.when(p < 15, F.lit("excellent_choice"))
            .when(p < 30, F.lit("solid_choice"))
            .otherwise(F.lit("expect_delay")))
    poor = F.when(p < 15, F.lit("acceptable")).otherwise(F.lit("consider_alternative"))
    return F.when(s.isNull(), F.lit(None).cast("string")).when(s >= 0, good).otherwise(poor)


def attach_sentiment(requests: DataFrame, summary: DataFrame, airline_col: str = "airline") -> DataFrame:
    """Left-join each request to its airline's summary row (exact match).

    Adds ``sentiment_score, n_positive, n_neutral, n_negative, n_total, positive_share,
    negative_share``; unmatched airlines get a null score and zero counts and shares.  The
    summary has one row per airline value, so it is broadcast behind a row-count check.
    """
    side = summary.select(F.col("airline").alias("_s_airline"), "sentiment_score",
                          *[F.col(c).alias(f"_s_{c}") for c in ("n_positive", "n_neutral", "n_negative")])
    joined = requests.join(checked_broadcast(side), F.col(airline_col) == F.col("_s_airline"), "left")
    pos, neu, neg = [F.coalesce(F.col(f"_s_{c}"), F.lit(0)).cast("long")
                     for c in ("n_positive", "n_neutral", "n_negative")]
    total = pos + neu + neg

    def share(c: Column) -> Column:
        return F.when(total == 0, F.lit(0.0)).otherwise(c / total).cast("double")

    return joined.select(
        *[F.col(c) for c in requests.columns], "sentiment_score",
        pos.alias("n_positive"), neu.alias("n_neutral"), neg.alias("n_negative"),
        total.alias("n_total"), share(pos).alias("positive_share"), share(neg).alias("negative_share"))
