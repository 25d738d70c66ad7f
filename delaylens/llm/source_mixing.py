"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson number of times whose mean is its source's target share over
its actual share.  The number comes from inverting the distribution at a uniform value hashed
from the document, so it needs no state, survives retries and is the same on every run with one seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.llm.common import free_name
from delaylens.operators.joins import checked_broadcast

DEFAULT_SEED = 17
# Without given weights, a source's target share goes with its size to this power.
SIZE_POWER = 0.5


def poisson_table(mean: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... up to where double precision ends.

    Works with logarithms, so that large means do not underflow.
    """
    last = F.ceil(mean + 12 * F.sqrt(mean) + 30).cast("int")
    start = F.struct((-mean).alias("log_p"), F.array(F.exp(-mean)).alias("sums"))

    def longer(done: Column, k: Column) -> Column:
        log_p = done["log_p"] + F.log(mean / k)
        return F.struct(log_p.alias("log_p"),
                        F.concat(done["sums"], F.array(F.element_at(done["sums"], -1) + F.exp(log_p))).alias("sums"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), last), start, longer, lambda x: x["sums"])).otherwise(
        F.array(F.lit(1.0)))


def repetition_rates(spark: SparkSession, docs: DataFrame, weights: dict[str | None, float] | None = None,
                     size_power: float = SIZE_POWER) -> DataFrame:
    """Rows of each source, its target share and the mean number of repetitions that reaches it.

    ``weights`` are shares up to a common factor; sources they leave out get none.  The means keep
    the expected number of rows.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("rows"))
    if weights is None:
        weighed = counts.withColumn("weight", F.pow("rows", F.lit(float(size_power))))
    else:
        given = spark.createDataFrame([(k, float(w)) for k, w in weights.items()], "wanted string, weight double")
        weighed = counts.join(given, F.col("source").eqNullSafe(F.col("wanted")), "left").select(
            "source", "rows", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    total = weighed.agg(F.sum("rows").alias("rows"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(total["weight"] or 1.0)
    return weighed.select("source", "rows", share.alias("target_share"),
                          (share * F.lit(float(total["rows"] or 0)) / F.col("rows")).alias("mean_copies"))


def mix_sources(spark: SparkSession, docs: DataFrame, weights: dict[str | None, float] | None = None,
                seed: int = DEFAULT_SEED, size_power: float = SIZE_POWER) -> DataFrame:
    """Repeat the documents so that sources reach their target shares, and shuffle them globally.

    Returns the columns of ``docs`` and ``copy`` (1 for a document's first appearance; named
    with trailing underscores when ``docs`` has such a column).  A null source is a source of its
    own.  Rows that repeat a ``doc_id``, or a text without one, get equal counts.  An empty table gives an empty result.
    """
    copy, rate, table = (free_name(docs, x) for x in ("copy", "source_key", "poisson_sums"))
    rates = repetition_rates(spark, docs, weights, size_power).select(
        F.col("source").alias(rate), poisson_table(F.col("mean_copies")).alias(table))
    # Documents without an id are told apart by their text; null adds nothing to a hash.
    key = [F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text"))]
    uniform = F.shiftrightunsigned(F.xxhash64(*key, F.lit(seed)), 11) / F.lit(float(1 << 53))
    joined = docs.join(checked_broadcast(rates), docs["source"].eqNullSafe(F.col(rate)))
    copies = F.size(F.filter(F.col(table), lambda s: s <= uniform))
    repeated = (joined.withColumn(table, copies).where(F.col(table) > 0)
                .select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col(table))).alias(copy)))
    order = F.xxhash64(*key, F.col(copy), F.lit(seed + 1))
    return repeated.repartition(order).sortWithinPartitions(order)
