"""Ranking helpers.

``rank_small`` numbers rows of an already aggregated, bounded frame (carriers, routes, the top
k of a report) with one window.  ``global_rank`` numbers every row of an unbounded frame without
moving it into one task: it range-partitions on the sort key, counts rows per partition and adds
each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def rank_small(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based ``name`` column following ``order``; for small, aggregated frames only."""
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (a TakeOrderedAndProject, no full sort), ranked 1..k."""
    return rank_small(df.orderBy(*order).limit(k), order, name)


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Number every row 1..n in ``order``, which must be a total order (end it with a key).

    The rows are range-partitioned on the order and sorted within partitions; each row's
    position inside its partition comes from ``monotonically_increasing_id`` and the offsets
    come from per-partition counts (one small row per partition).  The ranked frame is
    persisted so the partition layout used for the counts is the one numbered.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.persist()
    counts = ranged.groupBy("_pid").count().collect()
    offsets, running = {}, 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets[row["_pid"]] = running
        running += row["count"]
    if not offsets:
        return ranged.drop("_pid", "_mid").withColumn(name, F.lit(None).cast("long"))
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))])
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ranged
            .withColumn(name, (F.element_at(offset_map, F.col("_pid")) + local + 1).cast("long"))
            .drop("_pid", "_mid"))
