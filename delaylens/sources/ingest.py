"""Incremental, month-partitioned ingest of landed flights.

The target is a Parquet table partitioned by ``Year`` and ``Month``.  Only requested months the
target does not hold are appended, so a rerun on the same input changes nothing.  Late rows
(delivered in the next month's file) are stored under their own flight month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.sources.landed import drop_unnamed, trim_names
from delaylens.sources.prediction_log import path_exists


def month_range(start: tuple[int, int], end: tuple[int, int]) -> list[tuple[int, int]]:
    """Every (year, month) from ``start`` to ``end`` inclusive."""
    out, (y, m) = [], start
    while (y, m) <= end:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def requested_months(spark: SparkSession, months: list[tuple[int, int]]) -> DataFrame:
    return spark.createDataFrame(sorted(set(months)), "Year int, Month int")


def existing_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Distinct (Year, Month) held by a table; an absent table holds none.

    A table that is there but cannot be read is an error: taking it for empty would load it twice.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], "Year int, Month int")
    return spark.read.parquet(path).select("Year", "Month").where(
        F.col("Year").isNotNull() & F.col("Month").isNotNull()).distinct()


def missing_partitions(requested: DataFrame, existing: DataFrame) -> DataFrame:
    """Each requested month with ``held``: whether the table already holds it."""
    held = existing.select("Year", "Month").distinct().withColumn("held", F.lit(True))
    return (requested.join(held, ["Year", "Month"], "left")
            .select("Year", "Month", F.coalesce("held", F.lit(False)).alias("held")))


def prepare_landed(landed: DataFrame) -> DataFrame:
    """Trim names and drop blank-header columns; all others keep their values and types."""
    return drop_unnamed(trim_names(landed))


def incremental_append(spark: SparkSession, landed: DataFrame, target: str,
                       months: list[tuple[int, int]]) -> int:
    """Append landed rows of requested months the target lacks; returns the number of months added.

    A month without landed rows does not count.
    An empty load into an empty target is an error.
    """
    existing = existing_partitions(spark, target)
    status = missing_partitions(requested_months(spark, months), existing)
    missing = status.where(~F.col("held")).select("Year", "Month").persist()
    n_missing = missing.count()
    held_before = existing.count()
    rows = prepare_landed(landed).join(missing, ["Year", "Month"], "left_semi")
    if n_missing == 0:
        missing.unpersist()
        return 0
    added = rows.select("Year", "Month").distinct().count()
    if not added and held_before == 0:
        missing.unpersist()
        raise ValueError("nothing to load: no landed rows for the requested months and the target is empty")
    if added:
        rows.write.mode("append").partitionBy("Year", "Month").parquet(target)
    missing.unpersist()
    return added


def ingest_audit(df: DataFrame) -> DataFrame:
    """Total rows and distinct (Year, Month) pairs."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count_distinct(F.col("Year"), F.col("Month")).alias("n_months"))


def held_months(spark: SparkSession, target: str) -> DataFrame:
    """Rows per (Year, Month) held by the target table."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], "Year int, Month int, n_rows bigint")
    return spark.read.parquet(target).groupBy("Year", "Month").agg(F.count(F.lit(1)).alias("n_rows"))
