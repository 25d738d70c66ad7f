"""Exact-size, repeatable random selection without collecting rows.

Each row gets a seeded 64-bit hash of its content (plus a null mask, so rows differing only
in where their nulls sit do not collide).  Selecting the first ``n`` rows in hash order gives a
sample that is random with respect to every column and identical whatever the partitioning.
The rows are stored once with their keys in the shared folder, so that neither they nor their hashes are worked out
again.  The cut-off is found by two histograms over the stored keys: of the leading 16 bits, then of the whole keys
within the slice that holds the cut-off.  Rows that share the boundary key are copies of each other; they are counted,
and the needed number of them is taken.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from delaylens.session import new_run_dir

KEY = "_sample_key"


def sample_key(df: DataFrame, seed: int, salt: str) -> Column:
    cols = [F.col(c) for c in df.columns]
    null_mask = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    return F.xxhash64(F.lit(f"{salt}|{seed}"), null_mask, *cols)


def _cut(hist: dict, need: int) -> tuple:
    """The bucket holding the ``need``-th row (1-based) and the rows before that bucket."""
    before = 0
    for bucket in sorted(hist):
        if before + hist[bucket] >= need:
            return bucket, before
        before += hist[bucket]
    raise ValueError("fewer rows than requested")


def _hist(df: DataFrame, bucket: Column) -> dict:
    return {r["b"]: r["c"] for r in df.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("c")).collect()}


def flag_first_n(df: DataFrame, n: int | Callable[[int], int], seed: int, salt: str, flag: str = "_selected") -> DataFrame:
    """All rows of ``df`` plus a boolean ``flag`` that is true for exactly ``min(n, rows)`` rows:
    the first ones in seeded hash order.  ``n`` may be a function of the number of rows."""
    k = F.col(KEY)
    folder = f"{new_run_dir(df.sparkSession, 'sampling')}/rows"
    drawn = df.withColumn(KEY, sample_key(df, seed, salt))
    drawn.write.parquet(folder)
    keyed = df.sparkSession.read.schema(drawn.schema).parquet(folder)
    first = F.shiftright(k, 48)
    hist = _hist(keyed, first)
    total = sum(hist.values())
    need = n(total) if callable(n) else n
    if need >= total or need <= 0:
        return keyed.withColumn(flag, F.lit(need > 0)).drop(KEY)
    bucket, before = _cut(hist, need)
    need -= before
    keys = _hist(keyed.where(first == bucket), k)
    boundary, before = _cut(keys, need)
    need -= before
    if need == keys[boundary]:
        return keyed.withColumn(flag, k <= F.lit(boundary)).drop(KEY)
    # One row for each distinct row at the boundary, then as many copies of it on either side of the cut as there are.
    copies = keyed.where(k == F.lit(boundary)).drop(KEY).groupBy(*df.columns).agg(F.count("*").alias(KEY))
    upto = F.sum(KEY).over(Window.orderBy(*df.columns).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    taken = F.least(k, F.greatest(F.lit(0), F.lit(need) - (upto - k))).cast("int")
    sides = F.concat(F.array_repeat(F.lit(True), taken), F.array_repeat(F.lit(False), (k - taken).cast("int")))
    chosen = copies.withColumn("_sides", sides).select(*df.columns, F.explode("_sides").alias(flag))
    rest = keyed.where(k != F.lit(boundary)).withColumn(flag, k < F.lit(boundary)).drop(KEY)
    return rest.unionByName(chosen)


def sample_exact(df: DataFrame, n: int, seed: int = 42, salt: str = "sample") -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, the same for the same input and seed."""
    flagged = flag_first_n(df, n, seed, salt, "_selected")
    return flagged.where(F.col("_selected")).drop("_selected")


def test_rows(n_rows: int, test_size: float) -> int:
    """Test rows of a split: the test share rounded up."""
    import math
    return int(math.ceil(round(test_size * n_rows, 9)))


def train_test_split(df: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split``: exactly ``ceil(test_size * n)`` rows 'test', the rest 'train'."""
    flagged = flag_first_n(df, lambda n: test_rows(n, test_size), seed, "test", "_test")
    return flagged.withColumn("split", F.when(F.col("_test"), "test").otherwise("train")).drop("_test")


def holdout_rows(n_train: int, cap: int = 50_000, fraction: int = 10) -> int:
    return min(cap, n_train // fraction)


def validation_holdout(split: DataFrame, seed: int = 42, cap: int = 50_000) -> DataFrame:
    """Replaces 'train' by 'fit' or 'holdout': ``min(cap, train // 10)`` training rows are held
    out for early stopping."""
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").withColumn("role", F.lit("test")).drop("split")
    flagged = flag_first_n(train, lambda n: holdout_rows(n, cap), seed, "holdout", "_hold")
    roles = flagged.withColumn("role", F.when(F.col("_hold"), "holdout").otherwise("fit")).drop("_hold")
    return roles.unionByName(test)
