"""Profiling and distribution drift between a baseline and a current period.

Everything is computed from one small table of value counts, ``(side, column, num, str, n)``:
both periods are unpivoted into (column, value) pairs and counted with a partial aggregate, so
the shuffle carries one row per distinct value and task, never raw rows.  Cumulative shares,
quantiles and test statistics are windows over that table partitioned by column (one task per
column, bounded by its distinct values).  Only the per-column p-values run in Python, on one
row per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from delaylens import schemas as S
from delaylens.functions.stats import p_value

ROWS = "__rows__"  # pseudo column whose count is the number of rows of a side
DISTANCE_THRESHOLD = 0.1
P_VALUE_THRESHOLD = 0.05
LARGE_BASELINE_ROWS = 1000
# Whole rows that one task compares when duplicates are counted.
GROUPED_ROWS_PER_TASK = 500_000
MIN_NUMERIC_DISTINCT = 5
MIN_STD = 0.001


def align_months(baseline: DataFrame, current: DataFrame, month: str = "Month") -> DataFrame:
    """Baseline rows whose month occurs in the current period (a no-op without the column)."""
    if month not in baseline.columns or month not in current.columns:
        return baseline
    # A dozen values at most; as a filter they reach the scan, and the baseline is not shuffled.
    months = [r[0] for r in current.select(month).where(F.col(month).isNotNull()).distinct().collect()]
    return baseline.where(F.col(month).isin(months))


def numeric_columns(df: DataFrame, columns: list[str]) -> list[str]:
    return [c for c in columns if isinstance(df.schema[c].dataType, T.NumericType)]


def value_counts(baseline: DataFrame, current: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Long value-count table ``side, column, is_numeric, num, str, n`` of both periods.

    Numeric values are in ``num`` (NaN as missing), text values in ``str``; nulls are left
    out.  The ``__rows__`` pseudo column holds each side's row count.
    """
    columns = columns or [c for c in S.DRIFT_COLUMNS if c in baseline.columns]
    numeric = set(numeric_columns(baseline, columns))

    def stacked(df: DataFrame, side: str) -> DataFrame:
        structs = [F.struct(F.lit(ROWS).alias("column"), F.lit(True).alias("is_numeric"),
                            F.lit(0.0).alias("num"), F.lit(None).cast("string").alias("str"))]
        for c in columns:
            if c in numeric:
                v = F.col(c).cast("double")
                structs.append(F.struct(F.lit(c).alias("column"), F.lit(True).alias("is_numeric"),
                                        F.nanvl(v, F.lit(None).cast("double")).alias("num"),
                                        F.lit(None).cast("string").alias("str")))
            else:
                structs.append(F.struct(F.lit(c).alias("column"), F.lit(False).alias("is_numeric"),
                                        F.lit(None).cast("double").alias("num"),
                                        F.col(c).cast("string").alias("str")))
        return df.select(F.lit(side).alias("side"), F.inline(F.array(*structs)))

    both = stacked(baseline, "baseline").unionByName(stacked(current, "current"))
    return (both.where(F.col("num").isNotNull() | F.col("str").isNotNull())
            .groupBy("side", "column", "is_numeric", "num", "str")
            .agg(F.count(F.lit(1)).alias("n")))


def _wide(counts: DataFrame) -> DataFrame:
    """One row per (column, value) with ``n_b`` and ``n_c`` and per-column totals."""
    wide = (counts.where(F.col("column") != ROWS)
            .groupBy("column", "is_numeric", "num", "str")
            .agg(F.sum(F.when(F.col("side") == "baseline", F.col("n")).otherwise(0)).alias("n_b"),
                 F.sum(F.when(F.col("side") == "current", F.col("n")).otherwise(0)).alias("n_c")))
    w = Window.partitionBy("column")
    return (wide.withColumn("tot_b", F.sum("n_b").over(w))
            .withColumn("tot_c", F.sum("n_c").over(w))
            .withColumn("k_b", F.count_if(F.col("n_b") > 0).over(w)))


def _side_rows(counts: DataFrame) -> DataFrame:
    return (counts.where(F.col("column") == ROWS)
            .groupBy().agg(F.sum(F.when(F.col("side") == "baseline", F.col("n")).otherwise(0)).alias("rows_b"),
                           F.sum(F.when(F.col("side") == "current", F.col("n")).otherwise(0)).alias("rows_c")))


def _ordered(wide: DataFrame) -> DataFrame:
    """Numeric rows with cumulative shares and the gap to the next value."""
    w = Window.partitionBy("column").orderBy("num")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (wide.where(F.col("is_numeric"))
            .withColumn("F_b", F.sum("n_b").over(run) / F.col("tot_b"))
            .withColumn("F_c", F.sum("n_c").over(run) / F.col("tot_c"))
            .withColumn("step", F.lead("num").over(w) - F.col("num")))


def _null_if_empty(df: DataFrame) -> Column:
    return (F.col("tot_b") > 0) & (F.col("tot_c") > 0)


def wasserstein_scores(wide: DataFrame) -> DataFrame:
    """Per numeric column: normalised Wasserstein distance and ``drift`` (score >= 0.1)."""
    ordered = _ordered(wide)
    per = ordered.groupBy("column").agg(
        F.first("tot_b").alias("tot_b"), F.first("tot_c").alias("tot_c"),
        F.sum(F.when(F.col("step").isNotNull(), F.abs(F.col("F_b") - F.col("F_c")) * F.col("step"))
              ).alias("distance"),
        F.sum(F.col("n_b") * F.col("num")).alias("s1"))
    mean = (per.select("column", (F.col("s1") / F.col("tot_b")).alias("mean_b")))
    spread = (wide.where(F.col("is_numeric")).join(mean, "column")
              .groupBy("column")
              .agg(F.sqrt(F.sum(F.col("n_b") * (F.col("num") - F.col("mean_b")) ** 2) / F.first("tot_b"))
                   .alias("std_b")))
    out = per.join(spread, "column")
    ok = _null_if_empty(out)
    score = F.when(ok, F.coalesce(F.col("distance"), F.lit(0.0)) / F.greatest(F.col("std_b"), F.lit(MIN_STD)))
    return out.select("column", score.alias("score"),
                      F.when(ok, score >= DISTANCE_THRESHOLD).alias("drift"))


def jensen_shannon_scores(wide: DataFrame) -> DataFrame:
    """Per column, values as categories: Jensen-Shannon distance (natural log) and drift."""
    p = F.col("n_b") / F.col("tot_b")
    q = F.col("n_c") / F.col("tot_c")
    m = (p + q) / 2
    term = (F.when(p > 0, 0.5 * p * F.log(p / m)).otherwise(0.0)
            + F.when(q > 0, 0.5 * q * F.log(q / m)).otherwise(0.0))
    per = wide.groupBy("column").agg(F.first("tot_b").alias("tot_b"), F.first("tot_c").alias("tot_c"),
                                     F.sum(F.when(_null_if_empty(wide), term)).alias("div"))
    ok = _null_if_empty(per)
    score = F.when(ok, F.sqrt(F.greatest(F.col("div"), F.lit(0.0))))
    return per.select("column", score.alias("score"), F.when(ok, score >= DISTANCE_THRESHOLD).alias("drift"))


def ks_tests(wide: DataFrame) -> DataFrame:
    """Per numeric column: two-sample KS statistic, asymptotic p-value and drift (p < 0.05)."""
    ordered = _ordered(wide)
    per = ordered.groupBy("column").agg(F.first("tot_b").alias("tot_b"), F.first("tot_c").alias("tot_c"),
                                        F.max(F.abs(F.col("F_b") - F.col("F_c"))).alias("D"))
    ok = _null_if_empty(per)
    pv = p_value(F.lit("ks"), F.col("D"), F.col("tot_b").cast("double"), F.col("tot_c").cast("double"))
    out = per.select("column", F.when(ok, F.col("D")).alias("statistic"), F.when(ok, pv).alias("p_value"))
    return out.withColumn("drift", F.col("p_value") < P_VALUE_THRESHOLD)


def chi_square_tests(wide: DataFrame) -> DataFrame:
    """Per column, values as categories: current counts against baseline shares.

    Two categories use a two-proportion z-test on the one that sorts first (the other one only turns the sign); more use Pearson's
    statistic with categories - 1 degrees of freedom.  A current category unseen in the
    baseline gives null statistic and p-value and drift true.
    """
    key = F.coalesce(F.col("str"), F.col("num").cast("string"))
    first_key = F.min(F.struct(F.col("num"), F.col("str"), F.col("n_b"), F.col("n_c")))
    e = F.col("tot_c") * F.col("n_b") / F.col("tot_b")
    per = wide.groupBy("column").agg(
        F.first("tot_b").alias("tot_b"), F.first("tot_c").alias("tot_c"),
        F.count(key).alias("k"),
        F.count_if((F.col("n_b") == 0) & (F.col("n_c") > 0)).alias("unseen"),
        F.sum(F.when(F.col("n_b") > 0, (F.col("n_c") - e) ** 2 / e)).alias("pearson"),
        first_key.alias("_first"))
    n1, n2 = F.col("tot_b"), F.col("tot_c")
    p1 = F.col("_first.n_b") / n1
    p2 = F.col("_first.n_c") / n2
    pooled = (F.col("_first.n_b") + F.col("_first.n_c")) / (n1 + n2)
    denom = F.sqrt(pooled * (1 - pooled) * (1.0 / n1 + 1.0 / n2))
    z = F.when(denom > 0, (p1 - p2) / denom).otherwise(F.lit(0.0))
    ok = _null_if_empty(per)
    statistic = (F.when(~ok | (F.col("unseen") > 0), F.lit(None).cast("double"))
                 .when(F.col("k") == 1, F.lit(0.0))
                 .when(F.col("k") == 2, z)
                 .otherwise(F.col("pearson")))
    pv = (F.when(~ok | (F.col("unseen") > 0), F.lit(None).cast("double"))
          .when(F.col("k") == 1, F.lit(1.0))
          .when(F.col("k") == 2, F.when(denom > 0, p_value(F.lit("normal"), z, F.lit(None).cast("double"),
                                                           F.lit(None).cast("double"))).otherwise(1.0))
          .otherwise(p_value(F.lit("chi2"), F.col("pearson"), (F.col("k") - 1).cast("double"),
                             F.lit(None).cast("double"))))
    drift = F.when(~ok, F.lit(None).cast("boolean")).when(F.col("unseen") > 0, F.lit(True)).otherwise(pv < P_VALUE_THRESHOLD)
    return per.select("column", statistic.alias("statistic"), pv.alias("p_value"), drift.alias("drift"))


class DriftProfile:
    """Value counts of a baseline and a current period, computed once and reused by every
    drift and summary report."""

    def __init__(self, baseline: DataFrame, current: DataFrame, columns: list[str] | None = None,
                 persist: bool = True):
        self.columns = columns or [c for c in S.DRIFT_COLUMNS if c in baseline.columns]
        self.numeric = numeric_columns(baseline, self.columns)
        self.text = [c for c in self.columns if c not in self.numeric]
        counts = value_counts(baseline, current, self.columns)
        self.counts = counts.persist() if persist else counts
        wide = _wide(self.counts)
        self.wide = wide.persist() if persist else wide
        self.baseline = baseline.select(*self.columns)
        self.current = current.select(*self.columns)

    def _only(self, df: DataFrame, cols: list[str]) -> DataFrame:
        return df.where(F.col("column").isin(*cols)) if cols else df.limit(0)

    def side_rows(self) -> tuple[int, int]:
        row = _side_rows(self.counts).first()
        return int(row["rows_b"] or 0), int(row["rows_c"] or 0)

    def _all_columns(self, result: DataFrame, names: list[str]) -> DataFrame:
        spark = result.sparkSession
        cols = spark.createDataFrame([(c,) for c in names], "column string")
        return cols.join(result, "column", "left")

    def wasserstein(self) -> DataFrame:
        return self._all_columns(wasserstein_scores(self._only(self.wide, self.numeric)), self.numeric)

    def jensen_shannon(self) -> DataFrame:
        return self._all_columns(jensen_shannon_scores(self._only(self.wide, self.text)), self.text)

    def ks(self) -> DataFrame:
        return self._all_columns(ks_tests(self._only(self.wide, self.numeric)), self.numeric)

    def chi_square(self) -> DataFrame:
        return self._all_columns(chi_square_tests(self._only(self.wide, self.text)), self.text)

    def report(self) -> DataFrame:
        """Method per column by data size and type, with score, threshold and drift.

        More than 1,000 baseline rows: numeric columns with more than 5 distinct baseline
        values use Wasserstein, the rest Jensen-Shannon; otherwise KS and chi-square.  An
        empty side gives an empty report.
        """
        spark = self.counts.sparkSession
        schema = "column string, method string, score double, threshold double, drift boolean"
        rows_b, rows_c = self.side_rows()
        if rows_b == 0 or rows_c == 0:
            return spark.createDataFrame([], schema)
        distinct_b = {r["column"]: r["k_b"] for r in
                      self.wide.groupBy("column").agg(F.first("k_b").alias("k_b")).collect()}
        numeric = [c for c in self.numeric if distinct_b.get(c, 0) > MIN_NUMERIC_DISTINCT]
        other = [c for c in self.columns if c not in numeric]
        large = rows_b > LARGE_BASELINE_ROWS
        parts = []
        if large:
            if numeric:
                parts.append(wasserstein_scores(self._only(self.wide, numeric))
                             .select("column", F.lit("wasserstein").alias("method"), "score",
                                     F.lit(DISTANCE_THRESHOLD).alias("threshold"), "drift"))
            if other:
                parts.append(jensen_shannon_scores(self._only(self.wide, other))
                             .select("column", F.lit("jensenshannon").alias("method"), "score",
                                     F.lit(DISTANCE_THRESHOLD).alias("threshold"), "drift"))
        else:
            if numeric:
                parts.append(ks_tests(self._only(self.wide, numeric))
                             .select("column", F.lit("ks").alias("method"), F.col("p_value").alias("score"),
                                     F.lit(P_VALUE_THRESHOLD).alias("threshold"), "drift"))
            if other:
                parts.append(chi_square_tests(self._only(self.wide, other))
                             .select("column", F.lit("chisquare").alias("method"), F.col("p_value").alias("score"),
                                     F.lit(P_VALUE_THRESHOLD).alias("threshold"), "drift"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        methods = spark.createDataFrame([(c,) for c in self.columns], "column string")
        return methods.join(out, "column", "left").select("column", "method", "score", "threshold", "drift")

    def distances(self) -> DataFrame:
        """Distance per column whatever the number of rows: ``column, n_baseline, n_current, method, score, drift``.

        Numeric columns with more than 5 distinct baseline values use Wasserstein, the rest
        Jensen-Shannon; without values on a side, score and drift are null.
        """
        seen = self.wide.groupBy("column").agg(F.first("tot_b").alias("n_baseline"), F.first("tot_c").alias("n_current"),
                                               F.first("k_b").alias("k_b"))
        sizes = self._all_columns(seen, self.columns)
        measured = (F.col("column").isin(*self.numeric) if self.numeric else F.lit(False)) & (F.col("k_b") > MIN_NUMERIC_DISTINCT)
        method = F.when(measured, F.lit("wasserstein")).otherwise(F.lit("jensenshannon"))
        scores = (wasserstein_scores(self._only(self.wide, self.numeric)).withColumn("method", F.lit("wasserstein"))
                  .unionByName(jensen_shannon_scores(self.wide).withColumn("method", F.lit("jensenshannon"))))
        return sizes.withColumn("method", method).join(scores, ["column", "method"], "left").select(
            "column", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_baseline", "n_current")],
            "method", "score", "drift")

    def column_summary(self) -> DataFrame:
        """Per side and column: counts, distinct values, numeric range, mean, sample deviation,
        interpolated quartiles, or the most common text value (ties to the smallest)."""
        rows = (self.counts.where(F.col("column") == ROWS).select("side", F.col("n").alias("rows")))
        vals = self.counts.where(F.col("column") != ROWS)
        w = Window.partitionBy("side", "column")
        run = Window.partitionBy("side", "column").orderBy("num").rowsBetween(Window.unboundedPreceding,
                                                                                 Window.currentRow)
        vals = (vals.withColumn("tot", F.sum("n").over(w))
                .withColumn("mean", F.sum(F.col("n") * F.col("num")).over(w) / F.col("tot"))
                .withColumn("cum", F.sum("n").over(run)))

        def order_stat(q: float) -> Column:
            # Linear interpolation between order statistics at position q * (N - 1).
            pos = F.lit(q) * (F.col("tot") - 1)
            lo = F.floor(pos)
            v_lo = F.min(F.when(F.col("cum") > lo, F.col("num")))
            v_hi = F.min(F.when(F.col("cum") > lo + 1, F.col("num")))
            return v_lo + F.first(pos - lo) * F.coalesce(v_hi - v_lo, F.lit(0.0))

        agg = vals.groupBy("side", "column", "is_numeric").agg(
            F.sum("n").alias("n_non_null"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.min("num").alias("min"), F.max("num").alias("max"),
            F.first("mean").alias("mean"),
            F.sum(F.col("n") * (F.col("num") - F.col("mean")) ** 2).alias("_ss"),
            order_stat(0.25).alias("p25"), order_stat(0.5).alias("p50"), order_stat(0.75).alias("p75"),
            F.min(F.struct((-F.col("n")).alias("neg"), F.col("str").alias("value"))).alias("_mc"))
        spark = self.counts.sparkSession
        grid = spark.createDataFrame([(s, c, c in self.numeric) for s in ("baseline", "current")
                                      for c in self.columns], "side string, column string, is_numeric boolean")
        out = grid.join(agg.drop("is_numeric"), ["side", "column"], "left").join(rows, "side", "left")
        num = F.col("is_numeric")
        nn = F.coalesce(F.col("n_non_null"), F.lit(0))
        has = nn > 0
        stddev = F.when(num & (nn >= 2), F.sqrt(F.col("_ss") / (nn - 1)))

        def numeric_only(c: str) -> Column:
            return F.when(num & has, F.col(c)).cast("double").alias(c)

        return out.select(
            "side", "column", nn.cast("long").alias("n_non_null"),
            (F.coalesce(F.col("rows"), F.lit(0)) - nn).cast("long").alias("n_missing"),
            F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
            numeric_only("min"), numeric_only("max"), numeric_only("mean"),
            stddev.cast("double").alias("stddev"),
            numeric_only("p25"), numeric_only("p50"), numeric_only("p75"),
            F.when(~num & has, F.col("_mc.value")).alias("most_common"))

    def dataset_summary(self) -> DataFrame:
        """Per side over the drift columns: rows, columns, missing cells, duplicate rows, empty
        rows, constant and empty columns.  Duplicate detection groups whole rows, in as many
        tasks as keep the groups of each small."""
        cols = self.columns
        both = (self.baseline.select(F.lit("baseline").alias("side"), *cols)
                .unionByName(self.current.select(F.lit("current").alias("side"), *cols)))
        nulls = sum(F.col(c).isNull().cast("long") for c in cols)
        n_rows = self.counts.where(F.col("column") == ROWS).agg(F.sum("n")).first()[0] or 0
        tasks = max(int(both.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_rows // GROUPED_ROWS_PER_TASK + 1)
        grouped = both.repartition(tasks, "side", *cols).groupBy("side", *cols).agg(F.count(F.lit(1)).alias("cnt"))
        per = grouped.groupBy("side").agg(
            F.sum("cnt").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct_rows"),
            F.sum(F.col("cnt") * nulls).alias("n_missing_cells"),
            F.sum(F.when(nulls == len(cols), F.col("cnt")).otherwise(0)).alias("n_empty_rows"))
        distinct = (self.counts.where(F.col("column") != ROWS)
                    .groupBy("side", "column").agg(F.count(F.lit(1)).alias("k")))
        spark = self.counts.sparkSession
        grid = spark.createDataFrame([(s, c) for s in ("baseline", "current") for c in cols],
                                     "side string, column string")
        colstats = (grid.join(distinct, ["side", "column"], "left")
                    .groupBy("side").agg(F.count_if(F.col("k") == 1).alias("n_constant_columns"),
                                         F.count_if(F.col("k").isNull()).alias("n_empty_columns")))
        sides = spark.createDataFrame([("baseline",), ("current",)], "side string")
        out = sides.join(per, "side", "left").join(colstats, "side", "left")
        return out.select(
            "side",
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            F.lit(len(cols)).cast("long").alias("n_columns"),
            F.coalesce("n_missing_cells", F.lit(0)).cast("long").alias("n_missing_cells"),
            (F.coalesce("n_rows", F.lit(0)) - F.coalesce("n_distinct_rows", F.lit(0))).cast("long")
            .alias("n_duplicate_rows"),
            F.coalesce("n_empty_rows", F.lit(0)).cast("long").alias("n_empty_rows"),
            F.coalesce("n_constant_columns", F.lit(0)).cast("long").alias("n_constant_columns"),
            F.coalesce("n_empty_columns", F.lit(len(cols))).cast("long").alias("n_empty_columns"))

    def unpersist(self) -> None:
        self.wide.unpersist()
        self.counts.unpersist()


SUMMARY_TEST_STATISTICS = ["mean", "stddev", "p50", "min", "max"]


def summary_tests(column_summary: DataFrame, numeric: list[str], tolerance: float = 0.1) -> DataFrame:
    """Each current statistic against its baseline value within a relative tolerance.

    Every column gets ``missing_share``; numeric ones also mean, stddev, p50, min and max.
    ``passed`` is ``|current - baseline| <= tolerance * |baseline|`` (so a zero baseline needs
    a zero current value); any null fails.
    """
    is_num = F.col("column").isin(*numeric) if numeric else F.lit(False)
    share = F.try_divide(F.col("n_missing").cast("double"),
                         (F.col("n_non_null") + F.col("n_missing")).cast("double"))
    stats = [F.struct(F.lit("missing_share").alias("statistic"), share.alias("value"))]
    stats += [F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value"))
              for s in SUMMARY_TEST_STATISTICS]
    long = (column_summary.select("side", "column", is_num.alias("_num"), F.inline(F.array(*stats)))
            .where((F.col("statistic") == "missing_share") | F.col("_num")))
    b = long.where(F.col("side") == "baseline").select("column", "statistic", F.col("value").alias("baseline_value"))
    c = long.where(F.col("side") == "current").select("column", "statistic", F.col("value").alias("current_value"))
    j = b.join(c, ["column", "statistic"], "full")
    bv, cv = F.col("baseline_value"), F.col("current_value")
    passed = F.coalesce(F.abs(cv - bv) <= F.lit(tolerance) * F.abs(bv), F.lit(False))
    return j.select("column", "statistic", "baseline_value", "current_value", passed.alias("passed"))


def drift_test_summary(tests: DataFrame) -> DataFrame:
    ok = F.coalesce(F.col("passed"), F.lit(False))
    return tests.agg(F.count(F.lit(1)).alias("n_tests"), F.count_if(ok).alias("n_passed"),
                     F.count_if(~ok).alias("n_failed"))


def dataset_drift(report: DataFrame, share: float = 0.5) -> DataFrame:
    n_drifted = F.count_if(F.coalesce(F.col("drift"), F.lit(False)))
    frac = F.try_divide(n_drifted.cast("double"), F.count(F.lit(1)).cast("double"))
    return report.agg(F.count(F.lit(1)).alias("n_columns"), n_drifted.alias("n_drifted"),
                      frac.alias("share_drifted"),
                      F.coalesce(frac >= share, F.lit(False)).alias("dataset_drift"))
