"""Drift jobs: baseline year (aligned to the current year's months) against the current year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens import schemas as _S
from delaylens.operators import drift as D
from delaylens.plans.common import BASELINE_YEAR, CURRENT_YEAR, clean_flights
from delaylens.plans.common import with_clean as _with_clean
from delaylens.operators.prepare import filter_year
from delaylens.session import new_run_dir
from delaylens.sources.prediction_log import served_inputs
from delaylens.sources.tables import read_table


def periods(spark: SparkSession, data_dir: str, baseline_year: int = BASELINE_YEAR,
            current_year: int = CURRENT_YEAR) -> tuple[DataFrame, DataFrame]:
    """(aligned baseline, current) clean flights."""
    clean = clean_flights(spark, data_dir)
    current = filter_year(clean, current_year)
    baseline = D.align_months(filter_year(clean, baseline_year), current)
    return baseline, current


def profile(spark: SparkSession, data_dir: str) -> D.DriftProfile:
    baseline, current = periods(spark, data_dir)
    return D.DriftProfile(baseline, current)


def align_baseline_months(spark: SparkSession, data_dir: str) -> DataFrame:
    baseline, _ = periods(spark, data_dir)
    return baseline.groupBy("Month").agg(F.count(F.lit(1)).alias("n_rows"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(spark, data_dir).dataset_summary()


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(spark, data_dir).column_summary()


def summary_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    p = profile(spark, data_dir)
    return D.summary_tests(p.column_summary(), p.numeric)


def drift_test_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.drift_test_summary(summary_tests(spark, data_dir))


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(spark, data_dir).wasserstein()


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(spark, data_dir).jensen_shannon()


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(spark, data_dir).ks()


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(spark, data_dir).chi_square()


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(spark, data_dir).report()


def dataset_drift(spark: SparkSession, data_dir: str, share: float = 0.5) -> DataFrame:
    return D.dataset_drift(drift_report(spark, data_dir), share)


def snapshot_drift_baseline(spark: SparkSession, data_dir: str, path: str | None = None,
                            year: int = CURRENT_YEAR) -> DataFrame:
    """Write the whole current year as the next baseline (replacing an earlier snapshot) and
    return rows per month read back from it."""
    path = path or f"{new_run_dir(spark, 'drift-baseline')}/baseline"
    current = filter_year(clean_flights(spark, data_dir), year)
    current.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).groupBy("Month").agg(F.count(F.lit(1)).alias("n_rows"))


def monthly_drift_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole drift job: align months, profile both periods, test summaries, report drift
    per column and for the dataset, store everything and snapshot the current period.

    Failed checks never stop the run.  With an empty side the report is empty and nothing is
    stored.  Returns the stored drift report.
    """
    out_dir = out_dir or new_run_dir(spark, "drift")
    baseline, current = periods(spark, data_dir)
    p = D.DriftProfile(baseline, current)
    rows_b, rows_c = p.side_rows()
    if rows_b == 0 or rows_c == 0:
        p.unpersist()
        return p.report()
    p.dataset_summary().write.mode("overwrite").parquet(f"{out_dir}/dataset_summary")
    summary = p.column_summary()
    summary.write.mode("overwrite").parquet(f"{out_dir}/column_summary")
    stored_summary = spark.read.parquet(f"{out_dir}/column_summary")
    tests = D.summary_tests(stored_summary, p.numeric)
    tests.write.mode("overwrite").parquet(f"{out_dir}/summary_tests")
    counts = D.drift_test_summary(spark.read.parquet(f"{out_dir}/summary_tests")).first()
    print(f"drift summary tests: {counts['n_passed']} passed, {counts['n_failed']} failed of {counts['n_tests']}")
    p.report().write.mode("overwrite").parquet(f"{out_dir}/drift_report")
    report = spark.read.parquet(f"{out_dir}/drift_report")
    D.dataset_drift(report).write.mode("overwrite").parquet(f"{out_dir}/dataset_drift")
    current.write.mode("overwrite").parquet(f"{out_dir}/next_baseline")
    p.unpersist()
    return report


def drift_from_snapshot(spark: SparkSession, current: DataFrame, snapshot: str, next_snapshot: str) -> D.DriftProfile:
    """Store ``current`` as the next baseline and compare it with the one stored before."""
    current.write.parquet(next_snapshot)
    return D.DriftProfile(spark.read.parquet(snapshot), spark.read.parquet(next_snapshot))


def monthly_drift_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drift of every month from the month before, as a run of the drift job each month finds it.

    The first month only leaves its snapshot; with fewer than two months there are no rows.
    """
    out_dir = out_dir or new_run_dir(spark, "drift-history")
    # Stored by month, so that a run reads its own month only.
    clean = clean_flights(spark, data_dir)
    clean.write.partitionBy("Year", "Month").parquet(f"{out_dir}/months")
    clean = spark.read.schema(clean.schema).parquet(f"{out_dir}/months").select(*clean.columns)
    months = sorted((r["Year"], r["Month"]) for r in clean.select("Year", "Month").distinct().collect())
    report_schema = "column string, method string, score double, threshold double, drift boolean, Year int, Month int"
    spark.createDataFrame([], report_schema).write.parquet(f"{out_dir}/report")
    before = None
    for year, month in months:
        snapshot = f"{out_dir}/snapshots/{year}-{month:02}"
        rows = clean.where((F.col("Year") == year) & (F.col("Month") == month))
        if before is None:
            rows.write.parquet(snapshot)
        else:
            found = drift_from_snapshot(spark, rows, before, snapshot)
            (found.report().withColumn("Year", F.lit(year)).withColumn("Month", F.lit(month))
             .write.mode("append").parquet(f"{out_dir}/report"))
            found.unpersist()
        before = snapshot
    return spark.read.schema(report_schema).parquet(f"{out_dir}/report").select(
        "Year", "Month", "column", "method", "score", "threshold", "drift")


def training_serving_skew(spark: SparkSession, data_dir: str, year: int = BASELINE_YEAR) -> DataFrame:
    """How far the inputs that the delay model is asked about lie from those it learned from."""
    training = filter_year(clean_flights(spark, data_dir), year).select(*_S.MODEL_INPUTS)
    served = served_inputs(read_table(spark, data_dir, "prediction_log"))
    return D.DriftProfile(training, served, _S.MODEL_INPUTS).distances().select(
        F.col("column").alias("input"), F.col("n_baseline").alias("n_training"), F.col("n_current").alias("n_serving"),
        "method", "score", F.col("drift").alias("skewed"))


# ------------------------------------------------------------------ DuckDB reference SQL
# Baseline: clean flights of the baseline year in months present in the current year;
# current: clean flights of the current year.  Built from the drift column lists.

_NUMERIC = ["DayofMonth", "DayOfWeek", "Distance", "CRSElapsedTime", "CarrierDelay", "WeatherDelay", "NASDelay",
            "SecurityDelay", "LateAircraftDelay", "DepDelayMinutes", "dep_hour", "is_weekend"]
_TEXT = [c for c in _S.DRIFT_COLUMNS if c not in _NUMERIC]
_ALL = _S.DRIFT_COLUMNS


def _sides_sql() -> str:
    return (f", cur AS (SELECT * FROM clean WHERE Year = {CURRENT_YEAR}),\n"
            f"base AS (SELECT * FROM clean WHERE Year = {BASELINE_YEAR} "
            f"AND Month IN (SELECT Month FROM cur WHERE Month IS NOT NULL)),\n"
            "sides AS (SELECT 'baseline' AS side, * FROM base UNION ALL SELECT 'current', * FROM cur),\n"
            "vals AS (" + "\n UNION ALL ".join(
                f"SELECT side, '{c}' AS col, CAST({c} AS DOUBLE) AS num, NULL::VARCHAR AS str FROM sides "
                f"WHERE {c} IS NOT NULL" if c in _NUMERIC else
                f"SELECT side, '{c}' AS col, NULL::DOUBLE AS num, CAST({c} AS VARCHAR) AS str FROM sides "
                f"WHERE {c} IS NOT NULL" for c in _ALL) + "),\n"
            "grid AS (SELECT * FROM (VALUES " + ", ".join(f"('{c}', {str(c in _NUMERIC).upper()})" for c in _ALL)
            + ") t(col, is_num)),\n"
            "rows_per_side AS (SELECT side, COUNT(*) AS n FROM sides GROUP BY 1)")


def _drift_sql(body: str) -> str:
    return _with_clean(_sides_sql() + body)


ALIGN_BASELINE_MONTHS_SQL = _drift_sql("\nSELECT Month, COUNT(*) AS n_rows FROM base GROUP BY 1")

_CUM_SQL = """,
cnt AS (SELECT col, num, COUNT(*) FILTER (WHERE side = 'baseline') AS nb,
               COUNT(*) FILTER (WHERE side = 'current') AS nc FROM vals WHERE num IS NOT NULL GROUP BY 1, 2),
cum AS (SELECT col, num, nb, nc,
               SUM(nb) OVER (PARTITION BY col) AS tb, SUM(nc) OVER (PARTITION BY col) AS tc,
               SUM(nb) OVER (PARTITION BY col ORDER BY num) / SUM(nb) OVER (PARTITION BY col) AS fb,
               SUM(nc) OVER (PARTITION BY col ORDER BY num) / SUM(nc) OVER (PARTITION BY col) AS fc,
               LEAD(num) OVER (PARTITION BY col ORDER BY num) - num AS step FROM cnt)"""

DRIFT_WASSERSTEIN_SQL = _drift_sql(_CUM_SQL + """,
sd AS (SELECT col, STDDEV_POP(num) AS s FROM vals WHERE side = 'baseline' GROUP BY 1),
w AS (SELECT col, MAX(tb) AS tb, MAX(tc) AS tc,
             COALESCE(SUM(ABS(fb - fc) * step) FILTER (WHERE step IS NOT NULL), 0) AS d FROM cum GROUP BY 1),
scored AS (SELECT w.col, CASE WHEN tb > 0 AND tc > 0 THEN d / GREATEST(sd.s, 0.001) END AS score
           FROM w LEFT JOIN sd ON w.col = sd.col)
SELECT g.col AS "column", s.score, s.score >= 0.1 AS drift
FROM grid g LEFT JOIN scored s ON g.col = s.col WHERE g.is_num""")

DRIFT_JENSEN_SHANNON_SQL = _drift_sql(""",
cnt AS (SELECT col, str, COUNT(*) FILTER (WHERE side = 'baseline') AS nb,
               COUNT(*) FILTER (WHERE side = 'current') AS nc FROM vals WHERE str IS NOT NULL GROUP BY 1, 2),
p AS (SELECT col, nb / SUM(nb) OVER (PARTITION BY col) AS p, nc / SUM(nc) OVER (PARTITION BY col) AS q,
             SUM(nb) OVER (PARTITION BY col) AS tb, SUM(nc) OVER (PARTITION BY col) AS tc FROM cnt),
js AS (SELECT col, MAX(tb) AS tb, MAX(tc) AS tc,
              SUM(CASE WHEN p > 0 THEN 0.5 * p * ln(p / ((p + q) / 2)) ELSE 0 END
                  + CASE WHEN q > 0 THEN 0.5 * q * ln(q / ((p + q) / 2)) ELSE 0 END) AS div FROM p GROUP BY 1),
scored AS (SELECT col, CASE WHEN tb > 0 AND tc > 0 THEN sqrt(GREATEST(div, 0)) END AS score FROM js)
SELECT g.col AS "column", s.score, s.score >= 0.1 AS drift
FROM grid g LEFT JOIN scored s ON g.col = s.col WHERE NOT g.is_num""")

DRIFT_KS_SQL = _drift_sql(_CUM_SQL + """,
k AS (SELECT col, MAX(tb) AS tb, MAX(tc) AS tc, MAX(ABS(fb - fc)) AS d FROM cum GROUP BY 1),
l AS (SELECT *, d * sqrt(tb * tc / (tb + tc)) AS lam FROM k),
p AS (SELECT col, d, CASE WHEN tb = 0 OR tc = 0 THEN NULL WHEN d = 0 THEN 1.0
        WHEN lam < 1.18 THEN GREATEST(0.0, LEAST(1.0, 1 - sqrt(2 * pi()) / lam * list_sum(list_transform(range(1, 12),
             lambda j: exp(-(2 * j - 1) * (2 * j - 1) * pi() * pi() / (8 * lam * lam))))))
        ELSE GREATEST(0.0, LEAST(1.0, 2 * list_sum(list_transform(range(1, 101),
             lambda j: (CASE WHEN j % 2 = 1 THEN 1 ELSE -1 END) * exp(-2 * j * j * lam * lam))))) END AS p_value,
        tb, tc FROM l)
SELECT g.col AS "column", CASE WHEN tb > 0 AND tc > 0 THEN p.d END AS statistic, p.p_value,
       p.p_value < 0.05 AS drift
FROM grid g LEFT JOIN p ON g.col = p.col WHERE g.is_num""")

_COLUMN_SUMMARY_BODY = """,
vc AS (SELECT side, col, num, str, COUNT(*) AS n FROM vals GROUP BY ALL),
agg AS (SELECT side, col, SUM(n) AS n_non_null, COUNT(*) AS n_distinct,
               first(str ORDER BY n DESC, str) AS most_common FROM vc GROUP BY 1, 2),
nums AS (SELECT side, col, MIN(num) AS mn, MAX(num) AS mx, AVG(num) AS mean, STDDEV_SAMP(num) AS sd,
                quantile_cont(num, 0.25) AS p25, quantile_cont(num, 0.5) AS p50, quantile_cont(num, 0.75) AS p75
         FROM vals WHERE num IS NOT NULL GROUP BY 1, 2),
cs AS (
  SELECT s.side, g.col AS "column", CAST(COALESCE(a.n_non_null, 0) AS BIGINT) AS n_non_null,
         CAST(r.n - COALESCE(a.n_non_null, 0) AS BIGINT) AS n_missing,
         CAST(COALESCE(a.n_distinct, 0) AS BIGINT) AS n_distinct,
         CASE WHEN g.is_num THEN nm.mn END AS "min", CASE WHEN g.is_num THEN nm.mx END AS "max",
         CASE WHEN g.is_num THEN nm.mean END AS mean, CASE WHEN g.is_num THEN nm.sd END AS stddev,
         CASE WHEN g.is_num THEN nm.p25 END AS p25, CASE WHEN g.is_num THEN nm.p50 END AS p50,
         CASE WHEN g.is_num THEN nm.p75 END AS p75, CASE WHEN NOT g.is_num THEN a.most_common END AS most_common,
         g.is_num
  FROM grid g CROSS JOIN (VALUES ('baseline'), ('current')) s(side)
  LEFT JOIN rows_per_side r ON r.side = s.side
  LEFT JOIN agg a ON a.side = s.side AND a.col = g.col
  LEFT JOIN nums nm ON nm.side = s.side AND nm.col = g.col)"""

COLUMN_SUMMARY_SQL = _drift_sql(_COLUMN_SUMMARY_BODY + "\nSELECT * EXCLUDE (is_num) FROM cs")

_SUMMARY_TESTS_BODY = _COLUMN_SUMMARY_BODY + """,
st AS (
  SELECT side, "column", is_num, 'missing_share' AS statistic,
         CASE WHEN n_non_null + n_missing > 0 THEN n_missing / (n_non_null + n_missing) END AS value FROM cs
  UNION ALL SELECT side, "column", is_num, 'mean', mean FROM cs
  UNION ALL SELECT side, "column", is_num, 'stddev', stddev FROM cs
  UNION ALL SELECT side, "column", is_num, 'p50', p50 FROM cs
  UNION ALL SELECT side, "column", is_num, 'min', "min" FROM cs
  UNION ALL SELECT side, "column", is_num, 'max', "max" FROM cs),
tests AS (
  SELECT b."column", b.statistic, b.value AS baseline_value, c.value AS current_value,
         COALESCE(ABS(c.value - b.value) <= 0.1 * ABS(b.value), FALSE) AS passed
  FROM st b JOIN st c ON b."column" = c."column" AND b.statistic = c.statistic
  WHERE b.side = 'baseline' AND c.side = 'current' AND (b.statistic = 'missing_share' OR b.is_num))"""

SUMMARY_TESTS_SQL = _drift_sql(_SUMMARY_TESTS_BODY + "\nSELECT * FROM tests")

DRIFT_TEST_SUMMARY_SQL = _drift_sql(_SUMMARY_TESTS_BODY + """
SELECT COUNT(*) AS n_tests, COUNT(*) FILTER (WHERE passed) AS n_passed, COUNT(*) FILTER (WHERE NOT passed) AS n_failed
FROM tests""")

_NULLS = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in _ALL)
DATASET_SUMMARY_SQL = _drift_sql(f""",
per AS (SELECT side, COUNT(*) AS n_rows, SUM({_NULLS}) AS n_missing_cells,
               COUNT(*) FILTER (WHERE {_NULLS} = {len(_ALL)}) AS n_empty_rows FROM sides GROUP BY 1),
dist AS (SELECT side, COUNT(*) AS n_distinct_rows FROM (SELECT DISTINCT side, {", ".join(_ALL)} FROM sides) GROUP BY 1),
k AS (SELECT side, col, COUNT(DISTINCT COALESCE(str, CAST(num AS VARCHAR))) AS k FROM vals GROUP BY 1, 2),
cols AS (SELECT s.side, COUNT(*) FILTER (WHERE k.k = 1) AS n_constant_columns,
                COUNT(*) FILTER (WHERE k.k IS NULL) AS n_empty_columns
         FROM grid g CROSS JOIN (VALUES ('baseline'), ('current')) s(side)
         LEFT JOIN k ON k.side = s.side AND k.col = g.col GROUP BY 1)
SELECT s.side, CAST(COALESCE(p.n_rows, 0) AS BIGINT) AS n_rows, CAST({len(_ALL)} AS BIGINT) AS n_columns,
       CAST(COALESCE(p.n_missing_cells, 0) AS BIGINT) AS n_missing_cells,
       CAST(COALESCE(p.n_rows, 0) - COALESCE(d.n_distinct_rows, 0) AS BIGINT) AS n_duplicate_rows,
       CAST(COALESCE(p.n_empty_rows, 0) AS BIGINT) AS n_empty_rows,
       CAST(c.n_constant_columns AS BIGINT) AS n_constant_columns, CAST(c.n_empty_columns AS BIGINT) AS n_empty_columns
FROM (VALUES ('baseline'), ('current')) s(side)
LEFT JOIN per p ON p.side = s.side LEFT JOIN dist d ON d.side = s.side LEFT JOIN cols c ON c.side = s.side""")

SNAPSHOT_DRIFT_BASELINE_SQL = _drift_sql("\nSELECT Month, COUNT(*) AS n_rows FROM cur GROUP BY 1")

REFERENCE_SQL = {
    "align_baseline_months": ALIGN_BASELINE_MONTHS_SQL,
    "drift_wasserstein": DRIFT_WASSERSTEIN_SQL,
    "drift_jensen_shannon": DRIFT_JENSEN_SHANNON_SQL,
    "drift_ks": DRIFT_KS_SQL,
    "column_summary": COLUMN_SUMMARY_SQL,
    "summary_tests": SUMMARY_TESTS_SQL,
    "drift_test_summary": DRIFT_TEST_SUMMARY_SQL,
    "dataset_summary": DATASET_SUMMARY_SQL,
    "snapshot_drift_baseline": SNAPSHOT_DRIFT_BASELINE_SQL,
}
