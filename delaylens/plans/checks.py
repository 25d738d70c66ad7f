"""Everything that failed before a retraining: quality rules, summary tests and drift tests in one list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.operators.drift import summary_tests
from delaylens.plans.drift import profile
from delaylens.plans.quality import validate_flight_suite


def _failures(checks: DataFrame, source: str, name: str, passed: Column, description: Column) -> DataFrame:
    return checks.where(~F.coalesce(passed, F.lit(False))).select(
        F.lit(source).alias("source"), F.col(name).cast("string").alias("check_name"), "column",
        F.substring(description, 1, 80).alias("description"))


def failed_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per failed check, with what failed in a few words; no rows when all is well."""
    shown = lambda c: F.coalesce(F.format_string("%.4g", F.col(c)), F.lit("none"))
    both = profile(spark, data_dir)
    rules = _failures(validate_flight_suite(spark, data_dir), "validation", "rule_id", F.col("success"),
                      F.concat_ws(" ", "rule_type", F.concat(F.lit("broken by "), "unexpected_count")))
    tests = _failures(summary_tests(both.column_summary(), both.numeric), "summary", "statistic", F.col("passed"),
                      F.concat("statistic", F.lit(" went from "), shown("baseline_value"), F.lit(" to "), shown("current_value")))
    drift = _failures(both.report(), "drift", "method", ~F.col("drift"),
                      F.concat("method", F.lit(" score "), shown("score"), F.lit(" at threshold "), shown("threshold")))
    return rules.unionByName(tests).unionByName(drift)
