"""Data-quality rules evaluated in one pass over a table.

A rule is ``{"expectation_type": ..., "kwargs": {...}}``, the shape of a common open-source
expectation suite, so a suite file can be loaded with ``load_suite``.  ``validate_suite``
turns every rule into a few conditional counts, runs them all in **one** aggregate (one scan,
map-side partial aggregation) and unpacks the single result row into one row per rule.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaylens import schemas as S
from delaylens.functions import flight_fields as ff

# The clean-flight suite: 20 rules, in order (row count, column set, 5 not-null, 6 ranges,
# 4 value sets, 2 exact lengths, 1 length range).
FLIGHT_SUITE = [
    {"expectation_type": "expect_table_row_count_to_be_between",
     "kwargs": {"min_value": 100000, "max_value": 10000000}},
    {"expectation_type": "expect_table_columns_to_match_set",
     "kwargs": {"column_set": list(S.CLEAN_FLIGHT_COLUMNS)}},
    {"expectation_type": "expect_column_values_to_not_be_null", "kwargs": {"column": "DepDelayMinutes"}},
    {"expectation_type": "expect_column_values_to_not_be_null", "kwargs": {"column": "Origin"}},
    {"expectation_type": "expect_column_values_to_not_be_null", "kwargs": {"column": "Dest"}},
    {"expectation_type": "expect_column_values_to_not_be_null", "kwargs": {"column": "Marketing_Airline_Network"}},
    {"expectation_type": "expect_column_values_to_not_be_null", "kwargs": {"column": "FlightDate"}},
    {"expectation_type": "expect_column_values_to_be_between",
     "kwargs": {"column": "DepDelayMinutes", "min_value": 0, "max_value": 3500}},
    {"expectation_type": "expect_column_values_to_be_between",
     "kwargs": {"column": "Distance", "min_value": 10, "max_value": 6000}},
    {"expectation_type": "expect_column_values_to_be_between",
     "kwargs": {"column": "dep_hour", "min_value": 0, "max_value": 23}},
    {"expectation_type": "expect_column_values_to_be_between",
     "kwargs": {"column": "DayOfWeek", "min_value": 1, "max_value": 7}},
    {"expectation_type": "expect_column_values_to_be_between",
     "kwargs": {"column": "Month", "min_value": 1, "max_value": 12}},
    {"expectation_type": "expect_column_values_to_be_between",
     "kwargs": {"column": "Year", "min_value": 2018, "max_value": 2030}},
    {"expectation_type": "expect_column_values_to_be_in_set",
     "kwargs": {"column": "is_weekend", "value_set": [0, 1]}},
    {"expectation_type": "expect_column_values_to_be_in_set",
     "kwargs": {"column": "time_of_day", "value_set": list(ff.TIME_OF_DAY_VALUES)}},
    {"expectation_type": "expect_column_values_to_be_in_set",
     "kwargs": {"column": "season", "value_set": list(ff.SEASON_ORDER)}},
    {"expectation_type": "expect_column_values_to_be_in_set",
     "kwargs": {"column": "distance_group", "value_set": list(ff.DISTANCE_GROUP_VALUES)}},
    {"expectation_type": "expect_column_value_lengths_to_equal", "kwargs": {"column": "Origin", "value": 3}},
    {"expectation_type": "expect_column_value_lengths_to_equal", "kwargs": {"column": "Dest", "value": 3}},
    {"expectation_type": "expect_column_value_lengths_to_be_between",
     "kwargs": {"column": "Marketing_Airline_Network", "min_value": 2, "max_value": 3}},
]

RESULT_SCHEMA = T.StructType([
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("rule_type", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("element_count", T.LongType()),
    T.StructField("unexpected_count", T.LongType()),
    T.StructField("unexpected_percent", T.DoubleType()),
])


def load_suite(path: str) -> list[dict]:
    """Rules from a JSON suite file (``{"expectations": [...]}``) or a bare JSON list."""
    with open(path, encoding="utf-8") as fh:
        data = json.load(fh)
    return data["expectations"] if isinstance(data, dict) else data


def _violation(rule: dict, c: Column) -> Column | None:
    kind, kw = rule["expectation_type"], rule["kwargs"]
    if kind == "expect_column_values_to_be_between":
        return c.isNotNull() & ~c.between(kw["min_value"], kw["max_value"])
    if kind == "expect_column_values_to_be_in_set":
        return c.isNotNull() & ~c.isin(*kw["value_set"])
    if kind == "expect_column_value_lengths_to_equal":
        return c.isNotNull() & (F.length(c.cast("string")) != kw["value"])
    if kind == "expect_column_value_lengths_to_be_between":
        n = F.length(c.cast("string"))
        return c.isNotNull() & ~n.between(kw["min_value"], kw["max_value"])
    return None


def validate_suite(df: DataFrame, rules: list[dict] = FLIGHT_SUITE) -> DataFrame:
    """One result row per rule: ``rule_id, rule_type, column, success, element_count,
    unexpected_count, unexpected_percent``.

    Value rules ignore nulls (their percentage is over non-null values); not-null rules count
    nulls over all rows; a rule on an absent column fails with null counts.  Table rules have
    a null column and null percentage.
    """
    present = set(df.columns)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, rule in enumerate(rules):
        col = rule["kwargs"].get("column")
        if col is None or col not in present:
            continue
        c = F.col(col)
        if rule["expectation_type"] == "expect_column_values_to_not_be_null":
            aggs.append(F.count_if(c.isNull()).alias(f"u{i}"))
            continue
        cond = _violation(rule, c)
        if cond is None:
            continue
        aggs += [F.count_if(cond).alias(f"u{i}"), F.count(c).alias(f"nn{i}")]
    stats = df.agg(*aggs)
    n = F.col("n")
    rows = []
    for i, rule in enumerate(rules):
        kind, kw = rule["expectation_type"], rule["kwargs"]
        col = kw.get("column")
        if kind == "expect_table_row_count_to_be_between":
            success = n.between(kw.get("min_value", 0), kw.get("max_value", 2 ** 62))
            unexpected, percent = F.lit(None).cast("long"), F.lit(None).cast("double")
        elif kind == "expect_table_columns_to_match_set":
            expected = set(kw["column_set"])
            bad = len(expected - present) + len(present - expected)
            success, unexpected, percent = F.lit(bad == 0), F.lit(bad).cast("long"), F.lit(None).cast("double")
        elif col is None or col not in present or f"u{i}" not in stats.columns:
            success, unexpected, percent = F.lit(False), F.lit(None).cast("long"), F.lit(None).cast("double")
        else:
            unexpected = F.col(f"u{i}")
            base = n if kind == "expect_column_values_to_not_be_null" else F.col(f"nn{i}")
            percent = F.when(base == 0, F.lit(0.0)).otherwise(unexpected * 100.0 / base)
            success = unexpected == 0
        rows.append(F.struct(
            F.lit(i + 1).cast("int").alias("rule_id"), F.lit(kind).alias("rule_type"),
            F.lit(col).cast("string").alias("column"), success.cast("boolean").alias("success"),
            n.cast("long").alias("element_count"), unexpected.cast("long").alias("unexpected_count"),
            percent.cast("double").alias("unexpected_percent")))
    return stats.select(F.inline(F.array(*rows)))


def broken_rules(rules: list[dict] = FLIGHT_SUITE) -> Column:
    """Numbers of the rules that a row breaks, comma-joined in order; empty for a good row.

    Rules on the whole table break no row, and as in ``validate_suite`` a null breaks only not-null rules.
    """
    broken = []
    for i, rule in enumerate(rules):
        if "column" not in rule["kwargs"]:
            continue
        c = F.col(rule["kwargs"]["column"])
        bad = c.isNull() if rule["expectation_type"] == "expect_column_values_to_not_be_null" else _violation(rule, c)
        if bad is not None:
            broken.append(F.when(bad, F.lit(str(i + 1))))
    return F.concat_ws(",", *broken)


def validation_summary(results: DataFrame) -> DataFrame:
    """Rules evaluated, passed and failed, success % and the overall verdict."""
    ok = F.coalesce(F.col("success"), F.lit(False))
    return results.agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.count_if(ok).alias("successful"),
        F.count_if(~ok).alias("unsuccessful"),
        F.try_divide(F.count_if(ok) * 100.0, F.count(F.lit(1))).alias("success_percent"),
        F.coalesce(F.bool_and(ok), F.lit(True)).alias("success"),
    )
