"""Operators against figures worked out by hand, on small rows built here."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from delaylens import schemas as S
from delaylens.operators import drift as D
from delaylens.operators import encoding as EN
from delaylens.operators import quality as Q
from delaylens.operators import regression as RG
from delaylens.operators.log_records import delay_log_records


def rule(kind, **kwargs):
    return {"expectation_type": f"expect_{kind}", "kwargs": kwargs}


# A rule, and how many of the values below break it.
RULES = [
    (rule("table_row_count_to_be_between", min_value=1, max_value=4), None, True),
    (rule("table_row_count_to_be_between", min_value=5, max_value=9), None, False),
    (rule("table_columns_to_match_set", column_set=["code", "n"]), 0, True),
    (rule("table_columns_to_match_set", column_set=["code", "m"]), 2, False),
    (rule("column_values_to_not_be_null", column="n"), 0, True),
    (rule("column_values_to_not_be_null", column="code"), 1, False),
    (rule("column_values_to_be_between", column="n", min_value=1, max_value=4), 0, True),
    (rule("column_values_to_be_between", column="n", min_value=2, max_value=3), 2, False),
    (rule("column_values_to_be_in_set", column="code", value_set=["AB", "ABC", "ABCD"]), 0, True),
    (rule("column_values_to_be_in_set", column="code", value_set=["AB", "ABC"]), 1, False),
    (rule("column_value_lengths_to_equal", column="code", value=3), 2, False),
    (rule("column_value_lengths_to_be_between", column="code", min_value=2, max_value=4), 0, True),
    (rule("column_value_lengths_to_be_between", column="code", min_value=3, max_value=9), 1, False),
    (rule("column_values_to_not_be_null", column="absent"), None, False),
]


def test_every_kind_of_rule_passes_and_fails(spark):
    rows = spark.createDataFrame([("AB", 1), ("ABC", 2), ("ABCD", 3), (None, 4)], "code string, n int")
    results = sorted(Q.validate_suite(rows, [r for r, _, _ in RULES]).collect())
    assert [(r["unexpected_count"], r["success"]) for r in results] == [(n, ok) for _, n, ok in RULES]
    assert results[5]["unexpected_percent"] == 25.0 and results[9]["unexpected_percent"] == pytest.approx(100 / 3)


def test_flight_suite_bounds():
    by_column = {(r["expectation_type"], r["kwargs"].get("column")): r["kwargs"] for r in Q.FLIGHT_SUITE}
    assert len(Q.FLIGHT_SUITE) == 20
    between = {c: (k["min_value"], k["max_value"]) for (kind, c), k in by_column.items() if kind.endswith("values_to_be_between")}
    assert between == {"DepDelayMinutes": (0, 3500), "Distance": (10, 6000), "dep_hour": (0, 23), "DayOfWeek": (1, 7),
                       "Month": (1, 12), "Year": (2018, 2030)}


def _sides(spark, baseline, current):
    frame = lambda counts: spark.createDataFrame([(v,) for v, n in counts.items() for _ in range(n)], "v string")
    return D.DriftProfile(frame(baseline), frame(current), ["v"])


def test_chi_square_with_three_categories(spark):
    # Expected 50, 30 and 20: 100 / 50 + 100 / 30 + 0, with two degrees of freedom.
    got = _sides(spark, {"a": 50, "b": 30, "c": 20}, {"a": 40, "b": 40, "c": 20}).chi_square().first()
    assert got["statistic"] == pytest.approx(16 / 3) and got["p_value"] == pytest.approx(math.exp(-8 / 3)) and not got["drift"]


def test_chi_square_with_two_categories(spark):
    # Shares 0.5 and 0.3 of 100 each, pooled 0.4.
    got = _sides(spark, {"a": 50, "b": 50}, {"a": 30, "b": 70}).chi_square().first()
    z = 0.2 / math.sqrt(0.4 * 0.6 * 0.02)
    assert abs(got["statistic"]) == pytest.approx(z) and got["p_value"] == pytest.approx(math.erfc(z / math.sqrt(2))) and got["drift"]


def test_share_of_drifted_columns(spark):
    report = spark.createDataFrame([("a", True), ("b", False), ("c", None), ("d", True)], "column string, drift boolean")
    assert tuple(D.dataset_drift(report).first()) == (4, 2, 0.5, True)
    assert not D.dataset_drift(report, share=0.6).first()["dataset_drift"]


def test_encoder_statistics_and_vector(spark):
    rows = spark.createDataFrame([(1.0, "b", "X", 1), (None, "a", "Y", 2), (3.0, "a", "X", 3), (8.0, "b", None, 4)],
                                 "size double, kind string, port string, day int")
    medians = EN.fit_medians(rows, ["size"])
    assert medians == {"size": 3.0}
    # Filled: 1, 3, 3 and 8.
    scaling = EN.fit_scaling(rows, medians)["size"]
    assert scaling["mean"] == 3.75 and scaling["scale"] == pytest.approx(math.sqrt(26.75 / 4))
    assert EN.fit_modes(rows, ["kind", "port"]) == {"kind": "a", "port": "X"}
    encoder = EN.FlightFeatureEncoder(numericCols=["size"], oneHotCols=["kind"], ordinalCols=["port"], orderCol="day").fit(rows)
    assert encoder.feature_names() == ["size", "kind_a", "kind_b", "port"]
    other = spark.createDataFrame([(None, None, "Y"), (3.75, "c", "Z")], "size double, kind string, port string")
    first, second = [r["features"].toArray().tolist() for r in encoder.transform(other).collect()]
    assert first == pytest.approx([-0.75 / scaling["scale"], 1, 0, 1]) and second == [0, 0, 0, 2]


def test_regression_errors(spark):
    rows = spark.createDataFrame([(0.0, 1.0), (2.0, 2.0), (4.0, 1.0)], "DepDelayMinutes double, prediction double")
    got = RG.regression_metrics(rows).first()
    assert (got["n_rows"], got["test_mae"], got["test_mse"]) == (3, pytest.approx(4 / 3), pytest.approx(10 / 3))
    assert got["test_rmse"] == pytest.approx(math.sqrt(10 / 3)) and got["test_r2"] == pytest.approx(-0.25)


def test_top_features_are_scaled_within_the_shown_set(spark):
    importance = spark.createDataFrame([("a", 4.0, 9.0, 0.0), ("b", 8.0, 3.0, 0.0), ("c", 1.0, 90.0, 7.0)],
                                       "feature string, gain double, weight double, cover double")
    got = sorted(RG.top_features(importance, 2).collect(), key=lambda r: r["rank"])
    assert [(r["feature"], r["gain_norm"], r["weight_norm"], r["cover_norm"]) for r in got] == [
        ("b", 1.0, pytest.approx(1 / 3), 0.0), ("a", 0.5, 1.0, 0.0)]


def test_log_record_of_a_request(spark):
    # A made-up request of an airline that has a name.
    values = {c: F.lit(3) for c in S.NUMERIC_FEATURES} | {c: F.lit("x") for c in S.CATEGORICAL_FEATURES} | {"season": F.lit(None).cast("string")}
    scored = spark.range(1).select(*[v.alias(c) for c, v in values.items()], F.lit(dt.datetime(2025, 2, 1, 9)).alias("requested_at"),
                                   F.lit(dt.date(2025, 3, 2)).alias("flight_date"), F.lit("08:15").alias("dep_time"),
                                   F.lit("QQ").alias("airline"), F.lit(12.3456).alias("predicted_delay"))
    record = delay_log_records(scored, spark.createDataFrame([("QQ", "Quick Air")], "code string, name string")).first()
    assert (record["timestamp"], record["model_type"], record["prediction"]) == (dt.datetime(2025, 2, 1, 9), S.DELAY_MODEL_TYPE, "12.35")
    features = json.loads(record["features"])
    assert list(features) == S.MODEL_INPUTS and features["season"] is None and features["Month"] == 3
    assert json.loads(record["extra"]) == {"airline_name": "Quick Air", "flight_date": "2025-03-02", "dep_time": "08:15"}
