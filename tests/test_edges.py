"""Boundary cases of the cleaning rules, derived fields, analytics and decision rules, on
small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from delaylens import schemas as S
from delaylens.functions import flight_fields as ff
from delaylens.operators import advice as AD
from delaylens.operators import analytics as A
from delaylens.operators import monitoring as M
from delaylens.operators import quality as Q
from delaylens.operators import requests as RQ
from delaylens.operators import sentiment as R
from delaylens.operators.dimensions import airport_dimension
from delaylens.operators.prepare import prepare_flights


def _raw(spark, rows):
    """Landed flight rows: (Cancelled, Diverted, DepDelayMinutes, CRSDepTime, Distance)."""
    base = dict(Year=2024, Month=1, DayofMonth=1, DayOfWeek=1, FlightDate="2024-01-01",
                Marketing_Airline_Network="AA", Origin="JFK", OriginCityName="New York, NY",
                Dest="ATL", DestCityName="Atlanta, GA", CRSArrTime=1200, CRSElapsedTime=100.0,
                CarrierDelay=None, WeatherDelay=None, NASDelay=None, SecurityDelay=None, LateAircraftDelay=None)
    data = []
    for cancelled, diverted, delay, dep, dist in rows:
        r = dict(base, Cancelled=cancelled, Diverted=diverted, DepDelayMinutes=delay, CRSDepTime=dep, Distance=dist)
        data.append(r)
    schema = ", ".join(f"{c} {S.RAW_FLIGHT_TYPES[c].simpleString()}" if c != "FlightDate" else "FlightDate string"
                       for c in S.RAW_FLIGHT_COLUMNS)
    cols = [c for c in S.RAW_FLIGHT_COLUMNS]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in data], schema)


def test_cleaning_drops_flagged_and_targetless_rows(spark):
    raw = _raw(spark, [(0.0, 0.0, 5.0, 900, 100.0), (1.0, 0.0, 5.0, 900, 100.0), (None, 0.0, 5.0, 900, 100.0),
                       (0.0, None, 5.0, 900, 100.0), (0.0, 0.0, None, 900, 100.0)])
    out = prepare_flights(raw)
    assert out.count() == 1
    assert out.columns == S.CLEAN_FLIGHT_COLUMNS
    row = out.first()
    assert row["CarrierDelay"] == 0.0 and row["FlightDate"] == dt.date(2024, 1, 1)


def test_derived_fields(spark):
    df = spark.createDataFrame([(None,), (59,), (500,), (2359,), (2400,)], "t int")
    assert [r[0] for r in df.select(ff.dep_hour("t")).collect()] == [0, 0, 5, 23, 23]
    hours = spark.createDataFrame([(h,) for h in (4, 5, 11, 12, 16, 17, 20, 21)], "h int")
    assert [r[0] for r in hours.select(ff.time_of_day("h")).collect()] == [
        "night", "morning", "morning", "afternoon", "afternoon", "evening", "evening", "night"]
    months = spark.createDataFrame([(12,), (2,), (3,), (13,)], "m int")
    assert [r[0] for r in months.select(ff.season("m")).collect()] == ["winter", "winter", "spring", None]
    miles = spark.createDataFrame([(0.0,), (500.0,), (501.0,), (1000.0,), (2000.0,), (2001.0,), (None,)], "d double")
    assert [r[0] for r in miles.select(ff.distance_group("d")).collect()] == [
        None, "short", "medium", "medium", "long", "very_long", None]
    left = spark.createDataFrame([(0.0,), (500.0,), (1000.0,), (2000.0,)], "d double")
    assert [r[0] for r in left.select(ff.distance_group("d", closed="left")).collect()] == [
        "short", "medium", "long", "very_long"]


def test_request_features_example(spark):
    req = spark.createDataFrame(
        [(1, dt.date(2025, 6, 15), "14:30", "AA", "JFK", "LAX", 2475, 330),
         (2, dt.date(2025, 6, 16), None, None, "jfk", "JFK", 40, 10)],
        "request_id long, flight_date date, dep_time string, airline string, origin string, dest string, "
        "distance int, elapsed_time int")
    rows = {r["request_id"]: r for r in RQ.request_features(req).collect()}
    r = rows[1]
    assert (r["DayOfWeek"], r["is_weekend"], r["dep_hour"], r["time_of_day"], r["season"], r["distance_group"]) == \
        (7, 1, 14, "afternoon", "summer", "very_long")
    assert rows[2]["dep_hour"] == 0 and rows[2]["Marketing_Airline_Network"] is None
    reasons = {r["request_id"]: r["reject_reason"] for r in RQ.admit_requests(req).collect()}
    assert reasons == {1: None, 2: "distance_out_of_range"}


def _clean(spark, delays, route=("JFK", "ATL")):
    raw = _raw(spark, [(0.0, 0.0, float(d), 900, 100.0) for d in delays])
    return prepare_flights(raw.withColumn("Origin", F.lit(route[0])).withColumn("Dest", F.lit(route[1])))


def test_kpis_strict_bounds(spark):
    row = A.delay_kpis(_clean(spark, [14, 15, 60, 61])).first()
    assert row["on_time_pct"] == 25.0 and row["major_delay_pct"] == 25.0
    empty = A.delay_kpis(_clean(spark, [14]).where("false")).first()
    assert empty["n_flights"] == 0 and empty["avg_delay"] is None and empty["on_time_pct"] is None


def test_worst_routes_minimum(spark):
    a = _clean(spark, [10] * 499, ("AAA", "BBB"))
    b = _clean(spark, [5] * 500, ("CCC", "DDD"))
    out = A.worst_routes(a.unionByName(b), k=10, min_flights=500).collect()
    assert [r["route"] for r in out] == ["CCC-DDD"]


def test_cause_totals_empty_share(spark):
    rows = A.delay_cause_totals(_clean(spark, [1, 2])).collect()
    assert len(rows) == 5 and all(r["total_minutes"] == 0.0 and r["share"] is None for r in rows)


def test_airport_dimension_fallback(spark):
    fallback = spark.createDataFrame([("ZZZ", "Fallback, XX")], "code string, city_name string")

    def flights(n):
        raw = _raw(spark, [(0.0, 0.0, 1.0, 900, 100.0)] * n)
        return prepare_flights(raw).withColumn("Origin", F.concat(F.lit("A"), F.monotonically_increasing_id())) \
            .withColumn("Dest", F.lit("ZZA"))
    ten = airport_dimension(flights(9), fallback).collect()
    assert [r["code"] for r in ten] == ["ZZZ"]
    eleven = airport_dimension(flights(10), fallback).collect()
    assert len(eleven) == 11


def test_suite_between_ignores_nulls(spark):
    df = spark.createDataFrame([(0.0,), (3500.0,), (3501.0,), (None,)], "DepDelayMinutes double")
    rule = [{"expectation_type": "expect_column_values_to_be_between",
             "kwargs": {"column": "DepDelayMinutes", "min_value": 0, "max_value": 3500}}]
    r = Q.validate_suite(df, rule).first()
    assert r["unexpected_count"] == 1 and not r["success"] and r["element_count"] == 4
    assert abs(r["unexpected_percent"] - 100 / 3) < 1e-9


def test_sentiment_rules(spark):
    # Made-up review texts for the test.
    reviews = spark.createDataFrame([(1, "AA", ""), (2, "AA", "  \t\n"), (3, "AA", None), (4, "AA", "fine")],
                                    "review_id long, airline string, text string")
    scored = {r["review_id"]: r for r in R.score_reviews(reviews).collect()}
    for i in (1, 2, 3):
        assert (scored[i]["sentiment"], scored[i]["confidence"], scored[i]["score_neutral"]) == ("neutral", 1.0, 1.0)
    s = scored[4]
    assert abs(s["score_negative"] + s["score_neutral"] + s["score_positive"] - 1) < 1e-12
    logits = spark.createDataFrame([([1.0, 1.0, 0.0],)], "l array<double>")
    assert logits.select(R.softmax_label(F.col("l"))[0]).first()[0] == "negative"


def test_pct_half_even(spark):
    rows = [(i, "AA", "positive" if i == 0 else "neutral", 1.0, 0.0, 1.0, 0.0) for i in range(16)]
    scored = spark.createDataFrame(rows, "review_id long, airline string, sentiment string, confidence double, "
                                         "score_negative double, score_neutral double, score_positive double")
    assert R.airline_sentiment(scored).first()["pct_positive"] == 6.2


def test_status_tier_and_recommendation(spark):
    df = spark.createDataFrame([(-1.0, 0.4), (5.0, 0.0), (15.0, -0.3), (30.0, -0.31), (14.0, None)],
                               "predicted_delay double, sentiment_score double")
    out = df.select(AD.delay_status(), R.sentiment_tier(), AD.recommendation()).collect()
    assert [r[0] for r in out] == ["on_time", "minor", "moderate", "major", "minor"]
    assert [r[1] for r in out] == ["excellent", "solid", "mixed", "poor", "no_data"]
    assert [r[2] for r in out] == ["excellent_choice", "excellent_choice", "consider_alternative",
                                   "consider_alternative", None]


def test_log_windows_and_values(spark):
    as_of = "2025-03-03T00:00:00"
    log = spark.createDataFrame(
        [(dt.datetime(2025, 3, 2, 0, 0, tzinfo=dt.timezone.utc), "xgboost_delay", "12.5", "{}", "{}"),
         (dt.datetime(2025, 3, 2, 0, 0, 1, tzinfo=dt.timezone.utc), "xgboost_delay", "n/a", "{}", "{}")],
        S.PREDICTION_LOG_SCHEMA)
    stats = M.log_stats(log, as_of).first()
    assert stats["last_24h"] == 1 and stats["last_7d"] == 2
    d = M.delay_prediction_stats(log).first()
    assert d["n_values"] == 1 and d["mean_delay"] == 12.5
    empty = M.log_stats(log.where("false"), as_of).first()
    assert empty["total"] == 0 and empty["last_24h"] == 0 and empty["first_ts"] is None


@pytest.mark.parametrize("text,valid", [("12", True), (" -3.5 ", True), ("12.50", True), ("n/a", False),
                                        ("NaN", False), ("", False), ("1e3", False)])
def test_decimal_values(spark, text, valid):
    from delaylens.functions.text import decimal_value
    got = spark.createDataFrame([(text,)], "p string").select(decimal_value(F.col("p"))).first()[0]
    assert (got is not None) == valid
