"""Details that are easy to get wrong, with results worked out by hand."""

from pyspark.sql import functions as F

from delaylens.functions.text import decimal_value, is_blank, is_json_object
from delaylens.operators.analytics import airline_delay_causes, route_reliability_trend
from delaylens.operators.dimensions import derive_airports
from delaylens.operators.monitoring import delay_prediction_histogram
from delaylens.operators.sentiment import sentiment_extremes
from delaylens.sources.ingest import held_months, incremental_append


def test_worst_side_is_ranked_best_first(spark):
    scores = spark.createDataFrame([(a, s) for a, s in zip("ABCDE", (0.5, 0.1, -0.2, -0.4, -0.9))], "airline string, sentiment_score double")
    rows = {(r["side"], r["rank"]): r["airline"] for r in sentiment_extremes(scores).collect()}
    assert [rows["worst", i] for i in (1, 2, 3)] == ["C", "D", "E"] and [rows["best", i] for i in (1, 2, 3)] == ["A", "B", "C"]


def test_text_predicates(spark):
    value = lambda text, f: spark.createDataFrame([(text,)], "t string").select(f("t")).first()[0]
    assert [value(t, is_blank) for t in (None, "", " \t\r\n\f\v", "\u2028", "\u0085", "\u2029", "a")] == [True] * 3 + [False] * 4
    assert [value(t, is_json_object) for t in ('{"a":1}', " {} ", "{} x", '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[1]", None)] == [
        True, True, False, False, False, False, False]
    assert [value(t, decimal_value) for t in ("1.5", "9" * 400, "NaN", " -2 ")] == [1.5, None, None, -2.0]


def test_histogram_edges_decide(spark):
    log = spark.createDataFrame([("xgboost_delay", f"{i / 100:.2f}") for i in range(301)], "model_type string, prediction string")
    rows = delay_prediction_histogram(log).collect()
    values = [i / 100 for i in range(301)]
    for r in rows:
        last = r["bin"] == 29
        assert r["n_values"] == sum(r["lower"] <= v and (v < r["upper"] or last) for v in values)


def test_missing_date_does_not_name_an_airport(spark):
    clean = spark.createDataFrame([("AAA", "Undated", None), ("AAA", "First", "2024-01-02"), ("AAA", "Later", "2024-03-02")],
                                  "Origin string, OriginCityName string, FlightDate string")
    clean = clean.select("*", F.lit(None).cast("string").alias("Dest"), F.lit(None).cast("string").alias("DestCityName"))
    assert derive_airports(clean).first()["city_name"] == "First"


def test_ingest_keeps_columns_and_counts_real_months(spark, tmp_path):
    landed = spark.createDataFrame([(2024, 1, "2024-01-05", "N1"), (2024, 2, "not a date", "N2")], "Year int, Month int, FlightDate string, TailNum string")
    target = str(tmp_path / "flights")
    assert incremental_append(spark, landed, target, [(2024, 1), (2024, 2), (2024, 3)]) == 2
    assert incremental_append(spark, landed, target, [(2024, 1), (2024, 2), (2024, 3)]) == 0
    held = spark.read.parquet(target)
    assert {(r["FlightDate"], r["TailNum"]) for r in held.collect()} == {("2024-01-05", "N1"), ("not a date", "N2")}
    assert held_months(spark, target).count() == 2


def test_delay_causes_and_route_trend(spark):
    rows = [("AA", 2024, m, "X-Y", d, c, 0.0, None, 0.0, 0.0) for m, d, c in ((1, 20.0, 20.0), (1, 0.0, None), (2, 14.0, None))]
    rows.append(("BB", 2024, 1, "Y-X", 0.0, None, None, None, None, None))
    clean = spark.createDataFrame(rows, "Marketing_Airline_Network string, Year int, Month int, route string, DepDelayMinutes double, "
                                  "CarrierDelay double, WeatherDelay double, NASDelay double, SecurityDelay double, LateAircraftDelay double")
    causes = {r[0]: (r["total_minutes"], r["carrier_share"], r["nas_share"]) for r in airline_delay_causes(clean).collect()}
    assert causes == {"AA": (20.0, 1.0, 0.0), "BB": (0.0, None, None)}
    trend = {(r["route"], r["Month"]): (r["n_flights"], r["on_time_pct"]) for r in route_reliability_trend(clean, 3).collect()}
    assert trend == {("X-Y", 1): (2, 50.0), ("X-Y", 2): (1, 100.0)}
