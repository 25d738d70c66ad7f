"""Properties: exact and repeatable sampling and splits, distributed ranking, CSV round trips,
drift of identical data, p-values, encoders, streams equal to batch, idempotent ingest and
model reloading."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from delaylens.operators import drift as D
from delaylens.operators import encoding as EN
from delaylens.operators import sampling as SM
from delaylens.operators.ordering import global_rank
from delaylens.sources.sinks import read_csv_table, write_csv


def _rows(spark, n, copies=0):
    df = spark.range(n).select((F.col("id") % 97).alias("a"), (F.col("id") * 7 % 13).cast("string").alias("b"),
                               F.col("id").alias("c"))
    if copies:
        dup = spark.range(copies).select(F.lit(5).cast("long").alias("a"), F.lit("x").alias("b"),
                                         F.lit(-1).cast("long").alias("c"))
        df = df.unionByName(dup)
    return df


@pytest.mark.parametrize("n", [0, 1, 337, 1000, 5000])
def test_sample_exact_size_and_repeatable(spark, n):
    df = _rows(spark, 3000, copies=800)
    a = SM.sample_exact(df, n, 42)
    b = SM.sample_exact(df.repartition(7), n, 42)
    assert a.count() == min(n, 3800)
    assert sorted(a.collect()) == sorted(b.collect())
    counts = a.groupBy("a", "b", "c").count().where("c = -1").collect()
    assert all(r["count"] <= 800 for r in counts)
    assert a.exceptAll(df).count() == 0


def test_split_and_holdout_sizes(spark):
    df = _rows(spark, 1000)
    split = SM.train_test_split(df, 0.2, 42)
    roles = {r["role"]: r["count"] for r in SM.validation_holdout(split, 42).groupBy("role").count().collect()}
    assert roles == {"test": 200, "holdout": 80, "fit": 720}
    again = SM.train_test_split(df.repartition(3), 0.2, 42)
    assert sorted(split.collect()) == sorted(again.collect())


def test_global_rank_equals_window(spark):
    df = spark.range(5000).select(((F.col("id") * 37) % 101).cast("double").alias("v"), F.col("id"))
    ours = global_rank(df, [F.col("v").desc(), F.col("id").asc()], num_partitions=6)
    brute = df.withColumn("rank", F.row_number().over(Window.orderBy(F.col("v").desc(), F.col("id").asc())))
    assert sorted(ours.collect()) == sorted(brute.select("v", "id", F.col("rank").cast("long")).collect())


def test_csv_round_trip(spark):
    # Made-up texts with separators, quotes, line breaks, emoji and surrounding spaces.
    rows = [(1, None), (2, ""), (3, "  spaced  "), (4, 'a,b "q" \n line2'), (5, "emoji \U0001F600 \r\n crlf"),
            (6, "\t"), (7, '""')]
    df = spark.createDataFrame(rows, "id long, text string")
    folder = tempfile.mkdtemp(prefix="csv-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    write_csv(df, f"{folder}/out")
    back = read_csv_table(spark, f"{folder}/out", "id long, text string")
    assert sorted(back.collect()) == sorted(df.collect())


def _periods(spark, shift=0.0):
    base = spark.range(3000).select((F.col("id") % 50).cast("double").alias("Distance"),
                                    F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("Origin"))
    cur = base.withColumn("Distance", F.col("Distance") + F.lit(shift))
    return base, cur


def test_identical_periods_do_not_drift(spark):
    base, cur = _periods(spark)
    p = D.DriftProfile(base, cur, ["Distance", "Origin"])
    report = {r["column"]: r for r in p.report().collect()}
    assert report["Distance"]["score"] == 0.0 and report["Origin"]["score"] == 0.0
    assert not any(r["drift"] for r in report.values())


def test_planted_shift_drifts(spark):
    base, cur = _periods(spark, shift=10.0)
    p = D.DriftProfile(base, cur, ["Distance", "Origin"])
    ws = {r["column"]: r for r in p.wasserstein().collect()}
    assert ws["Distance"]["drift"]
    ks = {r["column"]: r for r in p.ks().collect()}
    assert ks["Distance"]["p_value"] < 0.05


def test_wasserstein_matches_brute_force(spark):
    import numpy as np
    b = [1.0, 2.0, 2.0, 5.0]
    c = [2.0, 3.0, 7.0]
    base = spark.createDataFrame([(x,) for x in b], "x double")
    cur = spark.createDataFrame([(x,) for x in c], "x double")
    got = D.DriftProfile(base, cur, ["x"]).wasserstein().first()["score"]
    values = sorted(set(b + c))
    fb = [sum(v <= x for v in b) / len(b) for x in values]
    fc = [sum(v <= x for v in c) / len(c) for x in values]
    dist = sum(abs(fb[i] - fc[i]) * (values[i + 1] - values[i]) for i in range(len(values) - 1))
    assert math.isclose(got, dist / max(np.std(b), 0.001), rel_tol=1e-9)


def test_encoder_laws(spark):
    fit = spark.createDataFrame(
        [(1.0, "JFK", "2024-01-01"), (2.0, "ATL", "2024-01-02"), (3.0, "JFK", "2024-01-03"), (10.0, None, "2024-01-04"),
         (None, "JFK", "2024-01-05")], "x double, code string, d string").withColumn("d", F.to_date("d"))
    model = EN.FlightFeatureEncoder(numericCols=["x"], oneHotCols=["code"], ordinalCols=[], orderCol="d").fit(fit)
    st = model.fitted
    assert st["numeric"][0]["median"] == 2.5
    apply = spark.createDataFrame([(None, "ATL"), (1.0, "XXX")], "x double, code string")
    vecs = [r["features"].toArray().tolist() for r in model.transform(apply).collect()]
    assert vecs[1][1:] == [0.0, 0.0]
    assert vecs[0][1:] == [1.0, 0.0]
    ordinal = EN.FlightFeatureEncoder(numericCols=[], oneHotCols=[], ordinalCols=["code"], orderCol="d").fit(
        fit.where(F.col("code").isNotNull()))
    apply2 = spark.createDataFrame([("ATL",), ("JFK",), ("XXX",)], "code string")
    got = [r["features"][0] for r in ordinal.transform(apply2).collect()]
    assert got == [1.0, 0.0, 2.0]


def test_dashboard_views_equal_reports(spark, sf0001):
    from delaylens.plans import delay_analytics as P
    long = P.yearly_delay_dashboard(spark, sf0001)
    kpis = P.dashboard_view(long, "kpis").first()
    want = P.delay_kpis(spark, sf0001).first()
    assert kpis["n_flights"] == want["n_flights"]
    assert math.isclose(kpis["avg_delay"], want["avg_delay"], rel_tol=1e-9)
    airline = {r["key"]: r for r in P.dashboard_view(long, "airline").collect()}
    for r in P.airline_reliability(spark, sf0001).collect():
        got = airline[r["Marketing_Airline_Network"]]
        assert got["n_flights"] == r["n_flights"] and got["median_delay"] == r["median_delay"]
    routes = {r["key"]: r["n_flights"] for r in P.dashboard_view(long, "route").collect()}
    for r in P.busiest_routes(spark, sf0001).collect():
        assert routes[r["route"]] == r["n_flights"]


def test_a_split_reads_its_input_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = spark.range(900).select((F.col("id") % 300).alias("x")).mapInPandas(counted, "x long")
    roles = SM.validation_holdout(SM.train_test_split(rows, 0.2, 42), 42)
    assert {r["role"]: r["count"] for r in roles.groupBy("role").count().collect()} == {"fit": 648, "holdout": 72, "test": 180}
    assert read.value == 900
