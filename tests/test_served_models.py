"""Jobs around the served delay model: its log, its drift, and what another carrier or model would change."""

import os
from datetime import date, datetime, timedelta
from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaylens import schemas as S
from delaylens.operators.monitoring import daily_output_drift
from delaylens.plans import delay_model, monitoring, quality
from delaylens.session import new_run_dir
from delaylens.sources import model_store
from delaylens.streaming import jobs as J


def _log(spark, rows):
    return spark.createDataFrame([(t, m, p, f, None) for t, m, p, f in rows], S.PREDICTION_LOG_SCHEMA)


def _exact_distance(a, b):
    at = np.unique(np.concatenate([a, b]))
    share = lambda x: np.searchsorted(np.sort(x), at, side="right") / len(x)
    return float((np.abs(share(a) - share(b))[:-1] * np.diff(at)).sum() / max(a.std(), 0.001))


def test_output_drift_is_near_the_exact_distance(spark):
    rng = np.random.default_rng(5)
    start = datetime(2025, 1, 30, 23)
    by_day = {d: rng.gamma(2, 8 + d % 5, 40 + d).round(2) for d in (0, 3, 6, 7, 8, 20)}
    by_day[8][0] = 5000.0
    # Made-up records; other models and texts that are no numbers do not count.
    rows = [(start + timedelta(days=d), S.DELAY_MODEL_TYPE, str(v), "{}") for d, values in by_day.items() for v in values]
    rows += [(start, S.DELAY_MODEL_TYPE, "soon", "{}"), (start - timedelta(days=9), "other", "1", "{}"), (None, S.DELAY_MODEL_TYPE, "3", "{}")]
    got = {r["day"]: r for r in daily_output_drift(_log(spark, rows)).collect()}
    baseline = np.concatenate([by_day[d] for d in (0, 3, 6)])
    assert sorted(got) == [date(2025, 1, 30) + timedelta(days=d) for d in (7, 8, 20)]
    for d in (7, 8, 20):
        row = got[date(2025, 1, 30) + timedelta(days=d)]
        assert row["n_predictions"] == len(by_day[d]) and row["drift"] == (row["score"] >= 0.1)
        assert row["score"] == pytest.approx(_exact_distance(baseline, by_day[d]), abs=0.0051)
    assert daily_output_drift(_log(spark, [])).count() == 0


def test_output_drift_of_the_whole_log(spark, sf0001):
    rows = monitoring.served_prediction_drift(spark, sf0001)
    assert rows.count() > 0 and rows.where("score IS NULL OR n_predictions = 0").count() == 0


def test_archive_takes_each_record_once_across_restarts(spark, tmp_path):
    when = datetime(2025, 3, 1, 8)
    good = '{"Month": 3.0, "Distance": 12, "dep_hour": "8", "Origin": "ABC", "Dest": 7, "is_weekend": 0.5, "season": null}'
    # Made-up records of a log that grows between runs.
    batches = [[(when, S.DELAY_MODEL_TYPE, "12.50", good), (when, "other", "1", good)],
               [(when, S.DELAY_MODEL_TYPE, "12.50", good), (when, S.DELAY_MODEL_TYPE, "late", good), (None, S.DELAY_MODEL_TYPE, "1", "{}")],
               [(when, S.DELAY_MODEL_TYPE, "7", "[1]"), (when, S.DELAY_MODEL_TYPE, None, None)]]
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    for batch in batches:
        _log(spark, batch).coalesce(1).write.mode("append").parquet(log)
        J.archive_query(J.file_stream(spark, log), out, f"{out}-progress").awaitTermination()
    rows = J.read_archive(spark, out).orderBy(F.col("timestamp").asc_nulls_last()).collect()
    assert [r["predicted_delay"] for r in rows] == [12.5, 12.5, 1.0] and rows[2]["day"] is None
    first = rows[0].asDict()
    assert (first["Month"], first["Distance"], first["Origin"], first["day"]) == (3, 12.0, "ABC", date(2025, 3, 1))
    assert all(first[c] is None for c in ("dep_hour", "Dest", "is_weekend", "season", "DayOfWeek"))
    aside = spark.read.parquet(f"{out}/quarantine")
    assert aside.count() == 3 and aside.where("reason IS NULL").count() == 0


def test_quarantine_and_accepted_flights_are_all_flights(spark, odd_dir, tmp_path):
    bad = quality.quarantine_flights(spark, odd_dir, str(tmp_path))
    kept = spark.read.parquet(f"{tmp_path}/flights").where("verdict = 'accepted'")
    suite = {r["rule_id"]: r for r in quality.validate_flight_suite(spark, odd_dir).collect()}
    assert kept.count() + bad.count() == suite[1]["element_count"] and kept.where("broken_rules <> ''").count() == 0
    listed = {int(r[0]): r[1] for r in bad.select(F.explode(F.split("broken_rules", ",")).alias("rule")).groupBy("rule").count().collect()}
    assert listed == {i: r["unexpected_count"] for i, r in suite.items() if i > 2 and r["unexpected_count"]}


class CarrierModel:
    """Predicts the distance plus the place of the carrier's first letter."""

    def __init__(self, step: float = 1.0):
        self.step = step

    def transform(self, df):
        letter = F.coalesce(F.ascii(S.CARRIER), F.lit(0))
        return df.withColumns({"prediction": F.coalesce("Distance", F.lit(0)) * 0.01 + letter * self.step, "features": F.lit(0)})


def test_alternative_airlines_match_a_plain_search(spark, sf0001, monkeypatch):
    monkeypatch.setattr(delay_model, "load_model", lambda *_: (CarrierModel(), {}))
    got = {r["request_id"]: r for r in delay_model.suggest_alternative_airlines(spark, sf0001, "unused").collect()}
    flown = {}
    for r in delay_model.clean_flights(spark, sf0001).select("Origin", "Dest", S.CARRIER).distinct().collect():
        flown.setdefault(r[:2], set()).add(r[2])
    requests = delay_model.RQ.admitted(spark.read.parquet(os.path.join(sf0001, "delay_requests.parquet"))).collect()
    assert len(got) == len(requests) and any(r["n_alternatives"] for r in got.values())
    for r in requests:
        others = sorted((ord(c[0]), c) for c in flown.get((r["origin"], r["dest"]), ()) if c and c != r["airline"])
        row = got[r["request_id"]]
        assert row["n_alternatives"] == len(others) and row["alternative_airline"] == (others[0][1] if others else None)
        assert row["predicted_delay"] == pytest.approx(r["distance"] * 0.01 + (ord(r["airline"][0]) if r["airline"] else 0))


def test_replayed_requests_are_compared_by_carrier(spark):
    rows = spark.createDataFrame([("A", 100.0), ("A", 300.0), (None, 0.0)], f"{S.CARRIER} string, Distance double")
    got = {r[S.CARRIER]: r for r in delay_model.compare_on_requests(rows, CarrierModel(0.0), CarrierModel(0.1)).collect()}
    # 1 and 3 minutes become 7.5 and 9.5; both change from on time to minor.
    assert tuple(got["A"])[1:] == (2, 2.0, 8.5, 6.5, 2) and tuple(got[None])[1:] == (1, 0.0, 0.0, 0.0, 0)


def test_missing_models_are_trained_side_by_side(spark, sf0001, monkeypatch):
    together = Barrier(2)

    def train(year):
        # Breaks if the other model is not being trained at the same time.
        together.wait(60)
        return str(year)

    monkeypatch.setattr(delay_model, "published_model", lambda *_, year=2024: train(year))
    monkeypatch.setattr(delay_model, "_trained_version", lambda *given: train(given[-1]))
    monkeypatch.setattr(delay_model, "load_model", lambda _, home: (CarrierModel(float(home)), {"train_year": int(home), "n_train": 1}))
    replayed = delay_model.replay_served_requests(spark, sf0001).where(f"{S.CARRIER} IS NOT NULL").first()
    assert replayed["avg_refreshed"] > replayed["avg_served"]
    homes = []
    monkeypatch.setattr(delay_model, "new_run_dir", lambda *given: homes.append(new_run_dir(*given)) or homes[-1])
    assert {r["train_year"] for r in delay_model.serve_refreshed_model(spark, sf0001).collect()} == {2025}
    # The baseline year's model was served first.
    assert model_store.published_versions(spark, homes[0]) == {1: "2024", 2: "2025"}
