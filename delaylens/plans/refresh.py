"""The monthly chain: ingest, clean, split periods, validate, check drift, retrain, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.operators import drift as D
from delaylens.operators import quality as Q
from delaylens.operators import regression as RG
from delaylens.operators.prepare import filter_year, prepare_flights
from delaylens.plans.common import BASELINE_YEAR, CURRENT_YEAR
from delaylens.plans.delay_model import model_home, publish_model
from delaylens.plans.ingest import INGEST_MONTHS
from delaylens.session import new_run_dir
from delaylens.sources import ingest as IN
from delaylens.sources.tables import read_flights


def monthly_model_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          params: RG.BoosterParams = RG.BoosterParams(), landed: DataFrame | None = None) -> DataFrame:
    """Run every stage in order and return one status row per stage.

    Validation and drift findings are recorded but, as in the monthly schedule, never stop
    the retraining.  Each stage reads the previous stage's written output, so a failed run can
    be resumed from the last stored table.
    """
    out_dir = out_dir or new_run_dir(spark, "monthly-refresh")
    steps: list[tuple[str, str, str]] = []
    landed = landed if landed is not None else read_flights(spark, data_dir)
    table = f"{out_dir}/flights"
    added = IN.incremental_append(spark, landed, table, INGEST_MONTHS)
    audit = IN.ingest_audit(spark.read.parquet(table)).first()
    steps.append(("ingest", "ok", f"{added} months appended; {audit['n_rows']} rows in {audit['n_months']} months"))

    clean = prepare_flights(spark.read.parquet(table))
    clean.write.mode("overwrite").partitionBy("Year", "Month").parquet(f"{out_dir}/clean")
    stored = spark.read.parquet(f"{out_dir}/clean")
    counts = {r["Year"]: r["n"] for r in stored.groupBy("Year").agg(F.count(F.lit(1)).alias("n")).collect()}
    steps.append(("clean_and_split", "ok", f"rows per year {dict(sorted(counts.items()))}"))

    results = Q.validate_suite(stored)
    results.write.mode("overwrite").parquet(f"{out_dir}/validation")
    summary = Q.validation_summary(spark.read.parquet(f"{out_dir}/validation")).first()
    steps.append(("validate", "passed" if summary["success"] else "failed",
                  f"{summary['successful']} of {summary['evaluated']} rules passed"))

    current = filter_year(stored, CURRENT_YEAR)
    baseline = D.align_months(filter_year(stored, BASELINE_YEAR), current)
    profile = D.DriftProfile(baseline, current)
    report = profile.report()
    report.write.mode("overwrite").parquet(f"{out_dir}/drift_report")
    verdict = D.dataset_drift(spark.read.parquet(f"{out_dir}/drift_report")).first()
    profile.unpersist()
    steps.append(("drift", "drift" if verdict["dataset_drift"] else "no_drift",
                  f"{verdict['n_drifted']} of {verdict['n_columns']} columns drifted"))
    current.write.mode("overwrite").parquet(f"{out_dir}/next_baseline")

    # Where the scoring jobs look for the model of these tables.
    home = model_home(spark, data_dir, params)
    version = publish_model(spark, filter_year(stored, BASELINE_YEAR), home, params, BASELINE_YEAR)
    meta = spark.read.parquet(f"{version}/metadata").first()
    steps.append(("train_and_publish", "ok",
                  f"best round {meta['best_iteration']}; test MAE {meta['test_mae']:.3f}; "
                  f"{meta['n_features']} features"))
    return spark.createDataFrame(steps, "step string, status string, detail string")
