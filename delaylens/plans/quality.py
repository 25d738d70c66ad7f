"""Data-quality job: the 20-rule suite over clean flights, stored and summarised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.operators import quality as Q
from delaylens.plans.common import clean_flights, with_clean
from delaylens.session import new_run_dir


def validate_flight_suite(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          strict: bool = False) -> DataFrame:
    """Run the suite in one scan, store one result row per rule and return the stored rows.

    Failed rules are reported, not raised, unless ``strict`` is set.
    """
    out_dir = out_dir or new_run_dir(spark, "validation")
    results = Q.validate_suite(clean_flights(spark, data_dir))
    results.write.mode("overwrite").parquet(f"{out_dir}/results")
    stored = spark.read.parquet(f"{out_dir}/results")
    if strict:
        failed = stored.where("NOT success").count()
        if failed:
            raise ValueError(f"{failed} data-quality rules failed")
    return stored


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.validation_summary(validate_flight_suite(spark, data_dir))


def quarantine_flights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep bad rows out of training: store clean flights by whether they pass every row rule, and return those that do not.

    ``verdict=accepted`` and ``verdict=quarantined`` under ``out_dir`` hold them; ``broken_rules`` names what is wrong.  Rows are
    judged once and stored as ``judged``; written by verdict at once, all of them would have to be sorted first.
    """
    out_dir = out_dir or new_run_dir(spark, "flight-quarantine")
    judged = clean_flights(spark, data_dir).withColumn("broken_rules", Q.broken_rules())
    judged.write.mode("overwrite").parquet(f"{out_dir}/judged")
    judged = spark.read.schema(judged.schema).parquet(f"{out_dir}/judged")
    accepted = F.col("broken_rules") == ""
    for verdict, rows in (("accepted", judged.where(accepted)), ("quarantined", judged.where(~accepted))):
        rows.write.mode("overwrite").parquet(f"{out_dir}/flights/verdict={verdict}")
    return spark.read.schema(judged.schema).parquet(f"{out_dir}/flights/verdict=quarantined")


# DuckDB reference SQL over a ``flights`` view; the conditions are numbered as in the suite.
QUARANTINE_FLIGHTS_SQL = with_clean("""
SELECT * FROM (SELECT *, concat_ws(',',
  CASE WHEN DepDelayMinutes IS NULL THEN '3' END, CASE WHEN Origin IS NULL THEN '4' END, CASE WHEN Dest IS NULL THEN '5' END,
  CASE WHEN Marketing_Airline_Network IS NULL THEN '6' END, CASE WHEN FlightDate IS NULL THEN '7' END,
  CASE WHEN DepDelayMinutes NOT BETWEEN 0 AND 3500 THEN '8' END, CASE WHEN Distance NOT BETWEEN 10 AND 6000 THEN '9' END,
  CASE WHEN dep_hour NOT BETWEEN 0 AND 23 THEN '10' END, CASE WHEN DayOfWeek NOT BETWEEN 1 AND 7 THEN '11' END,
  CASE WHEN Month NOT BETWEEN 1 AND 12 THEN '12' END, CASE WHEN Year NOT BETWEEN 2018 AND 2030 THEN '13' END,
  CASE WHEN length(Origin) <> 3 THEN '18' END, CASE WHEN length(Dest) <> 3 THEN '19' END,
  CASE WHEN length(Marketing_Airline_Network) NOT BETWEEN 2 AND 3 THEN '20' END) AS broken_rules FROM clean)
WHERE broken_rules <> ''""")
