"""Ingest jobs: landed flights into a month-partitioned table, audits and period outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.plans.common import BASELINE_YEAR, CURRENT_YEAR, clean_flights, with_clean
from delaylens.session import new_run_dir
from delaylens.sources import ingest as IN
from delaylens.sources.file_ledger import load_new_files, read_loaded
from delaylens.sources.landed import typed_scan
from delaylens.sources.tables import read_flights, table_path

# Months the monthly job loads: January 2024 to January 2025.
INGEST_MONTHS = IN.month_range((2024, 1), (2025, 1))
# Months compared with the held table by the gap report.
GAP_REPORT_MONTHS = IN.month_range((2023, 11), (2025, 3))


def typed_flight_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed flights reduced to the 22 used columns with their declared types."""
    return typed_scan(read_flights(spark, data_dir))


def existing_flight_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return IN.existing_partitions(spark, table_path(data_dir, "flights"))


def missing_flight_months(spark: SparkSession, data_dir: str) -> DataFrame:
    requested = IN.requested_months(spark, GAP_REPORT_MONTHS)
    return IN.missing_partitions(requested, IN.existing_partitions(spark, table_path(data_dir, "flights")))


def flight_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return IN.ingest_audit(read_flights(spark, data_dir))


def ingest_flight_months(spark: SparkSession, data_dir: str, target: str | None = None,
                         landed: DataFrame | None = None) -> DataFrame:
    """Load the landed rows into a month-partitioned table (appending only requested months
    it lacks), print the audit and return rows per held month."""
    target = target or f"{new_run_dir(spark, 'ingest')}/flights"
    landed = landed if landed is not None else read_flights(spark, data_dir)
    added = IN.incremental_append(spark, landed, target, INGEST_MONTHS)
    audit = IN.ingest_audit(spark.read.parquet(target)).first()
    print(f"ingest: {added} months appended; "
          f"table holds {audit['n_rows']} rows in {audit['n_months']} months")
    return IN.held_months(spark, target)


def load_flight_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load the CSV files that arrived in a folder into a flight table, each once, and report what every file brought.

    Prints the rows and months that the table then holds; ``file_ledger.read_loaded`` reads them.
    """
    report = load_new_files(spark, folder, table)
    if report.where("n_rows > 0").limit(1).count():
        audit = IN.ingest_audit(read_loaded(spark, table)).first()
        print(f"landing: table holds {audit['n_rows']} rows in {audit['n_months']} months")
    return report


def split_flight_periods(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         baseline_year: int = BASELINE_YEAR, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Write all clean flights (partitioned by Year and Month), the baseline year and the current
    year, replacing earlier outputs; return the rows written to each.

    The year outputs are read back from the partitioned table, so cleaning runs once and each
    year output scans only its own partitions.
    """
    out_dir = out_dir or new_run_dir(spark, "periods")
    clean_flights(spark, data_dir).write.mode("overwrite").partitionBy("Year", "Month").parquet(f"{out_dir}/all")
    written = spark.read.parquet(f"{out_dir}/all")
    for name, year in (("baseline", baseline_year), ("current", current_year)):
        written.where(F.col("Year") == year).write.mode("overwrite").parquet(f"{out_dir}/{name}")
    parts = [spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("period"), "n_rows") for name in ("all", "baseline", "current")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# DuckDB reference SQL for the ingest reports, over a ``flights`` view.
TYPED_FLIGHT_SCAN_SQL = """
SELECT Year, Month, DayofMonth, DayOfWeek, TRY_CAST(FlightDate AS DATE) AS FlightDate, Marketing_Airline_Network,
       Origin, OriginCityName, Dest, DestCityName, CRSDepTime, CRSArrTime, Distance, CRSElapsedTime,
       CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay, DepDelayMinutes, Cancelled, Diverted
FROM flights"""

EXISTING_FLIGHT_MONTHS_SQL = """
SELECT DISTINCT Year, Month FROM flights WHERE Year IS NOT NULL AND Month IS NOT NULL"""

MISSING_FLIGHT_MONTHS_SQL = """
WITH req AS (SELECT CAST(year(d) AS INTEGER) AS Year, CAST(month(d) AS INTEGER) AS Month
             FROM range(DATE '2023-11-01', DATE '2025-04-01', INTERVAL 1 MONTH) t(d)),
held AS (SELECT DISTINCT Year, Month FROM flights)
SELECT r.Year, r.Month, h.Year IS NOT NULL AS held
FROM req r LEFT JOIN held h ON r.Year = h.Year AND r.Month = h.Month"""

FLIGHT_INGEST_AUDIT_SQL = """
SELECT COUNT(*) AS n_rows, COUNT(DISTINCT (Year, Month)) FILTER (WHERE Year IS NOT NULL AND Month IS NOT NULL)
       AS n_months
FROM flights"""

INGEST_FLIGHT_MONTHS_SQL = """
SELECT Year, Month, COUNT(*) AS n_rows FROM flights
WHERE (Year = 2024 AND Month BETWEEN 1 AND 12) OR (Year = 2025 AND Month = 1)
GROUP BY 1, 2"""

SPLIT_FLIGHT_PERIODS_SQL = with_clean("""
SELECT 'all' AS period, COUNT(*) AS n_rows FROM clean
UNION ALL SELECT 'baseline', COUNT(*) FROM clean WHERE Year = 2024
UNION ALL SELECT 'current', COUNT(*) FROM clean WHERE Year = 2025""")
