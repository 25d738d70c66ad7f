"""Delay analytics jobs: one year of clean flights in, one report out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.operators import analytics as A
from delaylens.operators.prepare import available_years as _available_years
from delaylens.plans.common import BASELINE_YEAR, clean_flights, clean_year, with_clean


def delay_kpis(spark: SparkSession, data_dir: str, year: int = BASELINE_YEAR) -> DataFrame:
    """Flights, mean delay, on-time share and major-delay share of one year."""
    return A.delay_kpis(clean_year(spark, data_dir, year))


def airline_reliability(spark: SparkSession, data_dir: str, year: int = BASELINE_YEAR) -> DataFrame:
    """Carriers ranked by mean delay, with median delay, flights and on-time share."""
    return A.airline_reliability(clean_year(spark, data_dir, year))


def delay_by_hour(spark: SparkSession, data_dir: str, year: int = BASELINE_YEAR) -> DataFrame:
    return A.delay_by_hour(clean_year(spark, data_dir, year))


def delay_by_weekday(spark: SparkSession, data_dir: str, year: int = BASELINE_YEAR) -> DataFrame:
    return A.delay_by_weekday(clean_year(spark, data_dir, year))


def delay_by_month(spark: SparkSession, data_dir: str, year: int = BASELINE_YEAR) -> DataFrame:
    return A.delay_by_month(clean_year(spark, data_dir, year))


def delay_by_season(spark: SparkSession, data_dir: str, year: int = BASELINE_YEAR) -> DataFrame:
    return A.delay_by_season(clean_year(spark, data_dir, year))


def delay_cause_totals(spark: SparkSession, data_dir: str, year: int = BASELINE_YEAR) -> DataFrame:
    return A.delay_cause_totals(clean_year(spark, data_dir, year))


def busiest_routes(spark: SparkSession, data_dir: str, year: int = BASELINE_YEAR, k: int = 10) -> DataFrame:
    return A.busiest_routes(clean_year(spark, data_dir, year), k)


def worst_routes(spark: SparkSession, data_dir: str, year: int = BASELINE_YEAR, k: int = 10,
                 min_flights: int = 500) -> DataFrame:
    return A.worst_routes(clean_year(spark, data_dir, year), k, min_flights)


def airline_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whose delays are whose: minutes by cause per carrier and year."""
    return A.airline_delay_causes(clean_flights(spark, data_dir))


def route_reliability_trend(spark: SparkSession, data_dir: str, min_flights: int = 100) -> DataFrame:
    """How punctuality develops, month by month, on routes that are flown often enough."""
    return A.route_reliability_trend(clean_flights(spark, data_dir), min_flights)


def yearly_delay_dashboard(spark: SparkSession, data_dir: str, year: int = BASELINE_YEAR) -> DataFrame:
    """All dashboard views of one year from one scan (long format: view, key, measures)."""
    return A.yearly_dashboard(clean_year(spark, data_dir, year))


def approx_airline_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median and 90th-percentile delay per carrier over all years."""
    return A.approx_delay_quantiles(clean_flights(spark, data_dir))


def available_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return _available_years(clean_flights(spark, data_dir))


def prepare_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 26-column clean flight table."""
    return clean_flights(spark, data_dir)


def dashboard_view(long: DataFrame, view: str) -> DataFrame:
    """One view of ``yearly_dashboard``'s long table."""
    return long.where(F.col("view") == view).drop("view")


# DuckDB reference SQL for the reports above (baseline year), over a ``flights`` view.
PREPARE_FLIGHTS_SQL = with_clean("SELECT * FROM clean")

AVAILABLE_YEARS_SQL = with_clean(
    "SELECT Year, Year = MIN(Year) OVER () AS is_default FROM (SELECT DISTINCT Year FROM clean WHERE Year IS NOT NULL)")

DELAY_KPIS_SQL = with_clean("""
SELECT COUNT(*) AS n_flights, AVG(DepDelayMinutes) AS avg_delay,
       100.0 * COUNT(*) FILTER (WHERE DepDelayMinutes < 15) / NULLIF(COUNT(*), 0) AS on_time_pct,
       100.0 * COUNT(*) FILTER (WHERE DepDelayMinutes > 60) / NULLIF(COUNT(*), 0) AS major_delay_pct
FROM yr""", BASELINE_YEAR)

AIRLINE_RELIABILITY_SQL = with_clean("""
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY avg_delay, Marketing_Airline_Network) AS INTEGER) AS rank
FROM (SELECT Marketing_Airline_Network, AVG(DepDelayMinutes) AS avg_delay,
             CAST(MEDIAN(DepDelayMinutes) AS DOUBLE) AS median_delay, COUNT(*) AS n_flights,
             100.0 * COUNT(*) FILTER (WHERE DepDelayMinutes < 15) / COUNT(*) AS on_time_pct
      FROM yr WHERE Marketing_Airline_Network IS NOT NULL GROUP BY 1)""", BASELINE_YEAR)

DELAY_BY_HOUR_SQL = with_clean(
    "SELECT dep_hour, AVG(DepDelayMinutes) AS avg_delay FROM yr GROUP BY 1", BASELINE_YEAR)

DELAY_BY_WEEKDAY_SQL = with_clean("""
SELECT DayOfWeek,
       CASE DayOfWeek WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
            WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' WHEN 7 THEN 'Sunday' END
           AS weekday_name,
       AVG(DepDelayMinutes) AS avg_delay
FROM yr WHERE DayOfWeek IS NOT NULL GROUP BY 1""", BASELINE_YEAR)

DELAY_BY_MONTH_SQL = with_clean(
    "SELECT Month, AVG(DepDelayMinutes) AS avg_delay FROM yr WHERE Month IS NOT NULL GROUP BY 1", BASELINE_YEAR)

DELAY_BY_SEASON_SQL = with_clean("""
SELECT season, CAST(list_position(['winter', 'spring', 'summer', 'fall'], season) AS INTEGER) AS season_order,
       AVG(DepDelayMinutes) AS avg_delay
FROM yr WHERE season IS NOT NULL GROUP BY 1""", BASELINE_YEAR)

DELAY_CAUSE_TOTALS_SQL = with_clean("""
SELECT cause, total_minutes,
       total_minutes / NULLIF(SUM(total_minutes) OVER (), 0) AS share,
       CAST(ROW_NUMBER() OVER (ORDER BY total_minutes DESC, cause) AS INTEGER) AS rank
FROM (
  SELECT 'CarrierDelay' AS cause, COALESCE(SUM(CarrierDelay), 0.0) AS total_minutes FROM yr UNION ALL
  SELECT 'WeatherDelay', COALESCE(SUM(WeatherDelay), 0.0) FROM yr UNION ALL
  SELECT 'NASDelay', COALESCE(SUM(NASDelay), 0.0) FROM yr UNION ALL
  SELECT 'SecurityDelay', COALESCE(SUM(SecurityDelay), 0.0) FROM yr UNION ALL
  SELECT 'LateAircraftDelay', COALESCE(SUM(LateAircraftDelay), 0.0) FROM yr)""", BASELINE_YEAR)

BUSIEST_ROUTES_SQL = with_clean("""
SELECT route, n_flights, CAST(rn AS INTEGER) AS rank FROM (
  SELECT route, COUNT(*) AS n_flights, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, route) AS rn
  FROM yr WHERE route IS NOT NULL GROUP BY 1) WHERE rn <= 10""", BASELINE_YEAR)

WORST_ROUTES_SQL = with_clean("""
SELECT route, n_flights, avg_delay, CAST(ROW_NUMBER() OVER (ORDER BY avg_delay DESC, route) AS INTEGER) AS rank
FROM (SELECT route, COUNT(*) AS n_flights, AVG(DepDelayMinutes) AS avg_delay
      FROM yr WHERE route IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 500)
ORDER BY avg_delay DESC, route LIMIT 10""", BASELINE_YEAR)

AIRLINE_DELAY_CAUSES_SQL = with_clean("""
SELECT *, CarrierDelay / NULLIF(total_minutes, 0) AS carrier_share, WeatherDelay / NULLIF(total_minutes, 0) AS weather_share,
       NASDelay / NULLIF(total_minutes, 0) AS nas_share, SecurityDelay / NULLIF(total_minutes, 0) AS security_share,
       LateAircraftDelay / NULLIF(total_minutes, 0) AS late_aircraft_share
FROM (SELECT *, CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay AS total_minutes
      FROM (SELECT Marketing_Airline_Network, Year, SUM(CarrierDelay) AS CarrierDelay, SUM(WeatherDelay) AS WeatherDelay,
                   SUM(NASDelay) AS NASDelay, SUM(SecurityDelay) AS SecurityDelay, SUM(LateAircraftDelay) AS LateAircraftDelay
            FROM clean GROUP BY 1, 2))""")

ROUTE_RELIABILITY_TREND_SQL = with_clean("""
SELECT route, Year, Month, COUNT(*) AS n_flights,
       100.0 * COUNT(*) FILTER (WHERE DepDelayMinutes < 15) / COUNT(*) AS on_time_pct
FROM clean WHERE route IN (SELECT route FROM clean GROUP BY 1 HAVING COUNT(*) >= 100) GROUP BY 1, 2, 3""")
