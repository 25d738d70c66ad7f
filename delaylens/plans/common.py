"""Inputs shared by the jobs: clean flights and the baseline and current periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaylens.operators.prepare import filter_year, prepare_flights
from delaylens.sources.tables import read_flights

# The analytics, training and baseline year, and the current year compared with it.
BASELINE_YEAR = 2024
CURRENT_YEAR = 2025


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_flights(read_flights(spark, data_dir))


def clean_year(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return filter_year(clean_flights(spark, data_dir), year)


# DuckDB reference form of the clean flight table, used by the reference SQL of the jobs.
CLEAN_FLIGHTS_SQL = """
SELECT Year, Month, DayofMonth, DayOfWeek,
       TRY_CAST(FlightDate AS DATE) AS FlightDate,
       Marketing_Airline_Network, Origin, OriginCityName, Dest, DestCityName,
       CRSDepTime, CRSArrTime, Distance, CRSElapsedTime,
       COALESCE(CarrierDelay, 0.0) AS CarrierDelay,
       COALESCE(WeatherDelay, 0.0) AS WeatherDelay,
       COALESCE(NASDelay, 0.0) AS NASDelay,
       COALESCE(SecurityDelay, 0.0) AS SecurityDelay,
       COALESCE(LateAircraftDelay, 0.0) AS LateAircraftDelay,
       DepDelayMinutes,
       CAST(LEAST(GREATEST(FLOOR(COALESCE(CRSDepTime, 0) / 100), 0), 23) AS INTEGER) AS dep_hour,
       CASE WHEN dep_hour BETWEEN 5 AND 11 THEN 'morning'
            WHEN dep_hour BETWEEN 12 AND 16 THEN 'afternoon'
            WHEN dep_hour BETWEEN 17 AND 20 THEN 'evening' ELSE 'night' END AS time_of_day,
       CAST(CASE WHEN DayOfWeek IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CASE WHEN Month IN (12, 1, 2) THEN 'winter' WHEN Month IN (3, 4, 5) THEN 'spring'
            WHEN Month IN (6, 7, 8) THEN 'summer' WHEN Month IN (9, 10, 11) THEN 'fall' END AS season,
       Origin || '-' || Dest AS route,
       CASE WHEN Distance IS NULL OR Distance <= 0 THEN NULL
            WHEN Distance <= 500 THEN 'short' WHEN Distance <= 1000 THEN 'medium'
            WHEN Distance <= 2000 THEN 'long' ELSE 'very_long' END AS distance_group
FROM flights
WHERE Cancelled = 0 AND Diverted = 0 AND DepDelayMinutes IS NOT NULL
"""


def with_clean(body: str, year: int | None = None) -> str:
    """Reference SQL over ``clean`` (all clean flights) or ``yr`` (one year of them)."""
    year_cte = f", yr AS (SELECT * FROM clean WHERE Year = {int(year)})" if year is not None else ""
    return f"WITH clean AS ({CLEAN_FLIGHTS_SQL}){year_cte}\n{body}"
