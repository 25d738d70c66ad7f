"""Why delays change: contributions to the change between two periods, and airports' disrupted days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylens import schemas as S
from delaylens.operators.drift import align_months
from delaylens.operators.prepare import filter_year
from delaylens.plans.common import BASELINE_YEAR, CURRENT_YEAR, clean_flights, with_clean
from delaylens.sources.landed import with_declared_types
from delaylens.sources.tables import read_flights

CHANGE_DIMENSIONS = [S.CARRIER, "Origin", "Dest", "time_of_day", "distance_group"]
# Departures later than this count as disrupted, as cancelled and diverted ones do.
BAD_DELAY_MINUTES = 60
USUAL_DAYS = 28


def change_drivers(baseline: DataFrame, current: DataFrame, dimensions: list[str]) -> DataFrame:
    """How much each value of each dimension adds to the change of the mean delay.

    ``mix_effect`` comes from the value's share of flights, ``rate_effect`` from its own mean delay.  Over all values of a
    dimension they add up to the change.  A null value counts as a value.  If a side is empty there are no rows.
    """
    def stacked(df: DataFrame, now: bool) -> DataFrame:
        values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
        return df.select(F.lit(now).alias("now"), F.col(S.DELAY).alias("delay"), F.inline(values))

    now = F.col("now")
    per_value = stacked(baseline, False).union(stacked(current, True)).groupBy("dimension", "value").agg(
        F.count_if(~now).alias("n_baseline"), F.count_if(now).alias("n_current"),
        F.avg(F.when(~now, F.col("delay"))).alias("avg_baseline"), F.avg(F.when(now, F.col("delay"))).alias("avg_current"))
    # The window runs over one row for each value, not over flights.
    whole = Window.partitionBy("dimension")
    all_baseline, all_current = F.sum("n_baseline").over(whole), F.sum("n_current").over(whole)
    mean = F.sum(F.coalesce(F.col("avg_baseline") * F.col("n_baseline"), F.lit(0.0))).over(whole) / all_baseline
    shares = per_value.withColumns({"all_b": all_baseline, "all_c": all_current}).where("all_b > 0 and all_c > 0") \
        .withColumn("mean", mean)
    share_b, share_c = F.col("n_baseline") / F.col("all_b"), F.col("n_current") / F.col("all_c")
    before = F.coalesce("avg_baseline", "mean")
    return shares.select("dimension", "value", "n_baseline", "n_current", "avg_baseline", "avg_current",
                         ((share_c - share_b) * (before - F.col("mean"))).alias("mix_effect"),
                         F.when(F.col("n_current") > 0, share_c * (F.col("avg_current") - before)).otherwise(0.0).alias("rate_effect"))


def delay_change_drivers(spark: SparkSession, data_dir: str, baseline_year: int = BASELINE_YEAR,
                         current_year: int = CURRENT_YEAR) -> DataFrame:
    """What makes the current year more or less delayed than the same months of the baseline year."""
    clean = clean_flights(spark, data_dir)
    current = filter_year(clean, current_year)
    return change_drivers(align_months(filter_year(clean, baseline_year), current), current, CHANGE_DIMENSIONS)


def disruption_days(flights: DataFrame) -> DataFrame:
    """Each airport's share of disrupted departures by day, beside that of the preceding four weeks taken together.

    Days without flights count among the four weeks; ``usual_share`` is null where these hold no flight.
    """
    disrupted = (F.col("Cancelled") == 1) | (F.col("Diverted") == 1) | (F.col(S.DELAY) > BAD_DELAY_MINUTES)
    days = flights.groupBy("Origin", F.to_date("FlightDate").alias("day")).agg(
        F.count("*").alias("n_flights"), F.count_if(disrupted).alias("n_disrupted"))
    # One row for each airport and day; a busy airport has no more of them than others.
    before = Window.partitionBy("Origin").orderBy(F.datediff("day", F.lit("1970-01-01"))).rangeBetween(-USUAL_DAYS, -1)
    return days.select("Origin", "day", "n_flights", "n_disrupted", (F.col("n_disrupted") / F.col("n_flights")).alias("disrupted_share"),
                       F.when(F.col("day").isNotNull(), F.sum("n_disrupted").over(before) / F.sum("n_flights").over(before)).alias("usual_share"))


def airport_disruption_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return disruption_days(with_declared_types(read_flights(spark, data_dir)))


# DuckDB reference SQL.
DELAY_CHANGE_DRIVERS_SQL = with_clean(f""", cur AS (SELECT * FROM clean WHERE Year = {CURRENT_YEAR}),
base AS (SELECT * FROM clean WHERE Year = {BASELINE_YEAR} AND Month IN (SELECT Month FROM cur)),
sides AS (SELECT 0 AS now, * FROM base UNION ALL SELECT 1, * FROM cur),
vals AS (""" + " UNION ALL ".join(f"SELECT '{d}' AS dimension, {d} AS value, now, DepDelayMinutes AS delay FROM sides" for d in CHANGE_DIMENSIONS) + """),
totals AS (SELECT COUNT(*) FILTER (now = 0) AS b, COUNT(*) FILTER (now = 1) AS c, AVG(DepDelayMinutes) FILTER (now = 0) AS m FROM sides),
per AS (SELECT dimension, value, COUNT(*) FILTER (now = 0) AS n_baseline, COUNT(*) FILTER (now = 1) AS n_current,
        AVG(delay) FILTER (now = 0) AS avg_baseline, AVG(delay) FILTER (now = 1) AS avg_current FROM vals GROUP BY 1, 2)
SELECT per.*, (n_current / c - n_baseline / b) * (COALESCE(avg_baseline, m) - m) AS mix_effect,
       COALESCE(n_current / c * (avg_current - COALESCE(avg_baseline, m)), 0) AS rate_effect
FROM per, totals WHERE b > 0 AND c > 0""")

AIRPORT_DISRUPTION_DAYS_SQL = """
WITH days AS (SELECT Origin, CAST(FlightDate AS DATE) AS day, COUNT(*) AS n_flights,
              COUNT(*) FILTER (Cancelled = 1 OR Diverted = 1 OR DepDelayMinutes > 60) AS n_disrupted FROM flights GROUP BY 1, 2)
SELECT d.Origin, d.day, d.n_flights, d.n_disrupted, d.n_disrupted / d.n_flights AS disrupted_share,
       (SELECT SUM(p.n_disrupted) / SUM(p.n_flights) FROM days p
        WHERE p.Origin = d.Origin AND p.day BETWEEN d.day - 28 AND d.day - 1) AS usual_share
FROM days d"""
