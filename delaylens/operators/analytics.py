"""Delay analytics over one year of clean flights.

Every report is a grouped aggregate with map-side partial aggregation, so a hot carrier or
hub airport costs one partial row per task, not a skewed shuffle.  Exact medians use Spark's
``median``, whose buffer holds one count per distinct delay value (delays are whole minutes),
so its memory is bounded by the number of distinct delays, not by rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from delaylens import schemas as S
from delaylens.functions import flight_fields as ff
from delaylens.operators.ordering import rank_small, top_k

def _delay() -> F.Column:
    return F.col(S.DELAY)


def _pct(cond) -> F.Column:
    return F.try_divide(F.count_if(cond) * F.lit(100.0), F.count(F.lit(1)))


def delay_kpis(clean: DataFrame) -> DataFrame:
    """Flights, mean delay, % with delay < 15 and % with delay > 60 (both strict)."""
    return clean.agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg(_delay()).alias("avg_delay"),
        _pct(_delay() < 15).alias("on_time_pct"),
        _pct(_delay() > 60).alias("major_delay_pct"),
    )


def airline_reliability(clean: DataFrame) -> DataFrame:
    """Per carrier: mean and median delay, flights and on-time %; ranked by mean ascending."""
    per = (clean.where(F.col(S.CARRIER).isNotNull())
           .groupBy(S.CARRIER)
           .agg(F.avg(_delay()).alias("avg_delay"),
                F.median(_delay()).cast("double").alias("median_delay"),
                F.count(F.lit(1)).alias("n_flights"),
                _pct(_delay() < 15).alias("on_time_pct")))
    return rank_small(per, [F.col("avg_delay").asc_nulls_last(), F.col(S.CARRIER).asc()])


def delay_by_hour(clean: DataFrame) -> DataFrame:
    return clean.groupBy("dep_hour").agg(F.avg(_delay()).alias("avg_delay"))


def delay_by_weekday(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("DayOfWeek").isNotNull())
            .groupBy("DayOfWeek").agg(F.avg(_delay()).alias("avg_delay"))
            .select("DayOfWeek", ff.weekday_name(F.col("DayOfWeek")).alias("weekday_name"), "avg_delay"))


def delay_by_month(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("Month").isNotNull())
            .groupBy("Month").agg(F.avg(_delay()).alias("avg_delay")))


def delay_by_season(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("season").isNotNull())
            .groupBy("season").agg(F.avg(_delay()).alias("avg_delay"))
            .select("season", ff.season_order(F.col("season")).alias("season_order"), "avg_delay"))


def delay_cause_totals(clean: DataFrame) -> DataFrame:
    """Minutes per cause (0 when all null), share of the five-cause total, rank by minutes.

    One global aggregate gives a single row; the five causes are then unpivoted, so the
    window for share and rank runs over five rows.
    """
    sums = clean.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in S.CAUSE_COLUMNS])
    stacked = sums.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("cause"), F.col(c).cast("double").alias("total_minutes"))
        for c in S.CAUSE_COLUMNS])))
    total = F.sum("total_minutes").over(Window.partitionBy(F.lit(0)))
    out = stacked.withColumn("share", F.try_divide(F.col("total_minutes"), F.when(total != 0, total)))
    return rank_small(out, [F.col("total_minutes").desc(), F.col("cause").asc()])


def airline_delay_causes(clean: DataFrame) -> DataFrame:
    """Delay minutes by cause per carrier and year, and each cause's share (null without delays)."""
    sums = clean.groupBy(S.CARRIER, "Year").agg(*[F.sum(F.coalesce(c, F.lit(0.0))).alias(c) for c in S.CAUSE_COLUMNS])
    total = sum((F.col(c) for c in S.CAUSE_COLUMNS[1:]), F.col(S.CAUSE_COLUMNS[0]))
    shares = {"CarrierDelay": "carrier_share", "WeatherDelay": "weather_share", "NASDelay": "nas_share",
              "SecurityDelay": "security_share", "LateAircraftDelay": "late_aircraft_share"}
    return sums.withColumn("total_minutes", total).select("*", *[
        F.when(F.col("total_minutes") != 0, F.col(c) / F.col("total_minutes")).alias(name) for c, name in shares.items()])


def route_reliability_trend(clean: DataFrame, min_flights: int = 500) -> DataFrame:
    """Monthly flights and on-time share of routes with at least ``min_flights`` flights in all.

    Months are aggregated first; the totals by route are taken from that small table.
    """
    monthly = (clean.where(F.col("route").isNotNull()).groupBy("route", "Year", "Month")
               .agg(F.count(F.lit(1)).alias("n_flights"), F.count_if(F.col(S.DELAY) < 15).alias("on_time")))
    in_all = F.sum("n_flights").over(Window.partitionBy("route"))
    return (monthly.withColumn("in_all", in_all).where(F.col("in_all") >= min_flights)
            .select("route", "Year", "Month", "n_flights", (F.col("on_time") * 100.0 / F.col("n_flights")).alias("on_time_pct")))


def busiest_routes(clean: DataFrame, k: int = 10) -> DataFrame:
    per = (clean.where(F.col("route").isNotNull())
           .groupBy("route").agg(F.count(F.lit(1)).alias("n_flights")))
    return top_k(per, [F.col("n_flights").desc(), F.col("route").asc()], k)


def worst_routes(clean: DataFrame, k: int = 10, min_flights: int = 500) -> DataFrame:
    per = (clean.where(F.col("route").isNotNull())
           .groupBy("route")
           .agg(F.count(F.lit(1)).alias("n_flights"), F.avg(_delay()).alias("avg_delay"))
           .where(F.col("n_flights") >= min_flights))
    return top_k(per, [F.col("avg_delay").desc(), F.col("route").asc()], k)


def approx_delay_quantiles(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per carrier: exact flight count and sketch-based median and 90th percentile.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so memory does not grow
    with rows; ``accuracy=1000`` bounds the rank error at 0.1%.
    """
    return (clean.where(F.col(S.CARRIER).isNotNull())
            .groupBy(S.CARRIER)
            .agg(F.count(F.lit(1)).alias("n_flights"),
                 F.percentile_approx(_delay(), [0.5, 0.9], accuracy).alias("_q"))
            .select(S.CARRIER, "n_flights",
                    F.col("_q")[0].cast("double").alias("p50_delay"),
                    F.col("_q")[1].cast("double").alias("p90_delay")))


# Views of the yearly dashboard and the key column each groups by (None: the whole year).
DASHBOARD_VIEWS = [("kpis", None), ("airline", S.CARRIER), ("hour", "dep_hour"), ("weekday", "DayOfWeek"),
                   ("month", "Month"), ("season", "season"), ("route", "route")]


def median_from_counts(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count) from a
    value-count table: one hash aggregate to ``(group, value, n)``, then a running count per
    group over its distinct values only."""
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*group_cols, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(*group_cols)
    run = w.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = counts.withColumn("_tot", F.sum("_n").over(w)).withColumn("_cum", F.sum("_n").over(run))
    lo = F.floor((F.col("_tot") - 1) / 2)
    hi = F.ceil((F.col("_tot") - 1) / 2)
    return c.groupBy(*group_cols).agg(
        ((F.min(F.when(F.col("_cum") > lo, F.col("_v"))) + F.min(F.when(F.col("_cum") > hi, F.col("_v")))) / 2)
        .cast("double").alias("median_delay"))


def yearly_dashboard(clean: DataFrame) -> DataFrame:
    """Every analytics view of one year from a single read, as one long table.

    The year's needed columns are read once and cached.  Each row is expanded into one
    ``(view, key)`` pair per view and all views are aggregated together with plain hash
    aggregation (partial aggregation before one shuffle): flights, mean delay, on-time and
    major-delay shares and the five cause totals.  Exact medians, for the whole year and per
    carrier, come from a value-count table of the same cached rows.  ``view`` names the
    grouping and ``key`` holds its value as text (null for the ``kpis`` row).
    """
    keys = [k for _, k in DASHBOARD_VIEWS if k]
    base = clean.select(*keys, S.DELAY, *S.CAUSE_COLUMNS).persist()
    pairs = [F.struct(F.lit(name).alias("view"),
                      (F.col(k).cast("string") if k else F.lit(None).cast("string")).alias("key"))
             for name, k in DASHBOARD_VIEWS]
    exploded = base.select(S.DELAY, *S.CAUSE_COLUMNS, F.inline(F.array(*pairs)))
    exploded = exploded.where((F.col("view") == "kpis") | F.col("key").isNotNull())
    main = exploded.groupBy("view", "key").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg(_delay()).alias("avg_delay"),
        _pct(_delay() < 15).alias("on_time_pct"),
        _pct(_delay() > 60).alias("major_delay_pct"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in S.CAUSE_COLUMNS],
    )
    med_pairs = F.array(F.struct(F.lit("kpis").alias("view"), F.lit(None).cast("string").alias("key")),
                        F.struct(F.lit("airline").alias("view"), F.col(S.CARRIER).cast("string").alias("key")))
    med_rows = base.select(S.DELAY, F.inline(med_pairs)).where((F.col("view") == "kpis") | F.col("key").isNotNull())
    med = median_from_counts(med_rows, ["view", "key"], S.DELAY)
    joined = main.join(med.withColumnRenamed("view", "_mv").withColumnRenamed("key", "_mk"),
                       (F.col("view") == F.col("_mv")) & F.col("key").eqNullSafe(F.col("_mk")), "left")
    return joined.select("view", "key", "n_flights", "avg_delay", "median_delay", "on_time_pct",
                         "major_delay_pct", *S.CAUSE_COLUMNS)
