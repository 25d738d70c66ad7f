"""Cleaning landed flights into the 26-column clean table, and simple row filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from delaylens import schemas as S
from delaylens.functions import flight_fields as ff
from delaylens.sources.landed import with_declared_types


def _as_date(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(F.col(name))
    return F.try_to_date(F.col(name).cast("string"), "yyyy-MM-dd")


def drop_cancelled(df: DataFrame, enabled: bool = True) -> DataFrame:
    """Keep rows with ``Cancelled == 0``; a null flag is dropped too."""
    if not enabled or "Cancelled" not in df.columns:
        return df
    return df.where(F.col("Cancelled") == 0)


def drop_diverted(df: DataFrame, enabled: bool = True) -> DataFrame:
    if not enabled or "Diverted" not in df.columns:
        return df
    return df.where(F.col("Diverted") == 0)


def drop_missing_target(df: DataFrame, target: str = S.DELAY) -> DataFrame:
    if target not in df.columns:
        return df
    return df.where(F.col(target).isNotNull() & ~F.isnan(F.col(target)))


def fill_delay_causes(df: DataFrame) -> DataFrame:
    """Null (or NaN) cause minutes become 0."""
    cols = []
    for c in df.columns:
        if c in S.CAUSE_COLUMNS:
            cols.append(F.when(F.col(c).isNull() | F.isnan(F.col(c)), F.lit(0.0))
                        .otherwise(F.col(c)).cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def prepare_flights(df: DataFrame, drop_cancelled_rows: bool = True,
                    drop_diverted_rows: bool = True) -> DataFrame:
    """Clean landed flights into the 26-column table.

    Drops cancelled, diverted and target-less rows (a null flag drops the row), removes both
    flags and every other landed column, fills null cause minutes with 0 and derives
    ``dep_hour, time_of_day, is_weekend, season, route, distance_group``.  It is one filter and
    one projection, so Catalyst pushes the flag and year filters into the Parquet scan and
    reads only the columns used.  Steps whose input column is absent are skipped.  Columns landed as text are converted.
    """
    out = drop_cancelled(with_declared_types(df), drop_cancelled_rows)
    out = drop_diverted(out, drop_diverted_rows)
    out = drop_missing_target(out)
    present = set(out.columns)

    def typed(name: str) -> Column:
        if name not in present:
            return F.lit(None).cast(S.RAW_FLIGHT_TYPES[name]).alias(name)
        if name == "FlightDate":
            return _as_date(out, name).alias(name)
        if name in S.CAUSE_COLUMNS:
            c = F.col(name).cast("double")
            return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c).alias(name)
        dtype = S.RAW_FLIGHT_TYPES[name]
        if out.schema[name].dataType == dtype:
            return F.col(name)
        return F.col(name).try_cast(dtype).alias(name)

    base = [typed(c) for c in S.RAW_FLIGHT_COLUMNS if c not in ("Cancelled", "Diverted")]
    hour = ff.dep_hour(F.col("CRSDepTime"))
    derived = [
        hour.alias("dep_hour"),
        ff.time_of_day(hour).alias("time_of_day"),
        ff.is_weekend(F.col("DayOfWeek")).alias("is_weekend"),
        ff.season(F.col("Month")).alias("season"),
        ff.route(F.col("Origin"), F.col("Dest")).alias("route"),
        ff.distance_group(F.col("Distance")).alias("distance_group"),
    ]
    return out.select(*base, *derived)


def filter_year(df: DataFrame, year: int) -> DataFrame:
    return df.where(F.col("Year") == F.lit(year))


def available_years(clean: DataFrame) -> DataFrame:
    """Distinct years of clean rows; the smallest is the default pick.

    The window runs over the handful of distinct years, never over flight rows.
    """
    years = clean.where(F.col("Year").isNotNull()).select("Year").distinct()
    first = F.min("Year").over(Window.partitionBy(F.lit(0)))
    return years.select(F.col("Year").cast("int").alias("Year"),
                        (F.col("Year") == first).alias("is_default"))


def drift_columns(df: DataFrame) -> DataFrame:
    """Drop dates, calendar keys, labels and clock times before drift comparisons."""
    return df.drop(*[c for c in S.DRIFT_EXCLUDED if c in df.columns])


def select_features(df: DataFrame, target: str = S.DELAY) -> DataFrame:
    """The model inputs present in ``df`` and the target; a missing target is an error."""
    if target not in df.columns:
        raise ValueError(f"target column {target!r} is missing")
    return df.select(*[c for c in S.MODEL_INPUTS if c in df.columns], target)
