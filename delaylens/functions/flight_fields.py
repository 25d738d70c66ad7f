"""Derived flight fields as JVM-side column expressions (no Python on rows)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names for ISO weekday numbers 1 (Monday) to 7 (Sunday).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Season order used by reports: winter, spring, summer, fall.
SEASON_ORDER = ["winter", "spring", "summer", "fall"]

# Parts of the day and the inclusive hour ranges that define them; other hours are night.
TIME_OF_DAY_HOURS = [("morning", 5, 11), ("afternoon", 12, 16), ("evening", 17, 20)]
TIME_OF_DAY_VALUES = ["morning", "afternoon", "evening", "night"]

# Months of each season; a month outside 1-12 has no season.
SEASON_MONTHS = [("winter", (12, 1, 2)), ("spring", (3, 4, 5)), ("summer", (6, 7, 8)), ("fall", (9, 10, 11))]

# Distance bands: upper bounds in miles of short, medium and long; anything above is very_long.
DISTANCE_BANDS = [("short", 500), ("medium", 1000), ("long", 2000)]
DISTANCE_GROUP_VALUES = ["short", "medium", "long", "very_long"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dep_hour(hhmm) -> Column:
    """Hour of a scheduled ``hhmm`` clock time; null counts as 0 and 2400 as 23."""
    hour = F.floor(F.coalesce(_col(hhmm).cast("double"), F.lit(0.0)) / 100)
    return F.least(F.greatest(hour, F.lit(0)), F.lit(23)).cast("int")


def time_of_day(hour) -> Column:
    h = _col(hour)
    expr = None
    for name, lo, hi in TIME_OF_DAY_HOURS:
        cond = h.between(lo, hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("night")


def is_weekend(iso_weekday) -> Column:
    return F.when(_col(iso_weekday).isin(6, 7), 1).otherwise(0).cast("int")


def season(month) -> Column:
    m = _col(month)
    expr = None
    for name, months in SEASON_MONTHS:
        cond = m.isin(*months)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def season_order(season_col) -> Column:
    s = _col(season_col)
    return F.array_position(F.array(*[F.lit(x) for x in SEASON_ORDER]), s).cast("int")


def route(origin, dest, sep: str = "-") -> Column:
    """Directed route key; null when either airport is null."""
    return F.concat(_col(origin), F.lit(sep), _col(dest))


def distance_group(miles, closed: str = "right") -> Column:
    """Distance band.

    ``closed='right'`` (training rule): (0, 500] short, (500, 1000] medium, (1000, 2000] long,
    above very_long; null or non-positive gives null.  ``closed='left'`` is the serving form's
    rule: [0, 500) short, [500, 1000) medium, [1000, 2000) long, from 2000 very_long.
    """
    d = _col(miles).cast("double")
    if closed == "right":
        expr = F.when(d.isNull() | F.isnan(d) | (d <= 0), F.lit(None).cast("string"))
        for name, upper in DISTANCE_BANDS:
            expr = expr.when(d <= upper, name)
        return expr.otherwise("very_long")
    if closed == "left":
        expr = F.when(d.isNull() | F.isnan(d) | (d < 0), F.lit(None).cast("string"))
        for name, upper in DISTANCE_BANDS:
            expr = expr.when(d < upper, name)
        return expr.otherwise("very_long")
    raise ValueError("closed must be 'right' or 'left'")


def weekday_name(iso_weekday) -> Column:
    w = _col(iso_weekday)
    expr = None
    for i, name in enumerate(WEEKDAY_NAMES, start=1):
        expr = F.when(w == i, name) if expr is None else expr.when(w == i, name)
    return expr


def iso_weekday(date_col) -> Column:
    """ISO weekday of a date, 1 = Monday (Spark's ``weekday`` is 0 = Monday)."""
    return (F.weekday(_col(date_col)) + 1).cast("int")
