"""Airport and airline dimensions and display labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.operators.joins import checked_broadcast

# Fewer derived airport codes than this (inclusive) falls back to the reference airport list.
MIN_DERIVED_AIRPORTS = 10

LABEL_SEPARATOR = " — "  # space, em dash, space


def derive_airports(clean: DataFrame) -> DataFrame:
    """Code to city from clean flights: origin-side names beat destination-side ones; among
    those the name on the earliest FlightDate, ties to the smallest name.

    Both sides are stacked into ``(code, side, date, city)`` rows and reduced with
    the least of side, date (missing dates last) and city per code: a partial aggregate, so a hub airport costs
    one row per task before the shuffle.
    """
    sides = clean.select(F.inline(F.array(
        F.struct(F.col("Origin").alias("code"), F.lit(0).alias("side"),
                 F.col("FlightDate").alias("date"), F.col("OriginCityName").alias("city")),
        F.struct(F.col("Dest").alias("code"), F.lit(1).alias("side"),
                 F.col("FlightDate").alias("date"), F.col("DestCityName").alias("city")))))
    usable = sides.where(F.col("code").isNotNull() & F.col("city").isNotNull() & (F.col("city") != ""))
    best = usable.groupBy("code").agg(F.min(F.struct("side", F.col("date").isNull().alias("undated"), "date", "city")).alias("_best"))
    return best.select("code", F.col("_best.city").alias("city_name"))


def airport_dimension(clean: DataFrame, fallback: DataFrame,
                      min_codes: int = MIN_DERIVED_AIRPORTS) -> DataFrame:
    """Derived airport table, or ``fallback`` (code, city_name) when it has too few codes."""
    derived = derive_airports(clean).persist()
    if derived.count() <= min_codes:
        derived.unpersist()
        return fallback.select("code", "city_name")
    return derived


def enrich_names(requests: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Adds ``airline_name`` and ``origin_label`` / ``dest_label`` ('CODE — City' or the code)."""
    names = checked_broadcast(carriers.select(F.col("code").alias("_c_code"), F.col("name").alias("airline_name")))
    cities = checked_broadcast(airports.select("code", "city_name"))
    out = requests.join(names, F.col("airline") == F.col("_c_code"), "left").drop("_c_code")
    for side in ("origin", "dest"):
        c = cities.select(F.col("code").alias(f"_{side}_code"), F.col("city_name").alias(f"_{side}_city"))
        out = out.join(c, F.col(side) == F.col(f"_{side}_code"), "left")
        city = F.col(f"_{side}_city")
        label = (F.when(F.col(side).isNull(), F.lit(None).cast("string"))
                 .when(city.isNotNull() & (city != ""), F.concat(F.col(side), F.lit(LABEL_SEPARATOR), city))
                 .otherwise(F.col(side)))
        out = out.withColumn(f"{side}_label", label).drop(f"_{side}_code", f"_{side}_city")
    return out
