"""Delay-prediction requests: form limits and the 13 model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.functions import flight_fields as ff

# Form limits: distance in miles and scheduled duration in minutes, both inclusive.
DISTANCE_LIMITS = (50, 6000)
DURATION_LIMITS = (20, 900)

REQUEST_FEATURE_COLUMNS = ["request_id", "Month", "DayofMonth", "DayOfWeek", "Distance", "CRSElapsedTime",
                           "dep_hour", "is_weekend", "Marketing_Airline_Network", "time_of_day", "season",
                           "distance_group", "Origin", "Dest"]


def distinct_requests(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request id; repeated requests are identical copies."""
    return requests.dropDuplicates([key])


def reject_reason(distance="distance", elapsed="elapsed_time") -> F.Column:
    d, e = F.col(distance), F.col(elapsed)
    return (F.when(d.isNull() | ~d.between(*DISTANCE_LIMITS), "distance_out_of_range")
            .when(e.isNull() | ~e.between(*DURATION_LIMITS), "duration_out_of_range"))


def admit_requests(requests: DataFrame) -> DataFrame:
    """Each distinct request with ``reject_reason`` (null means admitted)."""
    return distinct_requests(requests).withColumn("reject_reason", reject_reason())


def admitted(requests: DataFrame) -> DataFrame:
    return admit_requests(requests).where(F.col("reject_reason").isNull()).drop("reject_reason")


def request_hour(dep_time="dep_time") -> F.Column:
    """Hour of an ``HH:MM`` text; 0 when missing or unreadable."""
    hour = F.substring_index(F.col(dep_time), ":", 1).try_cast("int")
    return F.coalesce(hour, F.lit(0)).cast("int")


def request_features(requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 13 model inputs of each request, plus ``request_id`` and any ``keep`` columns."""
    date = F.col("flight_date").cast("date")
    month = F.month(date).cast("int")
    dow = ff.iso_weekday(date)
    hour = request_hour()
    cols = [
        F.col("request_id"),
        month.alias("Month"),
        F.dayofmonth(date).cast("int").alias("DayofMonth"),
        dow.alias("DayOfWeek"),
        F.col("distance").cast("double").alias("Distance"),
        F.col("elapsed_time").cast("double").alias("CRSElapsedTime"),
        hour.alias("dep_hour"),
        ff.is_weekend(dow).alias("is_weekend"),
        F.col("airline").alias("Marketing_Airline_Network"),
        ff.time_of_day(hour).alias("time_of_day"),
        ff.season(month).alias("season"),
        ff.distance_group(F.col("distance")).alias("distance_group"),
        F.col("origin").alias("Origin"),
        F.col("dest").alias("Dest"),
    ]
    return requests.select(*cols, *[F.col(c) for c in (keep or [])])


def stand_in_delay(hour="dep_hour") -> F.Column:
    """A fixed prediction for tests of the advice rules: ``2 * dep_hour - 5`` minutes."""
    return (F.col(hour) * 2 - 5).cast("double")
