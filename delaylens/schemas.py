"""Column lists and declared types of the flight, review, request and log tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 landed flight columns the project uses, with their declared types.
RAW_FLIGHT_TYPES: dict[str, T.DataType] = {
    "Year": T.IntegerType(),
    "Month": T.IntegerType(),
    "DayofMonth": T.IntegerType(),
    "DayOfWeek": T.IntegerType(),
    "FlightDate": T.DateType(),
    "Marketing_Airline_Network": T.StringType(),
    "Origin": T.StringType(),
    "OriginCityName": T.StringType(),
    "Dest": T.StringType(),
    "DestCityName": T.StringType(),
    "CRSDepTime": T.IntegerType(),
    "CRSArrTime": T.IntegerType(),
    "Distance": T.DoubleType(),
    "CRSElapsedTime": T.DoubleType(),
    "CarrierDelay": T.DoubleType(),
    "WeatherDelay": T.DoubleType(),
    "NASDelay": T.DoubleType(),
    "SecurityDelay": T.DoubleType(),
    "LateAircraftDelay": T.DoubleType(),
    "DepDelayMinutes": T.DoubleType(),
    "Cancelled": T.DoubleType(),
    "Diverted": T.DoubleType(),
}
RAW_FLIGHT_COLUMNS = list(RAW_FLIGHT_TYPES)

# Landed columns kept in the ingested table besides the 22 above.
EXTRA_LANDED_TYPES: dict[str, T.DataType] = {
    "DepDelay": T.DoubleType(),
    "Flight_Number_Marketing_Airline": T.IntegerType(),
    "source_file": T.StringType(),
}

CAUSE_COLUMNS = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]

DERIVED_COLUMNS = ["dep_hour", "time_of_day", "is_weekend", "season", "route", "distance_group"]

# The 26 columns of a clean flight table, in order.
CLEAN_FLIGHT_COLUMNS = [c for c in RAW_FLIGHT_COLUMNS if c not in ("Cancelled", "Diverted")] + DERIVED_COLUMNS

CARRIER = "Marketing_Airline_Network"
DELAY = "DepDelayMinutes"

# Columns left out of drift comparisons: dates, calendar keys, text labels and clock times.
DRIFT_EXCLUDED = ["FlightDate", "Year", "Month", "season", "OriginCityName", "DestCityName",
                  "route", "CRSDepTime", "CRSArrTime"]
DRIFT_COLUMNS = [c for c in CLEAN_FLIGHT_COLUMNS if c not in DRIFT_EXCLUDED]

# Model inputs.
NUMERIC_FEATURES = ["Month", "DayofMonth", "DayOfWeek", "Distance", "CRSElapsedTime", "dep_hour", "is_weekend"]
ONE_HOT_FEATURES = ["Marketing_Airline_Network", "time_of_day", "season", "distance_group"]
ORDINAL_FEATURES = ["Origin", "Dest"]
CATEGORICAL_FEATURES = ONE_HOT_FEATURES + ORDINAL_FEATURES
MODEL_INPUTS = NUMERIC_FEATURES + CATEGORICAL_FEATURES

REVIEW_LABELS = ["negative", "neutral", "positive"]

PREDICTION_LOG_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("prediction", T.StringType()),
    T.StructField("features", T.StringType()),
    T.StructField("extra", T.StringType()),
])

DELAY_MODEL_TYPE = "xgboost_delay"
SENTIMENT_MODEL_TYPE = "roberta_sentiment"
