"""Header CSV and Parquet sinks.

CSV is written so that a read with ``read_csv_table`` returns the same values: fields are
quoted when they hold commas, quotes or line breaks, quotes are doubled, surrounding spaces are
kept, null is an empty unquoted field and an empty text is ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": None,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    for key, value in _CSV_OPTIONS.items():
        if value is not None:
            writer = writer.option(key, value)
    writer.csv(path)


# A null marker no text contains: only unquoted empty fields (written for null) read as null,
# so a quoted empty text stays empty.
_READ_NULL_MARKER = "\u0000null\u0000"


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (spark.read.schema(schema)
            .option("header", "true").option("quote", '"').option("escape", '"')
            .option("multiLine", "true").option("emptyValue", "").option("nullValue", _READ_NULL_MARKER)
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("encoding", "UTF-8")
            .csv(path))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
