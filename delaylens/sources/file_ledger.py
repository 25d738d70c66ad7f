"""Loading landed CSV files into the flight table as they arrive, each exactly once.

A run writes the rows of its new files into a folder of its own, partitioned by flight month, and then enters the
files into a ledger in one commit.  Readers take only the folders that the ledger names.  A run that fails half-way
therefore adds nothing, and the next run loads its files.  Late rows stay with the file that brought them and count
for the month they flew in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.sources.landed import csv_scan, header_line, list_files, with_declared_types
from delaylens.sources.prediction_log import path_exists

LEDGER_SCHEMA = "file_name string, load string, n_rows long, n_late_rows long"


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    """One row for each file that the table holds; an absent table holds none."""
    if not path_exists(spark, f"{table}/ledger"):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{table}/ledger")


def read_loaded(spark: SparkSession, table: str) -> DataFrame:
    """All rows of loaded files; columns that only some files have are null for the others."""
    loads = [r["load"] for r in read_ledger(spark, table).where("n_rows > 0").select("load").distinct().collect()]
    if not loads:
        raise FileNotFoundError(f"no loaded flight files in {table}")
    rows = spark.read.option("basePath", f"{table}/rows").option("mergeSchema", True)
    return rows.parquet(*[f"{table}/rows/load={load}" for load in sorted(loads)]).drop("load")


def _file_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def _has_header(spark: SparkSession, path: str) -> bool:
    try:
        return bool((header_line(spark, path) or "").strip())
    except Exception as problem:
        print(f"unreadable file {path}: {problem}")
        return False


def load_new_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load the files of a folder that the table does not hold yet, and report on all files.

    Returns ``file_name``, ``status`` ('loaded' or 'unreadable'), ``n_rows`` and ``n_late_rows``: the table's rows from that
    file, and those whose month is not the one in its name.  An unreadable file is skipped and tried again next time.
    """
    held = {r["file_name"] for r in read_ledger(spark, table).select("file_name").collect()}
    new = {_file_name(path): path for path in list_files(spark, [folder]) if _file_name(path) not in held}
    unreadable = [name for name, path in new.items() if not _has_header(spark, path)]
    readable = {name: path for name, path in new.items() if name not in unreadable}
    if readable:
        load = uuid.uuid4().hex
        rows = with_declared_types(csv_scan(spark, list(readable.values())))
        rows.write.partitionBy("Year", "Month").parquet(f"{table}/rows/load={load}")
        month = F.regexp_extract("source_file", r"(\d{4}_\d{2})\D*$", 1)
        late = ~month.eqNullSafe(F.format_string("%04d_%02d", "Year", "Month"))
        written = spark.read.parquet(f"{table}/rows/load={load}") if rows.limit(1).count() else None
        counts = {} if written is None else {
            r["source_file"]: r for r in written.groupBy("source_file").agg(
                F.count("*").alias("n_rows"), F.count_if(late).alias("n_late_rows")).collect()}
        entries = [(name, load, *((counts[name]["n_rows"], counts[name]["n_late_rows"]) if name in counts else (0, 0)))
                   for name in sorted(readable)]
        # One file, so that all entries of a run appear together.
        spark.createDataFrame(entries, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/ledger")
    loaded = read_ledger(spark, table).select("file_name", F.lit("loaded").alias("status"), "n_rows", "n_late_rows")
    return loaded.union(spark.createDataFrame([(name, "unreadable", 0, 0) for name in sorted(unreadable)],
                                              "file_name string, status string, n_rows long, n_late_rows long"))
