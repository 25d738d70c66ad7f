"""Reading landed monthly flight files: header CSVs and ZIP archives of CSVs.

Monthly files may differ in column order and carry padded or blank header names.  A Spark
CSV scan binds columns by position, so files are grouped by their header line and each group
is read with its own (trimmed) names; the groups are then aligned by name.  Columns are read
as text and converted with ``typed_scan``; values that do not convert become null.
"""

from __future__ import annotations

import csv
import io
import itertools
import sys
import zipfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaylens import schemas as S

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LATIN_1 = "ISO-8859-1"


def _is_blank_header(name: str) -> bool:
    stripped = name.strip()
    return stripped == "" or "Unnamed" in stripped or (stripped.startswith("_c") and stripped[2:].isdigit())


def drop_unnamed(df: DataFrame) -> DataFrame:
    """Drop blank-header columns (named ``Unnamed...`` by some writers, ``_cN`` by Spark)."""
    return df.drop(*[c for c in df.columns if _is_blank_header(c)])


def trim_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.strip() for c in df.columns])


def _converted(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.coalesce(F.try_to_date(col.cast("string"), "yyyy-MM-dd"), col.try_cast("date"))
    if isinstance(dtype, T.IntegerType):
        # Integers may arrive as "905" or "905.0"; anything else becomes null.
        as_double = col.try_cast("double")
        return F.when(as_double == F.floor(as_double), as_double.try_cast("int"))
    return col.try_cast(dtype)


def typed_scan(df: DataFrame, types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Exactly the declared columns, matched by white-space-trimmed name and converted to their
    types (unconvertible values become null; text is not trimmed); absent columns are null."""
    types = types or S.RAW_FLIGHT_TYPES
    by_name = {c.strip(): c for c in df.columns}
    cols = []
    for name, dtype in types.items():
        if name in by_name:
            src = F.col(f"`{by_name[name]}`")
            same = df.schema[by_name[name]].dataType == dtype
            cols.append((src if same else _converted(src, dtype)).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def with_declared_types(df: DataFrame) -> DataFrame:
    """All columns, with text in columns of a declared number type converted (unconvertible values become null)."""
    declared = {**S.RAW_FLIGHT_TYPES, **S.EXTRA_LANDED_TYPES}
    numbers = {c for c, t in df.dtypes if t == "string" and isinstance(declared.get(c), T.NumericType)}
    return df.select(*[_converted(F.col(c), declared[c]).alias(c) if c in numbers else F.col(f"`{c}`") for c in df.columns]) if numbers else df


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_files(spark: SparkSession, paths: list[str], suffix: str = ".csv") -> list[str]:
    """Files under the given paths (files or folders) whose name ends with ``suffix``, any case."""
    out = []
    for p in paths:
        hpath, fs = _hadoop_fs(spark, p)
        if not fs.exists(hpath):
            continue
        if fs.getFileStatus(hpath).isFile():
            out.append(p)
            continue
        it = fs.listFiles(hpath, True)
        while it.hasNext():
            f = it.next().getPath().toString()
            if f.lower().endswith(suffix):
                out.append(f)
    return sorted(out)


def header_line(spark: SparkSession, path: str, encoding: str = LATIN_1) -> str | None:
    """First line of a file, read through the cluster file system (one line, not the file)."""
    jvm = spark.sparkContext._jvm
    hpath, fs = _hadoop_fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, encoding))
        return reader.readLine()
    finally:
        stream.close()


def csv_scan(spark: SparkSession, paths: list[str], encoding: str = LATIN_1, line_breaks: bool = False) -> DataFrame:
    """All rows of header CSV files as text columns, aligned by trimmed column name.

    Files are grouped by header; an unreadable file is reported and skipped.  A
    ``source_file`` column is added when the files lack one.  Large files are read by many tasks, unless
    ``line_breaks`` says that quoted fields may hold line breaks.
    """
    groups: dict[str, list[str]] = {}
    for f in list_files(spark, paths):
        try:
            header = header_line(spark, f, encoding)
        except Exception as exc:  # unreadable file: report and skip
            print(f"skipping unreadable file {f}: {exc}")
            continue
        if header:
            groups.setdefault(header, []).append(f)
    frames = []
    for header, files in groups.items():
        names = next(csv.reader([header]))
        schema = T.StructType([T.StructField(n.strip() or f"_c{i}", T.StringType()) for i, n in enumerate(names)])
        df = (spark.read.schema(schema).option("header", True).option("encoding", encoding)
              .option("escape", '"').option("multiLine", line_breaks).option("mode", "PERMISSIVE")
              .option("ignoreCorruptFiles", True).csv(files))
        if "source_file" not in df.columns:
            df = df.withColumn("source_file", F.element_at(F.split(F.input_file_name(), "/"), -1))
        frames.append(drop_unnamed(df))
    if not frames:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in S.RAW_FLIGHT_COLUMNS]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _zip_members(batches, encoding: str, batch_rows: int, names: list[str] | None):
    for content in (content for batch in batches for content in batch.column("content")):
        with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as archive:
            for info in archive.infolist():
                if info.is_dir() or not info.filename.lower().endswith(".csv"):
                    continue
                with archive.open(info) as raw:
                    reader = csv.reader(io.TextIOWrapper(raw, encoding=encoding, newline=""))
                    header = [name.strip(" ") for name in next(reader, [])]
                    # Blank headers may come more than once; their columns are dropped.
                    kept = np.flatnonzero([name != "" for name in header])
                    if len({header[i] for i in kept}) < len(kept):
                        raise ValueError(f"{info.filename} has two columns of the same name")
                    while rows := list(itertools.islice(reader, batch_rows)):
                        n, width = len(rows), len(header)
                        # Short rows lack their last values.
                        even = (row if len(row) == width else (row + [None] * width)[:width] for row in rows)
                        values = pa.array(list(itertools.chain.from_iterable(even)), pa.string())
                        if names is not None:
                            place = {header[i]: i for i in kept}
                            found = [values.take(pa.array(np.arange(n) * width + place[name])) if name in place else pa.nulls(n, pa.string()) for name in names]
                            filled = [pc.if_else(pc.equal(column, ""), None, column) for column in found]
                            yield pa.RecordBatch.from_arrays([*filled, pa.repeat(info.filename, n)], [*names, "source_file"])
                            continue
                        records = pa.MapArray.from_arrays(
                            np.arange(n + 1, dtype=np.int32) * len(kept), pa.array(header, pa.string()).take(pa.array(np.tile(kept, n))),
                            values.take(pa.array((np.arange(n)[:, None] * width + kept).ravel())))
                        yield pa.RecordBatch.from_arrays([pa.repeat(info.filename, n), records], ["source_file", "record"])


def zip_csv_scan(spark: SparkSession, paths: list[str] | str, encoding: str = LATIN_1,
                 batch_rows: int = 10_000, names: list[str] | None = None) -> DataFrame:
    """Rows of every ``.csv`` member (any letter case) of ZIP archives, decoded as Latin-1.

    Each archive is one binary record; a Python task opens it and yields its members' rows in
    Arrow batches of ``batch_rows``, so no archive is unpacked to local disk or the driver.
    Returns ``record``, a map from trimmed header name to text, and ``source_file`` (member).  With ``names`` there are text
    columns of these names instead, as ``records_to_columns`` gives them; looking each up in a map takes longer.
    """
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", "*.[zZ][iI][pP]")
           .option("recursiveFileLookup", "true").load(paths))

    def members(batches):
        return _zip_members(batches, encoding, batch_rows, names)

    columns = "source_file string, record map<string,string>" if names is None else ", ".join(f"`{name}` string" for name in [*names, "source_file"])
    return raw.select("content").mapInArrow(members, columns)


def records_to_columns(records: DataFrame, names: list[str]) -> DataFrame:
    """Text columns ``names`` taken from the ``record`` map; absent keys and empty fields give
    null (an empty CSV field means a missing value)."""
    def value(n: str) -> Column:
        v = F.col("record").getItem(n)
        return F.when(v != "", v).alias(n)
    return records.select(*[value(n) for n in names], "source_file")
