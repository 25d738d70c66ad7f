"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.session import new_run_dir


# ASCII letters and digits and everything beyond ASCII make words; the rest separates them.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8, lower-cased in A-Z and without ASCII marks."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


# A random number for each pair of neighbouring bytes; a pair of blanks counts for nothing.
_PAIR_HASHES = np.random.default_rng(7).integers(0, 1 << 32, 1 << 16, dtype=np.uint32)
_PAIR_HASHES[0x2020] = 0


def word_buckets(texts: Sequence[str | None], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every plain word of some texts in a row, and the number of words of each text."""
    parts = [b" " + (t or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES) for t in texts]
    data = np.frombuffer(b"".join([*parts, b"  "]), dtype=np.uint8)
    blank = data == 32
    starts = np.flatnonzero(blank[:-1] & ~blank[1:])
    bounds = np.searchsorted(starts, np.cumsum([0, *map(len, parts)]))
    if not len(starts):
        return np.zeros(0, dtype=np.uint16), np.diff(bounds)
    pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    sums = np.add.reduceat(_PAIR_HASHES[pairs], starts, dtype=np.uint32)
    return (sums * np.uint32(2654435761) >> np.uint32(32 - bits)).astype(np.uint16), np.diff(bounds)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def store(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    This cuts the lineage with files that every executor can reach, so a lost executor costs
    no recomputation of what came before.
    """
    path = f"{new_run_dir(spark, job)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a longer name when ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
