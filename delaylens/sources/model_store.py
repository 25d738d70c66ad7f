"""Numbered versions of a served model.

A model is saved in a folder of its own.  Publishing it adds a small numbered file that names the folder, by a rename
once its content is complete.  The model with the highest number is the served one.  Nothing is ever overwritten:
scoring always finds a complete model, and jobs that still use the earlier one can finish.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, name: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def new_version(home: str) -> str:
    """A folder for a model that is about to be trained."""
    return f"{home}/models/{uuid.uuid4().hex[:12]}"


def published_versions(spark: SparkSession, home: str) -> dict[int, str]:
    """Folders of all models published under ``home``, by number."""
    folder, fs = _path(spark, f"{home}/served")
    if not fs.exists(folder):
        return {}
    found = {}
    for status in fs.listStatus(folder):
        if status.getPath().getName().isdigit():
            stream = fs.open(status.getPath())
            try:
                found[int(status.getPath().getName())] = stream.readUTF()
            finally:
                stream.close()
    return found


def served_model(spark: SparkSession, home: str) -> str | None:
    """Folder of the model published last, or None."""
    versions = published_versions(spark, home)
    return versions[max(versions)] if versions else None


def publish(spark: SparkSession, home: str, model: str) -> int:
    """Serve the complete model in the folder ``model`` from now on; returns its number."""
    draft, fs = _path(spark, f"{home}/served/.draft-{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.writeUTF(model)
    stream.close()
    number = max(published_versions(spark, home), default=0) + 1
    # Another job may have taken the number in the meantime.
    while fs.exists(_path(spark, f"{home}/served/{number:06d}")[0]) or not fs.rename(draft, _path(spark, f"{home}/served/{number:06d}")[0]):
        number += 1
    return number
