"""The corpus pipeline: from raw documents to a clean training mixture.

Each stage takes the documents that the one before kept and returns documents again.  Every
result is written under the shared folder and read back, so a lost executor never repeats
an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.llm.common import free_name, store
from delaylens.llm.decontaminate import drop_leaked
from delaylens.llm.jobs import train_toxicity
from delaylens.llm.secret_ledger import mask_secrets
from delaylens.llm.simhash_groups import keep_one_per_group
from delaylens.llm.source_mixing import mix_sources
from delaylens.llm.toxicity import THRESHOLD, with_toxicity
from delaylens.session import new_run_dir
from delaylens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold; the model learns from all labels."""
    score = free_name(docs, "toxicity")
    return with_toxicity(docs, train_toxicity(spark, sf_dir), into=score).where(F.col(score) < THRESHOLD).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_group(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_leaked(spark, docs, read_table(spark, sf_dir, "benchmark"))


def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mask."""
    return mask_secrets(spark, docs, f"{new_run_dir(spark, 'secret-ledger')}/ledger")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The final mixture: sources at their target shares, in random order."""
    return mix_sources(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_found_secrets),
    ("source mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
