"""Corpus jobs over the tables of a folder: ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.llm import language_id, toxicity
from delaylens.llm.decontaminate import find_leaks
from delaylens.llm.language_model import score_texts
from delaylens.llm.license_scan import scan_licenses
from delaylens.llm.page_text import with_main_text
from delaylens.llm.periodic_runs import with_runs
from delaylens.llm.repeated_passages import drop_repeated_passages
from delaylens.llm.secret_ledger import BASE_KINDS, scan_history, spans_as_text
from delaylens.llm.simhash_groups import simhash_groups
from delaylens.llm.source_mixing import mix_sources
from delaylens.llm.token_alignment import read_tokenizers, with_alignment, with_link_counts
from delaylens.session import new_run_dir
from delaylens.sources.tables import read_table


def _fold(column: str, folds: int) -> Column:
    """Fold of an id: CRC-32 of its digits modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def train_toxicity(spark: SparkSession, data_dir: str, usable: Column | None = None) -> toxicity.ToxicityModel | None:
    """The toxicity model of the labelled documents of a folder; ``usable`` may hold labels back."""
    labels = read_table(spark, data_dir, "labels")
    if usable is not None:
        labels = labels.where(usable)
    return toxicity.train_model(toxicity.labelled_sample(read_table(spark, data_dir, "documents"), labels))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the documents is held out of training."""
    model = train_toxicity(spark, data_dir, _fold("doc_id", 3) != 1)
    scored = toxicity.with_toxicity(read_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    return scored.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train_model(*language_id.labelled_sample(docs.where(_fold("doc_id", 5) != 0)))
    return language_id.with_language(docs.drop("lang"), model).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "language.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, copied or paraphrased: one row per document and item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_leaks(spark, docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (_fold("doc_id", 7) == 2).alias("held_out"))
    return score_texts(spark, docs, ~F.col("held_out")).select("doc_id", "held_out", "likelihood.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document says about its license: base notices, all labels and parsed expressions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "license.*")


def document_secrets(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Secrets in every document, by kind and place; a given ledger folder spares what it has seen."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_history(spark, docs, ledger_dir or f"{new_run_dir(spark, 'secret-ledger')}/ledger")
    of_kind = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("findings", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[of_kind(k).alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(spans_as_text(base), 256).alias("base_sha256"),
                        spans_as_text(F.col("findings")).alias("spans"), "blob")


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(spark, read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_mixture(spark: SparkSession, data_dir: str, weights: dict[str | None, float] | None = None) -> DataFrame:
    """The documents repeated so that sources have their target shares, in random order."""
    return mix_sources(spark, read_table(spark, data_dir, "documents"), weights)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without passages that earlier documents have, with the offsets of what went."""
    return drop_repeated_passages(spark, read_table(spark, data_dir, "documents"))


def document_token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual its links are in the corpus.

    ``tokenizer_dir`` holds the tokenizers' files; by default TOKENIZER_DIR names it.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = with_alignment(docs, read_tokenizers(tokenizer_dir)).select("doc_id", "alignment.*")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    judged = with_link_counts(spark, aligned.withColumn("groups_sha256", digest).drop("groups"))
    return judged.select("doc_id", "n_a", "n_b", "n_groups", F.col("links.n").alias("n_links"),
                         F.col("links.best").alias("n_best"), "links.count_sum", "groups_sha256")


def periodic_stretches(docs: DataFrame) -> DataFrame:
    """Stretches in which documents repeat themselves: their number, the longest one, and digests of all and of what is left."""
    found = with_runs(docs.select("doc_id", "text")).select("doc_id", "repeats.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = -F.col("longest.shortness"), F.col("longest.period")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return with_main_text(spark, pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
