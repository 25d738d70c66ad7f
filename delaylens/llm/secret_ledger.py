"""Secret scanning over all historical versions of files, with a ledger of scanned contents.

Every version is addressed by the SHA-256 of its content.  The ledger remembers, for each
content and each version of the rules, what was found; only pairs that it lacks are scanned, each
content once however many paths and versions share it.  Findings are then joined back to all of
them.  All work is done by Spark's own functions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.llm.common import free_name, let, path_exists

# Kind, pattern, the group that holds the value, and its least length.  Matches are taken from left
# to right without overlap and dropped when the value is too short.  The first three kinds are
# the base rules.
RULES = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("pem", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", 0, 1),
    ("service", r"(?:gh[pousr]_|xox[abprs]-|AIza|sk_live_)[A-Za-z0-9_-]{16,}", 0, 20),
    ("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 26),
)
BASE_KINDS = ("assign", "access", "hex")
RULE_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]

SPAN = "struct<start:int,rule:int,end:int,kind:string>"
LEDGER_SCHEMA = f"blob string, findings array<{SPAN}>, rule_version string"
MASK = "[SECRET]"
# Copies of one content meet their findings in so many tasks.
SPREAD = 16


def _spans(text: Column, rule: int) -> Column:
    """Spans of one rule, from the lengths of the matches and of what lies between them."""
    kind, pattern, group, least = RULES[rule]
    none = F.expr(f"cast(array() as array<{SPAN}>)")
    lengths = lambda parts: F.transform(parts, F.length)
    found = F.struct(
        lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias("whole"),
        lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(group))).alias("value"),
        lengths(F.split(text, pattern, -1)).alias("between"))

    def add(done: Column, i: Column, m: Column) -> Column:
        start = done["at"] + m["between"][i]
        end = start + m["whole"][i]
        span = F.struct(start.alias("start"), F.lit(rule).alias("rule"), end.alias("end"), F.lit(kind).alias("kind"))
        spans = F.when(m["value"][i] >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    walk = lambda m: F.aggregate(F.sequence(F.lit(0), F.size(m["whole"]) - 1),
                                 F.struct(F.lit(0).alias("at"), none.alias("spans")),
                                 lambda done, i: add(done, i, m), lambda done: done["spans"])
    return F.when(text.rlike(pattern), let(found, walk)).otherwise(none)


def find_secrets(text: Column) -> Column:
    """All spans of all rules in a text, by start and then by rule; offsets are in code points."""
    return F.sort_array(F.concat(*[_spans(text, i) for i in range(len(RULES))]))


def spans_as_text(findings: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Findings by content under the current rules; empty when nothing was scanned yet."""
    if not path_exists(spark, ledger_dir):
        return spark.createDataFrame([], LEDGER_SCHEMA).drop("rule_version")
    held = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)
    return held.where(F.col("rule_version") == RULE_VERSION).drop("rule_version")


def _with_findings(rows: DataFrame, ledger: DataFrame, blob: str, findings: str) -> DataFrame:
    """Add ``findings`` to each row by its content's hash in ``blob``; null where the ledger has none.

    Only contents with findings are joined, each laid out once for every share of the rows.  Rows are shared out by their
    partition, so a content that very many of them have is not left to one task.
    """
    key, share, of_row = (free_name(rows, x) for x in ("found_blob", "found_share", "row_share"))
    # Runs that overlap may both have scanned a content; their findings are equal.
    hits = (ledger.where(F.size("findings") > 0).groupBy(F.col("blob").alias(key)).agg(F.first("findings").alias(findings))
            .withColumn(share, F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
    spread = rows.withColumn(of_row, F.spark_partition_id() % SPREAD)
    return spread.join(hits, (F.col(blob) == F.col(key)) & (F.col(of_row) == F.col(share)), "left").drop(key, share, of_row)


def scan_history(spark: SparkSession, versions: DataFrame, ledger_dir: str, text: str = "text") -> DataFrame:
    """Findings of every row of ``versions``; scans what the ledger lacks and adds it there.

    Returns the columns of ``versions`` but the text, with ``blob`` (the content's SHA-256) and
    ``findings`` (an array of spans, empty when nothing was found).  Both get trailing underscores when
    such columns exist.  Null texts count as empty; repeated rows each get the findings.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    blobs = versions.select(F.sha2(content, 256).alias("blob"), content.alias("content"))
    if path_exists(spark, ledger_dir):
        blobs = blobs.join(read_ledger(spark, ledger_dir).select("blob"), "blob", "left_anti")
    unseen = blobs.groupBy("blob").agg(F.first("content").alias("content"))
    (unseen.select("blob", find_secrets(F.col("content")).alias("findings"), F.lit(RULE_VERSION).alias("rule_version"))
     .write.mode("append").partitionBy("rule_version").parquet(ledger_dir))
    blob, findings = free_name(versions, "blob"), free_name(versions, "findings")
    hashed = versions.withColumn(blob, F.sha2(content, 256)).drop(text)
    found = _with_findings(hashed, read_ledger(spark, ledger_dir), blob, findings)
    return found.withColumn(findings, F.coalesce(findings, F.expr(f"cast(array() as array<{SPAN}>)")))


def mask_spans(text: Column, findings: Column, mask: str = MASK) -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mask``."""
    def step(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        before = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(done["out"], before, F.lit(mask))).otherwise(done["out"]).alias("out"))

    masked = F.aggregate(findings, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(findings) > 0, masked).otherwise(text)


def mask_secrets(spark: SparkSession, docs: DataFrame, ledger_dir: str) -> DataFrame:
    """All rows of ``docs`` with the secrets in ``text`` masked and ``n_chars``, where present, brought up to date.

    Texts without secrets, null ones too, stay as they are.
    """
    content = F.coalesce(F.col("text"), F.lit(""))
    scan_history(spark, docs.select("text"), ledger_dir)
    blob, findings = free_name(docs, "blob"), free_name(docs, "findings")
    joined = _with_findings(docs.withColumn(blob, F.sha2(content, 256)), read_ledger(spark, ledger_dir), blob, findings)
    masked = F.when(F.col(findings).isNotNull(), mask_spans(F.col("text"), F.col(findings))).otherwise(F.col("text"))
    columns = {"text": masked, "n_chars": F.when(F.col(findings).isNull(), F.col("n_chars")).otherwise(
        F.length(masked)).alias("n_chars") if "n_chars" in docs.columns else None}
    return joined.select(*[columns[c].alias(c) if c in columns else docs[c] for c in docs.columns])
