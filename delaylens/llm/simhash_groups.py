"""Near-duplicate groups from 64-bit SimHash fingerprints, found through covering-code anchors.

Two fingerprints are linked when they differ in at most ``max_distance`` (2) bits.  To find all
links without comparing everything, 46 of the 64 bits are read as two 23-bit words, and the
codewords of the binary Golay code serve as anchors: every 23-bit word lies within 3 bits of
exactly one codeword (the code's covering radius).  A fingerprint has one home anchor, the pair
of its nearest codewords, and is replicated to every anchor within the covering radius plus
the threshold, the threshold being shared between the two words.  A fingerprint within the
threshold of another therefore always meets it at the other's home anchor, where the full 64 bits
are compared.  Anchors that are nobody's home are skipped; they are known from a bitmap of
2**24 bits.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.llm.common import free_name, store

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
COMMON = 1000
HASH_SEED = 42

# The binary Golay code of length 23: generator polynomial, check bits and covering radius.
GOLAY_GENERATOR = 0xC75
GOLAY_LENGTH = 23
GOLAY_CHECK_BITS = 11
GOLAY_RADIUS = 3

_HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    A-Z is lower-cased and words are separated by ASCII white space.  Every run of
    ``words_per_shingle`` words counts, repeats included; a shorter text is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[:-1])]
    spans = list(zip(starts, ends[words_per_shingle - 1:])) or [(0, len(joined))]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), _HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                           for a, b in spans[at:at + _HASHES_AT_ONCE]], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(spans), bitorder="little")
    return int(majority.view("<i8")[0])


def with_simhash(docs: DataFrame, text: str = "text", into: str = "fingerprint",
                 words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Add the SimHash of ``text`` as a long column."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words_per_shingle) for t in texts], dtype="int64")

    return docs.withColumn(into, fingerprints(F.col(text)))


def _syndrome(word: int) -> int:
    """Remainder of a 23-bit word on division by the generator polynomial."""
    for bit in range(GOLAY_LENGTH - 1, GOLAY_CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GOLAY_GENERATOR << (bit - GOLAY_CHECK_BITS)
    return word


@lru_cache(maxsize=4)
def _patterns(max_distance: int) -> tuple[np.ndarray, list[list[np.ndarray]]]:
    """Syndromes of all bytes by position, and the bit changes that lead to a codeword.

    The second part lists, for each syndrome and each distance ``d`` up to ``max_distance``
    beyond the covering radius, the changes of at most ``GOLAY_RADIUS + d`` bits.
    """
    by_byte = np.array([[_syndrome(b << shift & (1 << GOLAY_LENGTH) - 1) for b in range(256)]
                        for shift in (0, 8, 16)])
    single = [_syndrome(1 << bit) for bit in range(GOLAY_LENGTH)]
    found: list[list[list[int]]] = [[[] for _ in range(max_distance + 1)] for _ in range(1 << GOLAY_CHECK_BITS)]
    for size in range(GOLAY_RADIUS + max_distance + 1):
        beyond = max(0, size - GOLAY_RADIUS)
        for bits in combinations(range(GOLAY_LENGTH), size):
            syndrome = change = 0
            for bit in bits:
                syndrome ^= single[bit]
                change |= 1 << bit
            for d in range(beyond, max_distance + 1):
                found[syndrome][d].append(change)
    return by_byte, [[np.array(x, dtype=np.int64) for x in levels] for levels in found]


def anchors_of(fingerprint: int, max_distance: int = MAX_DISTANCE) -> np.ndarray:
    """Numbers of the anchors a fingerprint is replicated to; the first is its home."""
    by_byte, changes = _patterns(max_distance)
    mask = (1 << GOLAY_LENGTH) - 1
    codes = []
    for word in (fingerprint & mask, fingerprint >> GOLAY_LENGTH & mask):
        syndrome = by_byte[0][word & 255] ^ by_byte[1][word >> 8 & 255] ^ by_byte[2][word >> 16]
        # The leading 12 bits name the codeword.
        codes.append([(word ^ c) >> GOLAY_CHECK_BITS for c in changes[syndrome]])
    first, second = codes
    info = GOLAY_LENGTH - GOLAY_CHECK_BITS
    out = []
    for d in range(max_distance + 1):
        exactly_d = first[d][len(first[d - 1]) if d else 0:]
        out.append((exactly_d[:, None] << info | second[max_distance - d][None, :]).ravel())
    return np.concatenate(out)


def _home_bitmap(homes: DataFrame) -> np.ndarray:
    """Which anchors are a home: 2**24 bits, gathered as at most 2**19 words of 32 bits."""
    rows = (homes.groupBy(F.shiftright("anchor", 5).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, anchor & 31)")).alias("bits")).toPandas())
    words = np.zeros(1 << 2 * (GOLAY_LENGTH - GOLAY_CHECK_BITS) - 5, dtype="<u4")
    words[rows["word"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64).astype(np.uint32)
    return np.unpackbits(words.view(np.uint8), bitorder="little").astype(bool)


def near_links(spark: SparkSession, fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints that differ in at most ``max_distance`` bits."""

    def homes_of(batches):
        for batch in batches:
            yield pd.DataFrame({"anchor": [int(anchors_of(f, max_distance)[0]) for f in batch["a"]], "a": batch["a"]},
                               ).astype({"anchor": "int32", "a": "int64"})

    homes = store(spark, fingerprints.select(F.col("fingerprint").alias("a"))
                  .mapInPandas(homes_of, "anchor int, a long"), "simhash-homes")
    occupied = spark.sparkContext.broadcast(np.packbits(_home_bitmap(homes)))

    def covered(batches):
        is_home = np.unpackbits(occupied.value).astype(bool)
        for batch in batches:
            values = batch["b"].to_numpy()
            for at in range(0, len(values), 4096):
                part = values[at:at + 4096]
                kept = [x[is_home[x]] for x in (anchors_of(int(f), max_distance) for f in part)]
                yield pd.DataFrame({"anchor": np.concatenate(kept).astype("int32"),
                                    "b": np.repeat(part, [len(x) for x in kept])})

    replicas = (homes.select(F.col("a").alias("b")).mapInPandas(covered, "anchor int, b long"))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return homes.join(replicas, "anchor").where((F.col("a") < F.col("b")) & (differing <= max_distance)).select("a", "b")


def connected_roots(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Smallest member of each node's connected component: rows ``node``, ``root``.

    Alternates between linking every larger neighbour to the smallest one and linking every smaller
    neighbour to the smallest one, which ends in one star per component after a number of turns
    that grows with the logarithm of its size.  The links stay distributed; each turn is stored.
    """
    edges = store(spark, links.select(F.col("b").alias("u"), F.col("a").alias("v")).distinct(), "component-links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        down = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(down, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(down.select("u", F.col("m").alias("v"))).where("u <> v").distinct())
        edges = store(spark, small, "component-links")
        after = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = after


def simhash_groups(spark: SparkSession, docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS,
                   max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id``, ``fingerprint``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document itself included.
    Null and blank texts have fingerprint 0 and are linked like any other; repeated rows each get
    their row; a null ``doc_id`` is kept and never names a group unless it is alone in it; an
    empty table gives an empty result.  Other columns of ``docs`` are ignored.
    """
    return _with_roots(spark, docs, words_per_shingle, max_distance).drop("root")


def _with_roots(spark: SparkSession, docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS,
                max_distance: int = MAX_DISTANCE) -> DataFrame:
    """As ``simhash_groups``, with the ``root`` that tells groups apart where different texts share a ``doc_id``."""
    prints = store(spark, with_simhash(docs.select("doc_id", "text"), words_per_shingle=words_per_shingle)
                   .select("doc_id", "fingerprint"), "simhash")
    distinct = store(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")),
                     "simhash-distinct")
    roots = connected_roots(spark, near_links(spark, distinct, max_distance))
    linked = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", "copies", F.coalesce("root", "fingerprint").alias("root"))
    ids = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = store(spark, linked.join(ids, "root").select("fingerprint", "component_id", "root", "copies"), "simhash-members")
    # Fewer than COMMON fingerprints can each have over one COMMONth of the documents, so these may go to every task;
    # their documents then stay where they are.
    is_common = F.col("copies") > (distinct.agg(F.sum("copies")).first()[0] or 0) / COMMON
    common, others = F.broadcast(members.where(is_common)), members.where(~is_common)
    found = prints.join(common, "fingerprint").unionByName(
        prints.join(common.select("fingerprint"), "fingerprint", "left_anti").join(others, "fingerprint"))
    return found.select("doc_id", "fingerprint", "component_id", "root")


def keep_one_per_group(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``.

    A group whose documents all lack a ``doc_id`` keeps one of them.  Different texts that share a ``doc_id`` are
    different documents.
    """
    groups = store(spark, _with_roots(spark, docs), "near-copies")
    dropped = free_name(docs, "dropped_id")
    unclear = groups.groupBy("doc_id").count().where("count > 1 or doc_id is null").limit(1).count()
    if not unclear:
        gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(dropped))
        return docs.join(gone, docs["doc_id"] == gone[dropped], "left_anti")
    # Ids do not tell the rows apart, so each is found again by its fingerprint too.
    bits, root = free_name(docs, "fingerprint"), free_name(docs, "group_root")
    first = (groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("root").agg(
        F.min(F.struct("doc_id", "fingerprint")).alias("kept"))
        .select(F.col("root").alias(root), F.col("kept.doc_id").alias(dropped), F.col("kept.fingerprint").alias(f"{bits}_")))
    same = F.col("doc_id").eqNullSafe(F.col(dropped)) & (F.col(bits) == F.col(f"{bits}_"))
    return with_simhash(docs, into=bits).join(first, same).dropDuplicates([root]).select(*docs.columns)
