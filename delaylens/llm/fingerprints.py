"""Document fingerprints by one-permutation MinHash, in Spark's own functions.

Every run of five words is hashed once; the leading bits of the hash choose one of ``BINS`` bins and
each bin keeps its least hash.  An empty bin borrows from a bin that a hash of its own number
picks, trying on until one is filled (optimal densification), so that equal sets fill their
bins equally.  A borrowed hash is hashed again with the borrower's number, so that short texts do not agree in
all bins by one chance.  Of each bin the four low bits are kept.  The share of equal bins, corrected for
bins that agree by chance, estimates the Jaccard similarity of two documents' word runs.
"""

from __future__ import annotations

from functools import reduce
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.llm.common import free_name

SHINGLE_WORDS = 5
BIN_BITS = 9
BINS = 1 << BIN_BITS
KEPT_BITS = 4
PER_WORD = 64 // KEPT_BITS
# Picks tried one by one before all filled bins are compared at once.
SINGLE_PICKS = 12

_BELOW = 64 - BIN_BITS
_EMPTY = (1 << _BELOW) - 1
_LOW_BIT_OF_EACH = int("1" * PER_WORD, 16)
# Bins that each empty bin asks in turn; they depend on bin numbers only.
_RANDOM = Random(9)
_PICKS = [[int(_RANDOM.random() * BINS) for _ in range(BINS)] for _ in range(SINGLE_PICKS)]


def _borrowed(bins: Column, i: Column) -> Column:
    """What the empty bin ``i`` borrows: the first filled bin among its picks, or else the one of least rank."""
    by_rank = F.array_min(F.transform(F.filter(bins, lambda b: b.isNotNull()), lambda b: F.struct(
        F.xxhash64(i, F.shiftright(b, _BELOW)).alias("rank"), b.alias("bin"))))["bin"]
    return F.coalesce(*[bins[F.lit(picks)[i]] for picks in _PICKS], by_rank)


def with_fingerprint(docs: DataFrame, text: str = "text", into: str = "packed") -> DataFrame:
    """Add the fingerprint of ``text`` as an array of longs, ``PER_WORD`` bins in each.

    Words are lower-cased and separated by white space.  A text of fewer than five words is one run; null,
    empty and blank texts share one fingerprint.  Equal texts have equal fingerprints.
    """
    step = free_name(docs, "minhash_step")
    at = F.col(step)
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+"), lambda w: w != "")
    runs = F.transform(F.sequence(F.lit(0), F.size(at) - SHINGLE_WORDS),
                       lambda i: F.xxhash64(*[at[i + k] for k in range(SHINGLE_WORDS)]))
    # One mark above all hashes of each bin shows, after sorting, which bins are empty.
    marks = F.array(*[F.lit(((b - BINS // 2) << _BELOW) | _EMPTY) for b in range(BINS)])
    first_of_bin = lambda x, i: (i == 0) | (F.shiftright(x, _BELOW) != F.shiftright(at[F.greatest(i - 1, F.lit(0))], _BELOW))
    pack = lambda w: reduce(lambda done, k: F.shiftleft(done, KEPT_BITS).bitwiseOR(
        at[w * PER_WORD + k].bitwiseAND(F.lit((1 << KEPT_BITS) - 1))), range(PER_WORD), F.lit(0).cast("long"))
    return (docs
            .withColumn(step, F.transform(words, lambda w: F.xxhash64(w)))
            .withColumn(step, F.when(F.size(at) >= SHINGLE_WORDS, runs).otherwise(F.array(F.xxhash64(at))))
            .withColumn(step, F.sort_array(F.concat(at, marks)))
            .withColumn(step, F.filter(at, first_of_bin))
            .withColumn(step, F.transform(at, lambda b: F.when(b.bitwiseAND(F.lit(_EMPTY)) != _EMPTY, b)))
            .withColumn(step, F.transform(at, lambda b, i: F.coalesce(b, F.xxhash64(_borrowed(at, i), i))))
            .withColumn(into, F.transform(F.sequence(F.lit(0), F.lit(BINS // PER_WORD - 1)), pack))
            .drop(step))


def fingerprint_text(packed: Column) -> Column:
    """A packed fingerprint as lower-case hexadecimal digits, one for each bin."""
    return F.lower(F.array_join(F.transform(packed, lambda w: F.lpad(F.hex(w), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two packed fingerprints, from 0 to 1."""
    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        any_bit = reduce(lambda done, k: done.bitwiseOR(F.shiftrightunsigned(bits, k)), range(1, KEPT_BITS), bits)
        return F.bit_count(any_bit.bitwiseAND(F.lit(_LOW_BIT_OF_EACH)))

    unequal = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda done, n: done + n)
    by_chance = 1 / (1 << KEPT_BITS)
    return F.greatest(F.lit(0.0), (1 - unequal / BINS - by_chance) / (1 - by_chance))
