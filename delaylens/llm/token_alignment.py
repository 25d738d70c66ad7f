"""Aligning the tokens of two tokenizers, so that ids of one vocabulary can be mapped to the other.

A text is tokenised whole by a byte-level BPE (A) and a SentencePiece model (B).  Places where tokens of both end, and where
both go on with a token that starts with a space, cut it into short windows of token ids, mostly a word each.  A
window is aligned once and remembered by its ids: its *groups* are the stretches between places where tokens of
both end.  Tokens of A and B in one group are *linked*.

How many documents link two ids says how well they translate each other.  These counts cover all documents.  The most
frequent pairs go to every task in a table of bounded size; all others are joined.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.llm.common import free_name, store

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_BPE_FILE = "piece_bpe_32k.model"
# How byte-level BPE vocabularies of this kind split a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A pair of ids is one number: id of A times this, plus id of B.
PAIR_BASE = 1 << 16
# Pairs that every task knows, at most.
FREQUENT_PAIRS = 1_000_000

# Characters of texts that are aligned at a time, but for a longer text.
_AT_ONCE = 4_000_000


def read_tokenizers(folder: str | None = None) -> tuple[bytes, bytes]:
    """The files of both tokenizers from a folder, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    contents = []
    for name in (BYTE_BPE_FILE, PIECE_BPE_FILE):
        with open(os.path.join(folder, name), "rb") as file:
            contents.append(file.read())
    return contents[0], contents[1]


def _byte_level_tokens(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """A byte-level vocabulary by the bytes that its characters stand for.

    Printable Latin-1 characters stand for themselves, characters from U+0100 on for the other bytes in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _mixed(ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A random 64-bit number for each id at its place."""
    x = (ids + (places << 20)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class Aligner:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, byte_bpe: bytes, piece_bpe: bytes):
        import sentencepiece
        import tiktoken

        file = json.loads(byte_bpe)
        special = {t["content"] for t in file["added_tokens"]}
        ranks = _byte_level_tokens({t: i for t, i in file["model"]["vocab"].items() if t not in special})
        self._a = tiktoken.Encoding("byte-bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=piece_bpe)
        bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            bytes_a[i] = token
        self._bytes_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))]
        self._sizes = [np.array(list(map(len, tokens))) for tokens in (bytes_a, self._bytes_b)]
        self._spaced = [np.array([t.startswith(b" ") for t in tokens]) for tokens in (bytes_a, self._bytes_b)]
        self._written = {mark: np.array([f"{mark}{i}" for i in range(max(len(bytes_a), len(self._bytes_b)))], dtype=object)
                         for mark in ";,|"}

    def _tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of A and B; none where the text is empty or the tokens' bytes are not its own."""
        if text:
            whole, b = b" " + text.encode(), self._b.encode(text)
            if b"".join([self._bytes_b[i] for i in b]) == whole:
                a = self._a.encode_to_numpy(" " + text).astype(np.int64)
                if self._sizes[0][a].sum() == len(whole):
                    return a, np.array(b)
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def _windows(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First tokens of A and of B of each window: both start with a space at the same byte."""
        start_a, start_b = (np.cumsum(size[ids]) - size[ids] for size, ids in zip(self._sizes, (a, b)))
        marked = np.zeros(max(start_a[-1], start_b[-1]) + 1, dtype=np.int8)
        marked[start_a[self._spaced[0][a]]] = 1
        marked[start_b[self._spaced[1][b]]] += 2
        return np.flatnonzero(marked[start_a] == 3), np.flatnonzero(marked[start_b] == 3)

    def _align_windows(self, a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Align different windows that follow each other, with ``sizes_a`` tokens of A each.

        Returns their groups as text, the number of groups and of linked pairs of each, and all pairs in order.
        """
        end_a, end_b = (np.cumsum(size[ids]) for size, ids in zip(self._sizes, (a, b)))
        marked = np.zeros(end_a[-1] + 1, dtype=np.int8)
        marked[end_a] = 1
        marked[end_b] += 2
        last_a, last_b = marked[end_a] == 3, marked[end_b] == 3
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        n_a, n_b = np.bincount(group_a), np.bincount(group_b)
        first_a, first_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
        partners = n_b[group_a]
        pairs = np.repeat(a, partners) * PAIR_BASE + b[_ranges(first_b[group_a], partners)]
        # Ids of A and B take turns by group; the first one of each group is written with the mark that separates.
        written = np.empty(len(a) + len(b), dtype=object)
        at_a, at_b = np.arange(len(a)) + first_b[group_a], np.arange(len(b)) + first_a[group_b] + n_a[group_b]
        written[at_a], written[at_b] = self._written[","][a], self._written[","][b]
        written[at_a[first_a]], written[at_b[first_b]] = self._written[";"][a[first_a]], self._written["|"][b[first_b]]
        windows = np.cumsum(sizes_a) - sizes_a
        bounds, parts = [*at_a[windows].tolist(), len(written)], written.tolist()
        texts = np.array(["".join(parts[i:j]) for i, j in zip(bounds, bounds[1:])], dtype=object)
        return texts, np.add.reduceat(last_a.astype(np.int64), windows), np.add.reduceat(partners, windows), pairs

    def align(self, texts: list[str | None]) -> pd.DataFrame:
        """Alignment of each text, see ``with_alignment``; equal windows are aligned once."""
        tokens = {text: self._tokens(text) for text in set(texts)}
        ids = [tokens[text] for text in texts]
        n_a, n_b = (np.array([len(x[side]) for x in ids]) for side in (0, 1))
        n_groups, groups, pairs, times = [0] * len(ids), [""] * len(ids), [[]] * len(ids), [[]] * len(ids)
        result = lambda: pd.DataFrame({"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "groups": groups, "pairs": pairs, "times": times})
        if not n_a.sum():
            return result()
        a, b = (np.concatenate([x[side] for x in ids]) for side in (0, 1))
        starts = self._windows(a, b)
        sizes = [np.diff(first, append=len(x)) for first, x in zip(starts, (a, b))]
        codes = sum(np.add.reduceat(_mixed(x + side * PAIR_BASE, np.arange(len(x)) - np.repeat(first, size)), first)
                    for side, (x, first, size) in enumerate(zip((a, b), starts, sizes)))
        window, distinct = pd.factorize(codes)
        sample = np.zeros(len(distinct), dtype=np.int64)
        sample[window] = np.arange(len(window))
        parts = [x[_ranges(first[sample], size[sample])] for x, first, size in zip((a, b), starts, sizes)]
        written, sizes, links, linked = self._align_windows(*parts, sizes[0][sample])
        # A text starts with a space, so its first window starts with it.
        used = np.flatnonzero(n_a)
        bounds = np.searchsorted(starts[0], np.append((np.cumsum(n_a) - n_a)[used], len(a)))
        linked = np.repeat(np.repeat(used, np.diff(bounds)), links[window]) * (1 << 32) + linked[
            _ranges((np.cumsum(links) - links)[window], links[window])]
        linked, often = np.unique(linked, return_counts=True)
        pair_bounds = np.searchsorted(linked >> 32, np.append(used, len(texts)))
        linked, often = linked & 0xFFFFFFFF, often.astype(np.int32)
        sums, words = np.add.reduceat(sizes[window], bounds[:-1]), written[window].tolist()
        for k, row in enumerate(used.tolist()):
            n_groups[row], groups[row] = int(sums[k]), "".join(words[bounds[k]:bounds[k + 1]])[1:]
            pairs[row], times[row] = (x[pair_bounds[k]:pair_bounds[k + 1]] for x in (linked, often))
        return result()


ALIGNMENT = "n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"


def with_alignment(docs: DataFrame, tokenizers: tuple[bytes, bytes], text: str = "text", into: str = "alignment") -> DataFrame:
    """Add how the tokens of A and B in ``text`` correspond.

    The column ``into``, which replaces one of that name, holds the numbers of tokens and groups, the groups as text
    (``a1,a2|b1;a3|b2``: ids of A, then of B), and the distinct linked pairs (id of A times ``PAIR_BASE`` plus id of B)
    with how often each occurs.  Null and empty texts, and texts that a tokenizer does not give back byte by
    byte, have no tokens.  Long texts are aligned whole.  A table without rows stays one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)

    @F.pandas_udf(ALIGNMENT)
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*shared.value)
        for texts in batches:
            part = texts.str.len().fillna(0).cumsum() // _AT_ONCE
            yield from (aligner.align(some.tolist()) for _, some in texts.groupby(part))

    return docs.withColumn(into, align(text))


def pair_counts(aligned: DataFrame, pairs: str = "pairs") -> DataFrame:
    """In how many documents each ``pair`` is linked (``n``), and whether that is the most of all pairs of its id of A (``best``)."""
    counts = aligned.select(F.explode(pairs).alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    id_a = F.expr(f"pair div {PAIR_BASE}")
    counts = store(aligned.sparkSession, counts.withColumn("id_a", id_a), "token-pairs")
    # One row for each id of the vocabulary at most.
    most = counts.groupBy("id_a").agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), "id_a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def frequent_pairs(counts: DataFrame, limit: int = FREQUENT_PAIRS) -> pd.DataFrame:
    """Pairs linked so often that at most ``limit`` of them are, sorted by pair."""
    size = F.floor(8 * F.log2("n")).cast("int")
    by_size = counts.groupBy(size.alias("size")).agg(F.count("*").alias("pairs")).toArrow().to_pandas().sort_values("size", ascending=False)
    fitting = by_size[by_size["pairs"].cumsum() <= limit]["size"]
    if not len(fitting):
        return pd.DataFrame({"pair": np.zeros(0, "i8"), "n": np.zeros(0, "i8"), "best": np.zeros(0, bool)})
    return counts.where(size >= int(fitting.min())).toArrow().to_pandas().sort_values("pair", ignore_index=True)


def with_link_counts(spark: SparkSession, aligned: DataFrame, limit: int = FREQUENT_PAIRS) -> DataFrame:
    """Judge every document's links by how many documents hold the same pair.

    Takes rows with ``pairs`` and ``times`` and returns their other columns with a struct ``links``: the number of
    links (``n``), of those whose pair is the most frequent one of its id of A, ties included (``best``), and the sum of
    the pairs' document counts over all links (``count_sum``).  Every pair counts, however rare.
    """
    row = free_name(aligned, "row")
    aligned = store(spark, aligned.withColumn(row, F.monotonically_increasing_id()), "token-links")
    counts = pair_counts(aligned)
    shared = spark.sparkContext.broadcast(tuple(frequent_pairs(counts, limit)[c].to_numpy() for c in ("pair", "n", "best")))

    @F.pandas_udf("n long, best long, count_sum long, rare array<long>, rare_times array<int>")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        pair, n, best = shared.value
        for many_pairs, many_times in batches:
            rows = []
            for pairs, times in zip(many_pairs, many_times):
                at = np.searchsorted(pair, pairs)
                known = at < len(pair)
                known[known] = pair[at[known]] == pairs[known]
                at, often = at[known], times[known].astype(np.int64)
                rows.append((int(times.sum()), int(often[best[at]].sum()), int((often * n[at]).sum()), pairs[~known], times[~known]))
            yield pd.DataFrame(rows, columns=["n", "best", "count_sum", "rare", "rare_times"])

    links = free_name(aligned, "links")
    judged = store(spark, aligned.withColumn(links, judge("pairs", "times")).drop("pairs", "times"), "judged-links")
    rare = (judged.select(row, F.explode(F.arrays_zip(f"{links}.rare", f"{links}.rare_times")).alias("link"))
            .select(row, F.col("link.rare").alias("pair"), F.col("link.rare_times").alias("times"))
            .join(counts, "pair").groupBy(row)
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                 F.sum(F.col("n") * F.col("times")).alias("more_sum")))
    add = lambda name, more: (F.col(f"{links}.{name}") + F.coalesce(more, F.lit(0))).alias(name)
    return judged.join(rare, row, "left").select(
        *[c for c in judged.columns if c not in (row, links)],
        F.struct(F.col(f"{links}.n").alias("n"), add("best", "more_best"), add("count_sum", "more_sum")).alias(links))
