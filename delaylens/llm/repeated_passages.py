"""Removing passages that repeat across documents, by hashes of stretches of at least ``min_words`` words.

Texts may be cut at line and sentence ends, before capitals and, in long stretches without any of them, before
words that their own hash picks, so that a passage has the same cuts wherever it stands.  From every cut a
stretch runs to the first cut that makes it long enough, and one runs back to every cut.  Stretches are compared by
a 96-bit digest of their letters and digits; the earliest occurrence of each stays and later ones go.  A passage
thus loses all but the words before its first and after its last cut, and shorter repeats, everyday phrases, stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import unicodedata
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylens.llm.common import free_name, store

MIN_WORDS = 30
# So many words in a row have a cut: before the one with the least hash when there is no other.
WITHIN = 10

# Characters of the texts that are hashed in one go, about.
CHARS = 200_000

# Scripts without spaces: first and last character, and how many letters count as a word.
UNSPACED = [(0x0E00, 0x0EFF, 4), (0x1000, 0x109F, 4), (0x1780, 0x17FF, 4), (0x3005, 0x3007, 2), (0x3040, 0x30FF, 2),
            (0x31F0, 0x31FF, 2), (0x3400, 0x4DBF, 2), (0x4E00, 0x9FFF, 2), (0xF900, 0xFAFF, 2), (0x20000, 0x3FFFF, 2)]
# Sizes of words are whole numbers of quarters.
QUARTERS = 4

LETTER, ALONE, CAPITAL, SPACE, STOP = 1, 2, 4, 8, 16
REMOVED = "array<struct<start:int,end:int>>"
# A place holds start and end in one number; all its bits are turned where it is known to repeat an earlier one.
STRETCHES = "h1 long, h2 int, place long"


@cache
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kind, lower case and size (in quarters of a word, where it stands alone) of every character."""
    chars = list(map(chr, range(0x110000)))
    kinds = np.array([LETTER * (c.isalnum() or unicodedata.category(c)[0] == "M") + CAPITAL * c.isupper() + SPACE * c.isspace()
                      for c in chars], dtype=np.uint8)
    kinds[[ord(c) for c in "\n.!?。！？"]] |= STOP
    sizes = np.full(len(chars), QUARTERS, dtype=np.uint8)
    for first, last, letters in UNSPACED:
        sizes[first:last + 1] = QUARTERS // letters
        kinds[first:last + 1] |= (kinds[first:last + 1] & LETTER) * ALONE
    return kinds, np.array([ord(c.lower()[0]) for c in chars], dtype=np.uint64), sizes


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


_BASES = [0xD1342543DE82EF93, 0x2545F4914F6CDD1B]


def _cuts(words: np.ndarray, natural: np.ndarray) -> np.ndarray:
    """Numbers of the words before which a text may be cut, and the number of words."""
    n, border = len(words), np.zeros(WITHIN - 1, dtype=np.uint64)
    rank = np.concatenate([border, np.where(natural, np.uint64(0), words | np.uint64(1)), border])
    least = np.minimum.reduce([rank[k:k + n + WITHIN - 1] for k in range(WITHIN)])
    picked = np.maximum.reduce([least[k:k + n] for k in range(WITHIN)]) == rank[WITHIN - 1:WITHIN - 1 + n]
    return np.append(np.flatnonzero(picked), n)


def stretches(texts: list[str], min_words: int) -> list[np.ndarray]:
    """Every stretch that is compared: number of its text, two hashes, start and end."""
    kinds, lower, sizes = _characters()
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    offsets = np.cumsum(lengths + 1) - lengths - 1
    kind = kinds[codes]
    letter, alone = (kind & LETTER) > 0, (kind & ALONE) > 0
    opens = letter.copy()
    opens[1:] &= ~letter[:-1] | alone[1:] | alone[:-1]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return [np.zeros(0, dtype=t) for t in ("i8", "i8", "i4", "i4", "i4")]
    # A word's hash adds up its letters, each hashed with its place in the word.
    at = np.arange(len(codes))
    place = (at - np.maximum.accumulate(np.where(opens, at, 0))).astype(np.uint64)
    words = _mix(np.add.reduceat(_mix(lower[codes] + (place << np.uint64(21)) + np.uint64(1)) * letter, starts))
    of_text = np.searchsorted(offsets, starts, side="right") - 1
    heads = np.append(np.diff(of_text, prepend=-1) > 0, True)
    stops = np.searchsorted(np.flatnonzero(kind & STOP), starts)
    cuts = _cuts(words, heads[:-1] | (np.diff(stops, prepend=0) > 0) | ((kind[starts] & CAPITAL) > 0))

    reach = np.concatenate([[0], np.cumsum(sizes[codes[starts]], dtype=np.int64)])[cuts]
    least, n, here = QUARTERS * max(min_words, 1), len(cuts), np.arange(len(cuts))
    ahead, back = np.searchsorted(reach, reach + least), np.searchsorted(reach, reach - least, side="right") - 1
    pairs = np.concatenate([(here * n + ahead)[ahead < n], (back * n + here)[(back >= 0) & (ahead[back] != here)]])
    first, last = cuts[pairs // n], cuts[pairs % n]
    inside = of_text[first] == of_text[last - 1]
    first, last = first[inside], last[inside]
    digests = []
    for base, hashes in zip(_BASES, (words, _mix(words + np.uint64(1)))):
        power = np.cumprod(np.full(len(words), base, dtype=np.uint64))
        inverse = np.cumprod(np.full(len(words), pow(base, -1, 1 << 64), dtype=np.uint64))
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * power)])
        digests.append(_mix((sums[last] - sums[first]) * inverse[first]))
    # Between two words, white space and marks before it belong to the first one and marks after it to the second.
    white = (kind & SPACE) > 0
    gaps = np.flatnonzero(white & ~np.append(white[1:], False)) + 1
    edges = np.append(np.minimum(gaps[np.searchsorted(gaps, np.append(0, starts[:-1]), side="right")], starts), 0)
    text = of_text[first]
    start = np.where(heads[first], 0, edges[first] - offsets[text])
    end = np.where(heads[last], lengths[text], edges[last] - offsets[text])
    return [text, digests[0].view("i8"), (digests[1] >> np.uint64(32)).astype("u4").view("i4"), start.astype("i4"), end.astype("i4")]


def settle(doc: np.ndarray, h1: np.ndarray, h2: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which stretches repeat an earlier one among those given, and the first hashes with random ones for these.

    They need no comparison any more, and a common stretch then has few rows left that must meet in one task.
    """
    order = np.lexsort((start, doc, h2, h1))
    new = np.append(True, (np.diff(h1[order]) != 0) | (np.diff(h2[order]) != 0))
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    settled = np.zeros(len(doc), dtype=bool)
    settled[order] = (doc[order] > doc[first]) | (start[order] >= end[first])
    return settled, np.where(settled, h1 ^ _mix(np.arange(1, len(h1) + 1, dtype=np.uint64)).view("i8"), h1)


def cut_spans(text: str, places: np.ndarray) -> tuple[str, list[dict]]:
    """The text without some places (start and end in one number), and the offsets of what went."""
    spans, kept, at = [], [], 0
    for start, end in sorted(divmod(int(p), 1 << 32) for p in places):
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(end, spans[-1]["end"])
        else:
            spans.append({"start": start, "end": end})
    for span in spans:
        kept.append(text[at:span["start"]])
        at = span["end"]
    return "".join([*kept, text[at:]]), spans


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents without passages that an earlier document, or the same one earlier, has.

    ``text`` loses the passages and ``removed`` (with trailing underscores when taken) holds their
    offsets in the original text, in code points, end exclusive.  Earlier means a smaller
    ``doc_id``, then an earlier place that ends before.  Null texts stay null; documents without ``doc_id`` stay as
    they are; rows that repeat a ``doc_id`` are treated alike; an empty table gives an empty result.  Where different texts
    share a ``doc_id``, one of them takes part and the others stay as they are.
    """
    text_hash = F.xxhash64("text")
    shared = docs.where("doc_id is not null and text is not null").groupBy("doc_id").agg(
        F.min(text_hash).alias("least"), F.max(text_hash).alias("most")).where("least <> most")
    if shared.limit(1).count():
        id_name, own = free_name(docs, "shared_id"), free_name(docs, "own_text")
        marked = docs.join(shared.select(F.col("doc_id").alias(id_name), F.col("least").alias(own)), docs["doc_id"] == F.col(id_name), "left")
        other = F.col(own).isNotNull() & (text_hash != F.col(own))
        rest = marked.where(other).select(*[docs[c] for c in docs.columns], F.array().cast(REMOVED).alias(free_name(docs, "removed")))
        apart = store(spark, marked.where(~F.coalesce(other, F.lit(False))).select(*[docs[c] for c in docs.columns]), "one-text-per-id")
        return drop_repeated_passages(spark, apart, min_words).union(rest)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            ends = np.cumsum([len(t) for t in texts]) // CHARS
            groups = np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1)
            found = [(rows[part[0]], *part[1:]) for rows in groups for part in [stretches([texts[i] for i in rows], min_words)]]
            row, h1, h2, start, end = map(np.concatenate, zip(*found))
            if len(row):
                rank = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1]
                settled, h1 = settle(rank[row], h1, h2, start, end)
                place = start.astype("i8") << 32 | end
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), *map(pa.array, (h1, h2, np.where(settled, ~place, place)))],
                                                 ["doc_id", "h1", "h2", "place"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = (docs.where("doc_id is not null and text is not null").select("doc_id", "text")
             .mapInArrow(hashed, f"doc_id {id_type}, {STRETCHES}"))
    same = Window.partitionBy("h1", "h2").orderBy("doc_id", "place")
    later = (parts.withColumn("first", F.first(F.struct("doc_id", "place")).over(same))
             .where("place < 0 or doc_id > first.doc_id or shiftright(place, 32) >= (first.place & 4294967295)"))
    id_name, places, removed = (free_name(docs, x) for x in ("repeat_id", "repeat_places", "removed"))
    by_doc = later.groupBy(F.col("doc_id").alias(id_name)).agg(
        F.collect_set(F.expr("if(place < 0, ~place, place)")).alias(places))

    @F.pandas_udf(f"text string, removed {REMOVED}")
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(t, []) if t is None or r is None else cut_spans(t, r) for t, r in zip(texts, repeated)],
                            columns=["text", "removed"])

    joined = docs.join(by_doc, docs["doc_id"] == F.col(id_name), "left").withColumn(places, cut(F.col("text"), F.col(places)))
    return joined.select(*[F.col(places)["text"].alias(c) if c == "text" else docs[c] for c in docs.columns],
                         F.col(places)["removed"].alias(removed))
