"""Finding stretches of text that repeat themselves: the same words over and over, with any period.

A *run* is a stretch of words with smallest period q, at least ``2 q`` words long, that no neighbouring word extends.  Runs
are found at doubling scales by string synchronising sets.  At scale t, a hash of every block of t words selects
positions that depend on the next 2 t words only, at least one among any t neighbours.  So a run of period q from 6 t to
12 t holds a selected position and, q words on, another with equal context; every such pair proposes its distance as
a period.  Highly periodic stretches would select too many positions.  They are left out there, being runs of small
periods found before; where two of them start, end or meet, their distance proposes the periods that would be missed.
Periods below ``DIRECT_PERIODS`` are compared word by word.  Each proposal is checked and extended exactly.

Blocks are named by number, not by a hash that could collide: equal blocks of a text have equal names.  Texts in
which no block of eight words repeats have small periods only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shortest run that counts, in words.
MIN_WORDS = 12
# Scales double from the first one on; all smaller periods than 6 times that are compared word by word, the smallest
# ones in every text.
FIRST_SCALE = 8
DIRECT_PERIODS = 6 * FIRST_SCALE
FEW_WORDS = 12

# Start, end and period of every run.
Runs = tuple[np.ndarray, np.ndarray, np.ndarray]

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Characters of texts that are searched at a time, but for a longer text.
_AT_ONCE = 4_000_000


def _names(left: np.ndarray, step: int) -> np.ndarray:
    """Names of blocks made of the blocks at each place and ``step`` places on; the last ones are all different."""
    n = len(left)
    right = np.concatenate([left[step:], n + np.arange(min(step, n))])
    return pd.factorize(left.astype(np.int64) * (2 * n) + right)[0].astype(np.int32)


def _grow(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Longest stretch around each place in which words ``period`` apart are equal: its start and its end."""
    n = len(levels[0])
    start, end = at.copy(), at.copy()
    for level in range(len(levels) - 1, -1, -1):
        names, step = levels[level], 1 << level
        where = np.flatnonzero(end + period + step <= n)
        end[where[names[end[where]] == names[end[where] + period[where]]]] += step
        where = np.flatnonzero(start >= step)
        start[where[names[start[where] - step] == names[start[where] - step + period[where]]]] -= step
    return start, end + period


def _direct_runs(words: np.ndarray, periods: range) -> Runs:
    """Runs of the given periods, and stretches of smaller periods too."""
    found = [(np.zeros(0, dtype=np.int64),) * 3]
    for q in periods[:max(0, len(words) - periods.start)]:
        breaks = np.concatenate([[-1], np.flatnonzero(words[q:] != words[:-q]), [len(words) - q]])
        long = np.flatnonzero(np.diff(breaks) - 1 >= max(MIN_WORDS, 2 * q) - q)
        found.append((breaks[long] + 1, breaks[long + 1] + q, np.full(len(long), q)))
    return tuple(map(np.concatenate, zip(*found)))


def _distinct(*parts: Runs) -> Runs:
    """Runs by place, each stretch with its smallest period only."""
    start, end, period = map(np.concatenate, zip(*parts))
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.ones(len(start), dtype=bool)
    first[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    return start[first], end[first], period[first]


def _selected(blocks: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Places whose block, or the one ``scale`` places on, has the least hash of all between; none in periodic stretches."""
    order = blocks.astype(np.uint32) * np.uint32(2654435761)
    least, width = order, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], order[scale:])
    chosen = (order[:len(least)] == least) | (order[scale:] == least)
    return np.flatnonzero(chosen & ~periodic[:len(least)])


def _equal_contexts(contexts: np.ndarray, places: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of all pairs of selected places with equal context, 6 to 12 scales apart."""
    places = places[np.lexsort((places, contexts[places]))]
    at, periods, first, k = [], [], np.arange(len(places)), 0
    while len(first):
        k += 1
        first = first[first + k < len(places)]
        distance = places[first + k] - places[first]
        near = (contexts[places[first + k]] == contexts[places[first]]) & (distance < 12 * scale)
        first, distance = first[near], distance[near]
        far = distance >= 6 * scale
        at.append(places[first[far]])
        periods.append(distance[far])
    return (np.concatenate(at), np.concatenate(periods)) if at else (places, places)


def _between_regions(levels: list[np.ndarray], runs: Runs, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods that neighbouring highly periodic stretches propose for this scale."""
    start, end, period = runs
    kept = np.flatnonzero((3 * period <= scale) & (end - start >= 4 * scale))
    start, end, period = (x[kept[np.argsort(start[kept], kind="stable")]] for x in runs)
    at, periods = [], []
    for k in range(1, min(6, len(start))):
        for edge in (start, end - 1):
            at.append(edge[:-k] if edge is start else edge[:-k] + 1 - period[:-k])
            periods.append(edge[k:] - edge[:-k])
    # Where two stretches of one period meet, all periods that carry the first into the second.
    for i in range(len(start) - 1):
        p, meet = int(period[i]), int(start[i + 1])
        if period[i + 1] != p or not 0 <= end[i] - meet < p:
            continue
        size = p.bit_length() - 1
        names, shifts = levels[size], np.arange(p, 2 * p)
        rest = p - (1 << size)
        same = (names[meet - shifts] == names[meet]) & (names[meet - shifts + rest] == names[meet + rest])
        for shift in shifts[same].tolist():
            many = np.arange(shift + max(0, -(-(6 * scale - shift) // p)) * p, 12 * scale, p)
            at.append(meet - many)
            periods.append(many)
    at, periods = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (at, periods))
    fits = (periods >= 6 * scale) & (periods < 12 * scale) & (at >= 0) & (at + periods < len(levels[0]))
    return at[fits], periods[fits]


def _texts_that(kept: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Whether each word is in a text that has a word for which ``kept`` holds."""
    first = np.flatnonzero(np.diff(texts, prepend=-1))
    return np.repeat(np.maximum.reduceat(kept, first), np.diff(first, append=len(texts)))


def find_runs(words: np.ndarray, texts: np.ndarray) -> Runs:
    """All runs of at least ``MIN_WORDS`` words, by start and period; places are counted over all texts.

    ``words`` numbers the words of texts one after the other, ``texts`` the text of each, in ascending order.
    """
    if not len(words):
        return (np.zeros(0, dtype=np.int64),) * 3
    # Equal words of two texts get two names, so that nothing is compared across texts.
    levels = [pd.factorize(texts.astype(np.int64) * (int(words.max()) + 1) + words)[0].astype(np.int32)]
    small = _direct_runs(levels[0], range(1, FEW_WORDS))
    # A run of a longer period repeats blocks of eight words; most texts do not.
    place = np.arange(len(words))
    while len(levels) < 4 and len(place):
        levels.append(_names(levels[-1], 1 << len(levels) - 1))
        kept = _texts_that((np.bincount(levels[-1]) > 1)[levels[-1]], texts[place])
        place, levels = place[kept], [names[kept] for names in levels]
    if not len(place):
        return _by_period(small)
    longest = int(np.bincount(texts[place]).max())
    while 1 << len(levels) <= longest:
        levels.append(_names(levels[-1], 1 << len(levels) - 1))
    runs = _distinct(_direct_runs(levels[0], range(1, DIRECT_PERIODS)))
    scale, level = FIRST_SCALE, FIRST_SCALE.bit_length() - 1
    while 12 * scale <= longest:
        start, end, period = runs
        region = (3 * period <= scale) & (end - start >= 2 * scale)
        periodic = np.zeros(len(place) + 1, dtype=np.int32)
        np.add.at(periodic, start[region], 1)
        np.add.at(periodic, end[region] - 2 * scale + 1, -1)
        selected = _selected(levels[level], scale, np.cumsum(periodic) > 0)
        proposals = _equal_contexts(levels[level + 1], selected, scale), _between_regions(levels, runs, scale)
        at, periods = map(np.concatenate, zip(*proposals))
        start, end = _grow(levels, at, periods)
        real = end - start >= 2 * periods
        runs = _distinct(runs, (start[real], end[real], periods[real]))
        scale, level = 2 * scale, level + 1
    start, end, period = runs
    return _by_period(_distinct(small, (place[start], place[end - 1] + 1, period)))


def _by_period(runs: Runs) -> Runs:
    start, end, period = _distinct(runs)
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _runs_of_texts(texts: list[str | None]) -> pd.DataFrame:
    parts = [_WORD.findall(text or "") for text in texts]
    sizes = np.array(list(map(len, parts)))
    words = np.array([word for part in parts for word in part], dtype=object)
    bounds = np.cumsum([0, *sizes])
    start, end, period = find_runs(pd.factorize(words)[0], np.repeat(np.arange(len(parts)), sizes))
    repeats = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, end, -1)
    kept = np.cumsum(repeats)[:-1] == 0
    of_text = np.searchsorted(start, bounds)
    rows = []
    for i, (first, last) in enumerate(zip(bounds, bounds[1:])):
        these = slice(of_text[i], of_text[i + 1])
        rows.append((start[these] - first, end[these] - start[these], period[these], " ".join(words[first:last][kept[first:last]])))
    return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])


def with_runs(docs: DataFrame, text: str = "text", into: str = "repeats") -> DataFrame:
    """Add the runs of ``text``, of at least ``MIN_WORDS`` words, and the text without what they repeat.

    The column ``into``, which replaces one of that name, holds ``runs`` (an array of ``start``, ``length`` and ``period`` in
    words, by start and period) and ``collapsed``: the words that no run repeats, joined by spaces.  White space
    separates words; letter case matters.  Null, empty and blank texts have no runs and an empty ``collapsed``.  Long texts are
    searched whole.  A table without rows stays one.
    """

    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            part = texts.str.len().fillna(0).cumsum() // _AT_ONCE
            yield from (_runs_of_texts(some.tolist()) for _, some in texts.groupby(part))

    found = search(text)
    runs = F.arrays_zip(found["starts"].alias("start"), found["lengths"].alias("length"), found["periods"].alias("period"))
    return docs.withColumn(into, F.struct(
        runs.cast("array<struct<start:bigint,length:bigint,period:bigint>>").alias("runs"), found["collapsed"].alias("collapsed")))
