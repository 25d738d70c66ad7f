"""Regression trees grown level by level from histograms of binned feature values.

The rows stay spread over the cluster as blocks: row numbers, one byte for the bin of each feature, what is left to explain,
the label, and whether trees learn from the row.  For each level of a tree every task sums up its rows by node and bin; only these sums reach the driver,
which picks the best split of each node.  Of two children only the smaller is summed up; the other is what remains of
their parent.  The size of the sums follows from the tree's depth and the number of bins, not the rows.

Trees that follow each other mostly begin with splits on the same few features.  The first sums are therefore kept apart by the
bins of those features: levels that split on nothing else follow from them without another pass over the rows.
"""

from __future__ import annotations

import gc
import sys

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 100_000
# Most combinations of bins by which a tree's first sums are kept apart.
MOST_GROUPS = 100
BLOCK = ("ids", "codes", "rest", "label", "train")
# One node's fields: split feature (-1: a leaf) and last bin on its left, first child, gain, and the rows' count, sum and sum of squares.
NODE = [("feature", "i4"), ("bin", "i4"), ("left", "i4"), ("gain", "f8"), ("n", "f8"), ("sum", "f8"), ("squares", "f8")]


def value_bins(rows: DataFrame, max_bins: int, seed: int) -> dict:
    """Upper bounds of each feature's bins and its most frequent bin, from all rows or a bounded sample of many."""
    most = max(max_bins ** 2, 10_000)
    n = rows.count()
    seen = rows.select("features") if n <= most else rows.select("features").sample(most / n, seed)
    values = np.array([r[0].toArray() for r in seen.collect()])
    bounds, usual = [], []
    for column in values.T:
        found = np.unique(column)
        last = np.arange(len(found) - 1)
        if len(found) > max_bins:
            steps = np.quantile(column, np.linspace(0, 1, max_bins + 1)[1:-1], method="lower")
            last = np.unique(np.searchsorted(found, steps))
            last = last[last < len(found) - 1]
        bounds.append((found[last] + found[last + 1]) / 2)
        usual.append(np.bincount(np.searchsorted(bounds[-1], column)).argmax())
    sizes = np.array([len(b) + 1 for b in bounds])
    return {"bounds": bounds, "usual": np.array(usual), "start": np.cumsum(sizes) - sizes, "cells": int(sizes.sum()),
            "kind": np.uint8 if sizes.max() <= 256 else np.int32}


def binned_blocks(rows: DataFrame, bins: dict) -> RDD:
    """Blocks of ``rows``, which hold ``row``, ``features``, ``rest``, ``label`` and ``train``, spread evenly over the cluster."""
    bounds, kind = bins["bounds"], bins["kind"]

    def block(parts):
        return pa.RecordBatch.from_pydict({name: [np.concatenate(held, axis=-1).tobytes()] for name, held in zip(BLOCK, zip(*parts))})

    def encode(batches):
        parts, held = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column("values").flatten().to_numpy().reshape(batch.num_rows, -1)
            codes = np.array([np.searchsorted(b, v) for b, v in zip(bounds, values.T)], dtype=kind)
            parts.append((batch.column("row").to_numpy(), codes, batch.column("rest").to_numpy(), batch.column("label").to_numpy(),
                          batch.column("train").to_numpy(zero_copy_only=False)))
            held += batch.num_rows
            if held >= BLOCK_ROWS:
                yield block(parts)
                parts, held = [], 0
        if parts:
            yield block(parts)

    def arrays(r):
        return (np.frombuffer(r["ids"], np.uint64), np.frombuffer(r["codes"], kind).reshape(len(bounds), -1), np.frombuffer(r["rest"]),
                np.frombuffer(r["label"]), np.frombuffer(r["train"], bool))

    tasks = rows.sparkSession.sparkContext.defaultParallelism
    spread = rows.select("row", vector_to_array("features").alias("values"), "rest", "label", "train").repartition(tasks, "row")
    return spread.mapInArrow(encode, ", ".join(f"{name} binary" for name in BLOCK)).rdd.map(arrays).persist(StorageLevel.MEMORY_AND_DISK)


def _drawn(ids: np.ndarray, share: float, seed: int, number: int) -> np.ndarray:
    """Whether each row belongs to a tree's sample, by a hash of its number."""
    x = ids * np.uint64(0x9E3779B97F4A7C15) + np.uint64((seed * 1_000_003 + number) * 0xD1B54A32D192ED03 % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x ^ (x >> np.uint64(31))) >> np.uint64(11) < share * 2.0 ** 53


def _node_of(codes: np.ndarray, tree: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
    """The node that each row ends in, or each of some ``rows``."""
    place = np.arange(codes.shape[1]) if rows is None else rows
    ends, flat = tree["feature"] < 0, codes.ravel()
    # A row that has reached its last node stays there: no bin lies to the right of the highest code.
    start = np.where(ends, 0, tree["feature"]).astype(np.int64) * codes.shape[1]
    last = np.where(ends, np.iinfo(codes.dtype).max, tree["bin"]).astype(codes.dtype)
    following = np.where(ends, np.arange(len(tree)), tree["left"]).astype(np.int64)
    at, level = np.zeros(len(place), np.int64), np.array([0])
    while len(level := level[~ends[level]]):
        at = following.take(at) + (flat.take(start.take(at) + place) > last.take(at))
        level = np.concatenate([tree["left"][level], tree["left"][level] + 1])
    return at


def _by_node(codes: np.ndarray, use: np.ndarray, tree: np.ndarray, front: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the rows ``use`` that end in a node of ``front``, and its place there."""
    slot = np.full(len(tree), -1)
    slot[front] = np.arange(len(front))
    slots = slot.take(_node_of(codes, tree, use))
    inside = np.flatnonzero(slots >= 0)
    return use.take(inside), slots.take(inside)


def _sums(codes: np.ndarray, rest: np.ndarray, use: np.ndarray, slots: np.ndarray, n: int, bins: dict) -> np.ndarray:
    """Count, sum and sum of squares of the rows ``use`` by their ``slots`` (of ``n``) and bin; the last cell holds the whole slot.

    Rows in a feature's most frequent bin are left out: they follow from the others.
    """
    rest = rest.take(use)
    squares = rest * rest
    sums = np.zeros((3, n, bins["cells"] + 1))
    sums[:, :, -1] = [np.bincount(slots, w, n) for w in (None, rest, squares)]
    # Feature by feature, so that what is held at a time stays small.
    for code, usual, start, end in zip(codes, bins["usual"], bins["start"], [*bins["start"][1:], bins["cells"]]):
        code = code.take(use)
        other = np.flatnonzero(code != usual)
        cell, size = slots.take(other) * (end - start) + code.take(other), n * (end - start)
        for total, w in zip(sums, (None, rest.take(other), squares.take(other))):
            total[:, start:end] = np.bincount(cell, w, size).reshape(n, -1)
    return sums


def _leading(tree: np.ndarray | None, sizes: np.ndarray) -> list[int]:
    """The features that a tree splits on first, as long as there are few combinations of their bins."""
    features, groups = [], 1
    for feature in [] if tree is None else tree["feature"][:7].tolist():
        if feature >= 0 and feature not in features and groups * sizes[feature] <= MOST_GROUPS:
            features.append(feature)
            groups *= sizes[feature]
    return features


def grow_tree(blocks: RDD, bins: dict, max_depth: int, min_rows: int, share: float, seed: int, number: int,
              before: np.ndarray | None = None) -> np.ndarray:
    """One tree for a sample of the blocks' rows, as an array of ``NODE`` with the root first.

    The tree grown ``before`` it only tells which features to expect in the first splits.
    """
    start, sizes = bins["start"], np.diff([*bins["start"], bins["cells"]])

    def summed_up(place, n: int) -> np.ndarray:
        """The sums of all drawn rows by the slot in which ``place`` puts them."""
        def level(part):
            # Python workers collect garbage after each task; what is loaded for good need not be searched every time.
            if not gc.get_freeze_count():
                gc.freeze()
            total = 0
            for ids, codes, rest, _, train in part:
                total = total + _sums(codes, rest, *place(codes, np.flatnonzero(train & _drawn(ids, share, seed, number))), n, bins)
            return [] if isinstance(total, int) else [total]

        # With many tasks, their sums are first added up in groups.
        sums = blocks.mapPartitions(level).treeReduce(lambda a, b: a + b, 1 if blocks.getNumPartitions() <= 16 else 2)
        sums[:, :, start + bins["usual"]] = sums[:, :, -1:] - np.add.reduceat(sums[:, :, :-1], start, axis=2)
        return sums

    leading = _leading(before, sizes)
    shape = tuple(sizes[leading].tolist())
    n_groups = int(np.prod(shape, dtype=int))
    # For each leading feature, its bin in every group.
    group_bins = dict(zip(leading, np.indices(shape).reshape(len(shape), n_groups)))

    def by_group(codes, use):
        slots = np.zeros(len(use), np.int64)
        for feature, size in zip(leading, shape):
            slots = slots * size + codes[feature].take(use)
        return use, slots

    groups = summed_up(by_group, n_groups)
    tree = np.array([(-1, 0, 0, 0, 0, 0, 0)], NODE)
    # The nodes to split, those of them to sum up, the sums of their parents, and the groups in each node while they tell its rows.
    front = summed = np.array([0])
    parents, held = None, [np.full(n_groups, True)]
    for depth in range(max_depth):
        if held:
            sums = np.stack([groups[:, these].sum(axis=1) for these in held], axis=1)
        else:
            sums = summed_up(lambda codes, use, tree=tree, front=summed: _by_node(codes, use, tree, front), len(summed))
            both = np.stack([sums, parents - sums], axis=2)
            smaller_right = (summed != front[::2])
            both[:, smaller_right] = both[:, smaller_right, ::-1]
            sums = both.reshape(3, len(front), -1)
        whole, cells = sums[:, :, -1:], sums[:, :, :-1]
        if depth == 0:
            tree["n"], tree["sum"], tree["squares"] = whole[:, 0, 0]
        left = np.concatenate([np.cumsum(part, axis=2) for part in np.split(cells, start[1:], axis=2)], axis=2)
        right = whole - left
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = (left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole[1] ** 2 / whole[0]) / whole[0]
        gain = np.where((left[0] >= max(min_rows, 1)) & (right[0] >= max(min_rows, 1)), gain, 0.0)
        best = gain.argmax(axis=1)
        children, split = [], []
        for i, (node, cell) in enumerate(zip(front, best)):
            # Less is rounding.
            if gain[i, cell] <= 1e-12 * whole[2, i, 0] / max(whole[0, i, 0], 1):
                continue
            feature = np.searchsorted(start, cell, side="right") - 1
            for name, value in (("feature", feature), ("bin", cell - start[feature]), ("left", len(tree) + len(children)), ("gain", gain[i, cell])):
                tree[name][node] = value
            split.append(i)
            children += [(-1, 0, 0, 0, *side[:, i, cell]) for side in (left, right)]
        if not children:
            break
        if held and set(tree["feature"][front[split]].tolist()) <= set(leading):
            lower = [group_bins[tree["feature"][front[i]]] <= tree["bin"][front[i]] for i in split]
            held = [held[i] & side for i, low in zip(split, lower) for side in (low, ~low)]
        else:
            held = []
        front, parents = np.arange(len(tree), len(tree) + len(children)), sums[:, split]
        tree = np.concatenate([tree, np.array(children, NODE)])
        summed = front[::2] + (tree["n"][front[1::2]] < tree["n"][front[::2]])
    return tree


def _steps(tree: np.ndarray, rate: float) -> np.ndarray:
    """What the tree adds to the prediction of the rows in each node."""
    return rate * tree["sum"] / np.maximum(tree["n"], 1)


def without_explained(blocks: RDD, tree: np.ndarray, rate: float) -> RDD:
    """The blocks with less left to explain: the tree's prediction times ``rate``."""
    step = _steps(tree, rate)
    return blocks.map(lambda b: (*b[:2], b[2] - step[_node_of(b[1], tree)], *b[3:])).persist(StorageLevel.MEMORY_AND_DISK)


def fitted_by_round(spark: SparkSession, blocks: RDD, bins: dict, trees: list[np.ndarray], rate: float, held_out_only: bool) -> DataFrame:
    """Each row's ``label``, ``train`` and predictions after each of the last ``trees``, which the blocks no longer have to explain.

    With ``held_out_only``, rows that trees learn from are left out.
    """
    def follow(batches):
        for batch in batches:
            for codes, rest, label, train in zip(*(batch.column(name) for name in BLOCK[1:])):
                rest, label, train = np.frombuffer(rest.as_buffer()), np.frombuffer(label.as_buffer()), np.frombuffer(train.as_buffer(), bool)
                codes = np.frombuffer(codes.as_buffer(), bins["kind"]).reshape(-1, len(label))
                fitted = np.empty((len(label), len(trees)))
                for i in reversed(range(len(trees))):
                    fitted[:, i] = label - rest
                    rest = rest + _steps(trees[i], rate)[_node_of(codes, trees[i])]
                for at in range(0, len(label), 10_000):
                    some = fitted[at:at + 10_000]
                    ends = pa.array(np.arange(0, some.size + 1, len(trees), dtype=np.int32))
                    yield pa.RecordBatch.from_pydict({"label": label[at:at + 10_000], "train": train[at:at + 10_000],
                                                      "fitted": pa.ListArray.from_arrays(ends, pa.array(some.ravel()))})

    def measured(block):
        ids, codes, rest, label, train = block
        use = np.flatnonzero(~train)
        return ids[use], codes[:, use], rest[use], label[use], train[use]

    stored = (blocks.map(measured).filter(lambda b: len(b[0])) if held_out_only else blocks).map(lambda b: tuple(part.tobytes() for part in b))
    frame = spark.createDataFrame(stored, ", ".join(f"{name} binary" for name in BLOCK), verifySchema=False)
    return frame.mapInArrow(follow, "label double, train boolean, fitted array<double>")


def node_rows(tree: np.ndarray, number: int, bins: dict) -> list[tuple]:
    """The tree's nodes as Spark ML saves them."""
    rows = []
    for i, node in enumerate(tree.tolist()):
        feature, last, left, gain, n, total, squares = node
        mean = total / max(n, 1)
        split = (feature, [float(bins["bounds"][feature][last])], -1) if feature >= 0 else (-1, [], -1)
        rows.append((number, (i, mean, max(squares / max(n, 1) - mean ** 2, 0.0), [n, total, squares], int(n), gain if feature >= 0 else -1.0,
                              left if feature >= 0 else -1, left + 1 if feature >= 0 else -1, split)))
    return rows
