"""Gradient-boosted trees for a yes/no label, fitted in short Spark jobs over binned rows.

Each feature value is kept as one byte, the number of its bin, so that training rows in the hundreds of
millions stay in the executors' storage (or on their disks). A tree grows level by level: every level is
one pass in which the tasks add up, per open node, feature and bin, the rows and what the trees so far got
wrong. Of two nodes that share a parent, only the smaller one is counted. Only these sums, whose size doesn't depend on the rows, reach the driver, which picks the splits.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import shared_root, ship_package

BLOCK = 1 << 16  # rows that are handled at once in a task
HELD = 64  # blocks of a task, at most
CHECKPOINT = 50  # rounds after which the rows' margins are saved
REPEATED = 5  # trees that every pass adds again, at most: this takes less time than to save all margins after each
TOGETHER = 1 << 11  # features are counted in one go while their bins have no more combinations than this


class Block(NamedTuple):
    """Some training rows and where boosting stands with them."""

    bins: np.ndarray  # feature x row
    positive: np.ndarray
    margin: np.ndarray  # sum of the trees, up to the latest few
    seed: int


class GrownTree(NamedTuple):
    """A tree whose node k has the children 2k + 1 and 2k + 2. Leaves have feature -1."""

    feature: np.ndarray
    bin: np.ndarray  # rows up to this bin go left
    gain: np.ndarray
    weight: np.ndarray  # of the training rows in the node
    total: np.ndarray  # their weighted residuals
    rows: np.ndarray

    @property
    def value(self) -> np.ndarray:
        return self.total / np.maximum(self.weight, 1e-300)


def _empty_tree(depth: int) -> GrownTree:
    size = 2 ** (depth + 1) - 1
    return GrownTree(np.full(size, -1), np.zeros(size, dtype=np.int64), *(np.zeros(size) for _ in range(4)))


def thresholds(rows: DataFrame, columns: list[str], max_bins: int) -> list[np.ndarray]:
    """Increasing thresholds of each column that cut its values into at most ``max_bins`` bins of about equal
    size. Columns of few values get a bin for each."""
    grid = F.expr(f"array({', '.join(f'{k / 1000}D' for k in range(1001))})")  # parsed once, not made value by value
    found = rows.agg(*[F.percentile_approx(c, grid).alias(c) for c in columns]).first()
    out = []
    for c in columns:
        values = np.unique(found[c])
        below = np.arange(len(values) - 1)
        if len(values) > max_bins:
            cuts = np.unique(np.array(found[c])[[k * 1000 // max_bins for k in range(1, max_bins)]])
            below = np.searchsorted(values, cuts[cuts < values[-1]])
        out.append((values[below] + values[below + 1]) / 2)
    return out


def _binned(edges: list[np.ndarray], n_from: int, n_to: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (features, then the label) as blocks of bytes. The blocks of each of ``n_from`` tasks are dealt in turn to
    ``n_to`` later ones; the tasks begin at different places, so that all get equally many."""
    task = TaskContext.get().partitionId()
    place = count()

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        *values, label = (c.to_numpy() for c in pa.Table.from_batches(held).columns)
        bins = np.stack([np.searchsorted(e, v) for e, v in zip(edges, values)]).astype(np.uint8)
        k = next(place)
        row = {"task": (task * n_to // n_from + k) % n_to, "place": k * n_from + task, "bins": bins.tobytes(), "positive": (label == 1).tobytes()}
        return pa.RecordBatch.from_pylist([row])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK:
            yield block(held)
            held = []
    if sum(b.num_rows for b in held):
        yield block(held)


def blocks_of(rows: DataFrame, columns: list[str], edges: list[np.ndarray]) -> DataFrame:
    """``rows`` as blocks in as many equal partitions as there are cores, or a multiple of that: with one partition more,
    every pass would take twice as long. Few rows get fewer, as a task for less than a block takes longer to hand out
    than to run."""
    cores = max(rows.sparkSession.sparkContext.defaultParallelism, 1)
    n_blocks = max(1, -(-rows.count() // BLOCK))
    n_to = min(n_blocks, cores * -(-n_blocks // (cores * HELD)))
    binned = partial(_binned, edges, max(1, rows.rdd.getNumPartitions()), n_to)
    blocks = rows.select(*columns, "label").mapInArrow(binned, "task long, place long, bins binary, positive binary")
    return blocks.repartitionById(n_to, F.col("task").cast("int")).sortWithinPartitions("place").select("bins", "positive")


def _opened(row) -> Block:
    positive = np.frombuffer(row["positive"], dtype=bool)
    return Block(np.frombuffer(row["bins"], dtype=np.uint8).reshape(-1, len(positive)), positive, np.zeros(len(positive)), zlib.crc32(row["bins"]))


def _nodes(tree: GrownTree, bins: np.ndarray, levels: int) -> np.ndarray:
    """The node that each row has reached after ``levels`` splits."""
    node = np.zeros(bins.shape[1], dtype=np.min_scalar_type(len(tree.feature)))
    for k in range(2**levels - 1):
        if tree.feature[k] >= 0:  # from k to 2k + 1 or 2k + 2, all in bytes, as conversions take longer
            right = (bins[tree.feature[k]] > int(tree.bin[k])).view(np.uint8)
            node += (node == k).view(np.uint8) * (right + node.dtype.type(k + 1))
    return node


def _margin(trees: list[tuple[float, GrownTree]], block: Block, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Margins of the block's ``rows`` after adding ``trees``, each times its step."""
    margin = block.margin[rows]
    for step, tree in trees:
        levels = int(math.log2(len(tree.feature) + 1)) - 1
        margin = margin + (step * tree.value)[_nodes(tree, block.bins, levels)[rows]]
    return margin


def _advanced(trees: list[tuple[float, GrownTree]], block: Block) -> Block:
    return block._replace(margin=_margin(trees, block))


class Target(NamedTuple):
    """What the next tree is fitted to: the labels as 1 and -1 for the first one, the falling slope of the logistic
    loss for later ones. It sees a ``share`` of the rows."""

    first: bool
    positive_weight: float
    share: float
    seed: tuple[int, int]

    def sampled(self, block: Block) -> np.ndarray:
        """Whether the tree sees each row."""
        n = len(block.positive)
        drawn = np.random.default_rng((*self.seed, block.seed)).bit_generator.random_raw((n + 1) // 2)
        return drawn.view(np.uint32)[:n] < math.ceil(float(np.float32(self.share)) * 2**24) * 2**8

    def residuals(self, margin: np.ndarray, n_negative: int) -> np.ndarray:
        """Residuals times weights of rows with these margins, the first ``n_negative`` of which are negative."""
        out = np.empty(len(margin))
        for part, sign, weight in ((slice(n_negative), -1, 1.0), (slice(n_negative, None), 1, self.positive_weight)):
            if self.first:
                out[part] = sign * weight
            else:
                slope = np.multiply(margin[part], 2 * sign, out=out[part])
                np.exp(np.minimum(slope, 700, out=slope), out=slope)
                slope += 1
                np.divide(4 * sign * weight, slope, out=slope)
        return out


def _groups(n_bins: list[int]) -> list[list[int]]:
    """Features that are counted together, those of few bins first."""
    out: list[list[int]] = []
    for f in sorted(range(len(n_bins)), key=n_bins.__getitem__):
        if out and math.prod(n_bins[g] for g in out[-1]) * n_bins[f] <= TOGETHER:
            out[-1].append(f)
        else:
            out.append([f])
    return out


def _smaller(tree: GrownTree, level: int) -> np.ndarray:
    """Of each two nodes of ``level`` that share a parent, the one with fewer rows: only these are counted."""
    left = np.arange(2**level - 1, 2 ** (level + 1) - 1, 2)
    return left + (tree.rows[left + 1] < tree.rows[left]) if level else left


def _sums(latest: list[tuple[float, GrownTree]], target: Target, tree: GrownTree, level: int, n_bins: list[int], blocks: Iterator[Block]) -> Iterator[np.ndarray]:
    """Negative rows, positive rows and residuals by feature, counted node of ``level`` and bin, over a task's sampled
    rows. ``latest``: trees that the blocks' margins lack."""
    counted = _smaller(tree, level)
    groups = _groups(n_bins)
    shapes = [(len(counted), 2, *(n_bins[f] for f in group)) for group in groups]
    totals = [np.zeros((2, math.prod(shape))) for shape in shapes]
    small = np.min_scalar_type(max(map(math.prod, shapes)))  # holds a row's place in the sums
    for b in blocks:
        node, seen = _nodes(tree, b.bins, level), target.sampled(b)
        place = np.zeros(len(node), dtype=small)
        if level:
            reached = [node == k for k in counted.tolist()]
            seen &= np.logical_or.reduce(reached)
            for k, here in enumerate(reached):
                place += here.view(np.uint8) * small.type(2 * k)
        place += b.positive.view(np.uint8)
        negative, positive = np.flatnonzero(seen & ~b.positive), np.flatnonzero(seen & b.positive)
        rows = np.concatenate([negative, positive])
        residuals = target.residuals(_margin([] if target.first else latest, b, rows), len(negative))
        for group, total in zip(groups, totals):
            at = place.copy()
            for f in group:
                at *= small.type(n_bins[f])
                at += b.bins[f]
            at = at[rows].astype(np.intp)
            total[0] += np.bincount(at, minlength=total.shape[1])
            total[1] += np.bincount(at, weights=residuals, minlength=total.shape[1])
    out = np.zeros((3, len(n_bins), len(counted), max(n_bins)))
    for group, shape, total in zip(groups, shapes, totals):
        rows, residuals = total.reshape(2, *shape)
        for k, f in enumerate(group):
            others = tuple(2 + j for j in range(len(group)) if j != k)
            by_class = rows.sum(axis=others)
            out[:, f, :, : n_bins[f]] = by_class[:, 0], by_class[:, 1], residuals.sum(axis=(1, *others))
    yield out


def _with_siblings(tree: GrownTree, level: int, counted: np.ndarray, parents: np.ndarray | None) -> np.ndarray:
    """Sums of all nodes of ``level``: those not ``counted`` have what their parent has and their sibling lacks."""
    if parents is None:
        return counted
    out = np.repeat(parents, 2, axis=2)
    nodes = _smaller(tree, level) - (2**level - 1)
    out[:, :, nodes ^ 1] -= counted
    out[:, :, nodes] = counted
    return out


def _split(tree: GrownTree, level: int, sums: np.ndarray, positive_weight: float, min_rows: int, n_tried: int, rng: np.random.Generator) -> bool:
    """Split the nodes of ``level`` where that lowers the variance of the residuals most, among ``n_tried`` features
    drawn for each node. False if none can be split."""
    rows, weight, total = sums[0] + sums[1], sums[0] + positive_weight * sums[1], sums[2]
    start = 2**level - 1
    for k in range(2**level):
        node = start + k
        if level == 0:
            tree.rows[0], tree.weight[0], tree.total[0] = (x[0, 0].sum() for x in (rows, weight, total))
        if tree.rows[node] < 2 * min_rows:
            continue
        left = [np.cumsum(x[:, k], axis=1)[:, :-1] for x in (rows, weight, total)]
        right = [x[node] - part for x, part in zip((tree.rows, tree.weight, tree.total), left)]
        allowed = (left[0] >= min_rows) & (right[0] >= min_rows)
        allowed[rng.permutation(len(rows))[n_tried:]] = False
        if not allowed.any():
            continue
        parts = (np.where(allowed, t, 0) ** 2 / np.where(allowed, w, 1) for _, w, t in (left, right))
        gain = np.where(allowed, (sum(parts) - tree.total[node] ** 2 / tree.weight[node]) / tree.weight[node], 0)
        f, b = np.unravel_index(np.argmax(gain), gain.shape)
        if gain[f, b] <= 1e-12:
            continue
        tree.feature[node], tree.bin[node], tree.gain[node] = f, b, gain[f, b]
        for child, side in ((2 * node + 1, left), (2 * node + 2, right)):
            tree.rows[child], tree.weight[child], tree.total[child] = (x[f, b] for x in side)
    return bool((tree.feature[start : 2 * start + 1] >= 0).any())


def grow_trees(rows: DataFrame, columns: list[str], edges: list[np.ndarray], positive_weight: float, params) -> list[GrownTree]:
    """Boosted trees of ``rows`` with the double ``columns`` and a ``label`` of 0 or 1. ``edges``: the thresholds
    between each column's bins. The first tree counts in full, the others times the learning rate."""
    spark = rows.sparkSession
    shared_root(spark)
    ship_package(spark)
    state: RDD = blocks_of(rows, columns, edges).rdd.map(_opened)
    n_bins, n_tried = [len(e) + 1 for e in edges], math.ceil(params.feature_sample * len(columns))
    state.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    trees: list[GrownTree] = []
    latest: list[tuple[float, GrownTree]] = []  # not yet in the margins of ``state``
    for k in range(params.rounds):
        before = None
        if len(latest) == REPEATED:
            before, state = state, state.map(partial(_advanced, latest))
            state.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if k % CHECKPOINT == 0:
                state.checkpoint()
            latest = []
        target = Target(k == 0, positive_weight, params.row_sample, (params.seed, k))
        tree, rng = _empty_tree(params.depth), np.random.default_rng((params.seed, k))
        sums = None
        for level in range(params.depth):
            counted = state.mapPartitions(partial(_sums, latest, target, tree, level, n_bins)).reduce(np.add)
            sums = _with_siblings(tree, level, counted, sums)
            if not _split(tree, level, sums, positive_weight, params.min_rows_per_node, n_tried, rng):
                break
        if before:
            before.unpersist()
        trees.append(tree)
        latest.append((params.learning_rate if k else 1.0, tree))
    state.unpersist()
    return trees


def as_classifier(spark: SparkSession, trees: list[GrownTree], edges: list[np.ndarray], learning_rate: float) -> GBTClassificationModel:
    """The trees as MLlib's boosted-tree model, which scores, saves and loads them. Of the training rows, nodes keep
    weight, number and mean, but not the variance."""
    gateway, ml = spark.sparkContext._gateway, spark._jvm.org.apache.spark.ml
    calculator = spark._jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator

    def array(kind, values: list):
        out = gateway.new_array(kind, len(values))
        for k, v in enumerate(values):
            out[k] = v
        return out

    def node(tree: GrownTree, value: list[float], k: int):
        weight, total = float(tree.weight[k]), float(tree.total[k])
        stats = calculator(array(gateway.jvm.double, [weight, total, total * value[k]]), int(tree.rows[k]))
        f = int(tree.feature[k])
        if f < 0:
            return ml.tree.LeafNode(value[k], 0.0, stats)
        split = ml.tree.ContinuousSplit(f, float(edges[f][tree.bin[k]]))
        return ml.tree.InternalNode(value[k], 0.0, float(tree.gain[k]), node(tree, value, 2 * k + 1), node(tree, value, 2 * k + 2), split, stats)

    made = [ml.regression.DecisionTreeRegressionModel(node(t, t.value.tolist(), 0), len(edges)) for t in trees]
    weights = [1.0] + [learning_rate] * (len(trees) - 1)
    name = f"GBTClassifier_{uuid.uuid4().hex[:12]}"
    made = array(ml.regression.DecisionTreeRegressionModel, made)
    return GBTClassificationModel(ml.classification.GBTClassificationModel(name, made, array(gateway.jvm.double, weights), len(edges), 2))
