"""Histogram-based gradient-boosted trees, trained on cached blocks of binned rows.

Binning, losses and splits match MLlib's boosting, without row subsampling. Each row is cached as one code per
feature group. Only the smaller of two sibling nodes is aggregated; the other's histogram is derived by subtracting
it from the parent's. Small fits run concurrently, one task each. Large fits train in lockstep, so one job computes a
tree level for all of them. All sums are exact, so the trees do not depend on the partition count or on the other fits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from chalkline.functions.numbers import logistic
from chalkline.operators.bundles import coalesce_batches
from chalkline.workspace import map_concurrently

# Number of quantile bins per feature, and the approximate sample size used to compute their edges.
BINS, ROWS_FOR_BINS = 32, 10_000
# Keeps node IDs within one byte.
MAX_DEPTH = 7
# Below the lower bound (about 25 MB of binned rows), task startup costs more than the work itself.
ROWS_PER_TASK = (1_000_000, 16_000_000)
ROWS_PER_BLOCK = 1 << 17
# Maximum rows per core across fits trained in lockstep (about 450 MB of cache per core).
MAX_LOCKSTEP_ROWS = 8_000_000
# Maximum rows for a fit trained in a single task (about 170 MB in Python).
ROWS_ALONE = 6_000_000

# Intervals, in trees, for updating the cached margins and for rebuilding them to keep their lineage short.
_CATCH_UP, _REBUILD = 4, 32
# Maximum bin combinations for a group of features that share a joint histogram.
_MAX_JOINT_BINS = 2048
# Rows per histogram update, chosen so that the rows and histograms both fit in the CPU cache.
_ROWS_PER_SUM = 1 << 14
# Above this partition count, histograms are merged on the executors before reaching the driver.
_DIRECT_SUM_THRESHOLD = 256
_PACKED_SCHEMA = "fit bigint, codes binary, labels binary, label_type string"

# Fit index, codes by feature group and row, labels, and margins (the sum of the trees so far).
Block = tuple[int, np.ndarray, np.ndarray, np.ndarray]
# Maps a feature index to each row's bin.
BinLookup = Callable[[int], np.ndarray]
# Maps a fit index to its row counts and target sums by node, feature and bin.
Histograms = dict[int, np.ndarray]
# Node ID, feature index and the last bin that goes left. The root is 1, and node n has children 2n and 2n + 1.
Split = tuple[int, int, int]
# The splits, parents first, and each node's value.
Tree = tuple[Sequence[Split], Sequence[float]]
# Maps each fit with an unfinished tree to its current splits and the nodes that need histograms.
HistogramRequests = dict[int, tuple[Sequence[Split], Sequence[int]]]


class TrainingSet(NamedTuple):
    """Training ``rows`` (features, then the label), with their ``count`` and the label's sum of ``squares``.

    ``draw`` takes a fraction and a seed and samples the rows used for binning. It defaults to ``drawn_by_position``.
    """

    rows: DataFrame
    count: int
    squares: float
    draw: Callable[[float, int], DataFrame] | None = None


@dataclass(frozen=True)
class Ensemble:
    """A fitted ensemble: each feature's bin ``edges`` and the ``trees`` whose outputs sum to the prediction."""

    edges: Sequence[Sequence[float]]
    trees: Sequence[Tree]
    classifies: bool

    def score(self, features: Sequence[Column]) -> Column:
        """Return the predicted label, or the positive-class probability for a classifier."""
        edges = self.edges
        trees = [_index_leaves_by_path(tree) for tree in self.trees]

        def predict_margin(*columns):
            bins = _assign_bins(columns, edges)
            return pa.array(
                _update_margins(bins.__getitem__, np.zeros(bins.shape[1]), trees)
            )

        margin = arrow_udf(predict_margin, "double")(*features)
        return logistic(2 * margin) if self.classifies else margin


def fit_ensemble(
    train_df: DataFrame,
    count: int,
    squares: float,
    is_classifier: bool,
    trees: int,
    depth: int,
    step: float,
    seed: int,
) -> Ensemble:
    """Run ``fit_ensembles`` on a single ``TrainingSet``."""
    return fit_ensembles(
        [TrainingSet(train_df, count, squares)], is_classifier, trees, depth, step, seed
    )[0]


def fit_ensembles(
    fits: Sequence[TrainingSet],
    is_classifier: bool,
    trees: int,
    depth: int,
    step: float,
    seed: int,
) -> list[Ensemble]:
    """Fit one ensemble per training set, using logistic loss for classification and squared error for regression."""
    spark = fits[0].rows.sparkSession
    (min_rows, max_rows), cores = ROWS_PER_TASK, spark.sparkContext.defaultParallelism
    edges = map_concurrently(spark, lambda fit: _find_bin_edges(fit, seed), fits)
    codings = [
        _BinEncoding(fit_edges, fit.count, fit.squares, is_classifier)
        for fit, fit_edges in zip(fits, edges)
    ]
    grow = partial(_grow_trees, trees=trees, depth=depth, step=step)

    def build_blocks(indices: Sequence[int], tasks: int) -> RDD[Block]:
        packed = [
            fits[i].rows.mapInArrow(
                partial(_pack_blocks, fit, edges[i], codings[i]), _PACKED_SCHEMA
            )
            for fit, i in enumerate(indices)
        ]
        return _rebalance_blocks(reduce(DataFrame.union, packed), tasks)

    def fit_in_single_task(i: int) -> dict[int, list[Tree]]:
        coding = codings[i]
        (fit_trees,) = (
            build_blocks([i], 1)
            .mapPartitions(lambda blocks: grow(_LocalBlocks(blocks, coding), 1))
            .collect()
        )
        return {i: fit_trees}

    def fit_in_lockstep(indices: Sequence[int]) -> dict[int, list[Tree]]:
        count = sum(fits[i].count for i in indices)
        tasks = min(
            math.ceil(count / min_rows),
            max(cores, 2) * math.ceil(count / max_rows / cores),
        )
        cached = _CachedBlocks(
            build_blocks(indices, tasks), [codings[i] for i in indices]
        )
        try:
            return dict(zip(indices, grow(cached, len(indices))))
        finally:
            cached.release()

    # Keeping rows in one task is much cheaper than repeatedly scanning a cache, even if half the cores are idle.
    single_task_limit = max(
        min_rows, min(2 * sum(fit.count for fit in fits) / cores, ROWS_ALONE)
    )
    small_fits, large_batches = [], []
    for i, fit in enumerate(fits):
        if fit.count <= single_task_limit:
            small_fits.append(i)
        elif (
            large_batches
            and sum(fits[j].count for j in (*large_batches[-1], i))
            <= cores * MAX_LOCKSTEP_ROWS
        ):
            large_batches[-1].append(i)
        else:
            large_batches.append([i])
    results = [
        *map_concurrently(spark, fit_in_single_task, small_fits),
        *map(fit_in_lockstep, large_batches),
    ]
    trees_by_fit = {
        i: fit_trees for result in results for i, fit_trees in result.items()
    }
    return [
        Ensemble(fit_edges, trees_by_fit[i], is_classifier)
        for i, fit_edges in enumerate(edges)
    ]


class _BinEncoding:
    """Encodes a fit's bins as one code per feature group and quantises its targets to integers."""

    def __init__(
        self,
        edges: Sequence[Sequence[float]],
        count: int,
        squares: float,
        is_classifier: bool,
    ) -> None:
        self.sizes = [len(feature_edges) + 1 for feature_edges in edges]
        self.classifies = is_classifier
        self.groups = _group_features(self.sizes)
        # Maps each feature to its group index and its stride within that group's code.
        self.places = {
            feature: (
                group_index,
                math.prod(
                    self.sizes[later_feature] for later_feature in group[i + 1 :]
                ),
            )
            for group_index, group in enumerate(self.groups)
            for i, feature in enumerate(group)
        }
        # The total of all targets stays below this bound, so sums of multiples of the unit have no rounding error.
        bound = 4 * count if is_classifier else 2 * math.sqrt(count * squares)
        self.unit = 2.0 ** (math.frexp(bound)[1] - 52)

    def encode(self, bins: np.ndarray) -> np.ndarray:
        codes = np.zeros((len(self.groups), bins.shape[1]), np.uint16)
        for feature, (group, stride) in self.places.items():
            codes[group] += bins[feature].astype(np.uint16) * stride
        return codes

    def decode(self, codes: np.ndarray) -> BinLookup:
        """Return a lookup that lazily decodes each feature's bins from ``codes``."""

        @cache
        def get_bins(feature: int) -> np.ndarray:
            (group, stride), size = self.places[feature], self.sizes[feature]
            shifted = codes[group] // stride if stride > 1 else codes[group]
            return (
                shifted
                if feature == self.groups[group][0]
                else shifted - shifted // size * size
            ).astype(np.uint8)

        return get_bins

    def targets(
        self, labels: np.ndarray, margins: np.ndarray, first: bool
    ) -> np.ndarray:
        """Return quantised targets: the labels for the first tree, then the negative gradient of the loss."""
        if first:
            targets = (
                2.0 * labels - 1 if self.classifies else labels.astype(float)
            ) * (1 / self.unit)
        elif self.classifies:
            signs = (4 * labels - 2).astype(float)
            targets = signs * margins
            with np.errstate(over="ignore"):
                np.exp(targets, out=targets)
            targets += 1
            signs *= 2 / self.unit
            np.divide(signs, targets, out=targets)
        else:
            targets = labels - margins
            targets *= 2 / self.unit
        return np.rint(targets, out=targets)


class _CachedBlocks:
    """Blocks cached on the executors. Each aggregation runs as one job without shuffling rows."""

    def __init__(self, blocks: RDD[Block], codings: Sequence[_BinEncoding]) -> None:
        self.first = self.current = self.previous = blocks.persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self.codings = codings
        self.added: list[Sequence[Tree]] = []

    def total(self, asked: HistogramRequests) -> Histograms:
        pending = self.added[len(self.added) // _CATCH_UP * _CATCH_UP :]
        aggregate = partial(
            _compute_histograms,
            pending=pending,
            asked=asked,
            codings=self.codings,
            first=not self.added,
        )
        sums = self.current.mapPartitions(lambda blocks: [aggregate(blocks)])
        total = (
            sums.treeReduce(_merge_histograms)
            if sums.getNumPartitions() > _DIRECT_SUM_THRESHOLD
            else reduce(_merge_histograms, sums.collect())
        )
        if self.previous not in (self.first, self.current):
            self.previous.unpersist()
        self.previous = self.current
        return total

    def add(self, trees: Sequence[Tree]) -> None:
        """Append the next tree for each fit, periodically updating the cached margins."""
        self.added.append(trees)
        if len(self.added) % _CATCH_UP == 0:
            rebuild = len(self.added) % _REBUILD == 0
            base_rdd, added = (
                (self.first, self.added[:])
                if rebuild
                else (self.current, self.added[-_CATCH_UP:])
            )
            updated_rdd = base_rdd.map(
                partial(_update_block_margins, added=added, codings=self.codings)
            )
            self.current = updated_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def release(self) -> None:
        for blocks in {self.first, self.previous, self.current}:
            blocks.unpersist()


class _LocalBlocks:
    """In-memory blocks of a fit small enough for one task, which avoids a Spark job per pass.

    Row targets and paths are reused from one tree level to the next.
    """

    def __init__(self, blocks: Iterable[Block], coding: _BinEncoding) -> None:
        _, self.codes, self.labels, margins = zip(*blocks)
        self.margins = [margin.astype(float) for margin in margins]
        self.targets = [
            coding.targets(labels, margin, first=True)
            for labels, margin in zip(self.labels, margins)
        ]
        self.paths = [np.zeros(len(margin), np.uint8) for margin in margins]
        self.coding, self.followed = coding, 0

    def total(self, asked: HistogramRequests) -> Histograms:
        ((fit, (splits, nodes)),) = asked.items()
        aggregator = _HistogramAggregator(self.coding, nodes)
        for codes, targets, paths in zip(self.codes, self.targets, self.paths):
            _extend_paths(paths, self.coding.decode(codes), splits[self.followed :])
            aggregator.add(*aggregator.choose(paths, codes, targets))
        self.followed = len(splits)
        return {fit: aggregator.histograms()}

    def add(self, trees: Sequence[Tree]) -> None:
        ((splits, leaves),) = trees
        for i, (codes, margins, paths) in enumerate(
            zip(self.codes, self.margins, self.paths)
        ):
            _extend_paths(paths, self.coding.decode(codes), splits[self.followed :])
            margins += leaves.take(paths, mode="wrap")
            self.targets[i] = self.coding.targets(self.labels[i], margins, first=False)
            paths.fill(0)
        self.followed = 0


class _HistogramAggregator:
    """Accumulates row counts and target sums for the requested ``nodes``, block by block."""

    def __init__(self, coding: _BinEncoding, nodes: Sequence[int]) -> None:
        self.coding = coding
        self.ends = [_node_path(node) for node in nodes]
        self.at_root = 1 in nodes
        self.start_of = np.zeros(1 << MAX_DEPTH, np.uint16)
        self.start_of[self.ends] = np.arange(len(nodes)) * _MAX_JOINT_BINS
        # Each row is stored as the complex number 1 + target * i, so one addition updates both count and sum.
        self.joints = np.zeros(
            (len(coding.groups), len(nodes) * _MAX_JOINT_BINS), complex
        )
        self.rows = np.ones(_ROWS_PER_SUM, complex)
        self.places = np.empty(_ROWS_PER_SUM, np.intp)

    def choose(
        self, paths: np.ndarray | int, *columns: np.ndarray
    ) -> tuple[np.ndarray | None, ...]:
        """Return the histogram offsets (``None`` at the root) and ``columns`` of the rows in the requested nodes."""
        if self.at_root:
            return None, *columns
        row_indices = np.flatnonzero(
            reduce(np.logical_or, (paths == node_path for node_path in self.ends))
        )
        paths, *columns = (
            values.take(row_indices, axis=-1, mode="wrap")
            for values in (paths, *columns)
        )
        return self.start_of.take(paths, mode="wrap"), *columns

    def add(
        self, offsets: np.ndarray | None, codes: np.ndarray, targets: np.ndarray
    ) -> None:
        codes = codes if offsets is None else codes + offsets
        for start in range(0, len(targets), _ROWS_PER_SUM):
            chunk = slice(start, start + _ROWS_PER_SUM)
            remaining = len(targets) - start
            rows = self.rows[:remaining]
            indices = self.places[:remaining]
            rows.imag = targets[chunk]
            for joint, group_codes in zip(self.joints, codes):
                indices[:] = group_codes[chunk]
                np.add.at(joint, indices, rows)

    def histograms(self) -> np.ndarray:
        """Return each requested node's row counts and target sums by feature and bin."""
        num_nodes = len(self.ends)
        sizes = self.coding.sizes
        marginals = np.zeros((num_nodes, len(sizes), max(sizes)), complex)
        for group, joint in zip(self.coding.groups, self.joints):
            joint = joint.reshape(num_nodes, -1)[
                :, : math.prod(sizes[feature] for feature in group)
            ]
            for feature in group:
                joint = joint.reshape(num_nodes, sizes[feature], -1)
                marginals[:, feature, : sizes[feature]] = joint.sum(axis=2)
                joint = joint.sum(axis=1)
        return np.stack([marginals.real, marginals.imag * self.coding.unit], axis=1)


def drawn_by_position(rows: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample a fraction of ``rows`` as MLlib does for binning. The result depends on partitioning and row order."""
    spark = rows.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = rows._jdf.javaRDD().sample(False, share, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
    )


def _find_bin_edges(fit: TrainingSet, seed: int) -> list[list[float]]:
    """Compute each feature's bin edges, by default from the same sample that MLlib uses."""
    count = fit.count
    sample = fit.draw or partial(drawn_by_position, fit.rows)
    fraction = min(ROWS_FOR_BINS / count, 1.0)
    features_df = (sample(fraction, seed) if fraction < 1 else fit.rows).select(
        fit.rows.columns[:-1]
    )
    return [
        _quantile_edges(column.to_numpy(), fraction * count, min(BINS, count))
        for column in features_df.toArrow().columns
    ]


def _quantile_edges(sample: np.ndarray, expected: float, num_bins: int) -> list[float]:
    """Return midpoints that split ``sample`` into near-equal bins, zero-padding it to the ``expected`` size."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected - counts.sum()) > 1e-9:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    if len(values) <= num_bins:
        return midpoints
    edges = []
    cumulative_counts = np.cumsum(counts).tolist()
    target_count = stride = expected / num_bins
    for midpoint, before, after in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(before - target_count) < abs(after - target_count):
            edges.append(midpoint)
            target_count += stride
    return edges


def _assign_bins(
    columns: Sequence[pa.Array], edges: Sequence[Sequence[float]]
) -> np.ndarray:
    """Return bin indices by feature and row. With few edges, vectorised comparisons are faster than a search."""
    bins = np.empty((len(edges), len(columns[0])), np.uint8)
    for feature_bins, column, feature_edges in zip(
        bins, map(np.asarray, columns), edges
    ):
        feature_bins.fill(len(feature_edges))
        for edge in feature_edges:
            feature_bins -= (column <= edge).view(np.uint8)
    return bins


def _pack_blocks(
    fit: int,
    edges: Sequence[Sequence[float]],
    coding: _BinEncoding,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bin and encode ``batches``, yielding one serialised row per block."""
    for table in coalesce_batches(batches, ROWS_PER_BLOCK):
        *features, labels = columns = [column.to_numpy() for column in table.columns]
        if not all(np.isfinite(column).all() for column in columns):
            raise ValueError("The inputs and labels of boosted trees must be finite.")
        codes = coding.encode(_assign_bins(features, edges))
        downcasts = (
            labels.clip(np.iinfo(dtype).min, np.iinfo(dtype).max).astype(dtype)
            for dtype in (np.int8, np.int16)
        )
        labels = next(
            (candidate for candidate in downcasts if np.array_equal(candidate, labels)),
            labels,
        )
        yield pa.record_batch(
            {
                "fit": [fit],
                "codes": [codes.tobytes()],
                "labels": [labels.tobytes()],
                "label_type": [labels.dtype.str],
            }
        )


def _rebalance_blocks(packed: DataFrame, tasks: int) -> RDD[Block]:
    """Repartition the blocks evenly, since every pass waits for its slowest task.

    The shuffle also prevents the upstream query plans from being sent with each pass.
    """
    return packed.repartition(tasks).sortWithinPartitions("fit").rdd.map(_unpack_block)


def _unpack_block(packed: tuple[int, bytes, bytes, str]) -> Block:
    fit = packed[0]
    codes = np.frombuffer(packed[1], np.uint16)
    labels = np.frombuffer(packed[2], packed[3])
    return fit, codes.reshape(-1, len(labels)), labels, np.zeros(len(labels), np.int8)


def _node_path(node: int) -> int:
    """Encode the path from the root to ``node`` as bits, most significant first. Leaf paths are unique in a tree."""
    return (node << (MAX_DEPTH + 1 - node.bit_length())) - (1 << MAX_DEPTH)


def _index_leaves_by_path(tree: Tree) -> Tree:
    """Return ``tree`` with its leaf values indexed by path instead of node ID."""
    (splits, values), leaves = tree, np.zeros(1 << MAX_DEPTH)
    for node in (
        1,
        *[2 * parent + branch for parent, _, _ in splits for branch in (0, 1)],
    ):
        leaves[_node_path(node)] = values[node]
    return splits, leaves


def _compute_row_paths(
    get_bins: BinLookup, splits: Sequence[Split]
) -> np.ndarray | int:
    """Compute each row's path. A vectorised byte comparison per split is faster than per-row lookups."""
    subpaths: dict[int, np.ndarray] = {}
    for node, feature, split_bin in reversed(splits):
        paths = (get_bins(feature) > split_bin).view(np.uint8)
        paths *= subpaths.pop(2 * node + 1, 0) + (1 << (MAX_DEPTH - node.bit_length()))
        subpaths[node] = (
            np.maximum(paths, subpaths.pop(2 * node), out=paths)
            if 2 * node in subpaths
            else paths
        )
    return subpaths.get(1, 0)


def _extend_paths(
    paths: np.ndarray, get_bins: BinLookup, level: Sequence[Split]
) -> None:
    """Extend ``paths`` in place with the branch each row takes at one ``level`` of splits."""
    if level:
        goes_right = (
            (paths == _node_path(node)) & (get_bins(feature) > split_bin)
            for node, feature, split_bin in level
        )
        paths += reduce(np.logical_or, goes_right).view(np.uint8) * (
            1 << (MAX_DEPTH - level[0][0].bit_length())
        )


def _update_margins(
    get_bins: BinLookup, margins: np.ndarray, trees: Iterable[Tree]
) -> np.ndarray:
    """Return ``margins`` plus the predictions of ``trees``, which must come from ``_index_leaves_by_path``."""
    for splits, leaves in trees:
        margins = margins + leaves.take(
            _compute_row_paths(get_bins, splits), mode="wrap"
        )
    return margins


def _update_block_margins(
    block: Block, added: Sequence[Sequence[Tree]], codings: Sequence[_BinEncoding]
) -> Block:
    fit, codes, labels, margins = block
    return (
        fit,
        codes,
        labels,
        _update_margins(
            codings[fit].decode(codes), margins, [trees[fit] for trees in added]
        ),
    )


def _group_features(sizes: Sequence[int]) -> list[list[int]]:
    groups: list[list[int]] = []
    for feature in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        candidates = [
            group
            for group in groups
            if math.prod(sizes[i] for i in (*group, feature)) <= _MAX_JOINT_BINS
        ]
        if candidates:
            candidates[0].append(feature)
        else:
            groups.append([feature])
    return groups


def _merge_histograms(one: Histograms, other: Histograms) -> Histograms:
    return one | {
        fit: one.get(fit, 0) + histograms for fit, histograms in other.items()
    }


def _compute_histograms(
    blocks: Iterable[Block],
    pending: Sequence[Sequence[Tree]],
    asked: HistogramRequests,
    codings: Sequence[_BinEncoding],
    first: bool,
) -> Histograms:
    """Compute the requested histograms for each fit. The blocks' margins do not yet include the ``pending`` trees."""
    total: Histograms = {}
    for fit, fit_blocks in groupby(blocks, itemgetter(0)):
        if fit in asked:
            (splits, nodes), coding, trees = (
                asked[fit],
                codings[fit],
                [added[fit] for added in pending],
            )
            aggregator = _HistogramAggregator(coding, nodes)
            for _, *columns in fit_blocks:
                offsets, codes, labels, margins = aggregator.choose(
                    _compute_row_paths(coding.decode(columns[0]), splits), *columns
                )
                aggregator.add(
                    offsets,
                    codes,
                    coding.targets(
                        labels,
                        _update_margins(coding.decode(codes), margins, trees),
                        first,
                    ),
                )
            total = _merge_histograms(total, {fit: aggregator.histograms()})
    return total


def _grow_trees(
    blocks: _CachedBlocks | _LocalBlocks, fits: int, trees: int, depth: int, step: float
) -> list[list[Tree]]:
    """Grow each fit's trees, one pass per level. The first tree has weight 1; later trees are scaled by ``step``."""
    trees_by_fit: list[list[Tree]] = [[] for _ in range(fits)]
    for iteration in range(trees):
        if iteration:
            blocks.add(
                [_index_leaves_by_path(fit_trees[-1]) for fit_trees in trees_by_fit]
            )
        builders = [_TreeBuilder(depth) for _ in trees_by_fit]
        while requests := {
            fit: (builder.splits, builder.wanted)
            for fit, builder in enumerate(builders)
            if builder.wanted
        }:
            histograms = blocks.total(requests)
            for fit in requests:
                builders[fit].add_level(histograms[fit])
        for fit_trees, builder in zip(trees_by_fit, builders):
            fit_trees.append(
                (
                    builder.splits,
                    (builder.values * (step if iteration else 1.0)).tolist(),
                )
            )
    return trees_by_fit


class _TreeBuilder:
    """Builds a tree level by level. ``wanted`` lists the nodes that need histograms and is empty once complete."""

    def __init__(self, depth: int) -> None:
        self.splits: list[Split] = []
        self.level: dict[int, np.ndarray] = {}
        self.depth = depth
        self.values = np.zeros(2 << depth)
        self.wanted = [1]

    def add_level(self, histograms: np.ndarray) -> None:
        """Choose the split that most reduces each node's squared error. Ties go to the first candidate."""
        level = dict(zip(self.wanted, histograms))
        if self.splits:
            level |= {
                node ^ 1: self.level[node // 2] - histogram
                for node, histogram in level.items()
            }
        else:
            self.values[1] = level[1][1, 0].sum() / level[1][0, 0].sum()
        self.level, self.wanted = level, []
        for node, histogram in level.items():
            left = histogram.cumsum(axis=2)
            counts, sums = np.stack([left, left[:, :, -1:] - left], axis=1)
            means = sums / np.maximum(counts, 1)
            gains = counts[0] * counts[1] * (means[0] - means[1]) ** 2
            feature, split_bin = divmod(int(gains.argmax()), gains.shape[1])
            if self.depth and gains[feature, split_bin] > 0:
                self.splits.append((node, feature, split_bin))
                self.values[2 * node : 2 * node + 2] = means[:, feature, split_bin]
                if node.bit_length() < self.depth:
                    self.wanted.append(
                        2 * node + int(counts[:, feature, split_bin].argmin())
                    )
