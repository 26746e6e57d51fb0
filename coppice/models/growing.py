"""Train many random forests (Breiman 2001) at once, without rescanning the input for each tree level.

Rows are binned and aggregated once into cells. Trees then grow level by level, as in PLANET (Panda et al. 2009):
tasks compute class histograms for the open nodes, a shuffle groups the histograms by tree, and only the best
splits are collected to the driver. A task processes one chunk of cells and one tree's histogram at a time.

Fitting with MLlib instead would scan all rows once per level and forest, about 270 times for the default
cross-validated search, and would not expose each tree's out-of-bag rows.
"""

import math
from collections import ChainMap, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from coppice.models.arrays import from_bytes, from_lists, downcast_unsigned, to_bytes
from coppice.models.cells import SplitDataset, TrainingSet
from coppice.models.forest import Forest
from coppice.models.impurity import (
    IMPURITY_FUNCTIONS,
    SPLITS_SCHEMA,
    Splits,
    find_best_splits,
)
from coppice.models.levels import GrowingForest
from coppice.problem import Problem
from coppice.support.bounded import batch_keys_by_size

MIN_CELLS_PER_TASK = 2_000
MAX_CELLS_PER_TASK = 2_000_000
# A chunk is flushed once its cell count times its tree count reaches this limit, at about 5 to 10 MB.
DRAWS_PER_CHUNK = 2_000_000
# In-progress forests are sent to every task, so they are trained in batches of at most this many nodes (about 600 MB).
MAX_NODES = 10_000_000
MAX_BINS = np.iinfo(np.int16).max
FEATURE_COUNTS = {"sqrt": math.isqrt, "auto": math.isqrt, "log2": math.log2, None: int}


class NoTrainingRows(ValueError):
    """Raised when there are no usable training rows."""


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for training a random forest.

    ``max_features`` is the number of features considered per split: a count, a fraction, ``None`` for all, or the
    ``sqrt`` (alias ``auto``) or ``log2`` of the feature count. With ``bootstrap``, each tree trains on its own sample of
    the rows. Features are discretized into at most ``n_bins`` bins, except that each class gets at least three edges.
    """

    criterion: str = "gini"
    max_depth: int = 10
    n_estimators: int = 50
    max_features: str | int | float | None = "sqrt"
    bootstrap: bool = True
    n_bins: int = 32

    def __post_init__(self):
        if (
            self.criterion not in IMPURITY_FUNCTIONS
            or self.max_depth < 1
            or self.n_estimators < 1
        ):
            raise ValueError(
                f"Need a criterion among {list(IMPURITY_FUNCTIONS)}, a depth and some trees, not {self}"
            )
        if (
            isinstance(self.max_features, str)
            and self.max_features not in FEATURE_COUNTS
        ):
            raise ValueError(
                f"max_features must be a number or one of {list(FEATURE_COUNTS)}, not {self.max_features}"
            )
        if not isinstance(self.bootstrap, bool) or not 2 <= self.n_bins <= MAX_BINS:
            raise ValueError(
                f"Need a true or false bootstrap and 2 to {MAX_BINS:,} bins, not {self}"
            )

    def n_candidates(self, n_features: int) -> int:
        if self.max_features in FEATURE_COUNTS:
            n_requested = FEATURE_COUNTS[self.max_features](n_features)
        else:
            n_requested = self.max_features * (
                n_features if isinstance(self.max_features, float) else 1
            )
        return min(max(int(n_requested), 1), n_features)


@dataclass(frozen=True)
class ForestRequest:
    """The hyperparameters, training set and optional class weights for one forest."""

    settings: ForestSettings
    training_set: TrainingSet = TrainingSet()
    class_weights: Mapping[int, float] | None = None


# Requests that are trained together on the same cells, keyed by request index.
ForestBatch = dict[int, ForestRequest]


def grow_forests(
    df: DataFrame,
    problem: Problem,
    requests: Sequence[ForestRequest],
    seed: int,
    part: Column | None = None,
) -> list[Forest]:
    """Train one forest per request. The result depends on the data and the seed, not on partitioning.

    All rows must be usable and have row keys. ``part`` gives each row's dataset split ID and defaults to 0. A row
    is used only by forests whose training set includes its split.
    """
    forests = ChainMap(*grow_forests_in_batches(df, problem, requests, seed, part))
    return [forests[i] for i in range(len(requests))]


def grow_forests_in_batches(
    df: DataFrame,
    problem: Problem,
    requests: Sequence[ForestRequest],
    seed: int,
    part: Column | None = None,
) -> Iterator[dict[int, Forest]]:
    """Yield trained forests by request index, in batches that fit in a task. Each batch scans the input four times."""
    data = SplitDataset(df, problem, lit(0) if part is None else part)
    if any(
        data.sizes.keys().isdisjoint(request.training_set.binning)
        for request in requests
    ):
        raise NoTrainingRows("Too few rows have finite features and a known class")
    return (_grow_wave(data, batch, seed) for batch in _batch_requests(data, requests))


def _batch_requests(
    data: SplitDataset, requests: Sequence[ForestRequest]
) -> Iterator[ForestBatch]:
    max_nodes_by_group = defaultdict(dict)
    for i, request in enumerate(requests):
        settings = request.settings
        n_leaves = min(
            2**settings.max_depth,
            data.most_cells(request.training_set.parts, settings.n_bins),
        )
        max_nodes_by_group[settings.n_bins, settings.bootstrap][i] = (
            2 * n_leaves * settings.n_estimators
        )
    for node_counts in max_nodes_by_group.values():
        yield from (
            {i: requests[i] for i in batch}
            for batch in batch_keys_by_size(node_counts, MAX_NODES)
        )


def _grow_wave(
    data: SplitDataset, requests: ForestBatch, seed: int
) -> dict[int, Forest]:
    shared_settings = next(iter(requests.values())).settings
    training_sets = list(
        dict.fromkeys(request.training_set for request in requests.values())
    )
    set_ids = {
        i: training_sets.index(request.training_set) for i, request in requests.items()
    }
    edges = data.edges(
        {training_set.binning for training_set in training_sets}, shared_settings.n_bins
    )
    states = {
        i: _init_forest(request, data.problem, edges, seed)
        for i, request in requests.items()
    }

    n_cores = data.rows.sparkSession.sparkContext.defaultParallelism
    max_cells = sum(
        data.most_cells(training_set.parts, shared_settings.n_bins)
        for training_set in training_sets
    )
    n_tasks = math.ceil(
        max(
            min(n_cores, max_cells / MIN_CELLS_PER_TASK), max_cells / MAX_CELLS_PER_TASK
        )
    )
    n_trees = max(request.settings.n_estimators for request in requests.values())
    cells = data.cells(
        training_sets, edges, n_trees, seed if shared_settings.bootstrap else None
    )
    # Neighbouring cells reach the same nodes, so range partitioning keeps each task's histograms sparse.
    cells = cells.repartitionByRange(
        n_tasks, "training_set", "bins"
    ).sortWithinPartitions("training_set", "bins")
    chunks = cells.mapInArrow(
        _chunk_cells, "training_set bigint, bins binary, labels binary, draws binary"
    ).persist()
    try:
        while active := _filter_active_forests(states, requests):
            histograms = _compute_histograms(chunks, active, set_ids).repartition(
                n_tasks, "request", "first_place"
            )
            for i, splits in _choose_splits(histograms, requests).items():
                states[i] = states[i].with_level(splits)
    finally:
        chunks.unpersist()
    return {i: state.finished() for i, state in states.items()}


def _init_forest(
    request: ForestRequest, problem: Problem, edges: Mapping, seed: int
) -> GrowingForest:
    n_candidates = request.settings.n_candidates(len(problem.features))
    bin_edges = edges[request.training_set.binning]
    return GrowingForest.start(
        request.settings.n_estimators,
        len(problem.classes),
        bin_edges,
        n_candidates,
        seed,
    )


def _filter_active_forests(
    states: Mapping[int, GrowingForest], requests: ForestBatch
) -> dict[int, GrowingForest]:
    if any(len(state.forest.feature) > MAX_NODES for state in states.values()):
        raise ValueError(
            f"A forest exceeds {MAX_NODES:,} nodes; ask for fewer or shallower trees"
        )
    return {
        i: state
        for i, state in states.items()
        if len(state.open_nodes) and state.forest.depth < requests[i].settings.max_depth
    }


def _chunk_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack cells, sorted by training set, into chunks. Each output row holds one set's arrays, one column per cell."""
    buffer, current_set, n_draws = [], None, 0

    def build_chunk() -> pa.RecordBatch:
        arrays = ([to_bytes(np.concatenate(segments).T)] for segments in zip(*buffer))
        return pa.record_batch(
            [[current_set], *arrays], ["training_set", "bins", "labels", "draws"]
        )

    for batch in batches:
        for training_set in batch["training_set"].unique().to_pylist():
            if buffer and (training_set != current_set or n_draws >= DRAWS_PER_CHUNK):
                yield build_chunk()
                buffer, n_draws = [], 0
            cells = batch.filter(pc.equal(batch["training_set"], training_set))
            draws = downcast_unsigned(from_lists(cells["draws"]))
            buffer.append((from_lists(cells["bins"]), cells["label"].to_numpy(), draws))
            current_set, n_draws = training_set, n_draws + draws.size
    if buffer:
        yield build_chunk()


def _compute_histograms(
    chunks: DataFrame, states: Mapping[int, GrowingForest], set_ids: Mapping[int, int]
) -> DataFrame:
    """Compute one sparse histogram per chunk and tree. Trees are keyed by their offset in ``open_nodes``."""
    states = {i: state.without_shares() for i, state in states.items()}

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for training_set, *arrays in zip(*batch.columns):
                bins, labels, draws = map(from_bytes, arrays)
                for i in (i for i in states if set_ids[i] == training_set.as_py()):
                    for offset, histogram in states[i].histograms(bins, labels, draws):
                        indices = np.flatnonzero(histogram > 0)
                        sparse = (
                            [to_bytes(downcast_unsigned(array))]
                            for array in (indices, histogram.take(indices))
                        )
                        columns = [[i], [offset], [histogram.shape], *sparse]
                        yield pa.record_batch(
                            columns,
                            ["request", "first_place", "shape", "entries", "draws"],
                        )

    schema = "request bigint, first_place bigint, shape array<bigint>, entries binary, draws binary"
    return chunks.mapInArrow(build_histograms, schema)


def _choose_splits(histograms: DataFrame, requests: ForestBatch) -> dict[int, Splits]:
    """Return the best split for each open node, keyed by request index."""

    def find_tree_splits(
        keys: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        (i, offset), merged = (key.as_py() for key in keys), None
        for batch in batches:
            merged = np.zeros(batch["shape"][0].as_py()) if merged is None else merged
            for indices, counts in zip(batch["entries"], batch["draws"]):
                merged.ravel()[from_bytes(indices)] += from_bytes(counts)
        splits = find_best_splits(
            merged, requests[i].settings.criterion, requests[i].class_weights
        ).to_arrow()
        positions = offset + np.arange(merged.shape[1])
        yield pa.record_batch(
            {"request": np.full(len(positions), i), "place": positions, **splits}
        )

    per_tree = histograms.groupBy("request", "first_place")
    splits_df = per_tree.applyInArrow(
        find_tree_splits, f"request bigint, place bigint, {SPLITS_SCHEMA}"
    )
    (splits,) = splits_df.toArrow().sort_by("place").combine_chunks().to_batches()
    request_ids = splits["request"].unique().to_pylist()
    return {
        i: Splits.from_arrow(splits.filter(pc.equal(splits["request"], i)))
        for i in request_ids
    }
