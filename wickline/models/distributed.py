"""Distributed gradient boosting that trains one model without collecting the rows to the driver.

In each pass, tasks accumulate gradients and Hessians (the *moments*) into histograms, Spark reduces them, and
the driver picks splits from the totals. A pass covers all settings and one level of each of ``max_depth``
consecutive rounds, so training takes about one pass per round instead of one per level. As a result, a tree's
upper splits are chosen from scores that are a few rounds stale; its last splits and its leaves never are.

Rows with the same bin for every feature always get the same scores, so they are first aggregated into one
*point*. A pass therefore processes at most ``max_bins ** n_features`` points, regardless of the row count.

Bin edges are exact quantiles, and moments are quantised so that their sums are exact in any order. The model
therefore does not depend on how the rows are partitioned. The passes run on an RDD of NumPy blocks, since
planning a query for each would cost more than the pass itself.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import chain, count, groupby

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wickline.models import trees
from wickline.models.boosting import MODEL_TYPE, as_model, input_value
from wickline.models.trees import N_CLASSES, BoostingParams
from wickline.operators.joins import LookupTable
from wickline.operators.ranks import rank_distinct_values
from wickline.scratch import get_scratch_dir

# Multiples of this step sum exactly in double precision over a hundred billion rows.
_QUANTIZATION_STEP = 2.0**-16
_MIN_TASK_ROWS = 20_000
_MAX_TASK_POINTS = 2_000_000
_POINTS_PER_BLOCK = 250_000
_POINTS_PER_CHUNK = 2**13
_PASSES_PER_CHECKPOINT = 20
_REDUCE_FAN_IN = 32
_COARSE_BITS = 12

# Dictionary-encoded scores: values by class and score ID, and each point's ID. Points with one ID share a score history.
_Scores = tuple[np.ndarray, np.ndarray]
# A block of points: run IDs, slots (flat bin indices), row counts by class, and each run's scores at the last checkpoint.
_Block = tuple[Sequence[int], np.ndarray, np.ndarray, Sequence[_Scores]]
# Maps a run ID to the histograms of the frontier nodes of all its unfinished rounds.
_Histograms = dict[int, np.ndarray]


def fit(
    df: DataFrame, feature_cols: Sequence[str], settings: Sequence[BoostingParams]
) -> DataFrame:
    """Train on all rows to predict ``label`` from ``feature_cols``. Return each ``setting`` index and its ``model``.

    Settings that differ only in ``n_rounds`` share their trees. ``df`` is read several times.
    """
    if len({params.max_bins for params in settings}) != 1:
        raise ValueError(
            "Settings that are fitted together must share their number of bins."
        )
    n_rows = df.count()
    if not n_rows:
        raise ValueError("There are no labelled rows to train on.")
    labelled_df = df.select(
        "label", F.array(*map(input_value, feature_cols)).alias("values")
    )
    edges = _compute_bin_edges(labelled_df, settings[0].max_bins)
    params_by_key = {
        replace(params, n_rounds=1): params
        for params in sorted(settings, key=lambda params: params.n_rounds)
    }
    runs = {
        run_key: _TrainingRun(params, len(feature_cols))
        for run_key, params in params_by_key.items()
    }
    runs_by_view: dict[tuple[bool, ...], list[int]] = {}
    for run_id, run_key in enumerate(runs):
        runs_by_view.setdefault(
            tuple(name not in run_key.ignored_inputs for name in feature_cols), []
        ).append(run_id)

    n_points = sum(
        min(n_rows, settings[0].max_bins ** sum(view)) for view in runs_by_view
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        n_points // _MIN_TASK_ROWS + 1, max(n_cores, n_points // _MAX_TASK_POINTS)
    )
    packed_df = _build_binned_points(
        labelled_df, edges, list(runs_by_view), n_tasks
    ).mapInArrow(_pack_blocks, "view int, points binary")
    get_scratch_dir(df.sparkSession)
    _run_boosting(
        packed_df.rdd.map(partial(_init_block, edges, list(runs_by_view.values()))),
        list(runs.values()),
    )

    ensembles = (
        runs[replace(params, n_rounds=1)].trees(0, params.n_rounds)
        for params in settings
    )
    models = [
        as_model(feature_cols, edges, splits, leaves) for splits, leaves in ensembles
    ]
    return df.sparkSession.createDataFrame(
        list(enumerate(models)), f"setting int, model {MODEL_TYPE}"
    )


@dataclass(frozen=True)
class _HistogramRequest:
    """The run state sent to tasks: the trees finished since the last checkpoint and those still growing."""

    finished: tuple[np.ndarray, ...]
    growing: Sequence[np.ndarray]
    max_bins: int

    def scores(
        self, slots: np.ndarray, base_scores: np.ndarray, score_ids: np.ndarray
    ) -> _Scores:
        """Add the finished trees' output to the checkpointed scores, assigning new IDs where points diverge."""
        if not self.finished:
            return base_scores, score_ids
        representatives, group_ids = self._alike(slots)
        deltas, delta_ids = np.unique(
            self._added(representatives), axis=1, return_inverse=True
        )
        encoded_pairs = pa.array(
            delta_ids.take(group_ids) * base_scores.shape[1] + score_ids
        ).dictionary_encode()
        delta_ids, score_ids = np.divmod(
            encoded_pairs.dictionary.to_numpy(), base_scores.shape[1]
        )
        scores = base_scores.take(score_ids, axis=1) + deltas.take(delta_ids, axis=1)
        return scores, encoded_pairs.indices.to_numpy().astype(
            np.min_scalar_type(len(score_ids))
        )

    def histograms(
        self,
        slots: np.ndarray,
        counts: np.ndarray,
        base_scores: np.ndarray,
        score_ids: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute the gradient and Hessian histograms of the growing trees' frontier nodes.

        Points that share a node in every growing tree of a class form a *region* and are summed only once.
        If ``score_ids`` is omitted, ``base_scores`` is indexed by point.
        """
        score_ids = np.arange(slots.shape[1]) if score_ids is None else score_ids
        representatives, group_ids = self._alike(slots)
        deltas = self._added(representatives)
        leaf_ids = [
            trees.leaves_reached(representatives, splits, self.max_bins)
            for splits in self.growing
        ]
        node_offsets = np.cumsum(
            [0, *(splits.size + N_CLASSES for splits in self.growing)]
        )
        node_ids = np.array(leaf_ids) + node_offsets[:-1, None, None]
        region_ids = 0
        for round_leaf_ids, n_nodes in zip(
            leaf_ids, np.diff(node_offsets), strict=True
        ):
            pair_ids = region_ids * n_nodes + round_leaf_ids
            region_ids = (np.cumsum(np.bincount(pair_ids.ravel()) > 0) - 1).take(
                pair_ids
            )
        n_regions = region_ids.max() + 1

        def build_histograms(
            assignments: Sequence[np.ndarray], n_histograms: int
        ) -> np.ndarray:
            sums = np.zeros((n_histograms, len(slots), self.max_bins), complex)
            histogram_offsets = [
                histogram_ids * sums[0].size for histogram_ids in assignments
            ]
            for start in range(0, len(group_ids), _POINTS_PER_CHUNK):
                chunk = slice(start, start + _POINTS_PER_CHUNK)
                scores = base_scores.take(score_ids[chunk], axis=1, mode="clip")
                scores += deltas.take(group_ids[chunk], axis=1, mode="clip")
                moments = _compute_moments(scores, counts[:, chunk])
                for offsets in histogram_offsets:
                    _add_moments(
                        sums.ravel(),
                        offsets.take(group_ids[chunk], axis=1, mode="clip"),
                        slots[:, chunk],
                        moments,
                    )
            return sums

        if n_regions * self.max_bins > counts.size:
            return build_histograms(node_ids, node_offsets[-1])
        membership = np.zeros((node_offsets[-1], n_regions))
        membership[node_ids, region_ids] = 1
        return np.tensordot(
            membership, build_histograms([region_ids], n_regions).view(float), 1
        ).view(complex)

    def _alike(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        splits = np.concatenate([*self.finished[:1], *self.growing], axis=None)
        representative_indices, group_ids = trees.alike(slots, splits, self.max_bins)
        return slots.take(representative_indices, axis=1), group_ids

    def _added(self, representatives: np.ndarray) -> np.ndarray:
        if not self.finished:
            return np.zeros((N_CLASSES, representatives.shape[1]))
        return trees.score(representatives, *self.finished, self.max_bins)


@dataclass
class _TrainingRun:
    """Training state for one setting. A round is one tree per class; ``growing`` holds the splits of unfinished rounds."""

    params: BoostingParams
    n_inputs: int
    rounds: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    growing: list[np.ndarray] = field(default_factory=list)
    n_saved: int = 0

    def trees(self, first: int, end: int | None = None) -> tuple[np.ndarray, ...]:
        """Return the splits and leaf values of rounds ``first:end``, indexed by class, round and node."""
        return tuple(
            np.stack(arrays, axis=1)
            for arrays in zip(*self.rounds[first:end], strict=True)
        )

    def start_round(self) -> _HistogramRequest:
        """Start a new round if any remain, and return the request for the next pass."""
        if len(self.rounds) + len(self.growing) < self.params.n_rounds:
            self.growing.append(
                np.empty(
                    (N_CLASSES, 0),
                    trees.slot_type(self.n_inputs * self.params.max_bins),
                )
            )
        return _HistogramRequest(
            self.trees(self.n_saved), tuple(self.growing), self.params.max_bins
        )

    def save(self) -> _HistogramRequest:
        """Mark the finished rounds as saved and return a request that adds them to the checkpointed scores."""
        finished, self.n_saved = self.trees(self.n_saved), len(self.rounds)
        return _HistogramRequest(finished, (), self.params.max_bins)

    def add_level(self, histograms: np.ndarray) -> None:
        """Split the frontier nodes of every unfinished round, given their concatenated histograms."""
        pending_rounds, self.growing = self.growing, []
        for splits in pending_rounds:
            round_histograms, histograms = np.split(
                histograms, [splits.size + N_CLASSES]
            )
            level_splits, child_sums = trees.best_splits(round_histograms, self.params)
            splits = np.hstack(
                [splits, level_splits.reshape(N_CLASSES, -1).astype(splits.dtype)]
            )
            if splits.shape[1].bit_length() < self.params.max_depth:
                self.growing.append(splits)
            else:
                self.rounds.append(
                    (
                        splits,
                        trees.leaf_values(child_sums, self.params).reshape(
                            N_CLASSES, -1
                        ),
                    )
                )


def _run_boosting(blocks: RDD, runs: Sequence[_TrainingRun]) -> None:
    """Train all runs, periodically updating and checkpointing scores so a lost executor costs only a few passes."""
    blocks = _persist_blocks(blocks)
    depth = next(
        depth
        for depth in count(1)
        if _REDUCE_FAN_IN**depth >= blocks.getNumPartitions()
    )
    for n_passes in count(1):
        requests = [run.start_round() for run in runs]
        if not any(request.growing for request in requests):
            break
        totals = blocks.mapPartitions(
            partial(_compute_partition_histograms, requests)
        ).treeReduce(_merge_histograms, depth)
        for run_id, histograms in totals.items():
            runs[run_id].add_level(histograms)
        if n_passes % _PASSES_PER_CHECKPOINT == 0:
            stale_blocks, blocks = blocks, _persist_blocks(
                blocks.map(partial(_update_scores, [run.save() for run in runs]))
            )
            stale_blocks.unpersist()
    blocks.unpersist()


def _persist_blocks(blocks: RDD) -> RDD:
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    blocks.count()
    return blocks


def _compute_bin_edges(labelled_df: DataFrame, max_bins: int) -> np.ndarray:
    """Return each feature's exact quantiles at ``1 / max_bins``, ``2 / max_bins``, and so on.

    Rounded values are ranked first. Only values in a rounded bucket that contains an edge are then ranked exactly.
    """
    values_df = labelled_df.select(
        F.posexplode("values").alias("input", "value")
    ).withColumn("coarse", _round_to_leading_bits("value"))
    n_edges = F.expr(
        f"(n_below + n_equal) * {max_bins:d} DIV n_group - n_below * {max_bins:d} DIV n_group"
    )
    coarse_df = rank_distinct_values(values_df, ["input"], "coarse").filter(n_edges > 0)
    edge_buckets = LookupTable(
        coarse_df.selectExpr(
            "input", "coarse", "n_below AS n_before", "n_group AS n_rows"
        ),
        ["input", "coarse"],
    )
    ranked_df = rank_distinct_values(
        edge_buckets.join(values_df, spread_by="value"),
        ["input", "n_before", "n_rows"],
        "value",
    )
    ranked_df = ranked_df.withColumns(
        {"n_below": F.expr("n_before + n_below"), "n_group": F.col("n_rows")}
    )
    edge_rows = sorted(
        ranked_df.filter(n_edges > 0).select("input", "value", n_edges).collect()
    )
    return np.repeat(
        [row[1] for row in edge_rows], [row[2] for row in edge_rows]
    ).reshape(-1, max_bins)[:, :-1]


def _round_to_leading_bits(col_name: str) -> Column:
    """Round a column to its leading bits (Dekker, 1971). The rounding is monotonic."""
    value = F.col(col_name).cast("float").cast("double")
    scaled = value * (2.0 ** (53 - _COARSE_BITS) + 1)
    return F.nanvl(scaled - (scaled - value), value)


def _build_binned_points(
    labelled_df: DataFrame,
    edges: np.ndarray,
    views: Sequence[Sequence[bool]],
    n_tasks: int,
) -> DataFrame:
    """Return each point's ``view``, bins and row counts by class, range-partitioned and sorted by view and bins.

    A view is a mask of the features that a set of runs uses. Unused features have all rows in their first bin,
    so they cannot be split on.
    """
    bin_cols = [f"bin_{index}" for index in range(len(edges))]
    count_cols = [f"n_{label}" for label in range(N_CLASSES)]
    schema = ", ".join(f"{name} int" for name in [*bin_cols, "label"])
    values_df = labelled_df.select(
        *(F.col("values")[index].alias(name) for index, name in enumerate(bin_cols)),
        "label",
    )
    binned_df = values_df.mapInArrow(partial(_bin_features, edges, bin_cols), schema)
    class_counts = (
        F.count_if(F.col("label") == label).alias(name)
        for label, name in enumerate(count_cols)
    )

    def mask_bins(view_id: int, view: Sequence[bool]) -> Column:
        masked_bins = (
            F.col(name) if is_used else F.lit(0).alias(name)
            for name, is_used in zip(bin_cols, view, strict=True)
        )
        return F.struct(F.lit(view_id).alias("view"), *masked_bins)

    points_df = binned_df.groupBy(*bin_cols).agg(*class_counts)
    points_df = points_df.select(
        F.inline(
            F.array(*(mask_bins(*indexed_view) for indexed_view in enumerate(views)))
        ),
        *count_cols,
    )
    if not all(chain(*views)):
        points_df = points_df.groupBy("view", *bin_cols).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
    # Use a single combined key: sorting is fast only when the first key decides the order, which the view rarely does.
    sort_key = sum(
        (
            F.col(name) * (edges.shape[1] + 1.0) ** -position
            for position, name in enumerate(bin_cols, 1)
        ),
        F.col("view"),
    )
    return points_df.repartitionByRange(
        n_tasks, "view", *bin_cols
    ).sortWithinPartitions(sort_key)


def _bin_features(
    edges: np.ndarray, names: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = trees.slots_of(
            np.array([batch[name].to_numpy() for name in names]), edges
        )
        yield pa.record_batch(
            [*slots.astype(np.int32) % (edges.shape[1] + 1), batch["label"]],
            [*names, "label"],
        )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise the points into binary blocks, each holding a single view."""

    def iter_keyed_chunks() -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        row_offset = 0
        for batch in batches:
            columns = np.array([column.to_numpy() for column in batch.columns], "<i8")
            for view_id in np.unique(columns[0]).tolist():
                yield (view_id, row_offset // _POINTS_PER_BLOCK), columns[
                    1:, columns[0] == view_id
                ]
            row_offset += len(batch)

    for (view_id, _), chunks in groupby(
        iter_keyed_chunks(), key=lambda chunk: chunk[0]
    ):
        points = np.hstack([columns for _, columns in chunks])
        yield pa.record_batch(
            {"view": pa.array([view_id], pa.int32()), "points": [points.tobytes()]}
        )


def _init_block(
    edges: np.ndarray, runs_by_view: Sequence[Sequence[int]], row: Row
) -> _Block:
    run_ids = runs_by_view[row.view]
    max_bins = edges.shape[1] + 1
    bins, counts = np.split(
        np.frombuffer(row.points, "<i8").reshape(len(edges) + N_CLASSES, -1),
        [len(edges)],
    )
    slots = (bins + max_bins * np.arange(len(edges))[:, None]).astype(
        trees.slot_type(max_bins * len(edges))
    )
    counts = counts.astype(np.min_scalar_type(counts.max()))
    return (
        run_ids,
        slots,
        counts,
        [(np.zeros((N_CLASSES, 1)), np.zeros(slots.shape[1], np.uint8))] * len(run_ids),
    )


def _compute_moments(scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the sums of quantised gradients (real part) and Hessians (imaginary part), by class and point."""
    probabilities = trees.softmax(scores)
    counts = counts.astype(float)
    hessians = 1 - probabilities
    weighted_steps = counts.sum(axis=0) * _QUANTIZATION_STEP
    hessians *= probabilities
    for values, factor in ((probabilities, 1), (hessians, 2)):
        values *= factor / _QUANTIZATION_STEP
        np.rint(values, out=values)
        values *= weighted_steps
    probabilities -= counts
    moments = np.empty(probabilities.shape, complex)
    moments.real, moments.imag = probabilities, hessians
    return moments


def _add_moments(
    sums: np.ndarray, offsets: np.ndarray, slots: np.ndarray, moments: np.ndarray
) -> None:
    """Add ``moments`` to the flattened histograms that start at ``offsets``. Both are indexed by class and point.

    Adjacent points usually differ only in their last feature, so they are pre-aggregated for the other features.
    """
    np.add.at(sums, (offsets + slots[-1].astype(np.intp)).ravel(), moments.ravel())
    is_segment_start = np.ones(offsets.shape, bool)
    is_segment_start[:, 1:] = (offsets[:, 1:] != offsets[:, :-1]) | (
        slots[:-1, 1:] != slots[:-1, :-1]
    ).any(axis=0)
    segment_starts = np.flatnonzero(is_segment_start)
    segment_offsets = offsets.take(segment_starts)
    segment_sums = np.add.reduceat(moments.ravel(), segment_starts)
    for feature_slots in slots[:-1]:
        np.add.at(
            sums,
            segment_offsets + feature_slots.take(segment_starts, mode="wrap"),
            segment_sums,
        )


def _update_scores(requests: Sequence[_HistogramRequest], block: _Block) -> _Block:
    run_ids, slots, counts, scores = block
    updated_scores = [
        requests[run_id].scores(slots, *run_scores)
        for run_id, run_scores in zip(run_ids, scores, strict=True)
    ]
    return run_ids, slots, counts, updated_scores


def _compute_partition_histograms(
    requests: Sequence[_HistogramRequest], blocks: Iterator[_Block]
) -> Iterator[_Histograms]:
    trees.reuse_freed_memory()
    totals: _Histograms = {}
    for run_ids, slots, counts, scores in blocks:
        for run_id, run_scores in zip(run_ids, scores, strict=True):
            if requests[run_id].growing:
                totals = _merge_histograms(
                    totals,
                    {run_id: requests[run_id].histograms(slots, counts, *run_scores)},
                )
    yield totals


def _merge_histograms(first: _Histograms, second: _Histograms) -> _Histograms:
    return (
        first
        | second
        | {
            run_id: first[run_id] + second[run_id]
            for run_id in first.keys() & second.keys()
        }
    )
