"""Approximate maximum inner product search (MIPS) using shifted space-filling curves.

Each vector is assigned a position on several Hilbert curves by range-partitioning and ranking its curve keys.
A query scans the candidates within a window around its position on each curve. The top matches from all
windows are then merged and ranked by exact score.

The required window size depends on the data: small for clustered vectors, but a large fraction of the table
for vectors spread uniformly over all dimensions. It is therefore calibrated: exact neighbours are computed by
brute force for a bounded sample of queries, and the smallest window that reaches the target recall on that
sample is used for all queries.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.batches import run_start_per_position
from wickline.llm.hilbert import ShiftedCurves
from wickline.llm.prefix_sums import with_prefix_sum
from wickline.llm.rows import hash_sample
from wickline.operators.joins import LookupTable
from wickline.scratch import materialize

_LOG = logging.getLogger(__name__)
_MAX_VALUES_PER_BLOCK = 2**21
_MAX_SCORES_PER_TILE = 2**21
_MATCH_SCHEMA = (
    "query long, query_id long, candidate long, vec_id long, score double, gap long"
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for approximate nearest neighbour search.

    ``recall`` is the target fraction of true neighbours to find, measured on at most ``calibration_queries``
    queries. Curve scales are fitted on at most ``fitting_vectors`` vectors. Setting ``window``, the number of
    rows to search on each side of a query, skips calibration.
    """

    k: int = 20
    recall: float = 0.95
    n_curves: int = 8
    axes_per_curve: int = 16
    calibration_queries: int = 256
    fitting_vectors: int = 1024
    window: int | None = None
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the inner product in double precision. Ties go to the smaller id, and candidates with the
    query's own id are excluded. Ids must be integers. Rows are ignored if their id is null or their vector is
    null, all zeros or has a null or non-finite component. Duplicate rows count once, and shorter vectors are
    zero-padded. The result is empty if there are no queries or no candidates.
    """
    points = _build_points(vectors, queries, config.k, id_col, vector_col)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    n_queries, n_candidates, n_dimensions, max_norm = points.agg(
        F.count_if("is_query"),
        F.count_if(~F.col("is_query")),
        F.max(F.size("vector")),
        F.max(F.when(~F.col("is_query"), norm)),
    ).first()
    if n_queries and n_candidates:
        space = _Space(n_dimensions, max_norm, config.k)
        indexed_points = _with_curve_positions(points, space, config, n_candidates)
        window = max(
            config.window
            or _calibrate_window(indexed_points, space, config, n_queries),
            2 * config.k,
        )
        _LOG.info(
            "Searching %d rows to either side on %d curves of %d rows.",
            window,
            config.n_curves,
            n_candidates,
        )
        matches = _search_windows(indexed_points, space, window, n_candidates)
    else:
        matches = vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    return _top_k_per_query(matches.drop("gap").distinct(), config.k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _build_points(
    vectors: DataFrame, queries: DataFrame, k: int, id_col: str, vector_col: str
) -> DataFrame:
    """Union the valid candidates and queries, and assign each row a unique ``point`` id.

    Among identical candidate vectors, only the ``k + 1`` smallest ids can be returned, so the rest are dropped.
    """

    def select_valid_points(df: DataFrame, is_query: bool) -> DataFrame:
        is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
        return (
            df.select(
                F.col(id_col).cast("long").alias("id"),
                F.col(vector_col).alias("vector"),
            )
            .filter(
                F.col("id").isNotNull()
                & is_finite
                & F.exists("vector", lambda x: x != 0)
            )
            .distinct()
            .withColumn("is_query", F.lit(is_query))
        )

    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = (
        select_valid_points(vectors, False)
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )
    return materialize(
        candidates.union(select_valid_points(queries, True)).withColumn(
            "point", F.monotonically_increasing_id()
        )
    )


def _with_curve_positions(
    points: DataFrame, space: "_Space", config: SearchConfig, n_candidates: int
) -> DataFrame:
    """Add ``places``, the point's position on each curve, defined as the number of candidates that precede it."""
    sample = hash_sample(
        points.filter(~F.col("is_query")),
        config.fitting_vectors,
        n_candidates,
        "id",
        "vector",
    ).toArrow()
    curves = ShiftedCurves.fit(
        space.on_sphere(sample), config.n_curves, config.axes_per_curve, config.seed
    )
    keys = points.mapInArrow(
        partial(space.keys, curves),
        "point long, id long, weight long, keys array<long>",
    )
    entries = materialize(keys).select(
        "point", "id", "weight", F.posexplode("keys").alias("curve", "key")
    )
    position = F.struct(
        "curve",
        (F.col("before") - F.col("curve").cast("long") * n_candidates).alias("place"),
    )
    positions = (
        with_prefix_sum(entries, ["curve", "key", "id", "weight"], "weight", "before")
        .groupBy("point")
        .agg(F.sort_array(F.collect_list(position))["place"].alias("places"))
    )
    return materialize(points.join(positions, "point"))


def _calibrate_window(
    points: DataFrame, space: "_Space", config: SearchConfig, n_queries: int
) -> int:
    """Return the smallest window that reaches the target recall on a sample of the queries."""
    sample = hash_sample(
        points.filter("is_query"), config.calibration_queries, n_queries, "id", "vector"
    ).toArrow()
    ground_truth = _top_k_per_query(
        points.filter("NOT is_query").mapInArrow(
            partial(space.scan, sample), _MATCH_SCHEMA
        ),
        config.k,
    )
    return ground_truth.agg(
        F.zeroifnull(F.ceil(F.percentile("gap", config.recall)))
    ).first()[0]


def _search_windows(
    points: DataFrame, space: "_Space", window: int, n_candidates: int
) -> DataFrame:
    """Split the curves into blocks of bounded size and search each block that overlaps a query's windows.

    To limit skew, a block with too many queries is replicated and its queries are salted across the replicas.
    """
    max_rows = max(_MAX_VALUES_PER_BLOCK // space.n_dimensions, 1)
    block_size = min(window, max_rows)
    half_width = F.when(F.col("is_query"), window).otherwise(0)
    lower = F.greatest(F.col("place") - half_width, F.lit(0))
    upper = F.least(F.col("place") + half_width, F.lit(n_candidates - 1))
    assignments = (
        points.select("*", F.posexplode("places").alias("curve", "place"))
        .withColumn(
            "block",
            F.explode(
                F.sequence(F.floor(lower / block_size), F.floor(upper / block_size))
            ),
        )
        .withColumn("places", F.array("place"))
    )
    replica_counts = (
        assignments.filter("is_query")
        .groupBy("curve", "block")
        .agg(F.ceil(F.count("*") / max_rows).alias("copies"))
    )
    query_salt = F.when(
        F.col("is_query"), F.array(F.pmod(F.xxhash64("point"), "copies"))
    )
    return (
        LookupTable(replica_counts, ["curve", "block"])
        .join(assignments, spread_by="point")
        .withColumn(
            "copy",
            F.explode(query_salt.otherwise(F.sequence(F.lit(0), F.col("copies") - 1))),
        )
        .groupBy("curve", "block", "copy")
        .applyInArrow(lambda block: space.search_block(block, window), _MATCH_SCHEMA)
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k)


@dataclass(frozen=True)
class _Space:
    """Vector operations that run inside Spark tasks. ``radius`` is the largest L2 norm of any candidate."""

    n_dimensions: int
    radius: float
    k: int

    def on_sphere(self, points: pa.Table) -> np.ndarray:
        """Map points to unit vectors with one extra dimension.

        After this transform, a smaller Euclidean distance means a larger inner product (Bachrach et al., 2014).
        """
        vectors = _to_padded_matrix(points["vector"], self.n_dimensions)
        vectors /= np.where(
            points["is_query"].to_numpy(), np.linalg.norm(vectors, axis=1), self.radius
        )[:, None]
        return np.column_stack(
            [vectors, np.sqrt(np.maximum(1 - np.square(vectors).sum(axis=1), 0))]
        )

    def keys(
        self, curves: ShiftedCurves, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = curves.keys(self.on_sphere(pa.table(batch)))
            weight = pc.invert(batch["is_query"]).cast(pa.int64())
            key_lists = pa.FixedSizeListArray.from_arrays(
                keys.ravel(), curves.n_curves
            ).cast(pa.list_(pa.int64()))
            yield pa.record_batch(
                {
                    "point": batch["point"],
                    "id": batch["id"],
                    "weight": weight,
                    "keys": key_lists,
                }
            )

    def scan(
        self, queries: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from self._matches(queries, pa.table(batch), window=None).to_batches()

    def search_block(self, block: pa.Table, window: int) -> pa.Table:
        return self._matches(
            block.filter(block["is_query"]),
            block.filter(pc.invert(block["is_query"])),
            window,
        )

    def _matches(
        self, queries: pa.Table, candidates: pa.Table, window: int | None
    ) -> pa.Table:
        """Return the top ``k`` candidates per query. ``gap`` is the pair's minimum distance along any curve."""
        n_curves = len(candidates["places"][0])
        vectors = _to_padded_matrix(candidates["vector"], self.n_dimensions)
        positions = _to_padded_matrix(candidates["places"], n_curves)
        ids = candidates["id"].to_numpy()
        results = []
        tile_size = max(_MAX_SCORES_PER_TILE // len(candidates), 1)
        for start in range(0, len(queries), tile_size):
            tile = queries[start : start + tile_size]
            query_positions = _to_padded_matrix(tile["places"], n_curves)
            mask = tile["id"].to_numpy()[:, None] != ids
            if window is not None:
                mask &= (positions.T >= query_positions - window) & (
                    positions.T <= query_positions + window
                )
            query_idx, candidate_idx, scores = self._best(
                _to_padded_matrix(tile["vector"], self.n_dimensions), vectors, ids, mask
            )
            columns = {
                "query": tile["point"].take(query_idx),
                "query_id": tile["id"].take(query_idx),
                "candidate": candidates["point"].take(candidate_idx),
                "vec_id": ids[candidate_idx],
                "score": scores,
                "gap": np.abs(query_positions[query_idx] - positions[candidate_idx])
                .min(axis=1)
                .astype(np.int64),
            }
            results.append(pa.table(columns))
        return pa.concat_tables(results)

    def _best(
        self,
        queries: np.ndarray,
        vectors: np.ndarray,
        ids: np.ndarray,
        mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, candidate indices and scores of each query's top ``k`` pairs within ``mask``.

        Floating-point rounding in the matrix product varies between tiles, so it is only used to shortlist
        pairs. These are rescored by summing in dimension order, which gives a pair the same score in any tile.
        """
        approx_scores = np.where(mask, queries @ vectors.T, -np.inf)
        kth = -min(self.k, len(ids))
        tolerance = (
            4
            * self.n_dimensions
            * np.finfo(float).eps
            * self.radius
            * np.linalg.norm(queries, axis=1)
        )
        query_idx, candidate_idx = np.nonzero(
            mask
            & (
                approx_scores
                >= (np.partition(approx_scores, kth)[:, kth] - tolerance)[:, None]
            )
        )
        scores = np.zeros(len(query_idx))
        for query_values, candidate_values in zip(queries.T, vectors.T, strict=True):
            scores += query_values[query_idx] * candidate_values[candidate_idx]
        order = np.lexsort((ids[candidate_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(order)) - run_start_per_position(query_idx[order]) < self.k
        ]
        return query_idx[top_k], candidate_idx[top_k], scores[top_k]


def _to_padded_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to a zero-padded float64 matrix with one row per list."""
    matrix = np.zeros((len(lists), width))
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix
