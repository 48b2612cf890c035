import itertools
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import collect_sorted, make_documents_df
from wickline.llm import queries
from wickline.llm.hilbert import hilbert_index
from wickline.llm.neighbours import SearchConfig, find_nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(ids, vectors, query_ids, k):
    result = []
    for query_id in query_ids:
        scores = np.cumsum(
            vectors.astype(float) * vectors[ids == query_id].astype(float), axis=1
        )[:, -1]
        top_k = [
            index for index in np.lexsort((ids, -scores)) if ids[index] != query_id
        ][:k]
        result += [
            (query_id, rank, ids[index], scores[index])
            for rank, index in enumerate(top_k, start=1)
        ]
    return result


def recall(actual, expected):
    """Return the fraction of true neighbours retrieved, requiring an exact score match."""
    pairs = [
        {(query_id, neighbour_id, score) for query_id, _, neighbour_id, score in rows}
        for rows in (actual, expected)
    ]
    assert len(pairs[0]) == len(actual) == len(expected)
    return len(pairs[0] & pairs[1]) / len(expected)


def run_search_and_reference(spark, vectors, config):
    embeddings_df = make_documents_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    actual = collect_sorted(
        find_nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id % 10 = 0"), config
        )
    )
    ids = np.arange(len(vectors))
    return actual, brute_force_knn(ids, vectors, ids[::10], config.k)


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=n_axes))).T
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_recall_generalizes_beyond_calibration_queries(spark, many_partitions):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(4000, 24)) * rng.uniform(0.5, 2, size=(4000, 1))
    ).astype(np.float32)
    assert (
        recall(
            *run_search_and_reference(
                spark, vectors, SearchConfig(calibration_queries=80)
            )
        )
        >= 0.9
    )


def test_small_window_has_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(100, 32))[
        rng.integers(100, size=4000)
    ] + 0.05 * rng.normal(size=(4000, 32))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    assert (
        recall(*run_search_and_reference(spark, vectors, SearchConfig(window=40)))
        >= 0.99
    )


def test_handles_skew_from_duplicate_vectors(spark, nothing_broadcast):
    vectors = np.random.default_rng(3).normal(size=(900, 6)).astype(np.float32)
    vectors[::3] = vectors[0]
    actual, expected = run_search_and_reference(
        spark, vectors, SearchConfig(window=900)
    )
    assert actual == expected


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (4, [3.0]),
        (3, [1.0, 1.0]),
        (2, [-1.0, 0.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = make_documents_df(
        spark, [*rows, *enumerate(invalid_vectors, start=10)], SCHEMA
    )
    result_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert collect_sorted(result_df) == [
        (1, 1, 3, 3.0),
        (1, 2, 4, 3.0),
        (1, 3, 2, -1.0),
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    embeddings_df = make_documents_df(spark, rows, SCHEMA)
    assert find_nearest_neighbours(embeddings_df, embeddings_df).collect() == []


def test_query_recall_on_sample_data(spark, data_dir):
    table = pq.read_table(os.path.join(data_dir, "embeddings.parquet")).sort_by(
        "vec_id"
    )
    ids = table["vec_id"].to_numpy()
    vectors = np.stack(table["embedding"].to_numpy())
    expected = brute_force_knn(ids, vectors, ids[ids % 20 == 0], 20)
    assert (
        recall(collect_sorted(queries.similar_embeddings(spark, data_dir)), expected)
        >= 0.9
    )
