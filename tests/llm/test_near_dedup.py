import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_sorted,
    make_documents_df,
    replace_words,
    generate_text,
)
from wickline.llm import queries
from wickline.llm.alignment import is_within_edit_distance
from wickline.llm.near_dedup import near_duplicates
from wickline.llm.order_minhash import OrderMinHash
from wickline.llm.words import WORD_PATTERN

SYMBOL_SEQUENCES = st.lists(st.integers(1, 3), min_size=1, max_size=80).map(np.array)


def edit_distance(first, second):
    row = offsets = np.arange(len(second) + 1)
    for symbol in first:
        row = np.concatenate(
            [row[:1] + 1, np.minimum(row[1:] + 1, row[:-1] + (second != symbol))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force_clusters(rows):
    shingle_ids = defaultdict(lambda: len(shingle_ids))
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(WORD_PATTERN, text.lower())
        shingles[doc_id] = [
            shingle_ids[tuple(words[start : start + 5])]
            for start in range(max(len(words) - 4, 1))
        ]
    clusters, shingle_sets = {doc_id: {doc_id} for doc_id in shingles}, {
        doc_id: set(values) for doc_id, values in shingles.items()
    }
    for short_id, long_id in combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        max_distance = len(shingles[long_id]) // 5
        if (
            clusters[short_id] is clusters[long_id]
            or len(shingle_sets[long_id])
            - len(shingle_sets[long_id] & shingle_sets[short_id])
            > max_distance
        ):
            continue
        if (
            edit_distance(shingles[short_id], np.array(shingles[long_id]))
            <= max_distance
        ):
            merged = clusters[short_id] | clusters[long_id]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    )


@settings(max_examples=400, deadline=None)
@given(SYMBOL_SEQUENCES, SYMBOL_SEQUENCES)
def test_banded_edit_distance_is_exact_at_threshold(first, second):
    distance = int(edit_distance(first, second))
    assert is_within_edit_distance(first, second, distance)
    assert not is_within_edit_distance(first, second, distance - 1)


def test_edit_distance_handles_alignment_far_from_diagonal():
    first = np.arange(1, 1001)
    second = np.arange(101, 1101)
    assert is_within_edit_distance(first, second, 200)
    assert not is_within_edit_distance(first, second, 199)


def test_sketches_are_sensitive_to_order_and_repetition():
    passages = [generate_text(200, seed) for seed in range(12)]
    original_text = " ".join(passages)
    reordered_text = " ".join(reversed(passages))
    texts = [
        original_text,
        replace_words(original_text, 200, "x"),
        reordered_text,
        "la " * 30,
        "la " * 900,
    ]
    original, edited, reordered, few_repeats, many_repeats = OrderMinHash(
        tables=200
    ).buckets(pa.array(texts))
    assert (original == edited).mean() > 0.7
    assert (original == reordered).mean() < 0.05
    assert (few_repeats == many_repeats).mean() < 0.05


def test_handles_edge_case_rows(spark, tiny_batches):
    base_text = generate_text(104, seed=1)
    long_text = generate_text(100_000, seed=2)
    swapped_halves = " ".join(base_text.split()[52:] + base_text.split()[:52])
    rows = [
        (1, base_text),
        (2, replace_words(base_text, 25, "x", 10)),
        (3, replace_words(base_text, 19, "y", 7)),
        (4, swapped_halves),
        (None, base_text.upper()),
    ]
    rows += [
        (5, None),
        (6, " \n"),
        (7, "two words"),
        (7, "two words"),
        (8, "Two\twords"),
        (8, "two birds"),
    ]
    rows += [(9, long_text), (10, replace_words(long_text, 80, "z"))]
    assert collect_sorted(near_duplicates(make_documents_df(spark, rows))) == [
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
        (7, 7, 3, False),
        (7, 7, 3, True),
        (8, 7, 3, False),
        (8, 8, 1, True),
        (9, 9, 2, True),
        (10, 9, 2, False),
        (None, 1, 3, False),
    ]


def test_finds_all_matches_in_skewed_buckets_large_clusters_and_chains(spark):
    shared_prefix = generate_text(150, seed=0)
    cluster_text = generate_text(120, seed=1)
    chain = [generate_text(200, seed=2)]
    distinct_texts = [
        f"{shared_prefix} {generate_text(45, seed)}" for seed in range(10, 160)
    ]
    near_duplicate_texts = [f"{text} p.s." for text in distinct_texts[::10]]
    large_cluster = [
        replace_words(cluster_text, 70, f"g{index}-", index % 70)
        for index in range(150)
    ]
    for step in range(8):
        chain.append(replace_words(chain[-1], 40, f"c{step}-", 5 * step))
    texts = [*distinct_texts, *near_duplicate_texts, *large_cluster, *chain]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    assert collect_sorted(
        near_duplicates(make_documents_df(spark, rows))
    ) == brute_force_clusters(rows)


def test_handles_buckets_requiring_multiple_pivot_rounds(spark, nothing_broadcast):
    rng = random.Random(5)
    passages = [generate_text(60, seed) for seed in range(6)]
    texts = [" ".join(rng.sample(passages, 6)) for _ in range(50)]
    rows = list(
        enumerate([*texts, *(replace_words(text, 90, "x") for text in texts[:20])])
    )
    assert collect_sorted(
        near_duplicates(make_documents_df(spark, rows), OrderMinHash(picks=1))
    ) == brute_force_clusters(rows)


@pytest.mark.concurrent
@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_handles_empty_and_single_row_input(spark, rows):
    assert collect_sorted(
        near_duplicates(make_documents_df(spark, rows))
    ) == brute_force_clusters(rows)


def test_query_matches_brute_force_on_sample_data(spark, data_dir, sample_documents):
    expected = brute_force_clusters(
        [(row["doc_id"], row["text"]) for row in sample_documents]
    )
    assert collect_sorted(queries.near_copies(spark, data_dir)) == expected
