import hashlib
import math
import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    sort_nulls_last,
    generate_text,
)
from wickline.llm import queries
from wickline.llm.substring_dedup import remove_duplicate_substrings
from wickline.llm.words import WORD_PATTERN


def brute_force_substring_dedup(rows, window):
    """Return each row's id, word count, removed word count and remaining text, using an index of all windows."""
    tokenized_rows = [
        (
            doc_id,
            math.inf if doc_id is None else doc_id,
            re.findall(WORD_PATTERN, text or ""),
        )
        for doc_id, text in rows
    ]
    first_seen, result = {}, []
    for _, sort_key, words in sorted(tokenized_rows, key=lambda row: row[1]):
        for start in range(len(words) - window + 1):
            first_seen.setdefault(" ".join(words[start : start + window]), sort_key)
    for doc_id, sort_key, words in tokenized_rows:
        removed_indices = set()
        for start in range(len(words) - window + 1):
            if first_seen[" ".join(words[start : start + window])] < sort_key:
                removed_indices.update(range(start, start + window))
        deduped_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        result.append((doc_id, len(words), len(removed_indices), deduped_text))
    return sort_nulls_last(result)


@pytest.mark.concurrent
@pytest.mark.parametrize("window", [1, 2, 7, 10])
def test_matches_brute_force_on_repetitive_random_text(spark, tiny_batches, window):
    rng = random.Random(window)
    ids = [*range(40), 7, 7, -3, None, None]
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(40))))
        for doc_id in rng.sample(ids, len(ids))
    ]
    assert collect_sorted(
        remove_duplicate_substrings(make_documents_df(spark, rows), window).drop(
            "repeats"
        )
    ) == brute_force_substring_dedup(rows, window)


def test_detects_50_word_but_not_49_word_duplicates_at_every_offset(spark):
    rows = []
    for offset in range(26):
        for base_id, length in ((0, 50), (100, 49)):
            passage = generate_text(length, seed=base_id + offset)
            rows.append(
                (
                    base_id + offset,
                    f"{generate_text(offset, 200 + base_id + offset)} {passage} first",
                )
            )
            rows.append(
                (
                    1000 + base_id + offset,
                    f"one\ttwo\n{passage} {generate_text(9, 400 + base_id + offset)}",
                )
            )
    result_df = remove_duplicate_substrings(make_documents_df(spark, rows)).filter(
        "n_removed > 0"
    )
    assert collect_sorted(result_df, "doc_id", "repeats") == [
        (1000 + offset, [(2, 52)]) for offset in range(26)
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(120_000, seed=2)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, f"x {long_text}"),
        (21, f"x {long_text}"),
        (None, long_text),
    ]
    rows += [(30, "la " * 300), (30, "la " * 300), (31, "la " * 50), (32, "la " * 49)]
    assert collect_sorted(
        remove_duplicate_substrings(make_documents_df(spark, rows)).drop("repeats")
    ) == brute_force_substring_dedup(rows, 50)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "too short"), (2, "too short")]]
)
def test_handles_input_shorter_than_window(spark, rows):
    assert collect_sorted(
        remove_duplicate_substrings(make_documents_df(spark, rows)).drop("repeats")
    ) == brute_force_substring_dedup(rows, 50)


def test_query_matches_brute_force_on_sample_data(spark, data_dir, sample_documents):
    expected = brute_force_substring_dedup(
        [(row["doc_id"], row["text"]) for row in sample_documents], 50
    )
    expected_with_digests = [
        (*fields, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *fields, deduped_text in expected
    ]
    assert (
        collect_sorted(queries.repeated_passages(spark, data_dir).drop("repeats"))
        == expected_with_digests
    )
