"""Test token counting, encoding and decoding against the tokenizers library."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.explaining import get_plan_nodes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMN_NAMES,
    collect_sorted,
    make_documents_df,
    sort_nulls_last,
    generate_text,
)
from wickline.llm import bpe, queries
from wickline.llm.byte_bpe import load_byte_bpe
from wickline.llm.token_counts import count_tokens
from wickline.llm.vocabularies import tokenizer_path

BYTES = tokenizer_path(queries.BYTE_TOKENIZER)
WORDS = tokenizer_path(queries.WORD_TOKENIZER)
REFERENCE_TOKENIZERS = {path: Tokenizer.from_file(str(path)) for path in (BYTES, WORDS)}
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "same id"),
    (3, "same id"),
    (None, "no id"),
    (None, "none either"),
]
ROWS += [(50, generate_text(250_000, seed=3))]
TEXT_FRAGMENTS = st.sampled_from(
    [*" \n\t'sdtlrevma1.é\u00a0\u2003", "ll", "  ", "<|endoftext|>", "<|", "aaa"]
)
TEXT_FRAGMENTS |= st.characters(codec="utf-8")


def reference_token_ids(path, text):
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_round_trip(text):
    ids = reference_token_ids(WORDS, text)
    return (
        len(ids),
        sha256_hex(" ".join(map(str, ids))),
        sha256_hex(REFERENCE_TOKENIZERS[WORDS].decode(ids, skip_special_tokens=False)),
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_byte_bpe(BYTES)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), max_size=5))
def test_vectorized_bpe_matches_reference_token_ids(vocabulary, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == [
        reference_token_ids(BYTES, text) for text in texts
    ]


def test_count_tokens_handles_edge_cases_without_shuffle(spark):
    counts_df = count_tokens(make_documents_df(spark, ROWS), BYTES)
    assert collect_sorted(counts_df) == sort_nulls_last(
        (doc_id, len((text or "").encode()), len(reference_token_ids(BYTES, text)))
        for doc_id, text in ROWS
    )
    assert "Exchange" not in get_plan_nodes(counts_df)


def test_load_byte_bpe_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_byte_bpe(WORDS)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("path", "broadcast_bytes"),
    [(WORDS, 0), (WORDS, 2**18), (BYTES, 2**18), (BYTES, 2**25)],
)
def test_token_ids_are_independent_of_broadcast_size(spark, path, broadcast_bytes):
    encoded_df = bpe.encode(
        make_documents_df(spark, ROWS), path, broadcast_bytes=broadcast_bytes
    )
    assert collect_sorted(encoded_df) == sort_nulls_last(
        (doc_id, reference_token_ids(path, text)) for doc_id, text in ROWS
    )


def test_byte_level_round_trip_is_lossless(spark, tiny_batches):
    rows = ROWS[:-1]
    decoded_df = bpe.decode(bpe.encode(make_documents_df(spark, rows), BYTES), BYTES)
    assert collect_sorted(decoded_df) == sort_nulls_last(
        (doc_id, text or "") for doc_id, text in rows
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_decode_handles_edge_case_ids_and_preserves_other_columns(spark, path):
    id_lists = [
        None,
        [],
        [10**6],
        [320, None, 49407, 10**6, 320],
        [127],
        list(range(49_000)) * 8,
    ]
    rows = [(doc_id, ids, "old") for doc_id, ids in enumerate(id_lists)]
    decoded_df = bpe.decode(
        make_documents_df(spark, rows, "doc_id long, ids array<int>, decoded string"),
        path,
    )
    assert decoded_df.columns == ["doc_id", *CONFLICTING_COLUMN_NAMES, "decoded"]
    non_null_ids = [
        [token for token in ids or [] if token is not None] for ids in id_lists
    ]
    assert collect_sorted(decoded_df, "doc_id", "decoded") == list(
        enumerate(REFERENCE_TOKENIZERS[path].decode_batch(non_null_ids, False))
    )


def test_splits_words_on_any_whitespace(spark):
    words = generate_text(40, seed=5).split()
    texts = [
        separator.join(words) for separator in (" ", "\r\n", "\t", "\v", "\f", " \n  ")
    ]
    actual = collect_sorted(
        queries.round_trip_digests(make_documents_df(spark, list(enumerate(texts))))
    )
    assert actual == [
        (doc_id, *expected_round_trip(text)) for doc_id, text in enumerate(texts)
    ]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(make_documents_df(spark, []), BYTES).collect() == []
    assert queries.round_trip_digests(make_documents_df(spark, [])).collect() == []


def test_token_counts_query_matches_reference_on_sample_data(
    spark, data_dir, sample_documents
):
    expected_counts = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            len(reference_token_ids(BYTES, row["text"])),
        )
        for row in sample_documents
    ]
    assert collect_sorted(queries.token_counts(spark, data_dir)) == [
        (*row, row[2] > 1024) for row in expected_counts
    ]


def test_token_digests_query_matches_reference_on_sample_data(
    spark, data_dir, sample_documents
):
    expected = [
        (row["doc_id"], *expected_round_trip(row["text"])) for row in sample_documents
    ]
    assert collect_sorted(queries.token_digests(spark, data_dir)) == expected
