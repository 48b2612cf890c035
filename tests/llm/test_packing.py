from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_nulls_last,
    generate_text,
)
from wickline.llm import queries
from wickline.llm.best_fit import best_fit_decreasing
from wickline.llm.packing import (
    PackingConfig,
    as_matrices,
    pack_documents,
    write_packed,
)
from wickline.llm.vocabularies import tokenizer_path

TOKENIZER = tokenizer_path(queries.BYTE_TOKENIZER)


def expected_segments(rows, packing):
    tokenizer = Tokenizer.from_file(str(TOKENIZER))
    seq_length = packing.sequence_length
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "").ids + (
            [] if packing.end_id is None else [packing.end_id]
        )
        yield from (
            (doc_id, start, ids[start : start + seq_length])
            for start in range(0, len(ids), seq_length)
        )


def unpack_segments(table, packing):
    ids, positions = as_matrices(table)
    assert ids.shape == positions.shape == (len(table), packing.sequence_length)
    for row, row_ids, row_positions in zip(
        table.to_pylist(), ids, positions, strict=True
    ):
        assert (row["cu_seqlens"][0], row["cu_seqlens"][-1]) == (0, row["n_tokens"])
        assert (row_ids[row["n_tokens"] :] == packing.pad_id).all()
        assert not row_positions[row["n_tokens"] :].any()
        segments = zip(
            row["doc_ids"], row["doc_offsets"], pairwise(row["cu_seqlens"]), strict=True
        )
        for doc_id, offset, (start, end) in segments:
            assert row_positions[start:end].tolist() == list(range(end - start))
            yield doc_id, offset, row_ids[start:end].tolist()


@given(
    st.integers(1, 70).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_best_fit_decreasing_matches_linear_scan(case):
    capacity, lengths = case
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=None
        )
        if best_fit_load is None:
            loads.append(length)
        else:
            loads[loads.index(best_fit_load)] += length
    bins = best_fit_decreasing(np.array(lengths, int), capacity)
    assert sorted(np.bincount(bins, lengths)) == sorted(loads)


@pytest.mark.parametrize(
    "packing",
    [
        PackingConfig(64, shard_bytes=40_000),
        PackingConfig(100, pad_id=70_000, end_id=50256),
    ],
)
def test_written_files_preserve_all_tokens_of_edge_case_rows(spark, tmp_path, packing):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(3, "again")] * 200,
        (40, " a" * 128),
        (50, generate_text(60_000, 4)),
    ]
    write_packed(
        pack_documents(make_documents_df(spark, rows), TOKENIZER, packing),
        str(tmp_path / "packed"),
    )
    table = pq.read_table(tmp_path / "packed")
    assert sort_nulls_last(unpack_segments(table, packing)) == sort_nulls_last(
        expected_segments(rows, packing)
    )
    assert len(table.group_by(["shard", "row_no"]).aggregate([])) == len(table)


@pytest.mark.concurrent
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_tokens(spark, rows):
    assert pack_documents(make_documents_df(spark, rows), TOKENIZER).collect() == []


def test_query_is_lossless_with_minimal_padding(spark, data_dir, sample_documents):
    packing = PackingConfig(pad_id=queries.END_OF_TEXT, end_id=queries.END_OF_TEXT)
    table = queries.packed_sequences(spark, data_dir).toArrow()
    rows = [(row["doc_id"], row["text"]) for row in sample_documents]
    assert sort_nulls_last(unpack_segments(table, packing)) == sort_nulls_last(
        expected_segments(rows, packing)
    )
    assert table["n_tokens"].to_numpy().mean() > 0.99 * packing.sequence_length
