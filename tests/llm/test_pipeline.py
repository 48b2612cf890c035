import pytest

import corpus_pipeline
from tests.llm.corpus import (
    collect_sorted,
    make_documents_df,
    replace_words,
    generate_text,
)
from wickline.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs):
    results = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, "unused"))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_handles_edge_case_rows(spark):
    text = generate_text(200, seed=0)
    rows = [
        (1, text, "xx", "a", 1),
        (2, f" {text}", None, "a", None),
        (3, replace_words(text, 90, "x"), "xx", "a", 1),
    ]
    rows += [
        (4, None, "xx", "a", 0),
        (5, "", "xx", "a", 0),
        (6, "12 34", "xx", "a", 5),
        (None,) * 5,
    ]
    rows += [(7, generate_text(100, 1), "xx", None, 1)] * 2 + [
        (7, generate_text(100, 2), "xx", None, 1)
    ]
    rows += [
        (None, generate_text(100, 3), None, None, None),
        (8, generate_text(49_500, 4), "xx", "b", 1),
    ]
    lang_filtered_df, exact_deduped_df, near_deduped_df, mixed_df, encoded_df = (
        run_stages(spark, make_documents_df(spark, rows, SCHEMA))
    )

    def collect_ids(docs):
        return [row[0] for row in collect_sorted(docs, "doc_id")]

    assert collect_ids(lang_filtered_df) == [1, 2, 3, 7, 7, 7, 8, None]
    assert collect_ids(exact_deduped_df) == [2, 3, 7, 7, 8, None]
    assert collect_ids(near_deduped_df) == [2, 7, 7, 8, None]
    assert (
        collect_ids(mixed_df)
        == collect_ids(encoded_df)
        == [2, 2, 7, 7, 7, 7, 8, 8, None, None]
    )
    assert sum(len(row.text.split()) for row in mixed_df.collect()) == 75_000
    assert mixed_df.filter("n_chars != length(text)").isEmpty()


@pytest.mark.concurrent
@pytest.mark.parametrize("rows", [[], [(1, "no label", None, "a", 8)]])
def test_empty_or_unlabelled_input_yields_no_rows(spark, rows):
    assert all(
        result.isEmpty()
        for result in run_stages(spark, make_documents_df(spark, rows, SCHEMA))
    )


def test_removes_duplicates_and_retains_most_sample_documents(
    spark, data_dir, sample_documents
):
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, data_dir).filter("n_tokens > 0").collect()
    }
    texts = [
        "".join(row["text"].split())
        for row in sample_documents
        if row["doc_id"] in retained_ids
    ]
    assert len(set(texts)) == len(texts) > 0.7 * len(sample_documents)
