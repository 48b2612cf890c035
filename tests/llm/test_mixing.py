from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_sorted, make_documents_df, generate_text
from wickline.llm import queries
from wickline.llm.mixing import MixtureConfig, mix, plan_mix
from wickline.llm.prefix_sums import with_prefix_sum

SCHEMA = "doc_id long, text string, source string"
# Sources B, a, b, é and null contain 100, 1000, 400, 0 and 500 words respectively.
ROWS = [(doc_id, generate_text(10, doc_id), "B") for doc_id in range(10)] + [
    (doc_id, generate_text(25, doc_id), "a") for doc_id in range(10, 50)
]
ROWS += [(50, "the same\trow\n again", "b")] * 100 + [(51, None, "é"), (52, " ", "a")]
ROWS += [(None, generate_text(50, seed), None) for seed in range(10)]


def summarize_by_source(plan_df):
    return collect_sorted(
        plan_df.groupBy("source", "source_size", "target").agg(
            F.sum("taken").alias("taken")
        )
    )


def test_prefix_sums_span_partitions_and_batches(spark, many_partitions, tiny_batches):
    df = spark.range(200).selectExpr("id", "id % 7 AS weight").repartition(5)
    result_df = with_prefix_sum(df, ["id"], "weight", "before")
    assert collect_sorted(result_df, "id", "before") == [
        (row_id, sum(value % 7 for value in range(row_id))) for row_id in range(200)
    ]


def test_source_shortfall_is_redistributed(spark, many_partitions):
    plan_df = plan_mix(make_documents_df(spark, ROWS, SCHEMA), queries.MIXTURE)
    assert summarize_by_source(plan_df) == [
        ("B", 100, 200.0, 200),
        ("a", 1000, 1200.0, 1200),
        ("b", 400, 600.0, 600),
        ("é", 0, 0.0, 0),
        (None, 500, 1000.0, 1000),
    ]
    assert plan_df.count() == len(ROWS)
    assert plan_df.filter("taken < size OR taken > 2 * size").isEmpty()
    assert collect_sorted(plan_df) == collect_sorted(
        plan_mix(
            make_documents_df(spark, ROWS[::-1], SCHEMA).repartition(7), queries.MIXTURE
        )
    )


def test_plan_respects_source_weights_and_seed(spark, nothing_broadcast):
    docs = make_documents_df(spark, ROWS, SCHEMA)
    plans = [
        plan_mix(
            docs, MixtureConfig({"a": 3, None: 1, "absent": 9}, scale=0.206, seed=seed)
        )
        for seed in (0, 1)
    ]
    assert [row[-1] for row in summarize_by_source(plans[0])] == [0, 309, 0, 0, 103]
    assert collect_sorted(plans[0]) != collect_sorted(plans[1])


def test_mix_word_counts_match_plan(spark):
    rows = [*ROWS, (60, " " + generate_text(200_001, seed=0), "long")]
    docs = make_documents_df(spark, rows, SCHEMA)
    mixed_df = mix(docs, queries.MIXTURE)
    word_counts = Counter()
    assert mixed_df.dtypes == docs.dtypes
    for row in mixed_df.collect():
        word_counts[row.source] += len(row.text.split())
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text)
            for doc_id, text, _ in rows
        )
    assert word_counts == {
        row[0]: row[-1]
        for row in summarize_by_source(plan_mix(docs, queries.MIXTURE))
        if row[-1]
    }


@pytest.mark.concurrent
@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_input_without_words(spark, rows):
    docs = make_documents_df(spark, rows, SCHEMA)
    assert collect_sorted(plan_mix(docs, queries.MIXTURE)) == [
        (1, 0, 0, 0.0, 0, None)
    ] * len(rows)
    assert mix(docs, queries.MIXTURE).collect() == []


def test_query_meets_all_source_targets(spark, data_dir, sample_documents):
    plan_df = queries.source_mix(spark, data_dir)
    expected_sizes = [
        (row["doc_id"], len(row["text"].encode().split())) for row in sample_documents
    ]
    assert collect_sorted(plan_df, "doc_id", "size") == expected_sizes
    source_stats = summarize_by_source(plan_df)
    assert sum(target for _, _, target, _ in source_stats) == pytest.approx(
        1.5 * sum(size for _, size in expected_sizes)
    )
    assert all(
        abs(taken - target) <= 0.5 and target <= 2 * size
        for _, size, target, taken in source_stats
    )
    assert plan_df.filter("taken > 2 * size").isEmpty()
