import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import collect_sorted, make_documents_df, generate_text, run_sql
from wickline.llm import queries, statements
from wickline.llm.exact_dedup import exact_duplicates, sha256

LONG_TEXT = generate_text(200_000, seed=1)


def all_collide(content):
    return F.lit("same")


@pytest.mark.concurrent
@pytest.mark.parametrize(("digest", "salts"), [(sha256, 256), (all_collide, 2)])
def test_groups_by_content_despite_hash_collisions(spark, tiny_batches, digest, salts):
    rows = [
        (5, "a b"),
        (2, "ab"),
        (9, "a\tb"),
        (3, "A b"),
        (4, "a b"),
        (6, None),
        (7, ""),
        (8, " \n"),
    ]
    rows += [
        (10, "twice"),
        (11, LONG_TEXT),
        (None, "twice"),
        (12, LONG_TEXT + "\r"),
        (13, LONG_TEXT + "."),
        (10, "twice"),
    ]
    result_df = exact_duplicates(
        make_documents_df(spark, rows), salts=salts, digest=digest
    )
    assert collect_sorted(result_df.drop("digest")) == [
        (2, 5, 3, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 3, True),
        (6, 8, 3, False),
        (7, 8, 3, False),
        (8, 8, 3, True),
        (9, 5, 3, False),
        (10, 10, 3, False),
        (10, 10, 3, True),
        (11, 12, 2, False),
        (12, 12, 2, True),
        (13, 13, 1, True),
        (None, 10, 3, False),
    ]


def test_deduplicates_skewed_input(spark, many_partitions):
    docs = spark.range(0, 30_000, 1, 12).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot', string(id)) AS text"
    )
    result_df = exact_duplicates(docs, salts=5)
    group_stats_df = result_df.groupBy("group_size").agg(
        F.count("*"), F.count_if("kept"), F.min("keep_id")
    )
    assert sorted(map(tuple, group_stats_df.collect())) == [
        (1, 20_000, 20_000, 0),
        (10_000, 10_000, 1, 1),
    ]


def test_handles_empty_input(spark):
    assert exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.exact_copies(spark, data_dir),
        run_sql(statements.EXACT_COPIES_SQL, data_dir),
    )
