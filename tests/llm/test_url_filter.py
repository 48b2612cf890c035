"""Tests for URL filtering. All hosts and URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import collect_sorted, make_documents_df, run_sql
from wickline.llm import queries, statements
from wickline.llm.bloom import BlockedBloomFilter
from wickline.llm.url_filter import RULE_SCHEMA, classify_urls

PAGES_SCHEMA = "page_id long, url string"
LONG_HOST = "a." * 20_000 + "net"
LONG_PATH = "/es/" + "x/" * 100_000
CASES = [
    ("https://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    (
        "https://M.Example.COM/en/?q=/x#y",
        "m.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    (
        "https://a.www.example.com/en/1",
        "a.www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    ("https://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("https://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("https://example.com/en", "example.com", "/en", "com/", "allow"),
    ("https://example.com?/en/", "example.com", "", None, "allow"),
    ("https://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("://net/fr/", "net", "/fr/", "net/fr/", "block"),
    (
        "http://É.org/go/http://x.net/fr/",
        "É.org",
        "/go/http://x.net/fr/",
        None,
        "allow",
    ),
    ("http://x.net/es/a\nb", "x.net", "/es/a\nb", "net/es/", "block"),
    (f"http://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "net/es/", "block"),
    ("example.com/en/", "", "", None, "allow"),
    ("file:///en/", "", "/en/", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_applies_longest_matching_rule(spark):
    rows = [(page_id, case[0]) for page_id, case in enumerate(CASES)] + [
        (None, CASES[0][0])
    ] * 2
    verdicts_df = classify_urls(
        make_documents_df(spark, rows, PAGES_SCHEMA),
        spark.createDataFrame(queries.URL_RULES, RULE_SCHEMA),
    )
    assert (
        collect_sorted(verdicts_df)
        == [(page_id, *case[1:]) for page_id, case in enumerate(CASES)]
        + [(None, *CASES[0][1:])] * 2
    )


def test_handles_tied_rules_incomplete_rules_and_blocklisted_urls(spark):
    rules = [
        ("allow", "a.org", "/"),
        ("block", "A.org", "/"),
        ("block", "b.org", "/xy"),
        ("allow", "w.b.org", "/"),
    ]
    rules += [("allow", "c.org", None), ("block", None, "/"), ("block", "", "/")]
    blocklist = [("ftp://D.org?q=1#top",), ("http://c.org/",), (None,), ("no scheme",)]
    urls = [
        "http://a.org/",
        "http://w.b.org/xy",
        "http://c.org/",
        "http://d.org/?q=1",
        "http://d.org/?q=12",
    ]
    verdicts_df = classify_urls(
        make_documents_df(spark, list(enumerate([*urls, "no scheme"])), PAGES_SCHEMA),
        spark.createDataFrame(rules, RULE_SCHEMA),
        spark.createDataFrame(blocklist, "url string"),
    )
    assert [
        row[1:] for row in collect_sorted(verdicts_df, "page_id", "rule", "verdict")
    ] == [
        ("a.org/", "block"),
        ("w.b.org/", "allow"),
        ("c.org", "allow"),
        (None, "block"),
        (None, "allow"),
        (None, "allow"),
    ]


def test_join_removes_false_positives_from_saturated_bloom_filter(
    spark, nothing_broadcast
):
    pages_df = spark.range(6000).selectExpr(
        "id AS page_id", "concat('http://site.org/', if(id % 3 = 0, 0, id)) AS url"
    )
    blocklist_df = spark.range(0, 6000, 2).selectExpr(
        "concat('https://SITE.org/', id) AS url"
    )
    verdicts_df = classify_urls(
        pages_df, spark.createDataFrame([], RULE_SCHEMA), blocklist_df, filter_bytes=64
    )
    expected = [
        (page_id, "allow" if page_id % 2 and page_id % 3 else "block")
        for page_id in range(6000)
    ]
    assert collect_sorted(verdicts_df, "page_id", "verdict") == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr(
        "id < 20000 AS is_member", "string(id) AS key"
    )
    bloom_filter = BlockedBloomFilter.of(keys_df.filter("is_member").select("key"))
    matches_df = keys_df.select(
        "is_member", F.size(bloom_filter.possible(F.array("key"))).alias("n")
    )
    counts = dict(matches_df.groupBy("is_member").sum("n").collect())
    assert counts[True] == 20_000
    assert counts[False] < 60


def test_rejects_rule_with_null_verdict(spark):
    with pytest.raises(Exception, match="must allow or block"):
        classify_urls(
            make_documents_df(spark, [], PAGES_SCHEMA),
            spark.createDataFrame([(None, "a.org", "/")], RULE_SCHEMA),
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            make_documents_df(spark, [], PAGES_SCHEMA),
            spark.createDataFrame([], RULE_SCHEMA),
        ).collect()
        == []
    )


def test_url_verdicts_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.url_verdicts(spark, data_dir),
        run_sql(statements.URL_VERDICTS_SQL, data_dir),
    )
