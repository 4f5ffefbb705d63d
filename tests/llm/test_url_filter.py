from __future__ import annotations

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from keyflow.llm.bloom_cascade import CHUNK_BYTES, BloomCascade, BloomFilter
from keyflow.llm.jobs import URL_RULES, url_verdicts
from keyflow.llm.url_filter import classify_urls
from tests.llm.corpora import create_df, lower, write
from tests.support import assert_rows_equal, measured

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"
# These URLs are synthetic test data.
HOSTS = [
    "com",
    "WWW.Example.COM",
    "a.www.example.com",
    "badexample.com",
    ".example.com",
    "example.com:80",
]
HOSTS += ["É.net", "xnet", ""]
URL_SUFFIXES = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/en/a?b#c",
    "?x=/en/",
    "#/es/",
    "/es/\n",
    "//x://net/fr/",
    "/fr/" * 2000,
]


def reference_url_filter(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    matching_rules = [
        (rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in URL_RULES
        if f".{lower(host)}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return (
        lower(host),
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_job_matches_brute_force_without_joins(spark, tmp_path):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        *[f"https://{host}{suffix}" for host, suffix in product(HOSTS, URL_SUFFIXES)],
    ]
    rows = [*enumerate(urls), (20, urls[20]), (None, urls[20])]
    result_df = url_verdicts(spark, write(tmp_path, "pages", rows, PAGES))
    assert_rows_equal(
        result_df, [(page_id, *reference_url_filter(url)) for page_id, url in rows]
    )
    assert not re.search(
        "Join|Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(60_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    is_member = F.col("id") % 20 == 0
    cascade = BloomCascade.build(universe_df.filter(is_member), universe_df)
    assert len(cascade.levels) > 2
    assert (
        universe_df.filter(cascade.levels[0].passes(F.col("key")) != is_member).count()
        > 0
    )
    assert universe_df.filter(cascade.contains(F.col("key")) != is_member).count() == 0
    with pytest.raises(ValueError, match="max_bytes"):
        BloomCascade.build(universe_df, universe_df, max_bytes=1000)


@pytest.mark.parametrize("count", [3, 50_000])
def test_large_bloom_filter_is_collected_in_chunks(spark, count):
    keys_df = spark.range(2 * count, numPartitions=1).select(
        "id", F.col("id").cast("string").alias("key")
    )
    with measured(spark) as metrics:
        bloom_filter = BloomFilter(seed=0, hashes=4, size=100_001).holding(
            keys_df.filter(F.col("id") < count)
        )
    assert (
        len(bloom_filter.bits) == 800_008
        and metrics["shuffleWriteRecords"] <= len(bloom_filter.bits) // CHUNK_BYTES + 1
    )
    assert (
        keys_df.filter(
            bloom_filter.passes(F.col("key")) != (F.col("id") < count)
        ).count()
        == 0
    )


def test_edge_case_rules_and_column_name_collisions(spark):
    rules = [
        ("A.test", None, "allow"),
        ("a.test", "", "block"),
        (None, "/", "allow"),
        ("a.test", "/x", "allow"),
    ]
    urls = ["x://a.test", "x://a.test/xy", "x://b.test/"]
    pages_df = create_df(
        spark, [(url, "old", 1) for url in urls], "url string, rule string, key int"
    )
    classified_df = classify_urls(
        pages_df, create_df(spark, rules, RULES), default="block"
    ).select("key", "rule", "verdict")
    assert_rows_equal(
        classified_df,
        [(1, "a.test", "block"), (1, "a.test/x", "allow"), (1, None, "block")],
    )


def test_empty_tables(spark):
    assert_rows_equal(
        classify_urls(create_df(spark, [], PAGES), create_df(spark, URL_RULES, RULES)),
        [],
    )
    classified_df = classify_urls(
        create_df(spark, [(1, "x://com/")], PAGES), create_df(spark, [], RULES)
    )
    assert_rows_equal(classified_df, [(1, "x://com/", "com", "/", None, "allow")])
