from __future__ import annotations

from collections import Counter
from math import floor, log
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from keyflow.llm import lexical_search
from keyflow.llm.arrays import lengths_to_offsets
from keyflow.llm.jobs import benchmark_search
from keyflow.llm.lexical_search import Bm25, LexicalIndex
from keyflow.llm.max_score import top_k_documents
from keyflow.llm.postings import MAX_DOCUMENTS, PostingLists, compress
from keyflow.operators import skew
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    join_with_random_whitespace,
    assign_random_ids,
    generate_words,
    terms,
)
from tests.support import assert_rows_equal

QUERY_SCHEMA = "query_id bigint, text string"


def reference_rankings(documents, queries, k=10, k1_tenths=8, b_percent=90):
    """Yield the top-k BM25 results for each query by scoring every document."""
    term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in documents if terms(text)
    ]
    doc_frequencies = Counter(term for _, counts in term_counts for term in counts)
    total_terms = sum(c.total() for _, c in term_counts)
    idf = {
        term: floor(1000 * log((2 * len(term_counts) + 2) / (2 * count + 1)))
        for term, count in doc_frequencies.items()
    }
    length_norms = [
        k1_tenths
        * (100 - b_percent + b_percent * c.total() * len(term_counts) // total_terms)
        for _, c in term_counts
    ]
    terms_by_query = {}
    for query_id, text in queries:
        terms_by_query.setdefault(query_id, set()).update(terms(text))
    for query_id, query_terms in terms_by_query.items():
        scores = [
            (
                doc_id,
                sum(
                    idf[t] * (10**9 * tf[t] // (1000 * tf[t] + length_norm))
                    for t in query_terms
                    if t in tf
                ),
            )
            for (doc_id, tf), length_norm in zip(term_counts, length_norms)
        ]
        top_k = sorted(scores, key=lambda hit: (-hit[1], hit[0] is None, hit[0]))[:k]
        yield from (
            (query_id, rank, doc_id, score)
            for rank, (doc_id, score) in enumerate(top_k, 1)
            if score
        )


@pytest.fixture(scope="module")
def full_shard():
    """Return a PostingLists factory and dense impacts for a maximum-size shard with widely varying list lengths."""
    rng = np.random.default_rng(1)
    has_term = rng.random((30, MAX_DOCUMENTS)) < 0.7 ** np.arange(30)[:, None]
    has_term[:, -1] = True
    frequencies = has_term * np.minimum(rng.zipf(2.2, has_term.shape), 10**6)
    impacts = Bm25(MAX_DOCUMENTS, int(frequencies.sum())).impacts(
        frequencies.sum(axis=0)
    )
    compressed = compress(
        lengths_to_offsets(has_term.sum(axis=1)),
        has_term.nonzero()[1],
        frequencies[has_term],
        impacts,
    )
    return lambda: PostingLists(**compressed, impacts=impacts), impacts(
        np.arange(MAX_DOCUMENTS), frequencies
    )


def test_pruning_preserves_top_k_results(full_shard):
    (make_postings, dense_impacts), rng = full_shard, np.random.default_rng(2)
    for _ in range(60):
        list_ids = rng.choice(30, rng.integers(1, 30), replace=False)
        weights, k = rng.integers(0, 3, len(list_ids)) * (list_ids + 1), rng.choice(
            [1, 10, 500]
        )
        scores = weights @ dense_impacts[list_ids]
        min_score = rng.choice([1, max(np.sort(scores)[-5], 1)])
        expected = [
            doc_index
            for doc_index in np.argsort(-scores, kind="stable")[:k]
            if scores[doc_index] >= min_score
        ]
        doc_indices, top_scores = top_k_documents(
            make_postings(), list_ids, weights, MAX_DOCUMENTS, k, min_score
        )
        assert [*doc_indices] == expected and [*top_scores] == [*scores[expected]]


def test_most_blocks_of_common_terms_stay_compressed(full_shard):
    postings = full_shard[0]()
    top_k_documents(
        postings,
        np.array([0, 1, 14, 16]),
        np.array([10, 300, 5000, 6000]),
        MAX_DOCUMENTS,
        10,
    )
    assert postings.opened[: MAX_DOCUMENTS // 64].mean() < 0.2


@pytest.mark.parametrize(
    ("k", "scoring"), [(10, {}), (3, {"k1_tenths": 12, "b_percent": 75})]
)
def test_rankings_match_brute_force(spark, monkeypatch, tmp_path, k, scoring):
    monkeypatch.setattr(lexical_search, "BATCH_TERMS", 400)
    monkeypatch.setattr(lexical_search, "PILOT_SHARE", 3)
    rng = Random(k)
    texts = [
        join_with_random_whitespace(rng, generate_words(rng, rng.randrange(150)))
        for _ in range(1200)
    ]
    documents = assign_random_ids(
        rng, [*texts, *[texts[0]] * 40, *EDGE_CASE_TEXTS, "w1long " * 200_000 + "Last"]
    )
    documents += [(None, texts[0]), (None, "one"), documents[1]]
    query_texts = [
        ", ".join(generate_words(rng, rng.randrange(1, 30))).upper() for _ in range(40)
    ]
    query_texts += [*texts[:2], " ".join(texts[:30]), *EDGE_CASE_TEXTS, "unknown"]
    queries = [*enumerate(query_texts), (0, "last"), (None, "one")]

    LexicalIndex.build(
        create_df(spark, documents),
        str(tmp_path),
        shard_bytes=10_000 * k**2 // 3,
        **scoring,
    )
    result = LexicalIndex(spark, str(tmp_path)).search(
        create_df(spark, queries, QUERY_SCHEMA), k
    )
    assert_rows_equal(result, reference_rankings(documents, queries, k, **scoring))


def test_salts_hot_term_when_queries_are_not_broadcast(spark, as_if_large, monkeypatch):
    rng = Random(5)
    original_hot_keys = skew.hot_keys
    calls = []

    def spy_hot_keys(df, key):
        calls.append((key, original_hot_keys(df, key)))
        return calls[-1][1]

    monkeypatch.setattr(skew, "hot_keys", spy_hot_keys)
    monkeypatch.setattr(lexical_search, "PILOT_SHARE", 2)
    documents = assign_random_ids(
        rng, [" ".join(["the", *generate_words(rng, 30)]) for _ in range(300)]
    )
    queries = [
        (query_id, " ".join(["the", *generate_words(rng, 3)])) for query_id in range(20)
    ]
    result = LexicalIndex.build(create_df(spark, documents), shard_bytes=3_000).search(
        create_df(spark, queries, QUERY_SCHEMA)
    )
    assert_rows_equal(result, reference_rankings(documents, queries))
    assert [bool(hot_keys) for key, hot_keys in calls if key == ["term"]] == [True] * 3


def test_handles_shard_document_limit_and_conflicting_column_names(spark):
    documents = spark.range(70_000, numPartitions=1).selectExpr(
        "-id AS doc_id", "'a' || id % 2 AS text", "0 AS shard"
    )
    queries = create_df(
        spark,
        [("q", "A1", "x", "y")],
        "name string, text string, query string, score string",
    )
    result = LexicalIndex.build(documents).search(queries, k=2, key="name")
    assert_rows_equal(result.drop("score"), [("q", 1, -69_999), ("q", 2, -69_997)])


@pytest.mark.parametrize(
    ("documents", "queries"),
    [([], [(1, "a")]), ([(1, None), (2, "?")], [(1, "a")]), ([(1, "a")], [])],
)
def test_empty_tables(spark, documents, queries):
    assert_rows_equal(
        LexicalIndex.build(create_df(spark, documents)).search(
            create_df(spark, queries, QUERY_SCHEMA)
        ),
        [],
    )


def test_job_matches_reference_on_sample_corpus(spark, data_dir):
    documents, items = (
        [
            tuple(row.values())[:2]
            for row in pq.read_table(
                data_dir / "sf0.01" / f"{name}.parquet"
            ).to_pylist()
        ]
        for name in ("documents", "benchmark")
    )
    assert_rows_equal(
        benchmark_search(spark, str(data_dir / "sf0.01")),
        reference_rankings(documents, items),
    )
