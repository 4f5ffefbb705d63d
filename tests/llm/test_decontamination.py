from __future__ import annotations

from fractions import Fraction
from itertools import groupby
from math import ceil
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from keyflow.llm.arrays import lengths_to_offsets
from keyflow.llm.decontamination import remove_benchmark_spans
from keyflow.llm.jobs import benchmark_overlap
from keyflow.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    digest,
    create_df,
    join_with_random_whitespace,
    assign_random_ids,
    generate_words,
    terms,
)
from tests.support import assert_rows_equal, collect_tuples

ITEM_SCHEMA = "item_id bigint, text string"


def reference_overlaps(texts, items, window=10, coverage=Fraction(1)):
    """Yield the words, contaminated word positions and matching benchmark item IDs for each text."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = terms(text)
        size = min(window, ceil(coverage * len(words)))
        for start in range(len(words) - size + 1 if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + size]), set()).add(
                item_id
            )
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for words in map(terms, texts):
        hit_positions, item_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        yield words, hit_positions, sorted(item_ids - {None})


def test_suffix_automaton_returns_longest_match_per_token():
    rng = Random(1)
    for _ in range(200):
        sequences = [
            bytes(rng.choices(b"abc", k=rng.randrange(12)))
            for _ in range(rng.randrange(5))
        ]
        text = bytes(rng.choices(b"aabbcd", k=40))
        automaton = SuffixAutomaton.of(
            np.array([*b"".join(sequences)]),
            lengths_to_offsets([len(seq) for seq in sequences]),
        )
        _, match_lengths = automaton.read(np.array([*text]), np.array([0, 40]))
        substrings = {
            seq[start:end]
            for seq in sequences
            for start in range(12)
            for end in range(12)
        } | {b""}
        assert [*match_lengths] == [
            max(n for n in range(end + 1) if text[end - n : end] in substrings)
            for end in range(1, 41)
        ]


@pytest.mark.parametrize(
    ("window", "coverage", "vocabulary", "shard_bytes"),
    [(10, "1", 50, 1 << 20), (6, "0.7", 5, 2000), (1, "1", 9000, 9000)],
)
def test_spans_and_item_ids_match_brute_force(
    spark, tiny_blocks, window, coverage, vocabulary, shard_bytes
):
    rng = Random(window)
    originals = [
        generate_words(rng, rng.choice([3, 5, 9, 10, 11, 40]), vocabulary)
        for _ in range(30)
    ]
    originals += [
        originals[0],
        originals[1][1:],
        originals[2][:-1],
        originals[3] + originals[4],
    ]
    items = [
        *enumerate([*map(", ".join, originals), *EDGE_CASE_TEXTS]),
        (0, "same id"),
        (None, "no id"),
        (0, "same id"),
    ]
    texts = [*EDGE_CASE_TEXTS, "Same ID; no id.", "same", "id"]
    for _ in range(300):
        excerpts = [
            rng.choice(originals)[rng.randrange(2) : rng.randrange(45)]
            for _ in range(3)
        ]
        text = join_with_random_whitespace(
            rng,
            sum(
                (
                    excerpt + generate_words(rng, rng.randrange(3), vocabulary)
                    for excerpt in excerpts
                ),
                [],
            ),
        )
        texts.append(rng.choice([text, text.upper(), text.replace(" ", "_")]))
    rows = [
        *assign_random_ids(rng, texts),
        (None, texts[20]),
        (None, texts[21]),
        (7, texts[22]),
        (7, texts[22]),
    ]

    documents = create_df(spark, rows)
    benchmark = create_df(spark, items, ITEM_SCHEMA)
    result = remove_benchmark_spans(
        documents, benchmark, window, float(coverage), shard_bytes
    )
    expected = []
    overlaps = reference_overlaps(
        [text for _, text in rows], items, window, Fraction(coverage)
    )
    for (doc_id, _), (words, hit_positions, item_ids) in zip(rows, overlaps):
        hit_runs = [
            [*positions]
            for is_hit, positions in groupby(
                range(len(words)), hit_positions.__contains__
            )
            if is_hit
        ]
        remaining_words = [
            word for position, word in enumerate(words) if position not in hit_positions
        ]
        spans = [
            {"start": positions[0], "length": len(positions)} for positions in hit_runs
        ]
        expected.append(
            (doc_id, remaining_words, len(words), len(hit_positions), spans, item_ids)
        )
    actual = [
        (doc_id, terms(text), *rest)
        for doc_id, text, *rest in collect_tuples(result.drop("longest_match"))
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_preserves_unmatched_text_and_other_columns(spark):
    benchmark = create_df(
        spark,
        [("q1", "What is two plus two?"), ("q0", "plus two, é")],
        "item_id string, text string",
    )
    rows = [
        (1, "Ünï: WHAT is\ntwo plus two - é!", "x", "y"),
        (2, None, "x", "y"),
        (3, "two plus", "x", "y"),
    ]
    documents = create_df(
        spark, rows, "doc_id bigint, text string, n_hit string, `a.b` string"
    )
    result = remove_benchmark_spans(documents, benchmark, window=4).drop("spans")
    unmatched_rows = [(2, None, 0, "y", 0, 0, []), (3, "two plus", 0, "y", 2, 0, [])]
    assert_rows_equal(
        result, [(1, "Ünï: !", 6, "y", 7, 5, ["q0", "q1"]), *unmatched_rows]
    )


def test_handles_long_text_with_ngram_shared_by_many_items(spark):
    benchmark = create_df(
        spark, [(n, f"{'ha ' * 12} item{n}") for n in range(2000)], ITEM_SCHEMA
    )
    result = remove_benchmark_spans(
        create_df(spark, [(1, "ha " * 500_000 + "end")]), benchmark
    )
    assert_rows_equal(
        result.drop("spans"), [(1, " end", 500_001, 500_000, 12, list(range(2000)))]
    )


@pytest.mark.parametrize("items", [[], [(1, None), (2, "?!")]])
def test_empty_tables(spark, items):
    result = remove_benchmark_spans(
        create_df(spark, [(1, "some words")]), create_df(spark, items, ITEM_SCHEMA)
    )
    assert_rows_equal(result, [(1, "some words", 2, 0, [], 0, [])])
    assert_rows_equal(
        remove_benchmark_spans(
            create_df(spark, []), create_df(spark, [*items, (3, "words")], ITEM_SCHEMA)
        ),
        [],
    )


@pytest.mark.parametrize("options", [{"window": 0}, {"coverage": 0}, {"coverage": 1.5}])
def test_rejects_invalid_window_or_coverage(spark, options):
    with pytest.raises(ValueError):
        remove_benchmark_spans(
            create_df(spark, []), create_df(spark, [], ITEM_SCHEMA), **options
        )


def test_job_matches_reference_on_sample_corpus(spark, data_dir):
    documents, items = (
        pq.read_table(data_dir / "sf0.01" / f"{name}.parquet")
        for name in ("documents", "benchmark")
    )
    overlaps = reference_overlaps(
        documents["text"].to_pylist(), [row.values() for row in items.to_pylist()]
    )
    expected = [
        (
            doc_id,
            len(words),
            len(hit_positions),
            len(item_ids),
            digest(",".join(sorted(map(str, item_ids)))),
            bool(hit_positions),
        )
        for doc_id, (words, hit_positions, item_ids) in zip(
            documents["doc_id"].to_pylist(), overlaps
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        benchmark_overlap(spark, str(data_dir / "sf0.01")).drop("longest_match"),
        expected,
    )
