from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from keyflow.llm.arrays import mix64, lengths_to_offsets
from keyflow.llm.jobs import shingle_groups
from keyflow.llm.partenum import CATCH_ALL, compute_signatures, compute_slack
from keyflow.llm.private_elements import count_private
from keyflow.llm.sets import HashSets, JaccardThreshold
from keyflow.llm.shingle_join import (
    _SimilarityJoin,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_sets,
)
from keyflow.llm.words import Words
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    join_with_random_whitespace,
    lower,
    assign_random_ids,
    generate_words,
    split_words,
    write,
)
from tests.support import assert_rows_equal


def build_shingle_sets_and_edges(rows, percent=75, width=5):
    def extract_shingles(text):
        words = split_words(lower(text))
        return set(zip(*[words[offset:] for offset in range(width)])) or (
            {tuple(words)} if words else set()
        )

    sets = [extract_shingles(text) for _, text in rows]
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]
    return sets, edges


def reference_shingle_dedup(rows, percent=75, width=5):
    sets, edges = build_shingle_sets_and_edges(rows, percent, width)
    ids = [doc_id for doc_id, _ in rows]
    labels = corpora.components(len(rows), edges)
    return zip(
        ids,
        map(len, sets),
        corpora.min_ids_by_label(ids, labels),
        map(labels.count, labels),
    )


def generate_corpus(rng):
    """Generate near-duplicates around the threshold and size-band boundaries, similarity chains and boilerplate-heavy texts."""
    texts, boilerplate = [], generate_words(rng, 80)
    for length in (4, 7, 8, 12, 30, 110, 132, 150, 260, 300, 1100):
        original = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(length // 15 + 2))
            for _ in range(14)
        ]
        texts += [original[: 4 + (length - 4) * 3 // 4 + extra] for extra in (0, 1)] + [
            original
        ]
    chain = generate_words(rng, 700)
    texts += [chain[start : start + 100] for start in range(0, 600, 13)]
    texts += [
        boilerplate + generate_words(rng, rng.randrange(5, 60)) for _ in range(80)
    ]
    long_text = generate_words(rng, 30_000)
    texts += [long_text, apply_random_edits(rng, long_text, 900)]
    return (
        [join_with_random_whitespace(rng, text) for text in texts]
        + [" ".join(texts[60]).upper()]
        + EDGE_CASE_TEXTS * 2
    )


def test_groups_match_brute_force(spark, tmp_path, sample_texts, tiny_blocks):
    rng = Random(1)
    rows = assign_random_ids(rng, generate_corpus(rng) + sample_texts)
    rows += [
        *rows[:5],
        (None, rows[70][1]),
        (None, "alone"),
        (rows[80][0], rows[120][1]),
    ]
    assert_rows_equal(
        shingle_groups(spark, write(tmp_path, "documents", rows)),
        reference_shingle_dedup(rows),
    )


def test_signatures_without_pivots_match_brute_force(
    spark, tiny_blocks, as_if_large, monkeypatch
):
    monkeypatch.setattr("keyflow.llm.shingle_join.PIVOTS_TRIED", 0)
    monkeypatch.setattr("keyflow.llm.partenum.GROUP_SURPLUS", 0.9)
    rows = assign_random_ids(Random(2), generate_corpus(Random(2)))
    groups = near_duplicate_groups(create_df(spark, rows), 0.7, width=3)
    assert_rows_equal(
        groups.drop("text_key", "set_id"), reference_shingle_dedup(rows, 70, width=3)
    )


def test_returns_each_edge_between_distinct_sets_once(spark, tiny_blocks):
    rows = list(enumerate(generate_corpus(Random(3))))
    sets, edges = build_shingle_sets_and_edges(rows)
    canonical_ids = [sets.index(shingles) for shingles in sets]
    expected = [
        (left, right)
        for left, right in edges
        if (canonical_ids[left], canonical_ids[right]) == (left, right)
    ]
    assert_rows_equal(similar_sets(create_df(spark, rows)), expected)


def test_pages_sharing_a_template_avoid_all_pairs_comparison(
    spark, tiny_blocks, monkeypatch
):
    rng = Random(4)
    pair_counts = []
    original_verify = _SimilarityJoin._verified
    template = generate_words(rng, 1000)
    pages = [template + generate_words(rng, 200) for _ in range(200)]
    pages += [apply_random_edits(rng, page, 3) for page in pages[:40]] + [
        template + generate_words(rng, 133)
    ]
    rows = assign_random_ids(rng, [" ".join(page) for page in pages])
    monkeypatch.setattr(
        _SimilarityJoin,
        "_verified",
        lambda join, pairs: pair_counts.append(pairs.count())
        or original_verify(join, pairs),
    )
    for input_rows in (rows[:-1], rows):
        assert_rows_equal(
            near_duplicate_groups(create_df(spark, input_rows)).drop(
                "text_key", "set_id"
            ),
            reference_shingle_dedup(input_rows),
        )
    assert max(pair_counts) < 4 * len(rows)


def test_forced_pruning_of_isolated_sets_preserves_groups(
    spark, tiny_blocks, monkeypatch
):
    monkeypatch.setattr("keyflow.llm.shingle_join.PIVOTS_TRIED", 0)
    monkeypatch.setattr("keyflow.llm.shingle_join.SMALL_CROWD", 0)
    rows = assign_random_ids(Random(5), generate_corpus(Random(5)))
    assert_rows_equal(
        near_duplicate_groups(create_df(spark, rows)).drop("text_key", "set_id"),
        reference_shingle_dedup(rows),
    )


def test_counts_elements_exclusive_to_one_group_as_private(spark):
    rows = [(1, 1, "a b c"), (2, 1, "a b d e"), (3, 3, "a e f"), (4, 4, "a")]
    texts = create_df(spark, rows, "node bigint, label bigint, text string")
    counts = count_private(
        texts, lambda block: HashSets.of(*Words.of(block).ngrams(1)), elements=11
    )
    assert_rows_equal(counts, [(1, 2), (2, 2), (3, 1)])


@pytest.mark.parametrize("threshold", [0.4, 0.75, 0.9, 1.0])
def test_sets_at_threshold_share_a_signature(threshold):
    jaccard = JaccardThreshold.at_least(threshold)
    for size in [*range(1, 300), 511, 512, 513, 5000]:
        values = mix64(np.arange(size) + 10_000 * size)
        subset = values[: -(-size * jaccard.shared // jaccard.of)]
        sets = HashSets(
            np.concatenate([values, subset]),
            lengths_to_offsets(np.array([size, len(subset)])),
        )
        signatures, set_indices, slots = compute_signatures(sets, np.arange(2), jaccard)
        assert set(signatures[(set_indices == 0) & (slots > CATCH_ALL)]) & set(
            signatures[set_indices == 1]
        )


def test_set_skewed_into_one_partition_matches_via_catch_all_signature():
    sets = HashSets(np.array([1, 2, 3, 4, 1, 2, 3], np.uint64), np.array([0, 4, 7]))
    jaccard = JaccardThreshold(3, 4)
    sets_by_signature = defaultdict(set)
    for signature, set_index, slot in zip(
        *compute_signatures(sets, np.arange(2), jaccard)
    ):
        sets_by_signature[signature, slot].add(set_index)
    assert compute_slack(sets, jaccard)[0] < 0
    assert [
        slot
        for (_, slot), set_indices in sets_by_signature.items()
        if len(set_indices) == 2
    ] == [CATCH_ALL]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, "a b c d e f g h", "x"),
        (2, "A b c d e f g", "y"),
        (9, "a b c d e f", "z"),
    ]
    rows += [(7, None, None), (8, "", "")]
    documents = create_df(
        spark, rows + rows[1:2], "doc_id bigint, text string, component_id string"
    )
    assert_rows_equal(drop_near_duplicates(documents), rows[1:])


def test_empty_table(spark):
    assert_rows_equal(drop_near_duplicates(create_df(spark, [])), [])
