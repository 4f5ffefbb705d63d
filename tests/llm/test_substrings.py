from __future__ import annotations

from random import Random

import pytest

from keyflow.llm.jobs import substring_dedup
from keyflow.llm.substrings import remove_repeated_spans, repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    digest,
    apply_random_edits,
    create_df,
    join_with_random_whitespace,
    assign_random_ids,
    generate_words,
    split_words,
    write,
)
from tests.support import assert_rows_equal


def reference_substring_dedup(rows, width=13):
    def enumerate_windows(text):
        return enumerate(zip(*[split_words(text)[offset:] for offset in range(width)]))

    min_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, window in enumerate_windows(text):
            min_id_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        starts = [
            start
            for start, window in enumerate_windows(text)
            if doc_id is not None and min_id_by_window[window] < doc_id
        ]
        removed_positions = {start + step for start in starts for step in range(width)}
        remaining_words = [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        ]
        yield doc_id, len(split_words(text)), len(removed_positions), digest(
            " ".join(remaining_words)
        )


def generate_corpus(rng, sample_texts):
    passages = [
        generate_words(rng, length) for length in (12, 13, 14, 63, 76, 77, 140, 700)
    ]
    variants = [
        generate_words(rng, rng.randrange(70))
        + apply_random_edits(rng, rng.choice(passages), rng.randrange(4)) * repeats
        for repeats in (1, 1, 2) * 40
    ]
    long_text = generate_words(rng, 30_000)
    texts = [
        *passages,
        *variants,
        long_text,
        apply_random_edits(rng, long_text, 50),
        *[generate_words(rng, 400, vocabulary=3) for _ in range(9)],
    ]
    rows = assign_random_ids(
        rng,
        [join_with_random_whitespace(rng, text) for text in texts]
        + EDGE_CASE_TEXTS * 2
        + sample_texts,
    )
    duplicate_id_rows = [(rows[i][0], rows[i + 1][1]) for i in range(5, 25)]
    return rows + rows[:12] + duplicate_id_rows + [(None, rows[7][1])]


@pytest.mark.parametrize("fingerprint_bits", [32, 9])
def test_substring_dedup_matches_brute_force_despite_fingerprint_collisions(
    spark,
    tmp_path,
    sample_texts,
    tiny_blocks,
    as_if_large,
    monkeypatch,
    fingerprint_bits,
):
    monkeypatch.setattr("keyflow.llm.substrings.FINGERPRINT_BITS", fingerprint_bits)
    monkeypatch.setattr("keyflow.llm.substrings.SPANS_PER_ROW", 5_000)
    rows = generate_corpus(Random(fingerprint_bits), sample_texts)
    assert_rows_equal(
        substring_dedup(spark, write(tmp_path, "documents", rows)),
        reference_substring_dedup(rows),
    )


def test_substring_dedup_matches_brute_force_when_shuffling_edges_by_bucket_range(
    spark, tmp_path, tiny_blocks, monkeypatch
):
    monkeypatch.setattr("keyflow.llm.blocks.DIRECT_BUCKETS", 2)
    rows = generate_corpus(Random(1), [])
    assert_rows_equal(
        substring_dedup(spark, write(tmp_path, "documents", rows)),
        reference_substring_dedup(rows),
    )


def test_reports_long_passage_as_single_span_with_source_id(spark):
    passage = " ".join(f"word{i}" for i in range(300))
    spans = repeated_spans(
        create_df(spark, [(1, f"a {passage}"), (2, f"b c {passage} d")])
    )
    assert_rows_equal(spans.drop("text_key"), [(2, 2, 288, 1)])


def test_preserves_whitespace_and_other_columns(spark):
    rows = [
        (1, "a b c", "x", 7),
        (2, " we\nsay a  b\nc too\n", "y", 7),
        (3, None, None, None),
        (4, "z a b c", "", 0),
    ]
    documents = create_df(
        spark, rows, "doc_id bigint, text string, position string, n_words int"
    )
    expected = [
        (1, "a b c", "x", 3, 0),
        (2, " we\nsay too\n", "y", 6, 3),
        (3, None, None, 0, 0),
        (4, "z ", "", 4, 3),
    ]
    assert_rows_equal(remove_repeated_spans(documents, window=3), expected)


def test_empty_table(spark):
    assert_rows_equal(remove_repeated_spans(create_df(spark, [])), [])
