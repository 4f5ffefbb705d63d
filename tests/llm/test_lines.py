from __future__ import annotations

from random import Random

import pytest

from keyflow.llm.jobs import line_dedup
from keyflow.llm.lines import _verified, remove_similar_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    lower,
    assign_random_ids,
    generate_words,
    split_words,
    write,
)
from tests.support import assert_rows_equal


def reference_line_dedup(rows, percent):
    """``(doc_id, text, n_lines, removed_lines)`` from comparing every line with every earlier one."""

    def sets(doc_id, text):
        return [
            ((doc_id, number), set(split_words(line)))
            for number, line in enumerate(lower(text).split("\n"))
        ]

    def similar(one, other):
        return (common := len(one & other)) and 100 * common >= percent * (
            len(one) + len(other) - common
        )

    everything = [line for row in rows if row[0] is not None for line in sets(*row)]
    for doc_id, text in rows:
        removed = [
            place[1]
            for place, own in sets(doc_id, text)
            if doc_id is not None
            and any(
                earlier < place and similar(own, other) for earlier, other in everything
            )
        ]
        lines = [] if text is None else text.split("\n")
        kept = "\n".join(
            line for number, line in enumerate(lines) if number not in removed
        )
        yield doc_id, text and kept, len(lines), removed


def generate_corpus(random):
    originals = [
        generate_words(random, length)
        for length in (1, 2, 4, 5, 6, 10, 10, 20, 20, 45, 90, 600, 3000)
    ]
    lines = [
        apply_random_edits(random, line, random.randrange(len(line) // 3 + 2))
        for line in originals
        for _ in range(40)
    ]
    lines += [
        generate_words(random, random.randrange(12), vocabulary=14) for _ in range(500)
    ]
    random.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[start : start + 6]))
        for start in range(0, len(lines), 6)
    ]
    rows = assign_random_ids(
        random, [*texts, texts[0].upper().replace("\n", "\r\n"), *EDGE_CASE_TEXTS]
    )
    return [
        *rows,
        *rows[:9],
        (None, texts[3]),
        *[(rows[place][0], texts[place + 1]) for place in range(20, 30)],
    ]


def test_removal_equals_brute_force(spark, tmp_path, sample_texts, tiny_blocks):
    rows = generate_corpus(Random(1)) + list(enumerate(sample_texts[:80], start=10_000))
    result = line_dedup(spark, write(tmp_path, "documents", rows))
    assert_rows_equal(
        result.select("doc_id", "text", "n_lines", "removed_lines"),
        reference_line_dedup(rows, 80),
    )


def test_frequent_tokens_are_spread_over_cells_without_loss(
    spark, tiny_blocks, as_if_large, monkeypatch
):
    for name, value in {"CELL_SETS": 25, "FIRST_WAVE": 1, "PAIRS_AT_ONCE": 300}.items():
        monkeypatch.setattr(f"keyflow.llm.prefix_filter.{name}", value)
    rows = generate_corpus(Random(2))
    assert_rows_equal(
        remove_similar_lines(create_df(spark, rows), 0.7),
        reference_line_dedup(rows, 70),
    )


def test_long_lines_without_rare_words_are_not_compared_pair_by_pair(
    spark, monkeypatch
):
    random = Random(3)
    vocabulary = [f"w{number}" for number in range(5000)]
    compared = []
    lines = [random.sample(vocabulary, length) for length in [800] * 150 + [1800] * 40]
    lines += [apply_random_edits(random, line, len(line) // 5) for line in lines[::10]]
    rows = assign_random_ids(random, [" ".join(line) for line in lines])

    def counting(pairs, *arguments):
        compared.append(pairs.count())
        return _verified(pairs, *arguments)

    monkeypatch.setattr("keyflow.llm.lines._verified", counting)
    assert_rows_equal(
        remove_similar_lines(create_df(spark, rows)), reference_line_dedup(rows, 80)
    )
    assert sum(compared) < 2 * len(rows)


@pytest.mark.parametrize("percent", [80, 100])
def test_lines_find_partners_that_have_another_bitmap_width(
    spark, monkeypatch, percent
):
    def all_in_doubt(sets, *_):
        return sets.selectExpr(
            "doc_id",
            "line_no",
            "-99L other_id",
            "0 other_line_no",
            "0 distance",
            "true more",
        )

    texts = []
    for size in (42, 43, 384, 385, 480, 481, 1536, 1537, 1920, 1921):
        for order in (1, -1):
            line = [f"{size}/{order}/{number}" for number in range(size)]
            texts += [
                " ".join([*line, line[0]]),
                " ".join(line[: -(-size * percent // 100)]),
            ][::order]
    rows = list(enumerate(texts))
    monkeypatch.setattr("keyflow.llm.lines.first_candidates", all_in_doubt)
    assert_rows_equal(
        remove_similar_lines(create_df(spark, rows), percent / 100),
        reference_line_dedup(rows, percent),
    )


def test_a_removed_line_still_removes_later_ones_and_other_columns_stay(spark):
    rows = [
        (1, "a b c d\n\n", "x"),
        (2, "\na b c d e\nnew", "y"),
        (3, "a b c d e f", None),
        (4, "a b c", "z"),
    ]
    documents = create_df(spark, rows, "doc_id bigint, text string, line_no string")
    expected = [
        (*rows[0], 3, []),
        (2, "\nnew", "y", 3, [1]),
        (3, "", None, 1, [0]),
        (*rows[3], 1, []),
    ]
    assert_rows_equal(remove_similar_lines(documents), expected)


def test_empty_table(spark):
    assert_rows_equal(remove_similar_lines(create_df(spark, [])), [])
