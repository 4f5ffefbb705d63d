from __future__ import annotations

from fractions import Fraction
from itertools import groupby
from random import Random

import pytest

from keyflow.llm import periodic_runs
from keyflow.llm.jobs import run_report
from keyflow.llm.periodic_runs import collapse_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    digest,
    apply_random_edits,
    create_df,
    join_with_random_whitespace,
    assign_random_ids,
    generate_words,
    split_words,
)
from tests.support import assert_rows_equal, collect_tuples


def reference_periodic_runs(
    words: list[str], min_length=24, min_repeats=3
) -> list[tuple[int, int, int]]:
    """Find ``(start, length, period)`` runs by brute force, using the smallest period if a run has several."""
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, span in groupby(map(str.__eq__, words, words[period:])):
            count = len([*span])
            if is_match and count + period >= max(min_length, min_repeats * period):
                period_by_span.setdefault((start, count + period), period)
            start += count
    return sorted((*span, period) for span, period in period_by_span.items())


def remove_repeated_words(words: list[str], runs) -> list[str]:
    removed_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return [
        word for position, word in enumerate(words) if position not in removed_positions
    ]


def reference_report(doc_id: int | None, words: list[str]) -> tuple:
    runs = reference_periodic_runs(words)
    remaining_words = remove_repeated_words(words, runs)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    return (
        doc_id,
        len(runs),
        *top_run_fields,
        digest(serialized_runs),
        digest(" ".join(remaining_words)),
        len(words),
        len(words) - len(remaining_words),
    )


def generate_repetitive_rows(rng: Random) -> list[tuple]:
    """Generate rows with nested, overlapping and just-below-threshold runs, plus a Fibonacci word, which has many runs."""
    texts, fib_prev, fib_word = [], ["a"], ["a", "b"]
    while len(fib_word) < 600:
        fib_prev, fib_word = fib_word, fib_word + fib_prev
    for _ in range(250):
        words = generate_words(rng, rng.randint(1, 9), vocabulary=rng.choice([3, 50]))
        for _ in range(rng.randint(1, 3)):
            repeated = (words * 9)[
                : rng.randint(len(words), min(9 * len(words), len(words) + 120))
            ]
            words = apply_random_edits(rng, repeated, rng.randrange(2)) or repeated
        texts.append(words)
    texts += [
        fib_word,
        *[
            (list("abcdefghi"[:period]) * 30)[:length]
            for period in (1, 8, 9)
            for length in range(22, 29)
        ],
    ]
    rows = assign_random_ids(
        rng,
        [
            *[join_with_random_whitespace(rng, words) for words in texts],
            *EDGE_CASE_TEXTS,
        ],
    )
    return [*rows, rows[0], (None, rows[1][1])]


@pytest.mark.parametrize(("min_length", "min_repeats"), [(24, 3), (1, 2), (7, 4)])
def test_runs_match_brute_force(
    spark, tiny_blocks, monkeypatch, min_length, min_repeats
):
    monkeypatch.setattr(periodic_runs, "POSITIONS_PER_CHUNK", 4)
    rows = generate_repetitive_rows(Random(min_length))
    expected = []
    for doc_id, text in rows:
        runs = reference_periodic_runs(split_words(text), min_length, min_repeats)
        expected.append((doc_id, remove_repeated_words(split_words(text), runs), runs))
    result = collect_tuples(
        collapse_runs(create_df(spark, rows), min_length, min_repeats).select(
            "doc_id", "text", "runs"
        )
    )
    actual = [
        (doc_id, split_words(text), [tuple(run.values()) for run in runs])
        for doc_id, text, runs in result
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_report_selects_first_run_with_most_repeats(spark):
    rows = [*generate_repetitive_rows(Random(2)), (-10, "a b " * 24 + "c " * 24)]
    assert_rows_equal(
        run_report(create_df(spark, rows)),
        [reference_report(doc_id, split_words(text)) for doc_id, text in rows],
    )


def test_preserves_surrounding_text_and_other_columns(spark):
    rows = [
        (" é\tla  di\nla di la di la\n\nend ", "x", "y"),
        (None, "x", None),
        ("", None, "y"),
    ]
    result = collapse_runs(
        create_df(spark, rows, "text string, n_words string, `a.b` string"),
        min_length=6,
    ).drop("runs")
    assert_rows_equal(
        result, [(" é\tla  di\n\nend ", 9, "y", 5), (None, 0, None, 0), ("", 0, "y", 0)]
    )


def test_collapses_two_single_word_runs_in_long_text(spark):
    result = collapse_runs(
        create_df(spark, [(1, "ha " * 200_000 + "ho " + "ha " * 200_000)])
    )
    assert_rows_equal(
        result.select("text", "runs.start"), [("ha ho ha ", [0, 200_001])]
    )


def test_handles_empty_table_and_rejects_invalid_min_repeats(spark):
    assert_rows_equal(collapse_runs(create_df(spark, [])), [])
    with pytest.raises(ValueError):
        collapse_runs(create_df(spark, []), min_repeats=1)
