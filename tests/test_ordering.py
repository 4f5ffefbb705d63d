from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from keyflow.operators import relational
from keyflow.operators.ordering import (
    LastNonNull,
    RunningSum,
    append_with_ids,
    running,
    with_row_id,
)
from tests.support import assert_rows_equal, create_df, collect_tuples


def test_running_aggregates_carry_across_range_slices(spark, either_size):
    rng = Random(1)
    keys = ["hot"] * 20 + [None] * 5 + list("abcdefgh")
    rows = [
        (rng.choice(keys), position, rng.choice([None] * 9 + [1, -2, 5]))
        for position in range(300)
    ]
    totals, latest, expected = {}, {}, []
    for key, position, value in rows:
        previous = latest.get(key)
        totals[key], latest[key] = totals.get(key, 0) + (value or 0), value or previous
        expected.append((key, position, value, totals[key], latest[key], previous))

    value = F.col("value")
    aggregates = {
        "total": RunningSum(value),
        "latest": LastNonNull(value),
        "before": LastNonNull(value, before=True),
    }
    unordered_df = create_df(
        spark, "key string, turn int, value int", rng.sample(rows, len(rows))
    )
    assert_rows_equal(running(unordered_df, ["key"], ["turn"], aggregates), expected)


def test_row_ids_are_consecutive_in_code_point_order(spark, either_size):
    names = (
        ["copy"] * 50
        + [f"n{number}" for number in range(50)]
        + ["", "Z", "\uffee", "😀"]
    )
    df = create_df(
        spark, "name string", zip(Random(1).sample([*names, None], len(names) + 1))
    )
    assert_rows_equal(
        with_row_id(df, ["name"], start=1), enumerate([None, *sorted(names)], start=1)
    )


@pytest.mark.parametrize(("stored", "first"), [([], 0), ([(7, "x"), (2, "y")], 8)])
def test_appended_row_ids_start_after_max_id(spark, stored, first):
    existing_df = create_df(spark, "row_id bigint, name string", stored)
    new_df = create_df(spark, "name string", ["b", "a"])
    assert_rows_equal(
        append_with_ids(existing_df, new_df, ["name"]),
        [*stored, (first, "a"), (first + 1, "b")],
    )
    assert_rows_equal(append_with_ids(existing_df, new_df.limit(0), ["name"]), stored)


@pytest.mark.parametrize("salt_buckets", [None, 4])
def test_salting_does_not_change_top_k_result(spark, salt_buckets):
    df = create_df(
        spark, "key string, rank int", [("a", rank) for rank in range(40)] + [("b", 9)]
    )
    assert_rows_equal(
        relational.top_k_per_key(df, ["key"], ["rank"], 2, salt_buckets),
        [("a", 0), ("a", 1), ("b", 9)],
    )


def test_latest_per_key_keeps_highest_version_with_nulls_last(spark):
    rows = [
        ("a", None, "a"),
        ("a", 2, "c"),
        ("a", 2, "b"),
        ("a", 1, "a"),
        ("b", None, "z"),
    ]
    df = create_df(spark, "key string, version int, value string", rows)
    assert_rows_equal(
        relational.latest_per_key(df, ["key"], "version", ["value"]),
        [("a", 2, "b"), ("b", None, "z")],
    )


def test_sorted_views_break_ties_by_remaining_columns(spark):
    df = create_df(
        spark,
        "name string, size int",
        [("c", 10), ("b", 10), ("a", 9), ("a", 9), ("n", None)],
    )
    assert collect_tuples(relational.preview(df, 2, [F.desc("size")])) == [
        (1, "b", 10),
        (2, "c", 10),
    ]
    assert collect_tuples(relational.distinct_values(df, "size")) == [("10",), ("9",)]
    assert [
        name
        for name, _ in collect_tuples(
            relational.sort_rows(relational.dedupe(df), ["size"])
        )
    ] == list("nabc")
