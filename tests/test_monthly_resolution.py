from __future__ import annotations

from datetime import date
from random import Random

import pytest

from keyflow.operators.resolution import resolve_by_month
from tests import one_by_one
from tests.support import assert_rows_equal, create_df, measured


def make_rule(product: int, successor: int, effective_date: date | None) -> tuple:
    return (
        None,
        f"{product:04}",
        None,
        None,
        None,
        f"{successor:04}",
        None,
        None,
        effective_date,
    )


def compute_expected_monthly_resolution(prices, rules):
    for month in {day.replace(day=1) for *_, day in prices}:
        edges = one_by_one.edges(
            prices,
            [row for row in rules if row[8] is None or row[8] <= month],
            "domain",
        )
        for key in {
            depot + sku for depot, sku, day in prices if day.replace(day=1) == month
        }:
            _, final_key, _, depth, _, status = one_by_one.reference_chain(key, edges)
            yield key, month, final_key, depth, status


def assert_resolved_by_month(spark, prices, rules) -> None:
    result_df = resolve_by_month(
        create_df(spark, "price_data", prices), create_df(spark, "flip_rules", rules)
    )
    assert_rows_equal(result_df, compute_expected_monthly_resolution(prices, rules))


@pytest.mark.parametrize("threshold", ["10m", "1k"])
def test_resolves_cycles_that_form_and_break_around_period_boundaries(
    spark, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    rng = Random(2)
    days = [
        date(1969, 12, 31),
        date(2028, 9, 1),
        *[date(2023, month, day) for month in range(2, 8) for day in (1, 2)],
    ]
    prices = [
        ("D001", f"{product:04}0000001", day)
        for product in range(0, 24, 2)
        for day in rng.sample(days, 8)
    ]
    rules = [
        make_rule(n, n // 6 * 6 + rng.randrange(7), rng.choice([None, *days]))
        for n in [*range(24)] * 3
    ]
    assert {row[-1] for row in compute_expected_monthly_resolution(prices, rules)} == {
        "no_rule",
        "resolved",
        "cycle",
    }
    assert_resolved_by_month(spark, prices, rules)


def test_months_with_same_rules_reuse_resolution(spark):
    rules = [make_rule(n, n + 1, date(2020, 1, 1)) for n in range(200) if n % 10]
    shuffle_records = []
    for num_months in (1, 12):
        prices = [
            ("D001", f"{n:04}0000001", date(2024, month + 1, 9))
            for n in range(200)
            for month in range(num_months)
        ]
        with measured(spark) as metrics:
            assert_resolved_by_month(spark, prices, rules)
        shuffle_records.append(metrics["shuffleWriteRecords"])
    assert shuffle_records[1] < 1.5 * shuffle_records[0]
