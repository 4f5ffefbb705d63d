from __future__ import annotations

from collections import Counter
from datetime import date
from random import Random

import pytest

from keyflow.operators.withdrawals import withdrawal_impact
from tests import odd_rows, one_by_one
from tests.support import assert_rows_equal, create_df, measured, write_tables

OLD = date(2023, 1, 1)
NEW = date(2024, 1, 1)
NEWEST = date(2025, 1, 1)


def make_rule(
    product: str, successor: str, rule_date: date | None, depot: str | None = None
) -> tuple:
    return depot, product, None, None, None, successor, None, None, rule_date


def compute_expected_impacts(prices, rules):
    distinct_rules = {
        (*[code and code.strip(" ") for code in row[:8]], row[8]) for row in rules
    }
    demand = Counter()
    for depot, sku, _, _, qty in prices:
        if None not in (depot, sku):
            demand[depot.strip(" ") + sku.strip(" ")] += qty or 0

    def resolve_chains(active_rules):
        edges = one_by_one.edges(prices, active_rules, "domain")
        return {
            key: (row[1], row[-1] == "cycle")
            for key in demand
            for row in [one_by_one.reference_chain(key, edges)]
        }

    before = resolve_chains(distinct_rules)
    for withdrawn_rule in distinct_rules:
        after = resolve_chains(distinct_rules - {withdrawn_rule})
        remapped_qtys = [
            qty for key, qty in demand.items() if after[key][0] != before[key][0]
        ]
        cycle_counts = Counter((before[key][1], after[key][1]) for key in demand)
        yield *withdrawn_rule, len(remapped_qtys), sum(remapped_qtys), cycle_counts[
            True, False
        ], cycle_counts[False, True]


def assert_withdrawal_impacts_match_reference(spark, seed: int) -> None:
    rng = Random(seed)
    prices = odd_rows.generate_prices(rng)
    rules = odd_rows.rules(rng)
    expected = [*compute_expected_impacts(prices, rules)]
    assert all(any(row[column] for row in expected) for column in range(9, 13))
    assert_rows_equal(
        withdrawal_impact(
            create_df(spark, "price_data", prices),
            create_df(spark, "flip_rules", rules),
        ),
        expected,
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_impacts_match_recomputation_without_each_rule(spark, monkeypatch, seed):
    monkeypatch.setattr("keyflow.operators.rule_lookup.STARTS_AT_ONCE", 5)
    assert_withdrawal_impacts_match_reference(spark, seed)


def test_impacts_match_reference_with_join_based_fallback_lookup(
    spark, by_joins, monkeypatch
):
    monkeypatch.setattr("keyflow.operators.domain_edges.HOPS_PER_PASS", 2)
    assert_withdrawal_impacts_match_reference(spark, 3)


def test_withdrawal_can_expose_cycle_entered_upstream_of_withdrawn_rule(spark):
    prices = [("D001", f"000{n}0000001", None, None, 10**n) for n in range(4)]
    rules = [
        make_rule("0000", "0001", NEW),
        make_rule("0001", "0002", NEW),
        make_rule("0002", "0003", NEW),
        make_rule("0002", "0001", OLD),
    ]
    older_duplicate = make_rule("0000", "0001", OLD)
    impacts_df = withdrawal_impact(
        create_df(spark, "price_data", prices),
        create_df(spark, "flip_rules", [*rules, older_duplicate, *rules]),
    )
    expected = [(0, 0, 0, 0), (2, 11, 0, 0), (3, 111, 0, 3), (0, 0, 0, 0), (0, 0, 0, 0)]
    assert_rows_equal(
        impacts_df,
        [(*rule, *impact) for rule, impact in zip([*rules, older_duplicate], expected)],
    )


def test_long_chains_do_not_shuffle_one_record_per_hop(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    products = [f"{n:04}" for n in range(121)]
    depots = ["D001", "D002", "D003"]
    prices = [
        (depot, f"{product}0000001", None, None, 2)
        for depot in depots
        for product in products
    ]
    rules = [
        make_rule(product, successor, NEW)
        for product, successor in zip(products, products[1:])
    ]
    with measured(spark) as metrics:
        impacts_df = withdrawal_impact(
            create_df(spark, "price_data", prices),
            create_df(spark, "flip_rules", rules),
        )
        assert_rows_equal(
            impacts_df, [(*rule, 3 * n, 6 * n, 0, 0) for n, rule in enumerate(rules, 1)]
        )
    assert metrics["shuffleWriteRecords"] < len(depots) * sum(range(len(products)))


@pytest.mark.parametrize(
    ("prices", "rules"),
    [([("D001", "00010000001")], []), ([], [make_rule("0001", "0002", None)])],
)
def test_no_impact_when_either_table_is_empty(spark, prices, rules):
    impacts_df = withdrawal_impact(
        create_df(spark, "price_data", prices), create_df(spark, "flip_rules", rules)
    )
    assert_rows_equal(impacts_df, [(*rule, 0, 0, 0, 0) for rule in rules])


@pytest.fixture
def rewritten_rules(tmp_path):
    """Write the input tables and return their location with the date each rule was superseded, if any."""
    superseded_dates = {
        make_rule("0001", "0002", None): NEW,
        make_rule("0001", "0003", OLD, depot="D001"): NEW,
        make_rule("0001", "0003", OLD, depot="D999"): None,
        make_rule("0001", "", NEW): NEWEST,
        make_rule("0001", "0005", NEWEST): None,
        make_rule("0001", "0006", NEWEST): None,
    }
    rules = [*superseded_dates, make_rule(" 0001 ", "0005", NEWEST)]
    return (
        write_tables(
            tmp_path / "in", price_data=[("D001", "00010000001")], flip_rules=rules
        ),
        superseded_dates,
    )


def build_expected_archive_statuses(superseded_dates) -> list[tuple]:
    return [
        (*rule, "archived" if superseded_on else "kept", superseded_on)
        for rule, superseded_on in superseded_dates.items()
    ]
