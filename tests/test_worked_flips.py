"""Test the rule, price and demand jobs against hand-calculated results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from keyflow.plans import demand, graph, resolution
from tests.support import assert_rows_equal, write_tables

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
SECOND_OF_FEBRUARY = date(2025, 2, 2)


def sku(product: int) -> str:
    return f"{product:04}0000001"


def key(product: int, depot: str = "D001") -> str:
    return depot + sku(product)


def make_exact_rule(
    from_product: int,
    to_product: int,
    rule_date: date | None,
    to_depot: str | None = None,
) -> tuple:
    return (
        "D001",
        f"{from_product:04}",
        "0000",
        "001",
        to_depot,
        f"{to_product:04}",
        None,
        None,
        rule_date,
    )


def make_wildcard_rule(
    from_product: int, to_product: int, rule_date: date | None
) -> tuple:
    return (
        None,
        f"{from_product:04}",
        None,
        None,
        None,
        f"{to_product:04}",
        None,
        None,
        rule_date,
    )


# Chains: 26 -> 2 -> 3 (3 is at another depot); 4 -> 5 -> 6 (5 has no price rows and only a wildcard rule); 7 -> 7.
RULES = [
    make_exact_rule(26, 2, FEBRUARY),
    make_exact_rule(2, 3, SECOND_OF_FEBRUARY, "D002"),
    make_wildcard_rule(4, 5, None),
    make_wildcard_rule(5, 6, JANUARY),
    make_exact_rule(7, 7, JANUARY),
]
PRICES = [
    ("D001", sku(26), date(2025, 1, 31), Decimal(9), 1),
    ("D001", sku(26), FEBRUARY, Decimal(4), 2),
    (" D001", sku(26), FEBRUARY, Decimal(5), None),
    ("D001", sku(26), MARCH, None, 4),
    ("D001", sku(2), None, Decimal(0), -8),
    ("D002", sku(3), MARCH, Decimal("6.50"), 16),
    ("D001", sku(4), MARCH, None, 32),
    ("D001", sku(7), MARCH, Decimal(1), 64),
    (None, sku(26), MARCH, Decimal(1), 128),
]
SUCCESSOR_KEY = key(3, "D002")
EXPECTED_CHAIN = (key(26), SUCCESSOR_KEY, f"{key(26)}->{key(2)}->{SUCCESSOR_KEY}")

EXPECTED = {
    graph.flip_one_hop: [
        (key(26), key(2), True),
        (key(2), SUCCESSOR_KEY, True),
        (SUCCESSOR_KEY, SUCCESSOR_KEY, False),
        (key(4), key(5), True),
        (key(7), key(7), True),
    ],
    resolution.flip_changed_keys: [
        EXPECTED_CHAIN,
        (key(2), SUCCESSOR_KEY, f"{key(2)}->{SUCCESSOR_KEY}"),
        (key(4), key(6), f"{key(4)}->{key(5)}->{key(6)}"),
    ],
    resolution.flip_product_lookup: [EXPECTED_CHAIN],
    resolution.flip_mode_comparison: [(key(4), key(6), key(5), key(4))],
    resolution.flip_chain_lineage: [
        (key(26), 1, key(26), key(2), FEBRUARY, 0),
        (key(26), 2, key(2), SUCCESSOR_KEY, SECOND_OF_FEBRUARY, 0),
        (key(2), 1, key(2), SUCCESSOR_KEY, SECOND_OF_FEBRUARY, 0),
        (key(4), 1, key(4), key(5), None, 3),
        (key(4), 2, key(5), key(6), JANUARY, 3),
        (key(7), 1, key(7), key(7), JANUARY, 0),
    ],
    # A rule dated on the first of a month applies to that month; one dated a day later does not.
    resolution.flip_point_in_time: [
        (key(26), JANUARY, key(26), 0, "no_rule"),
        (key(26), FEBRUARY, key(2), 1, "resolved"),
        (key(26), MARCH, SUCCESSOR_KEY, 2, "resolved"),
        (SUCCESSOR_KEY, MARCH, SUCCESSOR_KEY, 0, "no_rule"),
        (key(4), MARCH, key(6), 2, "resolved"),
        (key(7), MARCH, key(7), 1, "cycle"),
    ],
    # The latest row for product 26 has a null price, so the higher of its two February prices is used.
    demand.flip_price_gap: [
        (key(26), SUCCESSOR_KEY, 5, 6.5, 1.5, True),
        (key(2), SUCCESSOR_KEY, 0, 6.5, 6.5, True),
        (key(4), key(6), None, None, None, False),
    ],
    demand.flip_depth_profile: [
        ("no_rule", 0, 1, 0, 1, 1),
        ("resolved", 1, 1, 1, 1, 1),
        ("resolved", 2, 2, 2, 2, 5),
        ("cycle", 1, 1, 0, 1, 1),
    ],
    demand.price_rekey_to_final: [
        (*row, *resolved)
        for row, resolved in zip(
            PRICES,
            [
                *[(SUCCESSOR_KEY, 2)] * 4,
                (SUCCESSOR_KEY, 1),
                (SUCCESSOR_KEY, 0),
                (key(6), 2),
                (key(7), 1),
                (None, None),
            ],
        )
    ],
    demand.demand_by_final_key: [
        (SUCCESSOR_KEY, JANUARY, 1, 1, 1),
        (SUCCESSOR_KEY, FEBRUARY, 2, 2, 2),
        (SUCCESSOR_KEY, MARCH, 2, 20, 4),
        (key(6), MARCH, 1, 32, 32),
        (key(7), MARCH, 1, 64, 0),
    ],
    demand.depot_demand_transfers: [("D001", "D002", 2, -1, 17)],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_for_two_chains_and_self_loop(spark, tmp_path, job):
    assert_rows_equal(
        job(spark, write_tables(tmp_path, price_data=PRICES, flip_rules=RULES)),
        EXPECTED[job],
    )
