from __future__ import annotations

from datetime import date
from random import Random

import pytest

from keyflow.operators import chain_ends, rule_audit
from keyflow.operators.chain_ends import find_cycle_edges
from keyflow.operators.rule_audit import propose_withdrawals
from keyflow.operators.skew import HOT_KEY_SETTING
from tests.support import assert_rows_equal, create_df


def make_rule(product: int, successor: int, year: int) -> tuple:
    return (
        "D001",
        f"{product:04d}",
        "0000",
        "001",
        None,
        f"{successor:04d}",
        None,
        None,
        date(year, 1, 1),
    )


@pytest.mark.parametrize("part", [None, "part"])
def test_cycle_edges_match_brute_force(spark, part):
    rng, rows = Random(1), [(f"ring{n}", f"ring{(n + 1) % 64}", -1) for n in range(64)]
    rows += [(f"tail{n}", f"tail{min(n + 1, 31)}", -2) for n in range(32)]
    for i in range(30):
        keys = [f"{char}{i}" for char in "aZé\uffff\U0001f600 "]
        rows += [(key, rng.choice([*keys, "nowhere"]), i // 4) for key in keys]
    successors = {src: dst for src, dst, _ in rows}
    expected = []
    for row in rows:
        path = [row[0]]
        while (key := successors.get(path[-1])) and key not in path:
            path.append(key)
        if key == row[0]:
            expected.append((*row, min(path)))
    assert_rows_equal(
        find_cycle_edges(
            create_df(spark, "src string, dst string, part int", rows), part
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("largest_family", "walked_by_joins"), [(100, [10, 0]), (4, [10, 6, 5, 0])]
)
def test_later_iterations_use_joins_only_for_large_components(
    spark, configure, monkeypatch, largest_family, walked_by_joins
):
    """Every key in the two cycles has a superseded rule that forms a self-loop. A third component is unaffected."""
    cycle_edges = [*[(n, n % 6 + 1) for n in range(1, 7)], (11, 12), (12, 11)]
    rules = [make_rule(*edge, 2025) for edge in [*cycle_edges, (21, 22), (22, 23)]] + [
        make_rule(n, n, 2024) for n, _ in cycle_edges
    ]
    edge_counts = []
    original_find_cycles = chain_ends.find_cycles
    monkeypatch.setattr(
        chain_ends,
        "find_cycles",
        lambda edges_df: edge_counts.append(edges_df.count())
        or original_find_cycles(edges_df),
    )
    configure({HOT_KEY_SETTING: str(largest_family)})
    withdrawals_df = propose_withdrawals(
        create_df(spark, "price_data", []), create_df(spark, "flip_rules", rules)
    )
    first_step = [make_rule(1, 2, 2025), make_rule(11, 12, 2025)]
    second_step = [make_rule(1, 1, 2024), make_rule(11, 11, 2024)]
    assert_rows_equal(
        withdrawals_df,
        [
            *[(*row, 1, 1, 0) for row in first_step],
            *[(*row, 1, 2, 0) for row in second_step],
        ],
    )
    assert edge_counts == walked_by_joins


def test_upstream_chains_are_excluded_from_cycle_component(spark, monkeypatch):
    upstream_rules = [
        make_rule(*edge, 2025)
        for n in range(100, 150)
        for edge in [(n + 100, n), (n, 1)]
    ]
    rules = [
        *upstream_rules,
        make_rule(1, 2, 2025),
        make_rule(2, 1, 2025),
        make_rule(1, 1, 2024),
        make_rule(2, 2, 2024),
    ]
    edge_counts = []
    original_find_families = rule_audit.find_families
    monkeypatch.setattr(
        rule_audit,
        "find_families",
        lambda edges_df: edge_counts.append(edges_df.count())
        or original_find_families(edges_df),
    )
    monkeypatch.setattr(rule_audit, "LAST_LINKS", 10, raising=False)
    withdrawals_df = propose_withdrawals(
        create_df(spark, "price_data", []), create_df(spark, "flip_rules", rules)
    )
    assert_rows_equal(
        withdrawals_df,
        [(*make_rule(1, 2, 2025), 1, 1, 0), (*make_rule(1, 1, 2024), 1, 2, 0)],
    )
    assert edge_counts == [3]
