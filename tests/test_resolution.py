from __future__ import annotations

from datetime import date, timedelta
from itertools import product
from random import Random

import pyarrow.parquet as pq
import pytest

from keyflow.functions.layout import DEFAULT_LAYOUT, KeyLayout, Segment
from keyflow.operators import domain_edges, rule_lookup, stored_resolution
from keyflow.operators.buckets import BUCKET_BYTES_CONF
from keyflow.operators.matching import RuleIndex
from keyflow.operators.resolution import build_effective_edges, resolve_flips
from keyflow.operators.rules import expand_wildcards, fill_wildcard
from keyflow.plans.resolution import flip_resolve_domain
from keyflow.sources.publish import Publication
from keyflow.sources.scratch import save
from tests import odd_rows, one_by_one
from tests.support import (
    assert_rows_equal,
    create_df,
    measured,
    collect_tuples,
    write_tables,
)

EFFECTIVE_DATE = date(2024, 1, 1)


def make_chain_rules(*products: str) -> list[tuple]:
    """Build rules that replace each product with the next one at every depot."""
    return [
        (None, old, None, None, None, new, None, None, EFFECTIVE_DATE)
        for old, new in zip(products, products[1:])
    ]


def tables(spark, prices, rules):
    return create_df(spark, "price_data", prices), create_df(spark, "flip_rules", rules)


@pytest.fixture
def strides(monkeypatch) -> list[int]:
    """Record the number of hops requested by each pass of the domain edge traversal."""
    hop_counts = []
    original_visit = domain_edges._Walker.visit
    monkeypatch.setattr(
        domain_edges._Walker,
        "visit",
        lambda *args: hop_counts.append(args[2]) or original_visit(*args),
    )
    return hop_counts


def compute_expected_resolution(prices, rules, wildcards="domain", **options):
    edges = one_by_one.edges(prices, rules, wildcards)
    start_keys = {
        depot.strip(" ") + sku.strip(" ")
        for depot, sku, *_ in prices
        if None not in (depot, sku)
    }
    return [one_by_one.reference_chain(key, edges, **options) for key in start_keys]


@pytest.mark.parametrize(
    ("wildcards", "finals"),
    [
        ("domain", ("0003", "0003")),
        ("observed", ("0002", "0003")),
        ("exact", ("0001", "0002")),
    ],
)
def test_only_domain_wildcards_traverse_unpriced_keys(spark, wildcards, finals):
    prices = [("D001", "00010000001"), ("D002", "00020000001")]
    result_df = resolve_flips(
        *tables(spark, prices, make_chain_rules("0001", "0002", "0003")), wildcards
    )
    assert tuple(row[1][4:8] for row in sorted(collect_tuples(result_df))) == finals


@pytest.mark.parametrize("wildcards", ["domain", "observed", "exact"])
def test_edge_case_codes_match_fully_expanded_reference(spark, wildcards):
    rng = Random(7)
    prices = odd_rows.generate_prices(rng)
    rules = [*odd_rows.rules(rng), (None,) * 6 + ("ZS02", None, None)]
    assert_rows_equal(
        resolve_flips(*tables(spark, prices, rules), wildcards),
        compute_expected_resolution(prices, rules, wildcards),
    )


@pytest.mark.parametrize("wildcards", ["domain", "observed"])
def test_matches_reference_when_rules_and_domains_exceed_broadcast_threshold(
    spark, as_if_large, configure, monkeypatch, wildcards
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "512", BUCKET_BYTES_CONF: "100"})
    monkeypatch.setattr(domain_edges, "LISTED_CODES", 5)
    monkeypatch.setattr(domain_edges, "LISTED_READINGS", 5)
    monkeypatch.setattr(domain_edges, "HOPS_PER_PASS", 2)
    rng = Random(11)
    prices = odd_rows.generate_prices(rng)
    rules = odd_rows.rules(rng)
    assert_rows_equal(
        resolve_flips(*tables(spark, prices, rules), wildcards),
        compute_expected_resolution(prices, rules, wildcards),
    )


@pytest.mark.parametrize("max_depth", [None, 3])
def test_long_chain_of_unpriced_keys_stops_at_out_of_domain_code(spark, max_depth):
    products = [f"{number:04}" for number in range(12)]
    out_of_domain_rule = (
        None,
        "0010",
        None,
        None,
        "NEW!",
        "0011",
        None,
        None,
        date(2025, 1, 1),
    )
    prices = [("D001", "00000000001")]
    rules = [*make_chain_rules(*products, "0012"), out_of_domain_rule]
    expected = compute_expected_resolution(prices, rules, max_depth=max_depth)
    assert expected[0][3] == (max_depth or 11)
    assert_rows_equal(
        resolve_flips(*tables(spark, prices, rules), max_depth=max_depth), expected
    )


@pytest.mark.parametrize(
    ("few_starts", "passes"), [(True, [256, 256]), (False, [1, 256, 256])]
)
def test_long_wildcard_rule_chain_is_traversed_within_tasks(
    spark, monkeypatch, strides, few_starts, passes
):
    monkeypatch.setattr(domain_edges, "will_be_broadcast", lambda _: few_starts)
    prices = [("D001", "00000000001")]
    rules = make_chain_rules(*[f"{number:04}" for number in range(300)])
    assert_rows_equal(
        resolve_flips(*tables(spark, prices, rules)),
        compute_expected_resolution(prices, rules),
    )
    assert strides == passes


def test_truncated_first_pass_loses_no_edges(spark, monkeypatch, strides):
    monkeypatch.setattr(rule_lookup, "STARTS_AT_ONCE", 1)
    prices = [("D001", "00000000001")] * 3
    rules = make_chain_rules(*[f"{number:04}" for number in range(40)])
    assert_rows_equal(
        resolve_flips(*tables(spark, prices, rules)),
        compute_expected_resolution(prices, rules),
    )
    assert strides == [256, 256]


def test_start_keys_on_same_chain_avoid_redundant_traversal(
    spark, monkeypatch, strides
):
    visited_dfs = []
    original_follow = rule_lookup.RuleLookup.follow
    monkeypatch.setattr(rule_lookup, "STARTS_AT_ONCE", 2)
    monkeypatch.setattr(
        rule_lookup.RuleLookup,
        "follow",
        lambda *args: visited_dfs.append(original_follow(*args)) or visited_dfs[-1],
    )
    products = [f"{number:04}" for number in range(500)]
    prices = [("D001", f"{product}0000001") for product in products]
    assert (
        build_effective_edges(
            *tables(spark, prices, make_chain_rules(*products)), "domain"
        ).count()
        == 499
    )
    assert strides == [256] and visited_dfs[0].count() < 10 * len(prices)


def test_membership_filter_drops_unmatched_keys_before_shuffle(spark, configure):
    segments = [
        "'D' || id % 7 AS depot",
        "string(id) AS prode",
        "'0000' AS shade",
        "'001' AS pack",
    ]
    rules = [
        *product(
            [None, "D0"], map(str, range(0, 700, 7)), [None], [None, "001"], ["D9"]
        )
    ]
    shuffle_records = {}
    for threshold in ("-1", "1k"):
        configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
        index = RuleIndex(create_df(spark, "flip_rules", rules), DEFAULT_LAYOUT)
        with measured(spark) as metrics:
            matches_df = index.match(spark.range(20_000).selectExpr(*segments))
            assert_rows_equal(matches_df.select(*DEFAULT_LAYOUT.codes[:5]), rules)
        shuffle_records[threshold] = metrics["shuffleWriteRecords"]
    assert shuffle_records["-1"] > 80_000 > 10 * shuffle_records["1k"]


def test_traversal_from_few_keys_does_not_reshuffle_large_rule_table(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    unrelated_rules = [
        ("D002", f"{n:04}", "0000", "001", "D003", None, None, None, EFFECTIVE_DATE)
        for n in range(9000)
    ]
    prices = [("D001", "00000000001")]
    chain_rules = make_chain_rules(*[f"{number:04}" for number in range(12)])
    with measured(spark) as metrics:
        edges_df = build_effective_edges(
            *tables(spark, prices, chain_rules + unrelated_rules), "domain"
        )
    assert_rows_equal(
        edges_df.select("src", "dst"),
        one_by_one.edges(prices, chain_rules, "domain").items(),
    )
    assert metrics["shuffleWriteRecords"] < 1.5 * len(unrelated_rules)


def test_long_exact_rule_chain_resolves_in_few_passes(spark, monkeypatch, by_joins):
    passes = []
    original_visit = domain_edges._Walker.visit
    monkeypatch.setattr(domain_edges, "HOPS_PER_PASS", 2)
    monkeypatch.setattr(
        domain_edges._Walker,
        "visit",
        lambda *args: passes.append(1) or original_visit(*args),
    )
    prices = [("D001", "00000000001")]
    rules = [
        (
            "D001",
            f"{n:04}",
            "0000",
            "001",
            None,
            f"{n + 1:04}",
            None,
            None,
            EFFECTIVE_DATE,
        )
        for n in range(300)
    ]
    assert_rows_equal(
        resolve_flips(*tables(spark, prices, rules)),
        compute_expected_resolution(prices, rules),
    )
    assert len(passes) < 10


@pytest.mark.parametrize(
    ("prices", "rules"),
    [([("D001", "00010000001")], []), ([], make_chain_rules("0001", "0002"))],
)
def test_handles_empty_prices_or_rules(spark, prices, rules):
    assert_rows_equal(
        resolve_flips(*tables(spark, prices, rules)),
        compute_expected_resolution(prices, rules),
    )


@pytest.mark.parametrize(
    ("budget", "expected"),
    [(timedelta(0), (0, "time_budget")), (timedelta(1), (2, "max_depth"))],
)
def test_edge_traversal_respects_time_budget_and_max_depth(
    spark, tmp_path, monkeypatch, budget, expected
):
    passes = []
    original_visit = domain_edges._Walker.visit
    monkeypatch.setattr(
        domain_edges._Walker,
        "visit",
        lambda *args: passes.append(1) or original_visit(*args),
    )
    rules = make_chain_rules("0001", "0002", "0003", "0004")
    folder = write_tables(
        tmp_path, price_data=[("D001", "00010000001")], flip_rules=rules
    )
    assert_rows_equal(
        flip_resolve_domain(spark, folder, max_depth=2, budget=budget).select(
            "depth", "status"
        ),
        [expected],
    )
    assert len(passes) == (2 if budget else 1)


def test_resolves_with_custom_key_layout(spark):
    site = Segment("site", "site", "if_site", "to_site", 1)
    item = Segment("item", "item", "if_item", "to_item", 2)
    layout = KeyLayout(depot=site, sku=(item,))
    schema = "if_site string, if_item string, to_site string, to_item string, rule_update_date date"
    rules = create_df(
        spark,
        schema,
        [
            (None, "01", None, "02", EFFECTIVE_DATE),
            ("A", "02", "B", None, EFFECTIVE_DATE),
        ],
    )
    result_df = resolve_flips(
        create_df(spark, "depot string, sku string", [("A", "01")]),
        rules,
        layout=layout,
    )
    assert_rows_equal(result_df.select("history"), [("A01->A02->B02",)])


def test_per_column_wildcard_fill_matches_full_expansion(spark):
    rng = Random(2)
    prices, rules = tables(spark, odd_rows.generate_prices(rng), odd_rows.rules(rng))
    filled_df = rules
    for condition in rng.sample(DEFAULT_LAYOUT.conditions, 4):
        filled_df = fill_wildcard(filled_df, prices, condition)
    assert_rows_equal(
        filled_df, set(collect_tuples(expand_wildcards(rules, prices, "observed")))
    )


def test_resumed_resolution_detects_cycle_entered_in_previous_run(spark, tmp_path):
    products = [f"{number:04}" for number in range(6)]
    prices = [("D001", f"{code}0000001") for code in [*products, "0099"]]
    rules = make_chain_rules(*products, "0001")
    location = str(tmp_path)
    first_run_df = stored_resolution.begin_resolution(
        *tables(spark, prices, rules), location, "observed", max_depth=2
    )
    assert_rows_equal(
        first_run_df.drop("finished_in_run"),
        compute_expected_resolution(prices, rules, "observed", max_depth=2),
    )

    expected = [
        (*row, 1 if row[3] <= 2 else 2)
        for row in compute_expected_resolution(prices, rules, "observed")
    ]
    assert_rows_equal(stored_resolution.resume_resolution(spark, location), expected)
    assert_rows_equal(stored_resolution.resume_resolution(spark, location), expected)
    assert Publication(spark, location).progress["runs"] == 2


def test_run_stops_at_max_depth_and_resumes_without_original_inputs(
    spark, tmp_path, strides
):
    prices = [("D001", "00000000001"), ("D002", "00280000001"), ("D001", "00990000001")]
    rules = make_chain_rules(*[f"{number:04}" for number in range(30)], "0003")
    input_checkpoints = [save(df) for df in tables(spark, prices, rules)]
    first_run_df = stored_resolution.begin_resolution(
        *[checkpoint.rows for checkpoint in input_checkpoints],
        str(tmp_path),
        max_depth=8,
    )
    assert sum(strides) == 9
    assert_rows_equal(
        first_run_df.drop("finished_in_run"),
        compute_expected_resolution(prices, rules, max_depth=8),
    )
    assert_rows_equal(
        Publication(spark, str(tmp_path)).read("frontier"),
        [("D00100090000001",), ("D00200100000001",)],
    )

    for checkpoint in input_checkpoints:
        checkpoint.folder.remove()
    expected = [
        (*row, 1 if row[3] <= 8 else 2)
        for row in compute_expected_resolution(prices, rules)
    ]
    assert_rows_equal(
        stored_resolution.resume_resolution(spark, str(tmp_path)), expected
    )


def test_time_budget_stops_traversal_in_initial_and_resumed_runs(
    spark, tmp_path, strides
):
    prices = [("D001", "00000000001")]
    rules = make_chain_rules(*[f"{n:04}" for n in range(6)])
    location = str(tmp_path)
    first_run_df = stored_resolution.begin_resolution(
        *tables(spark, prices, rules), location, time_budget=timedelta(0)
    )
    second_run_df = stored_resolution.resume_resolution(spark, location, timedelta(0))
    assert strides == [1, 1]
    assert_rows_equal(
        first_run_df.union(second_run_df).select("status", "finished_in_run"),
        [("time_budget", None)] * 2,
    )
    third_run_df = stored_resolution.resume_resolution(
        spark, location, timedelta(hours=1)
    )
    assert_rows_equal(
        third_run_df, [(*row, 3) for row in compute_expected_resolution(prices, rules)]
    )


def test_refresh_updates_keys_upstream_of_new_rule_and_is_idempotent(spark, tmp_path):
    prices, location = [
        ("D001", "00010000001"),
        ("D001", "00090000001"),
        ("D001", "00020000001"),
    ], str(tmp_path)
    stored_resolution.store_mapping(
        *tables(spark, prices, make_chain_rules("0001", "0002")), location
    )
    prices, rules = [*prices, ("D001", "00030000001")], make_chain_rules(
        "0001", "0002", "0003"
    )
    for expected_actions in (
        ["updated", "updated", "inserted", "unchanged"],
        ["unchanged"] * 4,
    ):
        refreshed_df = stored_resolution.refresh_mapping(
            *tables(spark, prices, rules), location
        )
        assert [
            row[-1] for row in sorted(collect_tuples(refreshed_df))
        ] == expected_actions
        stored_df = Publication(spark, location).read("mapping")
        assert_rows_equal(
            stored_df, [row[:3] for row in compute_expected_resolution(prices, rules)]
        )


def find_cyclic_keys(prices, rules) -> list[str]:
    edges = one_by_one.edges(prices, rules, "observed")
    return [key for key in edges if one_by_one.reference_chain(key, edges)[1] == key]
