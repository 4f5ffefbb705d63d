from __future__ import annotations

from datetime import timedelta
from itertools import count
from random import Random

import pytest
from pyspark.sql import functions as F

from keyflow.operators import chains
from keyflow.operators.chain_ends import resolve_chain_ends, find_cycles
from keyflow.operators.families import find_families
from tests import one_by_one
from tests.support import assert_rows_equal, create_df, measured, collect_tuples

EDGE_SCHEMA = "src string, dst string"


def build_chain_edges(
    prefix: str, hops: int, cycle_start: int | None = None
) -> dict[str, str]:
    """Build a chain of ``hops`` edges. If ``cycle_start`` is set, the last edge points to the key at that index."""
    keys = [
        f"{prefix}{i}"
        for i in (*range(hops), hops if cycle_start is None else cycle_start)
    ]
    return dict(zip(keys, keys[1:]))


def build_complex_graph() -> dict[str, str]:
    rng = Random(3)
    edges = {f"r{key}": f"r{rng.randrange(70)}" for key in range(60)}
    edges |= {f"fan{key}": "ten0" for key in range(30)} | {
        "": "a->b",
        "a->b": "a",
        "b": "a->b",
    }
    edges |= (
        build_chain_edges("self", 1, 0)
        | build_chain_edges("ten", 10)
        | build_chain_edges("eleven", 11)
        | build_chain_edges("long", 70, 20)
    )
    return edges | build_chain_edges("ring", 10, 0) | build_chain_edges("wide", 11, 0)


def run_resolve_chains(spark, edges, **options):
    seeds = sorted({*edges, *edges.values(), "alone"})
    seeds_df = create_df(spark, "depot_sku string", zip(seeds))
    return seeds, chains.resolve_chains(
        seeds_df, create_df(spark, EDGE_SCHEMA, edges.items()), **options
    )


@pytest.mark.parametrize("on_cycle", ["close", "before_repeat", "drop"])
@pytest.mark.parametrize("max_depth", [None, 0, 10])
def test_chains_match_sequential_reference(spark, on_cycle, max_depth):
    edges = build_complex_graph()
    seeds, result_df = run_resolve_chains(
        spark, edges, max_depth=max_depth, on_cycle=on_cycle
    )
    assert_rows_equal(
        result_df,
        filter(
            None,
            [
                one_by_one.reference_chain(seed, edges, max_depth, on_cycle)
                for seed in seeds
            ],
        ),
    )


@pytest.mark.parametrize("threshold", ["-1", "25k"])
def test_chains_match_reference_above_broadcast_threshold(
    spark, as_if_large, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    edges = build_complex_graph() | {f"short{key}": "end" for key in range(3000)}
    seeds, result_df = run_resolve_chains(spark, edges)
    assert_rows_equal(
        result_df, [one_by_one.reference_chain(seed, edges) for seed in seeds]
    )


@pytest.mark.parametrize("threshold", ["10m", "25k", "-1"])
def test_chain_ends_match_full_path_reference(spark, as_if_large, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    rng = Random(threshold)
    edges = build_complex_graph() | {
        f"n{key}": f"n{key // 40 * 40 + rng.randrange(42)}" for key in range(3000)
    }
    reference_rows = [one_by_one.reference_chain(key, edges) for key in edges]
    assert_rows_equal(
        resolve_chain_ends(create_df(spark, EDGE_SCHEMA, edges.items())),
        [(row[0], row[1], row[3], row[5]) for row in reference_rows],
    )


def test_resolved_chains_are_not_reshuffled_every_iteration(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    edges = {f"short{key}": "end" for key in range(10_000)}
    for i in range(20):
        edges |= build_chain_edges(f"long{i}-", 30)
    with measured(spark) as metrics:
        seeds, result_df = run_resolve_chains(spark, edges)
    assert_rows_equal(
        result_df, [one_by_one.reference_chain(seed, edges) for seed in seeds]
    )
    assert metrics["shuffleWriteRecords"] < 3 * len(edges)


def test_resolves_100_000_key_chain_and_cycle_without_materializing_paths(spark):
    keys_df = spark.range(100_000)
    chain_df = keys_df.selectExpr(
        "concat('a', id) AS src", "concat('a', id + 1) AS dst"
    )
    cycle_df = keys_df.selectExpr("concat('b', id)", "concat('b', (id + 1) % 100000)")
    ends_df = resolve_chain_ends(
        chain_df.union(cycle_df).union(create_df(spark, EDGE_SCHEMA, [("a", "b7")]))
    )
    summary_df = ends_df.groupBy("status").agg(
        F.count_distinct(chains.FINAL), F.min("depth"), F.max("depth")
    )
    assert_rows_equal(
        summary_df, [("resolved", 1, 1, 100_000), ("cycle", 100_000, 100_000, 100_001)]
    )


def test_zero_time_budget_maps_every_key_to_itself(spark):
    edges = {"a": "b", "c": "c"}
    seeds, result_df = run_resolve_chains(spark, edges, time_budget=timedelta(0))
    expected_status = {
        seed: "time_budget" if seed in edges else "no_rule" for seed in seeds
    }
    assert_rows_equal(
        result_df,
        [
            (seed, seed, seed, 0, seed not in edges, expected_status[seed])
            for seed in seeds
        ],
    )


def test_exhausted_time_budget_returns_flagged_partial_paths(spark, monkeypatch):
    monkeypatch.setattr(chains, "monotonic", count().__next__)
    edges = build_complex_graph()
    _, result_df = run_resolve_chains(spark, edges, time_budget=timedelta(seconds=1.5))
    rows = collect_tuples(result_df)
    assert {row[5] for row in rows} == {"no_rule", "resolved", "cycle", "time_budget"}
    for row in rows:
        reference_row = one_by_one.reference_chain(row[0], edges)
        assert (
            row == reference_row
            if row[4]
            else reference_row[2].startswith(f"{row[2]}->")
        )


@pytest.mark.parametrize("options", [{"max_depth": -1}, {"on_cycle": "loop"}])
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        run_resolve_chains(spark, {}, **options)


@pytest.mark.parametrize(
    ("unmatched", "stranger"), [("identity", ("x", 0)), ("null", (None, None))]
)
def test_attach_resolution_preserves_all_rows(spark, either_size, unmatched, stranger):
    _, resolution_df = run_resolve_chains(spark, {"a": "b"})
    items_df = create_df(spark, "item string", [("a",)] * 9 + [("x",), (None,)])
    joined_df = chains.attach_resolution(
        items_df, resolution_df.drop("history", "stopped"), "item", unmatched
    )
    assert_rows_equal(
        joined_df,
        [("a", "b", 1, "resolved")] * 9 + [("x", *stranger, "no_rule"), (None,) * 4],
    )


def test_find_cycles_excludes_upstream_keys(spark):
    cycles_df = find_cycles(
        create_df(spark, EDGE_SCHEMA, ["ad", "db", "bc", "cd", "ss", "xy"])
    )
    assert_rows_equal(
        cycles_df,
        [("b", "b", 3, 0), ("c", "b", 3, 1), ("d", "b", 3, 2), ("s", "s", 1, 0)],
    )


def test_finds_connected_components_of_path_and_star_graphs(
    spark, either_size, monkeypatch
):
    monkeypatch.setattr("keyflow.operators.families.LAST_LINKS", 30)
    path_edges = [
        (f"z{key:03}", f"z{key + step:03}")
        for key in range(1, 200, 2)
        for step in (-1, 1)
    ]
    star_edges = [(f"s{key:02}", "s00") for key in range(1, 50)]
    components_df = find_families(
        create_df(
            spark, EDGE_SCHEMA, [*path_edges, *star_edges, *star_edges, ("me", "me")]
        )
    )
    expected = [(f"z{key:03}", "z000", 201) for key in range(201)] + [
        (f"s{key:02}", "s00", 50) for key in range(50)
    ]
    assert_rows_equal(components_df, [*expected, ("me", "me", 1)])
