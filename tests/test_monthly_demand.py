"""Test monthly demand and lookup cost when the rules are too large to broadcast."""

from __future__ import annotations

from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from keyflow.functions.layout import DEFAULT_LAYOUT
from keyflow.operators import domain_edges
from keyflow.operators.matching import MASK, RuleIndex
from keyflow.plans.definitions import build_definition_sql
from keyflow.plans.demand import demand_by_final_key
from tests import odd_rows
from tests.support import (
    assert_rows_equal,
    create_df,
    measured,
    run_duckdb_query,
    write_tables,
)


def test_edge_case_demand_matches_reference_sql_with_membership_filter(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "512"})
    rng = Random(6)
    days = [None, date(2024, 1, 1), date(2024, 1, 31), date(2024, 2, 1)]
    prices = [
        (depot, sku, rng.choice(days), None, rng.choice([None, -4, 9, 2**31 - 1]))
        for depot, sku, *_ in odd_rows.generate_prices(rng) * 3
    ]
    folder = write_tables(tmp_path, price_data=prices, flip_rules=odd_rows.rules(rng))
    assert_rows_equal(
        demand_by_final_key(spark, folder),
        run_duckdb_query(folder, build_definition_sql("demand_by_final_key"))[1],
    )


def test_masks_with_same_segment_widths_share_one_key_split(spark):
    splits = [
        {"_starts": [1, 2, 4], "_widths": (1, 2)},
        {"_starts": [1, 3, 4], "_widths": (2, 1)},
    ]
    splits_col = domain_edges._lookup_key_splits(
        {3: [{MASK: mask, **split} for mask in range(4) for split in splits]}
    )
    splits_df = create_df(spark, "src string", [("abc",)]).select(F.inline(splits_col))
    assert splits_df.count() == 2
    assert_rows_equal(
        splits_df.select("_widths", "_masks"),
        [([1, 2], [0, 1, 2, 3]), ([2, 1], [0, 1, 2, 3])],
    )


def test_adequately_sized_filter_has_false_positive_rate_below_one_percent(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    rules = [("D0", f"r{number}", "0000", "001", "D9") for number in range(1280)]
    index = RuleIndex(create_df(spark, "flip_rules", rules), DEFAULT_LAYOUT)
    unmatched_df = spark.range(200_000).selectExpr(
        "'D0' AS depot", "string(id) AS prode", "'0000' AS shade", "'001' AS pack"
    )
    with measured(spark) as metrics:
        assert_rows_equal(index.match(unmatched_df), [])
    assert metrics["shuffleWriteRecords"] < len(rules) + 2000


@pytest.mark.parametrize(("needed", "tasks"), [(1, 1), (4, 4), (5, 8)])
def test_lookup_partitions_above_core_count_round_up_to_a_multiple(
    spark, monkeypatch, needed, tasks
):
    monkeypatch.setattr(domain_edges, "expansion_partitions", lambda _: needed)
    assert (
        domain_edges._repartition_distinct_keys(
            spark.range(100).selectExpr("string(id) AS src")
        ).rdd.getNumPartitions()
        == tasks
    )
