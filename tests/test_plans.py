"""Check that physical plans scale to large and skewed tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from keyflow.cli import discover_jobs
from keyflow.operators.ordering import SLICE, assign_range_slices
from keyflow.operators.skew import (
    broadcast_threshold,
    fits_broadcast,
    hot_keys,
    skew_join,
)
from keyflow.sources.scratch import get_checkpoint_folder
from tests.support import assert_rows_equal, create_df, collect_tuples


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(job: str) -> str:
        discover_jobs()[job](spark, str(data_dir / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", ["flip_latest_edges", "catalog_search"])
def test_large_joins_avoid_cartesian_products_and_broadcasts(plan_of, as_if_large, job):
    plan = plan_of(job)
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan and "CartesianProduct" not in plan


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<depot:string,sku:string>" in plan_of("flip_latest_edges")
    assert "EqualTo(kind,success)" in plan_of("admin_access_gate")


@pytest.mark.parametrize(
    "job", ["login_lockouts", "login_session_labels", "login_sessions"]
)
def test_timelines_without_hot_keys_use_one_shuffle(plan_of, job):
    assert plan_of(job).count(") Exchange") == 1


@pytest.mark.parametrize("job", ["login_lockouts", "portal_access_replay"])
def test_lockout_plans_have_no_python_udfs(plan_of, job):
    plan = plan_of(job)
    assert "Arrow" not in plan and "Python" not in plan


@pytest.mark.parametrize("job", ["flip_one_hop", "request_key_exists"])
def test_skips_hot_key_detection_for_distinct_keys(
    plan_of, as_if_large, monkeypatch, job
):
    monkeypatch.setattr(
        "keyflow.operators.skew.hot_keys",
        lambda *_: pytest.fail("searched for hot keys"),
    )
    plan_of(job)


@pytest.mark.parametrize("job", ["flip_changed_keys", "demand_by_final_key"])
def test_job_leaves_no_unreferenced_checkpoints(spark, data_dir, job):
    checkpoint_dir = Path(get_checkpoint_folder(spark))
    existing_paths = set(checkpoint_dir.iterdir())
    input_files = discover_jobs()[job](spark, str(data_dir / "sf0.001")).inputFiles()
    assert all(
        any(path.name in file for file in input_files)
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    left_df = create_df(
        spark,
        "key bigint, n int",
        [(key, n) for key in (1, 2, None) for n in range(20)] + [(3, 0), (4, 0)],
    )
    right_df = create_df(
        spark, "key int, value string", [(1, "a"), (1, "b"), (3, "c"), (None, "d")]
    )
    assert_rows_equal(
        skew_join(left_df, right_df, "key", how),
        collect_tuples(left_df.join(right_df, "key", how)),
    )


def test_hot_key_is_distributed_across_partitions(spark, as_if_large):
    skewed_df = spark.range(6000).withColumn("key", F.lit(0))
    joined_df = skew_join(
        skewed_df, create_df(spark, "key int", [(0,)]), "key"
    ).withColumn(SLICE, F.spark_partition_id())
    for partitioned_df in (joined_df, assign_range_slices(skewed_df, ["key", "id"])):
        assert (
            max(
                count
                for _, count in collect_tuples(partitioned_df.groupBy(SLICE).count())
            )
            < 3000
        )


def test_collected_hot_keys_are_capped_at_partition_count(spark, as_if_large):
    assert (
        len(hot_keys(spark.range(5000).withColumn("key", F.col("id") % 100), ["key"]))
        == 4
    )


@pytest.mark.parametrize(
    ("setting", "largest"),
    [("10485760b", 10 << 20), ("2MB", 2 << 20), ("1k", 1024), ("77", 77)],
)
def test_broadcasts_respect_session_threshold(spark, configure, setting, largest):
    configure({"spark.sql.autoBroadcastJoinThreshold": setting})
    assert broadcast_threshold(spark) == largest
    assert fits_broadcast(spark, 4 * largest) and not fits_broadcast(
        spark, 4 * largest + 1
    )
