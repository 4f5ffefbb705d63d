from __future__ import annotations

import pytest

from keyflow.operators import maintenance
from keyflow.operators.relation import Tables
from tests.support import assert_rows_equal, create_df, write_tables

KEY_VALUE_SCHEMA = "key string, value string"
TABLE_NAMES = ("stored_groups", "stored_users")


def tables(spark, groups, users) -> Tables:
    return Tables(
        create_df(
            spark, "user_group string, home_dir string, folder_names string", groups
        ),
        create_df(spark, "user_id string, user_group string", users),
    )


def test_first_valid_insert_wins_despite_earlier_rejections(spark, either_size):
    existing_tables = tables(spark, [("ops", None, None)], [("kim", "ops")])
    inserts = [
        (" ", "ops"),
        ("kim", "none"),
        ("lee", None),
        ("lee", "none"),
        (" lee", "ops\t"),
        ("lee", "none"),
    ]
    inserts_df = create_df(
        spark,
        "turn int, user_id string, user_group string",
        [(n, *row) for n, row in enumerate(inserts)],
    )
    foreign_key = maintenance.ParentReference(
        existing_tables.parent, "user_group", "user_group"
    )
    result = maintenance.insert_rows(
        existing_tables.child, inserts_df, "user_id", ["turn"], foreign_key
    )
    expected_outcomes = [
        "key_required",
        "already_exists",
        "group_required",
        "unknown_group",
        "created",
        "already_exists",
    ]
    assert_rows_equal(
        result.outcomes.select("turn", "outcome"), enumerate(expected_outcomes)
    )
    assert_rows_equal(result.table, [("kim", "ops"), ("lee", "ops")])


def test_last_update_wins_and_can_set_null(spark):
    updates_df = create_df(
        spark,
        f"turn int, {KEY_VALUE_SCHEMA}",
        [(1, "a", "new"), (2, "a", " "), (3, "x", "new")],
    )
    result = maintenance.update_rows(
        create_df(spark, KEY_VALUE_SCHEMA, ["a1", "b1"]), updates_df, "key", ["turn"]
    )
    assert_rows_equal(result.table, [("a", None), ("b", "1")])
    assert_rows_equal(
        result.outcomes.select("turn", "outcome"),
        [(1, "updated"), (2, "updated"), (3, "not_found")],
    )


def test_deletes_skip_unknown_keys_and_referenced_groups(spark):
    groups_df, users_df = tables(
        spark,
        [("ops", None, None), ("old", None, None)],
        [("kim", "ops"), ("lee", None)],
    )
    delete_keys_df = create_df(
        spark, "user_group string", zip(["ops", "old ", "none", "", None])
    )
    assert_rows_equal(
        maintenance.delete_unreferenced(groups_df, delete_keys_df, users_df).table,
        [("ops", None, None)],
    )
    delete_keys_df = create_df(spark, "user_id string", zip(["lee", " lee", "KIM"]))
    assert_rows_equal(
        maintenance.delete_rows(users_df, delete_keys_df, "user_id").table,
        [("kim", "ops")],
    )


@pytest.fixture
def move_and_drop(tmp_path):
    """Write a batch that moves a group's only user to a new group and deletes the old group."""
    return write_tables(
        tmp_path / "in",
        group_master=[("old", "/old", None, 0)],
        user_master=[("kim", "old", 0), ("lee", None, 1)],
        group_edits=[(0, "1", "new", "/new", None)],
        user_edits=[(0, "0", "kim", "new")],
    )
