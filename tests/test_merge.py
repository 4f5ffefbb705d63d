from __future__ import annotations

import pyarrow.parquet as pq

from keyflow.operators.merge import merge_edits
from keyflow.operators.relation import Tables
from tests.support import assert_rows_equal, create_df

GROUPS = "user_group {0}, home_dir string, folder_names {0}"
USERS = "user_id string, user_group {0}"


def tables(spark, groups, users, key_type="string") -> Tables:
    return Tables(
        create_df(spark, GROUPS.format(key_type), groups),
        create_df(spark, USERS.format(key_type), users),
    )


def merge_row_by_row(
    table_name: str, snapshot: dict, edited: dict, current: dict, validate_change
) -> list[tuple]:
    """Return the outcome of each change to one table, applying accepted changes to ``current`` in place."""
    outcomes = []
    for key in {*snapshot, *edited}:
        snapshot_row = snapshot.get(key)
        edited_row = edited.get(key)
        current_row = current.get(key)
        if snapshot_row != edited_row:
            result = (
                validate_change(key, edited_row)
                if current_row == snapshot_row
                else (
                    "already_applied" if current_row == edited_row else "conflict",
                    None,
                )
            )
            outcomes.append(
                (
                    table_name,
                    key,
                    (
                        "edited"
                        if snapshot_row and edited_row
                        else "added" if edited_row else "deleted"
                    ),
                    *result,
                )
            )
            if result[0] == "applied":
                current[key] = edited_row
    return outcomes


def test_merge_reports_each_outcome_and_applies_only_valid_changes(spark, either_size):
    unchanged_groups = [("ops", "/ops", None)]
    snapshots = tables(
        spark,
        [
            *unchanged_groups,
            ("gone", None, None),
            ("joined", None, None),
            ("spare", None, None),
            ("both", "/a", None),
        ],
        [("kim", "ops"), ("lee", "ops"), ("ray", None)],
    )
    edited = tables(
        spark,
        [
            *unchanged_groups,
            ("gone", None, None),
            ("both", "/a", ""),
            ("mine", None, None),
        ],
        [("kim", "gone"), ("lee", "mine"), ("sam", "theirs"), ("joe", None)],
    )
    current = tables(
        spark,
        [
            *unchanged_groups,
            ("joined", None, None),
            ("spare", None, None),
            ("both", "/b", None),
            ("theirs", None, None),
        ],
        [("kim", "ops"), ("lee", "ops"), ("new", "joined")],
    )
    result = merge_edits(snapshots, edited, current)
    keys_by_outcome = {
        "applied": ["spare", "mine", "lee"],
        "already_applied": ["ray"],
        "conflict": ["both"],
        "unknown_group": ["kim", "sam", "joe"],
    }
    expected = [
        ("joined", "in_use", 1),
        *[
            (key, outcome, None)
            for outcome, keys in keys_by_outcome.items()
            for key in keys
        ],
    ]
    assert_rows_equal(
        result.changes.select("row_key", "outcome", "user_count"), expected
    )
    assert_rows_equal(
        result.tables.parent.select("user_group"),
        zip(["ops", "joined", "both", "theirs", "mine"]),
    )
    assert_rows_equal(
        result.tables.child, [("kim", "ops"), ("lee", "mine"), ("new", "joined")]
    )


def test_merge_casts_strings_to_stored_types_and_is_idempotent(spark):
    stored = tables(spark, [(1, "/a", 7)], [("kim", 1)], "int")
    edited = tables(spark, [("1", "/a", "+7")], [("kim", "01"), ("lee", " 1")])
    first_merge = merge_edits(stored, edited, stored)
    second_merge = merge_edits(stored, edited, first_merge.tables)
    for result, outcome in (
        (first_merge, "applied"),
        (second_merge, "already_applied"),
    ):
        assert_rows_equal(
            result.changes.select("row_key", "outcome"), [("lee", outcome)]
        )
        assert_rows_equal(result.tables.child, [("kim", 1), ("lee", 1)])
