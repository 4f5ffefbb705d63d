"""Validated bulk inserts, updates and deletes on a single table.

Each operator returns the updated table and one ``outcome`` per request or key: the first failed check, or
the action taken. Strings are stripped, and blank strings become null.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import first_matching_label, strip_to_null
from keyflow.operators.changes import CHANGE, apply_changes
from keyflow.operators.integrity import count_references, flag_existing_keys
from keyflow.operators.relation import GROUPS_AND_USERS, Relation
from keyflow.operators.relational import count_occurrences, dedupe
from keyflow.operators.skew import skew_join
from keyflow.sources.scratch import materialize


class ParentReference(NamedTuple):
    """A parent ``table`` whose ``key`` is referenced by the ``foreign_key`` column of the requests."""

    table: DataFrame
    key: str
    foreign_key: str


class MaintenanceResult(NamedTuple):
    """The updated table and the outcome of each request."""

    table: DataFrame
    outcomes: DataFrame


def insert_rows(
    table: DataFrame,
    requests: DataFrame,
    key: str,
    order_by: Sequence[str],
    parent: ParentReference | None = None,
) -> MaintenanceResult:
    """Insert ``requests`` as if applied sequentially by ``order_by``, keeping the first valid request per new key."""
    prepared_df, missing_field_error = _prepare_requests(table, requests, key, parent)
    sort_key = F.struct(*order_by)
    valid_df = prepared_df.filter(
        missing_field_error.isNull() & ~F.col("_stored") & F.col("_has_parent")
    )
    outcome = first_matching_label(
        already_exists=F.col("_stored") | (F.col("_first") < sort_key),
        unknown_group=~F.col("_has_parent"),
        created=F.lit(True),
    )
    joined_df = skew_join(
        prepared_df,
        valid_df.groupBy(key).agg(F.min(sort_key).alias("_first")),
        key,
        "left",
    )
    outcomes_df = materialize(
        joined_df.select(
            *requests.columns, F.coalesce(missing_field_error, outcome).alias("outcome")
        )
    )
    created_df = outcomes_df.filter(F.col("outcome") == "created").select(
        *table.columns
    )
    return MaintenanceResult(table.unionByName(created_df), outcomes_df)


def update_rows(
    table: DataFrame,
    requests: DataFrame,
    key: str,
    order_by: Sequence[str],
    parent: ParentReference | None = None,
) -> MaintenanceResult:
    """Overwrite existing rows with the latest valid request per key, including null values. Never inserts rows."""
    prepared_df, missing_field_error = _prepare_requests(table, requests, key, parent)
    outcome = first_matching_label(
        not_found=~F.col("_stored"),
        unknown_group=~F.col("_has_parent"),
        updated=F.lit(True),
    )
    outcomes_df = prepared_df.select(
        *requests.columns, F.coalesce(missing_field_error, outcome).alias("outcome")
    )
    latest_df = dedupe(
        outcomes_df.filter(F.col("outcome") == "updated"),
        [key],
        [F.desc(name) for name in order_by],
    )
    changes_df = latest_df.select(*table.columns, F.lit("edited").alias(CHANGE))
    return MaintenanceResult(apply_changes(table, changes_df, key), outcomes_df)


def delete_rows(table: DataFrame, keys: DataFrame, key: str) -> MaintenanceResult:
    """Delete rows by key. Outcomes include the deleted values and the number of ``requests`` per key."""
    requested_df = materialize(_distinct_keys(keys, key))
    outcome = F.when(F.col("_stored"), "deleted").otherwise("not_found")
    outcomes_df = requested_df.join(
        table.withColumn("_stored", F.lit(True)), key, "left"
    ).select(key, outcome.alias("outcome"), *table.drop(key).columns, "requests")
    return MaintenanceResult(table.join(requested_df, key, "left_anti"), outcomes_df)


def delete_unreferenced(
    parent: DataFrame,
    keys: DataFrame,
    child: DataFrame,
    relation: Relation = GROUPS_AND_USERS,
) -> MaintenanceResult:
    """Delete the parent rows in ``keys`` that no child references. Referenced rows are reported as ``in_use``."""
    key = relation.parent.key
    counts_df = count_references(child, relation.foreign_key).toDF(key, "user_count")
    requested_df = (
        flag_existing_keys(_distinct_keys(keys, key), parent, key)
        .join(counts_df, key, "left")
        .fillna(0, ["user_count"])
    )
    outcome = first_matching_label(
        not_found=~F.col("is_stored"),
        in_use=F.col("user_count") > 0,
        deleted=F.lit(True),
    )
    outcomes_df = materialize(
        requested_df.select(key, outcome.alias("outcome"), "user_count")
    )
    return MaintenanceResult(
        parent.join(
            outcomes_df.filter(F.col("outcome") == "deleted"), key, "left_anti"
        ),
        outcomes_df,
    )


def _distinct_keys(keys: DataFrame, key: str) -> DataFrame:
    return count_occurrences(
        _strip_columns(keys.select(key), [key]).dropna(), "requests"
    )


def _strip_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {name: strip_to_null(name) for name in columns if (name, "string") in df.dtypes}
    )


def _prepare_requests(
    table: DataFrame, requests: DataFrame, key: str, parent: ParentReference | None
) -> tuple[DataFrame, Column]:
    """Return the requests flagged with ``_stored`` and ``_has_parent``, and the outcome for missing required fields."""
    prepared_df = flag_existing_keys(
        _strip_columns(requests, table.columns), table, key, "_stored"
    )
    if parent is None:
        prepared_df = prepared_df.withColumn("_has_parent", F.lit(True))
        is_foreign_key_null = F.lit(False)
    else:
        prepared_df = flag_existing_keys(
            prepared_df, parent.table, parent.foreign_key, "_has_parent", parent.key
        )
        is_foreign_key_null = F.isnull(parent.foreign_key)
    return materialize(prepared_df), first_matching_label(
        key_required=F.isnull(key), group_required=is_foreign_key_null
    )
