"""Jobs that process the log of add, update and delete requests for groups and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import maintenance, replay
from keyflow.operators.integrity import flag_existing_keys
from keyflow.operators.maintenance import MaintenanceResult, ParentReference
from keyflow.operators.relation import (
    GROUPS,
    GROUPS_AND_USERS,
    USERS,
    Tables,
    TableSpec,
)
from keyflow.operators.requests import (
    REQUEST_ORDER,
    find_field_errors,
    extract_form_rows,
    count_referenced_keys,
    explode_delete_keys,
)
from keyflow.operators.skew import NO_HOT_KEYS
from keyflow.plans.inputs import load_stored_tables
from keyflow.sources.publish import Publication
from keyflow.sources.scratch import tidy
from keyflow.sources.tables import Source, load


def _read_groups_and_users(tables: Publication) -> DataFrame:
    return GROUPS_AND_USERS.stack(
        Tables(tables.read(GROUPS.name), tables.read(USERS.name))
    )


def _publish_replay(
    spark: SparkSession, source: Source, output: str | None
) -> Publication:
    stored = load_stored_tables(spark, source)
    outcomes = replay.replay_requests(load(spark, source, "admin_requests"), stored)
    return Publication(spark, output).commit(
        {
            **GROUPS_AND_USERS.by_name(replay.build_final_tables(outcomes, stored)),
            "outcomes": outcomes.select(
                "request_id", "row_key", "outcome", "user_count"
            ),
            "rejected": outcomes.filter(
                ~F.col("outcome").isin(*replay.ACCEPTED_OUTCOMES)
            ).drop("previous_group"),
        }
    )


@tidy
def admin_request_replay(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Return the outcome per request and key, and publish ``outcomes``, ``rejected`` and both updated tables."""
    return _publish_replay(spark, source, output).read("outcomes")


@tidy
def admin_request_final_tables(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Return groups and users after a full log replay, and publish the same tables as ``admin_request_replay``."""
    return _read_groups_and_users(_publish_replay(spark, source, output))


@tidy
def user_group_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's group membership history with validity intervals, for auditing."""
    stored = load_stored_tables(spark, source)
    outcomes = replay.replay_requests(load(spark, source, "admin_requests"), stored)
    return replay.membership_history(outcomes, stored.child)


@tidy
def request_field_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Find add and update requests with a missing required field or a value that exceeds its length limit."""
    return find_field_errors(load(spark, source, "admin_requests"))


@tidy
def request_key_exists(spark: SparkSession, source: Source) -> DataFrame:
    """Return every key referenced by the requests and whether it exists in the stored tables."""
    referenced_keys = count_referenced_keys(load(spark, source, "admin_requests"))
    table_inputs = zip(
        GROUPS_AND_USERS.specs, referenced_keys, load_stored_tables(spark, source)
    )
    flagged = [
        flag_existing_keys(keys, table, spec.key, hot=NO_HOT_KEYS)
        for spec, keys, table in table_inputs
    ]
    return GROUPS_AND_USERS.stack(Tables(*flagged))


def _publish_bulk(
    spark: SparkSession,
    output: str | None,
    groups: MaintenanceResult,
    users: MaintenanceResult,
) -> Publication:
    outcomes = GROUPS_AND_USERS.stack(Tables(groups.outcomes, users.outcomes)).fillna(
        "", ["row_key"]
    )
    return Publication(spark, output).commit(
        {
            GROUPS.name: groups.table,
            USERS.name: users.table,
            "outcomes": outcomes.select(
                "request_id", "table_name", "row_key", "outcome"
            ),
        }
    )


def _build_parent_reference(groups: DataFrame) -> ParentReference:
    return ParentReference(groups, GROUPS.key, GROUPS_AND_USERS.foreign_key)


@tidy
def bulk_insert_rows(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Apply add requests to groups, then users. Return the outcomes and publish them with both updated tables."""
    requests = load(spark, source, "admin_requests")
    stored = load_stored_tables(spark, source)

    def apply_inserts(
        spec: TableSpec, table: DataFrame, parent: ParentReference | None
    ) -> MaintenanceResult:
        return maintenance.insert_rows(
            table,
            extract_form_rows(requests, spec, "add"),
            spec.key,
            REQUEST_ORDER,
            parent,
        )

    groups = apply_inserts(GROUPS, stored.parent, None)
    users = apply_inserts(USERS, stored.child, _build_parent_reference(groups.table))
    return _publish_bulk(spark, output, groups, users).read("outcomes")


@tidy
def bulk_update_rows(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Return both updated tables with the ID of the request applied to each row, and publish them with ``outcomes``."""
    requests = load(spark, source, "admin_requests")
    stored = load_stored_tables(spark, source)
    updated_by_col = "updated_by_request"

    def apply_updates(
        spec: TableSpec, table: DataFrame, parent: ParentReference | None
    ) -> MaintenanceResult:
        updates = extract_form_rows(requests, spec, "update").withColumn(
            updated_by_col, F.col("request_id")
        )
        target = table.withColumn(updated_by_col, F.lit(None).cast("bigint"))
        return maintenance.update_rows(target, updates, spec.key, REQUEST_ORDER, parent)

    groups = apply_updates(GROUPS, stored.parent, None)
    users = apply_updates(USERS, stored.child, _build_parent_reference(stored.parent))
    updated = _read_groups_and_users(_publish_bulk(spark, output, groups, users))
    return updated.select(*updated.drop(updated_by_col).columns, updated_by_col)


@tidy
def bulk_delete_users(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Delete the selected users. Return the per-user outcomes and publish them with the remaining users."""
    keys = explode_delete_keys(
        load(spark, source, "admin_requests", "action", "delete_keys"), USERS
    )
    result = maintenance.delete_rows(
        load(spark, source, "user_master", *USERS.columns), keys, USERS.key
    )
    return (
        Publication(spark, output)
        .commit({USERS.name: result.table, "outcomes": result.outcomes})
        .read("outcomes")
    )


@tidy
def bulk_delete_groups(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Delete each selected group if it is empty. Return the outcomes and publish them with the remaining groups."""
    keys = explode_delete_keys(
        load(spark, source, "admin_requests", "action", "delete_keys"), GROUPS
    )
    groups, users = load_stored_tables(spark, source)
    result = maintenance.delete_unreferenced(groups, keys, users)
    return (
        Publication(spark, output)
        .commit({GROUPS.name: result.table, "outcomes": result.outcomes})
        .read("outcomes")
    )
