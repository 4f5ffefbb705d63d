"""Three-way merge of snapshot edits into tables that have changed since the snapshots were taken."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import first_matching_label
from keyflow.operators.changes import CHANGE, apply_changes, pair_snapshots
from keyflow.operators.integrity import count_references, flag_existing_keys
from keyflow.operators.relation import GROUPS_AND_USERS, Relation, Tables, TableSpec
from keyflow.operators.sync import with_stored_types
from keyflow.sources.scratch import materialize


class MergeResult(NamedTuple):
    """Every change in the batch with its ``outcome``, and the merged tables."""

    changes: DataFrame
    tables: Tables

    @property
    def set_aside(self) -> DataFrame:
        return self.changes.filter(~F.col("outcome").isin("applied", "already_applied"))


def merge_edits(
    snapshots: Tables,
    edited: Tables,
    current: Tables,
    relation: Relation = GROUPS_AND_USERS,
) -> MergeResult:
    """Apply the diff from ``snapshots`` to ``edited`` to ``current``, rejecting conflicts and foreign key violations.

    A change is ``already_applied`` if the current row equals the edited one, and a ``conflict`` if it otherwise
    differs from the snapshot. Deleting a parent that current children reference yields ``in_use``, with their
    ``user_count``. A child whose new parent is missing from the edited or merged table yields ``unknown_group``.
    All other changes are ``applied``. Merging the same batch into its own result therefore changes no row twice.
    """
    edited = Tables(*map(with_stored_types, edited, snapshots))
    parent_changes_df, child_changes_df = (
        materialize(_diff_three_way(*args))
        for args in zip(relation.specs, snapshots, edited, current)
    )
    parent_key = relation.parent.key
    is_deleted = F.col(CHANGE) == "deleted"

    child_counts_df = count_references(
        current.child,
        relation.foreign_key,
        parent_changes_df.filter(is_deleted).select(parent_key),
    )
    with_counts_df = parent_changes_df.join(
        child_counts_df.toDF(parent_key, "user_count"), parent_key, "left"
    )
    parent_changes_df = _finalize_outcomes(
        with_counts_df, "in_use", F.isnotnull("user_count")
    )
    merged_parents_df = _apply_accepted_changes(
        current.parent, parent_changes_df, relation.parent
    )

    valid_keys_df = materialize(
        merged_parents_df.select(parent_key).join(
            edited.parent, parent_key, "left_semi"
        )
    )
    flagged_df = flag_existing_keys(
        child_changes_df, valid_keys_df, relation.foreign_key, "_known", parent_key
    )
    child_changes_df = _finalize_outcomes(
        flagged_df, "unknown_group", ~is_deleted & ~F.col("_known")
    ).drop("_known")
    blocking_child_count = F.when(F.col("outcome") == "in_use", F.col("user_count"))
    return MergeResult(
        relation.stack(
            Tables(
                parent_changes_df.withColumn("user_count", blocking_child_count),
                child_changes_df,
            )
        ),
        Tables(
            merged_parents_df,
            _apply_accepted_changes(current.child, child_changes_df, relation.child),
        ),
    )


def _diff_three_way(
    spec: TableSpec, snapshot: DataFrame, edited: DataFrame, current: DataFrame
) -> DataFrame:
    """Return one table's changes, with ``outcome`` set only for already applied or conflicting ones."""
    diff_df = pair_snapshots(
        edited.select(*spec.columns), snapshot.select(*spec.columns), spec.key
    )
    outcome = first_matching_label(
        already_applied=F.equal_null("now", "new"), conflict=~F.equal_null("now", "old")
    )
    return (
        diff_df.join(
            current.select(spec.key, F.struct(*spec.values).alias("now")),
            spec.key,
            "left",
        )
        .withColumn("_values", F.coalesce("new", "old"))
        .select(spec.key, CHANGE, "_values.*", outcome.alias("outcome"))
    )


def _finalize_outcomes(
    changes: DataFrame, rejection_reason: str, is_rejected: Column
) -> DataFrame:
    outcome = F.coalesce(
        "outcome", F.when(is_rejected, rejection_reason), F.lit("applied")
    )
    return materialize(changes.withColumn("outcome", outcome))


def _apply_accepted_changes(
    table: DataFrame, changes: DataFrame, spec: TableSpec
) -> DataFrame:
    return apply_changes(
        table,
        changes.filter(F.col("outcome") == "applied").select(*spec.columns, CHANGE),
        spec.key,
    )
