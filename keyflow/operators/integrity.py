"""Field, key and referential integrity checks. Spark does not enforce constraints, so each check is a query."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import first_matching_label, is_blank
from keyflow.operators.relation import GROUPS_AND_USERS, Relation
from keyflow.operators.relational import count_occurrences
from keyflow.operators.skew import HotKeys, skew_join

# Error messages shown to administrators.
UNKNOWN_PARENT_MESSAGE = "User '%s' refers to unknown group '%s'."
PARENT_IN_USE_MESSAGE = "Group '%s' is in use by %s user(s) and cannot be deleted."


def check_fields(
    df: DataFrame,
    required_cols: Sequence[str],
    max_lengths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return one row per invalid field, with its ``field_name`` and ``reason`` (``required`` or ``too_long``)."""
    limits = max_lengths or {}
    checks = []
    for name in dict.fromkeys([*required_cols, *limits]):
        reason = first_matching_label(
            required=is_blank(name) & F.lit(name in required_cols),
            too_long=F.length(name) > F.lit(limits.get(name)),
        )
        checks.append(F.struct(F.lit(name).alias("field_name"), reason.alias("reason")))
    return df.select("*", F.inline(F.array(*checks))).dropna(subset=["reason"])


def flag_existing_keys(
    df: DataFrame,
    table: DataFrame,
    key: str,
    flag_col: str = "is_stored",
    table_key: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``flag_col``, true when ``key`` exists in ``table``'s unique column ``table_key`` (defaults to ``key``)."""
    existing_keys = table.select(
        F.col(table_key or key).alias(key), F.lit(True).alias(flag_col)
    )
    return skew_join(df, existing_keys, key, "left", hot).select(
        *df.columns, F.isnotnull(flag_col).alias(flag_col)
    )


def count_references(
    child: DataFrame, foreign_key: str, keys: DataFrame | None = None
) -> DataFrame:
    """Return ``user_count`` per referenced parent, optionally filtered to the single-column DataFrame ``keys``."""
    counts = count_occurrences(child.select(foreign_key).dropna(), "user_count")
    return (
        counts
        if keys is None
        else counts.join(keys.toDF(foreign_key).distinct(), foreign_key, "left_semi")
    )


def find_fk_violations(
    child: DataFrame, parent: DataFrame, relation: Relation = GROUPS_AND_USERS
) -> DataFrame:
    """Return child rows whose foreign key is null or has no matching parent, each with an error ``message``."""
    foreign_key = relation.foreign_key
    parent_keys = parent.select(F.col(relation.parent.key).alias(foreign_key))
    display_key = F.coalesce(F.col(foreign_key).cast("string"), F.lit("None"))
    return skew_join(child, parent_keys, foreign_key, "left_anti").select(
        *child.columns,
        F.format_string(UNKNOWN_PARENT_MESSAGE, relation.child.key, display_key).alias(
            "message"
        ),
    )


def find_blocked_deletes(
    deletes: DataFrame, child: DataFrame, relation: Relation = GROUPS_AND_USERS
) -> DataFrame:
    """Return the parents in ``deletes`` that are still referenced, with ``user_count`` and an error ``message``."""
    key = relation.parent.key
    reference_counts = count_references(
        child, relation.foreign_key, deletes.select(key)
    ).toDF(key, "user_count")
    return reference_counts.withColumn(
        "message", F.format_string(PARENT_IN_USE_MESSAGE, key, "user_count")
    )
