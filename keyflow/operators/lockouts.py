"""Classify login attempts under a lockout policy and report on their outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.literals import collection_literal
from keyflow.functions.text import first_matching_label
from keyflow.functions.times import timestamp_literal, seconds_between, utc_date
from keyflow.operators.events import (
    ATTEMPT_KINDS,
    EVENT_ORDER,
    Timelines,
    with_principal,
)
from keyflow.operators.lock_state import LockoutPolicy, track_locks
from keyflow.operators.relational import dedupe

OUTCOMES = ("success", "failed", "locked", "blocked", "ignored")


def filter_login_attempts(events: DataFrame) -> DataFrame:
    """Filter events to login attempts and add the ``principal`` column."""
    return with_principal(events.filter(F.col("kind").isin(*ATTEMPT_KINDS)))


def attempt_outcome(policy: LockoutPolicy) -> Column:
    """Derive the outcome of a login attempt from the columns added by ``track_locks``."""
    return first_matching_label(
        blocked=F.col("in_lock"),
        success=F.col("kind") == "success",
        locked=policy.is_failure & (F.col("failures") >= policy.max_attempts),
        failed=policy.is_failure,
        ignored=F.lit(True),
    )


def detect_lockouts(
    events: DataFrame, policy: LockoutPolicy = LockoutPolicy(), key: str = "principal"
) -> DataFrame:
    """Return each distinct attempt with its ``outcome``, ``attempts_left`` and ``lock_until``, tracked per ``key``."""
    columns = list(dict.fromkeys(["event_id", "principal", key, "ts"]))
    lock_states_df = track_locks(
        Timelines.of(filter_login_attempts(events).select(*columns, "kind"), key),
        policy,
    )
    return describe_attempts(lock_states_df, policy, columns)


def describe_attempts(
    lock_states: DataFrame, policy: LockoutPolicy, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` plus ``outcome``, ``attempts_left`` and ``lock_until``, given ``track_locks`` output."""
    attempts_left = F.greatest(policy.max_attempts - F.col("failures"), F.lit(0))
    return lock_states.select(
        *columns,
        attempt_outcome(policy).alias("outcome"),
        attempts_left.alias("attempts_left"),
        "lock_until",
    )


def get_latest_lock_states(lockouts: DataFrame, key: str = "principal") -> DataFrame:
    """Return the latest row for each ``key``."""
    return dedupe(lockouts, [key], [F.desc(name) for name in EVENT_ORDER])


def lock_status(
    lockouts: DataFrame, as_of: datetime, key: str = "principal"
) -> DataFrame:
    """Return the lock status and whole seconds remaining at ``as_of`` for each key with an attempt by then."""
    as_of_ts = timestamp_literal(as_of)
    return get_latest_lock_states(lockouts.filter(F.col("ts") <= as_of_ts), key).select(
        key,
        "attempts_left",
        "lock_until",
        (as_of_ts < F.col("lock_until")).eqNullSafe(True).alias("is_locked"),
        F.greatest(F.floor(seconds_between(as_of_ts, "lock_until")), F.lit(0)).alias(
            "seconds_left"
        ),
    )


def daily_lockouts_by_group(lockouts: DataFrame, users: DataFrame) -> DataFrame:
    """Count attempts and outcomes per UTC day and user group. Unknown principals fall under a null group."""
    outcome_by_column = {
        "successes": "success",
        "lockouts": "locked",
        "blocked": "blocked",
    }
    user_counts_df = lockouts.groupBy(
        F.col("principal").alias("user_id"), utc_date("ts").alias("event_day")
    ).agg(
        F.count("*").alias("attempts"),
        *[
            F.count_if(F.col("outcome") == outcome).alias(name)
            for name, outcome in outcome_by_column.items()
        ],
    )
    return (
        user_counts_df.join(users, "user_id", "left")
        .groupBy("event_day", "user_group")
        .agg(
            *[F.sum(name).alias(name) for name in ("attempts", *outcome_by_column)],
            F.count_if(F.col("lockouts") > 0).alias("locked_principals"),
        )
    )


def compare_policies(
    events: DataFrame, policy: LockoutPolicy = LockoutPolicy()
) -> DataFrame:
    """Count outcomes when locking per principal or per browser, with and without counting service errors.

    Each attempt is replicated into four timelines, one per variant, so all variants are evaluated in a single pass.
    """
    variants = [
        {"scope": scope, "errors_count": count_errors}
        for scope, count_errors in product(("principal", "browser"), (True, False))
    ]
    variant_rows = F.inline(
        collection_literal(
            variants, "array<struct<scope: string, errors_count: boolean>>"
        )
    )
    scope_key = F.when(F.col("scope") == "principal", F.col("principal")).otherwise(
        F.col("browser_id").cast("string")
    )
    is_ignored_error = (F.col("kind") == "service_error") & ~F.col("errors_count")
    attempts_df = (
        filter_login_attempts(events.dropna(subset=["browser_id"]))
        .select("*", variant_rows)
        .select(
            *EVENT_ORDER,
            "scope",
            "errors_count",
            F.concat_ws(":", "scope", "errors_count", scope_key).alias("timeline"),
            F.when(is_ignored_error, "blank").otherwise(F.col("kind")).alias("kind"),
        )
    )
    shared_policy = LockoutPolicy(
        policy.max_attempts, policy.lock_time, count_service_errors=True
    )
    outcomes_df = track_locks(
        Timelines.of(attempts_df, "timeline"), shared_policy
    ).withColumn("outcome", attempt_outcome(shared_policy))
    totals_df = outcomes_df.groupBy("scope", "errors_count").agg(
        *[
            F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
            for outcome in OUTCOMES
        ],
        F.count_distinct(F.when(F.col("outcome") == "locked", F.col("timeline"))).alias(
            "locked_keys"
        ),
    )
    variants_df = events.sparkSession.range(1).select(variant_rows)
    return variants_df.join(totals_df, ["scope", "errors_count"], "left").fillna(0)
