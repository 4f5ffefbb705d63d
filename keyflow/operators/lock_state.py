"""Compute the failure count and lock state after each event in a timeline.

Earlier locks determine which later attempts count, so the rule cannot be expressed as a window function. A regular
timeline fits in an array and is processed with an array aggregation. A hot timeline, such as that of an account under
attack, is never processed by a single task: its locks are found by pointer jumping.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.times import add_duration
from keyflow.operators.events import EVENT_ORDER, Timelines
from keyflow.operators.ordering import (
    LastNonNull,
    RunningSum,
    compute_running_in_slices,
    assign_range_slices,
)
from keyflow.operators.relational import union_rows
from keyflow.operators.skew import skew_join
from keyflow.sources.scratch import materialize, save

LAST_POINTERS = 50_000
LOCK_STATE_TYPE = "struct<in_lock: boolean, failures: int, lock_until: timestamp>"
STATES_PER_CHUNK = 256


@dataclass(frozen=True)
class LockoutPolicy:
    """Lock for ``lock_time`` once failures reach ``max_attempts``. Only a success resets the failure count."""

    max_attempts: int = 5
    lock_time: timedelta = timedelta(minutes=10)
    count_service_errors: bool = True

    def __post_init__(self) -> None:
        if self.max_attempts < 1 or self.lock_time <= timedelta(0):
            raise ValueError(
                f"The attempt limit and the lock time must be positive: {self}"
            )

    @property
    def failure_kinds(self) -> list[str]:
        return (
            ["failure", "service_error"] if self.count_service_errors else ["failure"]
        )

    @property
    def is_failure(self) -> Column:
        return F.col("kind").isin(self.failure_kinds).eqNullSafe(True)


def track_locks(timelines: Timelines, policy: LockoutPolicy) -> DataFrame:
    """Add ``in_lock`` (the event occurred during a lock) and the post-event ``failures`` and ``lock_until``."""
    (regular_df, hot_df), columns = timelines.split(), [
        *timelines.events.columns,
        "in_lock",
        "failures",
        "lock_until",
    ]
    regular_states_df = track_locks_sequentially(
        regular_df, timelines.key, policy
    ).select(*columns)
    if hot_df is None:
        return regular_states_df
    flagged_df = hot_df.withColumns(
        {"_success": F.col("kind").eqNullSafe("success"), "_failure": policy.is_failure}
    )
    return regular_states_df.unionByName(
        _track_locks_by_pointer_jumping(flagged_df, timelines.key, policy).select(
            *columns
        )
    )


def track_locks_sequentially(
    timelines_df: DataFrame,
    key: str,
    policy: LockoutPolicy,
    failures: Column | int = 0,
    lock_until: Column | None = None,
) -> DataFrame:
    """Like ``track_locks``, for rows with a sorted ``events`` array, starting from ``failures`` and ``lock_until``."""
    states = _accumulate_states(
        F.col("events"), _build_state(False, failures, lock_until), policy
    )
    exploded_df = timelines_df.select(
        key, F.inline(F.arrays_zip("events", states.alias("_state")))
    )
    return exploded_df.select(key, "events.*", "_state.*")


def _accumulate_states(
    events: Column, initial_state: Column, policy: LockoutPolicy
) -> Column:
    """Return the state after each of the sorted ``events``, accumulated in chunks because appends copy the array."""

    def next_state(state: Column, event: Column) -> Column:
        failures = state["failures"]
        lock_until = state["lock_until"]
        new_lock_until = F.when(
            failures + 1 >= policy.max_attempts,
            add_duration(event["ts"], policy.lock_time),
        )
        return (
            F.when(event["ts"] < lock_until, _build_state(True, failures, lock_until))
            .when(event["kind"] == "success", _build_state(False, 0, None))
            .when(
                event["kind"].isin(policy.failure_kinds),
                _build_state(False, failures + 1, new_lock_until),
            )
            .otherwise(_build_state(False, failures, lock_until))
        )

    def accumulate(acc: Column, event: Column) -> Column:
        state = acc["state"]
        chunk = acc["chunk"]
        chunks = acc["chunks"]
        is_full = F.size(chunk) == STATES_PER_CHUNK
        return F.struct(
            next_state(state, event).alias("state"),
            F.when(is_full, F.array(state))
            .otherwise(F.concat(chunk, F.array(state)))
            .alias("chunk"),
            F.when(is_full, F.concat(chunks, F.array(chunk)))
            .otherwise(chunks)
            .alias("chunks"),
        )

    def flatten_states(acc: Column) -> Column:
        return F.slice(
            F.concat(F.flatten(acc["chunks"]), acc["chunk"], F.array(acc["state"])),
            2,
            F.size(events),
        )

    initial_acc = F.struct(initial_state, F.array(), F.array())
    fields = f"state: {LOCK_STATE_TYPE}, chunk: array<{LOCK_STATE_TYPE}>, chunks: array<array<{LOCK_STATE_TYPE}>>"
    return F.aggregate(
        events, initial_acc.cast(f"struct<{fields}>"), accumulate, flatten_states
    )


def _build_state(
    in_lock: bool, failures: Column | int, lock_until: Column | None
) -> Column:
    expiry = F.lit(lock_until).cast("timestamp")
    return F.struct(
        F.lit(in_lock).alias("in_lock"),
        F.lit(failures).alias("failures"),
        expiry.alias("lock_until"),
    )


def _track_locks_by_pointer_jumping(
    events: DataFrame, key: str, policy: LockoutPolicy
) -> DataFrame:
    """Find the failures that trigger a lock, then derive the state after each event from running aggregates."""

    def add_running_columns(
        df: DataFrame, **aggregates: RunningSum | LastNonNull
    ) -> DataFrame:
        return compute_running_in_slices(df, [key], EVENT_ORDER, aggregates)

    is_success = F.col("_success")
    is_failure = F.col("_failure")
    df = add_running_columns(
        assign_range_slices(events, [key, *EVENT_ORDER]),
        _number=RunningSum(is_failure.cast("int")),
    )
    df = add_running_columns(
        df, _forgiven=LastNonNull(F.when(is_success, F.col("_number")))
    )
    df = materialize(
        df.withColumn("_streak", F.col("_number") - F.coalesce("_forgiven", F.lit(0)))
    )

    locks_df = _find_reachable_locks(_find_lock_successors(df, key, policy), key)
    triggers_lock = is_failure & F.col("_locks").eqNullSafe(True)
    in_lock = (~triggers_lock & (F.col("ts") < F.col("_until"))).eqNullSafe(True)
    df = add_running_columns(
        skew_join(df, locks_df, [key, "_number"], "left"),
        _lock_count=RunningSum(triggers_lock.cast("int")),
        _until=LastNonNull(F.when(triggers_lock, add_duration("ts", policy.lock_time))),
    )
    df = add_running_columns(
        materialize(df),
        _locks_forgiven=LastNonNull(
            F.when(is_success & ~in_lock, F.col("_lock_count"))
        ),
    )
    locks_since_reset = F.col("_lock_count") - F.coalesce("_locks_forgiven", F.lit(0))
    failures = F.when(
        locks_since_reset > 0, locks_since_reset + policy.max_attempts - 1
    ).otherwise(F.col("_streak"))
    return df.withColumns(
        {
            "in_lock": in_lock,
            "failures": failures.cast("int"),
            "lock_until": F.when(locks_since_reset > 0, F.col("_until")),
        }
    )


def _find_lock_successors(df: DataFrame, key: str, policy: LockoutPolicy) -> DataFrame:
    """Map each failure's ``_number`` to the ``_next`` failure to lock if it does; ``_locks`` flags the first lock.

    If the first attempt after a lock expires is a failure, it triggers another lock. If it is a success, the count
    resets, and the next lock is triggered by the next failure that completes a streak of ``max_attempts``.
    """
    failure_number = F.col("_number")
    is_failure = F.col("_failure")
    threshold_failure = F.when(
        is_failure & (F.col("_streak") == policy.max_attempts), failure_number
    )
    attempts_df = df.filter(is_failure | F.col("_success")).select(
        key,
        (-F.unix_micros("ts")).alias("_ago"),
        F.bitwise_not("event_id").alias("_turn"),
        F.struct(F.when(is_failure, failure_number).alias("failure")).alias("_attempt"),
        threshold_failure.alias("_completing"),
    )
    unlocks_df = df.filter(is_failure).select(
        key,
        (-F.unix_micros(add_duration("ts", policy.lock_time))).alias("_ago"),
        failure_number,
    )
    # Reverse time order. Attempts have a null _number and sort first, so an unlock sees those with the same timestamp.
    reverse_order = ["_ago", "_number", "_turn"]
    lookahead = {
        "_next_attempt": LastNonNull(F.col("_attempt")),
        "_next_completing": LastNonNull(F.col("_completing")),
    }
    lookahead_df = compute_running_in_slices(
        assign_range_slices(union_rows(attempts_df, unlocks_df), [key, *reverse_order]),
        [key],
        reverse_order,
        lookahead,
    )
    first_locks_df = materialize(
        df.groupBy(key).agg(F.min(threshold_failure).alias("_first"))
    )
    return (
        skew_join(lookahead_df, first_locks_df, key)
        .filter(failure_number >= F.col("_first"))
        .withColumn("_next", F.coalesce("_next_attempt.failure", "_next_completing"))
        .select(
            key,
            failure_number,
            "_next",
            (failure_number == F.col("_first")).alias("_locks"),
        )
    )


def _find_reachable_locks(successors: DataFrame, key: str) -> DataFrame:
    """Return the failures reachable from the first lock.

    Each iteration flags the successors of flagged failures and then doubles the distance every pointer spans, so
    the flagged set doubles too. Unflagged failures with no incoming pointer are unreachable and are pruned. Once
    few pointers remain, they are traversed sequentially.
    """
    node_keys = [key, "_number"]
    metrics = {
        "unfinished": F.count_if(F.col("_locks") & F.isnotnull("_next")),
        "pointers": F.count("*"),
    }
    checkpoint = save(successors, **metrics)
    while (
        checkpoint.measured["unfinished"]
        and checkpoint.measured["pointers"] > LAST_POINTERS
    ):
        pointers_df = checkpoint.rows
        targets_df = pointers_df.select(
            key,
            F.col("_next").alias("_number"),
            "_locks",
            F.lit(True).alias("_reached"),
        )
        candidates_df = (
            union_rows(pointers_df, targets_df.dropna(subset=["_number"]))
            .groupBy(*node_keys)
            .agg(*[F.max(name).alias(name) for name in ("_next", "_locks", "_reached")])
            .filter(F.col("_locks") | F.col("_reached"))
        )
        next_hop_df = pointers_df.select(
            key, F.col("_number").alias("_next"), F.col("_next").alias("_after")
        )
        doubled_df = skew_join(candidates_df, next_hop_df, [key, "_next"], "left")
        previous = checkpoint
        checkpoint = save(
            doubled_df.select(*node_keys, F.col("_after").alias("_next"), "_locks"),
            **metrics,
        )
        previous.folder.remove()
    locks_df = (
        _follow_pointers(checkpoint.rows, key)
        if checkpoint.measured["unfinished"]
        else checkpoint.rows.filter("_locks")
    )
    return locks_df.select(*node_keys, F.lit(True).alias("_locks"))


def _follow_pointers(pointers: DataFrame, key: str) -> DataFrame:
    """Return the flagged failures and all failures reachable from them. Expects at most ``LAST_POINTERS`` rows."""

    def traverse(timeline):
        successors = dict(
            zip(timeline["_number"].to_pylist(), timeline["_next"].to_pylist())
        )
        locks = []
        for failure_number in timeline.filter(timeline["_locks"])[
            "_number"
        ].to_pylist():
            while failure_number is not None:
                locks.append(failure_number)
                failure_number = successors.get(failure_number)
        return pa.table(
            {
                key: pa.repeat(timeline[key][0], len(locks)),
                "_number": pa.array(locks, pa.int64()),
            }
        )

    return materialize(
        pointers.groupBy(key).applyInArrow(
            traverse, pointers.select(key, "_number").schema
        )
    )
