"""Streaming lockout detection, session labeling and administrator login counts on the live access log."""

from __future__ import annotations

from bisect import bisect_left
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.times import to_micros
from keyflow.operators.access import allowed_principals
from keyflow.operators.events import ATTEMPT_KINDS
from keyflow.operators.lock_state import LockoutPolicy, track_locks_sequentially
from keyflow.operators.lockouts import describe_attempts
from keyflow.operators.sessions import (
    BOUNDARY_EVENT_KINDS,
    SESSION_TIMEOUT,
    label_event_chunks,
)
from keyflow.operators.skew import will_be_broadcast
from keyflow.sources.publish import Publication, Upsert
from keyflow.streaming.accounts import AccountStream, StateTransition
from keyflow.streaming.arrivals import ALLOWED_DELAY, filter_on_time_events
from keyflow.streaming.runner import BatchResult, StreamJob


def _encode_events(events: Column) -> Column:
    """Encode each event as the integer ``2 * ts + is_success``, with ``ts`` in microseconds."""
    return F.transform(
        events,
        lambda event: 2 * F.unix_micros(event["ts"])
        + (event["kind"] == "success").cast("int"),
    )


class LockoutStream(AccountStream):
    """Streaming ``detect_lockouts``. Account state is the failure count, which never expires, and the lock expiry."""

    result_table = "outcomes"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        policy: LockoutPolicy = LockoutPolicy(),
        allowed_delay: timedelta = ALLOWED_DELAY,
        state_entries: int | None = None,
    ):
        super().__init__(spark, output, allowed_delay, state_entries)
        self.policy = policy

    def wanted(self) -> Column:
        return F.col("kind").isin(*ATTEMPT_KINDS)

    def steps(self, events: Column) -> Column:
        """Encode the failures and the last of each run of successes. If that one is blocked, so is the whole run."""

        def affects_state(event: Column, index: Column) -> Column:
            ends_success_run = (event["kind"] == "success") & ~F.get(events, index + 1)[
                "kind"
            ].eqNullSafe("success")
            return ends_success_run | event["kind"].isin(self.policy.failure_kinds)

        return _encode_events(F.filter(events, affects_state))

    def advance(self) -> StateTransition:
        max_attempts = self.policy.max_attempts
        lock_micros = to_micros(self.policy.lock_time)

        def apply_steps(state, steps):
            index, steps = 0, memoryview(steps)
            while True:
                failures, *lock_until = state or [0]
                if lock_until:
                    index = bisect_left(steps, 2 * lock_until[0], index)
                if index == len(steps):
                    return state
                (ts, is_success), index = divmod(steps[index], 2), index + 1
                if is_success:
                    state = None
                else:
                    state = (
                        [failures + 1]
                        if failures + 1 < max_attempts
                        else [max_attempts, ts + lock_micros]
                    )

        return apply_steps

    def judge(self, chunks: DataFrame) -> DataFrame:
        failures = F.coalesce(F.get("memory", 0), F.lit(0))
        lock_until = F.timestamp_micros(F.get("memory", 1))
        attempts = track_locks_sequentially(
            chunks, "principal", self.policy, failures, lock_until
        )
        return describe_attempts(attempts, self.policy, ["event_id", "principal", "ts"])


class SessionLabelStream(AccountStream):
    """Streaming ``label_sessions``. Account state is the last login time, kept until logout regardless of age."""

    result_table = "labels"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        timeout: timedelta = SESSION_TIMEOUT,
        allowed_delay: timedelta = ALLOWED_DELAY,
        state_entries: int | None = None,
    ):
        super().__init__(spark, output, allowed_delay, state_entries)
        self.timeout = timeout

    def wanted(self) -> Column:
        return F.lit(True)

    def steps(self, events: Column) -> Column:
        """Encode only the last login or logout."""
        return _encode_events(
            F.slice(
                F.reverse(
                    F.filter(
                        events, lambda event: event["kind"].isin(*BOUNDARY_EVENT_KINDS)
                    )
                ),
                1,
                1,
            )
        )

    def advance(self) -> StateTransition:
        def apply_steps(state, steps):
            for step in steps.tolist():
                ts, is_login = divmod(step, 2)
                state = [ts] if is_login else None
            return state

        return apply_steps

    def judge(self, chunks: DataFrame) -> DataFrame:
        return label_event_chunks(
            chunks, F.timestamp_micros(F.get("memory", 0)), self.timeout
        )


class AdminLoginCounts(StreamJob):
    """Maintains ``counts``: login successes and failures per allow-listed administrator and UTC hour.

    The state store holds the totals for open windows, and each batch upserts the totals it changed.
    """

    input_table = "login_events"
    output_mode = "update"

    def __init__(
        self,
        allow_list: DataFrame,
        output: str | None = None,
        allowed_delay: timedelta = ALLOWED_DELAY,
    ):
        super().__init__(allow_list.sparkSession, output)
        self.allowed_delay = allowed_delay
        # Apply a small allow list first to limit state size. Join a large one after aggregation to avoid key skew.
        self._filter_first = will_be_broadcast(allow_list)
        self._listed = allowed_principals(allow_list, "principal").persist()

    def transform(self, stream: DataFrame) -> DataFrame:
        is_success = F.col("kind") == "success"
        events = filter_on_time_events(
            stream,
            is_success | F.col("kind").isin("failure", "service_error"),
            self.allowed_delay,
        )
        if self._filter_first:
            events = events.join(F.broadcast(self._listed), "principal", "left_semi")
        return (
            events.dropDuplicates(["event_id", "ts"])
            .groupBy("principal", F.window("ts", "1 hour"))
            .agg(
                F.count_if(is_success).alias("successes"),
                F.count_if(~is_success).alias("failures"),
            )
            .select(
                "principal",
                F.col("window.start").alias("hour_start"),
                "successes",
                "failures",
            )
        )

    def apply(self, batch: DataFrame, tables: Publication) -> BatchResult:
        counts = (
            batch
            if self._filter_first
            else batch.join(self._listed, "principal", "left_semi")
        )
        return BatchResult({"counts": Upsert(counts, ["hour_start", "principal"])})

    def finish(self) -> Publication:
        self._listed.unpersist()
        return self.tables
