"""Per-account event processing in event-time order, with all state kept in Spark's state store.

The work is split across two streaming queries, because each needs a different state layout:

1. The *ordering* query aggregates by event. It deduplicates redelivered events and buffers each event until the
   watermark passes it. Its state has no hot keys and holds only the buffered events. Its output is split into
   *chunks*: sorted arrays of one account's events. A hot account gets several chunks.
2. The *evaluation* query (``judging``) keeps a few integers of state per account with ``applyInPandasWithState``. The
   state function receives only each chunk's *steps*, the encoded events that can change the state, and returns the
   chunk's initial state. The chunks are then evaluated in parallel in the JVM.

Per-account timers could also order the events, but Spark would scan every account for timeouts in each batch, and all
buffered events of a hot account would be a single state value. Without timers, a batch looks up only its own accounts.
"""

from __future__ import annotations

import json
from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyflow.functions.times import timestamp_literal
from keyflow.operators.events import Timelines
from keyflow.operators.relational import union_rows
from keyflow.operators.skew import hot_key_threshold, mark_hot_rows
from keyflow.sources.files import Folder
from keyflow.sources.publish import Append, Publication
from keyflow.sources.schemas import SCHEMAS, to_ddl
from keyflow.sources.scratch import save
from keyflow.streaming.arrivals import is_on_time, filter_on_time_events
from keyflow.streaming.runner import MAX_BATCH_BYTES, BatchResult, StreamJob

MAX_TIMESTAMP = datetime(9999, 12, 31)
POLLS_PER_BATCH = 50
EVENT_CHUNK_SCHEMA = "principal string, events array<struct<ts: timestamp, event_id: bigint, kind: string>>"
ACCOUNT_STATE_TYPE = "array<bigint>"

# Maps an account's state and a sequence of steps to its new state. ``None`` is equivalent to an unseen account.
StateTransition = Callable[[list[int] | None, np.ndarray], list[int] | None]


@dataclass(frozen=True)
class LinkedQueries:
    """Wraps a running job's two queries behind the wait and stop methods of ``StreamingQuery``.

    An ordering batch completes only after the evaluation query has processed it, and fails if that query fails.
    """

    ordering: StreamingQuery
    judging: StreamingQuery

    def processAllAvailable(self) -> None:
        self.ordering.processAllAvailable()

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        try:
            return self.ordering.awaitTermination(timeout)
        finally:
            if not self.ordering.isActive:
                self.judging.stop()

    def stop(self) -> None:
        self.judging.stop()
        self.ordering.stop()


class AccountStream(StreamJob):
    """Appends a result for each selected event to ``result_table`` once no earlier event can still arrive on time.

    Events that exceed the allowed delay, or are delivered after the watermark has passed them, go to ``late``.

    By default each account has its own state entry, which costs about a millisecond per batch containing the account.
    If batches contain most accounts, set ``state_entries`` to hash them into that many shared entries. The number is
    fixed at the first start.
    """

    input_table = "login_events"
    result_table: str

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        allowed_delay: timedelta,
        state_entries: int | None,
    ):
        super().__init__(spark, output)
        self.allowed_delay, self.state_entries = (
            allowed_delay,
            self.tables.progress.get("state_entries", state_entries),
        )
        self._ordering: StreamingQuery | None = None
        self._judging: StreamingQuery | None = None
        self._judged_files: list[Callable[[], object]] = []

    @abstractmethod
    def wanted(self) -> Column:
        """Return the predicate that selects the events to evaluate."""

    @abstractmethod
    def steps(self, events: Column) -> Column:
        """Encode a chunk's sorted ``events`` as the compact input to the state transition from ``advance``."""

    @abstractmethod
    def advance(self) -> StateTransition:
        """Return the state transition function that executors apply to the steps."""

    @abstractmethod
    def judge(self, chunks: DataFrame) -> DataFrame:
        """Evaluate chunks with columns ``principal``, ``stretch`` (id), ``events`` and ``memory`` (initial state)."""

    def start(
        self,
        input_path: str,
        every: timedelta | None = None,
        max_bytes: int | None = MAX_BATCH_BYTES,
    ) -> LinkedQueries:
        if self.tables.progress.get("input") != [input_path, max_bytes]:
            self.tables.commit(
                self._missing_tables(),
                input=[input_path, max_bytes],
                state_entries=self.state_entries,
            )
        chunks = self._with_memories(self._own_files("batch-*", EVENT_CHUNK_SCHEMA))
        poll_interval = (every or timedelta(0)) / POLLS_PER_BATCH
        self._judging = self._run(
            chunks, "_accounts", self.commit_verdicts, poll_interval
        )
        try:
            self._judging.processAllAvailable()
            self._ordering = super().start(input_path, every, max_bytes)
        except BaseException:
            self._judging.stop()
            raise
        return LinkedQueries(self._ordering, self._judging)

    def end_input(self) -> None:
        """Write a sentinel row at ``MAX_TIMESTAMP`` to advance the watermark past all buffered events."""
        if "end" not in self._exchange:
            sentinel = self.spark.range(1, numPartitions=1).select(
                timestamp_literal(MAX_TIMESTAMP).alias("received_at")
            )
            self._exchange.add_parquet("end", sentinel)

    def finish(self) -> Publication:
        """Process the remaining input, flush buffered events and stop. Any event that arrives afterwards is late."""
        if "input" in self.tables.progress:
            input_path, max_bytes = self.tables.progress["input"]
            if not (self._ordering and self._ordering.isActive):
                self.start(input_path, timedelta(0), max_bytes)
            try:
                self._ordering.processAllAvailable()
                self.end_input()
                self._ordering.processAllAvailable()
            finally:
                LinkedQueries(self._ordering, self._judging).stop()
        return self.tables

    def transform(self, stream: DataFrame) -> DataFrame:
        """Union all new input rows with the events finalized by the watermark, which carry a ``deliveries`` count."""
        log = stream.union(self._own_files("end*", to_ddl(SCHEMAS[self.input_table])))
        events = filter_on_time_events(log, self.wanted(), self.allowed_delay)
        return union_rows(
            stream,
            events.groupBy(*events.columns).agg(F.count("*").alias("deliveries")),
        )

    def apply(self, batch: DataFrame, tables: Publication) -> BatchResult:
        batch_id = tables.progress.get("batch_id", -1) + 1
        is_finalized = F.isnotnull("deliveries")
        is_late = ~is_on_time(self.allowed_delay) | (
            F.unix_micros("ts") <= 1000 * self._released_until(batch_id)
        )
        saved = save(
            batch.where(is_finalized | is_late),
            released=F.count_if(is_finalized),
            late=F.count_if(~is_finalized),
        )
        if saved.measured["released"]:
            events = saved.rows.where(is_finalized).select(
                "event_id", "principal", "ts", "kind"
            )
            may_have_hot_keys = saved.measured["released"] > hot_key_threshold(
                self.spark
            )
            self._hand_over(
                mark_hot_rows(events, ["principal"]) if may_have_hot_keys else events,
                batch_id,
            )
        return BatchResult(
            {"late": Append(saved.rows.where(~is_finalized).drop("deliveries"))}
            if saved.measured["late"]
            else {}
        )

    def commit_verdicts(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch of the evaluation query."""
        self._commit_once(self._verdicts, "judged_batch_id", batch, batch_id)

    @property
    def _exchange(self) -> Folder:
        return Folder(self.spark, f"{self.tables.location}/_exchange")

    def _own_files(self, pattern: str, schema: str) -> DataFrame:
        return self.spark.readStream.schema(schema).parquet(
            f"{self.tables.location}/_exchange/{pattern}"
        )

    def _missing_tables(self) -> dict[str, DataFrame]:
        def create_empty_df(schema: str) -> DataFrame:
            return self.spark.read.schema(schema).parquet()

        results = self.judge(
            create_empty_df(
                f"{EVENT_CHUNK_SCHEMA}, stretch bigint, memory {ACCOUNT_STATE_TYPE}"
            )
        )
        empty_tables = {
            self.result_table: results.limit(0),
            "late": create_empty_df(to_ddl(SCHEMAS[self.input_table])),
        }
        return {
            name: df for name, df in empty_tables.items() if name not in self.tables
        }

    def _released_until(self, batch_id: int) -> int:
        """Read the previous batch's watermark (ms) from the offset log. Spark drops events at or before it."""
        if not batch_id:
            return 0
        offset_log = Folder(
            self.spark, f"{self.tables.location}/_stream/offsets"
        ).read_text(str(batch_id - 1))
        return json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]

    def _hand_over(self, events: DataFrame, batch_id: int) -> None:
        """Stage finalized events for the evaluation query, unless an interrupted run already did, and wait for it."""
        batch_name = f"batch-{batch_id:012d}"
        cleanup_callbacks = []
        if batch_name not in self._exchange:
            cleanup_callbacks.append(
                self._exchange.add_parquet(
                    batch_name, Timelines(events, "principal").stretches()
                )
            )
        self._judging.processAllAvailable()
        if self._judging.isActive:
            self._judged_files += cleanup_callbacks

    def _with_memories(self, chunks: DataFrame) -> DataFrame:
        """Key each chunk by its first event id, and add a second row with its initial state if it has one."""
        first_event = F.col("events")[0]
        principal_hash = F.xxhash64("principal")
        keyed_chunks = chunks.withColumn("stretch", first_event["event_id"])
        summaries = keyed_chunks.select(
            (
                F.pmod(principal_hash, F.lit(self.state_entries))
                if self.state_entries
                else principal_hash
            ).alias("entry"),
            F.unix_micros(first_event["ts"]).alias("since"),
            "stretch",
            "principal",
            self.steps(F.col("events")).alias("steps"),
        )
        initial_states = summaries.groupBy("entry").applyInPandasWithState(
            _make_state_updater(self.advance()),
            f"principal string, stretch bigint, memory {ACCOUNT_STATE_TYPE}",
            f"principals array<string>, memories array<{ACCOUNT_STATE_TYPE}>",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        return union_rows(keyed_chunks, initial_states)

    def _verdicts(self, batch: DataFrame, tables: Publication) -> BatchResult:
        # Processed files are only safe to delete here, when the evaluation query cannot be listing them.
        while self._judged_files:
            self._judged_files.pop()()
        merge_exprs = [
            F.first(name, ignorenulls=True).alias(name) for name in ("events", "memory")
        ]
        return BatchResult(
            {
                self.result_table: Append(
                    self.judge(batch.groupBy("principal", "stretch").agg(*merge_exprs))
                )
            }
        )


def _make_state_updater(
    transition: StateTransition,
) -> Callable[[tuple, Iterable[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Build the function that applies chunk summaries to a state entry's accounts and emits chunks' initial states."""

    def update_state(key, summaries, state):
        account_states = dict(zip(*state.get)) if state.exists else {}
        initial_states = []
        rows = [row[1:] for pdf in summaries for row in pdf.to_numpy().tolist()]
        for _, chunk_id, principal, steps in sorted(rows, key=lambda row: row[:2]):
            if previous_state := account_states.pop(principal, None):
                initial_states.append((principal, chunk_id, previous_state))
            if new_state := transition(previous_state, steps):
                account_states[principal] = new_state
        if account_states:
            state.update(([*account_states], [*account_states.values()]))
        else:
            state.remove()
        if initial_states:
            yield pd.DataFrame(
                initial_states, columns=["principal", "stretch", "memory"]
            )

    return update_state
