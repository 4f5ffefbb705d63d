"""Preprocess the portal's access log: ``event_id``, ``ts``, ``principal``, ``kind`` and ``browser_id``."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.text import strip_to_null
from keyflow.operators.ordering import (
    SLICE,
    LastNonNull,
    RunningSum,
    compute_running_with_skew,
    assign_range_slices,
)
from keyflow.operators.skew import HOT, hot_key_threshold, mark_hot_rows
from keyflow.sources.scratch import materialize

EVENT_ORDER = ("ts", "event_id")
ATTEMPT_KINDS = ("success", "failure", "service_error", "blank")


def with_principal(events: DataFrame) -> DataFrame:
    """Trim ``principal`` and drop events where it is null or blank."""
    return events.withColumn("principal", strip_to_null("principal")).dropna(
        subset=["principal"]
    )


@dataclass(frozen=True)
class Timelines:
    """Deduplicated events, processed per ``key`` in event order. The ``HOT`` column is present if any key is hot."""

    events: DataFrame
    key: str

    @classmethod
    def of(cls, events: DataFrame, key: str) -> Timelines:
        """Drop events with a null key and deduplicate. Redelivered events must be identical in all columns."""
        keyed_events = mark_hot_rows(events.dropna(subset=[key]), [key])
        if HOT in keyed_events.columns:
            return cls(materialize(keyed_events.distinct()), key)
        # Without hot keys, deduplication and per-key ordering can share a single shuffle.
        return cls(keyed_events.repartition(key).distinct(), key)

    def with_events(self, events: DataFrame) -> Timelines:
        """Return a copy backed by ``events``, which holds the same events with additional columns."""
        return replace(self, events=events)

    def running(self, **aggregates: RunningSum | LastNonNull) -> DataFrame:
        """Return the events with running ``aggregates`` computed over each timeline."""
        is_hot = F.col(HOT) if HOT in self.events.columns else None
        return compute_running_with_skew(
            self.events, [self.key], EVENT_ORDER, aggregates, is_hot
        )

    def split(self) -> tuple[DataFrame, DataFrame | None]:
        """Return a sorted ``events`` array per non-hot key, and the ungrouped events of hot keys, if any."""
        if HOT not in self.events.columns:
            return self._gathered(self.events), None
        return self._gathered(self.events.filter(~F.col(HOT))), self.events.filter(HOT)

    def stretches(self) -> DataFrame:
        """Return each key with its sorted ``events`` array, chunking hot keys across rows to bound the array size."""
        regular_timelines, hot_events = self.split()
        if hot_events is None:
            return regular_timelines
        row_number = F.row_number().over(
            Window.partitionBy(self.key, SLICE).orderBy(*EVENT_ORDER)
        )
        chunk_id = F.ceil(row_number / hot_key_threshold(hot_events.sparkSession))
        chunked_events = assign_range_slices(
            hot_events, [self.key, *EVENT_ORDER]
        ).withColumn("_part", chunk_id)
        return regular_timelines.unionByName(
            self._gathered(chunked_events, SLICE, "_part")
        )

    def _gathered(self, events: DataFrame, *chunk_cols: str) -> DataFrame:
        event = F.struct(
            *EVENT_ORDER,
            *[
                name
                for name in self.events.columns
                if name not in (self.key, *EVENT_ORDER)
            ],
        )
        return (
            events.groupBy(self.key, *chunk_cols)
            .agg(F.sort_array(F.collect_list(event)).alias("events"))
            .drop(*chunk_cols)
        )
