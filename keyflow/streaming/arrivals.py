"""Watermarking for the live access log, delivered at least once in ``received_at`` order, not event-time order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import strip
from keyflow.functions.times import HOUR, add_duration

ALLOWED_DELAY = HOUR
MILLISECOND = timedelta(milliseconds=1)


def is_on_time(allowed_delay: timedelta) -> Column:
    """Return whether an event arrived at most ``allowed_delay`` after ``ts``. False if either timestamp is null."""
    return (F.col("received_at") <= add_duration("ts", allowed_delay)).eqNullSafe(True)


def filter_on_time_events(
    log: DataFrame, predicate: Column, allowed_delay: timedelta
) -> DataFrame:
    """Return on-time events matching ``predicate``, with a stripped, non-empty ``principal`` and watermarked ``ts``.

    The watermark is driven by ``received_at`` rather than ``ts``, so a sender with a fast clock cannot make other
    events late.
    """
    # Spark's watermark has millisecond precision, and an event equal to the watermark is already late.
    watermarked = log.withWatermark(
        "received_at", f"{allowed_delay // MILLISECOND + 2} milliseconds"
    )
    ts = F.col("ts").alias("ts", metadata=watermarked.schema["received_at"].metadata)
    principal = strip("principal")
    # A single expression prevents predicate pushdown below the watermark, so filtered-out rows still advance it.
    should_keep = F.coalesce(
        is_on_time(allowed_delay) & predicate & (principal != ""), F.lit(False)
    )
    return watermarked.filter(should_keep).select(
        "event_id", principal.alias("principal"), ts, "kind"
    )
