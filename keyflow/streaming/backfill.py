"""Backfill a streaming job from a stored table."""

from __future__ import annotations

from collections import deque
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.literals import collection_literal
from keyflow.sources.files import Folder
from keyflow.sources.publish import Publication
from keyflow.streaming.runner import StreamJob

DEFAULT_BATCHES = 3
MAX_BATCH_ROWS = 200_000_000
PARTITION_ROWS = 500_000
MAX_LINEAR_SEARCH_BOUNDARIES = 16


def backfill(
    job: StreamJob,
    df: DataFrame,
    sort_key: Column | None = None,
    batches: int = DEFAULT_BATCHES,
) -> Publication:
    """Feed ``df`` to ``job`` in ``batches`` batches, by ascending numeric ``sort_key`` if given, and finish the job.

    A large table is split into more batches, of about ``MAX_BATCH_ROWS`` rows each. All are written in one pass. An
    interrupted backfill can be rerun with the same input and output: batches already delivered are skipped.
    """
    if batches < 1:
        raise ValueError(f"batches must be at least 1, not {batches}")
    sort_key = F.hash(*df.columns) if sort_key is None else sort_key
    staging = Publication(job.spark, f"{job.tables.location}/_backfill")
    if "borders" not in staging.progress:
        row_count = df.count()
        batches = max(batches, ceil(row_count / MAX_BATCH_ROWS))
        quantiles = [batch_index / batches for batch_index in range(batches)]
        boundaries = df.agg(
            F.percentile_approx(sort_key, quantiles, 32 * batches)
        ).first()[0] or [0]
        staging.commit({}, borders=boundaries[1:], rows=row_count)
    job.limit_partitions(
        max(
            staging.progress["rows"] // PARTITION_ROWS,
            job.spark.sparkContext.defaultParallelism,
        )
    )

    boundaries = staging.progress["borders"]
    staging_dir = Folder(job.spark, staging.location)
    if "inbox" not in staging_dir:
        staging_dir.add_parquet(
            "inbox",
            df.withColumn("waiting", _bucket_index(sort_key, boundaries)),
            partition_by="waiting",
        )

    return _feed_batches(
        job, f"{staging.location}/inbox", len(boundaries) + 1, df.limit(0)
    )


def _feed_batches(
    job: StreamJob, input_path: str, num_batches: int, empty_df: DataFrame
) -> Publication:
    """Deliver each batch as soon as the previous one commits, so no micro-batch runs only to advance the watermark."""
    input_dir = Folder(job.spark, input_path)
    format_batch_name = "batch-{:05d}".format
    pending = deque(
        batch_index
        for batch_index in range(num_batches)
        if format_batch_name(batch_index) not in input_dir
    )

    def deliver_next_batch() -> None:
        if pending:
            if f"waiting={(batch_index := pending.popleft())}" in input_dir:
                input_dir.rename(
                    f"waiting={batch_index}", format_batch_name(batch_index)
                )
            else:
                input_dir.add_parquet(format_batch_name(batch_index), empty_df)
            if batch_index == num_batches - 1:
                job.end_input()

    # The files within a batch are unordered, so they must be read in a single micro-batch.
    query = job.start(f"{input_path}/batch-*", every=timedelta(0), max_bytes=None)
    original_callback = job.after_batch
    try:
        query.processAllAvailable()
        job.after_batch = deliver_next_batch
        deliver_next_batch()
        query.processAllAvailable()
        return job.finish()
    finally:
        job.after_batch = original_callback
        query.stop()


def _bucket_index(sort_key: Column, boundaries: list[float]) -> Column:
    """Count the ascending ``boundaries`` that are less than or equal to ``sort_key``. A null key maps to 0.

    Short lists use a linear scan, which supports codegen. Longer ones use a binary search, which Spark interprets.
    """
    if len(boundaries) <= MAX_LINEAR_SEARCH_BOUNDARIES:
        return F.coalesce(
            sum(
                ((sort_key >= float(boundary)).cast("int") for boundary in boundaries),
                F.lit(0),
            ),
            F.lit(0),
        )
    boundary_array = collection_literal(boundaries, "array<double>")
    steps = [1 << bit for bit in range(len(boundaries).bit_length())][::-1]

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    return F.aggregate(collection_literal(steps, "array<int>"), F.lit(0), advance_index)
