"""Run NumPy kernels on Spark over size-bounded blocks of rows and buckets of entries.

A corpus has about one n-gram per six bytes, so one Spark row per n-gram would be many times larger than the corpus.
``shuffle_and_reduce`` therefore packs these entries into one row per block and bucket. At terabyte scale there are
more buckets than entries per block, so entries are first shuffled by bucket range and then repacked by bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import groupby, pairwise
from math import ceil, inf, sqrt
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyflow.llm.arrays import to_binary_array, get_binary_buffers, run_starts
from keyflow.operators.skew import shuffle_partitions
from keyflow.sources.scratch import MaterializedResult, save

BLOCK_BYTES = 2 << 20
ROW_BYTES = 32
BUCKET_ENTRIES = 1_000_000
SMALLEST_TASK_ENTRIES = 100_000
# Above this bucket count, packed rows hold so few entries each that a second shuffle is cheaper.
DIRECT_BUCKETS = 8192
BUCKET_OFFSET_COL = "place_in_range"
# Applied while writing an intermediate table to keep Arrow batches small and clean up shuffle files afterwards.
STAGE_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * BLOCK_BYTES),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

Columns = Mapping[str, Any]
Entries = dict[str, np.ndarray]
BucketedBatches = Iterator[tuple[np.ndarray, Entries]]
BucketEmitter = Callable[[Iterable[pa.RecordBatch]], BucketedBatches]
Kernel = Callable[[pa.RecordBatch], Columns]


def materialize(df: DataFrame, **metrics: Column) -> MaterializedResult:
    """Write ``df`` to shared scratch storage and clean up the shuffle files created while computing it."""
    with _temporary_conf(df.sparkSession, STAGE_SPARK_CONF):
        return save(df, **metrics)


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of at most ``BLOCK_BYTES`` plus one row, so memory grows only with the longest text."""
    for batch in batches:
        row_sizes = np.full(len(batch), ROW_BYTES)
        for column in batch.columns:
            if column.type in (pa.string(), pa.large_string()):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
            elif pa.types.is_list(column.type):
                row_sizes += 8 * pc.list_value_length(column).fill_null(0).to_numpy()
        yield from _split_batch(
            batch, (np.cumsum(row_sizes) - row_sizes) // BLOCK_BYTES
        )


def _split_batch(
    batch: pa.RecordBatch, group_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise([*np.flatnonzero(run_starts(group_ids)), len(batch)]):
        yield batch.slice(start, end - start)


def map_blocks(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply ``kernel`` to each block of ``df`` and return the resulting rows."""
    pa_schema = arrow_schema(schema)

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.record_batch(kernel(block), schema=pa_schema)

    return df.mapInArrow(apply_kernel, schema)


def extend(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Add the columns computed by ``kernel`` to ``df``, replacing any with the same name as ``withColumns`` does."""
    new_fields = StructType.fromDDL(schema)
    pa_schema = arrow_schema(schema)
    out_schema = df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in new_fields}
    ).schema
    # Rename columns to their positions, since Spark would parse a dot in a name as nested field access.
    input_names = df.columns
    positional_df = df.toDF(*map(str, range(len(df.columns))))

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            result = pa.record_batch(
                kernel(block.rename_columns(input_names)), schema=pa_schema
            )
            columns = [
                result[name] if name in new_fields.names else block[i]
                for i, name in enumerate(out_schema.names)
            ]
            yield pa.record_batch(columns, names=out_schema.names)

    return positional_df.mapInArrow(apply_kernel, out_schema)


def shuffle_and_reduce(
    df: DataFrame,
    emit: Callable[[pa.RecordBatch, int], BucketedBatches],
    fields: Sequence[str],
    expected_entries: int,
    reduce: Callable[[Entries], Columns],
    schema: str,
) -> DataFrame:
    """Shuffle integer entries into buckets, apply ``reduce`` to each bucket and return the resulting rows.

    ``emit`` takes a block and the bucket count, which scales with ``expected_entries``. It yields the bucket ID
    and ``fields`` of each entry, and must salt potentially skewed keys. ``reduce`` receives all fields as ``int64``.

    If the emitted entries depend on which rows share a block, sort ``df`` within partitions so that a task retried
    after executor loss emits the same entries.
    """
    n_tasks = min(
        expected_entries // SMALLEST_TASK_ENTRIES + 1,
        shuffle_partitions(df.sparkSession),
    )
    n_buckets = n_tasks * ceil((expected_entries + 1) / (n_tasks * BUCKET_ENTRIES))
    pa_schema = arrow_schema(schema)

    def mapper(batches: Iterable[pa.RecordBatch]) -> BucketedBatches:
        for block in blocks(batches):
            yield from emit(block, n_buckets)

    def reducer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, entries in _unpack_buckets(batches, fields):
            yield pa.record_batch(reduce(entries), schema=pa_schema)

    if n_buckets <= DIRECT_BUCKETS:
        packed_df = _pack(df, mapper, fields)
    else:
        packed_df = _pack_two_level(df, mapper, fields, n_buckets, n_tasks)
    return (
        packed_df.repartitionById(n_tasks, F.col("bucket"))
        .sortWithinPartitions("bucket")
        .mapInArrow(reducer, schema)
    )


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each hash to a bucket by its low 32 bits, leaving the high bits to distinguish keys within the bucket."""
    return (hashes & 0xFFFFFFFF) * n_buckets >> 32


def _pack(df: DataFrame, emit: BucketEmitter, fields: Sequence[str]) -> DataFrame:
    """Run ``emit`` on each partition and pack every batch it yields into one row per bucket."""
    schema = ", ".join(
        ["bucket int", "entries int", *[f"{name} binary" for name in fields]]
    )
    pa_schema = arrow_schema(schema)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket_ids, entries in emit(batches):
            yield pa.record_batch(
                _pack_entries(_downcast_ints(bucket_ids), entries), schema=pa_schema
            )

    return df.mapInArrow(pack_partition, schema)


def _pack_two_level(
    df: DataFrame,
    emit: BucketEmitter,
    fields: Sequence[str],
    n_buckets: int,
    n_tasks: int,
) -> DataFrame:
    """Like ``_pack``, but with far fewer rows. Each of two stages splits a batch into at most ``sqrt(n_buckets)`` rows."""
    range_size = ceil(sqrt(n_buckets))
    range_fields = [*fields, BUCKET_OFFSET_COL]
    max_entries = BUCKET_ENTRIES

    def emit_ranges(batches: Iterable[pa.RecordBatch]) -> BucketedBatches:
        for bucket_ids, entries in emit(batches):
            yield bucket_ids // range_size, entries | {
                BUCKET_OFFSET_COL: bucket_ids % range_size
            }

    def emit_buckets(batches: Iterable[pa.RecordBatch]) -> BucketedBatches:
        for range_id, entries in _unpack_buckets(batches, range_fields, max_entries):
            yield range_id * range_size + entries.pop(BUCKET_OFFSET_COL), entries

    # Tasks can outnumber ranges, so split each range by source partition ID, which is deterministic across retries.
    tasks_per_range = ceil(n_tasks / range_size)
    task_id = (
        F.col("bucket") * tasks_per_range + F.spark_partition_id() % tasks_per_range
    )
    ranges_df = (
        _pack(df, emit_ranges, range_fields)
        .withColumn("task", task_id)
        .repartitionById(n_tasks, F.col("task"))
    )
    return _pack(ranges_df.sortWithinPartitions("bucket"), emit_buckets, fields)


def _unpack_buckets(
    batches: Iterable[pa.RecordBatch], fields: Sequence[str], max_entries: float = inf
) -> Iterator[tuple[int, Entries]]:
    """Yield ``(bucket_id, entries)`` from sorted packed rows, in chunks of at most ``max_entries`` plus one batch."""

    def flush(pending: list[pa.RecordBatch]) -> Entries:
        packed = pa.concat_batches(pending)
        pending.clear()
        return {
            name: _upcast_to_int64(packed[name], packed["entries"].to_numpy())
            for name in fields
        }

    parts = (
        part
        for batch in batches
        for part in _split_batch(batch, batch["bucket"].to_numpy())
    )
    for bucket_id, bucket_parts in groupby(
        parts, key=lambda part: part["bucket"][0].as_py()
    ):
        buffer, n_entries = [], 0
        for part in bucket_parts:
            if n_entries >= max_entries:
                yield bucket_id, flush(buffer)
                n_entries = 0
            buffer.append(part)
            n_entries += pc.sum(part["entries"]).as_py()
        yield bucket_id, flush(buffer)


def _pack_entries(bucket_ids: np.ndarray, entries: Entries) -> Columns:
    order = np.argsort(bucket_ids, kind="stable")
    offsets = np.append(np.flatnonzero(run_starts(bucket_ids[order])), len(order))
    fields = {
        name: to_binary_array(_downcast_ints(values)[order], offsets)
        for name, values in entries.items()
    }
    return {
        "bucket": bucket_ids[order[offsets[:-1]]],
        "entries": np.diff(offsets),
        **fields,
    }


def _downcast_ints(values: np.ndarray) -> np.ndarray:
    """Downcast 64-bit integers to the smallest unsigned type that preserves their bits."""
    unsigned = values.view(np.uint64)
    return unsigned.astype(np.min_scalar_type(unsigned.max(initial=0)), copy=False)


def _upcast_to_int64(packed: pa.Array, counts: np.ndarray) -> np.ndarray:
    values = np.empty(counts.sum(), np.uint64)
    widths = pc.binary_length(packed).to_numpy() // counts
    for width in np.unique(widths):
        values[np.repeat(widths == width, counts)] = get_binary_buffers(
            packed.filter(widths == width)
        )[0].view(f"<u{width}")
    return values.view(np.int64)
