"""Stream files into published tables, applying each micro-batch exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators.skew import shuffle_partitions
from keyflow.sources.publish import Publication, WriteOperation
from keyflow.sources.schemas import SCHEMAS, to_ddl
from keyflow.sources.scratch import scratch_scope

# Readers of a stream's tables must finish within this many batches.
RETAINED_VERSIONS = 100
MAX_BATCH_BYTES = 4 << 30


@dataclass(frozen=True)
class BatchResult:
    """A micro-batch's table writes and the progress metadata to commit with them."""

    writes: Mapping[str, WriteOperation]
    progress: Mapping[str, Any] = field(default_factory=dict)


class StreamJob(ABC):
    """Reads Parquet files of ``input_table`` as they arrive and incrementally updates the ``tables`` at ``output``.

    ``after_batch`` is called after each micro-batch is committed, before the job checks for new files.
    """

    input_table: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str | None = None):
        self.spark = spark
        self.tables = Publication(spark, output, RETAINED_VERSIONS)
        self.after_batch: Callable[[], None] = lambda: None

    def limit_partitions(self, max_partitions: int) -> None:
        """Cap the job's shuffle partitions at ``max_partitions``, using a cloned session.

        Every partition commits state files in each batch, regardless of size. The count is fixed at the first start.
        """
        if max_partitions < shuffle_partitions(self.spark):
            self.spark = SparkSession(
                self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
            )
            self.spark.conf.set("spark.sql.shuffle.partitions", max_partitions)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Add the streaming transformations that run before ``apply``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, tables: Publication) -> BatchResult:
        """Compute the writes for one micro-batch against the current ``tables``."""

    def start(
        self,
        input_path: str,
        every: timedelta | None = None,
        max_bytes: int | None = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Start streaming files from ``input_path``, resuming from the last checkpoint.

        ``every`` is the trigger interval. If it is ``None``, only the files available now are processed.
        A backlog is processed in batches of at most ``max_bytes``, oldest files first.
        """
        read_options = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
        stream = (
            self.spark.readStream.schema(to_ddl(SCHEMAS[self.input_table]))
            .options(**read_options)
            .parquet(input_path)
        )
        return self._run(self.transform(stream), "_stream", self.commit_batch, every)

    def commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Commit the writes for an input micro-batch."""
        self._commit_once(self.apply, "batch_id", batch, batch_id)
        self.after_batch()

    def end_input(self) -> None:
        """Signal to a running job that the last input file has arrived."""

    def finish(self) -> Publication:
        """Mark the input as complete and return the final tables."""
        return self.tables

    def _run(
        self,
        stream: DataFrame,
        checkpoint_name: str,
        sink: Callable[[DataFrame, int], None],
        every: timedelta | None,
    ) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": f"{every.total_seconds():f} seconds"}
        )
        writer = (
            stream.writeStream.foreachBatch(sink)
            .outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return writer.start(
            checkpointLocation=f"{self.tables.location}/{checkpoint_name}"
        )

    def _commit_once(
        self,
        process_batch: Callable[[DataFrame, Publication], BatchResult],
        progress_key: str,
        batch: DataFrame,
        batch_id: int,
    ) -> None:
        """Commit a batch's writes together with its id, so that a batch replayed after a restart is skipped."""
        if batch_id <= self.tables.progress.get(progress_key, -1):
            # Upstream stateful operators only commit their state if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            result = process_batch(batch, self.tables)
            self.tables.commit(
                result.writes, **{progress_key: batch_id}, **result.progress
            )
