"""Scratch tables partitioned by key hash, for iterative jobs whose later passes read only a few keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.skew import estimate_plan_bytes, shuffle_partitions
from keyflow.sources.scratch import MaterializedResult, save

BUCKET = "_bucket"
BUCKET_BYTES_CONF = "spark.keyflow.bucketBytes"
DEFAULT_BUCKET_BYTES = 8 << 20
BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class Buckets:
    """Hash partitioning of ``key`` into ``count`` buckets. With a single bucket, tables are unpartitioned."""

    key: str
    count: int

    @classmethod
    def sized_like(cls, table: DataFrame, key: str) -> Buckets:
        """Choose a bucket count from the estimated size of the materialized ``table``."""
        spark = table.sparkSession
        target_count = estimate_plan_bytes(table) // int(
            spark.conf.get(BUCKET_BYTES_CONF, str(DEFAULT_BUCKET_BYTES))
        )
        return cls(
            key, max(1, min(target_count, BUCKETS_PER_TASK * shuffle_partitions(spark)))
        )

    def save(self, rows: DataFrame, **metrics: Column) -> MaterializedResult:
        """Write ``rows`` partitioned by ``BUCKET``. Rebalancing splits a hot key's bucket across tasks."""
        if self.count == 1:
            return save(rows, **metrics)
        return save(
            rows.withColumn(BUCKET, self._number()).hint("rebalance", BUCKET),
            BUCKET,
            **metrics,
        )

    def holding(self, keys: DataFrame) -> Column:
        """Return a partition-pruning filter that limits a scan to the buckets containing ``keys``."""
        if self.count == 1:
            return F.lit(True)
        bucket_ids = keys.agg(F.collect_set(self._number())).first()[0]
        return F.expr(f"{BUCKET} IN ({', '.join(map(str, bucket_ids or [-1]))})")

    def _number(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.count))
