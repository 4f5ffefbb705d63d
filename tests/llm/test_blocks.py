from __future__ import annotations

import numpy as np
import pytest

from keyflow.llm.arrays import mix64
from keyflow.llm.blocks import hash_to_bucket, shuffle_and_reduce
from tests.support import assert_rows_equal, measured

ENTRIES, BUCKETS = 240_000, 240


def compute_bucket_totals(spark):
    def map_block(block, num_buckets):
        numbers = block["id"].to_numpy()
        yield hash_to_bucket(mix64(numbers), num_buckets), {
            "number": numbers,
            "negative": -numbers,
        }

    def reduce_bucket(entries):
        return {
            "entries": [len(entries["number"])],
            **{name: [values.sum()] for name, values in entries.items()},
        }

    numbers = spark.range(ENTRIES, numPartitions=3)
    schema = "entries bigint, number bigint, negative bigint"
    return shuffle_and_reduce(
        numbers, map_block, ("number", "negative"), ENTRIES - 1, reduce_bucket, schema
    )


@pytest.mark.parametrize("tasks", [3, 20])
def test_indirect_shuffle_preserves_totals_with_fewer_shuffle_records(
    spark, configure, monkeypatch, tasks
):
    configure(
        {
            "spark.sql.shuffle.partitions": str(tasks),
            "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
        }
    )
    monkeypatch.setattr("keyflow.llm.blocks.BLOCK_BYTES", 3_200)
    monkeypatch.setattr("keyflow.llm.blocks.BUCKET_ENTRIES", ENTRIES // BUCKETS)
    monkeypatch.setattr("keyflow.llm.blocks.SMALLEST_TASK_ENTRIES", 1_000)
    bucket_ids = hash_to_bucket(mix64(np.arange(ENTRIES)), BUCKETS).view(np.int64)
    expected_sums = np.bincount(bucket_ids, np.arange(ENTRIES)).astype(int)

    shuffle_records = []
    for direct_buckets in (BUCKETS, BUCKETS - 1):
        monkeypatch.setattr("keyflow.llm.blocks.DIRECT_BUCKETS", direct_buckets)
        with measured(spark) as metrics:
            assert_rows_equal(
                compute_bucket_totals(spark),
                zip(np.bincount(bucket_ids), expected_sums, -expected_sums),
            )
        shuffle_records.append(metrics["shuffleWriteRecords"])
    assert 0 < shuffle_records[1] < shuffle_records[0] / 2
