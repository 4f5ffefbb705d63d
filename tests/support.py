"""Helpers for building test tables and comparing results."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from keyflow.sources.schemas import SCHEMAS

START = datetime(2025, 3, 14, 9, tzinfo=timezone.utc)
ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "array<string>": pa.list_(pa.string()),
}


def timestamp_at(minutes: float, micros: int = 0) -> datetime:
    return START + timedelta(minutes=minutes, microseconds=micros)


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts, treating missing dict keys as null.

    ``schema`` is an input table name or a comma-separated string of ``name type`` pairs.
    """
    columns = SCHEMAS.get(schema) or dict(
        column.split() for column in schema.split(", ")
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def create_df(spark, schema: str, rows):
    return spark.createDataFrame(arrow_table(schema, rows))


def write_tables(output_dir, **rows_by_table) -> str:
    """Write every input table to Parquet. Tables not in ``rows_by_table`` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            arrow_table(table, rows_by_table.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def collect_tuples(df) -> list[tuple]:
    """Collect a DataFrame as tuples with timezone-aware timestamps."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_rows_equal(df, expected) -> None:
    """Assert that a DataFrame contains exactly the ``expected`` tuples, in any order."""
    actual_counts, expected_counts = (
        Counter(
            tuple(tuple(value) if isinstance(value, list) else value for value in row)
            for row in rows
        )
        for rows in (collect_tuples(df), expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:5]}, missing: {list(expected_counts - actual_counts)[:5]}"


def run_duckdb_query(input_dir, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the tables in ``input_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{input_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


@contextmanager
def measured(spark):
    """Yield a dict that is populated on exit with input and shuffle write record counts for the block's Spark jobs."""
    tag = uuid4().hex
    metrics = {}
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.addJobTag(tag)
    try:
        yield metrics
    finally:
        spark.sparkContext.removeJobTag(tag)
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store first, so their info may be missing.
    stage_attempts = [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    for metric in ("inputRecords", "shuffleWriteRecords"):
        metrics[metric] = sum(getattr(attempt, metric)() for attempt in stage_attempts)
