"""Broadcast size estimates and salted joins for skewed join keys."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.literals import collection_literal
from keyflow.sources.scratch import save

HOT_KEY_SETTING = "spark.keyflow.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
FIELD_OVERHEAD_BYTES = 16
MEMORY_PER_FILE_BYTE = 4
SMALLEST_EXPANSION_BYTES = 32 << 10
LARGEST_EXPANSION_BYTES = 8 << 20
SALTS_PER_TASK = 16
SALT = "_keyflow_join_salt"
HOT = "_hot"

# Maps the hash of each hot key to the number of tasks needed for its rows.
HotKeys = Mapping[int, int]
NO_HOT_KEYS: HotKeys = {}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def fits_broadcast(spark: SparkSession, size: int | None) -> bool:
    """Return whether data with a measured in-memory size of ``size`` bytes is small enough to broadcast.

    Spark applies its threshold to compressed files, so the in-memory limit is a small multiple of it.
    """
    return (size or 0) <= broadcast_threshold(spark) * MEMORY_PER_FILE_BYTE


def estimate_text_bytes(*columns: Column | str) -> Column:
    """Estimate the per-row broadcast size of the given string columns, in bytes."""
    return F.octet_length(F.concat_ws("", *columns)).cast(
        "bigint"
    ) + FIELD_OVERHEAD_BYTES * len(columns)


def estimate_array_bytes(array_col: Column | str) -> Column:
    """Estimate the broadcast size of the elements of a string array, in bytes."""
    return (
        F.octet_length(F.array_join(array_col, "")).cast("bigint")
        + F.size(array_col) * FIELD_OVERHEAD_BYTES
    )


def estimate_plan_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, which Spark uses to choose a join strategy."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def will_be_broadcast(table: DataFrame) -> bool:
    """Return whether Spark will automatically broadcast ``table`` in a join."""
    return estimate_plan_bytes(table) <= broadcast_threshold(table.sparkSession)


def expansion_partitions(rows: DataFrame) -> int:
    """Return the number of partitions to use for ``rows`` before a step that explodes each row into many.

    Adaptive query execution sizes partitions by their input, so it would run such a step with too few tasks.
    """
    spark = rows.sparkSession
    size = estimate_plan_bytes(rows)
    min_partitions = min(
        size // SMALLEST_EXPANSION_BYTES + 1, spark.sparkContext.defaultParallelism
    )
    return max(
        min_partitions, min(size // LARGEST_EXPANSION_BYTES, shuffle_partitions(spark))
    )


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def mark_hot_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Flag rows whose key exceeds ``hot_key_threshold`` in a ``HOT`` column, which is omitted if no key does.

    Unlike ``hot_keys``, this finds every hot key, because they are saved to a table rather than collected. Use it
    when all rows for a key must fit in memory.
    """
    hashed = rows.withColumn("_key_hash", F.xxhash64(*key))
    key_flags = hashed.groupBy("_key_hash").agg(
        (F.count("*") > hot_key_threshold(rows.sparkSession)).alias(HOT)
    )
    hot_table = save(key_flags.filter(HOT), keys=F.count("*"))
    if not hot_table.measured["keys"]:
        return rows
    return skew_join(hashed, hot_table.rows, "_key_hash", "left").select(
        *rows.columns, F.isnotnull(HOT).alias(HOT)
    )


def hot_keys(rows: DataFrame, key: Sequence[str]) -> HotKeys:
    """Find the values of ``key`` that have too many rows for one task.

    The number of keys returned is capped at the shuffle partition count, since any further key has no more rows
    than an average partition. This only affects how work is distributed, never the query result.
    """
    threshold = hot_key_threshold(rows.sparkSession)
    num_partitions = shuffle_partitions(rows.sparkSession)
    counts = rows.groupBy(F.xxhash64(*key)).count().filter(F.col("count") > threshold)
    top_keys = counts.orderBy(F.desc("count")).take(num_partitions)
    return {
        key_hash: min(ceil(count / threshold), num_partitions)
        for key_hash, count in top_keys
    }


def is_hot(key: Sequence[str], hot: HotKeys) -> Column:
    """Return a predicate that is true if the row's ``key`` is among those found by ``hot_keys``."""
    return F.xxhash64(*key).isin(list(hot))


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to a ``table`` with few rows per key.

    Spark broadcasts ``table`` if it is within the threshold. Otherwise, rows with hot keys are salted across
    partitions and only the matching rows of ``table`` are replicated. ``how`` must be ``inner`` or a left join type.

    Detecting hot keys evaluates ``rows`` an extra time. Pass ``hot`` if they are known, e.g. when keys are unique.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join cannot be salted")
    key = [on] if isinstance(on, str) else list(on)
    if will_be_broadcast(table):
        return rows.join(table, key, how)
    return salted_join(rows, table, key, how, hot)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run the salted sort-merge join used by ``skew_join``. Call it directly if neither side can be broadcast."""
    hot = hot_keys(rows, key) if hot is None else hot
    if not hot:
        return rows.join(table.hint("merge"), list(key), how)
    key_types = {field.name: field.dataType for field in rows.select(*key).schema}
    table = table.withColumns(
        {name: F.col(name).try_cast(key_types[name]) for name in key}
    )
    num_tasks = collection_literal(hot, "map<string, int>")[
        F.xxhash64(*key).cast("string")
    ]
    num_salts = F.when(is_hot(key, hot), num_tasks * SALTS_PER_TASK).otherwise(1)
    # Hashing the partition ID also spreads exact duplicates and, unlike a random salt, is stable across retries.
    salted = rows.withColumn(
        SALT,
        F.pmod(F.hash(*_hashable_columns(rows), F.spark_partition_id()), num_salts),
    )
    replicated = table.withColumn(SALT, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated.hint("merge"), [*key, SALT], how).drop(SALT)


def _hashable_columns(rows: DataFrame) -> list[str]:
    return [
        f"`{name.replace('`', '``')}`"
        for name, dtype in rows.dtypes
        if not re.search("map<|variant", dtype)
    ]
