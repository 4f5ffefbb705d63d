"""General-purpose DataFrame operators. Those that select rows per key reduce each partition before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def union_rows(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_k_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
    salt_buckets: int | None = None,
) -> DataFrame:
    """Return the first ``k`` rows per key, ranked by ``order_by``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the limit to each
    partition before the shuffle. For a larger ``k``, ``salt_buckets`` adds a salted first stage to split hot keys.
    """
    if salt_buckets:
        salted_df = df.withColumn(
            "_salt", F.pmod(F.hash(*df.columns), F.lit(salt_buckets))
        )
        df = top_k_per_key(salted_df, [*key_cols, "_salt"], order_by, k).drop("_salt")
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= k).drop("_place")
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_col: str, tie_break: SortOrder = ()
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key (nulls last), breaking ties by ``tie_break``."""
    return top_k_per_key(df, key_cols, [F.desc_nulls_last(version_col), *tie_break], 1)


def dedupe(
    df: DataFrame,
    subset: Sequence[str] | None = None,
    order_by: SortOrder | None = None,
) -> DataFrame:
    """Deduplicate rows. With ``subset``, keep the first row per key by ``order_by`` (default: all columns)."""
    return (
        df.distinct()
        if subset is None
        else top_k_per_key(df, subset, order_by or df.columns, 1)
    )


def sort_rows(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort by ``order_by``, breaking ties on the remaining columns for a deterministic order."""
    return df.orderBy(*order_by, *df.columns)


def preview(df: DataFrame, n: int = 100, order_by: SortOrder = ()) -> DataFrame:
    """Return the first ``n`` rows, numbered from 1 in ``place``. Only these rows are moved to a single partition."""
    row_number = F.row_number().over(Window.orderBy(*order_by, *df.columns))
    return (
        sort_rows(df, order_by).limit(n).select(row_number.alias("place"), *df.columns)
    )


def distinct_values(df: DataFrame, column: str, ordered: bool = True) -> DataFrame:
    """Return the distinct non-null values of ``column`` as strings, sorted by code point by default."""
    values_df = df.select(F.col(column).cast("string")).dropna().distinct()
    return values_df.orderBy(column) if ordered else values_df


def count_occurrences(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_col))
