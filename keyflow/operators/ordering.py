"""Row numbering and running aggregates that never send a whole table or hot key to a single task.

Rows are range-partitioned on the sort order into *slices* of roughly equal size. Each slice is processed
independently, and one summary row per slice provides the carry-over for subsequent slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from keyflow.functions.literals import collection_literal
from keyflow.operators.skew import HotKeys, hot_keys, is_hot
from keyflow.sources.scratch import materialize

SLICE = "_slice"


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum of ``value`` through the current row, or 0 if there are no non-null values."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(self.value).over(window.rowsBetween(Window.unboundedPreceding, 0)),
            F.lit(0),
        )

    def of_slice(self, order_cols: Sequence[str]) -> Column:
        return F.sum(self.value)

    def of_slices(self, summary_col: str) -> Column:
        return F.sum(summary_col)

    def combine(self, earlier: Column, current: Column) -> Column:
        return F.coalesce(earlier, F.lit(0)) + current


@dataclass(frozen=True)
class LastNonNull:
    """Last non-null ``value`` through the current row. Set ``before`` to exclude the current row."""

    value: Column
    before: bool = False

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1 if self.before else 0)
        return F.last(self.value, ignorenulls=True).over(frame)

    def of_slice(self, order_cols: Sequence[str]) -> Column:
        return F.max_by(
            self.value, F.when(self.value.isNotNull(), F.struct(*order_cols))
        )

    def of_slices(self, summary_col: str) -> Column:
        return F.last(summary_col, ignorenulls=True)

    def combine(self, earlier: Column, current: Column) -> Column:
        return F.coalesce(current, earlier)


RunningValues = Mapping[str, RunningSum | LastNonNull]


def assign_range_slices(
    df: DataFrame, order_by: Sequence[Column | str], num_slices: int | None = None
) -> DataFrame:
    """Add a ``SLICE`` ID that increases with ``order_by``. Materialized because range boundaries vary by run."""
    partitioned_df = (
        df.repartitionByRange(num_slices, *order_by)
        if num_slices
        else df.repartitionByRange(*order_by)
    )
    return materialize(partitioned_df.withColumn(SLICE, F.spark_partition_id()))


def compute_running_in_slices(
    sliced_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    aggregates: RunningValues,
) -> DataFrame:
    """Compute running aggregates for hot-key rows sliced by ``(*key_cols, *order_cols)``.

    At most one key per slice starts in an earlier slice, so the carry-over is small enough to broadcast.
    """
    carry_cols = {name: f"_earlier_{name}" for name in aggregates}
    summary_df = sliced_df.groupBy(*key_cols, SLICE).agg(
        *[
            agg.of_slice(order_cols).alias(carry_cols[name])
            for name, agg in aggregates.items()
        ]
    )
    prior_slices = (
        Window.partitionBy(*key_cols)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = summary_df.select(
        F.when(F.count("*").over(prior_slices) > 0, F.struct(*key_cols, SLICE)).alias(
            "_part"
        ),
        *[
            agg.of_slices(carry_cols[name]).over(prior_slices).alias(carry_cols[name])
            for name, agg in aggregates.items()
        ],
    ).dropna(subset=["_part"])
    slice_window = Window.partitionBy(*key_cols, SLICE).orderBy(*order_cols)
    return (
        sliced_df.withColumns(
            {name: agg.over(slice_window) for name, agg in aggregates.items()}
        )
        .withColumn("_part", F.struct(*key_cols, SLICE))
        .join(F.broadcast(carry_df), "_part", "left")
        .withColumns(
            {
                name: agg.combine(F.col(carry_cols[name]), F.col(name))
                for name, agg in aggregates.items()
            }
        )
        .drop("_part", *carry_cols.values())
    )


def running(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    aggregates: RunningValues,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add running ``aggregates`` per key, ordered by ``order_cols`` ascending with nulls first.

    Regular keys use a single window; hot keys are sliced. Pass ``hot`` to reuse an existing ``hot_keys`` result.
    """
    hot = hot_keys(df, key_cols) if hot is None else hot
    return compute_running_with_skew(
        df, key_cols, order_cols, aggregates, is_hot(key_cols, hot) if hot else None
    )


def compute_running_with_skew(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    aggregates: RunningValues,
    is_hot_key: Column | None,
) -> DataFrame:
    """Compute running aggregates given a predicate for hot-key rows, or ``None`` if there are no hot keys."""
    window = Window.partitionBy(*key_cols).orderBy(*order_cols)
    window_exprs = {name: agg.over(window) for name, agg in aggregates.items()}
    if is_hot_key is None:
        return df.withColumns(window_exprs)
    sliced_df = assign_range_slices(df.filter(is_hot_key), [*key_cols, *order_cols])
    regular_df = df.filter(~is_hot_key).withColumns(window_exprs)
    return regular_df.unionByName(
        compute_running_in_slices(sliced_df, key_cols, order_cols, aggregates).drop(
            SLICE
        )
    )


def with_row_id(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_col: str = "row_id",
    start: int = 0,
) -> DataFrame:
    """Assign consecutive row IDs beginning at ``start``. Tied rows get adjacent IDs."""
    # Breaking ties by input partition lets a large group of duplicates span several slices.
    sort_cols = [*order_by, "_origin"]
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(*sort_cols)
    sliced_df = materialize(
        partitioned_df.sortWithinPartitions(*sort_cols).withColumns(
            {SLICE: F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
        )
    )
    offsets, next_id = [], start
    for slice_id, min_id, row_count in sorted(
        sliced_df.groupBy(SLICE).agg(F.min("_place"), F.count("*")).collect()
    ):
        offsets += [0] * (slice_id - len(offsets)) + [next_id - min_id]
        next_id += row_count
    offset = collection_literal(offsets, "array<bigint>")[F.col(SLICE)]
    return sliced_df.select((F.col("_place") + offset).alias(id_col), *df.columns)


def append_with_ids(
    target_df: DataFrame,
    new_df: DataFrame,
    order_by: Sequence[Column | str],
    id_col: str = "row_id",
) -> DataFrame:
    """Append ``new_df`` to ``target_df``, with IDs starting after the target's maximum, or at 0 if it is empty."""
    max_id = target_df.agg(F.max(id_col)).first()[0]
    numbered_df = with_row_id(
        new_df, order_by, id_col, start=0 if max_id is None else max_id + 1
    )
    return target_df.unionByName(numbered_df.select(*target_df.columns))
