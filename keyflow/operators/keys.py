"""Build depot-SKU keys and their segments from any table with ``depot`` and ``sku`` columns."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.layout import DEFAULT_LAYOUT, KeyLayout
from keyflow.functions.text import first_matching_label
from keyflow.operators.relational import count_occurrences

KEY = "depot_sku"
SKETCH_BITS = 14


def split_key(
    df: DataFrame, column: str = "sku", layout: KeyLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Add one column per SKU segment. Short codes yield short or empty segments; extra characters are ignored."""
    segments, start = {}, 1
    for segment in layout.sku:
        segments[segment.column] = F.substring(column, start, segment.width)
        start += segment.width
    return df.withColumns(segments)


def normalize_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to trimmed strings. Nulls are preserved; blank values become ``''``, not null."""
    return df.withColumns(
        {name: F.trim(F.col(name).cast("string")) for name in columns}
    )


def compose_key(
    df: DataFrame,
    columns: Sequence[str] = ("depot", "sku"),
    output_column: str = KEY,
    nulls: Literal["propagate", "skip"] = "propagate",
) -> DataFrame:
    """Concatenate the trimmed ``columns`` into ``output_column``, either propagating or skipping nulls."""
    if nulls not in ("propagate", "skip"):
        raise ValueError(f"nulls must be 'propagate' or 'skip', not {nulls!r}")
    parts = [F.trim(name) for name in columns]
    return df.withColumn(
        output_column,
        F.concat(*parts) if nulls == "propagate" else F.concat_ws("", *parts),
    )


def build_keyed_rows(prices: DataFrame) -> DataFrame:
    """Drop rows with a null depot or SKU and add the composite key."""
    return compose_key(prices.dropna(subset=["depot", "sku"]))


def get_seed_keys(prices: DataFrame) -> DataFrame:
    """Return the distinct keys to resolve. Keys use the full SKU, so a suffixed SKU yields a separate key."""
    return build_keyed_rows(prices).select(KEY).distinct()


def filter_key_pattern(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Filter rows by a positional LIKE pattern on the key: ``____0026%`` matches product 0026 at any depot."""
    return df.filter(F.col(column).like(pattern))


def _segments(prices: DataFrame, layout: KeyLayout) -> DataFrame:
    segments_df = split_key(
        prices.select(F.col("depot").alias(layout.depot.column), "sku"), "sku", layout
    )
    return normalize_codes(segments_df.select(*layout.columns), layout.columns)


def build_key_master(
    prices: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the distinct segment combinations in ``prices``, including those with nulls."""
    return _segments(prices, layout).distinct()


def get_segment_domains(
    prices: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return ``(segment, code, price_rows)`` for every value a wildcard can match in each segment."""
    segment_columns = [
        F.col(segment.column).alias(segment.name) for segment in layout.segments
    ]
    codes_df = _segments(prices, layout).unpivot([], segment_columns, "segment", "code")
    return count_occurrences(codes_df.dropna(subset=["code"]), "price_rows")


def find_malformed_keys(
    prices: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the raw ``(depot, sku)`` pairs that violate the layout, each labeled with its first failed check."""
    depot, sku = F.col("depot"), F.col("sku")
    problem = first_matching_label(
        null_part=depot.isNull() | sku.isNull(),
        bad_depot=F.length(F.trim(depot)) != layout.depot.width,
        short_sku=F.length(F.trim(sku)) < layout.sku_width,
        long_sku=F.length(F.trim(sku)) > layout.sku_width,
        padded=(depot != F.trim(depot)) | (sku != F.trim(sku)),
    )
    malformed_df = prices.select(depot, sku, problem.alias("problem")).dropna(
        subset=["problem"]
    )
    return count_occurrences(malformed_df, "price_rows")


def count_key_collisions(prices: DataFrame) -> DataFrame:
    """Count the distinct ``(depot, sku)`` pairs per composite key, skipping null parts when building the key."""
    pairs_df = count_occurrences(
        normalize_codes(prices.select("depot", "sku"), ["depot", "sku"]), "price_rows"
    )
    return (
        compose_key(pairs_df, nulls="skip")
        .groupBy(KEY)
        .agg(
            F.sum("price_rows").alias("price_rows"),
            F.count("*").alias("pairs"),
            F.bool_or(F.col("depot").isNotNull() & F.col("sku").isNotNull()).alias(
                "complete"
            ),
        )
    )


def estimate_skus_per_depot(prices: DataFrame) -> DataFrame:
    """Estimate distinct SKUs per depot, by month and overall (period ``all``), with a standard error below 1%.

    A single scan builds a HyperLogLog sketch per depot and month; the overall estimate merges those sketches.
    """
    normalized_df = normalize_codes(prices, ["depot", "sku"]).dropna(
        subset=["depot", "sku"]
    )
    # Hash the SKU first, because HLL sketches ignore empty strings.
    monthly_df = normalized_df.groupBy(
        "depot", F.trunc("price_date", "month").alias("month")
    ).agg(
        F.count("*").alias("price_rows"),
        F.hll_sketch_agg(F.xxhash64("sku"), SKETCH_BITS).alias("sketch"),
    )
    periods = F.array_compact(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    return (
        monthly_df.withColumn("period", F.explode(periods))
        .groupBy("depot", "period")
        .agg(
            F.sum("price_rows").alias("price_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_skus"),
        )
    )
