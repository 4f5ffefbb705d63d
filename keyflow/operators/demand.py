"""Price and planned demand reports based on resolved keys.

The reports scan the prices once and pre-aggregate by depot and SKU, so a hot key is a single row downstream.
They pass that summary to ``resolve``, which returns a resolution of its keys, for example using ``final_keys``.
Keys missing from the resolution resolve to themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.layout import DEFAULT_LAYOUT, KeyLayout
from keyflow.operators.chains import FINAL, attach_resolution, filter_changed_keys
from keyflow.operators.keys import KEY, compose_key, build_keyed_rows
from keyflow.operators.skew import NO_HOT_KEYS, skew_join
from keyflow.sources.scratch import materialize

Resolver = Callable[[DataFrame], DataFrame]


def _total_quantity() -> Column:
    return F.sum(F.coalesce("planned_qty", F.lit(0)))


def _summarize(
    prices: DataFrame, *group_cols: Column, **agg_exprs: Column
) -> DataFrame:
    """Aggregate by depot and SKU. Rows with a null code are kept, as wildcards still use their other codes."""
    return materialize(
        prices.groupBy("depot", "sku", *group_cols).agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
    )


def _resolve_summary(summary: DataFrame, resolve: Resolver) -> DataFrame:
    return attach_resolution(
        build_keyed_rows(summary), resolve(summary), hot=NO_HOT_KEYS
    )


def rekey_prices(prices: DataFrame, resolve: Resolver) -> DataFrame:
    """Add the final key and chain depth to each price row. Both are null for rows without a key."""
    resolution = resolve(materialize(prices.select("depot", "sku").distinct())).select(
        KEY, FINAL, "depth"
    )
    return attach_resolution(compose_key(prices), materialize(resolution)).select(
        *prices.columns, FINAL, "depth"
    )


def monthly_demand(prices: DataFrame, resolve: Resolver) -> DataFrame:
    """Return the total planned quantity per final key and month, and the part inherited from replaced keys."""
    month = F.trunc("price_date", "month").alias("month_start")
    return (
        _resolve_summary(
            _summarize(prices, month, price_rows=F.count("*"), qty=_total_quantity()),
            resolve,
        )
        .dropna(subset=["month_start"])
        .groupBy(FINAL, "month_start")
        .agg(
            F.sum("price_rows").alias("price_rows"),
            F.sum("qty").alias("total_qty"),
            F.sum(F.when(F.col(KEY) != F.col(FINAL), F.col("qty")).otherwise(0)).alias(
                "inherited_qty"
            ),
        )
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Combine partial ``demand_totals`` into one row per final key."""
    return totals.groupBy(FINAL).agg(
        F.sum("price_rows").alias("price_rows"),
        F.sum("total_qty").alias("total_qty"),
        F.max("last_price_date").alias("last_price_date"),
    )


def increment_totals(new_totals: DataFrame, stored_totals: DataFrame) -> DataFrame:
    """Add ``stored_totals`` to the final keys present in ``new_totals``. Both inputs have one row per key."""
    previous_df = stored_totals.select(
        FINAL, F.struct(*stored_totals.drop(FINAL).columns).alias("_before")
    )
    previous = F.col("_before")
    return new_totals.join(previous_df, FINAL, "left").select(
        FINAL,
        *[
            (F.col(name) + F.coalesce(previous[name], F.lit(0))).alias(name)
            for name in ("price_rows", "total_qty")
        ],
        F.greatest("last_price_date", previous["last_price_date"]).alias(
            "last_price_date"
        ),
    )


def demand_totals(prices: DataFrame, resolution: DataFrame) -> DataFrame:
    """Return row count, planned quantity and latest price date per final key. Unresolved keys map to themselves."""
    totals_by_key = (
        build_keyed_rows(prices)
        .groupBy(KEY)
        .agg(
            F.count("*").alias("price_rows"),
            _total_quantity().alias("total_qty"),
            F.max("price_date").alias("last_price_date"),
        )
    )
    resolved_totals = totals_by_key.join(resolution.select(KEY, FINAL), KEY, "left")
    return merge_totals(resolved_totals.withColumn(FINAL, F.coalesce(FINAL, KEY)))


def depot_transfers(
    prices: DataFrame, resolve: Resolver, layout: KeyLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the key count, quantity and value transferred between each pair of different depots."""
    total_value = F.sum(
        F.coalesce(F.col("planned_qty") * F.col("unit_price"), F.lit(0))
    )
    from_depot, to_depot = (
        F.substring(key, 1, layout.depot.width) for key in (KEY, FINAL)
    )
    return (
        _resolve_summary(
            _summarize(prices, qty=_total_quantity(), value=total_value), resolve
        )
        .filter(from_depot != to_depot)
        .groupBy(from_depot.alias("from_depot"), to_depot.alias("to_depot"))
        .agg(
            F.count_distinct(KEY).alias("moved_keys"),
            F.sum("qty").alias("moved_qty"),
            F.sum("value").cast("decimal(38,2)").alias("moved_value"),
        )
    )


def price_gaps(prices: DataFrame, resolve: Resolver) -> DataFrame:
    """Compare the latest price of each replaced key and its final key. Ties on date use the highest price."""
    dated_price = F.when(
        F.isnotnull("unit_price"), F.struct("price_date", "unit_price")
    )
    summary = _summarize(prices, latest=F.max(dated_price))
    latest_prices = materialize(
        build_keyed_rows(summary)
        .groupBy(KEY)
        .agg(F.max("latest")["unit_price"].alias("old_price"))
    )
    target_prices = latest_prices.select(
        F.col(KEY).alias(FINAL),
        F.col("old_price").alias("new_price"),
        F.lit(True).alias("target_listed"),
    )
    replaced_prices = materialize(
        filter_changed_keys(resolve(summary))
        .select(KEY, FINAL)
        .join(latest_prices, KEY)
    )
    return skew_join(replaced_prices, target_prices, FINAL, "left").select(
        KEY,
        FINAL,
        "old_price",
        "new_price",
        (F.col("new_price") - F.col("old_price")).alias("price_gap"),
        F.isnotnull("target_listed").alias("target_listed"),
    )


def depth_profile(prices: DataFrame, resolve: Resolver) -> DataFrame:
    """Count keys and price rows by resolution status and chain depth."""
    return (
        _resolve_summary(_summarize(prices, price_rows=F.count("*")), resolve)
        .groupBy("status", "depth", FINAL, KEY)
        .agg(F.sum("price_rows").alias("price_rows"))
        .groupBy("status", "depth")
        .agg(
            F.count("*").alias("start_keys"),
            F.count_if(F.col(KEY) != F.col(FINAL)).alias("changed_keys"),
            F.count_distinct(FINAL).alias("final_keys"),
            F.sum("price_rows").alias("price_rows"),
        )
    )
