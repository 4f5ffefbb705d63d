"""Jobs that map prices and planned demand to their final replacement keys."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators import demand
from keyflow.operators.forecast import OUTLIER_RATIO, forecast_demand
from keyflow.operators.resolution import final_keys
from keyflow.sources.publish import write_table
from keyflow.sources.scratch import tidy
from keyflow.sources.tables import Source, load


def _load_prices_and_resolver(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, demand.Resolver]:
    return load(spark, source, "price_data"), partial(
        final_keys, rules=load(spark, source, "flip_rules")
    )


@tidy
def price_rekey_to_final(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Add the final replacement key to every price row and publish the result as ``rekeyed_prices``."""
    return write_table(
        demand.rekey_prices(*_load_prices_and_resolver(spark, source)),
        output,
        "rekeyed_prices",
    )


@tidy
def demand_by_final_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly planned demand per final key, and the portion that comes from replaced keys."""
    return demand.monthly_demand(*_load_prices_and_resolver(spark, source))


@tidy
def depot_demand_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the keys, units and value that the rules transfer between depots."""
    return demand.depot_transfers(*_load_prices_and_resolver(spark, source))


@tidy
def flip_price_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Report the price difference for each replacement, including replacements that have no price."""
    return demand.price_gaps(*_load_prices_and_resolver(spark, source))


@tidy
def flip_depth_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count keys and price rows by chain length, to show what a hop limit would truncate."""
    return demand.depth_profile(*_load_prices_and_resolver(spark, source))


@tidy
def successor_demand_forecast(
    spark: SparkSession,
    source: Source,
    *,
    first_month: date = date(2025, 10, 1),
    months: int = 3,
    outlier_ratio: float = OUTLIER_RATIO,
) -> DataFrame:
    """Forecast seasonal demand per final key, based on its own demand and that of the keys it replaced."""
    return forecast_demand(
        demand_by_final_key(spark, source), first_month, months, outlier_ratio
    )
