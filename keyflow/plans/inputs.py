"""Loaders for the input tables shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators.conform import GRID_POSITION, working_rows
from keyflow.operators.relation import GROUPS, USERS, Tables
from keyflow.sources.tables import Source, load


def load_price_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Load the depot and SKU of every price row."""
    return load(spark, source, "price_data", "depot", "sku")


def load_prices_and_rules(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Load the price keys and flip rules needed for a resolution."""
    return load_price_keys(spark, source), load(spark, source, "flip_rules")


def load_stored_tables(spark: SparkSession, source: Source) -> Tables:
    """Load the snapshots of the stored group and user tables."""
    return Tables(
        load(spark, source, "group_master", *GROUPS.columns),
        load(spark, source, "user_master", *USERS.columns),
    )


def load_edited_tables(spark: SparkSession, source: Source) -> Tables:
    """Load the group and user tables from their edited working copies."""
    return Tables(
        working_rows(
            load(spark, source, "group_edits", GRID_POSITION, *GROUPS.columns), GROUPS
        ),
        working_rows(
            load(spark, source, "user_edits", GRID_POSITION, *USERS.columns), USERS
        ),
    )
