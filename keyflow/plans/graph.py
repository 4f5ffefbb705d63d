"""Jobs that analyze the replacement graph. Wildcards expand to the combinations found in the price data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import graph
from keyflow.operators.chain_ends import find_cycles
from keyflow.operators.edges import (
    EDGE_COLUMNS,
    candidate_edges,
    apply_direct_replacement,
    observed_edges,
)
from keyflow.operators.families import find_families
from keyflow.operators.keys import KEY, get_seed_keys
from keyflow.operators.resolution import materialize_priced_pairs
from keyflow.operators.rules import RULE_DATE
from keyflow.operators.skew import NO_HOT_KEYS
from keyflow.plans.inputs import load_prices_and_rules
from keyflow.sources.publish import write_table
from keyflow.sources.scratch import materialize, tidy
from keyflow.sources.tables import Source


def _load_seeds_and_edges(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    prices, rules = load_prices_and_rules(spark, source)
    pairs = materialize_priced_pairs(prices)
    return get_seed_keys(pairs), observed_edges(pairs, rules)


@tidy
def flip_latest_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the effective replacement for each key, as defined by its latest rule."""
    return observed_edges(*load_prices_and_rules(spark, source)).select(*EDGE_COLUMNS)


@tidy
def flip_one_hop(spark: SparkSession, source: Source) -> DataFrame:
    """Return each priced key's direct replacement, or the key itself if it has none."""
    return apply_direct_replacement(
        *_load_seeds_and_edges(spark, source), KEY, NO_HOT_KEYS
    )


@tidy
def flip_adjacency(spark: SparkSession, source: Source) -> DataFrame:
    """Build each key's adjacency list of replacements from both current and superseded rules."""
    return graph.adjacency(candidate_edges(*load_prices_and_rules(spark, source)))


@tidy
def flip_node_universe(spark: SparkSession, source: Source) -> DataFrame:
    """Return every key in the replacement graph, with its in-degree and whether it is priced."""
    seeds, edges = _load_seeds_and_edges(spark, source)
    nodes = graph.node_universe(edges)
    return (
        nodes.join(seeds, F.col("node") == F.col(KEY), "left")
        .withColumn("priced", F.isnotnull(KEY))
        .drop(KEY)
    )


@tidy
def flip_resolve_all_nodes(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Resolve the chain of every key in the graph, priced or not, and publish ``node_mapping`` for later lookups."""
    mapping = graph.resolve_all_nodes(
        observed_edges(*load_prices_and_rules(spark, source))
    )
    return write_table(mapping, output, "node_mapping")


@tidy
def flip_reachable_keys(
    spark: SparkSession, source: Source, *, max_depth: int = 8
) -> DataFrame:
    """Return all keys reachable from each priced key within ``max_depth`` hops, with their distances."""
    return graph.reachable(*_load_seeds_and_edges(spark, source), max_depth)


@tidy
def flip_farthest_keys(
    spark: SparkSession, source: Source, *, max_depth: int = 8
) -> DataFrame:
    """Return the farthest key reachable from each priced key within ``max_depth`` hops, without revisiting a key."""
    return graph.deepest_node(flip_reachable_keys(spark, source, max_depth=max_depth))


@tidy
def flip_alternative_paths(
    spark: SparkSession, source: Source, *, max_depth: int = 10, max_paths: int = 50
) -> DataFrame:
    """Return the shortest possible chains from each key when superseded rules are included."""
    return graph.expand_paths(
        candidate_edges(*load_prices_and_rules(spark, source)), max_depth, max_paths
    )


@tidy
def flip_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the keys that belong to a replacement cycle, each with the date of its own rule."""
    edges = materialize(observed_edges(*load_prices_and_rules(spark, source)))
    return find_cycles(edges).join(
        edges.select(F.col("src").alias("node"), RULE_DATE), "node"
    )


@tidy
def flip_families(spark: SparkSession, source: Source) -> DataFrame:
    """Find key families: connected components over current and past rules, whose keys share a demand history."""
    return find_families(candidate_edges(*load_prices_and_rules(spark, source)))
