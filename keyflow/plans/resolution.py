"""Jobs that resolve each priced depot-SKU key to its final replacement using the replacement rules."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import resolution, stored_resolution
from keyflow.operators.chains import (
    FINAL,
    OnCycle,
    attach_resolution,
    filter_changed_keys,
)
from keyflow.operators.edges import observed_edges
from keyflow.operators.graph import resolve_all_nodes
from keyflow.operators.keys import KEY, get_seed_keys
from keyflow.operators.relational import preview
from keyflow.operators.resolution import WildcardMode, resolve_flips
from keyflow.operators.rules import RULE_DATE
from keyflow.operators.skew import NO_HOT_KEYS
from keyflow.plans.inputs import load_prices_and_rules
from keyflow.sources.publish import Publication, write_table
from keyflow.sources.scratch import new_scratch_path, tidy
from keyflow.sources.tables import Source, load


@tidy
def flip_resolve_domain(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    wildcards: WildcardMode = "domain",
    max_depth: int | None = None,
    on_cycle: OnCycle = "close",
    budget: timedelta | None = None,
) -> DataFrame:
    """Run the main job: publish each priced key's final replacement and full chain as ``resolution``."""
    resolved = resolve_flips(
        *load_prices_and_rules(spark, source), wildcards, max_depth, on_cycle, budget
    )
    return write_table(resolved, output, "resolution")


@tidy
def flip_resolve_observed(
    spark: SparkSession, source: Source, *, max_depth: int | None = 10
) -> DataFrame:
    """Resolve chains over priced combinations, up to ``max_depth`` hops. Keys not in any rule stay unmapped."""
    prices, rules = load_prices_and_rules(spark, source)
    pairs = resolution.materialize_priced_pairs(prices)
    mapping = resolve_all_nodes(observed_edges(pairs, rules), max_depth)
    return attach_resolution(
        get_seed_keys(pairs), mapping, unmatched="null", hot=NO_HOT_KEYS
    )


@tidy
def flip_resolve_before_repeat(
    spark: SparkSession, source: Source, *, max_depth: int | None = 10
) -> DataFrame:
    """Resolve chains over priced combinations, ending cyclic chains just before the first repeated key."""
    return resolve_flips(
        *load_prices_and_rules(spark, source), "observed", max_depth, "before_repeat"
    )


@tidy
def flip_resolve_drop_cycles(
    spark: SparkSession, source: Source, *, max_depth: int | None = 10
) -> DataFrame:
    """Resolve chains over priced combinations, dropping those with a cycle detected within ``max_depth`` hops."""
    return resolve_flips(
        *load_prices_and_rules(spark, source), "observed", max_depth, "drop"
    )


@tidy
def flip_resolve_exact(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    catalog_name: str | None = "exact_flip_resolution",
    max_depth: int | None = 8,
) -> DataFrame:
    """Resolve each key's deepest replacement using non-wildcard rules, and publish the result to the catalog."""
    resolved = resolve_flips(
        *load_prices_and_rules(spark, source), "exact", max_depth, "before_repeat"
    )
    mapping = resolved.select(KEY, FINAL, "depth").toDF(
        "src", "final_depot_sku", "resolved_depth"
    )
    return write_table(mapping, output, "exact_resolution", catalog_name)


@tidy
def flip_resolve_time_budget(
    spark: SparkSession,
    source: Source,
    *,
    budget: timedelta | None = timedelta(minutes=45),
) -> DataFrame:
    """Resolve chains over priced combinations, flagging those still unfinished when the time budget expires."""
    return resolve_flips(
        *load_prices_and_rules(spark, source), "observed", time_budget=budget
    )


@tidy
def flip_resolve_resume(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    stop_after: int = 8,
) -> DataFrame:
    """Resume and complete the partial resolution saved at ``output``.

    If none exists, first create one with a run limited to ``stop_after`` hops.
    """
    location = output or new_scratch_path(spark)
    if "walks" not in Publication(spark, location):
        stored_resolution.begin_resolution(
            *load_prices_and_rules(spark, source), location, max_depth=stop_after
        )
    return stored_resolution.resume_resolution(spark, location)


@tidy
def flip_mapping_merge(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    new_from: date = date(2025, 7, 1),
) -> DataFrame:
    """Refresh the mapping stored at ``output`` from all rules and prices, and report the changes.

    If none exists, first bootstrap it from the rules and prices that are undated or dated before ``new_from``.
    """
    prices = load(spark, source, "price_data", "depot", "sku", "price_date")
    rules = load(spark, source, "flip_rules")

    def is_baseline(date_col: str) -> Column:
        return F.isnull(date_col) | (F.col(date_col) < new_from)

    location = output or new_scratch_path(spark)
    if "mapping" not in Publication(spark, location):
        stored_resolution.store_mapping(
            prices.filter(is_baseline("price_date")),
            rules.filter(is_baseline(RULE_DATE)),
            location,
        )
    return stored_resolution.refresh_mapping(prices, rules, location)


@tidy
def flip_changed_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the keys that resolve to a different key."""
    return filter_changed_keys(
        resolve_flips(*load_prices_and_rules(spark, source))
    ).select(KEY, FINAL, "history")


@tidy
def flip_product_lookup(
    spark: SparkSession, source: Source, *, pattern: str = "____0026%"
) -> DataFrame:
    """Return the chains for keys matching a positional LIKE pattern, such as one product at every depot."""
    return resolve_flips(
        *load_prices_and_rules(spark, source), start_pattern=pattern
    ).select(KEY, FINAL, "history")


@tidy
def flip_longest_chains(
    spark: SparkSession, source: Source, *, count: int = 100
) -> DataFrame:
    """Return the ``count`` longest chains, ranked by depth."""
    resolved = resolve_flips(*load_prices_and_rules(spark, source)).drop("stopped")
    return preview(resolved, count, [F.desc("depth"), KEY])


@tidy
def flip_chain_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Return every hop of every chain, with the date and specificity of the rule that produced it."""
    return resolution.chain_lineage(*load_prices_and_rules(spark, source))


@tidy
def flip_point_in_time(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each key's final replacement for every month it was priced in, using the rules as of that month."""
    prices = load(spark, source, "price_data", "depot", "sku", "price_date")
    return resolution.resolve_by_month(prices, load(spark, source, "flip_rules"))


@tidy
def flip_mode_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Return the keys whose final replacement differs between wildcard modes."""
    return resolution.compare_wildcard_modes(*load_prices_and_rules(spark, source))
