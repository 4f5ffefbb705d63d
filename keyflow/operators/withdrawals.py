"""Impact analysis of withdrawing each rule individually, computed for all rules at once.

When its effective rule is withdrawn, a key falls back to its next-best rule, if any. If that changes its edge, the
key is a *fork* of the withdrawn rule. A chain is unchanged up to the first fork of that rule, then follows the
fork's *fallback path*. A fallback path in turn follows the original chains from one fork of the rule to the next.

Each key is a fork of at most one rule, so all fallback paths form a single graph no larger than the original, which
is traversed with the same pointer doubling. This avoids running a separate resolution per rule.

Each hop out of a fork is marked with the fork's rule, so a chain's forks can be identified without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions import paths
from keyflow.functions.layout import DEFAULT_LAYOUT, KeyLayout
from keyflow.operators.chains import MARKS, extend_walks, start_walks
from keyflow.operators.domain_edges import explore
from keyflow.operators.keys import KEY, build_keyed_rows, get_segment_domains
from keyflow.operators.membership import prefilter_by_keys
from keyflow.operators.rules import normalize_rules
from keyflow.operators.skew import skew_join, estimate_text_bytes
from keyflow.sources.scratch import materialize, save

IMPACT_COLUMNS = ("changed_keys", "changed_qty", "uncycled_keys", "newly_cycled_keys")


def withdrawal_impact(
    prices: DataFrame, rules: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each distinct rule with the impact of withdrawing only that rule, using domain wildcards.

    ``changed_keys`` counts the priced keys whose final key would change, and ``changed_qty`` sums their planned units.
    ``uncycled_keys`` and ``newly_cycled_keys`` count the priced keys whose chains would stop or start being circular.
    """
    pairs = materialize(
        prices.groupBy("depot", "sku").agg(F.sum("planned_qty").alias("qty"))
    )
    rules = materialize(
        normalize_rules(rules, layout)
        .distinct()
        .withColumn("rule", F.monotonically_increasing_id())
    )
    demand = (
        build_keyed_rows(pairs)
        .groupBy(F.col(KEY).alias("src"))
        .agg(F.sum("qty").alias("qty"))
    )
    domains = get_segment_domains(pairs, layout)
    edges = explore(
        domains,
        rules,
        build_keyed_rows(pairs),
        keep=["rule"],
        layout=layout,
        with_fallbacks=True,
    ).edges

    is_fork = ~F.equal_null("dst", "fallback")
    chains = extend_walks(start_walks(edges, mark=F.when(is_fork, F.col("rule")))).drop(
        "tip"
    )
    forks = edges.filter(is_fork).select(F.col("src").alias("fork"), "rule", "fallback")
    comparison = _compare_final_keys(
        chains, demand, extend_walks(_build_fallback_paths(forks, chains))
    )

    final_changed = F.col("final") != F.col("old_final")
    was_circular = F.col("was_circular")
    is_circular = F.col("circular")
    totals = comparison.groupBy("rule").agg(
        F.sum(F.when(final_changed, F.col("keys"))),
        F.sum(F.when(final_changed, F.col("qty"))),
        F.sum(F.when(was_circular & ~is_circular, F.col("keys"))),
        F.sum(F.when(is_circular & ~was_circular, F.col("keys"))),
    )
    return (
        rules.join(totals.toDF("rule", *IMPACT_COLUMNS), "rule", "left")
        .fillna(0, IMPACT_COLUMNS)
        .drop("rule")
    )


def _find_first_forks(chains: DataFrame) -> DataFrame:
    """Return the first ``fork`` per chain and ``rule``, with the chain's current final key and cycle flag."""
    with_end_state = chains.withColumns(
        {
            "old_final": paths.last_key("path"),
            "was_circular": paths.ends_in_cycle("path"),
        }
    )
    hops = with_end_state.select("*", F.posexplode(MARKS).alias("place", "rule"))
    first_fork_hops = hops.filter(
        F.array_position(MARKS, F.col("rule")) == F.col("place") + 1
    )
    return first_fork_hops.withColumn("fork", F.get("path", "place"))


def _build_fallback_paths(forks: DataFrame, chains: DataFrame) -> DataFrame:
    """Build a walk from each fork along its fallback's chain, with the same rule's next fork as its ``tip``."""
    with_fallback = forks.dropna(subset=["fallback"])
    key_count, size_bytes = with_fallback.agg(
        F.count("*"), F.sum(estimate_text_bytes("fallback"))
    ).first()
    fallback_chains = prefilter_by_keys(
        chains.withColumnRenamed("src", "fallback"),
        with_fallback.select("fallback"),
        key_count,
        size_bytes,
    )
    next_fork_pos = F.nullif(F.array_position(MARKS, F.col("rule")), F.lit(0)).cast(
        "int"
    )
    subpath = F.coalesce(F.slice("path", 1, next_fork_pos), "path", F.array("fallback"))
    walks = skew_join(with_fallback, fallback_chains, "fallback", "left").select(
        F.col("fork").alias("src"),
        F.concat(F.array("fork"), subpath).alias("path"),
        F.element_at("path", next_fork_pos).alias("tip"),
    )
    return walks.union(
        forks.filter(F.isnull("fallback")).select("fork", F.array("fork"), F.lit(None))
    )


def _compare_final_keys(
    chains: DataFrame, demand: DataFrame, fallback_paths: DataFrame
) -> DataFrame:
    """Count priced ``keys`` and their ``qty`` by the ``final`` key and ``circular`` flag after a rule's withdrawal.

    A chain ends where its fallback path ends, unless that path returns to its own fork. The chain may then have
    entered the new cycle before the fork, so paths are compared in this case only. All other chains are
    pre-aggregated by fork.
    """
    fallback_ends = fallback_paths.select(
        F.col("src").alias("fork"),
        paths.last_key("path").alias("final"),
        paths.ends_in_cycle("path").alias("circular"),
        F.when(
            paths.ends_in_cycle("path") & (paths.last_key("path") == F.col("src")),
            F.col("path"),
        ).alias("cycle"),
    )
    by_fork = _find_first_forks(chains.join(demand, "src")).groupBy(
        "fork", "rule", "old_final", "was_circular"
    )
    fork_totals = by_fork.agg(F.count("*").alias("keys"), F.sum("qty").alias("qty"))
    aggregated = fork_totals.join(
        fallback_ends.filter(F.isnull("cycle")).drop("cycle"), "fork"
    )

    cycles = save(
        fallback_ends.dropna(subset=["cycle"]),
        count=F.count("*"),
        size=F.sum(estimate_text_bytes("fork")),
    )
    cyclic_chains = skew_join(
        prefilter_by_keys(
            _find_first_forks(chains), cycles.rows.select("fork"), **cycles.measured
        ),
        cycles.rows,
        "fork",
    )
    cycle_entries = cyclic_chains.withColumns(
        {"final": F.array_intersect("path", "cycle")[0], "keys": F.lit(1)}
    )
    return aggregated.unionByName(
        cycle_entries.join(demand, "src").select(*aggregated.columns)
    )
