"""Convert rules into ``src -> dst`` edges between depot-SKU keys.

Every rule that matches a key produces a *candidate* edge. The latest candidate is the effective edge, so a newer
wildcard rule takes precedence over an older exact rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.layout import DEFAULT_LAYOUT, KeyLayout
from keyflow.operators.matching import RuleIndex
from keyflow.operators.relational import latest_per_key
from keyflow.operators.rules import (
    RULE_DATE,
    select_candidate_rules,
    normalize_rules,
    priced_combinations,
    wildcard_count,
)
from keyflow.operators.skew import HotKeys, skew_join

EDGE_COLUMNS = ("src", "dst", RULE_DATE)


def edge_columns(segment_cols: Sequence[str], layout: KeyLayout) -> list[Column]:
    """Build the candidate edge columns for a row holding a rule and a matching combination in ``segment_cols``."""
    targets = [
        F.coalesce(target, segment)
        for target, segment in zip(layout.targets, segment_cols)
    ]
    return [
        F.concat(*segment_cols).alias("src"),
        F.concat(*targets).alias("dst"),
        F.col(RULE_DATE),
        wildcard_count(layout).alias("wildcards"),
    ]


def exact_candidates(
    rules: DataFrame, layout: KeyLayout, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return an edge for each normalized rule without wildcards, whether or not its key has prices."""
    return rules.dropna(subset=layout.conditions).select(
        *edge_columns(layout.conditions, layout), *extra_cols
    )


def apply_rules(
    combinations: DataFrame,
    rules: DataFrame,
    layout: KeyLayout = DEFAULT_LAYOUT,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the candidate edges of normalized ``rules``, including the rule columns in ``extra_cols``.

    Wildcards are matched against the key master table ``combinations``.
    """
    matches = RuleIndex(rules.filter(wildcard_count(layout) > 0), layout).match(
        combinations
    )
    wildcard_edges = matches.select(*edge_columns(layout.columns, layout), *extra_cols)
    return exact_candidates(rules, layout, extra_cols).unionByName(wildcard_edges)


def candidate_edges(
    prices: DataFrame, rules: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return all candidate edges, including superseded ones, matching wildcards against the priced combinations."""
    return apply_rules(
        priced_combinations(prices, layout),
        normalize_rules(rules, layout).distinct(),
        layout,
    )


def latest_edges(candidates: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Return the latest candidate per ``src``. Null dates rank last; ties go to the smallest ``dst``."""
    tie_break_cols = [
        name for name in ("dst", "wildcards") if name in candidates.columns
    ]
    return latest_per_key(candidates, [*scope_cols, "src"], RULE_DATE, tie_break_cols)


def observed_edges(
    prices: DataFrame, rules: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the effective edges, matching wildcards against the priced combinations."""
    candidate_rules = select_candidate_rules(normalize_rules(rules, layout), layout)
    return latest_edges(
        apply_rules(priced_combinations(prices, layout), candidate_rules, layout)
    )


def exact_edges(rules: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Return the effective edges, ignoring rules with wildcards."""
    return latest_edges(exact_candidates(normalize_rules(rules, layout), layout))


def apply_direct_replacement(
    df: DataFrame, edges: DataFrame, key: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``<key>_flip`` (the direct replacement, defaulting to the key itself) and ``has_rule``."""
    replacements = edges.select(F.col("src").alias(key), F.col("dst").alias("_dst"))
    return (
        skew_join(df, replacements, key, "left", hot_keys)
        .withColumns(
            {f"{key}_flip": F.coalesce("_dst", key), "has_rule": F.isnotnull("_dst")}
        )
        .drop("_dst")
    )
