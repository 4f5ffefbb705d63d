"""Compact the live rule table by archiving superseded rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.layout import DEFAULT_LAYOUT, KeyLayout
from keyflow.functions.literals import collection_literal
from keyflow.operators.matching import CONDITIONS, MASK, RuleIndex, wildcard_mask
from keyflow.operators.relational import dedupe, union_rows
from keyflow.operators.rules import RULE_DATE, normalize_rules, priced_combinations
from keyflow.operators.skew import skew_join
from keyflow.sources.publish import Publication
from keyflow.sources.scratch import materialize, scratch_scope

SUPERSEDED_ON = "superseded_on"


def find_superseded(
    prices: DataFrame, rules: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each distinct rule with ``superseded_on``: the earliest date of a newer covering rule, or null.

    A rule covers rules with the same conditions. It covers more specific rules only if they match a priced
    combination, since they could otherwise use a code outside its wildcard domains. Undated rules count as oldest.
    """
    distinct = materialize(normalize_rules(rules, layout).distinct())
    index = RuleIndex(dedupe(distinct, layout.conditions), layout)
    priced = index.match(priced_combinations(prices, layout)).select(
        CONDITIONS, F.lit(True).alias("_priced")
    )
    keyed_rules = distinct.withColumn(CONDITIONS, F.array(*layout.conditions))
    # Array size is bounded by the number of distinct dates, however many rule versions share the same conditions.
    dates = materialize(
        keyed_rules.groupBy(CONDITIONS).agg(F.collect_set(RULE_DATE).alias("_dates"))
    )

    rule_mask = wildcard_mask(layout)
    mask = F.col(MASK)
    masked_cols = [
        F.when(F.getbit(MASK, F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(layout.conditions)
    ]
    covering_patterns = (
        skew_join(keyed_rules, materialize(priced.distinct()), CONDITIONS, "left")
        .withColumn(MASK, F.explode(collection_literal(index.masks, "array<int>")))
        .filter(
            (mask == rule_mask)
            | (F.col("_priced") & (mask.bitwiseAND(rule_mask) == rule_mask))
        )
        .withColumn(CONDITIONS, F.array(*masked_cols))
    )
    later_dates = F.filter(
        "_dates", lambda day: F.isnull(RULE_DATE) | (day > F.col(RULE_DATE))
    )
    per_rule = skew_join(covering_patterns, dates, CONDITIONS, "left").groupBy(
        *distinct.columns
    )
    return per_rule.agg(F.min(F.array_min(later_dates)).alias(SUPERSEDED_ON))


@scratch_scope()
def compact_rules(
    prices: DataFrame,
    tables: Publication,
    live: str,
    archive: str,
    layout: KeyLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Move superseded rules from the ``live`` table to ``archive`` and return the resulting contents of both.

    Both tables are updated in one commit, so an interruption cannot lose rules. Archived rules are re-evaluated and
    restored if the prices that made them superseded are gone. The write is skipped if no rule moves and the file
    format is unchanged.
    """
    if live == archive:
        raise ValueError(f"The live table and the archive cannot both be '{live}'")

    def read_all_rules() -> DataFrame:
        live_rules = tables.read(live).select(
            *layout.codes, RULE_DATE, F.lit(None).cast("date").alias(SUPERSEDED_ON)
        )
        return (
            union_rows(live_rules, tables.read(archive))
            if archive in tables
            else live_rules
        )

    evaluated = materialize(find_superseded(prices, read_all_rules(), layout))
    is_live = F.isnull(SUPERSEDED_ON)
    is_storage_current = (
        archive in tables and tables.format_of(live) == tables.file_format
    )
    if not (is_storage_current and read_all_rules().exceptAll(evaluated).isEmpty()):
        tables.commit(
            {
                live: evaluated.filter(is_live).drop(SUPERSEDED_ON),
                archive: evaluated.filter(~is_live),
            }
        )
    action = F.when(is_live, "kept").otherwise("archived").alias("action")
    return read_all_rules().select(*layout.codes, RULE_DATE, action, SUPERSEDED_ON)
