"""Validate replacement rules and expand their wildcards.

A rule has one *condition* and one *target* per key segment, and a date. A null condition is a wildcard; a
null target leaves the segment unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import and_, or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.layout import DEFAULT_LAYOUT, KeyLayout, Segment
from keyflow.functions.text import first_matching_label
from keyflow.operators.keys import (
    build_key_master,
    normalize_codes,
    get_segment_domains,
)
from keyflow.operators.matching import CONDITIONS, RuleIndex, wildcard_mask
from keyflow.operators.relational import top_k_per_key, count_occurrences, union_rows
from keyflow.operators.skew import (
    expansion_partitions,
    fits_broadcast,
    skew_join,
    estimate_text_bytes,
)
from keyflow.sources.scratch import materialize, save

RULE_DATE = "rule_update_date"
CODES_PER_CHUNK = 1000


def normalize_rules(rules: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Select the rule columns and trim the codes."""
    return normalize_codes(rules.select(*layout.codes, RULE_DATE), layout.codes)


def wildcard_count(layout: KeyLayout = DEFAULT_LAYOUT) -> Column:
    """Return the number of null conditions in each rule."""
    return F.bit_count(wildcard_mask(layout))


def fill_default_targets(
    rules: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Default each null target to the value of its condition. Wildcards must be expanded first."""
    return rules.withColumns(
        {s.target: F.coalesce(s.target, s.condition) for s in layout.segments}
    )


def check_rules(rules: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Return each distinct rule with its occurrence count, wildcard count and first validation problem, if any."""
    segments = layout.segments
    problem = first_matching_label(
        blank_code=F.array_contains(F.array(*layout.codes), ""),
        bad_width=reduce(
            or_,
            [
                F.length(code) != s.width
                for s in segments
                for code in (s.condition, s.target)
            ],
        ),
        no_condition=wildcard_count(layout) == len(segments),
        no_change=reduce(
            and_,
            [
                F.isnull(s.target) | F.equal_null(s.target, s.condition)
                for s in segments
            ],
        ),
        undated=F.isnull(RULE_DATE),
    )
    distinct = count_occurrences(normalize_rules(rules, layout))
    return distinct.withColumns(
        {"wildcards": wildcard_count(layout), "problem": problem}
    )


def select_candidate_rules(
    rules: DataFrame,
    layout: KeyLayout = DEFAULT_LAYOUT,
    group_cols: Sequence[str] = (),
    places: int = 1,
) -> DataFrame:
    """Return the normalized ``rules`` that can rank in the top ``places`` for some key, per ``group_cols`` group.

    Rules with the same conditions and target widths have the same order for every key they match: by date,
    then by target. Keeping only the top-ranked ones avoids matching every version of a frequently updated rule.
    """
    with_widths = rules.withColumn(
        "_widths", F.struct(*[F.length(name) for name in layout.targets])
    )
    key_cols = [*layout.conditions, "_widths", *group_cols]
    return top_k_per_key(
        with_widths, key_cols, [F.desc_nulls_last(RULE_DATE), *layout.targets], places
    ).drop("_widths")


def priced_combinations(
    prices: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the key master rows with no missing segments."""
    return build_key_master(prices.dropna(subset=["depot", "sku"]), layout)


def expand_wildcards(
    rules: DataFrame,
    prices: DataFrame,
    mode: Literal["domain", "observed"] = "domain",
    layout: KeyLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Expand each rule into one row per combination of wildcard values. The result may contain duplicates.

    ``domain`` fills each wildcard with every value of its segment, whether or not the combination is
    priced. ``observed`` uses only priced combinations and leaves unmatched rules unchanged.
    """
    distinct = normalize_rules(rules, layout).distinct()
    if mode == "observed":
        return _fill_from_combinations(distinct, prices, layout.segments, layout)
    if mode == "domain":
        return _fill_from_domains(distinct, prices, layout)
    raise ValueError(f"mode must be 'domain' or 'observed', not {mode!r}")


def fill_wildcard(
    rules: DataFrame,
    prices: DataFrame,
    condition: str,
    layout: KeyLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Expand the wildcard in one ``condition`` from the priced combinations and deduplicate the result."""
    if condition not in layout.conditions:
        raise ValueError(
            f"condition must be one of {layout.conditions}, not {condition!r}"
        )
    segment = layout.segments[layout.conditions.index(condition)]
    distinct = normalize_rules(rules, layout).distinct()
    return _fill_from_combinations(distinct, prices, [segment], layout).distinct()


def _fill_from_combinations(
    rules: DataFrame, prices: DataFrame, segments: Sequence[Segment], layout: KeyLayout
) -> DataFrame:
    has_wildcard = reduce(or_, [F.isnull(segment.condition) for segment in segments])
    index = RuleIndex(rules.filter(has_wildcard), layout)
    matches = index.match(priced_combinations(prices, layout))
    expanded = materialize(
        matches.withColumns({s.condition: F.col(s.column) for s in segments}).select(
            *rules.columns, CONDITIONS
        )
    )
    wildcard_rules = index.rules.withColumn(CONDITIONS, F.array(*layout.conditions))
    unmatched = skew_join(
        wildcard_rules, expanded.select(CONDITIONS).distinct(), CONDITIONS, "left_anti"
    )
    return union_rows(rules.filter(~has_wildcard), expanded, unmatched).select(
        *rules.columns
    )


def _fill_from_domains(
    rules: DataFrame, prices: DataFrame, layout: KeyLayout
) -> DataFrame:
    """Expand wildcards in chunks, starting with the largest domain.

    Rows are repartitioned between segments because one broad rule can expand to billions of rows.
    """
    sizes = {
        segment.name: F.count_if(F.col("segment") == segment.name)
        for segment in layout.segments
    }
    domains = save(
        get_segment_domains(prices, layout),
        _largest=F.max(estimate_text_bytes("code")),
        **sizes,
    )
    *larger_segments, smallest_segment = sorted(
        layout.segments, key=lambda segment: -domains.measured[segment.name]
    )

    def expand_segment(rows: DataFrame, segment: Segment) -> DataFrame:
        num_chunks = max(1, ceil(domains.measured[segment.name] / CODES_PER_CHUNK))
        codes = domains.rows.filter(F.col("segment") == segment.name).select(
            F.pmod(F.hash("code"), F.lit(num_chunks)).alias("_chunk"), "code"
        )
        chunk_ids = F.when(
            F.isnull(segment.condition), F.sequence(F.lit(0), F.lit(num_chunks - 1))
        )
        chunked = rows.withColumn("_chunk", F.explode_outer(chunk_ids))
        if fits_broadcast(
            rows.sparkSession,
            domains.measured[segment.name] * (domains.measured["_largest"] or 0),
        ):
            joined = chunked.join(F.broadcast(codes), "_chunk", "left")
        else:
            joined = skew_join(materialize(chunked), codes, "_chunk", "left")
        return (
            joined.withColumn(segment.condition, F.coalesce(segment.condition, "code"))
            .dropna(subset=[segment.condition])
            .select(*rows.columns)
        )

    for segment in larger_segments:
        rules = expand_segment(rules, segment)
        rules = rules.repartition(expansion_partitions(rules), *rules.columns)
    return expand_segment(rules, smallest_segment)
