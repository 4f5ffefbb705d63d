"""Match segment combinations to wildcard rules using equi-joins.

``condition IS NULL OR condition = segment`` has no join key, so Spark would compare every rule with every
combination. Instead each rule has a *mask*, one bit per null condition, and a combination is looked up
once for each mask in use, excluding the masked segments from the join key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from math import ceil, inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.layout import KeyLayout
from keyflow.functions.literals import collection_literal
from keyflow.operators.membership import MembershipFilter, estimate_filter_bytes
from keyflow.operators.skew import (
    SALTS_PER_TASK,
    fits_broadcast,
    shuffle_partitions,
    estimate_text_bytes,
)
from keyflow.sources.scratch import save

MASK = "_mask"
CONDITIONS = "_conditions"
# Each key is probed once per mask, so a default-sized Bloom filter yields about as many false positives as matches.
FILTER_BUDGET_FACTOR = 2


def compute_mask(conditions: Sequence[object | None]) -> int:
    """Return a bitmask with a bit set for each ``None`` in ``conditions``."""
    return sum(
        1 << bit for bit, condition in enumerate(conditions) if condition is None
    )


def wildcard_mask(layout: KeyLayout) -> Column:
    """Return an expression for each rule's wildcard bitmask."""
    return sum(
        F.isnull(name).cast("int") * (1 << bit)
        for bit, name in enumerate(layout.conditions)
    )


class RuleIndex:
    """An index of normalized rules, materialized once with size statistics and reused across matches.

    The masks with the fewest rules are broadcast, up to the broadcast limit; the rest use a shuffle join.
    This keeps the most skewed join keys out of the shuffle: rules for a whole depot or pack are rare, and every
    combination probes them through a handful of keys. If broadcasting is disabled, these masks are salted.

    Most probes match no rule, so a Bloom filter covers as many masks as fit in a second broadcast.
    Probes that it rejects are not looked up in the shuffle join.
    """

    def __init__(self, rules: DataFrame, layout: KeyLayout):
        size_bytes = F.sum(estimate_text_bytes(*layout.codes))
        widths = F.collect_set(
            F.struct(*[F.length(name) for name in layout.conditions])
        )
        checkpoint = save(rules, size=size_bytes, widths=widths)
        self.rules = checkpoint.rows
        self.size = checkpoint.measured["size"] or 0
        self.condition_widths = [
            tuple(widths) for widths in checkpoint.measured["widths"]
        ]
        self.masks = sorted({compute_mask(widths) for widths in self.condition_widths})
        key_parts = [
            F.when(F.getbit(MASK, F.lit(bit)) == 0, F.col(name))
            for bit, name in enumerate(layout.columns)
        ]
        # An array hashes the same as its elements, so hash them directly to avoid building arrays for rejected probes.
        self._pattern = F.array(*key_parts)
        self._pattern_hash = F.xxhash64(MASK, *key_parts)

        mask = wildcard_mask(layout)
        keyed_df = self.rules.withColumn(CONDITIONS, F.array(*layout.conditions))
        self._mask, self._keyed = mask, keyed_df
        self._broadcast: DataFrame | None = keyed_df
        self._shuffled: DataFrame | None = None
        self._filtered: dict[int, int] = {}
        if self.masks and not fits_broadcast(rules.sparkSession, self.size):
            salt_counts, self._filtered = _plan_shuffled_masks(
                self.rules.groupBy(mask).agg(size_bytes, F.count("*"))
            )
            self._salts = collection_literal(
                [
                    salt_counts.get(mask_value)
                    for mask_value in range(self.masks[-1] + 1)
                ],
                "array<int>",
            )
            self._broadcast = (
                keyed_df.filter(~mask.isin(list(salt_counts)))
                if len(salt_counts) < len(self.masks)
                else None
            )
            self._shuffled = keyed_df.select(
                *[
                    F.col(name).alias(_other_column_name(name))
                    for name in keyed_df.columns
                ],
                F.explode(F.sequence(F.lit(0), self._salts[mask] - 1)).alias("_salt"),
            )

    def match(self, combinations: DataFrame) -> DataFrame:
        """Join each row of the key master ``combinations`` to every matching rule."""
        return self._probe(
            combinations.withColumn(
                MASK, F.explode(collection_literal(self.masks, "array<int>"))
            )
        )

    def look_up(self, probes: DataFrame, size_bytes: float = inf) -> DataFrame:
        """Join each probe (a combination with a ``MASK``) to every matching rule with that mask.

        Intended for repeated lookups with ``probes`` that are cheap to read twice. If they can be broadcast, based on
        their known ``size_bytes`` or their size after Bloom filtering, the rules are scanned without a shuffle.
        """
        if self._shuffled is None:
            return self._probe(probes)
        spark = probes.sparkSession
        join_condition = self._pattern == F.col(CONDITIONS)
        if self._filtered and not fits_broadcast(spark, size_bytes):
            candidates_df = self._flag(probes).filter("_passes").drop("_passes")
            checkpoint = save(
                candidates_df, size=F.sum(estimate_text_bytes(*probes.columns))
            )
            probes = checkpoint.rows
            size_bytes = checkpoint.measured["size"]
        if fits_broadcast(spark, size_bytes):
            return self._keyed.join(F.broadcast(probes), join_condition)

        salt_count = self._salts[F.col(MASK)]
        joined_df = self._join_shuffled(
            probes.filter(salt_count.isNotNull()), probes.columns, salt_count, "inner"
        )
        matches_df = joined_df.select(
            *probes.columns,
            *[
                F.col(_other_column_name(name)).alias(name)
                for name in self._keyed.columns
            ],
        )
        if self._broadcast is None:
            return matches_df
        return matches_df.unionByName(
            probes.filter(salt_count.isNull()).join(
                F.broadcast(self._broadcast), join_condition
            )
        )

    def _probe(self, probes: DataFrame) -> DataFrame:
        """Return the same rows as ``look_up`` in a single pass over ``probes``."""
        rule_columns = self._keyed.columns
        if self._broadcast is None:
            joined_df = probes.withColumns(dict.fromkeys(rule_columns, F.lit(None)))
        else:
            joined_df = probes.join(
                F.broadcast(self._broadcast), self._pattern == F.col(CONDITIONS), "left"
            )
        if self._shuffled is None:
            return joined_df.filter(F.isnotnull(CONDITIONS))

        salt_count = self._salts[F.col(MASK)]
        if self._filtered:
            joined_df = self._flag(joined_df)
            salt_count = F.when(F.col("_passes"), salt_count)
        return (
            self._join_shuffled(
                joined_df.filter(salt_count.isNotNull() | F.isnotnull(CONDITIONS)),
                probes.columns,
                salt_count,
                "left",
            )
            .select(
                *probes.columns,
                *[
                    F.coalesce(name, _other_column_name(name)).alias(name)
                    for name in rule_columns
                ],
            )
            .filter(F.isnotnull(CONDITIONS))
        )

    def _join_shuffled(
        self,
        probes: DataFrame,
        salt_columns: Sequence[str],
        salt_count: Column,
        how: str,
    ) -> DataFrame:
        pattern = self._pattern
        row_hash = F.xxhash64(*salt_columns)
        # Probes already matched by the broadcast join pass through the shuffle keyed by row hash to avoid skew.
        join_key = F.when(
            salt_count.isNotNull(), F.xxhash64(pattern, F.pmod(row_hash, salt_count))
        ).otherwise(row_hash)
        rule_conditions = F.col(_other_column_name(CONDITIONS))
        join_conditions = [
            join_key == F.xxhash64(rule_conditions, F.col("_salt").cast("bigint")),
            pattern == rule_conditions,
        ]
        return probes.join(self._shuffled.hint("merge"), join_conditions, how)

    def _flag(self, probes: DataFrame) -> DataFrame:
        """Add ``_passes``, which is false only for probes that are guaranteed to match no rule."""
        flagged_df = self._filter.flag(probes, self._pattern_hash, "_passes")
        return flagged_df.withColumn(
            "_passes", F.col("_passes") | ~F.col(MASK).isin(list(self._filtered))
        )

    @cached_property
    def _filter(self) -> MembershipFilter:
        rules_df = self._keyed.filter(self._mask.isin(list(self._filtered)))
        capacity = sum(self._filtered.values())
        if fits_broadcast(
            rules_df.sparkSession,
            estimate_filter_bytes(capacity * FILTER_BUDGET_FACTOR),
        ):
            capacity *= FILTER_BUDGET_FACTOR
        return MembershipFilter(rules_df, F.xxhash64(self._mask, CONDITIONS), capacity)


def _other_column_name(column: str) -> str:
    return f"_other_{column}"


def _plan_shuffled_masks(
    mask_sizes: DataFrame,
) -> tuple[dict[int, int], dict[int, int]]:
    """Return the salt count for each mask left over after filling one broadcast with the smallest masks.

    The second return value holds the rule count for each mask that fits in the Bloom filter.
    """
    spark = mask_sizes.sparkSession
    salt_counts = {}
    filter_rule_counts = {}
    total_bytes = 0
    for mask, size_bytes, rule_count in sorted(
        mask_sizes.collect(), key=lambda row: row[1]
    ):
        total_bytes += size_bytes
        if not fits_broadcast(spark, total_bytes):
            # Regardless of the rule count, each wildcard multiplies the number of probes that share a join key.
            salt_counts[mask] = max(
                ceil(SALTS_PER_TASK * shuffle_partitions(spark) / rule_count),
                2 ** mask.bit_count(),
            )
        if fits_broadcast(
            spark, estimate_filter_bytes(sum(filter_rule_counts.values()) + rule_count)
        ):
            filter_rule_counts[mask] = rule_count
    return salt_counts, filter_rule_counts
