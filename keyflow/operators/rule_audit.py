"""Audit replacement rules for conflicts, effectiveness and cycles."""

from __future__ import annotations

from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.layout import DEFAULT_LAYOUT, KeyLayout
from keyflow.functions.text import first_matching_label
from keyflow.operators.chain_ends import find_cycle_edges
from keyflow.operators.domain_edges import UNDATED_AGE, explore
from keyflow.operators.edges import (
    EDGE_COLUMNS,
    apply_rules,
    edge_columns,
    exact_candidates,
    latest_edges,
)
from keyflow.operators.families import LAST_LINKS, find_families
from keyflow.operators.keys import KEY, build_keyed_rows, get_segment_domains
from keyflow.operators.matching import RuleIndex
from keyflow.operators.membership import estimate_filter_bytes, prefilter_by_keys
from keyflow.operators.relational import top_k_per_key, count_occurrences, union_rows
from keyflow.operators.resolution import materialize_priced_pairs
from keyflow.operators.rules import (
    RULE_DATE,
    select_candidate_rules,
    normalize_rules,
    priced_combinations,
)
from keyflow.operators.skew import (
    NO_HOT_KEYS,
    fits_broadcast,
    hot_key_threshold,
    hot_keys,
    shuffle_partitions,
    skew_join,
    estimate_text_bytes,
    will_be_broadcast,
)
from keyflow.sources.scratch import (
    MaterializedResult,
    materialize,
    read_scratch_tables,
    save,
)

# Stop pruning dangling edges once a pass retains more than this fraction of the edges.
PRUNING_STOP_RATIO = 0.8


def find_tie_conflicts(candidates: DataFrame) -> DataFrame:
    """Return the keys whose latest ``candidates`` conflict, with the winning and runner-up targets."""
    distinct = materialize(candidates.select(*EDGE_COLUMNS).distinct())
    winners = latest_edges(distinct).toDF("src", "chosen_dst", "_newest")
    conflicts = skew_join(distinct, winners, "src").filter(
        F.equal_null(RULE_DATE, "_newest") & (F.col("dst") != F.col("chosen_dst"))
    )
    return (
        conflicts.groupBy("src", RULE_DATE, "chosen_dst")
        .agg(
            (F.count("*") + 1).cast("int").alias("targets"),
            F.min("dst").alias("runner_up_dst"),
        )
        .select("src", RULE_DATE, "targets", "chosen_dst", "runner_up_dst")
    )


def compute_rule_effects(
    prices: DataFrame, rules: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Count the priced combinations each distinct rule ``matched`` and ``won``, and assign a verdict.

    Only candidate rules are matched. Any other rule has no wins and inherits the match count of the candidates
    with the same conditions.
    """
    normalized = normalize_rules(rules, layout).withColumn("_rule", F.struct("*"))
    index = RuleIndex(select_candidate_rules(normalized, layout), layout)
    matches = index.match(priced_combinations(prices, layout))
    matches = materialize(
        matches.select(*edge_columns(layout.columns, layout), "_rule")
    )
    # A rule with nonstandard code widths can win a key without matching that key's underlying combination.
    winners = latest_edges(
        union_rows(matches, exact_candidates(index.rules, layout)).select(*EDGE_COLUMNS)
    )
    is_winner = (F.col("dst") == F.col("_dst")) & F.equal_null(RULE_DATE, "_date")
    rule_counts = materialize(
        skew_join(matches, winners.toDF("src", "_dst", "_date"), "src")
        .groupBy("_rule")
        .agg(F.count("*").alias("matched"), F.count_if(is_winner).alias("won"))
    )

    pattern = F.array(*[F.col("_rule")[name] for name in layout.conditions]).alias(
        "_pattern"
    )
    match_counts = rule_counts.groupBy(pattern).agg(F.max("matched").alias("matched"))
    win_counts = (
        normalized.select("_rule")
        .distinct()
        .join(rule_counts.select("_rule", "won"), "_rule", "left")
    )
    verdict = first_matching_label(
        unmatched=F.col("matched") == 0,
        overridden=F.col("won") == 0,
        partial=F.col("won") < F.col("matched"),
        in_force=F.lit(True),
    )
    audit = skew_join(
        win_counts.select("*", pattern), match_counts, "_pattern", "left"
    ).fillna(0, ["matched", "won"])
    return audit.select("_rule.*", "matched", "won", verdict.alias("verdict"))


def propose_withdrawals(
    prices: DataFrame, rules: DataFrame, layout: KeyLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return a small set of distinct rules whose withdrawal breaks all cycles under observed or domain wildcards.

    One rule is selected per cycle, as in a greedy set cover. This can reactivate superseded rules and create
    new cycles, so selection repeats until none remain. Rules that differ only by date are withdrawn together.
    ``repair_step`` is the iteration that selected a rule, ``cycles`` counts the cycles it was part of at that point,
    and ``decided_keys`` counts the priced keys it currently replaces, all of which its withdrawal would affect.
    """
    normalized = (
        normalize_rules(rules, layout)
        .distinct()
        .withColumn("_rule", F.struct(*layout.codes))
    )
    breaker = _CycleBreaker(materialize_priced_pairs(prices), normalized, layout)
    # Domain wildcards are more expensive to traverse, so check them only when observed wildcards yield no cycles.
    while breaker.break_cycles(breaker.observed_cycles()) or breaker.break_cycles(
        breaker.domain_cycles()
    ):
        pass
    return normalized.join(read_scratch_tables(breaker.choices), "_rule").drop("_rule")


class _CycleBreaker:
    """Tracks withdrawn rules. After the first scan of each graph, rescans only the parts affected by withdrawals."""

    def __init__(self, pairs: DataFrame, rules: DataFrame, layout: KeyLayout):
        self._pairs, self._layout = pairs, layout
        self._rules = materialize(
            rules.groupBy(*layout.codes, "_rule").agg(F.max(RULE_DATE).alias(RULE_DATE))
        )
        self._candidates = materialize(
            apply_rules(
                priced_combinations(pairs, layout), self._rules, layout, ["_rule"]
            )
        )
        self._in_force = materialize(_with_candidate_counts(self._candidates))
        priced_edges = self._in_force.join(
            build_keyed_rows(pairs), F.col("src") == F.col(KEY), "left_semi"
        )
        self._reach = materialize(
            count_occurrences(priced_edges.select("_rule"), "decided_keys")
        )
        self._explored: list[DataFrame] = []
        self._steps = self._observed_up_to = self._domain_up_to = 0
        self.choices: list[MaterializedResult] = []

    def break_cycles(self, cycle_edges: DataFrame) -> bool:
        """Withdraw one rule per cycle in ``cycle_edges`` as the next repair step. Return whether any cycle existed."""
        rule_size = estimate_text_bytes(
            *[F.col("_rule")[name] for name in self._layout.codes]
        )
        saved_edges = save(cycle_edges, count=F.count("*"), size=F.sum(rule_size))
        self._steps += (has_cycles := saved_edges.measured["count"] > 0)
        if has_cycles or not self.choices:
            key_counts = prefilter_by_keys(
                self._reach, saved_edges.rows.select("_rule"), **saved_edges.measured
            )
            chosen = _select_rule_per_cycle(saved_edges.rows, key_counts).withColumn(
                "repair_step", F.lit(self._steps)
            )
            self.choices.append(
                save(chosen.select("_rule", "cycles", "repair_step", "decided_keys"))
            )
        return has_cycles

    def observed_cycles(self) -> DataFrame:
        if not self._steps:
            return find_cycle_edges(self._in_force)
        # A cycle is confined to one family: a connected component of keys linked by active or superseded rules.
        withdrawn_edges = self._of_rules_after(self._observed_up_to, self._by_family)
        families = save(
            withdrawn_edges.select("family_id", "part").distinct(),
            large=F.count_if(F.isnull("part")),
        )
        self._observed_up_to = self._steps
        affected_edges = skew_join(
            self._by_family, families.rows.select("family_id"), "family_id", "left_semi"
        )
        edges = _with_candidate_counts(self._remaining(affected_edges), "part")
        partitioned_cycles = find_cycle_edges(edges.filter(F.isnotnull("part")), "part")
        if not families.measured["large"]:
            return partitioned_cycles
        return partitioned_cycles.unionByName(
            find_cycle_edges(materialize(edges.filter(F.isnull("part"))))
        )

    def domain_cycles(self) -> DataFrame:
        seeds = build_keyed_rows(self._pairs)
        codes = self._layout.codes
        if self._explored:
            # Any new cycle must be reachable from a key whose rule was withdrawn.
            withdrawn_edges = self._of_rules_after(
                self._domain_up_to, union_rows(*self._explored)
            )
            seeds = withdrawn_edges.select(F.col("src").alias(KEY))
        self._domain_up_to = self._steps
        rules = self._remaining(self._rules).drop("_rule")
        reachable = explore(
            self._domains, rules, seeds, keep=codes, layout=self._layout
        ).edges
        self._explored.append(
            edges := reachable.withColumns(
                {"_rule": F.struct(*codes), "rivals": F.lit(1)}
            )
        )
        if len(self._explored) > 1 and will_be_broadcast(reachable):
            return find_cycle_edges(edges.withColumn("part", F.lit(0)), "part")
        return find_cycle_edges(edges)

    @cached_property
    def _domains(self) -> DataFrame:
        return materialize(get_segment_domains(self._pairs, self._layout))

    @cached_property
    def _by_family(self) -> DataFrame:
        """Candidate edges for the keys that could still become part of a cycle.

        Families are hashed into task-sized partitions. ``part`` is null for a family too large for one task.
        """
        links = self._remaining(self._candidates).select("src", "dst")
        spark = self._candidates.sparkSession
        families = save(
            find_families(_prune_dangling_edges(links)),
            count=F.count("*"),
            size=F.sum(estimate_text_bytes("node")),
        )
        max_family_size = hot_key_threshold(spark)
        num_partitions = max(
            ceil(families.measured["count"] / max_family_size),
            shuffle_partitions(spark),
        )
        part = F.when(
            F.col("family_size") <= max_family_size,
            F.pmod(F.xxhash64("family_id"), F.lit(num_partitions)),
        )
        members = families.rows.select(
            F.col("node").alias("src"), "family_id", part.alias("part")
        )
        candidates = prefilter_by_keys(
            self._candidates, members.select("src"), **families.measured
        )
        return materialize(skew_join(candidates, members, "src"))

    def _of_rules_after(self, step: int, rows: DataFrame) -> DataFrame:
        withdrawn = read_scratch_tables(self.choices).filter(
            F.col("repair_step") > step
        )
        return skew_join(rows, withdrawn.select("_rule"), "_rule", "left_semi")

    def _remaining(self, rows: DataFrame) -> DataFrame:
        return skew_join(
            rows,
            read_scratch_tables(self.choices).select("_rule"),
            "_rule",
            "left_anti",
        )


def _prune_dangling_edges(links: DataFrame) -> DataFrame:
    """Iteratively drop ``links`` with no predecessor or no successor, returning a superset of the cycle edges."""
    spark = links.sparkSession
    metrics = {"count": F.count("*"), "size": F.sum(estimate_text_bytes("src", "dst"))}
    before = save(links, **metrics)
    while True:
        pruned = before.rows
        for join_key, opposite_col in (("src", "dst"), ("dst", "src")):
            keys = pruned.select(F.col(opposite_col).alias(join_key))
            if fits_broadcast(spark, estimate_filter_bytes(before.measured["count"])):
                pruned = prefilter_by_keys(pruned, keys, **before.measured)
            else:
                pruned = skew_join(
                    pruned,
                    keys.distinct(),
                    join_key,
                    "left_semi",
                    hot_keys(before.rows, [join_key]),
                )
        after = save(pruned, **metrics)
        if (
            not LAST_LINKS
            < after.measured["count"]
            <= PRUNING_STOP_RATIO * before.measured["count"]
        ):
            return after.rows
        before = after


def _with_candidate_counts(candidates: DataFrame, *group_cols: str) -> DataFrame:
    """Return the winning edge and the candidate count for each source key and ``group_cols``."""
    age = F.coalesce(-F.unix_date(RULE_DATE), F.lit(UNDATED_AGE)).alias("age")
    latest_edge = F.min(F.struct(age, "dst", "wildcards", "_rule", RULE_DATE))
    per_key = candidates.groupBy("src", *group_cols).agg(
        latest_edge.alias("edge"), F.count("*").alias("rivals")
    )
    return per_key.select("*", "edge.*").drop("edge", "age")


def _select_rule_per_cycle(cycle_edges: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Select the rule in each cycle that affects the fewest keys per cycle broken.

    Ties are broken by most cycles, fewest competing candidates, fewest wildcards, then latest date.
    """
    cycle_counts = cycle_edges.groupBy("_rule").agg(
        F.count_distinct("cycle_id").alias("cycles")
    )
    rule_stats = skew_join(
        cycle_counts, key_counts, "_rule", "left", NO_HOT_KEYS
    ).fillna(0, ["decided_keys"])
    cost = (F.col("decided_keys") + 1) / F.col("cycles")
    order_by = [
        cost,
        F.desc("cycles"),
        "rivals",
        "wildcards",
        F.desc_nulls_last(RULE_DATE),
        "_rule",
    ]
    chosen = top_k_per_key(
        skew_join(cycle_edges, materialize(rule_stats), "_rule"),
        ["cycle_id"],
        order_by,
        1,
    )
    return chosen.select("_rule", "cycles", "decided_keys").distinct()
