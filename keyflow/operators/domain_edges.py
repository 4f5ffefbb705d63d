"""Compute the effective edges when each wildcard matches every value in its segment's domain.

Fully expanding such rules cross-joins the domains, producing dozens of edges per priced key, nearly all of them
unreachable. Instead, edges are discovered on demand: the seed keys are matched against the rules, then their
unvisited targets, and so on. Chains mostly pass through seed keys, so later passes are small and each covers
multiple hops: in a task-local loop if the rules can be broadcast, otherwise with one join per hop.
If there are also few seed keys, the first pass uses the task-local loop too, and is usually the only pass.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property, reduce
from itertools import accumulate, product
from math import ceil, inf, prod
from operator import and_
from time import monotonic
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.layout import DEFAULT_LAYOUT, KeyLayout
from keyflow.functions.literals import collection_literal
from keyflow.functions.months import MONTHS_PER_PERIOD, month_number
from keyflow.operators.edges import edge_columns, exact_candidates
from keyflow.operators.keys import KEY, get_segment_domains
from keyflow.operators.matching import MASK, RuleIndex, compute_mask
from keyflow.operators.membership import prefilter_by_keys
from keyflow.operators.rule_lookup import MAX_HOPS_PER_TASK, RuleLookup
from keyflow.operators.rules import (
    RULE_DATE,
    select_candidate_rules,
    normalize_rules,
    wildcard_count,
)
from keyflow.operators.skew import (
    estimate_array_bytes,
    expansion_partitions,
    fits_broadcast,
    estimate_text_bytes,
    will_be_broadcast,
)
from keyflow.sources.scratch import (
    MaterializedResult,
    read_scratch_tables,
    save,
    run_concurrently,
)

HOPS_PER_PASS = 8
SHORTCUT_PASS = 4
# If the rules are too large to broadcast, looking up all their keys costs as much as many small passes.
COSTLY_SHORTCUT_PASS = 16
# Chains pass through each other's seed keys, so the first loop stops after visiting this many keys per seed.
INITIAL_KEYS_PER_SEED = 8
SMALL_PASS_LOOKUPS = 100_000
LISTED_CODES = 1000
LISTED_READINGS = 10_000
PROBE_BYTES_PER_KEY_BYTE = 4
UNDATED_AGE = 2**31 - 1


class Exploration(NamedTuple):
    """Traversal result: the discovered ``edges`` and the ``frontier`` of target keys not yet expanded."""

    edges: DataFrame
    frontier: DataFrame


def domain_edges(
    prices: DataFrame,
    rules: DataFrame,
    seeds: DataFrame,
    max_hops: int | None = None,
    period: str | None = None,
    keep: Sequence[str] = (),
    layout: KeyLayout = DEFAULT_LAYOUT,
    deadline: float = inf,
) -> DataFrame:
    """Run ``explore`` with the segment domains of ``prices`` and return the discovered edges."""
    domains = get_segment_domains(prices, layout)
    normalized_rules = normalize_rules(rules, layout)
    return explore(
        domains, normalized_rules, seeds, max_hops, period, keep, layout, deadline
    ).edges


def explore(
    domains: DataFrame,
    rules: DataFrame,
    seeds: DataFrame,
    max_hops: int | None = None,
    period: str | None = None,
    keep: Sequence[str] = (),
    layout: KeyLayout = DEFAULT_LAYOUT,
    deadline: float = inf,
    with_fallbacks: bool = False,
) -> Exploration:
    """Find the edges reachable from ``seeds`` under normalized ``rules``, or at least those within ``max_hops``.

    ``keep`` lists columns of the winning rule to include with each edge. No new pass starts after ``deadline`` on
    the monotonic clock, but the first hop is always computed.

    ``period`` names a column of ``seeds`` that holds the index of a multi-month period. Edges are then computed per
    period, each with a ``timeline`` sorted latest first. An entry holds the key's ``dst`` from month offset ``since``
    in the period, using rules that are undated or dated on or before that month's first day. All timeline targets
    are traversed.

    ``with_fallbacks`` adds a ``fallback`` to each edge: the target, if any, that its key would have without the
    winning rule. Fallbacks are traversed too. ``keep`` must then uniquely identify each rule.
    """
    scope_cols = [period] if period else []
    node_cols = [*scope_cols, "src"]
    walker = _Walker(domains, rules, period, keep, layout, with_fallbacks)
    is_frontier = ~F.col("asked")
    key_bytes = estimate_text_bytes(*node_cols)
    metrics = {
        "keys": F.count("*"),
        "unasked": F.count_if(is_frontier),
        "size": F.sum(F.when(is_frontier, key_bytes)),
    }
    seed_keys = seeds.select(*scope_cols, F.col(KEY).alias("src")).filter(
        F.isnotnull("src")
    )
    is_unbounded = not period and max_hops is None and deadline == inf
    initial_hops = (
        MAX_HOPS_PER_TASK
        if is_unbounded and will_be_broadcast(seed_keys) and walker.lookup
        else 1
    )
    passes = [
        save(
            walker.visit(seed_keys, initial_hops, inf, INITIAL_KEYS_PER_SEED), **metrics
        )
    ]

    remaining_hops = (max_hops or inf) - 1
    deep_pass_count = 0
    while (
        (last_pass := passes[-1]).measured["unasked"]
        and remaining_hops
        and monotonic() < deadline
    ):
        keys = last_pass.rows.filter(is_frontier).select(*node_cols)
        size = last_pass.measured["size"]
        # Visited keys are only filtered out at the end of a pass, so limit the hops when the frontier is large.
        hop_budget = (
            max(passes[0].measured["keys"] // 4, SMALL_PASS_LOOKUPS)
            // last_pass.measured["unasked"]
        )
        pass_hops = min(
            (
                MAX_HOPS_PER_TASK
                if walker.lookup
                else max(1, min(hop_budget, HOPS_PER_PASS))
            ),
            remaining_hops,
        )
        if pass_hops >= HOPS_PER_PASS:
            deep_pass_count += 1
            if (
                deep_pass_count
                == (SHORTCUT_PASS if walker.has_few_rules else COSTLY_SHORTCUT_PASS)
                and not period
            ):
                # A chain this long probably consists of exact rules, so expand all their source keys in one pass.
                keys = keys.unionByName(exact_candidates(rules, layout).select("src"))
                size = inf
                pass_hops = 1
        visited = walker.visit(keys, pass_hops, size)
        expanded_keys = read_scratch_tables(passes).filter("asked").select(*node_cols)
        if not will_be_broadcast(expanded_keys):
            saved = save(visited, count=F.count("*"), size=F.sum(key_bytes))
            visited = saved.rows
            expanded_keys = prefilter_by_keys(
                expanded_keys, saved.rows.select(*node_cols), **saved.measured
            )
        passes.append(
            save(visited.join(expanded_keys, node_cols, "left_anti"), **metrics)
        )
        remaining_hops -= pass_hops
    frontier = last_pass.rows.filter(is_frontier).select(
        *scope_cols, F.col("src").alias(KEY)
    )
    return Exploration(
        read_scratch_tables(passes).filter("asked").drop("asked"), frontier
    )


class _Domains:
    """The values that wildcards can match. Small domains are inlined as literals; large ones are joined."""

    def __init__(self, domains: DataFrame, layout: KeyLayout):
        metrics = {}
        for segment in layout.segments:
            width = F.when(F.col("segment") == segment.name, F.length("code"))
            metrics[segment.name] = F.struct(
                F.count(width).alias("codes"), F.collect_set(width).alias("widths")
            )
        saved = save(domains, _size=F.sum(estimate_text_bytes("code")), **metrics)
        self._rows = saved.rows
        self._layout = layout
        self.size = saved.measured["_size"] or 0
        self.widths = [
            list(saved.measured[segment.name][1]) for segment in layout.segments
        ]

        inlined_codes = self._listed = self._codes(
            [name for name in metrics if saved.measured[name][0] <= LISTED_CODES]
        )
        self._joins, predicates = [], []
        for segment in layout.segments:
            code, name, has_condition = (
                F.col(segment.column),
                f"_known_{segment.name}",
                F.isnotnull(segment.condition),
            )
            if segment.name in inlined_codes:
                in_domain = F.array_contains(
                    collection_literal(inlined_codes[segment.name], "array<string>"),
                    code,
                )
            else:
                codes = saved.rows.filter(F.col("segment") == segment.name).select(
                    F.col("code").alias(name)
                )
                # Only wildcard matches need the code lookup; other rows join on their full key to avoid skew.
                self._joins.append(
                    (
                        codes,
                        F.when(has_condition, F.concat(*layout.columns)).otherwise(code)
                        == F.col(name),
                    )
                )
                in_domain = F.isnotnull(name)
            predicates.append(has_condition | in_domain)
        self.cover_wildcards = reduce(and_, predicates)

    def attach(self, matches: DataFrame) -> DataFrame:
        """Join the domain columns required by ``cover_wildcards``."""
        for codes, join_condition in self._joins:
            matches = matches.join(codes, join_condition, "left")
        return matches

    def as_sets(self) -> list[set[str]]:
        """Collect the codes of each segment to the driver. Check ``size`` before calling."""
        names = [segment.name for segment in self._layout.segments]
        codes = self._listed | self._codes(
            [name for name in names if name not in self._listed]
        )
        return [set(codes[name]) for name in names]

    def _codes(self, segments: list[str]) -> dict[str, list[str]]:
        rows = (
            self._rows.filter(F.col("segment").isin(segments)).collect()
            if segments
            else []
        )
        return {
            name: [row["code"] for row in rows if row["segment"] == name]
            for name in segments
        }


def _enumerate_key_splits(
    index: RuleIndex, domains: _Domains
) -> dict[int, list[dict]] | None:
    """Enumerate the ways a key can be split into segments to match a rule, grouped by key length.

    Keys have no delimiters and codes can have the wrong width, so one key may have several splits. Each
    split has a mask, the segment ``_starts`` and ``_widths``, and ``_named``, which holds the same widths
    with nulls for the wildcards.

    The result is inlined in the query plan, so return ``None`` if the code widths would produce too many splits.
    """
    width_options = {
        condition_widths: [
            domain_widths if width is None else [width]
            for width, domain_widths in zip(condition_widths, domains.widths)
        ]
        for condition_widths in index.condition_widths
    }
    if (
        sum(prod(map(len, choices)) for choices in width_options.values())
        > LISTED_READINGS
    ):
        return None
    splits_by_length = defaultdict(list)
    for condition_widths, choices in width_options.items():
        for widths in product(*choices):
            bounds = {
                "_starts": list(accumulate(widths, initial=1)),
                "_widths": widths,
                "_named": condition_widths,
            }
            splits_by_length[sum(widths)].append(
                {MASK: compute_mask(condition_widths), **bounds}
            )
    return splits_by_length


def _lookup_key_splits(splits_by_length: dict[int, list[dict]]) -> Column:
    """Look up the precomputed splits of ``src``. Splits with equal widths share one entry listing their ``_masks``."""

    def group_by_widths(splits: list[dict]) -> list[dict]:
        groups: dict[tuple, dict] = {}
        for split in splits:
            entry = {
                "_starts": split["_starts"],
                "_widths": split["_widths"],
                "_masks": [],
            }
            groups.setdefault(split["_widths"], entry)["_masks"].append(split[MASK])
        return list(groups.values())

    grouped_splits = {
        length: group_by_widths(splits) for length, splits in splits_by_length.items()
    }
    fields = "_masks: array<int>, _starts: array<int>, _widths: array<int>"
    return collection_literal(grouped_splits, f"map<string, array<struct<{fields}>>>")[
        F.length("src").cast("string")
    ]


def _compute_key_splits(index: RuleIndex, domains: _Domains) -> Column:
    """Compute the splits of ``src`` per row, one segment at a time. Each entry has a single mask."""
    domain_widths = collection_literal(domains.widths, "array<array<int>>")
    end = F.length("src") + 1
    initial_splits = [
        {MASK: compute_mask(w), "_starts": [1], "_widths": [], "_named": w}
        for w in index.condition_widths
    ]
    fields = (
        f"{MASK}: int, _starts: array<int>, _widths: array<int>, _named: array<int>"
    )

    def extend_splits(splits: Column, position: Column) -> Column:
        def extend_split(split: Column) -> Column:
            start = F.element_at(split["_starts"], -1)
            condition_width = split["_named"][position]

            def append_segment(width: Column) -> Column:
                extended = split.withField(
                    "_starts", F.array_append(split["_starts"], start + width)
                )
                return extended.withField(
                    "_widths", F.array_append(split["_widths"], width)
                )

            widths = F.when(
                condition_width.isNull(), domain_widths[position]
            ).otherwise(F.array(condition_width))
            return F.transform(
                F.filter(widths, lambda width: start + width <= end), append_segment
            )

        return F.flatten(F.transform(splits, extend_split))

    positions = F.sequence(F.lit(0), F.lit(len(domains.widths) - 1))
    splits = F.aggregate(
        positions,
        collection_literal(initial_splits, f"array<struct<{fields}>>"),
        extend_splits,
    )
    return F.filter(splits, lambda split: F.element_at(split["_starts"], -1) == end)


class _Walker:
    """Traverses the rule graph from arbitrary keys, whether or not they have prices."""

    def __init__(
        self,
        domains: DataFrame,
        rules: DataFrame,
        period: str | None,
        keep: Sequence[str],
        layout: KeyLayout,
        with_fallbacks: bool,
    ):
        if period:
            rules = rules.withColumn(
                "_first_month", month_number(F.date_sub(RULE_DATE, 1)) + 1
            )
        age = F.coalesce(-F.unix_date(RULE_DATE), F.lit(UNDATED_AGE))
        candidate_rules = select_candidate_rules(
            rules,
            layout,
            ["_first_month"] if period else [],
            places=2 if with_fallbacks else 1,
        )
        candidate_rules = candidate_rules.withColumns(
            {"_age": age, "wildcards": wildcard_count(layout)}
        )
        self._index, self._domains = run_concurrently(
            rules.sparkSession,
            lambda: RuleIndex(candidate_rules, layout),
            lambda: _Domains(domains, layout),
        )
        self._scope = [period] if period else []
        self._layout = layout
        self._with_fallbacks = with_fallbacks
        self.has_few_rules = fits_broadcast(rules.sparkSession, self._index.size)

        self._listed = _enumerate_key_splits(self._index, self._domains)
        if self._listed is None:
            self._readings = _compute_key_splits(self._index, self._domains)
            self._most_readings = inf
        else:
            self._readings = _lookup_key_splits(self._listed)
            self._most_readings = max(map(len, self._listed.values()), default=1)
        self._segments = [
            F.substr(
                "src", F.get("_starts", position), F.get("_widths", position)
            ).alias(name)
            for position, name in enumerate(layout.columns)
        ]

        self._shown = [RULE_DATE, "wildcards", *keep]
        self._edge_columns = [
            "dst",
            *self._shown,
            *["fallback"] * with_fallbacks,
            *["timeline"] * bool(period),
        ]
        month_offset = (
            F.greatest(
                F.col("_first_month") - F.col(period) * MONTHS_PER_PERIOD, F.lit(0)
            )
            if period
            else F.lit(0)
        )
        self._applies = self._domains.cover_wildcards & (
            month_offset < MONTHS_PER_PERIOD
        )
        self._src, dst, *_ = edge_columns(layout.columns, layout)
        candidate = F.struct(
            "_age", dst, *self._shown, *[month_offset.alias("since")] * bool(period)
        )
        self._winner = F.min(candidate)
        self._targets = F.array("dst")
        if period or with_fallbacks:
            self._winner = _best_candidate_agg(
                candidate, keep if with_fallbacks else (), bool(period)
            )
        if period:
            self._targets = F.col("timeline.dst")
        if with_fallbacks:
            self._targets = F.array_compact(
                F.array_append(self._targets, F.col("fallback"))
            )

    @cached_property
    def lookup(self) -> RuleLookup | None:
        """The broadcast rules and domains for task-local traversal, or ``None`` if they are too large."""
        rules = self._index.rules
        if self._listed is None or not fits_broadcast(
            rules.sparkSession, self._index.size + self._domains.size
        ):
            return None
        return RuleLookup(
            rules, self._shown, self._listed, self._domains.as_sets(), self._layout
        )

    def visit(
        self,
        keys: DataFrame,
        max_hops: int,
        size: float,
        max_keys_per_seed: int = MAX_HOPS_PER_TASK,
    ) -> DataFrame:
        """Traverse up to ``max_hops`` from ``keys``, returning edges (``asked`` is true) and frontier keys (false).

        Terminal keys produce no row: expanding one again is cheaper than checking against all of them in every pass.
        ``size`` is an upper bound on ``keys`` in bytes. ``max_keys_per_seed`` is passed to ``RuleLookup.follow``.
        """
        if max_hops == 1 or not self.lookup:
            return self._join_hops(keys, max_hops, size)
        visited = self.lookup.follow(
            _repartition_distinct_keys(keys),
            max_hops,
            self._with_fallbacks,
            max_keys_per_seed,
        )
        edge = F.when(F.col("asked"), F.struct(*self._edge_columns))
        return (
            visited.groupBy(*self._scope, "src")
            .agg(
                *[F.max(edge)[name].alias(name) for name in self._edge_columns],
                F.max("asked").alias("asked"),
            )
            .filter(F.isnotnull("dst") | ~F.col("asked"))
        )

    def _join_hops(self, keys: DataFrame, max_hops: int, size: float) -> DataFrame:
        """Traverse with one join per hop, materializing each hop's edges so only their targets feed the next."""
        levels: list[MaterializedResult] = []
        target_bytes = F.sum(estimate_array_bytes(self._targets))
        targets = F.explode(self._targets).alias("src")
        while size and len(levels) < max_hops:
            levels.append(save(self._hop(keys, size), size=target_bytes))
            keys = levels[-1].rows.select(*self._scope, targets)
            size = levels[-1].measured["size"]
        edges = read_scratch_tables(levels)
        frontier = (
            keys.distinct()
            .join(edges, keys.columns, "left_anti")
            .withColumn("asked", F.lit(False))
        )
        expanded = (edges.distinct() if len(levels) > 1 else edges).withColumn(
            "asked", F.lit(True)
        )
        return expanded.unionByName(frontier, allowMissingColumns=True)

    def _hop(self, keys: DataFrame, size: float) -> DataFrame:
        """Return one row per key with an outgoing edge. ``keys`` may have duplicates and is at most ``size`` bytes."""
        size *= self._most_readings * PROBE_BYTES_PER_KEY_BYTE
        if not fits_broadcast(keys.sparkSession, size):
            keys = _repartition_distinct_keys(keys)
        masks = F.array(MASK).alias("_masks") if self._listed is None else "_masks"
        # A key has few splits but many masks, so extract the segments before exploding the masks.
        splits = keys.select("*", F.inline(self._readings)).select(
            *self._scope, masks, *self._segments
        )
        probes = splits.select(
            *self._scope, F.explode("_masks").alias(MASK), *self._layout.columns
        )
        matches = self._domains.attach(self._index.look_up(probes, size)).filter(
            self._applies
        )
        best_edges = matches.groupBy(*self._scope, self._src).agg(
            F.array(self._winner).alias("_edge")
        )
        return best_edges.select("*", F.inline("_edge")).select(
            *self._scope, "src", *self._edge_columns
        )


def _repartition_distinct_keys(keys: DataFrame) -> DataFrame:
    """Evenly repartition and deduplicate ``keys``. The partition count avoids idle cores in the last task wave."""
    num_tasks = expansion_partitions(keys)
    num_cores = keys.sparkSession.sparkContext.defaultParallelism
    return keys.repartition(
        ceil(num_tasks / num_cores) * min(num_tasks, num_cores), "src"
    ).distinct()


def _best_candidate_agg(
    candidate: Column, rule_id_cols: Sequence[str], with_timeline: bool
) -> Column:
    """Build an aggregate that selects the minimum ``candidate``, with an optional fallback and timeline.

    If ``rule_id_cols`` is given, ``fallback`` is the target of the minimum candidate from a different rule.
    ``timeline`` holds the minimum candidate for each value of ``since``, which is non-increasing in sort order.
    """

    def select_best(ranked: Column) -> Column:
        edge = best = F.get(ranked, 0)
        if rule_id_cols:
            alternatives = F.filter(
                ranked,
                lambda x: ~reduce(
                    and_, [x[name].eqNullSafe(best[name]) for name in rule_id_cols]
                ),
            )
            edge = edge.withField("fallback", F.get(alternatives, 0)["dst"])
        if with_timeline:
            best_per_month = F.filter(
                ranked,
                lambda x, i: ~x["since"].eqNullSafe(F.get(ranked, i - 1)["since"]),
            )
            entries = F.transform(
                best_per_month,
                lambda x: F.struct(*[x[name].alias(name) for name in ("since", "dst")]),
            )
            edge = edge.withField("timeline", entries)
        return edge

    return F.transform(F.array(F.sort_array(F.collect_set(candidate))), select_best)[0]
