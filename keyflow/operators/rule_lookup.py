"""Traverse multi-hop chains within each task when the rules and domains are small enough to broadcast.

A query plan needs one join per hop. That works well for the first hop, which involves many keys. The few keys that
continue may need anywhere from one hop to hundreds, and a loop over a broadcast lookup stops as soon as they resolve.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyflow.functions.layout import KeyLayout
from keyflow.functions.months import MONTHS_PER_PERIOD

MAX_HOPS_PER_TASK = 256
STARTS_AT_ONCE = 2048
TIMELINE_TYPE = "array<struct<since: int, dst: string>>"


class RuleLookup:
    """Broadcast lookup of ``rules``, indexed by their conditions.

    ``rules`` must have an ``_age`` column. Its ``detail_cols`` break ties and are included in the output edges.
    ``key_splits`` maps each key length to the possible ways of splitting a key, and ``domains`` holds the codes of
    each segment. A rule with a ``_first_month`` is effective from that month number onward.
    """

    def __init__(
        self,
        rules: DataFrame,
        detail_cols: Sequence[str],
        key_splits: Mapping[int, Sequence[Mapping]],
        domains: Sequence[set[str]],
        layout: KeyLayout,
    ):
        table = rules.toArrow().sort_by(
            [(name, "ascending") for name in detail_cols], null_placement="at_start"
        )
        by_widths: dict[tuple, dict[tuple, list]] = defaultdict(dict)
        for rule_id, rule in enumerate(table.to_pylist()):
            conditions, targets = (
                [rule[name] for name in names]
                for names in (layout.conditions, layout.targets)
            )
            by_conditions = by_widths[
                tuple(None if code is None else len(code) for code in conditions)
            ]
            entry = rule["_age"], rule_id, rule.get("_first_month"), targets
            by_conditions.setdefault(
                tuple(code or "" for code in conditions), []
            ).append(entry)

        def build_matcher(split: Mapping) -> tuple:
            spans = [
                slice(start - 1, end - 1) for start, end in pairwise(split["_starts"])
            ]
            condition_spans = [
                slice(0) if width is None else span
                for span, width in zip(spans, split["_named"])
            ]
            wildcards = [
                (span, codes)
                for span, codes, width in zip(spans, domains, split["_named"])
                if width is None
            ]
            return (
                itemgetter(*condition_spans),
                by_widths[split["_named"]],
                wildcards,
                spans,
            )

        matchers_by_length = {
            length: [*map(build_matcher, splits)]
            for length, splits in key_splits.items()
        }
        self._shared = rules.sparkSession.sparkContext.broadcast(
            (matchers_by_length, table.select(detail_cols))
        )
        self._shown = rules.select(*detail_cols).schema

    def follow(
        self, keys: DataFrame, max_hops: int, with_fallbacks: bool, keys_per_seed: int
    ) -> DataFrame:
        """Return the keys reachable within ``max_hops`` of ``keys``, once per task that visits them.

        ``keys`` has an optional period column followed by ``src``. Each output row has its ``dst``, the ``fallback``
        from the next-best rule, and whether the key was looked up (``asked``). A traversal stops after visiting more
        than ``keys_per_seed * STARTS_AT_ONCE`` keys and emits its remaining frontier with ``asked`` set to false.
        If a period is given, each row also has the ``timeline`` of its targets in that period.
        """
        broadcast = self._shared
        batch_size = STARTS_AT_ONCE
        max_keys = STARTS_AT_ONCE * keys_per_seed
        result_fields = StructType.fromDDL(
            f"dst string, fallback string, timeline {TIMELINE_TYPE}, asked boolean"
        )
        schema = StructType([*keys.schema, *result_fields, *self._shown])
        arrow_schema = to_arrow_schema(schema)

        def find_candidates(matchers_by_length, key, period=None):
            for get_conditions, rules, wildcards, spans in matchers_by_length.get(
                len(key), ()
            ):
                if (matches := rules.get(get_conditions(key))) and all(
                    key[span] in codes for span, codes in wildcards
                ):
                    for age, rule_id, first_month, targets in matches:
                        since = (
                            0
                            if first_month is None
                            else max(first_month - period * MONTHS_PER_PERIOD, 0)
                        )
                        if since < MONTHS_PER_PERIOD:
                            parts = [
                                key[span] if target is None else target
                                for span, target in zip(spans, targets)
                            ]
                            yield age, "".join(parts), rule_id, since

        def build_timeline(ranked):
            winners = {}
            for _, dst, _, since in ranked:
                winners.setdefault(since, dst)
            return [*winners.items()]

        def traverse(frontier, matchers_by_length):
            visited = set(frontier)
            for _ in range(max_hops):
                reached = set()
                for *scope, key in frontier:
                    if ranked := sorted(
                        find_candidates(matchers_by_length, key, *scope)
                    ):
                        _, dst, rule_id, _ = ranked[0]
                        fallback = next(
                            (
                                alt
                                for _, alt, alt_id, _ in ranked
                                if with_fallbacks and alt_id != rule_id
                            ),
                            None,
                        )
                        reached.update(
                            (*scope, target)
                            for target in (dst, fallback)
                            if target is not None
                        )
                        if timeline := build_timeline(ranked) if scope else None:
                            reached.update((*scope, target) for _, target in timeline)
                        yield *scope, key, dst, fallback, timeline, True, rule_id
                frontier = reached - visited
                visited |= frontier
                if not frontier or len(visited) > max_keys:
                    break
            yield from ((*node, None, None, None, False, None) for node in frontier)

        def process_batches(batches):
            matchers_by_length, rule_details = broadcast.value
            for batch in batches:
                for offset in range(0, len(batch), batch_size):
                    seeds = set(
                        zip(*batch.slice(offset, batch_size).to_pydict().values())
                    )
                    if rows := [*traverse(seeds, matchers_by_length)]:
                        *columns, rule_ids = zip(*rows)
                        detail_arrays = rule_details.take(
                            pa.array(rule_ids, pa.int64())
                        ).columns
                        yield from pa.table(
                            [*columns, *detail_arrays], schema=arrow_schema
                        ).to_batches()

        return keys.mapInArrow(process_batches, schema)
