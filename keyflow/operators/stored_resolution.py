"""Resolutions persisted in published tables: checkpointing, resuming and refreshing a mapping."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import paths
from keyflow.operators.chains import (
    FINAL,
    chains_from_walks,
    deadline_after,
    summarize_chains,
    extend_walks,
    hops_needed,
    start_walks,
    time_remaining,
)
from keyflow.operators.domain_edges import explore
from keyflow.operators.keys import (
    KEY,
    build_keyed_rows,
    get_seed_keys,
    get_segment_domains,
)
from keyflow.operators.resolution import (
    WildcardMode,
    compare_mappings,
    build_effective_edges,
    materialize_priced_pairs,
    resolve_flips,
)
from keyflow.operators.rules import select_candidate_rules, normalize_rules
from keyflow.operators.skew import skew_join
from keyflow.sources.publish import Publication, Upsert
from keyflow.sources.scratch import materialize, scratch_scope

MAPPING_COLUMNS = (KEY, FINAL, "history")


def _with_finished_run(chains: DataFrame, run: int) -> DataFrame:
    return summarize_chains(chains).withColumn(
        "finished_in_run", F.when(F.col("stopped"), run)
    )


@scratch_scope()
def begin_resolution(
    prices: DataFrame,
    rules: DataFrame,
    location: str,
    wildcards: WildcardMode = "domain",
    max_depth: int | None = None,
    time_budget: timedelta | None = None,
) -> DataFrame:
    """Resolve up to a hop limit or time budget, and publish all chains with the state needed to resume.

    The state includes the underlying walks. Since both limits also stop the search for domain edges, it includes
    the search ``frontier`` and snapshots of the ``rules`` and ``domains`` as well.
    """
    pairs = materialize_priced_pairs(prices)
    max_hops = hops_needed(max_depth)
    deadline = deadline_after(time_budget)
    search_state = {}
    if wildcards == "domain":
        domains = materialize(get_segment_domains(pairs))
        rules = materialize(select_candidate_rules(normalize_rules(rules)))
        edges, frontier = explore(
            domains, rules, build_keyed_rows(pairs), max_hops, deadline=deadline
        )
        search_state = {"domains": domains, "rules": rules, "frontier": frontier}
    else:
        edges = build_effective_edges(pairs, rules, wildcards)
    walks = extend_walks(start_walks(edges), max_hops, time_remaining(deadline))
    state = {
        "resolution": _with_finished_run(
            chains_from_walks(get_seed_keys(pairs), walks, max_depth), run=1
        ),
        "walks": walks,
    }
    publication = Publication(prices.sparkSession, location)
    return publication.commit(
        state | search_state, runs=1, has_frontier=bool(search_state)
    ).read("resolution")


@scratch_scope()
def resume_resolution(
    spark: SparkSession, location: str, time_budget: timedelta | None = None
) -> DataFrame:
    """Resume the chains that earlier runs left unfinished. Nothing is written if there are none.

    Only the stored tables are read, so changes to rules or prices between runs cannot affect a partially resolved
    chain. A run that exhausts its ``time_budget`` can be resumed again.
    """
    publication = Publication(spark, location)
    stored_resolution = publication.read("resolution")
    walks = publication.read("walks")
    unfinished = stored_resolution.filter(~F.col("stopped")).select(KEY)
    if unfinished.isEmpty():
        return stored_resolution
    run = publication.progress["runs"] + 1
    deadline = deadline_after(time_budget)
    state = {}
    if (
        publication.progress.get("has_frontier")
        and not (frontier := publication.read("frontier")).isEmpty()
    ):
        edges, next_frontier = explore(
            publication.read("domains"),
            publication.read("rules"),
            frontier,
            deadline=deadline,
        )
        state["frontier"] = next_frontier.join(
            walks, F.col(KEY) == F.col("src"), "left_anti"
        )
        walks = _reopen_frontier_walks(walks, frontier).unionByName(
            start_walks(edges.join(walks, "src", "left_anti"))
        )
    state["walks"] = extend_walks(walks, time_budget=time_remaining(deadline))
    resolution = stored_resolution.filter("stopped").unionByName(
        _with_finished_run(chains_from_walks(unfinished, state["walks"]), run)
    )
    resume_state = {} if time_budget is None else state
    return publication.commit(
        {"resolution": resolution, **resume_state}, runs=run
    ).read("resolution")


def _reopen_frontier_walks(walks: DataFrame, frontier: DataFrame) -> DataFrame:
    """Reopen walks that end on the ``frontier``, since they only stopped for lack of explored edges."""
    with_last_key = walks.withColumn(KEY, paths.last_key("path"))
    flagged = skew_join(
        with_last_key, frontier.withColumn("_open_at", F.col(KEY)), KEY, "left"
    )
    return flagged.select("src", "path", F.coalesce("tip", "_open_at").alias("tip"))


@scratch_scope()
def store_mapping(prices: DataFrame, rules: DataFrame, location: str) -> DataFrame:
    """Publish the ``mapping`` table, which holds each key with its final key and history."""
    mapping = resolve_flips(prices, rules).select(*MAPPING_COLUMNS)
    return (
        Publication(prices.sparkSession, location)
        .commit({"mapping": mapping})
        .read("mapping")
    )


@scratch_scope()
def refresh_mapping(prices: DataFrame, rules: DataFrame, location: str) -> DataFrame:
    """Upsert new and changed rows into the stored ``mapping``, and publish and return ``last_refresh``.

    A new rule changes every chain through its key, and a new price can widen every wildcard, so all keys
    are resolved again. Only those that changed are written to the mapping.
    """
    publication = Publication(prices.sparkSession, location)
    current = resolve_flips(prices, rules).select(*MAPPING_COLUMNS)
    comparison = materialize(compare_mappings(current, publication.read("mapping")))
    changed = comparison.filter(F.col("merge_action") != "unchanged").select(
        *MAPPING_COLUMNS
    )
    return publication.commit(
        {"mapping": Upsert(changed, [KEY]), "last_refresh": comparison}
    ).read("last_refresh")
