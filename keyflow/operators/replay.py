"""Parallel replay of a request log, with the same result as processing the requests sequentially.

Groups and users depend on each other: a user can only join a group that exists, and a group can only be
deleted while it has no users. Once it is known which deletes target an empty group, everything else can be
computed per key. The replay therefore uses fixed-point iteration: assume whether the group is empty at each
delete, derive when each group exists, evaluate the user requests, recount the members at each delete, and
repeat until the counts agree with the assumptions.

A delete depends only on earlier requests, so each pass corrects at least the earliest wrong assumption, and the
sequential result is the only fixed point. The number of passes is determined by the longest chain of dependent
deletes, not by the length of the log.

Only the first pass evaluates the whole log. Later passes are incremental: they process the groups whose
assumptions changed, the users that reference them, and the deletes of those users' other groups. All
intermediate tables are bucketed by group or by user, so these passes read only the files for the affected keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import first_matching_label
from keyflow.operators.buckets import BUCKET, Buckets
from keyflow.operators.integrity import count_references
from keyflow.operators.ordering import LastNonNull, RunningSum, running
from keyflow.operators.relation import GROUPS, GROUPS_AND_USERS, USERS, Tables
from keyflow.operators.relational import dedupe, union_rows
from keyflow.operators.requests import REQUEST_ORDER, parse_requests
from keyflow.operators.skew import HotKeys, hot_keys, skew_join
from keyflow.sources.scratch import materialize, run_concurrently

ACCEPTED_OUTCOMES = ("created", "updated", "deleted")
REVISIONS_PER_PATCH = 4


def replay_requests(requests: DataFrame, stored: Tables) -> DataFrame:
    """Replay ``requests`` and return the rows of ``parse_requests`` with every ``outcome`` populated.

    ``user_count`` is the member count of an ``in_use`` group; ``previous_group`` is the user's prior group.
    """
    parsed_df = materialize(parse_requests(requests))
    log = _RequestLog(parsed_df.filter(F.isnull("outcome")), stored)
    timeline = _UpsertableScratchTable(
        log.first_timeline(), log.by_group, log.hot_groups
    )
    users = _UpsertableScratchTable(
        log.first_outcomes(timeline.current), log.by_user, log.hot_users
    )
    is_mismatch = (F.col("user_count") == 0) != (F.col("_assumed") == 0)
    deletes = _UpsertableScratchTable(
        log.first_counts(users.current),
        log.by_group,
        log.hot_groups,
        wrong=F.count_if(is_mismatch),
    )
    while deletes.measured["wrong"]:
        _correct(log, deletes.revised.filter(is_mismatch), timeline, users, deletes)

    group_requests = timeline.current.filter(F.col("table_name") == GROUPS.name).drop(
        "user_count"
    )
    join_keys = ["request_id", "_group"]
    counts_df = group_requests.join(
        deletes.current.select(*join_keys, "user_count"), join_keys, "left"
    )
    outcomes = union_rows(
        parsed_df.filter(F.isnotnull("outcome")),
        _evaluate_group_requests(counts_df),
        users.current,
    )
    return materialize(
        outcomes.select(*parsed_df.columns, "user_count", "previous_group")
    )


def _correct(
    log: _RequestLog,
    wrong: DataFrame,
    timeline: _UpsertableScratchTable,
    users: _UpsertableScratchTable,
    deletes: _UpsertableScratchTable,
) -> None:
    """Run one incremental pass: apply the recomputed counts of the ``wrong`` deletes and propagate the changes."""
    affected_groups = _ReferencedKeys(wrong, log.by_group, log.hot_groups)
    timeline.revise(
        log.timeline_of(
            affected_groups,
            timeline.of(affected_groups),
            affected_groups.pick(deletes.revised).drop("_assumed"),
        )
    )
    user_writes = timeline.revised.filter(F.col("table_name") == USERS.name)
    affected_users = _ReferencedKeys(user_writes, log.by_user, log.hot_users)
    previous_outcomes = users.of(affected_users)
    users.revise(log.outcomes_of(affected_users, previous_outcomes, user_writes))
    deltas = (
        _compute_membership_deltas(previous_outcomes, -1)
        .union(_compute_membership_deltas(users.revised, 1))
        .groupBy(*REQUEST_ORDER, "_group")
    )
    net_deltas = materialize(
        deltas.agg(F.sum("_joined").alias("_joined")).filter("_joined != 0")
    )
    deletes.revise(
        log.recount(
            deletes.of(_ReferencedKeys(net_deltas, log.by_group, log.hot_groups)),
            net_deltas,
        )
    )


class _ReferencedKeys:
    """The distinct group or user keys referenced by ``rows``."""

    def __init__(self, rows: DataFrame, buckets: Buckets, hot: HotKeys):
        self._keys = rows.select(buckets.key).distinct()
        self._hot = hot
        self._their_buckets = buckets.holding(rows)

    def buckets_of(self, table: DataFrame) -> DataFrame:
        return table.filter(self._their_buckets).drop(BUCKET)

    def pick(self, rows: DataFrame) -> DataFrame:
        return skew_join(rows, self._keys, self._keys.columns, "left_semi", self._hot)


class _UpsertableScratchTable:
    """A scratch table that supports replacing all rows for a set of keys without rewriting the rest."""

    def __init__(
        self, rows: DataFrame, buckets: Buckets, hot: HotKeys, **metrics: Column
    ):
        self._columns = rows.columns
        self._buckets = buckets
        self._hot = hot
        self._measures = metrics
        self._layers: list[DataFrame] = []
        self.revise(rows)

    @property
    def current(self) -> DataFrame:
        return self._overlaid([layer.drop(BUCKET) for layer in self._layers])

    def of(self, keys: _ReferencedKeys) -> DataFrame:
        """Return the current rows for ``keys``."""
        return keys.pick(
            self._overlaid([keys.buckets_of(layer) for layer in self._layers])
        )

    def revise(self, rows: DataFrame) -> None:
        """Upsert ``rows`` by key, exposing them as ``revised`` and their metrics as ``measured``."""
        saved = self._buckets.save(rows.select(*self._columns), **self._measures)
        if len(self._layers) > REVISIONS_PER_PATCH:
            self._layers[1:] = [
                self._buckets.save(self._overlaid(self._layers[1:])).rows
            ]
        self._layers.append(saved.rows)
        self.revised, self.measured = saved.rows.drop(BUCKET), saved.measured

    def _overlaid(self, layers: Sequence[DataFrame]) -> DataFrame:
        base_layer, *newer_layers = layers
        if not newer_layers:
            return base_layer
        key_col = self._buckets.key
        replaced_keys = union_rows(
            *[layer.select(key_col) for layer in newer_layers]
        ).distinct()
        return skew_join(
            base_layer, replaced_keys, key_col, "left_anti", self._hot
        ).unionByName(self._overlaid(newer_layers))


class _RequestLog:
    """The requests to evaluate and the stored rows they reference.

    ``deletes`` arguments are always rows of ``group_deletes`` with an assumed ``user_count``. A *timeline* contains
    every request that references a group, with ``group_exists`` indicating whether it existed just before the request.
    """

    def __init__(self, requests: DataFrame, stored: Tables):
        is_delete = F.col("verb") == "delete"
        user_requests = requests.filter(F.col("table_name") == USERS.name)
        group_requests = requests.filter(F.col("table_name") == GROUPS.name).withColumn(
            "_group", F.col("row_key")
        )
        user_writes = user_requests.filter(~is_delete).withColumn(
            "_group", F.col("user_group")
        )
        self.group_deletes = group_requests.filter(is_delete)
        self._user_deletes = user_requests.filter(is_delete)
        self._writes = union_rows(group_requests.filter(~is_delete), user_writes)
        self._user_columns = [*requests.columns, "group_exists"]

        referenced_groups = union_rows(group_requests, user_writes).select("_group")
        self.by_group = Buckets.sized_like(requests, "_group")
        self.by_user = Buckets.sized_like(requests, "row_key")
        self._users, self._groups, self.hot_users = run_concurrently(
            requests.sparkSession,
            lambda: self.by_user.save(
                _get_referenced_users(user_requests, stored.child)
            ).rows,
            lambda: self.by_group.save(
                _get_stored_group_states(referenced_groups, stored)
            ).rows,
            lambda: hot_keys(user_requests, ["row_key"]),
        )
        self.hot_groups = hot_keys(
            referenced_groups.union(self._users.select("user_group")), ["_group"]
        )

    def first_timeline(self) -> DataFrame:
        """Build the initial timeline, assuming that every delete targets a group that is still in use."""
        assumed_deletes = self.group_deletes.withColumn(
            "user_count", F.lit(1).cast("bigint")
        )
        return self._timeline(
            union_rows(self._groups.drop(BUCKET), assumed_deletes, self._writes)
        )

    def timeline_of(
        self, groups: _ReferencedKeys, earlier: DataFrame, deletes: DataFrame
    ) -> DataFrame:
        """Recompute the ``earlier`` timeline for ``groups`` using the updated ``deletes``."""
        writes = earlier.filter(F.col("verb") != "delete").select(*self._writes.columns)
        return self._timeline(
            union_rows(groups.pick(groups.buckets_of(self._groups)), deletes, writes)
        )

    def _timeline(self, rows: DataFrame) -> DataFrame:
        is_group_add = (F.col("table_name") == GROUPS.name) & (F.col("verb") == "add")
        exists_after = F.when(F.col("_stored") | is_group_add, True).when(
            F.col("user_count") == 0, False
        )
        aggregates = {"group_exists": LastNonNull(exists_after, before=True)}
        timeline = running(rows, ["_group"], REQUEST_ORDER, aggregates, self.hot_groups)
        return (
            timeline.dropna(subset=["verb"])
            .drop("_stored", "_joined")
            .fillna(False, ["group_exists"])
        )

    def first_outcomes(self, timeline: DataFrame) -> DataFrame:
        """Evaluate all user requests against ``timeline``."""
        user_writes = timeline.filter(F.col("table_name") == USERS.name).select(
            *self._user_columns
        )
        requests = union_rows(user_writes, self._user_deletes)
        return evaluate_user_requests(
            requests, self._users.drop(BUCKET), REQUEST_ORDER, self.hot_users
        )

    def outcomes_of(
        self, users: _ReferencedKeys, earlier: DataFrame, user_writes: DataFrame
    ) -> DataFrame:
        """Recompute the ``earlier`` outcomes for ``users`` using ``user_writes`` from an updated timeline."""
        unchanged_df = earlier.join(user_writes, "request_id", "left_anti")
        requests = unchanged_df.select(*self._user_columns).union(
            user_writes.select(*self._user_columns)
        )
        return evaluate_user_requests(
            requests,
            users.pick(users.buckets_of(self._users)),
            REQUEST_ORDER,
            self.hot_users,
        )

    def first_counts(self, user_outcomes: DataFrame) -> DataFrame:
        """Compute ``user_count`` for every group delete from ``user_outcomes``, with ``_assumed`` set to 1."""
        deletes = self.group_deletes.withColumn("user_count", F.lit(0))
        deltas = union_rows(
            self._groups.drop("_stored"), _compute_membership_deltas(user_outcomes, 1)
        )
        return self.recount(deletes, deltas).withColumn(
            "_assumed", F.lit(1).cast("bigint")
        )

    def recount(self, deletes: DataFrame, deltas: DataFrame) -> DataFrame:
        """Add preceding membership ``deltas`` to each delete's ``user_count``, keeping the old value as ``_assumed``."""
        events = union_rows(deltas, deletes.withColumn("_assumed", F.col("user_count")))
        counts_df = running(
            events,
            ["_group"],
            REQUEST_ORDER,
            {"_moved": RunningSum(F.col("_joined"))},
            self.hot_groups,
        )
        user_count = (F.col("_assumed") + F.col("_moved")).alias("user_count")
        return counts_df.dropna(subset=["_assumed"]).select(
            *self.group_deletes.columns, user_count, "_assumed"
        )


def _compute_membership_deltas(user_outcomes: DataFrame, sign: int) -> DataFrame:
    """Emit ``_joined`` deltas per accepted request: ``sign`` for the new group and ``-sign`` for the previous one."""
    delta_structs = [
        F.struct(
            F.col(group_col).alias("_group"),
            F.lit(delta).cast("bigint").alias("_joined"),
        )
        for group_col, delta in (("user_group", sign), ("previous_group", -sign))
    ]
    accepted_df = user_outcomes.filter(F.col("outcome").isin(*ACCEPTED_OUTCOMES))
    return accepted_df.select(*REQUEST_ORDER, F.inline(F.array(*delta_structs))).dropna(
        subset=["_group"]
    )


def _get_referenced_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return the stored users referenced by the parsed ``requests``. Other users cannot affect their outcomes."""
    stored_users = users.select(F.col(USERS.key).alias("row_key"), "user_group")
    return stored_users.join(
        requests.select("row_key").distinct(), "row_key", "left_semi"
    )


def _get_stored_group_states(referenced_groups: DataFrame, stored: Tables) -> DataFrame:
    """Return whether each referenced group is stored and how many stored users reference it."""
    group_keys = stored.parent.select(
        F.col(GROUPS.key).alias("_group"), F.lit(True).alias("_stored")
    )
    member_counts = count_references(stored.child, "user_group").toDF(
        "_group", "_joined"
    )
    return union_rows(group_keys, member_counts).join(
        referenced_groups.distinct(), "_group", "left_semi"
    )


def evaluate_user_requests(
    requests: DataFrame,
    users: DataFrame,
    order_cols: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Set ``outcome`` and ``previous_group`` on parsed user requests that have a ``group_exists`` column.

    ``users`` contains the ``row_key`` and ``user_group`` of the referenced stored users. A user always exists after
    an add with a known group, accepted or not, and never exists after a delete, so the latest such request alone
    determines whether the user exists.
    """
    hot = hot_keys(requests, ["row_key"]) if hot is None else hot
    verb = F.col("verb")
    group_exists = F.col("group_exists")
    events = union_rows(users.withColumn("verb", F.lit("stored")), requests)
    exists_after = F.when(
        (verb == "stored") | ((verb == "add") & group_exists), True
    ).when(verb == "delete", False)
    events = running(
        events,
        ["row_key"],
        order_cols,
        {"_present": LastNonNull(exists_after, before=True)},
        hot,
    )

    user_exists = F.col("_present").eqNullSafe(True)
    outcome = first_matching_label(
        stored=verb == "stored",
        already_exists=(verb == "add") & user_exists,
        not_found=(verb != "add") & ~user_exists,
        deleted=verb == "delete",
        unknown_group=~group_exists,
        created=verb == "add",
        updated=verb == "update",
    )
    group_after = F.when(
        F.col("outcome").isin("stored", *ACCEPTED_OUTCOMES), F.struct("user_group")
    )
    events = events.withColumn("outcome", outcome)
    events = running(
        events,
        ["row_key"],
        order_cols,
        {"_was": LastNonNull(group_after, before=True)},
        hot,
    )
    return events.filter(verb != "stored").select(
        *requests.columns, F.col("_was.user_group").alias("previous_group")
    )


def _evaluate_group_requests(requests: DataFrame) -> DataFrame:
    verb = F.col("verb")
    group_exists = F.col("group_exists")
    outcome = first_matching_label(
        already_exists=(verb == "add") & group_exists,
        created=verb == "add",
        not_found=~group_exists,
        updated=verb == "update",
        in_use=F.col("user_count") > 0,
        deleted=verb == "delete",
    )
    return requests.withColumns(
        {
            "outcome": outcome,
            "user_count": F.when(outcome == "in_use", F.col("user_count")),
        }
    )


def get_last_accepted_requests(
    outcomes: DataFrame, order_cols: Sequence[str] = REQUEST_ORDER
) -> DataFrame:
    """Return the last accepted request for each key, which fully determines the key's final state."""
    accepted_df = outcomes.filter(F.col("outcome").isin(*ACCEPTED_OUTCOMES))
    return dedupe(
        accepted_df, ["table_name", "row_key"], [F.desc(name) for name in order_cols]
    )


def build_final_tables(outcomes: DataFrame, stored: Tables) -> Tables:
    """Apply the accepted upserts and deletes in ``outcomes`` to the stored groups and users."""
    changes = GROUPS_AND_USERS.unstack(
        materialize(get_last_accepted_requests(outcomes)), "outcome"
    )
    groups, users = (
        target_df.join(changes_df, spec.key, "left_anti").unionByName(
            changes_df.filter(F.col("outcome") != "deleted").drop("outcome")
        )
        for spec, target_df, changes_df in zip(GROUPS_AND_USERS.specs, stored, changes)
    )
    return Tables(groups, users)


def membership_history(outcomes: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per continuous group membership period. A stored user's first period has a null ``valid_from``."""
    outcome = F.col("outcome")
    changes_group = (outcome == "updated") & ~F.equal_null(
        "user_group", "previous_group"
    )
    changes_membership = changes_group | outcome.isin("created", "deleted")
    events = outcomes.filter(
        (F.col("table_name") == USERS.name) & changes_membership
    ).select(
        F.col("row_key").alias("user_id"),
        "user_group",
        *REQUEST_ORDER,
        (outcome != "deleted").cast("int").alias("opens"),
        (outcome != "created").alias("closes"),
    )
    all_events = union_rows(
        users.select(*USERS.columns, F.lit(1).alias("opens")), events
    )
    hot = hot_keys(events, ["user_id"])
    numbered_df = running(
        all_events,
        ["user_id"],
        REQUEST_ORDER,
        {"periods": RunningSum(F.col("opens"))},
        hot,
    )

    opened_period = F.when(F.col("opens") == 1, F.col("periods"))
    closed_period = F.when(F.col("closes"), F.col("periods") - F.col("opens"))
    boundaries = numbered_df.select(
        "*",
        F.posexplode(F.array(opened_period, closed_period)).alias("side", "period_no"),
    )
    is_start = F.col("side") == 0
    return (
        boundaries.dropna(subset=["period_no"])
        .groupBy("user_id", F.col("period_no").cast("int"))
        .agg(
            F.max(F.when(is_start, F.col("user_group"))).alias("user_group"),
            F.max(F.when(is_start, F.col("ts"))).alias("valid_from"),
            F.max(F.when(~is_start, F.col("ts"))).alias("valid_to"),
        )
    )
