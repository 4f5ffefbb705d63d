"""Incrementally update the user table from a stream of requests that arrive in ``request_id`` order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.integrity import flag_existing_keys
from keyflow.operators.relation import GROUPS, GROUPS_AND_USERS, USERS, Tables
from keyflow.operators.relational import union_rows
from keyflow.operators.replay import (
    ACCEPTED_OUTCOMES,
    evaluate_user_requests,
    get_last_accepted_requests,
)
from keyflow.operators.requests import is_request_for, parse_requests
from keyflow.sources.publish import Append, Publication, Upsert, cluster_by_key
from keyflow.sources.scratch import materialize
from keyflow.streaming.runner import BatchResult, StreamJob

ARRIVAL_ORDER = ("request_id",)


class UserRequestStream(StreamJob):
    """Maintains ``users``, seeded from ``stored``, and appends rejected requests to ``refused``. Groups are static."""

    input_table = "admin_requests"

    def __init__(self, stored: Tables, output: str | None = None):
        super().__init__(stored.child.sparkSession, output)
        if USERS.name not in self.tables:
            users = stored.child.select(*USERS.columns)
            groups = stored.parent.select(GROUPS.key)
            clustered = Tables(
                cluster_by_key(groups, GROUPS.key), cluster_by_key(users, USERS.key)
            )
            self.tables.commit(GROUPS_AND_USERS.by_name(clustered))

    def apply(self, batch: DataFrame, tables: Publication) -> BatchResult:
        parsed = parse_requests(batch.filter(is_request_for(USERS)))
        groups = tables.lookup(GROUPS.name, parsed.select(GROUPS.key))
        parsed = materialize(
            flag_existing_keys(parsed, groups, "user_group", "group_exists", GROUPS.key)
        )
        pending = parsed.filter(F.isnull("outcome"))
        users = tables.lookup(USERS.name, pending.select("row_key").toDF(USERS.key))
        evaluated = evaluate_user_requests(
            pending, users.withColumnRenamed(USERS.key, "row_key"), ARRIVAL_ORDER
        )
        outcomes = materialize(
            union_rows(evaluated, parsed.filter(F.isnotnull("outcome")))
        )

        # Every accepted add or update has a group, so a row with a null group is a delete.
        changes = get_last_accepted_requests(outcomes, ARRIVAL_ORDER).select(
            F.col("row_key").alias(USERS.key), "user_group"
        )
        rejected = outcomes.filter(~F.col("outcome").isin(*ACCEPTED_OUTCOMES))
        return BatchResult(
            {
                USERS.name: Upsert(
                    changes, [USERS.key], delete_if=F.isnull("user_group")
                ),
                "refused": Append(
                    rejected.select(
                        "request_id", "row_key", F.col("outcome").alias("reason")
                    )
                ),
            }
        )
