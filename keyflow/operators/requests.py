"""Parsing and validation of logged form requests that add, update or delete groups and users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import first_matching_label, strip, strip_to_null
from keyflow.operators.integrity import check_fields
from keyflow.operators.relation import GROUPS, USERS, Tables, TableSpec
from keyflow.operators.relational import count_occurrences, union_rows

REQUEST_ORDER = ("ts", "request_id")

# Maps each form action to its target table and verb.
ACTIONS = {
    "add_group": (GROUPS, "add"),
    "update_group": (GROUPS, "update"),
    "delete_groups": (GROUPS, "delete"),
    "add_user": (USERS, "add"),
    "update_user": (USERS, "update"),
    "delete_users": (USERS, "delete"),
}
# The key field, required fields and maximum field lengths of each table's form.
KEY_FIELD = {GROUPS: "group_key", USERS: "user_id"}
REQUIRED_FIELDS = {GROUPS: ("group_key",), USERS: ("user_id", "user_group")}
FIELD_LIMITS = {
    GROUPS: {"group_key": 128, "home_dir": 512, "folder_names": 512},
    USERS: {"user_id": 128},
}


def is_request_for(spec: TableSpec, *verbs: str) -> Column:
    """Return a predicate matching requests on table ``spec``, optionally restricted to ``verbs``."""
    actions = [
        action
        for action, (table, verb) in ACTIONS.items()
        if table == spec and (not verbs or verb in verbs)
    ]
    return F.col("action").isin(actions)


def _clean_keys(keys: Column | str) -> Column:
    return F.array_distinct(
        F.filter(F.transform(keys, lambda key: strip(key)), lambda key: key != "")
    )


def extract_form_rows(requests: DataFrame, spec: TableSpec, verb: str) -> DataFrame:
    """Select the ``add`` or ``update`` requests for one table, mapping form fields to its column names."""
    fields = [F.col(KEY_FIELD[spec]).alias(spec.key), *spec.values]
    return requests.filter(is_request_for(spec, verb)).select(*REQUEST_ORDER, *fields)


def explode_delete_keys(requests: DataFrame, spec: TableSpec) -> DataFrame:
    """Explode each delete request on the table into one row per distinct key."""
    return requests.filter(is_request_for(spec, "delete")).select(
        F.explode(_clean_keys("delete_keys")).alias(spec.key)
    )


def count_referenced_keys(requests: DataFrame) -> Tables:
    """Count the ``requests`` that reference each group key and user key in any field."""

    def count_keys(spec: TableSpec, *fields: str) -> DataFrame:
        delete_keys = F.coalesce(
            F.when(is_request_for(spec, "delete"), F.col("delete_keys")), F.array()
        )
        keys = _clean_keys(F.concat(F.array(*fields), delete_keys))
        return count_occurrences(
            requests.select(F.explode(keys).alias(spec.key)), "requests"
        )

    return Tables(
        count_keys(GROUPS, "group_key", "user_group"), count_keys(USERS, "user_id")
    )


def find_field_errors(requests: DataFrame) -> DataFrame:
    """Return ``(request_id, field_name, reason)`` for each add or update field that is missing or too long."""
    error_dfs = [
        check_fields(
            requests.filter(is_request_for(spec, "add", "update")),
            REQUIRED_FIELDS[spec],
            FIELD_LIMITS[spec],
        )
        for spec in (GROUPS, USERS)
    ]
    return union_rows(*error_dfs).select("request_id", "field_name", "reason")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request and key, with ``table_name``, ``verb``, ``row_key`` and the trimmed values.

    ``outcome`` is set for requests that fail regardless of table state, and is null for those that need evaluation.
    """
    verb = F.coalesce(
        *[
            F.when(F.col("action") == action, verb)
            for action, (_, verb) in ACTIONS.items()
        ]
    )
    raw_key = F.coalesce(
        *[
            F.when(is_request_for(spec), F.col(field))
            for spec, field in KEY_FIELD.items()
        ]
    )
    keys = F.when(verb == "delete", F.col("delete_keys")).otherwise(F.array(raw_key))
    parsed_df = requests.select(
        *REQUEST_ORDER,
        first_matching_label(
            **{spec.name: is_request_for(spec) for spec in KEY_FIELD}
        ).alias("table_name"),
        verb.alias("verb"),
        F.explode_outer(_clean_keys(keys)).alias("row_key"),
        *[
            F.when(is_request_for(spec, "add", "update"), strip_to_null(name)).alias(
                name
            )
            for spec in (USERS, GROUPS)
            for name in spec.values
        ],
    )
    is_delete = F.col("verb") == "delete"
    outcome = first_matching_label(
        unknown_action=F.isnull("verb"),
        nothing_selected=is_delete & F.isnull("row_key"),
        key_required=F.isnull("row_key"),
        group_required=(F.col("table_name") == USERS.name)
        & ~is_delete
        & F.isnull("user_group"),
    )
    return parsed_df.withColumn("outcome", outcome).fillna("", ["row_key"])
