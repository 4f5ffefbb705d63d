"""Access checks against the admin-managed allow-list. Its ``pid`` entries are matched exactly, without normalization."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import first_matching_label, strip, strip_to_null
from keyflow.operators.events import with_principal
from keyflow.operators.integrity import flag_existing_keys
from keyflow.operators.ordering import LastNonNull, running
from keyflow.operators.relational import union_rows
from keyflow.operators.sessions import (
    BOUNDARY_EVENT_KINDS,
    SESSION_TIMEOUT,
    is_expired,
    session_boundary,
)
from keyflow.operators.skew import skew_join
from keyflow.sources.scratch import materialize


def allowed_principals(allow_list: DataFrame, key: str) -> DataFrame:
    """Return the distinct, non-empty allow-list entries in a column named ``key``."""
    return (
        allow_list.filter(F.col("pid") != "").select(F.col("pid").alias(key)).distinct()
    )


def filter_allowed(
    df: DataFrame, allow_list: DataFrame, key: str = "principal"
) -> DataFrame:
    """Filter a batch or streaming DataFrame to rows whose ``key`` is on the allow-list."""
    if df.isStreaming:
        return df.join(allowed_principals(allow_list, key), key, "left_semi")
    return skew_join(df, allowed_principals(allow_list, key), key, "left_semi")


def authorize_logins(events: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Return distinct successful logins, flagged as ``admitted`` if the principal is on the allow-list."""
    logins = events.filter(F.col("kind") == "success").select(
        "event_id", "ts", strip("principal").alias("principal")
    )
    return flag_existing_keys(
        logins.distinct(),
        allowed_principals(allow_list, "principal"),
        "principal",
        "admitted",
    )


def audit_requests(
    requests: DataFrame,
    events: DataFrame,
    allow_list: DataFrame,
    timeout: timedelta = SESSION_TIMEOUT,
) -> DataFrame:
    """Check whether each request came from an allow-listed principal with an active session.

    The as-of join unions the requests with their principals' login and logout events and scans them in time order.
    """
    normalized = requests.select(
        "request_id", "ts", strip_to_null("principal").alias("principal")
    )
    boundaries = with_principal(
        events.filter(F.col("kind").isin(*BOUNDARY_EVENT_KINDS))
    )
    boundaries = boundaries.select(
        "principal", "ts", "event_id", session_boundary().alias("_border")
    )
    boundaries = skew_join(
        boundaries, normalized.select("principal").distinct(), "principal", "left_semi"
    ).distinct()
    flagged = flag_existing_keys(
        normalized, allowed_principals(allow_list, "principal"), "principal", "_listed"
    )
    timeline = materialize(union_rows(flagged, boundaries))
    # Events have a null request_id and nulls sort first, so they precede requests with the same timestamp.
    filled = running(
        timeline,
        ["principal"],
        ["ts", "request_id", "event_id"],
        {"_last": LastNonNull(F.col("_border"))},
    )

    login_time = F.col("_last.login_time")
    verdict = first_matching_label(
        anonymous=F.isnull("principal"),
        not_listed=~F.col("_listed"),
        logged_out=login_time.isNull(),
        expired=is_expired(login_time, timeout),
        allowed=F.lit(True),
    )
    return filled.dropna(subset=["request_id"]).select(
        "request_id", login_time, verdict.alias("verdict")
    )
