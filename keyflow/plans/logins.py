"""Jobs that analyze the portal's access log."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.times import timestamp_literal
from keyflow.operators import access, failures, lockouts, sessions
from keyflow.operators.lock_state import LockoutPolicy
from keyflow.operators.relation import USERS
from keyflow.operators.sessions import SESSION_TIMEOUT
from keyflow.sources.scratch import tidy
from keyflow.sources.tables import Source, load


def _load_events(spark: SparkSession, source: Source) -> DataFrame:
    return load(
        spark,
        source,
        "login_events",
        "event_id",
        "ts",
        "principal",
        "kind",
        "browser_id",
    )


@tidy
def portal_access_replay(
    spark: SparkSession,
    source: Source,
    *,
    max_attempts: int = LockoutPolicy.max_attempts,
    lock_time: timedelta = LockoutPolicy.lock_time,
    timeout: timedelta = SESSION_TIMEOUT,
) -> DataFrame:
    """Replay each browser's events against the portal's login, lockout, expiry and logout rules."""
    return sessions.replay_portal(
        _load_events(spark, source), LockoutPolicy(max_attempts, lock_time), timeout
    )


@tidy
def login_lockouts(
    spark: SparkSession,
    source: Source,
    *,
    max_attempts: int = LockoutPolicy.max_attempts,
    lock_time: timedelta = LockoutPolicy.lock_time,
    count_service_errors: bool = LockoutPolicy.count_service_errors,
    key: str = "principal",
) -> DataFrame:
    """Return the outcome of every login attempt under a policy that locks accounts after repeated failures."""
    policy = LockoutPolicy(max_attempts, lock_time, count_service_errors)
    return lockouts.detect_lockouts(_load_events(spark, source), policy, key)


@tidy
def login_lock_status(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = datetime(2025, 3, 14, 10, tzinfo=timezone.utc),
) -> DataFrame:
    """Report which accounts are locked at ``as_of`` and their remaining lock time."""
    events_as_of = _load_events(spark, source).filter(
        F.col("ts") <= timestamp_literal(as_of)
    )
    return lockouts.lock_status(lockouts.detect_lockouts(events_as_of), as_of)


@tidy
def lockout_policy_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare outcomes for per-account and per-browser lockouts, with and without counting service errors."""
    return lockouts.compare_policies(_load_events(spark, source))


@tidy
def lockout_daily_by_group(spark: SparkSession, source: Source) -> DataFrame:
    """Count attempts, successes and lockouts by day and user group."""
    users = load(spark, source, "user_master", *USERS.columns)
    return lockouts.daily_lockouts_by_group(login_lockouts(spark, source), users)


@tidy
def login_session_labels(
    spark: SparkSession, source: Source, *, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Label each event as occurring in an active session, after session expiry, or while logged out."""
    return sessions.label_sessions(_load_events(spark, source), timeout)


@tidy
def login_sessions(
    spark: SparkSession, source: Source, *, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Return every session with its end time, end reason and page views."""
    return sessions.list_sessions(_load_events(spark, source), timeout)


@tidy
def login_concurrent_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the portal's hourly session count and peak concurrency."""
    return sessions.hourly_concurrency(login_sessions(spark, source))


@tidy
def approx_session_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily percentiles of time to logout, to assess whether the session timeout is long enough."""
    return sessions.session_duration_percentiles(login_sessions(spark, source))


@tidy
def admin_access_gate(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each successful login belongs to an administrator."""
    return access.authorize_logins(
        _load_events(spark, source), load(spark, source, "allow_list")
    )


@tidy
def admin_request_session_audit(
    spark: SparkSession, source: Source, *, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Check whether each change request came from an administrator who was logged in at the time."""
    requests = load(spark, source, "admin_requests", "request_id", "ts", "principal")
    return access.audit_requests(
        requests,
        _load_events(spark, source),
        load(spark, source, "allow_list"),
        timeout,
    )


@tidy
def approx_top_failing_principals(
    spark: SparkSession, source: Source, *, share: float = 1 / 500
) -> DataFrame:
    """Find accounts with a disproportionate share of failed logins, which suggests an attack or a broken script."""
    return failures.top_failing_principals(_load_events(spark, source), share)


@tidy
def login_failure_model(
    spark: SparkSession,
    source: Source,
    *,
    train_until: datetime = datetime(2025, 3, 22, tzinfo=timezone.utc),
) -> DataFrame:
    """Score each attempt's failure probability, to distinguish anomalous failures from routine typos."""
    return failures.score_attempts(_load_events(spark, source), train_until)
