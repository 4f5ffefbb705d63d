"""Sessionize portal events. A session lasts from a successful login until a logout, the next login or the timeout.

The timeout is measured from the login: activity does not extend it, unlike in Spark's ``session_window``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.text import first_matching_label, strip
from keyflow.functions.times import (
    HOUR,
    SECOND,
    floor_timestamp,
    to_micros,
    seconds_between,
    add_duration,
    utc_date,
)
from keyflow.operators.events import (
    ATTEMPT_KINDS,
    EVENT_ORDER,
    Timelines,
    with_principal,
)
from keyflow.operators.lock_state import LockoutPolicy, track_locks
from keyflow.operators.lockouts import attempt_outcome
from keyflow.operators.ordering import LastNonNull

SESSION_TIMEOUT = timedelta(minutes=30)
BOUNDARY_EVENT_KINDS = ("success", "logout")
PERCENTILES = (50, 90, 99)


def session_boundary() -> Column:
    """Return a struct whose ``login_time`` is ``ts`` for a login and null for a logout. Other events yield null."""
    login_time = F.when(F.col("kind") == "success", F.col("ts"))
    return F.when(
        F.col("kind").isin(*BOUNDARY_EVENT_KINDS),
        F.struct(login_time.alias("login_time"), "event_id"),
    )


def is_expired(login_time: Column | str, timeout: timedelta, ts: str = "ts") -> Column:
    """Return whether ``ts`` is strictly more than ``timeout`` after the login."""
    return F.col(ts) > add_duration(login_time, timeout)


def _build_principal_timelines(events: DataFrame) -> Timelines:
    return Timelines.of(
        with_principal(events.select("event_id", "principal", "ts", "kind")),
        "principal",
    )


def label_sessions(
    events: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Label each distinct event with its account's ``login_time`` and session state: active, expired or logged out."""
    labelled = _build_principal_timelines(events).running(
        _border=LastNonNull(session_boundary())
    )
    return _with_session_state(labelled, F.col("_border.login_time"), timeout)


def label_event_chunks(
    chunks: DataFrame, initial_login: Column, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Label events as in ``label_sessions``, given chunks with a ``principal``, ``stretch`` and sorted ``events``.

    ``stretch`` is the chunk number, and ``initial_login`` is the login time in effect at the start of each chunk.
    """
    events = chunks.select(
        "principal", "stretch", initial_login.alias("_before"), F.inline("events")
    )
    boundary = LastNonNull(session_boundary()).over(
        Window.partitionBy("principal", "stretch").orderBy(*EVENT_ORDER)
    )
    login_time = F.when(F.isnull("_border"), F.col("_before")).otherwise(
        F.col("_border.login_time")
    )
    return _with_session_state(
        events.withColumn("_border", boundary), login_time, timeout
    )


def _with_session_state(
    events: DataFrame, login_time: Column, timeout: timedelta
) -> DataFrame:
    state = first_matching_label(
        logged_out=login_time.isNull(),
        expired=is_expired(login_time, timeout),
        active=F.lit(True),
    )
    return events.select(
        "event_id",
        "principal",
        "ts",
        login_time.alias("login_time"),
        state.alias("session_state"),
    )


def list_sessions(events: DataFrame, timeout: timedelta = SESSION_TIMEOUT) -> DataFrame:
    """Return one row per successful login, with the session's end time, end reason and page view count."""
    kind = F.col("kind")
    labelled = _build_principal_timelines(
        events.filter(kind.isin("view", *BOUNDARY_EVENT_KINDS))
    ).running(_earlier=LastNonNull(session_boundary(), before=True))
    # An event belongs to the session that was open before it; a login also starts a new session.
    exploded = labelled.select(
        "*",
        F.posexplode(F.array("_earlier", session_boundary())).alias("_own", "_session"),
    )
    in_session = (F.col("_own") == 0) & ~is_expired("_session.login_time", timeout)
    sessions = (
        exploded.filter(F.isnotnull("_session.login_time"))
        .groupBy("_session.event_id", "principal", "_session.login_time")
        .agg(
            F.max(F.when(in_session & (kind == "logout"), F.col("ts"))).alias("logout"),
            F.max(F.when(in_session & (kind == "success"), F.col("ts"))).alias(
                "relogin"
            ),
            F.count_if(in_session & (kind == "view")).alias("page_views"),
        )
    )
    reason = first_matching_label(
        logout=F.isnotnull("logout"),
        relogin=F.isnotnull("relogin"),
        timeout=F.lit(True),
    )
    return sessions.select(
        "event_id",
        "principal",
        "login_time",
        F.coalesce("logout", "relogin", add_duration("login_time", timeout)).alias(
            "end_time"
        ),
        reason.alias("end_reason"),
        "page_views",
    )


def hourly_concurrency(sessions: DataFrame) -> DataFrame:
    """Return the number of active sessions and the peak concurrency for each UTC hour.

    Sessions are clipped to hour boundaries and aggregated with a two-level sweep line: timestamps within a second,
    then seconds within an hour. This caps each window partition at a million rows regardless of traffic.
    """
    inclusive_end = add_duration("end_time", -timedelta(microseconds=1))
    first_hour, last_hour = (
        F.unix_micros(floor_timestamp(ts, HOUR)) for ts in ("login_time", inclusive_end)
    )
    hour = F.timestamp_micros("_hour")
    ends_in_hour = F.col("end_time") < add_duration(hour, HOUR)
    boundaries = F.array(
        F.greatest("login_time", hour), F.when(ends_in_hour, F.col("end_time"))
    )
    start_count = F.count_if(F.col("_side") == 0)
    deltas = (
        sessions.filter(F.col("login_time") < F.col("end_time"))
        .withColumn(
            "_hour",
            F.explode(F.sequence(first_hour, last_hour, F.lit(to_micros(HOUR)))),
        )
        .select(F.posexplode(boundaries).alias("_side", "at"))
        .dropna(subset=["at"])
        .groupBy("at")
        .agg(
            start_count.alias("sessions"),
            (2 * start_count - F.count("*")).alias("change"),
        )
        .withColumn("peak", F.col("change"))
    )
    hourly = _roll_up_spans(_roll_up_spans(deltas, SECOND), HOUR)
    return hourly.select(
        F.col("at").alias("hour_start"),
        "sessions",
        F.col("peak").alias("peak_sessions"),
    )


def _roll_up_spans(spans: DataFrame, unit: timedelta) -> DataFrame:
    """Aggregate time spans by ``unit``. Each has a net ``change`` and a ``peak`` relative to its starting level."""
    prior_change = F.sum("change").over(
        Window.partitionBy("_unit").orderBy("at")
    ) - F.col("change")
    return (
        spans.withColumn("_unit", floor_timestamp("at", unit))
        .withColumn("peak", prior_change + F.col("peak"))
        .groupBy(F.col("_unit").alias("at"))
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("change").alias("change"),
            F.max("peak").alias("peak"),
        )
    )


def session_duration_percentiles(sessions: DataFrame) -> DataFrame:
    """Return approximate duration percentiles per UTC login day for sessions that ended in a logout."""
    estimates = F.percentile_approx(
        seconds_between("login_time", "end_time"), [p / 100 for p in PERCENTILES]
    )
    return (
        sessions.filter(F.col("end_reason") == "logout")
        .groupBy(utc_date("login_time").alias("login_day"))
        .agg(
            F.count("*").alias("sessions"),
            *[
                estimates[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(PERCENTILES)
            ],
        )
    )


def replay_portal(
    events: DataFrame,
    policy: LockoutPolicy = LockoutPolicy(),
    timeout: timedelta = SESSION_TIMEOUT,
) -> DataFrame:
    """Replay events per browser, returning each event's outcome and the resulting browser state.

    Lockouts do not depend on sessions, so they are computed first. Successful logins outside a lockout start sessions.
    """
    kind = F.col("kind")
    username = F.when(kind == "success", strip("principal")).alias("_name")
    timelines = Timelines.of(
        events.select("event_id", "browser_id", "ts", "kind", username), "browser_id"
    )
    is_login = (kind == "success") & ~F.col("in_lock")
    boundary = F.when(
        is_login | (kind == "logout"),
        F.struct(F.when(is_login, F.col("ts")).alias("time"), "_name"),
    )
    labelled = timelines.with_events(track_locks(timelines, policy)).running(
        _login=LastNonNull(boundary),
        _earlier=LastNonNull(boundary, before=True),
        _last_seen=LastNonNull(F.col("ts"), before=True),
    )

    is_logged_in = (~is_expired("_login.time", timeout)).eqNullSafe(True)
    is_newly_expired = is_expired("_earlier.time", timeout) & ~is_expired(
        "_earlier.time", timeout, "_last_seen"
    )
    outcome = first_matching_label(
        served=(kind == "view") & is_logged_in,
        denied=kind == "view",
        logged_out=kind == "logout",
        ignored=~kind.isin(*ATTEMPT_KINDS).eqNullSafe(True),
    )
    return labelled.select(
        "event_id",
        "browser_id",
        F.coalesce(outcome, attempt_outcome(policy)).alias("outcome"),
        is_newly_expired.eqNullSafe(True).alias("session_expired"),
        F.when(is_logged_in, F.col("_login._name")).alias("username"),
        F.when(is_logged_in, F.col("_login.time")).alias("login_time"),
        F.col("failures").alias("login_attempts"),
        "lock_until",
    )
