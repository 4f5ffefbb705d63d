from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest

from keyflow.operators import lockouts, sessions
from keyflow.operators.events import Timelines
from keyflow.operators.lock_state import LockoutPolicy
from keyflow.operators.skew import HOT_KEY_SETTING
from keyflow.plans import logins
from keyflow.plans.definitions import build_definition_sql
from tests import odd_rows, one_by_one
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    run_duckdb_query,
    collect_tuples,
    write_tables,
)


def make_events_df(spark, *events):
    """Build a login events DataFrame for a single user from ``(ts, kind)`` pairs."""
    return create_df(
        spark,
        "login_events",
        [(n, ts, "kim", kind, 1, ts) for n, (ts, kind) in enumerate(events)],
    )


def test_lockout_blocks_valid_login_and_next_failure_relocks(spark):
    events_df = make_events_df(
        spark,
        *[(timestamp_at(minute), "failure") for minute in range(5)],
        (timestamp_at(13), "success"),
        (timestamp_at(14), "failure"),
    )
    outcomes_df = lockouts.detect_lockouts(events_df)
    assert [row[3:] for row in sorted(collect_tuples(outcomes_df))[3:]] == [
        ("failed", 1, None),
        ("locked", 0, timestamp_at(14)),
        ("blocked", 0, timestamp_at(14)),
        ("locked", 0, timestamp_at(24)),
    ]
    assert_rows_equal(
        lockouts.lock_status(outcomes_df, timestamp_at(13, micros=1)),
        [("kim", 0, timestamp_at(14), True, 59)],
    )
    assert_rows_equal(
        lockouts.lock_status(outcomes_df, timestamp_at(24)),
        [("kim", 0, timestamp_at(24), False, 0)],
    )


def test_lockout_state_is_preserved_across_long_timeline(spark):
    events_df = make_events_df(
        spark, *[(timestamp_at(minute), "failure") for minute in range(1000)]
    )
    outcomes = ["failed"] * 4 + (["locked"] + ["blocked"] * 9) * 100
    assert_rows_equal(
        lockouts.detect_lockouts(events_df).select("event_id", "outcome"),
        enumerate(outcomes[:1000]),
    )


def test_lockouts_can_ignore_service_errors_and_key_by_browser(spark):
    events_df = make_events_df(
        spark, (timestamp_at(0), "service_error"), (timestamp_at(1), "failure")
    )
    outcomes_df = lockouts.detect_lockouts(
        events_df, LockoutPolicy(1, count_service_errors=False), key="browser_id"
    )
    assert_rows_equal(
        outcomes_df.select("event_id", "browser_id", "outcome"),
        [(0, 1, "ignored"), (1, 1, "locked")],
    )


@pytest.mark.parametrize("settings", [{"max_attempts": 0}, {"lock_time": timedelta(0)}])
def test_policy_rejects_zero_max_attempts_or_lock_time(settings):
    with pytest.raises(ValueError):
        LockoutPolicy(**settings)


@pytest.mark.parametrize(
    ("max_attempts", "lock_minutes", "last_pointers"), [(5, 10, 0), (1, 25, 200)]
)
def test_portal_replay_matches_sequential_reference(
    spark,
    either_size,
    configure,
    monkeypatch,
    max_attempts,
    lock_minutes,
    last_pointers,
):
    monkeypatch.setattr("keyflow.operators.lock_state.LAST_POINTERS", last_pointers)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "64"})
    events = odd_rows.login_events(Random(max_attempts), count=800)
    lock_time = timedelta(minutes=lock_minutes)
    timeout = timedelta(minutes=15)
    policy = LockoutPolicy(max_attempts, lock_time)
    replayed_df = sessions.replay_portal(
        create_df(spark, "login_events", events), policy, timeout
    )
    assert_rows_equal(
        replayed_df,
        one_by_one.reference_portal_replay(events, max_attempts, lock_time, timeout),
    )


def test_hot_key_without_failures_is_never_locked(spark, as_if_large):
    outcomes_df = lockouts.detect_lockouts(
        make_events_df(spark, *[(timestamp_at(0), "success")] * 10)
    )
    assert_rows_equal(
        outcomes_df.select("outcome", "attempts_left", "lock_until"),
        [("success", 5, None)] * 10,
    )


def test_event_arrays_stay_within_limit_when_hot_keys_outnumber_partitions(
    spark, configure
):
    configure({HOT_KEY_SETTING: "6"})
    rows = [
        (100 * user + n, timestamp_at(n), f"user{user}", "failure", 1, timestamp_at(n))
        for user in range(40)
        for n in range(user % 20)
    ]
    timelines = Timelines.of(create_df(spark, "login_events", rows), "principal")
    for arrays_df in (timelines.split()[0], timelines.stretches()):
        assert arrays_df.selectExpr("max(size(events))").first()[0] == 6
    expected_outcomes = ["failed"] * 4 + (["locked"] + ["blocked"] * 9) * 2
    outcomes_df = lockouts.detect_lockouts(
        create_df(spark, "login_events", rows)
    ).select("event_id", "outcome")
    assert_rows_equal(
        outcomes_df,
        [(event_id, expected_outcomes[event_id % 100]) for event_id, *_ in rows],
    )


def test_activity_does_not_extend_a_session(spark):
    events_df = make_events_df(
        spark,
        (timestamp_at(0), "success"),
        (timestamp_at(30), "view"),
        (timestamp_at(30, micros=1), "view"),
        (timestamp_at(31), "logout"),
    )
    states = [
        row[-1] for row in sorted(collect_tuples(sessions.label_sessions(events_df)))
    ]
    assert states == ["active", "active", "expired", "logged_out"]
    assert_rows_equal(
        sessions.list_sessions(events_df),
        [(0, "kim", timestamp_at(0), timestamp_at(30), "timeout", 1)],
    )


def test_adjacent_sessions_do_not_overlap(spark):
    intervals = [
        (timestamp_at(0), timestamp_at(10)),
        (timestamp_at(10), timestamp_at(60)),
        (timestamp_at(5), timestamp_at(5)),
        (timestamp_at(59), timestamp_at(121)),
    ]
    hourly_df = sessions.hourly_concurrency(
        create_df(spark, "login_time timestamp, end_time timestamp", intervals)
    )
    assert_rows_equal(
        hourly_df,
        [(timestamp_at(0), 3, 2), (timestamp_at(60), 1, 1), (timestamp_at(120), 1, 1)],
    )


@pytest.mark.parametrize(
    "job",
    [
        logins.login_session_labels,
        logins.login_sessions,
        logins.admin_request_session_audit,
        logins.admin_access_gate,
    ],
)
def test_jobs_match_reference_sql_with_hot_keys(spark, as_if_large, tmp_path, job):
    folder = write_tables(
        tmp_path, **odd_rows.generate_all_tables(Random(6), first_id=0)
    )
    assert_rows_equal(
        job(spark, folder),
        run_duckdb_query(folder, build_definition_sql(job.__name__))[1],
    )
