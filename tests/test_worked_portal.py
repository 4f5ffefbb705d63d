"""Test the user, request and login jobs against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from keyflow.plans import browse, logins, requests
from tests.support import assert_rows_equal, timestamp_at, write_tables

EDITED_TABLES = {
    "group_master": [
        ("ops", "/ops", None),
        ("twin", "/ops", None),
        ("lab", "/lab", None),
        ("old", "/old", "x"),
    ],
    "group_edits": [
        (1, None, "ops", "/ops", None),
        (2, None, "twin", "/ops", None),
        (4, None, "lab", "/lab", None),
        (3, None, "lab", "/lab", ""),
        (5, None, "Ops", "/new", None),
        (6, None, " ", None, None),
    ],
    "user_master": [("kim", "ops"), ("lee", "lab"), ("max", "old"), ("noa", None)],
    "user_edits": [
        (1, None, "kim", "twin"),
        (2, None, "lee", "lab"),
        (3, None, "max", "old"),
        (4, None, "noa", "Ops"),
    ],
}


def assign_request_ids(*payloads: dict) -> list[dict]:
    return [
        {"request_id": request_id, **payload}
        for request_id, payload in enumerate(payloads)
    ]


def make_events(*events: tuple) -> list[tuple]:
    """Build login event rows from ``(minute, principal, event_type, browser)`` tuples."""
    return [
        (event_id, timestamp_at(minute), *rest, timestamp_at(minute))
        for event_id, (minute, *rest) in enumerate(events)
    ]


def test_field_length_limits_count_untrimmed_code_points(spark, tmp_path):
    payloads = assign_request_ids(
        {
            "action": "add_group",
            "group_key": "😀" * 128,
            "home_dir": "x" * 512,
            "user_id": "x" * 999,
        },
        {
            "action": "update_group",
            "group_key": "x" * 128 + " ",
            "folder_names": "x" * 513,
        },
        {"action": "add_user", "user_id": "　" * 129, "user_group": "x" * 999},
        {"action": "update_user", "user_id": "kim"},
        {"action": "ADD_USER"},
    )
    expected = [(1, "group_key", "too_long"), (1, "folder_names", "too_long")]
    expected += [(2, "user_id", "required"), (3, "user_group", "required")]
    assert_rows_equal(
        requests.request_field_checks(
            spark, write_tables(tmp_path, admin_requests=payloads)
        ),
        expected,
    )


def test_request_is_counted_once_per_distinct_key(spark, tmp_path):
    payloads = assign_request_ids(
        {
            "action": "delete_groups",
            "group_key": "ops",
            "delete_keys": ["ops ", None, "", "LAB"],
        },
        {"action": "delete_users", "delete_keys": ["kim", "kim", "ops"]},
        {"user_id": "\tkim", "user_group": "ops", "delete_keys": ["unused"]},
    )
    expected = [("groups", "ops", 2, True), ("groups", "LAB", 1, False)]
    expected += [("users", "kim", 2, True), ("users", "ops", 1, False)]
    assert_rows_equal(
        requests.request_key_exists(
            spark, write_tables(tmp_path, admin_requests=payloads, **EDITED_TABLES)
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("term", "page", "expected"),
    [
        ("U_", 2, [("u5", "ops", 7, 2), ("u6", "ops", 7, 2)]),
        ("U_", 99, [(None, None, 7, 2)]),
        ("nobody", 1, [(None, None, 0, 1)]),
    ],
)
def test_search_page_always_includes_totals(spark, tmp_path, term, page, expected):
    input_dir = write_tables(
        tmp_path, user_master=[("kim", "ops"), *[(f"u{n}", "ops") for n in range(7)]]
    )
    assert_rows_equal(
        browse.user_search_page(spark, input_dir, term=term, page=page, per_page=5),
        expected,
    )


def test_allow_list_entries_are_not_normalized(spark, tmp_path):
    events = make_events(
        *[(0, name, "success", 1) for name in (" kim", "Kim", "lee", " ", None)],
        (0, "kim", "failure", 1),
    )
    input_dir = write_tables(
        tmp_path,
        login_events=events * 2,
        allow_list=zip(["kim", "kim", " lee", "", None]),
    )
    expected = [
        (event_id, timestamp_at(0), name, name == "kim")
        for event_id, name in enumerate(["kim", "Kim", "lee", "", None])
    ]
    assert_rows_equal(logins.admin_access_gate(spark, input_dir), expected)


def test_session_is_valid_for_exactly_thirty_minutes_after_login(spark, tmp_path):
    cases = [
        ("kim", timestamp_at(0, micros=-1), None, "logged_out"),
        ("kim", timestamp_at(0), timestamp_at(0), "allowed"),
        (" kim", timestamp_at(30), timestamp_at(0), "allowed"),
        ("kim", timestamp_at(30, micros=1), timestamp_at(0), "expired"),
        ("kim", timestamp_at(40), None, "logged_out"),
        ("lee", timestamp_at(1), timestamp_at(0), "not_listed"),
        (" ", timestamp_at(1), None, "anonymous"),
    ]
    input_dir = write_tables(
        tmp_path,
        login_events=make_events(
            (0, "kim", "success", 1), (40, "kim", "logout", 2), (0, "lee", "success", 3)
        ),
        admin_requests=assign_request_ids(
            *[{"principal": principal, "ts": ts} for principal, ts, *_ in cases]
        ),
        allow_list=[("kim",)],
    )
    assert_rows_equal(
        logins.admin_request_session_audit(spark, input_dir),
        [(n, *case[2:]) for n, case in enumerate(cases)],
    )


def test_lockout_outcomes_differ_by_policy(spark, tmp_path):
    failures = [(minute, "kim", "failure", 1) for minute in range(4)]
    events = make_events(
        *failures,
        (4, "kim", "service_error", 2),
        (5, "lee", "failure", 1),
        (6, "kim", "success", 2),
    )
    expected = [
        ("principal", True, 0, 5, 1, 1, 0, 1),
        ("principal", False, 1, 5, 0, 0, 1, 0),
        ("browser", True, 1, 5, 1, 0, 0, 1),
        ("browser", False, 1, 4, 1, 0, 1, 1),
    ]
    assert_rows_equal(
        logins.lockout_policy_comparison(
            spark, write_tables(tmp_path, login_events=events)
        ),
        expected,
    )


def test_lockout_persists_past_midnight(spark, tmp_path):
    midnight = 15 * 60
    failures = [(midnight - minutes, "kim", "failure", 1) for minutes in range(1, 6)]
    events = make_events(
        *failures,
        *[(midnight, name, "success", 1) for name in ("kim", "noa", "stranger")],
    )
    expected = [
        (date(2025, 3, 14), "ops", 5, 0, 1, 0, 1),
        (date(2025, 3, 15), "ops", 1, 0, 0, 1, 0),
        (date(2025, 3, 15), None, 2, 2, 0, 0, 0),
    ]
    assert_rows_equal(
        logins.lockout_daily_by_group(
            spark, write_tables(tmp_path, login_events=events, **EDITED_TABLES)
        ),
        expected,
    )
