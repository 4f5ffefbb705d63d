"""Row-by-row reference implementations used to verify the distributed operators."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import product


def edges(prices, rules, wildcard_mode: str) -> dict[str, str]:
    """Return the effective replacement for each key."""

    def trim(code):
        return code and code.strip(" ")

    observed_keys = {
        (
            trim(depot),
            *[sku and trim(sku[start:end]) for start, end in ((0, 4), (4, 8), (8, 11))],
        )
        for depot, sku, *_ in prices
    }
    domains = [
        {observed_key[i] for observed_key in observed_keys} - {None} for i in range(4)
    ]
    best_by_key = {}
    for *codes, rule_date in rules:
        conditions, targets = [trim(code) for code in codes[:4]], [
            trim(code) for code in codes[4:]
        ]
        for key in product(
            *[
                domain if code is None else [code]
                for code, domain in zip(conditions, domains)
            ]
        ):
            if (
                None not in conditions
                or wildcard_mode == "domain"
                or (wildcard_mode == "observed" and key in observed_keys)
            ):
                target = "".join(
                    old if new is None else new for old, new in zip(key, targets)
                )
                rank = (-(rule_date or date.min).toordinal(), target)
                best_by_key["".join(key)] = min(
                    best_by_key.get("".join(key), rank), rank
                )
    return {key: target for key, (_, target) in best_by_key.items()}


def reference_chain(
    start: str,
    successors: dict[str, str],
    max_depth: int | None = None,
    on_cycle: str = "close",
):
    """Return the expected chain resolution row for ``start``, or ``None`` if it is dropped."""
    path, status = [start], None
    while not status:
        target = successors.get(path[-1])
        if target is None:
            status = "resolved" if len(path) > 1 else "no_rule"
        elif target in path and on_cycle == "before_repeat":
            status = "cycle"
        elif len(path) - 1 == max_depth:
            status = "max_depth"
        else:
            status = "cycle" if target in path else None
            path.append(target)
    if status == "cycle" and on_cycle == "drop":
        return None
    return (
        start,
        path[-1],
        "->".join(path),
        len(path) - 1,
        status != "max_depth",
        status,
    )


class ReferenceRequestProcessor:
    """Apply change requests sequentially, tracking table state, outcomes and each user's membership periods."""

    ACTIONS = (
        "add_group",
        "update_group",
        "delete_groups",
        "add_user",
        "update_user",
        "delete_users",
    )

    def __init__(self, groups, users, requests):
        self.groups = {key: (home, folders) for key, home, folders, _ in groups}
        self.users = {key: group for key, group, _ in users}
        self.periods = {key: [[group, None, None]] for key, group in self.users.items()}
        self.outcomes = []
        for request in sorted(requests, key=lambda row: (row["ts"], row["request_id"])):
            self.outcomes += [
                (request["request_id"], *outcome) for outcome in self._handle(request)
            ]

    def _handle(self, request):
        action = request["action"]
        fields = {
            name: value.strip() or None
            for name, value in request.items()
            if isinstance(value, str)
        }
        if action not in self.ACTIONS:
            return [("", "unknown_action", None)]
        if action.startswith("delete"):
            keys = {key.strip() for key in request.get("delete_keys") or [] if key} - {
                ""
            }
            return [self._delete(action, key, request["ts"]) for key in keys] or [
                ("", "nothing_selected", None)
            ]
        key = fields.get("group_key" if action.endswith("group") else "user_id")
        return [(key or "", self._write(action, key, fields, request["ts"]), None)]

    def _write(self, action, key, fields, ts):
        is_user_action = action.endswith("user")
        is_insert = action.startswith("add")
        if not key:
            return "key_required"
        if is_user_action and not fields.get("user_group"):
            return "group_required"
        if is_insert == (key in (self.users if is_user_action else self.groups)):
            return "already_exists" if is_insert else "not_found"
        if not is_user_action:
            self.groups[key] = (fields.get("home_dir"), fields.get("folder_names"))
        elif fields["user_group"] not in self.groups:
            return "unknown_group"
        elif self.users.get(key) != fields["user_group"]:
            if not is_insert:
                self.periods[key][-1][2] = ts
            self.users[key] = fields["user_group"]
            self.periods.setdefault(key, []).append([fields["user_group"], ts, None])
        return "created" if is_insert else "updated"

    def _delete(self, action, key, ts):
        table = self.users if action == "delete_users" else self.groups
        if key not in table:
            return key, "not_found", None
        if table is self.users:
            self.periods[key][-1][2] = ts
        elif member_count := list(self.users.values()).count(key):
            return key, "in_use", member_count
        del table[key]
        return key, "deleted", None


def reference_portal_replay(
    events, max_attempts: int, lock_time: timedelta, timeout: timedelta
) -> list[tuple]:
    """Replay distinct events in order, returning each outcome and the resulting browser session state."""
    states, rows = {}, []
    for event_id, ts, principal, event_type, browser, _ in sorted(
        set(events), key=lambda row: (row[1], row[0])
    ):
        if browser is None:
            continue
        user, login_ts, attempts, locked_until = states.get(
            browser, (None, None, 0, None)
        )
        expired = login_ts is not None and ts - login_ts > timeout
        if expired or event_type == "logout":
            user = login_ts = None
        if event_type in ("view", "logout"):
            outcome = (
                "logged_out"
                if event_type == "logout"
                else "served" if login_ts else "denied"
            )
        elif (
            event_type in ("success", "failure", "service_error", "blank")
            and locked_until
            and ts < locked_until
        ):
            outcome = "blocked"
        elif event_type == "success":
            outcome = "success"
            user = principal and principal.strip()
            login_ts = ts
            attempts = 0
            locked_until = None
        elif event_type in ("failure", "service_error"):
            attempts += 1
            outcome, locked_until = (
                ("failed", locked_until)
                if attempts < max_attempts
                else ("locked", ts + lock_time)
            )
        else:
            outcome = "ignored"
        states[browser] = (user, login_ts, attempts, locked_until)
        rows.append((event_id, browser, outcome, expired, *states[browser]))
    return rows
