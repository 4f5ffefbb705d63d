from __future__ import annotations

from random import Random

import pyarrow.parquet as pq

from keyflow.operators import replay
from keyflow.operators.buckets import BUCKET_BYTES_CONF
from keyflow.plans.inputs import load_stored_tables
from keyflow.plans.requests import (
    admin_request_final_tables,
    admin_request_replay,
    user_group_history,
)
from keyflow.sources.publish import Publication
from keyflow.sources.tables import load
from tests import odd_rows
from tests.one_by_one import ReferenceRequestProcessor
from tests.support import assert_rows_equal, timestamp_at, measured, write_tables


def load_admin(folder) -> ReferenceRequestProcessor:
    groups, users, requests = (
        pq.read_table(f"{folder}/{table}.parquet").to_pylist()
        for table in ("group_master", "user_master", "admin_requests")
    )
    return ReferenceRequestProcessor(
        [row.values() for row in groups], [row.values() for row in users], requests
    )


def flatten_user_periods(reference: ReferenceRequestProcessor) -> list[tuple]:
    return [
        (user, n, *period)
        for user, periods in reference.periods.items()
        for n, period in enumerate(periods, start=1)
    ]


def test_sample_log_replay_matches_sequential_reference(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.01")
    reference = load_admin(folder)
    assert_rows_equal(
        admin_request_replay(spark, folder, output=str(tmp_path)), reference.outcomes
    )
    publication = Publication(spark, str(tmp_path))
    assert_rows_equal(publication.read("users"), reference.users.items())
    assert_rows_equal(
        publication.read("groups"),
        [(key, *values) for key, values in reference.groups.items()],
    )
    rejected = [
        row[:3] for row in reference.outcomes if row[2] not in replay.ACCEPTED_OUTCOMES
    ]
    assert_rows_equal(
        publication.read("rejected").select("request_id", "row_key", "outcome"),
        rejected,
    )


def test_sample_log_membership_history_matches_sequential_reference(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    assert_rows_equal(
        user_group_history(spark, folder), flatten_user_periods(load_admin(folder))
    )


def test_conflicting_requests_on_few_keys_match_sequential_reference(
    spark, either_size, tmp_path
):
    requests = odd_rows.generate_change_requests(Random(8), count=300)
    folder = write_tables(
        tmp_path,
        group_master=odd_rows.groups(),
        user_master=odd_rows.users(),
        admin_requests=requests,
    )
    reference = load_admin(folder)
    stored = load_stored_tables(spark, folder)
    assert len({outcome for _, _, outcome, _ in reference.outcomes}) == 11

    outcomes_df = replay.replay_requests(load(spark, folder, "admin_requests"), stored)
    assert_rows_equal(
        outcomes_df.select("request_id", "row_key", "outcome", "user_count"),
        reference.outcomes,
    )
    groups_df, users_df = replay.build_final_tables(outcomes_df, stored)
    assert_rows_equal(
        groups_df, [(key, *values) for key, values in reference.groups.items()]
    )
    assert_rows_equal(users_df, reference.users.items())
    assert_rows_equal(
        replay.membership_history(outcomes_df, stored.child),
        flatten_user_periods(reference),
    )


def test_each_delete_depends_on_previous_delete(spark, tmp_path):
    """Each ``add_user`` is rejected because the group was just deleted, so the group is empty at the next delete."""
    payloads = []
    for user in ("kim", "lee", "ray"):
        payloads += [
            {"action": "delete_groups", "delete_keys": ["ops"]},
            {"action": "add_user", "user_id": user, "user_group": "ops"},
            {"action": "add_group", "group_key": "ops", "home_dir": f"/{user}"},
        ]
    requests = [
        {"request_id": n, "ts": timestamp_at(0), **payload}
        for n, payload in enumerate(payloads)
    ]
    folder = write_tables(
        tmp_path, group_master=[("ops", "/ops", "in", 0)], admin_requests=requests
    )
    assert_rows_equal(
        admin_request_final_tables(spark, folder),
        [("groups", "ops", None, "/ray", None)],
    )


def test_correction_passes_read_small_fraction_of_log(
    spark, tmp_path, configure, monkeypatch
):
    """Among 40,000 unrelated requests, deleting ``old`` keeps ``kim`` in ``ops``, which requires a second pass."""
    configure({BUCKET_BYTES_CONF: "4000"})
    input_records = []
    original_correct = replay._correct

    def correct_with_metrics(*args):
        with measured(spark) as metrics:
            original_correct(*args)
        input_records.append(metrics["inputRecords"])

    monkeypatch.setattr(replay, "_correct", correct_with_metrics)
    groups = [
        (key, None, None, n)
        for n, key in enumerate(["old", "ops", *map(str, range(2000))])
    ]
    payloads = [
        {"action": "delete_groups", "delete_keys": ["old"]},
        *[
            {"action": "add_user", "user_id": f"u{n}", "user_group": str(n % 2000)}
            for n in range(40_000)
        ],
        {"action": "update_user", "user_id": "kim", "user_group": "old"},
        {"action": "delete_groups", "delete_keys": ["ops"]},
    ]
    requests = [
        {"request_id": n, "ts": timestamp_at(0), **payload}
        for n, payload in enumerate(payloads)
    ]
    folder = write_tables(
        tmp_path,
        group_master=groups,
        user_master=[("kim", "ops", 0)],
        admin_requests=requests,
    )
    assert_rows_equal(admin_request_replay(spark, folder), load_admin(folder).outcomes)
    assert len(input_records) == 2 and 0 < max(input_records) < len(requests) / 10


def test_bucketed_replay_handles_long_chain_of_dependent_deletes(
    spark, tmp_path, configure, monkeypatch
):
    """Each user can move to the previous group only if deleting that group was rejected."""
    configure({BUCKET_BYTES_CONF: "500"})
    monkeypatch.setattr(replay, "REVISIONS_PER_PATCH", 2)
    payloads = [{"action": "delete_groups", "delete_keys": ["g0"]}]
    for n in range(1, 5):
        payloads += [
            {"action": "update_user", "user_id": f"u{n}", "user_group": f"g{n - 1}"},
            {"action": "delete_groups", "delete_keys": [f"g{n}"]},
        ]
    folder = write_tables(
        tmp_path,
        group_master=[(f"g{n}", None, None, n) for n in range(5)],
        user_master=[(f"u{n}", f"g{n}", n) for n in range(1, 5)],
        admin_requests=[
            {"request_id": n, "ts": timestamp_at(0), **payload}
            for n, payload in enumerate(payloads)
        ],
    )
    assert_rows_equal(admin_request_replay(spark, folder), load_admin(folder).outcomes)
