from __future__ import annotations

from datetime import date, timedelta
from random import Random
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from keyflow.operators.lock_state import LockoutPolicy
from keyflow.operators.lockouts import detect_lockouts
from keyflow.operators.relation import Tables
from keyflow.operators.sessions import label_sessions
from keyflow.operators.skew import HOT_KEY_SETTING
from keyflow.sources.publish import Publication
from keyflow.sources.scratch import materialize, save
from keyflow.streaming.arrivals import ALLOWED_DELAY, is_on_time
from keyflow.streaming.backfill import backfill
from keyflow.streaming.flips import DemandStream, EdgeStream
from keyflow.streaming.logins import AdminLoginCounts, LockoutStream, SessionLabelStream
from keyflow.streaming.users import UserRequestStream
from tests import odd_rows
from tests.support import (
    arrow_table,
    assert_rows_equal,
    timestamp_at,
    create_df,
    measured,
    collect_tuples,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes one file to a job's input directory and runs the job until it is processed."""

    def write_and_process(job, rows):
        pq.write_table(
            arrow_table(job.input_table, rows), tmp_path / f"{uuid4().hex}.parquet"
        )
        job.start(str(tmp_path)).awaitTermination()
        return Publication(job.spark, job.tables.location)

    return write_and_process


def make_event(event_id: int, minute: int, event_type: str, delay: int = 0) -> tuple:
    return (
        event_id,
        timestamp_at(minute),
        "kim",
        event_type,
        1,
        timestamp_at(minute + delay),
    )


def fail_once_after(job, method_name: str) -> None:
    """Inject one failure after the method's write but before Spark's commit, so that a restart replays the batch."""
    original_method = getattr(job, method_name)

    def call_then_fail(*args):
        original_method(*args)
        setattr(job, method_name, original_method)
        raise RuntimeError("stopped on purpose")

    setattr(job, method_name, call_then_fail)


def read_state_accounts(job) -> list[str]:
    """Return the sorted account names from the state store of a stopped job."""
    state_df = job.spark.read.format("statestore").load(
        f"{job.tables.location}/_accounts"
    )
    return sorted(
        name
        for (name,) in state_df.select(
            F.explode("value.groupState.principals")
        ).collect()
    )


def test_lockout_persists_across_restart_and_late_events_are_quarantined(
    spark, deliver
):
    job = LockoutStream(spark)
    tables = deliver(
        job,
        [
            *[make_event(n, n, "failure") for n in range(5)],
            make_event(7, 66, "failure"),
        ],
    )
    assert tables.read("outcomes").count() == 5
    job = LockoutStream(spark, tables.location)
    deliver(
        job,
        [
            make_event(7, 66, "failure"),
            make_event(5, 6, "success", delay=60),
            make_event(6, 20, "success", delay=61),
        ],
    )
    tables = job.finish()
    outcomes_df = (
        tables.read("outcomes")
        .filter("event_id >= 4")
        .select("event_id", "outcome", "lock_until")
    )
    assert_rows_equal(
        outcomes_df,
        [
            (4, "locked", timestamp_at(14)),
            (5, "blocked", timestamp_at(14)),
            (7, "locked", timestamp_at(76)),
        ],
    )
    assert_rows_equal(tables.read("late").select("event_id"), [(6,)])
    assert job.finish().read("outcomes").count() == 7


def test_running_stream_retains_login_state_for_days(spark, tmp_path):
    job = SessionLabelStream(spark)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = job.start(str(input_dir), every=timedelta(milliseconds=100))
    for file_index, rows in enumerate(
        [
            [make_event(1, 0, "success"), make_event(2, 90, "view")],
            [make_event(3, 5000, None)],
        ]
    ):
        pq.write_table(arrow_table("login_events", rows), tmp_path / "draft")
        (tmp_path / "draft").rename(input_dir / f"{file_index}.parquet")
        query.processAllAvailable()
    query.stop()
    labels_df = (
        job.finish().read("labels").select("event_id", "login_time", "session_state")
    )
    assert_rows_equal(
        labels_df,
        [
            (1, timestamp_at(0), "active"),
            (2, timestamp_at(0), "expired"),
            (3, timestamp_at(0), "expired"),
        ],
    )


def test_counts_events_exactly_once_after_failure_and_redelivery(spark, deliver):
    job = AdminLoginCounts(create_df(spark, "allow_list", [("kim",), ("kim",)]))
    fail_once_after(job, "commit_batch")
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        deliver(job, [make_event(1, 0, "success"), make_event(2, 5, "failure")])
    tables = deliver(
        job,
        [
            make_event(2, 5, "failure"),
            make_event(3, 9, "service_error"),
            make_event(4, 9, "failure", delay=61),
        ],
    )
    assert_rows_equal(tables.read("counts"), [("kim", timestamp_at(0), 1, 2)])


def test_late_arriving_older_rule_does_not_change_edges(spark, deliver):
    job = EdgeStream(create_df(spark, "price_data", [("D001", "00010000001")]))
    deliver(
        job, [(None, "0001", None, None, None, "0003", None, None, date(2025, 1, 1))]
    )
    tables = deliver(
        job,
        [("D001", "0001", "0000", "001", None, "0002", None, None, date(2024, 1, 1))],
    )
    assert_rows_equal(
        tables.read("edges"), [("D00100010000001", "D00100030000001", date(2025, 1, 1))]
    )


def test_failed_backfill_can_be_retried(spark):
    job = DemandStream(
        create_df(
            spark, "depot_sku string, final_depot_sku_flip string", [("Da", "Db")]
        )
    )
    rows = [("D", "ab"[n % 2], None, None, n) for n in range(10)]
    prices_df = create_df(spark, "price_data", [*rows, (None, "a", None, None, None)])
    fail_once_after(job, "commit_batch")
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        backfill(job, prices_df, F.col("planned_qty"), batches=2)
    tables = backfill(job, prices_df, F.col("planned_qty"), batches=2)
    assert_rows_equal(tables.read("totals"), [("Db", 10, 45, None)])
    assert tables.read("keyless").count() == 1


def test_deleted_user_can_be_recreated_in_later_batch(spark, deliver):
    groups_df = create_df(spark, "user_group string", zip(["ops", "lab"]))
    initial_tables = Tables(
        groups_df, create_df(spark, "user_master", [("kim", "ops")])
    )
    payloads = [
        {"action": "delete_users", "delete_keys": [" kim"]},
        {"action": "update_user", "user_id": "kim", "user_group": "ops"},
        {"action": "add_user", "user_id": "kim", "user_group": "none"},
        {"action": "add_user", "user_id": "kim", "user_group": "lab"},
    ]
    requests = [
        {"request_id": n, "ts": timestamp_at(-n), **payload}
        for n, payload in enumerate(payloads)
    ]
    job = UserRequestStream(initial_tables)
    assert deliver(job, requests[:1]).read("users").isEmpty()
    tables = deliver(job, requests[1:])
    assert_rows_equal(tables.read("users"), [("kim", "lab")])
    assert_rows_equal(
        tables.read("refused"), [(1, "kim", "not_found"), (2, "kim", "unknown_group")]
    )


def test_small_batch_avoids_full_scan_of_large_state(spark):
    keys_df = spark.range(1_000_000)
    job = DemandStream(
        keys_df.selectExpr(
            "concat('D', id) AS depot_sku", "concat('F', id) AS final_depot_sku_flip"
        )
    )
    prices_df = keys_df.selectExpr(
        "'D' depot",
        "string(id) sku",
        "date(null) price_date",
        "1.0 unit_price",
        "2 planned_qty",
    )
    job.commit_batch(prices_df, 0)
    single_row_df = materialize(prices_df.filter("sku = '777'"))
    with measured(spark) as metrics:
        job.commit_batch(single_row_df, 1)
    assert 0 < metrics["inputRecords"] < 200_000
    assert_rows_equal(
        job.tables.read("totals").filter("total_qty > 2"), [("F777", 2, 4, None)]
    )


def test_large_batch_joins_stored_tables_without_key_lookup(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    keys_df = spark.range(5000)
    job = DemandStream(
        keys_df.selectExpr(
            "concat('D', id) AS depot_sku", "concat('F', id) AS final_depot_sku_flip"
        )
    )
    date_expr = "if(id % 2 = 0, date'2024-01-01', null) price_date"
    prices_df = keys_df.selectExpr(
        "'D' depot", "string(id) sku", date_expr, "1.0 unit_price", "2 planned_qty"
    )
    job.commit_batch(prices_df.filter("sku < 4000"), 0)
    with measured(spark) as metrics:
        job.commit_batch(
            prices_df.filter("sku >= 1000").withColumn(
                "price_date", F.lit(None).cast("date")
            ),
            1,
        )
    assert metrics["shuffleWriteRecords"] < 4 * 5000
    totals_df = job.tables.read("totals").withColumn(
        "last_price_date", F.year("last_price_date")
    )
    row_counts = {n: (n < 4000) + (n >= 1000) for n in range(5000)}
    assert_rows_equal(
        totals_df,
        [
            (
                f"F{n}",
                row_counts[n],
                2 * row_counts[n],
                None if n % 2 or n >= 4000 else 2024,
            )
            for n in row_counts
        ],
    )


def test_accounts_without_failures_are_evicted_from_state(spark, deliver):
    job = LockoutStream(spark)
    deliver(job, [make_event(1, 0, "failure"), make_event(2, 70, "success")])
    assert read_state_accounts(job) == ["kim"]
    job.finish()
    assert read_state_accounts(job) == []


def test_failures_between_chained_queries_do_not_lose_or_duplicate_events(
    spark, deliver
):
    job = SessionLabelStream(spark)
    future_event = make_event(9, 900, "view", delay=-830)
    fail_once_after(job, "commit_verdicts")
    fail_once_after(job, "_hand_over")
    for rows in (
        [make_event(1, 0, "success"), future_event],
        [make_event(2, 20, "view", delay=55), make_event(3, 5, "logout")],
    ):
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            deliver(job, rows)
    tables = SessionLabelStream(spark, job.tables.location).finish()
    labels_df = tables.read("labels").select("event_id", "session_state")
    assert_rows_equal(labels_df, [(1, "active"), (2, "active"), (9, "expired")])
    assert_rows_equal(tables.read("late").select("event_id"), [(3,)])
    assert not spark.streams.active


@pytest.mark.parametrize(
    ("stream", "batch_operator", "rule"),
    [
        (
            LockoutStream,
            detect_lockouts,
            LockoutPolicy(3, timedelta(minutes=25), count_service_errors=False),
        ),
        (SessionLabelStream, label_sessions, timedelta(minutes=15)),
    ],
)
def test_stream_matches_batch_when_hot_keys_are_split(
    spark, configure, stream, batch_operator, rule
):
    events_df = create_df(
        spark, "login_events", odd_rows.login_events(Random(3), count=800)
    )
    expected = collect_tuples(
        batch_operator(events_df.filter(is_on_time(ALLOWED_DELAY)), rule)
    )
    configure({HOT_KEY_SETTING: "7"})
    tables = backfill(
        stream(spark, None, rule, state_entries=2),
        events_df,
        F.unix_micros("received_at"),
        batches=2,
    )
    assert_rows_equal(tables.read(stream.result_table), expected)


def test_small_backfill_limits_state_partitions_without_changing_session_config(
    spark, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "200"})
    job = AdminLoginCounts(create_df(spark, "allow_list", [("kim",)]), str(tmp_path))
    tables = backfill(
        job, create_df(spark, "login_events", [make_event(1, 0, "success")]), batches=1
    )
    assert_rows_equal(tables.read("counts"), [("kim", timestamp_at(0), 1, 0)])
    assert (
        len([*tmp_path.glob("_stream/state/0/[0-9]*")])
        == spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "200"


def test_state_reads_per_batch_are_independent_of_state_size(spark, tmp_path):
    job = LockoutStream(spark)
    input_dir = tmp_path / "inbox"
    state_metrics = []
    input_dir.mkdir()
    query = job.start(str(input_dir), every=timedelta(0))
    for batch, num_accounts in enumerate([200, 50, 2000, 50]):
        event_time = timestamp_at(120 * batch)
        rows = [
            (10_000 * batch + n, event_time, f"user{n}", "failure", 1, event_time)
            for n in range(num_accounts)
        ]
        pq.write_table(
            arrow_table(
                "login_events", [*rows, make_event(-batch, 120 * batch + 61, "view")]
            ),
            tmp_path / "draft",
        )
        (tmp_path / "draft").rename(input_dir / f"{batch}.parquet")
        query.processAllAvailable()
        (state,) = query.judging.lastProgress.stateOperators
        state_metrics.append(
            (
                state.numRowsTotal,
                state.numRowsUpdated,
                state.customMetrics["rocksdbGetCount"],
            )
        )
        assert state.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0
    query.stop()
    assert state_metrics[1] == (200, 50, state_metrics[1][2]) and state_metrics[3] == (
        2000,
        50,
        state_metrics[1][2],
    )


def test_login_counts_do_not_rescan_totals_or_large_allow_list(
    spark, as_if_large, deliver, monkeypatch
):
    allow_list = save(create_df(spark, "allow_list", [("kim",)]))
    job = AdminLoginCounts(allow_list.rows)
    monkeypatch.setattr(
        job.tables, "_scan", lambda *_: pytest.fail("read a published table")
    )
    deliver(
        job,
        [
            make_event(1, 0, "success"),
            (2, timestamp_at(1), "lee", "failure", 1, timestamp_at(1)),
        ],
    )
    allow_list.folder.remove()
    tables = deliver(
        job,
        [
            make_event(3, 59, "failure", delay=60),
            make_event(4, 60, "failure", delay=60),
        ],
    )
    assert_rows_equal(
        tables.read("counts"),
        [("kim", timestamp_at(0), 1, 1), ("kim", timestamp_at(60), 0, 1)],
    )


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    job = DemandStream(
        create_df(spark, "depot_sku string, final_depot_sku_flip string", [])
    )
    for file_index in range(2):
        pq.write_table(
            arrow_table("price_data", [("D", "a", None, None, 3)]),
            tmp_path / f"{file_index}.parquet",
        )
    job.start(str(tmp_path), max_bytes=1).awaitTermination()
    assert job.tables.progress["batch_id"] == 1
    assert_rows_equal(job.tables.read("totals"), [("Da", 2, 6, None)])
