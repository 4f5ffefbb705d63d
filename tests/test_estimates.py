"""Validate sketches against exact counts and models against held-out data."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from math import ceil, floor, log
from random import Random
from statistics import fmean

import pytest

from keyflow.operators.failures import score_attempts, top_failing_principals
from keyflow.operators.forecast import forecast_demand
from keyflow.plans import demand, logins
from keyflow.plans.definitions import build_definition_sql
from tests import odd_rows
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    run_duckdb_query,
    collect_tuples,
)

DEMAND_SCHEMA = "final_depot_sku_flip string, month_start date, total_qty bigint"


def test_session_percentiles_have_rank_error_within_one_percent(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    durations = defaultdict(list)
    sql = f"""SELECT make_timestamp(epoch_us(login_time))::DATE, (epoch_us(end_time) - epoch_us(login_time)) / 1e6
              FROM ({build_definition_sql("login_sessions")}) WHERE end_reason = 'logout' ORDER BY 2"""
    for day, seconds in run_duckdb_query(folder, sql)[1]:
        durations[day].append(seconds)
    rows = collect_tuples(logins.approx_session_quantiles(spark, folder))
    assert {row[:2] for row in rows} == {
        (day, len(values)) for day, values in durations.items()
    }
    for day, n, *estimates in rows:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                durations[day][max(floor((q - 0.01) * n) - 1, 0)]
                <= estimate
                <= durations[day][ceil((q + 0.01) * n) - 1]
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {"attacked": 9000, "script": 500, "unlucky": 240} | {
        f"typo{n}": 1 for n in range(40260)
    }
    names = Random(1).sample(list(counts), counts=list(counts.values()), k=50000)
    events = [
        (n, timestamp_at(0), f"{name} ", "failure") for n, name in enumerate(names)
    ]
    events += [
        *events[:5000],
        (-1, timestamp_at(0), " ", "failure"),
        (-2, timestamp_at(0), "attacked", "service_error"),
    ]
    heavy_hitters = collect_tuples(
        top_failing_principals(create_df(spark, "login_events", events), share=0.01)
    )
    assert {name for name, _, _ in heavy_hitters} == {"attacked", "script"}
    assert all(
        total == 50000 and abs(estimate - counts[name]) <= 125
        for name, estimate, total in heavy_hitters
    )


def test_top_failing_principals_agree_with_exact_counts_on_sample_log(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    sql = f"SELECT principal, count(*) FROM ({build_definition_sql('distinct_events')}) WHERE kind = 'failure' GROUP BY 1"
    counts = {name: count for name, count in run_duckdb_query(folder, sql)[1] if name}
    total = sum(counts.values())
    heavy_hitters = {
        name
        for name, _, _ in collect_tuples(
            logins.approx_top_failing_principals(spark, folder)
        )
    }
    assert all(
        name in heavy_hitters for name, count in counts.items() if count >= total / 500
    )
    assert all(counts[name] >= total / 1000 for name in heavy_hitters)


def test_forecast_beats_yearly_mean_on_held_out_months(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    sql = f"""SELECT substr(final_depot_sku_flip, 5, 4), ahead,
                     coalesce(sum(total_qty) FILTER (month_start = ahead), 0),
                     coalesce(sum(total_qty) FILTER (month_start BETWEEN '2024-10-01' AND '2025-09-01'), 0) / 12
              FROM ({build_definition_sql("demand_by_final_key")}),
                   (SELECT make_date(2025, unnest([10, 11, 12]), 1) AS ahead)
              GROUP BY ALL HAVING min(month_start) < '2025-10-01'"""
    rows = collect_tuples(demand.successor_demand_forecast(spark, folder))
    assert sorted(row[:4] for row in rows) == sorted(run_duckdb_query(folder, sql)[1])
    baseline_error, model_error = (
        sum(abs(row[column] - row[2]) for row in rows) for column in (3, 4)
    )
    assert model_error < 0.7 * baseline_error


@pytest.mark.parametrize("later_qty", [0, 10**9])
def test_forecast_captures_seasonality_without_data_leakage(spark, later_qty):
    history = [
        ("D001SEAS", date(2024, month, 1), 40 if month == 1 else 10)
        for month in range(1, 13)
    ]
    corrections = [("D001UNDO", date(2024, 6, 1), -5), ("D001", date(2024, 6, 1), 5)]
    future_rows = [
        ("D001SEAS", date(2025, 1, 1), later_qty),
        ("D001LATE", date(2025, 1, 1), later_qty),
    ]
    forecast_df = forecast_demand(
        create_df(spark, DEMAND_SCHEMA, history + corrections + future_rows),
        date(2025, 1, 1),
        months=2,
    )
    predictions = {
        (product, month.month): value
        for product, month, _, _, value in collect_tuples(forecast_df)
    }
    assert {product for product, _ in predictions} == {"SEAS", "UNDO", ""}
    assert [
        predictions["SEAS", 1],
        predictions["SEAS", 2],
        predictions["UNDO", 1],
    ] == pytest.approx([40, 10, 0])


def forecast_next_month(spark, quantities: dict[date, int]) -> float:
    baseline = {date(2024, month, 1): 100 for month in range(1, 13)}
    rows = [("D001ITEM", month, qty) for month, qty in (baseline | quantities).items()]
    return forecast_demand(
        create_df(spark, DEMAND_SCHEMA, rows), date(2025, 1, 1), months=1
    ).first()["forecast_qty"]


def test_forecast_uses_full_history_and_is_stable_under_small_changes(spark):
    assert forecast_next_month(spark, {}) == pytest.approx(100)
    assert forecast_next_month(spark, {date(2020, 1, 1): 300}) == pytest.approx(200)
    assert [
        forecast_next_month(spark, {date(2024, 12, 1): qty}) for qty in (2000, 2001)
    ] == pytest.approx([100, 100])


def test_forecast_preserves_recurring_annual_peak(spark):
    baseline = {
        date(year, month, 1): 10 for year in (2023, 2024) for month in range(1, 13)
    }
    assert forecast_next_month(
        spark, baseline | {date(2023, 1, 1): 10_000, date(2024, 1, 1): 10_000}
    ) == pytest.approx(10_000)
    assert forecast_next_month(spark, baseline | {date(2024, 1, 1): 10_000}) < 1000


@pytest.mark.parametrize(
    ("month", "qty"),
    [
        (date(1990, 10, 1), 5),
        (date(2025, 9, 1), 9_999_999),
        (date(2024, 3, 1), 9_999_999),
    ],
)
def test_forecast_is_robust_to_single_date_or_quantity_outlier(
    spark, data_dir, month, qty
):
    sql = f"SELECT final_depot_sku_flip, month_start, total_qty FROM ({build_definition_sql('demand_by_final_key')}) ORDER BY ALL"
    _, history = run_duckdb_query(data_dir / "sf0.01", sql)
    rows = collect_tuples(
        forecast_demand(
            create_df(spark, DEMAND_SCHEMA, [*history, (history[999][0], month, qty)]),
            date(2025, 10, 1),
        )
    )
    baseline_error, model_error = (
        sum(abs(row[column] - row[2]) for row in rows) for column in (3, 4)
    )
    assert model_error < baseline_error


def test_failure_model_beats_base_rate_on_held_out_days(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    sql = f"""SELECT event_id, kind = 'failure', ts < TIMESTAMPTZ '2025-03-22 00:00:00+00'
              FROM ({build_definition_sql("distinct_events")}) WHERE kind IN ('success', 'failure') AND principal <> ''"""
    _, attempts = run_duckdb_query(folder, sql)
    base_rate = fmean(failed for _, failed, is_training in attempts if is_training)
    rows = collect_tuples(logins.login_failure_model(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(
        row[:2] for row in attempts if not row[2]
    )
    model_loss = fmean(
        -log(probability if failed else 1 - probability)
        for _, failed, probability in rows
    )
    baseline_loss = fmean(
        -log(base_rate if failed else 1 - base_rate) for _, failed, _ in rows
    )
    assert model_loss < 0.8 * baseline_loss


def test_attempt_scores_ignore_simultaneous_and_future_events(spark, either_size):
    events, attempt_ts = odd_rows.login_events(Random(9)), timestamp_at(300)
    events += [
        (-n, attempt_ts, "kim", kind, -1, attempt_ts)
        for n, kind in enumerate(["success", "failure"] * 3, start=1)
    ]
    events += [(-9, attempt_ts, "stranger", "failure", None, attempt_ts)]
    opposite_kind = {"success": "failure", "failure": "success"}
    altered_events = [
        row if row[1] < attempt_ts else (*row[:3], opposite_kind.get(row[3]), *row[4:])
        for row in events
    ]
    original_df, altered_df = (
        score_attempts(create_df(spark, "login_events", rows), timestamp_at(200))
        .filter("event_id < 0")
        .drop("failed")
        for rows in (events, altered_events)
    )
    scores = collect_tuples(original_df)
    assert len(scores) == 7 and all(0 < probability < 1 for _, probability in scores)
    assert_rows_equal(altered_df, scores)
