"""Find the principals with the most login failures and estimate each attempt's failure probability."""

from __future__ import annotations

from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.times import timestamp_literal, seconds_between
from keyflow.operators.events import with_principal
from keyflow.operators.ordering import LastNonNull, RunningSum, running
from keyflow.operators.skew import hot_keys
from keyflow.sources.scratch import materialize

GAP_BOUNDARIES_SECONDS = (60, 600, 3600, 6 * 3600)
FAILURE_RATE_BOUNDARIES = (0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.65, 0.8, 0.9)
FEATURES = ("_recent", "_habit", "_browser_recent")
SMOOTHING_ATTEMPTS = 20


def top_failing_principals(events: DataFrame, share: float = 1 / 500) -> DataFrame:
    """Return every principal with at least ``share`` of all failures, and none with less than half of ``share``.

    Uses a fixed-size frequent-items sketch instead of an exact count per principal. The sketch is sized to keep
    its error below a quarter of ``share``, and the threshold is three quarters of ``share``.
    """
    failures = (
        with_principal(events.filter(F.col("kind") == "failure"))
        .select("event_id", "principal")
        .distinct()
    )
    top_k = F.call_function(
        "approx_top_k",
        F.col("principal"),
        F.lit(ceil(2 / share)),
        F.lit(ceil(20 / share)),
    )
    return (
        failures.agg(top_k.alias("top"), F.count("*").alias("total_failures"))
        .select(F.inline("top").alias("principal", "approx_failures"), "total_failures")
        .filter(F.col("approx_failures") >= F.col("total_failures") * 0.75 * share)
    )


def score_attempts(events: DataFrame, train_until: datetime) -> DataFrame:
    """Train on the attempts before ``train_until`` and predict ``failure_probability`` for the rest.

    Each attempt has three bucketed features derived from strictly earlier attempts: the outcome and recency of
    the account's last attempt, its historical failure rate, and the outcome and recency of the browser's last attempt.
    The model is the failure rate per feature combination, smoothed towards the rate with one fewer feature.
    It is count-based, so it is deterministic and its size is bounded by the number of buckets.
    """
    features = materialize(_build_attempt_features(events))
    is_training = F.col("ts") < timestamp_literal(train_until)
    bucket_counts = materialize(
        features.filter(is_training)
        .groupBy(*FEATURES)
        .agg(F.count("*").alias("_n"), F.count_if("failed").alias("_k"))
    )
    attempt_count, failure_count = bucket_counts.agg(F.sum("_n"), F.sum("_k")).first()
    scored = features.filter(~is_training).withColumn(
        "_rate", F.lit(((failure_count or 0) + 1) / ((attempt_count or 0) + 2))
    )
    smoothed_rate = (F.col("_k") + SMOOTHING_ATTEMPTS * F.col("_rate")) / (
        F.col("_n") + SMOOTHING_ATTEMPTS
    )
    for num_features in range(1, len(FEATURES) + 1):
        feature_cols = list(FEATURES[:num_features])
        level_counts = bucket_counts.groupBy(*feature_cols).agg(
            F.sum("_n").alias("_n"), F.sum("_k").alias("_k")
        )
        scored = scored.join(F.broadcast(level_counts), feature_cols, "left").fillna(
            0, ["_n", "_k"]
        )
        scored = scored.withColumn("_rate", smoothed_rate).drop("_n", "_k")
    probability = F.least(F.greatest("_rate", F.lit(1e-4)), F.lit(1 - 1e-4))
    return scored.select("event_id", "failed", probability.alias("failure_probability"))


def _build_attempt_features(events: DataFrame) -> DataFrame:
    is_failure = F.col("kind") == "failure"
    attempts = with_principal(events.filter(is_failure | (F.col("kind") == "success")))
    attempts = attempts.select(
        "event_id", "ts", "principal", "browser_id", is_failure.alias("failed")
    )
    attempts = materialize(attempts.distinct())
    # Emit a scoring row and a history row per attempt. History rows sort last within a timestamp to prevent leakage.
    df = attempts.withColumn("_evidence", F.explode(F.lit([False, True])))
    order_cols = ["ts", "_evidence", "event_id"]
    is_history = F.col("_evidence")
    last_attempt = LastNonNull(F.when(is_history, F.struct("ts", "failed")))
    running_counts = {
        "_tries": RunningSum(is_history.cast("int")),
        "_fails": RunningSum((is_history & F.col("failed")).cast("int")),
    }
    df = running(
        df,
        ["principal"],
        order_cols,
        {"_last": last_attempt, **running_counts},
        hot_keys(attempts, ["principal"]),
    )
    df = running(
        df,
        ["browser_id"],
        order_cols,
        {"_browser_last": last_attempt},
        hot_keys(attempts, ["browser_id"]),
    )
    return df.filter(~is_history).select(
        "event_id",
        "ts",
        "failed",
        _encode_recency("_last").alias("_recent"),
        _bucketize(
            (F.col("_fails") + 1) / (F.col("_tries") + 4), FAILURE_RATE_BOUNDARIES
        ).alias("_habit"),
        F.when(F.isnull("browser_id"), -1)
        .otherwise(_encode_recency("_browser_last"))
        .alias("_browser_recent"),
    )


def _bucketize(value: Column, boundaries: tuple[float, ...]) -> Column:
    return sum((value > boundary).cast("int") for boundary in boundaries)


def _encode_recency(last_attempt_col: str) -> Column:
    """Encode the previous attempt's outcome and recency bucket as an integer, or 0 if there is none."""
    gap_bucket = _bucketize(
        seconds_between(f"{last_attempt_col}.ts", "ts"), GAP_BOUNDARIES_SECONDS
    )
    return F.coalesce(
        1 + 2 * gap_bucket + F.col(f"{last_attempt_col}.failed").cast("int"), F.lit(0)
    )
