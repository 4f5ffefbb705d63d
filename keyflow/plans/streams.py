"""Jobs that backfill a streaming job from a stored table and return its final result.

To stream from a live directory instead, create the job from ``keyflow.streaming`` and call its ``start`` method.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.relation import USERS
from keyflow.operators.resolution import final_keys, materialize_priced_pairs
from keyflow.plans.inputs import load_prices_and_rules, load_stored_tables
from keyflow.sources.publish import Publication
from keyflow.sources.scratch import tidy
from keyflow.sources.tables import Source, load
from keyflow.streaming.accounts import AccountStream
from keyflow.streaming.backfill import DEFAULT_BATCHES, backfill
from keyflow.streaming.flips import DemandStream, EdgeStream
from keyflow.streaming.logins import AdminLoginCounts, LockoutStream, SessionLabelStream
from keyflow.streaming.runner import StreamJob
from keyflow.streaming.users import UserRequestStream

EVENTS_PER_STATE_ENTRY = 1000
STATE_ENTRIES_PER_CORE = 8


def _backfill_logins(job: StreamJob, source: Source, batches: int) -> Publication:
    return backfill(
        job,
        load(job.spark, source, "login_events"),
        F.unix_micros("received_at"),
        batches,
    )


def _backfill_account_stream(
    stream: type[AccountStream],
    spark: SparkSession,
    source: Source,
    output: str | None,
    batches: int,
) -> DataFrame:
    """Backfill ``stream`` with accounts sharing state entries, since each batch touches most accounts anyway."""
    num_events = load(spark, source, "login_events").count()
    num_cores = spark.sparkContext.defaultParallelism
    num_entries = max(
        num_events // EVENTS_PER_STATE_ENTRY, STATE_ENTRIES_PER_CORE * num_cores
    )
    return _backfill_logins(
        stream(spark, output, state_entries=num_entries), source, batches
    ).read(stream.result_table)


@tidy
def stream_lockouts(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream login events and return the outcome of every attempt that arrives within an hour."""
    return _backfill_account_stream(LockoutStream, spark, source, output, batches)


@tidy
def stream_session_labels(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream login events and return the session state at every event that arrives within an hour."""
    return _backfill_account_stream(SessionLabelStream, spark, source, output, batches)


@tidy
def stream_admin_login_counts(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream login events and return hourly success and failure counts per administrator."""
    job = AdminLoginCounts(load(spark, source, "allow_list"), output)
    return _backfill_logins(job, source, batches).read("counts")


@tidy
def stream_user_requests(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Apply a stream of add, update and delete requests and return the resulting user table."""
    job = UserRequestStream(load_stored_tables(spark, source), output)
    return backfill(
        job, load(spark, source, "admin_requests"), F.col("request_id"), batches
    ).read(USERS.name)


@tidy
def stream_flip_edges(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the active replacement edges from rules that may arrive out of order."""
    prices, rules = load_prices_and_rules(spark, source)
    return backfill(EdgeStream(prices, output), rules, batches=batches).read("edges")


@tidy
def stream_demand_by_final_key(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update demand totals per final key from price rows that may arrive out of order."""
    prices, rules = load_prices_and_rules(spark, source)
    job = DemandStream(final_keys(materialize_priced_pairs(prices), rules), output)
    return backfill(job, load(spark, source, "price_data"), batches=batches).read(
        "totals"
    )
