from __future__ import annotations

import os
from pathlib import Path

import pytest

from keyflow.operators.skew import HOT_KEY_SETTING
from keyflow.session import build_session

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        # The UTC+05:45 offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-table code paths: no auto-broadcast, a low hot-key threshold and no partition coalescing."""
    configure(
        {
            BROADCAST_SETTING: "-1",
            HOT_KEY_SETTING: "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run the test once with the default settings and once with ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def by_joins(monkeypatch):
    """Force a join for every hop of the domain edge search, as if the rules were too large to broadcast."""
    monkeypatch.setattr("keyflow.operators.domain_edges._Walker.lookup", None)
