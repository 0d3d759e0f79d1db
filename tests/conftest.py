"""Fixtures for the shared SparkSession and per-test config overrides."""

from __future__ import annotations

import pytest

from tillworks.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session", autouse=True)
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.crossJoin.enabled": "false",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny queries, which are fastest with the JVM's C1 compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            "-XX:+UseTransparentHugePages -Xms2g"
        ),
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Override Spark config for one test and restore the original values on teardown."""
    original_conf = {}

    def apply_overrides(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(set_conf):
    """Simulate large-scale execution by disabling partition coalescing and auto broadcast joins."""
    set_conf(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
