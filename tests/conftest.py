"""Fixtures for a shared local SparkSession, per-test workspaces and message logs, and test datasets."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from loadcheck.sources.message_log import KafkaLog, TableLog
from loadcheck.sources.workspace import Workspace
from tests import awkward
from tests.connector import FakeKafkaDataSource
from tests.support import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with shuffle partition coalescing disabled and an unusual time zone to expose time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark):
    return Workspace(spark)


@pytest.fixture
def kafka(spark, tmp_path):
    spark.dataSource.register(FakeKafkaDataSource)
    return KafkaLog(spark, str(tmp_path), connector=FakeKafkaDataSource.name())


@pytest.fixture
def table_log(spark, workspace):
    return TableLog(spark, workspace.table("message_log"))


@pytest.fixture(params=["table_log", "kafka"])
def log(request):
    """Parametrize a test over each message log implementation."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_tables():
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return Tables.write(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return Tables.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward.tables(), [])
    )


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def tables(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_tables")
