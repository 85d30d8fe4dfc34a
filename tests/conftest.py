import os
from pathlib import Path
from uuid import uuid4

import pytest

from faultdesk.session import create_session_builder
from faultdesk.sources.lakehouse import Lakehouse, Layout, TableNames
from faultdesk.sources.scratch import SCRATCH_DIR_CONF_KEY
from tests.awkward import generate_edge_case_tables
from tests.builders import write_source_tables

# Test tables are tiny, so the JVM's optimising JIT compiler only adds overhead.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        create_session_builder("faultdesk-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SCRATCH_DIR_CONF_KEY, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Path to a sample dataset with enough tickets to evaluate models and estimates."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to small edge-case tables with many ties, nulls, duplicates and boundary values."""
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a dataset in which every source table is empty."""
    return write_source_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path):
    """An empty lakehouse with a low bucket count suited to small test tables."""
    table_names = TableNames().prefixed(f"t{uuid4().hex[:8]}_")
    return Lakehouse(
        spark, str(tmp_path / "lake"), table_names, layout=Layout(buckets=8)
    )
