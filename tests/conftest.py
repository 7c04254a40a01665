import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallytree.session import SETTINGS
from tallytree.sources import stored_table
from tallytree.sources.schemas import SCHEMAS
from tests.odd_tables import METERS, write_edge_case_tables
from tests.support import make_arrow_table, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        # Fail on codegen compilation errors instead of silently falling back to a slower path.
        .config("spark.sql.codegen.fallback", "false")
        # Use a time zone with DST to expose time-zone-dependent arithmetic.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    tables = dict.fromkeys(SCHEMAS, ()) | {
        "site_meters": make_arrow_table("site_meters", [], METERS)
    }
    return write_inputs(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def settings(spark):
    """Override the Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def only_patches(monkeypatch):
    """Store every change as a patch, simulating small updates to a large table."""
    monkeypatch.setattr(stored_table, "PATCH_SHARE", 1e9)


@pytest.fixture
def new_scratch_tables(spark):
    """Return a function listing the scratch tables created by the test that still exist."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_tables = set(checkpoint_dir.glob("table-*"))
    return lambda: set(checkpoint_dir.glob("table-*")) - existing_tables
