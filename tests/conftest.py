import os
import uuid
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.awkward import generate_edge_case_tables
from tests.support import write_tables
from vialflow.session import build_session

settings.register_profile(
    "spark",
    deadline=None,
    max_examples=8,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("spark")

# Use a time zone with DST to expose unintended time zone conversions.
TIME_ZONE = "America/New_York"

# The code cache is sized for the generated code of hundreds of different queries.
JVM_OPTIONS = (
    f"-Duser.timezone={TIME_ZONE} -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Allow one retry per task so that tests can simulate task failures on a cluster.
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.session.timeZone": TIME_ZONE,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def apply_overrides(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    """Return the path of a dataset large enough to measure estimation and model error."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=0)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def shared(tmp_path_factory, monkeypatch):
    """Isolate shared storage per test, since other sessions may write to the default location."""
    folder = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr("vialflow.storage.shared_folder", lambda spark: str(folder))
    return folder


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount the test's temp directory at a ViewFs URI that only Hadoop clients can open."""
    mount_table = f"store{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./mounted"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/mounted"
