import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from hamgam.session import build_session, map_in_parallel
from hamgam.sources.datasets import Version
from tests.awkward_tables import CONFIG_VARIANTS, write_edge_case_tables
from tests.helpers import (
    SyncEnvironment,
    SimulatedCrash,
    get_physical_plan,
    write_tables,
)

pytest_plugins = ["tests.workers"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with a half-hour offset and DST to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Disable checksum files: tests write thousands of tiny files, and each checksum file would spawn a process.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("hamgam tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def table_sets(sample_root, tmp_path_factory) -> dict[str, str]:
    """Return data directories by name: sample data, edge cases under three configurations, and empty tables."""
    data_dirs = {
        "sample": str(sample_root / "sf0.01"),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
    return data_dirs | {
        name: write_edge_case_tables(tmp_path_factory.mktemp(name), name)
        for name in CONFIG_VARIANTS
    }


@pytest.fixture
def on_all_table_sets(spark, table_sets):
    """Run a check on each table set's directory in parallel, since query planning dominates on small tables."""

    def run(check: Callable[[str], None]) -> None:
        def check_table_set(name: str) -> None:
            try:
                check(table_sets[name])
            except Exception as error:
                error.add_note(f"on the table set {name!r}")
                raise

        map_in_parallel(spark, check_table_set, table_sets)

    return run


@pytest.fixture
def start_focusing(monkeypatch):
    """Return a function that makes jobs prune small tables to pending records, as they do large tables."""
    return lambda: monkeypatch.setattr("hamgam.sources.store.FOCUS_FROM_BYTES", 0)


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the block size so that even tiny tables are split into up to four blocks."""
    monkeypatch.setattr("hamgam.sources.blocks.BLOCK_BYTES", 1)
    monkeypatch.setattr("hamgam.sources.blocks.MAX_BLOCKS", 4)


@pytest.fixture
def site(spark, tmp_path):
    """Return a factory that builds a SyncEnvironment from a few rows per table."""
    return lambda **tables: SyncEnvironment(
        spark, write_tables(tmp_path / "data", **tables), str(tmp_path / "state")
    )


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every subsequent Parquet, JSON or CSV write."""
    plans = []

    def with_plan_capture(write):
        def wrapper(writer, *args, **kwargs):
            plans.append(get_physical_plan(writer._df))
            write(writer, *args, **kwargs)

        return wrapper

    for file_format in ("parquet", "json", "csv"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            with_plan_capture(getattr(DataFrameWriter, file_format)),
        )
    return plans


@pytest.fixture
def stop_before(monkeypatch):
    """Return a function that makes a dataset's next write crash after writing its files but before publishing."""
    original_publish = Version.publish

    def inject_crash(dataset_name: str) -> None:
        def fail_once(version: Version) -> Version:
            if f"/{dataset_name}/" in version.path:
                monkeypatch.setattr(Version, "publish", original_publish)
                raise SimulatedCrash(dataset_name)
            return original_publish(version)

        monkeypatch.setattr(Version, "publish", fail_once)

    return inject_crash
