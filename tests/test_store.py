"""Tests for atomic writes and the table state visible to jobs."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when
from hamgam.plans.sync.products import sync_products
from hamgam.sources.folders import materialize, get_shared_folder
from hamgam.sources.store import Store
from tests.club import SERVICE, mappings
from tests.helpers import create_df, rows_of


def test_append_extends_input_and_replace_supersedes_both(spark, site):
    env = site(services=[{"title": "given"}])
    store = env.store
    original_df = store.table("services")
    env.add("services", {"idd": 2, "title": "added"})
    assert rows_of(store.table("services"), "title") == [("added",), ("given",)]

    store.replace_table(
        "services",
        store.table("services").filter("idd = 2").withColumn("extra", lit(1)),
    )
    env.add("services", {"idd": 3, "title": "later"})
    assert rows_of(store.table("services"), "title") == [("added",), ("later",)]
    assert rows_of(original_df, "title") == [("given",)]


def test_failed_write_leaves_table_unchanged(site):
    store = site(services=[{"title": "given"}, {"title": "bad"}]).store
    failing_expr = when(col("title") == "bad", raise_error("made-up fault")).otherwise(
        "changed"
    )
    with pytest.raises(PySparkException):
        store.replace_table(
            "services",
            store.table("services").repartition(2).withColumn("title", failing_expr),
            "step",
        )
    assert rows_of(store.table("services"), "title") == [("bad",), ("given",)]

    store.replace_table(
        "services", store.table("services").withColumn("title", lit("changed")), "step"
    )
    assert rows_of(store.table("services"), "title") == [("changed",)] * 2


def test_files_without_commit_marker_are_ignored(spark, site):
    store = site().store

    def write_then_crash(path: str) -> None:
        create_df(spark, "services", [{"idd": 1}]).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        store.table_writes("services").commit(write_then_crash)
    assert store.table("services").isEmpty()


def test_tagged_write_is_idempotent(spark, site):
    dataset = site().store.dataset("numbers")
    dataset.append(spark.range(2), "batch.0")
    assert rows_of(dataset.append(spark.range(5), "batch.0")) == [(0,), (1,)]
    assert len(dataset.versions()) == 1
    with pytest.raises(ValueError):
        dataset.append(spark.range(1), "../elsewhere")


def test_paths_support_spaces_and_persian_characters(spark, site, tmp_path):
    store = Store(spark, site().data_dir, str(tmp_path / "وضعیت 100%"))
    store.append_to_table("services", create_df(spark, "services", [{"idd": 1}]))
    assert store.table("services").count() == 1


def test_missing_table_raises_unless_optional(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert (
        store.table("deal_links").isEmpty()
        and store.table("services", missing_ok=True).isEmpty()
    )
    for name in ("services", "id_mappings"):
        with pytest.raises(FileNotFoundError):
            store.table(name)


def test_materialize_writes_to_shared_folder(spark):
    [path] = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert Path(get_shared_folder(spark).path).name in Path(path).parts


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_repeatedly_skipped_unit_does_not_rewrite_table(site):
    env = site(id_mappings=mappings(ProductUnit={}), services=[SERVICE])
    for _ in range(2):
        assert rows_of(env.run(sync_products), "outcome") == [("SKIPPED",)]
    assert len(env.store.table_writes("services").versions()) == 1


def test_table_snapshot_dictionary_encodes_only_status_column(site):
    env = site(services=[SERVICE | {"fetch_status": "FAILED"}] * 50)
    env.store.replace_table("services", env.store.table("services"))
    [path] = Path(env.state_dir).glob("tables/services/*/*.parquet")
    columns = pq.read_metadata(path).row_group(0).to_dict()["columns"]
    assert [
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    ] == ["fetch_status"]
    assert {column["compression"] for column in columns} == {"ZSTD"}
