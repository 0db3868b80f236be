"""Tests for the versioned table store, scratch tables and CLI."""

from pathlib import Path
from threading import Event
from types import SimpleNamespace

import pytest

from sparestock import cli
from sparestock.parallel import run_concurrently
from sparestock.sources import files, scratch
from sparestock.sources.store import SchemaMismatch, Store
from tests.comparison import collect_sorted_rows
from tests.tables import at, day, product, sale, stock


@pytest.fixture
def store(spark, tables, store_dir):
    return Store(spark, tables(raw_sales=[sale("A", day(), 1)]), store_dir)


def test_table_initializes_from_source_and_supports_time_travel(store):
    source_files = sorted(Path(store.data_dir).rglob("*"))
    with store.change("double") as txn:
        txn.append("raw_sales", store.read("raw_sales"))
        assert store.read("raw_sales").count() == 1
    with store.change("clear") as txn:
        txn.replace("raw_sales", store.read("raw_sales").limit(0))
    assert [store.read("raw_sales", version).count() for version in range(3)] == [
        1,
        2,
        0,
    ]
    assert [version.job for version in store.history()] == ["double", "clear"]
    assert sorted(Path(store.data_dir).rglob("*")) == source_files


def test_append_rejects_schema_mismatch(store):
    sales_df = store.read("raw_sales")
    for invalid_df in (
        sales_df.drop("origin"),
        sales_df.withColumn("quantity", sales_df.quantity.cast("int")),
    ):
        with pytest.raises(SchemaMismatch), store.change("load") as txn:
            txn.append("raw_sales", invalid_df)
    assert store.version.number == 0


def test_failed_job_rolls_back_only_its_own_writes(store, store_dir):
    with store.change("double") as txn:
        txn.append("raw_sales", store.read("raw_sales"))
    files_before = sorted(Path(store_dir).rglob("*"))
    with pytest.raises(SchemaMismatch), store.change("load") as txn:
        txn.replace("raw_sales", store.read("raw_sales"))
        assert sorted(Path(store_dir).rglob("*")) != files_before
        txn.append("raw_sales", store.read("products"))
    assert sorted(Path(store_dir).rglob("*")) == files_before
    assert store.read("raw_sales").count() == 2


def test_second_concurrent_commit_fails(spark, store, store_dir):
    stale_store = Store(spark, store.data_dir, store_dir)
    with store.change("first"):
        pass
    with pytest.raises(FileExistsError), stale_store.change("second"):
        pass
    assert Store(spark, store.data_dir, store_dir).version.job == "first"


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    (unscoped_file,) = scratch.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    with scratch.working_tables(spark):
        (df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(0, 3, 1, 1))
        )
        (scoped_file,) = df.inputFiles()
    assert spark.conf.get(scratch.CHECKPOINT_SETTING) in scoped_file
    assert files.exists(spark, unscoped_file) and not files.exists(spark, scoped_file)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "file:/home/someone/spark-warehouse"}
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf=conf))


def test_checkpoint_dir_defaults_to_shared_warehouse():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf=conf))
    assert checkpoint_dirs == ["hdfs:///warehouse/sparestock-checkpoints"]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    failed, finished = Event(), Event()

    def fail():
        failed.set()
        raise OSError

    with pytest.raises(OSError):
        run_concurrently(spark, fail, lambda: failed.wait(10) and finished.set())
    assert finished.is_set()


def test_cli_passes_options_to_job(spark, tables, tmp_path):
    snapshots = [stock("A", 4, day(-1)), stock("A", 9)]
    data_dir = tables(products=[product("A")], stock_snapshots=snapshots)
    output_dir = str(tmp_path / "plan")
    options = [
        "--as-of",
        "2026-07-14",
        "--run-at",
        "2026-07-14T09:00",
        "--output",
        output_dir,
    ]
    assert cli.main(["purchase_plan", "--data-dir", data_dir, *options]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), "stock", "computed_at"
    ) == [(4, at(day(-1), 9))]
    assert (
        cli.main(
            ["stream_stock_alerts", "--data-dir", data_dir, "--files-per-batch", "1"]
        )
        == 0
    )


def test_cli_exits_nonzero_on_failed_data_quality_check(spark, tables):
    data_dir = tables(raw_sales=[sale("A", day(), 1, voucher_id=None)])
    assert cli.main(["daily_run", "--data-dir", data_dir, "--strict"]) == 1


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert cli.discover_jobs().keys() <= set(capsys.readouterr().out.split())
