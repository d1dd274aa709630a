"""Tests for the warehouse sink, idempotent batch and merge tables, and shared storage."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from ledgerloom import Warehouse
from ledgerloom.sinks.batch_table import BatchTable
from ledgerloom.sinks.merge_table import (
    MergeTable,
    replace_groups_by_key,
    upsert_by_key,
)
from ledgerloom.sources.literals import create_dataframe
from ledgerloom.storage import ScratchDir, freeze, get_shared_folder
from tests.comparing import rows
from tests.crashing import dying_at

KEY_AMOUNT_SCHEMA = "key string, amount bigint"


@pytest.fixture
def pairs(spark):
    return lambda *values: create_dataframe(spark, values, KEY_AMOUNT_SCHEMA)


def add_up(parts):
    return parts.groupBy("key").agg(F.sum("amount").alias("amount"))


@pytest.mark.parametrize("data_format", ["parquet", "orc", "json", "csv"])
def test_append_preserves_existing_rows_in_any_file_format(
    spark, tmp_path, pairs, data_format
):
    warehouse = Warehouse(
        spark, data_format, {"Path": str(tmp_path), "dbtable": "OTHER"}
    )
    warehouse.append(pairs(("a", 1)), "T")
    warehouse.append(pairs(("a", 1), ("b", 2)), "T")
    assert rows(warehouse.read("T", pairs().schema)) == [("a", 1), ("a", 1), ("b", 2)]
    assert [path.name for path in tmp_path.iterdir()] == ["T"]


def test_connector_receives_options_except_table_overrides(spark, tmp_path, pairs):
    class Writer(DataSourceWriter):
        def write(self, iterator):
            return WriterCommitMessage()

    class Recorder(DataSource):
        def writer(self, schema, overwrite):
            received_options = {"overwrite": overwrite, **self.options}
            Path(self.options["record"]).write_text(json.dumps(received_options))
            return Writer()

    spark.dataSource.register(Recorder)
    record_path = tmp_path / "options.json"
    options = {"record": str(record_path), "DBTable": "OTHER", "query": "SELECT 1"}
    Warehouse(spark, "Recorder", options).append(pairs(("a", 1)), "BLOCKS")
    expected = {"overwrite": False, "record": str(record_path), "dbtable": "BLOCKS"}
    assert json.loads(record_path.read_text()) == expected


def test_replace_days_preserves_other_partitions(warehouse, pairs):
    warehouse.replace_days(pairs(("mon", 1), ("tue", 2), ("tue", 3)), "T", "key")
    warehouse.replace_days(pairs(("tue", 4)), "T", "key")
    warehouse.replace_days(pairs(), "T", "key")
    assert rows(warehouse.read("T", pairs().schema)) == [("mon", 1), ("tue", 4)]


def test_append_uses_existing_partition_layout(spark, warehouse, pairs, tmp_path):
    dated_df = pairs(("a", 1)).withColumn("partition_date", lit(date(2026, 1, 5)))
    dated_df.write.parquet(str(tmp_path / "warehouse/PLAIN"))
    warehouse.append(dated_df, "BATCHED")
    warehouse.append(dated_df, "DAILY", by_day=True)
    for table in ("PLAIN", "BATCHED", "DAILY"):
        warehouse.append(dated_df, table)
        assert (
            rows(spark.read.parquet(f"{tmp_path}/warehouse/{table}"), *dated_df.columns)
            == rows(dated_df) * 2
        )
    for table in ("PLAIN", "BATCHED"):
        with pytest.raises(ValueError, match="not kept by day"):
            warehouse.replace_days(dated_df, table, "partition_date")


def test_replace_days_rejects_connector_formats(spark, pairs):
    with pytest.raises(ValueError, match="file format"):
        Warehouse(spark, "jdbc", {}).replace_days(pairs(), "T", "key")


def test_batch_append_is_atomic_and_idempotent(folder, pairs):
    table = BatchTable(folder / "T", KEY_AMOUNT_SCHEMA)
    with dying_at("T"):
        table.append(pairs(("lost", 1)), 7)
    assert table.read().isEmpty()
    table.append(pairs(("a", 1)), 7)
    table.append(pairs(("a", 1)), 7)
    assert table.append(pairs(("b", 2))) == 8
    expected = [("a", 1, 7), ("b", 2, 8)]
    assert (
        rows(table.read())
        == rows(folder.spark.read.parquet(table.folder.path))
        == expected
    )


@pytest.mark.parametrize(
    "further_columns", [[], ["amount * 2 AS doubled"]], ids=["moved", "rewritten"]
)
def test_staged_rows_are_published_with_selected_columns_only(
    folder, scratch, pairs, further_columns
):
    table = BatchTable(folder, KEY_AMOUNT_SCHEMA)
    for _ in range(2):
        wide_df = pairs(("a", 1), ("b", 2), ("c", None)).selectExpr(
            "*", *further_columns
        )
        matched, unmatched = scratch.stage_apart(wide_df, col("amount") > 1)
        table.publish(unmatched.narrowed(["key", "amount"]), batch=4)
    assert rows(matched.rows, "key") == [("b",)]
    assert rows(folder.spark.read.parquet(folder.path)) == [("a", 1, 4), ("c", None, 4)]


def test_compaction_and_retries_preserve_merge_table_contents(folder, pairs):
    table = MergeTable(folder, KEY_AMOUNT_SCHEMA, add_up, compact_every=2)
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.merge(pairs(("all", 1), (f"only {batch_id}", batch_id)), batch_id)
    assert rows(table.read()) == [
        ("all", 5),
        *((f"only {batch_id}", batch_id) for batch_id in range(5)),
    ]
    assert rows(table.read(keys=pairs(("all", 0)).select("key"))) == [("all", 5)]

    superseded_dirs = {Path(path) for path in table.superseded()}
    active_dirs = {
        Path(file.removeprefix("file://")).parent for file in table.read().inputFiles()
    }
    assert (len(superseded_dirs), len(active_dirs)) == (5, 2)
    assert not superseded_dirs & active_dirs


def test_large_snapshot_is_not_rewritten_for_small_changes(spark, folder, pairs):
    table = MergeTable(folder, KEY_AMOUNT_SCHEMA, add_up, compact_every=1)
    table.merge(spark.range(5000).selectExpr("md5(string(id)) AS key", "id AS amount"))
    superseded_before = table.superseded()
    table.merge(pairs(("a", 1)))
    assert table.superseded() == superseded_before
    assert table.read().count() == 5001


def test_newer_batch_upserts_rows_or_replaces_groups(folder, pairs):
    upsert_table = MergeTable(folder / "rows", KEY_AMOUNT_SCHEMA, upsert_by_key("key"))
    upsert_table.merge(pairs(("a", 1), ("b", 2)))
    upsert_table.merge(pairs(("a", None)))
    assert rows(upsert_table.read()) == [("a", None), ("b", 2)]

    group_table = MergeTable(
        folder / "groups", KEY_AMOUNT_SCHEMA, replace_groups_by_key("key")
    )
    group_table.merge(pairs(("a", 1), ("a", 2), ("a", 3), ("b", 4)))
    group_table.compact()
    group_table.merge(pairs(("a", 5), ("a", 6)))
    assert rows(group_table.read()) == [("a", 5), ("a", 6), ("b", 4)]


def test_scratch_dir_removes_only_its_own_files(spark, pairs):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = freeze(pairs(("a", 1)))
    paths_before = set(checkpoint_dir.iterdir())
    with pytest.raises(ZeroDivisionError), ScratchDir(spark) as scratch:
        scratch.freeze(materialized_df)
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
        raise ZeroDivisionError
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert rows(materialized_df) == [("a", 1)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
