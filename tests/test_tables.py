import random
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from staycast.operators.keys import KeyViolationError
from staycast.schema import FLOAT, INT, STRING, struct_of
from staycast.sources import keyed_table
from staycast.sources.catalog import Namespace
from staycast.sources.keyed_table import KeyedTable, TableDefinition
from staycast.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
)
from staycast.sources.tables import TrainTestTables, LogTable, SnapshotTable
from tests.comparison import assert_same_rows, to_comparable_tuples
from tests.conditions import crash_at

PLAIN_TABLE = TableDefinition(
    "plain", struct_of(k=STRING, v=INT), ["k"], "A value per key"
)
SEQUENCED_TABLE = replace(PLAIN_TABLE, sequence=("v",))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, PLAIN_TABLE.schema)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_cleans_up_only_its_own_folders(spark, folder):
    outer = create_scratch_folder(spark, "outer")
    with scratch_scope():
        inner = create_scratch_folder(spark, "inner")
    folder.release()
    assert outer.exists() and folder.exists() and not inner.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_log_append_is_idempotent_per_token(folder, rows):
    log = LogTable(folder / "log")
    log.append(rows(("a", 1)), "first")
    log.append(rows(("a", 2)), "first")
    with crash_at("part-"):
        log.append(rows(("lost", 0)), "second")
    log.append(rows(("a", 1)), "second")
    assert_same_rows(log.read(), [("a", 1), ("a", 1)])


def test_failed_replace_preserves_previous_snapshot(folder, rows):
    table = SnapshotTable(folder / "snapshot")
    table.replace(rows(("a", 1)))
    table.replace(rows(("b", 2)), "k")
    with crash_at("version="):
        table.replace(rows(("c", 3)))
    assert to_comparable_tuples(table.read()) == [("b", 2)]


def test_incremental_loads_continue_from_initial_tables(spark, folder, rows):
    for split, row_id in (("train", 70), ("test", 90)):
        seed_sql = f"SELECT {row_id}L row_id, 'old' k, 0 v, now() update_timestamp_utc, 4L load_id"
        (folder / split).write_table(spark.sql(seed_sql))
    tables = TrainTestTables(folder / "loads", PLAIN_TABLE.schema)
    tables.start_from(folder / "train", folder / "test")
    batch_df = rows(("train", 1), ("test", 2)).withColumn("split", F.col("k"))

    with crash_at("load_id="):
        tables.append(batch_df, "monday")
    assert tables.rows().count() == 2
    assert [tables.append(batch_df, token) for token in ("monday", "monday")] == [5, 5]
    assert tables.append(batch_df.limit(0), "holiday") == 6
    assert tables.append(batch_df, "tuesday") == 7

    stored_rows = tables.rows().orderBy("row_id").collect()
    assert [row.load_id for row in stored_rows] == [4, 4, 5, 5, 7, 7]
    assert len({row.row_id for row in stored_rows}) == 6
    assert stored_rows[2].update_timestamp_utc == stored_rows[3].update_timestamp_utc
    assert_same_rows(tables.read("test", version=5).select("k"), [("old",), ("test",)])
    assert (folder / "train").read_table().count() == 1


def test_keyed_table_replace_writes_only_changed_rows_to_change_feed(folder, rows):
    table = KeyedTable(folder, PLAIN_TABLE)
    table.replace(rows(("a", 1), ("b", None), ("c", 3)))
    table.replace(rows(("a", 1), ("b", 2), ("d", 4)))
    assert KeyedTable(folder).definition == PLAIN_TABLE
    assert_same_rows(KeyedTable(folder).read(), [("a", 1), ("b", 2), ("d", 4)])
    assert_same_rows(
        table.changes().filter("version = 1").select("k", "change_type"),
        [("b", "update"), ("c", "delete"), ("d", "insert")],
    )


def test_schema_change_is_allowed_on_replace_but_not_merge(spark, folder, rows):
    KeyedTable(folder, PLAIN_TABLE).replace(rows(("a", 1)))
    float_table = KeyedTable(
        folder, replace(PLAIN_TABLE, schema=struct_of(k=STRING, v=FLOAT))
    )
    with pytest.raises(ValueError, match="another definition"):
        float_table.merge(rows(("b", 2)))
    float_table.replace(rows(("b", 2)))
    assert to_comparable_tuples(KeyedTable(folder).read()) == [("b", 2.0)]


@pytest.mark.parametrize("write", [KeyedTable.replace, KeyedTable.merge])
def test_duplicate_keys_are_rejected_before_write(folder, rows, write):
    table = KeyedTable(folder, PLAIN_TABLE)
    with pytest.raises(KeyViolationError):
        write(table, rows(("a", 1), ("a", 2)))
    assert table.version() == -1 and table.read().isEmpty()


def test_merge_skips_stale_and_unchanged_rows(folder, rows):
    table = KeyedTable(folder, SEQUENCED_TABLE)
    table.merge(rows(("old", 5), ("same", 5), ("new", 5), ("gone", 5)))
    table.merge(
        rows(("old", 4), ("same", 5), ("new", 6), ("gone", 6), ("never", 6)),
        delete=F.col("k").isin("gone", "never"),
    )
    table.merge(rows(("gone", 5), ("never", 5)))
    assert_same_rows(table.read(), [("old", 5), ("same", 5), ("new", 6)])
    changes_df = (
        table.changes()
        .filter("version > 0 AND k <> 'never'")
        .select("k", "change_type")
    )
    assert_same_rows(changes_df, [("new", "update"), ("gone", "delete")])


def test_merge_handles_out_of_order_changes_across_rebucketing(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BUCKET_ROWS", 1)
    monkeypatch.setattr(keyed_table, "MIN_BUCKETS", 2)
    rng, table, all_changes = random.Random(5), KeyedTable(folder, SEQUENCED_TABLE), []
    for seq_num in rng.sample(range(7), 7):
        batch = [
            (k, seq_num, rng.choice(["upsert", "delete"]))
            for k in rng.sample("abcdefgh", 4)
        ]
        changes_df = spark.createDataFrame(batch, "k string, v int, kind string")
        table.merge(changes_df, delete=F.col("kind") == "delete")
        all_changes += batch
    latest_by_key = {change[0]: change for change in sorted(all_changes)}
    assert folder.glob("version=*/part=deleted")
    assert_same_rows(
        table.read(), [c[:2] for c in latest_by_key.values() if c[2] != "delete"]
    )


def test_merge_rewrites_only_affected_buckets_without_duplicating_keys(
    spark, folder, rows
):
    table = KeyedTable(folder, SEQUENCED_TABLE)
    table.merge(rows(*[(str(i), 0) for i in range(200)]))
    old_files = set(table.read().inputFiles())
    table.merge(rows(("7", 1), ("8", 1), ("9", -1)), delete=F.col("k") == "8")
    new_files = table.read().inputFiles()
    assert (
        len(old_files) == keyed_table.MIN_BUCKETS
        and 1 <= len(old_files - set(new_files)) <= 2
    )
    expected = [(str(i), int(i == 7)) for i in range(200) if i != 8]
    assert_same_rows(spark.read.parquet(*new_files), expected)
    assert len(table.read(wanted=rows(("7", None))).inputFiles()) == 1


@pytest.mark.parametrize("key", ["a", None])
def test_rejected_replace_preserves_catalog_table(folder, rows, key):
    namespace = Namespace("for_test", folder)
    namespace.create("kept", rows(("a", 1), ("b", 2)), ["k"])
    with pytest.raises(KeyViolationError):
        namespace.create("kept", rows(("a", 3), (key, 4)), ["k"])
    assert_same_rows(namespace.read("kept"), [("a", 1), ("b", 2)])


def test_catalog_tables_support_append_and_replace(spark, folder, rows):
    namespace = Namespace("for_test", folder)
    namespace.append("t", rows(("a", 1)))
    namespace.append("t", rows(("a", 1)).select("v", "k"))
    assert_same_rows(spark.table("for_test.t"), [("a", 1), ("a", 1)])

    old_files = namespace.read("t").inputFiles()
    namespace.create("t", rows(("b", 2)), ["k"], "The guest's \\ value")
    assert spark.catalog.getTable("for_test.t").description == "The guest's \\ value"
    assert spark.read.parquet(*old_files).count() == 2
    with pytest.raises(KeyViolationError):
        namespace.insert("t", rows(("b", 3)))
    assert namespace.keys("t") == ["k"] and to_comparable_tuples(
        namespace.read("t")
    ) == [("b", 2)]
