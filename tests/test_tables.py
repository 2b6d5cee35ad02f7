from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from seasonkeep.errors import MissingTableError, SeasonkeepError
from seasonkeep.operators.skew import MAX_BROADCAST_ROWS_SETTING, filter_by_keys
from seasonkeep.session import session_settings
from seasonkeep.sources.inputs import create_dataframe
from seasonkeep.sources.scratch import (
    CHECKPOINT_SETTING,
    get_checkpoint_dir,
    materialize,
)
from seasonkeep.sources.tables import KeyedTable
from tests.compare import physical_plan


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_period_log_prunes_partitions_and_reads_only_committed_writes(
    spark, warehouse, capsys
):
    df = spark.range(6)
    log = warehouse.period_log("numbers", df.schema)
    assert log.read(lambda period: period >= 0).collect() == []
    log.append(df.limit(0), df.id % 3, "empty")
    assert log.read(lambda period: period >= 0).collect() == []
    for tag in ("first", "second", "second"):
        log.append(df, df.id % 3, tag)
    df.write.parquet(f"{log.path}/00000009.changes.stopped/period=2")

    result_df = log.read(lambda period: period == 2)
    assert sorted(result_df.collect()) == [(2,), (2,), (5,), (5,)]
    result_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(period" in capsys.readouterr().out
    assert log.read(lambda period: period.isin([])).collect() == []


def test_period_log_reports_existing_partitions_affected_by_write(spark, warehouse):
    first_df = spark.range(-2, 2)
    second_df = spark.range(-1, 4)
    log = warehouse.period_log("numbers", first_df.schema)
    log.append(first_df, first_df.id, "first")
    assert log.reopened_by("first") == []
    second_df.write.parquet(f"{log.path}/00000002.changes.stopped/period=3")
    log.append(second_df, second_df.id, "second")
    assert log.reopened_by("second") == [-1, 0, 1]
    assert sorted(log.written("second").collect()) == second_df.collect()
    assert log.written("second", lambda period: period < 0).collect() == [(-1,)]


def test_table_can_be_replaced_by_query_on_itself(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    table.append(spark.range(3, 4))
    table.replace(table.read().filter("id > 1"))
    assert ids(warehouse.table("numbers")) == [2, 3]
    assert len(table.superseded_folders()) == 2


def test_failed_write_preserves_existing_data(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('stop'), id) AS id")
        )
    assert ids(table) == [0, 1, 2]
    table.replace(spark.range(1))
    assert ids(table) == [0]


def test_tagged_write_is_idempotent(spark, warehouse):
    table = warehouse.table("numbers")
    for tag in ("load-1", "load-1", "load-11"):
        table.append(spark.range(1), tag)
    assert ids(table) == [0, 0]


def test_reading_missing_table_raises_unless_schema_is_declared(warehouse):
    assert ids(warehouse.table("numbers", "id long")) == []
    with pytest.raises(MissingTableError):
        warehouse.table("numbers").read()


def test_table_path_can_contain_glob_characters(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "winter [2024] {a,b} 100%"), ["id"])
    table.upsert(spark.range(2))
    table.upsert(spark.range(1, 3))
    assert ids(table) == [0, 1, 2]


def test_upsert_replaces_all_rows_for_key_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    batches = [
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")],
        [(1, "e"), (3, "f")],
        [(3, "g"), (3, "g"), (None, "h")],
        [(4, "i")],
    ]
    snapshots = []
    for rows in batches:
        table.upsert(create_dataframe(spark, rows, "key long, name string"))
        snapshots.append("".join(sorted(row.name for row in table.read().collect())))
    assert snapshots == ["abcd", "cdef", "ceggh", "cegghi"]
    assert len(table.superseded_folders()) == 3


def test_table_without_hot_keys_is_read_in_one_scan(spark, warehouse):
    table = warehouse.keyed_table("names", "key", hot_keys=False)
    batches = [
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")],
        [(1, None), (3, "e")],
        [],
        [(3, "f"), (3, "f"), (None, "g")],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(
            create_dataframe(spark, rows, "key long, name string"), f"load-{batch_id}"
        )
    plan = physical_plan(table.read())
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    latest_rows = [(None, "g"), (1, None), (2, "c"), (3, "f"), (3, "f")]
    assert table.read().orderBy("key").collect() == latest_rows
    assert sorted(table.written("load-1").collect()) == batches[1]


def test_warehouse_read_respects_append_and_upsert_semantics(spark, warehouse):
    for _ in range(2):
        warehouse.table("appended").append(spark.range(1))
        warehouse.keyed_table("upserted", "id").upsert(spark.range(1))
    row_counts = {name: warehouse.read(name).count() for name in warehouse.names()}
    assert row_counts == {"appended": 2, "upserted": 1}


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {CHECKPOINT_SETTING: str(tmp_path)}):
            assert materialize(spark.range(3)).count() == 3
    assert list(Path(tmp_path).glob("*/rdd-*/part-*"))


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SeasonkeepError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_many_keys_in_small_files_are_not_broadcast(spark, warehouse):
    table = warehouse.keyed_table("totals", "id")
    for total in range(2):
        table.upsert(spark.range(total, 1000).selectExpr("id", f"{total} AS total"))
    with session_settings(spark, {MAX_BROADCAST_ROWS_SETTING: "100"}):
        result_df = filter_by_keys(table.read(), spark.range(500))
        assert sorted(result_df.collect()) == [(n, min(n, 1)) for n in range(500)]
    assert "Broadcast" not in physical_plan(result_df)
