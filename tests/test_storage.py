"""Tests for tables, keyed tables and the session checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import columns, list_data_files, local_path, collect_sorted_rows
from tillhouse import session
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.lake import Lake
from tillhouse.sources.location import STAGING_PREFIX, Location
from tillhouse.sources.table import RETIRED


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_table_preserves_schema_when_empty_and_with_null_partitions(
    spark, tmp_path, file_format
):
    lake = Lake(spark, str(tmp_path / "a lake"), file_format=file_format)
    table = lake.gold("things", ["part"])
    df = columns(spark, part=["01", None], n=[1, 2])
    assert table.replace(df.filter(lit(False))) == 0
    assert (table.read().dtypes, table.has_files()) == (df.dtypes, False)
    assert table.append(df) == 2
    assert collect_sorted_rows(table.read()) == [(None, 2), ("01", 1)]


def test_replace_keeps_old_rows_on_failure_and_archives_them_on_success(spark, lake):
    table = lake.gold("things")
    table.replace(spark.range(3))
    failing_expr = when(col("id") < 900, col("id")).otherwise(raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(1000, numPartitions=4).select(failing_expr.alias("id"))
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]
    assert table.replace(table.read().filter("id > 1")) == 1
    archived_df = spark.read.parquet(f"{table.location.parent}/{RETIRED}/things/*")
    assert (collect_sorted_rows(table.read()), archived_df.count()) == ([(2,)], 3)


def test_replace_rolls_back_when_staging_rename_fails(spark, lake, monkeypatch):
    table = lake.gold("things")
    original_move_to = Location.move_to
    table.replace(spark.range(3))

    def fail_staging_move(source, target):
        if target == table.location and STAGING_PREFIX in source.uri:
            raise OSError("rename refused")
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", fail_staging_move)
    with pytest.raises(OSError, match="rename refused"):
        table.replace(spark.range(5))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]


def test_lake_persists_file_format(spark, lake):
    Lake(spark, str(lake.root), file_format="orc").note_format()
    assert lake.gold("things").file_format == "orc"
    with pytest.raises(ValueError, match="holds orc tables"):
        Lake(spark, str(lake.root), file_format="parquet").gold("things")


def test_append_rejects_column_type_change(spark, lake):
    table = lake.gold("things")
    table.declare(columns(spark, n=[1]).schema)
    with pytest.raises(ValueError, match="n as bigint, not string"):
        table.append(columns(spark, n=["one"]))


def test_append_ignores_uncommitted_files_from_killed_job(spark, lake):
    table = lake.gold("things")
    # Hadoop stages completed task output here until the job commits.
    orphaned_task_dir = (
        table.location / "_temporary/0/task_202601010000000000_0001_m_000000"
    )
    columns(spark, n=[1]).write.parquet(str(orphaned_task_dir))
    table.append(columns(spark, n=[1]))
    assert collect_sorted_rows(table.read()) == [(1,)]


def test_replace_partitions_preserves_other_partitions(spark, lake):
    table = lake.gold("things", ["part"])
    table.replace(columns(spark, n=[1, 2, 3], part=[1, 2, None]))
    files_before = list_data_files(table.location)
    table.replace_partitions(columns(spark, n=[20, 30], part=[2, None]))
    assert collect_sorted_rows(table.read()) == [(1, 1), (20, 2), (30, None)]
    assert [name[:6] for name in files_before & list_data_files(table.location)] == [
        "part=1"
    ]


def test_snapshots_preserve_upserts_and_deletes(spark, lake):
    table = KeyedTable(
        lake.root / "things", ("k",), "k string, v bigint", snapshot_every=2
    )
    assert collect_sorted_rows(table.read()) == []
    table.upsert(columns(spark, k=["a", "b", "c"], v=[1, 2, 3]))
    table.upsert(
        columns(spark, k=["a", "d"], v=[None, 4]),
        delete=table.read(where=col("k") == "b"),
    )
    table.upsert(columns(spark, k=["c"], v=[30]))
    table.upsert(columns(spark, k=["e"], v=[5]))
    current_df = table.read()
    assert collect_sorted_rows(current_df) == [
        ("a", None),
        ("c", 30),
        ("d", 4),
        ("e", 5),
    ]
    input_dirs = {
        path.split("/")[-2].lstrip("0").rpartition("-")[0]
        for path in current_df.inputFiles()
    }
    assert input_dirs == {"2-snapshot", "3-changes"}
    assert collect_sorted_rows(table.read(matching=columns(spark, k=["b", "c"]))) == [
        ("c", 30)
    ]


def test_upsert_is_idempotent_and_atomic(spark, lake):
    table = lake.current("things", ["k"], "k string, v bigint")
    table.upsert(columns(spark, k=["a"], v=[1]), revision=0)
    table.upsert(columns(spark, k=["a", "b"], v=[2, 2]), revision=1)
    # Simulate a crash after moving the files but before writing the _SUCCESS marker.
    max(local_path(table.location).glob("*/_SUCCESS")).unlink()
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.upsert(columns(spark, k=["a"], v=[3]), revision=1)
    table.upsert(columns(spark, k=["a"], v=[4]), revision=1)
    assert collect_sorted_rows(table.read()) == [("a", 3)]
    with pytest.raises(ValueError, match="revision 1"):
        table.upsert(columns(spark, k=["a"], v=[5]), revision=0)


def test_truncated_metadata_file_is_treated_as_missing(lake):
    metadata_file = lake.root / "note.json"
    metadata_file.write_note({"rows": 1})
    metadata_file.write_note({"rows": 2})
    assert (metadata_file.read_note(), lake.root.names()) == (
        {"rows": 2},
        ["note.json"],
    )
    local_path(metadata_file).write_text('{"ro')
    assert metadata_file.read_note() is None


def test_default_lake_and_checkpoints_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get(session.CHECKPOINT_DIR_KEY)
    assert local_path(Lake(spark).root).is_relative_to(checkpoint_dir)
    assert local_path(spark.sparkContext.getCheckpointDir()).is_relative_to(
        checkpoint_dir
    )


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
