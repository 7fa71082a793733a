"""Test that catalog tables are created and updated atomically."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clickflow import settings
from clickflow.sources import catalog
from clickflow.sources.catalog import (
    TableExistsError,
    database_folder,
    ensure_table,
    open_database,
    publish_tables,
    read_table,
    save_table,
    list_superseded_snapshots,
    get_table_properties,
)
from clickflow.sources.segments import append_rows, merge_rows, take_new
from clickflow.workspace import (
    ScratchTable,
    run_in_parallel,
    get_shared_folder,
    generate_unique_name,
)
from tests.support import collect_sorted_rows, session_settings


def create_failing_df(spark):
    return spark.range(0, 8, 1, 4).select(
        F.expr("IF(id = 7, raise_error('stop'), id)").alias("id")
    )


@pytest.mark.parametrize("format", ["parquet", "orc", "json"])
def test_table_round_trip_preserves_comment_and_properties(spark, database, format):
    name = f"{database}.t"
    special_chars = "it's a \\ ${note}"
    save_table(
        spark.range(3),
        name,
        format=format,
        comment=special_chars,
        properties={"a.b": special_chars},
    )
    save_table(spark.range(2), name, mode="replace")
    assert collect_sorted_rows(read_table(spark, name)) == [(0,), (1,)]
    assert spark.catalog.getTable(name).description == special_chars
    assert get_table_properties(spark, name)["a.b"] == special_chars


def test_save_modes(spark, database):
    name = f"{database}.t"
    save_table(spark.range(1), name)
    with pytest.raises(TableExistsError):
        save_table(spark.range(5), name)
    save_table(spark.range(5), name, mode="ignore")
    save_table(spark.range(1, 2), name, mode="append")
    previous_df = read_table(spark, name)
    save_table(previous_df.select((F.col("id") + 10).alias("id")), name, mode="replace")
    assert collect_sorted_rows(read_table(spark, name)) == [(10,), (11,)]
    assert collect_sorted_rows(previous_df) == [(0,), (1,)]
    (superseded_path,) = list_superseded_snapshots(spark, name)
    assert collect_sorted_rows(spark.read.parquet(superseded_path)) == [(0,), (1,)]
    with pytest.raises(ValueError, match="columns"):
        save_table(spark.range(1).toDF("other"), name, mode="replace")
    with pytest.raises(ValueError, match="mode"):
        save_table(spark.range(1), name, mode="overwrite")


def test_failed_create_or_replace_leaves_catalog_unchanged(spark, database):
    name = f"{database}.t"
    with pytest.raises(Exception, match="stop"):
        save_table(create_failing_df(spark), name)
    assert not spark.catalog.tableExists(name)
    save_table(spark.range(2), name)
    with pytest.raises(Exception, match="stop"):
        save_table(create_failing_df(spark), name, mode="replace")
    assert collect_sorted_rows(read_table(spark, name)) == [(0,), (1,)]


def test_reopened_database_discovers_only_committed_tables(spark, database):
    save_table(spark.range(1), f"{database}.done", properties={"p": "1"})
    save_table(spark.range(2), f"{database}.done", mode="replace")
    ensure_table(spark, f"{database}.empty", "id bigint")
    for table in ("done", "unfinished"):
        with pytest.raises(Exception, match="stop"):
            save_table(create_failing_df(spark), f"{database}.{table}", mode="replace")

    reopened_db = open_database(
        spark, generate_unique_name("later"), location=database_folder(spark, database)
    )
    assert {table.name for table in spark.catalog.listTables(reopened_db)} == {
        "done",
        "empty",
    }
    assert collect_sorted_rows(read_table(spark, f"{reopened_db}.done")) == [(0,), (1,)]
    assert get_table_properties(spark, f"{reopened_db}.done")["p"] == "1"


def test_publish_creates_database_and_writes_nothing_if_any_table_exists(
    spark, tmp_path
):
    db_name = generate_unique_name("published")
    location = str(tmp_path / "a folder")
    published = publish_tables(
        {"a": spark.range(2)}, db_name, "spark_catalog", location
    )
    assert collect_sorted_rows(published["a"]) == [(0,), (1,)]
    save_table(spark.range(1), f"{db_name}.a", mode="replace")
    assert len(list((tmp_path / "a folder" / "a").iterdir())) == 2
    with pytest.raises(TableExistsError):
        publish_tables({"b": spark.range(1), "a": spark.range(1)}, db_name)
    assert not spark.catalog.tableExists(f"{db_name}.b")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

    context.setCheckpointDir = lambda path: None
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"


def test_parallel_calls_preserve_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("clickflow.test", "inherited")
    calls = [lambda: context.getLocalProperty("clickflow.test"), spark.range(3).count]
    assert run_in_parallel(spark, calls) == ["inherited", 3]


def test_small_upsert_avoids_full_table_rewrite(spark, database):
    name = f"{database}.t"
    ensure_table(spark, name, "id bigint, n int", segmented=True)

    def upsert_range(start, stop, n):
        """Upsert IDs in [start, stop) with value ``n`` and return the number of rows written."""
        existing_files = set(read_table(spark, name).inputFiles())
        with session_settings(spark, {settings.GROUP_ROWS.key: 100}):
            merge_rows(
                spark.range(start, stop).withColumn("n", F.lit(n)),
                name,
                ["id"],
                take_new,
            )
        new_files = set(read_table(spark, name).inputFiles()) - existing_files
        return (
            spark.read.parquet(*new_files, recursiveFileLookup=True).count()
            if new_files
            else 0
        )

    assert upsert_range(0, 500, 0) == 500
    assert upsert_range(0, 500, 0) == 0
    assert 0 < upsert_range(7, 8, 1) < 150
    assert upsert_range(500, 510, 2) == 10
    expected = [
        (row_id, 2 if row_id >= 500 else int(row_id == 7)) for row_id in range(510)
    ]
    assert collect_sorted_rows(read_table(spark, name)) == expected
    reopened_db = open_database(
        spark, generate_unique_name("again"), location=database_folder(spark, database)
    )
    assert collect_sorted_rows(read_table(spark, f"{reopened_db}.t")) == expected
    assert len(list_superseded_snapshots(spark, name)) == 1


def test_recovers_committed_append_after_missed_catalog_update(
    spark, database, monkeypatch
):
    name = f"{database}.t"
    ensure_table(spark, name, "id bigint", segmented=True)
    with monkeypatch.context() as patch:
        patch.setattr(catalog, "_point_to", lambda *args: None)
        append_rows(spark.range(2), name, {"batch": 0})
    assert read_table(spark, name).isEmpty()
    assert catalog.get_current_definition(spark, name).notes == {"batch": 0}
    append_rows(spark.range(2, 3), name, {"batch": 1})
    assert collect_sorted_rows(read_table(spark, name)) == [(0,), (1,), (2,)]


def test_scratch_table_is_deleted_on_context_exit(spark):
    with ScratchTable(spark.range(5), "numbers") as scratch_df:
        assert scratch_df.count() == 5
        data_files = scratch_df.inputFiles()
    assert not any(catalog.files.exists(spark, path) for path in data_files)
