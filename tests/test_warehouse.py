from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tallyhouse.schemas import LONG, TEXT, schema
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.key_ranges import FILE_ROWS_SETTING
from tallyhouse.sources.scratch import materialize, materialize_result, scratch_scope
from tallyhouse.sources.warehouse import MissingTable, Table, Warehouse, WriteConflict
from tests.support import collect_sorted_rows, settings

LEFT = Table("left", schema(id=LONG))
RIGHT = Table("right", schema(id=LONG))


def ids(warehouse: Warehouse, table: Table) -> list[int]:
    """Return the table's sorted IDs from the latest warehouse snapshot."""
    return [
        row[0]
        for row in collect_sorted_rows(
            Warehouse(warehouse.spark, warehouse.root).read(table)
        )
    ]


def test_reading_unpublished_table_raises_unless_missing_ok(warehouse):
    assert warehouse.read(LEFT, missing_ok=True).collect() == []
    with pytest.raises(MissingTable):
        warehouse.read(LEFT)


def test_publish_replaces_appends_and_drops_tables(spark, warehouse):
    warehouse.publish(replace={LEFT: spark.range(2)}, append={RIGHT: spark.range(1)})
    warehouse.publish(replace={LEFT: spark.range(5, 6)}, append={RIGHT: spark.range(2)})
    assert (ids(warehouse, LEFT), ids(warehouse, RIGHT)) == ([5], [0, 0, 1])
    warehouse.publish(replace={LEFT: None})
    assert not warehouse.has(LEFT)


def test_columns_are_matched_by_name_and_cast_to_table_schema(spark, warehouse):
    table = Table("typed", schema(id=LONG, name=TEXT))
    warehouse.publish(
        append={table: spark.sql("SELECT 'a' AS name, true AS extra, 1 AS id")}
    )
    assert warehouse.read(table).schema == table.schema
    assert collect_sorted_rows(warehouse.read(table)) == [(1, "a")]


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    warehouse.publish(replace={LEFT: spark.range(2)})
    snapshot_df = warehouse.read(LEFT)
    warehouse.publish(replace={LEFT: snapshot_df.withColumn("id", col("id") + 10)})
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]
    assert ids(warehouse, LEFT) == [10, 11]


def test_publish_is_atomic_when_one_write_fails(spark, warehouse):
    warehouse.publish(replace={LEFT: spark.range(1), RIGHT: spark.range(1)})
    failing_df = spark.range(9).filter(assert_true(col("id") < 8).isNull())
    with pytest.raises(PySparkException):
        warehouse.publish(
            replace={LEFT: spark.range(5), RIGHT: failing_df}, notes={"done": True}
        )
    assert (ids(warehouse, LEFT), ids(warehouse, RIGHT)) == ([0], [0])
    assert warehouse.refresh().notes == {}


def test_concurrent_writers_conflict_only_on_same_table(spark, warehouse):
    second_writer = Warehouse(spark, warehouse.root)
    third_writer = Warehouse(spark, warehouse.root)
    warehouse.publish(replace={LEFT: spark.range(1)}, notes={"first": 1})
    second_writer.publish(replace={RIGHT: spark.range(2)}, notes={"second": 2})
    with pytest.raises(WriteConflict):
        third_writer.publish(append={LEFT: spark.range(3)})
    assert (ids(warehouse, LEFT), ids(warehouse, RIGHT)) == ([0], [0, 1])
    assert warehouse.refresh().notes == {"first": 1, "second": 2}


def test_warehouse_opens_at_latest_version(spark, warehouse):
    for version in range(1, 20):
        warehouse.publish(notes={"version": version})
        assert Warehouse(spark, warehouse.root).notes == {"version": version}


def test_compaction_preserves_data_without_deleting_files(spark, warehouse):
    table = Table("set", schema(id=LONG), resolve=lambda df: df.distinct())
    for size in (2, 3):
        warehouse.publish(append={table: spark.range(size)})
    original_folders = warehouse.folders(table)
    assert ids(warehouse, table) == [0, 1, 2]
    warehouse.compact(table)
    assert warehouse.read_appended(table).count() == 3
    assert sorted(warehouse.unlisted_folders()) == sorted(original_folders)
    assert all(Path(folder).is_dir() for folder in original_folders)


def test_compaction_skips_much_larger_folder(spark, warehouse):
    for size in (100_000, 1, 1, 1):
        warehouse.publish(append={LEFT: spark.range(size)})
    large_folder = warehouse.folders(LEFT)[0]
    warehouse.compact(LEFT)
    assert (warehouse.folders(LEFT)[0], len(warehouse.folders(LEFT))) == (
        large_folder,
        2,
    )
    assert warehouse.read(LEFT).count() == 100_003


def test_lookup_prunes_files_by_key_range(spark, warehouse):
    table = Table("ranged", schema(id=LONG), range_by=["id"])
    with settings(
        spark, {FILE_ROWS_SETTING: "10", "spark.sql.shuffle.partitions": "1"}
    ):
        warehouse.publish(append={table: spark.range(100).repartition(4)})
        warehouse.publish(append={table: spark.range(45, 60, 7, 1)})
    pruned_df = warehouse.read_near(
        table, spark.sql("SELECT explode(array(-1L, 9, 50, 50, 100)) AS id")
    )
    assert collect_sorted_rows(pruned_df) == sorted(
        (n,) for n in [*range(10), *range(50, 60), 45, 52, 59]
    )
    assert warehouse.read_near(table, spark.range(0)).isEmpty()


def test_scratch_scope_deletes_intermediate_tables_but_keeps_result(spark, own_scratch):
    existing_names = set(own_scratch.names())
    with scratch_scope():
        result_df = materialize_result(materialize(spark.range(3)).filter("id > 0"))
    assert len(set(own_scratch.names()) - existing_names) == 1
    assert collect_sorted_rows(result_df) == [(1,), (2,)]


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    assert folder.create_text("note", "première")
    assert not folder.create_text("note", "second")
    assert folder.read_text("note") == "première"


def test_intermediate_tables_are_written_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)
