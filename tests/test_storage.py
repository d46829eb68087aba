import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from matchmart.storage import scratch
from matchmart.storage.csv_files import read_csv_fields, write_csv
from matchmart.storage.files import Folder
from matchmart.storage.warehouse import MicroBatch, TableNotFoundError, Warehouse
from tests.support import assert_same_rows, collect_rows


def ids(table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def make_failing_df(spark):
    """Return a DataFrame that fails only in its last partition, to simulate a partial write."""
    return spark.range(0, 40, 1, 4).filter(F.assert_true(F.col("id") < 39).isNull())


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.raw.table("numbers")
    with pytest.raises(PySparkException):
        table.overwrite(make_failing_df(spark))
    assert warehouse.raw.table_names() == []
    with pytest.raises(TableNotFoundError):
        table.read()

    table.overwrite(spark.range(2))
    for write in (
        table.overwrite,
        table.append,
        lambda df: table.replace(spark.range(1), df),
    ):
        with pytest.raises(PySparkException):
            write(make_failing_df(spark))
        assert ids(table) == [0, 1]


def test_append_matches_columns_by_name(spark, warehouse):
    table = warehouse.raw.table("people")
    table.append(spark.sql("SELECT 1 AS id, 'Ann' AS name, 'x' AS old"))
    table.append(spark.sql("SELECT 'y' AS new, 'Bo' AS name, 2 AS id"))
    assert_same_rows(
        collect_rows(table.read()), [(1, "Ann", "x", None), (2, "Bo", None, "y")]
    )


def test_append_is_idempotent_per_stream_and_batch(spark, warehouse):
    table = warehouse.raw.table("numbers")
    batches = [
        MicroBatch("a", 0),
        MicroBatch("a", 0),
        MicroBatch("b", 0),
        MicroBatch("a", 1),
        None,
        MicroBatch("a", 1),
        MicroBatch("b", 1),
    ]
    for i, batch in enumerate(batches):
        table.append(spark.range(i, i + 1), batch)
    assert (ids(table), table.version()) == ([0, 2, 3, 4, 6], 5)

    table.compact()
    table.append(spark.range(9), MicroBatch("b", 1))
    assert (ids(table), len(table.read().inputFiles())) == ([0, 2, 3, 4, 6], 1)


def test_small_upsert_rewrites_only_affected_files(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "100% spaced")).raw.table("numbers")
    table.overwrite(spark.range(200_000).repartition(8))
    table.replace(spark.range(0), spark.range(0))
    for keys in ([3, 150_000], [70_000, 999_999]):
        paths_before = set(table.paths())
        batch_df = spark.createDataFrame(keys, "long").toDF("id")
        table.replace(batch_df, batch_df.union(batch_df))
        assert len(paths_before) >= 13 and len(paths_before - set(table.paths())) == 2
        assert len(table.read_near(batch_df).inputFiles()) == 2
    assert ids(table) == sorted([*range(200_000), 3, 70_000, 150_000, 999_999, 999_999])


def test_replace_reclusters_fragmented_table(spark, warehouse, monkeypatch):
    table = warehouse.raw.table("numbers")
    with monkeypatch.context() as patch:
        patch.setattr("matchmart.storage.key_ranges.rows_per_file", lambda _: 10)
        table.overwrite(spark.range(100), sort_by=["id"])
    assert len(table.paths()) == 10
    table.replace(spark.range(1), spark.range(1))
    assert (len(table.paths()), ids(table)) == (1, list(range(100)))


def test_skewed_null_key_spans_files_and_replace_supports_non_sort_keys(
    spark, warehouse
):
    table = warehouse.raw.table("numbers")
    df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 2 == 1, F.col("id").cast("string"))
    )
    table.overwrite(df, sort_by=["key"])
    null_key_df = df.filter("id = 0").select("key")
    assert len(table.read_near(null_key_df).inputFiles()) >= 3
    table.append(
        spark.sql("SELECT * FROM VALUES (-1L, NULL), (-2L, 'é😀') AS added(id, key)")
    )
    table.replace(null_key_df, df.limit(0))
    table.replace(spark.range(10, 59_990), df.limit(0))
    assert ids(table) == [-2, *range(1, 10, 2), *range(59_991, 60_000, 2)]


def test_repeated_appends_keep_path_count_bounded(spark, warehouse, monkeypatch):
    monkeypatch.setattr("matchmart.storage.warehouse.MAX_APPENDS", 4)
    table = warehouse.raw.table("numbers")
    for i in range(9):
        table.append(spark.range(i, i + 1))
        assert len(table.paths()) <= 4
    assert ids(table) == list(range(9))


def test_replace_does_not_modify_external_source_files(spark, warehouse, tmp_path):
    source_path = str(tmp_path / "source")
    spark.range(3).write.parquet(source_path)
    table = warehouse.raw.table("numbers")
    table.start_from(source_path, spark.range(0).schema)
    table.replace(spark.range(2), spark.range(0))
    assert (ids(table), spark.read.parquet(source_path).count()) == ([2], 3)


def test_recreating_a_schema_drops_its_tables(spark, warehouse):
    warehouse.marts.recreate()
    warehouse.marts.table("old").overwrite(spark.range(1))
    warehouse.marts.recreate()
    assert warehouse.marts.table_names() == []


def test_table_names_are_escaped_to_prevent_path_traversal(spark, warehouse, tmp_path):
    names = ["../../../escaped", "_a*b: ü"]
    for name in names:
        warehouse.raw.table(name).overwrite(spark.range(1))
    assert [ids(warehouse.raw.table(name)) for name in names] == [[0], [0]]
    assert (
        warehouse.raw.table_names(),
        [path.name for path in tmp_path.iterdir()],
    ) == (names, ["ware house"])


def test_write_new_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_new("version", "first")
    with pytest.raises(FileExistsError):
        folder.write_new("version", "second")
    assert folder.read_text("version") == "first"


def test_csv_preserves_order_and_text_across_partitions(any_session, tmp_path):
    texts = [
        " padded ",
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "#ż😀",
        "back\\",
        '\\"',
        None,
        '"\n\n"',
    ]
    texts += ["\n", '"', "﻿mark", "null", "\x00", "￿", "x" * 5000]
    df = any_session.createDataFrame(list(enumerate(texts)), "place long, text string")
    partitioned_df = (
        df.repartitionByRange(4, "place")
        .sortWithinPartitions("place")
        .select("text", "place")
    )
    folder = Folder(any_session, str(tmp_path / "new"))
    write_csv(partitioned_df, folder, "report.csv")

    with open(tmp_path / "new" / "report.csv", encoding="utf-8", newline="") as file:
        records = list(csv.reader(file))
    assert records == [
        ["text", "place"],
        *[[text or "", str(i)] for i, text in enumerate(texts)],
    ]
    fields_df = read_csv_fields(folder, "report.csv").filter("column_name = 'text'")
    assert_same_rows(collect_rows(fields_df, "record_no", "value"), enumerate(texts, 1))


def test_read_csv_fields_uses_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    folder = Folder(session, str(tmp_path))
    write_csv(session.range(100), folder, "report.csv")
    fields = (
        read_csv_fields(folder, "report.csv")
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(field[:3] for field in fields) == [
        (i + 1, "id", str(i)) for i in range(100)
    ]
    assert len({field.task for field in fields}) > 1


def test_empty_report_overwrites_existing_csv_with_header_only(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    write_csv(spark.range(3), folder, "report.csv")
    write_csv(spark.range(0), folder, "report.csv")
    assert (folder.names(), (tmp_path / "report.csv").read_text()) == (
        ["report.csv"],
        "id\n",
    )
    assert read_csv_fields(folder, "report.csv").isEmpty()


def test_scratch_scope_deletes_only_its_own_files_on_exit(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scoped_path = Path(
            scratch.create_scratch_folder(spark).absolute_path().removeprefix("file:")
        )
        assert scoped_path.exists()
    assert (scoped_path.exists(), unscoped_df.count()) == (False, 3)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
