from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error

from clickledger import schemas, workspace
from clickledger.sources import stored_table
from clickledger.sources.files import SharedPath
from clickledger.sources.stored_table import (
    StoredTable,
    compact_stored_table,
    read_stored_table,
)
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.failures import stopping_before_commit_to

AMOUNTS_SCHEMA = schemas.build_schema(day=schemas.DATE, amount=schemas.BIGINT)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
INITIAL_ROWS = [(None, 0), (MONDAY, 1), (TUESDAY, 2)]


def make_amounts_df(spark, *rows):
    return make_df(
        spark, AMOUNTS_SCHEMA, [dict(zip(AMOUNTS_SCHEMA.names, row)) for row in rows]
    )


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), AMOUNTS_SCHEMA, by_date="day")
    table.append(make_amounts_df(spark, *INITIAL_ROWS), {"step": 1})
    return table


def test_replace_dates_preserves_files_of_other_partitions(spark, table):
    tuesday_files = table.read([TUESDAY]).inputFiles()
    table.replace_dates(make_amounts_df(spark, (MONDAY, 5)), [MONDAY, None])
    assert collect_sorted_rows(table.read()) == [(MONDAY, 5), (TUESDAY, 2)]
    assert table.read([TUESDAY]).inputFiles() == tuesday_files
    assert len(table.superseded_folders()) == 2


def test_failed_write_leaves_rows_and_commit_metadata_unchanged(spark, table):
    failing_df = make_amounts_df(spark, (MONDAY, 9)).withColumn(
        "amount", raise_error("lost").cast("bigint")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, {"step": 2})
    with stopping_before_commit_to(table.path):
        table.replace(make_amounts_df(spark, (MONDAY, 9)), {"step": 2})
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS and table.mark("step") == 1


def test_existing_reader_keeps_snapshot_and_new_reader_sees_latest_commit(spark, table):
    snapshot_df = table.read()
    for amount in range(6):
        table.replace(make_amounts_df(spark, (MONDAY, amount)))
        assert collect_sorted_rows(read_stored_table(spark, table.path)) == [
            (MONDAY, amount)
        ]
    assert collect_sorted_rows(snapshot_df) == INITIAL_ROWS


def test_compaction_merges_files_and_preserves_rows(spark, table):
    table.append(make_amounts_df(spark, (MONDAY, 1)))
    rows_before = collect_sorted_rows(table.read())
    table.compact()
    table.create_if_absent()
    assert (
        collect_sorted_rows(table.read()) == rows_before
        and len(table.read().inputFiles()) == 3
    )
    assert table.mark("step") == 1


def test_compaction_skips_large_folders_and_preserves_date_partitioning(spark, table):
    table.append(make_amounts_df(spark, (MONDAY, 7)))
    table.compact(small_bytes=1)
    assert table.superseded_folders() == []
    assert len(compact_stored_table(spark, table.path)) == 2
    assert collect_sorted_rows(read_stored_table(spark, table.path, [MONDAY])) == [
        (MONDAY, 1),
        (MONDAY, 7),
    ]
    table.replace_dates(make_amounts_df(spark), [MONDAY])
    assert collect_sorted_rows(table.read()) == [(None, 0), (TUESDAY, 2)]


def increment_amount(table, amount):
    table.revise(
        [MONDAY],
        lambda df: df.filter(col("amount") == amount),
        lambda matched_df: matched_df.withColumn("amount", col("amount") + 1),
    )


def test_revise_preserves_files_and_compaction_purges_deleted_rows(spark, table):
    table.append(make_amounts_df(spark, (MONDAY, 10), (MONDAY, 20)))
    files = set(table.read().inputFiles())
    for amount in (10, 11, 10):
        increment_amount(table, amount)
    assert files < set(table.read().inputFiles())
    for _ in range(2):
        assert collect_sorted_rows(
            read_stored_table(spark, table.path, [MONDAY]), "amount"
        ) == [(1,), (12,), (20,)]
        compact_stored_table(spark, table.path)
    assert len(table.read().inputFiles()) == 3


def test_read_applies_filter_once_and_excludes_deleted_rows(spark, table):
    increment_amount(table, 1)
    table.append(
        make_amounts_df(spark, (MONDAY, 1), (MONDAY, 1), (MONDAY, None), (MONDAY, 9))
    )
    calls = []

    def exclude_nine(df):
        calls.append(df)
        return df.filter(~col("amount").eqNullSafe(9))

    expected_df = make_amounts_df(
        spark, *INITIAL_ROWS, (MONDAY, 1), (MONDAY, 2), (MONDAY, None)
    )
    assert collect_sorted_rows(table.read(pick=exclude_nine)) == collect_sorted_rows(
        expected_df
    )
    assert len(calls) == 1


def test_last_revision_is_available_until_compaction(table):
    increment_amount(table, 1)
    increment_amount(table, 2)
    revision = table.last_revision()
    assert collect_sorted_rows(revision.retired) == [
        (MONDAY, 2)
    ] and revision.retired_dates == {MONDAY}
    assert collect_sorted_rows(revision.added) == [(MONDAY, 3)]
    table.compact()
    assert table.last_revision() is None


def test_auto_compaction_bounds_folder_count_and_skips_large_folders(
    spark, table, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_FOLDERS", 3)
    monkeypatch.setattr(stored_table, "_SMALL_FOLDER_BYTES", 100_000)
    table.replace(
        spark.range(-50_000, 1).select(
            lit(MONDAY).alias("day"), col("id").alias("amount")
        )
    )
    large_files = set(table.read().inputFiles())
    for amount in range(6):
        increment_amount(table, amount)
    assert (
        large_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) <= 6
    )
    assert collect_sorted_rows(table.read().filter("amount >= -1"), "amount") == [
        (-1,),
        (6,),
    ]


def test_empty_append_adds_no_data_files(spark, tmp_path):
    unpartitioned_table = StoredTable(spark, str(tmp_path), AMOUNTS_SCHEMA)
    unpartitioned_table.append(make_amounts_df(spark), {"step": 1})
    assert (
        unpartitioned_table.read().inputFiles() == []
        and unpartitioned_table.mark("step") == 1
    )


def test_pinned_view_cannot_commit_after_concurrent_write(spark, table):
    pinned_view = table.pinned()
    table.append(make_amounts_df(spark, (MONDAY, 5)))
    assert collect_sorted_rows(pinned_view.read()) == INITIAL_ROWS
    with pytest.raises(FileExistsError):
        pinned_view.append(make_amounts_df(spark, (MONDAY, 6)))
    assert table.read().count() == 4


def test_schema_mismatch_is_rejected(spark, table):
    with pytest.raises(ValueError, match="expected"):
        StoredTable(spark, table.path, schemas.JOB).read()
    with pytest.raises(ValueError, match="expected"):
        table.append(table.read().withColumn("amount", lit("one")))


def test_partitioning_mismatch_is_rejected(spark, table, tmp_path):
    with pytest.raises(ValueError, match="is stored by date"):
        StoredTable(spark, table.path, AMOUNTS_SCHEMA).append(
            make_amounts_df(spark, (MONDAY, 3))
        )
    unpartitioned_table = StoredTable(spark, f"{tmp_path}/undated", AMOUNTS_SCHEMA)
    unpartitioned_table.append(table.read())
    with pytest.raises(ValueError, match="is not stored by date"):
        StoredTable(
            spark, unpartitioned_table.path, AMOUNTS_SCHEMA, "day"
        ).replace_dates(table.read(), [MONDAY])
    with pytest.raises(ValueError, match="is not stored by date"):
        read_stored_table(spark, unpartitioned_table.path, [MONDAY])


@pytest.mark.parametrize("partitions", [[], ["day"]])
def test_create_rejects_existing_plain_parquet_folder(spark, tmp_path, partitions):
    make_amounts_df(spark, *INITIAL_ROWS).write.partitionBy(partitions).parquet(
        f"{tmp_path}/plain"
    )
    with pytest.raises(ValueError, match="plain Parquet"):
        StoredTable(spark, f"{tmp_path}/plain", AMOUNTS_SCHEMA).create_if_absent()


def test_commit_cannot_be_published_twice(spark, tmp_path):
    commit_path = SharedPath(spark, f"{tmp_path}/1.json")
    commit_path.publish_json("first")
    with pytest.raises(FileExistsError):
        commit_path.publish_json("second")
    assert commit_path.read_json() == "first"


def test_scratch_folder_is_created_under_checkpoint_dir_and_cleaned_up(spark):
    with workspace.scratch_folder(spark, "trial") as scratch_dir:
        assert scratch_dir.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert collect_sorted_rows(
            workspace.materialize(spark.range(2), scratch_dir)
        ) == [(0,), (1,)]
    assert not Path(scratch_dir).exists() and Path(scratch_dir).parent.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
