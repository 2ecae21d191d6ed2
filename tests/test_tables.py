"""Tests for table storage and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from tests.comparison import collect_tuples
from tripmart.schemas import SchemaError
from tripmart.session import child_session
from tripmart.sources import files, scratch
from tripmart.sources.inputs import create_dataframe
from tripmart.sources.tables import MissingTableError, Table


def batch(spark, *rows):
    return create_dataframe(spark, rows, "batch_id string, part string, amount long")


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "odd [name]" / "table"), ("batch_id", "part"))


def test_write_returns_row_count_and_append_keeps_duplicates(spark, table):
    df = batch(spark, ("1", "007", 5))
    assert [
        table.write(df, "append"),
        table.write(df.select("amount", "PART", "batch_id"), "append"),
    ] == [1, 1]
    assert collect_tuples(table.read()) == [("1", "007", 5)] * 2


def test_overwrite_with_empty_dataframe_leaves_readable_empty_table(spark, table):
    table.write_batches(batch(spark, ("1", "a", 5)), "overwrite", ["1"])
    assert table.overwrite(batch(spark)) == 0
    assert (table.read().columns, table.read().count(), table.finished()) == (
        ["batch_id", "part", "amount"],
        0,
        set(),
    )


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["batch_id", "part", "string(amount) AS amount"], "'amount' is string"),
        (["*", "1 AS note"], "'note' is not in the table"),
        (["batch_id", "part"], "'amount' is missing"),
    ],
)
def test_append_with_schema_mismatch_reports_column_and_leaves_table_unchanged(
    spark, table, columns, complaint
):
    df = batch(spark, ("1", "a", 5))
    table.overwrite(df)
    with pytest.raises(SchemaError, match=complaint):
        table.append(df.selectExpr(*columns))
    assert collect_tuples(table.read()) == [("1", "a", 5)]


def test_appending_existing_batch_replaces_it(spark, table):
    for batch_id, amount in [("1", 5), ("2", 6), ("2", 7)]:
        table.write_batches(batch(spark, (batch_id, "a", amount)), "append", [batch_id])
    assert (sorted(collect_tuples(table.read())), table.finished()) == (
        [("1", "a", 5), ("2", "a", 7)],
        {"1", "2"},
    )


def test_read_finished_excludes_batch_without_commit_marker(spark, table):
    table.write_batches(batch(spark, ("1", "a", 5)), "append", ["1"])
    table.replace_partitions(batch(spark, ("2", "a", 6)))
    assert collect_tuples(table.read_finished()) == [("1", "a", 5)]


def test_failed_write_does_not_create_or_modify_table(spark, table):
    amount_expr = "IF(id < 3, id, raise_error('lost')) AS amount"
    failing_df = spark.range(4).selectExpr(
        "'1' AS batch_id", "'a' AS part", amount_expr
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df)
    with pytest.raises(MissingTableError):
        table.read()
    table.overwrite(batch(spark, ("1", "a", 5)))
    with pytest.raises(Exception, match="lost"):
        table.replace_partitions(failing_df)
    assert collect_tuples(table.read()) == [("1", "a", 5)]


@pytest.mark.parametrize("partition_by", [("batch_id", "part"), (), ("part",)])
def test_failed_overwrite_preserves_existing_data_and_commit_markers(
    spark, table, partition_by
):
    table.write_batches(
        batch(spark, ("1", "a", 5), ("2", "a", 6), ("2", "b", 7)),
        "overwrite",
        ["1", "2"],
    )
    new_table = Table(spark, table.path, partition_by)
    failing_df = spark.range(4).selectExpr(
        "'2' AS batch_id", "'a' AS part", "IF(id < 3, id, raise_error('lost')) AS note"
    )
    with pytest.raises(Exception, match="lost"):
        new_table.overwrite(failing_df)
    assert sorted(collect_tuples(table.read_finished())) == [
        ("1", "a", 5),
        ("2", "a", 6),
        ("2", "b", 7),
    ]
    assert new_table.overwrite(batch(spark, ("2", "a", 8), ("3", None, 9))) == 2
    assert (sorted(collect_tuples(new_table.read())), new_table.finished()) == (
        [("2", "a", 8), ("3", None, 9)],
        set(),
    )


def test_append_rejects_different_file_format(spark, table):
    table.overwrite(batch(spark, ("1", "a", 5)))
    with pytest.raises(ValueError, match="orc files"):
        Table(spark, table.path, table.partition_by, "orc").append(
            batch(spark, ("2", "a", 5))
        )


def test_task_retry_during_write_does_not_lose_or_duplicate_rows(spark, table):
    def fail_on_first_attempt(record_batches):
        for i, record_batch in enumerate(record_batches):
            if i == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor was lost")
            yield record_batch

    df = spark.range(100_000, numPartitions=2).selectExpr(
        "'2' AS batch_id", "string(id % 3) AS part", "id AS amount"
    )
    table.overwrite(batch(spark, ("1", "a", -1)))
    assert (
        table.replace_partitions(df.mapInArrow(fail_on_first_attempt, df.schema))
        == 100_000
    )
    assert collect_tuples(
        table.read().selectExpr("count(*)", "count(DISTINCT amount)")
    ) == [(100_001, 100_001)]


def test_partition_values_are_not_interpreted_as_paths_or_globs(spark, table):
    partition_values = ["*", "..", "../x", "{a}'%20"]
    table.overwrite(batch(spark, *((value, value, 1) for value in partition_values)))
    assert table.partitions() == {(value, value) for value in partition_values}
    table.clear_partitions([("*",), ("..", ".."), ("absent",)])
    assert sorted(collect_tuples(table.read())) == [
        (value, value, 1) for value in partition_values[2:]
    ]


def test_overwrite_ignores_session_partition_overwrite_mode(spark, table):
    session = child_session(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    )
    table = Table(session, table.path, table.partition_by)
    table.overwrite(batch(session, ("0", "a", 4)))
    table.overwrite(batch(session, ("1", "a", 5), ("2", "a", 6)))
    table.clear_partitions([("1",)])
    assert collect_tuples(table.read()) == [("2", "a", 6)]


def test_overwrite_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        Table(spark, str(tmp_path)).overwrite(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_externally_written_table_is_readable_but_rejects_different_partitioning(
    spark, table
):
    batch(spark, ("1", "a", 5)).write.parquet(table.path)
    assert collect_tuples(table.read_finished()) == [("1", "a", 5)]
    with pytest.raises(ValueError, match="not partitioned by"):
        table.append(batch(spark, ("2", "a", 5)))


def test_write_rejects_unknown_mode(spark, table):
    with pytest.raises(ValueError, match="ignore"):
        table.write(batch(spark), "ignore")


def test_temporary_folder_is_created_in_shared_folder_and_deleted_on_exit(spark):
    with scratch.temporary_folder(spark, "test") as folder:
        files.write_text(spark, f"{folder}/note", "café")
        assert Path(folder).parent == Path(scratch.get_shared_folder(spark))
        assert files.read_text(spark, f"{folder}/note") == "café"
    assert not files.exists(spark, folder)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    mock_sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=mock_sc))
