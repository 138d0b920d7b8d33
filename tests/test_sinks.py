from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.support import assert_same_rows, collect_rows
from vialflow.sinks.batch_tables import AppendTable, UpsertTable
from vialflow.sinks.dataset import Dataset, publish_table, read_table
from vialflow.storage import SHARED_DIR_SETTING, materialize, shared_folder


def test_overwrite_leaves_no_stale_rows_and_keeps_previous_snapshot_readable(
    spark, target
):
    previous_df = publish_table(spark.range(5), target)
    assert publish_table(spark.range(2), target).count() == 2
    assert previous_df.count() == 5


def test_task_failure_keeps_previous_table_and_cleans_up(spark, target):
    publish_table(spark.range(5), target)
    failing_df = spark.range(100).select(
        when(col("id") == 99, raise_error("boom")).otherwise(1)
    )
    with pytest.raises(Exception, match="boom"):
        publish_table(failing_df.toDF("id"), target)
    assert read_table(spark, target).count() == 5
    assert len(list(Path(target, "data").iterdir())) == 1


def test_second_concurrent_commit_is_rejected(spark, target):
    with pytest.raises(FileExistsError), Dataset(
        spark, target
    ).publish() as stale_draft:
        stale_draft.write("table", spark.range(1))
        publish_table(spark.range(3), target)
    assert read_table(spark, target).count() == 3


def test_unused_folders_lists_superseded_versions_without_deleting_files(spark, target):
    Path(target).mkdir()
    Path(target, "notes.txt").write_text("not ours")
    dataset = Dataset(spark, target)
    publish_table(spark.range(1), target)
    superseded_dir = Path(dataset.current().path("table")).parent
    publish_table(spark.range(2), target)
    with dataset.publish() as draft:
        draft.write("table", spark.range(3))
        assert dataset.unused_folders() == [str(superseded_dir)]
    assert superseded_dir.exists() and Path(target, "notes.txt").exists()


def test_append_is_idempotent_per_batch_id(spark, target):
    table = AppendTable(spark, target)
    for batch_id in (0, 0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(collect_rows(table.read())) == [(0,), (1,)]
    with pytest.raises(ValueError, match="ahead of the stream"):
        table.append(spark.range(1), 0)


def test_upserts_remain_correct_across_compaction(spark, target):
    table = UpsertTable(spark, target, ["key"])
    expected = {}
    for batch_id in range(18):
        upsert_key = [None, 1, 2, 3, 4][batch_id % 5]
        delete_key = [2, 3, 4, None, 1][batch_id % 5]
        batch_df = spark.sql(
            "SELECT int(key), value FROM VALUES (?, ?), (?, NULL) AS batch(key, value)",
            args=[upsert_key, batch_id, delete_key],
        )
        table.upsert(batch_df, batch_id, deletes=col("value").isNull())
        expected[upsert_key] = batch_id
        expected.pop(delete_key, None)
    assert_same_rows(collect_rows(table.read()), expected.items())
    assert len(table.dataset.current().parts) == 4


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_must_be_configured_on_cluster(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        shared_folder(mock_spark)
