"""Tests for opening Parquet tables in each supported source layout."""

import pytest

from tests.support import assert_same_rows, make_records, collect_rows, write_table
from vialflow.sources.schemas import IncompleteSourceError
from vialflow.sources.tables import open_tables

ROWS = [(1, 7), (2, 8)]


@pytest.mark.parametrize(
    "file", ["booking_tests.parquet", "booking_tests.parquet/part-0.parquet"]
)
def test_opening_complete_table_triggers_no_spark_job(spark, tmp_path, file):
    write_table(
        tmp_path / file, "booking_tests", make_records("booking_id test_id", *ROWS)
    )
    sc, job_group = spark.sparkContext, str(tmp_path)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        df = open_tables(spark, str(tmp_path))["booking_tests"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(collect_rows(df), ROWS)
    assert not sc.statusTracker().getJobIdsForGroup(job_group)


def test_reads_partition_columns_from_directory_names(spark, tmp_path):
    df = spark.createDataFrame(ROWS, "booking_id bigint, test_id bigint")
    df.write.partitionBy("test_id").parquet(f"{tmp_path}/booking_tests.parquet")
    assert_same_rows(
        collect_rows(open_tables(spark, str(tmp_path))["booking_tests"]), ROWS
    )


def test_empty_directory_is_read_as_empty_table(spark, tmp_path):
    (tmp_path / "booking_tests.parquet").mkdir()
    assert open_tables(spark, str(tmp_path))["booking_tests"].isEmpty()


@pytest.mark.parametrize(
    "name, missing",
    [("booking_tests", "booking_tests.test_id"), ("bookings", "bookings")],
)
def test_error_reports_missing_table_or_column(spark, tmp_path, name, missing):
    spark.range(2).toDF("booking_id").write.parquet(f"{tmp_path}/booking_tests.parquet")
    with pytest.raises(IncompleteSourceError) as exc_info:
        open_tables(spark, str(tmp_path))[name]
    assert exc_info.value.missing == [missing]
