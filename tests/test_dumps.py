import gzip
from datetime import date

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    started_jobs,
)
from vialflow.jobs.dump_load import load_dumps, load_summary, rejected_records
from vialflow.sources.dumps import read_dump, collect_unparseable_columns, write_dump
from vialflow.sources.schemas import TABLE_SCHEMAS, SchemaMismatchError
from vialflow.sources.tables import open_tables

TABLE = "customer_family_members"
HEADER = b"id\tfirst_name\tlast_name\tgender\tdob\n"


def load(spark, folder, target, **files):
    (folder / f"{TABLE}.tsv").mkdir(parents=True)
    for name, content in files.items():
        (folder / f"{TABLE}.tsv" / name.replace("_", ".")).write_bytes(content)
    return load_dumps(spark, str(folder), target, [TABLE])[TABLE]


def test_dump_round_trips_across_multiple_input_splits(
    spark, awkward, tmp_path, target, configure
):
    table_names = ["bookings", "booking_tests", "customer_addresses", "promocodes"]
    for name in table_names:
        write_dump(open_tables(spark, awkward)[name], str(tmp_path / f"{name}.tsv"))
    configure({"spark.sql.files.maxPartitionBytes": "20k"})
    load_dumps(spark, str(tmp_path), target, table_names)
    for name in table_names:
        assert_matches_sql(open_tables(spark, target)[name], awkward, f"FROM {name}")
    assert rejected_records(spark, target).isEmpty()


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path, target):
    # Synthetic records, intentionally malformed.
    errors_by_line = {
        "x\tAda\t\t\t2001-02-03": "unreadable id",
        "1.5\tAda\t\t\t2001": "unreadable id,dob",
        "99999999999999999999\tAda\t\t\t\\N": "unreadable id",
        "3\tAda\t\t\t2001-02-30": "unreadable dob",
        "4\tAda\t\t\t": "unreadable dob",
        "5\tAda": "wrong number of values",
        "6\tAda\t\t\t\\N\textra": "wrong number of values",
        "": "wrong number of values",
    }
    valid_lines = ["1\tA\\tda\t\t\\N\t0000-00-00", "2\t\\\\N\t \t\\N\t2001-02-03"]
    body = "".join(f"{line}\n" for line in [*valid_lines, *errors_by_line]).encode()
    assert load(spark, tmp_path, target, only=HEADER + body) == {
        "loaded": 2,
        "rejected": 8,
    }
    assert_same_rows(
        collect_rows(rejected_records(spark, target), "raw", "problem"),
        errors_by_line.items(),
    )
    assert sorted(collect_rows(open_tables(spark, target)[TABLE])) == [
        (1, "A\tda", "", None, None),
        (2, "\\N", " ", None, date(2001, 2, 3)),
    ]
    assert (TABLE, "dob", 2, 8, 1, 1) in collect_rows(load_summary(spark, target))


def test_valid_dump_is_read_once_and_preserves_nulls_and_duplicates(
    spark, tmp_path, target
):
    null_line = b"\t".join([b"\\N"] * 5) + b"\n"
    duplicate_lines = b"1\t\t\t\t\\N\n" * 2
    with started_jobs(spark) as job_ids:
        counts = load(
            spark, tmp_path, target, a=HEADER + null_line + duplicate_lines, b=HEADER
        )
    assert len(job_ids) == 1 and counts == {"loaded": 3, "rejected": 0}
    expected = [(None,) * 5, *[(1, "", "", "", None)] * 2]
    assert_same_rows(collect_rows(open_tables(spark, target)[TABLE]), expected)


def test_reading_only_unparseable_columns_reports_same_errors(spark, tmp_path):
    # Synthetic records, intentionally malformed.
    path = tmp_path / "dump.tsv"
    schema = TABLE_SCHEMAS[TABLE]
    path.write_bytes(
        HEADER + b"1\t\t\t\t\\N\n2\t\t\t\tsoon\n2\t\t\t\tsoon\nx\tshort\n\n"
    )
    full_df = read_dump(spark, str(path), schema)
    [unparseable_columns] = full_df.agg(collect_unparseable_columns(schema)).first()
    pruned_df = read_dump(spark, str(path), schema, only=unparseable_columns)
    assert unparseable_columns == pruned_df.select("record.*").columns == ["dob"]
    assert_same_rows(
        collect_rows(pruned_df, "raw", "problem"),
        collect_rows(full_df, "raw", "problem"),
    )


def test_reload_overwrites_table_and_quarantine(spark, tmp_path, target):
    # The second record is intentionally invalid UTF-8.
    first_dump = HEADER + b"1\t\t\t\t\\N\n2\t\xff\t\t\t\\N\n"
    assert load(spark, tmp_path / "a", target, only=first_dump) == {
        "loaded": 1,
        "rejected": 1,
    }
    load(
        spark, tmp_path / "b", target, only_gz=gzip.compress(HEADER + b"3\t\t\t\t\\N\n")
    )
    assert collect_rows(open_tables(spark, target)[TABLE], "id") == [(3,)]
    assert rejected_records(spark, target).isEmpty()


@pytest.mark.parametrize("files", [{}, {"twice": HEADER * 2, "empty": b""}])
def test_dump_requires_at_least_one_file_and_a_header_per_file(
    spark, tmp_path, target, files
):
    with pytest.raises(SchemaMismatchError):
        load(spark, tmp_path, target, **files)


@pytest.mark.parametrize(
    "start", [b"", b"1\t\t\t\t\\N\n", b"id\tlast_name\tfirst_name\tgender\tdob\n"]
)
def test_load_fails_if_any_file_lacks_expected_header(spark, tmp_path, target, start):
    load(spark, tmp_path / "a", target, only=HEADER + b"7\t\t\t\t\\N\n")
    with pytest.raises(SchemaMismatchError):
        load(spark, tmp_path / "b", target, good=HEADER, bad=start)
    assert collect_rows(open_tables(spark, target)[TABLE], "id") == [(7,)]
