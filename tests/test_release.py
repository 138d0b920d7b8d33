"""The release for analysts. The secrets and people here are made up for the tests."""

import hashlib
import hmac
from pathlib import Path

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    make_records,
    collect_rows,
    select,
    format_column_types,
    write_tables,
)
from vialflow.cli import main
from vialflow.jobs import release
from vialflow.jobs.release import Secret, release_bookings
from vialflow.presets import RUN_DATE
from vialflow.sinks.dataset import read_table

SECRET = Secret(b"one secret made up for the tests")


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_release_matches_sql_with_tokenized_patients(
    spark, request, configure, target, tables
):
    configure(LARGE_SCALE_CONF if tables == "awkward" else {})
    source = request.getfixturevalue(tables)
    expected = [
        (
            patient
            and hmac.new(SECRET.key, patient.encode(), hashlib.sha256).hexdigest(),
            *rest,
        )
        for patient, *rest in select(source, "${released_bookings}")
    ]
    released_df = release_bookings(spark, source, target, SECRET, RUN_DATE)
    assert (
        format_column_types(released_df)
        == "string string bigint string int date string string decimal(12,2)"
    )
    assert_same_rows(collect_rows(released_df), expected)


def test_unsuppressed_patients_do_not_count_toward_suppressed_group_sizes(
    spark, tmp_path, target
):
    patients = [("f", 1)] * 5 + [("F", 2)] * 4 + [(None, None)] * 5
    patients += [("m", city) for city in range(5)]
    source = write_tables(
        tmp_path,
        customers=[
            {"id": n, "gender": gender} for n, (gender, _) in enumerate(patients)
        ],
        bookings=[
            {
                "id": 10 * n + visit,
                "customer_id": n,
                "family_member_id": 0,
                "city_id": city,
            }
            for n, (_, city) in enumerate(patients)
            for visit in range(3)
        ],
    )
    released_df = release_bookings(spark, source, target, SECRET, RUN_DATE)
    assert_same_rows(
        collect_rows(released_df.groupBy("withheld", "city_id", "gender").count()),
        [("none", 1, "f", 15), ("all", None, None, 12), ("city", None, "m", 15)]
        + [("none", None, None, 15)],
    )


def test_tokens_are_stable_per_secret_and_secret_is_not_leaked(
    spark, tmp_path, target, monkeypatch, caplog
):
    def release_tokens(secret, *customer_ids):
        rows = [
            (booking_id, customer_id, 0)
            for booking_id, customer_id in enumerate(customer_ids)
        ]
        bookings = make_records("id customer_id family_member_id", *rows)
        source = write_tables(tmp_path, bookings=bookings)
        (tmp_path / "secret").write_bytes(secret)
        command = f"release-bookings --source {source} --target {target} --secret {tmp_path}/secret"
        assert main(command.split()) == 0
        return set(collect_rows(read_table(spark, target), "patient_token"))

    def capture_plan_and_publish(df, target):
        outputs.append(df._jdf.queryExecution().toString().encode())
        return original_publish(df, target)

    outputs, original_publish = [repr(SECRET).encode()], release.publish_table
    monkeypatch.setattr(release, "publish_table", capture_plan_and_publish)
    initial_tokens = release_tokens(SECRET.key, 1, 2)
    assert initial_tokens < release_tokens(SECRET.key, 3, 2, 1, 1)
    assert initial_tokens.isdisjoint(release_tokens(SECRET.key + b"!", 1, 2))
    outputs += [file.read_bytes() for file in Path(target).rglob("*") if file.is_file()]
    all_output = b"".join([*outputs, caplog.text.encode()]).lower()
    assert SECRET.key not in all_output and SECRET.key.hex().encode() not in all_output
    with pytest.raises(ValueError, match="at least 16 bytes"):
        Secret(b"short")
