import json
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, make_change_record, select, write_table
from vialflow.cli import build_parser, discover_commands, main
from vialflow.sinks.dataset import read_table

pytestmark = pytest.mark.usefixtures("spark")


def test_refresh_prints_row_count(sample, target, capsys):
    command = (
        f"refresh-report --source {sample} --target {target} --run-date 2025-02-28"
    )
    assert main(command.split()) == 0
    output = json.loads(capsys.readouterr().out)
    assert output["rows"] == len(select(sample, "${upcoming_bookings}"))


def test_failure_returns_nonzero_exit_code(tmp_path, target):
    assert (
        main(f"refresh-report --source {tmp_path}/nothing --target {target}".split())
        == 1
    )


@pytest.mark.parametrize(
    "command",
    ["refresh-report --table sheet --target", "lay-out-tables --database d --location"],
)
def test_catalog_tables_require_persistent_metastore(sample, target, caplog, command):
    assert main([*command.split(), target, "--source", sample]) == 1
    assert "connect a metastore" in caplog.text and not Path(target).exists()


def test_output_option_publishes_result(spark, sample, target):
    assert main(f"slot-demand --source {sample} --output {target}".split()) == 0
    assert_matches_sql(read_table(spark, target), sample, "${slot_demand}")


def test_streaming_command_processes_available_data(tmp_path, target, capsys):
    feed = [make_change_record(1, 1, "insert", "2025-02-01 10:15")]
    write_table(
        tmp_path / "booking_changes.parquet" / "first.parquet", "booking_changes", feed
    )
    assert main(f"hourly-intake --source {tmp_path} --target {target}".split()) == 0
    assert "2025-02-01 10:00:00" in capsys.readouterr().out


def test_loads_database_config_from_file(tmp_path):
    # Dummy connection settings.
    config_path = tmp_path / "database.json"
    config_path.write_text(
        '{"url": "jdbc:mysql://db.invalid/app", "properties": {"user": "reader"}}'
    )
    command = f"snapshot-database --database {config_path} --target x"
    assert build_parser().parse_args(command.split()).database.properties == {
        "user": "reader"
    }


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for args in [[], *[[name] for name in discover_commands()]]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*args, "--help"])
        assert exc_info.value.code == 0 and "usage: vialflow" in capsys.readouterr().out
