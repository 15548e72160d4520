"""Tests for the command-line interface."""

import inspect
import json

import pytest

from playtally.cli import COMMANDS, build_parser, main
from playtally.sources.logs import read_logs
from playtally.sources.schemas import WITHDRAWAL_LOG
from tests.support import parse_time, create_df, parse_day, rows_of, write_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_every_command_has_help_and_an_option_for_each_required_parameter(capsys):
    parser = build_parser()
    for function in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([function.__name__.replace("_", "-"), "--help"])
        help_text = capsys.readouterr().out
        _, *parameters = inspect.signature(function).parameters.values()
        assert all(
            f"--{param.name.replace('_', '-')}" in help_text
            for param in parameters
            if param.default is param.empty
        )


def test_refreshed_stats_can_be_read_back(leap_day_tables, tmp_path, capsys):
    store_args = ["--store-path", str(tmp_path / "stats")]
    assert (
        main(
            [
                "refresh-daily-stats",
                "--source",
                leap_day_tables,
                *store_args,
                "--now",
                "2024-03-01T06:00",
            ]
        )
        == 0
    )
    assert "dates written: 2024-02-29" in capsys.readouterr().out
    assert main(["read-stats", *store_args, "--days", "2024-02-28", "2024-02-29"]) == 0
    assert "4000000000" in capsys.readouterr().out


def test_output_option_writes_parquet(spark, leap_day_tables, tmp_path):
    output_path = str(tmp_path / "top")
    assert (
        main(
            [
                "top-payers",
                "--source",
                leap_day_tables,
                "--top",
                "1",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert rows_of(
        spark.read.parquet(output_path).select("account_idx", "revenue")
    ) == [(1, 4_000_000_000), (3, 500)]


def test_source_config_supports_mixed_formats(spark, leap_day_tables, tmp_path):
    csv_path = tmp_path / "logins.csv"
    config_path = tmp_path / "tables.json"
    output_path = str(tmp_path / "out")
    csv_path.write_text("log_time\n2024-02-29 10:00:00\n2024-02-29 11:00:00\n")
    login_config = {
        "path": str(csv_path),
        "format": "csv",
        "options": {"header": "true"},
    }
    config_path.write_text(
        json.dumps(
            {
                "login_log": login_config,
                "logout_log": f"{leap_day_tables}/logout_log.parquet",
            }
        )
    )
    assert (
        main(
            [
                "avg-session-minutes",
                "--source",
                str(config_path),
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert rows_of(spark.read.parquet(output_path)) == [
        (parse_day("02-29"), "8.50"),
        (parse_day("03-01"), None),
    ]


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("{", "cannot read"),
        ("[]", "must map"),
        ('{"login_log": {"format": "csv"}}', "login_log needs a path"),
    ],
)
def test_invalid_source_config_reports_error(tmp_path, capsys, text, message):
    config_path = tmp_path / "tables.json"
    config_path.write_text(text)
    with pytest.raises(SystemExit, match="2"):
        main(["daily-sessions", "--source", str(config_path)])
    assert message in capsys.readouterr().err


def test_runs_streaming_table_by_name(spark, tmp_path):
    write_rows(
        tmp_path / "withdrawal_log" / "1.parquet",
        WITHDRAWAL_LOG,
        [(parse_time("01-01 10:00"), 1, 7)],
    )
    path_args = [
        "--source",
        str(tmp_path),
        "--path",
        f"{tmp_path}/table",
        "--checkpoint-path",
        f"{tmp_path}/checkpoint",
    ]
    assert main(["keep-table-current", "--table", "withdrawal-state", *path_args]) == 0
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/table").select("account_idx", "is_closed")
    ) == [(7, True)]


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("daily-report --now 2024-03-01T06:00+09:00", "without a zone"),
        ("daily-report --now 2024-03-01", "signup_log is missing"),
        ("ccu-sampling-gaps --longer-than 0", "longer_than must be at least 1"),
    ],
)
def test_invalid_input_reports_error_and_returns_nonzero_exit_code(
    tmp_path, capsys, command, message
):
    assert main([*command.split(), "--source", str(tmp_path)]) == 2
    assert message in capsys.readouterr().err


def test_job_fails_fast_if_output_path_exists(leap_day_tables, tmp_path, capsys):
    date_args = ["--first-day", "2024-02-29", "--last-day", "2024-02-29"]
    path_args = [
        "--source",
        leap_day_tables,
        "--store-path",
        f"{tmp_path}/stats",
        "--output",
        str(tmp_path),
    ]
    assert main(["catch-up-missed-days", *date_args, *path_args]) == 2
    assert "already exists" in capsys.readouterr().err
    assert not (tmp_path / "stats").exists()


def test_missing_column_is_reported_only_by_jobs_that_require_it(
    spark, tmp_path, capsys
):
    create_df(spark, "log_time timestamp_ntz, play_time_sec bigint", []).write.parquet(
        f"{tmp_path}/logout_log"
    )
    assert main(["daily-play-seconds", "--source", str(tmp_path)]) == 0
    assert main(["play-time-by-calendar-day", "--source", str(tmp_path)]) == 2
    assert "lacks the column `account_idx`" in capsys.readouterr().err


def test_supports_date_partition_column_and_catalog_store(
    spark, leap_day_tables, tmp_path
):
    for log, df in read_logs(spark, leap_day_tables).items():
        df.withColumn("dt", df[log.time].cast("date")).write.partitionBy("dt").parquet(
            f"{tmp_path}/{log.name}"
        )
    source_args = [
        "--source",
        str(tmp_path),
        "--date-column",
        "dt",
        "--first-day",
        "2024-02-29",
        "--last-day",
        "2024-02-29",
    ]
    refresh_cmd = [
        "refresh-late-rows",
        "--store-path",
        "catalog:refreshed",
        "--now",
        "2024-03-01T06:00",
    ]
    stream_cmd = [
        "keep-stats-current",
        "--store-path",
        "catalog:streamed",
        "--checkpoint-path",
        f"{tmp_path}/checkpoint",
    ]
    assert [
        main([*command, *source_args])
        for command in (refresh_cmd, refresh_cmd, stream_cmd)
    ] == [0, 0, 0]
    refreshed_rows, streamed_rows = (
        rows_of(spark.table(name).drop("refresh_time"))
        for name in ("refreshed", "streamed")
    )
    assert len(refreshed_rows) == 16 and refreshed_rows == streamed_rows
