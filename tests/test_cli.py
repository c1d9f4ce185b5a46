"""Test the command-line interface."""

from datetime import date

import pytest

from tankledger import cli


def test_parses_arguments_into_typed_options():
    command_line = "player_report tables --player-id 7 --run-day 2024-01-31 --tiers 9 10 --file-format csv --out-dir reports"
    options = cli.build_parser().parse_args(command_line.split())
    assert (options.player_id, options.run_day, options.tiers, options.days) == (
        7,
        date(2024, 1, 31),
        [9, 10],
        30,
    )
    assert (options.data_dir, options.out_dir, options.file_format) == (
        "tables",
        "reports",
        "csv",
    )


def test_parses_boolean_argument_as_flag():
    parse = cli.build_parser().parse_args
    assert parse(["daily_refresh", "tables", "--start-over"]).start_over
    assert not parse(["daily_refresh", "tables"]).start_over


def test_parser_rejects_unknown_file_format():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["player_report", "tables", "--file-format", "xls"]
        )


def test_command_prints_and_saves_result(
    spark, awkward_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "cluster_session", lambda: spark)
    cli.main(
        ["top_tanks", awkward_dir, "--count", "3", "--save", str(tmp_path / "top")]
    )
    assert "weighted_wr_30d" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3
