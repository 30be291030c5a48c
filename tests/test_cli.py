"""Test the command-line interface."""

from datetime import date, datetime

import pytest

from tallywick import cli
from tallywick.periods import Period
from tallywick.plans import alerts


def parse_options(command_line):
    return vars(cli.build_parser().parse_args(command_line.split()))


def test_options_are_parsed_by_type():
    command_line = "anomaly_alert_run logs --now 2024-02-01T08:05 --major 2.5 --include-scored false"
    assert parse_options(command_line) == {
        "job": alerts.anomaly_alert_run,
        "data_dir": "logs",
        "save": None,
        "now": datetime(2024, 2, 1, 8, 5),
        "major": 2.5,
        "include_scored": False,
    }
    options = parse_options(
        "user_ctr logs --period 2024-01-01..2024-01-02 --groups [0,3]"
    )
    assert options["period"] == Period(date(2024, 1, 1), date(2024, 1, 2))
    assert options["groups"] == [0, 3]


@pytest.mark.parametrize(
    "job", ["daily_report_load", "event_logs_store", "stream_top_posts"]
)
def test_stateful_job_requires_output_dir(job, capsys):
    with pytest.raises(SystemExit):
        parse_options(f"{job} logs")
    assert "arguments are required" in capsys.readouterr().err


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for arguments in [[], *([name] for name in cli.discover_jobs())]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*arguments, "--help"])
    assert "--files-per-batch" in capsys.readouterr().out


def test_runs_job_and_saves_result(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "feed_daily_kpis",
            sample_dir,
            "--run-date",
            "2024-01-04",
            "--save",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 3
