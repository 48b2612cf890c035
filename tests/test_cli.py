import re

import pytest

from tests.builders import time_at, make_csv_line, make_zip_bytes
from tests.comparing import assert_same_rows, run_sql
from wickline.cli import main
from wickline.queries.sql import build_statement
from wickline.sources.table import Table


@pytest.fixture
def run(spark, odd_dir, tmp_path, capsys):
    """Return a CLI runner that expands ``IN`` to the edge-case data directory and ``OUT`` to a temporary directory."""

    def run_command(command_line, status=0):
        placeholders = {"IN": odd_dir, "OUT": str(tmp_path)}
        argv = [
            re.sub("^(IN|OUT)", lambda match: placeholders[match[0]], arg)
            for arg in command_line.split()
        ]
        assert main(argv, spark) == status
        return "".join(capsys.readouterr())

    return run_command


def test_end_to_end_from_archives_to_predictions(spark, run, tmp_path):
    assert "bad_lines" in run("validate IN/archives.parquet OUT/verdicts")
    assert "FRESH" in run("ingest IN/archives.parquet OUT/store")
    run("features OUT/store OUT/features")
    run("label OUT/features OUT/labels --pt-multiplier 0.5 --sl-multiplier 0.5")
    assert run("tail OUT/labels --symbols FRESH absent").count("FRESH") == 15
    assert "mean_accuracy" in run(
        "train OUT/labels OUT/models --symbols FRESH --trees 3"
    )
    run("score OUT/features OUT/models OUT/scored")
    assert Table(spark, str(tmp_path / "scored")).read().count() == 17


def test_download_rerun_fetches_only_missing_months(spark, run, tmp_path):
    (tmp_path / "mirror/AAA/5m").mkdir(parents=True)
    (tmp_path / "mirror/AAA/5m/AAA-5m-2024-01.zip").write_bytes(
        make_zip_bytes(make_csv_line(time_at(0)))
    )
    command = "download OUT/mirror OUT/archives --symbols AAA --first-month 2024-01 --last-month 2024-02"
    assert "|200 " in run(command)
    assert "|200 " not in run(command)
    assert "inserted" in run("merge OUT/archives OUT/store")
    assert "AAA" in run("compact OUT/store")


def test_query_writes_result_to_output_path(spark, run, odd_dir, tmp_path):
    run("query candle_gaps IN --output OUT/gaps")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "gaps")),
        run_sql(build_statement("candle_gaps"), odd_dir),
    )


def test_stream_can_be_run_and_inspected(run):
    run(
        "stream-start latest IN/feed_messages.parquet OUT --subscriptions IN/subscriptions.parquet --once"
    )
    assert '"state": "stopped"' in run("stream-status OUT")
    assert "not running" in run("stream-stop OUT")
    assert "MUTE" in run(
        "stream-show latest OUT --subscriptions IN/subscriptions.parquet"
    )


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("label OUT/absent OUT/labels", "no finished feature dataset"),
        ("ingest OUT/absent OUT/store", "no archives table"),
        ("features OUT OUT/features", "overlaps"),
        ("query unknown IN", "no query 'unknown'"),
        ("stream-show features OUT", "needs --subscriptions and --history"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, command, message):
    assert message in run(command, status=1)
