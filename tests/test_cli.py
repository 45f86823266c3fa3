"""Tests for the command-line interface."""

import pytest

from shelfcast import cli
from shelfcast.plans import lookups
from shelfcast.streaming import jobs
from tests.awkward_tables import write_table
from tests.helpers import assert_same_rows


def test_passes_options_to_job_and_saves_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "trend")
    cli.main(
        [
            "demand-trend",
            "--data-dir",
            awkward_dir,
            "--product-id",
            "hot",
            "--n-months",
            "1",
            "--save",
            output_path,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        lookups.demand_trend(spark, awkward_dir, "hot", 1),
    )


@pytest.mark.usefixtures("spark")
def test_prints_result_without_save_option(awkward_dir, capsys):
    cli.main(
        ["load-inventory", "--data-dir", awkward_dir, "--load-time", "2020-07-01T06:30"]
    )
    assert "2020-07-01 06:30:00" in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(awkward_dir, tmp_path, store):
    request = {"request_id": 1, "tool_name": "current_stock", "product_id": "hot"}
    write_table(tmp_path / "requests.parquet", "tool_requests", [request])
    dir_args = [
        "--landing-dir",
        str(tmp_path),
        "--output-dir",
        store.root,
        "--data-dir",
        awkward_dir,
    ]
    cli.main(["stream-stock-requests", *dir_args])
    assert store.read(jobs.STOCK_ANSWERS_TABLE).first().status == "ok"


@pytest.mark.parametrize(
    "arguments",
    [[], ["drop-table"], ["risk-ranking"], ["safety-stock", "--n-months", "six"]],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)
