"""Tests that the CLI exposes every job and passes its required arguments."""

import inspect

import pytest

from riskloom import cli
from riskloom.queries import inputs
from riskloom.streaming.transactions import read_customer_metrics


@pytest.mark.parametrize("name", cli.JOBS)
def test_every_required_parameter_has_an_option(name):
    parameters = list(inspect.signature(cli.JOBS[name]).parameters.values())[1:]
    required = [param.name for param in parameters if param.default is param.empty]
    values = {"kind": "random_forest", "name": "preview", "loaded_before": "2024-05-01"}
    flags = {
        param: "--" + param.replace("source", "input").replace("_", "-")
        for param in required
    }
    argv = [
        arg
        for param, flag in flags.items()
        for arg in (flag, values.get(param, "somewhere"))
    ]
    assert set(required) <= set(vars(cli.build_parser().parse_args([name, *argv])))


def test_batch_job_runs_and_prints_result(spark, small, tmp_path, capsys):
    source = inputs.location(small, "raw_transactions")
    output = f"{tmp_path}/out"
    cli.main(
        ["features", "--input", source, "--output", output, "--scaled", "--show", "2"]
    )
    assert "monetary_log" in capsys.readouterr().out
    assert list((tmp_path / "out").glob("features/*.csv"))


def test_predefined_query_writes_output_under_query_name(spark, small, tmp_path):
    cli.main(
        ["query", "--name", "preview", "--input", small, "--output", str(tmp_path)]
    )
    assert spark.read.parquet(f"{tmp_path}/preview").count() == 5


def test_streaming_job_processes_available_data_and_stops(
    spark, odd_transactions, tmp_path
):
    source = f"{tmp_path}/in"
    output = f"{tmp_path}/out"
    odd_transactions.write.parquet(source)
    cli.main(["stream-measures", "--input", source, "--output", output, "--once"])
    assert read_customer_metrics(spark, output).count() == 5
