"""Test CLI argument parsing and end-to-end runs of batch and streaming jobs."""

import pytest

from reelwise.cli import JOB_MODULES, build_parser, main
from reelwise.sources.models import load_model
from reelwise.sources.store import read_table
from tests.building import parse_utc, with_row_ids, write_tables
from tests.comparing import assert_rows_equal

REALTIME_OPTIONS = {
    "--source": "in",
    "--group": "g",
    "--topics": "a,b",
    "--threads": "2",
}


def test_every_job_is_a_documented_command():
    parser = build_parser()
    help_text = parser.format_help()
    for name in [name for module in JOB_MODULES for name in module.__all__]:
        assert name in help_text
        assert parser.parse_args([name, "--data-dir", "tables"]).data_dir == "tables"


@pytest.mark.parametrize("missing", REALTIME_OPTIONS)
def test_realtime_exits_with_error_on_missing_option(capsys, missing):
    args = [
        arg
        for option in REALTIME_OPTIONS.items()
        if option[0] != missing
        for arg in option
    ]
    with pytest.raises(SystemExit) as exc_info:
        main(["realtime", "--tables", "tables", "--out-dir", "out", *args])
    assert (
        exc_info.value.code != 0 and f"required: {missing}" in capsys.readouterr().err
    )


def test_trigger_interval_defaults_to_one_minute_unless_catch_up_is_set():
    command = ["tail-logs", "--logs", "logs", "--out-dir", "out"]
    assert build_parser().parse_args(command).interval == 60
    assert build_parser().parse_args([*command, "--catch-up"]).interval is None


def test_job_parameters_are_exposed_as_cli_options(spark, odd_site, tmp_path):
    main(
        f"als_fit_factors --data-dir {odd_site} --out-dir {tmp_path} --result {tmp_path}/result"
        " --rank 2 --iterations 1 --reg-lambda 0.5 --seed 3".split()
    )
    model = load_model(spark, f"{tmp_path}/model")
    assert model.rank == 2
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result").drop("rating_count"), model.vectors()
    )


def test_streaming_job_accepts_subscription_and_destination_options(
    spark, odd_site, tmp_path
):
    payloads = [("web", "5::10::4"), ("other", "7::10::4")]
    messages = with_row_ids(
        [(topic, None, text, None, parse_utc("2026-01-01")) for topic, text in payloads]
    )
    source_dir = write_tables(tmp_path, rating_messages=messages)
    main(
        f"stream_five_minute_recommend --data-dir {odd_site} --destination {tmp_path}/served"
        f" --source {source_dir}/rating_messages.parquet --group g --topics web --threads 1"
        " --show 0".split()
    )
    output_df = spark.read.parquet(f"{tmp_path}/served/window_recommend.parquet")
    assert_rows_equal(output_df, [(parse_utc("2026-01-01"), 5, 10, 4.0, 11)])
