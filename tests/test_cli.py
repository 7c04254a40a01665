"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from tallytree import cli
from tallytree.plans.preparation_sql import PROCESSED_SALES
from tests.support import assert_same_rows, run_sql


def test_options_match_job_parameters():
    parse_args = cli.build_parser().parse_args
    dir_args = ["--data-dir", "in", "--output-dir", "out"]
    options = parse_args(
        ["train_and_compare", *dir_args, "--no-train", "--test-start", "2017-02-01"]
    )
    assert (options.train, options.test_start) == (False, date(2017, 2, 1))
    assert options.validation_start == date(2016, 1, 1)
    assert parse_args(
        ["tune_tier_models", *dir_args, "--leaf-limits", "4", "16"]
    ).leaf_limits == [4, 16]
    with pytest.raises(SystemExit):
        parse_args(["prepare_sales", "--data-dir", "in"])


def test_every_job_is_documented_in_help_and_readme(capsys):
    parser = cli.build_parser()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name in cli.get_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--data-dir" in capsys.readouterr().out
        assert name in parser.format_help() and f"`{name}`" in readme


def test_job_writes_outputs_and_result(spark, odd_folder, tmp_path):
    dir_args = ["--data-dir", odd_folder, "--output-dir", str(tmp_path)]
    assert (
        cli.main(["prepare_sales", *dir_args, "--result", str(tmp_path / "result")])
        == 0
    )
    assert (tmp_path / "processed.csv" / "_SUCCESS").exists()
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_same_rows(result_df, run_sql(PROCESSED_SALES, odd_folder))
