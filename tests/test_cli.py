"""The CLI exposes every job, with its function parameters as options."""

import inspect

import pytest

from matinee import cli
from matinee.jobs import JOBS, get_required_options


@pytest.fixture(scope="module")
def parser():
    return cli.build_parser()


def test_every_job_is_documented_and_callable_with_default_options(parser):
    help_text = parser.format_help()
    for name, job in JOBS.items():
        required_args = [
            f"--{option.replace('_', '-')}=given"
            for option in get_required_options(job)
        ]
        options = vars(parser.parse_args([name, "data", *required_args]))
        assert options.pop("job") in help_text and options.pop("result_dir") is None
        inspect.signature(job).bind("session", **options)


def test_error_names_missing_required_option(parser, capsys):
    with pytest.raises(SystemExit):
        parser.parse_args(["hybrid_serve", "data"])
    assert "required: --model-dir" in capsys.readouterr().err


def test_options_are_parsed_to_declared_types(parser):
    train_args = parser.parse_args(
        "train_evaluate_all data --model mf --k 5 --save-model".split()
    )
    assert (
        train_args.model,
        train_args.k,
        train_args.save_model,
        train_args.test_share,
    ) == ("mf", 5, True, 0.2)
    hybrid_args = parser.parse_args(
        "hybrid_recommend_all data --weights 1 2 .5 --output-dir o".split()
    )
    assert (hybrid_args.weights, hybrid_args.output_dir) == ([1.0, 2.0, 0.5], "o")
    for raw_value, expected_type in (("1", int), ("1.0", float)):
        options = parser.parse_args(["genre_vocabulary", "data", "--min-df", raw_value])
        assert isinstance(options.min_df, expected_type)


def test_job_writes_or_prints_result(spark, sample_dir, tmp_path, capsys):
    cli.main(
        ["top_genres", sample_dir, "--n", "2", "--result-dir", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2
    cli.main(["top_genres", sample_dir])
    assert "Saga" in capsys.readouterr().out
