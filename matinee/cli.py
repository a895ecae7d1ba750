"""Command-line interface: ``python -m matinee JOB DATA_DIR [options]``.

Each job's options are derived from its function signature.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from matinee.jobs import JOBS, get_required_options
from matinee.session import build_session


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="matinee", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--result-dir", help="a new folder for the result; else it is shown"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            is_required = parameter.name in get_required_options(job)
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                required=is_required,
                help="required" if is_required else "default: %(default)s",
                **_argparse_kwargs_for(parameter.annotation),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job, and write its result as Parquet or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("matinee").setLevel(logging.INFO)
    result_df = jobs[name](
        build_session({"spark.app.name": f"matinee {name}"}), **options
    )
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=60)


def _argparse_kwargs_for(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    type_args = [arg for arg in typing.get_args(annotation) if arg is not type(None)]
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(annotation) is Sequence:
        return {"type": type_args[0], "nargs": "+"}
    if type_args == [int, float]:
        return {"type": _parse_count_or_fraction}
    return {"type": type_args[0] if type_args else annotation}


def _parse_count_or_fraction(text: str) -> int | float:
    return int(text) if text.isdigit() else float(text)
