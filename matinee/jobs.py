"""Registry of recommendation jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from matinee.plans import (
    answering,
    backtest,
    blending,
    content,
    exploration,
    factors,
    ingest,
    monitoring,
    neighbors,
    preparation,
    training,
    tuning,
    upkeep,
)
from matinee.streaming import profiles, ratings, serving

_JOB_MODULES = (
    training,
    blending,
    answering,
    ingest,
    upkeep,
    preparation,
    exploration,
    neighbors,
    factors,
    content,
    monitoring,
    tuning,
    backtest,
    ratings,
    profiles,
    serving,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' functions whose first parameters are ``spark, data_dir``, by name."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def get_required_options(job: Callable) -> list[str]:
    """Return the names of a job's required parameters, excluding ``spark`` and ``data_dir``."""
    options = list(inspect.signature(job).parameters.values())[2:]
    return [option.name for option in options if option.default is option.empty]


JOBS = discover_jobs(*_JOB_MODULES)
