"""Job discovery for the command-line interface."""

import inspect
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame

from starsift.models.options import TrainingOptions
from starsift.plans import (
    end_to_end,
    lists,
    networks,
    profiles,
    refitting,
    rows,
    runs,
    scoring,
    sequences,
    text,
    training,
    trials,
    uploads,
    vectors,
    vocabulary,
)
from starsift.streaming import backfill

JOB_MODULES = (
    end_to_end,
    uploads,
    lists,
    rows,
    text,
    vocabulary,
    sequences,
    vectors,
    training,
    networks,
    refitting,
    trials,
    scoring,
    runs,
    profiles,
    backfill,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``JOB_MODULES`` whose first parameters are ``spark, data_dir``."""
    return {
        name: func
        for module in JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def get_job_settings(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a job's settings and their defaults, expanding ``**options`` to the training options."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    defaults = {
        param.name: param.default
        for param in parameters
        if param.kind is not param.VAR_KEYWORD
    }
    return (
        defaults
        if len(defaults) == len(parameters)
        else defaults | asdict(TrainingOptions()) | defaults
    )
