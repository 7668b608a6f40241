"""Registry of jobs and their reference SQL queries, keyed by job name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tablelab.plans import (
    car_models,
    car_models_sql,
    car_reports,
    car_reports_sql,
    essays,
    essays_sql,
    profile_files,
    profile_files_sql,
    profile_models,
    profile_models_sql,
    profile_reports,
    profile_reports_sql,
    scores,
    scores_sql,
    streams,
    streams_sql,
)

_MODULES = {
    profile_files: profile_files_sql,
    profile_reports: profile_reports_sql,
    profile_models: profile_models_sql,
    essays: essays_sql,
    car_reports: car_reports_sql,
    car_models: car_models_sql,
    scores: scores_sql,
    streams: streams_sql,
}

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

STATEMENTS: dict[str, str] = {
    name.lower(): statement
    for module in _MODULES.values()
    for name, statement in vars(module).items()
    if name.lower() in JOBS
}
