"""Discover this package's jobs and their reference SQL files."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

from viewmill import plans, streaming

Job = Callable[..., DataFrame]


@cache
def jobs() -> dict[str, Job]:
    """Return all jobs by name. A job is a public function whose first parameters are `spark` and `data_dir`."""
    registry = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_job_signature
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    registry[name] = function
    return registry


def get_reference_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the raw tables, if it has one. Tests compare their results."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text("utf-8") if sql_path.is_file() else None
