"""Load job rules and constants from JSON configuration files."""

from __future__ import annotations

import json
from importlib import resources
from typing import Any

from pyspark.sql import SparkSession

from viewmill.sources.storage import read_json_file


def read_settings(
    spark: SparkSession, path: str | None, package: str, default_file: str
) -> Any:
    """Read JSON settings from `path`, or from the `default_file` bundled with `package` if no path is given."""
    return (
        read_json_file(spark, path)
        if path
        else json.loads(
            resources.files(package).joinpath(default_file).read_text("utf-8")
        )
    )
