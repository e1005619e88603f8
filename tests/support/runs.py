"""Run jobs concurrently in the background so that a module's tests do not wait for them sequentially."""

from __future__ import annotations

import inspect
from concurrent.futures import Executor, Future
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession

from viewmill.catalog import jobs
from viewmill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class JobRun:
    frame: DataFrame
    rows: list[Row]
    store: Warehouse

    @property
    def table(self) -> pd.DataFrame:
        return pd.DataFrame(self.rows, columns=self.frame.columns)


class JobRunner:
    def __init__(
        self, spark: SparkSession, data_dir: str, warehouses_dir: Path, pool: Executor
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.warehouses = warehouses_dir
        self.pool = pool
        self.started: dict[str, Future] = {}

    def start(self, job_name: str) -> Future:
        if job_name not in self.started:
            self.started[job_name] = self.pool.submit(self._run, job_name)
        return self.started[job_name]

    def result(self, job_name: str) -> JobRun:
        return self.start(job_name).result()

    def _run(self, job_name: str) -> JobRun:
        job = jobs()[job_name]
        store = Warehouse(self.spark, str(self.warehouses / job_name))
        extra_args = (
            [store.root] if "warehouse" in inspect.signature(job).parameters else []
        )
        result_df = job(self.spark, self.data_dir, *extra_args)
        return JobRun(result_df, result_df.collect(), store)
