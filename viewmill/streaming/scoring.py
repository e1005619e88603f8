"""Streaming inference with the saved churn model."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.operators.frames import project
from viewmill.plans.models.churn import ChurnModel, rejection_reason, train_churn_model
from viewmill.sources.raw import load
from viewmill.streaming.runner import Pacing, StreamJob


def stream_churn_scores(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    **pacing: Unpack[Pacing],
) -> DataFrame:
    """Score each valid churn sample once, as its file lands.

    The warehouse must contain a trained model. If `warehouse` is None (a trial run, which cannot overwrite a
    deployed model), a model is trained first and its holdout metrics are reported.
    """
    job = StreamJob(spark, data_dir, warehouse, "streamed_churn_scores", **pacing)
    if warehouse is None:
        train_churn_model(load(spark, data_dir, "churn_samples"), job.store)
    model = ChurnModel.load(job.store)
    predictions = model.score(
        job.source("churn_samples").filter(rejection_reason().isNull())
    )
    scores = project(
        predictions,
        "user_id",
        "churn_probability",
        will_churn=F.col("churn_probability") >= model.threshold,
    )
    table = job.store.table(job.name)
    job.run(
        scores, lambda batch: table.append(batch.rows, properties=batch.receipt), table
    )
    return table.read(like=scores)
