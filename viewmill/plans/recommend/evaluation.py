"""Offline evaluation of recommendations against the titles that users later completed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    is_true,
    fill_null,
    all_not_null,
    safe_divide,
    record,
)
from viewmill.functions.timestamps import timestamp_literal
from viewmill.operators.frames import summarise, aggregate_to_rows
from viewmill.operators.joins import lookup_join
from viewmill.operators.ordering import with_row_number, with_running_totals
from viewmill.sources.raw import load
from viewmill.sources.storage import materialize


def recommendation_ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date | str = date(2025, 4, 1),
    list_lengths: Sequence[int] = (3, 5, 10),
) -> DataFrame:
    """Compute precision@k and recall@k for the popularity baseline, which any model should outperform.

    Per-user lists are not built. A title's rank for a user is its popularity rank minus the number of higher-ranked
    titles that the user had already watched.
    """
    events = load(spark, data_dir, "watch_events").filter(
        all_not_null("user_id", "movie_id", "watch_started")
    )
    is_before_cutoff = F.col("watch_started") < timestamp_literal(cutoff)
    is_seen = F.col("past_views") > 0
    interactions = materialize(
        summarise(
            events.filter(is_before_cutoff | is_true("completed")),
            "user_id",
            "movie_id",
            past_views=F.count_if(is_before_cutoff),
        )
    )
    user_stats = summarise(
        interactions,
        "user_id",
        titles_seen=F.count_if(is_seen),
        relevant=F.count_if(~is_seen),
    )
    eval_users = materialize(user_stats.filter(F.col("titles_seen") > 0))
    popularity_ranks = with_row_number(
        summarise(interactions.filter(is_seen), "movie_id", views=F.sum("past_views")),
        [],
        [F.desc("views"), "movie_id"],
        "rank",
    )

    ranked = lookup_join(interactions, popularity_ranks, "movie_id", "inner").join(
        eval_users, "user_id"
    )
    candidates = ranked.filter(
        F.col("rank") <= F.col("titles_seen") + max(list_lengths)
    )
    relevant_titles = with_running_totals(
        candidates, ["user_id"], ["rank"], passed_over=is_seen.cast("int")
    ).filter(~is_seen)

    user_count = F.lit(eval_users.count()).cast("bigint")
    metrics = []
    for k in list_lengths:
        is_hit = F.col("rank") - F.col("passed_over") <= k
        hits = F.count_if(is_hit)
        precision = safe_divide(hits, user_count * k)
        recall = safe_divide(
            fill_null(F.sum(F.when(is_hit, 1 / F.col("relevant"))), 0), user_count
        )
        metrics.append(
            record(
                k=k,
                evaluated_users=user_count,
                hits=hits,
                mean_precision=precision,
                mean_recall=recall,
            )
        )
    return aggregate_to_rows(relevant_titles, metrics)
