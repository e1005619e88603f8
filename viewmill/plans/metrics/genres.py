"""Viewing metrics by genre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    fill_null,
    fill_unknown,
    all_not_null,
    safe_divide,
    record,
)
from viewmill.operators.frames import project, summarise
from viewmill.operators.ordering import top_k_per_group
from viewmill.sources.raw import load_many
from viewmill.sources.storage import materialize


def genre_top_titles(
    spark: SparkSession, data_dir: str, *, top_k: int = 3, min_views: int = 10
) -> DataFrame:
    """Rank each genre's top titles by watch time, including ties, with genre share and difference from the mean."""
    events, movies = load_many(spark, data_dir, "watch_events", "movies")
    title_stats = summarise(
        events.filter(all_not_null("watch_minutes")),
        "movie_id",
        views=F.count("*"),
        total_minutes=F.sum("watch_minutes"),
    )
    movies_with_genre = movies.filter(all_not_null("genre")).select(
        "movie_id", "genre", "title"
    )
    eligible_titles = materialize(
        movies_with_genre.join(
            title_stats.filter(F.col("views") >= min_views), "movie_id"
        )
    )
    genre_stats = summarise(
        eligible_titles,
        "genre",
        genre_minutes=F.sum("total_minutes"),
        genre_mean=F.avg("total_minutes"),
    )
    top_titles = top_k_per_group(
        eligible_titles,
        ["genre"],
        [F.desc("total_minutes")],
        top_k,
        "genre_rank",
        ties=True,
    )
    return project(
        top_titles.join(genre_stats, "genre"),
        *top_titles.columns,
        genre_share=safe_divide("total_minutes", "genre_minutes"),
        gap_to_mean=F.col("total_minutes") - F.col("genre_mean"),
    )


def watch_minutes_histogram(
    spark: SparkSession, data_dir: str, *, bin_minutes: int = 10
) -> DataFrame:
    """Compute the histogram and cumulative distribution of session length for each genre."""
    events, movies = load_many(spark, data_dir, "watch_events", "movies")
    minutes = F.col("watch_minutes").cast("bigint")
    bin_start = (minutes - F.pmod(minutes, F.lit(bin_minutes))).alias("bin_start")
    title_bins = summarise(
        events.filter(all_not_null("watch_minutes")),
        "movie_id",
        bin_start,
        views=F.count("*"),
    )
    genre_bins = summarise(
        title_bins.join(movies, "movie_id", "left"),
        fill_unknown("genre"),
        "bin_start",
        sessions=F.sum("views"),
    )
    genre_window = Window.partitionBy("genre")
    genre_total = F.sum("sessions").over(genre_window)
    return project(
        genre_bins,
        "*",
        share=safe_divide("sessions", genre_total),
        cumulative_share=safe_divide(
            F.sum("sessions").over(genre_window.orderBy("bin_start")), genre_total
        ),
    )


def _explode_pairs(array_col: str) -> Column:
    """Explode a sorted array into one row (`a`, `b`) per pair of elements, where `a` precedes `b`."""
    nested_pairs = F.transform(
        array_col,
        lambda a, index: F.transform(
            F.slice(array_col, index + 2, F.size(array_col)), lambda b: record(a=a, b=b)
        ),
    )
    return F.inline(F.flatten(nested_pairs))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience overlap for each pair of genres.

    Viewers are first aggregated to a count per genre combination. Pairs are generated only from genre names,
    so that step scales with the number of genres rather than the number of viewers.
    """
    events, movies = load_many(spark, data_dir, "watch_events", "movies")
    user_movies = (
        events.filter(all_not_null("user_id")).select("user_id", "movie_id").distinct()
    )
    user_genres = (
        user_movies.join(movies.filter(all_not_null("genre")), "movie_id")
        .select("user_id", "genre")
        .distinct()
    )
    user_genre_lists = summarise(
        user_genres, "user_id", genres=F.sort_array(F.collect_list("genre"))
    )
    combination_counts = materialize(
        summarise(user_genre_lists, "genres", viewers=F.count("*"))
    )

    overlaps = summarise(
        combination_counts.select(_explode_pairs("genres"), "viewers"),
        "a",
        "b",
        shared=F.sum("viewers"),
    )
    audience_sizes = summarise(
        project(combination_counts, "viewers", genre=F.explode("genres")),
        "genre",
        size=F.sum("viewers"),
    )
    genre_list = summarise(
        audience_sizes, genres=F.sort_array(F.collect_list(F.struct("genre", "size")))
    )
    pairs = genre_list.select(_explode_pairs("genres"))
    pairs = project(pairs, size_a="a.size", size_b="b.size", a="a.genre", b="b.genre")

    in_both = fill_null("shared", 0)
    only_a = F.col("size_a") - in_both
    only_b = F.col("size_b") - in_both
    return project(
        pairs.join(overlaps, ["a", "b"], "left"),
        genre_a="a",
        genre_b="b",
        in_both=in_both,
        only_a=only_a,
        only_b=only_b,
        in_either=only_a + only_b + in_both,
        in_exactly_one=only_a + only_b,
        a_within_b=only_a == 0,
        b_within_a=only_b == 0,
    )
