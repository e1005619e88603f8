"""Evaluation of the assistant's answers against the golden test set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.errors import DataValidationError
from viewmill.functions.columns import (
    sum_columns,
    any_of,
    first_matching_label,
    non_null_elements,
    fill_null,
    all_not_null,
    safe_divide,
    record,
)
from viewmill.functions.documents import get_json_keys
from viewmill.functions.text import words
from viewmill.operators.evaluation import (
    calibration_curve,
    confusion_metrics,
    log_loss,
    roc_auc,
)
from viewmill.operators.frames import project, summarise, aggregate_to_rows
from viewmill.operators.joins import lookup_join
from viewmill.sources.raw import load
from viewmill.sources.storage import materialize
from viewmill.sources.warehouse import Warehouse

# Minimum mean scores an evaluation run needs to avoid a BLOCK or WARN verdict.
BLOCK_THRESHOLDS = {"faithfulness": 0.85, "composite": 0.75}
WARN_THRESHOLDS = {"precision": 0.65, "recall": 0.75, "relevance": 0.80}
COMPOSITE_FLAG_THRESHOLD = 0.65

# The assistant should refuse when its top retrieved chunk scores below this threshold.
REFUSAL_SCORE = 0.65


def _match_ratio(items: Column, matches: Column, if_empty: float) -> Column:
    return safe_divide(F.size(matches), F.size(items), if_empty)


def _is_supported(claim: Column, context: Column) -> Column:
    """Check that the context contains at least half (rounded down, minimum one) of the claim's 5+ character words."""
    long_words = F.filter(words(F.lower(claim)), lambda word: F.length(word) > 4)
    return F.size(
        F.filter(long_words, lambda word: context.contains(word))
    ) >= F.greatest(F.floor(F.size(long_words) / 2), F.lit(1))


def score_answers(requests: DataFrame) -> DataFrame:
    """Compute precision, recall, faithfulness, relevance and their harmonic mean for each answerable test request."""
    test_cases = project(
        requests.filter(
            all_not_null("eval_run", "answer_relevance")
            & ~F.col("golden.should_refuse")
        ),
        "request_id",
        "eval_run",
        relevance="answer_relevance",
        fetched=F.coalesce(F.array_compact("retrieved")["chunk_id"], F.array()),
        wanted=F.array_distinct(non_null_elements("golden.relevant_chunk_ids")),
        claims=non_null_elements("claims"),
        context=F.lower(F.concat_ws(" ", "retrieved.text")),
    ).withColumn(
        "unsupported_claims",
        F.filter("claims", lambda claim: ~_is_supported(claim, F.col("context"))),
    )
    retrieved_ids = F.col("fetched")
    relevant_ids = F.col("wanted")
    scored = project(
        test_cases,
        "request_id",
        "eval_run",
        "unsupported_claims",
        precision=_match_ratio(
            retrieved_ids,
            F.filter(
                retrieved_ids, lambda chunk_id: F.array_contains(relevant_ids, chunk_id)
            ),
            0,
        ),
        recall=_match_ratio(
            relevant_ids, F.array_intersect(relevant_ids, retrieved_ids), 1
        ),
        faithfulness=safe_divide(
            F.size("claims") - F.size("unsupported_claims"), F.size("claims"), 1
        ),
        relevance="relevance",
    )
    metrics = [
        F.col(name) for name in ("precision", "recall", "faithfulness", "relevance")
    ]
    return scored.withColumn(
        "composite",
        F.when(
            F.least(*metrics) > 0,
            len(metrics) / sum_columns(1 / metric for metric in metrics),
        ).otherwise(0.0),
    )


def assistant_release_gate(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    run: str | None = None,
) -> DataFrame:
    """Store per-request scores and return each evaluation run's mean scores with a PASS, WARN or BLOCK verdict.

    If `run` is given, score only that run and raise `DataValidationError` if it is blocked or has no scored requests.
    Stored scores for other runs are left unchanged.
    """
    requests = load(spark, data_dir, "assistant_requests")
    if run is not None:
        requests = requests.filter(F.col("eval_run") == run)
    scores = materialize(score_answers(requests))
    scores_table = Warehouse(spark, warehouse).table("assistant_answer_scores")
    scores_table.replace_keys(scores.select("eval_run"), scores, then_by=["request_id"])

    def any_mean_below(thresholds: Mapping[str, float]) -> Column:
        return any_of(
            F.round(F.avg(name), 9) < threshold
            for name, threshold in thresholds.items()
        )

    verdicts = summarise(
        scores,
        "eval_run",
        requests=F.count("*"),
        **{
            f"mean_{name}": F.avg(name)
            for name in (
                "precision",
                "recall",
                "faithfulness",
                "relevance",
                "composite",
            )
        },
        flagged_requests=F.count_if(F.round("composite", 9) < COMPOSITE_FLAG_THRESHOLD),
        verdict=first_matching_label(
            {
                "BLOCK": any_mean_below(BLOCK_THRESHOLDS),
                "WARN": any_mean_below(WARN_THRESHOLDS),
            },
            "PASS",
        ),
    )
    if run is not None and (
        (result := verdicts.first()) is None or result.verdict == "BLOCK"
    ):
        raise DataValidationError(
            f"Test run {run} may not ship: {result or 'no scored requests'}"
        )
    return verdicts


def golden_answer_audit(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Check each test answer for the expected refusal, keywords and sources, and for forbidden strings."""
    should_refuse = F.col("golden.should_refuse")
    refused = F.col("refused")
    test_cases = load(spark, data_dir, "assistant_requests").filter(
        all_not_null(should_refuse)
    )
    keywords = non_null_elements("golden.expected_keywords")
    relevant_ids = non_null_elements("golden.relevant_chunk_ids")

    def find_in_answer(phrases: Column) -> Column:
        return F.filter(
            phrases, lambda phrase: F.col("lowered").contains(F.lower(phrase))
        )

    def recall(expected: Column, matches: Column) -> Column:
        return F.when(should_refuse, refused.cast("double")).otherwise(
            _match_ratio(expected, matches, 1)
        )

    forbidden_matches = find_in_answer(non_null_elements("golden.forbidden"))
    audited = materialize(
        project(
            test_cases.withColumn("lowered", F.lower(fill_null("answer", ""))),
            "request_id",
            "eval_run",
            correct=refused == should_refuse,
            keyword_recall=recall(keywords, find_in_answer(keywords)),
            source_recall=recall(
                relevant_ids,
                F.filter(
                    relevant_ids,
                    lambda chunk_id: F.array_contains("retrieved.chunk_id", chunk_id),
                ),
            ),
            forbidden_found=forbidden_matches,
            safe=(F.size(forbidden_matches) == 0) & (refused | ~should_refuse),
        )
    )
    run_summary = summarise(
        audited,
        "eval_run",
        accuracy=F.avg(F.col("correct").cast("int")),
        mean_keyword_recall=F.avg("keyword_recall"),
        mean_source_recall=F.avg("source_recall"),
        unsafe_answers=F.count_if(~F.col("safe")),
    )
    Warehouse(spark, warehouse).publish("golden_audit_by_run", run_summary)
    return audited.drop("eval_run")


def response_invariant_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses that violate each invariant and report the lowest failing request ID."""
    score = F.col("top_chunk_score")
    refused = F.col("refused")
    invariants = {
        "score_in_range": ("top_chunk_score", score.between(0, 1)),
        "low_score_refuses": ("top_chunk_score", refused == (score < REFUSAL_SCORE)),
        "answer_word_limit": ("answer", F.size(words("answer")) <= 400),
        "refusal_is_short": ("answer", ~refused | (F.length("answer") <= 50)),
        "answer_has_sources": ("retrieved", refused | (F.size("retrieved") > 0)),
        "response_time": ("latency_ms", F.col("latency_ms") <= 2000),
    }
    aggregates = [
        record(
            invariant=name,
            checked_requests=F.count_if(all_not_null(column)),
            failed_requests=F.count_if(all_not_null(column) & ~condition),
            first_failed_id=F.min(
                F.when(all_not_null(column) & ~condition, F.col("request_id"))
            ),
        )
        for name, (column, condition) in invariants.items()
    ]
    return aggregate_to_rows(load(spark, data_dir, "assistant_requests"), aggregates)


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = load(spark, data_dir, "assistant_requests")
    valid_requests = requests.filter(
        all_not_null("golden.should_refuse") & F.col("top_chunk_score").between(0, 1)
    )
    return project(
        valid_requests,
        score="top_chunk_score",
        answerable=~F.col("golden.should_refuse"),
    )


def answer_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds_pct: Sequence[int] = (10, 20, 30, 40, 50, 65),
) -> DataFrame:
    """Evaluate the retrieval score as an answerability classifier at each threshold, and flag the best one by F1."""
    scores = _load_labelled_scores(spark, data_dir)
    threshold_metrics = [
        record(
            threshold_pct=pct,
            **confusion_metrics("answerable", F.col("score") >= pct / 100),
        )
        for pct in thresholds_pct
    ]
    sweep_results = summarise(
        scores,
        trials=F.array(*threshold_metrics),
        log_loss=log_loss("answerable", "score"),
    )
    best_trial = F.array_max(
        F.transform(
            "trials",
            lambda trial: record(f1=trial["f1"], threshold_pct=trial["threshold_pct"]),
        )
    )
    return project(
        project(
            sweep_results,
            "log_loss",
            trial=F.explode("trials"),
            best=best_trial["threshold_pct"],
        ),
        "trial.*",
        is_best=F.col("trial.threshold_pct") == F.col("best"),
        auc=roc_auc(scores, [], "answerable", "score").scalar(),
        log_loss="log_loss",
    )


def answer_score_calibration(
    spark: SparkSession, data_dir: str, *, bins: int = 5
) -> DataFrame:
    """Compute the calibration curve of the retrieval score as the probability that a question is answerable."""
    scores = _load_labelled_scores(spark, data_dir)
    return calibration_curve(scores, "answerable", "score", bins).withColumnRenamed(
        "rows", "requests"
    )


def answer_group_advantage(
    spark: SparkSession, data_dir: str, *, expected_keys: int = 3
) -> DataFrame:
    """Compute each answer's JSON completeness reward and its advantage over the mean reward for the same question."""
    key_count = F.least(
        fill_null(F.array_size(get_json_keys("answer")), 0), F.lit(expected_keys)
    )
    requests = load(spark, data_dir, "assistant_requests").filter(
        all_not_null("query_text")
    )
    answers = materialize(project(requests, "request_id", "query_text", keys=key_count))
    group_stats = summarise(
        answers,
        "query_text",
        group_size=F.count("*"),
        group_mean=F.avg("keys") / expected_keys,
    )
    reward = F.col("keys") / expected_keys
    return project(
        lookup_join(answers, group_stats, "query_text", "inner"),
        "request_id",
        "group_size",
        reward=reward,
        group_mean="group_mean",
        advantage=F.round(reward - F.col("group_mean"), 9),
    )
