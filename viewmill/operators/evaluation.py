"""Model evaluation metrics. All are exact and can be computed per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    ColumnOrName,
    as_column,
    explode_records,
    clip,
    fill_null,
    safe_divide,
    record,
)
from viewmill.operators.encoding import bucketize
from viewmill.operators.frames import project, summarise, collect_aggregates
from viewmill.operators.ordering import with_running_totals

_PROBABILITY_EPSILON = 1e-15


def confusion_metrics(
    actual: ColumnOrName, predicted: ColumnOrName
) -> dict[str, Column]:
    """Build aggregates for the confusion matrix, accuracy, precision, recall and F1 of boolean labels. 0/0 yields 0."""
    actual = as_column(actual)
    predicted = as_column(predicted)
    tp = F.count_if(actual & predicted)
    fp = F.count_if(~actual & predicted)
    fn = F.count_if(actual & ~predicted)
    tn = F.count_if(~actual & ~predicted)
    return {
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "accuracy": safe_divide(tp + tn, tp + fp + fn + tn, 0),
        "precision": safe_divide(tp, tp + fp, 0),
        "recall": safe_divide(tp, tp + fn, 0),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn, 0),
    }


def log_loss(actual: ColumnOrName, probability: ColumnOrName) -> Column:
    """Build an aggregate for mean log loss (natural log). Probabilities are clipped to keep the loss finite."""
    clipped = clip(probability, _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON)
    return F.avg(-F.log(F.when(as_column(actual), clipped).otherwise(1 - clipped)))


def regression_metrics(
    actual: ColumnOrName, predicted: ColumnOrName
) -> dict[str, Column]:
    """Build aggregates for MAE, MSE, RMSE, R squared and the mean residual."""
    residual = as_column(actual) - as_column(predicted)
    mse = F.avg(residual**2)
    return {
        "mae": F.avg(F.abs(residual)),
        "mse": mse,
        "rmse": F.sqrt(mse),
        "r2": 1 - safe_divide(mse, F.var_pop(actual)),
        "mean_residual": F.avg(residual),
    }


def roc_auc(
    df: DataFrame, group_by: Sequence[str], actual: ColumnOrName, score_col: str
) -> DataFrame:
    """Compute the area under the ROC curve (`auc`) per group. Ties count as half; single-class groups yield null.

    MLlib's evaluator is not used because it bins the scores and needs one job per group.
    """
    counts_df = summarise(
        df,
        *group_by,
        score_col,
        positives=F.count_if(actual),
        negatives=F.count_if(~as_column(actual)),
    )
    cumulative_df = with_running_totals(
        counts_df, group_by, [score_col], reached="negatives"
    )
    u_statistic = F.sum(
        F.col("positives") * (F.col("reached") - F.col("negatives") / 2)
    )
    return summarise(
        cumulative_df,
        *group_by,
        auc=safe_divide(
            u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
        ),
    )


def calibration_curve(
    df: DataFrame, actual: ColumnOrName, score_col: str, num_bins: int = 5
) -> DataFrame:
    """Return the count (`rows`), predicted `mean_score` and observed `positive_rate` per equal-width `score_bin`."""
    return summarise(
        df,
        bucketize(score_col, [edge / num_bins for edge in range(1, num_bins)]).alias(
            "score_bin"
        ),
        rows=F.count("*"),
        mean_score=F.avg(score_col),
        positive_rate=F.avg(as_column(actual).cast("int")),
    )


def per_class_metrics(
    df: DataFrame, group_by: Sequence[str], actual: str, predicted: str
) -> DataFrame:
    """Compute multi-class `support`, `correct` count, precision, recall and F1 per group and `label`."""
    unpivot_expr = explode_records(
        [
            record(label=F.col(actual), is_actual=True),
            record(label=F.col(predicted), is_actual=False),
        ]
    )
    support = F.count_if("is_actual")
    predicted_count = F.count_if(~F.col("is_actual"))
    correct_count = F.count_if(F.col("is_actual") & F.col("agrees"))
    return summarise(
        project(df, *group_by, unpivot_expr, agrees=F.col(actual) == F.col(predicted)),
        *group_by,
        "label",
        support=support,
        correct=correct_count,
        precision=safe_divide(correct_count, predicted_count, 0),
        recall=safe_divide(correct_count, support, 0),
        f1=safe_divide(2 * correct_count, support + predicted_count, 0),
    )


def overall_class_metrics(
    class_metrics_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Aggregate the output of `per_class_metrics` to `rows`, `accuracy` and `macro_f1` per group."""
    return summarise(
        class_metrics_df,
        *group_by,
        rows=F.sum("support"),
        accuracy=safe_divide(F.sum("correct"), F.sum("support")),
        macro_f1=F.avg("f1"),
    )


def adjusted_rand_index(
    contingency_df: DataFrame, first_col: str, second_col: str, count_col: str
) -> float:
    """Compute the adjusted Rand index from a contingency table: 1 for perfect agreement, about 0 for random labels."""

    def count_pairs_within(*label_cols: str) -> float:
        group_sizes_df = summarise(
            contingency_df, *label_cols, size=F.sum(count_col).cast("double")
        )
        return collect_aggregates(
            group_sizes_df,
            pairs=fill_null(F.sum(F.col("size") * (F.col("size") - 1) / 2), 0.0),
        )["pairs"]

    joint_pairs = count_pairs_within(first_col, second_col)
    first_pairs = count_pairs_within(first_col)
    second_pairs = count_pairs_within(second_col)
    total_pairs = count_pairs_within()
    expected_index = first_pairs * second_pairs / total_pairs if total_pairs else 0.0
    max_index = (first_pairs + second_pairs) / 2
    return (
        (joint_pairs - expected_index) / (max_index - expected_index)
        if max_index != expected_index
        else 1.0
    )
