"""Compute ROC curves, AUC and calibration curves for multiple scores at once.

Input is in long format: a column identifying the score, the `score` value and a binary (0 or 1) `outcome`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    inline,
    zeroifnull,
)

from cohortmap.operators.running_totals import with_running_totals

_CLASS_LABELS = {"positives": 1, "negatives": 0}


def unpivot_scores(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into `score_name` and `score`, replacing nulls with 0."""
    scores = labelled_df.select(
        "outcome", *[zeroifnull(name).cast("double").alias(name) for name in columns]
    )
    return scores.unpivot("outcome", list(columns), "score_name", "score")


def _class_counts():
    return [
        count_if(col("outcome") == label).alias(name)
        for name, label in _CLASS_LABELS.items()
    ]


def _cumulative_counts_by_score(scored: DataFrame, by: str) -> DataFrame:
    return with_running_totals(
        scored.groupBy(by, "score").agg(*_class_counts()),
        by,
        "score",
        list(_CLASS_LABELS),
    )


def roc_auc(scored: DataFrame, by: str) -> DataFrame:
    """Compute the exact AUC: the fraction of positive-negative pairs ranked correctly, with ties counting half.

    Returns `positives`, `negatives` and `auc` for each value of `by`; `auc` is null if a class is absent.
    """
    return (
        _cumulative_counts_by_score(scored, by)
        .groupBy(by)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            expr("sum(positives * (negatives_below + negatives / 2)) AS pairs_won"),
        )
        .selectExpr(
            by,
            *_CLASS_LABELS,
            "try_divide(pairs_won, double(positives) * negatives) AS auc",
        )
    )


def roc_curve(scored: DataFrame, by: str) -> DataFrame:
    """Return one ROC point per distinct score, counting the subjects of each class at or above that `threshold`."""
    return (
        _cumulative_counts_by_score(scored, by)
        .withColumn("true_positives", expr("positives_total - positives_below"))
        .withColumn("false_positives", expr("negatives_total - negatives_below"))
        .selectExpr(
            by,
            "score AS threshold",
            "true_positives",
            "false_positives",
            "try_divide(true_positives, positives_total) AS tpr",
            "try_divide(false_positives, negatives_total) AS fpr",
        )
    )


def calibration_curve(scored: DataFrame, by: str, num_bins: int = 10) -> DataFrame:
    """Return the mean `predicted` probability and `observed` outcome rate in quantile bins of increasing risk.

    Subjects with the same score share a bin, so heavy ties leave gaps in `band_no`.
    """
    bin_index_sql = f"{num_bins:d} * (positives_below + negatives_below) div (positives_total + negatives_total)"
    return (
        _cumulative_counts_by_score(scored, by)
        .withColumn("subjects", expr("positives + negatives"))
        .groupBy(by, expr(f"int(1 + {bin_index_sql}) AS band_no"))
        .agg(
            F.sum("subjects").alias("subject_count"),
            F.sum("positives").alias("case_count"),
            expr("sum(score * subjects) / sum(subjects) AS predicted"),
            expr("sum(positives) / sum(subjects) AS observed"),
        )
    )


def approximate_roc_auc(
    scored: DataFrame, by: str, max_error: float = 0.01
) -> DataFrame:
    """Return exact class counts and an `approx_auc` within `max_error` of the exact AUC, without a full sort.

    Each class is approximated by evenly spaced quantiles from a mergeable sketch. The spacing shifts a class's
    distribution by at most `max_error / 4` and the sketch by at most `max_error / 20`. The AUC error is bounded
    by the sum of the shifts for both classes.
    """
    num_quantiles = int(2 / max_error) + 1
    probabilities_sql = ", ".join(
        f"{(i + 0.5) / num_quantiles!r}D" for i in range(num_quantiles)
    )

    def class_quantiles(label: int):
        sketch_sql = f"percentile_approx(if(outcome = {label}, score, NULL), array({probabilities_sql}), {int(20 / max_error)})"
        return expr(f"named_struct('outcome', {label}, 'scores', {sketch_sql})")

    quantile_counts = (
        scored.groupBy(by)
        .agg(
            *_class_counts(),
            array(class_quantiles(1), class_quantiles(0)).alias("classes"),
        )
        .select(by, *_CLASS_LABELS, inline("classes"))
        .select(by, *_CLASS_LABELS, "outcome", explode("scores").alias("score"))
        .groupBy(by, *_CLASS_LABELS, "score")
        .agg(F.sum("outcome").alias("ups"), expr("sum(1 - outcome) AS downs"))
    )
    return (
        quantile_counts.withColumn(
            "downs_so_far", F.sum("downs").over(Window.partitionBy(by).orderBy("score"))
        )
        .groupBy(by, *_CLASS_LABELS)
        .agg(
            expr(
                "try_divide(sum(ups * (downs_so_far - downs / 2)), sum(ups) * sum(downs)) AS approx_auc"
            )
        )
    )
