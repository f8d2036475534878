"""Hyperparameter tuning, regularization paths and per-outcome screening over a shared feature matrix."""

from collections.abc import Mapping, Sequence
from itertools import product
from statistics import fmean

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cohortmap.frames import create_small_dataframe
from cohortmap.operators.evaluation import roc_auc
from cohortmap.operators.models import (
    L1_PENALTY,
    TrainingSet,
    fit_and_evaluate,
    compute_holdout_aucs,
    logistic,
    objective,
    random_forest,
)
from cohortmap.operators.splitting import DEFAULT_SEED, assign_fold
from cohortmap.session import run_in_parallel

Candidates = Mapping[tuple[str, str], Estimator]

TUNED_PENALTIES = (0.001, 0.01, L1_PENALTY)
TUNED_DEPTHS = (5, 10)


def tuning_candidates(
    penalties: Sequence[float] = TUNED_PENALTIES, depths: Sequence[int] = TUNED_DEPTHS
) -> Candidates:
    """Build a logistic regression per L1 penalty and a random forest per depth, keyed by (`model`, `setting`)."""
    # Loosen the tolerance: with a weak penalty, a nearly separable fold takes thousands of iterations to reach
    # a precision that model selection does not need.
    candidates = {
        ("logistic", str(penalty)): logistic(penalty, tolerance=1e-6)
        for penalty in penalties
    }
    return candidates | {
        ("random_forest", str(depth)): random_forest(depth=depth) for depth in depths
    }


def cross_validate(
    candidates: Candidates,
    matrix: DataFrame,
    num_folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> dict:
    """Return each candidate's mean AUC over the same folds of the train split, in descending order.

    Folds missing a class are skipped, which MLlib's CrossValidator cannot do. If all are skipped, the AUC is None.
    """
    spark = matrix.sparkSession
    train = TrainingSet(
        matrix.filter("split = 'train'").withColumn(
            "fold", assign_fold(num_folds, seed)
        )
    )
    valid_folds = _find_valid_folds(train, num_folds)

    def fit_fold(trial: tuple[tuple[str, str], int]):
        candidate, fold = trial
        is_holdout = col("fold") == fold
        return train.fit(
            candidates[candidate], seed, only=~is_holdout
        ), train.rows.filter(is_holdout)

    trials = list(product(candidates, valid_folds))
    fold_aucs = dict(
        zip(trials, compute_holdout_aucs(run_in_parallel(spark, fit_fold, trials)))
    )
    cv_aucs = {
        candidate: (
            fmean(fold_aucs[candidate, fold] for fold in valid_folds)
            if valid_folds
            else None
        )
        for candidate in candidates
    }
    return dict(sorted(cv_aucs.items(), key=lambda item: -(item[1] or 0.0)))


def tune(
    candidates: Candidates,
    matrix: DataFrame,
    num_folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each candidate's `cv_auc`, and flag the best one as `chosen`.

    The best candidate is refitted on the full train split to compute its `test_auc`. The test split is not used
    for model selection.
    """
    cv_aucs = cross_validate(candidates, matrix, num_folds, seed)
    best = next(iter(cv_aucs))
    _, test_auc = fit_and_evaluate({"best": candidates[best]}, matrix, seed).get(
        "best", (None, None)
    )
    return create_small_dataframe(
        matrix.sparkSession,
        [
            (*key, cv_aucs[key], key == best, test_auc if key == best else None)
            for key in candidates
        ],
        "model string, setting string, cv_auc double, chosen boolean, test_auc double",
    )


def _find_valid_folds(train: TrainingSet, num_folds: int) -> list[int]:
    """Return the folds for which both the holdout rows and the training rows contain both classes."""
    fold_labels = {
        tuple(row) for row in train.rows.select("fold", "outcome").distinct().collect()
    }
    return [
        fold
        for fold in range(num_folds)
        if {(fold, 0), (fold, 1)} <= fold_labels
        and {label for other, label in fold_labels if other != fold} == {0, 1}
    ]


def compute_regularization_path(
    matrix: DataFrame, feature_names: Sequence[str], penalties: Sequence[float]
) -> DataFrame:
    """Return the L1 logistic regression coefficients at each penalty. Eliminated features are exactly 0."""
    spark = matrix.sparkSession
    train = TrainingSet(matrix).require_both_classes()
    models = run_in_parallel(
        spark, lambda penalty: train.fit(logistic(penalty)), penalties
    )
    rows = []
    for penalty, model in zip(penalties, models):
        weights = zip(
            [*feature_names, "intercept"],
            [*model.coefficients.toArray().tolist(), model.intercept],
        )
        final_objective = objective(model)
        rows += [(penalty, name, weight, final_objective) for name, weight in weights]
    return create_small_dataframe(
        spark,
        rows,
        "penalty double, feature string, coefficient double, objective double",
    )


def screen_outcomes(
    matrix: DataFrame, labels: Mapping[int, Column], penalty: float = L1_PENALTY
) -> DataFrame:
    """Fit one L1 logistic regression per outcome and report its `objective` and `test_auc`.

    `labels` maps each outcome ID to a binary label expression over the matrix. An outcome whose train split is
    missing a class gets null metrics and does not affect the others.
    """
    spark = matrix.sparkSession
    label_cols = [f"outcome_{i}" for i in range(len(labels))]
    matrix = matrix.withColumns(dict(zip(label_cols, labels.values()))).select(
        "subject_id", "split", "features", *label_cols
    )
    train = TrainingSet(matrix.filter("split = 'train'"), label_cols)
    test_df = matrix.filter("split = 'test'")
    trainable_cols = [name for name in label_cols if train.has_both_classes(name)]
    models = run_in_parallel(
        spark,
        lambda name: train.fit(logistic(penalty).setLabelCol(name)),
        trainable_cols,
    )
    label_models = dict(zip(trainable_cols, models))

    outcomes_df = create_small_dataframe(
        spark,
        [
            (
                outcome_id,
                name,
                train.positives[name],
                objective(label_models[name]) if name in label_models else None,
            )
            for outcome_id, name in zip(labels, label_cols)
        ],
        "outcome_definition_id bigint, label string, train_positives bigint, objective double",
    )
    # Express the models as SQL so that a single scan of the test split scores all of them.
    scores_sql = ", ".join(
        f"struct('{name}', {name} AS outcome, {_log_odds_sql(label_models.get(name))})"
        for name in label_cols
    )
    scored_df = test_df.withColumn("features", vector_to_array("features")).selectExpr(
        f"inline(CAST(array({scores_sql}) AS array<struct<label: string, outcome: int, score: double>>))"
    )
    return outcomes_df.join(roc_auc(scored_df, "label"), "label", "left").selectExpr(
        "outcome_definition_id",
        "train_positives",
        "zeroifnull(positives) AS test_positives",
        "objective",
        "if(objective IS NULL, NULL, auc) AS test_auc",
    )


def _log_odds_sql(model: LogisticRegressionModel | None) -> str:
    """Build a SQL expression for the model's log odds over the `features` array, or 0 if `model` is None."""
    if model is None:
        return "0D"
    weights = enumerate(model.coefficients.toArray().tolist())
    return " + ".join(
        [
            f"{model.intercept!r}D",
            *(f"{weight!r}D * features[{i}]" for i, weight in weights if weight),
        ]
    )
