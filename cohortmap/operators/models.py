"""Risk models: MLlib classifiers fitted on encoded features.

A model matrix has `subject_id`, a binary `outcome`, a `split`, and a `features` vector from `assemble_features`.
"""

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit

from cohortmap.errors import IncompleteOutputError, SingleClassError
from cohortmap.frames import union_all
from cohortmap.functions.text import column_named
from cohortmap.operators.encoding import Encoding
from cohortmap.operators.evaluation import roc_auc
from cohortmap.operators.splitting import DEFAULT_SEED
from cohortmap.session import run_in_parallel
from cohortmap.sources.files import exists, read_text, write_bytes
from cohortmap.sources.workspace import checkpoint, materialize

# L1 regularization strength for the standard study, relative to the mean log loss.
L1_PENALTY = 0.0428

# Each task sends a full set of statistics per iteration, so both partition count and partition size scale with
# the square root of the row count: 2 partitions for a thousand rows, about 1,600 for a billion.
_ROWS_PER_PARTITION_SQUARED = 400

# Boosting and regression run hundreds of cheap iterations, so scheduling overhead dominates for smaller tasks.
_MIN_ROWS_PER_LIGHT_TASK = 40_000


def logistic(
    penalty: float = L1_PENALTY, max_iterations: int = 5_000, tolerance: float = 1e-10
) -> LogisticRegression:
    """Build a logistic regression that minimizes mean log loss plus `penalty` * L1 norm, without standardization."""
    return LogisticRegression(
        labelCol="outcome",
        family="binomial",
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=max_iterations,
        tol=tolerance,
    )


def random_forest(trees: int = 100, depth: int = 10) -> RandomForestClassifier:
    """Build a random forest classifier. Node IDs are cached to avoid traversing every tree again at each level."""
    return RandomForestClassifier(
        labelCol="outcome", numTrees=trees, maxDepth=depth, cacheNodeIds=True
    )


def boosted_trees(
    trees: int = 100, depth: int = 5, learning_rate: float = 0.1
) -> GBTClassifier:
    """Build a gradient-boosted tree classifier with log loss."""
    return GBTClassifier(
        labelCol="outcome", maxIter=trees, maxDepth=depth, stepSize=learning_rate
    )


ESTIMATOR_FACTORIES = {
    "logistic": logistic,
    "random_forest": random_forest,
    "boosted_trees": boosted_trees,
}


def assemble_features(encoded_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Replace the feature columns with a single `features` vector."""
    other_cols = [name for name in encoded_df.columns if name not in feature_names]
    return encoded_df.select(
        *other_cols,
        array_to_vector(array(*map(column_named, feature_names))).alias("features"),
    )


def vectorize(df: DataFrame, encoding: Encoding, keep_cols: Sequence[str]) -> DataFrame:
    """Return `keep_cols` and the encoded features as a single `features` vector."""
    return assemble_features(encoding.apply(df, keep_cols), encoding.feature_names)


def unpivot_features(encoded_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Unpivot to one row per subject and feature, so the schema does not depend on the categorical levels."""
    feature_cols = [column_named(name) for name in feature_names]
    long_df = encoded_df.unpivot(
        ["subject_id", "outcome", "split"], feature_cols, "feature", "value"
    )
    return long_df.select("subject_id", "feature", "value", "outcome", "split")


class TrainingSet:
    """Training data that is partitioned and sorted once, then reused across fits.

    Partitioning depends only on the subjects, so a given seed produces the same model regardless of file layout
    or cluster. The data is checkpointed, so losing an executor does not rerun feature extraction.
    """

    def __init__(self, df: DataFrame, labels: Sequence[str] = ("outcome",)):
        self.size, *positive_counts = df.agg(
            count("*"), *[count_if(col(name) == 1) for name in labels]
        ).first()
        self.positives = dict(zip(labels, positive_counts))
        num_partitions = max(
            1, math.ceil(math.sqrt(self.size / _ROWS_PER_PARTITION_SQUARED))
        )
        self.rows = checkpoint(
            df.repartition(num_partitions, "subject_id").sortWithinPartitions(
                "subject_id"
            )
        )

    def has_both_classes(self, label: str = "outcome") -> bool:
        return 0 < self.positives[label] < self.size

    def require_both_classes(self) -> Self:
        if not self.has_both_classes():
            raise SingleClassError(
                "The training subjects lack a class: both outcomes 0 and 1 must occur"
            )
        return self

    def fit(
        self, estimator: Estimator, seed: int = DEFAULT_SEED, only: Column | None = None
    ) -> Model:
        """Fit the estimator on all rows, or on those matching the `only` filter."""
        train_df = self.rows if only is None else self.rows.filter(only)
        if not isinstance(estimator, RandomForestClassifier):
            train_df = train_df.coalesce(
                math.ceil(self.size / _MIN_ROWS_PER_LIGHT_TASK)
            )
        return estimator.fit(
            train_df, {estimator.seed: seed} if estimator.hasParam("seed") else None
        )


def score(model: Model, df: DataFrame) -> DataFrame:
    """Replace `features` with `probability`, the predicted probability of the positive class."""
    other_cols = [name for name in df.columns if name != "features"]
    return model.transform(df).select(
        *other_cols, vector_to_array("probability")[1].alias("probability")
    )


def union_model_scores(scored_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the scores of several models into one DataFrame.

    Each model's scores are materialized in a separate job. In a single job, every task would have to deserialize
    all the models.
    """
    return union_all(
        run_in_parallel(scored_dfs[0].sparkSession, materialize, scored_dfs)
    )


def fit_and_score(
    estimator: Estimator, matrix: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit on the train split and score all rows. If the split is missing a class, predict its outcome rate."""
    train = TrainingSet(matrix.filter("split = 'train'"))
    if train.has_both_classes():
        return score(train.fit(estimator, seed), matrix)
    return matrix.drop("features").withColumn(
        "probability", lit(1.0 if train.positives["outcome"] else 0.0)
    )


def compute_holdout_aucs(
    trials: Sequence[tuple[Model, DataFrame]],
) -> list[float | None]:
    """Return each model's exact ROC AUC on its holdout set, or None if that set is missing a class."""
    scored_dfs = [
        score(model, holdout_df).selectExpr(
            f"{trial_no} AS trial_no", "outcome", "probability AS score"
        )
        for trial_no, (model, holdout_df) in enumerate(trials)
    ]
    aucs = (
        dict(
            roc_auc(union_model_scores(scored_dfs), "trial_no")
            .select("trial_no", "auc")
            .collect()
        )
        if scored_dfs
        else {}
    )
    return [aucs.get(trial_no) for trial_no in range(len(trials))]


def fit_and_evaluate(
    estimators: Mapping[str, Estimator], matrix: DataFrame, seed: int = DEFAULT_SEED
) -> dict[str, tuple[Model, float | None]]:
    """Fit each estimator on the train split and return its model and test AUC.

    Estimators with identical parameters would produce identical models, so they are deduplicated and fitted once.
    The result is empty if the train split is missing a class.
    """
    train = TrainingSet(matrix.filter("split = 'train'"))
    test_df = matrix.filter("split = 'test'")
    if not train.has_both_classes():
        return {}
    params = {
        name: get_model_params(estimator) for name, estimator in estimators.items()
    }
    canonical_names = {
        name: next(other for other in params if params[other] == params[name])
        for name in params
    }
    unique_names = list(dict.fromkeys(canonical_names.values()))
    models = run_in_parallel(
        matrix.sparkSession,
        lambda name: train.fit(estimators[name], seed),
        unique_names,
    )
    results = dict(
        zip(
            unique_names,
            zip(models, compute_holdout_aucs([(model, test_df) for model in models])),
        )
    )
    return {
        name: results[canonical_name]
        for name, canonical_name in canonical_names.items()
    }


def get_model_params(model: Model | Estimator) -> dict:
    """Return the model's class name (as `kind`) and all its MLlib parameters."""
    return {"kind": type(model).__name__} | {
        param.name: value for param, value in model.extractParamMap().items()
    }


def objective(model: LogisticRegressionModel) -> float:
    """Return the final training objective: mean log loss plus the L1 penalty."""
    return model.summary.objectiveHistory[-1]


@dataclass(frozen=True)
class RiskModel:
    """A fitted classifier bundled with its feature encoding, so it can score raw features."""

    encoding: Encoding
    classifier: Model

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        labelled_df: DataFrame,
        encoding: Encoding,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        train = TrainingSet(
            vectorize(labelled_df, encoding, ["subject_id", "outcome"])
        ).require_both_classes()
        return cls(encoding, train.fit(estimator, seed))

    def score(self, features: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols` and the predicted `probability`. Each row is scored independently."""
        return score(self.classifier, vectorize(features, self.encoding, keep_cols))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the classifier and encoding to a new version folder, then point `current.txt` to it.

        Earlier versions are never deleted, so an interrupted save leaves the previous model intact and cannot pair
        a classifier with the encoding from a different fit.
        """
        version = f"version-{uuid.uuid4().hex}"
        PipelineModel([self.classifier]).save(f"{folder}/{version}/classifier")
        self.encoding.save(spark, f"{folder}/{version}/encoding.json")
        write_bytes(spark, f"{folder}/current.txt", f"{version}\n".encode())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        version_line = (
            read_text(spark, f"{folder}/current.txt")
            if exists(spark, f"{folder}/current.txt")
            else ""
        )
        if not version_line.endswith("\n"):
            raise IncompleteOutputError(f"No complete model has been saved in {folder}")
        path = f"{folder}/{version_line.strip()}"
        return cls(
            Encoding.load(spark, f"{path}/encoding.json"),
            PipelineModel.load(f"{path}/classifier").stages[0],
        )
