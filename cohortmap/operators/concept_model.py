"""Fit a risk model on sparse indicator features, one per concept group."""

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, collect_list, explode, expr, flatten

from cohortmap.frames import collect_bounded, create_small_dataframe
from cohortmap.operators.models import (
    TrainingSet,
    compute_holdout_aucs,
    logistic,
    objective,
)
from cohortmap.sources.workspace import materialize

# Training holds one coefficient per indicator on the driver and broadcasts them to every task.
MAX_INDICATORS = 2_000_000


def fit_concept_model(
    matrix: DataFrame, base_names: Sequence[str], groups: DataFrame, penalty: float
) -> DataFrame:
    """Fit an L1 logistic regression on the features in `matrix` and the concept `groups` of its training subjects.

    `groups` holds each subject's `ancestors` per `event_table`. These are encoded as one sparse vector per subject,
    so cost scales with the groups patients have rather than the vocabulary size. Returns one row per `feature` with
    its `train_subjects` count and `coefficient`, plus the model's `objective` and `test_auc`.
    """
    group_names = expr(
        "transform(ancestors, concept_id -> event_table || '_' || concept_id)"
    )
    subject_groups = groups.groupBy("subject_id").agg(
        flatten(collect_list(group_names)).alias("groups")
    )
    df = materialize(
        matrix.join(subject_groups, "subject_id", "left").withColumn(
            "groups", coalesce("groups", array())
        )
    )
    counts_df = (
        df.filter("split = 'train'")
        .select(explode("groups").alias("name"))
        .groupBy("name")
        .count()
    )
    group_counts = dict(
        sorted(collect_bounded(counts_df, MAX_INDICATORS, "groups of concepts"))
    )
    if group_counts:
        df = CountVectorizerModel.from_vocabulary(
            list(group_counts), "groups", "indicators"
        ).transform(df)
        assembler = VectorAssembler(
            inputCols=["base", "indicators"], outputCol="features"
        )
        df = assembler.transform(df.withColumnRenamed("features", "base"))
    df = df.select("subject_id", "outcome", "split", "features")

    # Groups with the same patients are collinear, so a tighter tolerance would converge slowly on the last digits.
    model = (
        TrainingSet(df.filter("split = 'train'"))
        .require_both_classes()
        .fit(logistic(penalty, tolerance=1e-7))
    )
    [test_auc] = compute_holdout_aucs([(model, df.filter("split = 'test'"))])
    objective_value = objective(model)
    weights = zip(
        [*base_names, *group_counts, "intercept"],
        [*model.coefficients.toArray().tolist(), model.intercept],
    )
    return create_small_dataframe(
        matrix.sparkSession,
        [
            (name, group_counts.get(name), weight, objective_value, test_auc)
            for name, weight in weights
        ],
        "feature string, train_subjects bigint, coefficient double, objective double, test_auc double",
    )
