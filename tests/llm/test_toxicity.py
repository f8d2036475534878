import numpy as np
import pytest

from cohortmap.frames import create_small_dataframe
from cohortmap.llm import jobs
from cohortmap.llm.toxicity import fit_ordinal_regression, train_severity_model
from tests.llm.corpus import documents, generate_text, with_colliding_columns
from tests.support.compare import pairwise_auc, rows

LABEL_SCHEMA = "doc_id long, toxic int"

# Synthetic insults in order of increasing severity; the empty string means no insult.
INSULTS = ["", "grumbo", "snarfle", "vexwort"]


def test_ordinal_regression_recovers_simulated_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 5)) < 0.3
    weights = np.array([0, 0.5, 1, 2, 3])
    thresholds = [0.5, 2, 4]
    labels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    fitted_weights, fitted_thresholds = fit_ordinal_regression(
        *np.nonzero(features), labels, np.zeros(5), steps=600
    )
    assert fitted_weights == pytest.approx(
        weights, abs=0.1
    ) and fitted_thresholds == pytest.approx(thresholds, abs=0.1)


def test_model_predicts_four_grades_on_unseen_inflections_in_long_texts(spark):
    train_docs = [
        (
            n,
            f"{generate_text(n, 30, 50)} {INSULTS[n % 4] and INSULTS[n % 4] + 'aeiou'[n % 5]}",
        )
        for n in range(400)
    ]
    labels_df = create_small_dataframe(
        spark, [(n, [0, 1, 2, 5][n % 4]) for n in range(400)], LABEL_SCHEMA
    )
    model = train_severity_model(documents(spark, train_docs), labels_df)
    test_docs = [
        (n, f"{generate_text(n, 100_000, 50)} {insult.upper()}ish!")
        for n, insult in enumerate(INSULTS)
    ]
    predictions = [
        row
        for _, row in rows(
            documents(spark, test_docs).select("doc_id", model.assess("text"))
        )
    ]
    assert [row.grade for row in predictions] == [0, 1, 2, 5] and (
        np.diff(model.thresholds) > 0
    ).all()
    for row in predictions:
        assert (
            sum(row.probabilities) == pytest.approx(1) and min(row.probabilities) >= 0
        )
        assert row.expected_severity == pytest.approx(
            np.dot(row.probabilities, [0, 1, 2, 5])
        )
        assert row.expected_severity == pytest.approx(row.grade, abs=0.2)


@pytest.mark.parametrize(
    "labels, expected",
    [([(1, 0), (2, None), (None, 1), (3, 1), (3, 0)], 0.5), ([], 0), ([(3, 2)], 2)],
)
def test_edge_case_rows_and_uninformative_labels_yield_mean_grade(
    spark, labels, expected
):
    input_df = with_colliding_columns(
        documents(spark, [(1, None), (2, ""), (3, "a b"), (3, "a b"), (None, "c")])
    )
    model = train_severity_model(
        input_df,
        with_colliding_columns(create_small_dataframe(spark, labels, LABEL_SCHEMA)),
    )
    predictions = rows(input_df.select(model.assess("text")["expected_severity"]))
    assert [severity for (severity,) in predictions] == pytest.approx(
        [expected] * 5, abs=1e-3
    )


def test_toxicity_job_has_high_recall_and_low_false_positive_rate_on_holdout(
    spark, medium
):
    labels_df = spark.read.parquet(f"{medium}/labels.parquet").selectExpr(
        "doc_id", "toxic AS label"
    )
    predictions = (
        jobs.toxicity_grading(spark, medium)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert pairwise_auc(predictions.label, predictions.expected_severity) > 0.97
    assert (
        predictions.toxic[predictions.label == 1].mean() > 0.9
        and predictions.toxic[predictions.label == 0].mean() < 0.01
    )
