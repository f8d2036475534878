"""Test models against a reference solver, synthetic data with a known signal and a holdout set."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, randn

from cohortmap.errors import IncompleteOutputError, SingleClassError
from cohortmap.operators import model_search, models
from cohortmap.operators.encoding import Encoding
from cohortmap.operators.models import L1_PENALTY
from cohortmap.operators.splitting import split_randomly
from cohortmap.plans import modelling, study
from cohortmap.plans.sql import build_query
from cohortmap.session import run_in_parallel
from cohortmap.sources.workspace import materialize
from tests.support import lasso
from tests.support.compare import (
    get_executed_plan,
    pairwise_auc,
    rows,
    run_sql,
    run_reference_query,
)


def pivot_model_matrix(long_df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Pivot a long-format model matrix into a feature table and an outcome/split table, both indexed by subject."""
    features = long_df.pivot(index="subject_id", columns="feature", values="value")
    return features, long_df.groupby("subject_id")[["outcome", "split"]].first()


@pytest.fixture(scope="module")
def study_matrix(spark, small):
    return pivot_model_matrix(study.model_matrix(spark, small).toPandas())


@pytest.fixture(scope="module")
def risks(spark, small) -> pd.DataFrame:
    return (
        modelling.logistic_risks(spark, small)
        .toPandas()
        .set_index("subject_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def dated_matrix(small):
    return pivot_model_matrix(run_reference_query("model_matrix_train_fitted", small))


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic subjects with one predictive feature and one noise feature."""
    subjects = spark.range(600).selectExpr(
        "id AS subject_id", "randn(1) AS signal", "randn(99) AS noise"
    )
    labelled = subjects.withColumn(
        "outcome", (col("signal") + randn(555) / 2 > 0).cast("int")
    )
    return models.assemble_features(
        split_randomly(materialize(labelled)), ["signal", "noise"]
    )


def test_model_matrix_is_scaled_encoded_and_split(small, study_matrix):
    features, subjects = study_matrix
    scaled = (
        run_reference_query("feature_standardize", small)
        .set_index("subject_id")
        .sort_index()
    )
    labelled = (
        run_reference_query("outcome_label", small).set_index("subject_id").sort_index()
    )
    codes = labelled.filter(like="_concept_id").fillna(0).astype(int)
    expected = scaled.join(pd.get_dummies(codes, columns=list(codes), dtype=float))
    pd.testing.assert_frame_equal(
        features, expected, check_like=True, check_names=False, rtol=0, atol=1e-9
    )
    assert list(subjects.outcome) == list(labelled.outcome)
    assert (subjects.split == "train").sum() == round(0.8 * len(subjects))


def test_logistic_risks_match_reference_solver(risks, study_matrix):
    features, subjects = study_matrix
    pd.testing.assert_frame_equal(risks[["outcome", "split"]], subjects)
    is_train = subjects.split == "train"
    weights = lasso.fit_coordinate_descent(
        features[is_train].values, subjects.outcome[is_train].values, L1_PENALTY
    )
    assert risks.probability.values == pytest.approx(
        lasso.probabilities(features.values, weights), abs=1e-6
    )


def test_calibration_bins_match_brute_force(spark, small, risks):
    by_split = risks.groupby("split").probability
    decile = 1 + 10 * (by_split.rank(method="min") - 1) // by_split.transform("size")
    expected = risks.groupby(["split", decile]).agg(
        subject_count=("outcome", "size"),
        case_count=("outcome", "sum"),
        predicted=("probability", "mean"),
        observed=("outcome", "mean"),
    )
    actual = rows(modelling.model_calibration(spark, small))
    assert [row[:2] for row in actual] == list(expected.index)
    assert np.array([row[2:] for row in actual]) == pytest.approx(expected.values)


def test_subgroup_aucs_match_brute_force(spark, small, risks):
    codes = (
        run_reference_query("feature_matrix", small)
        .set_index("subject_id")
        .filter(like="_concept_id")
        .fillna(0)
    )
    test_df = risks[risks.split == "test"].join(codes)
    expected = {
        (name, code): pairwise_auc(group.outcome, group.probability)
        for name in codes
        for code, group in test_df.groupby(name)
    }
    actual = {
        (row.attribute, row.code): row.auc
        for row in modelling.model_subgroup_auc(spark, small).collect()
    }
    assert actual == pytest.approx(expected)


def test_feature_selection_coefficients_satisfy_kkt_conditions(
    spark, small, study_matrix
):
    features = study_matrix[0]
    outcomes = study_matrix[1].outcome.values
    for penalty, fit in (
        modelling.logistic_feature_selection(spark, small).toPandas().groupby("penalty")
    ):
        assert sorted(fit.feature) == sorted([*features, "intercept"])
        weights = fit.set_index("feature").coefficient[[*features, "intercept"]].values
        residuals = lasso.probabilities(features.values, weights) - outcomes
        gradient = features.values.T @ residuals / len(outcomes)
        is_selected = weights[:-1] != 0
        assert residuals.mean() == pytest.approx(0, abs=1e-6)
        assert gradient[is_selected] == pytest.approx(
            -penalty * np.sign(weights[:-1][is_selected]), abs=1e-6
        )
        assert (np.abs(gradient[~is_selected]) <= penalty + 1e-6).all()
        assert fit.objective.values == pytest.approx(
            lasso.objective(features.values, outcomes, weights, penalty)
        )


def test_reloaded_model_scores_and_ranks_new_patients(
    spark, small, dated_matrix, tmp_path
):
    features, subjects = dated_matrix
    is_train = subjects.split == "train"
    weights = lasso.fit_coordinate_descent(
        features[is_train].values, subjects.outcome[is_train].values, L1_PENALTY
    )
    ranked = modelling.risk_score_new_patients(spark, small, str(tmp_path))
    rescored = modelling.score_with_saved_model(
        spark, small, f"{tmp_path}/model", f"{tmp_path}/b", date(2024, 1, 1)
    )
    assert rows(rescored) == rows(ranked)

    scores = ranked.toPandas().set_index("subject_id").sort_index()
    assert list(scores.index) == list(features[~is_train].index)
    assert scores.probability.values == pytest.approx(
        lasso.probabilities(features[~is_train].values, weights), abs=1e-6
    )
    assert list(scores.risk_rank) == list(
        scores.probability.rank(method="min", ascending=False)
    )


def test_interrupted_save_preserves_previous_model(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    def collect_scores(model: models.RiskModel) -> list[tuple]:
        return rows(model.score(ascending_df, ["subject_id"]))

    ascending_df = spark.range(40).selectExpr(
        "id AS subject_id", "double(id) AS age", "int(id > 25) AS outcome"
    )
    descending_df = ascending_df.withColumn("age", -3 * col("age"))
    model_dir = str(tmp_path)
    old_model, new_model = (
        models.RiskModel.fit(
            models.logistic(max_iterations=5), df, Encoding.fit(df, ["age"])
        )
        for df in (ascending_df, descending_df)
    )
    with pytest.raises(IncompleteOutputError):
        models.RiskModel.load(spark, model_dir)
    old_model.save(spark, model_dir)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Encoding, "save", raise_interrupted)
        new_model.save(spark, model_dir)
    assert collect_scores(models.RiskModel.load(spark, model_dir)) == collect_scores(
        old_model
    )
    new_model.save(spark, model_dir)
    assert (
        collect_scores(models.RiskModel.load(spark, model_dir))
        == collect_scores(new_model)
        != collect_scores(old_model)
    )


def test_scoring_fails_if_training_set_lacks_a_class(spark, tiny):
    with pytest.raises(SingleClassError):
        modelling.risk_score_new_patients(spark, tiny, new_from=date(1990, 1, 1))


def test_multi_outcome_models_match_reference_solver(spark, small, dated_matrix):
    features = dated_matrix[0].values
    is_train = (dated_matrix[1].split == "train").values
    labels = run_reference_query("multi_outcome_labels", small)
    labels = labels.pivot(
        index="subject_id", columns="outcome_definition_id", values="outcome"
    )
    results = modelling.multi_outcome_models(spark, small).collect()
    assert sorted(row.outcome_definition_id for row in results) == list(labels)
    assert any(row.objective is None for row in results) and any(
        row.test_auc == 0.5 for row in results
    )
    for row in results:
        outcomes = labels.loc[dated_matrix[0].index, row.outcome_definition_id].values
        assert (row.train_positives, row.test_positives) == (
            outcomes[is_train].sum(),
            outcomes[~is_train].sum(),
        )
        if len(set(outcomes[is_train])) == 1:
            assert row.objective is None and row.test_auc is None
            continue
        weights = lasso.fit_coordinate_descent(
            features[is_train], outcomes[is_train], L1_PENALTY
        )
        assert row.objective == pytest.approx(
            lasso.objective(features[is_train], outcomes[is_train], weights, L1_PENALTY)
        )
        expected_auc = pairwise_auc(
            outcomes[~is_train], lasso.probabilities(features[~is_train], weights)
        )
        assert row.test_auc == pytest.approx(expected_auc, abs=1e-4)


@pytest.mark.parametrize(
    "job", [modelling.random_forest_risks, modelling.boosted_tree_risks]
)
def test_tree_model_holdout_auc_meets_age_baseline_within_tolerance(spark, medium, job):
    ages = run_reference_query("outcome_label", medium)[
        ["subject_id", "outcome", "age"]
    ].fillna(0)
    risks = job(spark, medium).toPandas().merge(ages)
    train_df = risks[risks.split == "train"]
    test_df = risks[risks.split == "test"]
    assert (len(risks), len(train_df)) == (len(ages), round(0.8 * len(ages)))
    assert risks.probability.between(0, 1).all() and risks.probability.nunique() > 100
    assert pairwise_auc(train_df.outcome, train_df.probability) >= pairwise_auc(
        train_df.outcome, train_df.age
    )
    assert (
        pairwise_auc(test_df.outcome, test_df.probability)
        >= pairwise_auc(risks.outcome, risks.age) - 0.05
    )


def test_study_and_variant_holdout_aucs_meet_age_baseline_within_tolerance(
    spark, medium
):
    jobs = [
        study.start_study,
        study.model_comparison,
        modelling.model_tuning,
        study.time_at_risk_study,
    ]
    study_df, comparison_df, tuning_df, at_risk_df = run_in_parallel(
        spark, lambda job: job(spark, medium).toPandas(), jobs
    )
    labelled = run_reference_query("outcome_label", medium).fillna(0)
    min_auc = pairwise_auc(labelled.outcome, labelled.age) - 0.05
    assert (
        study_df.test_count.min() >= 1_000 and len(study_df) == len(comparison_df) == 3
    )
    assert (
        (study_df.auc >= min_auc).all()
        and (comparison_df.auc >= min_auc).all()
        and tuning_df.test_auc.max() >= min_auc
    )

    test_df = at_risk_df[at_risk_df.split == "test"]
    assert (
        len(at_risk_df) - len(test_df) == round(0.8 * len(labelled))
        and at_risk_df.probability.between(0, 1).all()
    )
    min_auc = pairwise_auc(at_risk_df.outcome, at_risk_df.age_at_index.fillna(0)) - 0.05
    assert pairwise_auc(test_df.outcome, test_df.probability) >= min_auc


def test_concept_model_minimizes_objective(spark, small, dated_matrix):
    actual = modelling.concept_risk_model(spark, small).toPandas().set_index("feature")
    base_features, subjects = dated_matrix
    concept_features = run_sql(
        f"""SELECT DISTINCT subject_id, event_table || '_' || ancestor_concept_id AS feature, 1.0::DOUBLE AS value
        FROM ({build_query("lookback_events")}) JOIN concept_ancestor ON concept_id = descendant_concept_id
        WHERE event_table NOT IN ('observation', 'visit_occurrence')""",
        small,
    ).to_pandas()
    is_train = (subjects.split == "train").values
    indicators = (
        concept_features.pivot(index="subject_id", columns="feature", values="value")
        .reindex(base_features.index)
        .fillna(0)
    )
    train_counts = indicators[is_train].sum().loc[lambda counts: counts > 0]
    assert actual.train_subjects.dropna().to_dict() == train_counts.to_dict()
    assert sorted(actual.index) == sorted(
        [*base_features, *train_counts.index, "intercept"]
    )

    features = base_features.join(indicators[train_counts.index])
    outcomes = (
        run_reference_query("outcome_time_at_risk", small)
        .set_index("subject_id")
        .any_outcome[base_features.index]
        .values
    )
    weights = actual.coefficient[[*features, "intercept"]].values
    features = features.values
    objective = lasso.objective(features[is_train], outcomes[is_train], weights, 0.001)
    assert actual.objective.unique() == pytest.approx([objective])
    assert (
        objective
        - lasso.dual_lower_bound(features[is_train], outcomes[is_train], weights, 0.001)
        < 0.001
    )
    auc = pairwise_auc(
        outcomes[~is_train], lasso.probabilities(features[~is_train], weights)
    )
    assert actual.test_auc.unique() == pytest.approx([auc], abs=1e-3)


def test_random_forest_is_independent_of_partitioning_and_test_labels(planted):
    forest = models.random_forest(trees=5, depth=4)
    flipped = planted.withColumn(
        "outcome", expr("if(split = 'test', 1 - outcome, outcome)")
    ).repartition(7)
    original_scores, flipped_scores = (
        models.fit_and_score(forest, df).drop("outcome") for df in (planted, flipped)
    )
    assert rows(original_scores) == rows(flipped_scores)


def test_identical_estimators_are_fitted_once(planted):
    forests = {
        name: models.random_forest(3, depth)
        for name, depth in {"given": 2, "deeper": 3, "tuned": 2}.items()
    }
    fitted = models.fit_and_evaluate(forests, planted)
    assert list(fitted) == list(forests)
    assert fitted["tuned"][0] is fitted["given"][0] is not fitted["deeper"][0]


def test_holdout_aucs_use_one_plan_without_model_udfs(planted, monkeypatch):
    plans, original_roc_auc = [], models.roc_auc
    monkeypatch.setattr(
        models,
        "roc_auc",
        lambda df, by: plans.append(get_executed_plan(df)) or original_roc_auc(df, by),
    )
    forests = [models.random_forest(3, depth).fit(planted) for depth in (1, 3)]
    scores = [models.score(forest, planted).toPandas() for forest in forests]
    aucs = models.compute_holdout_aucs([(forest, planted) for forest in forests])
    assert aucs == pytest.approx(
        [pairwise_auc(df.outcome, df.probability) for df in scores]
    )
    assert len(plans) == 1 and "UDF" not in plans[0]


def test_tuning_rejects_over_regularized_candidate(planted):
    candidates = {
        ("logistic", "too strict"): models.logistic(5.0),
        ("logistic", "mild"): models.logistic(0.01),
    }
    low_penalty_row, high_penalty_row = rows(model_search.tune(candidates, planted))
    assert high_penalty_row[2:] == (0.5, False, None)
    assert low_penalty_row[2] > 0.9 and low_penalty_row[3] and low_penalty_row[4] > 0.85


def test_tuning_reports_all_candidates_and_selects_best_cv_auc(spark, tiny):
    results = modelling.model_tuning(spark, tiny).toPandas()
    assert list(results.setting) == ["0.001", "0.01", "0.0428", "5", "10"]
    assert list(results.cv_auc[results.chosen]) == [results.cv_auc.max()]
    assert results.test_auc[~results.chosen].isna().all()


def test_single_class_input_has_no_auc(planted):
    all_negative_df = planted.withColumn("outcome", lit(0))
    assert (
        models.fit_and_evaluate({"logistic": models.logistic()}, all_negative_df) == {}
    )
    assert set(
        rows(
            models.fit_and_score(models.boosted_trees(), all_negative_df), "probability"
        )
    ) == {(0.0,)}
    assert rows(
        model_search.tune({("logistic", "any"): models.logistic()}, all_negative_df)
    )[0][2:] == (None, True, None)
