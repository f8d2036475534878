"""Jobs that train, tune, evaluate and apply risk models."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, struct, zeroifnull

from cohortmap.operators import evaluation, model_search, models
from cohortmap.operators.audits import build_concept_groups
from cohortmap.operators.concept_model import fit_concept_model
from cohortmap.operators.features import DEMOGRAPHIC_CODES, FeatureSet
from cohortmap.operators.labels import (
    outcome_label,
    label_in_time_at_risk,
    with_outcome_timings,
)
from cohortmap.operators.models import RiskModel
from cohortmap.operators.running_totals import with_rank
from cohortmap.operators.splitting import DEFAULT_SEED, split_randomly
from cohortmap.operators.windows import ENTRY_KEY
from cohortmap.plans.outcomes import build_target_and_other_cohorts
from cohortmap.plans.population import (
    NEW_PATIENTS_FROM,
    OUTCOME_ID,
    TARGET_ID,
    StudyPopulation,
    build_labelled_features,
    split_by_index_date,
)
from cohortmap.sources.clinical import ClinicalSource
from cohortmap.sources.workspace import materialize, new_folder_path, write_result


def _build_random_split_matrix(
    spark: SparkSession,
    source: str,
    seed: int,
    target_id: int,
    outcome_id: int,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the study's model matrix with a random train/test split, skipping the CSV round trip."""
    split_df = split_randomly(
        build_labelled_features(spark, source, target_id, outcome_id), seed=seed
    )
    return models.vectorize(
        split_df,
        FeatureSet().fit_encoding(split_df),
        ["subject_id", "outcome", "split", *extra_columns],
    )


def predict_patient_risks(
    spark: SparkSession,
    source: str,
    estimator: Estimator,
    seed: int = DEFAULT_SEED,
    target_id: int = TARGET_ID,
    outcome_id: int = OUTCOME_ID,
    codes: Sequence[str] = (),
) -> DataFrame:
    """Fit any MLlib classifier on a random training split and predict each target patient's `probability`.

    `codes` lists the demographic code columns to include in the result.
    """
    matrix = _build_random_split_matrix(
        spark, source, seed, target_id, outcome_id, codes
    )
    return models.fit_and_score(estimator, matrix, seed)


def logistic_risks(spark: SparkSession, source: str, **options) -> DataFrame:
    """Train an L1 logistic regression and score every target patient. See `predict_patient_risks` for options."""
    return predict_patient_risks(spark, source, models.logistic(), **options)


def random_forest_risks(spark: SparkSession, source: str, **options) -> DataFrame:
    """Train a random forest and score every target patient. See `predict_patient_risks` for options."""
    return predict_patient_risks(spark, source, models.random_forest(), **options)


def boosted_tree_risks(spark: SparkSession, source: str, **options) -> DataFrame:
    """Train gradient-boosted trees and score every target patient. See `predict_patient_risks` for options."""
    return predict_patient_risks(spark, source, models.boosted_trees(), **options)


def model_calibration(
    spark: SparkSession, source: str, estimator: Estimator | None = None, **options
) -> DataFrame:
    """Compare predicted and observed risk by risk decile and split, since AUC does not measure calibration."""
    predictions = predict_patient_risks(
        spark, source, estimator or models.logistic(), **options
    )
    return evaluation.calibration_curve(
        predictions.withColumnRenamed("probability", "score"), "split"
    )


def model_subgroup_auc(
    spark: SparkSession, source: str, estimator: Estimator | None = None, **options
) -> DataFrame:
    """Compute test-set AUC by gender, race and ethnicity, to find subgroups where the model underperforms."""
    predictions = predict_patient_risks(
        spark,
        source,
        estimator or models.logistic(),
        codes=DEMOGRAPHIC_CODES,
        **options,
    )
    subgroups = [
        struct(lit(name).alias("attribute"), zeroifnull(name).alias("code"))
        for name in DEMOGRAPHIC_CODES
    ]
    test_scores = predictions.filter("split = 'test'").select(
        explode(array(*subgroups)).alias("subgroup"),
        "outcome",
        col("probability").alias("score"),
    )
    return evaluation.roc_auc(test_scores, "subgroup").select(
        "subgroup.*", "positives", "negatives", "auc"
    )


def model_tuning(
    spark: SparkSession,
    source: str,
    penalties: Sequence[float] = model_search.TUNED_PENALTIES,
    depths: Sequence[int] = model_search.TUNED_DEPTHS,
    seed: int = DEFAULT_SEED,
    target_id: int = TARGET_ID,
    outcome_id: int = OUTCOME_ID,
) -> DataFrame:
    """Cross-validate L1 penalties and random forest depths, and evaluate the best model on the test set."""
    candidates = model_search.tuning_candidates(penalties, depths)
    return model_search.tune(
        candidates,
        _build_random_split_matrix(spark, source, seed, target_id, outcome_id),
        seed=seed,
    )


def logistic_feature_selection(
    spark: SparkSession,
    source: str,
    penalties: Sequence[float] = (0.1, models.L1_PENALTY, 0.01, 0.001),
    target_id: int = TARGET_ID,
    outcome_id: int = OUTCOME_ID,
) -> DataFrame:
    """Compute the L1 regularization path on all target patients, to show which predictors each penalty selects."""
    labelled_df = build_labelled_features(spark, source, target_id, outcome_id)
    encoding = FeatureSet().fit_encoding(labelled_df)
    matrix = models.vectorize(labelled_df, encoding, ["subject_id", "outcome"])
    return model_search.compute_regularization_path(
        matrix, encoding.feature_names, penalties
    )


def concept_risk_model(
    spark: SparkSession,
    source: str,
    penalty: float = 0.001,
    new_from: date = NEW_PATIENTS_FROM,
    target_id: int = TARGET_ID,
    outcome_id: int = OUTCOME_ID,
) -> DataFrame:
    """Predict the one-year outcome from all concept groups, and report those selected by L1 regularization.

    Patients who entered before `new_from` form the training set, and the rest form the test set.
    """
    population = StudyPopulation(spark, source, target_id, outcome_id)
    feature_set = FeatureSet()
    entries = population.target.select(*ENTRY_KEY)
    labels = label_in_time_at_risk(
        entries, materialize(population.library.qualifying_days(outcome_id))
    )
    split_df = split_by_index_date(
        materialize(population.features().join(labels, ENTRY_KEY)), new_from
    )
    encoding = feature_set.fit_encoding(split_df.filter("split = 'train'"))
    matrix = models.vectorize(split_df, encoding, ["subject_id", "outcome", "split"])
    concept_groups = build_concept_groups(
        entries, population.source, feature_set.lookback_days
    )
    return fit_concept_model(matrix, encoding.feature_names, concept_groups, penalty)


def multi_outcome_models(
    spark: SparkSession,
    source: str,
    new_from: date = NEW_PATIENTS_FROM,
    target_id: int = TARGET_ID,
) -> DataFrame:
    """Fit one model per non-target cohort in the library on shared features, to screen for predictable outcomes."""
    clinical_source = ClinicalSource(spark, source)
    feature_set = FeatureSet()
    target_entries, outcome_entries, outcome_ids = build_target_and_other_cohorts(
        clinical_source, target_id
    )
    df = feature_set.matrix(target_entries, clinical_source).join(
        with_outcome_timings(target_entries, outcome_entries), ENTRY_KEY
    )
    df = split_by_index_date(materialize(df), new_from)
    encoding = feature_set.fit_encoding(df.filter("split = 'train'"))
    matrix = models.vectorize(df, encoding, ["subject_id", "split", "timings"])
    return model_search.screen_outcomes(
        matrix, {outcome_id: outcome_label(outcome_id) for outcome_id in outcome_ids}
    )


def _build_feature_scores(
    spark: SparkSession, source: str, target_id: int, outcome_id: int
) -> DataFrame:
    labelled_df = build_labelled_features(spark, source, target_id, outcome_id)
    return evaluation.unpivot_scores(labelled_df, FeatureSet().numeric_predictors)


def feature_roc_auc(
    spark: SparkSession,
    source: str,
    target_id: int = TARGET_ID,
    outcome_id: int = OUTCOME_ID,
) -> DataFrame:
    """Compute the exact ROC AUC of each numeric feature as a univariate risk score."""
    return evaluation.roc_auc(
        _build_feature_scores(spark, source, target_id, outcome_id), "score_name"
    )


def feature_roc_curve(
    spark: SparkSession,
    source: str,
    target_id: int = TARGET_ID,
    outcome_id: int = OUTCOME_ID,
) -> DataFrame:
    """Compute the full ROC curve of each numeric feature, to help choose an alert threshold."""
    return evaluation.roc_curve(
        _build_feature_scores(spark, source, target_id, outcome_id), "score_name"
    )


def train_risk_model(
    spark: SparkSession,
    source: str,
    model_folder: str,
    new_from: date = NEW_PATIENTS_FROM,
    target_id: int = TARGET_ID,
    outcome_id: int = OUTCOME_ID,
) -> DataFrame:
    """Fit the encoding and an L1 logistic regression on patients who entered before `new_from`, and save both.

    Returns the features of the held-out patients, who entered on or after that date.
    """
    split_df = split_by_index_date(
        build_labelled_features(spark, source, target_id, outcome_id), new_from
    )
    train_df = split_df.filter("split = 'train'")
    RiskModel.fit(
        models.logistic(), train_df, FeatureSet().fit_encoding(train_df)
    ).save(spark, model_folder)
    return split_df.filter("split = 'test'")


def risk_score_new_patients(
    spark: SparkSession, source: str, output: str | None = None, **options
) -> DataFrame:
    """Train and save a `model` with `train_risk_model`, reload it, and write ranked `risk_scores` for new patients."""
    output = output or new_folder_path(spark, "scores")
    new_patients = train_risk_model(spark, source, f"{output}/model", **options)
    return _write_ranked_scores(new_patients, f"{output}/model", output)


def score_with_saved_model(
    spark: SparkSession,
    source: str,
    model_folder: str,
    output: str,
    new_from: date,
    target_id: int = TARGET_ID,
) -> DataFrame:
    """Write ranked `risk_scores` for patients who entered on or after `new_from`, reading only their lookback years."""
    population = StudyPopulation(spark, source, target_id)
    entries = population.target.filter(col("cohort_start_date") >= new_from)
    return _write_ranked_scores(
        FeatureSet().matrix(entries, population.source), model_folder, output
    )


def _write_ranked_scores(
    features_df: DataFrame, model_folder: str, output: str
) -> DataFrame:
    scores = RiskModel.load(features_df.sparkSession, model_folder).score(
        features_df, ["subject_id"]
    )
    return write_result(
        with_rank(scores, "probability", "risk_rank"), output, "risk_scores"
    )
