"""Jobs that preprocess features for modelling, one step per job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortmap.operators.encoding import Encoding, impute, one_hot_encode_long
from cohortmap.operators.features import DEMOGRAPHIC_CODES, FeatureSet
from cohortmap.operators.labels import label_at_any_time
from cohortmap.operators.models import unpivot_features
from cohortmap.operators.profiling import profile_columns_approx
from cohortmap.operators.splitting import DEFAULT_SEED, TRAIN_FRACTION, split_randomly
from cohortmap.plans.population import (
    NEW_PATIENTS_FROM,
    OUTCOME_ID,
    TARGET_ID,
    StudyPopulation,
    build_labelled_features,
    split_by_index_date,
)
from cohortmap.session import clone_case_sensitive_session
from cohortmap.sources.clinical import ClinicalSource
from cohortmap.sources.workspace import materialize, new_folder_path, write_result

_PERSON_CATEGORICAL_COLUMNS = dict.fromkeys(DEMOGRAPHIC_CODES, "bigint") | {
    "gender_source_value": "string"
}


def _stored(spark: SparkSession, encoding: Encoding, output: str | None) -> Encoding:
    """Save a fitted encoding to `encoding.json` and return the reloaded copy, which is what later runs will apply."""
    path = f"{output or new_folder_path(spark, 'encoding')}/encoding.json"
    encoding.save(spark, path)
    return Encoding.load(spark, path)


def approximate_feature_profile(
    spark: SparkSession, source: str, target_id: int = TARGET_ID
) -> DataFrame:
    """Profile the features in a single pass, with approximate tail percentiles and medians, to detect outliers."""
    return profile_columns_approx(
        StudyPopulation(spark, source, target_id).features().drop("cohort_start_date")
    )


def feature_impute(
    spark: SparkSession, source: str, target_id: int = TARGET_ID
) -> DataFrame:
    """Return the features and the raw `gender_source_value`, with missing values imputed by column type."""
    population = StudyPopulation(spark, source, target_id)
    gender_df = population.source.read(
        "person", {"person_id": "bigint", "gender_source_value": "string"}
    )
    features_df = population.features().drop("cohort_start_date")
    return impute(
        features_df.join(
            gender_df.withColumnRenamed("person_id", "subject_id"), "subject_id", "left"
        )
    )


def feature_one_hot(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """One-hot encode all patients' categorical columns, write them in wide format, and return them in long format.

    Levels may differ only in case, so read the wide table with `spark.sql.caseSensitive` enabled.
    """

    def read_persons(session: SparkSession) -> DataFrame:
        return ClinicalSource(session, source).read(
            "person", {"person_id": "bigint", **_PERSON_CATEGORICAL_COLUMNS}
        )

    persons_df = read_persons(spark)
    encoding = Encoding.fit(persons_df, categorical=list(_PERSON_CATEGORICAL_COLUMNS))
    write_result(
        encoding.apply(
            read_persons(clone_case_sensitive_session(spark)), ["person_id"]
        ),
        output,
        "person_indicators",
    )
    return one_hot_encode_long(persons_df, encoding, ["person_id"])


def feature_standardize(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    target_id: int = TARGET_ID,
) -> DataFrame:
    """Z-score the numeric predictors, and save their means and standard deviations to `encoding.json`."""
    features_df = materialize(StudyPopulation(spark, source, target_id).features())
    encoding = Encoding.fit(features_df, numeric=FeatureSet().numeric_predictors)
    return _stored(spark, encoding, output).apply(features_df, ["subject_id"])


def train_test_split(
    spark: SparkSession,
    source: str,
    fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
    target_id: int = TARGET_ID,
    outcome_id: int = OUTCOME_ID,
) -> DataFrame:
    """Randomly split the target cohort into reproducible train and test sets of exact sizes."""
    population = StudyPopulation(spark, source, target_id, outcome_id)
    subjects = split_randomly(population.target.select("subject_id"), fraction, seed)
    return label_at_any_time(subjects, population.cohort(outcome_id)).select(
        "subject_id", "outcome", "split"
    )


def model_matrix_train_fitted(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    new_from: date = NEW_PATIENTS_FROM,
    target_id: int = TARGET_ID,
    outcome_id: int = OUTCOME_ID,
) -> DataFrame:
    """Fit the encoding only on patients who entered before `new_from`, save it, and apply it to both splits."""
    split_df = split_by_index_date(
        build_labelled_features(spark, source, target_id, outcome_id), new_from
    )
    encoding = _stored(
        spark, FeatureSet().fit_encoding(split_df.filter("split = 'train'")), output
    )
    return unpivot_features(
        encoding.apply(split_df, ["subject_id", "outcome", "split"]),
        encoding.feature_names,
    )
