"""Prediction study pipeline, from clinical tables and two cohort definitions to test set AUCs.

Each stage reads the persisted output of the previous stage and overwrites its own. An input is rejected if it is
incomplete or stale (older than an upstream stage). To recover from an interruption at any point, rerun the study.

Output folder layout: `cohort` (Parquet), `features`, `labelled`, `train` and `test` (CSV), `encoding.json`,
`models`, `reports`, and `finished_stages.txt`.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortmap.errors import SettingsError, SingleClassError
from cohortmap.frames import create_small_dataframe, union_all
from cohortmap.operators import model_search, models
from cohortmap.operators.cohorts import require_buildable
from cohortmap.operators.encoding import Encoding
from cohortmap.operators.evaluation import roc_auc
from cohortmap.operators.features import LOOKBACK_DAYS, REFERENCE_YEAR, FeatureSet
from cohortmap.operators.labels import (
    TIME_AT_RISK,
    entries_to_events,
    label_at_any_time,
    label_in_time_at_risk,
)
from cohortmap.operators.model_store import ModelStore, StoredModel
from cohortmap.operators.profiling import profile_columns
from cohortmap.operators.rule_cohorts import CohortLibrary
from cohortmap.operators.splitting import split_randomly
from cohortmap.plans.study_settings import (
    CohortSettings,
    StudySettings,
    render_default_settings,
)
from cohortmap.reporting import write_report
from cohortmap.session import run_in_parallel
from cohortmap.sources.clinical import ClinicalSource
from cohortmap.sources.cohort_table import COHORT_ID, CohortTable
from cohortmap.sources.csv_tables import read_csv, write_csv
from cohortmap.sources.definitions import read_definition_file
from cohortmap.sources.files import exists, write_bytes
from cohortmap.sources.progress import StageTracker
from cohortmap.sources.workspace import materialize, new_folder_path

log = logging.getLogger(__name__)

STAGES = ("cohorts", "features", "labels", "matrix", "models")
SPLITS = ("train", "test")
AUC_DECIMAL_PLACES = 4


class Study:
    """Runs the stages of a study. The constructor validates both cohort definitions and writes nothing."""

    def __init__(self, spark: SparkSession, settings: StudySettings):
        self.spark = spark
        self.settings = settings
        self.source = ClinicalSource(spark, settings.source)
        self.cohort_ids = [settings.target.id, settings.outcome.id]
        self.cohort_table = CohortTable(spark, self.path("cohort"))
        self.model_store = ModelStore(spark, self.path("models"))
        self.progress = StageTracker(spark, self.path("finished_stages.txt"), STAGES)
        self.library = CohortLibrary(self.source, self._definitions())
        require_buildable(self.cohort_ids, self.library.ids, self.library.rejected)

    def path(self, name: str) -> str:
        return f"{self.settings.output}/{name}"

    def _definitions(self) -> DataFrame:
        definition_dfs = []
        ids_by_table = defaultdict(list)
        for cohort in (self.settings.target, self.settings.outcome):
            if cohort.definition:
                definition_dfs.append(
                    read_definition_file(self.spark, cohort.definition, cohort.id)
                )
            else:
                ids_by_table[cohort.table].append(cohort.id)
        for table, ids in ids_by_table.items():
            stored_df = (
                self.source.definitions(table)
                if table
                else self.source.definitions_of(ids)
            )
            definition_dfs.append(stored_df.filter(col(COHORT_ID).isin(ids)))
        return union_all(definition_dfs)

    def store_cohorts(self) -> dict[int, int]:
        """Overwrite the target and outcome cohorts, preserving any others, and return their row counts by id."""
        with self.progress.running("cohorts"):
            return self.cohort_table.replace(self.library.cohorts(), self.cohort_ids)

    def report_cohorts(self) -> dict[int, int]:
        """Run `store_cohorts` and write a report of each cohort's label, id and row count."""
        counts = self.store_cohorts()
        cohorts = {"target": self.settings.target, "outcome": self.settings.outcome}
        sizes = [
            (role, cohort.label or role, cohort.id, counts[cohort.id])
            for role, cohort in cohorts.items()
        ]
        schema = f"role string, label string, {COHORT_ID} bigint, row_count bigint"
        write_report(
            "Cohorts",
            create_small_dataframe(self.spark, sizes, schema),
            self.settings.output,
        )
        return counts

    def _cohort(self, cohort: CohortSettings) -> DataFrame:
        entries = self.cohort_table.cohort(cohort.id)
        self.progress.require("cohorts")
        return entries

    def index_dates(self) -> DataFrame:
        """Return one stored cohort entry per target subject, using the earliest if the definition allows re-entry."""
        return self.library.index_entries(
            self.settings.target.id, self._cohort(self.settings.target)
        )

    @cached_property
    def _feature_columns(self) -> dict[str, str]:
        return {"subject_id": "bigint", **self.settings.features.types}

    def write_features(self) -> None:
        matrix = self.settings.features.matrix(self.index_dates(), self.source)
        with self.progress.running("features"):
            write_csv(matrix.select(*self._feature_columns), self.path("features"))

    def features(self) -> DataFrame:
        self.progress.require("features")
        return read_csv(self.spark, self.path("features"), self._feature_columns)

    def write_labels(self) -> None:
        outcome_entries = self._cohort(self.settings.outcome)
        if self.settings.time_at_risk is None:
            labelled = label_at_any_time(self.features(), outcome_entries)
        else:
            events = self._outcome_events(outcome_entries)
            labels = label_in_time_at_risk(
                self.index_dates(), events, self.settings.time_at_risk
            )
            labelled = self.features().join(
                labels.select("subject_id", "outcome"), "subject_id"
            )
        with self.progress.running("labels"):
            write_csv(labelled, self.path("labelled"))

    def _outcome_events(self, outcome_entries: DataFrame) -> DataFrame:
        if self.settings.count_recurrences:
            return materialize(self.library.qualifying_days(self.settings.outcome.id))
        return entries_to_events(outcome_entries)

    def labelled(self) -> DataFrame:
        self.progress.require("labels")
        return read_csv(
            self.spark,
            self.path("labelled"),
            {**self._feature_columns, "outcome": "int"},
        )

    def write_model_matrix(self) -> dict[str, int]:
        """Impute, encode, standardize and split; return `train_count`, `test_count` and `feature_count`."""
        # Materialize first: the steps below scan the data several times, and columnar scans are cheaper than CSV.
        df = split_randomly(
            materialize(self.labelled()),
            self.settings.train_fraction,
            self.settings.seed,
        )
        fit_df = (
            df.filter("split = 'train'") if self.settings.fit_encoding_on_train else df
        )
        encoding = self.settings.features.fit_encoding(fit_df)

        def write_split(split: str) -> int:
            split_df = df.filter(col("split") == split)
            write_csv(
                encoding.apply(split_df, ["subject_id", "outcome"]), self.path(split)
            )
            return split_df.count()

        with self.progress.running("matrix"):
            encoding.save(self.spark, self.path("encoding.json"))
            train_count, test_count = run_in_parallel(self.spark, write_split, SPLITS)
        sizes = {
            "train_count": train_count,
            "test_count": test_count,
            "feature_count": len(encoding.feature_names),
        }
        log.info(
            "Train: %(train_count)d rows, test: %(test_count)d rows, %(feature_count)d features",
            sizes,
        )
        return sizes

    def encoding(self) -> Encoding:
        self.progress.require("matrix")
        return Encoding.load(self.spark, self.path("encoding.json"))

    def model_matrix(self) -> tuple[DataFrame, list[str]]:
        """Return the stored train and test rows with a `split` column, and the feature names."""
        names = self.encoding().feature_names
        columns = {
            "subject_id": "bigint",
            "outcome": "int",
            **dict.fromkeys(names, "double"),
        }
        dfs = [
            read_csv(self.spark, self.path(split), columns).withColumn(
                "split", lit(split)
            )
            for split in SPLITS
        ]
        return union_all(dfs), names

    def train_models(self) -> dict[str, StoredModel]:
        """Fit, evaluate and save the models. No models are produced if the stored training set is missing a class."""
        matrix = models.assemble_features(*self.model_matrix())
        encoding = self.encoding()
        seed = self.settings.seed
        estimators = self.settings.estimators()
        if self.settings.tune:
            candidates = model_search.tuning_candidates()
            estimators["tuned"] = candidates[
                next(iter(model_search.cross_validate(candidates, matrix, seed=seed)))
            ]
        fitted = {
            name: StoredModel(
                models.RiskModel(encoding, model), models.get_model_params(model), auc
            )
            for name, (model, auc) in models.fit_and_evaluate(
                estimators, matrix, seed
            ).items()
        }
        with self.progress.running("models"):
            self.model_store.replace(fitted)
        return fitted

    def saved_models(self) -> dict[str, StoredModel]:
        self.progress.require("models")
        return self.model_store.load()

    def compare_models(self) -> DataFrame:
        """Train and save each `model`, and report its rounded `auc` on the stored test set."""
        aucs = dict.fromkeys(self.settings.models) | {
            name: m.test_auc for name, m in self.train_models().items()
        }
        rounded = [
            (name, None if auc is None else round(auc, AUC_DECIMAL_PLACES))
            for name, auc in aucs.items()
        ]
        auc_df = create_small_dataframe(self.spark, rounded, "model string, auc double")
        write_report("Test AUC", auc_df, self.settings.output)
        return auc_df

    def run_data_stages(self) -> None:
        """Run the cohorts, features and labels stages."""
        self.store_cohorts()
        self.write_features()
        self.write_labels()

    def run_stage(self, stage: str) -> None:
        """Run a single stage from `STAGES`, using the persisted output of the previous stage."""
        steps = {
            "cohorts": self.report_cohorts,
            "features": self.write_features,
            "labels": self.write_labels,
            "matrix": self.write_model_matrix,
            "models": self.compare_models,
        }
        self.source.check(self.settings.features.tables)
        steps[stage]()

    def run(self) -> DataFrame:
        """Run all stages and return one row per model, with its test AUC and the cohort, split and feature counts."""
        self.source.check(self.settings.features.tables)
        write_report(
            "Tables of the source", self.source.inventory(), self.settings.output
        )
        counts = self.report_cohorts()
        self.write_features()
        write_report(
            "Feature profile", profile_columns(self.features()), self.settings.output
        )
        self.write_labels()
        sizes = {
            "target_count": counts[self.settings.target.id],
            "outcome_count": counts[self.settings.outcome.id],
        }
        sizes |= self.write_model_matrix()
        return _with_count_columns(self.compare_models(), sizes)


def _with_count_columns(df: DataFrame, counts: Mapping[str, int]) -> DataFrame:
    return df.withColumns(
        {name: lit(count).cast("bigint") for name, count in counts.items()}
    )


def open_study(
    spark: SparkSession, source: str, output: str | None = None, **settings
) -> Study:
    """Create a study from `StudySettings` keyword arguments. `output` defaults to a new shared folder.

    `target_id` and `outcome_id` select any two of the source's buildable definitions. The jobs below forward their
    extra keyword arguments to this function.
    """
    for role in ("target", "outcome"):
        if f"{role}_id" in settings:
            settings[role] = CohortSettings(settings.pop(f"{role}_id"))
    return Study(
        spark,
        StudySettings(source, output or new_folder_path(spark, "study"), **settings),
    )


def run_study(spark: SparkSession, settings_path: str) -> DataFrame:
    """Run a study end to end from a settings file."""
    return Study(spark, StudySettings.load(spark, settings_path)).run()


def start_study(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the study in the output folder's `study.toml`, creating the file with default settings if it is missing.

    Raises `SettingsError` if the settings file refers to a different source.
    """
    settings_path = f"{output or new_folder_path(spark, 'study')}/study.toml"
    clinical = ClinicalSource(spark, source)
    if not exists(spark, settings_path):
        clinical.check()
        write_bytes(
            spark,
            settings_path,
            render_default_settings(clinical.full_location).encode(),
        )
    settings = StudySettings.load(spark, settings_path)
    if ClinicalSource(spark, settings.source).full_location != clinical.full_location:
        raise SettingsError(
            f"{settings_path} is a study of {settings.source}, not of {source}"
        )
    return Study(spark, settings).run()


def study_cohorts(
    spark: SparkSession, source: str, output: str | None = None, **settings
) -> DataFrame:
    """Build and store the target and outcome cohorts, and return the stored rows."""
    study = open_study(spark, source, output, **settings)
    study.store_cohorts()
    return study.cohort_table.read(study.cohort_ids)


def feature_matrix(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    reference_year: int = REFERENCE_YEAR,
    **settings,
) -> DataFrame:
    """Run the study through the features stage and return one row per target patient, from their lookback window."""
    features = FeatureSet(lookback_days=lookback_days, reference_year=reference_year)
    study = open_study(spark, source, output, features=features, **settings)
    study.store_cohorts()
    study.write_features()
    return study.features()


def feature_profile(
    spark: SparkSession, source: str, output: str | None = None, **settings
) -> DataFrame:
    """Profile every column of the feature CSV to catch extraction errors before modelling."""
    return profile_columns(feature_matrix(spark, source, output, **settings))


def outcome_label(
    spark: SparkSession, source: str, output: str | None = None, **settings
) -> DataFrame:
    """Run the study through the labels stage and return the features, labelled by whether the outcome ever occurs."""
    study = open_study(spark, source, output, **settings)
    study.run_data_stages()
    return study.labelled()


def model_matrix(
    spark: SparkSession, source: str, output: str | None = None, **settings
) -> DataFrame:
    """Run the study through the matrix stage and return the train and test sets, one row per subject and feature."""
    study = open_study(spark, source, output, **settings)
    study.run_data_stages()
    study.write_model_matrix()
    return models.unpivot_features(*study.model_matrix())


def study_model_store(
    spark: SparkSession, source: str, output: str | None = None, **settings
) -> DataFrame:
    """Save the study's models and the best tuned model, then reload them and score every patient's raw features.

    `fitted_probability` is the in-memory model's prediction, and `probability` is the reloaded model's.
    """
    study = open_study(spark, source, output, **{"tune": True, **settings})
    study.run_data_stages()
    study.write_model_matrix()
    fitted = study.train_models()
    if not fitted:
        raise SingleClassError(
            "The training subjects lack a class: both outcomes 0 and 1 must occur"
        )
    matrix = materialize(models.assemble_features(*study.model_matrix()))
    features = materialize(study.features())
    fitted_scores = [
        models.score(m.model.classifier, matrix).withColumn("model", lit(name))
        for name, m in fitted.items()
    ]
    loaded_scores = [
        model.score(features, ["subject_id"]).withColumns(
            {"model": lit(name), "test_auc": lit(auc).cast("double")}
        )
        for name, (model, _, auc) in study.saved_models().items()
    ]
    fitted_scores = models.union_model_scores(fitted_scores)
    loaded_scores = models.union_model_scores(loaded_scores)
    return fitted_scores.withColumnRenamed("probability", "fitted_probability").join(
        loaded_scores, ["model", "subject_id"]
    )


def model_comparison(
    spark: SparkSession, source: str, output: str | None = None, **settings
) -> DataFrame:
    """Train the configured `models` on the training set and compare their AUC on the test set."""
    study = open_study(spark, source, output, **settings)
    study.run_data_stages()
    sizes = study.write_model_matrix()
    matrix, _ = study.model_matrix()
    sizes["test_positives"] = matrix.filter("split = 'test' AND outcome = 1").count()
    return _with_count_columns(study.compare_models(), sizes).drop("feature_count")


def time_at_risk_study(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    age_at_index: bool = True,
    time_at_risk: tuple[int, int] = TIME_AT_RISK,
    model: str = "random_forest",
    **settings,
) -> DataFrame:
    """Predict each patient's risk, avoiding leakage by using age at the index date and only outcomes after it."""
    settings |= {
        "features": FeatureSet(age_at_index=age_at_index),
        "time_at_risk": time_at_risk,
        "models": {model: {}},
    }
    study = open_study(spark, source, output, **settings)
    estimator = study.settings.estimators()[model]
    study.run_data_stages()
    study.write_model_matrix()
    matrix = models.assemble_features(*study.model_matrix())
    risk_scores = materialize(
        models.fit_and_score(estimator, matrix, study.settings.seed)
    )
    test_scores = risk_scores.filter("split = 'test'").withColumnRenamed(
        "probability", "score"
    )
    write_report("Test AUC", roc_auc(test_scores, "split"), study.settings.output)
    ages = study.labelled().select(
        "subject_id", col("age").alias("age_at_index" if age_at_index else "age")
    )
    return ages.join(risk_scores, "subject_id")
