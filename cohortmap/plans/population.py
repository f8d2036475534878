"""Build the study population that the analysis jobs take as input."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortmap.operators.features import FeatureSet
from cohortmap.operators.labels import label_at_any_time
from cohortmap.operators.rule_cohorts import CohortLibrary
from cohortmap.operators.splitting import split_by_condition
from cohortmap.sources.clinical import ClinicalSource
from cohortmap.sources.cohort_table import COHORT_ID
from cohortmap.sources.workspace import materialize

# Default cohort definition ids. Jobs accept the id of any buildable definition in the source.
TARGET_ID = 1
OUTCOME_ID = 2
EXPOSURE_ID = 3

# Cutoff for temporal splits: patients who enter on or after this date are new, and earlier ones form the training set.
NEW_PATIENTS_FROM = date(2024, 1, 1)


class StudyPopulation:
    """A target cohort and the cohorts it is compared with, built lazily in a single pass."""

    def __init__(
        self, spark: SparkSession, source: str, target_id: int, *other_ids: int
    ):
        self.source = ClinicalSource(spark, source)
        self.library = CohortLibrary.of(self.source, {target_id, *other_ids})
        self.target_id = target_id

    @cached_property
    def _entries(self) -> DataFrame:
        return materialize(self.library.cohorts())

    def cohort(self, cohort_id: int) -> DataFrame:
        return self._entries.filter(col(COHORT_ID) == cohort_id).drop(COHORT_ID)

    @property
    def target(self) -> DataFrame:
        """One entry per target subject, using the earliest if the definition allows re-entry."""
        return self.library.index_entries(self.target_id, self.cohort(self.target_id))

    def features(self, feature_set: FeatureSet = FeatureSet()) -> DataFrame:
        return feature_set.matrix(self.target, self.source)

    def labelled(
        self, outcome_id: int, feature_set: FeatureSet = FeatureSet()
    ) -> DataFrame:
        """Return the features with the index date and an any-time outcome label, materialized for reuse."""
        return materialize(
            label_at_any_time(self.features(feature_set), self.cohort(outcome_id))
        )


def build_labelled_features(
    spark: SparkSession, source: str, target_id: int, outcome_id: int
) -> DataFrame:
    return StudyPopulation(spark, source, target_id, outcome_id).labelled(outcome_id)


def split_by_index_date(df: DataFrame, new_from: date) -> DataFrame:
    return split_by_condition(df, col("cohort_start_date") < new_from)
