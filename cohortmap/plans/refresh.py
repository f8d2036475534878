"""Incrementally update stored cohorts and features as event rows are loaded, without a full rebuild.

`loaded_at` is the time an event row was first ingested. Run the initial build once, then merge after each load.
Merges are idempotent, so their load time ranges may overlap.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortmap.errors import IncompleteOutputError
from cohortmap.operators.cohorts import CohortBuilder
from cohortmap.operators.features import FeatureSet
from cohortmap.operators.incremental import (
    upsert_cohort_entries,
    find_affected_entries,
    with_previous_start,
)
from cohortmap.plans.population import OUTCOME_ID, TARGET_ID
from cohortmap.sources.clinical import ClinicalSource
from cohortmap.sources.cohort_table import COHORT_KEY
from cohortmap.sources.event_history import EventHistory
from cohortmap.sources.sorted_tables import build_key_prefilter
from cohortmap.sources.upsert_table import UpsertTable
from cohortmap.sources.workspace import materialize, new_folder_path


class IncrementalCohorts:
    """Maintains first-event cohorts in the `current_cohorts` table of an output folder."""

    def __init__(
        self, spark: SparkSession, source: str, output: str, cohort_ids: Sequence[int]
    ):
        self.builder = CohortBuilder.of(
            ClinicalSource(spark, source), cohort_ids
        ).for_many_deliveries()
        self.table = UpsertTable(spark, f"{output}/current_cohorts", COHORT_KEY)

    def build(self, loaded_before: datetime) -> None:
        snapshot = self.builder.source.loaded_before(loaded_before, self.builder.tables)
        self.table.rewrite(
            materialize(self.builder.cohorts(self.builder.matching_events(snapshot)))
        )

    def merge(self, loaded_from: datetime) -> None:
        if not self.table.is_started():
            raise IncompleteOutputError(
                f"The cohorts have not been built in {self.table.path}"
            )
        upsert_cohort_entries(
            self.table,
            self.builder,
            self.builder.source.loaded_from(loaded_from, self.builder.tables),
        )


class MaintainedFeatures:
    """Maintains a target cohort, plus its feature matrix in the `current_features` table of an output folder.

    The event columns that the features need are stored by person in `events`, so a merge can read the history of
    the affected patients without a full scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        target_id: int,
        feature_set: FeatureSet = FeatureSet(),
    ):
        self.cohorts = IncrementalCohorts(spark, source, output, [target_id])
        self.table = UpsertTable(spark, f"{output}/current_features", ["subject_id"])
        self.history = EventHistory(spark, f"{output}/events", feature_set.tables)
        self._feature_set = feature_set
        self._source = self.cohorts.builder.source
        self._event_tables = list(
            dict.fromkeys([*self.cohorts.builder.tables, *feature_set.tables])
        )

    def _matrix(self, entries: DataFrame, source: ClinicalSource) -> DataFrame:
        return self._feature_set.matrix(entries, source).drop("cohort_start_date")

    def build(self, loaded_before: datetime) -> None:
        self.cohorts.build(loaded_before)
        snapshot = self._source.loaded_before(loaded_before, self._event_tables)
        self.history.rewrite(snapshot, self._feature_set.tables)
        self.table.rewrite(
            materialize(self._matrix(self.cohorts.table.read(), snapshot))
        )

    def merge(self, loaded_from: datetime) -> None:
        """Recompute features only for subjects with a newly loaded event in their lookback window.

        If a subject's window shifts and has no qualifying events, their row is deleted, matching a full rebuild.
        """
        self.cohorts.merge(loaded_from)
        batch = self._source.loaded_from(loaded_from, self._event_tables)
        self.history.add(batch, self._feature_set.tables)
        batch_subjects = batch.all_events(self._event_tables).selectExpr(
            "person_id AS subject_id"
        )
        entries = materialize(
            self.cohorts.table.read(
                where=build_key_prefilter(batch_subjects, "subject_id")
            )
        )
        affected_entries = find_affected_entries(
            entries, batch, self._event_tables, self._feature_set.lookback_days
        )
        self.table.upsert(
            self._matrix(
                affected_entries, self.history.around(affected_entries, self._source)
            ),
            keys=affected_entries,
        )


def cohort_incremental_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: datetime = datetime(2024, 1, 1, tzinfo=UTC),
    cohort_ids: Sequence[int] = (TARGET_ID, OUTCOME_ID),
    attempts: int = 2,
) -> DataFrame:
    """Build cohorts as of the `cutoff` load time, merge all diagnoses loaded since, and show how each entry changed.

    The merge runs `attempts` times to simulate scheduler retries; only the first attempt writes data.
    """
    cohorts = IncrementalCohorts(
        spark, source, output or new_folder_path(spark, "refresh"), cohort_ids
    )
    cohorts.build(cutoff)
    initial_entries = cohorts.table.read()
    for _ in range(attempts):
        cohorts.merge(cutoff)
    return with_previous_start(cohorts.table.read(), initial_entries)


def feature_incremental_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: datetime = datetime(2024, 10, 1, tzinfo=UTC),
    target_id: int = TARGET_ID,
) -> DataFrame:
    """Build features as of the `cutoff` load time and merge all events loaded since; `is_new` flags added subjects."""
    features = MaintainedFeatures(
        spark, source, output or new_folder_path(spark, "refresh"), target_id
    )
    features.build(cutoff)
    existing_subjects = features.table.read().select(
        "subject_id", lit(False).alias("is_new")
    )
    features.merge(cutoff)
    return (
        features.table.read()
        .join(existing_subjects, "subject_id", "left")
        .fillna(True, "is_new")
    )
