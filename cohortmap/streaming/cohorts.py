"""Incrementally update cohorts and outcome labels from a stream of diagnoses.

The streaming state holds each person's distinct dates with a matching diagnosis. Downstream steps need nothing
else, state per person is bounded by the number of calendar days, and a high-volume patient's rows are pre-aggregated
before the shuffle. The regular batch operators then run on those dates for every person in the micro-batch, and the
result is upserted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, inline, struct
from pyspark.sql.streaming import DataStreamWriter

from cohortmap.errors import DefinitionError
from cohortmap.operators.cohorts import CohortBuilder
from cohortmap.operators.labels import TIME_AT_RISK, label_first_events
from cohortmap.sources.clinical import CONDITIONS, ClinicalSource
from cohortmap.sources.cohort_table import COHORT_ID
from cohortmap.sources.upsert_table import UpsertTable
from cohortmap.sources.workspace import materialize
from cohortmap.streaming.arrivals import each_batch


def create_diagnosis_cohort_builder(
    source: ClinicalSource, cohort_ids: Sequence[int]
) -> CohortBuilder:
    """Create a builder that is reusable across micro-batches, for cohorts whose entry events are all diagnoses."""
    builder = CohortBuilder.of(source, cohort_ids)
    for cohort_id, definition in builder.accepted.items():
        if any(
            criterion.kind != CONDITIONS.criterion_kind
            for criterion in definition.criteria
        ):
            raise DefinitionError(
                f"Cohort {cohort_id} has entry events other than diagnoses"
            )
    return builder.for_many_deliveries()


def _aggregate_event_days_by_person(
    builder: CohortBuilder, diagnoses: DataFrame
) -> DataFrame:
    """In update mode, emit all matching event dates seen so far for each person with a match in the micro-batch."""
    return (
        builder.matching_events(builder.source.replacing({CONDITIONS.name: diagnoses}))
        .groupBy("person_id")
        .agg(collect_set(struct(COHORT_ID, "event_date")).alias("days"))
        .select("person_id", inline("days"))
    )


def maintain_cohorts(
    diagnoses: DataFrame,
    source: ClinicalSource,
    cohort_ids: Sequence[int],
    table: UpsertTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Maintain cohorts in a table keyed by `COHORT_KEY`. A late diagnosis may add, shift or merge a subject's entries."""
    builder = create_diagnosis_cohort_builder(source, cohort_ids)

    def upsert_cohorts(event_days_df: DataFrame, batch_id: int) -> None:
        table.upsert(builder.cohorts(materialize(event_days_df)), batch_id)

    return each_batch(
        _aggregate_event_days_by_person(builder, diagnoses),
        upsert_cohorts,
        checkpoint,
        "update",
    )


def maintain_outcome_labels(
    diagnoses: DataFrame,
    source: ClinicalSource,
    target_id: int,
    outcome_id: int,
    table: UpsertTable,
    checkpoint: str,
    time_at_risk: tuple[int, int] = TIME_AT_RISK,
) -> DataStreamWriter:
    """Maintain time-at-risk labels in a table keyed by `subject_id`.

    An outcome may arrive before its target diagnosis, and a late target diagnosis may flip a label in either direction.
    """
    builder = create_diagnosis_cohort_builder(source, [target_id, outcome_id])
    builder.require_first_event([target_id])

    def upsert_labels(event_days_df: DataFrame, batch_id: int) -> None:
        labels_df = label_first_events(
            builder.observed_days(materialize(event_days_df)),
            target_id,
            outcome_id,
            time_at_risk,
        )
        table.upsert(labels_df.drop("cohort_end_date", "first_outcome_day"), batch_id)

    return each_batch(
        _aggregate_event_days_by_person(builder, diagnoses),
        upsert_labels,
        checkpoint,
        "update",
    )
