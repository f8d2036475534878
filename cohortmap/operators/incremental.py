"""Incrementally update stored cohorts from a batch of new and late-arriving events, and find the affected entries.

A batch is a `ClinicalSource` whose event tables contain only the incoming rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cohortmap.operators.cohorts import CohortBuilder
from cohortmap.operators.windows import ENTRY_KEY, join_events_in_window
from cohortmap.sources.clinical import ClinicalSource, EventTable
from cohortmap.sources.cohort_table import COHORT_COLUMNS, COHORT_ID
from cohortmap.sources.upsert_table import UpsertTable
from cohortmap.sources.workspace import materialize


def with_previous_start(entries: DataFrame, previous_entries: DataFrame) -> DataFrame:
    """Add each entry's `previous_start_date` and its upsert `action`: inserted, updated or unchanged."""
    join_keys = [COHORT_ID, "subject_id"]
    previous_start = col("previous_start_date")
    action = (
        when(previous_start.isNull(), "inserted")
        .when(col("cohort_start_date") < previous_start, "updated")
        .otherwise("unchanged")
    )
    previous_starts = previous_entries.select(
        *join_keys, col("cohort_start_date").alias("previous_start_date")
    )
    return entries.join(previous_starts, join_keys, "left").withColumn("action", action)


def upsert_cohort_entries(
    table: UpsertTable, builder: CohortBuilder, batch: ClinicalSource
) -> None:
    """Insert new subjects into first-event cohorts, and update index dates that a late-arriving event predates.

    A stored entry already reflects its subject's previously loaded events, so these are not reread, and only changed
    entries are written. The upsert is idempotent: reprocessing the same batch writes nothing.
    """
    builder.require_first_event(builder.ids)
    entries = materialize(builder.cohorts(builder.matching_events(batch)))
    if table.is_started():
        entries_with_action = with_previous_start(entries, table.read(keys=entries))
        entries = materialize(
            entries_with_action.filter("action != 'unchanged'").select(*COHORT_COLUMNS)
        )
    if not entries.isEmpty():
        table.upsert(entries)


def find_affected_entries(
    entries: DataFrame,
    batch: ClinicalSource,
    tables: Sequence[EventTable],
    lookback_days: int,
) -> DataFrame:
    """Return the keys of entries whose lookback window contains an event from the batch.

    This includes every inserted or updated entry, since its triggering event falls on its index date.
    """
    window_events = join_events_in_window(
        entries.select(*ENTRY_KEY), batch.all_events(tables), -lookback_days, 0
    )
    return materialize(window_events.select(*ENTRY_KEY).distinct())
