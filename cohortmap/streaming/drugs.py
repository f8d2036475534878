"""Incrementally update drug features and drug eras from a stream of prescriptions.

Both jobs merge each micro-batch with the stored rows for its keys. Those rows are read as of the previous batch,
so a replayed batch is not double-counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cohortmap.operators.eras import to_intervals, collapse_eras
from cohortmap.operators.features import (
    DRUG_BLOCK,
    LOOKBACK_DAYS,
    concept_totals,
    aggregate_concept_totals,
    get_window_events,
)
from cohortmap.operators.windows import ENTRY_KEY
from cohortmap.sources.clinical import DRUGS, ClinicalSource
from cohortmap.sources.upsert_table import UpsertTable
from cohortmap.sources.workspace import materialize
from cohortmap.streaming.arrivals import each_batch
from cohortmap.streaming.ingest import EventStore

ERA_KEY = ("person_id", DRUGS.concept_column)
ERA_PAD_DAYS = 30


def _union_with_stored_rows(
    incoming_df: DataFrame, table: UpsertTable, batch_id: int
) -> DataFrame:
    """Union the incoming rows with the rows stored for the same keys before this batch."""
    if not table.is_started(before=batch_id):
        return incoming_df
    # Materialize for accurate size statistics, so a small batch is broadcast and the stored table is not shuffled.
    incoming_df = materialize(incoming_df)
    return incoming_df.unionByName(table.read(before=batch_id, keys=incoming_df))


def maintain_drug_features(
    exposures_df: DataFrame,
    entries_df: DataFrame,
    source: ClinicalSource,
    table: UpsertTable,
    checkpoint: str,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataStreamWriter:
    """Maintain drug features for a static set of cohort entries in a table keyed by `ENTRY_KEY`.

    Distinct ancestor counts are not additive across batches, so each entry's totals per drug concept are stored
    in the checkpoint folder and the features are derived from them.
    """
    blocks = [DRUG_BLOCK]
    totals_table = UpsertTable(source.spark, f"{checkpoint}/concept_totals", ENTRY_KEY)

    def upsert_features(batch_df: DataFrame, batch_id: int) -> None:
        events_df = get_window_events(
            entries_df, source.replacing({DRUGS.name: batch_df}), blocks, lookback_days
        )
        merged_df = concept_totals(
            _union_with_stored_rows(
                concept_totals(events_df, blocks), totals_table, batch_id
            ),
            blocks,
        )
        table.upsert(
            aggregate_concept_totals(
                totals_table.upsert(merged_df, batch_id), source, blocks
            ),
            batch_id,
        )

    return each_batch(exposures_df, upsert_features, checkpoint)


def maintain_drug_eras(
    exposures_df: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    pad_days: int = ERA_PAD_DAYS,
) -> DataStreamWriter:
    """Maintain drug eras per patient and drug in a table keyed by `ERA_KEY`.

    An event store in the checkpoint folder deduplicates exposures across batches. New exposures are collapsed with
    the stored eras for their keys, and the result replaces all eras for those keys, so no stale eras remain.
    """
    spark = exposures_df.sparkSession
    exposure_store = EventStore(spark, f"{checkpoint}/exposures", DRUGS)

    def upsert_eras(batch_df: DataFrame, batch_id: int) -> None:
        new_df = ClinicalSource.of(
            spark, {DRUGS.name: exposure_store.keep_new(batch_df, batch_id)}
        ).events(DRUGS, with_end=True)
        intervals_df = to_intervals(
            new_df.withColumnRenamed("concept_id", DRUGS.concept_column), ERA_KEY
        )
        table.upsert(
            collapse_eras(
                _union_with_stored_rows(intervals_df, table, batch_id),
                ERA_KEY,
                pad_days,
            ),
            batch_id,
        )

    return each_batch(exposures_df, upsert_eras, checkpoint)
