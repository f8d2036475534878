"""Lazy hot-key loaders for a clinical source, called by `lookup_join` when a join requires a shuffle."""

from collections.abc import Callable, Sequence

from cohortmap.operators.joins import sample_hot_keys
from cohortmap.sources.clinical import ClinicalSource, EventTable


def make_hot_person_loader(
    source: ClinicalSource, tables: Sequence[EventTable]
) -> Callable[[], dict]:
    return lambda: sample_hot_keys(
        (source.open(table.name), table.person_column) for table in tables
    )


def make_hot_concept_loader(
    source: ClinicalSource, table: EventTable
) -> Callable[[], dict] | None:
    """Return a loader that samples hot concepts from the stored table, or None if the table does not exist.

    The stored table also serves as a proxy for the key distribution of its incremental batches and streams.
    """
    if table.name not in source.names():
        return None
    return lambda: sample_hot_keys([(source.open(table.name), table.concept_column)])
