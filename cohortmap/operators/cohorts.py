"""Build cohorts from simple definitions: entry criteria, observation window, event limits and era collapse.

Definitions are joined to the events as data, so each event table is scanned once regardless of their number.
"""

import copy
import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when, zeroifnull

from cohortmap.errors import DefinitionError
from cohortmap.frames import collect_bounded, create_small_dataframe, union_all
from cohortmap.functions.numbers import lookup_value
from cohortmap.operators.concepts import expand_concept_sets
from cohortmap.operators.eras import collapse_eras
from cohortmap.operators.joins import lookup_join, repartition_by_key
from cohortmap.operators.limits import select_entry_date
from cohortmap.operators.observation import (
    remove_nested_periods,
    join_observation_period,
)
from cohortmap.operators.skew import make_hot_person_loader, make_hot_concept_loader
from cohortmap.sources.clinical import (
    CONDITIONS,
    EVENT_TABLES,
    ClinicalSource,
    EventTable,
)
from cohortmap.sources.cohort_table import COHORT_COLUMNS, COHORT_ID
from cohortmap.sources.definitions import check_definitions, concept_set_items
from cohortmap.sources.workspace import materialize

log = logging.getLogger(__name__)

MAX_DEFINITIONS = 100_000


class CheckedDefinition(NamedTuple):
    """A cohort definition and its validation status, as returned by `check_definitions`."""

    id: int
    name: str
    status: str
    message: str | None
    criteria: list[Row] | None
    prior_days: int | None
    post_days: int | None
    era_pad: int | None
    event_limit: str

    def __str__(self) -> str:
        return f"Cohort {self.id} ({self.name}) is {self.status}: {self.message}"


def require_buildable(
    cohort_ids: Iterable[int],
    buildable_ids: Collection[int],
    rejected: Mapping[int, CheckedDefinition],
) -> None:
    """Raise `DefinitionError` for the first of `cohort_ids` whose definition is missing or cannot be built."""
    for cohort_id in cohort_ids:
        if cohort_id not in buildable_ids:
            raise DefinitionError(
                str(rejected.get(cohort_id, f"Cohort {cohort_id} has no definition"))
            )


def log_rejected_definitions(rejected: Mapping[int, CheckedDefinition]) -> None:
    for cohort_id in sorted(rejected):
        log.warning("%s", str(rejected[cohort_id]))


class CohortBuilder:
    """Build cohorts from a clinical source for the simple definitions in a definitions table.

    The stages are `matching_events`, `observed_days` and `cohorts`. By default they read the builder's source.
    The first stage also accepts a `batch_source`: the same source with different event rows, such as an
    incremental load or a stream. The later stages accept any precomputed `matched_events`.
    """

    def __init__(self, source: ClinicalSource, definitions: DataFrame | None = None):
        self.source = source
        all_definitions = source.definitions() if definitions is None else definitions
        rows = collect_bounded(
            check_definitions(all_definitions), MAX_DEFINITIONS, "cohort definitions"
        )
        checked_by_id = {row[COHORT_ID]: CheckedDefinition(*row) for row in rows}
        if len(checked_by_id) < len(rows):
            raise DefinitionError("Two cohort definitions have the same id")
        self.accepted = {
            key: definition
            for key, definition in checked_by_id.items()
            if definition.status == "ok"
        }
        self.rejected = {
            key: definition
            for key, definition in checked_by_id.items()
            if definition.status != "ok"
        }
        self.ids = sorted(self.accepted)
        self.definitions = all_definitions.filter(col(COHORT_ID).isin(self.ids))
        source.open_ahead(
            [
                "concept_ancestor",
                "observation_period",
                *(table.name for table in self.tables),
            ]
        )

    @classmethod
    def of(cls, source: ClinicalSource, cohort_ids: Collection[int]) -> Self:
        """Create a builder for exactly `cohort_ids`, raising `DefinitionError` if any cannot be built."""
        builder = cls(source, source.definitions_of(cohort_ids))
        require_buildable(cohort_ids, builder.ids, builder.rejected)
        return builder

    def require_first_event(self, cohort_ids: Iterable[int]) -> None:
        """Raise unless these cohorts keep each person's first event, which new rows can only move earlier."""
        for cohort_id in cohort_ids:
            if self.accepted[cohort_id].event_limit != "First":
                raise DefinitionError(
                    f"Cohort {cohort_id} does not keep first events; rebuild it instead"
                )

    def enters_once(self, cohort_id: int) -> bool:
        """Return whether the cohort is accepted and its event limit allows only one entry per subject."""
        return (
            cohort_id in self.accepted and self.accepted[cohort_id].event_limit != "All"
        )

    @property
    def tables(self) -> list[EventTable]:
        """The event tables used by entry criteria. Falls back to `CONDITIONS` so results always have a schema."""
        kinds = {
            criterion.kind
            for definition in self.accepted.values()
            for criterion in definition.criteria
        }
        return [table for table in EVENT_TABLES if table.criterion_kind in kinds] or [
            CONDITIONS
        ]

    def _setting(self, name: str) -> Column:
        """Look up a setting by each row's cohort id, or return a literal if all definitions share one value."""
        values_by_id = {
            cohort_id: getattr(definition, name)
            for cohort_id, definition in self.accepted.items()
        }
        distinct_values = set(values_by_id.values())
        return (
            lit(*distinct_values)
            if len(distinct_values) == 1
            else lookup_value(col(COHORT_ID), values_by_id)
        )

    @cached_property
    def concepts(self) -> DataFrame:
        """The entry criteria concepts, with one row per definition, `event_table` and `concept_id`."""
        return self._resolve_concepts()

    def _resolve_concepts(self) -> DataFrame:
        table_names = {table.criterion_kind: table.name for table in EVENT_TABLES}
        refs = [
            (definition.id, criterion.concept_set_id, table_names[criterion.kind])
            for definition in self.accepted.values()
            for criterion in definition.criteria
        ]
        return materialize(
            resolve_used_concepts(self.definitions, self.source, refs)
            .drop("concept_set_id")
            .distinct()
        )

    @cached_property
    def periods(self) -> DataFrame:
        return remove_nested_periods(self.source.observation_periods())

    def for_many_deliveries(self) -> Self:
        """Materialize concepts and observation periods up front, for reuse across incremental or streaming batches."""
        self.concepts = self._resolve_concepts()
        self.periods = materialize(self.periods)
        return self

    def only(self, cohort_id: int) -> Self:
        """Return a copy of this builder restricted to one cohort, reusing the resolved concepts."""
        builder = copy.copy(self)
        builder.ids, builder.accepted = [cohort_id], {
            cohort_id: self.accepted[cohort_id]
        }
        builder.definitions = self.definitions.filter(col(COHORT_ID) == cohort_id)
        builder.concepts = self.concepts.filter(col(COHORT_ID) == cohort_id)
        return builder

    def events_of(self, cohort_id: int, table: EventTable) -> DataFrame:
        """Return the events in `table` that match one definition's concepts, ignoring observation periods."""
        concepts = self.concepts.filter(col(COHORT_ID) == cohort_id).select(
            "concept_id"
        )
        hot_concept_loader = make_hot_concept_loader(self.source, table)
        return lookup_join(
            self.source.events(table),
            concepts,
            "concept_id",
            "left_semi",
            hot=hot_concept_loader,
        )

    def matching_events(self, batch_source: ClinicalSource | None = None) -> DataFrame:
        """Return each event row, including duplicates, once per definition whose entry criteria it matches."""
        source = batch_source or self.source
        return union_all(
            join_concepts(source.events(table), table, self.concepts, self.source)
            for table in self.tables
        )

    def observed(self, matched_events: DataFrame, reduced: bool = False) -> DataFrame:
        """Filter to events that satisfy their definition's observation window, and add `exit_date`."""
        window = self._setting("prior_days"), self._setting("post_days")
        hot_loader = (
            None if reduced else make_hot_person_loader(self.source, self.tables)
        )
        return join_observation_period(
            matched_events,
            self.periods,
            *window,
            reduced=reduced,
            busy_persons=hot_loader,
        )

    def observed_days(self, matched_events: DataFrame | None = None) -> DataFrame:
        """Return the distinct observed event dates per person and definition, partitioned by person.

        Rows are deduplicated before the shuffle, so even a hot person key fits in one task. The observation period
        join and all later per-person steps reuse this partitioning. The partition count scales with the size of
        the source's event tables.
        """
        source_dfs = (
            [self.source.open(table.name) for table in self.tables]
            if matched_events is None
            else []
        )
        matched_events = (
            self.matching_events() if matched_events is None else matched_events
        )
        event_days = matched_events.select(
            "person_id", COHORT_ID, "event_date"
        ).distinct()
        return self.observed(
            repartition_by_key(event_days, "person_id", source_dfs), reduced=True
        )

    def cohorts(self, matched_events: DataFrame | None = None) -> DataFrame:
        """Return the entries of all cohorts, using the cohort table schema."""
        limit = self._setting("event_limit")
        pad_days = self._setting("era_pad")
        # Events with the same exit date overlap and will merge into one entry, so only the earliest is needed.
        will_merge = (pad_days >= 0) & (self._setting("post_days") >= 0)
        dedup_key = when(
            limit == "All",
            when(will_merge, col("exit_date")).otherwise(col("event_date")),
        )
        keys = ["person_id", COHORT_ID, dedup_key.alias("slot")]
        entries = events_to_entries(
            select_entry_date(
                self.observed_days(matched_events), keys, latest=limit == "Last"
            )
        )
        if not all(map(self.enters_once, self.ids)):
            entries = collapse_entries(entries, [COHORT_ID], pad_days)
        return entries.select(*COHORT_COLUMNS)


def resolve_used_concepts(
    definitions: DataFrame, source: ClinicalSource, refs: Sequence[tuple[int, int, str]]
) -> DataFrame:
    """Expand each concept set reference (definition id, `concept_set_id`, `event_table`) to one row per concept."""
    refs_df = create_small_dataframe(
        source.spark,
        refs,
        f"{COHORT_ID} bigint, concept_set_id bigint, event_table string",
    )
    members = expand_concept_sets(concept_set_items(definitions), source.hierarchy())
    return members.join(refs_df, [COHORT_ID, "concept_set_id"]).drop("is_listed")


def join_concepts(
    events: DataFrame,
    table: EventTable,
    concepts: DataFrame,
    source: ClinicalSource,
    how: str = "inner",
) -> DataFrame:
    """Join a table's events on `concept_id` to the `concepts` rows for that event table."""
    table_concepts = concepts.filter(f"event_table = '{table.name}'").drop(
        "event_table"
    )
    return lookup_join(
        events,
        table_concepts,
        "concept_id",
        how,
        hot=make_hot_concept_loader(source, table),
    )


def events_to_entries(events: DataFrame) -> DataFrame:
    """Convert observed events to cohort entries that run from the event date to the exit date."""
    return events.withColumnsRenamed(
        {
            "person_id": "subject_id",
            "event_date": "cohort_start_date",
            "exit_date": "cohort_end_date",
        }
    )


def get_first_entries(entries: DataFrame) -> DataFrame:
    """Return each subject's first entry in a single cohort. Entries never overlap, so it also ends first."""
    date_columns = ("cohort_start_date", "cohort_end_date")
    return entries.groupBy("subject_id").agg(
        *[F.min(name).alias(name) for name in date_columns]
    )


def collapse_entries(
    entries: DataFrame, keys: Sequence[str], pad_days: int | Column
) -> DataFrame:
    """Merge entries that overlap or are at most `pad_days` apart, per subject and `keys`."""
    entry_to_era = {
        "cohort_start_date": "era_start_date",
        "cohort_end_date": "era_end_date",
    }
    intervals = entries.withColumnsRenamed(entry_to_era).withColumn(
        "event_count", lit(1)
    )
    eras = collapse_eras(intervals, ["subject_id", *keys], pad_days)
    return eras.withColumnsRenamed(
        {era: entry for entry, era in entry_to_era.items()}
    ).drop("event_count")


def compute_cohort_sizes(
    definitions: DataFrame, entries: DataFrame, built_ids: Collection[int]
) -> DataFrame:
    """Count entries and subjects per definition. Counts are 0 for an empty cohort and null if it was not built."""
    counts = entries.groupBy(COHORT_ID).agg(
        count("*").alias("entry_count"),
        count_distinct("subject_id").alias("subject_count"),
    )
    was_built = col(COHORT_ID).isin(list(built_ids))
    return definitions.join(counts, COHORT_ID, "left").select(
        COHORT_ID,
        "cohort_definition_name",
        *[
            when(was_built, zeroifnull(name)).alias(name)
            for name in ("entry_count", "subject_count")
        ],
    )
