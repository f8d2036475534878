"""Cohort entry features: demographics and event aggregates over a lookback window.

All event tables share one query plan. Events are joined to the entries once, aggregated to one row per entry
and concept, and only then joined to their ancestors. The hierarchy join therefore never fans out event rows, and
the vocabulary size bounds the rows that any one subject contributes to the final aggregation.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when, year

from cohortmap.frames import union_all
from cohortmap.functions.dates import age_in_year
from cohortmap.operators.concepts import DESCENDANT_COLUMN, with_ancestors
from cohortmap.operators.encoding import Encoding
from cohortmap.operators.joins import fits_broadcast, lookup_join, register_row_bound
from cohortmap.operators.skew import make_hot_person_loader
from cohortmap.operators.windows import ENTRY_KEY, join_events_in_window
from cohortmap.sources import clinical
from cohortmap.sources.clinical import ClinicalSource, EventTable
from cohortmap.sources.workspace import materialize

LOOKBACK_DAYS = 365
REFERENCE_YEAR = 2025
DEMOGRAPHIC_CODES = ("gender_concept_id", "race_concept_id", "ethnicity_concept_id")

# Key, intermediate and output columns that feature names must not collide with.
_RESERVED_NAMES = (
    *ENTRY_KEY,
    *DEMOGRAPHIC_CODES,
    *"age age_at_index outcome split features block_no person_id event_date day concept_id counted_id".split(),
    *"ancestors link_count is_mapped".split(),
)

# Above roughly this many windows, comparing a hot subject's events with each one costs more than an extra shuffle.
_MANY_WINDOWS = 32


class Aggregation(Enum):
    """SQL templates for a two-stage aggregation: first over the rows of each concept, then across concepts.

    `{value}` is the feature's input column, which is null in other blocks' rows. `{own}` is a predicate that
    matches the rows of the feature's block.
    """

    ANCESTORS = (
        None,
        "nullif(size(array_distinct(flatten(collect_list(if({own}, ancestors, NULL))))), 0)",
    )
    CONCEPTS = (None, "nullif(size(collect_set(if({own}, concept_id, NULL))), 0)")
    DISTINCT_EVENTS = ("count(DISTINCT counted_id)", "sum(if({own}, {value}, NULL))")
    MAX = ("max({value})", "max({value})")
    SUM = ("sum({value})", "sum({value})")
    SUM_PER_ANCESTOR = ("sum({value})", "sum({value} * link_count)")

    def __init__(self, over_rows: str | None, over_concepts: str):
        self.over_rows = over_rows
        self.over_concepts = over_concepts


@dataclass(frozen=True)
class Feature:
    """A named aggregation over an event table's concepts or one of its columns."""

    name: str
    summary: Aggregation
    column: str | None = None

    @property
    def input(self) -> str:
        return (
            "counted_id" if self.summary is Aggregation.DISTINCT_EVENTS else self.name
        )


@dataclass(frozen=True)
class FeatureBlock:
    """The features of one event table. `mapped_only` excludes concepts that are not in the hierarchy."""

    table: EventTable
    features: tuple[Feature, ...]
    mapped_only: bool = True

    def plus(self, *features: Feature) -> "FeatureBlock":
        return FeatureBlock(self.table, self.features + features, self.mapped_only)

    @property
    def tells_concepts_apart(self) -> bool:
        return any(
            feature.summary
            not in (Aggregation.MAX, Aggregation.SUM, Aggregation.DISTINCT_EVENTS)
            for feature in self.features
        )

    @property
    def needs_hierarchy(self) -> bool:
        ancestor_aggregations = (Aggregation.ANCESTORS, Aggregation.SUM_PER_ANCESTOR)
        return self.mapped_only or any(
            feature.summary in ancestor_aggregations for feature in self.features
        )

    @property
    def types(self) -> dict[str, str]:
        """Data types by feature name. Each feature inherits its source column's type; counts are bigint."""
        return {
            feature.name: self.table.value_columns.get(feature.column, "bigint")
            for feature in self.features
        }


CONDITION_BLOCK = FeatureBlock(
    clinical.CONDITIONS, (Feature("condition_count", Aggregation.ANCESTORS),)
)
DRUG_BLOCK = FeatureBlock(
    clinical.DRUGS,
    (
        Feature("drug_count", Aggregation.ANCESTORS),
        Feature("total_days_supply", Aggregation.SUM_PER_ANCESTOR, "days_supply"),
        Feature("total_quantity", Aggregation.SUM_PER_ANCESTOR, "quantity"),
        Feature("max_common_route", Aggregation.MAX, "route_concept_id"),
    ),
)
MEASUREMENT_BLOCK = FeatureBlock(
    clinical.MEASUREMENTS,
    (
        Feature("max_measurement_value", Aggregation.MAX, "value_as_number"),
        Feature("max_common_unit", Aggregation.MAX, "unit_concept_id"),
    ),
)
PROCEDURE_BLOCK = FeatureBlock(
    clinical.PROCEDURES, (Feature("procedure_count", Aggregation.ANCESTORS),)
)
OBSERVATION_BLOCK = FeatureBlock(
    clinical.OBSERVATIONS,
    (
        Feature("observation_count", Aggregation.CONCEPTS),
        Feature("max_observation_value", Aggregation.MAX, "value_as_number"),
    ),
    mapped_only=False,
)
VISIT_BLOCK = FeatureBlock(
    clinical.VISITS,
    (Feature("visit_count", Aggregation.DISTINCT_EVENTS, "event_id"),),
    mapped_only=False,
)
EXPOSURE_TOTALS = (
    Feature("exposure_days_supply", Aggregation.SUM, "days_supply"),
    Feature("exposure_quantity", Aggregation.SUM, "quantity"),
)

STANDARD_BLOCKS = (
    CONDITION_BLOCK,
    DRUG_BLOCK,
    MEASUREMENT_BLOCK,
    PROCEDURE_BLOCK,
    OBSERVATION_BLOCK,
)
EXTRA_BLOCKS = {
    "visits": VISIT_BLOCK,
    "drug_exposure_totals": FeatureBlock(clinical.DRUGS, EXPOSURE_TOTALS),
}


def get_feature_types(blocks: Sequence[FeatureBlock]) -> dict[str, str]:
    """Return the names and data types of the blocks' features, in order."""
    return {
        name: data_type for block in blocks for name, data_type in block.types.items()
    }


def _union_block_events(
    source: ClinicalSource, blocks: Sequence[FeatureBlock]
) -> DataFrame:
    """Union the blocks' event tables, aliasing each input column to its feature's name.

    Distinct-count inputs share one `counted_id` column, because Spark duplicates every row for each additional
    distinct column.
    """
    source.open_ahead(block.table.name for block in blocks)
    return union_all(
        source.events(block.table, block.table.value_columns).selectExpr(
            f"{block_no} AS block_no",
            "person_id",
            "event_date",
            "concept_id",
            *dict.fromkeys(
                f"`{feature.column}` AS {feature.input}"
                for feature in block.features
                if feature.column
            ),
        )
        for block_no, block in enumerate(blocks)
    )


def get_window_events(
    entries: DataFrame,
    source: ClinicalSource,
    blocks: Sequence[FeatureBlock],
    lookback_days: int,
    last_day: int = 0,
) -> DataFrame:
    """Return the events from all blocks' tables that fall in each entry's lookback window."""
    hot_loader = make_hot_person_loader(source, [block.table for block in blocks])
    events = join_events_in_window(
        entries.select(*ENTRY_KEY),
        _union_block_events(source, blocks),
        -lookback_days,
        last_day,
        hot_loader,
    )
    return _pool_concepts(events, source, blocks)


def _find_pooled_blocks(
    source: ClinicalSource, blocks: Sequence[FeatureBlock]
) -> list[int]:
    """Return the indices of blocks that use concept IDs only to filter out unmapped events.

    The result is empty if the hierarchy is too large to broadcast, since the filter would then need a shuffle.
    """
    pooled_blocks = [
        block_no
        for block_no, block in enumerate(blocks)
        if block.mapped_only and not block.tells_concepts_apart
    ]
    return pooled_blocks if pooled_blocks and fits_broadcast(source.hierarchy()) else []


def _pool_concepts(
    events: DataFrame, source: ClinicalSource, blocks: Sequence[FeatureBlock]
) -> DataFrame:
    """Drop unmapped events and null out `concept_id` in pooled blocks, so each aggregates to one row per entry."""
    pooled_blocks = _find_pooled_blocks(source, blocks)
    if not pooled_blocks:
        return events
    mapped_concepts = (
        source.hierarchy()
        .selectExpr(f"{DESCENDANT_COLUMN} AS concept_id", "true AS is_mapped")
        .distinct()
    )
    is_pooled = col("block_no").isin(pooled_blocks)
    return (
        lookup_join(
            events,
            register_row_bound(source.hierarchy(), mapped_concepts),
            "concept_id",
            "left",
        )
        .filter(~is_pooled | col("is_mapped"))
        .withColumn("concept_id", when(~is_pooled, col("concept_id")))
        .drop("is_mapped")
    )


def concept_totals(
    events: DataFrame, blocks: Sequence[FeatureBlock], keys: Sequence[str] = ENTRY_KEY
) -> DataFrame:
    """Aggregate `get_window_events` output to one row per key, block and concept.

    Sums and maxima can safely be re-aggregated.
    """
    group_cols = [*keys, "block_no", "concept_id"]
    partial_aggs = [
        expr(
            f"{feature.summary.over_rows.format(value=feature.name)} AS {feature.name}"
        )
        for block in blocks
        for feature in block.features
        if feature.column
    ]
    return (
        events.groupBy(*group_cols).agg(*partial_aggs)
        if partial_aggs
        else events.select(*group_cols).distinct()
    )


def _filter_eligible_totals(
    totals: DataFrame, source: ClinicalSource, blocks: Sequence[FeatureBlock]
) -> DataFrame:
    """Drop unmapped concepts from `mapped_only` blocks, and add ancestors if any block needs them."""
    pooled_blocks = _find_pooled_blocks(source, blocks)
    if not any(
        block.needs_hierarchy and block_no not in pooled_blocks
        for block_no, block in enumerate(blocks)
    ):
        return totals
    exempt_blocks = pooled_blocks + [
        block_no for block_no, block in enumerate(blocks) if not block.mapped_only
    ]
    totals = with_ancestors(totals, source.hierarchy(), then_grouped_by=ENTRY_KEY)
    return totals.filter(
        col("link_count").isNotNull() | col("block_no").isin(exempt_blocks)
    )


def _build_feature_aggregates(blocks: Sequence[FeatureBlock]) -> list[Column]:
    """Build one aggregate expression per feature, to apply to the eligible concept totals."""
    return [
        expr(
            feature.summary.over_concepts.format(
                value=feature.name, own=f"block_no = {block_no}"
            )
        )
        .cast(block.types[feature.name])
        .alias(feature.name)
        for block_no, block in enumerate(blocks)
        for feature in block.features
    ]


def aggregate_concept_totals(
    totals: DataFrame, source: ClinicalSource, blocks: Sequence[FeatureBlock]
) -> DataFrame:
    """Aggregate `concept_totals` output into the blocks' features, for each entry with an eligible event."""
    return (
        _filter_eligible_totals(totals, source, blocks)
        .groupBy(*ENTRY_KEY)
        .agg(*_build_feature_aggregates(blocks))
    )


def compute_event_features(
    entries: DataFrame,
    source: ClinicalSource,
    blocks: Sequence[FeatureBlock] = STANDARD_BLOCKS,
    lookback_days: int = LOOKBACK_DAYS,
    last_day: int = 0,
) -> DataFrame:
    """Aggregate each entry's events from `lookback_days` before its index date through `last_day`.

    Returns one row per entry with an eligible event. A block with no eligible events yields nulls, never 0.
    A `last_day` of -1 excludes the index date, and therefore the index event.
    """
    events = get_window_events(entries, source, blocks, lookback_days, last_day)
    return aggregate_concept_totals(concept_totals(events, blocks), source, blocks)


def demographics(
    entries: DataFrame, persons: DataFrame, reference_year: int = REFERENCE_YEAR
) -> DataFrame:
    """Inner join entries to persons, adding demographic codes, `age` in `reference_year` and `age_at_index`."""
    birth_year = col("year_of_birth")
    subjects = register_row_bound(
        persons, persons.withColumnRenamed("person_id", "subject_id")
    )
    facts, lookup = (
        (entries, subjects) if fits_broadcast(subjects) else (subjects, entries)
    )
    return lookup_join(facts, lookup, "subject_id", reduced=True).select(
        *entries.columns,
        *DEMOGRAPHIC_CODES,
        age_in_year(lit(reference_year), birth_year).alias("age"),
        age_in_year(year("cohort_start_date"), birth_year).alias("age_at_index"),
    )


@dataclass(frozen=True)
class FeatureSet:
    """A feature matrix definition: demographic codes, age, and feature blocks over a lookback window."""

    blocks: tuple[FeatureBlock, ...] = STANDARD_BLOCKS
    lookback_days: int = LOOKBACK_DAYS
    reference_year: int = REFERENCE_YEAR
    age_at_index: bool = False
    not_modelled: tuple[str, ...] = ("total_quantity", "max_observation_value")

    def __post_init__(self):
        if not isinstance(self.lookback_days, int) or self.lookback_days < 0:
            raise ValueError("lookback_days must be a whole number of 0 or more")
        used_names = set(_RESERVED_NAMES)
        for name in (
            feature.name for block in self.blocks for feature in block.features
        ):
            if name in used_names or not re.fullmatch("[a-z][a-z0-9_]*", name):
                raise ValueError(
                    f"the feature name {name} is taken, or is not made of a to z, digits and _"
                )
            used_names.add(name)

    @property
    def types(self) -> dict[str, str]:
        """Feature names and data types, in matrix column order."""
        return dict.fromkeys([*DEMOGRAPHIC_CODES, "age"], "bigint") | get_feature_types(
            self.blocks
        )

    @property
    def tables(self) -> list[EventTable]:
        return list(dict.fromkeys(block.table for block in self.blocks))

    @property
    def numeric_predictors(self) -> list[str]:
        return [
            name
            for name in self.types
            if name not in (*DEMOGRAPHIC_CODES, *self.not_modelled)
        ]

    def fit_encoding(self, matrix: DataFrame) -> Encoding:
        """Fit scaling parameters for the numeric predictors and category levels for the demographic codes."""
        return Encoding.fit(matrix, self.numeric_predictors, DEMOGRAPHIC_CODES)

    def matrix(self, entries: DataFrame, source: ClinicalSource) -> DataFrame:
        """Build the feature matrix, with one row per entry that has a person record or an eligible event."""
        person_features = demographics(
            entries.select(*ENTRY_KEY), source.persons(), self.reference_year
        )
        if self.age_at_index:
            person_features = person_features.withColumn("age", col("age_at_index"))
        event_features = compute_event_features(
            entries, source, self.blocks, self.lookback_days
        )
        return person_features.join(event_features, ENTRY_KEY, "full").select(
            *ENTRY_KEY, *self.types
        )


def compute_features_by_lookback(
    entries: DataFrame,
    source: ClinicalSource,
    lengths: Sequence[int],
    blocks: Sequence[FeatureBlock] = STANDARD_BLOCKS,
) -> DataFrame:
    """Compute event features for every entry and lookback length, using one scan and one join of the events.

    Each event is aggregated once, under the shortest lookback that contains it. The partial totals are exploded
    to the longer lookbacks only after the shuffles.
    """
    lengths, keys = sorted(set(lengths)), [*ENTRY_KEY, "lookback_days"]
    shortest_lookback = coalesce(
        *[when(col("day") >= -length, length) for length in lengths]
    )
    events = get_window_events(entries, source, blocks, lengths[-1]).withColumn(
        "shortest", shortest_lookback
    )
    exploded_lengths = explode(lit(lengths))
    features = (
        _filter_eligible_totals(
            concept_totals(events, blocks, [*ENTRY_KEY, "shortest"]), source, blocks
        )
        .withColumn("lookback_days", exploded_lengths)
        .filter("lookback_days >= shortest")
        .groupBy(*keys)
        .agg(*_build_feature_aggregates(blocks))
    )
    return entries.select(*ENTRY_KEY, exploded_lengths.alias("lookback_days")).join(
        features, keys, "left"
    )


def with_entry_features(
    entries: DataFrame,
    source: ClinicalSource,
    blocks: Sequence[FeatureBlock] = STANDARD_BLOCKS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Add `age_at_index` and event features to the entries of multiple cohorts, keeping every entry.

    Entries with the same subject and start date share one window, which is aggregated once. The join compares each
    event with all of its subject's windows, so if any subject has many, events are pre-aggregated by day and concept.
    """
    windows = materialize(entries.select(*ENTRY_KEY).distinct())
    events = _pool_concepts(_union_block_events(source, blocks), source, blocks)
    max_windows_per_subject = (
        windows.groupBy("subject_id").count().agg(F.max("count")).first()[0] or 0
    )
    can_preaggregate = all(
        feature.summary is not Aggregation.DISTINCT_EVENTS
        for block in blocks
        for feature in block.features
    )
    if max_windows_per_subject > _MANY_WINDOWS and can_preaggregate:
        events = materialize(
            concept_totals(events, blocks, ["person_id", "event_date"])
        )
    totals = concept_totals(
        join_events_in_window(windows, events, -lookback_days, 0), blocks
    )
    features = aggregate_concept_totals(totals, source, blocks)
    ages = demographics(windows, source.persons()).select(*ENTRY_KEY, "age_at_index")
    return (
        entries.join(ages, ENTRY_KEY, "left")
        .join(features, ENTRY_KEY, "left")
        .select(*entries.columns, "age_at_index", *get_feature_types(blocks))
    )
