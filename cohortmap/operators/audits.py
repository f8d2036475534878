"""Clinical database profiling: data quality checks, concept usage, and concept prevalence within a cohort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    shiftright,
    zeroifnull,
)

from cohortmap.frames import create_small_dataframe, union_all
from cohortmap.operators.cohorts import join_concepts
from cohortmap.operators.concepts import (
    ANCESTOR_COLUMN,
    DESCENDANT_COLUMN,
    with_ancestors,
)
from cohortmap.operators.joins import lookup_join
from cohortmap.operators.observation import (
    remove_nested_periods,
    join_observation_period,
)
from cohortmap.operators.skew import make_hot_person_loader
from cohortmap.operators.windows import join_events_in_window
from cohortmap.sources import clinical
from cohortmap.sources.clinical import EVENT_TABLES, ClinicalSource, EventTable

# Event tables whose concepts are rolled up into groups through the concept hierarchy.
CONCEPT_GROUP_TABLES = (
    clinical.CONDITIONS,
    clinical.DRUGS,
    clinical.MEASUREMENTS,
    clinical.PROCEDURES,
)

# 2^14 registers give a relative standard error of about 0.8%, using at most 16 KB per HyperLogLog sketch.
_SKETCH_PRECISION = 14


def audit_events(
    source: ClinicalSource, tables: Sequence[EventTable] = EVENT_TABLES
) -> DataFrame:
    """Count each event table's rows, and those that are duplicate, orphaned, unmapped or outside observation."""
    events = source.all_events(tables)
    table_names = create_small_dataframe(
        source.spark, [(table.name,) for table in tables], "event_table string"
    )
    count_columns = (
        "row_count",
        "repeated_rows",
        "orphan_rows",
        "unmapped_rows",
        "unobserved_rows",
    )
    return (
        union_all(
            [
                table_names,
                _count_duplicates(events),
                _count_unmapped(events, source.hierarchy()),
                _count_unobserved_and_orphaned(events, source),
            ]
        )
        .groupBy("event_table")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in count_columns])
    )


def _count_duplicates(events: DataFrame) -> DataFrame:
    """Count rows and duplicates per bucket of 64 consecutive ids, packed into one bitmap to reduce shuffle size."""
    return (
        events.groupBy(shiftright("event_id", 6), "event_table")
        .agg(
            count("*").alias("row_count"),
            expr("bit_or(shiftleft(1L, int(event_id & 63))) AS ids"),
        )
        .selectExpr(
            "event_table", "row_count", "row_count - bit_count(ids) AS repeated_rows"
        )
    )


def _count_unmapped(events: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Count the rows for each concept that is missing from the hierarchy."""
    concept_counts = events.groupBy(
        col("concept_id").alias(DESCENDANT_COLUMN), "event_table"
    ).count()
    return concept_counts.join(hierarchy, DESCENDANT_COLUMN, "left_anti").selectExpr(
        "event_table", "count AS unmapped_rows"
    )


def _count_unobserved_and_orphaned(
    events: DataFrame, source: ClinicalSource
) -> DataFrame:
    """Count, per person and day, the rows outside any observation period and the rows with no matching person."""
    daily_counts = events.groupBy("person_id", "event_date", "event_table").count()
    counts_with_period = join_observation_period(
        daily_counts,
        remove_nested_periods(source.observation_periods()),
        how="left",
        reduced=True,
    )
    known_persons = source.persons().selectExpr("person_id", "true AS is_known")
    return lookup_join(
        counts_with_period, known_persons, "person_id", "left", reduced=True
    ).selectExpr(
        "event_table",
        "nvl2(exit_date, 0, count) AS unobserved_rows",
        "if(is_known, 0, count) AS orphan_rows",
    )


def with_concept_usage(
    concepts: DataFrame, source: ClinicalSource, tables: Sequence[EventTable]
) -> DataFrame:
    """Add the distinct counts `event_count` and `person_count` to rows keyed by `event_table` and `concept_id`."""
    concept_keys = ["event_table", "concept_id"]
    events = union_all(
        join_concepts(source.events(table), table, concepts, source, "left_semi")
        for table in tables
    )
    # Each event belongs to one person, so a two-stage aggregation avoids doubling the rows for two distinct counts.
    usage = (
        events.groupBy(*concept_keys, "person_id")
        .agg(count_distinct("event_id").alias("event_count"))
        .groupBy(*concept_keys)
        .agg(
            F.sum("event_count").alias("event_count"), count("*").alias("person_count")
        )
    )
    return concepts.join(usage, concept_keys, "left").select(
        *concepts.columns,
        *[zeroifnull(name).alias(name) for name in ("event_count", "person_count")]
    )


def approximate_patient_counts(
    source: ClinicalSource, tables: Sequence[EventTable] = EVENT_TABLES
) -> DataFrame:
    """Compute exact `row_count` and estimated `approx_persons` per event table and concept, including descendants.

    Events are pre-aggregated into one HyperLogLog sketch of persons per concept, so only the sketches are rolled up
    through the hierarchy.
    """
    sketches = union_all(
        source.events(table)
        .groupBy(col("concept_id").alias(DESCENDANT_COLUMN), "event_table")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("person_id", _SKETCH_PRECISION).alias("persons"),
        )
        for table in tables
    )
    return (
        sketches.join(source.hierarchy().distinct(), DESCENDANT_COLUMN)
        .groupBy("event_table", ANCESTOR_COLUMN)
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("persons")).alias("approx_persons"),
        )
    )


def build_concept_groups(
    entries: DataFrame, source: ClinicalSource, lookback_days: int
) -> DataFrame:
    """Collect the distinct concept `ancestors` for each entry and `event_table` with events in the lookback window."""
    keys = [*entries.columns, "event_table"]
    hot_person_loader = make_hot_person_loader(source, CONCEPT_GROUP_TABLES)
    events = join_events_in_window(
        entries,
        source.all_events(CONCEPT_GROUP_TABLES),
        -lookback_days,
        0,
        hot_person_loader,
    )
    return (
        with_ancestors(
            events.select(*keys, "concept_id").distinct(),
            source.hierarchy(),
            then_grouped_by=keys,
        )
        .groupBy(*keys)
        .agg(array_distinct(flatten(collect_list("ancestors"))).alias("ancestors"))
    )


def compute_concept_prevalence(
    labelled_entries: DataFrame, source: ClinicalSource, lookback_days: int
) -> DataFrame:
    """Count, per event table and ancestor concept, the subjects with an event under it in their lookback window.

    Assumes one entry per subject. `outcome_subjects` counts those with `outcome` 1, and `prevalence` is `subject_count`
    as a fraction of all subjects.
    """
    return (
        build_concept_groups(labelled_entries, source, lookback_days)
        .withColumn(ANCESTOR_COLUMN, explode("ancestors"))
        .groupBy("event_table", ANCESTOR_COLUMN)
        .agg(
            count("*").alias("subject_count"),
            F.sum("outcome").alias("outcome_subjects"),
        )
        .withColumn("prevalence", col("subject_count") / labelled_entries.count())
    )
