"""Jobs that process the full library of cohort definitions in the source's `cohort_definition` table."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortmap.frames import union_all
from cohortmap.operators import overlap
from cohortmap.operators.audits import with_concept_usage
from cohortmap.operators.cohorts import (
    CohortBuilder,
    compute_cohort_sizes,
    log_rejected_definitions,
)
from cohortmap.operators.concepts import expand_concept_sets
from cohortmap.operators.incidence import compute_incidence_rates
from cohortmap.operators.limits import get_first_and_last_events
from cohortmap.operators.rule_cohorts import CohortLibrary
from cohortmap.sources import definitions
from cohortmap.sources.clinical import DEFINITION_TABLE, PHENOTYPE_TABLE, ClinicalSource
from cohortmap.sources.cohort_table import COHORT_ID, CohortTable
from cohortmap.sources.workspace import materialize, new_folder_path

_EVENT_KEY = [COHORT_ID, "event_table", "event_id", "person_id"]


def _open_cohort_table(spark: SparkSession, output: str | None) -> CohortTable:
    return CohortTable(spark, f"{output or new_folder_path(spark, 'library')}/cohort")


def cohort_definition_check(spark: SparkSession, source: str) -> DataFrame:
    """Validate that each definition is plain and complete, and report the reason for each one that is not."""
    validation_df = definitions.check_definitions(
        ClinicalSource(spark, source).definitions()
    )
    return validation_df.select(COHORT_ID, "status", "message")


def concept_set_items(spark: SparkSession, folder: str) -> DataFrame:
    """List the concept set items of each cohort from a folder of JSON definitions."""
    return definitions.concept_set_items(
        definitions.read_definition_folder(spark, folder)
    )


def concept_set_expand(spark: SparkSession, source: str) -> DataFrame:
    """Resolve every concept set into the concepts it covers."""
    clinical_source = ClinicalSource(spark, source)
    return expand_concept_sets(
        definitions.concept_set_items(clinical_source.definitions()),
        clinical_source.hierarchy(),
    )


def concept_set_usage(spark: SparkSession, source: str) -> DataFrame:
    """Count occurrences of each definition's entry concepts, to show what drives a cohort or why it is empty."""
    builder = CohortBuilder(ClinicalSource(spark, source))
    concepts = builder.concepts.select(COHORT_ID, "event_table", "concept_id")
    return with_concept_usage(concepts, builder.source, builder.tables)


def cohort_entry_events(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct events that match each definition's entry criteria, ignoring observation periods."""
    events = CohortBuilder(ClinicalSource(spark, source)).matching_events()
    return events.select(*_EVENT_KEY, "concept_id", "event_date").distinct()


def cohort_observation_window(spark: SparkSession, source: str) -> DataFrame:
    """Return the entry events that meet their definition's observation requirement, with their exit dates."""
    builder = CohortBuilder(ClinicalSource(spark, source))
    return (
        builder.observed(builder.matching_events())
        .select(*_EVENT_KEY, "event_date", "exit_date")
        .distinct()
    )


def cohort_event_limit(spark: SparkSession, source: str) -> DataFrame:
    """Return each person's first and last observed entry event per definition, to compare the two event limits."""
    builder = CohortBuilder(ClinicalSource(spark, source))
    filter_observed = partial(builder.observed, reduced=True)
    return get_first_and_last_events(
        builder.matching_events(), [COHORT_ID, "person_id"], filter_observed
    )


def _write_all_cohorts(
    spark: SparkSession, library: CohortBuilder | CohortLibrary, output: str | None
) -> DataFrame:
    log_rejected_definitions(library.rejected)
    table = _open_cohort_table(spark, output)
    table.replace(library.cohorts(), library.ids)
    return table.read(library.ids)


def cohort_library_build(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build and write cohorts for all plain definitions in one pass over the events, and log rejected ones by id."""
    return _write_all_cohorts(
        spark, CohortBuilder(ClinicalSource(spark, source)), output
    )


def cohort_full_language_build(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build cohorts like `cohort_library_build`, with support for rules, groups, end strategies and censoring."""
    return _write_all_cohorts(
        spark, CohortLibrary(ClinicalSource(spark, source)), output
    )


def phenotype_library_build(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build and write cohorts for the rule-based definitions in the source's `phenotype_definition` table."""
    clinical_source = ClinicalSource(spark, source)
    return _write_all_cohorts(
        spark,
        CohortLibrary(clinical_source, clinical_source.definitions(PHENOTYPE_TABLE)),
        output,
    )


def inclusion_rule_attrition(
    spark: SparkSession, source: str, table: str = DEFINITION_TABLE
) -> DataFrame:
    """The persons left after each inclusion rule of every definition that has any, to see which rule costs most.

    Definitions that cannot be built are listed with the reason.
    """
    clinical_source = ClinicalSource(spark, source)
    return CohortLibrary(
        clinical_source, clinical_source.definitions(table)
    ).rule_attrition()


def cohort_incidence_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute each plain cohort's incidence per observed person-time by year, age and gender, to compare databases."""
    clinical_source = ClinicalSource(spark, source)
    builder = CohortBuilder(clinical_source)
    return compute_incidence_rates(
        builder.cohorts(),
        builder.ids,
        clinical_source.persons(),
        clinical_source.observation_periods(),
    )


def cohort_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the size of each cohort: 0 if it is empty, and null if its definition is not plain and complete."""
    builder = CohortBuilder(ClinicalSource(spark, source))
    return compute_cohort_sizes(
        builder.source.definitions(), builder.cohorts(), builder.ids
    )


def cohort_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Compute patient overlap between cohorts, to compare definitions and find feasible target-outcome pairs."""
    return overlap.compute_cohort_overlap(
        CohortBuilder(ClinicalSource(spark, source)).cohorts()
    )


def cohort_revisions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_ids: Sequence[int] = (1, 2, 3),
    revisions: Sequence[Mapping[int, int]] = ({1: 7, 2: 6}, {1: 7, 2: 6}),
) -> DataFrame:
    """Append cohorts to a new cohort table, apply revisions in order, and return the table.

    A revision maps stored cohort ids to the definition ids to rebuild them from; other cohorts are unchanged.
    Revisions are idempotent, so retries are safe.
    """
    required_ids = set(first_ids).union(*(revision.values() for revision in revisions))
    cohorts_df = materialize(
        CohortBuilder.of(ClinicalSource(spark, source), required_ids).cohorts()
    )

    def get_entries(stored_id: int, definition_id: int) -> DataFrame:
        return cohorts_df.filter(col(COHORT_ID) == definition_id).withColumn(
            COHORT_ID, lit(stored_id).cast("bigint")
        )

    table = _open_cohort_table(spark, output)
    for cohort_id in first_ids:
        table.append(get_entries(cohort_id, cohort_id), cohort_id)
    for revision in revisions:
        table.replace(
            union_all(get_entries(*id_pair) for id_pair in revision.items()),
            revision.keys(),
        )
    return table.read()
