"""Jobs that analyze outcome timing relative to each target patient's index date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, year, zeroifnull

from cohortmap.frames import union_all
from cohortmap.functions.numbers import floor_to_multiple, in_range
from cohortmap.operators.cohorts import CohortBuilder, get_first_entries
from cohortmap.operators.features import demographics
from cohortmap.operators.labels import (
    TIME_AT_RISK,
    cumulative_incidence,
    label_first_events,
    label_many_outcomes,
    summarize_outcome_timing,
)
from cohortmap.operators.rule_cohorts import CohortLibrary
from cohortmap.operators.windows import ENTRY_KEY
from cohortmap.plans.population import OUTCOME_ID, TARGET_ID
from cohortmap.sources.clinical import ClinicalSource
from cohortmap.sources.cohort_table import COHORT_ID
from cohortmap.sources.workspace import materialize


def _label_first_entries(
    clinical_source: ClinicalSource,
    target_id: int,
    outcome_id: int,
    days: tuple[int, int] = TIME_AT_RISK,
) -> DataFrame:
    """Label each target subject's first entry using all qualifying outcome events."""
    library = CohortLibrary.of(clinical_source, [target_id, outcome_id])
    if not library.rules and library.plain.accepted[target_id].event_limit == "First":
        # The entry date is the first observed event date, so one pass over the events covers both cohorts.
        return label_first_events(
            library.plain.observed_days(), target_id, outcome_id, days
        )
    entries = library.entries(target_id).toDF("person_id", "event_date", "exit_date")
    indexed_dfs = enumerate([entries, library.qualifying_days(outcome_id)])
    return label_first_events(
        union_all(df.withColumn(COHORT_ID, lit(index)) for index, df in indexed_dfs),
        0,
        1,
        days,
    )


def outcome_time_at_risk(
    spark: SparkSession,
    source: str,
    target_id: int = TARGET_ID,
    outcome_id: int = OUTCOME_ID,
    days: tuple[int, int] = TIME_AT_RISK,
) -> DataFrame:
    """Flag whether each target patient's first-ever outcome, and whether any outcome, falls in the time at risk."""
    return _label_first_entries(
        ClinicalSource(spark, source), target_id, outcome_id, days
    ).select(
        *ENTRY_KEY,
        when(in_range(col("first_outcome_day"), *days), 1)
        .otherwise(0)
        .alias("first_outcome"),
        col("outcome").alias("any_outcome"),
        "days_to_outcome",
    )


def label_timing_audit(
    spark: SparkSession,
    source: str,
    target_id: int = TARGET_ID,
    outcome_id: int = OUTCOME_ID,
) -> DataFrame:
    """Count how many any-time labels come from outcomes before the index date or after the time at risk."""
    return summarize_outcome_timing(
        _label_first_entries(ClinicalSource(spark, source), target_id, outcome_id)
    )


def outcome_rate_by_group(
    spark: SparkSession,
    source: str,
    target_id: int = TARGET_ID,
    outcome_id: int = OUTCOME_ID,
) -> DataFrame:
    """Compute the one-year outcome rate by index year, age band and gender, as a baseline for predicted risks."""
    clinical_source = ClinicalSource(spark, source)
    return (
        demographics(
            _label_first_entries(clinical_source, target_id, outcome_id),
            clinical_source.persons(),
        )
        .groupBy(
            year("cohort_start_date").alias("index_year"),
            floor_to_multiple(col("age_at_index"), 10).alias("age_band"),
            zeroifnull("gender_concept_id").alias("gender_concept_id"),
        )
        .agg(count("*").alias("subject_count"), F.sum("outcome").alias("case_count"))
        .withColumn("outcome_rate", col("case_count") / col("subject_count"))
    )


def outcome_cumulative_incidence(
    spark: SparkSession,
    source: str,
    target_id: int = TARGET_ID,
    outcome_id: int = OUTCOME_ID,
) -> DataFrame:
    """Compute the outcome's daily cumulative incidence over the first year, stratified by prior outcome.

    This accounts for censoring, whereas a crude one-year rate treats patients lost to follow-up as outcome-free.
    """
    labels = _label_first_entries(ClinicalSource(spark, source), target_id, outcome_id)
    labels = labels.withColumn(
        "had_outcome_before", expr("(first_outcome_day < 0) IS TRUE")
    )
    return cumulative_incidence(labels, "had_outcome_before")


def build_target_and_other_cohorts(
    clinical_source: ClinicalSource, target_id: int
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return the first entries of any target cohort, plus the entries and ids of the library's other plain cohorts."""
    builder = CohortBuilder(clinical_source)
    entries = materialize(builder.cohorts())
    is_target = col(COHORT_ID) == target_id
    other_ids = [cohort_id for cohort_id in builder.ids if cohort_id != target_id]
    if builder.enters_once(target_id):
        target_entries = entries.filter(is_target)
    else:
        target_entries = materialize(
            get_first_entries(
                CohortLibrary.of(clinical_source, [target_id]).entries(target_id)
            )
        )
    return target_entries.select(*ENTRY_KEY), entries.filter(~is_target), other_ids


def multi_outcome_labels(
    spark: SparkSession, source: str, target_id: int = TARGET_ID
) -> DataFrame:
    """Label the target cohort using each of the library's other cohorts as a one-year outcome."""
    labels = label_many_outcomes(
        *build_target_and_other_cohorts(ClinicalSource(spark, source), target_id)
    )
    return labels.drop("cohort_start_date")
