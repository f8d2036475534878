"""Jobs that characterize patients by their history before the index date, one domain or analysis per job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortmap.operators import features
from cohortmap.operators.audits import compute_concept_prevalence
from cohortmap.operators.cohorts import CohortBuilder
from cohortmap.operators.evaluation import approximate_roc_auc
from cohortmap.operators.features import LOOKBACK_DAYS, REFERENCE_YEAR, FeatureBlock
from cohortmap.operators.labels import label_at_any_time
from cohortmap.operators.windows import ENTRY_KEY, join_events_in_window
from cohortmap.plans.population import OUTCOME_ID, TARGET_ID, StudyPopulation
from cohortmap.sources.clinical import MEASUREMENTS, ClinicalSource
from cohortmap.sources.cohort_table import COHORT_ID
from cohortmap.sources.workspace import materialize


def lookback_events(
    spark: SparkSession,
    source: str,
    target_id: int = TARGET_ID,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the events from all tables in each target patient's lookback window, with `days_before` cohort entry."""
    population = StudyPopulation(spark, source, target_id)
    events = join_events_in_window(
        population.target, population.source.all_events(), -lookback_days, 0
    )
    return events.selectExpr(
        "subject_id",
        "event_table",
        "event_id",
        "concept_id",
        "event_date",
        "-day AS days_before",
    )


def demographic_features(
    spark: SparkSession,
    source: str,
    target_id: int = TARGET_ID,
    reference_year: int = REFERENCE_YEAR,
) -> DataFrame:
    """Return each target patient's gender, race, ethnicity, and age in the reference year and at the index date."""
    population = StudyPopulation(spark, source, target_id)
    entries = population.target.select(*ENTRY_KEY)
    return features.demographics(
        entries, population.source.persons(), reference_year
    ).drop("cohort_start_date")


def block_features(
    spark: SparkSession,
    source: str,
    block: FeatureBlock,
    target_id: int = TARGET_ID,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute one feature block for the target patients with at least one qualifying event.

    The per-domain jobs below forward their options to this function.
    """
    population = StudyPopulation(spark, source, target_id)
    features_df = features.compute_event_features(
        population.target, population.source, [block], lookback_days
    )
    return features_df.drop("cohort_start_date")


def condition_features(spark: SparkSession, source: str, **options) -> DataFrame:
    """Count each target patient's distinct diagnosis concepts in the lookback window, including all ancestors."""
    return block_features(spark, source, features.CONDITION_BLOCK, **options)


def drug_features(spark: SparkSession, source: str, **options) -> DataFrame:
    """Compute drug counts and totals: `total_*` columns sum an exposure once per ancestor, `exposure_*` only once."""
    return block_features(
        spark, source, features.DRUG_BLOCK.plus(*features.EXPOSURE_TOTALS), **options
    )


def measurement_features(spark: SparkSession, source: str, **options) -> DataFrame:
    """The largest measured value and the largest unit id, over all kinds of measurement."""
    return block_features(spark, source, features.MEASUREMENT_BLOCK, **options)


def procedure_features(spark: SparkSession, source: str, **options) -> DataFrame:
    """Count each target patient's distinct procedure concepts in the lookback window, including all ancestors."""
    return block_features(spark, source, features.PROCEDURE_BLOCK, **options)


def observation_features(spark: SparkSession, source: str, **options) -> DataFrame:
    """Count distinct observation concepts, including those outside the hierarchy, and compute the maximum value."""
    return block_features(spark, source, features.OBSERVATION_BLOCK, **options)


def visit_features(spark: SparkSession, source: str, **options) -> DataFrame:
    """The number of distinct visits that start in the lookback window."""
    return block_features(spark, source, features.VISIT_BLOCK, **options)


def lookback_length_sweep(
    spark: SparkSession,
    source: str,
    lengths: Sequence[int] = (30, 180, 365, 730),
    target_id: int = TARGET_ID,
) -> DataFrame:
    """Compute event features for several lookback lengths, to help choose how much history a study needs."""
    population = StudyPopulation(spark, source, target_id)
    return features.compute_features_by_lookback(
        population.target, population.source, lengths
    ).drop("cohort_start_date")


def cohort_entry_features(spark: SparkSession, source: str) -> DataFrame:
    """Compute lookback features for every cohort in the library, per cohort entry rather than per patient."""
    builder = CohortBuilder(ClinicalSource(spark, source))
    entries = materialize(builder.cohorts().select(COHORT_ID, *ENTRY_KEY))
    return features.with_entry_features(entries, builder.source)


def _build_labelled_entries(population: StudyPopulation, outcome_id: int) -> DataFrame:
    return materialize(
        label_at_any_time(
            population.target.select(*ENTRY_KEY), population.cohort(outcome_id)
        )
    )


def cohort_concept_prevalence(
    spark: SparkSession,
    source: str,
    target_id: int = TARGET_ID,
    outcome_id: int = OUTCOME_ID,
) -> DataFrame:
    """Compute concept group prevalence by outcome in the target's lookback year, to find candidate features."""
    population = StudyPopulation(spark, source, target_id, outcome_id)
    return compute_concept_prevalence(
        _build_labelled_entries(population, outcome_id),
        population.source,
        LOOKBACK_DAYS,
    )


def measurement_auc_screen(
    spark: SparkSession,
    source: str,
    target_id: int = TARGET_ID,
    outcome_id: int = OUTCOME_ID,
    error: float = 0.01,
) -> DataFrame:
    """Approximate the ROC AUC per measurement concept, scoring patients by their maximum in the lookback year."""
    population = StudyPopulation(spark, source, target_id, outcome_id)
    measurements = population.source.events(MEASUREMENTS, ["value_as_number"]).dropna(
        subset="value_as_number"
    )
    scores = (
        join_events_in_window(
            _build_labelled_entries(population, outcome_id),
            measurements,
            -LOOKBACK_DAYS,
            0,
        )
        .groupBy(
            col("concept_id").alias(MEASUREMENTS.concept_column),
            "subject_id",
            "outcome",
        )
        .agg(F.max("value_as_number").alias("score"))
    )
    return approximate_roc_auc(scores, MEASUREMENTS.concept_column, error)
