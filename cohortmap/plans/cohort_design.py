"""Jobs that refine a study cohort with the cohort operators: inclusion, censoring, study period and eras."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortmap.operators.cohorts import CohortBuilder, events_to_entries
from cohortmap.operators.eras import collapse_eras, to_deduplicated_intervals
from cohortmap.operators.limits import select_entry_date
from cohortmap.operators.restrictions import (
    CountRule,
    apply_inclusion_rules,
    attrition,
    censor_at_events,
    clip_to_period,
)
from cohortmap.operators.rule_cohorts import CohortLibrary
from cohortmap.plans.population import EXPOSURE_ID, OUTCOME_ID, TARGET_ID
from cohortmap.sources.clinical import CONDITIONS, DRUGS, VISITS, ClinicalSource
from cohortmap.sources.cohort_table import ENTRY_COLUMNS
from cohortmap.sources.workspace import materialize


def _build_inclusion_rules(library: CohortLibrary, outcome_id: int) -> list[CountRule]:
    """Build rules requiring regular visits, no outcome in the past year, and few recent drug exposures."""
    return [
        CountRule("visit_count", library.source.events(VISITS), -365, 0, at_least=2),
        CountRule(
            "prior_outcome_count", library.entry_events(outcome_id), -365, -1, at_most=0
        ),
        CountRule(
            "recent_drug_count", library.source.events(DRUGS), -180, -1, at_most=3
        ),
    ]


def cohort_inclusion(
    spark: SparkSession,
    source: str,
    target_id: int = TARGET_ID,
    outcome_id: int = OUTCOME_ID,
) -> DataFrame:
    """Return target entries with two or more visits, no outcome in the past year and at most three recent drugs."""
    library = CohortLibrary.of(ClinicalSource(spark, source), [target_id, outcome_id])
    included = apply_inclusion_rules(
        materialize(library.entries(target_id)),
        _build_inclusion_rules(library, outcome_id),
    )
    return included.drop("prior_outcome_count")


def cohort_attrition(
    spark: SparkSession,
    source: str,
    target_id: int = TARGET_ID,
    outcome_id: int = OUTCOME_ID,
) -> DataFrame:
    """Count diagnosed patients excluded for insufficient observation, then by each rule of `cohort_inclusion`."""
    library = CohortLibrary.of(ClinicalSource(spark, source), [target_id, outcome_id])
    entries = materialize(library.entries(target_id))
    return attrition(
        library.entry_events(target_id),
        entries,
        _build_inclusion_rules(library, outcome_id),
    )


def cohort_censor_events(
    spark: SparkSession,
    source: str,
    target_id: int = TARGET_ID,
    exposure_id: int = EXPOSURE_ID,
) -> DataFrame:
    """Censor each target entry at the patient's first use of a drug in the exposure definition."""
    library = CohortLibrary.of(ClinicalSource(spark, source), [target_id, exposure_id])
    return censor_at_events(
        materialize(library.entries(target_id)), library.entry_events(exposure_id)
    )


def cohort_censor_window(
    spark: SparkSession,
    source: str,
    start: date = date(2021, 1, 1),
    end: date = date(2023, 12, 31),
    cohort_ids: Sequence[int] = (TARGET_ID, OUTCOME_ID),
) -> DataFrame:
    """Clip cohorts to a calendar study period."""
    return clip_to_period(
        CohortLibrary.of(ClinicalSource(spark, source), cohort_ids).cohorts(),
        start,
        end,
    )


def drug_eras(
    spark: SparkSession, source: str, pads: Sequence[int] = (0, 30)
) -> DataFrame:
    """Collapse each patient's exposures to any drug into eras, once for each allowed gap in `pads`."""
    exposures = ClinicalSource(spark, source).events(DRUGS, with_end=True)
    eras = collapse_eras(
        to_deduplicated_intervals(exposures, ["person_id"]), ["person_id"], pads
    )
    return eras.select(
        "pad_days", "person_id", "era_start_date", "era_end_date", "event_count"
    )


def new_user_cohort(
    spark: SparkSession,
    source: str,
    start: date = date(2021, 7, 1),
    end: date = date(2024, 6, 30),
    exposure_id: int = EXPOSURE_ID,
    indication_id: int = TARGET_ID,
    outcome_id: int = OUTCOME_ID,
) -> DataFrame:
    """Return first-time users of a drug class with a recent indication, followed until the outcome or study end."""
    builder = CohortBuilder.of(
        ClinicalSource(spark, source), [exposure_id, indication_id, outcome_id]
    )
    first_exposures = select_entry_date(
        builder.only(exposure_id).observed_days(), ["person_id"]
    )
    rules = [
        CountRule(
            "earlier_uses", builder.events_of(exposure_id, DRUGS), None, -1, at_most=0
        ),
        CountRule(
            "indications",
            builder.events_of(indication_id, CONDITIONS),
            -365,
            0,
            at_least=1,
        ),
    ]
    new_users = materialize(
        apply_inclusion_rules(
            materialize(events_to_entries(first_exposures)), rules
        ).select(*ENTRY_COLUMNS)
    )
    return (
        censor_at_events(new_users, builder.events_of(outcome_id, CONDITIONS))
        .withColumn("index_date", col("cohort_start_date"))
        .transform(clip_to_period, start, end)
        .select("subject_id", "index_date", "cohort_start_date", "cohort_end_date")
    )
