"""Outcome labels for target patients."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    inline,
    least,
    lit,
    map_from_entries,
    product,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from cohortmap.operators.windows import ENTRY_KEY, join_events_in_window

TIME_AT_RISK = (0, 365)


def _not_null_flag(col_name: str) -> Column:
    """Return 1 where the column is not null, else 0."""
    return col(col_name).isNotNull().cast("int")


def entries_to_events(entries: DataFrame) -> DataFrame:
    """Convert cohort entries to the event schema, using the cohort start date as the event date."""
    renamed = entries.withColumnsRenamed(
        {"subject_id": "person_id", "cohort_start_date": "event_date"}
    )
    return renamed.drop("cohort_end_date")


def label_at_any_time(df: DataFrame, outcome_entries: DataFrame) -> DataFrame:
    """Add `outcome`: 1 if the subject is in the outcome cohort at any date, even before the index date."""
    cases = (
        outcome_entries.select("subject_id").distinct().withColumn("outcome", lit(1))
    )
    return df.join(cases, "subject_id", "left").withColumn(
        "outcome", _not_null_flag("outcome")
    )


def label_in_time_at_risk(
    entries: DataFrame,
    outcome_events: DataFrame,
    risk_window: Sequence[int | None] = TIME_AT_RISK,
) -> DataFrame:
    """Add `outcome` (1 if an outcome event falls in `risk_window`, in days from the index date) and `days_to_outcome`.

    Pass `entries_to_events` of a first-event cohort to count first outcomes only, or all qualifying events
    to count recurrences too.
    """
    earliest_outcomes = (
        join_events_in_window(
            entries.select(*ENTRY_KEY),
            outcome_events.select("person_id", "event_date"),
            *risk_window,
        )
        .groupBy(*ENTRY_KEY)
        .agg(F.min("day").alias("days_to_outcome"))
    )
    return entries.join(earliest_outcomes, ENTRY_KEY, "left").select(
        *entries.columns,
        _not_null_flag("days_to_outcome").alias("outcome"),
        "days_to_outcome",
    )


def label_first_events(
    qualifying_events: DataFrame,
    target_id: int,
    outcome_id: int,
    risk_window: Sequence[int] = TIME_AT_RISK,
) -> DataFrame:
    """Build a first-event target cohort's entries and time-at-risk labels from observed target and outcome events.

    Returns `outcome` and `days_to_outcome`, which include recurrences, and `first_outcome_day`, the day offset of
    the subject's first-ever outcome. Uses a single aggregation and no join. The aggregation buffer holds a person's
    distinct outcome dates, so its size is bounded by the number of calendar days.
    """

    def date_for_cohort(cohort_id: int, date_col: str = "event_date") -> Column:
        return when(col("cohort_definition_id") == cohort_id, col(date_col))

    # A later event never has an earlier exit date, so both minima belong to the same event.
    return (
        qualifying_events.groupBy(col("person_id").alias("subject_id"))
        .agg(
            F.min(date_for_cohort(target_id)).alias("cohort_start_date"),
            F.min(date_for_cohort(target_id, "exit_date")).alias("cohort_end_date"),
            collect_set(date_for_cohort(outcome_id)).alias("dates"),
        )
        .filter("cohort_start_date IS NOT NULL")
        .withColumn(
            "days", transform("dates", lambda date: datediff(date, "cohort_start_date"))
        )
        .withColumn(
            "days_to_outcome",
            array_min(F.filter("days", lambda day: day.between(*risk_window))),
        )
        .select(
            *ENTRY_KEY,
            "cohort_end_date",
            _not_null_flag("days_to_outcome").alias("outcome"),
            "days_to_outcome",
            array_min("days").alias("first_outcome_day"),
        )
    )


def with_outcome_timings(
    entries: DataFrame, cohorts: DataFrame, risk_window: Sequence[int] = TIME_AT_RISK
) -> DataFrame:
    """Add `timings`, a map from cohort ID to a struct of `days_to_outcome` (within the time at risk) and `is_prior`.

    The map is sparse: it holds only cohorts the subject is in, which keeps the shuffle small for a full cohort library.
    """
    day = col("day")
    timing = struct("cohort_definition_id", struct("days_to_outcome", "is_prior"))
    timings = (
        join_events_in_window(
            entries.select(*ENTRY_KEY),
            entries_to_events(cohorts),
            last_day=risk_window[1],
        )
        .groupBy(*ENTRY_KEY, "cohort_definition_id")
        .agg(
            F.min(when(day >= risk_window[0], day)).alias("days_to_outcome"),
            bool_or(day < 0).alias("is_prior"),
        )
        .groupBy(*ENTRY_KEY)
        .agg(map_from_entries(collect_list(timing)).alias("timings"))
    )
    return entries.join(timings, ENTRY_KEY, "left")


def outcome_label(outcome_id: int | Column) -> Column:
    """Return the binary label for one outcome cohort, from the `timings` column added by `with_outcome_timings`."""
    return col("timings")[outcome_id]["days_to_outcome"].isNotNull().cast("int")


def label_many_outcomes(
    entries: DataFrame,
    cohorts: DataFrame,
    outcome_ids: Sequence[int],
    risk_window: Sequence[int] = TIME_AT_RISK,
) -> DataFrame:
    """Return one row per entry and outcome cohort, with `outcome`, `days_to_outcome` and `prior_outcome`."""
    outcome_id = col("outcome_definition_id")
    timing = col("timings")[outcome_id]
    return (
        with_outcome_timings(entries, cohorts, risk_window)
        .withColumn(
            "outcome_definition_id",
            explode(lit(list(outcome_ids)).cast("array<bigint>")),
        )
        .select(
            *ENTRY_KEY,
            outcome_id,
            outcome_label(outcome_id).alias("outcome"),
            timing["days_to_outcome"].alias("days_to_outcome"),
            zeroifnull(timing["is_prior"].cast("int")).alias("prior_outcome"),
        )
    )


def summarize_outcome_timing(
    labels: DataFrame, last_day: int = TIME_AT_RISK[1]
) -> DataFrame:
    """Count subjects from `label_first_events` by the `timing` of their first outcome, with each group's share."""
    day = col("first_outcome_day")
    timing_conditions = {
        "before": day < 0,
        "index_day": day == 0,
        "within_year": day.between(1, last_day),
        "later": day > last_day,
        "none": day.isNull(),
    }
    summaries = [
        struct(
            lit(timing).alias("timing"),
            count_if(condition).alias("subject_count"),
            try_divide(count_if(condition), count("*")).alias("share"),
            count_if(condition & (col("outcome") == 1)).alias("at_risk_positives"),
        )
        for timing, condition in timing_conditions.items()
    ]
    return (
        labels.agg(array(*summaries).alias("rows"))
        .select(inline("rows"))
        .filter("subject_count > 0")
    )


def cumulative_incidence(
    labels: DataFrame, stratum: str, last_day: int = TIME_AT_RISK[1]
) -> DataFrame:
    """Compute the Kaplan-Meier cumulative incidence per stratum, for each day with an outcome or censoring.

    Each subject from `label_first_events` is followed until the outcome, the cohort end date or `last_day`, whichever
    is first. Subjects are pre-aggregated by that day, so each window partition has at most one row per day.
    """
    follow_up_days = least(
        "days_to_outcome",
        datediff("cohort_end_date", "cohort_start_date"),
        lit(last_day),
    )
    is_case = col("days_to_outcome").eqNullSafe(follow_up_days)
    stratum_window = Window.partitionBy(stratum)
    survival = product(1 - col("cases") / col("at_risk")).over(
        stratum_window.orderBy("day")
    )
    return (
        labels.groupBy(stratum, follow_up_days.alias("day"))
        .agg(count_if(is_case).alias("cases"), count_if(~is_case).alias("censored"))
        .withColumn(
            "at_risk",
            F.sum(col("cases") + col("censored")).over(
                stratum_window.orderBy(desc("day"))
            ),
        )
        .select(
            stratum,
            "day",
            "at_risk",
            "cases",
            "censored",
            (1 - survival).alias("cumulative_incidence"),
        )
    )
