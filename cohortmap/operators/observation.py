"""Observation periods: the date ranges during which a patient's care is recorded."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, unix_date

from cohortmap.operators.joins import lookup_join, register_row_bound


def remove_nested_periods(periods: DataFrame) -> DataFrame:
    """Drop periods contained in another, and return `observed_from`, `exit_date` and the person's `next_start`.

    Any event that matches a nested period also matches the enclosing one, so results are unaffected. At most one
    period remains per person and start date, regardless of input size, and end dates increase with start dates.
    """
    person_window = Window.partitionBy("person_id").orderBy("observed_from")
    outer_periods = (
        periods.groupBy(
            "person_id", col("observation_period_start_date").alias("observed_from")
        )
        .agg(F.max("observation_period_end_date").alias("exit_date"))
        .withColumn(
            "covered",
            F.max("exit_date").over(
                person_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter("covered IS NULL OR covered < exit_date")
        .select(
            "person_id",
            "observed_from",
            "exit_date",
            lead("observed_from").over(person_window).alias("next_start"),
        )
    )
    return register_row_bound(periods, outer_periods)


def join_observation_period(
    events: DataFrame,
    periods: DataFrame,
    prior_days: int | Column = 0,
    post_days: int | Column = 0,
    how: str = "inner",
    reduced: bool = False,
    busy_persons: Callable[[], Mapping] | None = None,
) -> DataFrame:
    """Add `observed_from` and `exit_date` from the latest-ending period that matches each event.

    `periods` must come from `remove_nested_periods`. A period matches if it covers `prior_days` before the event
    through `post_days` after it; adjacent periods are not merged. Only the last period that starts early enough
    can qualify, so each event matches at most one and no deduplication is needed. Unmatched events are dropped
    unless `how` is "left".

    The join still compares each event with all of that person's periods. If individual events are not needed,
    deduplicate them by date first and set `reduced`, so the work per person is bounded by the number of days.
    """
    event_day = unix_date("event_date")
    event_windows = events.withColumns(
        {"_from": event_day - prior_days, "_until": event_day + post_days}
    )
    join_condition = expr("""
        unix_date(observed_from) <= _from
        AND _until <= unix_date(exit_date)
        AND (next_start IS NULL OR _from < unix_date(next_start))""")
    joined_df = lookup_join(
        event_windows, periods, "person_id", how, join_condition, reduced, busy_persons
    )
    return joined_df.drop("_from", "_until", "next_start")
