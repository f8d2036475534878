"""Narrow a cohort after entry: inclusion rules, censoring events and a study period.

All functions take the entries of one cohort: `subject_id`, `cohort_start_date` and `cohort_end_date`.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from cohortmap.frames import union_all
from cohortmap.functions.numbers import in_range
from cohortmap.operators.windows import ENTRY_KEY, join_events_in_window


@dataclass(frozen=True)
class CountRule:
    """An inclusion rule requiring `at_least` to `at_most` distinct events from `first_day` to `last_day`.

    `name` is the output column for the count. A bound of None means unbounded.
    """

    name: str
    events: DataFrame
    first_day: int | None
    last_day: int | None
    at_least: int = 0
    at_most: int | None = None

    @property
    def is_met(self) -> Column:
        return in_range(col(self.name), self.at_least, self.at_most)


def with_rule_counts(entries: DataFrame, rules: Sequence[CountRule]) -> DataFrame:
    """Add an event count column per rule, defaulting to 0. All rules share one join and one aggregation."""
    events = union_all(
        rule.events.select(
            "person_id", "event_id", "event_date", lit(rule_no).alias("rule_no")
        )
        for rule_no, rule in enumerate(rules)
    )
    in_window = coalesce(
        *[
            when(
                col("rule_no") == rule_no,
                in_range(col("day"), rule.first_day, rule.last_day),
            )
            for rule_no, rule in enumerate(rules)
        ]
    )
    first_days = [rule.first_day for rule in rules]
    last_days = [rule.last_day for rule in rules]
    window_bounds = None if None in first_days else min(first_days), (
        None if None in last_days else max(last_days)
    )
    counts = (
        join_events_in_window(entries.select(*ENTRY_KEY), events, *window_bounds)
        .filter(in_window)
        .select(*ENTRY_KEY, "rule_no", "event_id")
        .distinct()
        .groupBy(*ENTRY_KEY)
        .agg(
            *[
                count_if(col("rule_no") == rule_no).alias(rule.name)
                for rule_no, rule in enumerate(rules)
            ]
        )
    )
    return entries.join(counts, ENTRY_KEY, "left").fillna(
        0, [rule.name for rule in rules]
    )


def apply_inclusion_rules(entries: DataFrame, rules: Sequence[CountRule]) -> DataFrame:
    """Return the entries that satisfy every rule, with a count column per rule."""
    return with_rule_counts(entries, rules).filter(
        reduce(and_, (rule.is_met for rule in rules))
    )


def count_leading_passes(conditions: Iterable[Column]) -> Column:
    """Count the conditions a row satisfies before the first one it fails."""
    return sum(
        (all_passed.cast("int") for all_passed in accumulate(conditions, and_)), lit(0)
    )


def compute_attrition(person_steps: DataFrame, num_steps: int) -> DataFrame:
    """Count the persons `remaining` and `removed` at each step (1-based), given rows of `person_id` and `step`."""
    furthest_step = col("furthest_step")
    summaries = [
        struct(
            lit(step_no).alias("step_no"),
            count_if(furthest_step >= step_no).alias("remaining"),
            count_if(furthest_step == step_no - 1).alias("removed"),
        )
        for step_no in range(1, num_steps + 1)
    ]
    persons = person_steps.groupBy("person_id").agg(
        F.max("step").alias("furthest_step")
    )
    return persons.agg(array(*summaries).alias("steps")).select(inline("steps"))


def attrition(
    candidate_events: DataFrame, entries: DataFrame, rules: Sequence[CountRule]
) -> DataFrame:
    """Compute cohort attrition: step 1 requires a candidate event, step 2 an entry, and each later step a rule."""
    last_step = 2 + count_leading_passes(rule.is_met for rule in rules)
    entry_steps = with_rule_counts(entries, rules).select("subject_id", last_step)
    return compute_attrition(
        candidate_events.selectExpr("person_id", "1 AS step").union(entry_steps),
        2 + len(rules),
    )


def censor_at_events(entries: DataFrame, events: DataFrame) -> DataFrame:
    """End each entry at the subject's first event within it, if any, and flag it as `censored`. All entries are kept."""
    first_events = (
        join_events_in_window(
            entries, events.select("person_id", "event_date"), first_day=0
        )
        .filter("event_date <= cohort_end_date")
        .groupBy(*ENTRY_KEY)
        .agg(F.min("event_date").alias("censor_date"))
    )
    return (
        entries.join(first_events.hint("merge"), ENTRY_KEY, "left")
        .withColumn("cohort_end_date", least("cohort_end_date", "censor_date"))
        .withColumn("censored", col("censor_date").isNotNull())
        .drop("censor_date")
    )


def clip_to_period(
    entries: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Clip entries to a date range, flag those changed as `clipped`, and drop those entirely outside it."""
    new_start = greatest("cohort_start_date", lit(start).cast("date"))
    new_end = least("cohort_end_date", lit(end).cast("date"))
    is_clipped = (new_start != col("cohort_start_date")) | (
        new_end != col("cohort_end_date")
    )
    return entries.withColumns(
        {
            "cohort_start_date": new_start,
            "cohort_end_date": new_end,
            "clipped": is_clipped,
        }
    ).filter("cohort_start_date <= cohort_end_date")
