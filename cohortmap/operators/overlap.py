"""Pairwise patient overlap between the cohorts in a library."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    col,
    collect_set,
    count,
    expr,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

# Two entries overlap if and only if both are active on the earlier of their end dates. A subject's entries
# usually end on the same date, at the end of an observation period, so there are few dates to check.
_CONCURRENT_COHORT_SETS_SQL = """
    array_distinct(transform(array_distinct(entries.cohort_end_date), day ->
        filter(entries, entry -> day BETWEEN entry.cohort_start_date AND entry.cohort_end_date)
            .cohort_definition_id))
"""
_CONCURRENT_WITH_A_SQL = """
    filter(
        array_distinct(flatten(filter(open_together, open -> array_contains(open, cohort_a)))),
        cohort -> cohort >= cohort_a)
"""


def compute_cohort_overlap(entries: DataFrame) -> DataFrame:
    """Compute shared and concurrent subject counts and the Jaccard index for each cohort pair sharing a subject.

    To avoid a self-join, each subject is aggregated to a membership pattern (their cohorts, and which of those
    are concurrent). Identical patterns are counted before being exploded into cohort pairs. A subject's entries
    within a cohort do not overlap, so their count is bounded by the number of calendar days.
    """
    entry = struct("cohort_definition_id", "cohort_start_date", "cohort_end_date")
    pattern_counts = (
        entries.groupBy("subject_id")
        .agg(sort_array(collect_set(entry)).alias("entries"))
        .groupBy(
            array_distinct("entries.cohort_definition_id").alias("cohorts"),
            sort_array(expr(_CONCURRENT_COHORT_SETS_SQL)).alias("open_together"),
        )
        .agg(count("*").alias("subjects"))
    )
    # array_union preserves element order, so the concurrent cohorts come first.
    is_concurrent = col("place") < col("concurrent_count")
    cohorts_from_a = expr("slice(cohorts, place_a + 1, size(cohorts))")
    pair_counts = (
        pattern_counts.select("*", posexplode("cohorts").alias("place_a", "cohort_a"))
        .withColumn("concurrent", expr(_CONCURRENT_WITH_A_SQL))
        .withColumn("concurrent_count", size("concurrent"))
        .select(
            "*",
            posexplode(array_union("concurrent", cohorts_from_a)).alias(
                "place", "cohort_b"
            ),
        )
        .groupBy("cohort_a", "cohort_b")
        .agg(
            F.sum("subjects").alias("shared_subjects"),
            F.sum(when(is_concurrent, col("subjects")).otherwise(0)).alias(
                "concurrent_subjects"
            ),
        )
    )
    # A cohort's largest overlap is with itself, so these maxima are the cohort sizes.
    size_a, size_b = (
        F.max("shared_subjects").over(Window.partitionBy(key))
        for key in pair_counts.columns[:2]
    )
    shared = col("shared_subjects")
    return pair_counts.withColumn(
        "jaccard", shared / (size_a + size_b - shared)
    ).filter("cohort_a < cohort_b")
