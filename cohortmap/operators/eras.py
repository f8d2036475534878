"""Merge overlapping or nearby intervals into eras (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, explode, lit

from cohortmap.functions.dates import coalesce_end_date


def to_intervals(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each event to an interval with the schema that `collapse_eras` expects."""
    return events.select(
        *keys,
        col("event_date").alias("era_start_date"),
        coalesce_end_date(col("event_date"), col("event_end_date")).alias(
            "era_end_date"
        ),
        lit(1).cast("bigint").alias("event_count"),
    )


def to_deduplicated_intervals(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `to_intervals`, but deduplicate events with the same keys, `event_id` and dates."""
    return to_intervals(events, [*keys, "event_id"]).distinct().drop("event_id")


def collapse_eras(
    intervals: DataFrame,
    keys: Sequence[str],
    pad_days: int | Column | Sequence[int] = 0,
) -> DataFrame:
    """Merge each key's intervals (`era_start_date`, `era_end_date`, `event_count`) into eras with the same schema.

    An interval starts a new era only if it begins more than `pad_days` after the latest end of all earlier
    ones. Eras are intervals themselves, so stored eras can be merged with new events. `pad_days` may be an
    expression over the keys, or a sequence of values to compare, which adds a `pad_days` column.

    Intervals are pre-aggregated to one row per start date, so the number of distinct dates bounds the rows
    that a task sorts for one key.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("era_start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_intervals = (
        intervals.groupBy(*keys, "era_start_date")
        .agg(
            F.max("era_end_date").alias("era_end_date"),
            F.sum("event_count").alias("event_count"),
        )
        .withColumn(
            "gap_days",
            datediff("era_start_date", F.max("era_end_date").over(preceding_window)),
        )
    )
    if isinstance(pad_days, Sequence):
        daily_intervals = daily_intervals.withColumn(
            "pad_days", explode(lit(list(pad_days)))
        )
        keys = [*keys, "pad_days"]
        pad_days = col("pad_days")

    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("era_start_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        daily_intervals.withColumn(
            "era_no", count_if(col("gap_days") > pad_days).over(cumulative_window)
        )
        .groupBy(*keys, "era_no")
        .agg(
            F.min("era_start_date").alias("era_start_date"),
            F.max("era_end_date").alias("era_end_date"),
            F.sum("event_count").alias("event_count"),
        )
        .drop("era_no")
    )
