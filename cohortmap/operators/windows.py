"""Interval join between cohort entries and their subjects' events."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    unix_date,
    xxhash64,
)

from cohortmap.functions.numbers import in_range
from cohortmap.operators.joins import fits_broadcast, is_estimated_small, lookup_join
from cohortmap.operators.key_filter import prefilter_by_key_hash

# A subject may enter a cohort more than once; each entry has its own index date and its own windows.
ENTRY_KEY = ["subject_id", "cohort_start_date"]

# Approximate number of date buckets per window when prefiltering events.
_BUCKETS_PER_WINDOW = 4


def join_events_in_window(
    entries: DataFrame,
    events: DataFrame,
    first_day: int | None = None,
    last_day: int | None = None,
    hot_person_loader: Callable[[], Mapping] | None = None,
) -> DataFrame:
    """Join each entry to its subject's events from `first_day` to `last_day`, inclusive.

    Day 0 is the entry's index date, `cohort_start_date`; None leaves that side unbounded. The result has the
    columns of both inputs plus the event's `day` offset. If the entries are too large to broadcast, events far from
    all of their person's windows are dropped before the shuffle, and the keys from `hot_person_loader` are salted.
    """
    if not events.isStreaming and not is_estimated_small(events):
        events = _prefilter_events(events, entries, first_day, last_day)
    return (
        lookup_join(
            events.withColumnRenamed("person_id", "subject_id"),
            entries,
            "subject_id",
            hot=hot_person_loader,
        )
        .withColumn("day", datediff("event_date", "cohort_start_date"))
        .filter(in_range(col("day"), first_day, last_day))
    )


def _prefilter_events(
    events: DataFrame, entries: DataFrame, first_day: int | None, last_day: int | None
) -> DataFrame:
    """Return a superset of the in-window events. Literal date bounds allow predicate pushdown and file skipping."""
    index_day = unix_date("cohort_start_date")
    entry_count, min_index_day, max_index_day = entries.agg(
        count("*"), F.min(index_day), F.max(index_day)
    ).first()
    if min_index_day is None:
        return events.filter(lit(False))
    min_date = (
        None
        if first_day is None
        else date_from_unix_date(lit(min_index_day + first_day))
    )
    max_date = (
        None if last_day is None else date_from_unix_date(lit(max_index_day + last_day))
    )
    events_in_range = events.filter(in_range(col("event_date"), min_date, max_date))
    if fits_broadcast(entries):
        return events_in_range

    person_id = col("person_id").cast("bigint")
    subject_id = col("subject_id").cast("bigint")
    if first_day is None or last_day is None or first_day > last_day:
        return prefilter_by_key_hash(
            events_in_range,
            xxhash64(person_id),
            entries.select(xxhash64(subject_id).alias("key_hash")),
            entry_count,
        )
    bucket_width = 1 + (last_day - first_day) // _BUCKETS_PER_WINDOW
    window_buckets = sequence(
        floor((index_day + first_day) / bucket_width),
        floor((index_day + last_day) / bucket_width),
    )
    entry_hashes = entries.withColumn("stretch", explode(window_buckets)).select(
        xxhash64(subject_id, "stretch").alias("key_hash")
    )
    event_hash = xxhash64(person_id, floor(unix_date("event_date") / bucket_width))
    return prefilter_by_key_hash(
        events_in_range,
        event_hash,
        entry_hashes,
        entry_count * (_BUCKETS_PER_WINDOW + 1),
    )
