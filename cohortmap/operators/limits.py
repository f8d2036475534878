"""Limits on how many of a person's events become cohort entries."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, struct, unix_date, when

_LIMIT_AGGREGATES = {"First": F.min, "Last": F.max}


def select_entry_date(
    events: DataFrame, keys: Sequence[str | Column], latest: bool | Column = False
) -> DataFrame:
    """Each key's earliest or `latest` event date, with that date's `exit_date`.

    `latest` may be an expression over the keys, so that definitions with different limits share one pass. This
    is an aggregate and not a window: a person's rows are combined before they are shuffled.
    """
    day = unix_date("event_date")
    preference = when(lit(latest), -day).otherwise(day)
    return events.groupBy(*keys).agg(
        *[min_by(name, preference).alias(name) for name in ("event_date", "exit_date")]
    )


def limit_events(events: DataFrame, keys: Sequence[str], keep: str) -> DataFrame:
    """Keep each key's `First` or `Last` event with all its columns, or `All` of them.

    The other columns, in their order, settle same-day ties.
    """
    if keep == "All":
        return events
    event = struct("event_date", *events.drop(*keys, "event_date").columns)
    return (
        events.groupBy(*keys)
        .agg(_LIMIT_AGGREGATES[keep](event).alias("event"))
        .select(*keys, "event.*")
    )


def get_first_and_last_events(
    events: DataFrame,
    keys: Sequence[str],
    keep_observed: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Each key's first and last observed event, with its `limit_type`. Table and id settle same-day ties.

    Events are reduced to the two candidates of each day before `keep_observed` filters the days and adds their
    `exit_date`.
    """
    event = struct("event_table", "event_id")
    days = events.groupBy(*keys, "event_date").agg(
        *[pick(event).alias(limit) for limit, pick in _LIMIT_AGGREGATES.items()]
    )
    return (
        keep_observed(days)
        .groupBy(*keys)
        .agg(
            *[
                pick(struct("event_date", "exit_date", f"{limit}.*")).alias(limit)
                for limit, pick in _LIMIT_AGGREGATES.items()
            ]
        )
        .unpivot(list(keys), list(_LIMIT_AGGREGATES), "limit_type", "event")
        .select(*keys, "limit_type", "event.*")
    )
