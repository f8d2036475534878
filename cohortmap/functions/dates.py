"""Date arithmetic that is independent of the session time zone and the run date."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, greatest, unix_seconds

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def coalesce_end_date(start: Column, end: Column) -> Column:
    """Return an interval's end date, falling back to `start` if `end` is null or earlier than `start`."""
    return greatest(start, end)


def age_in_year(year: Column, year_of_birth: Column) -> Column:
    """Return the age reached in a calendar year. Implausible birth years intentionally yield implausible ages."""
    return year.cast("bigint") - year_of_birth
