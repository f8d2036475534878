"""Data-skipping filters for looking up keys in a sorted table without a full scan.

Parquet stores min/max statistics for every page. When a table is sorted by its key, a pushed-down predicate on
that key skips all pages except those containing the requested rows.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright

SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

# Every scanned row is evaluated against each range, so more ranges would cost more than they save.
_MAX_RANGES = 256

# Each pass over the keys splits every non-empty bucket into 256, which bounds the data collected to the driver.
_BITS_PER_PASS = 8


def build_range_filter(column: str, ranges: Sequence[tuple]) -> Column:
    """Build a predicate matching any of the inclusive (low, high) ranges that can be pushed down to Parquet pages."""
    if len(ranges) < 2:
        return col(column).between(*ranges[0]) if ranges else lit(False)
    return build_range_filter(column, ranges[: len(ranges) // 2]) | build_range_filter(
        column, ranges[len(ranges) // 2 :]
    )


def compute_covering_ranges(values: Iterable[int]) -> list[tuple[int, int]]:
    """Return at most `_MAX_RANGES` inclusive ranges that cover all values, splitting at the largest gaps."""
    values = sorted(values)
    gaps = [
        (current - previous, i)
        for i, (previous, current) in enumerate(zip(values, values[1:]), 1)
    ]
    splits = sorted(
        i for gap, i in sorted(gaps, reverse=True)[: _MAX_RANGES - 1] if gap > 1
    )
    return [
        (values[start], values[end - 1])
        for start, end in zip([0, *splits], [*splits, len(values)])
        if start < end
    ]


def build_key_prefilter(keys_df: DataFrame, column: str) -> Column:
    """Build a predicate that covers the given integer keys: exactly for a small set, by bucket for a large one.

    A bucket groups keys that differ only in their low-order bits. The smallest bucket size with few enough non-empty
    buckets is used, so most of the table is still skipped for any number of keys in a few clusters, or with an outlier.
    """
    keys_df = keys_df.select(col(column).cast("bigint").alias("key")).dropna()
    num_keys, min_key, max_key = keys_df.agg(
        count("*"), F.min("key"), F.max("key")
    ).first()
    shift = 0
    if num_keys > _MAX_RANGES << _BITS_PER_PASS:
        shift = next(
            bits
            for bits in range(0, 64, 2)
            if (max_key >> bits) - (min_key >> bits) < _MAX_RANGES
        )
    while True:
        shift = max(shift - _BITS_PER_PASS, 0)
        buckets = set(
            keys_df.select(shiftright("key", shift)).distinct().toArrow()[0].to_pylist()
        )
        if shift == 0 or len(buckets) > _MAX_RANGES:
            break
    while len(buckets) > _MAX_RANGES:
        shift, buckets = shift + 2, {bucket >> 2 for bucket in buckets}
    return build_range_filter(
        column,
        [
            (low << shift, ((high + 1) << shift) - 1)
            for low, high in compute_covering_ranges(buckets)
        ],
    )
