"""The skew-aware join used for all lookups on potentially skewed keys.

A placeholder patient or a common concept can account for a large share of a table. The lookup table is broadcast
when it is small enough, which avoids shuffling the large table. Otherwise the join shuffles, and hot keys are
salted to spread their rows across tasks.
"""

import math
from collections.abc import Callable, Iterable, Mapping
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from cohortmap.functions.numbers import lookup_value

_SAMPLE_FRACTION = 0.01

# Salt buckets hash to arbitrary tasks, so each is limited to this fraction of the average rows per task.
_SALT_BUCKET_FRACTION = 1 / 8

# Lower bound on the memory Spark needs for one column of one row.
_BYTES_PER_VALUE = 8

# Number of tasks per full file split (128 MB by default), and the maximum total number of tasks.
_TASKS_PER_SPLIT, _MOST_TASKS = 8, 100_000

# Table statistics are cached for the lifetime of the DataFrame.
_row_count_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_row_bound_sources: WeakKeyDictionary[DataFrame, DataFrame] = WeakKeyDictionary()
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[str, dict]] = WeakKeyDictionary()


def _get_sql_conf(rows: DataFrame):
    """Return the session's JVM `SQLConf`, which resolves units and fallback values."""
    return rows.sparkSession._jsparkSession.sessionState().conf()


def _num_shuffle_partitions(rows: DataFrame) -> int:
    return _get_sql_conf(rows).numShufflePartitions()


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total stored size of the source tables of `rows`, skipping those of unknown size."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(
        size for size in sizes if size < _get_sql_conf(rows).defaultSizeInBytes()
    )


def repartition_by_key(
    rows: DataFrame, key: str, source_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Repartition by `key`, scaling the partition count with the stored size of `source_dfs` to keep task size stable.

    Spark sizes tasks by compressed bytes, which can put millions of narrow rows in each; chained sorts and
    aggregations then hold many copies of them. Small inputs and those of unknown size use Spark's default count.
    """
    tasks = math.ceil(
        sum(map(_estimate_input_bytes, source_dfs))
        * _TASKS_PER_SPLIT
        / _get_sql_conf(rows).filesMaxPartitionBytes()
    )
    is_large = tasks > rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(min(tasks, _MOST_TASKS), key)
        if is_large
        else rows.repartition(key)
    )


def is_estimated_small(rows: DataFrame) -> bool:
    """Whether the stored data behind `rows` is within `spark.sql.autoBroadcastJoinThreshold`.

    Filters and aggregates are assumed to remove nothing and joins to pair everything. Materialize the result of a
    join to have it judged by its true size.
    """
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` fits the broadcast threshold by both stored size and a size estimated from its row count.

    File size alone is unreliable, since millions of repetitive rows can compress to a few bytes each.
    """
    if not is_estimated_small(rows):
        return False
    count_source = _row_bound_sources.get(rows, rows)
    if count_source not in _row_count_cache:
        _row_count_cache[count_source] = count_source.count()
    size_bytes = _row_count_cache[count_source] * len(rows.columns) * _BYTES_PER_VALUE
    return size_bytes <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def register_row_bound(source_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Register the row count of `source_df` as an upper bound for `rows`, to avoid computing `rows` just to count it."""
    _row_bound_sources[rows] = source_df
    return rows


def find_hot_keys(counts: DataFrame, key: str, tasks: int | None = None) -> dict:
    """Map each key whose `count` exceeds the average rows per task to its number of salt buckets."""
    counts_with_total = counts.select(key, "count").union(
        counts.agg(lit(None), F.sum("count"))
    )
    return _collect_salt_bucket_counts(
        counts_with_total, tasks or _num_shuffle_partitions(counts)
    )


def hot_keys(rows: DataFrame, key: str, tasks: int | None = None) -> dict:
    """Estimate a table's hot keys from a sample. Sampling affects only how a join is salted, never its result."""
    counts_with_total = (
        rows.select(key).sample(_SAMPLE_FRACTION, seed=0).rollup(key).count()
    )
    return _collect_salt_bucket_counts(
        counts_with_total, tasks or _num_shuffle_partitions(rows)
    )


def _collect_salt_bucket_counts(counts_with_total: DataFrame, tasks: int) -> dict:
    """Return the number of salt buckets for each hot key.

    Fewer than `tasks` keys can exceed the average rows per task, which bounds the rows collected to the driver.
    """
    top_counts = counts_with_total.orderBy(desc("count")).take(tasks + 1)
    rows_per_task = max((count or 0 for _, count in top_counts), default=0) / tasks
    return {
        value: 2
        ** math.ceil(math.log2(count / (rows_per_task * _SALT_BUCKET_FRACTION)))
        for value, count in top_counts
        if value is not None and count > rows_per_task
    }


def sample_hot_keys(columns: Iterable[tuple[DataFrame, str]]) -> dict:
    """Return the combined hot keys of the given stored table columns. Each is sampled once and cached across joins."""
    salt_buckets = {}
    for table, column in columns:
        table_cache = _hot_key_cache.setdefault(table, {})
        if column not in table_cache:
            table_cache[column] = (
                {}
                if table.isStreaming
                else hot_keys(table.select(col(column).cast("bigint")), column)
            )
        salt_buckets |= {
            value: max(count, salt_buckets.get(value, 1))
            for value, count in table_cache[column].items()
        }
    return salt_buckets


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    also: Column | None = None,
    reduced: bool = False,
    hot: Callable[[], Mapping] | None = None,
) -> DataFrame:
    """Join a large, possibly skewed fact table to a lookup table with few rows per key.

    `how` is inner, left, left_semi or left_anti, and `also` is an additional join condition. If the join needs a
    shuffle, `hot` is called to get the hot keys; without it, `facts` is sampled. Set `reduced` if `facts` already has
    a bounded number of rows per key and needs no salting. A stream cannot be sampled, so it must be reduced or
    provide `hot`.
    """
    join_condition = (
        expr(f"{key} = _key") if also is None else expr(f"{key} = _key") & also
    )
    keyed_lookup = lookup.withColumnRenamed(key, "_key")
    if fits_broadcast(lookup):
        return facts.join(broadcast(keyed_lookup), join_condition, how).drop("_key")

    salt_buckets = (
        hot() if hot else {} if reduced or facts.isStreaming else hot_keys(facts, key)
    )
    if salt_buckets:
        facts = facts.withColumn(
            "_piece",
            1
            + pmod(_deterministic_salt(facts), lookup_value(col(key), salt_buckets, 1)),
        )
        keyed_lookup = keyed_lookup.withColumn(
            "_for_piece",
            explode(sequence(lit(1), lookup_value(col("_key"), salt_buckets, 1))),
        )
        join_condition &= expr("_piece = _for_piece")
    # Force a sort-merge join: based on the stored size of the selected columns, Spark could broadcast millions of rows.
    return facts.join(keyed_lookup.hint("merge"), join_condition, how).drop(
        "_key", "_piece", "_for_piece"
    )


def _deterministic_salt(facts: DataFrame) -> Column:
    """Return a salt that varies within a key and is stable across task retries.

    The partition ID separates even identical rows in different input partitions; date columns add variation for events.
    """
    return F.hash(
        spark_partition_id(),
        *[name for name, data_type in facts.dtypes if data_type == "date"],
    )
