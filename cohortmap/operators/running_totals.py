"""Running totals and ranks over groups too large for one task.

A plain window function would sort each group in a single task. Instead, rows are range-partitioned, each partition
is summed independently, and only the per-partition subtotals are accumulated across partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, spark_partition_id

from cohortmap.operators.joins import lookup_join
from cohortmap.sources.workspace import materialize


def with_running_totals(
    counts: DataFrame, group_col: str, order: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add `<col>_below` (the sum over lower `order` values in the group) and `<col>_total` for each value column.

    `counts` must have one row per group and order value, e.g. after aggregating by both. A frequent value
    then occupies a single row, which keeps the range partitions balanced.
    """
    # Range boundaries are sampled, so materialize the partition assignment before reading it twice.
    partitioned = materialize(
        counts.repartitionByRange(group_col, order).withColumn(
            "range_no", spark_partition_id()
        )
    )

    def sum_preceding(value_col: str, partition_cols: Sequence[str], order_col: str):
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value_col).over(window), lit(0))

    offsets = (
        partitioned.groupBy(group_col, "range_no")
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            group_col,
            "range_no",
            *[
                sum_preceding(name, [group_col], "range_no").alias(f"{name}_below")
                for name in value_cols
            ],
            *[
                F.sum(name).over(Window.partitionBy(group_col)).alias(f"{name}_total")
                for name in value_cols
            ],
        )
    )
    running_totals = {
        f"{name}_below": col(f"{name}_below")
        + sum_preceding(name, [group_col, "range_no"], order)
        for name in value_cols
    }
    return (
        partitioned.join(offsets, [group_col, "range_no"])
        .withColumns(running_totals)
        .drop("range_no")
    )


def with_rank(df: DataFrame, score_col: str, rank_col: str) -> DataFrame:
    """Add a global rank: 1 plus the number of rows with a strictly higher score."""
    df = materialize(df)
    counts = df.groupBy(lit(0).alias("everyone"), score_col).agg(
        count("*").alias("tied")
    )
    ranks = with_running_totals(counts, "everyone", score_col, ["tied"]).select(
        score_col, expr("tied_total - tied_below - tied + 1").alias(rank_col)
    )
    return lookup_join(df, ranks, score_col).select(*df.columns, rank_col)
