"""Incrementally update regional counts and their normalized map values from a stream of census lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cohortmap.operators.regions import (
    EDUCATION,
    REGION_VARIABLE,
    CensusMeasure,
    count_by_category,
    with_normalized_count,
)
from cohortmap.sources.census import CensusSource
from cohortmap.sources.upsert_table import UpsertTable
from cohortmap.streaming.arrivals import each_batch

COUNT_KEY = ("region", "category")


def maintain_region_counts(
    lines_df: DataFrame,
    codebook_files_df: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    measure: CensusMeasure = EDUCATION,
) -> DataStreamWriter:
    """Maintain `person_count` and `norm_count` in a table keyed by `COUNT_KEY`.

    One changed count can rescale a whole category, so every batch rewrites all regions, of which there are few.
    """
    people_df = CensusSource(lines_df, codebook_files_df).columns(
        region=REGION_VARIABLE, code=measure.variable
    )

    def upsert_counts(counts_df: DataFrame, batch_id: int) -> None:
        table.upsert(with_normalized_count(counts_df), batch_id)

    return each_batch(
        count_by_category(people_df, measure), upsert_counts, checkpoint, "complete"
    )
