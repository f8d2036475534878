"""Exactly-once ingestion of streaming events."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.streaming import DataStreamWriter

from cohortmap.frames import create_small_dataframe
from cohortmap.functions.dates import utc_date
from cohortmap.sources.clinical import EventTable
from cohortmap.sources.files import exists, list_names
from cohortmap.sources.sorted_tables import (
    SMALL_PAGE_OPTIONS,
    compute_covering_ranges,
    build_range_filter,
)
from cohortmap.sources.workspace import materialize
from cohortmap.streaming.arrivals import each_batch


class EventStore:
    """A Parquet table with one row per event ID, partitioned by load month and sorted by load date.

    Duplicates share a load timestamp, so each batch reads only the pages for its own load dates and semi-joins the
    stored IDs to its own. The stream is therefore stateless but still drops duplicates that arrive years later.
    """

    def __init__(self, spark: SparkSession, path: str, table: EventTable):
        self.spark = spark
        self.path = path
        self.table = table
        self._columns = table.columns | (
            {table.end_column: "date"} if table.end_column else {}
        )

    def _schema(self, **extra_columns: str) -> str:
        return ", ".join(
            f"{name} {data_type}"
            for name, data_type in (self._columns | extra_columns).items()
        )

    @property
    def arrival_schema(self) -> str:
        """The schema of this store's input files."""
        return self._schema(loaded_at="timestamp")

    def _stored(self, months: Iterable[date] | None = None) -> DataFrame:
        """Read the stored rows. If `months` is given, other partitions are pruned before their files are listed."""
        schema = self._schema(load_date="date", batch_no="bigint")
        partitions = (
            set(list_names(self.spark, self.path))
            if exists(self.spark, self.path)
            else set()
        )
        if months is not None:
            partitions &= {f"load_month={month}" for month in months}
        if not partitions:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{partition}" for partition in sorted(partitions)]
        )

    def loaded_on(self, load_dates: Collection[date]) -> DataFrame:
        """Return the rows stored for `load_dates`, with `batch_no`. A very large set of dates may also match others."""
        ranges = [
            tuple(map(date.fromordinal, bounds))
            for bounds in compute_covering_ranges(
                [day.toordinal() for day in load_dates]
            )
        ]
        return self._stored({day.replace(day=1) for day in load_dates}).filter(
            build_range_filter("load_date", ranges)
        )

    def read(self) -> DataFrame:
        """Return the stored events, with the UTC `load_date` in place of `loaded_at`."""
        return self._stored().drop("batch_no")

    def append_new(self, batch_df: DataFrame, batch_id: int) -> list[date]:
        """Append the events that are not already stored and return the batch's load dates.

        Replaying a batch appends only the rows that an interrupted write missed.
        """
        id_column = self.table.id_column
        events_df = batch_df.select(
            *self._columns, utc_date(col("loaded_at")).alias("load_date")
        )
        # Materialize for accurate size statistics, so a small batch is broadcast and the stored IDs are not shuffled.
        events_df = materialize(events_df.dropDuplicates([id_column]))
        load_dates = [
            day for (day,) in events_df.select("load_date").distinct().collect()
        ]
        if not load_dates:
            return []
        existing_df = self.loaded_on(load_dates).join(events_df, id_column, "left_semi")
        (
            events_df.join(existing_df, id_column, "left_anti")
            .withColumns(
                {
                    "batch_no": lit(batch_id).cast("bigint"),
                    "load_month": trunc("load_date", "month"),
                }
            )
            .hint("rebalance", "load_month")
            .sortWithinPartitions("load_month", "load_date")
            .write.partitionBy("load_month")
            .options(**SMALL_PAGE_OPTIONS)
            .mode("append")
            .parquet(self.path)
        )
        return load_dates

    def keep_new(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch and return the events first seen in it. Replaying the batch returns the same events."""
        return self.loaded_on(self.append_new(batch_df, batch_id)).filter(
            col("batch_no") == batch_id
        )


def ingest_events(
    events_df: DataFrame, store: EventStore, checkpoint: str
) -> DataStreamWriter:
    """Append a stream of events to a store exactly once, even with duplicates, late data or replayed batches."""
    return each_batch(events_df, store.append_new, checkpoint)
