"""Column-pruned copies of event tables, sorted by person, for jobs that repeatedly look up a few patients."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortmap.session import run_in_parallel
from cohortmap.sources.clinical import ClinicalSource, EventTable
from cohortmap.sources.sorted_tables import build_key_prefilter
from cohortmap.sources.upsert_table import UpsertTable


class EventHistory:
    """One `UpsertTable` per event table, keyed by person and event id so that adding a batch is idempotent."""

    def __init__(self, spark: SparkSession, path: str, tables: Sequence[EventTable]):
        self.spark = spark
        self._copies = {
            table: UpsertTable(
                spark, f"{path}/{table.name}", [table.person_column, *table.identity]
            )
            for table in tables
        }

    def missing(self) -> list[EventTable]:
        return [
            table
            for table, upsert_table in self._copies.items()
            if not upsert_table.is_started()
        ]

    def rewrite(self, source: ClinicalSource, tables: Sequence[EventTable]) -> None:
        """Overwrite the copies of the given tables with their rows from `source`."""

        def rewrite_table(table: EventTable) -> None:
            self._copies[table].rewrite(source.read(table.name, table.columns))

        run_in_parallel(self.spark, rewrite_table, tables)

    def add(
        self,
        batch: ClinicalSource,
        tables: Sequence[EventTable],
        update_no: int | None = None,
    ) -> None:
        def upsert_rows(table: EventTable) -> None:
            self._copies[table].upsert(batch.read(table.name, table.columns), update_no)

        run_in_parallel(self.spark, upsert_rows, tables)

    def around(self, subjects_df: DataFrame, source: ClinicalSource) -> ClinicalSource:
        """Return a source whose event tables are prefiltered on the `subject_id` values in `subjects_df`.

        All rows of those subjects are included, while most Parquet pages of other patients are skipped.
        """
        person_columns = {table.person_column for table in self._copies}
        prefilters = {
            name: build_key_prefilter(subjects_df.select("subject_id").toDF(name), name)
            for name in person_columns
        }

        def read_prefiltered(table: EventTable) -> tuple[str, DataFrame]:
            return table.name, self._copies[table].read(
                where=prefilters[table.person_column]
            )

        return source.replacing(
            dict(run_in_parallel(self.spark, read_prefiltered, self._copies))
        )
