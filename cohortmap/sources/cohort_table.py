"""The persisted cohort table: plain Parquet, partitioned by cohort id."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortmap.errors import IncompleteOutputError, SettingsError
from cohortmap.frames import create_small_dataframe
from cohortmap.sources.files import exists, overwrite_output
from cohortmap.sources.workspace import materialize

log = logging.getLogger(__name__)

COHORT_ID = "cohort_definition_id"
ENTRY_COLUMNS = ("subject_id", "cohort_start_date", "cohort_end_date")
COHORT_COLUMNS = (COHORT_ID, *ENTRY_COLUMNS)

# Key for incremental updates: all of a subject's entries in one cohort are replaced together.
COHORT_KEY = ("subject_id", COHORT_ID)

_ENTRY_SCHEMA = "subject_id bigint, cohort_start_date date, cohort_end_date date"
_COHORT_SCHEMA = f"{COHORT_ID} bigint, {_ENTRY_SCHEMA}"


class CohortTable:
    """Cohort entries, with one partition per cohort. Writing one cohort never modifies another's files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _folder(self, cohort_id: int) -> str:
        return f"{self.path}/{COHORT_ID}={cohort_id:d}"

    def is_stored(self, cohort_id: int) -> bool:
        """Return whether a cohort has been written, even if empty. Its partition exists only once a write commits."""
        return exists(self.spark, self._folder(cohort_id))

    def require_stored(self, cohort_ids: Collection[int]) -> None:
        for cohort_id in cohort_ids:
            if not self.is_stored(cohort_id):
                raise IncompleteOutputError(
                    f"Cohort {cohort_id} has not been stored in {self.path}"
                )

    def read(self, cohort_ids: Collection[int] | None = None) -> DataFrame:
        """Read the entries of the given cohorts (all by default). The result is empty before the first write."""
        if not exists(self.spark, self.path):
            return create_small_dataframe(self.spark, [], _COHORT_SCHEMA)
        entries_df = (
            self.spark.read.schema(_COHORT_SCHEMA)
            .parquet(self.path)
            .select(*COHORT_COLUMNS)
        )
        return (
            entries_df
            if cohort_ids is None
            else entries_df.filter(col(COHORT_ID).isin(list(cohort_ids)))
        )

    def cohort(self, cohort_id: int) -> DataFrame:
        """Read the entries of one cohort. Raise if it was never stored, rather than treating it as empty."""
        self.require_stored([cohort_id])
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(self._folder(cohort_id))

    def append(self, entries_df: DataFrame, cohort_id: int) -> None:
        """Append entries as a new cohort. An existing id is rejected so that a rerun cannot duplicate rows."""
        if self.is_stored(cohort_id):
            raise SettingsError(
                f"Cohort {cohort_id} is already stored in {self.path}; replace it instead"
            )
        cohort_df = entries_df.select(lit(cohort_id).alias(COHORT_ID), *ENTRY_COLUMNS)
        cohort_df.write.partitionBy(COHORT_ID).mode("append").parquet(self.path)
        if not self.is_stored(cohort_id):
            self._store_as_empty(cohort_id)

    def _store_as_empty(self, cohort_id: int) -> None:
        overwrite_output(
            create_small_dataframe(self.spark, [], _ENTRY_SCHEMA),
            self._folder(cohort_id),
        )

    def replace(
        self, entries_df: DataFrame, cohort_ids: Collection[int]
    ) -> dict[int, int]:
        """Overwrite the given cohorts with their rows from `entries_df` and return the row count per cohort.

        The entries are materialized before any stored data is modified, so a failed build loses no data
        and `entries_df` may itself be derived from this table.
        """
        staged_df = materialize(
            entries_df.filter(col(COHORT_ID).isin(list(cohort_ids))).select(
                *COHORT_COLUMNS
            )
        )
        row_counts = dict.fromkeys(cohort_ids, 0) | dict(
            staged_df.groupBy(COHORT_ID).count().collect()
        )
        # Rebalance to split large cohorts and coalesce small ones, avoiding one file per task for every cohort.
        writer = staged_df.hint("rebalance", COHORT_ID).write.partitionBy(COHORT_ID)
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )
        for cohort_id, row_count in row_counts.items():
            # Dynamic partition overwrite skips a cohort that is now empty, which would leave stale rows.
            if row_count == 0:
                self._store_as_empty(cohort_id)
            log.info("Cohort %d: %d rows stored in %s", cohort_id, row_count, self.path)
        return row_counts
