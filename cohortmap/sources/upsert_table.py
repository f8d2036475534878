"""A merge-on-read Parquet table whose upsert cost scales with the size of the update, not the table.

Each update writes only its changed rows to a numbered folder, and reads resolve each key from the latest committed
folder that contains it. Earlier updates are immutable, so an interrupted write loses no data, existing DataFrames
keep a consistent snapshot, and retrying the last update with the same number is idempotent. Files are sorted by the
first key column, so looking up a few of its values skips nearly all pages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, rank

from cohortmap.errors import IncompleteOutputError, SettingsError
from cohortmap.sources.files import exists, is_complete, list_names, overwrite_output
from cohortmap.sources.sorted_tables import SMALL_PAGE_OPTIONS, build_key_prefilter


class UpsertTable:
    """A keyed table in which a key may have several rows that are always replaced together.

    Every `full_copy_every` updates, the table is compacted into a full snapshot that later reads start from.
    Older folders are then unused and can be left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        full_copy_every: int = 50,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.full_copy_every = full_copy_every

    def _folder(self, update_no: int, scope: str) -> str:
        return f"{self.path}/update_no={update_no:d}/scope={scope}"

    def _update_numbers(self) -> list[int]:
        """Return all update numbers, including uncommitted ones, newest first."""
        names = (
            list_names(self.spark, self.path) if exists(self.spark, self.path) else []
        )
        return sorted(
            (int(name.removeprefix("update_no=")) for name in names), reverse=True
        )

    def _folders_in_use(self, before: int | None) -> list[str]:
        """Return the committed folders, from the newest back to the latest full snapshot."""
        folders = []
        for update_no in self._update_numbers():
            if before is not None and update_no >= before:
                continue
            if is_complete(self.spark, self._folder(update_no, "full")):
                return [*folders, self._folder(update_no, "full")]
            if is_complete(self.spark, self._folder(update_no, "changes")):
                folders.append(self._folder(update_no, "changes"))
        return folders

    def is_started(self, before: int | None = None) -> bool:
        return bool(self._folders_in_use(before))

    def read(
        self,
        before: int | None = None,
        keys: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the current rows, or the table's state prior to update `before`.

        `keys` limits the read to those keys and requires an integer first key column. `where` is a key predicate.
        """
        folders = self._folders_in_use(before)
        if not folders:
            raise IncompleteOutputError(f"Nothing has been stored in {self.path}")
        *change_folders, base_folder = folders
        predicate = lit(True) if where is None else where
        if keys is not None:
            predicate &= build_key_prefilter(keys, self.key[0])
        stored_df = self._of_keys(
            self.spark.read.parquet(base_folder).filter(predicate), keys
        )
        if change_folders:
            # Rank only the changes. As long as they are small, the base data is read without a shuffle.
            all_changes_df = (
                self.spark.read.schema(stored_df.schema)
                .option("basePath", self.path)
                .parquet(*change_folders)
            )
            changes_df = self._of_keys(all_changes_df.filter(predicate), keys)
            recency_rank = rank().over(
                Window.partitionBy(*self.key).orderBy(
                    col("update_no").cast("bigint").desc()
                )
            )
            latest_df = changes_df.withColumn("_age", recency_rank).filter("_age = 1")
            unchanged_df = stored_df.join(changes_df, self.key, "left_anti")
            stored_df = latest_df.select(*stored_df.columns).unionByName(unchanged_df)
        return stored_df.filter("is_present").drop("is_present")

    def _of_keys(self, df: DataFrame, keys: DataFrame | None) -> DataFrame:
        if keys is None:
            return df
        return df.join(keys.select(*self.key).distinct(), self.key, "left_semi").select(
            *df.columns
        )

    def rewrite(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`."""
        self._write_full_copy(df, max(self._update_numbers(), default=-1) + 1)

    def upsert(
        self, df: DataFrame, update_no: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Replace the stored rows for every key in `df` and return the new rows, read back from storage.

        Streaming jobs pass their batch ID as `update_no`, which defaults to the next unused number. `keys` must be
        distinct; any of them with no row in `df` is deleted.
        """
        latest_update_no = max(self._update_numbers(), default=-1)
        update_no = latest_update_no + 1 if update_no is None else update_no
        if update_no < latest_update_no:
            raise SettingsError(
                f"{self.path} is already at update {latest_update_no}; it belongs to another stream checkpoint"
            )
        changes_df = df.withColumn("is_present", lit(True))
        if keys is not None:
            changes_df = changes_df.join(
                keys.select(*self.key), self.key, "full"
            ).select(*changes_df.columns)
        folder = self._folder(update_no, "changes")
        overwrite_output(
            changes_df.sortWithinPartitions(self.key[0]), folder, **SMALL_PAGE_OPTIONS
        )
        if (update_no + 1) % self.full_copy_every == 0 and not is_complete(
            self.spark, self._folder(update_no, "full")
        ):
            self._write_full_copy(self.read(), update_no)
        return (
            self.spark.read.schema(changes_df.schema)
            .parquet(folder)
            .filter("is_present")
            .drop("is_present")
        )

    def _write_full_copy(self, df: DataFrame, update_no: int) -> None:
        sorted_df = df.repartitionByRange(*self.key).sortWithinPartitions(self.key[0])
        overwrite_output(
            sorted_df.withColumn("is_present", lit(True)),
            self._folder(update_no, "full"),
            **SMALL_PAGE_OPTIONS,
        )
