"""Working space in the shared folder named by `spark.checkpoint.dir`.

Intermediate results are written there as tables, so they outlive any executor.
"""

import tempfile
import uuid
import warnings
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cohortmap.errors import SettingsError
from cohortmap.sources.files import resolve_hadoop_path, qualify_path, overwrite_output

_temp_folders: ContextVar[list[str] | None] = ContextVar(
    "short_lived_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions may fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    is_cluster = not sc.master.startswith("local")
    if folder:
        if is_cluster and qualify_path(spark, folder).startswith("file:"):
            warnings.warn(
                f"spark.checkpoint.dir is {folder}; results are lost unless every machine mounts that folder"
            )
        return folder
    if is_cluster:
        raise SettingsError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortmap-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/cohortmap-{label}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back. The table is deleted on application exit.

    Unlike a checkpoint, a Parquet table gives the optimizer accurate size statistics and supports column pruning.
    """
    spark = rows.sparkSession
    temp_folder = new_folder_path(spark, "step")
    rows.write.parquet(temp_folder, partitionBy=list(partition_by) or None)
    if (scoped_folders := _temp_folders.get()) is not None:
        scoped_folders.append(temp_folder)
    else:
        file_system, hadoop_path = resolve_hadoop_path(spark, temp_folder)
        file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(temp_folder)


@contextmanager
def short_lived_copies(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that `materialize` writes inside this context on exit, as long-running streams require."""
    scoped_folders: list[str] = []
    token = _temp_folders.set(scoped_folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for temp_folder in scoped_folders:
            file_system, hadoop_path = resolve_hadoop_path(spark, temp_folder)
            file_system.delete(hadoop_path, True)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete each query's shuffle files when it finishes instead of at garbage collection.

    Materialized steps never reread their shuffle files, so disk usage is limited to one step's shuffles at a time.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but preserve partitioning and row order, as iterative model fitting requires."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def write_result(rows: DataFrame, output: str | None, name: str) -> DataFrame:
    """Write a job's result to the Parquet table `name`, overwriting any existing one, and read it back.

    The table is written under `output` if given, otherwise under a new path in the shared folder.
    """
    spark = rows.sparkSession
    path = f"{output or new_folder_path(spark, 'result')}/{name}"
    overwrite_output(rows, path)
    return spark.read.schema(rows.schema).parquet(path)
