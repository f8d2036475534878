"""File utilities for any file system accessible to the Spark session."""

import logging
from collections.abc import Sequence

from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, substring_index

from cohortmap.errors import SettingsError, SourceError

log = logging.getLogger(__name__)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has a `_SUCCESS` marker, which Spark writes last and removes when overwriting."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, excluding the hidden ones that Spark also ignores."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        raise SourceError(f"Folder {folder} does not exist")
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a settings file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, such as a fitted encoding."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    log.info("Wrote %s", path)


def overwrite_output(
    df: DataFrame, folder: str, file_format: str = "parquet", **options
) -> None:
    """Write a DataFrame, overwriting any previous Spark output. Raise if the path contains anything else."""
    file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, folder)
    if file_system.exists(hadoop_path):
        num_visible, num_parts = (
            len(file_system.globStatus(hadoop_path.suffix(glob)))
            for glob in ("/[^_.]*", "/part-*")
        )
        if (
            num_visible > num_parts
            or not file_system.getFileStatus(hadoop_path).isDirectory()
        ):
            raise SettingsError(
                f"{folder} holds files that are not an earlier output; choose another location"
            )
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.save(folder, file_format, "overwrite", **options)
    log.info("Wrote %s", folder)


def read_files(
    spark: SparkSession, paths: str | Sequence[str], pattern: str = "*"
) -> DataFrame:
    """Return one row (`file_name`, `file_bytes`) per file at or in `paths` whose name matches the glob pattern."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    return reader.load(paths if isinstance(paths, str) else list(paths)).select(
        substring_index("path", "/", -1).alias("file_name"),
        col("content").alias("file_bytes"),
    )


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List the files that `read_files` finds in a folder as `file_name` and relative `path`, without reading them."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    start_pos = lit(len(qualify_path(spark, folder).rstrip("/")) + 2)
    return files_df.select(
        substring_index("path", "/", -1).alias("file_name"),
        substr("path", start_pos).alias("path"),
    )


def resolve_seekable_folder(
    spark: SparkSession, folder: str
) -> tuple[FileSystem, str] | None:
    """Return a folder's PyArrow file system and path for random access from Python tasks, or None if unavailable."""
    _, hadoop_path = resolve_hadoop_path(spark, qualify_path(spark, folder))
    try:
        arrow_fs, root = FileSystem.from_uri(hadoop_path.toUri().toASCIIString())
        return (
            (arrow_fs, root)
            if arrow_fs.get_file_info(root).type == FileType.Directory
            else None
        )
    except (ArrowException, OSError):
        return None
