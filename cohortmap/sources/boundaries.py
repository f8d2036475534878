"""Read region boundaries from shapefiles. Geometry is an array of rings, each an array of (x, y) points."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, first, lit

from cohortmap.functions.text import file_stem, file_extension
from cohortmap.sources import shapefile_records
from cohortmap.sources.files import list_files, read_files, resolve_seekable_folder

log = logging.getLogger(__name__)

cloudpickle.register_pickle_by_value(shapefile_records)

SHAPEFILE_PARTS = ("shp", "dbf", "cpg")
SHAPEFILE_PATTERN = "*.{shp,dbf,cpg}"

_CHUNK_SCHEMA = (
    "file_stem string, records_before int, shp binary, dbf binary, encoding string"
)
_BYTE_RANGE_SCHEMA = """
    file_stem string, records_before long, records long,
    shp string, shp_span array<long>, dbf string, dbf_spans array<array<long>>, encoding string
"""
_RECORD_SCHEMA = """
    file_stem string,
    record_no int,
    attributes map<string, string>,
    geometry array<array<struct<x: double, y: double>>>
"""


@dataclass(frozen=True)
class BoundaryFields:
    """Names of the shapefile attribute fields that identify a region."""

    country: str = "CNTRY_NAME"
    region_key: str = "ENUTS2"
    region_name: str = "REGION_NM"


def read_boundaries(
    files: DataFrame,
    fields: BoundaryFields = BoundaryFields(),
    portion_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per record of every shapefile in `files`, with its attributes and geometry.

    The component files of each shapefile are grouped, split into chunks of about `portion_bytes` and decoded in
    parallel. `record_no` is 1-based, and deleted records leave gaps in the numbering. A null shape has null geometry.
    Each input row holds an entire file, which must fit in a single task; use `read_boundary_folder` for larger files.
    """
    file_sets = _group_shapefile_parts(files, "file_bytes", SHAPEFILE_PARTS)
    split_into_chunks = partial(
        shapefile_records.split_file_sets, portion_bytes=portion_bytes
    )
    chunks = file_sets.mapInArrow(split_into_chunks, _CHUNK_SCHEMA).repartition(
        "file_stem", "records_before"
    )
    return _extract_boundary_fields(
        chunks.mapInArrow(shapefile_records.decode_portions, _RECORD_SCHEMA), fields
    )


def read_boundary_folder(
    spark: SparkSession,
    folder: str,
    fields: BoundaryFields = BoundaryFields(),
    portion_bytes: int = 4 << 20,
) -> DataFrame:
    """Read a folder of shapefiles of any size, with the same output as `read_boundaries`.

    Byte ranges of about `portion_bytes` are computed from the `.shx` offsets and the `.dbf` record width, and each task
    reads only its own ranges. If the `.shx` is missing or truncated, offsets are derived from the `.shp` record
    lengths. If only Spark can access the filesystem, this logs a warning and falls back to reading whole files.
    """
    if not (seekable := resolve_seekable_folder(spark, folder)):
        log.warning(
            "Cannot read byte ranges in %s, so each shapefile must fit one task", folder
        )
        return read_boundaries(
            read_files(spark, folder, SHAPEFILE_PATTERN), fields, portion_bytes
        )
    filesystem, root = seekable
    files = list_files(spark, folder, "*.{shp,shx,dbf,cpg}").withColumn(
        "path", concat(lit(f"{root}/"), "path")
    )
    plan = partial(
        shapefile_records.plan_ranges, store=filesystem, portion_bytes=portion_bytes
    )
    ranges = _group_shapefile_parts(
        files, "path", [*SHAPEFILE_PARTS, "shx"]
    ).mapInArrow(plan, _BYTE_RANGE_SCHEMA)
    # The rows are tiny, so without an explicit partition count Spark would coalesce them into a single partition.
    ranges = ranges.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        "file_stem",
        "records_before",
    )
    decode = partial(shapefile_records.decode_ranges, store=filesystem)
    return _extract_boundary_fields(ranges.mapInArrow(decode, _RECORD_SCHEMA), fields)


def _group_shapefile_parts(
    files: DataFrame, value_column: str, extensions: Sequence[str]
) -> DataFrame:
    """Pivot to one row per shapefile, keyed by `file_stem`, with the `value_column` of each component file."""
    file_name = col("file_name")
    return (
        files.select(
            file_stem(file_name).alias("file_stem"),
            file_extension(file_name).alias("part"),
            value_column,
        )
        .filter(col("part").isin(*extensions))
        .groupBy("file_stem")
        .pivot("part", list(extensions))
        .agg(first(value_column))
        .filter("shp IS NOT NULL")
    )


def _extract_boundary_fields(records: DataFrame, fields: BoundaryFields) -> DataFrame:
    return records.select(
        "file_stem",
        "record_no",
        *[
            col("attributes")[field].alias(column)
            for column, field in vars(fields).items()
        ],
        "attributes",
        "geometry",
    )
