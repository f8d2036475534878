"""Census pipeline that builds a choropleth table from codebooks, fixed-width extracts and shapefiles."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cohortmap.errors import SourceError
from cohortmap.operators.geography import (
    to_geojson,
    explode_boundary_rings,
    build_choropleth_table,
    clean_boundaries,
)
from cohortmap.operators.regions import (
    EDUCATION,
    REGION_VARIABLE,
    CensusMeasure,
    count_by_category,
    with_normalized_count,
)
from cohortmap.reporting import write_report
from cohortmap.session import run_in_parallel
from cohortmap.sources import codebooks
from cohortmap.sources.boundaries import BoundaryFields, read_boundary_folder
from cohortmap.sources.census import CensusSource
from cohortmap.sources.files import read_files, overwrite_output
from cohortmap.sources.settings import load_settings
from cohortmap.sources.workspace import materialize, write_result


@dataclass(frozen=True)
class MapSettings:
    """Settings for a census map. See `examples/census.toml` for all options."""

    extracts: str
    boundaries: str
    output: str
    country: str
    region_variable: str = REGION_VARIABLE
    id_width: int = 0
    geojson: bool = False
    measure: CensusMeasure = EDUCATION
    boundary_fields: BoundaryFields = BoundaryFields()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return load_settings(spark, path, cls._from_content)

    @classmethod
    def _from_content(cls, config: dict, resolve_path: Callable[[str], str]) -> Self:
        config |= {
            key: resolve_path(config[key])
            for key in ("extracts", "boundaries", "output")
        }
        if "measure" in config:
            config["measure"] = CensusMeasure(**config["measure"])
        config["boundary_fields"] = BoundaryFields(**config.get("boundary_fields", {}))
        return cls(**config)


def build_map_table(
    census: CensusSource,
    country: str,
    measure: CensusMeasure = EDUCATION,
    region_variable: str = REGION_VARIABLE,
    boundary_fields: BoundaryFields = BoundaryFields(),
) -> DataFrame:
    """Build one row per category and boundary record of a country, with its count, normalized count and geometry.

    Counts are normalized per category across all counted regions, including those without a boundary.
    """
    boundaries = materialize(
        clean_boundaries(census.boundaries(boundary_fields), country)
    )
    counts = count_by_category(
        census.columns(region=region_variable, code=measure.variable), measure
    )
    return build_choropleth_table(
        with_normalized_count(counts), boundaries, measure.categories
    )


def run_census_map(spark: SparkSession, settings_path: str) -> DataFrame:
    """Write the `choropleth` table configured by a settings file, and return it without the geometry column.

    Dataset metadata and variables are written to `reports`. Nothing is written if any input is missing.
    """
    settings = MapSettings.load(spark, settings_path)
    census = CensusSource.from_folders(
        spark, settings.extracts, settings.boundaries, settings.id_width
    )
    for variable in (settings.region_variable, settings.measure.variable):
        if variable.upper() not in census.layouts.variables:
            raise SourceError(
                f"No codebook in {settings.extracts} has the variable {variable}"
            )

    choropleth = build_map_table(
        census,
        settings.country,
        settings.measure,
        settings.region_variable,
        settings.boundary_fields,
    )
    report_builders = {
        "Datasets": codebooks.dataset_metadata,
        "Variables": codebooks.codebook_variables,
    }
    run_in_parallel(
        spark,
        lambda title: write_report(
            title, report_builders[title](census.codebooks), settings.output
        ),
        report_builders,
    )
    result = write_result(choropleth, settings.output, "choropleth")
    if settings.geojson:
        overwrite_output(
            to_geojson(result).select("feature"), f"{settings.output}/geojson", "text"
        )
    return result.drop("geometry")


def load_microdata(
    spark: SparkSession,
    folder: str,
    variables: Sequence[str] | None = None,
    id_width: int = 0,
) -> DataFrame:
    """Load a folder of extracts and their codebooks into one typed table."""
    return CensusSource.from_folders(spark, folder, id_width=id_width).microdata(
        variables
    )


def codebook_variables(spark: SparkSession, folder: str) -> DataFrame:
    """List the variables in a folder of codebooks, with their layout and description."""
    return codebooks.codebook_variables(read_files(spark, folder, "*.xml"))


def ingest_boundaries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest a folder of shapefiles into one `boundaries` table, and return a summary of each polygon ring."""
    return explode_boundary_rings(
        write_result(read_boundary_folder(spark, folder), output, "boundaries")
    )
