"""Census inputs: fixed-width extract lines, their codebooks and region boundaries."""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cohortmap.errors import SourceError
from cohortmap.sources.boundaries import (
    SHAPEFILE_PATTERN,
    BoundaryFields,
    read_boundaries,
    read_boundary_folder,
)
from cohortmap.sources.codebooks import parse_variables_with_structure
from cohortmap.sources.files import list_names, read_files
from cohortmap.sources.microdata import RecordLayouts, read_extract_lines
from cohortmap.sources.tables import TableSource

LINE_COLUMNS = {"line_id": "bigint", "extract_name": "string", "line_text": "string"}
FILE_COLUMNS = {"file_name": "string", "file_bytes": "binary"}


class CensusSource:
    """Raw census `lines` and their supporting `files` (codebooks and shapefiles).

    Scanning `files` loads every file in full, so `codebooks` and `boundary_folder` are used instead when provided.
    """

    def __init__(
        self,
        lines: DataFrame,
        files: DataFrame,
        codebooks: DataFrame | None = None,
        boundary_folder: str | None = None,
    ):
        self.lines = lines
        self.files = files
        self.codebooks = files if codebooks is None else codebooks
        self.boundary_folder = boundary_folder

    @classmethod
    def from_tables(cls, spark: SparkSession, location: str) -> Self:
        """Read inputs from the `census_line` and `census_file` landing tables in a folder or namespace."""
        tables = TableSource(spark, location)
        return cls(
            tables.read("census_line", LINE_COLUMNS),
            tables.read("census_file", FILE_COLUMNS),
        )

    @classmethod
    def from_folders(
        cls,
        spark: SparkSession,
        extracts: str,
        boundaries: str | None = None,
        id_width: int = 0,
    ) -> Self:
        """Read raw downloads: `NAME.dat` (or `NAME.dat.gz`) alongside `NAME.xml`, and a folder of shapefiles.

        Fails fast with a `SourceError` listing any missing extract, codebook or shapefile component.
        """
        names = list_names(spark, extracts)
        _validate_file_sets(
            extracts,
            [name.removesuffix(".gz") for name in names],
            needed=("dat", "xml"),
        )
        paths = {
            name.rpartition(".dat")[0]: f"{extracts}/{name}"
            for name in names
            if name.endswith((".dat", ".dat.gz"))
        }
        files = codebooks = read_files(spark, extracts, "*.xml")
        if boundaries:
            _validate_file_sets(
                boundaries,
                list_names(spark, boundaries),
                ("shp", "dbf"),
                optional=("shx", "cpg"),
            )
            files = files.unionByName(read_files(spark, boundaries, SHAPEFILE_PATTERN))
        return cls(
            read_extract_lines(spark, paths, id_width), files, codebooks, boundaries
        )

    @cached_property
    def layouts(self) -> RecordLayouts:
        return RecordLayouts(parse_variables_with_structure(self.codebooks))

    def microdata(self, variables: Sequence[str] | None = None) -> DataFrame:
        """Parse each line into a typed row with the given variables (all by default)."""
        return self.layouts.decode(self.lines, variables)

    def columns(self, **variables: str) -> DataFrame:
        """Return `microdata` for the given variables, each aliased to its keyword argument name."""
        aliases = {variable.lower(): alias for alias, variable in variables.items()}
        return self.microdata(list(variables.values())).withColumnsRenamed(aliases)

    def boundaries(self, fields: BoundaryFields = BoundaryFields()) -> DataFrame:
        if self.boundary_folder:
            return read_boundary_folder(
                self.files.sparkSession, self.boundary_folder, fields
            )
        return read_boundaries(self.files, fields)


def _validate_file_sets(
    folder: str,
    names: Sequence[str],
    needed: tuple[str, ...],
    optional: tuple[str, ...] = (),
) -> None:
    """Raise unless there is at least one stem with a listed extension, and each has every `needed` extension."""
    stems = {
        stem
        for stem, _, suffix in (name.rpartition(".") for name in names)
        if suffix in needed + optional
    }
    if not stems:
        raise SourceError(f"{folder} holds no .{needed[0]} file")
    if missing := {f"{stem}.{suffix}" for stem in stems for suffix in needed} - set(
        names
    ):
        raise SourceError(f"{folder} lacks {', '.join(sorted(missing))}")
