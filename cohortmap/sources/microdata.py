"""Read fixed-width census microdata using the record layout in each extract's codebook.

Extracts are read as splittable text and decoded by generated column expressions, so loading needs no Python UDFs
and, except for large gzip files, no shuffle. Only the requested variables are extracted.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    format_string,
    inline,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    substr,
    substring,
    trim,
    when,
)

from cohortmap.errors import SourceError
from cohortmap.frames import collect_bounded, union_all
from cohortmap.functions.numbers import lookup_value
from cohortmap.functions.text import column_named, parse_integer
from cohortmap.sources.codebooks import NO_DESCRIPTION
from cohortmap.sources.files import get_size_bytes

MAX_VARIABLES = 200_000

# Gzip is not splittable, so one task decompresses a file. Repartition by this size to spread the far costlier decoding.
_GZIP_BYTES_PER_TASK = 8 << 20


def read_extract_lines(
    spark: SparkSession, paths: dict[str, str], id_width: int = 0
) -> DataFrame:
    """Read extracts, given as a mapping of name to path, into `line_id`, `extract_name` and `line_text`.

    A path is a single file or a folder of part files. If `id_width` is set, every line starts with an id of that
    many characters, and codebook positions start after it. Otherwise lines get arbitrary unique ids.
    """

    def read_lines(path: str) -> DataFrame:
        num_partitions = (
            1 + get_size_bytes(spark, path) // _GZIP_BYTES_PER_TASK
            if path.endswith(".gz")
            else 1
        )
        return (
            spark.read.text(path).repartition(num_partitions)
            if num_partitions > 1
            else spark.read.text(path)
        )

    lines = union_all(
        read_lines(path).withColumn("extract_name", lit(name))
        for name, path in paths.items()
    )
    line_id = (
        substring("value", 1, id_width).cast("bigint")
        if id_width
        else monotonically_increasing_id()
    )
    line_text = substr("value", lit(id_width + 1)) if id_width else col("value")
    return lines.select(
        line_id.alias("line_id"), "extract_name", line_text.alias("line_text")
    )


class RecordLayouts:
    """The position and width of each variable in each extract, built from `parse_variables_with_structure` rows."""

    def __init__(self, variables_df: DataFrame):
        self._fields: dict[str, list[Row]] = defaultdict(list)
        rows = collect_bounded(variables_df, MAX_VARIABLES, "codebook variables")
        for row in rows:
            # A hierarchical extract mixes household and person records, which a single layout would silently misparse.
            if row.structure not in (None, "rectangular"):
                raise SourceError(
                    f"Extract {row.extract_name} is {row.structure}; only rectangular ones can be read"
                )
            if not row.start_pos or not row.width:
                raise SourceError(
                    f"Variable {row.variable} of {row.extract_name} has no location"
                )
        for row in sorted(rows, key=lambda row: (row.extract_name, row.start_pos)):
            self._fields[row.variable.upper()].append(row)
        self.variables = list(self._fields)
        self.extracts = sorted({row.extract_name for row in rows})

    def decode(
        self, lines: DataFrame, variables: Sequence[str] | None = None
    ) -> DataFrame:
        """Replace `line_text` with one column per variable, named in lowercase and with its description as metadata.

        A value is null if the line's codebook lacks the variable, the line ends before the field does, or the
        field is blank or not a valid number. A line from an extract with no codebook fails the job.
        """
        names = list(
            dict.fromkeys(name.upper() for name in variables or self.variables)
        )
        passthrough_cols = [name for name in lines.columns if name != "line_text"]
        codebook_error = raise_error(
            format_string("Extract %s has no codebook", "extract_name")
        )
        length = when(
            col("extract_name").isin(self.extracts), F.length("line_text")
        ).otherwise(codebook_error)
        record = struct(*[self._value(name).alias(name) for name in names])
        return (
            lines.withColumns(
                {"line_length": length, "line_bytes": col("line_text").cast("binary")}
            )
            .select(
                *passthrough_cols, *[self._text(name).alias(name) for name in names]
            )
            # Emit fields through a generator so each is parsed once; otherwise downstream filters would reparse them.
            .select(*passthrough_cols, inline(array(record)))
            .select(
                *passthrough_cols,
                *[
                    column_named(name).alias(name.lower(), metadata=self._notes(name))
                    for name in names
                ],
            )
        )

    def _text(self, name: str) -> Column:
        """Return the variable's trimmed field, sliced according to the layout of the line's extract."""

        def slice_field(span: range) -> Column:
            # Character offsets require scanning the line; ASCII lines can be indexed directly by byte offset.
            return expr(f"""
                CASE WHEN line_length < {span[-1]} THEN NULL
                     WHEN line_length = length(line_bytes) THEN string(substring(line_bytes, {span[0]}, {len(span)}))
                     ELSE substring(line_text, {span[0]}, {len(span)}) END""")

        spans = {
            row.extract_name: range(row.start_pos, row.start_pos + row.width)
            for row in self._fields[name]
        }
        return trim(lookup_value(col("extract_name"), spans, as_column=slice_field))

    def _value(self, name: str) -> Column:
        """Parse as string if any codebook types it as character, double if any has implied decimals, else bigint."""
        fields = self._fields[name]
        raw_value = column_named(name)
        if any(row.var_type == "character" for row in fields):
            return when(raw_value != "", raw_value)
        if any(row.decimals for row in fields):
            divisors = {row.extract_name: 10.0**row.decimals for row in fields}
            return parse_integer(raw_value) / lookup_value(
                col("extract_name"), divisors
            )
        return parse_integer(raw_value)

    def _notes(self, name: str) -> dict[str, str]:
        """Return column metadata with the variable's description, listed per extract if the descriptions differ."""
        described_fields = [
            row for row in self._fields[name] if row.description != NO_DESCRIPTION
        ]
        if len({row.description for row in described_fields}) > 1:
            description = "\n\n".join(
                f"{row.extract_name}: {row.description}" for row in described_fields
            )
        else:
            description = (
                described_fields[0].description if described_fields else NO_DESCRIPTION
            )
        return {"description": description, "comment": description}
