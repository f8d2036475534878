"""Parse DDI codebooks, the XML files that describe fixed-width census extracts.

Every function takes a DataFrame of files (`file_name`, `file_bytes`), from `read_files` or from a table. The
codebook for extract NAME is the file `NAME.xml`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    from_xml,
    get,
    inline,
    lit,
    xpath_string,
    zeroifnull,
)

from cohortmap.functions.text import (
    blank_to_null,
    file_stem,
    file_extension,
    strip,
    decode_utf8,
    parse_integer,
)

# Placeholder for variables that have no description in the codebook.
NO_DESCRIPTION = "description metadata not available"

# DDI elements that hold extract-level metadata.
METADATA_ELEMENTS = ("titl", "producer", "prodDate", "citReq", "conditions", "notes")

_CODEBOOK_SCHEMA = """
    fileDscr array<struct<fileTxt: struct<fileStrc: struct<_type: string>>>>,
    dataDscr array<struct<var: array<struct<
        _name: string,
        _dcml: int,
        location: struct<_StartPos: int, _EndPos: int, _width: int>,
        labl: string,
        txt: string,
        varFormat: struct<_type: string>,
        catgry: array<struct<catValu: string, labl: string>>>>>>
"""


def _decode_xml_documents(files: DataFrame) -> DataFrame:
    file_name = col("file_name")
    return files.filter(file_extension(file_name) == "xml").select(
        file_stem(file_name).alias("extract_name"),
        decode_utf8(col("file_bytes")).alias("xml"),
    )


def _parse_variable_elements(files: DataFrame) -> DataFrame:
    return (
        _decode_xml_documents(files)
        .withColumn("codebook", from_xml("xml", _CODEBOOK_SCHEMA, {"mode": "FAILFAST"}))
        .withColumn("structure", get("codebook.fileDscr.fileTxt.fileStrc._type", 0))
        .select(
            "extract_name",
            "structure",
            explode_outer("codebook.dataDscr").alias("section"),
        )
        .select("extract_name", "structure", inline("section.var"))
    )


def codebook_variables(files: DataFrame) -> DataFrame:
    """Return one row per variable of every codebook, with its position, width, type, label and description."""
    return parse_variables_with_structure(files).drop("structure")


def parse_variables_with_structure(files: DataFrame) -> DataFrame:
    """Return `codebook_variables` plus the file `structure` that each codebook declares for its extract, if any."""
    start_pos = col("location._StartPos")
    return _parse_variable_elements(files).select(
        "extract_name",
        col("_name").alias("variable"),
        start_pos.alias("start_pos"),
        coalesce("location._width", col("location._EndPos") - start_pos + 1).alias(
            "width"
        ),
        zeroifnull("_dcml").alias("decimals"),
        col("varFormat._type").alias("var_type"),
        strip(col("labl")).alias("label"),
        coalesce(blank_to_null(strip(col("txt"))), lit(NO_DESCRIPTION)).alias(
            "description"
        ),
        "structure",
    )


def parse_codebook_categories(files: DataFrame) -> DataFrame:
    """Return one row per category `code` of every categorical variable, with its `label`."""
    return (
        _parse_variable_elements(files)
        .select("extract_name", col("_name").alias("variable"), inline("catgry"))
        .withColumns(
            {"code": parse_integer(strip(col("catValu"))), "label": strip(col("labl"))}
        )
        .drop("catValu", "labl")
    )


def dataset_metadata(files: DataFrame) -> DataFrame:
    """Return each extract's title, producer and terms of use as `meta_key` and `meta_value` rows, dropping blanks.

    Producers nest these elements at different depths, so they are extracted with XPath rather than a fixed schema.
    """
    metadata_columns = [
        strip(xpath_string("xml", lit(f"//stdyDscr//{element}"))).alias(element)
        for element in METADATA_ELEMENTS
    ]
    return (
        _decode_xml_documents(files)
        .select("extract_name", *metadata_columns)
        .unpivot("extract_name", list(METADATA_ELEMENTS), "meta_key", "meta_value")
        .filter("meta_value != ''")
    )
