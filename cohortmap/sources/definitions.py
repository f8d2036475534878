"""Read and validate cohort definitions: JSON documents that specify which events qualify a patient for a cohort.

A definitions DataFrame has `cohort_definition_id`, `cohort_definition_name` and `cohort_definition_syntax`.
Spark parses the documents with an explicit schema, so a whole library is validated and flattened as a DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    from_json,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
)

from cohortmap.errors import DefinitionError
from cohortmap.functions.text import file_stem, decode_utf8
from cohortmap.sources.clinical import EVENT_TABLES
from cohortmap.sources.files import exists, read_files

# Allowed values for a limit's Type.
LIMIT_TYPES = ("First", "Last", "All")

# Top-level fields that a plain definition may populate. All others must be empty, or patients would be selected
# using only part of the definition.
PLAIN_FIELDS = (
    "ConceptSets",
    "PrimaryCriteria",
    "QualifiedLimit",
    "ExpressionLimit",
    "CollapseSettings",
    "cdmVersionRange",
)

_DEFINITION_SCHEMA = """
    ConceptSets array<struct<
        id: bigint,
        name: string,
        expression: struct<items: array<struct<
            concept: struct<
                CONCEPT_ID: bigint, CONCEPT_NAME: string, DOMAIN_ID: string, VOCABULARY_ID: string>,
            includeDescendants: boolean,
            isExcluded: boolean>>>>>,
    PrimaryCriteria struct<
        CriteriaList: array<map<string, map<string, string>>>,
        ObservationWindow: struct<PriorDays: bigint, PostDays: bigint>,
        PrimaryCriteriaLimit: struct<Type: string>>,
    QualifiedLimit struct<Type: string>,
    ExpressionLimit struct<Type: string>,
    CollapseSettings struct<CollapseType: string, EraPad: bigint>
"""
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_NUMERIC_FIELD_PATHS = {
    "prior_days": "PrimaryCriteria.ObservationWindow.PriorDays",
    "post_days": "PrimaryCriteria.ObservationWindow.PostDays",
    "era_pad": "CollapseSettings.EraPad",
}
_LIMIT_FIELD_PATHS = (
    "PrimaryCriteria.PrimaryCriteriaLimit.Type",
    "QualifiedLimit.Type",
    "ExpressionLimit.Type",
)

# Convert each entry criterion to a struct of its kind, its concept set id and any extra keys.
_CRITERIA_SQL = """
    transform(document.PrimaryCriteria.CriteriaList, criterion -> named_struct(
        'kind', get(map_keys(criterion), 0),
        'concept_set_id', try_cast(get(map_values(criterion), 0)['CodesetId'] AS bigint),
        'names_a_set', get(map_values(criterion), 0)['CodesetId'] IS NOT NULL,
        'extras', concat(
            filter(map_keys(criterion), (kind, place) -> place > 0),
            array_remove(map_keys(get(map_values(criterion), 0)), 'CodesetId'))))
"""

_ITEM_FLAGS = ("includeDescendants", "isExcluded", "includeMapped")


def _any_item_matches_sql(field: str, field_type: str, predicate_template: str) -> str:
    """Build SQL that checks whether `field`, parsed as `field_type`, satisfies a predicate for any concept set item.

    `{}` in `predicate_template` is the placeholder for the field. Items are parsed individually from raw JSON,
    because the typed parser drops the whole array if one item is malformed.
    """
    concept_sets = "from_json(fields['ConceptSets'], 'array<struct<expression: struct<items: array<string>>>>')"
    predicate = predicate_template.format(
        f"from_json(item, '{field} {field_type}').{field}"
    )
    return f"exists({concept_sets}, concept_set -> exists(concept_set.expression.items, item -> {predicate}))"


def read_definition_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read one definition per file from files named `ID.json` or `ID_NAME.json`."""
    stem = file_stem(col("file_name"))
    definition_id = regexp_extract(stem, r"\A([0-9]+)(_|\z)", 1).try_cast("bigint")
    error_message = format_string(
        "Definition file %s is not named ID.json or ID_NAME.json", "file_name"
    )
    return read_files(spark, folder, "*.json").select(
        coalesce(definition_id, raise_error(error_message)).alias(
            "cohort_definition_id"
        ),
        regexp_replace(stem, r"\A[0-9]+_", "").alias("cohort_definition_name"),
        decode_utf8(col("file_bytes")).alias("cohort_definition_syntax"),
    )


def read_definition_file(
    spark: SparkSession, path: str, definition_id: int
) -> DataFrame:
    """Read a single definition from a file with any name and assign it the given id."""
    if not exists(spark, path):
        raise DefinitionError(
            f"Cohort {definition_id}: definition file {path} does not exist"
        )
    return read_files(spark, path).select(
        lit(definition_id).cast("bigint").alias("cohort_definition_id"),
        file_stem(col("file_name")).alias("cohort_definition_name"),
        decode_utf8(col("file_bytes")).alias("cohort_definition_syntax"),
    )


def _parse_definitions(definitions_df: DataFrame) -> DataFrame:
    """Add `fields` (top-level fields as raw JSON) and the typed `document`. Both are null for unparseable JSON."""
    json_col = "cohort_definition_syntax"
    # Spark's JSON parser stops after the first value and ignores trailing content. Wrapping the text in an array
    # makes trailing content an error, and a final sentinel element confirms that the whole text was consumed.
    wrapped, with_sentinel = (
        f"from_json('[' || {json_col} || '{suffix}', 'array<map<string, string>>', {_STRICT_JSON_OPTIONS})"
        for suffix in ("]", ",{}]")
    )
    return definitions_df.selectExpr(
        "*",
        f"if(array_size({wrapped}) = 1 AND array_size({with_sentinel}) = 2, {wrapped}[0], NULL) AS fields",
    ).withColumn(
        "document",
        from_json(expr(f"nvl2(fields, {json_col}, NULL)"), _DEFINITION_SCHEMA),
    )


def _format_sql_list(values) -> str:
    return ", ".join(f"'{value}'" for value in values)


def _invalid_reason_sql() -> str:
    """Build SQL that returns the first validation error of a parseable definition, or null if it is valid."""
    limit_types = _format_sql_list(LIMIT_TYPES)
    checks = {
        "ConceptSets is missing or empty": "zeroifnull(array_size(document.ConceptSets)) = 0",
        "CriteriaList is missing or empty": "zeroifnull(array_size(criteria)) = 0",
        **{
            f"{path} is missing": f"document.{path} IS NULL"
            for path in _NUMERIC_FIELD_PATHS.values()
        },
        "a concept set item has no CONCEPT_ID": _any_item_matches_sql(
            "concept", "struct<CONCEPT_ID: bigint>", "{}.CONCEPT_ID IS NULL"
        ),
        **{
            f"{flag} of a concept set item is neither true nor false": _any_item_matches_sql(
                flag, "variant", "to_json({}) NOT IN ('true', 'false', 'null')"
            )
            for flag in _ITEM_FLAGS
        },
        **{
            f"{path} is not First, Last or All": f"(document.{path} IN ({limit_types})) IS NOT TRUE"
            for path in _LIMIT_FIELD_PATHS
        },
        "the CodesetId of an entry criterion names no concept set, or one without items": """
            exists(criteria, criterion -> criterion.names_a_set AND exists(document.ConceptSets, named ->
                named.id = criterion.concept_set_id AND array_size(named.expression.items) > 0) IS NOT TRUE)""",
    }
    return (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{message}'"
            for message, condition in checks.items()
        )
        + " END"
    )


def _unsupported_reason_sql() -> str:
    """Build SQL that lists the features a valid definition uses beyond a plain one, or returns null if none."""
    supported_kinds = _format_sql_list(table.criterion_kind for table in EVENT_TABLES)
    # Parsed as strings, an empty object and the string "{}" are identical; the variant type distinguishes them.
    is_string = "schema_of_variant(from_json(cohort_definition_syntax, 'map<string, variant>')[name]) = 'STRING'"
    unsupported_features = f"""
        concat(
            map_keys(map_filter(fields, (name, content) ->
                name NOT IN ({_format_sql_list(PLAIN_FIELDS)}) AND (content NOT IN ('[]', '{{}}') OR {is_string}))),
            filter(criteria.kind, kind -> kind NOT IN ({supported_kinds})),
            flatten(array_compact(criteria.extras)),
            array(
                if(array_contains(criteria.names_a_set, false), 'an entry criterion without a CodesetId', NULL),
                if({_any_item_matches_sql("includeMapped", "boolean", "{}")}, 'includeMapped', NULL),
                'CollapseType ' || nullif(document.CollapseSettings.CollapseType, 'ERA')))"""
    return f"'uses ' || nullif(array_join({unsupported_features}, ', '), '')"


def check_definitions(definitions_df: DataFrame) -> DataFrame:
    """Validate each definition and return its id, name, `status`, error `message` and plain settings.

    The status is the first that applies: `unreadable` (not a single JSON object), `invalid` (a required value is
    missing or malformed), `unsupported` (it uses more than entry criteria, limits and era collapse) or `ok`.
    The three limits are reduced to one `event_limit`: the first that is not All selects a single event, so the
    later ones have no effect.
    """
    limits = ", ".join(f"document.{path}" for path in _LIMIT_FIELD_PATHS)
    error_exprs = {
        "unreadable": "nvl2(fields, NULL, 'the text is not one complete JSON object')",
        "invalid": _invalid_reason_sql(),
        "unsupported": _unsupported_reason_sql(),
    }
    status_cases = " ".join(
        f"WHEN {status} IS NOT NULL THEN '{status}'" for status in error_exprs
    )
    return (
        _parse_definitions(definitions_df)
        .withColumn("criteria", expr(_CRITERIA_SQL))
        .withColumns(
            {status: expr(error_expr) for status, error_expr in error_exprs.items()}
        )
        .selectExpr(
            "cohort_definition_id",
            "cohort_definition_name",
            f"CASE {status_cases} ELSE 'ok' END AS status",
            f"coalesce({', '.join(error_exprs)}) AS message",
            "criteria",
            *[
                f"document.{path} AS {name}"
                for name, path in _NUMERIC_FIELD_PATHS.items()
            ],
            f"coalesce(get(array_remove(array({limits}), 'All'), 0), 'All') AS event_limit",
        )
    )


def concept_set_items(definitions_df: DataFrame) -> DataFrame:
    """Return one row per concept set item for every parseable definition, including invalid or unsupported ones."""
    return (
        _parse_definitions(definitions_df)
        .selectExpr("cohort_definition_id", "inline_outer(document.ConceptSets)")
        .selectExpr("*", "posexplode(expression.items) AS (place, item)")
        .selectExpr(
            "cohort_definition_id",
            "id AS concept_set_id",
            "place + 1 AS item_no",
            "name AS concept_set_name",
            "item.concept.CONCEPT_ID AS concept_id",
            "item.concept.CONCEPT_NAME AS concept_name",
            "item.concept.DOMAIN_ID AS domain_id",
            "item.concept.VOCABULARY_ID AS vocabulary_id",
            "coalesce(item.includeDescendants, false) AS include_descendants",
            "coalesce(item.isExcluded, false) AS is_excluded",
        )
    )
