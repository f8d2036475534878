"""Remove boilerplate lines that appear on many different sites.

A line repeated within one site may be real content, while a line on many sites is a notice, license or menu. Distinct
sites per line are counted with HyperLogLog sketches, which can be merged map-side and across crawls. Exact counts are
computed only for lines whose estimate is too close to the threshold to be reliable.

Lines are split on line feeds and trimmed before comparison. Blank lines are never counted or removed. Documents with
a null site do not contribute to the counts, but still have their boilerplate removed.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    split,
    xxhash64,
    zeroifnull,
)

from cohortmap.frames import union_all
from cohortmap.llm.documents import (
    document_key,
    select_text_columns,
    join_document_results,
)
from cohortmap.llm.words import WHITESPACE
from cohortmap.operators.joins import lookup_join
from cohortmap.sources.workspace import materialize

# Estimates within this many standard errors of the threshold are recounted exactly.
_MARGIN_STANDARD_ERRORS = 6


def explode_document_lines(
    documents_df: DataFrame, site_column: str = "source"
) -> DataFrame:
    """Return one row per non-blank line, with the document's `key` and `site`, a 0-based `line_no` and `line_hash`."""
    return (
        select_text_columns(documents_df, col(site_column).cast("string").alias("site"))
        .select(document_key(), "site", "text")
        .select("key", "site", posexplode(split("text", "\n")).alias("line_no", "line"))
        .withColumn("line", btrim("line", lit(WHITESPACE.decode())))
        .filter("line != ''")
        .select("key", "site", "line_no", xxhash64("line").alias("line_hash"))
    )


def build_site_sketches(lines_df: DataFrame, precision: int = 12) -> DataFrame:
    """Build a HyperLogLog `sketch` of the sites for each `line_hash`, with at most 2^`precision` registers."""
    lines_with_site_df = lines_df.filter("site IS NOT NULL")
    return lines_with_site_df.groupBy("line_hash").agg(
        hll_sketch_agg(xxhash64("site"), precision).alias("sketch")
    )


def merge_sketches(*sketch_dfs: DataFrame) -> DataFrame:
    """Merge the sketches from multiple crawls into one sketch per `line_hash`."""
    return (
        union_all(sketch_dfs)
        .groupBy("line_hash")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def find_boilerplate_lines(
    lines_df: DataFrame, sketches_df: DataFrame, min_sites: int, precision: int = 12
) -> DataFrame:
    """Find lines on at least `min_sites` sites. Returns `line_hash`, the `sites` count and whether it is `exact`."""
    margin = max(
        1, min_sites * _MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**precision)
    )
    estimates_df = sketches_df.select(
        "line_hash", hll_sketch_estimate("sketch").alias("sites")
    )
    estimates_df = materialize(estimates_df.filter(col("sites") >= min_sites - margin))
    is_above_margin = col("sites") > min_sites + margin
    exact_counts_df = (
        lookup_join(
            lines_df.select("line_hash", "site"),
            estimates_df.filter(~is_above_margin),
            "line_hash",
            "left_semi",
        )
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return (
        estimates_df.filter(is_above_margin)
        .withColumn("exact", lit(False))
        .union(exact_counts_df.withColumn("exact", lit(True)))
    )


def remove_boilerplate(
    documents_df: DataFrame,
    site_column: str = "source",
    min_sites: int = 10,
    keep_first: bool = False,
    precision: int = 12,
) -> DataFrame:
    """Remove lines that appear on at least `min_sites` sites from every document.

    Returns all input rows and columns with the cleaned `text`, plus `n_lines` (non-blank lines before removal) and
    `n_removed`, which overwrite existing columns of the same name. Null text stays null, a text with all its lines
    removed becomes empty, and duplicate rows get the same result. With `keep_first`, each line is retained in the
    document with the smallest id (nulls last) that contains it, so a widely mirrored article is not lost entirely.
    Texts are never truncated, and empty input produces empty output.
    """
    lines_df = materialize(explode_document_lines(documents_df, site_column))
    boilerplate_df = materialize(
        find_boilerplate_lines(
            lines_df, build_site_sketches(lines_df, precision), min_sites, precision
        )
    )
    removed_df = lookup_join(
        lines_df, boilerplate_df.select("line_hash"), "line_hash", "left_semi"
    )
    if keep_first:
        removed_df = materialize(removed_df)
        first_documents_df = removed_df.groupBy("line_hash").agg(
            expr("min(struct(key.doc_id IS NULL, key)).key AS keeper")
        )
        removed_df = lookup_join(removed_df, first_documents_df, "line_hash").filter(
            "key != keeper"
        )
    removed_by_document_df = removed_df.groupBy("key").agg(
        collect_set("line_no").alias("removed")
    )

    joined_df = join_document_results(
        documents_df, removed_by_document_df, "left"
    ).withColumn("lines", split("document.text", "\n"))
    retained_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    )
    non_blank_lines = F.filter(
        "lines", lambda line: btrim(line, lit(WHITESPACE.decode())) != ""
    )
    cleaned_document = (
        col("document")
        .withField("text", coalesce(array_join(retained_lines, "\n"), "document.text"))
        .withField("n_lines", zeroifnull(array_size(non_blank_lines)).cast("long"))
        .withField("n_removed", zeroifnull(array_size("removed")).cast("long"))
    )
    return joined_df.select(cleaned_document.alias("document")).select("document.*")
