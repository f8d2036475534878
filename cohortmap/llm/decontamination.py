"""Detect and remove training documents that contain benchmark passages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, lit, sort_array

from cohortmap.llm.documents import join_document_results
from cohortmap.llm.phrase_index import build_index, find_phrases, get_indexed_documents
from cohortmap.sources.workspace import checkpoint, short_lived_copies


def measure_contamination(
    index_df: DataFrame, benchmark_df: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return one row per indexed document: `doc_id`, `key`, `n_words`, `n_hit` (matched word count) and `item_ids`.

    Matches come from `find_phrases`. Benchmark items with a null id count toward `n_hit` but are omitted from
    `item_ids`. An empty benchmark matches nothing. Null or empty texts have zero words, and texts are never truncated.
    Duplicate rows and rows with a null id each get their own output row, and empty input produces empty output.
    """
    preceding_window = (
        Window.partitionBy("row_no")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_matched_words = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_window)), lit(0)
    )
    hits_df = (
        find_phrases(index_df, benchmark_df, window_words, slop, merge=True)
        .withColumn("newly_hit", newly_matched_words)
        .groupBy("row_no")
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        get_indexed_documents(index_df)
        .join(hits_df, "row_no", "left")
        .selectExpr(
            "doc_id",
            "key",
            "n_words",
            "zeroifnull(n_hit) AS n_hit",
            "nvl(item_ids, array()) AS item_ids",
        )
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Drop documents that match any word window of the benchmark. Keeps all columns, and rows with null text."""
    with short_lived_copies(documents_df.sparkSession):
        contamination_df = measure_contamination(
            build_index(documents_df), benchmark_df, window_words, slop
        )
        contaminated_keys_df = checkpoint(
            contamination_df.filter("n_hit > 0").select("key")
        )
    return join_document_results(
        documents_df, contaminated_keys_df, "left_anti"
    ).select("document.*")
