"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes (spark, docs, sf_dir), where `docs` is the output of the previous stage and `sf_dir` is the data source
containing the `documents`, `labels` and `benchmark` tables. Every stage except the last preserves its input columns,
regardless of their names, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from cohortmap.llm.boilerplate import remove_boilerplate
from cohortmap.llm.decontamination import drop_contaminated
from cohortmap.llm.documents import select_text_columns
from cohortmap.llm.jobs import (
    BOILERPLATE_MIN_SITES,
    QUALITY_THRESHOLD,
    fit_quality_model,
    build_weighted_mix,
)
from cohortmap.llm.simhash import drop_near_duplicates
from cohortmap.sources.tables import TableSource
from cohortmap.sources.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model trained on `sf_dir`. Null text is scored as an empty string."""
    return fit_quality_model(spark, sf_dir).keep(docs, QUALITY_THRESHOLD)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, and drop documents that contain only boilerplate.

    Each such line is kept in the earliest document containing it, so one copy of a widely mirrored article is retained.
    `n_chars`, if present, is recomputed when lines are removed. Null and empty texts pass through unchanged, and
    duplicate rows are treated identically.
    """
    passthrough_struct = struct("*").withField("text", lit(""))
    texts_df = select_text_columns(docs, "source", passthrough_struct.alias("row"))
    cleaned_df = remove_boilerplate(
        texts_df, min_sites=BOILERPLATE_MIN_SITES, keep_first=True
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(col("n_removed") > 0, text_length).otherwise(col("row.n_chars")),
        )
    return (
        cleaned_df.filter("n_removed = 0 OR n_removed < n_lines")
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest row of each near-duplicate cluster. Duplicate rows form a cluster, as do all empty texts."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain ten consecutive words of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, TableSource(spark, sf_dir).open("benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix as text chunks, to be read in (`slot`, `place`) order. Empty texts produce no chunks."""
    return build_weighted_mix(docs).texts(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet for the next to read."""
    docs = TableSource(spark, sf_dir).open("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
