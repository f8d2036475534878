"""Jobs that each run one operator over a full source table and return a compact report.

A source is a directory of Parquet tables or a catalog namespace. The jobs read `documents` (doc_id, text, source),
`labels` (doc_id, quality, toxic), `benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings`
(vec_id, embedding, label).
"""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from cohortmap.llm.boilerplate import remove_boilerplate
from cohortmap.llm.decontamination import measure_contamination
from cohortmap.llm.documents import in_fold, select_text_columns
from cohortmap.llm.embeddings import find_near_duplicate_vectors
from cohortmap.llm.language_model import train_language_model
from cohortmap.llm.mixing import Mix, mix_sources, collect_source_names
from cohortmap.llm.page_differencing import extract_main_text
from cohortmap.llm.phrase_index import build_index
from cohortmap.llm.quality import QualityModel, train_quality_model
from cohortmap.llm.simhash import group_by_simhash
from cohortmap.llm.substrings import remove_repeated_spans
from cohortmap.llm.toxicity import train_severity_model
from cohortmap.sources.tables import TableSource

QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (1, 2, 3)

# A line found in at least this many sources is boilerplate. Lines of a copied article usually appear in two or three.
BOILERPLATE_MIN_SITES = 4

# (number of folds, held-out fold) for the classifier labels and for the language model's training texts.
CLASSIFIER_FOLD = (4, 2)
LANGUAGE_MODEL_FOLD = (5, 1)


def _read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return TableSource(spark, source).open(name)


def _read_training_labels(spark: SparkSession, source: str) -> DataFrame:
    return _read_table(spark, source, "labels").filter(~in_fold(*CLASSIFIER_FOLD))


def fit_quality_model(spark: SparkSession, source: str) -> QualityModel:
    """Train the quality model on a source's documents and labels, excluding the held-out fold."""
    return train_quality_model(
        _read_table(spark, source, "documents"), _read_training_labels(spark, source)
    )


def build_weighted_mix(documents: DataFrame) -> Mix:
    """Build a mix the same size as the input, assigning `SOURCE_WEIGHTS` round-robin to the sources in name order."""
    return mix_sources(
        documents, dict(zip(collect_source_names(documents), cycle(SOURCE_WEIGHTS)))
    )


def html_extraction(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(
        _read_table(spark, source, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_shared",
    )


def source_mixing(spark: SparkSession, source: str) -> DataFrame:
    """Report the number of words sampled from each document, along with its source's size and target."""
    sampled = build_weighted_mix(_read_table(spark, source, "documents")).taken()
    return sampled.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_decontamination(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matched items."""
    contamination = measure_contamination(
        build_index(_read_table(spark, source, "documents")),
        _read_table(spark, source, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def embedding_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Assign each vector to a near-duplicate group and flag the one to keep from each group."""
    groups = find_near_duplicate_vectors(_read_table(spark, source, "embeddings"))
    return groups.withColumn("kept", expr("vec_id <=> component_id"))


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Count the words removed from each document as duplicates of earlier text, and hash the remaining words."""
    deduplicated = remove_repeated_spans(
        select_text_columns(_read_table(spark, source, "documents"))
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s\s+|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_classification(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality and flag whether it meets `QUALITY_THRESHOLD`."""
    score = fit_quality_model(spark, source).assess("text")["score"]
    return (
        select_text_columns(_read_table(spark, source, "documents"))
        .select(
            "doc_id", in_fold(*CLASSIFIER_FOLD).alias("held_out"), score.alias("score")
        )
        .withColumn("predicted", (col("score") >= QUALITY_THRESHOLD).cast("int"))
    )


def simhash_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = group_by_simhash(_read_table(spark, source, "documents"))
    return groups.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def toxicity_grading(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's expected severity on the `labels.toxic` scale, where 0 is harmless."""
    documents = select_text_columns(_read_table(spark, source, "documents"))
    model = train_severity_model(documents, _read_training_labels(spark, source))
    return documents.withColumn("found", model.assess("text")).select(
        "doc_id",
        expr("found.grade > 0 AS toxic"),
        "found.*",
        in_fold(*CLASSIFIER_FOLD).alias("held_out"),
    )


def language_model_scoring(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's log10 probability under a bigram model trained without the held-out fold."""
    documents = select_text_columns(_read_table(spark, source, "documents"))
    held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    model = train_language_model(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.settings.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document the lines that appear in at least `BOILERPLATE_MIN_SITES` sources."""
    cleaned = remove_boilerplate(
        select_text_columns(_read_table(spark, source, "documents"), "source"),
        min_sites=BOILERPLATE_MIN_SITES,
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")
