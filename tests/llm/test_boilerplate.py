from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, split

import corpus_pipeline
from cohortmap.llm import jobs
from cohortmap.llm.boilerplate import (
    merge_sketches,
    remove_boilerplate,
    build_site_sketches,
    find_boilerplate_lines,
)
from cohortmap.llm.sql import load_sql
from tests.llm.corpus import documents, generate_text, with_colliding_columns
from tests.support.compare import assert_tables_equal, rows, run_sql

DOCUMENT_ROWS = [
    (1, "Notice\nfirst\n\nhouse line", "a"),
    (2, "house line\n  Notice \r\nsecond\nNotice", "a"),
    (3, "Notice\n\nhouse line", "b"),
    (4, "Notice", "c"),
    (5, "house line\nNotice\nnotice", None),
]


def test_removes_only_lines_meeting_min_sites(spark):
    assert rows(
        remove_boilerplate(documents(spark, DOCUMENT_ROWS), min_sites=3),
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
    ) == [
        (1, "first\n\nhouse line", 3, 1),
        (2, "house line\nsecond", 4, 2),
        (3, "\nhouse line", 2, 1),
        (4, "", 1, 1),
        (5, "house line\nnotice", 3, 1),
    ]


def test_keep_first_preserves_lines_in_earliest_document(spark, without_broadcast):
    result_df = remove_boilerplate(
        documents(spark, [*DOCUMENT_ROWS, (None, "Notice", "d")]),
        min_sites=3,
        keep_first=True,
    )
    assert rows(result_df, "doc_id", "n_removed") == [
        (None, 1),
        (1, 0),
        (2, 2),
        (3, 1),
        (4, 1),
        (5, 1),
    ]


def test_merged_sketches_with_exact_counts_near_threshold_classify_all_lines_correctly(
    spark,
):
    site_counts = [*range(50, 3_000, 150), *range(990, 1_010)]
    lines_df = spark.createDataFrame(
        [(n,) for n in site_counts], "line_hash long"
    ).selectExpr(
        "line_hash",
        "explode(transform(sequence(1, line_hash), n -> concat(line_hash, '.', n))) AS site",
    )
    partial_sketches = [
        build_site_sketches(lines_df.filter(F.hash("site") % 3 != bucket), precision=8)
        for bucket in (0, 1)
    ]
    sketches_df = merge_sketches(*partial_sketches)
    assert (
        sketches_df.filter(
            "(hll_sketch_estimate(sketch) >= 1000) != (line_hash >= 1000)"
        ).count()
        > 0
    )
    actual = rows(find_boilerplate_lines(lines_df, sketches_df, 1_000, precision=8))
    assert [line_hash for line_hash, _, _ in actual] == sorted(
        n for n in site_counts if n >= 1_000
    )
    assert (
        all(
            site_count == line_hash
            for line_hash, site_count, is_exact in actual
            if is_exact
        )
        and not actual[-1][2]
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(generate_text(seed, 5) for seed in range(30_000))
    doc_rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "x\ny", "a"),
        (3, "x\nz", "b"),
        (3, "x\nz", "b"),
        (3, "w\nx", None),
    ]
    input_df = with_colliding_columns(
        documents(
            spark, [*doc_rows, (4, long_text, "a"), (5, f"{long_text}\nend", "b")]
        )
    )
    result_df = remove_boilerplate(
        input_df.withColumn("n_lines", lit("old")), min_sites=2
    )
    assert result_df.columns == [*input_df.columns, "n_lines", "n_removed"]
    assert rows(result_df, "doc_id", "text", "n_lines", "n_removed") == [
        (None, "y", 2, 1),
        (1, None, 0, 0),
        (2, "", 0, 0),
        (3, "w", 2, 1),
        (3, "z", 2, 1),
        (3, "z", 2, 1),
        (4, "", 30_000, 30_000),
        (5, "end", 30_001, 30_000),
    ]


def test_job_matches_reference_sql(spark, small):
    assert_tables_equal(
        jobs.line_dedup(spark, small).toArrow(), run_sql(load_sql("line_dedup"), small)
    )


def test_removes_license_lines_from_small_corpus(spark, small):
    def count_license_lines(df) -> list[tuple[str, int]]:
        lines_df = df.select(
            "doc_id", explode(split("text", "\n")).alias("line")
        ).distinct()
        return rows(
            lines_df.filter(col("line").rlike("(?i)license|rights reserved"))
            .groupBy("line")
            .count()
        )

    input_df = spark.read.parquet(f"{small}/documents.parquet")
    expected_counts = [(line, 1) for line, _ in count_license_lines(input_df)]
    assert len(expected_counts) == 5
    assert count_license_lines(jobs.line_dedup(spark, small)) == []
    assert (
        count_license_lines(corpus_pipeline.remove_shared_lines(spark, input_df, small))
        == expected_counts
    )
