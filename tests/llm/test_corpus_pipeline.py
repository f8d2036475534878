import pytest
from pyspark.sql.functions import min_by

import corpus_pipeline
from cohortmap.frames import create_small_dataframe
from cohortmap.llm import jobs
from cohortmap.sources.workspace import materialize
from tests.llm.corpus import with_colliding_columns
from tests.support.compare import rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_consumes_previous_stage_output(spark, small, monkeypatch):
    stage_outputs = []

    def materialize_and_record(df):
        stage_outputs.append(materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_record)
    input_df = spark.read.parquet(f"{small}/documents.parquet")
    mix_df = corpus_pipeline.run(spark, small)
    filtered_dfs = stage_outputs[:-1]
    assert all(df.dtypes == input_df.dtypes for df in filtered_dfs)
    high_quality, line_deduped, near_deduped, decontaminated = (
        dict(rows(df, "doc_id", "text")) for df in filtered_dfs
    )

    accepted_df = jobs.quality_classification(spark, small).filter("predicted = 1")
    assert sorted(high_quality) == [doc_id for (doc_id,) in rows(accepted_df, "doc_id")]
    assert (
        line_deduped.keys() <= high_quality.keys()
        and 0
        < sum(line_deduped[doc_id] != high_quality[doc_id] for doc_id in line_deduped)
        < len(high_quality) / 2
    )
    assert filtered_dfs[1].filter("n_chars != length(text)").isEmpty()
    assert near_deduped.items() < line_deduped.items() and len(
        set(near_deduped.values())
    ) == len(near_deduped)
    contaminated_ids = {
        doc_id
        for (doc_id,) in rows(
            jobs.benchmark_decontamination(spark, small).filter("contaminated"),
            "doc_id",
        )
    }
    assert (
        decontaminated.items() < near_deduped.items()
        and decontaminated.keys() == near_deduped.keys() - contaminated_ids
    )

    chunks = rows(mix_df, "doc_id", "text")
    assert all(text in decontaminated[doc_id] for doc_id, text in chunks)
    total_words = sum(len(text.split()) for text in decontaminated.values())
    assert sum(len(text.split()) for _, text in chunks) == pytest.approx(
        total_words, abs=10
    )
    assert rows(corpus_pipeline.mix_to_weights(spark, filtered_dfs[-1], small)) == rows(
        mix_df
    )


def test_all_stages_handle_edge_case_rows(spark, tiny):
    labels_df = spark.read.parquet(f"{tiny}/labels.parquet").filter("quality = 1")
    clean_df = jobs.benchmark_decontamination(spark, tiny).filter(
        "NOT contaminated AND n_words > 200"
    )
    clean_df = (
        spark.read.parquet(f"{tiny}/documents.parquet")
        .join(clean_df, "doc_id")
        .join(labels_df, "doc_id")
    )
    text = clean_df.agg(min_by("text", "doc_id")).first()[0]
    doc_rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (None, text, None, "a", None),
    ]
    doc_rows += [(4, text, "en", None, 1)] * 2 + [(5, f"{text}\n" * 300, "en", "b", 2)]
    input_df = with_colliding_columns(
        create_small_dataframe(spark, doc_rows, DOCUMENT_SCHEMA)
    )
    high_quality_df, line_deduped_df, near_deduped_df, decontaminated_df, mix_df = (
        stage(spark, input_df, tiny) for _, stage in corpus_pipeline.STAGES
    )
    assert high_quality_df.columns == near_deduped_df.columns == input_df.columns
    assert rows(high_quality_df.filter("text != ''"), "doc_id") == [
        (None,),
        (4,),
        (4,),
        (5,),
    ]
    assert rows(line_deduped_df) == rows(decontaminated_df) == rows(input_df)
    assert rows(near_deduped_df.filter("doc_id IS DISTINCT FROM 5"), "doc_id") == [
        (1,),
        (4,),
    ]
    assert rows(mix_df.select("doc_id").distinct()) == [(None,), (4,), (5,)]


@pytest.fixture(scope="module")
def empty_source(spark, tiny, tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("empty")
    for table_name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        spark.read.parquet(f"{tiny}/{table_name}.parquet").limit(0).write.parquet(
            f"{source_dir}/{table_name}.parquet"
        )
    return str(source_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.html_extraction,
        jobs.source_mixing,
        jobs.benchmark_decontamination,
        jobs.embedding_dedup,
        jobs.substring_dedup,
        jobs.quality_classification,
        jobs.simhash_dedup,
        jobs.toxicity_grading,
        jobs.language_model_scoring,
        jobs.line_dedup,
        corpus_pipeline.run,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_empty_result(spark, empty_source, job):
    assert job(spark, empty_source).collect() == []
