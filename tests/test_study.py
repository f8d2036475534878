"""End-to-end tests for the prediction study: settings, validation before writing, reruns and restarts."""

import json
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, isnull

from cohortmap.__main__ import main
from cohortmap.errors import CohortmapError, IncompleteOutputError
from cohortmap.frames import create_small_dataframe
from cohortmap.operators import model_search
from cohortmap.operators.features import compute_event_features
from cohortmap.operators.model_store import ModelStore
from cohortmap.plans import study
from cohortmap.plans.study_settings import (
    CohortSettings,
    StudySettings,
    build_custom_feature_block,
)
from cohortmap.sources.clinical import CONDITIONS, VISITS, ClinicalSource
from cohortmap.sources.csv_tables import read_csv, write_csv
from tests.support import clinic, lasso
from tests.support.compare import (
    assert_matches_sql,
    assert_tables_equal,
    pairwise_auc,
    rows,
    run_sql,
    run_reference_query,
)

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


def write_settings_file(folder: Path, source: str, extra_toml: str = "") -> str:
    (folder / "study.toml").write_text(
        f'source = "{source}"\noutput = "out"\n{extra_toml}'
    )
    return str(folder / "study.toml")


def make_feature_table_toml(
    table_name: str, date_column: str, feature_fields: str, name: str = "extra"
) -> str:
    features = f"features = [{{ name = '{name}', {feature_fields} }}]"
    return f"[[features.tables]]\nname = '{table_name}'\ndate_column = '{date_column}'\n{features}"


def test_default_study_end_to_end(spark, tiny, tmp_path, caplog):
    caplog.set_level("INFO", "cohortmap")
    result = study.start_study(spark, tiny, str(tmp_path)).toPandas()

    cohort_sizes = run_reference_query(
        "study_cohorts", tiny
    ).cohort_definition_id.value_counts()
    num_subjects = len(run_reference_query("outcome_label", tiny))
    train, test = (read_csv(spark, f"{tmp_path}/{name}") for name in study.SPLITS)
    assert (train.count(), test.count()) == (
        round(0.8 * num_subjects),
        num_subjects - round(0.8 * num_subjects),
    )
    assert list(result.model) == ["logistic", "random_forest", "boosted_trees"]
    assert result.auc.between(0, 1).all() and result.auc.equals(result.auc.round(4))
    expected = [
        cohort_sizes[1],
        cohort_sizes[2],
        train.count(),
        test.count(),
        len(train.columns) - 2,
    ]
    assert result.iloc[:, 2:].drop_duplicates().values.tolist() == [expected]
    assert "Tables of the source" in caplog.text and "Feature profile" in caplog.text
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/reports/feature_profile"),
        "feature_profile",
        tiny,
    )
    saved_models = ModelStore(spark, f"{tmp_path}/models").load()
    assert [round(model.test_auc, 4) for model in saved_models.values()] == list(
        result.auc
    )
    assert saved_models["random_forest"].settings["numTrees"] == 100


def test_rejects_output_folder_from_different_source(spark, tiny, awkward, tmp_path):
    write_settings_file(tmp_path, tiny)
    with pytest.raises(CohortmapError, match="is a study of"):
        study.start_study(spark, awkward, str(tmp_path))


def test_saved_models_reproduce_fitted_scores_from_raw_features(
    spark, tiny, monkeypatch
):
    small_grid = model_search.tuning_candidates(penalties=(0.05, 5), depths=())
    monkeypatch.setattr(model_search, "tuning_candidates", lambda: small_grid)
    small_models = {
        "logistic": {},
        "random_forest": {"trees": 5},
        "boosted_trees": {"trees": 3},
    }
    scores = study.study_model_store(spark, tiny, models=small_models).toPandas()
    assert dict(scores.model.value_counts()) == dict.fromkeys(
        [*small_models, "tuned"], scores.subject_id.nunique()
    )
    assert scores.probability.values == pytest.approx(
        scores.fitted_probability.values, abs=1e-9
    )
    for _, test in scores[scores.split == "test"].groupby("model"):
        assert test.test_auc.unique() == pytest.approx(
            [pairwise_auc(test.outcome, test.fitted_probability)]
        )


def test_failure_between_train_and_test_writes_invalidates_downstream_outputs(
    spark, awkward, tmp_path, monkeypatch
):
    settings_path = write_settings_file(tmp_path, awkward, "models.logistic = {}")
    for stage in study.STAGES:
        assert main(["study", settings_path, "--stage", stage]) == 0
    rerun = study.open_study(spark, awkward, f"{tmp_path}/out", seed=7)
    assert list(rerun.saved_models()) == ["logistic"]

    def write_only_train(df, path: str) -> None:
        if path.endswith("test"):
            raise RuntimeError("stopped")
        write_csv(df, path)

    monkeypatch.setattr(study, "write_csv", write_only_train)
    with pytest.raises(RuntimeError, match="stopped"):
        rerun.write_model_matrix()
    for downstream_step in (
        rerun.model_matrix,
        rerun.compare_models,
        rerun.saved_models,
    ):
        with pytest.raises(IncompleteOutputError):
            downstream_step()
    assert_matches_sql(rerun.labelled(), "outcome_label", awkward)


def test_outcome_with_inclusion_rule_counts_qualifying_recurrences_or_only_entries(
    spark, tmp_path
):
    """All subjects enter the target cohort on day 100. An outcome qualifies only with a visit on the same day."""
    same_day = {"Start": {"Days": 0, "Coeff": -1}, "End": {"Days": 0, "Coeff": 1}}
    visit = {
        "Criteria": {"VisitOccurrence": {}},
        "StartWindow": same_day,
        "Occurrence": {"Type": 2, "Count": 1},
    }
    rule = {
        "name": "in a visit",
        "expression": {"Type": "ALL", "CriteriaList": [visit]},
    }
    outcome = clinic.document(
        [clinic.item(20)], limits=("All", "All", "First"), InclusionRules=[rule]
    )
    definitions = {1: clinic.document([clinic.item(10)]), 2: outcome}
    with_visit = [(1, 50), (1, 150), (2, 50), (3, 150), (4, 466)]
    without_visit = [(2, 150), (3, 50)]

    def make_events(table, concept_id: int, pairs) -> list[dict]:
        return [
            clinic.event(
                table, person_id, concept_id, date(2020, 1, 1) + timedelta(day)
            )
            for person_id, day in pairs
        ]

    source = clinic.write_database(
        tmp_path,
        cohort_definition=clinic.make_definition_rows(definitions),
        concept_ancestor=clinic.links([(10, 10)]),
        observation_period=[
            clinic.period(person_id, date(2020, 1, 1), date(2023, 1, 1))
            for person_id in range(1, 5)
        ],
        condition_occurrence=make_events(
            CONDITIONS, 10, [(person_id, 100) for person_id in range(1, 5)]
        )
        + make_events(CONDITIONS, 20, with_visit + without_visit),
        visit_occurrence=make_events(VISITS, 30, with_visit),
    )
    for count_recurrences, expected_cases in [(True, [(1,), (3,)]), (False, [(3,)])]:
        labelled_df = study.outcome_label(
            spark, source, time_at_risk=(0, 365), count_recurrences=count_recurrences
        )
        assert rows(labelled_df.where("outcome = 1"), "subject_id") == expected_cases


def test_adapted_example_supports_rule_based_cohorts_and_custom_feature_tables(
    spark, tiny, tmp_path
):
    example = StudySettings.load(spark, str(EXAMPLES_DIR / "adapted_study.toml"))
    adapted = study.Study(
        spark,
        replace(example, source=tiny, output=str(tmp_path), models={"logistic": {}}),
    )
    [result] = adapted.run().collect()
    assert rows(spark.read.parquet(f"{tmp_path}/reports/cohorts")) == [
        ("outcome", example.outcome.label, 1002, result.outcome_count),
        ("target", example.target.label, 1001, result.target_count),
    ]
    extra_features = ["visit_count", "visit_group_count", "period_count"]
    assert all(
        set(extra_features) < set(read_csv(spark, adapted.path(name)).columns)
        for name in study.SPLITS
    )
    expected = run_sql(
        f"""WITH cohort AS (FROM read_parquet('{tmp_path}/cohort/*/*.parquet')),
        target AS (
            SELECT subject_id, min(cohort_start_date) AS day FROM cohort WHERE cohort_definition_id = 1001 GROUP BY 1)
        SELECT subject_id, nullif(count(DISTINCT visit_occurrence_id), 0) AS visit_count,
            nullif(count(DISTINCT ancestor_concept_id), 0) AS visit_group_count,
            nullif(count(DISTINCT observation_period_id), 0) AS period_count,
            (subject_id IN (SELECT subject_id FROM cohort WHERE cohort_definition_id = 1002))::INTEGER AS outcome
        FROM target
        LEFT JOIN visit_occurrence v ON v.person_id = subject_id AND visit_start_date BETWEEN day - 180 AND day
        LEFT JOIN concept_ancestor ON descendant_concept_id = visit_concept_id
        LEFT JOIN observation_period p
            ON p.person_id = subject_id AND observation_period_start_date BETWEEN day - 180 AND day
        GROUP BY subject_id""",
        tiny,
    )
    assert_tables_equal(
        adapted.labelled().select("subject_id", *extra_features, "outcome").toArrow(),
        expected,
    )


def test_custom_feature_table_supports_arbitrary_column_names(spark):
    feature_specs = [
        {"name": "steps", "summary": "sum", "column": "Step count", "type": "bigint"}
    ]
    block = build_custom_feature_block(
        "walks", "at", feature_specs, person_column="walker"
    )
    walks = [(1, date(2024, 1, day), 10 * day) for day in (1, 5, 9, 10)]
    source = ClinicalSource.of(
        spark,
        {
            "walks": create_small_dataframe(
                spark, walks, "walker int, at date, `Step count` int"
            )
        },
    )
    entries = create_small_dataframe(
        spark, [(1, date(2024, 1, 9))], "subject_id bigint, cohort_start_date date"
    )
    assert rows(
        compute_event_features(entries, source, [block], lookback_days=4),
        "subject_id",
        "steps",
    ) == [(1, 140)]


def test_settings_select_definition_files_features_and_models_and_rerun_is_idempotent(
    spark, awkward, tmp_path
):
    target = clinic.document(
        [clinic.item(10)],
        limits=("All",) * 3,
        EndStrategy={"DateOffset": {"Offset": 5}},
    )
    (tmp_path / "target.json").write_text(json.dumps(target))
    extra_toml = """
        time_at_risk = [1, 180]
        fit_encoding_on_train = true
        target = { id = 50, definition = "target.json" }
        features = { extra_blocks = ["visits"], lookback_days = 73 }
        models.stumps = { kind = "boosted_trees", trees = 2, depth = 1 }
    """
    settings_path = write_settings_file(tmp_path, awkward, extra_toml)
    first_run, second_run = (
        study.run_study(spark, settings_path).collect() for _ in range(2)
    )
    assert first_run == second_run
    [result] = first_run
    labelled_df = read_csv(spark, f"{tmp_path}/out/labelled")
    assert result.model == "stumps" and labelled_df.columns[-2:] == [
        "visit_count",
        "outcome",
    ]
    num_subjects = labelled_df.select("subject_id").distinct().count()
    assert (
        labelled_df.count()
        == num_subjects
        == result.train_count + result.test_count
        < result.target_count
    )


@pytest.mark.parametrize(
    "further, words",
    [
        ("lookback = 30", "lookback"),
        ("train_fraction = 1.5", "train_fraction"),
        ("time_at_risk = [5, 1]", "time_at_risk"),
        ("outcome.id = 1", "different ids"),
        ("models.magic = {}", "magic is not one of"),
        ("models.logistic.depth = 3", "depth"),
        ("features.extra_blocks = ['genes']", "genes"),
        ("this is not toml", "not valid"),
        ("outcome.id = 404", "Cohort 404 has no definition"),
        ("outcome.id = 10", "Cohort 10 .* is unreadable"),
        ("outcome = { id = 2, definition = 'absent.json' }", "Cohort 2: .*absent.json"),
        ("outcome = { id = 2, table = 'phenotypes' }", "Table phenotypes is missing"),
        (
            make_feature_table_toml("genes", "at", "summary = 'max', column = 'x'"),
            "Table genes is missing",
        ),
        (
            make_feature_table_toml(
                "measurement", "measurement_date", "summary = 'max', column = 'x'"
            ),
            "lacks the columns x",
        ),
        (
            make_feature_table_toml(
                "person", "year_of_birth", "summary = 'sum', column = 'race_concept_id'"
            ),
            "cannot be read as date",
        ),
        (
            make_feature_table_toml(
                "measurement", "measurement_date", "summary = 'ancestors'"
            ),
            "needs a concept_column",
        ),
        (
            make_feature_table_toml(
                "genes", "at", "summary = 'max', column = 'x'", name="age"
            ),
            "name age is taken",
        ),
    ],
)
def test_invalid_settings_raise_before_writing_output(
    spark, awkward, tmp_path, further, words
):
    with pytest.raises(CohortmapError, match=words):
        study.run_study(spark, write_settings_file(tmp_path, awkward, further))
    assert not (tmp_path / "out").exists()


def test_cli_reports_missing_settings_and_sources(spark, tmp_path, capsys):
    assert main(["study", f"{tmp_path}/absent.toml"]) == 1
    assert main(["study", write_settings_file(tmp_path, "./nowhere")]) == 1
    stderr = capsys.readouterr().err
    assert "absent.toml does not exist" in stderr and "nowhere does not exist" in stderr


def test_example_settings_match_defaults(spark):
    example = StudySettings.load(spark, str(EXAMPLES_DIR / "study.toml"))
    defaults = StudySettings(example.source, example.output)

    def get_estimator_params(settings: StudySettings) -> list[dict]:
        param_maps = [
            estimator.extractParamMap() for estimator in settings.estimators().values()
        ]
        return [
            {param.name: value for param, value in param_map.items()}
            for param_map in param_maps
        ]

    assert get_estimator_params(example) == get_estimator_params(defaults)
    assert vars(example) | {"models": None} == vars(defaults) | {"models": None}


def test_study_recovers_from_partial_writes(spark, awkward, tmp_path):
    first_run = study.open_study(spark, awkward, str(tmp_path))
    first_run.cohort_table.replace(first_run.library.cohorts(), [1])
    with pytest.raises(IncompleteOutputError, match="cohorts"):
        first_run.write_features()
    with pytest.raises(IncompleteOutputError, match="Cohort 2"):
        first_run.write_labels()

    second_run = study.open_study(spark, awkward, str(tmp_path))
    second_run.store_cohorts()
    failing_filter = isnull(assert_true(col("subject_id") < 50, "stopped"))
    with pytest.raises(Exception, match="stopped"):
        write_csv(
            second_run.index_dates().where(failing_filter), second_run.path("features")
        )
    with pytest.raises(IncompleteOutputError, match="features"):
        second_run.write_labels()

    assert_matches_sql(
        study.outcome_label(spark, awkward, str(tmp_path)), "outcome_label", awkward
    )
    assert_matches_sql(second_run.cohort_table.read(), "study_cohorts", awkward)


def test_storing_study_cohorts_preserves_other_cohorts(spark, awkward, tmp_path):
    other_study = study.open_study(
        spark,
        awkward,
        str(tmp_path),
        target=CohortSettings(3),
        outcome=CohortSettings(6),
    )
    counts = other_study.store_cohorts()
    assert counts[3] > 0 and counts[6] == 0
    assert_matches_sql(
        study.study_cohorts(spark, awkward, str(tmp_path)), "study_cohorts", awkward
    )
    assert other_study.cohort_table.cohort(3).count() == counts[3]


def test_model_comparison_reports_test_set_auc(spark, small, tmp_path):
    [result] = study.model_comparison(
        spark, small, str(tmp_path), models={"logistic": {}}
    ).collect()
    train, test = (
        read_csv(spark, f"{tmp_path}/{name}").toPandas() for name in study.SPLITS
    )
    weights = lasso.fit_coordinate_descent(
        train.values[:, 2:], train.outcome.values, 0.0428
    )
    auc = pairwise_auc(test.outcome, lasso.probabilities(test.values[:, 2:], weights))
    assert result == (
        "logistic",
        round(auc, 4),
        len(train),
        len(test),
        test.outcome.sum(),
    )


def test_time_at_risk_study_uses_age_at_index_and_subsequent_outcomes(spark, awkward):
    scores_df = study.time_at_risk_study(spark, awkward, model="logistic")
    expected = (
        run_reference_query("feature_matrix", awkward)[["subject_id"]]
        .merge(run_reference_query("outcome_time_at_risk", awkward))
        .merge(run_reference_query("demographic_features", awkward), how="left")
        .fillna(-999)
    )
    actual = rows(scores_df.fillna(-999), "subject_id", "age_at_index", "outcome")
    assert actual == sorted(
        zip(expected.subject_id, expected.age_at_index, expected.any_outcome)
    )
