"""CLI tests for listing and running individual jobs. The study and census tests cover the two workflows."""

from cohortmap.__main__ import main
from cohortmap.plans import cohort_design
from tests.support.clinic import day
from tests.support.compare import rows


def test_lists_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    listing = capsys.readouterr().out
    assert "lookback.visit_features\n    The number of distinct visits" in listing
    assert "lookback.block_features" not in listing


def test_job_accepts_arguments_and_writes_result(spark, awkward, tmp_path):
    cli_args = [
        "--set",
        "start=2023-06-01",
        "--set",
        "cohort_ids=[7]",
        "--write",
        f"{tmp_path}/result",
    ]
    assert main(["run", "cohort_design.cohort_censor_window", awkward, *cli_args]) == 0
    expected = rows(
        cohort_design.cohort_censor_window(
            spark, awkward, start=day("2023-06-01"), cohort_ids=[7]
        )
    )
    assert expected and rows(spark.read.parquet(f"{tmp_path}/result")) == expected


def test_reports_unknown_job(spark, awkward, capsys):
    assert main(["run", "lookback.nothing", awkward]) == 1
    assert "no job lookback.nothing" in capsys.readouterr().err
