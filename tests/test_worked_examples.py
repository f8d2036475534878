"""Tests that compare job output with hand-computed results for five synthetic patients and six synthetic census lines."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortmap.plans import (
    census_indicators,
    cohort_design,
    database,
    library,
    lookback,
    outcomes,
)
from cohortmap.sources.clinical import CONDITIONS, DRUGS, VISITS
from tests.support.census_files import codebook, dbf, shp, make_square_ring, variable
from tests.support.clinic import (
    make_definition_rows,
    document,
    event,
    item,
    links,
    period,
    write_database,
)
from tests.support.compare import rows


def on(offset_days: int) -> date:
    """Return the date `offset_days` days after the index date shared by all patients."""
    return date(2022, 1, 1) + timedelta(offset_days)


def write_clinical_fixture(folder) -> None:
    """Write the clinical test tables.

    Patient 4 has no person row and two observation periods; patient 5 has no observation period.
    The first diagnosis is duplicated.
    """
    diagnoses = {
        1: [(11, 0), (10, 40), (20, 30)],
        2: [(10, 0)],
        3: [(10, 0), (20, -50), (20, 200)],
    }
    diagnoses |= {4: [(10, 0), (20, 400)], 5: [(10, 0), (99, 0)]}
    conditions = [
        event(CONDITIONS, pid, concept, on(day))
        for pid, history in diagnoses.items()
        for concept, day in history
    ]
    persons = [(1, 1960, 7), (2, 1965, 7), (3, 1990, None), (5, 1950, 7)]
    periods = [
        (1, -500, 500),
        (2, -100, 100),
        (3, -500, 500),
        (4, -10, 50),
        (4, 300, 600),
        (2, 0, 20),
    ]
    first_use = document(
        [item(40)], criteria=[{"DrugExposure": {"CodesetId": 0}}], window=(365, 0)
    )
    write_database(
        folder,
        person=[
            dict(zip(("person_id", "year_of_birth", "gender_concept_id"), row))
            for row in persons
        ],
        observation_period=[
            period(pid, on(start), on(end)) for pid, start, end in periods
        ],
        concept_ancestor=links(
            [(10, 10), (11, 11), (20, 20), (30, 30), (40, 40), (10, 11)]
        ),
        cohort_definition=make_definition_rows(
            {1: document([item(10)]), 2: document([item(20)]), 3: first_use}
        ),
        condition_occurrence=[*conditions, conditions[0]],
        drug_exposure=[
            event(DRUGS, 1, 40, on(10), days_supply=30),
            event(DRUGS, 2, 40, on(-40), days_supply=10),
        ],
        visit_occurrence=[
            event(VISITS, pid, 30, on(day))
            for pid, day in [(1, -5), (1, 0), (3, -5), (3, -6), (2, -1)]
        ],
    )


def write_census_fixture(folder) -> None:
    """Write the census test tables. Region 13 has no boundary, and region 14 has no person records."""
    work_categories = "".join(
        f"<catgry><catValu>{code}</catValu><labl>work {code}</labl></catgry>"
        for code in (1, 2, 3)
    )
    layout = [
        ("YEAR", 1, 4),
        ("ENUTS2_2013", 6, 2),
        ("HOUSEHOLD", 9, 1),
        ("MEMBER", 11, 1),
        ("ROOMS", 13, 2),
    ]
    variables = [variable(*field) for field in layout] + [
        variable("WEIGHT", 16, 2, attributes='dcml="1"')
    ]
    lines = [
        "2021 11 1 1  1 10 12 1",
        "2021 11 1 2  1 30 70 2",
        "2021 11 2 1  2 10 20 1",
        "2021 11 2 1  2  0 40 9",
        "2021 12 3 1 99 20 12 1",
        "2021 13 4 1  1 20 12 2",
    ]
    files = {
        "a.xml": codebook(
            *variables,
            variable("EDUCPL", 19, 2),
            variable("WORK", 22, 1, inner=work_categories),
        ),
        "home.shp": shp([[make_square_ring(x, 0)] for x in range(3)]),
        "home.dbf": dbf([("Home", key, "") for key in ("11", "12", "14")]),
    }
    table = pa.table(
        {"line_id": range(6), "extract_name": ["a"] * 6, "line_text": lines}
    )
    pq.write_table(table, folder / "census_line.parquet")
    pq.write_table(
        pa.table({"file_name": list(files), "file_bytes": files.values()}),
        folder / "census_file.parquet",
    )


# Maps each job to (keyword arguments, filter condition, selected columns, expected rows).
EXAMPLES = {
    database.clinical_event_audit: (
        {},
        "row_count > 0",
        "*",
        [
            (CONDITIONS.name, 12, 1, 2, 1, 2),
            (DRUGS.name, 2, 0, 0, 0, 0),
            (VISITS.name, 5, 0, 0, 0, 0),
        ],
    ),
    library.concept_set_usage: (
        {},
        "true",
        "cohort_definition_id concept_id event_count person_count",
        [(1, 10, 5, 5), (1, 11, 1, 1), (2, 20, 4, 3), (3, 40, 2, 2)],
    ),
    library.cohort_event_limit: (
        {},
        "cohort_definition_id = 2 AND person_id > 1",
        "person_id limit_type event_date exit_date",
        [
            (3, "First", on(-50), on(500)),
            (3, "Last", on(200), on(500)),
            (4, "First", on(400), on(600)),
            (4, "Last", on(400), on(600)),
        ],
    ),
    library.cohort_overlap: (
        {},
        "true",
        "*",
        [(1, 2, 3, 2, 3 / 4), (1, 3, 1, 1, 1 / 4), (2, 3, 1, 1, 1 / 3)],
    ),
    library.cohort_incidence_rates: (
        {},
        "cohort_definition_id = 2 AND calendar_year > 2020",
        "calendar_year age_band gender_concept_id persons_at_risk person_days case_count rate_per_1000_years",
        [
            (2021, 30, 0, 1, 316, 1, 365_250 / 316),
            (2021, 50, 7, 1, 100, 0, 0),
            (2021, 60, 7, 1, 365, 0, 0),
            (2022, 50, 7, 1, 101, 0, 0),
            (2022, 60, 7, 1, 31, 1, 365_250 / 31),
        ],
    ),
    cohort_design.cohort_attrition: (
        {},
        "true",
        "*",
        [(1, 5, 0), (2, 4, 1), (3, 2, 2), (4, 1, 1), (5, 1, 0)],
    ),
    cohort_design.new_user_cohort: ({}, "true", "*", [(1, on(10), on(10), on(30))]),
    lookback.cohort_concept_prevalence: (
        {},
        "true",
        "ancestor_concept_id subject_count outcome_subjects prevalence",
        [(10, 4, 3, 1), (11, 1, 1, 0.25), (20, 1, 1, 0.25), (40, 1, 0, 0.25)],
    ),
    lookback.cohort_entry_features: (
        {},
        "subject_id != 2",
        "cohort_definition_id subject_id age_at_index condition_count total_days_supply",
        [
            (1, 1, 62, 2, None),
            (1, 3, 32, 2, None),
            (1, 4, None, 1, None),
            (2, 1, 62, 3, 30),
            (2, 3, 31, 1, None),
            (2, 4, None, 1, None),
            (3, 1, 62, 2, 30),
        ],
    ),
    lookback.lookback_length_sweep: (
        {"lengths": (39, 40, 50)},
        "subject_id IN (2, 3)",
        "subject_id lookback_days condition_count total_days_supply",
        [
            (2, 39, 1, None),
            (2, 40, 1, 10),
            (2, 50, 1, 10),
            (3, 39, 1, None),
            (3, 40, 1, None),
            (3, 50, 2, None),
        ],
    ),
    outcomes.label_timing_audit: (
        {},
        "true",
        "*",
        [
            ("before", 1, 0.25, 1),
            ("later", 1, 0.25, 0),
            ("none", 1, 0.25, 0),
            ("within_year", 1, 0.25, 1),
        ],
    ),
    outcomes.outcome_rate_by_group: (
        {},
        "true",
        "*",
        [(2022, 30, 0, 1, 1, 1), (2022, 50, 7, 1, 0, 0), (2022, 60, 7, 1, 1, 1)],
    ),
    outcomes.outcome_cumulative_incidence: (
        {},
        "true",
        "*",
        [
            (False, 30, 3, 1, 0, 1 / 3),
            (False, 50, 2, 0, 1, 1 / 3),
            (False, 100, 1, 0, 1, 1 / 3),
            (True, 200, 1, 1, 0, 1),
        ],
    ),
    outcomes.multi_outcome_labels: (
        {},
        "outcome_definition_id = 2 OR outcome = 1",
        "*",
        [
            (1, 2, 1, 30, 0),
            (1, 3, 1, 10, 0),
            (2, 2, 0, None, 0),
            (3, 2, 0, None, 1),
            (4, 2, 0, None, 0),
        ],
    ),
    census_indicators.census_code_frequencies: (
        {},
        "true",
        "variable code label person_count",
        [
            ("WORK", 1, "work 1", 3),
            ("WORK", 2, "work 2", 2),
            ("WORK", 3, "work 3", 0),
            ("WORK", 9, None, 1),
        ],
    ),
    census_indicators.region_weighted_shares: (
        {},
        "true",
        "region category weighted_count share",
        [
            (11, "PRIMARY", 2, 0.4),
            (11, "UNIVERSITY", 3, 0.6),
            (12, "PRIMARY", 2, 1),
            (13, "PRIMARY", 2, 1),
        ],
    ),
    census_indicators.region_household_crowding: (
        {},
        "true",
        "*",
        [("a", 11, 2, 1, 0.5), ("a", 13, 1, 0, 0)],
    ),
    census_indicators.region_priority_ranking: (
        {},
        "true",
        "*",
        [(2021, "Home", 11, 5, 0.6, 1), (2021, "Home", 12, 2, 0, 2)],
    ),
    census_indicators.region_geometry_join: (
        {"country": "Home"},
        "category = 'PRIMARY'",
        "region record_no person_count status",
        [
            (11, 1, 2, "matched"),
            (12, 2, 1, "matched"),
            (13, None, 1, "no_boundary"),
            (14, 3, None, "no_count"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    folder = tmp_path_factory.mktemp("worked")
    write_clinical_fixture(folder)
    write_census_fixture(folder)

    def run_job(job) -> list[tuple]:
        kwargs, condition, columns, _ = EXAMPLES[job]
        return rows(
            job(spark, str(folder), **kwargs).filter(condition), *columns.split()
        )

    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(run_job, job) for job in EXAMPLES}


@pytest.mark.parametrize("job", EXAMPLES, ids=lambda job: job.__name__)
def test_job_output_matches_hand_computed_rows(results, job):
    assert results[job].result() == [pytest.approx(row) for row in EXAMPLES[job][-1]]
