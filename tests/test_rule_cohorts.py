"""Test inclusion rules, criteria groups, end strategies and censoring against a brute-force cohort builder."""

import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from cohortmap.errors import DefinitionError
from cohortmap.operators import rule_cohorts
from cohortmap.operators.joins import lookup_join
from cohortmap.plans import library
from cohortmap.sources.clinical import CONDITIONS, REQUIRED_COLUMNS
from cohortmap.sources.definition_rules import CohortRules
from tests.support import slow_cohorts
from tests.support.clinic import (
    day,
    make_definition_rows,
    document,
    event,
    item,
    period,
    write_database,
)
from tests.support.compare import assert_matches_sql, rows, session_setting

NO_LIMITS = ("All", "All", "All")
EXACTLY, AT_MOST, AT_LEAST = 0, 1, 2
TARGET, OUTCOME = ({"ConditionOccurrence": {"CodesetId": set_id}} for set_id in (0, 1))
DRUG = {"DrugExposure": {"CodesetId": 2}}
ANY_VISIT = {"VisitOccurrence": {}}
TEN_DAY_END_STRATEGY = {"DateOffset": {"DateField": "StartDate", "Offset": 10}}


def make_definition(**settings) -> dict:
    return document([item(10), item(98)], [item(20)], [item(40)], **settings)


def make_window(first: int | None, last: int | None, **flags) -> dict:
    def make_bound(days: int | None, unbounded_coeff: int) -> dict:
        return (
            {"Coeff": unbounded_coeff}
            if days is None
            else {"Days": abs(days), "Coeff": -1 if days < 0 else 1}
        )

    return {"Start": make_bound(first, -1), "End": make_bound(last, 1), **flags}


def make_count_criterion(
    criterion: dict,
    occurrence_type: int,
    count: int,
    first=-365,
    last=0,
    occurrence=(),
    **extra_fields,
) -> dict:
    return {
        "Criteria": criterion,
        "StartWindow": make_window(first, last),
        "Occurrence": {"Type": occurrence_type, "Count": count, **dict(occurrence)},
        **extra_fields,
    }


def group(group_type: str, *count_criteria: dict, **extra_fields) -> dict:
    return {"Type": group_type, "CriteriaList": list(count_criteria), **extra_fields}


def make_inclusion_definition(*groups: dict, limits=NO_LIMITS) -> dict:
    rules = [
        {"name": "rule", "expression": criteria_group} for criteria_group in groups
    ]
    return make_definition(
        limits=limits, InclusionRules=rules, EndStrategy=TEN_DAY_END_STRATEGY
    )


def make_entry_definition(criterion_type: str, **attributes) -> dict:
    return make_definition(
        criteria=[{criterion_type: {"CodesetId": 0, **attributes}}],
        limits=NO_LIMITS,
        EndStrategy=TEN_DAY_END_STRATEGY,
    )


DOCUMENTS = {
    "two rules": make_inclusion_definition(
        group("ALL", make_count_criterion(OUTCOME, EXACTLY, 0, last=-1)),
        group("ALL", make_count_criterion(DRUG, AT_MOST, 1, -146, -1)),
        limits=("All", "All", "First"),
    ),
    "nested groups": make_inclusion_definition(
        group(
            "ANY",
            make_count_criterion(ANY_VISIT, AT_LEAST, 3, None, None),
            Groups=[
                group(
                    "AT_LEAST",
                    make_count_criterion(DRUG, AT_LEAST, 1),
                    make_count_criterion(OUTCOME, AT_LEAST, 1),
                    Count=2,
                ),
                group(
                    "AT_MOST",
                    make_count_criterion(TARGET, EXACTLY, 1),
                    Count=0,
                    Groups=[],
                ),
            ],
        ),
        group("ANY"),
    ),
    "distinct concepts": make_inclusion_definition(
        group(
            "ALL",
            make_count_criterion(TARGET, EXACTLY, 2, occurrence={"IsDistinct": True}),
        )
    ),
    "distinct dates, observed or not": make_inclusion_definition(
        group(
            "ALL",
            make_count_criterion(
                {"DrugExposure": {}},
                AT_LEAST,
                3,
                occurrence={"IsDistinct": True, "CountColumn": "START_DATE"},
                IgnoreObservationPeriod=True,
            ),
        )
    ),
    "on a drug when the diagnosis ends": make_inclusion_definition(
        group(
            "ALL",
            make_count_criterion(
                {"DrugExposure": {}},
                AT_LEAST,
                1,
                EndWindow=make_window(0, None, UseIndexEnd=True, UseEventEnd=True),
            )
            | {"StartWindow": make_window(None, 0, UseIndexEnd=True)},
        )
    ),
    "demographics": make_inclusion_definition(
        group(
            "ANY",
            DemographicCriteriaList=[
                {
                    "Age": {"Op": "bt", "Value": 30, "Extent": 72},
                    "Gender": [{"CONCEPT_ID": 940}],
                },
                {"OccurrenceStartDate": {"Op": "gte", "Value": "2024-01-01"}},
            ],
        )
    ),
    "additional criteria": make_definition(
        window=(73, 1),
        limits=("All", "Last", "All"),
        AdditionalCriteria=group("ALL", make_count_criterion(DRUG, AT_LEAST, 1)),
    ),
    "first in history": make_entry_definition(
        "ConditionOccurrence", First=True, Age={"Op": "lt", "Value": 100}
    ),
    "measured value": make_entry_definition(
        "Measurement",
        ValueAsNumber={"Op": "!bt", "Value": 0, "Extent": 7},
        Unit=[{"CONCEPT_ID": 7}],
    ),
    "a long stay of any kind": make_definition(
        criteria=[
            {
                "VisitOccurrence": {
                    "VisitLength": {"Op": "!bt", "Value": 0, "Extent": 43}
                }
            }
        ],
        limits=NO_LIMITS,
    ),
    "criteria inside a criterion": make_entry_definition(
        "ConditionOccurrence",
        CorrelatedCriteria=group(
            "ALL",
            make_count_criterion(
                {
                    "DrugExposure": {
                        "CorrelatedCriteria": group(
                            "ALL", make_count_criterion(ANY_VISIT, AT_LEAST, 1)
                        )
                    }
                },
                AT_LEAST,
                1,
            ),
        ),
    ),
    "offset from the end": make_definition(
        limits=NO_LIMITS,
        pad=30,
        EndStrategy={"DateOffset": {"DateField": "EndDate", "Offset": -2}},
    ),
    "drug era": make_definition(
        criteria=[DRUG, TARGET],
        limits=NO_LIMITS,
        EndStrategy={"CustomEra": {"DrugCodesetId": 2, "GapDays": 25, "Offset": 5}},
    ),
    "censoring and study period": make_definition(
        limits=NO_LIMITS,
        CensoringCriteria=[OUTCOME, DRUG],
        CensorWindow={"StartDate": "2022-01-01"},
    ),
}


@pytest.fixture(scope="module")
def source(awkward_tables, tmp_path_factory) -> str:
    tables = awkward_tables | {
        "cohort_definition": make_definition_rows(dict(enumerate(DOCUMENTS.values())))
    }
    return write_database(tmp_path_factory.mktemp("rules"), **tables)


@pytest.fixture(scope="module", params=["10m", "-1"], ids=["broadcast", "shuffled"])
def built(request, spark, source) -> list[tuple]:
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", request.param):
        return rows(library.cohort_full_language_build(spark, source))


@pytest.mark.parametrize(
    "cohort_id, name", list(enumerate(DOCUMENTS)), ids=list(DOCUMENTS)
)
def test_cohort_matches_brute_force(built, awkward_tables, cohort_id, name):
    expected = slow_cohorts.build(awkward_tables, DOCUMENTS[name])
    assert len(expected) > 5
    assert [entry[1:] for entry in built if entry[0] == cohort_id] == expected


def test_attrition_applies_inclusion_rules_cumulatively(spark, source, awkward_tables):
    expected = []
    for cohort_id, definition in enumerate(DOCUMENTS.values()):
        rules = definition.get("InclusionRules", [])
        previous_count = None
        for num_rules in range(len(rules) + 1 if rules else 0):
            entries = slow_cohorts.build(
                awkward_tables, definition | {"InclusionRules": rules[:num_rules]}
            )
            person_count = len({person_id for person_id, _, _ in entries})
            expected.append(
                (
                    cohort_id,
                    num_rules + 1,
                    "rule" if num_rules else None,
                    person_count,
                    previous_count - person_count if num_rules else 0,
                )
            )
            previous_count = person_count
    assert rows(library.inclusion_rule_attrition(spark, source)) == [
        (*step, None) for step in expected
    ]


def test_attrition_reports_unsupported_definitions(spark, tmp_path):
    unsupported_definition = make_inclusion_definition(
        group("ALL", make_count_criterion(DRUG, AT_LEAST, 1, RestrictVisit=True))
    )
    source = write_database(
        tmp_path, cohort_definition=make_definition_rows({5: unsupported_definition})
    )
    assert rows(library.inclusion_rule_attrition(spark, source)) == [
        (5, None, None, None, None, "uses RestrictVisit")
    ]


@pytest.mark.parametrize("first_day", [-30, None])
def test_patient_with_daily_events_does_not_skew_join(
    spark, tmp_path, without_broadcast, monkeypatch, first_day
):
    dates = [day("2020-01-01") + timedelta(offset) for offset in range(600)]
    source = write_database(
        tmp_path,
        cohort_definition=make_definition_rows(
            {
                1: make_inclusion_definition(
                    group("ALL", make_count_criterion(TARGET, AT_LEAST, 31, first_day))
                )
            }
        ),
        observation_period=[period(1, dates[0], dates[-1])],
        condition_occurrence=[
            event(CONDITIONS, 1, 10, event_date) for event_date in dates
        ],
    )
    join_results = []

    def spy_lookup_join(*args, **kwargs):
        join_results.append(lookup_join(*args, **kwargs))
        return join_results[-1]

    monkeypatch.setattr(rule_cohorts, "lookup_join", spy_lookup_join)
    assert rows(library.cohort_full_language_build(spark, source)) == [
        (1, 1, dates[30], dates[-1])
    ]
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        partition_sizes = [
            count
            for _, count in rows(join_results[0].groupBy(spark_partition_id()).count())
        ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 4
    assert (
        sum(partition_sizes) == 600**2
        if first_day is None
        else sum(partition_sizes) <= 600 * 62
    )


def test_sample_phenotypes_match_brute_force(spark, tiny):
    actual = rows(library.phenotype_library_build(spark, tiny))
    tables = {
        name: pq.read_table(f"{tiny}/{name}.parquet").to_pylist()
        for name in REQUIRED_COLUMNS
    }
    rejected_count = 0
    for cohort_id, _, definition_json in map(
        dict.values, pq.read_table(f"{tiny}/phenotype_definition.parquet").to_pylist()
    ):
        try:
            CohortRules.read(definition_json)
            expected = slow_cohorts.build(tables, json.loads(definition_json))
        except DefinitionError:
            rejected_count, expected = rejected_count + 1, []
        assert [entry[1:] for entry in actual if entry[0] == cohort_id] == expected
    assert rejected_count == 3


def test_sample_library_matches_reference_sql_and_brute_force(spark, tiny):
    entries = library.cohort_full_language_build(spark, tiny)
    statuses = dict(
        rows(
            library.cohort_definition_check(spark, tiny),
            "cohort_definition_id",
            "status",
        )
    )
    rule_cohort_ids = [
        cohort_id for cohort_id, status in statuses.items() if status == "unsupported"
    ]
    assert rule_cohort_ids
    assert_matches_sql(
        entries.filter(~entries.cohort_definition_id.isin(rule_cohort_ids)),
        "cohort_library_build",
        tiny,
    )

    tables = {
        name: pq.read_table(f"{tiny}/{name}.parquet").to_pylist()
        for name in REQUIRED_COLUMNS
    }
    actual = rows(entries)
    for cohort_id, _, definition_json in map(
        dict.values, pq.read_table(f"{tiny}/cohort_definition.parquet").to_pylist()
    ):
        if cohort_id in rule_cohort_ids:
            expected = slow_cohorts.build(tables, json.loads(definition_json))
            assert [entry[1:] for entry in actual if entry[0] == cohort_id] == expected


@pytest.mark.parametrize(
    "content, words",
    [
        (make_definition(Surprise=1), "uses Surprise"),
        (make_entry_definition("Death"), "kind Death"),
        (document([item(10) | {"includeMapped": True}]), "uses includeMapped"),
        (
            make_definition(CollapseSettings={"CollapseType": "NONE", "EraPad": 0}),
            "CollapseType NONE",
        ),
        (
            make_entry_definition(
                "ConditionOccurrence", ValueAsNumber={"Op": "gt", "Value": 1}
            ),
            "uses ValueAsNumber",
        ),
        (
            make_entry_definition(
                "Measurement", ValueAsNumber={"Op": "gt", "Value": "1 OR true"}
            ),
            "malformed",
        ),
        (
            make_inclusion_definition(
                group(
                    "ALL", make_count_criterion(DRUG, AT_LEAST, 1, RestrictVisit=True)
                )
            ),
            "uses RestrictVisit",
        ),
        (
            make_inclusion_definition(
                group("SOME", make_count_criterion(DRUG, AT_LEAST, 1))
            ),
            "type SOME",
        ),
        (
            make_definition(CensoringCriteria=[{"Measurement": {"CodesetId": 8}}]),
            "CodesetId 8",
        ),
        (make_definition(CensorWindow={"StartDate": "soon"}), "malformed"),
    ],
)
def test_rejects_unsupported_or_malformed_definitions(content, words):
    with pytest.raises(DefinitionError, match=words):
        CohortRules.read(json.dumps(content))
