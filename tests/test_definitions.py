import json
import re
from collections.abc import Iterator

import pytest

from cohortmap.errors import DefinitionError
from cohortmap.operators.cohorts import CohortBuilder
from cohortmap.plans import library
from cohortmap.sources.clinical import ClinicalSource
from cohortmap.sources.definitions import read_definition_folder
from tests.support import slow_cohorts
from tests.support.clinic import make_definition_rows, document, item, write_database
from tests.support.compare import assert_matches_sql, rows, run_reference_query

PLAIN_DEFINITION = document([item(10)])
PLAIN_DEFINITION_JSON = json.dumps(PLAIN_DEFINITION)


def without(section: dict, excluded_key: str) -> dict:
    return {key: value for key, value in section.items() if key != excluded_key}


def make_entry_definition(criterion: dict) -> dict:
    return document([item(10)], criteria=[criterion])


# The malformed documents below are intentional.
CASES = {
    "plain": (PLAIN_DEFINITION, "ok", None),
    "spaced and reordered": (
        json.dumps(dict(reversed(PLAIN_DEFINITION.items())), indent=3) + "\n",
        "ok",
        None,
    ),
    "empty extras": (
        PLAIN_DEFINITION_JSON[:-1]
        + ', "InclusionRules": [ ], "CensorWindow": { }, "Other": null}',
        "ok",
        None,
    ),
    "null": (None, "unreadable", "JSON object"),
    "empty": ("", "unreadable", "JSON object"),
    "cut off": (PLAIN_DEFINITION_JSON[:-1], "unreadable", "JSON object"),
    "trailing text": (PLAIN_DEFINITION_JSON + " x", "unreadable", "JSON object"),
    "trailing bracket": (PLAIN_DEFINITION_JSON + "]", "unreadable", "JSON object"),
    "two objects": (
        f"{PLAIN_DEFINITION_JSON},{PLAIN_DEFINITION_JSON}",
        "unreadable",
        "JSON object",
    ),
    "an array": (f"[{PLAIN_DEFINITION_JSON}]", "unreadable", "JSON object"),
    "json null": ("null", "unreadable", "JSON object"),
    "single quotes": (
        PLAIN_DEFINITION_JSON.replace('"', "'"),
        "unreadable",
        "JSON object",
    ),
    "no fields": ({}, "invalid", "ConceptSets"),
    "no sets": (document(), "invalid", "ConceptSets"),
    "no criteria": (document([item(10)], criteria=[]), "invalid", "CriteriaList"),
    "no pad": (without(PLAIN_DEFINITION, "CollapseSettings"), "invalid", "EraPad"),
    "no prior days": (document([item(10)], window=(None, 0)), "invalid", "PriorDays"),
    "post days in words": (
        document([item(10)], window=(0, "many")),
        "invalid",
        "PostDays",
    ),
    "no concept id": (document([item(10)], [{"concept": {}}]), "invalid", "CONCEPT_ID"),
    "no limit": (
        without(PLAIN_DEFINITION, "QualifiedLimit"),
        "invalid",
        "QualifiedLimit",
    ),
    "limit in lower case": (
        document([item(10)], limits=("All", "All", "first")),
        "invalid",
        "ExpressionLimit",
    ),
    "unknown set": (
        make_entry_definition({"Measurement": {"CodesetId": 3}}),
        "invalid",
        "CodesetId",
    ),
    "invalid before unsupported": (
        without(PLAIN_DEFINITION, "ExpressionLimit") | {"Other": 1},
        "invalid",
        "ExpressionLimit",
    ),
    "inclusion rule": (
        PLAIN_DEFINITION | {"InclusionRules": [{}]},
        "unsupported",
        "InclusionRules",
    ),
    "unknown field": (PLAIN_DEFINITION | {"Other": False}, "unsupported", "Other"),
    "unknown kind": (
        make_entry_definition({"Death": {"CodesetId": 0}}),
        "unsupported",
        "Death",
    ),
    "further attribute": (
        make_entry_definition({"Measurement": {"CodesetId": 0, "Age": {"Op": "gt"}}}),
        "unsupported",
        "Age",
    ),
    "flag as text": (
        document([item(10, descendants="true")]),
        "invalid",
        "includeDescendants",
    ),
    "flag as number in an unused set": (
        document([item(10)], [item(20, excluded=0)]),
        "invalid",
        "isExcluded",
    ),
    "null flags": (
        document([item(10, None, None) | {"includeMapped": False}]),
        "ok",
        None,
    ),
    "entry set without items": (document([]), "invalid", "without items"),
    "unused set without items": (document([item(10)], []), "ok", None),
    "empty object as text": (
        PLAIN_DEFINITION | {"EndStrategy": "{}"},
        "unsupported",
        "EndStrategy",
    ),
    "unknown kind without a set": (
        make_entry_definition({"Death": {}}),
        "unsupported",
        "Death",
    ),
    "any visit": (
        make_entry_definition({"VisitOccurrence": {}}),
        "unsupported",
        "without a CodesetId",
    ),
    "mapped codes": (
        document([item(10) | {"includeMapped": True}]),
        "unsupported",
        "includeMapped",
    ),
    "other collapse": (
        PLAIN_DEFINITION | {"CollapseSettings": {"CollapseType": "era", "EraPad": 0}},
        "unsupported",
        "era",
    ),
}


@pytest.fixture(scope="module")
def case_source(tmp_path_factory) -> str:
    documents = {
        cohort_id: content for cohort_id, (content, _, _) in enumerate(CASES.values())
    }
    return write_database(
        tmp_path_factory.mktemp("cases"),
        cohort_definition=make_definition_rows(documents),
    )


@pytest.fixture(scope="module")
def verdicts(spark, case_source) -> dict[str, tuple]:
    return dict(zip(CASES, rows(library.cohort_definition_check(spark, case_source))))


@pytest.mark.parametrize("case", CASES)
def test_validation_status_and_message(verdicts, case):
    _, expected_status, expected_substring = CASES[case]
    _, status, message = verdicts[case]
    assert status == expected_status
    assert (
        message is None if expected_substring is None else expected_substring in message
    )


def generate_json_mutations(value) -> Iterator:
    """Yield variants of a JSON value with one field removed or one element replaced by a value of another type."""
    yield from (None, "x", 1.5, True, [], {}, [None], {"x": None})
    if isinstance(value, dict):
        for key in value:
            yield without(value, key)
            yield from (
                value | {key: mutation}
                for mutation in generate_json_mutations(value[key])
            )
    if isinstance(value, list):
        yield from (
            [mutation, *value[1:]] for mutation in generate_json_mutations(value[0])
        )


def test_mutated_definitions_do_not_fail_library_build_or_change_cohort_size(
    spark, awkward_tables, tmp_path
):
    valid_definition = document(
        [{"concept": {"CONCEPT_ID": 10, "CONCEPT_NAME": "ten"}}, item(20)]
    )
    documents = dict(
        enumerate(
            map(
                json.dumps,
                [valid_definition, *generate_json_mutations(valid_definition)],
            )
        )
    )
    source = write_database(
        tmp_path,
        **awkward_tables | {"cohort_definition": make_definition_rows(documents)},
    )
    statuses = dict(
        rows(
            library.cohort_definition_check(spark, source),
            "cohort_definition_id",
            "status",
        )
    )
    cohort_sizes = dict(
        rows(
            library.cohort_full_language_build(spark, source)
            .groupBy("cohort_definition_id")
            .count()
        )
    )
    # Removing a criterion's concept set is undetectable: the result is a valid criterion that matches any diagnosis.
    any_diagnosis_count = len(
        slow_cohorts.build(
            awkward_tables, make_entry_definition({"ConditionOccurrence": {}})
        )
    )
    missing_codeset_pattern = re.compile(r'"ConditionOccurrence": {("\w+": null)?}')
    expected = {
        cohort_id: any_diagnosis_count
        for cohort_id, text in documents.items()
        if missing_codeset_pattern.search(text)
    }
    assert cohort_sizes == expected | {
        cohort_id: cohort_sizes[0]
        for cohort_id in documents
        if statuses[cohort_id] == "ok"
    }
    for cohort_id, text in documents.items():
        assert (statuses[cohort_id] == "unreadable") == (not text.startswith("{"))


def test_sample_library_statuses_match_reference_sql(spark, tiny):
    expected = run_reference_query("definition_status", tiny)
    actual = rows(
        library.cohort_definition_check(spark, tiny), "cohort_definition_id", "status"
    )
    assert actual == sorted(zip(expected.cohort_definition_id, expected.status))


@pytest.mark.parametrize(
    "cohort_id, words",
    [(3, r"Cohort 3 \(cohort 3\) is unreadable"), (99, "Cohort 99 has no")],
)
def test_reports_required_cohort_that_cannot_be_built(
    spark, case_source, cohort_id, words
):
    with pytest.raises(DefinitionError, match=words):
        CohortBuilder.of(ClinicalSource(spark, case_source), [0, cohort_id])


def test_rejects_duplicate_definition_ids(spark, case_source):
    source = ClinicalSource(spark, case_source)
    with pytest.raises(DefinitionError, match="same id"):
        CohortBuilder(source, source.definitions().union(source.definitions()))


def test_definition_folder_yields_same_concept_set_items_as_table(
    spark, tiny, tmp_path
):
    for cohort_id, _, text in ClinicalSource(spark, tiny).definitions().collect():
        (tmp_path / f"{cohort_id}_any name.json").write_text(
            text or "", encoding="utf-8-sig"
        )
    (tmp_path / "notes.txt").write_text("not a definition")
    assert_matches_sql(
        library.concept_set_items(spark, str(tmp_path)), "concept_set_items", tiny
    )


def test_reports_file_name_without_cohort_id(spark, tmp_path):
    (tmp_path / "target.json").write_text(PLAIN_DEFINITION_JSON)
    with pytest.raises(Exception, match="target.json is not named"):
        read_definition_folder(spark, str(tmp_path)).collect()
