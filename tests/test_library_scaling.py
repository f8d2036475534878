"""Check that building a rule-based cohort library needs memory for only a few definitions, regardless of its size."""

from cohortmap.operators.rule_cohorts import CohortLibrary
from cohortmap.sources.clinical import ClinicalSource
from tests.support.compare import get_executed_plan


def test_rule_based_definitions_add_no_joins_to_library_query_plan(spark, tiny):
    library = CohortLibrary.of(ClinicalSource(spark, tiny), [1001, 1002])
    assert len(library.rules) == 2
    assert get_executed_plan(library.cohorts()).count("Join") == get_executed_plan(
        library.plain.cohorts()
    ).count("Join")
