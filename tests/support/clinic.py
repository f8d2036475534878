"""Builders for small clinical databases and cohort definitions. All patients and codes are synthetic."""

import json
import random
from datetime import UTC, date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortmap.sources.clinical import (
    DEFINITION_COLUMNS,
    EVENT_TABLES,
    REQUIRED_COLUMNS,
    EventTable,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
_event_ids = count(1)

day = date.fromisoformat


def get_arrow_schema(table_name: str) -> pa.Schema:
    columns = dict(
        DEFINITION_COLUMNS
        if table_name == "cohort_definition"
        else REQUIRED_COLUMNS[table_name]
    )
    if table_name == "person":
        columns["gender_source_value"] = "string"
    for table in EVENT_TABLES:
        if table.name == table_name:
            columns |= {table.end_column: "date"} if table.end_column else {}
            columns["loaded_at"] = "timestamp"
    return pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
    )


def write_rows(path: Path, table_name: str, table_rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(table_rows, get_arrow_schema(table_name)), path)


def write_database(folder: Path, **tables: list[dict]) -> str:
    """Write all clinical source tables as Parquet. Omitted tables are written with no rows."""
    for name in [*REQUIRED_COLUMNS, "cohort_definition"]:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def period(person_id: int, start: date, end: date) -> dict:
    return {
        "person_id": person_id,
        "observation_period_start_date": start,
        "observation_period_end_date": end,
    }


def event(
    table: EventTable,
    person_id: int,
    concept_id: int,
    on: date,
    until: date | None = None,
    **values,
) -> dict:
    return {
        table.id_column: next(_event_ids),
        "person_id": person_id,
        table.concept_column: concept_id,
        table.date_column: on,
        table.end_column: until,
        "loaded_at": datetime.combine(on, time(), UTC),
        **values,
    }


def item(concept_id: int, descendants: bool = True, excluded: bool = False) -> dict:
    return {
        "concept": {"CONCEPT_ID": concept_id},
        "includeDescendants": descendants,
        "isExcluded": excluded,
    }


def document(
    *concept_sets: list[dict],
    criteria=({"ConditionOccurrence": {"CodesetId": 0}},),
    window=(0, 0),
    limits=("First", "First", "First"),
    pad=0,
    **extra_fields,
) -> dict:
    """Build a cohort definition with concept set IDs numbered from 0."""
    return {
        "ConceptSets": [
            {"id": set_id, "name": f"set {set_id}", "expression": {"items": items}}
            for set_id, items in enumerate(concept_sets)
        ],
        "PrimaryCriteria": {
            "CriteriaList": list(criteria),
            "ObservationWindow": {"PriorDays": window[0], "PostDays": window[1]},
            "PrimaryCriteriaLimit": {"Type": limits[0]},
        },
        "QualifiedLimit": {"Type": limits[1]},
        "ExpressionLimit": {"Type": limits[2]},
        "CollapseSettings": {"CollapseType": "ERA", "EraPad": pad},
        **extra_fields,
    }


def make_definition_rows(definitions: dict[int, dict | str | None]) -> list[dict]:
    return [
        {
            "cohort_definition_id": cohort_id,
            "cohort_definition_name": f"cohort {cohort_id}",
            "cohort_definition_syntax": (
                json.dumps(definition) if isinstance(definition, dict) else definition
            ),
        }
        for cohort_id, definition in definitions.items()
    ]


def links(pairs) -> list[dict]:
    return [
        {"ancestor_concept_id": ancestor, "descendant_concept_id": descendant}
        for ancestor, descendant in pairs
    ]


def _make_edge_case_definitions() -> dict[int, dict | str | None]:
    def make_criteria(*criterion_kinds: str) -> list[dict]:
        return [{kind: {"CodesetId": 0}} for kind in criterion_kinds]

    no_limits = ("All", "All", "All")
    return {
        1: document([item(10), item(98)]),
        2: document([item(20), item(21)]),
        3: document(
            [item(40)], criteria=make_criteria("DrugExposure"), window=(365, 0)
        ),
        4: document(
            [item(11)],
            criteria=make_criteria("Measurement", "Observation", "Measurement"),
            limits=no_limits,
            pad=73,
        ),
        5: document([item(20)], window=(1, 73), limits=("Last", "First", "All")),
        6: document([item(77)]),
        7: document([item(10), item(11, descendants=False, excluded=True)]),
        8: document(
            [item(30), item(0)],
            criteria=make_criteria("VisitOccurrence", "ProcedureOccurrence"),
            limits=no_limits,
        ),
        9: document(
            [item(40)],
            criteria=make_criteria("DrugExposure"),
            limits=("All", "All", "Last"),
        ),
        10: '{"ConceptSets": [',
        11: None,
    }


def generate_edge_case_tables(
    seed: int = 1, num_persons: int = 150
) -> dict[str, list[dict]]:
    """Generate clinical tables consisting mostly of edge cases.

    Dates fall within one day of multiples of 73 days, so ties and exact window boundaries are common. Many
    patients have no person row, observation periods can overlap or end before they start, and the data is
    skewed so that patient 0 has about a third of all events.
    """
    rng = random.Random(seed)

    def generate_date() -> date:
        return day("2021-01-01") + timedelta(
            73 * rng.randrange(21) + rng.choice((-1, 0, 0, 1))
        )

    def generate_event(table: EventTable) -> dict:
        start_date = generate_date()
        values = {
            name: rng.choice((None, -3, 0, 7, 30)) for name in table.value_columns
        }
        return event(
            table,
            person_id=(
                0 if rng.random() < 1 / 3 else int(num_persons * rng.random() ** 2)
            ),
            concept_id=rng.choice(
                (0, 10, 11, 12, 20, 21, 30, 40, 41, 50, 51, 98, 98, 99)
            ),
            on=start_date,
            until=rng.choice(
                (
                    None,
                    start_date - timedelta(5),
                    start_date,
                    start_date + timedelta(43),
                    start_date + timedelta(146),
                )
            ),
            loaded_at=datetime.combine(
                start_date + timedelta(rng.choice((0, 0, 73, 730))), time(), UTC
            ),
            **values,
        )

    tables = {
        table.name: [generate_event(table) for _ in range(4 * num_persons)]
        for table in EVENT_TABLES
    }
    for table in EVENT_TABLES[:2]:
        tables[table.name] += [generate_event(table) for _ in range(8 * num_persons)]
    for events in tables.values():
        events += rng.choices(events, k=len(events) // 10)
    tables["person"] = [
        {
            "person_id": person_id,
            "year_of_birth": rng.choice((1900, 1950, 1987, 2030)),
            "gender_concept_id": rng.choice((None, 0, 940, 1210)),
            "race_concept_id": rng.choice((None, 5)),
            "gender_source_value": rng.choice(
                (None, "", "F", "f", " F", "unknown", "é", "a.b", "o'`k")
            ),
        }
        for person_id in range(num_persons)
        if rng.random() < 0.7
    ]
    tables["observation_period"] = [
        period(
            person_id,
            *sorted((generate_date(), generate_date()), reverse=rng.random() < 0.1),
        )
        for person_id in range(num_persons)
        for _ in range(rng.randrange(5) if person_id else 3)
    ]
    self_pairs = [(concept, concept) for concept in (10, 11, 12, 20, 21, 30, 40, 41)]
    ancestor_pairs = [
        (10, 11),
        (10, 12),
        (11, 12),
        (20, 21),
        (40, 41),
        (40, 41),
        (12, 50),
        (50, 51),
        (51, 50),
    ]
    tables["concept_ancestor"] = links(self_pairs + ancestor_pairs)
    tables["cohort_definition"] = make_definition_rows(_make_edge_case_definitions())
    return tables
