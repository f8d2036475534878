"""Parse the advanced features of a cohort definition: rules, criteria groups, end strategy and censoring.

Any unsupported non-empty field is rejected, because ignoring it would select the wrong patients.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Self

from cohortmap.errors import DefinitionError
from cohortmap.sources.clinical import DRUGS, EVENT_TABLES, VISITS, EventTable
from cohortmap.sources.definitions import PLAIN_FIELDS

# Map the definition format's attributes to the columns they filter on, and its operators to SQL.
_RANGE_ATTRIBUTES = {
    "Age": "age",
    "OccurrenceStartDate": "event_date",
    "OccurrenceEndDate": "event_end_date",
    "ValueAsNumber": "value_as_number",
    "DaysSupply": "days_supply",
    "Quantity": "quantity",
    "VisitLength": "visit_length",
}
_CONCEPT_ATTRIBUTES = {
    "Gender": "gender_concept_id",
    "Race": "race_concept_id",
    "Ethnicity": "ethnicity_concept_id",
    "Unit": "unit_concept_id",
    "RouteConcept": "route_concept_id",
}
_COMPARISON_OPERATORS = {
    "lt": "<",
    "lte": "<=",
    "eq": "=",
    "!eq": "!=",
    "gte": ">=",
    "gt": ">",
}
_RANGE_OPERATORS = {"bt": "BETWEEN", "!bt": "NOT BETWEEN"}
_DISTINCT_COLUMNS = {
    "DOMAIN_CONCEPT": "concept_id",
    "START_DATE": "unix_date(event_date)",
}
_EXACTLY, _AT_MOST, _AT_LEAST = 0, 1, 2

PERSON_COLUMNS = frozenset(
    {"age", "gender_concept_id", "race_concept_id", "ethnicity_concept_id"}
)
_COMMON_FILTER_COLUMNS = PERSON_COLUMNS | {"event_date", "event_end_date"}


def get_filterable_value_columns(table: EventTable) -> list[str]:
    """Return the value columns of an event table that a criterion can filter on."""
    return [*table.value_columns, *(["visit_length"] if table == VISITS else [])]


def _validate_non_empty_fields(section: Mapping, *supported_fields: str) -> dict:
    """Return a section's non-empty fields, raising if any of them is not in `supported_fields`."""
    fields = {
        name: value
        for name, value in section.items()
        if value is not False and value not in (None, [], {})
    }
    if unsupported_fields := [name for name in fields if name not in supported_fields]:
        raise DefinitionError(f"uses {', '.join(unsupported_fields)}")
    return fields


def _range_condition_sql(column: str, bounds: Mapping) -> str:
    def to_sql_literal(value) -> str:
        return (
            f"DATE '{date.fromisoformat(value)}'"
            if column.endswith("_date")
            else f"double('{float(value)}')"
        )

    if bounds["Op"] in _RANGE_OPERATORS:
        return f"{column} {_RANGE_OPERATORS[bounds['Op']]} {to_sql_literal(bounds['Value'])} AND {to_sql_literal(bounds['Extent'])}"
    return f"{column} {_COMPARISON_OPERATORS[bounds['Op']]} {to_sql_literal(bounds['Value'])}"


@dataclass(frozen=True, eq=False)
class AttributeFilters:
    """Filters on event and person attributes, stored as SQL predicates keyed by column name."""

    tests: Mapping[str, str]

    @classmethod
    def read(
        cls, section: Mapping, columns: frozenset[str], *other_fields: str
    ) -> Self:
        attributes = _RANGE_ATTRIBUTES | _CONCEPT_ATTRIBUTES
        column_by_attribute = {
            name: column for name, column in attributes.items() if column in columns
        }
        predicates = {}
        for name, value in _validate_non_empty_fields(
            section, *column_by_attribute, *other_fields
        ).items():
            if name in _RANGE_ATTRIBUTES:
                predicates[column_by_attribute[name]] = _range_condition_sql(
                    column_by_attribute[name], value
                )
            elif name in _CONCEPT_ATTRIBUTES:
                concept_ids = ", ".join(
                    f"{concept['CONCEPT_ID']:d}" for concept in value
                )
                predicates[column_by_attribute[name]] = (
                    f"{column_by_attribute[name]} IN ({concept_ids})"
                )
        return cls(predicates)

    @property
    def condition(self) -> str:
        """All predicates combined with AND. A predicate on a null value evaluates to false."""
        return (
            " AND ".join(f"({predicate}) IS TRUE" for predicate in self.tests.values())
            or "true"
        )

    @property
    def needs_person(self) -> bool:
        return not PERSON_COLUMNS.isdisjoint(self.tests)


@dataclass(frozen=True, eq=False)
class Criterion:
    """Selects events from one table by concept set (or any concept) and additional filters."""

    table: EventTable
    concept_set_id: int | None
    first_only: bool = False
    attributes: AttributeFilters = AttributeFilters({})
    group: "Group | None" = None

    @classmethod
    def read(cls, section: Mapping) -> Self:
        tables = [
            table for table in EVENT_TABLES if [table.criterion_kind] == list(section)
        ]
        if not tables:
            raise DefinitionError(f"uses a criterion of kind {', '.join(section)}")
        body = section[tables[0].criterion_kind]
        columns = _COMMON_FILTER_COLUMNS.union(get_filterable_value_columns(tables[0]))
        return cls(
            table=tables[0],
            concept_set_id=body.get("CodesetId"),
            first_only=bool(body.get("First")),
            attributes=AttributeFilters.read(
                body, columns, "CodesetId", "First", "CorrelatedCriteria"
            ),
            group=(
                Group.read(body["CorrelatedCriteria"])
                if body.get("CorrelatedCriteria")
                else None
            ),
        )

    def with_nested(self) -> Iterator["Criterion"]:
        yield self
        if self.group:
            yield from self.group.criteria()


@dataclass(frozen=True)
class DayWindow:
    """A range of day offsets from the index event's start or end to another event's start or end. None is unbounded."""

    first_day: int | None
    last_day: int | None
    from_index_end: bool
    to_event_end: bool

    @classmethod
    def read(cls, section: Mapping) -> Self:
        def parse_day_offset(bound: Mapping) -> int | None:
            return (
                None
                if bound.get("Days") is None
                else int(bound["Days"]) * int(bound["Coeff"])
            )

        _validate_non_empty_fields(
            section, "Start", "End", "UseIndexEnd", "UseEventEnd"
        )
        return cls(
            first_day=parse_day_offset(section["Start"]),
            last_day=parse_day_offset(section["End"]),
            from_index_end=bool(section.get("UseIndexEnd")),
            to_event_end=bool(section.get("UseEventEnd")),
        )


@dataclass(frozen=True, eq=False)
class EventCount:
    """Bounds on the number of events matching a criterion within the windows around an index event.

    If `distinct` is set, distinct values of that expression are counted instead of events.
    """

    criterion: Criterion
    windows: tuple[DayWindow, ...]
    at_least: int | None
    at_most: int | None
    distinct: str | None
    within_observation: bool

    @classmethod
    def read(cls, section: Mapping) -> Self:
        fields = _validate_non_empty_fields(
            section,
            "Criteria",
            "StartWindow",
            "EndWindow",
            "Occurrence",
            "IgnoreObservationPeriod",
        )
        occurrence = _validate_non_empty_fields(
            fields["Occurrence"], "Type", "Count", "IsDistinct", "CountColumn"
        )
        count = int(occurrence["Count"])
        bounds = {
            _EXACTLY: (count, count),
            _AT_MOST: (None, count),
            _AT_LEAST: (count, None),
        }[occurrence["Type"]]
        distinct_expr = _DISTINCT_COLUMNS[
            occurrence.get("CountColumn", "DOMAIN_CONCEPT")
        ]
        return cls(
            Criterion.read(fields["Criteria"]),
            tuple(
                DayWindow.read(fields[name])
                for name in ("StartWindow", "EndWindow")
                if name in fields
            ),
            *bounds,
            distinct=distinct_expr if "IsDistinct" in occurrence else None,
            within_observation="IgnoreObservationPeriod" not in fields,
        )

    @property
    def reach(self) -> tuple[int, int] | None:
        """The min and max day offset from the index event's start to a counted event's start; None if unbounded."""
        for window in self.windows:
            if None not in (window.first_day, window.last_day) and not (
                window.from_index_end or window.to_event_end
            ):
                return window.first_day, window.last_day
        return None


@dataclass(frozen=True, eq=False)
class Group:
    """Event counts, demographic filters and nested groups, of which `at_least` to `at_most` must be satisfied."""

    members: tuple["EventCount | Attributes | Group", ...]
    at_least: int | None
    at_most: int | None = None

    @classmethod
    def all_of(cls, members) -> Self:
        members = tuple(members)
        return cls(members, at_least=len(members))

    @classmethod
    def read(cls, section: Mapping) -> Self:
        fields = _validate_non_empty_fields(
            section,
            "Type",
            "Count",
            "CriteriaList",
            "DemographicCriteriaList",
            "Groups",
        )
        members = (
            *map(EventCount.read, fields.get("CriteriaList", ())),
            *(
                AttributeFilters.read(spec, _COMMON_FILTER_COLUMNS)
                for spec in fields.get("DemographicCriteriaList", ())
            ),
            *map(cls.read, fields.get("Groups", ())),
        )
        match fields["Type"] if members else "ALL":
            case "ALL":
                return cls.all_of(members)
            case "ANY":
                return cls(members, at_least=1)
            case "AT_LEAST":
                return cls(members, at_least=int(fields["Count"]))
            case "AT_MOST":
                return cls(members, at_least=None, at_most=int(fields["Count"]))
            case unsupported_type:
                raise DefinitionError(f"uses a group of type {unsupported_type}")

    def leaves(self, leaf_type: type) -> list:
        """Return all members of the given type, recursing into nested groups."""
        nested = [
            leaf
            for member in self.members
            if isinstance(member, Group)
            for leaf in member.leaves(leaf_type)
        ]
        return [
            member for member in self.members if isinstance(member, leaf_type)
        ] + nested

    def criteria(self) -> Iterator[Criterion]:
        for event_count in self.leaves(EventCount):
            yield from event_count.criterion.with_nested()


@dataclass(frozen=True)
class FixedDuration:
    """End strategy in which an entry ends `days` after its event's start or end date."""

    days: int
    from_event_end: bool


@dataclass(frozen=True)
class ContinuousExposure:
    """End strategy in which an entry ends `days` after the end of the `drugs` era containing its start date."""

    drugs: Criterion
    gap_days: int
    days: int


def _parse_end_strategy(section: Mapping) -> FixedDuration | ContinuousExposure | None:
    match list(_validate_non_empty_fields(section, "DateOffset", "CustomEra").items()):
        case []:
            return None
        case [("DateOffset", body)]:
            fields = _validate_non_empty_fields(body, "DateField", "Offset")
            from_end = {"StartDate": False, "EndDate": True}[
                fields.get("DateField", "StartDate")
            ]
            return FixedDuration(int(fields.get("Offset", 0)), from_end)
        case [("CustomEra", body)]:
            fields = _validate_non_empty_fields(
                body, "DrugCodesetId", "GapDays", "Offset"
            )
            drug_criterion = Criterion(DRUGS, fields["DrugCodesetId"])
            return ContinuousExposure(
                drug_criterion,
                int(fields.get("GapDays", 0)),
                int(fields.get("Offset", 0)),
            )
        case _:
            raise DefinitionError("uses two end strategies")


@dataclass(frozen=True, eq=False)
class CohortRules:
    """A parsed cohort definition, excluding the contents of its concept sets."""

    entry: tuple[Criterion, ...]
    prior_days: int
    post_days: int
    limits: tuple[str, str, str]
    additional: Group
    inclusion: Group
    rule_names: tuple[str | None, ...]
    end: FixedDuration | ContinuousExposure | None
    censoring: tuple[Criterion, ...]
    era_pad: int
    period: tuple[date | None, date | None]

    @classmethod
    def read(cls, definition_json: str) -> Self:
        """Parse the rules of a definition that `check_definitions` found readable and valid."""
        try:
            return cls._read(json.loads(definition_json))
        except (AttributeError, KeyError, TypeError, ValueError) as exc:
            raise DefinitionError(f"has a missing or malformed field ({exc})") from exc

    @classmethod
    def _read(cls, document: Mapping) -> Self:
        rule_fields = (
            "AdditionalCriteria",
            "InclusionRules",
            "EndStrategy",
            "CensoringCriteria",
            "CensorWindow",
        )
        fields = _validate_non_empty_fields(
            document, *PLAIN_FIELDS, *rule_fields, "Title"
        )
        primary = fields["PrimaryCriteria"]
        limits = (
            primary["PrimaryCriteriaLimit"],
            fields["QualifiedLimit"],
            fields["ExpressionLimit"],
        )
        censor_window = _validate_non_empty_fields(
            fields.get("CensorWindow", {}), "StartDate", "EndDate"
        )
        censor_window = {
            name: date.fromisoformat(iso_date)
            for name, iso_date in censor_window.items()
        }
        rules = cls(
            entry=tuple(map(Criterion.read, primary["CriteriaList"])),
            prior_days=int(primary["ObservationWindow"]["PriorDays"]),
            post_days=int(primary["ObservationWindow"]["PostDays"]),
            limits=tuple(limit["Type"] for limit in limits),
            additional=Group.read(fields.get("AdditionalCriteria", {})),
            inclusion=Group.all_of(
                Group.read(rule["expression"])
                for rule in fields.get("InclusionRules", ())
            ),
            rule_names=tuple(
                rule.get("name") for rule in fields.get("InclusionRules", ())
            ),
            end=_parse_end_strategy(fields.get("EndStrategy", {})),
            censoring=tuple(map(Criterion.read, fields.get("CensoringCriteria", ()))),
            era_pad=int(fields["CollapseSettings"]["EraPad"]),
            period=(censor_window.get("StartDate"), censor_window.get("EndDate")),
        )
        if fields["CollapseSettings"].get("CollapseType") not in (None, "ERA"):
            raise DefinitionError(
                f"uses CollapseType {fields['CollapseSettings']['CollapseType']}"
            )
        if any(
            item.get("includeMapped")
            for concept_set in fields["ConceptSets"]
            for item in concept_set["expression"]["items"]
        ):
            raise DefinitionError("uses includeMapped")
        valid_concept_set_ids = {
            None,
            *(concept_set["id"] for concept_set in fields["ConceptSets"]),
        }
        for criterion in rules.criteria():
            if criterion.concept_set_id not in valid_concept_set_ids:
                raise DefinitionError(
                    f"uses CodesetId {criterion.concept_set_id}, which names no concept set"
                )
        return rules

    @property
    def entry_end_matters(self) -> bool:
        """Whether any rule or the end strategy depends on the entry event's end date."""
        rules = Group.all_of([self.additional, self.inclusion])
        return (
            any(
                window.from_index_end
                for event_count in rules.leaves(EventCount)
                for window in event_count.windows
            )
            or any(
                "event_end_date" in filters.tests
                for filters in rules.leaves(AttributeFilters)
            )
            or (isinstance(self.end, FixedDuration) and self.end.from_event_end)
        )

    def criteria(self) -> Iterator[Criterion]:
        """Yield every criterion in the definition, including nested ones."""
        for criterion in (*self.entry, *self.censoring):
            yield from criterion.with_nested()
        yield from self.additional.criteria()
        yield from self.inclusion.criteria()
        if isinstance(self.end, ContinuousExposure):
            yield self.end.drugs
