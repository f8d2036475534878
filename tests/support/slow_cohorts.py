"""Brute-force reference cohort builder that evaluates the JSON definition directly, per patient and per event."""

import operator
from collections import defaultdict
from datetime import date, timedelta

from cohortmap.sources.clinical import EVENT_TABLES

_COMPARISON_OPERATORS = {
    "lt": operator.lt,
    "lte": operator.le,
    "eq": operator.eq,
    "!eq": operator.ne,
    "gte": operator.ge,
    "gt": operator.gt,
}


def build(
    tables: dict[str, list[dict]], definition: dict
) -> list[tuple[int, date, date]]:
    definition = _drop_empty_fields(definition)
    concept_sets = {
        concept_set["id"]: _resolve_concept_set(concept_set, tables["concept_ancestor"])
        for concept_set in definition["ConceptSets"]
    }
    tables_by_person = defaultdict(lambda: defaultdict(list))
    for name in tables.keys() - {"concept_ancestor", "cohort_definition"}:
        for row in tables[name]:
            tables_by_person[row["person_id"]][name].append(row)
    return [
        (person_id, *entry)
        for person_id in sorted(tables_by_person)
        for entry in _PatientEvaluator(
            tables_by_person[person_id], definition, concept_sets
        ).entries()
    ]


def _drop_empty_fields(value):
    if isinstance(value, dict):
        return {
            name: _drop_empty_fields(field_value)
            for name, field_value in value.items()
            if field_value not in (None, [], {})
            or name in (table.criterion_kind for table in EVENT_TABLES)
        }
    return list(map(_drop_empty_fields, value)) if isinstance(value, list) else value


def _resolve_concept_set(concept_set: dict, hierarchy: list[dict]) -> set[int]:
    ids_by_exclusion = {True: set(), False: set()}
    for item in concept_set["expression"]["items"]:
        concept_id = item["concept"]["CONCEPT_ID"]
        descendants = {
            row["descendant_concept_id"]
            for row in hierarchy
            if row["ancestor_concept_id"] == concept_id
        }
        ids_by_exclusion[item.get("isExcluded", False)] |= {
            concept_id,
            *(descendants if item.get("includeDescendants") else ()),
        }
    return ids_by_exclusion[False] - ids_by_exclusion[True]


def _in_range(value, bounds: dict) -> bool:
    if value is None:
        return False
    value = value.isoformat() if isinstance(value, date) else value
    if bounds["Op"] in ("bt", "!bt"):
        return (bounds["Value"] <= value <= bounds["Extent"]) == (bounds["Op"] == "bt")
    return _COMPARISON_OPERATORS[bounds["Op"]](value, bounds["Value"])


def _merge_intervals(intervals, max_gap_days: int) -> list[list[date]]:
    merged = []
    for start, end in sorted(intervals):
        if merged and (start - merged[-1][1]).days <= max_gap_days:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _apply_limit(events: list[dict], limit: dict) -> list[dict]:
    events = sorted(events, key=lambda event: (event["start"], event["end"]))
    return {"First": events[:1], "Last": events[-1:], "All": events}[limit["Type"]]


class _PatientEvaluator:
    def __init__(
        self,
        own: dict[str, list[dict]],
        definition: dict,
        concept_sets: dict[int, set[int]],
    ):
        self.own = own
        self.document = definition
        self.concepts = concept_sets
        self.found: dict[str, list[dict]] = {}
        self.person = next(iter(own["person"]), {})

    def passes(self, event: dict, filters: dict) -> bool:
        birth_year = self.person.get("year_of_birth")
        range_fields = {
            "Age": birth_year and event["start"].year - birth_year,
            "OccurrenceStartDate": event["start"],
            "OccurrenceEndDate": event["end"],
            "ValueAsNumber": event.get("value_as_number"),
            "DaysSupply": event.get("days_supply"),
            "Quantity": event.get("quantity"),
            "VisitLength": event.get("visit_end_date")
            and (event["visit_end_date"] - event["start"]).days,
        }
        concept_fields = {
            name: self.person.get(f"{name.lower()}_concept_id")
            for name in ("Gender", "Race", "Ethnicity")
        }
        concept_fields |= {
            "Unit": event.get("unit_concept_id"),
            "RouteConcept": event.get("route_concept_id"),
        }
        return all(
            _in_range(value, filters[name])
            for name, value in range_fields.items()
            if name in filters
        ) and all(
            value in (concept["CONCEPT_ID"] for concept in filters[name])
            for name, value in concept_fields.items()
            if name in filters
        )

    def events(self, criterion: dict) -> list[dict]:
        if (cache_key := repr(criterion)) not in self.found:
            self.found[cache_key] = self.find_events(criterion)
        return self.found[cache_key]

    def find_events(self, criterion: dict) -> list[dict]:
        [(kind, body)] = criterion.items()
        [table] = [table for table in EVENT_TABLES if table.criterion_kind == kind]
        concept_ids = self.concepts.get(body.get("CodesetId"))
        events_by_key = {}
        for row in self.own[table.name]:
            start = row[table.date_column]
            concept_id = row[table.concept_column]
            if concept_ids is None or concept_id in concept_ids:
                end = (
                    max(start, row.get(table.end_column) or start)
                    if table.end_column
                    else start
                )
                events_by_key[start, row[table.id_column]] = {
                    **row,
                    "start": start,
                    "end": end,
                    "concept": concept_id,
                }
        events = [events_by_key[key] for key in sorted(events_by_key)][
            : 1 if body.get("First") else None
        ]
        events = [event for event in events if self.passes(event, body)]
        if "CorrelatedCriteria" in body:
            events = [
                event
                for event in self.observed(events, 0, 0)
                if self.meets(event, body["CorrelatedCriteria"])
            ]
        return events

    def observed(
        self, events: list[dict], prior_days: int, post_days: int
    ) -> list[dict]:
        periods = [
            (row["observation_period_start_date"], row["observation_period_end_date"])
            for row in self.own["observation_period"]
        ]
        observed_events = []
        for event in events:
            event_date = event["start"]
            if matching_periods := [
                period
                for period in periods
                if (event_date - period[0]).days >= prior_days
                and (period[1] - event_date).days >= post_days
            ]:
                observed_events.append(
                    {
                        **event,
                        "span": max(
                            sorted(matching_periods), key=lambda period: period[1]
                        ),
                    }
                )
        return observed_events

    def has_count(self, index_event: dict, criterion: dict) -> bool:
        matches = self.events(criterion["Criteria"])
        if not criterion.get("IgnoreObservationPeriod"):
            matches = [
                event
                for event in matches
                if index_event["span"][0] <= event["start"] <= index_event["span"][1]
            ]
        for name in criterion.keys() & {"StartWindow", "EndWindow"}:
            window = criterion[name]
            index_date = index_event["end" if window.get("UseIndexEnd") else "start"]
            date_field = "end" if window.get("UseEventEnd") else "start"
            min_offset, max_offset = (
                window[bound].get("Days", 10**6) * window[bound]["Coeff"]
                for bound in ("Start", "End")
            )
            matches = [
                event
                for event in matches
                if min_offset <= (event[date_field] - index_date).days <= max_offset
            ]
        occurrence = criterion["Occurrence"]
        if occurrence.get("IsDistinct"):
            matches = {
                event[
                    (
                        "start"
                        if occurrence.get("CountColumn") == "START_DATE"
                        else "concept"
                    )
                ]
                for event in matches
            }
        return (operator.eq, operator.le, operator.ge)[occurrence["Type"]](
            len(matches), occurrence["Count"]
        )

    def meets(self, index_event: dict, group: dict) -> bool:
        results = [
            self.has_count(index_event, criterion)
            for criterion in group.get("CriteriaList", [])
        ]
        results += [
            self.passes(index_event, filters)
            for filters in group.get("DemographicCriteriaList", [])
        ]
        results += [
            self.meets(index_event, subgroup) for subgroup in group.get("Groups", [])
        ]
        if not results or group["Type"] == "ALL":
            return all(results)
        return (
            sum(results) <= group["Count"]
            if group["Type"] == "AT_MOST"
            else sum(results) >= group.get("Count", 1)
        )

    def end_of(self, event: dict) -> date:
        end_dates = [event["span"][1]]
        strategy = self.document.get("EndStrategy", {})
        if offset := strategy.get("DateOffset"):
            end_dates.append(
                event["end" if offset["DateField"] == "EndDate" else "start"]
                + timedelta(offset["Offset"])
            )
        if custom_era := strategy.get("CustomEra"):
            exposures = self.events(
                {"DrugExposure": {"CodesetId": custom_era["DrugCodesetId"]}}
            )
            eras = _merge_intervals(
                [(exposure["start"], exposure["end"]) for exposure in exposures],
                custom_era["GapDays"],
            )
            end_dates += [
                end + timedelta(custom_era["Offset"])
                for start, end in eras
                if start <= event["start"] <= end
            ]
        for criterion in self.document.get("CensoringCriteria", []):
            end_dates += [
                censor_event["start"]
                for censor_event in self.events(criterion)
                if censor_event["start"] >= event["start"]
            ]
        return max(min(end_dates), event["start"])

    def entries(self) -> list[tuple[date, date]]:
        definition = self.document
        primary_criteria = self.document["PrimaryCriteria"]
        window = primary_criteria["ObservationWindow"]
        events = [
            event
            for criterion in primary_criteria["CriteriaList"]
            for event in self.events(criterion)
        ]
        events = self.observed(events, window["PriorDays"], window["PostDays"])
        events = _apply_limit(events, primary_criteria["PrimaryCriteriaLimit"])
        events = [
            event
            for event in events
            if self.meets(event, definition.get("AdditionalCriteria", {}))
        ]
        events = _apply_limit(events, definition["QualifiedLimit"])
        for rule in definition.get("InclusionRules", []):
            events = [
                event for event in events if self.meets(event, rule["expression"])
            ]
        intervals = [
            (event["start"], self.end_of(event))
            for event in _apply_limit(events, definition["ExpressionLimit"])
        ]
        censor_window = {
            "StartDate": "0001-01-01",
            "EndDate": "9999-12-31",
            **definition.get("CensorWindow", {}),
        }
        censor_start, censor_end = (
            date.fromisoformat(censor_window[name]) for name in ("StartDate", "EndDate")
        )
        eras = _merge_intervals(intervals, definition["CollapseSettings"]["EraPad"])
        return [
            (max(start, censor_start), min(end, censor_end))
            for start, end in eras
            if start <= censor_end and end >= censor_start
        ]
