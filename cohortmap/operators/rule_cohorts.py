"""Build cohorts from definitions that use inclusion rules, criteria groups, end strategies or censoring.

One scan of each event table sets aside the events of all concept sets in use, each event once. Each definition then
chains the cohort operators over them: entry events, observation window, first limit, additional criteria, second
limit, inclusion rules, third limit, end strategy, censoring, era collapse and study period.
"""

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    when,
    year,
    zeroifnull,
)

from cohortmap.errors import DefinitionError
from cohortmap.frames import collect_bounded, create_small_dataframe, union_all
from cohortmap.functions.dates import age_in_year, coalesce_end_date
from cohortmap.functions.numbers import lookup_value, in_range
from cohortmap.operators.cohorts import (
    MAX_DEFINITIONS,
    CohortBuilder,
    events_to_entries,
    collapse_entries,
    resolve_used_concepts,
    get_first_entries,
    require_buildable,
    join_concepts,
)
from cohortmap.operators.eras import collapse_eras, to_deduplicated_intervals
from cohortmap.operators.joins import find_hot_keys, lookup_join
from cohortmap.operators.limits import limit_events
from cohortmap.operators.observation import (
    remove_nested_periods,
    join_observation_period,
)
from cohortmap.operators.restrictions import (
    censor_at_events,
    clip_to_period,
    count_leading_passes,
    compute_attrition,
)
from cohortmap.operators.skew import make_hot_person_loader
from cohortmap.session import run_in_parallel
from cohortmap.sources.clinical import VISITS, ClinicalSource, EventTable
from cohortmap.sources.cohort_table import COHORT_COLUMNS, COHORT_ID, ENTRY_COLUMNS
from cohortmap.sources.definition_rules import (
    AttributeFilters,
    CohortRules,
    ContinuousExposure,
    Criterion,
    EventCount,
    FixedDuration,
    Group,
    get_filterable_value_columns,
)
from cohortmap.sources.workspace import materialize

# Index events with the same key satisfy the same rules, so each key is evaluated only once.
_INDEX_EVENT_KEY = ["person_id", "event_date", "event_end_date"]
_INDEX_EVENT_COLUMNS = [*_INDEX_EVENT_KEY, "observed_from", "exit_date"]

# Sentinel date bucket for unbounded windows; no real date maps to it.
_UNBOUNDED_DAYS = 1 << 40

# Limit concurrency: each definition may broadcast several lookup tables, which stay in memory until it is built.
_MAX_CONCURRENT_BUILDS = 4


class CohortLibrary:
    """A collection of plain and rule-based cohort definitions, classified as buildable or rejected."""

    def __init__(self, source: ClinicalSource, definitions: DataFrame | None = None):
        self.source = source
        self.definitions = source.definitions() if definitions is None else definitions
        self.plain = CohortBuilder(source, self.definitions)
        self.rejected = dict(self.plain.rejected)
        self.rules: dict[int, CohortRules] = {}
        for cohort_id, definition_text in self._texts_beyond_plain():
            try:
                self.rules[cohort_id] = CohortRules.read(definition_text)
                del self.rejected[cohort_id]
            except DefinitionError as error:
                self.rejected[cohort_id] = self.rejected[cohort_id]._replace(
                    message=str(error)
                )
        self.ids = sorted([*self.plain.ids, *self.rules])

    @classmethod
    def of(cls, source: ClinicalSource, ids: Collection[int]) -> Self:
        """Create a library from the given definition IDs, raising an error that names any one that cannot be built."""
        library = cls(source, source.definitions_of(ids))
        require_buildable(ids, library.ids, library.rejected)
        return library

    def _texts_beyond_plain(self) -> list:
        ids = [
            cohort_id
            for cohort_id, rejection in self.rejected.items()
            if rejection.status == "unsupported"
        ]
        definition_texts = self.definitions.filter(col(COHORT_ID).isin(ids)).select(
            COHORT_ID, "cohort_definition_syntax"
        )
        return (
            collect_bounded(definition_texts, MAX_DEFINITIONS, "cohort definitions")
            if ids
            else []
        )

    def cohorts(self) -> DataFrame:
        """Return the entries of all buildable cohorts in the cohort table schema."""
        rule_based_entries = self._for_each(self.rules, _RuleCohort.entries)
        return union_all([self.plain.cohorts(), *rule_based_entries]).select(
            *COHORT_COLUMNS
        )

    def entries(self, cohort_id: int) -> DataFrame:
        """Return the entries of one cohort."""
        if cohort_id in self.rules:
            return self._rule_cohorts[cohort_id].entries().select(*ENTRY_COLUMNS)
        return self.plain.only(cohort_id).cohorts().drop(COHORT_ID)

    def index_entries(self, cohort_id: int, entries: DataFrame) -> DataFrame:
        """Return one of `entries` per subject, keeping the earliest if the definition allows re-entry."""
        return (
            entries if self.plain.enters_once(cohort_id) else get_first_entries(entries)
        )

    def entry_events(self, cohort_id: int) -> DataFrame:
        """Return the events that match a definition's entry criteria, including those outside observation periods."""
        if cohort_id in self.rules:
            return self._rule_cohorts[cohort_id].entry_events()
        return self.plain.only(cohort_id).matching_events()

    def qualifying_days(self, cohort_id: int) -> DataFrame:
        """Return the `person_id` and `event_date` of every event that satisfies a definition, not just the first.

        These events would each start an entry without event limits or era collapse. The semantics are the same for
        all definition types, so a setting that does not affect the entries does not affect these days either.
        """
        if cohort_id in self.rules:
            return self._rule_cohorts[cohort_id].qualifying_days()
        return (
            self.plain.only(cohort_id).observed_days().select("person_id", "event_date")
        )

    def rule_attrition(self) -> DataFrame:
        """Per definition with inclusion rules: the persons with a qualified event (step 1), and after each rule.

        A definition that cannot be built has one row, without a step and with the reason as `refusal`.
        """
        schema = f"{COHORT_ID} bigint, step_no int, rule_name string, remaining bigint, removed bigint, refusal string"
        rejected_rows = [
            (rejection.id, None, None, None, None, rejection.message)
            for rejection in self.rejected.values()
        ]
        cohort_ids = [
            cohort_id for cohort_id, rules in self.rules.items() if rules.rule_names
        ]
        attrition_dfs = self._for_each(cohort_ids, _RuleCohort.attrition)
        return union_all(
            [
                create_small_dataframe(self.source.spark, rejected_rows, schema),
                *attrition_dfs,
            ]
        )

    def _for_each(
        self, cohort_ids: Collection[int], step: Callable[["_RuleCohort"], DataFrame]
    ) -> list[DataFrame]:
        """Apply `step` to each given cohort and add the cohort ID to its result.

        Results are materialized separately; a single query would hold every plan and broadcast in memory at once.
        """
        cohorts = [self._rule_cohorts[cohort_id] for cohort_id in cohort_ids]
        results = run_in_parallel(
            self.source.spark,
            lambda cohort: materialize(step(cohort)),
            cohorts,
            _MAX_CONCURRENT_BUILDS,
        )
        return [
            df.withColumn(COHORT_ID, lit(cohort_id).cast("bigint"))
            for cohort_id, df in zip(cohort_ids, results)
        ]

    @cached_property
    def _rule_cohorts(self) -> dict[int, "_RuleCohort"]:
        concept_set_refs = [
            (cohort_id, criterion.concept_set_id, criterion.table)
            for cohort_id, rules in self.rules.items()
            for criterion in rules.criteria()
            if criterion.concept_set_id is not None
        ]
        events = self._events_in_use(list(dict.fromkeys(concept_set_refs)))
        periods = materialize(remove_nested_periods(self.source.observation_periods()))
        return {
            key: _RuleCohort(key, rules, self.source, events, periods)
            for key, rules in self.rules.items()
        }

    def _events_in_use(
        self, concept_set_refs: list[tuple[int, int, EventTable]]
    ) -> dict[EventTable, DataFrame]:
        """Materialize each table's events for the referenced concept sets, listing each event's matches in `sets`."""
        definitions = self.definitions.filter(col(COHORT_ID).isin(list(self.rules)))
        concepts = resolve_used_concepts(
            definitions,
            self.source,
            [(*ids, table.name) for *ids, table in concept_set_refs],
        )
        set_keys = collect_list(concat_ws("/", COHORT_ID, "concept_set_id")).alias(
            "sets"
        )
        concepts = materialize(
            concepts.groupBy("event_table", "concept_id").agg(set_keys)
        )

        def materialize_events(table: EventTable) -> DataFrame:
            return materialize(
                join_concepts(
                    _load_criterion_events(self.source, table),
                    table,
                    concepts,
                    self.source,
                )
            )

        tables = list(dict.fromkeys(table for *_, table in concept_set_refs))
        return dict(
            zip(tables, run_in_parallel(self.source.spark, materialize_events, tables))
        )


def _load_criterion_events(source: ClinicalSource, table: EventTable) -> DataFrame:
    """Load a table's events with all columns a criterion can filter on. Events without a valid end last one day."""
    events = source.events(table, table.value_columns, with_end=True)
    if table == VISITS:
        events = events.withColumn(
            "visit_length", datediff("event_end_date", "event_date")
        )
    return events.withColumn(
        "event_end_date", coalesce_end_date(col("event_date"), col("event_end_date"))
    )


@dataclass(frozen=True)
class _RuleCohort:
    """Builds a single cohort from its rules and the events of its concept sets."""

    cohort_id: int
    rules: CohortRules
    source: ClinicalSource
    set_events: Mapping[EventTable, DataFrame]
    periods: DataFrame

    def entry_events(self) -> DataFrame:
        return union_all(
            self._events(criterion).select("event_id", *_INDEX_EVENT_KEY)
            for criterion in self.rules.entry
        )

    def qualifying_days(self) -> DataFrame:
        unlimited_cohort = replace(
            self, rules=replace(self.rules, limits=("All", "All", "All"))
        )
        events = self._meeting(
            unlimited_cohort._qualified_events(), self.rules.inclusion
        )
        return events.filter(in_range(col("event_date"), *self.rules.period)).select(
            "person_id", "event_date"
        )

    def _qualified_events(self) -> DataFrame:
        """The index events that the inclusion rules are applied to; one per day, unless their ends matter."""
        rules = self.rules
        events = self.entry_events()
        if not rules.entry_end_matters:
            events = events.withColumn("event_end_date", col("event_date"))
        events = self._index_events(events, rules.prior_days, rules.post_days)
        events = limit_events(events, ["person_id"], rules.limits[0])
        return limit_events(
            self._meeting(events, rules.additional), ["person_id"], rules.limits[1]
        )

    def attrition(self) -> DataFrame:
        events, conditions = self._judged(
            self._qualified_events(), self.rules.inclusion
        )
        steps = compute_attrition(
            events.withColumn("step", 1 + count_leading_passes(conditions)),
            1 + len(conditions),
        )
        rule_name = lookup_value(
            col("step_no"), dict(enumerate(self.rules.rule_names, 2))
        )
        return steps.withColumn("rule_name", rule_name.cast("string"))

    def entries(self) -> DataFrame:
        rules = self.rules
        events = limit_events(
            self._meeting(self._qualified_events(), rules.inclusion),
            ["person_id"],
            rules.limits[2],
        )
        entries = events_to_entries(
            self._ended(events)
            .groupBy("person_id", "event_date")
            .agg(F.max("exit_date").alias("exit_date"))
        )
        if rules.censoring:
            censoring_events = union_all(
                self._events(criterion) for criterion in rules.censoring
            )
            entries = censor_at_events(materialize(entries), censoring_events)
        return clip_to_period(
            collapse_entries(entries, [], rules.era_pad), *rules.period
        )

    def _events(self, criterion: Criterion) -> DataFrame:
        """Return a criterion's events. `first_only` applies to the person's full history, before any other filter."""
        if criterion.concept_set_id is None:
            events = _load_criterion_events(self.source, criterion.table)
        else:
            in_concept_set = array_contains(
                "sets", f"{self.cohort_id}/{criterion.concept_set_id}"
            )
            events = self.set_events[criterion.table].filter(in_concept_set)
        events = events.select(
            "event_id",
            *_INDEX_EVENT_KEY,
            "concept_id",
            *get_filterable_value_columns(criterion.table),
        )
        if criterion.first_only:
            events = limit_events(events, ["person_id"], "First")
        if criterion.attributes.needs_person:
            events = self._with_person(
                events, make_hot_person_loader(self.source, [criterion.table])
            )
        events = events.filter(criterion.attributes.condition)
        if criterion.group:
            matching_events = self._meeting(self._index_events(events), criterion.group)
            events = events.distinct().join(
                matching_events.hint("merge"), _INDEX_EVENT_KEY, "left_semi"
            )
        return events

    def _index_events(
        self, events: DataFrame, prior_days: int = 0, post_days: int = 0
    ) -> DataFrame:
        distinct_events = events.select(*_INDEX_EVENT_KEY).distinct()
        return join_observation_period(
            distinct_events, self.periods, prior_days, post_days, reduced=True
        ).select(*_INDEX_EVENT_COLUMNS)

    def _with_person(
        self, events: DataFrame, hot_key_loader: Callable[[], Mapping] | None = None
    ) -> DataFrame:
        """Add demographic codes and `age`. Without `hot_key_loader`, events must already be aggregated by day."""
        joined = lookup_join(
            events,
            self.source.persons(),
            "person_id",
            "left",
            reduced=not hot_key_loader,
            hot=hot_key_loader,
        )
        return joined.withColumn(
            "age", age_in_year(year("event_date"), col("year_of_birth"))
        )

    def _meeting(self, index_events: DataFrame, group: Group) -> DataFrame:
        """Return the index events that satisfy a criteria group."""
        events, conditions = self._judged(index_events, group)
        return events.filter(_group_threshold_condition(conditions, group)).select(
            *_INDEX_EVENT_COLUMNS
        )

    def _judged(
        self, index_events: DataFrame, group: Group
    ) -> tuple[DataFrame, list[Column]]:
        """Return the index events with the columns needed to evaluate a group, and one condition per group member.

        All event counts, including those in nested groups, share a single join and aggregation.
        """
        counts = {
            count: f"count_{index}"
            for index, count in enumerate(group.leaves(EventCount))
        }
        if counts:
            index_events = materialize(index_events)
            index_events = index_events.join(
                self._counts(index_events, counts).hint("merge"),
                _INDEX_EVENT_KEY,
                "left",
            )
        if any(
            attributes.needs_person for attributes in group.leaves(AttributeFilters)
        ):
            index_events = self._with_person(index_events)
        return index_events, [
            _criteria_condition(member, counts) for member in group.members
        ]

    def _counts(
        self, index_events: DataFrame, counts: Mapping[EventCount, str]
    ) -> DataFrame:
        """Compute one column per event count, aggregating events by day before joining them to the index events.

        The join key is person and date bucket, so each day is compared only with nearby windows. All counts with an
        unbounded window share one bucket. Persons with many index events are salted to mitigate skew.
        """
        count_name = col("which")
        bounds = [day for count in counts for day in count.reach or ()] or [0]
        bucket_width = max(bounds) - min(bounds) + 1
        event_days = union_all(
            self._event_days(count)
            .withColumn("which", lit(name))
            .withColumn(
                "other_stretch",
                (
                    _date_bucket("other_start", 0, bucket_width)
                    if count.reach
                    else lit(_UNBOUNDED_DAYS)
                ),
            )
            for count, name in counts.items()
        )
        window_buckets = sequence(
            _date_bucket("event_date", min(bounds), bucket_width),
            _date_bucket("event_date", max(bounds), bucket_width),
        )
        bucket_arrays = {
            bool(count.reach): (
                window_buckets if count.reach else array(lit(_UNBOUNDED_DAYS))
            )
            for count in counts
        }
        windows = index_events.withColumn(
            "stretch", explode(concat(*bucket_arrays.values()))
        )

        def find_hot_persons() -> Mapping:
            estimated_join_sizes = index_events.groupBy("person_id").agg(
                expr("count(*) * count(*) AS count")
            )
            return find_hot_keys(estimated_join_sizes, "person_id")

        in_window = coalesce(
            *[
                when(count_name == name, _window_condition(count))
                for count, name in counts.items()
            ]
        )
        totals = [
            F.sum(
                when(count_name == name, lit(1) if count.distinct else col("events"))
            ).alias(name)
            for count, name in counts.items()
        ]
        return (
            lookup_join(
                event_days,
                windows,
                "person_id",
                also=expr("other_stretch = stretch"),
                hot=find_hot_persons,
            )
            .filter(in_window)
            .groupBy(*_INDEX_EVENT_KEY, "which", "distinct_value")
            .agg(F.sum("events").alias("events"))
            .groupBy(*_INDEX_EVENT_KEY)
            .agg(*totals)
        )

    def _event_days(self, count: EventCount) -> DataFrame:
        uses_end_date = any(window.to_event_end for window in count.windows)
        return (
            self._events(count.criterion)
            .groupBy(
                "person_id",
                col("event_date").alias("other_start"),
                col("event_end_date" if uses_end_date else "event_date").alias(
                    "other_end"
                ),
                expr(count.distinct or "0").cast("bigint").alias("distinct_value"),
            )
            .agg(count_distinct("event_id").alias("events"))
        )

    def _ended(self, events: DataFrame) -> DataFrame:
        """Set `exit_date` from the end strategy, clamped between the event date and the end of observation."""
        match self.rules.end:
            case FixedDuration(days, from_event_end):
                end_date = date_add(
                    "event_end_date" if from_event_end else "event_date", days
                )
            case ContinuousExposure(drug_criterion, gap_days, days):
                events = self._with_era_end(events, drug_criterion, gap_days)
                end_date = coalesce(date_add("era_end_date", days), "exit_date")
            case _:
                return events
        return events.withColumn(
            "exit_date", least("exit_date", greatest(end_date, "event_date"))
        )

    def _with_era_end(
        self, events: DataFrame, drug_criterion: Criterion, gap_days: int
    ) -> DataFrame:
        """Add the end date of the drug era that contains each event's start date, if any.

        Eras do not overlap, so only the latest era starting on or before the event can match. A single window pass
        in date order finds it.
        """
        eras = collapse_eras(
            to_deduplicated_intervals(self._events(drug_criterion), ["person_id"]),
            ["person_id"],
            gap_days,
        )
        eras = eras.selectExpr(
            "person_id", "era_start_date AS event_date", "era_end_date"
        )
        latest_end = F.max("era_end_date").over(
            Window.partitionBy("person_id").orderBy("event_date")
        )
        return (
            union_all([events, eras])
            .withColumn(
                "era_end_date", when(latest_end >= col("event_date"), latest_end)
            )
            .filter("exit_date IS NOT NULL")
        )


def _date_bucket(date: str, offset_days: int, bucket_width: int) -> Column:
    return floor((unix_date(date) + offset_days) / bucket_width)


def _window_condition(count: EventCount) -> Column:
    conditions = (
        [expr("other_start BETWEEN observed_from AND exit_date")]
        if count.within_observation
        else []
    )
    for window in count.windows:
        day_offset = datediff(
            "other_end" if window.to_event_end else "other_start",
            "event_end_date" if window.from_index_end else "event_date",
        )
        conditions.append(in_range(day_offset, window.first_day, window.last_day))
    return reduce(and_, conditions, lit(True))


def _group_threshold_condition(conditions: Iterable[Column], group: Group) -> Column:
    return in_range(
        sum((condition.cast("int") for condition in conditions), lit(0)),
        group.at_least,
        group.at_most,
    )


def _criteria_condition(
    member: EventCount | AttributeFilters | Group, counts: Mapping[EventCount, str]
) -> Column:
    if isinstance(member, AttributeFilters):
        return expr(member.condition)
    if isinstance(member, EventCount):
        return in_range(zeroifnull(counts[member]), member.at_least, member.at_most)
    return _group_threshold_condition(
        (_criteria_condition(child, counts) for child in member.members), member
    )
