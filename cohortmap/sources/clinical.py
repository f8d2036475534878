"""Read OMOP Common Data Model clinical tables from a Parquet folder or a catalog namespace."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from cohortmap.errors import SourceError
from cohortmap.frames import union_all
from cohortmap.sources.tables import TableSource


@dataclass(frozen=True)
class EventTable:
    """Column mapping for a table of dated patient events. Rows with the same id are duplicates.

    The criterion kind, id column and concept column are optional for tables used only for features.
    """

    name: str
    criterion_kind: str | None
    id_column: str | None
    concept_column: str | None
    date_column: str
    end_column: str | None = None
    value_columns: Mapping[str, str] = field(default_factory=dict, compare=False)
    person_column: str = "person_id"

    @cached_property
    def columns(self) -> dict[str, str]:
        """Names and types of the columns required in every source."""
        id_columns = filter(
            None, (self.id_column, self.person_column, self.concept_column)
        )
        return {
            **dict.fromkeys(id_columns, "bigint"),
            self.date_column: "date",
            **self.value_columns,
        }

    @property
    def identity(self) -> list[str]:
        """Key columns that uniquely identify an event for a given person."""
        return (
            [self.id_column]
            if self.id_column
            else [name for name in self.columns if name != self.person_column]
        )


CONDITIONS = EventTable(
    name="condition_occurrence",
    criterion_kind="ConditionOccurrence",
    id_column="condition_occurrence_id",
    concept_column="condition_concept_id",
    date_column="condition_start_date",
    end_column="condition_end_date",
)
DRUGS = EventTable(
    name="drug_exposure",
    criterion_kind="DrugExposure",
    id_column="drug_exposure_id",
    concept_column="drug_concept_id",
    date_column="drug_exposure_start_date",
    end_column="drug_exposure_end_date",
    value_columns={
        "days_supply": "bigint",
        "quantity": "double",
        "route_concept_id": "bigint",
    },
)
MEASUREMENTS = EventTable(
    name="measurement",
    criterion_kind="Measurement",
    id_column="measurement_id",
    concept_column="measurement_concept_id",
    date_column="measurement_date",
    value_columns={"value_as_number": "double", "unit_concept_id": "bigint"},
)
PROCEDURES = EventTable(
    name="procedure_occurrence",
    criterion_kind="ProcedureOccurrence",
    id_column="procedure_occurrence_id",
    concept_column="procedure_concept_id",
    date_column="procedure_date",
)
OBSERVATIONS = EventTable(
    name="observation",
    criterion_kind="Observation",
    id_column="observation_id",
    concept_column="observation_concept_id",
    date_column="observation_date",
    value_columns={"value_as_number": "double"},
)
VISITS = EventTable(
    name="visit_occurrence",
    criterion_kind="VisitOccurrence",
    id_column="visit_occurrence_id",
    concept_column="visit_concept_id",
    date_column="visit_start_date",
    end_column="visit_end_date",
)
EVENT_TABLES = (CONDITIONS, DRUGS, MEASUREMENTS, PROCEDURES, OBSERVATIONS, VISITS)

REQUIRED_COLUMNS = {
    "person": {
        "person_id": "bigint",
        "year_of_birth": "int",
        "gender_concept_id": "bigint",
        "race_concept_id": "bigint",
        "ethnicity_concept_id": "bigint",
    },
    "observation_period": {
        "person_id": "bigint",
        "observation_period_start_date": "date",
        "observation_period_end_date": "date",
    },
    "concept_ancestor": {
        "ancestor_concept_id": "bigint",
        "descendant_concept_id": "bigint",
    },
    **{table.name: table.columns for table in EVENT_TABLES},
}

# The source's main cohort definition table, and an additional table searched when looking up a definition by id.
DEFINITION_TABLE = "cohort_definition"
PHENOTYPE_TABLE = "phenotype_definition"

DEFINITION_COLUMNS = {
    "cohort_definition_id": "bigint",
    "cohort_definition_name": "string",
    "cohort_definition_syntax": "string",
}


class ClinicalSource(TableSource):
    """Reads the tables of a clinical database, validating columns and normalizing types."""

    def check(self, extra_tables: Iterable[EventTable] = ()) -> None:
        """Validate the required tables and `extra_tables`, reporting all missing tables, columns and invalid types."""
        expected_schemas = [
            *REQUIRED_COLUMNS.items(),
            *((table.name, table.columns) for table in extra_tables),
        ]
        self.open_ahead(name for name, _ in expected_schemas)
        errors = []
        for name, columns in expected_schemas:
            try:
                self.require_types(name, columns)
            except SourceError as error:
                errors.append(str(error))
        if errors:
            raise SourceError("; ".join(dict.fromkeys(errors)))

    def persons(self) -> DataFrame:
        return self.read("person", REQUIRED_COLUMNS["person"])

    def observation_periods(self) -> DataFrame:
        return self.read("observation_period", REQUIRED_COLUMNS["observation_period"])

    def hierarchy(self) -> DataFrame:
        return self.read("concept_ancestor", REQUIRED_COLUMNS["concept_ancestor"])

    def definitions(self, table: str = DEFINITION_TABLE) -> DataFrame:
        return self.read(table, DEFINITION_COLUMNS)

    def definitions_of(self, ids: Iterable[int]) -> DataFrame:
        """Return the definitions with the given ids, from whichever of the two definition tables exist."""
        tables = [
            name for name in (DEFINITION_TABLE, PHENOTYPE_TABLE) if name in self.names()
        ] or [DEFINITION_TABLE]
        self.open_ahead(tables)
        return union_all(map(self.definitions, tables)).filter(
            col("cohort_definition_id").isin(list(ids))
        )

    def events(
        self,
        table: EventTable,
        value_columns: Iterable[str] = (),
        with_end: bool = False,
    ) -> DataFrame:
        """Read an event table, normalized to `event_table`, `event_id`, `person_id`, `concept_id` and `event_date`.

        `value_columns` are included under their original names. `with_end` adds `event_end_date` as recorded. The id,
        concept and end date are null if the table does not define the corresponding column.
        """
        column_mapping = {
            "event_id": (table.id_column, "bigint"),
            "person_id": (table.person_column, "bigint"),
            "concept_id": (table.concept_column, "bigint"),
            "event_date": (table.date_column, "date"),
            **{name: (name, table.value_columns[name]) for name in value_columns},
            **({"event_end_date": (table.end_column, "date")} if with_end else {}),
        }
        df = self.require(
            table.name, [column for column, _ in column_mapping.values() if column]
        )
        casts = [
            f"CAST({f'`{column}`' if column else 'NULL'} AS {data_type}) AS `{name}`"
            for name, (column, data_type) in column_mapping.items()
        ]
        return df.select(lit(table.name).alias("event_table"), *map(expr, casts))

    def all_events(self, tables: Sequence[EventTable] = EVENT_TABLES) -> DataFrame:
        self.open_ahead(table.name for table in tables)
        return union_all(self.events(table) for table in tables)

    def loaded_before(self, cutoff: datetime, tables: Sequence[EventTable]) -> Self:
        """Return a snapshot of this source, with `tables` filtered to rows where `loaded_at` is before `cutoff`."""
        return self._by_load_time(col("loaded_at") < cutoff, tables)

    def loaded_from(self, cutoff: datetime, tables: Sequence[EventTable]) -> Self:
        """Return an incremental batch: this source with `tables` filtered to rows loaded at or after `cutoff`."""
        return self._by_load_time(col("loaded_at") >= cutoff, tables)

    def _by_load_time(self, condition: Column, tables: Sequence[EventTable]) -> Self:
        names = [table.name for table in tables]
        return self.replacing(
            {
                name: self.require(name, ["loaded_at"]).filter(condition)
                for name in names
            }
        )
