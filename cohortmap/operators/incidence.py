"""Incidence rates: new cases per unit of observed person-time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sequence,
    year,
    zeroifnull,
)

from cohortmap.functions.numbers import floor_to_multiple
from cohortmap.operators.eras import collapse_eras
from cohortmap.sources.cohort_table import COHORT_ID
from cohortmap.sources.workspace import materialize

DAYS_PER_1000_YEARS = 365_250

_STRATUM_COLUMNS = ["calendar_year", "age_band", "gender_concept_id"]


def compute_observed_years(persons: DataFrame, periods: DataFrame) -> DataFrame:
    """Return one row per person and observed calendar year, with its stratum and disjoint observation `spans`."""
    intervals = periods.selectExpr(
        "person_id",
        "observation_period_start_date AS era_start_date",
        "observation_period_end_date AS era_end_date",
        "1 AS event_count",
    )
    span = expr("""named_struct(
        'first_day', greatest(era_start_date, make_date(calendar_year, 1, 1)),
        'last_day', least(era_end_date, make_date(calendar_year, 12, 31)))""")
    return (
        collapse_eras(intervals.filter("era_start_date <= era_end_date"), ["person_id"])
        .withColumn(
            "calendar_year",
            explode(sequence(year("era_start_date"), year("era_end_date"))),
        )
        .groupBy("person_id", "calendar_year")
        .agg(collect_list(span).alias("spans"))
        .join(persons, "person_id")
        .withColumn(
            "age_band",
            floor_to_multiple(col("calendar_year") - col("year_of_birth"), 10),
        )
        .withColumn("gender_concept_id", zeroifnull("gender_concept_id"))
        .select("person_id", *_STRATUM_COLUMNS, "spans")
    )


def compute_incidence_rates(
    entries: DataFrame,
    cohort_ids: Sequence[int],
    persons: DataFrame,
    periods: DataFrame,
) -> DataFrame:
    """Compute persons and days at risk, new cases and incidence rate by cohort, calendar year, age band and gender.

    A person is at risk on every observed day up to and including the start of their first entry. To avoid cross
    joining persons and cohorts, person-time is summed once for the whole population, and each cohort then subtracts
    its own cases' time after onset.
    """
    person_years = materialize(compute_observed_years(persons, periods))

    def observed_days_sql(end_date: str) -> str:
        return f"""aggregate(spans, 0L, (days, span) ->
            days + greatest(datediff(least(span.last_day, {end_date}), span.first_day) + 1, 0))"""

    population_totals = (
        person_years.groupBy(_STRATUM_COLUMNS)
        .agg(
            count("*").alias("persons"),
            expr(f"sum({observed_days_sql('NULL')}) AS days"),
            lit(0).alias("cases"),
        )
        .withColumn(COHORT_ID, explode(lit(list(cohort_ids)).cast("array<bigint>")))
    )
    onset = F.min("cohort_start_date").alias("onset")
    onsets = entries.groupBy(col("subject_id").alias("person_id"), COHORT_ID).agg(onset)
    case_adjustments = person_years.join(onsets, "person_id").selectExpr(
        *_STRATUM_COLUMNS,
        f"if({observed_days_sql('onset')} = 0, -1, 0) AS persons",
        f"{observed_days_sql('onset')} - {observed_days_sql('NULL')} AS days",
        "int(year(onset) = calendar_year) AS cases",
        COHORT_ID,
    )
    sum_cols = {
        "persons_at_risk": "persons",
        "person_days": "days",
        "case_count": "cases",
    }
    return (
        population_totals.unionByName(case_adjustments)
        .groupBy(COHORT_ID, *_STRATUM_COLUMNS)
        .agg(
            *[
                F.sum(input_col).alias(output_col)
                for output_col, input_col in sum_cols.items()
            ]
        )
        .filter("person_days > 0")
        .withColumn(
            "rate_per_1000_years",
            DAYS_PER_1000_YEARS * col("case_count") / col("person_days"),
        )
    )
