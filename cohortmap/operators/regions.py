"""Regional indicators from person-level census records.

Each indicator first reduces the records to one row per region and code using partial aggregation, so populous
regions do not skew the shuffle. Window functions run only on the aggregated rows.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    rank,
    size,
    struct,
    when,
    zeroifnull,
)

from cohortmap.functions.numbers import categorize_code, min_max_scale
from cohortmap.functions.text import column_named

REGION_VARIABLE = "ENUTS2_2013"


@dataclass(frozen=True)
class CensusMeasure:
    """A coded census variable and the mapping from its category labels to codes."""

    variable: str
    categories: Mapping[str, Collection[int]]


# Education codes grouped by attainment level, and work codes by labour force status.
EDUCATION = CensusMeasure(
    "EDUCPL",
    {
        "PRIMARY": (12, 20),
        "SECONDARY": (40, 41, 42, 43, 50),
        "UNIVERSITY": (70, 71, 72, 73),
    },
)
WORK_STATUS = CensusMeasure(
    "WORK", {"EMPLOYED": (1,), "UNEMPLOYED": (2,), "INACTIVE": (3,)}
)


def recode(df: DataFrame, measure: CensusMeasure) -> DataFrame:
    """Map each row's `code` to a `category`, and drop rows with unmapped codes."""
    return df.withColumn(
        "category", categorize_code(col("code"), measure.categories)
    ).dropna(subset="category")


def count_by_category(
    people: DataFrame, measure: CensusMeasure, keys: Sequence[str] = ("region",)
) -> DataFrame:
    """Compute the unweighted `person_count` per key and category, excluding null keys. Supports streaming input."""
    recoded_df = recode(people.dropna(subset=list(keys)), measure)
    return recoded_df.groupBy(*keys, "category").agg(count("*").alias("person_count"))


def with_normalized_count(
    counts: DataFrame, partition_cols: Sequence[str] = ("category",)
) -> DataFrame:
    """Add `norm_count`: `person_count` min-max scaled to [0, 1] per partition, or null if all counts are equal."""
    return counts.withColumn(
        "norm_count",
        min_max_scale(col("person_count"), Window.partitionBy(*partition_cols)),
    )


def compute_weighted_shares(people: DataFrame, measure: CensusMeasure) -> DataFrame:
    """Compute each category's weighted population and its share of the total per `year` and `region`."""
    recoded_df = recode(
        people.filter("weight > 0").dropna(subset=["year", "region"]), measure
    )
    population = col("weighted_count")
    return (
        recoded_df.groupBy("year", "region", "category")
        .agg(F.sum("weight").alias("weighted_count"))
        .withColumn(
            "share",
            population / F.sum(population).over(Window.partitionBy("year", "region")),
        )
    )


def share_change(
    shares: DataFrame, categories: Iterable[str], start_year: int, end_year: int
) -> DataFrame:
    """Return the shares in both years and their difference for each region and category.

    A share is 0 if the region has data for that year but not for the category, and null if it has no data that year.
    """
    entry = struct("category", "share")
    year_by_col = {f"share_{year}": year for year in (start_year, end_year)}
    share_maps = [
        map_from_entries(collect_list(when(col("year") == year, entry))).alias(name)
        for name, year in year_by_col.items()
    ]
    return (
        shares.filter(col("year").isin(start_year, end_year))
        .groupBy("region")
        .agg(*share_maps)
        .select(
            "region", explode(lit(list(categories))).alias("category"), *year_by_col
        )
        .withColumns(
            {
                name: when(size(name) > 0, zeroifnull(col(name)[col("category")]))
                for name in year_by_col
            }
        )
        .withColumn(
            "share_change", col(f"share_{end_year}") - col(f"share_{start_year}")
        )
    )


def compute_household_crowding(
    people: DataFrame, valid_rooms: tuple[int, int] = (1, 98)
) -> DataFrame:
    """Count total and crowded households (more distinct members than rooms) per extract and region.

    If a household's records conflict, the minimum region and minimum valid room count are used.
    """
    rooms = when(col("rooms").between(*valid_rooms), col("rooms"))
    households = (
        people.dropna(subset=["household", "member"])
        .groupBy("extract_name", "household")
        .agg(
            count_distinct("member").alias("size"),
            F.min("region").alias("region"),
            F.min(rooms).alias("rooms"),
        )
        .dropna(subset=["region", "rooms"])
    )
    return (
        households.groupBy("extract_name", "region")
        .agg(
            count("*").alias("household_count"),
            expr("count_if(size > rooms) AS crowded_count"),
        )
        .withColumn("crowded_share", col("crowded_count") / col("household_count"))
    )


def rank_regions_by_unemployment(
    people: DataFrame, countries: DataFrame, status: CensusMeasure = WORK_STATUS
) -> DataFrame:
    """Compute each region's weighted `labour_force` and `unemployment_rate`, and rank it within its year and country.

    The highest rate ranks first. Ranking rounds to nine decimal places so that summation order cannot break ties.
    """
    category = col("category")
    rates = (
        recode(people.filter("weight > 0").dropna(subset=["year", "region"]), status)
        .filter(category.isin("EMPLOYED", "UNEMPLOYED"))
        .groupBy("year", "region")
        .agg(
            F.sum("weight").alias("labour_force"),
            expr(
                "sum(if(category = 'UNEMPLOYED', weight, 0)) / sum(weight) AS unemployment_rate"
            ),
        )
    )
    rank_window = Window.partitionBy("year", "country").orderBy(
        F.round("unemployment_rate", 9).desc()
    )
    return (
        rates.join(countries, "region")
        .select("year", "country", "region", "labour_force", "unemployment_rate")
        .withColumn("priority_rank", rank().over(rank_window))
    )


def compute_code_frequencies(
    people: DataFrame, variables: Sequence[str], categories: DataFrame
) -> DataFrame:
    """Count the observed codes of each coded variable and reconcile them with the codebook.

    Unused codes have a `person_count` of 0, and undocumented codes have a null `label`.
    """
    variable_key = ["extract_name", "variable"]
    code_structs = [
        struct(
            lit(name).alias("variable"),
            column_named(name.lower()).try_cast("bigint").alias("code"),
        )
        for name in variables
    ]
    counts = (
        people.select(
            "extract_name",
            inline(
                array(*code_structs).cast(
                    "array<struct<variable: string, code: bigint>>"
                )
            ),
        )
        .groupBy(*variable_key, "code")
        .agg(count("*").alias("person_count"))
    )
    return (
        categories.withColumn("is_listed", lit(True))
        .join(counts, [*variable_key, "code"], "full")
        .withColumn(
            "is_coded", bool_or("is_listed").over(Window.partitionBy(*variable_key))
        )
        .filter("is_coded AND code IS NOT NULL")
        .select(
            *variable_key,
            "code",
            "label",
            zeroifnull("person_count").alias("person_count"),
        )
    )
