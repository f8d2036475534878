"""Regional indicators computed from raw census data in the `census_line` and `census_file` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cohortmap.frames import collect_bounded
from cohortmap.operators import geography, regions
from cohortmap.operators.profiling import compute_approx_quantiles
from cohortmap.operators.regions import (
    EDUCATION,
    REGION_VARIABLE,
    WORK_STATUS,
    CensusMeasure,
)
from cohortmap.plans.census_map import build_map_table
from cohortmap.sources import codebooks
from cohortmap.sources.census import CensusSource
from cohortmap.sources.microdata import MAX_VARIABLES

# The default country to map, and the sentinel value that the extracts use for unreported income.
HOME_COUNTRY = "Orvalia"
INCOME_NOT_STATED = 9_999_999


def _load_census_records(
    spark: SparkSession, source: str, **variables: str
) -> DataFrame:
    """Load all census records with their `region` and the given variables."""
    return CensusSource.from_tables(spark, source).columns(
        region=REGION_VARIABLE, **variables
    )


def dataset_metadata(spark: SparkSession, source: str) -> DataFrame:
    """Return each extract's title, producer, date and terms of use as key-value pairs."""
    return codebooks.dataset_metadata(CensusSource.from_tables(spark, source).files)


def census_code_frequencies(spark: SparkSession, source: str) -> DataFrame:
    """Check the coded variables against their codebooks: frequencies, labels, unused and undocumented codes."""
    census = CensusSource.from_tables(spark, source)
    categories = codebooks.parse_codebook_categories(census.files)
    coded_variables = collect_bounded(
        categories.select("variable").distinct(), MAX_VARIABLES, "coded variables"
    )
    variable_names = sorted(row.variable for row in coded_variables)
    return regions.compute_code_frequencies(
        census.microdata(variable_names), variable_names, categories
    )


def boundary_clean(
    spark: SparkSession, source: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return a country's cleaned boundary records with their numeric region keys."""
    return geography.clean_boundaries(
        CensusSource.from_tables(spark, source).boundaries(), country
    ).drop("geometry")


def region_code_counts(
    spark: SparkSession, source: str, variable: str = EDUCATION.variable
) -> DataFrame:
    """Count people by region and raw code, including nulls, to show what recoding would drop."""
    return (
        _load_census_records(spark, source, code=variable)
        .groupBy("region", "code")
        .agg(count("*").alias("person_count"))
    )


def category_recode(
    spark: SparkSession, source: str, measure: CensusMeasure = EDUCATION
) -> DataFrame:
    """Map each person's code to a category label, dropping records with unmapped codes."""
    return regions.recode(
        _load_census_records(spark, source, code=measure.variable), measure
    ).drop("extract_name")


def region_category_counts(
    spark: SparkSession, source: str, measure: CensusMeasure = EDUCATION
) -> DataFrame:
    """Count people by region and category, unweighted and with all extracts pooled."""
    return regions.count_by_category(
        _load_census_records(spark, source, code=measure.variable), measure
    )


def region_minmax(
    spark: SparkSession, source: str, measure: CensusMeasure = WORK_STATUS
) -> DataFrame:
    """Return regional counts with their min-max normalized values (0 to 1) within each year and category."""
    people = _load_census_records(spark, source, year="YEAR", code=measure.variable)
    counts = regions.count_by_category(people, measure, ["year", "region"])
    return regions.with_normalized_count(
        counts.select("year", "category", "region", "person_count"),
        ["year", "category"],
    )


def region_geometry_join(
    spark: SparkSession,
    source: str,
    country: str = HOME_COUNTRY,
    measure: CensusMeasure = EDUCATION,
) -> DataFrame:
    """Full outer join counts to boundaries, to find counts without a boundary and regions without data."""
    census = CensusSource.from_tables(spark, source)
    counts = regions.count_by_category(
        census.columns(region=REGION_VARIABLE, code=measure.variable), measure
    )
    boundaries = geography.clean_boundaries(census.boundaries(), country)
    return geography.join_counts_to_boundaries(counts, boundaries, measure.categories)


def choropleth_geojson(
    spark: SparkSession,
    source: str,
    country: str = HOME_COUNTRY,
    measure: CensusMeasure = EDUCATION,
) -> DataFrame:
    """Return the choropleth table with each row serialized as a GeoJSON `feature` for use in mapping tools."""
    return geography.to_geojson(
        build_map_table(CensusSource.from_tables(spark, source), country, measure)
    )


def region_weighted_shares(
    spark: SparkSession, source: str, measure: CensusMeasure = EDUCATION
) -> DataFrame:
    """Estimate populations and shares from the sample weights, so that regions of different sizes are comparable."""
    people = _load_census_records(
        spark, source, year="YEAR", weight="WEIGHT", code=measure.variable
    )
    return regions.compute_weighted_shares(people, measure)


def region_share_change(
    spark: SparkSession,
    source: str,
    earlier: int = 2011,
    later: int = 2021,
    measure: CensusMeasure = EDUCATION,
) -> DataFrame:
    """Compute the change in each region's weighted shares between two census years."""
    return regions.share_change(
        region_weighted_shares(spark, source, measure),
        measure.categories,
        earlier,
        later,
    )


def region_household_crowding(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of households with more members than rooms, per extract and region."""
    return regions.compute_household_crowding(
        _load_census_records(
            spark, source, household="HOUSEHOLD", member="MEMBER", rooms="ROOMS"
        )
    )


def region_priority_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank the regions of every country by unemployment, to show where social risk is concentrated."""
    census = CensusSource.from_tables(spark, source)
    people = census.columns(
        region=REGION_VARIABLE, year="YEAR", weight="WEIGHT", code=WORK_STATUS.variable
    )
    return regions.rank_regions_by_unemployment(
        people, geography.get_country_region_pairs(census.boundaries())
    )


def region_income_quantiles(
    spark: SparkSession, source: str, rank_error: float = 0.005
) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th percentiles of reported income per region."""
    reported_incomes = _load_census_records(spark, source, income="INCOME").filter(
        col("income") != INCOME_NOT_STATED
    )
    quantiles = {"p10": 0.1, "median": 0.5, "p90": 0.9}
    income_quantiles = compute_approx_quantiles(
        reported_incomes.dropna(subset="region"),
        ["region"],
        "income",
        quantiles,
        rank_error,
    )
    return income_quantiles.select(
        "region", col("value_count").alias("person_count"), *quantiles
    )
