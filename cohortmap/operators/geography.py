"""Prepare region boundaries and join regional counts to them. Geometry is joined by key, never spatially."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    explode,
    expr,
    format_string,
    lit,
    posexplode_outer,
    raise_error,
    struct,
    to_json,
    transform,
    when,
)

from cohortmap.functions.geometry import (
    clockwise_area,
    multipolygon_coordinates,
    find_outer_ring_indices,
)
from cohortmap.functions.text import parse_integer

RECORD_KEY = ["file_stem", "record_no"]


def explode_boundary_rings(boundaries: DataFrame) -> DataFrame:
    """One row per ring, with its point count and bounding box. A null shape gives one row with `ring_no` 0."""
    return boundaries.select(
        "*", posexplode_outer("geometry").alias("place", "ring")
    ).selectExpr(
        *RECORD_KEY,
        "coalesce(place + 1, 0) AS ring_no",
        "country",
        "region_key",
        "region_name",
        "array_size(ring) AS point_count",
        "array_min(ring.x) AS min_x",
        "array_min(ring.y) AS min_y",
        "array_max(ring.x) AS max_x",
        "array_max(ring.y) AS max_y",
    )


def clean_boundaries(boundaries: DataFrame, country: str) -> DataFrame:
    """One country's records that have geometry, with the key as the number `region`.

    A kept record whose key is no integer fails the job: its people would silently miss the map.
    """
    fault = format_string(
        "Record %2$d of %1$s has the key '%3$s', which is no integer",
        *RECORD_KEY,
        "region_key",
    )
    return boundaries.filter(
        (col("country") == country) & col("geometry").isNotNull()
    ).select(
        *RECORD_KEY,
        coalesce(parse_integer(col("region_key")), raise_error(fault)).alias("region"),
        "region_name",
        array_size("geometry").alias("ring_count"),
        expr(
            "aggregate(geometry, 0, (points, ring) -> points + size(ring)) AS point_count"
        ),
        "geometry",
    )


def get_country_region_pairs(boundaries: DataFrame) -> DataFrame:
    """Distinct pairs of `country` and `region`, from all records that have a country and an integer key."""
    return (
        boundaries.select("country", parse_integer(col("region_key")).alias("region"))
        .dropna()
        .distinct()
    )


def join_counts_to_boundaries(
    counts: DataFrame, records: DataFrame, categories: Iterable[str]
) -> DataFrame:
    """Match counts (by `category` and `region`) with cleaned boundary records, keeping both sides.

    Every record appears once for each of the `categories` that is counted anywhere. `status` is matched,
    no_boundary or no_count. Geometry is left out, so that it is not shuffled once per category.
    """
    slots = records.select(
        *RECORD_KEY,
        "region",
        "point_count",
        explode(lit(list(categories))).alias("category"),
    )
    status = (
        when(col("record_no").isNull(), "no_boundary")
        .when(col("person_count").isNull(), "no_count")
        .otherwise("matched")
    )
    return (
        slots.join(counts, ["category", "region"], "full")
        .withColumn(
            "counted_regions",
            count("person_count").over(Window.partitionBy("category")),
        )
        .filter("counted_regions > 0")
        .withColumn("status", status)
        .drop("counted_regions")
    )


def build_choropleth_table(
    scaled_counts: DataFrame, records: DataFrame, categories: Iterable[str]
) -> DataFrame:
    """The table behind a map per category: every record with its count, its place on the scale and geometry."""
    return (
        join_counts_to_boundaries(scaled_counts, records, categories)
        .join(records.select(*RECORD_KEY, "geometry"), RECORD_KEY)
        .select(
            "category",
            *RECORD_KEY,
            "region",
            "point_count",
            "person_count",
            "norm_count",
            "geometry",
        )
    )


def to_geojson(rows: DataFrame) -> DataFrame:
    """Replace `geometry` by `feature`: the row as the text of a GeoJSON feature, with its columns as properties."""
    properties = rows.drop("geometry").columns
    rings = col("geometry")
    shape = struct(
        lit("MultiPolygon").alias("type"),
        multipolygon_coordinates(rings, col("_owners")).alias("coordinates"),
    )
    feature = struct(
        lit("Feature").alias("type"),
        struct(*properties).alias("properties"),
        shape.alias("geometry"),
    )
    return (
        rows.withColumn("_areas", transform(rings, clockwise_area))
        # Coming out of a generator, the owners are found once per record and not again for every ring.
        .withColumn(
            "_owners", explode(array(find_outer_ring_indices(rings, col("_areas"))))
        ).select(
            *properties,
            to_json(feature, {"ignoreNullFields": "false"}).alias("feature"),
        )
    )
