"""Column expressions for shapefile geometry: an array of closed rings, each an array of (x, y) points."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    coalesce,
    concat,
    lit,
    reverse,
    size,
    struct,
    transform,
    when,
    zip_with,
)


def _sum_over_edges(
    ring: Column, edge_fn: Callable[[Column, Column], Column]
) -> Column:
    num_edges = size(ring) - 1
    terms = zip_with(F.slice(ring, 1, num_edges), F.slice(ring, 2, num_edges), edge_fn)
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x)


def clockwise_area(ring: Column) -> Column:
    """Return a ring's signed planar area: positive if clockwise (an outer ring), negative otherwise (a hole)."""
    return _sum_over_edges(
        ring, lambda start, end: (end.x - start.x) * (end.y + start.y) / 2
    )


def ring_contains_point(ring: Column, x: Column, y: Column) -> Column:
    """Test whether a point lies inside a ring, using ray casting with the even-odd rule."""

    def count_crossing(start: Column, end: Column) -> Column:
        crossing_x = start.x + (y - start.y) / (end.y - start.y) * (end.x - start.x)
        return when(
            (start.y > y) != (end.y > y), (x < crossing_x).cast("double")
        ).otherwise(0.0)

    return _sum_over_edges(ring, count_crossing) % 2 == 1


def find_outer_ring_indices(rings: Column, areas: Column) -> Column:
    """Return, for each ring, the index of its polygon's outer ring.

    Shapefiles do not record which outer ring a hole belongs to, so each hole is assigned to the smallest one that
    contains the midpoint of its first edge. The midpoint is used because a hole's vertex may touch its outer ring.
    All other rings map to their own index.
    """

    def find_outer_index(ring: Column, ring_index: Column) -> Column:
        x, y = ((ring[0][axis] + ring[1][axis]) / 2 for axis in "xy")

        def candidate_if_enclosing(area: Column, index: Column) -> Column:
            return when(
                (area > 0) & ring_contains_point(rings[index], x, y),
                struct(area.alias("area"), index.alias("place")),
            )

        smallest_enclosing_index = array_min(transform(areas, candidate_if_enclosing))[
            "place"
        ]
        return coalesce(
            when(areas[ring_index] < 0, smallest_enclosing_index), ring_index
        )

    return transform(rings, find_outer_index)


def multipolygon_coordinates(rings: Column, outer_indices: Column) -> Column:
    """Build GeoJSON coordinates: each outer ring followed by its holes, reversed to match GeoJSON's winding order."""

    def to_positions(ring: Column) -> Column:
        return reverse(transform(ring, lambda point: array(point.x, point.y)))

    def build_polygon(outer_index: Column) -> Column:
        holes = F.filter(
            rings,
            lambda _, index: (outer_indices[index] == outer_index)
            & (index != outer_index),
        )
        return transform(concat(array(rings[outer_index]), holes), to_positions)

    return transform(array_distinct(outer_indices), build_polygon)
