"""Concept sets and the concept hierarchy.

A hierarchy has `ancestor_concept_id` and `descendant_concept_id`. It is expected to be transitively closed,
so it is joined once and never traversed; `compute_transitive_closure` repairs an incomplete one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, collect_set, count, explode, lit

from cohortmap.operators.joins import fits_broadcast, lookup_join, register_row_bound
from cohortmap.sources.workspace import materialize

ANCESTOR_COLUMN = "ancestor_concept_id"
DESCENDANT_COLUMN = "descendant_concept_id"


def expand_concept_sets(items: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Resolve each concept set to the concepts matched by its items, minus those matched by its excluded items.

    An item matches its own concept and, if `include_descendants` is set, its descendants. `is_listed` is true
    for concepts named directly by an item and false for those found only through the hierarchy.
    """
    set_keys = ["cohort_definition_id", "concept_set_id"]
    listed_concepts = items.select(
        *set_keys, "is_excluded", "concept_id", lit(True).alias("is_listed")
    )
    descendants = (
        items.filter("include_descendants")
        .join(hierarchy, col("concept_id") == col(ANCESTOR_COLUMN))
        .selectExpr(
            *set_keys,
            "is_excluded",
            f"{DESCENDANT_COLUMN} AS concept_id",
            "false AS is_listed",
        )
    )
    return (
        listed_concepts.unionByName(descendants)
        .groupBy(*set_keys, "concept_id")
        .agg(
            bool_or("is_listed").alias("is_listed"),
            bool_or("is_excluded").alias("is_excluded"),
        )
        .filter("NOT is_excluded AND concept_id IS NOT NULL")
        .drop("is_excluded")
    )


def build_ancestor_lists(hierarchy: DataFrame) -> DataFrame:
    """Return each concept's distinct `ancestors` and `link_count`, its hierarchy row count including duplicates."""
    return hierarchy.groupBy(col(DESCENDANT_COLUMN).alias("concept_id")).agg(
        collect_set(ANCESTOR_COLUMN).alias("ancestors"), count("*").alias("link_count")
    )


def with_ancestors(
    df: DataFrame, hierarchy: DataFrame, then_grouped_by: Sequence[str] = ()
) -> DataFrame:
    """Add `ancestors` and `link_count` for each row's `concept_id`; both are null if it is not in the hierarchy.

    Ancestors are joined as a single array to avoid row fan-out. `then_grouped_by` gives the caller's next
    grouping keys: where possible, that shuffle runs before the join, while the rows are still narrow.
    """
    if fits_broadcast(hierarchy):
        ancestor_lists = register_row_bound(hierarchy, build_ancestor_lists(hierarchy))
    else:
        # Filter the hierarchy first, since any one database uses only a small part of the full vocabulary.
        df = materialize(df)
        used_concepts = df.select(col("concept_id").alias(DESCENDANT_COLUMN)).distinct()
        ancestor_lists = materialize(
            build_ancestor_lists(
                hierarchy.join(used_concepts, DESCENDANT_COLUMN, "left_semi")
            )
        )
    if then_grouped_by and fits_broadcast(ancestor_lists):
        df = df.repartition(*then_grouped_by)
    return lookup_join(df, ancestor_lists, "concept_id", "left")


def compute_transitive_closure(hierarchy: DataFrame) -> DataFrame:
    """Return the reflexive transitive closure, with each pair's minimum `hops` and whether it `was_listed`.

    Uses path doubling: once all pairs within n hops are known, any new pair within 2n is a pair at exactly
    n hops followed by a known one. Each iteration extends only that frontier and doubles the maximum path
    length. Known pairs are never added again, so the loop terminates even with cycles.
    """
    pair_keys = [ANCESTOR_COLUMN, DESCENDANT_COLUMN]
    edges = materialize(hierarchy.select(*pair_keys).distinct())
    closure = frontier = edges.filter(
        col(ANCESTOR_COLUMN) != col(DESCENDANT_COLUMN)
    ).withColumn("hops", lit(1))
    max_hops = 1
    while not frontier.isEmpty():
        # A concept has few ancestors but may have most of the vocabulary as descendants, so the ancestors are
        # the lookup side.
        ancestor_paths = frontier.select(
            ANCESTOR_COLUMN, col(DESCENDANT_COLUMN).alias("via")
        )
        descendant_paths = closure.withColumnRenamed(ANCESTOR_COLUMN, "via")
        new_pairs = materialize(
            lookup_join(descendant_paths, ancestor_paths, "via")
            .filter(col(ANCESTOR_COLUMN) != col(DESCENDANT_COLUMN))
            .groupBy(*pair_keys)
            .agg((F.min("hops") + max_hops).alias("hops"))
            .join(closure, pair_keys, "left_anti")
        )
        max_hops *= 2
        closure = closure.unionByName(new_pairs)
        frontier = new_pairs.filter(col("hops") == max_hops)

    self_pairs = (
        edges.select(explode(array(*pair_keys)).alias("concept_id"), *pair_keys)
        .groupBy(col("concept_id").alias(ANCESTOR_COLUMN))
        .agg(
            bool_or(col(ANCESTOR_COLUMN) == col(DESCENDANT_COLUMN)).alias("was_listed")
        )
        .withColumns({DESCENDANT_COLUMN: col(ANCESTOR_COLUMN), "hops": lit(0)})
    )
    return closure.withColumn("was_listed", col("hops") == 1).unionByName(self_pairs)
