"""Reproducible random splits of subjects.

Subjects are ordered by a seeded hash of `subject_id`. The hash is independent of row order and file layout, so
retried tasks produce the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright, when, xxhash64

TRAIN_FRACTION = 0.8
DEFAULT_SEED = 42

# Each pass resolves up to 12 more leading bits of a 64-bit hash, so its histogram has at most 4,096 rows.
_HISTOGRAM_BIT_SHIFTS = (52, 40, 28, 16, 4, 0)


def _subject_hash(salt: str, seed: int) -> Column:
    """Return a seeded hash of `subject_id`. IDs never collide because the hash permutes 64-bit integers."""
    return xxhash64(lit(f"{salt} {seed}"), col("subject_id").cast("bigint"))


def _find_hash_threshold(hashes: DataFrame, fraction: float) -> int | None:
    """Return the inclusive upper bound that selects `fraction` of the hashes, or None if that rounds to zero rows.

    Iterative histogram refinement avoids sorting or ranking: a billion rows take about three passes.
    """
    target_rank = None
    for shift in _HISTOGRAM_BIT_SHIFTS:
        leading_bits = shiftright("draw", shift)
        histogram = sorted(hashes.groupBy(leading_bits).count().collect())
        if target_rank is None:
            target_rank = round(fraction * sum(count for _, count in histogram))
            if target_rank == 0:
                return None
        for bucket, count in histogram:
            if count >= target_rank:
                break
            target_rank -= count
        if count == target_rank:
            break
        hashes = hashes.filter(leading_bits == bucket)
    return ((bucket + 1) << shift) - 1


def split_randomly(
    df: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a `split` column: train for exactly `round(fraction * n)` of the n subjects and test for the rest.

    Assignment is a per-row comparison, so the rows are not shuffled. The IDs are scanned several times, so pass
    a materialized table. Rows of the same subject stay in the same split, and the target size is then matched
    as closely as that allows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The train fraction must be between 0 and 1, not {fraction}")
    subject_hash = _subject_hash("split", seed)
    threshold = _find_hash_threshold(df.select(subject_hash.alias("draw")), fraction)
    return split_by_condition(
        df, lit(False) if threshold is None else subject_hash <= threshold
    )


def split_by_condition(df: DataFrame, is_train: Column) -> DataFrame:
    """Add a `split` column: train where `is_train` holds (e.g. an early index date) and test otherwise."""
    return df.withColumn("split", when(is_train, "train").otherwise("test"))


def assign_fold(num_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Return each subject's zero-based cross-validation fold, independent of the train/test split."""
    return pmod(_subject_hash("fold", seed), lit(num_folds)).cast("int")
