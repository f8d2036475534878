"""Mix sources to target weights, in an order that maintains those weights from the first batch to the last.

Each source is a stream of documents, reshuffled every epoch and split into blocks with a fixed word count. Slot n of
the schedule is assigned to the source whose subinterval of the unit interval contains the n-th van der Corput point,
and a source's k-th slot gets its k-th block. Over any range of slots, the deviation from the weights, in blocks, grows
only with the logarithm of the range's length, whereas with random sampling it would grow with the square root.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    conv,
    explode,
    expr,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    struct,
    xxhash64,
    zeroifnull,
)

from cohortmap.frames import collect_bounded, create_small_dataframe
from cohortmap.llm.documents import document_key, select_text_columns, with_excerpts
from cohortmap.operators.running_totals import with_running_totals
from cohortmap.sources.workspace import materialize

# Source weights are set manually, so per-source totals are collected to the driver. Inputs with more are rejected.
MAX_SOURCES = 100_000


@dataclass(frozen=True)
class Mix:
    """A data mixture plan.

    `documents` has one row per input row: `row_no`, `doc_id`, `key`, `source`, `size`, `source_size`, `target`.

    `pieces` is the mixture itself, to be read in order of `slot` and then `place`, the word offset within the block.
    Each piece is the word range [`start`, `end`) of document `row_no`, with its `doc_id`, `key`, `source`, `epoch` and
    `block`.
    """

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return the documents with `taken`, the number of words sampled from each, summed over epochs."""
        sampled_word_counts = self.pieces.groupBy("row_no").agg(
            F.sum(expr("end - start")).alias("taken")
        )
        return self.documents.join(sampled_word_counts, "row_no", "left").withColumn(
            "taken", zeroifnull("taken")
        )

    def texts(self, documents: DataFrame) -> DataFrame:
        """Return the pieces with their `text`, extracted from the original input documents."""
        return with_excerpts(self.pieces.drop("row_no"), documents, "key").drop("key")


def collect_source_names(documents: DataFrame) -> list[str | None]:
    """Return the distinct source names, sorted by code point with null last."""
    rows = collect_bounded(
        documents.select(col("source").cast("string")).distinct(),
        MAX_SOURCES,
        "sources",
    )
    return sorted((name for (name,) in rows), key=_nulls_last_key)


def _nulls_last_key(name: str | None) -> tuple:
    return name is None, name


def compute_capped_targets(
    sizes: Mapping, weights: Mapping, total: float, max_epochs: float
) -> dict:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            remaining * positive_weights[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        targets[source], remaining, remaining_weight = (
            float(target),
            remaining - target,
            remaining_weight - positive_weights[source],
        )
    return targets


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float],
    fraction: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Plan a mixture of `fraction` times the total word count, meeting each `source` target to the nearest word.

    Words are separated by ASCII whitespace. Null is treated as a regular source, and sources without a weight are not
    sampled. Null or empty texts produce no pieces; long texts span multiple blocks. All rows are counted, including
    duplicates and rows without an id. Only a source's last block may be partial. The result is deterministic for a
    given input and seed, and is empty if the input has no words.
    """
    word_count = zeroifnull(regexp_count("text", lit(r"\S+"))).cast("long")
    doc_sizes = select_text_columns(documents, col("source").cast("string")).select(
        monotonically_increasing_id().alias("row_no"),
        "doc_id",
        document_key(),
        "source",
        word_count.alias("size"),
    )
    doc_sizes = materialize(doc_sizes)
    source_sizes = dict(
        collect_bounded(doc_sizes.groupBy("source").sum("size"), MAX_SOURCES, "sources")
    )
    targets = compute_capped_targets(
        source_sizes, weights, fraction * sum(source_sizes.values()), max_epochs
    )

    # Sort sources with a nonzero quota first so that their indices match `source_no` in the schedule.
    names = sorted(
        source_sizes,
        key=lambda name: (round(targets[name]) == 0, *_nulls_last_key(name)),
    )
    quotas = [round(targets[name]) for name in names]
    sources = create_small_dataframe(
        documents.sparkSession,
        [
            (name, i, source_sizes[name], targets[name], quotas[i])
            for i, name in enumerate(names)
        ],
        "name string, source_no int, source_size long, target double, quota long",
    )
    doc_sizes = doc_sizes.join(broadcast(sources), expr("source <=> name")).drop("name")
    schedule = build_source_schedule(
        documents.sparkSession, [-(-quota // block_words) for quota in quotas if quota]
    )
    pieces = _split_into_blocks(doc_sizes, block_words, seed).join(
        schedule, ["source_no", "block"]
    )
    return Mix(
        doc_sizes.drop("source_no", "quota"),
        pieces.select(
            "slot",
            "place",
            "source",
            "block",
            "epoch",
            "row_no",
            "key.doc_id",
            "key",
            "start",
            "end",
        ),
    )


def build_source_schedule(
    spark: SparkSession, block_counts: Sequence[int]
) -> DataFrame:
    """Interleave sources with the given block counts, returning `slot`, `source_no` and the source's `block` index.

    The first 2^m van der Corput points cover each multiple of 2^-m exactly once, so expressing the cumulative weights
    in that unit gives every source its exact block count. Points past the last source are skipped, leaving gaps in
    `slot`.
    """
    num_bits = max(sum(block_counts) - 1, 1).bit_length()
    point = conv(reverse(lpad(F.bin("id"), num_bits, "0")), 2, 10).cast("double")
    points = spark.range(2**num_bits).select(
        col("id").alias("slot"), point.alias("point")
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, 0, *accumulate(block_counts), math.inf],
        inputCol="point",
        outputCol="share",
    )
    slots = bucketizer.transform(points.filter(col("point") < sum(block_counts)))
    slots = slots.selectExpr("slot", "int(share) - 1 AS source_no", "1L AS slots")
    return with_running_totals(slots, "source_no", "slot", ["slots"]).selectExpr(
        "slot", "source_no", "slots_below AS block"
    )


def _split_into_blocks(doc_sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota, and split documents at block boundaries."""
    doc_epochs = (
        doc_sizes.filter("size > 0 AND quota > 0")
        .withColumn(
            "epoch", explode(expr("sequence(0, int((quota - 1) DIV source_size))"))
        )
        .withColumn(
            "turn",
            struct(
                "epoch", xxhash64(lit(seed), "epoch", "key").alias("draw"), "row_no"
            ),
        )
        .select("source_no", "source", "quota", "key", "size", "turn")
    )
    return (
        with_running_totals(doc_epochs, "source_no", "turn", ["size"])
        .selectExpr(
            "*",
            "turn.epoch",
            "turn.row_no",
            "size_below AS first",
            "least(size_below + size, quota) AS stop",
        )
        .filter("first < stop")
        .withColumn(
            "block",
            explode(
                expr(f"sequence(first DIV {block_words}, (stop - 1) DIV {block_words})")
            ),
        )
        .withColumn("border", col("block") * block_words)
        .selectExpr(
            "*",
            "greatest(first, border) - border AS place",
            "greatest(first, border) - first AS start",
            f"least(stop, border + {block_words}) - first AS end",
        )
    )
