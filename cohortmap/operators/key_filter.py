"""A size-bounded Bloom filter that drops non-matching rows before a join shuffles them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    expr,
    get,
    shiftrightunsigned,
)

from cohortmap.sources.workspace import materialize

# At most 16 MB. With three bits set per key, the false positive rate is about 1.5% at 12 bits per key and 33% at 3.
_MOST_BLOCKS, _WORDS_PER_BLOCK = 1 << 17, 16
_BITS_PER_KEY, _LEAST_BITS_PER_KEY = 12, 3


def prefilter_by_key_hash(
    df: DataFrame, key_hash: Column, hashes: DataFrame, num_keys: int
) -> DataFrame:
    """Keep rows whose 64-bit hash may be among the roughly `num_keys` values in the `key_hash` column of `hashes`.

    There are no false negatives and few false positives. If `num_keys` exceeds the filter's capacity, all rows are
    kept. The filter is built as a distributed table and broadcast once per executor; as a literal in the query plan,
    it would be copied for every scan and task.
    """
    bits_per_block = 64 * _WORDS_PER_BLOCK
    num_blocks = min(_MOST_BLOCKS, 1 + num_keys * _BITS_PER_KEY // bits_per_block)
    if num_blocks * bits_per_block < num_keys * _LEAST_BITS_PER_KEY:
        return df

    def block_index(hash_col: Column) -> Column:
        return shiftrightunsigned(hash_col, 32) % num_blocks

    def word_index(hash_col: Column) -> Column:
        return (shiftrightunsigned(hash_col, 18) % _WORDS_PER_BLOCK).cast("int")

    def bit_mask(hash_col: Column) -> Column:
        positions = (
            shiftrightunsigned(hash_col, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        first, second, third = (
            call_function("shiftleft", expr("1L"), position) for position in positions
        )
        return first.bitwiseOR(second).bitwiseOR(third)

    build_hash = col("key_hash")
    word_aggs = [
        expr(f"bit_or(if(word = {word}, bits, 0L))") for word in range(_WORDS_PER_BLOCK)
    ]
    bloom_filter = materialize(
        hashes.select(
            block_index(build_hash).alias("_block"),
            word_index(build_hash).alias("word"),
            bit_mask(build_hash).alias("bits"),
        )
        .groupBy("_block")
        .agg(array(*word_aggs).alias("_words"))
    )
    all_bits_set = get("_words", word_index(key_hash)).bitwiseAND(
        bit_mask(key_hash)
    ) == bit_mask(key_hash)
    return df.join(
        broadcast(bloom_filter),
        (block_index(key_hash) == col("_block")) & all_bits_set,
        "left_semi",
    )
