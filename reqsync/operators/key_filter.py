"""A blocked Bloom filter, stored as a table so that it scales with the key set.

Each key sets two bits in every word of one small block (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). Building takes one aggregation and probing takes one
equi-join on the block index, so no single node holds the whole filter. It uses under three bytes
per key and has a false positive rate of about 1 in 500.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsync.operators.joins import lookup_join

WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
KEYS_PER_BLOCK = 16


def _block_index(key: str, num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key), num_blocks)


def _bit_mask(key: str, word: str) -> Column:
    """Return a mask of two hashed bits. `shiftleft` uses only the low six bits of the hash."""
    bit_exprs = (f"shiftleft(1L, hash(`{key}`, '{word}', {salt}))" for salt in (1, 2))
    return F.expr(" | ".join(bit_exprs))


def build_bloom_filter(keys_df: DataFrame, key: str, expected_keys: int) -> DataFrame:
    """Build a Bloom filter with one row per non-empty block. `blocks` is the total block count."""
    num_blocks = F.lit(expected_keys // KEYS_PER_BLOCK + 1).cast("long")
    return (
        keys_df.groupBy(_block_index(key, num_blocks).alias("block"))
        .agg(*(F.bit_or(_bit_mask(key, word)).alias(word) for word in WORD_COLUMNS))
        .withColumn("blocks", num_blocks)
    )


def flag_absent_keys(
    df: DataFrame, bloom_filter: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add `flag_column`, which is true for nearly all absent keys and never for a present key."""
    num_blocks = bloom_filter.agg(F.max("blocks")).scalar()
    joined_df = lookup_join(
        df.withColumn("block", _block_index(key, num_blocks)), bloom_filter, "block"
    )
    is_absent = F.col("blocks").isNull()
    for word in WORD_COLUMNS:
        is_absent |= _bit_mask(key, word).bitwiseAND(F.bitwise_not(word)) != 0
    return joined_df.select(*df.columns, is_absent.alias(flag_column))
