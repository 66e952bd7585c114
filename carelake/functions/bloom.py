"""A Bloom filter stored as a small DataFrame, used to prefilter rows before they are shuffled for an exact join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of rows (64-bit words) in a filter. Adding more keys only raises the false positive rate.
_NUM_WORDS = 1 << 19


def build_bloom_filter(keys: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter from a 64-bit hash of each key. Each key sets three bits in one word."""
    hashes = keys.select(key_hash.alias("_hash"))
    return hashes.groupBy(_word().alias("_word")).agg(
        F.bit_or(_bits()).alias("_set_bits")
    )


def with_bloom_flag(
    df: DataFrame, bloom_filter: DataFrame, key_hash: Column, output_col: str
) -> DataFrame:
    """Flag rows whose key might be in ``bloom_filter``. False positives are possible, but false negatives are not."""
    joined = df.withColumn("_hash", key_hash).join(
        F.broadcast(bloom_filter), _word() == F.col("_word"), "left"
    )
    is_candidate = F.col("_set_bits").bitwiseAND(_bits()).eqNullSafe(_bits())
    return joined.withColumn(output_col, is_candidate).drop(
        "_hash", "_word", "_set_bits"
    )


def _word() -> Column:
    return F.shiftrightunsigned("_hash", 27).bitwiseAND(_NUM_WORDS - 1)


def _bits() -> Column:
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(_hash, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
