"""Anti-joins that use a Bloom filter to avoid shuffling most of a large table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of 64-bit words in the broadcast Bloom filter, regardless of the key count.
FILTER_WORDS = 2**21


def bloom_anti_join(
    df: DataFrame, unwanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose keys are not in ``unwanted``. Both inputs are scanned twice.

    A Bloom filter rules out a match for most rows on the map side. Only possible matches are
    shuffled and joined exactly, so false positives cost time but never change the result.
    """
    if df.select(*keys).dtypes != unwanted.select(*keys).dtypes:
        # Equal keys of different types may hash differently.
        return df.join(unwanted, list(keys), "left_anti")
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(FILTER_WORDS)).alias("_word")
    bit1, bit2, bit3 = (
        call_function(
            "shiftleft", lit(1).cast("long"), shiftright(key_hash, k).cast("int")
        )
        for k in (40, 46, 52)
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = unwanted.groupBy(word_index).agg(bit_or(bitmask).alias("_marks"))

    probed = df.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    might_match = col("_marks").bitwiseAND(bitmask).eqNullSafe(bitmask)
    false_positives = probed.filter(might_match).join(unwanted, list(keys), "left_anti")
    return probed.filter(~might_match).unionByName(false_positives).select(*df.columns)
