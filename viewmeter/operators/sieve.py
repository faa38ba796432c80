"""Bloom filter for pre-filtering a large table, without shuffling it, before an exact match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the bitmap (one per row), regardless of table size.
_BITMAP_WORDS = 1 << 20
_WORD_INDEX = f"shiftright(_hash, 6) & {_BITMAP_WORDS - 1}"
_BIT_MASK = "shiftleft(1L, int(_hash & 63))"


def apply_bloom_filter(
    df: DataFrame, hash_expr: Column, target_hashes: DataFrame
) -> DataFrame:
    """Keep rows whose hash is in the single-column ``target_hashes``, plus some false positives.

    The false positive rate is 1.5% for one million target hashes and 14% for ten million.
    """
    bitmap = target_hashes.toDF("_hash").groupBy(F.expr(f"{_WORD_INDEX} as _word"))
    bitmap = F.broadcast(bitmap.agg(F.expr(f"bit_or({_BIT_MASK}) as _bits")))
    might_contain = F.expr(f"_word = ({_WORD_INDEX}) and (_bits & {_BIT_MASK}) != 0")
    return (
        df.withColumn("_hash", hash_expr)
        .join(bitmap, might_contain, "left_semi")
        .drop("_hash")
    )
