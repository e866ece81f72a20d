"""Sets of numbered rows as bitmaps, in buckets of 32,768 rows each.

A set is a table of (its key columns, bucket, bits). Sets are united and intersected by Spark's
bitmap aggregates, at 4 KB a bucket, and counted without looking at their rows. Rows are numbered from 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_ROWS = 32_768
WORD_BYTES = 8


def bitmaps(rows: DataFrame, keys: list[str], number: str = "number") -> DataFrame:
    """The set of row numbers under each value of ``keys``; only buckets with a member are listed."""
    bucket = F.bitmap_bucket_number(number).alias("bucket")
    return rows.groupBy(*keys, bucket).agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col(number))).alias("bits"))


def members(sets: DataFrame, name: str = "number") -> DataFrame:
    """One row for each member of each set: ``bits`` gives way to the member's number.

    Only words of 64 rows that hold a member are opened.
    """
    def word(w: Column) -> Column:
        return F.substring("bits", w * WORD_BYTES + 1, F.lit(WORD_BYTES))

    words = F.sequence(F.lit(0), F.lit(BUCKET_ROWS // (8 * WORD_BYTES) - 1))
    held = F.filter(words, lambda w: word(w) != F.lit(bytes(WORD_BYTES)))
    opened = sets.withColumn("__word", F.explode(held)).withColumn("__value", F.conv(F.hex(word(F.col("__word"))), 16, -10).cast("long"))
    # bytes stand in ascending order but their bits count from the right, so place p is bit p xor 56 of the word
    places = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda p: F.getbit("__value", p.bitwiseXOR(F.lit(56))) == 1)
    number = (F.col("bucket") - 1) * BUCKET_ROWS + F.col("__word") * 64 + F.col("__place") + 1
    return opened.withColumn("__place", F.explode(places)).withColumn(name, number).drop("bits", "__word", "__value", "__place")
