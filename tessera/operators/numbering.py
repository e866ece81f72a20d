"""Consecutive row numbers over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialise, run_folder


def number_rows(df: DataFrame, order: list[str], name: str = "row_no") -> tuple[DataFrame, int]:
    """Add ``name``: 0, 1, 2 ... in ascending ``order`` (nulls first); also return the row count.

    Rows are range-partitioned and sorted within partitions, then written to shared storage with
    their partition and place, so that a rerun of a lost task cannot renumber them. One small
    row per partition gives each partition's first number. Rows equal in ``order`` get
    neighbouring numbers in any order. A column called ``name`` is replaced.
    """
    spark = df.sparkSession
    placed = (
        df.drop(name)
        .repartitionByRange(*[F.col(f"`{c}`").asc_nulls_first() for c in order])
        .sortWithinPartitions(*[F.col(f"`{c}`").asc_nulls_first() for c in order])
        .withColumn("__place", F.monotonically_increasing_id())
    )
    placed = materialise(placed, run_folder(spark, "numbering"))
    part = F.shiftright("__place", 33)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.withColumn("__first", F.coalesce(F.sum("__rows").over(before), F.lit(0)))
    total = sizes.agg(F.coalesce(F.sum("__rows"), F.lit(0))).first()[0]
    place_in_part = F.col("__place").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = (
        placed.withColumn("__part", part)
        .join(F.broadcast(firsts), "__part")  # one row per partition
        .withColumn(name, F.col("__first") + place_in_part)
        .drop("__part", "__place", "__rows", "__first")
    )
    return numbered, int(total)
