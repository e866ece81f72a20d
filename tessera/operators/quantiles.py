"""Exact order statistics per group with bounded memory.

``percentile`` keeps every distinct value of a group in one task. Here the distinct values are
counted, dealt over range partitions in order, and numbered by running sums: within a partition
over its rows, and across partitions over one row for each. A wanted rank then names its partition,
and only partitions that hold one are looked into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialise, run_folder


def values_at_ranks(data: DataFrame, group_cols: list[str], value_col: str, targets: DataFrame, partitions: int | None = None) -> DataFrame:
    """(group..., k, value): the k-th smallest (0-based) ``value_col`` of each group, for each target k."""
    value = F.col(value_col).cast("double").alias("value")
    counted = data.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value).agg(F.count("*").alias("n"))
    order = [*group_cols, "value"]
    dealt = counted.repartitionByRange(partitions, *order) if partitions else counted.repartitionByRange(*order)
    # written, since a task that is run again may deal rows out differently
    dealt = materialise(dealt.withColumn("part", F.spark_partition_id()), run_folder(data.sparkSession, "ranks"))
    place = [*group_cols, "part"]
    earlier = Window.partitionBy(*group_cols).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(*place).agg(F.sum("n").alias("held"))
    firsts = sizes.withColumn("first", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
    wanted = targets.select(*group_cols, "k").distinct().join(firsts, group_cols).filter(
        (F.col("k") >= F.col("first")) & (F.col("k") < F.col("first") + F.col("held")))
    so_far = Window.partitionBy(*place).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    numbered = dealt.join(wanted.select(*place).distinct(), place, "left_semi").withColumn("upto", F.sum("n").over(so_far))
    rank = F.col("k") - F.col("first")
    found = numbered.join(wanted, place).filter((rank < F.col("upto")) & (rank >= F.col("upto") - F.col("n")))
    return found.select(*group_cols, "k", "value")


def interpolated_percentiles(data: DataFrame, group_cols: list[str], value_col: str, quantiles: list[float]) -> DataFrame:
    """(group..., quantile, value): linear interpolation between closest ranks, position q x (n - 1)."""
    n = data.filter(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(F.count("*").alias("n"))
    qs = n.select(*group_cols, "n", F.explode(F.array(*[F.lit(float(q)) for q in quantiles])).alias("quantile"))
    qs = qs.withColumn("pos", F.col("quantile") * (F.col("n") - 1)).withColumn("k1", F.floor("pos")).withColumn("k2", F.ceil("pos"))
    targets = qs.select(*group_cols, F.col("k1").alias("k")).unionByName(qs.select(*group_cols, F.col("k2").alias("k")))
    found = values_at_ranks(data, group_cols, value_col, targets)
    a = found.select(*group_cols, F.col("k").alias("k1"), F.col("value").alias("v1"))
    b = found.select(*group_cols, F.col("k").alias("k2"), F.col("value").alias("v2"))
    out = qs.join(a, [*group_cols, "k1"]).join(b, [*group_cols, "k2"])
    return out.select(*group_cols, "quantile",
                      (F.col("v1") + (F.col("pos") - F.col("k1")) * (F.col("v2") - F.col("v1"))).alias("value"))
