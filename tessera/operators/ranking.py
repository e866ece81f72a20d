"""Top-k per group and keyed latest-row selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``, numbered from 1.

    A ``row_number() <= n`` filter lets Spark cut each group to ``n`` rows
    inside every partition before the shuffle (window group limit).
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def latest_per_key(df: DataFrame, key_cols: list[str], order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """The row with the largest ``order_cols`` per key, as one partial-aggregated ``max_by``.

    Unlike a window this combines map-side, so a key holding a large share of
    the rows does not land whole in one task.
    """
    packed = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(*[F.col(c) for c in order_cols]))
    return df.groupBy(*key_cols).agg(packed.alias("_latest")).select(*key_cols, "_latest.*")
