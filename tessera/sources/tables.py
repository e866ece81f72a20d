"""Input tables: one Parquet dataset per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import use_utc


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; Catalyst prunes columns and pushes filters."""
    use_utc(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
