"""Yearly releases of the served question corpus, each a complete new version of the document table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_folder
from tessera.sources.tables import read_table
from tessera.sources.versions import add_version, served, version_log


def release(edition: DataFrame, root: str, label: str, drop_old: bool = False) -> int:
    """Serve a new version with all documents of the present one and those of ``edition``; returns its number.

    The replaced version stays readable unless ``drop_old`` asks for its table to be removed.
    """
    spark = edition.sparkSession
    version, folder, rows = served(spark, root)
    whole = spark.read.parquet(folder).unionByName(edition) if folder else edition
    add_version(whole, root, version + 1, rows + edition.count(), label)
    if drop_old and folder:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return version + 1


def release_history(spark: SparkSession, root: str) -> DataFrame:
    """(version, ano, added, documents, served) of every release so far."""
    log = version_log(spark, root)
    before = log.select((F.col("version") + 1).alias("version"), F.col("rows").alias("earlier"))
    newest = log.agg(F.max("version").alias("newest"))
    return log.join(before, "version", "left").join(F.broadcast(newest)).select(
        "version", F.col("label").cast("int").alias("ano"), (F.col("rows") - F.coalesce("earlier", F.lit(0))).alias("added"),
        F.col("rows").alias("documents"), (F.col("version") == F.col("newest")).alias("served"),
    )


def release_editions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Release the questions year by year, as the exam editions come, and list the versions."""
    root = root or run_folder(spark, "editions")
    questions = read_table(spark, tables_dir, "questions")
    for row in questions.select("ano").distinct().orderBy("ano").collect():  # one a year
        release(questions.filter(F.col("ano") == row["ano"]), root, str(row["ano"]))
    return release_history(spark, root)
