"""Tables in whole numbered versions, of which readers are served the newest.

A version is written to a folder of its own and becomes the served one when its record is added to
the version log. The record's file is created only if no other writer has created it, so of several
versions built on the same one exactly one gets in, and readers always see one complete table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = "version int, folder string, rows long, label string"


class VersionConflict(RuntimeError):
    """The version number is taken; its table is left alone."""


def version_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per version: its number, folder, row count and label."""
    log, fs = _path(spark, f"{root}/log")
    if not fs.exists(log):
        return spark.createDataFrame([], LOG_SCHEMA)
    # the record of a version that is being added may still be empty
    return spark.read.schema(LOG_SCHEMA).json(f"{root}/log").filter("rows IS NOT NULL")


def served(spark: SparkSession, root: str) -> tuple[int, str | None, int]:
    """Number, folder and row count of the newest version; 0, None and 0 before the first."""
    last = version_log(spark, root).orderBy("version", ascending=False).first()
    return (last["version"], last["folder"], last["rows"]) if last else (0, None, 0)


def add_version(table: DataFrame, root: str, version: int, expected_rows: int, label: str = "") -> str:
    """Write ``table`` as ``version`` and serve it from then on; returns its folder.

    Raises ``VersionConflict`` if that version exists by the time the table is complete, and
    ``ValueError`` if the table doesn't have the rows expected of it; the old version stays served then.
    """
    spark = table.sparkSession
    record, fs = _path(spark, f"{root}/log/v{version:06d}.json")
    if fs.exists(record):
        raise VersionConflict(f"version {version} exists")
    folder = f"{root}/tables/v{version:06d}-{uuid.uuid4().hex}"
    table.write.parquet(folder)
    rows = spark.read.parquet(folder).count()
    if rows != expected_rows:
        raise ValueError(f"version {version} has {rows} rows instead of {expected_rows}")
    try:
        out = fs.create(record, False)
    except Exception as refused:
        raise VersionConflict(f"version {version} was added by another writer") from refused
    out.write(bytearray(json.dumps({"version": version, "folder": folder, "rows": rows, "label": label}), "utf-8"))
    out.close()
    return folder


def _path(spark: SparkSession, name: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
