"""Keep chosen documents of a table whose ids may be null or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(digest: Column, doc_id: Column) -> Column:
    """Identifies a row by its text and id: rows can share either. A null id leaves the digest alone."""
    return F.concat_ws(":", digest.cast("string"), doc_id.cast("string"))


def free_name(columns: list[str], name: str) -> str:
    """``name``, with underscores put before it until no column is called that."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def keep_rows(docs: DataFrame, digest: Column, stays: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is in ``stays`` (column ``__row``), one for each key, columns unchanged."""
    key = free_name(docs.columns, "__row")
    tagged = docs.withColumn(key, row_key(digest, F.col("doc_id")))
    return tagged.join(stays.withColumnRenamed("__row", key), key, "left_semi").dropDuplicates([key]).drop(key)
