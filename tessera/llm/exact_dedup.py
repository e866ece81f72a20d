"""Exact deduplication by grouping, with an extendible-hash index of the texts on shared storage.

One index entry stands for one distinct text (ASCII case ignored). Texts are grouped by their
64-bit hash and their bytes, so texts whose hashes collide are told apart and stay as a chain of
entries under one hash; copies combine before the shuffle, however many there are. A directory
over the leading hash bits doubles until no bucket holds too many entries; each owner task then
writes a range of buckets in hash order. Documents find their entry by hash and digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.rows import keep_rows, row_key
from tessera.llm.text import ascii_lower
from tessera.session import materialise, run_folder
from tessera.sources.tables import read_table

BUCKET_ENTRIES = 100_000
DIRECTORY_BITS = 16


def split_buckets(cells: dict[int, int], bits: int, capacity: int) -> dict[int, tuple[int, int]]:
    """Directory from hash prefix to bucket (local depth, leading bits).

    ``cells`` counts entries by their first ``bits`` hash bits. Starting from one bucket, the
    directory doubles and overfull buckets split, until all fit or a bucket is one cell. A bucket
    that can't split further just stays larger; nothing is left out.
    """
    found: dict[int, tuple[int, int]] = {}
    level, depth = {0: list(cells.items())}, 0
    while level:
        deeper: dict[int, list[tuple[int, int]]] = {}
        for prefix, members in level.items():
            if sum(n for _, n in members) <= capacity or depth == bits:
                found.update((cell, (depth, prefix)) for cell, _ in members)
                continue
            for cell, n in members:
                deeper.setdefault(cell >> (bits - depth - 1), []).append((cell, n))
        level, depth = deeper, depth + 1
    return found


def build_index(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Index of the distinct texts of ``docs`` (doc_id, text), written to shared storage.

    Columns: depth and bucket (directory slot), hash, sha256, keep_id (largest doc_id of the
    text's documents; null only if all are null) and group_size. Null texts count as empty.
    """
    spark = docs.sparkSession
    normal = docs.select("doc_id", ascii_lower(F.col("text")).alias("normal"))
    texts = (
        normal.groupBy(F.xxhash64("normal").alias("hash"), "normal")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("normal", 256).alias("sha256"), "keep_id", "group_size")
    )
    entries = materialise(texts, run_folder(spark, "text_entries"))
    cell = F.shiftrightunsigned("hash", 64 - DIRECTORY_BITS).cast("int")
    counts = {r[0]: r[1] for r in entries.groupBy(cell).count().collect()}  # 2^16 rows at most
    slots = [(c, depth, bucket) for c, (depth, bucket) in split_buckets(counts, DIRECTORY_BITS, capacity).items()]
    directory = F.broadcast(spark.createDataFrame(slots, "cell int, depth int, bucket int"))
    index = entries.withColumn("cell", cell).join(directory, "cell").drop("cell")
    owned = index.repartitionByRange("depth", "bucket", "hash").sortWithinPartitions("depth", "bucket", "hash")
    return materialise(owned, run_folder(spark, "text_index"))


def find_copies(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Look every document up: doc_id, sha256, keep_id, group_size and kept (it is the one that stays).

    ``docs`` may be any documents whose texts the index holds. Repeated rows of the document
    that stays are all marked as kept.
    """
    normal = ascii_lower(F.col("text"))
    keys = docs.select("doc_id", F.xxhash64(normal).alias("hash"), F.sha2(normal, 256).alias("sha256"))
    found = keys.join(index.select("hash", "sha256", "keep_id", "group_size"), ["hash", "sha256"])
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, that of the largest doc_id, and unchanged columns.

    Needs doc_id and text. If that document's row is repeated, one of the repeats stays.
    """
    stays = build_index(docs).select(row_key(F.col("sha256"), F.col("keep_id")).alias("__row"))
    return keep_rows(docs, F.sha2(ascii_lower(F.col("text")), 256), stays)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_copies(docs, build_index(docs)).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("sha256").alias("text_sha256")
    )
