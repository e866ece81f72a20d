"""Shuffle a corpus into shards by a seeded permutation of its row numbers.

Rows are numbered in a fixed order; a Feistel network permutes the numbers and cycle walking
keeps them below the row count. The permuted number gives both the shard (remainder) and the
slot in it (quotient), so any row's place can be computed without storing a shuffled copy, and
shards differ by one row at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.numbering import number_rows
from tessera.sources.tables import read_table

ROUNDS = 6  # even, so that halves of unequal width end where they began


def permuted(number: Column, rows: int, seed: int) -> Column:
    """The place of ``number`` (0 to rows - 1) in a seeded permutation of that range."""
    bits = max(2, (max(rows, 1) - 1).bit_length())
    right_bits = bits // 2
    left_bits = bits - right_bits

    def network(x: Column) -> Column:
        start = F.struct(F.shiftright(x, right_bits).alias("l"), x.bitwiseAND(F.lit((1 << right_bits) - 1)).alias("r"))

        def one_round(state: Column, k: Column) -> Column:
            # halves swap each round, and so do their widths
            mask = F.when(k % 2 == 0, F.lit((1 << left_bits) - 1)).otherwise(F.lit((1 << right_bits) - 1))
            mixed = F.xxhash64(F.lit(seed), k, state["r"]).bitwiseAND(mask)
            return F.struct(state["r"].alias("l"), state["l"].bitwiseXOR(mixed).alias("r"))

        rounds = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
        return F.aggregate(rounds, start, one_round, lambda s: F.shiftleft(s["l"], right_bits).bitwiseOR(s["r"]))

    def walk(x: Column, steps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), x, lambda y, _: F.when(y < rows, y).otherwise(network(y)))

    # The domain is less than twice the row count, so a walk halts with at least even odds a step.
    # Nearly all end within 8 steps; the long walk runs only for the few that are left.
    near = F.transform(F.array(walk(network(number.cast("long")), 8)), lambda y: F.when(y < rows, y).otherwise(walk(y, 4096)))
    return near[0]


def assign_shards(docs: DataFrame, order: list[str], shards: int = 40, seed: int = 2024) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    ``order`` names columns that fix the rows' numbers; rows equal in all of them are
    interchangeable. Nulls sort first. Input columns called shard or slot are replaced. An empty
    table stays empty.
    """
    numbered, rows = number_rows(docs.drop("shard", "slot"), order, "__number")
    place = permuted(F.col("__number"), rows, seed)
    return (
        numbered.withColumn("__number", place)
        .withColumn("shard", (F.col("__number") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("__number") / shards).cast("long"))
        .drop("__number")
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard under its own ``shard=`` folder, rows in slot order within each file."""
    (
        sharded.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.mode("errorifexists")
        .partitionBy("shard")
        .parquet(folder)
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; sizes and checksums stand in for the texts, which don't move."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(docs, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
