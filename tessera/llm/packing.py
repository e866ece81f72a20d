"""Pack documents into training sequences by best fit, keeping copies and sources apart.

A bin is one sequence of ``capacity`` words. Documents go, longest first, into the bin with the
least room that still takes them; a bin is passed over if it already holds a copy of the document
or its full allowance of the document's source. Packing runs in parallel on random groups of
bounded size, and only ids and lengths are moved, never texts.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import ascii_lower, word_count
from tessera.session import materialise, run_folder
from tessera.sources.tables import read_table

CAPACITY = 2048
PER_SOURCE = 4
GROUP_ROWS = 8192
#: Sequences filled less than this are packed again without regard to sources.
FULL = 0.95


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int, per_source: int) -> tuple[list[int], list[int]]:
    """Bin and offset for each item, taken in the order given.

    ``sources`` and ``clusters`` are bit masks with one bit each (0: no restriction). Bins are kept
    sorted by the room they have left; the search starts at the tightest that is large enough and
    goes on to its successors until one is compatible. ``used[b][k]`` is the bitmap of sources with
    more than k items in bin b.
    """
    room: list[tuple[int, int]] = []
    used: list[list[int]] = []
    copies: list[int] = []
    bins, offsets = [], []
    for size, source, cluster in zip(sizes, sources, clusters):
        at = bisect_left(room, (size, -1))
        while at < len(room) and (copies[room[at][1]] & cluster or used[room[at][1]][-1] & source):
            at += 1
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b = capacity, len(used)
            used.append([0] * per_source)
            copies.append(0)
        bins.append(b)
        offsets.append(capacity - left)
        insort(room, (left - size, b))
        copies[b] |= cluster
        for k in range(per_source):
            if not used[b][k] & source:
                used[b][k] |= source
                break
    return bins, offsets


def pack_group(sizes: list[int], sources: list[int], clusters: list[int], capacity: int, per_source: int) -> tuple[list[int], list[int]]:
    """Best fit that keeps sources apart as long as sequences fill.

    Where few sources are left, their allowance would leave sequences mostly empty. Items of such
    sequences are packed once more, with only copies kept apart.
    """
    bins, offsets = best_fit(sizes, sources, clusters, capacity, per_source)
    load = [0] * (max(bins, default=-1) + 1)
    for b, size in zip(bins, sizes):
        load[b] += size
    loose = [k for k, b in enumerate(bins) if load[b] < FULL * capacity]
    again = best_fit([sizes[k] for k in loose], [0] * len(loose), [clusters[k] for k in loose], capacity, per_source)
    for k, b, offset in zip(loose, *again):
        bins[k], offsets[k] = len(load) + b, offset
    return bins, offsets


def masks(keys: pd.Series) -> list[int]:
    """One bit for each key that occurs more than once; unique and missing keys restrict nothing."""
    counts = keys.value_counts()
    bits = {key: 1 << k for k, key in enumerate(counts.index[counts > 1])}
    return [bits.get(key, 0) for key in keys]


def pack(docs: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Where each document goes: doc_id, piece, start, length, bin and offset, in words.

    Needs doc_id, text and source. A document longer than ``capacity`` is cut into pieces that fill
    bins of their own, and a rest; ``start`` is a piece's first word. Texts equal but for ASCII case
    are copies and never share a bin, nor do more than ``per_source`` pieces of one source (null is
    one) while there are enough others to fill it. Documents without words go into no sequence:
    their bin and offset are null. Repeated rows are packed one by one.
    """
    spark = docs.sparkSession
    size = word_count(F.col("text"))
    sized = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.xxhash64(F.col("source").cast("string")), F.lit(0)).alias("source"),
        F.when(size > 0, F.xxhash64(ascii_lower(F.col("text")))).alias("cluster"),
        size.alias("size"),
    )
    sized = materialise(sized, run_folder(spark, "packing"))
    last = F.greatest(F.ceil(F.col("size") / capacity) - 1, F.lit(0)).cast("int")
    pieces = sized.withColumn("piece", F.explode(F.sequence(F.lit(0), last))).withColumn("start", F.col("piece") * F.lit(capacity).cast("long"))
    pieces = pieces.withColumn("length", F.least(F.col("size") - F.col("start"), F.lit(capacity)))
    groups = max(1, -(-pieces.count() // group_rows))
    # copies of one document have equal ids here, so a random number deals them out, not a hash
    dealt = pieces.drop("size").withColumn("part", F.floor(F.rand(11) * groups).cast("long"))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        filled = part[part["length"] > 0]
        bins, offsets = pack_group(filled["length"].tolist(), masks(filled["source"]), masks(filled["cluster"]), capacity, per_source)
        part["bin"] = filled["part"] * (1 << 24) + pd.Series(bins, index=filled.index, dtype="int64")
        part["offset"] = pd.Series(offsets, index=filled.index, dtype="int64")
        return part[["doc_id", "piece", "start", "length", "bin", "offset"]].astype({"doc_id": "Int64", "bin": "Int64", "offset": "Int64"})

    return dealt.groupBy("part").applyInPandas(run, "doc_id long, piece int, start long, length long, bin long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document, or of its pieces, in sequences of equal length."""
    return pack(read_table(spark, tables_dir, "documents"))
