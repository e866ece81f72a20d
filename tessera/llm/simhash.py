"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

Fingerprints within ``radius`` bits agree on at least two of ``radius + 2`` blocks, so comparing
those that share two blocks finds every link. Within such a bucket the fingerprints are stored as
bit planes (plane j holds bit j of 64 fingerprints in one machine word). Comparing one
fingerprint with 64 others is then an exclusive-or a plane, added up in carry-save counters, and a
word is abandoned as soon as all its fingerprints are beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.rows import keep_rows, row_key
from tessera.llm.text import UPPER
from tessera.session import materialise, run_folder
from tessera.sources.tables import read_table

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
TILE_ROWS = 4096
PAIR_WORDS = 1 << 16
LOWER = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of UTF-8 text; bit j is set if it is set in over half of the shingle hashes."""
    words = (text or b"").translate(LOWER).split()  # splits at the six ASCII white-space characters
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    spans = zip(starts, ends[shingle_words - 1 :]) if len(words) > shingle_words else [(0, len(joined) + 1)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], HASH_SEED) for a, b in spans], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):  # eight bytes grow to 64 while unpacked
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_hash (tells apart rows that share an id) and fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            marks = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(marks)], names=names)

    names = ["doc_id", "text_hash", "fingerprint"]
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def near_pairs(ends: np.ndarray, marks: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j), i < j < ends[i], whose marks differ in at most ``radius`` bits.

    Rows of one bucket are neighbours and ``ends`` gives the end of each row's bucket.
    """
    n = len(marks)
    words = n // 64 + 1
    bits = np.zeros((words * 64, 64), dtype=np.uint8)
    bits[:n] = np.unpackbits(marks.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")
    everything = np.uint64(0xFFFFFFFFFFFFFFFF)
    rows = np.flatnonzero(ends > np.arange(n) + 1)
    first, last = (rows + 1) // 64, (ends[rows] - 1) // 64
    load = np.cumsum(last - first + 1)
    width = radius.bit_length()
    start = (1 << width) - 1 - radius  # counters start so that they overflow just beyond the radius
    at = 0
    while at < len(rows):
        to = max(at + 1, int(np.searchsorted(load, (load[at - 1] if at else 0) + PAIR_WORDS, "right")))
        counts = (last - first + 1)[at:to]
        row = np.repeat(rows[at:to], counts)
        word = np.repeat(first[at:to], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        # only rows after this one and in its bucket count
        low = np.clip(row + 1 - word * 64, 0, 63).astype(np.uint64)
        high = np.clip(ends[row] - word * 64, 1, 64).astype(np.uint64)
        alive = (everything << low) & (everything >> (np.uint64(64) - high))
        counters = [np.full(len(row), everything if start >> k & 1 else np.uint64(0)) for k in range(width)]
        mark = marks[row]
        for j in range(64):
            carry = planes[j][word] ^ (np.uint64(0) - (mark >> np.uint64(j) & np.uint64(1)))
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            alive &= ~carry
            if j % 8 == 7:
                left = np.flatnonzero(alive)
                if len(left) < 0.7 * len(alive):
                    row, word, mark, alive = row[left], word[left], mark[left], alive[left]
                    counters = [c[left] for c in counters]
        hit = np.flatnonzero(alive)
        which, bit = np.nonzero(np.unpackbits(alive[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        yield row[hit][which], word[hit][which] * 64 + bit
        at = to


def joined_roots(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` rows, the lowest row that the pairs connect it with."""
    root = np.arange(size)
    for a, b in pairs:
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low != high
            a, b = a[apart], b[apart]
            np.minimum.at(root, high[apart], low[apart])
            while not np.array_equal(up := root[root], root):
                root = up
    return root


def bucket_links(radius: int):
    """Task that turns rows (bucket, fingerprint), sorted by bucket, into a spanning set of links."""

    def link(buckets: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(buckets)) + 1
        sizes = np.diff(np.concatenate([[0], edges, [len(buckets)]]))
        shared = np.repeat(sizes > 1, sizes)
        marks, sizes = marks[shared], sizes[sizes > 1]
        ends = np.repeat(np.cumsum(sizes), sizes)
        root = joined_roots(len(marks), near_pairs(ends, marks.view(np.uint64), radius)) if len(marks) else np.arange(0)
        led = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(marks[led]), pa.array(marks[root[led]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, marks = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            buckets = np.concatenate([buckets, batch.column("bucket").to_numpy()])
            marks = np.concatenate([marks, batch.column("fingerprint").to_numpy()])
            if not len(buckets):
                continue
            whole = int(np.searchsorted(buckets, buckets[-1]))  # the last bucket may go on in the next batch
            if whole:
                yield link(buckets[:whole], marks[:whole])
                buckets, marks = buckets[whole:], marks[whole:]
        if len(buckets):
            yield link(buckets, marks)

    return run


def block_keys(mark: Column, radius: int) -> list[Column]:
    """A key for each pair of blocks; two fingerprints within the radius share at least one."""
    blocks = radius + 2
    bounds = [64 * k // blocks for k in range(blocks + 1)]
    parts = [F.shiftrightunsigned(mark, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(bounds, bounds[1:])]
    return [F.xxhash64(F.lit(i * blocks + j), parts[i], parts[j]) for i, j in combinations(range(blocks), 2)]


def fingerprint_links(marks: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    Within a bucket only a spanning set is returned, never all pairs. A bucket of more than
    ``TILE_ROWS`` fingerprints is dealt out as tiles: every pair still meets, in tasks of bounded size.
    """
    spark = marks.sparkSession
    keyed = marks.select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.array(*block_keys(F.col("fingerprint"), radius))).alias("key")
    )
    large = keyed.groupBy("key").count().where(F.col("count") > TILE_ROWS)
    large = materialise(large.select("key", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("parts")), run_folder(spark, "simhash_large"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.xxhash64("key", F.least(part, other), F.greatest(part, other)))
    tiled = keyed.join(large, "key", "left").select(
        "fingerprint", F.explode(F.when(F.col("parts").isNull(), F.array("key")).otherwise(tiles)).alias("bucket")
    )
    dealt = tiled.repartition("bucket").sortWithinPartitions("bucket").select("bucket", "fingerprint")
    return dealt.mapInArrow(bucket_links(radius), "a long, b long")


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Every row's doc_id, text_hash, fingerprint, root and component_id.

    ``component_id`` is the smallest doc_id reachable over links of at most ``radius`` bits (null only
    if no document there has an id) and ``root`` a fingerprint that stands for the component. Texts
    without words have fingerprint 0, which links like any other. Needs doc_id and text.
    """
    spark = docs.sparkSession
    marks = materialise(fingerprints(docs, shingle_words), run_folder(spark, "fingerprints"))
    roots = components(fingerprint_links(marks, radius))
    firsts = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    placed = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    placed = placed.withColumn("root", F.coalesce("root", "fingerprint"))
    ids = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = materialise(placed.join(ids, "root").select("fingerprint", "root", "component_id"), run_folder(spark, "near_classes"))
    return marks.join(classes, "fingerprint").select("doc_id", "text_hash", "fingerprint", "root", "component_id")


def drop_near_copies(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one row for each group of near copies, that of the smallest doc_id, columns unchanged."""
    ranked = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    stays = near_copies(docs, **settings).groupBy("root").agg(F.min(ranked).alias("first"))
    keys = stays.select(row_key(F.col("first.text_hash"), F.col("first.doc_id")).alias("__row"))
    return keep_rows(docs, F.xxhash64("text"), keys)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_copies(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
