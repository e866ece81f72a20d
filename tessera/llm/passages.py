"""Find passages that repeat across documents, also where they stand inside other paragraphs.

Texts are cut into short paragraphs at places that the words themselves decide, so a passage copied
into another text is cut alike there, however its lines are broken. Paragraphs whose MinHash bands collide are all compared
by the exact Jaccard similarity of their five-word shingles; what is alike forms clusters. Adjoining
repeated paragraphs make up a passage, and passages too short to matter are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.simhash import joined_roots
from tessera.session import materialise, run_folder
from tessera.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 4, 2  # paragraphs at the least similarity collide with 98 % certainty, at 0.9 with 99.9 %
REACH = 6  # a cut is the lowest of the word pairs up to this far on both sides
LEAST_PARAGRAPH, LEAST_PASSAGE = 7, 12
TILE_ROWS = 4096
PAIRS_AT_ONCE = 1 << 16
ODD = np.array([xxhash.xxh64_intdigest(str(k)) | 1 for k in range(SHINGLE_WORDS + BANDS * BAND_ROWS)], dtype=np.uint64)
IN_WORD = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
BYTE_VALUES = np.array([xxhash.xxh64_intdigest(bytes([b]).lower()) if IN_WORD[b] else 0 for b in range(256)], dtype=np.uint64)
BASE = xxhash.xxh64_intdigest("base") | 5
INVERSE = pow(BASE, -1, 2**64)


def stir(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


class WordHashes:
    """Hashes all words of a text at once: polynomials over its bytes, as differences of one running sum."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, text: bytes) -> np.ndarray:
        """The hash of each word in order; A-Z count as lower case."""
        data = np.frombuffer(text + b"\n", dtype=np.uint8)
        if len(data) >= len(self.up):
            self.up, self.down = (np.full(2 * len(data), base, dtype=np.uint64) for base in (BASE, INVERSE))
            for powers in (self.up, self.down):
                powers[0] = 1
                np.multiply.accumulate(powers, out=powers)
        edges = np.flatnonzero(np.diff(IN_WORD[data], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = BYTE_VALUES[data]
        sums *= self.up[: len(data)]
        np.cumsum(sums, out=sums)  # the byte after a word adds nothing, so sums[end] is the sum up to the word's end
        before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
        return stir((sums[ends] - before) * self.down[starts])


def spread(cuts: np.ndarray) -> np.ndarray:
    """Thin out the cuts that only ties put close together, as where a text says the same few words over and over."""
    apart = np.diff(cuts, prepend=-REACH - 1) > REACH
    steps = (cuts - np.maximum.accumulate(np.where(apart, cuts, 0))) // (2 * REACH + 1)
    return cuts[apart | (np.diff(steps, prepend=0) > 0)]


def cut(text: bytes | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """First word and end of each paragraph of a text, and the hashes of all its shingles; None if it has none."""
    words = hashes(text or b"")
    n = len(words)
    if n < LEAST_PARAGRAPH:
        return None
    pairs = np.full(n + 2 * REACH, np.iinfo(np.uint64).max, dtype=np.uint64)
    pairs[REACH : REACH + n - 1] = stir(words[:-1] * ODD[0] + words[1:])
    lowest, width = pairs, 1  # minima over windows that double until they reach 2 * REACH + 1
    while width < 2 * REACH + 1:
        step = min(width, 2 * REACH + 1 - width)
        lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
    cuts = spread(np.flatnonzero(lowest[:-1] == pairs[REACH : REACH + n - 1]))
    borders = np.concatenate([[0], cuts[cuts > 0], [n]])
    starts, ends = borders[:-1], borders[1:]
    long = ends - starts >= LEAST_PARAGRAPH
    size = n - SHINGLE_WORDS + 1
    shingles = stir(sum(words[k : k + size] * ODD[k] for k in range(SHINGLE_WORDS)))
    return (starts[long], ends[long], shingles) if long.any() else None


def per_paragraph(reduce: np.ufunc, shingle_values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Reduce the values of each paragraph's shingles to one."""
    # every second slice runs from a paragraph's first shingle to its last
    spans = np.stack([starts, ends - SHINGLE_WORDS + 1], axis=1).ravel()
    return reduce.reduceat(np.append(shingle_values, np.uint64(0)), spans)[::2]


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, start and words of every paragraph, its id (equal for equal shingles) and its band keys.

    ``unnamed`` is a hash that tells documents without an id apart, and null for all others.
    """
    names = ["doc_id", "unnamed", "start", "words", "paragraph", "bands"]

    def describe(found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[np.ndarray]:
        starts, ends, shingles = found
        lows = [per_paragraph(np.minimum, stir(shingles * odd), starts, ends) for odd in ODD[SHINGLE_WORDS:]]
        bands = [stir(sum(low * ODD[k] for k, low in enumerate(lows[b * BAND_ROWS : (b + 1) * BAND_ROWS])) + np.uint64(b)) for b in range(BANDS)]
        return [starts, ends - starts, per_paragraph(np.add, stir(shingles), starts, ends), np.stack(bands, axis=1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows, parts = [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary())):
                if found := cut(text.as_py(), hashes):
                    parts.append(describe(found))
                    rows += [row] * len(parts[-1][0])
            if parts:
                start, words, own, bands = (np.concatenate(c) for c in zip(*parts))
                keys = pa.ListArray.from_arrays(np.arange(0, BANDS * len(rows) + 1, BANDS, dtype=np.int32), pa.array(bands.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), batch.column("unnamed").take(pa.array(rows)), pa.array(start, pa.int32()), pa.array(words, pa.int32()), pa.array(own.view(np.int64)), keys], names=names
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("unnamed"), "text")
    return rows.mapInArrow(run, "doc_id long, unnamed long, start int, words int, paragraph long, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """The shingle hashes of every paragraph: (paragraph, shingles)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            owns, sizes, values = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                if found := cut(text.as_py(), hashes):
                    starts, ends, shingles = found
                    count = ends - starts - SHINGLE_WORDS + 1
                    owns.append(per_paragraph(np.add, stir(shingles), starts, ends))
                    sizes.append(count)
                    values.append(shingles[np.repeat(starts - np.cumsum(count) + count, count) + np.arange(count.sum())])
            if owns:
                bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
                sets = pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(values).view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(owns).view(np.int64)), sets], names=["paragraph", "shingles"])

    return docs.select("text").mapInArrow(run, "paragraph long, shingles array<long>")


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count says, in one array."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def alike(buckets: np.ndarray, sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """For each paragraph the lowest row that links of at least ``SIMILARITY`` within its bucket connect it with.

    ``sizes`` says how many of the ``shingles`` belong to each row; a row's shingles all differ. Two
    sets this similar share one of their few rarest shingles, whatever the order among equally rare
    ones, so only rows that do are compared; a phrase that a whole bucket has in common costs nothing.
    """
    n = len(shingles)
    rows, starts = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
    _, number, uses = np.unique(stir(shingles + stir(buckets)[rows]), return_inverse=True, return_counts=True)
    number = number[np.lexsort((number, uses[number], rows))]
    held = np.sort(rows * n + number)
    rare = np.arange(n) - starts[rows] <= (sizes - np.ceil(SIMILARITY * sizes - 1e-9))[rows]
    order = np.argsort(number[rare], kind="stable")
    member, shared = rows[rare][order], number[rare][order]
    later = np.searchsorted(shared, shared, "right") - np.arange(len(shared)) - 1
    load = np.cumsum(later)
    root, at = np.arange(len(sizes)), 0
    while at < len(member):
        to = max(at + 1, int(np.searchsorted(load, (load[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        a, b = np.repeat(member[at:to], later[at:to]), member[ranges(np.arange(at, to) + 1, later[at:to])]
        apart = root[a] != root[b]
        a, b, at = a[apart], b[apart], to
        if not len(a):
            continue
        wanted = np.repeat(b, sizes[a]) * n + number[ranges(starts[a], sizes[a])]
        found = held[np.minimum(np.searchsorted(held, wanted), n - 1)] == wanted
        common = np.add.reduceat(found, np.cumsum(sizes[a]) - sizes[a], dtype=np.int64)
        near = common >= SIMILARITY * (sizes[a] + sizes[b] - common)
        root = joined_roots(len(root), iter([(root[a[near]], root[b[near]])]))[root]
    return root


def bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn rows (bucket, paragraph, shingles), sorted by bucket, into links that span what is alike."""

    def link(rows: pa.Table) -> pa.RecordBatch:
        sets = pa.concat_arrays(rows["shingles"].chunks)
        sizes, shingles = sets.value_lengths().to_numpy().astype(np.int64), sets.flatten().to_numpy().view(np.uint64)
        root = alike(rows["bucket"].to_numpy().view(np.uint64), sizes, shingles)
        led, own = np.flatnonzero(root != np.arange(len(root))), rows["paragraph"].to_numpy()
        return pa.RecordBatch.from_arrays([pa.array(own[led]), pa.array(own[root[led]])], names=["a", "b"])

    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest else rows
        if not len(rows):
            continue
        buckets = rows["bucket"].to_numpy()
        whole = int(np.searchsorted(buckets, buckets[-1]))  # the last bucket may go on in the next batch
        if whole:
            yield link(rows.slice(0, whole))
        rest = rows.slice(whole)
    if rest:
        yield link(rest)


def similar(docs: DataFrame, found: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect all paragraphs of a bucket whose Jaccard similarity reaches ``SIMILARITY``.

    Only a spanning set is returned, never all pairs. A bucket of more than ``tile_rows`` paragraphs is
    dealt out as tiles: every two of them still meet, in tasks of bounded size.
    """
    spark = docs.sparkSession
    # one row a paragraph, however many documents hold it: a common one would otherwise make its bands hot keys
    once = found.groupBy("paragraph").agg(F.first("bands").alias("bands"))
    banded = materialise(once, run_folder(spark, "distinct_paragraphs")).select("paragraph", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("paragraph").alias("low"), F.max("paragraph").alias("high")).where("low < high")
    shared = materialise(shared.select("band"), run_folder(spark, "paragraph_bands"))
    members = materialise(banded.join(shared, "band"), run_folder(spark, "paragraph_buckets"))
    asked = members.select("paragraph").distinct()
    sets = shingle_sets(docs).join(asked, "paragraph", "left_semi").groupBy("paragraph").agg(F.first("shingles").alias("shingles"))
    sets = materialise(sets.select("paragraph", F.array_distinct("shingles").alias("shingles")), run_folder(spark, "paragraph_sets"))
    large = members.groupBy("band").count().where(F.col("count") > tile_rows)
    large = materialise(large.select("band", F.ceil(F.col("count") / tile_rows).cast("int").alias("parts")), run_folder(spark, "paragraph_large"))
    part = F.pmod(F.xxhash64("paragraph"), F.col("parts")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.xxhash64("band", F.least(part, other), F.greatest(part, other)))
    tiled = members.join(large, "band", "left").select(
        "paragraph", F.explode(F.when(F.col("parts").isNull(), F.array("band")).otherwise(tiles)).alias("bucket")
    )
    dealt = tiled.join(sets, "paragraph").repartition("bucket").sortWithinPartitions("bucket")
    return dealt.select("bucket", "paragraph", "shingles").mapInArrow(bucket_links, "a long, b long")


def repeated_passages(docs: DataFrame, least_words: int = LEAST_PASSAGE) -> DataFrame:
    """Passages of at least ``least_words`` words that occur more than once.

    Returns doc_id, start and end (word numbers), first_doc_id (the smallest id with a part of the
    passage) and removed: whether the passage goes, because an earlier copy stays. A passage of which
    only some paragraphs have an earlier copy is given in parts, which can be shorter than
    ``least_words``: the first copy of every paragraph stays. Documents without repeated passages
    don't appear. Needs doc_id and text. Repeated rows of one document count once; so do equal texts
    without an id, while different ones are documents of their own.
    """
    spark = docs.sparkSession
    found = materialise(paragraphs(docs), run_folder(spark, "paragraphs"))
    roots = components(similar(docs, found)).select(F.col("node").alias("paragraph"), "root")
    placed = found.select("doc_id", "unnamed", "start", "words", "paragraph").join(roots, "paragraph", "left")
    placed = placed.select("doc_id", "unnamed", "start", "words", F.coalesce("root", "paragraph").alias("cluster"))
    place = F.struct("doc_id", "unnamed", "start")
    repeats = placed.groupBy("cluster").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    repeats = materialise(repeats.select("cluster", "first"), run_folder(spark, "paragraph_clusters"))
    copies = placed.join(repeats, "cluster").withColumn("end", F.col("start") + F.col("words"))
    copies = copies.withColumn("removed", ~F.struct("doc_id", "unnamed", "start").eqNullSafe(F.col("first")))
    # a passage goes on as long as the next repeated paragraph starts where the last one ended; what stays and what goes are parts of it
    order = Window.partitionBy("doc_id", "unnamed").orderBy("start", "end", "removed")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce(F.col("start") > F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    turns = opens | (F.col("removed") != F.lag("removed").over(order))
    runs = copies.withColumns({"opens": opens.cast("int"), "turns": turns.cast("int")})
    runs = runs.withColumns({"run": F.sum("opens").over(so_far), "part": F.sum("turns").over(so_far)})
    parts = runs.groupBy("doc_id", "unnamed", "run", "part").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("first.doc_id").alias("first_doc_id"), F.first("removed").alias("removed")
    )
    run = Window.partitionBy("doc_id", "unnamed", "run")
    whole = parts.withColumn("length", F.max("end").over(run) - F.min("start").over(run))
    return whole.where(F.col("length") >= least_words).drop("unnamed", "run", "part", "length")


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of the ``documents`` table."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
