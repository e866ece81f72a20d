"""Corpus operators against brute-force versions on small made-up rows."""

import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, mixing, packing, passages, quality, rules, secret_scan, sharding, simhash
from tessera.llm.components import components
from tests.llm.conftest import prose


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_dedup_keeps_the_largest_id_of_each_text(odd_docs):
    groups = {}
    for r in odd_docs.collect():
        groups.setdefault(lower(r.text), []).append(r.doc_id)
    index = exact_dedup.build_index(odd_docs, capacity=2)
    assert index.select("bucket", "depth").distinct().count() > 1  # overfull buckets were split
    found = exact_dedup.find_copies(odd_docs, index).collect()
    want = Counter((d, max((x for x in ids if x is not None), default=None), len(ids)) for ids in groups.values() for d in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == want
    left = exact_dedup.drop_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert Counter(lower(r.text) for r in left.collect()) == Counter(groups.keys())


def test_buckets_split_until_they_fit_and_lose_nothing():
    cells = {k: 3 for k in range(64)} | {7: 500}
    found = exact_dedup.split_buckets(cells, 6, 10)
    assert set(found) == set(cells)
    load = Counter()
    for cell, bucket in found.items():
        load[bucket] += cells[cell]
    assert [b for b, n in load.items() if n > 10] == [found[7]] and found[7][0] == 6


def test_mix_meets_its_targets_and_repeats_rows(spark, odd_docs):
    sizes = spark.createDataFrame([("a", 100), ("b", 10_000), ("c", 100), (None, 100)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got["a"] == got["c"] == got[None] == 300 and got["b"] == pytest.approx(10_300 - 900)
    planned = mixing.plan_mix(odd_docs)
    assert planned.count() == odd_docs.count()
    assert all(r.mix.copies <= 3 and r.mix.size == len(split(r.text)) for r in planned.collect())
    mixed = mixing.mix_sources(odd_docs)
    assert mixed.count() == sum(r.mix.copies for r in planned.collect())
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("w w w").alias("text"), (F.col("id") % 3).cast("string").alias("source"))
    totals = mixing.plan_mix(many).groupBy("source").agg(F.sum(F.col("mix.copies") * 3).alias("taken"), F.max("mix.target").alias("target"))
    assert all(abs(r.taken / r.target - 1) < 0.1 for r in totals.collect())


def test_shards_are_even_gapless_and_reproducible(odd_docs, spark):
    placed = sharding.assign_shards(odd_docs, ["doc_id", "text"], shards=4)
    spots = Counter((r.shard, r.slot) for r in placed.collect())
    n = odd_docs.count()
    assert spots == Counter((k % 4, k // 4) for k in range(n))
    for rows in (1, 2, 3, 100, 1000, 1025):
        order = spark.range(rows).select(sharding.permuted(F.col("id"), rows, 5).alias("p"))
        assert sorted(r.p for r in order.collect()) == list(range(rows))


def repeated(words, size=8):
    windows = Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return len({i + k for i in range(len(words) - size + 1) if windows[tuple(words[i : i + size])] > 1 for k in range(size)})


def test_rule_measures_match_plain_counts(spark, odd_docs):
    phrase = "a b c d e f g h i j"
    texts = [phrase + " x " + phrase, phrase * 3, "w " * 30, "k\nk\n\n \nk #$|", "€ ü\n€ ü"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts, 100)], "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rules.judge(docs).collect())
    want = Counter()
    for r in docs.collect():
        words, lines = split(r.text), [x for x in (r.text or "").split("\n") if split(x)]
        want[(r.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)), repeated(words))] += 1
    assert got == want


def test_near_copies_match_all_pairs(spark, odd_docs):
    base = prose(9, 300).split()
    near = [(k, " ".join(base[:k] + ["new"] + base[k:])) for k in range(100, 140)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(near, "doc_id long, text string"))
    rows = simhash.near_copies(docs).collect()
    marks = np.array([r.fingerprint for r in rows]).view(np.uint64)
    close = np.bitwise_count(marks[:, None] ^ marks[None, :]) <= simhash.RADIUS
    reach = np.linalg.matrix_power(close.astype(float), 1) > 0
    while not np.array_equal(wider := (reach.astype(float) @ close) > 0, reach):
        reach = wider
    ids = [min((rows[j].doc_id for j in np.flatnonzero(line) if rows[j].doc_id is not None), default=None) for line in reach]
    assert ids == [r.component_id for r in rows]
    assert len({r.component_id for r in rows if r.doc_id in range(100, 140)}) < 40
    left = simhash.drop_near_copies(docs)
    assert left.count() == len({tuple(line) for line in reach})


def test_fingerprint_is_a_majority_of_shingle_hashes():
    words = "One two three four five six".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(3)]
    want = sum(1 << j for j in range(64) if sum(h >> j & 1 for h in hashes) * 2 > 3)
    assert simhash.fingerprint(b"One two\tthree four five\nsix") == want
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)] + [(200, 200)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.root, set()).add(r.node)
    assert sorted(map(len, groups.values())) == [21, 40]


def test_packing_fits_and_keeps_copies_and_sources_apart(odd_docs):
    placed = packing.pack(odd_docs, capacity=128, per_source=2).collect()
    words = Counter()
    for r in placed:
        words[r.doc_id] += r.length
        assert r.offset + r.length <= 128 if r.length else r.bin is None
    want = Counter()
    for r in odd_docs.collect():
        want[r.doc_id] += len(split(r.text))
    assert words == want
    bins, offsets = packing.best_fit([6, 5, 4, 4], [0, 0, 0, 0], [1, 0, 1, 0], 10, 2)
    assert bins == [0, 1, 1, 0] and offsets == [0, 0, 5, 6]  # the third is a copy of the first and goes on to the next bin
    assert packing.best_fit([1] * 5, [1] * 5, [0] * 5, 10, 2)[0] == [0, 0, 1, 1, 2]


def test_packing_fills_sequences_of_one_source(spark):
    rows = [(k, f"{prose(k % 50, 100)} {k}", "only") for k in range(2000)] + [(5000 + k, " ", "only") for k in range(500)]
    placed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    used = [r for r in placed if r.length]
    spots = sorted((r.bin, r.offset, r.offset + r.length) for r in used)
    assert all(a[0] != b[0] or a[2] <= b[1] for a, b in zip(spots, spots[1:]))
    assert len(used) == 2000 and len(placed) == 2500 and len({r.bin for r in used}) <= 1.1 * 2000 * 101 / packing.CAPACITY


def test_own_columns_survive(spark, odd_docs):
    docs = odd_docs.withColumns({"__row": F.lit("own"), "_mix": F.lit("own")})
    for left in (exact_dedup.drop_copies(docs), simhash.drop_near_copies(docs), mixing.mix_sources(docs)):
        assert left.columns == docs.columns and {(r["__row"], r.mix, r["_mix"]) for r in left.collect()} == {("own", "own", "own")}


def test_spans_of_very_many_secrets(spark):
    text = "x " + "token=abcdef1 " * 30_000  # made-up credentials
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = secret_scan.scan(docs).first().spans
    assert [(s.start, s.end) for s in spans] == [(2 + 14 * k, 15 + 14 * k) for k in range(30_000)]


def test_secret_spans_match_a_plain_search(spark, odd_docs):
    # made-up strings in the shape of credentials
    texts = ["é password = 'abc123xyz' token=token:abcdefg", "AKIA" + "B7" * 9 + " AKIAX", "x " + "0af" * 9 + "g API-key api_key: longvalue1", "\x01secret:abcdef\x01"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts, 50)], "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    want = Counter()
    for r in docs.collect():
        t = r.text or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(t) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24]
        want[(r.doc_id, tuple(sorted(spans)))] += 1
    got = Counter((r.doc_id, tuple((s.start, s.order, s.end) for s in r.spans if s.order < 3)) for r in secret_scan.scan(docs).collect())
    assert got == want


def test_trigram_queries_never_miss_a_match():
    query = secret_scan.trigram_query("(?i)(passwd|api_?key)[:=]x+")
    assert {frozenset({"pas", "ass", "ssw", "swd"}), frozenset({"api", "key"})} == set(query)
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == [frozenset()]


def test_passages_inside_other_texts_are_found(spark, odd_docs):
    shared = prose(50, 80)
    rows = [(k, f"{prose(60 + k, 45)} {shared} {prose(80 + k, 45)}") for k in range(3)] + [(k, prose(100 + k, 200)) for k in range(3, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages.repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == {0, 1, 2} and {r.doc_id for r in found if r.removed} == {1, 2}
    assert all(45 <= r.start < r.end <= 125 for r in found)
    assert {r.doc_id for r in passages.repeated_passages(odd_docs).collect()} >= {1, 2, 3}


def test_documents_without_ids_are_told_apart(spark):
    shared = prose(50, 80)
    texts = [f"{prose(60 + k, 45)} {shared}" for k in (0, 1, 1)]
    found = passages.repeated_passages(spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")).collect()
    assert [r.removed for r in sorted(found, key=lambda r: r.removed)] in ([False, True], [False, True, True])


def test_copies_that_quote_an_earlier_text_keep_their_own_words_once(spark):
    quote, body = prose(50, 80), f"{prose(60, 120)} {prose(50, 80)} {prose(61, 120)}"
    docs = spark.createDataFrame([(1, f"{prose(62, 60)} {quote} {prose(63, 60)}"), (2, body), (3, body)], "doc_id long, text string")
    gone = {k: set() for k in (1, 2, 3)}
    for r in passages.repeated_passages(docs).collect():
        assert r.start < r.end and r.removed == (r.first_doc_id < r.doc_id)
        gone[r.doc_id] |= set(range(r.start, r.end)) if r.removed else set()
    assert not gone[1] and gone[3] >= set(range(6, 314))  # a few words at the ends are too short for a paragraph
    assert set(range(140, 180)) <= gone[2] <= set(range(120, 200))  # the quotation goes, the text around it stays


def test_all_similar_paragraphs_of_a_bucket_are_linked(spark):
    rows = [(k, f"{prose(k // 3, 60)} {'xyz'[k % 3]} {prose(k // 3 + 500, 9)}") for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {r.paragraph: set(r.shingles) for r in passages.shingle_sets(docs).collect()}
    near = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= passages.SIMILARITY * len(sets[a] | sets[b])]
    assert len(near) > 20

    def classes(links):
        root = {k: k for k in sets}
        for a, b in links:
            old, new = root[a], root[b]
            root = {k: new if r == old else r for k, r in root.items()}
        return {frozenset(k for k in sets if root[k] == r) for r in set(root.values())}

    together = passages.paragraphs(docs).withColumn("bands", F.array(F.lit(7).cast("long")))  # one bucket holds everything
    for tile_rows in (100, 100_000):
        assert classes(passages.similar(docs, together, tile_rows).collect()) == classes(near)


def test_passages_are_found_across_line_breaks_and_in_monotonous_texts(spark):
    verse = prose(50, 60).split()
    by_five = "\n".join(" ".join(verse[k : k + 5]) for k in range(0, 60, 5))
    rows = [
        (1, f"{prose(60, 30)}\n{by_five}"), (2, f"{' '.join(verse)} {prose(61, 30)}"),
        (3, f"{prose(62, 31)} {'tora ' * 55}{prose(63, 31)}"), (4, "Tora\t" * 300), (5, f"{prose(64, 20)} {'so la ti ' * 20}"), (6, "so la ti " * 17),
        (7, prose(65, 200)),
    ]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == {1, 2, 3, 4, 5, 6}


def test_word_hashes_tell_words_apart():
    hashes, seen = passages.WordHashes(), {}
    for text in ("", " \n", "a", " B\n\na ab BA ", f"É é\u00a0x {prose(1, 5000)}", "ab" * 3000 + " x"):
        words = text.encode().translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")).split()
        found = hashes(text.encode()).tolist()
        assert len(found) == len(words) and all(seen.setdefault(w, h) == h for w, h in zip(words, found))
    assert len(set(seen.values())) == len(seen)


def test_classifier_separates_unseen_rows_and_survives_one_kind_of_label(spark, odd_docs):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(4000, len(quality.FEATURES)))
    good = ((rows[:, 0] * rows[:, 1] > 0) ^ (rng.random(4000) < 0.02)).astype(float)  # an interaction, no main effect
    model = quality.fit(rows[:3000], good[:3000])
    assert ((model.scores(rows[3000:]) >= 0.5) == good[3000:]).mean() > 0.85
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.keep_good(odd_docs, none).count() == odd_docs.count()


def test_empty_tables_give_empty_results(no_docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        exact_dedup.drop_copies(no_docs), mixing.mix_sources(no_docs), sharding.assign_shards(no_docs, ["doc_id"]), rules.judge(no_docs),
        simhash.drop_near_copies(no_docs), packing.pack(no_docs), secret_scan.scan(no_docs), passages.repeated_passages(no_docs), quality.keep_good(no_docs, labels),
    ):
        assert result.count() == 0
