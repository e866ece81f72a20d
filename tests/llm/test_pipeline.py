"""The corpus pipeline, stage by stage: each works on what the one before kept, and its decisions take effect."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import mixing, quality, simhash
from tessera.llm.text import ascii_lower, word_count


def test_stages_take_effect_in_turn(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        rows = stage(spark, docs, sf001).persist()
        assert rows.columns == docs.columns and 0 < rows.count()
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        assert {r.doc_id for r in rows.select("doc_id").collect()} <= before
        kept[name], docs = rows, rows
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    bad = labels.filter("quality = 0").join(kept["quality classifier"], "doc_id", "left_semi").count()
    assert bad <= 0.1 * labels.filter("quality = 0").count()
    texts = kept["exact dedup"].select(ascii_lower(F.col("text")).alias("t"))
    assert texts.count() == texts.distinct().count() == kept["quality classifier"].select(ascii_lower(F.col("text"))).distinct().count()
    near = simhash.near_copies(kept["near dedup"])
    assert near.count() == near.select("root").distinct().count()
    packed = corpus_pipeline.pack_sequences(spark, docs, sf001)
    assert packed.agg(F.sum("length")).first()[0] == docs.agg(F.sum(word_count(F.col("text")))).first()[0]


def test_held_out_labels_are_never_learnt(spark, odd_docs):
    ids = spark.range(400).select(F.col("id").alias("doc_id"), F.array(*[F.lit(0.0)] * len(quality.FEATURES)).alias("features"))
    # held-out documents are all bad, the others all good: a model that saw one of them would tell
    labels = ids.select("doc_id", F.when(quality.held_out(F.col("doc_id")), 0).otherwise(1).alias("quality"))
    assert labels.filter("quality = 0").count() > 50
    assert quality.learn(ids, labels).start == 30.0


def plain_targets(sizes):
    """Shares by weight 1, 2, 3, 1 ... of all words; what exceeds three times a source goes to the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1.0, 2.0, 3.0)[k % 3] for k, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        level = rest / sum(weight[s] for s in order if s not in full)
        more = {s for s in order if s not in full and weight[s] * level > 3 * sizes[s]}
        if not more:
            return {s: 3 * sizes[s] if s in full else weight[s] * level for s in order}
        full |= more


def test_mixing_targets_equal_a_plain_statement(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = mixing.plan_mix(docs).select("source", "mix.*").collect()
    sizes = Counter()
    for r in rows:
        sizes[r.source] += r.size
    want = plain_targets(sizes)
    assert all(abs(r.target - want[r.source]) < 1e-6 * want[r.source] and r.source_size == sizes[r.source] and r.copies <= 3 for r in rows)
