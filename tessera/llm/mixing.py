"""Mix sources to target weights by repeating or thinning whole documents.

Each source has a size (its words) and a target share of the mix. The ratio of the two is the
source's repetition rate: a document is taken floor(rate) times, plus once more with a
probability equal to the fraction, decided by a seeded hash of the document itself. Reruns and
retried tasks therefore take the same documents, and no shuffle of texts is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.rows import free_name
from tessera.llm.text import word_count
from tessera.operators.numbering import number_rows
from tessera.session import materialise, run_folder
from tessera.sources.tables import read_table

MAX_REPEAT = 3.0
WEIGHTS = (1.0, 2.0, 3.0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeat: float = MAX_REPEAT) -> DataFrame:
    """Target words per source from (source, source_size), one row per source.

    Sources in code-point order, null last, take ``weights`` in turn, and the mix is as large as
    all sources together. No target exceeds ``max_repeat`` times its source; what is cut off goes
    to the other sources by weight until none is above. Returns source, source_size, target.
    """
    spark = sizes.sparkSession
    keyed = sizes.withColumn("last", F.col("source").isNull())
    numbered, _ = number_rows(keyed, ["last", "source"], "place")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    shares = numbered.select(
        "source",
        "source_size",
        F.get(turn, (F.col("place") % len(weights)).cast("int")).alias("weight"),
        (F.col("source_size") * F.lit(float(max_repeat))).alias("most"),
    )
    total, weight = shares.agg(F.sum("source_size"), F.sum("weight")).first()
    level, full = (total or 0) / (weight or 1), -1
    while True:  # the sources at their limit only grow in number, so this ends
        above = F.col("most") < F.col("weight") * F.lit(level)
        held, open_weight, now_full = shares.agg(
            F.coalesce(F.sum(F.when(above, F.col("most"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(above, 1)),
        ).first()
        if now_full == full or not open_weight:
            break
        level, full = ((total or 0) - held) / open_weight, now_full
    target = F.least("most", F.col("weight") * F.lit(level))
    return materialise(shares.select("source", "source_size", target.alias("target")), run_folder(spark, "mix_targets"))


def plan_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeat: float = MAX_REPEAT,
    seed: int = 17,
    name: str = "mix",
) -> DataFrame:
    """Every document with a struct ``mix``: size, source_size, target and copies.

    Needs doc_id, text and source; other columns pass through, but a column called ``mix``, or
    what ``name`` says, is replaced. Null texts have size 0 and null sources form one source. A source without any word
    has nothing to weigh: its documents are taken once. Repeated rows are decided alike.
    """
    size = word_count(F.col("text"))
    sizes = docs.groupBy("source").agg(F.sum(size).alias("source_size"))
    targets = source_targets(sizes, weights, max_repeat).select(
        F.col("source").alias("__source"), F.col("source_size").alias("__source_size"), F.col("target").alias("__target")
    )
    rate = F.coalesce(F.try_divide(F.col("__target"), F.col("__source_size")), F.lit(1.0))
    # 2^53 steps between 0 and 1, exact in a double
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    mix = F.struct(
        size.alias("size"),
        F.col("__source_size").alias("source_size"),
        F.col("__target").alias("target"),
        copies.alias("copies"),
    )
    joined = docs.join(targets, docs["source"].eqNullSafe(targets["__source"]), "left")
    return joined.withColumn(name, mix).drop("__source", "__source_size", "__target")


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document's row as often as it is taken, with the columns of ``docs``."""
    name = free_name(docs.columns, "mix")
    planned = plan_mix(docs, name=name, **settings)
    copies = F.sequence(F.lit(1), F.col(f"{name}.copies").cast("int"))
    repeated = planned.where(F.col(f"{name}.copies") > 0).withColumn(name, F.explode(copies))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters the mix, in words: doc_id, size, source_size, target, taken, copies."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return plan_mix(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "mix.copies"
    )
