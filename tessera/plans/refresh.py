"""Refresh the served question corpus from the exam files, extracting only what has changed.

Every booklet has a fingerprint of all that its questions depend on: its own lines, boxes and
tables, those of the answer key, model answers and skills matrix it is paired with, and the course
it belongs to. A refresh extracts the booklets whose fingerprint is new, keeps the records of the
others from earlier runs, and then chooses booklets, classifies and merges over all of them, so
that the result equals that of a run from scratch.

A store folder holds one ``records`` batch for each run that extracted something, and one ``state``
batch for each run, written last: a run that broke off leaves no state and is simply run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.classify import classified
from tessera.plans.extract import (
    EXTRACTOR_VERSION,
    best_booklets,
    checked_records,
    exam_tables,
    pairs,
    rejected_questions,
    valid_questions,
    without_rivals,
)
from tessera.session import materialise, run_folder
from tessera.sources.keyed_store import batches, write_batch
from tessera.sources.tables import read_table

STATE = "booklet string, fingerprint long, extracted_in int"


def file_fingerprints(tables: list[DataFrame]) -> DataFrame:
    """(file, print): a sum of row hashes, which no order of rows or partitions changes."""
    hashed = [
        t.select("file", F.xxhash64(F.lit(k), *[F.col(c) for c in sorted(t.columns) if c != "file"]).cast("decimal(20,0)").alias("hash"))
        for k, t in enumerate(tables)
    ]
    return reduce(DataFrame.unionByName, hashed).groupBy("file").agg(F.sum("hash").cast("string").alias("print"))


def source_files() -> Column:
    """The files that a paired booklet's questions are made from; the matrix's own key decides which of its versions counts."""
    matrix_key = F.replace("matrix_file", F.lit("_MP_"), F.lit("_GB_"))
    return F.array_distinct(F.array_compact(F.array("booklet", "key_file", "model_file", "matrix_file", matrix_key)))


def booklet_fingerprints(paired: DataFrame, prints: DataFrame) -> DataFrame:
    """(booklet, fingerprint) over the files that a booklet's questions are made from, and how they are paired."""
    parts = paired.select("booklet", F.explode(source_files()).alias("file")).join(prints, "file").groupBy("booklet").agg(
        F.array_sort(F.collect_list(F.struct("file", "print"))).alias("parts"))  # five files at most
    pairing = [F.col(c) for c in sorted(paired.columns)]
    return paired.join(parts, "booklet").select("booklet", F.xxhash64(F.lit(EXTRACTOR_VERSION), *pairing, "parts").alias("fingerprint"))


def update_extractions(spark: SparkSession, lines: DataFrame, boxes: DataFrame, cells: DataFrame, rule_sets: DataFrame, store: str) -> int:
    """Extract the new and changed booklets into ``store`` and return the number of this run."""
    last = max(batches(spark, f"{store}/state", finished=True), default=-1)
    run = last + 1
    work = run_folder(spark, "refresh_stages")
    known = spark.read.parquet(f"{store}/state/batch={last}") if run else spark.createDataFrame([], STATE)
    paired = materialise(pairs(lines, cells, rule_sets, f"{work}/pairing"), f"{work}/pairs")
    current = booklet_fingerprints(paired, file_fingerprints([lines, boxes, cells]))
    state = materialise(current.join(known, ["booklet", "fingerprint"], "left"), f"{work}/state")
    changed = paired.join(state.filter("extracted_in IS NULL"), "booklet", "left_semi")
    if not changed.isEmpty():
        needed = materialise(changed.select(F.explode(source_files()).alias("file")).distinct(), f"{work}/files")
        inputs = [t.join(needed, "file", "left_semi") for t in (lines, boxes, cells)]
        records, _ = checked_records(spark, *inputs, rule_sets, f"{work}/extraction", changed)
        write_batch(records, f"{store}/records", run)
    write_batch(state.withColumn("extracted_in", F.coalesce("extracted_in", F.lit(run))), f"{store}/state", run)
    return run


def current_records(spark: SparkSession, store: str, run: int) -> DataFrame:
    """The records of every booklet as of ``run``, each from the run that extracted it last."""
    state = spark.read.parquet(f"{store}/state/batch={run}").select("booklet", "extracted_in")
    records = spark.read.parquet(f"{store}/records")
    current = (records["origem.pdf"] == state["booklet"]) & (records["batch"] == state["extracted_in"])
    return records.join(state, current, "left_semi").drop("batch")


def merge_questions(served: DataFrame, extracted: DataFrame) -> DataFrame:
    """The served documents, whole ones replaced by the extracted ones of the same id and new ones added."""
    own = extracted.select(*[F.col(c).cast(served.schema[c].dataType) for c in served.columns])
    return own.unionByName(served.join(own.select("id"), "id", "left_anti"))


def refresh_exam_corpus(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Bring the served questions up to date with the exam files and return them.

    Call it again with the same ``store`` after files have come, changed or gone. Each run writes the
    documents, the rejected questions with their reasons and the ignored booklets to a folder
    ``refreshed/run=<n>`` of the store; nothing that an earlier run wrote is touched.
    """
    store = store or run_folder(spark, "exam_corpus")
    run = update_extractions(spark, *exam_tables(spark, tables_dir), store)
    out = f"{store}/refreshed/run={run}"
    records = current_records(spark, store, run)
    best_booklets(records).filter("NOT kept").select("ano", "slug", "booklet", "valid").write.parquet(f"{out}/ignored_booklets")
    records = materialise(without_rivals(records), f"{out}/records")
    rejected_questions(records).write.parquet(f"{out}/rejected")
    merged = merge_questions(read_table(spark, tables_dir, "questions"), valid_questions(records))
    return classified(materialise(merged, f"{out}/merged"), f"{out}/classified")
