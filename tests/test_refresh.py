"""Refreshing the question corpus: a later run extracts only what changed and equals a run from scratch."""

import json

import pytest
from pyspark.sql import functions as F

from tessera.plans import refresh as R

TABLES = ("exam_lines", "page_boxes", "table_cells", "rule_sets", "questions")


@pytest.fixture(scope="module")
def editions(spark, sf001, tmp_path_factory):
    """The tables without one booklet, and with it, a changed line in another booklet and a changed answer key."""
    lines = spark.read.parquet(f"{sf001}/exam_lines.parquet")
    booklets = sorted(r.file for r in lines.filter("file LIKE '%_PV_%' AND NOT is_ocr AND file NOT LIKE '%caderno%'").select("file").distinct().collect())
    new, changed = booklets[0], booklets[-1]
    word = F.when((F.col("file") == changed) & (F.col("line_no") % 7 == 0), F.concat("text", F.lit(" revista"))).otherwise(F.col("text"))
    roots = []
    for name, table in (("before", lines.filter(F.col("file") != new)), ("after", lines.withColumn("text", word))):
        root = str(tmp_path_factory.mktemp(name))
        for t in TABLES:
            df = spark.read.parquet(f"{sf001}/{t}.parquet")
            (table if t == "exam_lines" else df).write.parquet(f"{root}/{t}.parquet")
        roots.append(root)
    return roots, {new, changed}


def rows(df):
    return sorted(json.dumps(r.asDict(True), sort_keys=True, default=str) for r in df.collect())


def test_second_run_extracts_changes_only_and_equals_a_full_run(spark, editions, tmp_path):
    (before, after), touched = editions
    store = str(tmp_path / "store")
    first = R.refresh_exam_corpus(spark, before, store)
    served = spark.read.parquet(f"{before}/questions.parquet")
    assert first.count() > served.count() and first.columns == served.columns
    second = R.refresh_exam_corpus(spark, after, store)
    extracted = {r.pdf for r in spark.read.parquet(f"{store}/records/batch=1").select("origem.pdf").distinct().collect()}
    assert touched <= extracted and len(extracted) <= len(touched) + 1
    full = R.refresh_exam_corpus(spark, after, str(tmp_path / "scratch"))
    assert rows(second) == rows(full) != rows(first)
    rejected = spark.read.parquet(f"{store}/refreshed/run=1/rejected")
    assert rejected.count() > 0 and rejected.filter("motivo IS NULL").count() == 0
    # nothing has changed since: nothing is extracted, and the result stays
    assert rows(R.refresh_exam_corpus(spark, after, store)) == rows(full)
    assert {r.batch for r in spark.read.parquet(f"{store}/records").select("batch").distinct().collect()} == {0, 1}
