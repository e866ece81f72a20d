"""Odd inputs that jobs must take as their rules say. All rows are made up for the tests."""

import json
import os
import pathlib

from pyspark.sql import functions as F

from tessera.plans import catalog, events, extract, layout, segment


def event_rows(spark, *values):
    rows = [("f", k, v) for k, v in enumerate(values, 1)]
    return spark.createDataFrame(rows, "file string, line_no int, value string").withColumn("arrived_at", F.lit("2026-03-05").cast("timestamp"))


def test_times_need_a_full_date_and_prices_a_number(spark):
    one = json.dumps({"event_id": "a", "timestamp": "12:30", "price": 2.5})
    two = '{"event_id": "b", "timestamp": "2026-03-05T10:00:00Z", "price": "NaN"}'
    got = {r.event_id: r for r in events.parse_lines(event_rows(spark, one, two)).collect()}
    assert got["a"].event_timestamp is None and got["a"].price == 2.5
    assert got["b"].event_timestamp is not None and got["b"].price is None


def test_a_huge_price_does_not_stop_the_facts(spark):
    line = json.dumps({"event_id": "a", "timestamp": "2026-03-05T10:00:00Z", "user_id": 1, "product_id": 1, "action": "checkout", "price": 1e30})
    row = events.product_facts(events.parse_lines(event_rows(spark, line))).first()
    assert row.total_revenue == 1e30


def test_cleaning_twice_changes_nothing(spark):
    df = spark.createDataFrame([("a VALID­INEP123 b",), ("\u0001VALIDINEP c",)], "text string")
    once = df.select(segment.clean_text(F.col("text")).alias("text"))
    assert once.collect() == once.select(segment.clean_text(F.col("text")).alias("text")).collect()
    assert "VALIDINEP" not in once.first().text


def test_scanned_heading_numbers_keep_their_case(spark):
    df = spark.createDataFrame([("QUESTÃO O8",), ("questão 08",), ("QUESTÃO o",), ("QUESTÃO DISCURSIVA b",)], "text string")
    assert [r[0] for r in df.select(F.col("text").rlike(segment.OCR_HEADING)).collect()] == [True, True, False, False]


def test_links_may_be_unquoted_but_must_be_href(spark):
    html = '<a href=/provas/a.pdf>A</a> <a data-href="/provas/x.pdf">X</a> <a class="k" href="/provas/b c.pdf">B</a>'
    df = spark.createDataFrame([("http://example.org/", html)], "page_url string, html string").withColumn("fetched_at", F.current_timestamp())
    assert [r.url.rsplit("/", 1)[1] for r in catalog.links(df).orderBy("pos").collect()] == ["a.pdf", "b c.pdf"]


def test_a_wide_heading_replaces_the_scanned_one(spark):
    boxes = [
        ("f", 1, 1, "block", "ocr", 50.0, 100.0, 200.0, 112.0, "QUESTAO 08\nTexto da pergunta"),
        ("f", 1, 2, "block", "text", 45.0, 99.0, 400.0, 111.0, "QUESTÃO 08"),
    ]
    df = spark.createDataFrame(boxes, "file string, page int, seq int, kind string, layer string, x0 double, y0 double, x1 double, y1 double, text string")
    df = df.withColumn("page_width", F.lit(600.0)).withColumn("page_height", F.lit(800.0))
    assert sorted(r.text for r in layout.merged_headings(df).collect()) == ["QUESTÃO 08", "Texto da pergunta"]


def test_the_booklet_with_more_valid_questions_is_kept(spark):
    def record(booklet, number, stem):
        return (f"2020-agro-ce-q{number:02d}", 2020, (booklet,), stem, {"A": "a", "B": "b", "C": "c", "D": "d"}, "A", "A", "objetiva", False, number)

    rows = [record("one.pdf", n, "stem" if n < 12 else "") for n in range(9, 14)] + [record("two.pdf", n, "stem") for n in range(9, 14)]
    df = spark.createDataFrame(rows, "id string, ano int, origem struct<pdf:string>, enunciado string, alternativas map<string,string>, gabarito string, key_token string, tipo_questao string, illegible boolean, block_no int")
    kept = {r.booklet: (r.valid, r.kept) for r in extract.best_booklets(extract.with_reasons(df)).collect()}
    assert kept == {"one.pdf": (3, False), "two.pdf": (5, True)}
