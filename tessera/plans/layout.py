"""Page layout analysis over decoded page geometry and page text.

Inputs are already-decoded tables: ``page_boxes`` (blocks, words, images,
shapes and tables with bounding boxes, y downward) and ``exam_lines``. Every
job groups by page or file, so work partitions by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

# Characters a broken font produces; U+0300-U+033F (ordinary combining accents) excluded.
BAD_FONT_CHARS = r"[\u0180-\u02FF\u0340-\u036F\u03E2-\u03FF]"
# Ligature stand-ins that are legitimate text, left out of the font checks.
LIGATURE_STAND_INS = "ƟƩ"
SCRATCH_MARK = "RASCUNHO"
MIN_PAGE_CHARS = 400


def _boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_boxes")


# ---------------------------------------------------------------- page triage

def page_texts(lines: DataFrame) -> DataFrame:
    """(file, page, text): a page's lines joined by newlines in line order (a page is one small group)."""
    return lines.groupBy("file", "page").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda x: x["text"]), "\n").alias("text")
    )


def triage(lines: DataFrame) -> DataFrame:
    """Non-scratch pages with their font statistics and the OCR flag."""
    pages = page_texts(lines)
    pages = pages.filter(~F.col("text").contains(SCRATCH_MARK) & (F.length("text") >= MIN_PAGE_CHARS))
    counted = F.translate(F.col("text"), LIGATURE_STAND_INS, "")
    out = pages.select(
        "file", "page", F.length("text").cast("int").alias("n_chars"),
        F.regexp_count(counted, F.lit(BAD_FONT_CHARS)).cast("int").alias("bad_chars"),
        F.regexp_count(counted, F.lit(r"\p{L}")).cast("int").alias("letters"),
        F.regexp_count(counted, F.lit(r"[\p{L}&&[^\u0000-\u017F]]")).cast("int").alias("high_letters"),
    )
    return out.withColumn(
        "needs_ocr",
        (F.col("bad_chars") >= 15) | ((F.col("letters") >= 40) & (F.col("high_letters") > 0.15 * F.col("letters"))),
    )


def triage_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triage(read_table(spark, tables_dir, "exam_lines"))


# ---------------------------------------------------------------- column gutters

def gutters(boxes: DataFrame, min_words: int = 40) -> DataFrame:
    """Vertical gutter of a page from its word boxes: fewest words crossing x = p% of the width."""
    words = boxes.filter(F.col("kind") == "word").filter(
        (F.col("y0") >= 0.10 * F.col("page_height")) & (F.col("y1") <= 0.92 * F.col("page_height"))
    )
    n = words.groupBy("file", "page").agg(F.count("*").alias("n_words")).filter(F.col("n_words") >= min_words)
    per_p = words.join(n, ["file", "page"], "left_semi").withColumn("p", F.explode(F.sequence(F.lit(35), F.lit(65))))
    x = F.col("p") / 100.0 * F.col("page_width")
    counts = per_p.groupBy("file", "page", "p").agg(
        F.count_if(F.col("x1") <= x).alias("left"),
        F.count_if(F.col("x0") >= x).alias("right"),
        F.count_if((F.col("x1") > x) & (F.col("x0") < x)).alias("crossings"),
        F.first("page_width").alias("page_width"),
    ).join(n, ["file", "page"])
    eligible = counts.filter((F.col("left") > 0.25 * F.col("n_words")) & (F.col("right") > 0.25 * F.col("n_words")))
    best = eligible.groupBy("file", "page").agg(
        F.min_by(F.struct("p", "crossings", "page_width"), F.struct("crossings", "p")).alias("b")
    )
    out = n.join(best, ["file", "page"], "left")
    accepted = F.col("b.crossings") < 0.02 * F.col("n_words")
    return out.select(
        "file", "page", F.col("n_words").cast("int"),
        F.when(accepted, F.col("b.p")).cast("int").alias("gutter_pct"),
        F.when(accepted, F.col("b.p") / 100.0 * F.col("b.page_width")).alias("gutter_x"),
        F.col("b.crossings").cast("int").alias("crossings"),
    )


def column_gutters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gutters(_boxes(spark, tables_dir))


# ---------------------------------------------------------------- reading order

def is_heading_block(text: Column) -> Column:
    return F.trim(text).startswith("QUESTÃO")


def read_order(boxes: DataFrame) -> DataFrame:
    """Text-layer blocks in reading order, split into lines numbered per file."""
    blocks = boxes.filter((F.col("kind") == "block") & (F.col("layer") == "text"))
    heads = top_two_headings(blocks)
    two_col = (F.col("h2_x0").isNotNull()) & (F.abs(F.col("h1_x0") - F.col("h2_x0")) > 0.25 * F.col("page_width"))
    placed = blocks.join(heads, ["file", "page"], "left").withColumn(
        "column", F.when(two_col & ((F.col("x0") + F.col("x1")) / 2 >= F.col("page_width") / 2), 1).otherwise(0)
    )
    lines = placed.filter(F.col("text").isNotNull()).select(
        "file", "page", "seq", "column", "y0", "x0", F.posexplode(F.split("text", "\n")).alias("k", "text")
    ).filter(F.col("text") != "")
    w = Window.partitionBy("file").orderBy("page", "column", "y0", "x0", "seq", "k")
    first_of_block = F.col("k") == F.min("k").over(Window.partitionBy("file", "page", "seq"))
    return lines.select(
        "file", F.row_number().over(w).cast("int").alias("line_no"), "page", "seq", "text",
        first_of_block.alias("starts_paragraph"),
    )


def top_two_headings(blocks: DataFrame) -> DataFrame:
    heads = blocks.filter(F.col("text").isNotNull() & is_heading_block(F.col("text")))
    ranked = heads.withColumn("r", F.row_number().over(Window.partitionBy("file", "page").orderBy("y0", "x0", "seq")))
    return ranked.filter("r <= 2").groupBy("file", "page").agg(
        F.max(F.when(F.col("r") == 1, F.col("x0"))).alias("h1_x0"),
        F.max(F.when(F.col("r") == 2, F.col("x0"))).alias("h2_x0"),
    )


def reading_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_order(_boxes(spark, tables_dir))


# ---------------------------------------------------------------- table blocks

def table_blocks(boxes: DataFrame, min_share: float = 0.6) -> DataFrame:
    """Blocks lying mostly (share > 0.6 of their area) inside a table, on pages without OCR."""
    ocr_pages = boxes.filter(F.col("layer") == "ocr").select("file", "page").distinct()
    plain = boxes.join(ocr_pages, ["file", "page"], "left_anti")
    tables = plain.filter(F.col("kind") == "table").select(
        "file", "page", F.col("seq").alias("table_seq"),
        F.row_number().over(Window.partitionBy("file", "page").orderBy("seq")).alias("table_no"),
        F.col("x0").alias("tx0"), F.col("y0").alias("ty0"), F.col("x1").alias("tx1"), F.col("y1").alias("ty1"),
    )
    blocks = plain.filter(F.col("kind") == "block").select("file", "page", F.col("seq").alias("block_seq"), "x0", "y0", "x1", "y1")
    area = (F.col("x1") - F.col("x0")) * (F.col("y1") - F.col("y0"))
    iw = F.greatest(F.least("x1", "tx1") - F.greatest("x0", "tx0"), F.lit(0.0))
    ih = F.greatest(F.least("y1", "ty1") - F.greatest("y0", "ty0"), F.lit(0.0))
    pairs = blocks.filter(area > 0).join(tables, ["file", "page"]).withColumn("share", iw * ih / area)
    inside = pairs.filter(F.col("share") > min_share)
    best = inside.groupBy("file", "page", "block_seq").agg(
        F.min_by(F.struct("table_seq", "table_no", "share"), F.col("table_seq")).alias("t")
    )
    return best.select(
        "file", "page", "block_seq", F.col("t.table_seq").alias("table_seq"), F.col("t.table_no").cast("int").alias("table_no"),
        F.col("t.share").alias("share"),
    )


def assign_table_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_blocks(_boxes(spark, tables_dir))


# ---------------------------------------------------------------- page media

def media(boxes: DataFrame) -> DataFrame:
    """Pages holding an image, or a diagram unless diagram flags mark a file's decoration."""
    page_area = F.col("page_width") * F.col("page_height")
    area = (F.col("x1") - F.col("x0")) * (F.col("y1") - F.col("y0"))
    shorter = F.least(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"))
    per_page = boxes.groupBy("file", "page").agg(
        F.count_if((F.col("kind") == "image") & (area >= 0.03 * page_area)).alias("images"),
        F.count_if((F.col("kind") == "shape") & (shorter > 4) & (area < 0.5 * page_area)).alias("shapes"),
    )
    tipo = F.when(F.col("images") > 0, "imagem").when(F.col("shapes").between(13, 80), "diagrama_ou_tabela")
    flagged = per_page.withColumn("tipo", tipo)
    w = Window.partitionBy("file")
    share = F.count_if(F.col("tipo") == "diagrama_ou_tabela").over(w) / F.count("*").over(w)
    kept = flagged.withColumn("diagram_share", share).filter(
        (F.col("tipo") == "imagem") | ((F.col("tipo") == "diagrama_ou_tabela") & (F.col("diagram_share") <= 0.8))
    )
    return kept.select("file", "page", "tipo")


def page_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    return media(_boxes(spark, tables_dir))


# ---------------------------------------------------------------- tables

MAX_CELL_CHARS = 160


def ruled_pages(boxes: DataFrame, min_lines: int = 4) -> DataFrame:
    """Pages with at least ``min_lines`` ruling lines (long thin shapes), the cheap test before table work."""
    w, h = F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")
    ruling = (F.col("kind") == "shape") & (((w >= 40) & (h <= 2.5)) | ((h >= 20) & (w <= 2.5)))
    return boxes.filter(ruling).groupBy("file", "page").agg(F.count("*").alias("rulings")).filter(F.col("rulings") >= min_lines)


def markdown_tables(cells: DataFrame, boxes: DataFrame) -> DataFrame:
    """Plausible tables of ruled booklet pages as Markdown and plain text.

    A table is kept when it covers at most 60% of the page, has two or more
    non-empty rows and columns, four or more filled cells making at least
    half of the grid, and no cell over 160 characters or holding a heading.
    """
    page_area = F.col("page_width") * F.col("page_height")
    tables = boxes.filter(F.col("kind") == "table").select(
        "file", "page", F.row_number().over(Window.partitionBy("file", "page").orderBy("seq")).alias("table_seq"),
        ((F.col("x1") - F.col("x0")) * (F.col("y1") - F.col("y0")) / page_area).alias("area_share"),
    )
    clean = F.transform("cells", lambda c: F.trim(F.regexp_replace(F.replace(F.coalesce(c, F.lit("")), F.lit("|"), F.lit("/")), r"(?U)\s+", " ")))
    rows = cells.filter(~F.col("file").contains("_MP_")).join(ruled_pages(boxes), ["file", "page"], "left_semi").select(
        "file", "page", "table_seq", "row_no", clean.alias("c"))
    per = rows.groupBy("file", "page", "table_seq").agg(F.array_sort(F.collect_list(F.struct("row_no", "c"))).alias("rows"))
    per = per.join(tables, ["file", "page", "table_seq"], "left")
    per = per.withColumn("grid", F.filter(F.transform("rows", lambda r: r["c"]), lambda r: F.exists(r, lambda x: x != "")))
    per = per.withColumn("ncols", F.coalesce(F.array_max(F.transform("grid", lambda r: F.size(r))), F.lit(0)))
    per = per.withColumn("flat", F.flatten("grid"))
    per = per.withColumn("filled", F.size(F.filter("flat", lambda x: x != "")))
    keep = (
        (F.coalesce(F.col("area_share"), F.lit(0.0)) <= 0.6) & (F.size("grid") >= 2) & (F.col("ncols") >= 2)
        & (F.col("filled") >= 4) & (F.col("filled") >= 0.5 * F.size("grid") * F.col("ncols"))
        & F.forall("flat", lambda x: (F.length(x) <= MAX_CELL_CHARS) & ~F.upper(x).startswith("QUESTÃO"))
    )
    kept = per.filter(keep)
    padded = F.transform("grid", lambda r: F.concat(r, F.array_repeat(F.lit(""), F.col("ncols") - F.size(r))))
    kept = kept.withColumn("padded", padded)

    def md_row(r):
        return F.concat(F.lit("| "), F.array_join(r, " | "), F.lit(" |"))

    header = md_row(F.try_element_at(F.col("padded"), F.lit(1)))
    rule = F.concat(F.lit("|"), F.array_join(F.array_repeat(F.lit(" --- "), F.col("ncols")), "|"), F.lit("|"))
    body = F.array_join(F.transform(F.slice("padded", 2, F.size("padded")), md_row), "\n")
    markdown = F.concat_ws("\n", header, rule, body)
    plain = F.array_join(F.transform("padded", lambda r: F.array_join(F.filter(r, lambda x: x != ""), " ")), "\n")
    return kept.select("file", "page", "table_seq", F.size("grid").alias("n_rows"), F.col("ncols").alias("n_cols"),
                       markdown.alias("markdown"), plain.alias("text"))


def table_places(boxes: DataFrame) -> DataFrame:
    """(file, page, table_seq, headings): how many question headings come before each table in its page's reading order."""
    blocks = boxes.filter((F.col("kind") == "block") & (F.col("layer") == "text"))
    heads = top_two_headings(blocks)
    two_columns = F.col("h2_x0").isNotNull() & (F.abs(F.col("h1_x0") - F.col("h2_x0")) > 0.25 * F.col("page_width"))
    right = two_columns & ((F.col("x0") + F.col("x1")) / 2 >= F.col("page_width") / 2)
    heading = (F.col("kind") == "block") & (F.col("layer") == "text") & F.coalesce(is_heading_block(F.col("text")), F.lit(False))
    marks = boxes.filter((F.col("kind") == "table") | heading).join(heads, ["file", "page"], "left").select(
        "file", "page", "seq", "kind", F.coalesce(right, F.lit(False)).alias("right"), "y0", "x0", heading.cast("int").alias("h"))
    order = Window.partitionBy("file", "page").orderBy("right", "y0", "x0", "seq")
    placed = marks.withColumn("headings", F.sum("h").over(order)).filter(F.col("kind") == "table")
    number = F.row_number().over(Window.partitionBy("file", "page").orderBy("seq"))
    return placed.select("file", "page", number.alias("table_seq"), "headings")


def tables_to_markdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markdown_tables(read_table(spark, tables_dir, "table_cells"), _boxes(spark, tables_dir))


# ---------------------------------------------------------------- headings on OCR pages

def merged_headings(boxes: DataFrame, y_tolerance: float = 2.0, x_tolerance: float = 40.0) -> DataFrame:
    """OCR page blocks with text-layer question headings put in place of the OCR's own heading lines.

    On each OCR page, an OCR block overlapping a text-layer heading (within
    the tolerances) loses its lines that start with QUESTÃO; the text-layer
    headings are inserted, and all blocks are ordered by column, then height.
    """
    ocr_pages = boxes.filter(F.col("layer") == "ocr").select("file", "page").distinct()
    on_ocr = boxes.join(ocr_pages, ["file", "page"], "left_semi").filter(F.col("kind") == "block")
    heads = on_ocr.filter((F.col("layer") == "text") & F.col("text").isNotNull() & is_heading_block(F.col("text"))).select(
        "file", "page", F.col("seq").alias("h_seq"), F.col("x0").alias("hx0"), F.col("y0").alias("hy0"),
        F.col("x1").alias("hx1"), F.col("y1").alias("hy1"))
    ocr_blocks = on_ocr.filter(F.col("layer") == "ocr")
    overlaps = (
        (F.col("hy0") <= F.col("y1") + y_tolerance) & (F.col("hy1") >= F.col("y0") - y_tolerance)
        & (F.col("hx0") <= F.col("x1") + x_tolerance) & (F.col("hx1") >= F.col("x0") - x_tolerance)
    )
    touched = ocr_blocks.join(heads, ["file", "page"]).filter(overlaps).select("file", "page", "seq").distinct().withColumn("hit", F.lit(True))
    kept_lines = F.array_join(F.filter(F.split(F.coalesce("text", F.lit("")), "\n"),
                                       lambda l: ~F.upper(F.trim(l)).rlike("^QUEST[ÃA]O")), "\n")
    ocr_out = ocr_blocks.join(touched, ["file", "page", "seq"], "left").select(
        "file", "page", "seq", "x0", "x1", "y0", "page_width", F.lit("ocr").alias("source"),
        F.when(F.col("hit"), kept_lines).otherwise(F.col("text")).alias("text"))
    head_out = on_ocr.filter((F.col("layer") == "text") & F.col("text").isNotNull() & is_heading_block(F.col("text"))).select(
        "file", "page", "seq", "x0", "x1", "y0", "page_width", F.lit("text").alias("source"), F.trim("text").alias("text"))
    both = ocr_out.unionByName(head_out).filter(F.col("text") != "")
    gut = gutters(boxes).select("file", "page", "gutter_x")
    placed = both.join(gut, ["file", "page"], "left").withColumn(
        "column", F.when(F.col("gutter_x").isNotNull() & ((F.col("x0") + F.col("x1")) / 2 > F.col("gutter_x")), 1).otherwise(0))
    w = Window.partitionBy("file", "page").orderBy("column", "y0", "x0", "source", "seq")
    return placed.select("file", "page", F.row_number().over(w).cast("int").alias("order_no"), "source", "seq", "column", "text")


def merge_headings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged_headings(_boxes(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

COLUMN_GUTTERS_SQL = """
WITH words AS (
  SELECT * FROM page_boxes WHERE kind = 'word' AND y0 >= 0.10 * page_height AND y1 <= 0.92 * page_height
), n AS (
  SELECT file, page, count(*) AS n_words, any_value(page_width) AS w FROM words GROUP BY ALL HAVING count(*) >= 40
), per_p AS (
  SELECT n.file, n.page, n.n_words, n.w, p,
         count(*) FILTER (WHERE x1 <= p / 100.0 * n.w) AS l,
         count(*) FILTER (WHERE x0 >= p / 100.0 * n.w) AS r,
         count(*) FILTER (WHERE x1 > p / 100.0 * n.w AND x0 < p / 100.0 * n.w) AS c
  FROM n JOIN words USING (file, page), range(35, 66) AS t(p) GROUP BY ALL
), best AS (
  SELECT file, page, arg_min(p, (c, p)) AS p, min(c) AS c FROM per_p
  WHERE l > 0.25 * n_words AND r > 0.25 * n_words GROUP BY ALL
)
SELECT n.file, n.page, n.n_words,
       CASE WHEN b.c < 0.02 * n.n_words THEN b.p END AS gutter_pct,
       CASE WHEN b.c < 0.02 * n.n_words THEN b.p / 100.0 * n.w END AS gutter_x,
       b.c AS crossings
FROM n LEFT JOIN best b USING (file, page)
"""

PAGE_MEDIA_SQL = """
WITH per_page AS (
  SELECT file, page,
    count(*) FILTER (WHERE kind = 'image' AND (x1 - x0) * (y1 - y0) >= 0.03 * page_width * page_height) AS images,
    count(*) FILTER (WHERE kind = 'shape' AND least(x1 - x0, y1 - y0) > 4
                     AND (x1 - x0) * (y1 - y0) < 0.5 * page_width * page_height) AS shapes
  FROM page_boxes GROUP BY ALL
), flagged AS (
  SELECT *, CASE WHEN images > 0 THEN 'imagem' WHEN shapes BETWEEN 13 AND 80 THEN 'diagrama_ou_tabela' END AS tipo
  FROM per_page
), shares AS (
  SELECT *, count(*) FILTER (WHERE tipo = 'diagrama_ou_tabela') OVER (PARTITION BY file) / count(*) OVER (PARTITION BY file) AS s
  FROM flagged
)
SELECT file, page, tipo FROM shares WHERE tipo = 'imagem' OR (tipo = 'diagrama_ou_tabela' AND s <= 0.8)
"""

TABLE_BLOCKS_SQL = """
WITH plain AS (
  SELECT * FROM page_boxes b WHERE NOT EXISTS (
    SELECT 1 FROM page_boxes o WHERE o.layer = 'ocr' AND o.file = b.file AND o.page = b.page)
), t AS (
  SELECT file, page, seq AS table_seq, row_number() OVER (PARTITION BY file, page ORDER BY seq) AS table_no,
         x0 AS tx0, y0 AS ty0, x1 AS tx1, y1 AS ty1 FROM plain WHERE kind = 'table'
), pairs AS (
  SELECT b.file, b.page, b.seq AS block_seq, t.table_seq, t.table_no,
         greatest(least(b.x1, t.tx1) - greatest(b.x0, t.tx0), 0) * greatest(least(b.y1, t.ty1) - greatest(b.y0, t.ty0), 0)
           / ((b.x1 - b.x0) * (b.y1 - b.y0)) AS share
  FROM plain b JOIN t USING (file, page)
  WHERE b.kind = 'block' AND (b.x1 - b.x0) * (b.y1 - b.y0) > 0
)
SELECT file, page, block_seq, arg_min(table_seq, table_seq) AS table_seq, arg_min(table_no, table_seq) AS table_no,
       arg_min(share, table_seq) AS share
FROM pairs WHERE share > 0.6 GROUP BY file, page, block_seq
"""

TRIAGE_PAGES_SQL = """
WITH pages AS (
  SELECT file, page, string_agg(text, chr(10) ORDER BY line_no) AS t FROM exam_lines GROUP BY file, page
), kept AS (
  SELECT file, page, t, replace(replace(t, 'Ɵ', ''), 'Ʃ', '') AS u FROM pages
  WHERE NOT contains(t, 'RASCUNHO') AND length(t) >= 400
), counted AS (
  SELECT file, page, length(t) AS n_chars,
    length(regexp_replace(u, '[^\\x{0180}-\\x{02FF}\\x{0340}-\\x{036F}\\x{03E2}-\\x{03FF}]', '', 'g')) AS bad_chars,
    length(regexp_replace(u, '[^\\pL]', '', 'g')) AS letters,
    length(regexp_replace(u, '[^\\pL]', '', 'g'))
      - length(regexp_replace(u, '[^A-Za-z\\x{AA}\\x{B5}\\x{BA}\\x{C0}-\\x{D6}\\x{D8}-\\x{F6}\\x{F8}-\\x{17F}]', '', 'g')) AS high_letters
  FROM kept
)
SELECT *, bad_chars >= 15 OR (letters >= 40 AND high_letters > 0.15 * letters) AS needs_ocr FROM counted
"""
