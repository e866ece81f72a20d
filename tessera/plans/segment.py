"""Exam text to question records: line cleaning, heading segmentation, keys, model answers, matrices.

Inputs are decoded line tables (``exam_lines``: file, line_no, page, text,
is_ocr) and matrix table rows (``table_cells``). Sequential rules that depend
on earlier decisions (accepted OCR headings, matrix versions) are folds over
one file's small sorted arrays; everything else is windows partitioned by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.catalog import header_names
from tessera.sources.tables import read_table

# Ligature characters and their letters.
LIGATURES = [("ﬁ", "fi"), ("ﬂ", "fl"), ("ﬀ", "ff"), ("ﬃ", "ffi"), ("ﬄ", "ffl"), ("Ɵ", "ti"), ("Ʃ", "tt")]
# A ligature split by one whitespace before a lower-case letter: inside a word, or at a word's start.
SPLIT_INSIDE = r"(?<=\p{L})(ti|tí|fi|fí|fl|tt|ff)\s(?=\p{Ll})"
SPLIT_AT_START = r"(?<!\p{L})(fi|fl|tt|ff)\s(?=\p{Ll})"
CONTROL = r"[\u0000-\u001F\u007F-\u009F\u00AD]"
HIDDEN_CONTROL = r"[\u0000-\u0008\u000E-\u001B\u007F-\u0084\u0086-\u009F\u00AD]"
WATERMARK = r"(?U)(?<!\S)VALIDINEP\S*"
HEADING = r"(?iu)^QUESTÃO\s+(DISCURSIVA\s+)?(\d{1,2})$"
OCR_HEADING = r"^(?iu:QUESTÃO\s+(DISCURSIVA\s+)?)([0-9OSIl|B]{1,3})$"
QUESTIONNAIRE = r"(?iu)QUESTIONÁRIO DE PERCEPÇÃO"
MODEL_ANSWER_SPLIT = r"(?iu)PADRÃO (?:DE )?RESPOSTA"


# ---------------------------------------------------------------- cleaning

def _rejoin_split_ligatures(text: Column) -> Column:
    """Remove the whitespace of split ligatures until the text stops changing.

    Each pass can expose a new split (a ligature now preceded by a letter),
    so passes repeat; once a pass changes nothing the rest are skipped. The
    number of passes is bounded by the number of whitespace characters.
    """
    passes = F.size(F.split(text, r"\s")) + 1
    def step(t: Column) -> Column:
        return F.regexp_replace(F.regexp_replace(t, SPLIT_INSIDE, "$1"), SPLIT_AT_START, "$1")

    init = F.struct(text.alias("t"), F.lit(False).alias("done"))

    def merge(acc, _):
        nxt = step(acc["t"])
        return F.when(acc["done"], acc).otherwise(F.struct(nxt.alias("t"), (nxt == acc["t"]).alias("done")))

    return F.aggregate(F.sequence(F.lit(1), passes), init, merge)["t"]


def clean_text(text: Column) -> Column:
    # White-space controls end a token, but others can hide inside a watermark.
    t = F.regexp_replace(text, HIDDEN_CONTROL, "")
    t = F.regexp_replace(F.regexp_replace(t, WATERMARK, ""), CONTROL, "")
    t = F.regexp_replace(t, WATERMARK, "")
    for lig, letters in LIGATURES:
        t = F.replace(t, F.lit(lig), F.lit(letters))
    return _rejoin_split_ligatures(t)


def cleaned(lines: DataFrame) -> DataFrame:
    """Lines with cleaned text; blank, noise and running-header lines dropped. Keeps ``is_ocr``."""
    heads = header_names(lines).select("file", F.lower("header_name").alias("header"))
    out = lines.select("file", "line_no", "page", "is_ocr", clean_text(F.col("text")).alias("text"))
    t = F.trim("text")
    noise = (
        (t == "") | t.rlike(r"^\d{1,3}$") | t.rlike(r"^\*R\d+\*$") | (t == "RASCUNHO") | (t == "Área livre")
    )
    with_head = out.join(heads, "file", "left")
    return with_head.filter(~noise & ~F.coalesce(F.lower(t) == F.col("header"), F.lit(False))).drop("header")


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned(read_table(spark, tables_dir, "exam_lines")).select("file", "line_no", "page", "text")


# ---------------------------------------------------------------- segmentation

def segments(clean: DataFrame) -> DataFrame:
    """Question blocks of text-layer booklets: (file, block_no, tipo, numero, first_line, last_line)."""
    rows = clean.filter(F.col("file").contains("_PV_") & ~F.col("is_ocr"))
    w = Window.partitionBy("file").orderBy("line_no")
    rows = rows.withColumn("idx", F.row_number().over(w)).withColumn("t", F.trim("text"))
    heads = rows.filter(F.col("t").rlike(HEADING)).select(
        "file", "line_no", "idx", "t",
        F.when(F.regexp_extract("t", HEADING, 1) != "", "discursiva").otherwise("objetiva").alias("tipo"),
        F.regexp_extract("t", HEADING, 2).try_cast("int").alias("numero"),
    )
    hw = Window.partitionBy("file").orderBy("idx")
    following = F.lead(F.struct("tipo", "numero", "idx")).over(hw)
    heads = heads.withColumn("next", following)
    repeated = (F.col("next.tipo") == F.col("tipo")) & (F.col("next.numero") == F.col("numero")) & (F.col("next.idx") - F.col("idx") <= 3)
    heads = heads.filter(~F.coalesce(repeated, F.lit(False))).drop("next")
    first_head = heads.groupBy("file").agg(F.min("idx").alias("first_idx"))
    quest = rows.join(first_head, "file").filter(
        (F.col("idx") >= F.col("first_idx")) & F.col("text").rlike(QUESTIONNAIRE)
    ).groupBy("file").agg(F.min("idx").alias("q_stop"))
    objective = F.when(F.col("tipo") == "objetiva", F.col("numero"))
    heads = heads.withColumn(
        "max_before", F.max(objective).over(hw.rowsBetween(Window.unboundedPreceding, -1))
    )
    drop = heads.filter((F.col("tipo") == "objetiva") & (F.col("numero") < F.col("max_before"))).groupBy("file").agg(
        F.min("idx").alias("n_stop")
    )
    last = rows.groupBy("file").agg(F.max("idx").alias("last_idx"))
    stops = last.join(quest, "file", "left").join(drop, "file", "left").withColumn(
        "stop", F.least(F.coalesce("q_stop", F.lit(1 << 30)), F.coalesce("n_stop", F.lit(1 << 30)), F.col("last_idx") + 1)
    )
    kept = heads.join(stops.select("file", "stop"), "file").filter(F.col("idx") < F.col("stop"))
    kept = kept.withColumn("end_idx", F.coalesce(F.lead("idx").over(hw), F.col("stop")) - 1)
    kept = kept.withColumn("block_no", F.row_number().over(hw))
    line_of = rows.select("file", F.col("idx").alias("end_idx"), F.col("line_no").alias("last_line"))
    return kept.join(line_of, ["file", "end_idx"]).select(
        "file", F.col("block_no").cast("int"), "tipo", F.col("numero").cast("int"),
        F.col("line_no").alias("first_line"), "last_line",
    )


def segment_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments(cleaned(read_table(spark, tables_dir, "exam_lines")))


def ocr_number(token: Column) -> Column:
    """Digits of a noisy OCR token (O->0, S->5, I/l/| ->1, B->8); above 60 keeps the first two digits."""
    digits = F.translate(token, "OSIl|B", "051118")
    n = digits.try_cast("int")
    return F.when(n > 60, F.substring(digits, 1, 2).try_cast("int")).otherwise(n)


def ocr_headings(clean: DataFrame) -> DataFrame:
    """Accepted OCR headings: essays always; objectives only 1-3 above the last accepted objective.

    Acceptance depends on earlier acceptances, so each file's candidate
    headings (a few dozen) are folded in line order.
    """
    rows = clean.filter(F.col("is_ocr")).withColumn("t", F.trim("text")).filter(F.col("t").rlike(OCR_HEADING))
    cand = rows.select(
        "file", "line_no",
        (F.regexp_extract("t", OCR_HEADING, 1) != "").alias("essay"),
        ocr_number(F.regexp_extract("t", OCR_HEADING, 2)).alias("numero"),
    )
    per_file = cand.groupBy("file").agg(F.array_sort(F.collect_list(F.struct("line_no", "essay", "numero"))).alias("c"))
    fold = """
      aggregate(c, named_struct('last', cast(NULL as int), 'ok', cast(array() as array<struct<line_no:int, essay:boolean, numero:int>>)),
        (st, h) -> CASE
          WHEN h.essay THEN named_struct('last', st.last, 'ok', concat(st.ok, array(h)))
          WHEN st.last IS NULL OR (h.numero - st.last BETWEEN 1 AND 3)
            THEN named_struct('last', h.numero, 'ok', concat(st.ok, array(h)))
          ELSE st
        END).ok
    """
    accepted = per_file.select("file", F.explode(F.expr(fold)).alias("h"))
    return accepted.select(
        "file", F.col("h.line_no").alias("line_no"),
        F.when(F.col("h.essay"), "discursiva").otherwise("objetiva").alias("tipo"),
        F.col("h.numero").cast("int").alias("numero"),
    )


def recover_ocr_headings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ocr_headings(cleaned(read_table(spark, tables_dir, "exam_lines")))


# ---------------------------------------------------------------- answer keys

def key_tokens(lines: DataFrame) -> DataFrame:
    """Whitespace-separated tokens of answer-key files with a per-file index in reading order."""
    gb = lines.filter(F.col("file").contains("_GB_"))
    toks = gb.select("file", "line_no", F.posexplode(F.split(F.trim("text"), r"\s+")).alias("k", "token")).filter(F.col("token") != "")
    w = Window.partitionBy("file").orderBy("line_no", "k")
    toks = toks.withColumn("idx", F.row_number().over(w))
    is_num = F.col("token").rlike(r"^\d{1,2}$")
    is_ans = F.col("token").rlike(r"^([A-E]|ANULADA|\*+|-+)$")
    return toks.select("file", "idx", "token", is_num.alias("is_num"), is_ans.alias("is_ans"))


def _runs(toks: DataFrame, flag: str) -> DataFrame:
    """Maximal runs of consecutive tokens with ``flag``: (file, start, n)."""
    sel = toks.filter(F.col(flag))
    grp = F.col("idx") - F.row_number().over(Window.partitionBy("file").orderBy("idx"))
    return sel.withColumn("g", grp).groupBy("file", "g").agg(F.min("idx").alias("start"), F.count("*").alias("n")).drop("g")


def answer_entries(lines: DataFrame, min_grid_items: int = 20) -> DataFrame:
    """One answer per item number of each key file, from the grid reading if it gives 20+ items, else pairs."""
    toks = key_tokens(lines)
    nums, answers = _runs(toks, "is_num"), _runs(toks, "is_ans")
    grids = nums.filter(F.col("n") >= 2).alias("a").join(
        answers.alias("b"),
        (F.col("a.file") == F.col("b.file")) & (F.col("b.start") == F.col("a.start") + F.col("a.n")) & (F.col("b.n") >= F.col("a.n")),
    ).select(F.col("a.file").alias("file"), F.col("a.start").alias("start"), F.col("a.n").alias("n"))
    grid_pos = grids.select("file", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("k"), "start", "n").select(
        "file", (F.col("start") + F.col("k")).alias("num_idx"), (F.col("start") + F.col("n") + F.col("k")).alias("ans_idx")
    )
    t_num = toks.select("file", F.col("idx").alias("num_idx"), F.col("token").alias("num"))
    t_ans = toks.select("file", F.col("idx").alias("ans_idx"), F.col("token").alias("token"))
    grid_pairs = grid_pos.join(t_num, ["file", "num_idx"]).join(t_ans, ["file", "ans_idx"]).withColumn("layout", F.lit("grid"))
    nxt = Window.partitionBy("file").orderBy("idx")
    pair_rows = toks.withColumn("next_tok", F.lead("token").over(nxt)).withColumn("next_ans", F.lead("is_ans").over(nxt)).filter(
        F.col("is_num") & F.coalesce("next_ans", F.lit(False))
    ).select("file", F.col("idx").alias("num_idx"), F.col("token").alias("num"), F.col("next_tok").alias("token"), F.lit("pair").alias("layout"))
    both = grid_pairs.select("file", "num_idx", "num", "token", "layout").unionByName(pair_rows)
    latest = both.groupBy("file", "layout", F.col("num").try_cast("int").alias("numero")).agg(F.max_by("token", "num_idx").alias("token"))
    grid_items = latest.filter(F.col("layout") == "grid").groupBy("file").agg(F.count("*").alias("grid_items"))
    chosen = latest.join(grid_items, "file", "left").filter(
        F.when(F.coalesce("grid_items", F.lit(0)) >= min_grid_items, F.col("layout") == "grid").otherwise(F.col("layout") == "pair")
    )
    return chosen.select(
        "file", F.col("numero").cast("int"), "token",
        F.when(F.col("token").rlike("^[A-E]$"), F.col("token")).alias("gabarito"),
        (F.col("token") == "ANULADA").alias("anulada"),
    )


def answer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_entries(read_table(spark, tables_dir, "exam_lines"))


# ---------------------------------------------------------------- model answers

def file_texts(lines: DataFrame) -> DataFrame:
    """(file, text): a file's lines joined by newlines in line order."""
    return lines.groupBy("file").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda x: x["text"]), "\n").alias("text")
    )


def model_answer_parts(lines: DataFrame) -> DataFrame:
    pr = file_texts(lines.filter(F.col("file").contains("_PR_")))
    parts = pr.select("file", F.posexplode(F.split("text", MODEL_ANSWER_SPLIT)).alias("i", "part")).filter(F.col("i") > 0)
    cut = F.regexp_replace("part", r"(?s)(^|\n)QUESTÃO.*$", "")
    return parts.select(
        "file", F.col("i").cast("int").alias("ordinal"), F.trim(F.regexp_replace(cut, r"(?U)\s+", " ")).alias("texto")
    )


def model_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_answer_parts(read_table(spark, tables_dir, "exam_lines"))


# ---------------------------------------------------------------- skills matrix

def matrix_rows(cells: DataFrame) -> DataFrame:
    """Versioned matrix items: a repeated item number within the current version opens the next one."""
    mp = cells.filter(F.col("file").contains("_MP_")).select(
        "file", "page", "table_seq", "row_no", F.transform("cells", lambda c: F.trim(F.coalesce(c, F.lit("")))).alias("c")
    )
    first3 = F.slice("c", 1, 3)
    item_txt = F.try_element_at(F.filter(first3, lambda x: x.rlike(r"^\d{1,2}$") & (x.try_cast("int") >= 1)), F.lit(1))
    row = mp.select(
        "file", "page", "table_seq", "row_no",
        item_txt.try_cast("int").alias("item"),
        F.try_element_at(F.filter("c", lambda x: x.rlike("^[A-E]$")), F.lit(1)).alias("gabarito"),
        F.try_element_at(F.filter("c", lambda x: x.rlike(r"^C\d\d\.")), F.lit(1)).alias("competencia"),
        F.try_element_at(F.filter("c", lambda x: x.rlike(r"^H\d\d\.")), F.lit(1)).alias("habilidade"),
        F.flatten(F.transform(F.filter("c", lambda x: x.rlike(r"^OC\d\d\.")), lambda x: F.transform(F.split(x, ";"), lambda p: F.trim(p)))).alias("objetos"),
    ).filter(F.col("item").isNotNull())
    per_file = row.groupBy("file").agg(
        F.array_sort(F.collect_list(F.struct("page", "table_seq", "row_no", "item"))).alias("r")
    )
    fold = """
      aggregate(r, named_struct('v', 0, 'seen', cast(array() as array<int>), 'out', cast(array() as array<struct<page:int, table_seq:int, row_no:int, versao:int>>)),
        (st, x) -> CASE
          WHEN st.v = 0 OR array_contains(st.seen, x.item)
            THEN named_struct('v', st.v + 1, 'seen', array(x.item),
                              'out', concat(st.out, array(named_struct('page', x.page, 'table_seq', x.table_seq, 'row_no', x.row_no, 'versao', st.v + 1))))
          ELSE named_struct('v', st.v, 'seen', concat(st.seen, array(x.item)),
                            'out', concat(st.out, array(named_struct('page', x.page, 'table_seq', x.table_seq, 'row_no', x.row_no, 'versao', st.v))))
        END).out
    """
    versions = per_file.select("file", F.explode(F.expr(fold)).alias("o")).select("file", "o.*")
    return row.join(versions, ["file", "page", "table_seq", "row_no"]).select(
        "file", F.col("versao").cast("int"), F.col("item").cast("int"), "gabarito", "competencia", "habilidade", "objetos"
    )


def matrix_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrix_rows(read_table(spark, tables_dir, "table_cells"))


def matrix_versions(items: DataFrame, keys: DataFrame, min_ratio: float = 0.8) -> DataFrame:
    """Per matrix file, the version agreeing most with its answer key (then most items, then first)."""
    k = keys.select(F.col("file").alias("key_file"), F.col("numero").alias("item"), F.col("gabarito").alias("key"))
    with_key = items.withColumn("key_file", F.replace(F.col("file"), F.lit("_MP_"), F.lit("_GB_")))
    joined = with_key.join(k, ["key_file", "item"], "left")
    per_version = joined.groupBy("file", "versao").agg(
        F.count_if(F.col("key").isNotNull() & (F.col("gabarito") == F.col("key"))).alias("agreements"),
        F.count("*").alias("items"),
    )
    best = per_version.groupBy("file").agg(
        F.max_by(F.struct("versao", "agreements", "items"), F.struct(F.col("agreements"), F.col("items"), -F.col("versao"))).alias("b")
    )
    ratio = F.col("b.agreements") / F.col("b.items")
    return best.select(
        "file", F.col("b.versao").alias("versao"), F.col("b.agreements").cast("bigint").alias("agreements"),
        F.col("b.items").cast("bigint").alias("items"), ratio.alias("ratio"), (ratio >= min_ratio).alias("kept"),
    )


def choose_matrix_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = matrix_rows(read_table(spark, tables_dir, "table_cells"))
    keys = answer_entries(read_table(spark, tables_dir, "exam_lines"))
    return matrix_versions(items, keys)
