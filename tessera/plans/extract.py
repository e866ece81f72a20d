"""Exam files to validated question records: blocks, options, passage and stem, pairing, assembly.

The job joins per-file results on file and item number; each question's
lines are one small ordered group (a block of an exam page or two), so the
option and paragraph rules run as higher-order functions over that block's
line array. Files are paired across document types with a prefix-filtered
token join, which finds every pair above the similarity threshold without
comparing all files of a year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.catalog import registered_courses, resolved_courses, rules, title_words
from tessera.plans.layout import markdown_tables, media, table_places, triage
from tessera.plans.segment import (
    QUESTIONNAIRE,
    answer_entries,
    cleaned,
    matrix_rows,
    matrix_versions,
    model_answer_parts,
    ocr_headings,
    segments,
)
from tessera.session import materialise, run_folder
from tessera.sources.tables import read_table

EXTRACTOR_VERSION = "tessera-1"
MIN_OCR_COVERAGE = 0.6
MEDIA = "array<struct<pagina:int,tipo:string,conversao:string,conteudo:string>>"
PAIR_THRESHOLD, PAIR_MARGIN = 0.4, 0.05
# File-name words that name the document rather than the course.
DOCUMENT_WORD = r"^(prova|gabarito|padrao|respostas?|caderno\d*|\d+)$"
# Text recognition reads the printed circle around an option's letter as an O, a zero or some symbol.
CIRCLE = r"[O0\p{So}]"
OPTION_MARK = rf"^(?:[A-E]|\([A-E]\)|{CIRCLE})(?:\s+|$)"
# Page numbers and titles in capitals, which end a page's last option.
PAGE_FOOT = r"^[\p{Lu}\p{N}\s\u00AD]+$"
# A block's lines as one character each (see line_marks): text before the options, then one group per option.
LETTERED = "^(.*)(A[^B]*)(B[^C]*)(C[^D]*)(D[^Ef]*)(E[^f]*)?"
CIRCLED = "^(.*)([Ao][^Bo]*)([Bo][^Co]*)([Co][^Do]*)([Do][^Eo]*)([Eo][^f]*)"
# What tells that a paragraph names the source of a quoted text: a web address, the day it was read,
# a publisher and year, or the remark that the text was adapted.
WEB_ADDRESS = r"(?i)\b(?:https?://|www\.)\S"
READ_ON = r"(?iU)\bem:? \d{1,2}º? (?:de )?\p{L}{3,9}\.? (?:de )?\d{4}\b"
PUBLISHED = r"(?U): [^:,]+, \d{4}\b"
ADAPTED = r"(?i)\(adapt\p{L}*\)\W*$"



# ---------------------------------------------------------------- blocks and their lines

def all_blocks(clean: DataFrame) -> DataFrame:
    """Question blocks of text-layer and OCR booklets: (file, block_no, tipo, numero, first_line, last_line, ocr)."""
    text = segments(clean).withColumn("ocr", F.lit(False))
    heads = ocr_headings(clean.filter(F.col("file").contains("_PV_")))
    rows = clean.filter(F.col("file").contains("_PV_") & F.col("is_ocr"))
    stop = rows.filter(F.col("text").rlike(QUESTIONNAIRE)).groupBy("file").agg(F.min("line_no").alias("stop"))
    last = rows.groupBy("file").agg(F.max("line_no").alias("last"))
    hw = Window.partitionBy("file").orderBy("line_no")
    ocr = heads.join(last, "file").join(stop, "file", "left").filter(F.col("line_no") < F.coalesce("stop", F.lit(1 << 30)))
    ocr = ocr.withColumn("next", F.lead("line_no").over(hw)).select(
        "file", F.row_number().over(hw).cast("int").alias("block_no"), "tipo", "numero",
        F.col("line_no").alias("first_line"),
        (F.coalesce(F.col("next"), F.least(F.coalesce("stop", F.lit(1 << 30)), F.col("last") + 1)) - 1).alias("last_line"),
        F.lit(True).alias("ocr"),
    )
    return text.unionByName(ocr)


def block_lines(clean: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each block's body lines (after the heading) as one ordered array.

    Lines find their block by carrying the latest heading forward in line
    order (a window per file), not by a range join of lines and blocks.
    """
    marks = blocks.select("file", F.col("first_line").alias("line_no"), "block_no", "last_line", "ocr")
    joined = clean.join(marks, ["file", "line_no"], "left")
    w = Window.partitionBy("file").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    carried = joined.select(
        "file", "line_no", "page", "text", F.col("block_no").isNotNull().alias("is_head"),
        F.last("block_no", ignorenulls=True).over(w).alias("b"),
        F.last("last_line", ignorenulls=True).over(w).alias("b_last"),
    ).filter(F.col("b").isNotNull() & (F.col("line_no") <= F.col("b_last")))
    grouped = carried.groupBy("file", F.col("b").alias("block_no")).agg(
        F.min(F.when(F.col("is_head"), F.col("page"))).alias("first_page"),
        F.max("page").alias("last_page"),
        F.array_sort(F.collect_list(F.when(~F.col("is_head"), F.struct("line_no", "page", "text")))).alias("lines"),
    )
    return blocks.join(grouped, ["file", "block_no"])


# ---------------------------------------------------------------- options

def line_marks(lines: Column, ocr: Column) -> Column:
    """One character a line: A to E where an option of that letter may start, else a dot.

    Recognised pages also have ``o`` for a circle whose letter was lost and ``f`` for a page foot.
    """
    def mark(line):
        text = F.trim(F.coalesce(line["text"], F.lit("")))
        letter = F.regexp_extract(text, r"^\(?([A-E])(?:\)|\s|$)", 1)
        circle = ocr & text.rlike(rf"^{CIRCLE}(\s|$)")
        return F.when(letter != "", letter).when(circle, "o").when(ocr & text.rlike(PAGE_FOOT), "f").otherwise(".")

    return F.array_join(F.transform(lines, mark), "")


def options(blocks_with_lines: DataFrame) -> DataFrame:
    """Objective blocks' options A-E (a map) and the line where they start (-1 without options).

    The options are the last lines marked A, B, C, D and, if there, E in this order; on recognised pages
    a bare circle can stand for any letter. Lines up to the next mark continue an option.
    """
    marks = F.col("marks")

    def spans(pattern):
        return F.array(*[F.length(F.regexp_extract(marks, pattern, k)) for k in range(1, 7)])

    found = F.when(marks.rlike(LETTERED), spans(LETTERED)).when(F.col("ocr") & marks.rlike(CIRCLED), spans(CIRCLED))
    obj = blocks_with_lines.filter(F.col("tipo") == "objetiva").withColumn("marks", line_marks(F.col("lines"), F.col("ocr")))
    obj = obj.withColumn("spans", found)

    def option(letter, k):
        before = F.aggregate(F.slice("spans", 1, k + 1), F.lit(0), lambda total, n: total + n)
        own = F.transform(F.slice("lines", before + 1, F.element_at("spans", k + 2)), lambda x: F.trim(x["text"]))
        text = F.trim(F.regexp_replace(F.array_join(own, " "), OPTION_MARK, ""))
        return F.struct(letter.alias("k"), text.alias("v"))

    present = F.filter(F.transform(F.split(F.lit("A,B,C,D,E"), ","), lambda letter, k: F.when(F.element_at("spans", k + 2) > 0, option(letter, k))),
                       lambda o: o.isNotNull())
    return obj.select(
        "file", "block_no", F.coalesce(F.element_at("spans", 1), F.lit(-1)).alias("options_start"),
        F.coalesce(F.map_from_entries(present), F.create_map().cast("map<string,string>")).alias("alternativas"),
    )


def extract_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = cleaned(read_table(spark, tables_dir, "exam_lines"))
    return options(block_lines(clean, all_blocks(clean)))


# ---------------------------------------------------------------- passage and stem

def names_source(paragraph: Column) -> Column:
    """Whether a paragraph says where a quoted text comes from."""
    return paragraph.rlike("|".join(f"(?:{sign})" for sign in (WEB_ADDRESS, READ_ON, PUBLISHED, ADAPTED)))


def passage_and_stem(blocks_with_lines: DataFrame, opts: DataFrame) -> DataFrame:
    """Text before the options, cut after the last paragraph but one or earlier that names a source.

    An indented line opens a paragraph. Without such a paragraph everything is the stem.
    """
    b = blocks_with_lines.join(opts.select("file", "block_no", "options_start"), ["file", "block_no"], "left")
    upto = F.when(F.col("options_start") >= 0, F.col("options_start")).otherwise(F.size("lines"))
    text = F.array_join(F.transform(F.slice("lines", 1, upto), lambda x: x["text"]), "\n")
    b = b.withColumn("paragraphs", F.transform(F.split(text, r"\n(?=\s)"), lambda p: F.trim(F.regexp_replace(p, r"\s*\n", " "))))
    last = F.size("paragraphs")
    sources = F.transform("paragraphs", lambda p, i: F.when((i + 1 < last) & names_source(p), i + 1).otherwise(0))
    b = b.withColumn("cut", F.array_max(sources))
    return b.select("file", "block_no", F.array_join(F.slice("paragraphs", 1, F.col("cut")), "\n\n").alias("texto_base"),
                    F.array_join(F.slice("paragraphs", F.col("cut") + 1, last), "\n\n").alias("enunciado"))


def split_passage_stem(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = cleaned(read_table(spark, tables_dir, "exam_lines"))
    bl = block_lines(clean, all_blocks(clean))
    return passage_and_stem(bl, options(bl))


# ---------------------------------------------------------------- file pairing

def short_forms(rule_sets: DataFrame) -> DataFrame:
    """(word, full): beginnings of three letters or more that only one word of the registered course names has."""
    courses = rules(rule_sets, "course_registry").select(F.explode(title_words(F.col("label"))).alias("full")).distinct()
    begun = courses.filter(F.length("full") >= 3).select(
        "full", F.explode(F.transform(F.sequence(F.lit(3), F.length("full")), lambda n: F.substring(F.col("full"), F.lit(1), n))).alias("word"))
    return begun.groupBy("word").agg(F.count("*").alias("n"), F.min("full").alias("full")).filter("n = 1").drop("n")


def with_name_tokens(files: DataFrame, shorts: DataFrame) -> DataFrame:
    """Adds ``toks``: the course words of each file name, written out where shortened, in the singular."""
    course = title_words(F.regexp_replace("file", r"^\d{4}_[A-Z]{2}_", ""), without="^bacharel")
    words = files.select("file", F.explode(F.filter(course, lambda w: ~w.rlike(DOCUMENT_WORD))).alias("word")).distinct()
    full = F.regexp_replace(F.coalesce("full", "word"), r"(?<=\w{4})s$", "")
    toks = words.join(shorts, "word", "left").groupBy("file").agg(F.collect_set(full).alias("toks"))
    return files.join(toks, "file", "left").withColumn("toks", F.coalesce("toks", F.array().cast("array<string>")))


def similar_pairs(left: DataFrame, right: DataFrame, threshold: float = PAIR_THRESHOLD) -> DataFrame:
    """All (left, right) pairs of the same block key with token Jaccard >= threshold.

    Prefix filtering: with tokens ordered rarest first, two sets with
    Jaccard >= t share a token among the first |A| - ceil(t|A|) + 1 tokens of
    each, so only those prefixes are joined; the full sets then confirm.
    """
    both = left.select("toks").unionByName(right.select("toks"))
    freq = both.select(F.explode("toks").alias("tok")).groupBy("tok").agg(F.count("*").alias("df"))

    def prefixed(df: DataFrame, tag: str) -> DataFrame:
        ex = df.select(F.col("id").alias(f"{tag}_id"), "key", F.posexplode("toks").alias("i", "tok"), F.size("toks").alias("n"))
        ranked = ex.join(freq, "tok").withColumn(
            "r", F.row_number().over(Window.partitionBy(f"{tag}_id").orderBy("df", "tok"))
        )
        keep = F.col("n") - F.ceil(F.lit(threshold) * F.col("n")) + 1
        return ranked.filter(F.col("r") <= keep).select(f"{tag}_id", "key", "tok")

    cands = prefixed(left, "l").join(prefixed(right, "r"), ["key", "tok"]).select("key", "l_id", "r_id").distinct()
    lt = left.select(F.col("id").alias("l_id"), F.col("toks").alias("lt"))
    rt = right.select(F.col("id").alias("r_id"), F.col("toks").alias("rt"))
    scored = cands.join(lt, "l_id").join(rt, "r_id").withColumn(
        "jaccard", F.size(F.array_intersect("lt", "rt")) / F.size(F.array_union("lt", "rt"))
    )
    return scored.filter(F.col("jaccard") >= threshold).select("key", "l_id", "r_id", "jaccard")


def pairs(lines: DataFrame, cells: DataFrame, rule_sets: DataFrame, work: str | None = None) -> DataFrame:
    """Per booklet: its answer key, model-answer file and skills matrix of the same year.

    A candidate with the booklet's registry slug wins first (matrices skip
    this step); otherwise the most similar name, if clearly ahead. Booklets
    sharing a year and course slug share the first booklet's pairing.
    """
    files = lines.select("file").union(cells.select("file")).distinct()
    kinds = files.select(
        "file", F.regexp_extract("file", r"^(\d{4})_", 1).try_cast("int").alias("ano"),
        F.regexp_extract("file", r"_(PV|GB|PR|MP)_", 1).alias("kind"),
    ).filter(F.col("kind") != "")
    reg = registered_courses(files, rule_sets).select("file", F.col("slug").alias("reg_slug"))
    spark = lines.sparkSession
    work = work or run_folder(spark, "pairing")
    kinds = materialise(with_name_tokens(kinds.join(reg, "file", "left"), short_forms(rule_sets)), f"{work}/files")
    courses = resolved_courses(lines, rule_sets).select("file", "slug", "curso", "grau", "area")
    booklets = materialise(kinds.filter(F.col("kind") == "PV").join(courses, "file", "left"), f"{work}/booklets")
    leader = booklets.groupBy("ano", "slug").agg(F.min("file").alias("leader"))
    leaders = booklets.join(leader, (booklets["file"] == leader["leader"]), "left_semi")
    out = None
    for kind, col in (("GB", "key_file"), ("PR", "model_file"), ("MP", "matrix_file")):
        cand = kinds.filter(F.col("kind") == kind)
        by_slug = None
        if kind != "MP":
            by_slug = leaders.alias("b").join(cand.alias("c"), (F.col("b.ano") == F.col("c.ano")) & (F.col("b.reg_slug") == F.col("c.reg_slug"))).groupBy(
                F.col("b.file").alias("booklet")).agg(F.min("c.file").alias("by_slug"))
        left = leaders.select(F.col("file").alias("id"), F.col("ano").alias("key"), "toks")
        right = cand.select(F.col("file").alias("id"), F.col("ano").alias("key"), "toks")
        sim = similar_pairs(left, right)
        ranked = sim.withColumn("r", F.row_number().over(Window.partitionBy("l_id").orderBy(F.col("jaccard").desc(), "r_id")))
        top2 = ranked.filter("r <= 2").groupBy("l_id").agg(
            F.max(F.when(F.col("r") == 1, F.col("r_id"))).alias("best"),
            F.max(F.when(F.col("r") == 1, F.col("jaccard"))).alias("best_j"),
            F.max(F.when(F.col("r") == 2, F.col("jaccard"))).alias("second_j"),
        )
        clear = top2.filter(F.col("second_j").isNull() | (F.col("best_j") - F.col("second_j") >= PAIR_MARGIN))
        chosen = leaders.select(F.col("file").alias("booklet")).join(
            clear.select(F.col("l_id").alias("booklet"), F.col("best").alias("by_name")), "booklet", "left")
        if by_slug is not None:
            chosen = chosen.join(by_slug, "booklet", "left").withColumn(col, F.coalesce("by_slug", "by_name"))
        else:
            chosen = chosen.withColumn(col, F.col("by_name"))
        chosen = chosen.select("booklet", col)
        out = chosen if out is None else out.join(chosen, "booklet", "left")
    shared = booklets.join(leader, ["ano", "slug"]).join(out.withColumnRenamed("booklet", "leader"), "leader", "left")
    return shared.select(F.col("file").alias("booklet"), "ano", "slug", "curso", "grau", "area", "key_file", "model_file", "matrix_file")


def pair_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs(read_table(spark, tables_dir, "exam_lines"), read_table(spark, tables_dir, "table_cells"),
                 read_table(spark, tables_dir, "rule_sets"))


# ---------------------------------------------------------------- tables of questions

def question_tables(blocks: DataFrame, tables: DataFrame, places: DataFrame) -> DataFrame:
    """(file, block_no, tables): each table goes to the question whose heading comes last before it.

    Headings are counted in reading order within the table's page; a table above all of them
    belongs to the question that runs on from an earlier page.
    """
    nth = F.row_number().over(Window.partitionBy("file", "first_page").orderBy("first_line"))
    starts = blocks.select("file", "block_no", F.struct(F.col("first_page").alias("page"), nth.alias("headings")).alias("start"))
    placed = tables.join(places, ["file", "page", "table_seq"]).withColumn("at", F.struct("page", "headings"))
    owner = placed.join(starts, "file").filter(F.col("start") <= F.col("at")).groupBy("file", "page", "table_seq").agg(
        F.max_by("block_no", "start").alias("block_no"), F.first("markdown").alias("markdown"), F.first("text").alias("text"))
    return owner.groupBy("file", "block_no").agg(F.array_sort(F.collect_list(F.struct("page", "table_seq", "markdown", "text"))).alias("tables"))


# ---------------------------------------------------------------- assembly and validation

def assemble(spark: SparkSession, lines: DataFrame, boxes: DataFrame, cells: DataFrame, rule_sets: DataFrame,
             work: str | None = None, paired: DataFrame | None = None) -> DataFrame:
    """One nested question record per block, with its key token and illegibility flag for validation.

    Each stage is written once to ``work`` (shared storage) and read back,
    so the joins below start from compact tables rather than re-deriving
    lines, keys and pairings from the raw inputs. ``paired`` is the result of
    ``pairs`` if it is known already.
    """
    work = work or run_folder(spark, "extraction_stages")
    clean = materialise(cleaned(lines), f"{work}/clean")
    bl = materialise(block_lines(clean, all_blocks(clean)), f"{work}/blocks")
    opts = materialise(options(bl), f"{work}/options")
    text = materialise(passage_and_stem(bl, opts), f"{work}/text")
    if paired is None:
        paired = materialise(pairs(lines, cells, rule_sets, f"{work}/pairing"), f"{work}/pairs")
    keys = materialise(answer_entries(lines), f"{work}/keys")
    models = materialise(model_answer_parts(lines), f"{work}/models")
    items = materialise(matrix_rows(cells), f"{work}/matrix")
    versions = matrix_versions(items, keys).filter("kept")
    matrix = items.join(versions.select("file", "versao"), ["file", "versao"]).select(
        F.col("file").alias("matrix_file"), F.col("item").alias("numero"), F.lit("objetiva").alias("tipo"),
        "competencia", "habilidade", "objetos"
    )
    pages = materialise(media(boxes), f"{work}/media").select(F.col("file").alias("booklet"), F.col("page").alias("pagina"), "tipo")
    illegible = materialise(triage(lines).filter("needs_ocr"), f"{work}/illegible").select(
        F.col("file").alias("booklet"), F.col("page").alias("bad_page"))

    q = bl.select("file", "block_no", "tipo", "numero", "ocr", "first_page", "last_page", "lines").join(
        text, ["file", "block_no"]).join(opts, ["file", "block_no"], "left")
    q = q.withColumnRenamed("file", "booklet").join(paired, "booklet", "left")
    essays = Window.partitionBy("booklet", "tipo").orderBy("block_no")
    q = q.withColumn("essay_ordinal", F.when(F.col("tipo") == "discursiva", F.row_number().over(essays)))
    k = keys.select(F.col("file").alias("key_file"), "numero", F.lit("objetiva").alias("tipo"), F.col("token").alias("key_token"),
                    F.col("gabarito").alias("key_letter"), F.col("anulada").alias("key_annulled"))
    q = q.join(k, ["key_file", "numero", "tipo"], "left")
    m = models.select(F.col("file").alias("model_file"), F.col("ordinal").alias("essay_ordinal"), F.col("texto").alias("padrao"))
    q = q.join(m, ["model_file", "essay_ordinal"], "left")
    q = q.join(matrix, ["matrix_file", "numero", "tipo"], "left")
    in_range = (F.col("pagina") >= F.col("first_page")) & (F.col("pagina") <= F.col("last_page"))
    med = q.select("booklet", "block_no", "first_page", "last_page").join(pages, "booklet").filter(in_range).groupBy(
        "booklet", "block_no").agg(F.array_sort(F.collect_list(F.struct(
            F.col("pagina").cast("int").alias("pagina"), F.col("tipo").alias("tipo"),
            F.lit("pendente").alias("conversao"), F.lit(None).cast("string").alias("conteudo")))).alias("midia"))
    bad = q.select("booklet", "block_no", "first_page", "last_page", "ocr").join(illegible, "booklet").filter(
        ~F.col("ocr") & (F.col("bad_page") >= F.col("first_page")) & (F.col("bad_page") <= F.col("last_page"))
    ).select("booklet", "block_no").distinct().withColumn("illegible", F.lit(True))
    held = materialise(question_tables(bl, markdown_tables(cells, boxes), table_places(boxes)), f"{work}/tables")
    q = q.join(med, ["booklet", "block_no"], "left").join(bad, ["booklet", "block_no"], "left").join(
        held.withColumnRenamed("file", "booklet"), ["booklet", "block_no"], "left")
    tables = F.coalesce("tables", F.array().cast(held.schema["tables"].dataType))
    as_media = F.transform(tables, lambda t: F.struct(t["page"].cast("int").alias("pagina"), F.lit("tabela").alias("tipo"),
                                                      F.lit("markdown").alias("conversao"), t["markdown"].alias("conteudo")))
    # A page flagged for its lines alone needs no conversion once its table has been read.
    pending = F.filter(F.coalesce("midia", F.array().cast(MEDIA)), lambda m: (m["tipo"] == "imagem") | ~F.exists(
        tables, lambda t: t["page"] == m["pagina"]))
    q = q.withColumn("midia", F.concat(as_media, pending).cast(MEDIA)).withColumn(
        "tabelas_texto", F.array_join(F.transform(tables, lambda t: t["text"]), " "))

    fg = F.when(F.col("tipo") == "objetiva", F.col("numero") <= 8).otherwise(F.col("numero") <= 2)
    componente = F.when(fg, "FG").otherwise("CE")
    ident = F.format_string("%d-%s-%s-%s%02d", F.col("ano"), F.col("slug"), F.lower(componente),
                            F.when(F.col("tipo") == "objetiva", "q").otherwise("d"), F.col("numero"))
    alts = F.coalesce(F.col("alternativas"), F.create_map().cast("map<string,string>"))
    record = q.select(
        ident.alias("id"), "ano", "area", "curso", "grau", componente.alias("componente"),
        F.col("tipo").alias("tipo_questao"), "numero",
        F.coalesce(F.col("key_annulled"), F.lit(False)).alias("anulada"),
        "texto_base", "enunciado", alts.alias("alternativas"),
        F.col("key_letter").alias("gabarito"), F.col("padrao").alias("padrao_resposta"),
        (F.size("midia") > 0).alias("tem_midia_nao_textual"), "midia", "tabelas_texto",
        F.coalesce("objetos", F.array().cast("array<string>")).alias("objetos_conhecimento"),
        F.when(F.col("competencia").isNotNull(), F.array("competencia")).otherwise(F.array().cast("array<string>")).alias("competencias"),
        F.when(F.col("habilidade").isNotNull(), F.array("habilidade")).otherwise(F.array().cast("array<string>")).alias("habilidades"),
        F.when(F.col("competencia").isNotNull(), "oficial").otherwise("ausente").alias("fonte_metadados"),
        F.struct(F.col("booklet").alias("pdf"), F.col("first_page").alias("pagina_inicio"), F.col("last_page").alias("pagina_fim"),
                 F.col("key_file").alias("pdf_gabarito"), F.col("model_file").alias("pdf_padrao_resposta")).alias("origem"),
        F.when(F.col("ocr"), "ocr").otherwise("texto").alias("extracao"),
        F.lit(EXTRACTOR_VERSION).alias("extrator_versao"),
        "block_no", "key_token", F.coalesce("illegible", F.lit(False)).alias("illegible"),
    )
    return record


def with_reasons(records: DataFrame) -> DataFrame:
    """First failing check: illegible, empty stem, options, key; then ids repeated within a booklet (first block wins)."""
    n_opts = F.size("alternativas")
    letter = F.col("gabarito")
    objective = F.col("tipo_questao") == "objetiva"
    reason = (
        F.when(F.col("illegible"), "texto_ilegivel_encoding_pdf (requer OCR)")
        .when(F.trim(F.coalesce("enunciado", F.lit(""))) == "", "enunciado_vazio")
        .when(objective & ~n_opts.isin(4, 5), F.format_string("alternativas_incompletas(%d)", n_opts))
        .when(objective & F.col("key_token").isNull(), "sem_gabarito")
        .when(objective & letter.isNotNull() & ~F.map_contains_key("alternativas", letter),
              F.format_string("gabarito_%s_sem_alternativa", letter))
    )
    r = records.withColumn("motivo", reason)
    first = F.row_number().over(Window.partitionBy("origem.pdf", "id").orderBy("block_no"))
    return r.withColumn("motivo", F.when(first > 1, F.coalesce("motivo", F.lit("id_duplicado"))).otherwise(F.col("motivo")))


def coverage(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Per booklet: valid objective items over key entries that are a letter or ANULADA (1.0 without any)."""
    keys = keys.filter(F.col("gabarito").isNotNull() | F.col("anulada")).groupBy("file").agg(
        F.count("*").alias("key_items"))
    valid = records.filter(F.col("motivo").isNull() & (F.col("tipo_questao") == "objetiva")).groupBy("origem.pdf").agg(
        F.count("*").alias("valid_objective")).withColumnRenamed("pdf", "booklet")
    per = records.select(F.col("origem.pdf").alias("booklet"), F.col("origem.pdf_gabarito").alias("key_file"),
                         (F.col("extracao") == "ocr").alias("ocr")).groupBy("booklet", "key_file").agg(F.max("ocr").alias("ocr"))
    out = per.join(valid, "booklet", "left").join(keys.withColumnRenamed("file", "key_file"), "key_file", "left")
    cov = F.when(F.coalesce("key_items", F.lit(0)) == 0, F.lit(1.0)).otherwise(
        F.coalesce("valid_objective", F.lit(0)) / F.col("key_items"))
    return out.select("booklet", "ocr", F.coalesce("valid_objective", F.lit(0)).alias("valid_objective"),
                      F.coalesce("key_items", F.lit(0)).alias("key_items"), cov.alias("coverage"))


def gated(records: DataFrame, cov: DataFrame, minimum: float = MIN_OCR_COVERAGE) -> DataFrame:
    """Reject every valid row of an OCR booklet whose coverage is below the minimum."""
    low = cov.filter(F.col("ocr") & (F.col("coverage") < minimum)).select(
        "booklet", F.format_string("ocr_cobertura_insuficiente(%.2f)", F.col("coverage")).alias("gate"))
    j = records.join(low, records["origem.pdf"] == low["booklet"], "left")
    return j.withColumn("motivo", F.coalesce("motivo", "gate")).drop("booklet", "gate")


def checked_records(spark: SparkSession, lines: DataFrame, boxes: DataFrame, cells: DataFrame, rule_sets: DataFrame,
                    work: str, paired: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Assembled records with the first failing check of each, and every booklet's coverage; both written once under ``work``."""
    records = materialise(with_reasons(assemble(spark, lines, boxes, cells, rule_sets, work, paired)), f"{work}/assembled")
    cov = materialise(coverage(records, spark.read.parquet(f"{work}/keys")), f"{work}/coverage")
    return materialise(gated(records, cov), f"{work}/gated"), cov


def exam_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ...]:
    """Text lines, page boxes, table cells and rules of the exam files."""
    return tuple(read_table(spark, tables_dir, name) for name in ("exam_lines", "page_boxes", "table_cells", "rule_sets"))


def assemble_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assemble(spark, *exam_tables(spark, tables_dir)).drop("block_no", "key_token", "illegible")


def validate_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = with_reasons(assemble(spark, *exam_tables(spark, tables_dir)))
    return r.select("id", F.col("origem.pdf").alias("pdf"), "numero", "tipo_questao", F.col("motivo").isNull().alias("valid"), "motivo")


def coverage_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, _ = checked_records(spark, *exam_tables(spark, tables_dir), run_folder(spark, "coverage_gate"))
    return g.select("id", F.col("origem.pdf").alias("pdf"), "extracao", F.col("motivo").isNull().alias("valid"), "motivo")


def report(records: DataFrame, cov: DataFrame, lines: DataFrame, work: str) -> DataFrame:
    """Per booklet: OCR pages, coverage, valid and rejected counts, key items, model answers, key-matrix agreement.

    ``work`` holds the keys and matrix items that the records were assembled from.
    """
    ocr_pages = lines.filter("is_ocr").groupBy(F.col("file").alias("booklet")).agg(F.countDistinct("page").alias("ocr_pages"))
    counts = records.groupBy(F.col("origem.pdf").alias("booklet")).agg(
        F.count_if(F.col("motivo").isNull()).alias("valid"), F.count_if(F.col("motivo").isNotNull()).alias("rejected"),
        F.count_if(F.col("padrao_resposta").isNotNull()).alias("model_answers"),
    )
    items, keys = (lines.sparkSession.read.parquet(f"{work}/{name}") for name in ("matrix", "keys"))
    agree = matrix_versions(items, keys).select(
        F.replace(F.col("file"), F.lit("_MP_"), F.lit("_GB_")).alias("key_file"),
        F.col("agreements").alias("key_matrix_agreements"), (F.col("items") - F.col("agreements")).alias("key_matrix_disagreements"))
    files = records.select(F.col("origem.pdf").alias("booklet"), F.col("origem.pdf_gabarito").alias("key_file")).distinct()
    out = files.join(counts, "booklet").join(cov.select("booklet", "coverage", "key_items"), "booklet", "left").join(
        ocr_pages, "booklet", "left").join(agree, "key_file", "left")
    return out.select("booklet", F.coalesce("ocr_pages", F.lit(0)).alias("ocr_pages"), "coverage", "valid", "rejected",
                      "key_items", "model_answers", F.coalesce("key_matrix_agreements", F.lit(0)).alias("key_matrix_agreements"),
                      F.coalesce("key_matrix_disagreements", F.lit(0)).alias("key_matrix_disagreements"))


def extraction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, work = exam_tables(spark, tables_dir), run_folder(spark, "extraction_report")
    return report(*checked_records(spark, *tables, work), tables[0], work)


def best_booklets(records: DataFrame) -> DataFrame:
    """Per year and course slug, the booklet with most valid questions (first name on ties); 2025 keeps its first."""
    per = records.groupBy("ano", F.regexp_extract("id", r"^\d{4}-(.*)-(?:fg|ce)-[qd]\d+$", 1).alias("slug"),
                          F.col("origem.pdf").alias("booklet")).agg(F.count_if(F.col("motivo").isNull()).alias("valid"))
    first = F.row_number().over(Window.partitionBy("ano", "slug").orderBy("booklet"))
    eligible = per.withColumn("first", first == 1).filter((F.col("ano") != 2025) | F.col("first"))
    best = eligible.groupBy("ano", "slug").agg(F.min_by("booklet", F.struct((-F.col("valid")).alias("v"), F.col("booklet"))).alias("chosen"))
    out = per.join(best, ["ano", "slug"], "left")
    return out.select("ano", "slug", "booklet", "valid", (F.col("booklet") == F.col("chosen")).alias("kept"))


def best_booklet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_booklets(checked_records(spark, *exam_tables(spark, tables_dir), run_folder(spark, "best_booklet"))[0])


def without_rivals(records: DataFrame) -> DataFrame:
    """``records`` with the questions of every booklet that a better one of the same exam replaces marked as rejected."""
    kept = best_booklets(records).filter("kept").select(F.col("booklet").alias("kept_pdf"))
    joined = records.join(kept, records["origem.pdf"] == kept["kept_pdf"], "left")
    reason = F.when(F.col("kept_pdf").isNull(), F.coalesce("motivo", F.lit("caderno_ignorado"))).otherwise(F.col("motivo"))
    return joined.withColumn("motivo", reason).drop("kept_pdf")


def rejected_questions(records: DataFrame) -> DataFrame:
    return records.filter(F.col("motivo").isNotNull()).select("id", "motivo", "origem", F.col("origem.pagina_inicio").alias("pagina"))


def valid_questions(records: DataFrame) -> DataFrame:
    return records.filter(F.col("motivo").isNull()).drop("motivo", "block_no", "key_token", "illegible")


def extract_questions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole extraction: valid questions of the kept booklets, with rejects and a per-file report written beside.

    Booklets passed over for a better one are reported too; their questions are rejects.
    """
    folder = out or run_folder(spark, "extraction")
    tables = exam_tables(spark, tables_dir)
    gated_records, cov = checked_records(spark, *tables, f"{folder}/stages")
    records = materialise(without_rivals(gated_records), f"{folder}/checked")
    report(records, cov, tables[0], f"{folder}/stages").write.mode("errorifexists").parquet(f"{folder}/report")
    rejected_questions(records).write.mode("errorifexists").parquet(f"{folder}/rejected")
    return materialise(valid_questions(records), f"{folder}/questions")
