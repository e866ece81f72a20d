"""Exam asset catalogue and course resolution.

Fetched portal pages become a manifest of exam PDFs (booklets, answer keys,
model answers, skills matrices); file names are matched to the ordered course
registry, to the course name printed in a booklet's running headers, and
paired across document types by course slug or name similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import fold_accents, portuguese_stop_words
from tessera.session import run_folder
from tessera.sources.tables import read_table

# An anchor element and everything up to its closing tag. A quoted attribute value may hold ``>`` and the other quote.
ATTRIBUTE = r"""(?:"[^"]*"|'[^']*'|[^"'>])"""
ANCHOR = rf"(?is)<a(\s{ATTRIBUTE}*)>(.*?)</a\s*>"
# The href among an anchor's attributes: other attributes first, then its value in either quotes or bare.
HREF = r"""(?is)^(?:\s+(?!href\s*=)[^\s=]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"']+))?)*\s+href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))"""
HIDDEN = r"(?s)<!--.*?(?:-->|$)"
# Named characters that addresses and labels on the portal may hold; the ampersand comes last.
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&nbsp;": "\u00A0", "&amp;": "&"}
PDF_HREF = r"(?i)\.pdf(\?|$)"
OTHER_AREA = "Outras áreas"
# Degrees by the word, or start of a word, that names them in a course or file name.
DEGREE_BY_WORD = {"licenciatura": "Licenciatura", "tecnolog": "Tecnólogo", "tecnico": "Tecnólogo", "bacharel": "Bacharelado"}
BACHELOR = "Bacharelado"


# ---------------------------------------------------------------- links

def decoded(html: Column) -> Column:
    """Text of an attribute or element with its character references written out."""
    codes = F.regexp_extract_all(html, F.lit(r"&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});"), F.lit(0))

    def character(code: Column) -> Column:
        digits = F.regexp_extract(code, "([0-9a-fA-F]+);", 1)
        number = F.when(code.rlike("^&#[xX]"), F.conv(digits, 16, 10)).otherwise(digits).cast("int")
        # as UTF-16, since ``char`` knows Latin-1 only
        pair = F.concat(F.lpad(F.hex(F.shiftright(number - 0x10000, 10) + 0xD800), 4, "0"), F.lpad(F.hex((number - 0x10000).bitwiseAND(F.lit(0x3FF)) + 0xDC00), 4, "0"))
        return F.decode(F.unhex(F.when(number < 0x10000, F.lpad(F.hex(number), 4, "0")).otherwise(pair)), "UTF-16BE")

    text = F.aggregate(F.array_distinct(codes), html, lambda t, code: F.replace(t, code, character(code)))
    for name, letter in ENTITIES.items():
        text = F.replace(text, F.lit(name), F.lit(letter))
    return text


def links(pages: DataFrame) -> DataFrame:
    """(page_url, fetched_at, pos, url, label) for every PDF anchor of every fetch, in document order."""
    shown = F.regexp_replace("html", HIDDEN, "")
    anchors = F.arrays_zip(F.regexp_extract_all(shown, F.lit(ANCHOR), 1).alias("attributes"), F.regexp_extract_all(shown, F.lit(ANCHOR), 2).alias("inner"))
    value = lambda a: decoded(F.concat(*[F.regexp_extract(a["attributes"], HREF, k) for k in (1, 2, 3)]))
    hrefs = F.transform(anchors, lambda a: F.struct(value(a).alias("href"), a["inner"].alias("inner")))
    kept = pages.select("page_url", "fetched_at", F.filter(hrefs, lambda x: x["href"].rlike(PDF_HREF)).alias("a"))
    exploded = kept.select("page_url", "fetched_at", F.posexplode("a").alias("i", "x"))
    text = F.regexp_replace(decoded(F.regexp_replace(F.col("x.inner"), rf"<{ATTRIBUTE}*>", "")), r"(?U)\s+", " ")
    return exploded.select(
        "page_url", "fetched_at", (F.col("i") + 1).cast("int").alias("pos"),
        F.regexp_replace(F.col("x.href"), "^http://", "https://").alias("url"),
        F.trim(text).alias("label"),
    )


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links(read_table(spark, tables_dir, "portal_pages"))


# ---------------------------------------------------------------- classification

def _last_segment(u: Column) -> Column:
    return F.regexp_extract(u, r"([^/?]*)(\?.*)?$", 1)


def classify(link_rows: DataFrame) -> DataFrame:
    """Document type, variant, booklet version and year of each PDF link."""
    u, lab = F.lower("url"), F.lower("label")
    tipo = (
        F.when(u.contains("/gabaritos/"), "gabarito")
        .when(u.contains("/padrao_resposta/"), "padrao")
        .when(u.contains("/provas/"), "prova")
        .when(lab.contains("padr") | u.contains("padrao") | u.contains("/pr_") | u.contains("pad_resp") | u.contains("prd_"), "padrao")
        .when(lab.contains("gabarito") | _last_segment(u).contains("gab") | u.contains("_gb_"), "gabarito")
        .otherwise("prova")
    )
    def has(word: str) -> Column:
        return lab.contains(word) | u.contains(word)

    variante = F.when(has("libras"), "libras").when(has("ampliada"), "ampliada").when(has("ledor"), "ledor").otherwise("normal")
    from_url = F.regexp_extract(u, r"(?:_pv|_gb|_prova|_gabarito)_?(\d+)\.pdf", 1)
    from_label = F.regexp_extract(F.col("label"), r"(\d+)$", 1)
    versao = F.when(from_url != "", from_url).when(from_label != "", from_label).cast("int")
    year_url = F.regexp_extract(F.col("url"), r"/(20\d\d)[/_]", 1)
    year_page = F.regexp_extract(F.col("page_url"), r"/edicoes/(\d{4})/", 1)
    ano = F.when(year_url != "", year_url).when(year_page != "", year_page).cast("int")
    return link_rows.select(
        "page_url", "fetched_at", "pos", "url", "label",
        tipo.alias("tipo"), variante.alias("variante"), versao.alias("versao"), ano.alias("ano"),
    )


def classify_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify(links(read_table(spark, tables_dir, "portal_pages"))).drop("label")


# ---------------------------------------------------------------- manifest

def manifest(classified: DataFrame) -> DataFrame:
    """One entry per url: the first sighting, with variant and label replaced by the first normal sighting.

    Both choices are ``min_by`` over the sighting order (fetched_at, page_url,
    pos) and combine map-side; no window or sort of the sightings is needed.
    """
    order = F.struct("fetched_at", "page_url", "pos")
    normal_order = F.when(F.col("variante") == "normal", order)
    per_url = classified.groupBy("url").agg(
        F.min_by(F.struct("ano", "tipo", "versao", "variante", "label"), order).alias("first"),
        F.min_by(F.struct("variante", "label"), normal_order).alias("normal"),
        F.min(normal_order).alias("normal_at"),
    )
    replace = (F.col("first.variante") != "normal") & F.col("normal_at").isNotNull()
    return per_url.select(
        "url",
        F.col("first.ano").alias("ano"),
        F.col("first.tipo").alias("tipo"),
        F.when(replace, F.col("normal.variante")).otherwise(F.col("first.variante")).alias("variante"),
        F.col("first.versao").alias("versao"),
        F.when(replace, F.col("normal.label")).otherwise(F.col("first.label")).alias("rotulo"),
        _last_segment(F.col("url")).alias("arquivo"),
    )


def build_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest(classify(links(read_table(spark, tables_dir, "portal_pages"))))


def select(entries: DataFrame, ano: int | None = None, tipos: list[str] | None = None,
           variantes: list[str] | None = ("normal",)) -> DataFrame:
    out = entries
    if ano is not None:
        out = out.filter(F.col("ano") == ano)
    if tipos:
        out = out.filter(F.col("tipo").isin(list(tipos)))
    if variantes:
        out = out.filter(F.col("variante").isin(list(variantes)))
    return out


def not_stored(selected: DataFrame, stored_files: DataFrame) -> DataFrame:
    stored = stored_files.select(F.col("file").alias("arquivo")).distinct()
    return selected.join(stored, "arquivo", "left_anti").select("url", "arquivo", "ano", "tipo", "variante")


def select_assets(spark: SparkSession, tables_dir: str, ano: int | None = None, tipos: list[str] | None = None,
                  variantes: list[str] | None = ("normal",), report_folder: str | None = None) -> DataFrame:
    """Selected manifest files not yet stored; the number selected is written as a one-row report."""
    folder = report_folder or run_folder(spark, "select_assets")
    chosen = select(build_manifest(spark, tables_dir), ano, tipos, variantes)
    chosen.agg(F.count("*").alias("selected")).write.mode("errorifexists").parquet(f"{folder}/selected")
    return not_stored(chosen, read_table(spark, tables_dir, "exam_lines"))


def catalog_assets(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the manifest (ordered by year, type, file) and the default list still to fetch."""
    folder = out or run_folder(spark, "catalog")
    entries = build_manifest(spark, tables_dir)
    entries.orderBy("ano", "tipo", "arquivo").write.mode("errorifexists").parquet(f"{folder}/manifest")
    written = spark.read.parquet(f"{folder}/manifest")
    not_stored(select(written), read_table(spark, tables_dir, "exam_lines")).write.mode("errorifexists").parquet(f"{folder}/to_fetch")
    return written


# ---------------------------------------------------------------- registry and areas

def normalised_name(col: Column) -> Column:
    """File or course name as lower-case ASCII words: .pdf dropped, accents folded, _ and - as spaces."""
    t = F.regexp_replace(col, r"(?i)\.pdf$", "")
    t = F.lower(fold_accents(t))
    t = F.regexp_replace(t, r"[_\-\s]+", " ")
    return F.trim(t)


def rules(rule_sets: DataFrame, name: str) -> DataFrame:
    return rule_sets.filter(F.col("rule_set") == name).select("priority", "pattern", "slug", "label", "degree")


def first_rule(names: DataFrame, name_col: str, rule_rows: DataFrame, keys: list[str]) -> DataFrame:
    """For each row, the matching rule (regex found in ``name_col``) of lowest priority, as struct ``r``.

    The rule table is a small fixed set, joined on the match itself.
    """
    renamed = rule_rows.select(*[F.col(c).alias("rule_" + c) for c in ("priority", "pattern", "slug", "label", "degree")])
    matched = names.join(renamed, F.expr(f"regexp({name_col}, rule_pattern)"), "left")
    rule = F.struct(*[F.col("rule_" + c).alias(c) for c in ("priority", "slug", "label", "degree")])
    return matched.groupBy(*keys).agg(F.min_by(rule, F.col("rule_priority")).alias("r"))


def registry_matches(files: DataFrame, rule_sets: DataFrame) -> DataFrame:
    names = files.select("file").distinct().withColumn("normalised", normalised_name(F.col("file")))
    best = first_rule(names, "normalised", rules(rule_sets, "course_registry"), ["file", "normalised"])
    return best.select(
        "file", "normalised", F.col("r.priority").alias("priority"), F.col("r.slug").alias("slug"),
        F.col("r.label").alias("curso"), F.col("r.degree").alias("grau"),
    )


def match_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_matches(read_table(spark, tables_dir, "exam_lines"), read_table(spark, tables_dir, "rule_sets"))


# ---------------------------------------------------------------- running headers

def title_case(col: Column) -> Column:
    """Each letter after a non-letter upper-case, the others lower-case."""
    pieces = F.split(F.lower(col), r"(?<=[^\p{L}])(?=\p{L})")
    return F.array_join(F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 20))), "")


def header_names(lines: DataFrame, min_sightings: int = 4) -> DataFrame:
    """(file, header_name, sightings): the course name printed beside page numbers of a booklet."""
    pv = lines.filter(F.col("file").contains("_PV_") & F.col("page").between(3, 16))
    page = Window.partitionBy("file", "page")
    ranked = pv.withColumn("i", F.row_number().over(page.orderBy("line_no"))).withColumn(
        "n", F.count("*").over(page)
    ).withColumn("t", F.trim("text"))
    ranked = ranked.withColumn("next_t", F.lead("t").over(page.orderBy("line_no")))
    looked = (F.col("i") <= 3) | (F.col("i") > F.col("n") - 3)
    next_looked = (F.col("i") + 1 <= 3) | (F.col("i") + 1 > F.col("n") - 3)
    noise = (
        F.col("next_t").rlike(r"^\d+$") | (F.col("next_t") == "RASCUNHO") | (F.col("next_t") == "Área livre")
        | F.col("next_t").startswith("VALIDINEP")
    )
    cand = ranked.filter(
        looked & next_looked & F.col("t").rlike(r"^\d+$") & F.col("next_t").isNotNull()
        & F.length("next_t").between(3, 70) & ~noise
    )
    per_name = cand.groupBy("file", F.col("next_t").alias("name")).agg(
        F.count("*").alias("seen"), F.min("line_no").alias("first_line")
    )
    best = per_name.groupBy("file").agg(
        F.max_by(F.struct("name", "seen"), F.struct(F.col("seen"), -F.col("first_line"))).alias("b")
    )
    all_files = lines.filter(F.col("file").contains("_PV_")).select("file").distinct()
    out = all_files.join(best, "file", "left")
    name = F.when(F.col("b.seen") >= min_sightings, F.col("b.name"))
    all_caps = (F.upper(name) == name) & (F.lower(name) != name)
    return out.select(
        "file",
        F.when(all_caps, title_case(name)).otherwise(name).alias("header_name"),
        F.coalesce(F.col("b.seen"), F.lit(0)).cast("bigint").alias("sightings"),
    )


def running_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return header_names(read_table(spark, tables_dir, "exam_lines"))


# ---------------------------------------------------------------- course resolution

def title_words(name: Column, without: str = r"^(bacharel|licenciatura)") -> Column:
    """The words of a course name that tell courses apart: no remarks in parentheses, stop words or ``without``."""
    plain = normalised_name(F.regexp_replace(name, r"\([^)]*\)?", " "))
    common = F.array(*[F.lit(w) for w in portuguese_stop_words()])
    return F.filter(F.split(plain, " "), lambda w: (w != "") & ~F.array_contains(common, w) & ~w.rlike(without))


def named_degree(text: Column) -> Column:
    """The degree that a name mentions, else null."""
    mentioned = F.regexp_extract(normalised_name(text), r"\b(" + "|".join(DEGREE_BY_WORD) + ")", 1)
    known = F.create_map(*[F.lit(x) for pair in DEGREE_BY_WORD.items() for x in pair])
    return F.try_element_at(known, mentioned)


def registered_courses(files: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """Each file's registered course; a file that names another degree belongs to a course of its own.

    The registry lists most courses once, but some are examined for two degrees in the same year.
    """
    found = registry_matches(files, rule_sets)
    own = named_degree(F.col("file"))
    other = F.col("slug").isNotNull() & (own != F.col("grau"))
    slug = F.concat_ws("-", "slug", F.lower(fold_accents(own)))
    return found.withColumns({"slug": F.when(other, slug).otherwise(F.col("slug")), "grau": F.when(other, own).otherwise(F.col("grau"))})


def resolved_courses(lines: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """Course, degree, slug and area of each booklet: registry, else running header, else file name."""
    booklets = lines.filter(F.col("file").contains("_PV_")).select("file").distinct()
    named = registered_courses(booklets, rule_sets).join(header_names(lines).select("file", "header_name"), "file", "left")
    file_title = F.initcap(normalised_name(F.regexp_replace("file", r"^\d{4}_PV_", "")))
    # The sources in order of trust; the first that knows the course gives its name.
    sources = [("registro", F.col("curso")), ("cabecalho", F.col("header_name")), ("arquivo", file_title)]
    found = F.coalesce(*[F.when(name.isNotNull(), F.struct(F.lit(s).alias("source"), name.alias("curso"))) for s, name in sources])
    named = named.select("file", "slug", "grau", found.alias("found")).select("file", "slug", "grau", "found.*")
    # a bachelor's course seldom says so
    named = named.withColumn("grau", F.coalesce("grau", named_degree(F.col("file")), named_degree(F.col("curso")), F.lit(BACHELOR)))
    teaching = F.when(F.col("grau") == "Licenciatura", F.array(F.lit("licenciatura"))).otherwise(F.array())
    derived = F.array_join(F.concat(title_words(F.col("curso")), teaching), "-")
    resolved = named.withColumn("slug", F.coalesce("slug", derived))
    areas = rules(rule_sets, "area_rules")
    with_area = first_rule(resolved.withColumn("n", normalised_name(F.col("curso"))), "n", areas, ["file", "curso", "grau", "slug", "source"])
    return with_area.select("file", "curso", "grau", "slug", F.coalesce(F.col("r.label"), F.lit(OTHER_AREA)).alias("area"), "source")


def resolve_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolved_courses(read_table(spark, tables_dir, "exam_lines"), read_table(spark, tables_dir, "rule_sets"))
