"""Extraction rules on small made-up exam lines, plus whole-job invariants on sf0.01."""

from pyspark.sql import functions as F

from tessera.plans import extract as X
from tessera.plans.layout import table_places


def block(spark, texts, ocr=False):
    # Made-up question block lines.
    lines = [(i + 1, 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        [("f.pdf", 1, "objetiva", 1, ocr, lines)],
        "file string, block_no int, tipo string, numero int, ocr boolean, lines array<struct<line_no:int,page:int,text:string>>",
    )


def test_options_join_continuation_lines(spark):
    df = block(spark, ["Texto do enunciado.", "A começa", "e continua", "B b", "C c", "D d", "E e"])
    r = X.options(df).first()
    assert r.options_start == 1
    assert r.alternativas == {"A": "começa e continua", "B": "b", "C": "c", "D": "d", "E": "e"}


def test_options_need_four_or_five(spark):
    assert X.options(block(spark, ["A um", "B dois", "C três"])).first().alternativas == {}


def test_ocr_bullets_only_in_ocr_blocks(spark):
    texts = ["Assinale a opção correta.", "O primeira", "O segunda", "O terceira", "O quarta", "O quinta"]
    assert X.options(block(spark, texts, ocr=False)).first().alternativas == {}
    got = X.options(block(spark, texts, ocr=True)).first().alternativas
    assert got == {"A": "primeira", "B": "segunda", "C": "terceira", "D": "quarta", "E": "quinta"}


def test_passage_ends_at_last_citation(spark):
    df = block(spark, [" Um texto de apoio.", " Disponível em: http://exemplo.test.", " A partir do texto, avalie."])
    r = X.passage_and_stem(df, X.options(df)).first()
    assert r.texto_base == "Um texto de apoio.\n\nDisponível em: http://exemplo.test."
    assert r.enunciado == "A partir do texto, avalie."


def test_ocr_options_mix_letters_and_circles(spark):
    texts = [" Assinale a opção correta.", "O primeira", "B segunda", "O terceira", "que continua", "D quarta", "E quinta", "4", "Curso"]
    r = X.options(block(spark, texts, ocr=True)).first()
    assert r.options_start == 1
    assert r.alternativas == {"A": "primeira", "B": "segunda", "C": "terceira que continua", "D": "quarta", "E": "quinta"}


def test_options_are_the_last_run_and_may_start_on_the_next_line(spark):
    texts = ["A frase inicial.", "B outra", "A", "um", "B dois", "C três", "D quatro"]
    r = X.options(block(spark, texts)).first()
    assert (r.options_start, r.alternativas) == (2, {"A": "um", "B": "dois", "C": "três", "D": "quatro"})


def test_a_closing_source_stays_in_the_stem(spark):
    df = block(spark, ["Leia o texto", "a seguir.", " Acesso em: 2 jan. 2020."])
    r = X.passage_and_stem(df, X.options(df)).first()
    assert (r.texto_base, r.enunciado) == ("", "Leia o texto a seguir.\n\nAcesso em: 2 jan. 2020.")


def test_name_similarity_pairs(spark):
    # Made-up file names and course registry.
    rules = spark.createDataFrame([("course_registry", 1, "x", "s", name, None) for name in ("Gestão de Recursos Humanos", "Direito")],
                                  "rule_set string, priority int, pattern string, slug string, label string, degree string")

    def side(*names):
        files = spark.createDataFrame([(n,) for n in names], "file string")
        return X.with_name_tokens(files, X.short_forms(rules)).select(F.col("file").alias("id"), F.lit(2022).alias("key"), "toks")

    left = side("2022_PV_direito.pdf", "2022_PV_gest_rec_humanos.pdf", "2022_PV_xyz.pdf")
    right = side("2022_GB_gabarito_direito.pdf", "2022_GB_gestao_de_recursos.pdf", "2022_GB_psicologia.pdf", "2022_GB_abc.pdf")
    got = {(r.l_id, r.r_id) for r in X.similar_pairs(left, right).collect()}
    assert got == {("2022_PV_direito.pdf", "2022_GB_gabarito_direito.pdf"), ("2022_PV_gest_rec_humanos.pdf", "2022_GB_gestao_de_recursos.pdf")}


def test_extraction_invariants(spark, sf01):
    assembled = X.assemble(spark, *[spark.read.parquet(f"{sf01}/{t}.parquet") for t in
                                    ("exam_lines", "page_boxes", "table_cells", "rule_sets")])
    checked = X.with_reasons(assembled)
    n = checked.count()
    valid = checked.filter("motivo IS NULL").count()
    assert 0 < valid < n
    # sibling booklets of an exam hold the same ids until the best one is chosen
    assert checked.filter("motivo IS NULL").groupBy("origem.pdf", "id").count().filter("count > 1").count() == 0
    ok = checked.filter("motivo IS NULL AND tipo_questao = 'objetiva'")
    assert ok.filter(~F.size("alternativas").isin(4, 5)).count() == 0
    assert ok.filter(F.col("gabarito").isNotNull() & ~F.map_contains_key("alternativas", F.col("gabarito"))).count() == 0


def test_tables_go_to_the_question_they_follow(spark):
    # Made-up booklet: question 1 runs on from page 1, questions 2 and 3 start on page 2.
    blocks = spark.createDataFrame([("f", 1, 1, 1), ("f", 2, 2, 40), ("f", 3, 2, 60)], "file string, block_no int, first_page int, first_line int")
    tables = spark.createDataFrame([("f", 2, n, f"| {n} |", str(n)) for n in (1, 2, 3)],
                                   "file string, page int, table_seq int, markdown string, text string")
    places = [("table", 50.0, None), ("block", 100.0, "QUESTÃO 2"), ("table", 150.0, None), ("block", 200.0, "QUESTÃO 3"), ("table", 250.0, None)]
    boxes = spark.createDataFrame([("f", 2, n, kind, "text", 40.0, y, 200.0, y + 20, 600.0, 800.0, text) for n, (kind, y, text) in enumerate(places)],
                                  "file string, page int, seq int, kind string, layer string, x0 double, y0 double, x1 double, y1 double, "
                                  "page_width double, page_height double, text string")
    got = {r.block_no: [t.text for t in r.tables] for r in X.question_tables(blocks, tables, table_places(boxes)).collect()}
    assert got == {1: ["1"], 2: ["2"], 3: ["3"]}


def test_the_booklet_with_more_valid_questions_is_kept(spark):
    # Made-up records: the second booklet of one exam has three valid questions, the first two.
    rows = [(2020, f"2020-direito-ce-q{n:02d}", (pdf,), None if ok else "x") for pdf, valid in (("a.pdf", 2), ("b.pdf", 3)) for n, ok in
            ((n, n < valid) for n in range(4))]
    records = spark.createDataFrame(rows, "ano int, id string, origem struct<pdf:string>, motivo string")
    assert {r.booklet: (r.valid, r.kept) for r in X.best_booklets(records).collect()} == {"a.pdf": (2, False), "b.pdf": (3, True)}


def test_each_degree_gets_its_own_answer_key(spark):
    # Made-up files: two degrees of a registered course and two of one that the registry lacks.
    rule = [("course_registry", 1, "quim", "quimica", "Química", "Bacharelado")]
    rules = spark.createDataFrame(rule, "rule_set string, priority int, pattern string, slug string, label string, degree string")
    names = ["quimica", "licenciatura_quimica", "dança", "dança_licenciatura"]
    lines = spark.createDataFrame([(f"2020_{kind}_{n}.pdf", 1, 1, "Texto") for n in names for kind in ("PV", "GB")],
                                  "file string, line_no int, page int, text string")
    cells = spark.createDataFrame([], "file string")
    found = X.pairs(lines, cells, rules).collect()
    assert {r.booklet: r.key_file for r in found} == {f"2020_PV_{n}.pdf": f"2020_GB_{n}.pdf" for n in names}
    assert len({r.slug for r in found}) == 4


def test_source_notes(spark):
    notes = {
        "Disponível em: https://jornal.test/a. Acesso em: 4 ago. 2014.": True, "Acesso em: 12 de março de 2020": True,
        "SILVA, J. Solos. Recife: Editora Azul, 2010.": True, "Folha da Manhã (adaptado).": True,
        "Em 2014, a cidade cresceu.": False, "A partir do texto, avalie as afirmações.": False,
    }
    rows = spark.createDataFrame([(t,) for t in notes], "t string").select("t", X.names_source(F.col("t")).alias("is")).collect()
    assert {r.t: getattr(r, "is") for r in rows} == notes
