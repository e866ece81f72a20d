"""Catalogue jobs against direct Python statements of their rules."""

import re
import unicodedata
from html.parser import HTMLParser

import pytest

from tessera.plans import catalog as C


class Anchors(HTMLParser):
    def __init__(self):
        super().__init__()
        self.out, self.href, self.buf = [], None, None

    def handle_starttag(self, tag, attrs):
        if tag == "a" and dict(attrs).get("href") is not None:
            self.href, self.buf = dict(attrs)["href"], []

    def handle_data(self, data):
        if self.buf is not None:
            self.buf.append(data)

    def handle_endtag(self, tag):
        if tag == "a" and self.buf is not None:
            self.out.append((self.href, " ".join("".join(self.buf).split())))
            self.href, self.buf = None, None


def brute_links(pages):
    out = []
    for p in pages:
        parser = Anchors()
        parser.feed(p["html"])
        kept = [(h, lab) for h, lab in parser.out if re.search(r"\.pdf(\?|$)", h, re.I)]
        for pos, (h, lab) in enumerate(kept, 1):
            out.append((p["page_url"], p["fetched_at"], pos, re.sub("^http://", "https://", h), lab))
    return out


def classify(row):
    page_url, fetched, pos, url, label = row
    u, lab = url.lower(), label.lower()
    last = u.split("?")[0].rsplit("/", 1)[-1]
    if "/gabaritos/" in u:
        tipo = "gabarito"
    elif "/padrao_resposta/" in u:
        tipo = "padrao"
    elif "/provas/" in u:
        tipo = "prova"
    elif "padr" in lab or any(x in u for x in ("padrao", "/pr_", "pad_resp", "prd_")):
        tipo = "padrao"
    elif "gabarito" in lab or "gab" in last or "_gb_" in u:
        tipo = "gabarito"
    else:
        tipo = "prova"
    variante = "normal"
    for v in ("ledor", "ampliada", "libras"):
        if v in lab or v in u:
            variante = v
    m = re.search(r"(?:_pv|_gb|_prova|_gabarito)_?(\d+)\.pdf", u)
    m2 = re.search(r"(\d+)$", label)
    versao = int(m.group(1)) if m else (int(m2.group(1)) if m2 else None)
    y = re.search(r"/(20\d\d)[/_]", url) or re.search(r"/edicoes/(\d{4})/", page_url)
    return (page_url, fetched, pos, url, tipo, variante, versao, int(y.group(1)) if y else None, label)


@pytest.fixture(scope="module", params=["sf01", "odd"])
def pages(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, [r.asDict() for r in spark.read.parquet(f"{folder}/portal_pages.parquet").collect()]


def test_links_classes_manifest(spark, pages):
    folder, rows = pages
    links = brute_links(rows)
    assert sorted(tuple(r) for r in C.extract_links(spark, folder).collect()) == sorted(links)
    classes = [classify(r) for r in links]
    assert sorted(tuple(r) for r in C.classify_assets(spark, folder).collect()) == sorted(c[:8] for c in classes)
    manifest = {}
    for c in sorted(classes, key=lambda c: (c[1], c[0], c[2])):
        url = c[3]
        if url not in manifest:
            manifest[url] = [c[7], c[4], c[5], c[6], c[8]]
        elif manifest[url][2] != "normal" and c[5] == "normal" and not manifest[url][-1:] == ["replaced"]:
            manifest[url][2], manifest[url][4] = "normal", c[8]
    want = {(u, m[0], m[1], m[2], m[3], m[4], u.split("?")[0].rsplit("/", 1)[-1]) for u, m in manifest.items()}
    assert {tuple(r) for r in C.build_manifest(spark, folder).collect()} == want


def norm(name):
    t = re.sub(r"\.pdf$", "", name, flags=re.I)
    t = "".join(c for c in unicodedata.normalize("NFD", t) if unicodedata.category(c) != "Mn").lower()
    return " ".join(re.sub(r"[_\-]+", " ", t).split())


def test_registry(spark, sf01):
    files = {r.file for r in spark.read.parquet(f"{sf01}/exam_lines.parquet").select("file").distinct().collect()}
    rules = sorted((r.priority, r.pattern, r.slug, r.label, r.degree) for r in
                   spark.read.parquet(f"{sf01}/rule_sets.parquet").filter("rule_set = 'course_registry'").collect())
    want = set()
    for f in files:
        n = norm(f)
        hit = next((r for r in rules if re.search(r[1], n)), None)
        want.add((f, n) + ((hit[0], hit[2], hit[3], hit[4]) if hit else (None, None, None, None)))
    assert {tuple(r) for r in C.match_registry(spark, sf01).collect()} == want


def test_links_in_awkward_html(spark):
    # Made-up page: quotes and angle brackets inside attributes, a comment, and character references.
    html = """<!-- <a href="/x/hidden.pdf">no</a> --><a title="a > b" class=c href="http://p.test/o'k.pdf?a=1&amp;b=2">A &amp; <b title='>'>B</b></a>
      <a data-href="/no.pdf">no</a><a href='/q&#39;1.PDF'>caf&#xE9; &#128216;</a><A HREF=/bare.pdf>bare</A><abbr href="/n.pdf">no</abbr><a href="/x.pdf.html">no</a>"""
    pages = spark.createDataFrame([("u", None, html)], "page_url string, fetched_at timestamp, html string")
    got = [(r.pos, r.url, r.label) for r in C.links(pages).orderBy("pos").collect()]
    assert got == [(1, "https://p.test/o'k.pdf?a=1&b=2", "A & B"), (2, "/q'1.PDF", "café \N{BLUE BOOK}"), (3, "/bare.pdf", "bare")]


def test_two_degrees_of_a_registered_course_stay_apart(spark):
    # Made-up registry and files.
    rules = [("course_registry", 1, "quim", "quimica", "Química", "Bacharelado"), ("area_rules", 1, "quimica", None, "Exatas", None)]
    rule_sets = spark.createDataFrame(rules, "rule_set string, priority int, pattern string, slug string, label string, degree string")
    names = ["2020_PV_quimica.pdf", "2020_PV_licenciatura_quimica.pdf", "2020_PV_bacharelado_quimica.pdf", "2020_PV_dança_licenciatura.pdf", "2020_PV_dança.pdf"]
    lines = spark.createDataFrame([(n, 1, 1, "Texto") for n in names], "file string, line_no int, page int, text string")
    got = {r.file: (r.slug, r.grau, r.area, r.source) for r in C.resolved_courses(lines, rule_sets).collect()}
    assert got == {
        names[0]: ("quimica", "Bacharelado", "Exatas", "registro"),
        names[1]: ("quimica-licenciatura", "Licenciatura", "Exatas", "registro"),
        names[2]: ("quimica", "Bacharelado", "Exatas", "registro"),
        names[3]: ("danca-licenciatura", "Licenciatura", "Outras áreas", "arquivo"),
        names[4]: ("danca", "Bacharelado", "Outras áreas", "arquivo"),
    }


def test_selection_leaves_out_stored_files(spark, sf01):
    entries = C.build_manifest(spark, sf01).collect()
    stored = {r.file for r in spark.read.parquet(f"{sf01}/exam_lines.parquet").select("file").distinct().collect()}
    want = {e.url for e in entries if e.variante == "normal" and e.arquivo not in stored}
    assert {r.url for r in C.select_assets(spark, sf01).collect()} == want
    assert {r.url for r in C.catalog_assets(spark, sf01).collect()} == {e.url for e in entries}
