"""Exam text jobs against direct Python statements of their rules on the sf0.01 tables."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.plans import catalog, segment as S

HEAD = re.compile(r"^QUESTÃO\s+(DISCURSIVA\s+)?(\d{1,2})$", re.I)
OCR_HEAD = re.compile(r"^QUESTÃO\s+(DISCURSIVA\s+)?([0-9OSIl|B]{1,3})$", re.I)
LIGS = [("ﬁ", "fi"), ("ﬂ", "fl"), ("ﬀ", "ff"), ("ﬃ", "ffi"), ("ﬄ", "ffl"), ("Ɵ", "ti"), ("Ʃ", "tt")]
SPLIT1 = re.compile(r"(?<=[^\W\d_])(ti|tí|fi|fí|fl|tt|ff)\s(?=[^\W\d_])")
SPLIT2 = re.compile(r"(?<![^\W\d_])(fi|fl|tt|ff)\s(?=[^\W\d_])")


def first_match(cells, rx):
    return next((x for x in cells if re.match(rx, x)), None)


def clean(t):
    t = re.sub(r"(?<!\S)VALIDINEP\S*", "", t)
    t = re.sub(r"[\x00-\x1f\x7f-\x9f\xad]", "", t)
    for a, b in LIGS:
        t = t.replace(a, b)
    while True:
        n = SPLIT1.sub(lambda m: m.group(1) if m.string[m.end()].islower() else m.group(0), t)
        n = SPLIT2.sub(lambda m: m.group(1) if m.string[m.end()].islower() else m.group(0), n)
        if n == t:
            return t
        t = n


@pytest.fixture(scope="module")
def lines(spark, sf01):
    rows = [r.asDict() for r in spark.read.parquet(f"{sf01}/exam_lines.parquet").collect()]
    heads = {r.file: r.header_name for r in catalog.running_header(spark, sf01).collect()}
    out = []
    for r in sorted(rows, key=lambda r: (r["file"], r["line_no"])):
        t = clean(r["text"])
        s = t.strip()
        if not s or re.fullmatch(r"\d{1,3}", s) or re.fullmatch(r"\*R\d+\*", s) or s in ("RASCUNHO", "Área livre"):
            continue
        h = heads.get(r["file"])
        if h is not None and s.lower() == h.lower():
            continue
        out.append({**r, "text": t})
    return rows, out


def test_clean_lines(spark, sf01, lines):
    got = {(r.file, r.line_no): r.text for r in S.clean_lines(spark, sf01).collect()}
    want = {(r["file"], r["line_no"]): r["text"] for r in lines[1]}
    assert got == want


def test_clean_is_idempotent(spark):
    # Made-up lines with split ligatures, a watermark and control characters.
    df = spark.createDataFrame([("questi onario",), ("invesƟmento no TwiƩer",), ("a­b VALIDINEP123 c\x07",)], "t string")
    once = [r.c for r in df.select(S.clean_text(df.t).alias("c")).collect()]
    assert once[:2] == ["questionario", "investimento no Twitter"]
    again = spark.createDataFrame([(x,) for x in once], "t string")
    assert [r.c for r in again.select(S.clean_text(again.t).alias("c")).collect()] == once


def test_segments(spark, sf01, lines):
    per = defaultdict(list)
    for r in lines[1]:
        if "_PV_" in r["file"] and not r["is_ocr"]:
            per[r["file"]].append(r)
    want = set()
    for f, ls in per.items():
        heads = [(i, m, ls[i]["text"].strip()) for i, l in enumerate(ls) if (m := HEAD.match(l["text"].strip()))]
        heads = [h for k, h in enumerate(heads) if not (k + 1 < len(heads) and heads[k + 1][2] == h[2] and heads[k + 1][0] - h[0] <= 3)]
        stop = len(ls)
        if heads:
            for j in range(heads[0][0], len(ls)):
                if re.search("QUESTIONÁRIO DE PERCEPÇÃO", ls[j]["text"], re.I):
                    stop = j
                    break
        best = 0
        kept = []
        for i, m, _ in heads:
            if i >= stop:
                break
            num = int(m.group(2))
            if not m.group(1):
                if num < best:
                    stop = i
                    break
                best = num
            kept.append((i, "discursiva" if m.group(1) else "objetiva", num))
        for b, (i, tipo, num) in enumerate(kept):
            end = kept[b + 1][0] if b + 1 < len(kept) else stop
            want.add((f, b + 1, tipo, num, ls[i]["line_no"], ls[end - 1]["line_no"]))
    got = {tuple(r) for r in S.segment_questions(spark, sf01).collect()}
    assert got == want


def test_ocr_headings(spark, sf01, lines):
    want = set()
    per = defaultdict(list)
    for r in lines[1]:
        if r["is_ocr"]:
            per[r["file"]].append(r)
    for f, ls in per.items():
        last = None
        for r in ls:
            m = OCR_HEAD.match(r["text"].strip())
            if not m:
                continue
            s = m.group(2).translate(str.maketrans("OSIl|B", "051118"))
            n = int(s[:2]) if int(s) > 60 else int(s)
            if m.group(1):
                want.add((f, r["line_no"], "discursiva", n))
            elif last is None or 1 <= n - last <= 3:
                want.add((f, r["line_no"], "objetiva", n))
                last = n
    got = {tuple(r) for r in S.recover_ocr_headings(spark, sf01).collect()}
    assert got == want


def test_answer_keys(spark, sf01, lines):
    want = set()
    per = defaultdict(list)
    for r in sorted(lines[0], key=lambda r: (r["file"], r["line_no"])):
        if "_GB_" in r["file"]:
            per[r["file"]].extend(r["text"].split())
    num = re.compile(r"^\d{1,2}$")
    ans = re.compile(r"^([A-E]|ANULADA|\*+|-+)$")
    for f, toks in per.items():
        grid, pairs = {}, {}
        i = 0
        while i < len(toks):
            if num.match(toks[i]):
                j = i
                while j < len(toks) and num.match(toks[j]):
                    j += 1
                n = j - i
                if n >= 2 and j + n <= len(toks) and all(ans.match(t) for t in toks[j:j + n]):
                    for k in range(n):
                        grid[int(toks[i + k])] = toks[j + k]
                i = j
            else:
                i += 1
        for k in range(len(toks) - 1):
            if num.match(toks[k]) and ans.match(toks[k + 1]):
                pairs[int(toks[k])] = toks[k + 1]
        chosen = grid if len(grid) >= 20 else pairs
        for n, t in chosen.items():
            want.add((f, n, t, t if re.fullmatch("[A-E]", t) else None, t == "ANULADA"))
    got = {tuple(r) for r in S.answer_keys(spark, sf01).collect()}
    assert got == want


def test_model_answers(spark, sf01, lines):
    want = set()
    per = defaultdict(list)
    for r in sorted(lines[0], key=lambda r: (r["file"], r["line_no"])):
        if "_PR_" in r["file"]:
            per[r["file"]].append(r["text"])
    for f, ls in per.items():
        parts = re.split(r"PADRÃO (?:DE )?RESPOSTA", "\n".join(ls), flags=re.I)[1:]
        for k, p in enumerate(parts, 1):
            p = re.sub(r"(?s)(^|\n)QUESTÃO.*$", "", p)
            want.add((f, k, " ".join(p.split())))
    got = {tuple(r) for r in S.model_answers(spark, sf01).collect()}
    assert got == want


def test_matrix_items_and_version(spark, sf01):
    rows = sorted((r.asDict() for r in spark.read.parquet(f"{sf01}/table_cells.parquet").collect()),
                  key=lambda r: (r["file"], r["page"], r["table_seq"], r["row_no"]))
    want, seen, ver = set(), {}, {}
    for r in rows:
        if "_MP_" not in r["file"]:
            continue
        c = [(x or "").strip() for x in r["cells"]]
        item = next((int(x) for x in c[:3] if re.fullmatch(r"\d{1,2}", x) and int(x) >= 1), None)
        if item is None:
            continue
        f = r["file"]
        if f not in ver or item in seen[f]:
            ver[f] = ver.get(f, 0) + 1
            seen[f] = set()
        seen[f].add(item)
        objs = tuple(p.strip() for x in c if re.match(r"OC\d\d\.", x) for p in x.split(";"))
        want.add((f, ver[f], item, next((x for x in c if re.fullmatch("[A-E]", x)), None), first_match(c, r"C\d\d\."), first_match(c, r"H\d\d\."), objs))
    got = {tuple(r)[:6] + (tuple(r[6]),) for r in S.matrix_items(spark, sf01).collect()}
    assert got == want
    assert S.choose_matrix_version(spark, sf01).filter("kept").count() >= 1


def test_repeated_headings_are_compared_by_number(spark):
    texts = ["QUESTÃO 8", "QUESTÃO 08".title(), "texto", "QUESTÃO DISCURSIVA 8", "fim"]  # made-up booklet
    rows = spark.createDataFrame([("1_PV_x", k, 1, t, False) for k, t in enumerate(texts, 1)], "file string, line_no int, page int, text string, is_ocr boolean")
    assert [(r.tipo, r.first_line, r.last_line) for r in S.segments(rows).orderBy("block_no").collect()] == [("objetiva", 2, 3), ("discursiva", 4, 5)]


def test_watermarks_after_white_space_controls(spark):
    texts = {"foo\tVALIDINEP123": "foo", "VALI\x03DINEP9 bar": " bar", "foo VALIDINEP­1": "foo ", "xVALIDINEP": "xVALIDINEP"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", S.clean_text(F.col("t")).alias("c")).collect()
    assert {r.t: r.c for r in rows} == texts
