"""Layout jobs against direct Python statements of their rules on the sf0.01 tables."""

from collections import defaultdict

import pytest

from tessera.plans import layout as L


@pytest.fixture(scope="module")
def boxes(spark, sf01):
    return [r.asDict() for r in spark.read.parquet(f"{sf01}/page_boxes.parquet").collect()]


def test_triage(spark, sf01):
    rows = sorted((r.asDict() for r in spark.read.parquet(f"{sf01}/exam_lines.parquet").collect()), key=lambda r: r["line_no"])
    pages = defaultdict(list)
    for r in rows:
        pages[(r["file"], r["page"])].append(r["text"])
    want = set()
    for (f, p), ts in pages.items():
        t = "\n".join(ts)
        if "RASCUNHO" in t or len(t) < 400:
            continue
        u = t.replace("Ɵ", "").replace("Ʃ", "")
        bad = sum(1 for c in u if 0x180 <= ord(c) <= 0x2FF or 0x340 <= ord(c) <= 0x36F or 0x3E2 <= ord(c) <= 0x3FF)
        letters = [c for c in u if c.isalpha()]
        high = sum(1 for c in letters if ord(c) > 0x17F)
        want.add((f, p, len(t), bad, len(letters), high, bad >= 15 or (len(letters) >= 40 and high > 0.15 * len(letters))))
    assert {tuple(r) for r in L.triage_pages(spark, sf01).collect()} == want


def test_gutters(spark, sf01, boxes):
    pages = defaultdict(list)
    for b in boxes:
        if b["kind"] == "word" and b["y0"] >= 0.10 * b["page_height"] and b["y1"] <= 0.92 * b["page_height"]:
            pages[(b["file"], b["page"])].append(b)
    want = set()
    for (f, p), ws in pages.items():
        n = len(ws)
        if n < 40:
            continue
        best = None
        for pct in range(35, 66):
            x = pct / 100 * ws[0]["page_width"]
            left = sum(w["x1"] <= x for w in ws)
            right = sum(w["x0"] >= x for w in ws)
            cross = n - left - right
            if left > 0.25 * n and right > 0.25 * n and (best is None or cross < best[1]):
                best = (pct, cross, x)
        if best and best[1] < 0.02 * n:
            want.add((f, p, n, best[0], round(best[2], 6), best[1]))
        else:
            want.add((f, p, n, None, None, best[1] if best else None))
    got = {(r.file, r.page, r.n_words, r.gutter_pct, None if r.gutter_x is None else round(r.gutter_x, 6), r.crossings)
           for r in L.column_gutters(spark, sf01).collect()}
    assert got == want


def test_reading_order(spark, sf01, boxes):
    pages = defaultdict(list)
    for b in boxes:
        if b["kind"] == "block" and b["layer"] == "text":
            pages[(b["file"], b["page"])].append(b)
    per_file = defaultdict(list)
    for (f, p), bs in sorted(pages.items()):
        heads = sorted((b for b in bs if b["text"] is not None and b["text"].strip().startswith("QUESTÃO")),
                       key=lambda b: (b["y0"], b["x0"], b["seq"]))[:2]
        two = len(heads) == 2 and abs(heads[0]["x0"] - heads[1]["x0"]) > 0.25 * bs[0]["page_width"]
        key = (lambda b: ((b["x0"] + b["x1"]) / 2 >= b["page_width"] / 2, b["y0"], b["x0"], b["seq"])) if two else \
            (lambda b: (b["y0"], b["x0"], b["seq"]))
        for b in sorted(bs, key=key):
            if b["text"] is None:
                continue
            pieces = [x for x in b["text"].split("\n") if x != ""]
            for k, x in enumerate(pieces):
                per_file[f].append((p, b["seq"], x, k == 0))
    want = {(f, i + 1, p, s, x, first) for f, ls in per_file.items() for i, (p, s, x, first) in enumerate(ls)}
    assert {tuple(r) for r in L.reading_order(spark, sf01).collect()} == want


def test_table_blocks_and_media(spark, sf01, boxes):
    ocr = {(b["file"], b["page"]) for b in boxes if b["layer"] == "ocr"}
    pages = defaultdict(list)
    for b in boxes:
        pages[(b["file"], b["page"])].append(b)
    want = set()
    for (f, p), bs in pages.items():
        if (f, p) in ocr:
            continue
        tables = sorted((b for b in bs if b["kind"] == "table"), key=lambda b: b["seq"])
        for blk in (b for b in bs if b["kind"] == "block"):
            area = (blk["x1"] - blk["x0"]) * (blk["y1"] - blk["y0"])
            if area <= 0:
                continue
            for no, t in enumerate(tables, 1):
                iw = max(min(blk["x1"], t["x1"]) - max(blk["x0"], t["x0"]), 0)
                ih = max(min(blk["y1"], t["y1"]) - max(blk["y0"], t["y0"]), 0)
                share = iw * ih / area
                if share > 0.6:
                    want.add((f, p, blk["seq"], t["seq"], no, round(share, 9)))
                    break
    got = {(r.file, r.page, r.block_seq, r.table_seq, r.table_no, round(r.share, 9)) for r in L.assign_table_blocks(spark, sf01).collect()}
    assert got == want

    flags = {}
    for (f, p), bs in pages.items():
        pa = bs[0]["page_width"] * bs[0]["page_height"]
        if any(b["kind"] == "image" and (b["x1"] - b["x0"]) * (b["y1"] - b["y0"]) >= 0.03 * pa for b in bs):
            flags[(f, p)] = "imagem"
        else:
            shapes = [b for b in bs if b["kind"] == "shape" and min(b["x1"] - b["x0"], b["y1"] - b["y0"]) > 4
                      and (b["x1"] - b["x0"]) * (b["y1"] - b["y0"]) < 0.5 * pa]
            if 13 <= len(shapes) <= 80:
                flags[(f, p)] = "diagrama_ou_tabela"
    n_pages = defaultdict(int)
    for f, _ in pages:
        n_pages[f] += 1
    diag = defaultdict(int)
    for (f, _), t in flags.items():
        diag[f] += t == "diagrama_ou_tabela"
    want_media = {(f, p, t) for (f, p), t in flags.items() if t == "imagem" or diag[f] <= 0.8 * n_pages[f]}
    assert {tuple(r) for r in L.page_media(spark, sf01).collect()} == want_media
