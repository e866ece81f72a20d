"""Text expressions: accent folding, tokenising with offsets, stop words and stems.

Folding is a single ``translate`` call whose tables are derived from the
Unicode database at import time (canonical decomposition, combining marks
removed), so it runs inside generated code with no Python on the executors.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A token is a maximal run of letters and digits of any script.
TOKEN_CHARS = r"[\p{L}\p{N}]"
TOKEN = TOKEN_CHARS + "+"
STEM_LENGTH = 7


def _fold_tables() -> tuple[str, str]:
    """Characters that fold to one base character, then combining marks (deleted)."""
    src, dst, marks = [], [], []
    for cp in range(0x10000):
        c = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        if unicodedata.category(c) == "Mn":
            marks.append(c)
            continue
        base = "".join(x for x in unicodedata.normalize("NFD", c) if unicodedata.category(x) != "Mn")
        if base != c and len(base) == 1:
            src.append(c)
            dst.append(base)
    return "".join(src) + "".join(marks), "".join(dst)


FOLD_FROM, FOLD_TO = _fold_tables()


def fold_accents(col: Column) -> Column:
    """Decompose and drop combining marks (``ação`` -> ``acao``), character by character."""
    return F.translate(col, FOLD_FROM, FOLD_TO)


def normalise_token(col: Column) -> Column:
    """Lower-case then fold accents."""
    return fold_accents(F.lower(col))


def stem(col: Column, length: int = STEM_LENGTH) -> Column:
    """Prefix stem: the first ``length`` characters of a folded token."""
    return F.substring(col, 1, length)


@lru_cache(maxsize=4)
def _stop_words(language: str) -> tuple[str, ...]:
    from pyspark.ml.feature import StopWordsRemover

    words = StopWordsRemover.loadDefaultStopWords(language)
    folded = {unicodedata.normalize("NFD", w.lower()) for w in words}
    return tuple(sorted("".join(c for c in w if unicodedata.category(c) != "Mn") for w in folded))


def portuguese_stop_words(spark: SparkSession | None = None) -> list[str]:
    """Spark's standard Portuguese stop list (203 words), lower-cased and accent-folded."""
    return list(_stop_words("portuguese"))


POSTING_SCHEMA = "id string, field string, position int, term string, start int, end int, field_length int"


def analysed_postings(texts: DataFrame, stop_words: list[str], stem_length: int = STEM_LENGTH) -> DataFrame:
    """Kept tokens of (id, field, text) rows with positions, stems and character offsets.

    Each text is analysed where it sits (Arrow batches through
    ``mapInPandas``): offsets are the regex match positions, so no running
    sum, no window and no shuffle of the corpus's tokens is needed.
    Tokens are runs of letters and digits; each is lower-cased and folded with
    the same table as ``fold_accents``; stop words are dropped but keep
    their position; ``field_length`` counts a field's kept tokens.
    """
    import re

    import pandas as pd

    token = re.compile(r"[^\W_]+")
    keep = len(FOLD_TO)
    table = str.maketrans(FOLD_FROM[:keep], FOLD_TO, FOLD_FROM[keep:])
    stops = frozenset(stop_words)
    cols = ["id", "field", "position", "term", "start", "end", "field_length"]

    def analyse(batches):
        for pdf in batches:
            out = []
            for id_, field, text in zip(pdf["id"], pdf["field"], pdf["text"]):
                if text is None:
                    continue
                kept = []
                for pos, m in enumerate(token.finditer(text)):
                    folded = m.group().lower().translate(table)
                    if folded not in stops:
                        kept.append((pos, folded[:stem_length], m.start(), m.end()))
                n = len(kept)
                out.extend((id_, field, pos, term, a, b, n) for pos, term, a, b in kept)
            yield pd.DataFrame(out, columns=cols)

    return texts.select("id", "field", "text").mapInPandas(analyse, POSTING_SCHEMA)


def token_array(col: Column) -> Column:
    """Folded, lower-cased tokens of a text as an array (no offsets)."""
    return F.transform(F.regexp_extract_all(col, F.lit("(" + TOKEN + ")"), 1), lambda t: normalise_token(t))
