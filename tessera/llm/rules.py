"""Rule-based quality filter: a table of thresholds compiled into one Spark projection.

Every measure is a column expression over one document, so the filter runs inside the scan: no
shuffle, no user functions, and cost in proportion to the text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import WORD, bind, words
from tessera.sources.tables import read_table

WINDOW = 8

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which "
    "le la les de des du et un une en que qui est pour dans par sur pas plus avec il elle ne se au ce "
    "der die das und ist von zu den mit auf für ein eine nicht sich dem im es auch als an er sie "
    "el los las y del por con no para su una al lo como más o pero sus"
).split()


class Rule(NamedTuple):
    """A document passes when ``least <= 100 * part / whole <= most``; a missing bound is open."""

    name: str
    part: str
    whole: str | None = None
    least: float | None = None
    most: float | None = None


#: Shares are in percent of ``whole``; without ``whole`` the bounds apply to the measure itself.
RULES = (
    Rule("too_few_words", "n_words", least=20),
    Rule("repeated_words", "n_repeat_words", "n_words", most=30),
    Rule("word_length", "word_chars", "n_words", least=200, most=1500),
    Rule("symbols", "n_symbols", "n_words", most=20),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=50),
    Rule("stop_words", "n_stop_words", "n_words", least=3),
)
BASE_RULES = ("too_few_words", "repeated_words")


def repeated_words(spans: Column, size: int = WINDOW) -> Column:
    """Number of words covered by ``size``-word windows that occur at least twice in the text."""

    def window_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - size)
        return F.transform(starts, lambda i: F.xxhash64(*[hashes[i + k] for k in range(size)]))

    def covered(windows: Column) -> Column:
        # sorting brings equal windows together, in n log n steps also for very repetitive texts
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(pairs: Column) -> Column:
            def twin(i: Column) -> Column:
                own = F.get(pairs, i)["h"]
                return F.coalesce(F.get(pairs, i - 1)["h"] == own, F.lit(False)) | F.coalesce(
                    F.get(pairs, i + 1)["h"] == own, F.lit(False)
                )

            places = F.sequence(F.lit(0), F.size(pairs) - 1)
            return F.array_sort(F.transform(F.filter(places, twin), lambda i: F.get(pairs, i)["i"]))

        def spread(starts: Column) -> Column:
            steps = F.transform(starts, lambda at, i: F.least(F.lit(size), F.coalesce(F.get(starts, i + 1) - at, F.lit(size))))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return bind(bind(placed, repeats), spread)

    def count(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered(windows))

    hashes = F.transform(spans, lambda w: F.xxhash64(w))
    return bind(hashes, lambda h: F.when(F.size(h) <= size, 0).otherwise(bind(window_hashes(h), count)))


def measures(text: Column) -> Column:
    """Struct of long counts for one text: words, characters, symbols, stop words, lines and repeats."""
    text = F.coalesce(text, F.lit(""))
    stop = [*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)]
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = bind(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.size(F.filter(w, lambda x: x.isin(*stop))).cast("long").alias("n_stop_words"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    line_counts = bind(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long")
    return F.struct(counts.alias("words"), line_counts.alias("lines"), symbols.alias("n_symbols"))


def failed_rules(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a row of measures breaks, in table order."""

    def broken(rule: Rule) -> Column:
        part = F.col(rule.part)
        low, high = part < F.lit(rule.least), part > F.lit(rule.most)
        if rule.whole:  # multiplied out, so that empty texts divide nothing
            low = part * 100 < F.lit(rule.least) * F.col(rule.whole)
            high = part * 100 > F.lit(rule.most) * F.col(rule.whole)
        return F.when(F.coalesce(low, F.lit(False)) | F.coalesce(high, F.lit(False)), F.lit(rule.name))

    return F.filter(F.array(*[broken(r) for r in rules]), lambda name: name.isNotNull())


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines")


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id, the measures, ``failed`` (names of broken rules) and ``kept`` for every row of ``docs``.

    Needs doc_id and text; other columns are not read. A null text has no words. Nothing fails an
    open bound, and a document is kept when it breaks no rule.
    """
    measured = docs.select("doc_id", measures(F.col("text")).alias("m"))
    flat = measured.select("doc_id", "m.words.*", "m.lines.*", "m.n_symbols").select("doc_id", *MEASURES)
    return flat.withColumn("failed", failed_rules(rules)).withColumn("kept", F.size("failed") == 0)


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures and verdict of every document, with the word-count and repetition rules apart."""
    judged = judge(read_table(spark, tables_dir, "documents"))
    base_failed = F.arrays_overlap("failed", F.array(*[F.lit(r) for r in BASE_RULES]))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), "kept", "failed",
    )
