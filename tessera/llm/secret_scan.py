"""Find credentials in texts with regular expressions, narrowed down by a trigram index.

Each rule's expression is turned into a Boolean query over the three-letter strings that any match
must hold. An inverted index lists, for every such trigram, the documents that contain it; where
the lists of a query meet, the rule's expression is run on the document, and nowhere else. A rule
without a mandatory trigram runs on every document. The index only saves work: what is reported
comes from the expressions.
"""

from __future__ import annotations

from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import ascii_lower, bind
from tessera.session import materialise, run_folder
from tessera.sources.tables import read_table


class SecretRule(NamedTuple):
    """Matches of ``pattern`` count if ``group`` has at least ``least`` characters."""

    name: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}", 24),
)
RULES = BASE_RULES + (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("code_host_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
MAX_ALTERNATIVES = 32
BLOCK = 64

Query = list[frozenset[str]]


def trigram_query(pattern: str) -> Query:
    """Alternatives of which a matching text satisfies at least one, each a set of lower-case trigrams.

    An empty set among them means that a match need not hold any trigram.
    """

    def both(left: Query, right: Query) -> Query:
        joined = list({a | b for a in left for b in right})
        return joined if len(joined) <= MAX_ALTERNATIVES else left  # a weaker query is still right

    def walk(items) -> Query:
        found: Query = [frozenset()]
        run = ""
        for kind, value in [*items, (None, None)]:
            if kind is regex_parser.LITERAL:
                run += chr(value).lower()
                continue
            found, run = both(found, [frozenset(run[i : i + 3] for i in range(len(run) - 2))]), ""
            if kind is regex_parser.SUBPATTERN:
                found = both(found, walk(value[3]))
            elif kind is regex_parser.BRANCH:
                found = both(found, [a for branch in value[1] for a in walk(branch)])
            elif kind in (regex_parser.MAX_REPEAT, regex_parser.MIN_REPEAT) and value[0] > 0:
                found = both(found, walk(value[2]))
        return found

    return sorted(walk(regex_parser.parse(pattern)), key=sorted)


def document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def build_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Inverted index (trigram, row) over the lower-cased texts, written to shared storage.

    Only trigrams that some rule asks for are listed. ``row`` is a hash of id and text.
    """
    lowered = docs.select(document_key().alias("row"), ascii_lower(F.col("text")).alias("text"))
    held = F.filter(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]), lambda t: t.isNotNull())
    return materialise(lowered.select(F.explode(held).alias("trigram"), "row"), run_folder(docs.sparkSession, "trigram_postings"))


def candidates(postings: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Rows where the posting lists of a rule's query meet: (row, rules)."""
    held = postings.groupBy("row").agg(F.collect_set("trigram").alias("held"))  # at most all trigrams asked for

    def meets(query: Query) -> Column:
        return F.exists(
            F.array(*[F.array(*[F.lit(t) for t in sorted(a)]) for a in query]), lambda a: F.size(F.array_except(a, "held")) == 0
        )

    rules = F.filter(F.array(*[F.when(meets(q), F.lit(name)) for name, q in queries.items()]), lambda name: name.isNotNull())
    met = held.select("row", rules.alias("rules")).where(F.size("rules") > 0)
    return materialise(met, run_folder(postings.sparkSession, "secret_candidates"))


def total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda a, b: a + b)


def matches(text: Column, rule: SecretRule, order: int) -> Column:
    """Spans of a rule's leftmost non-overlapping matches, as structs (start, order, end, name) in code points.

    A match starts where the parts before it end. These lengths are added up by block, since adding
    them up anew for every match would take too long in a text with many thousands of them.
    """
    # Marks around each match make every second part of the split a match; no rule matches the mark itself.
    mark, stand_in = "\x01", "\x02"
    marked = F.regexp_replace(F.replace(text, F.lit(mark), F.lit(stand_in)), F.lit(rule.pattern), F.lit(f"{mark}$0{mark}"))

    def counts(part: Column, k: Column) -> Column:
        counted = part if not rule.group else F.regexp_extract(part, rule.pattern, rule.group)
        return F.when((k % 2 == 1) & (F.length(counted) >= rule.least), True).otherwise(False)

    def spans(parts: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int"))
        blocks = F.transform(numbers, lambda b: F.slice(parts, b * BLOCK + 1, F.lit(BLOCK)))
        return bind(F.transform(blocks, lambda block: total(F.transform(block, lambda part: part["length"]))), lambda sums: F.flatten(F.transform(blocks, lambda block, b: placed(block, total(F.slice(sums, F.lit(1), b))))))

    def placed(block: Column, before: Column) -> Column:
        def span(part: Column, k: Column) -> Column:
            start = before + total(F.transform(F.slice(block, F.lit(1), k), lambda p: p["length"]))
            return F.when(part["counts"], F.struct(start.alias("start"), F.lit(order).alias("order"), (start + part["length"]).alias("end"), F.lit(rule.name).alias("name")))

        return F.array_compact(F.transform(block, span))

    measured = F.transform(F.split(marked, mark, -1), lambda part, k: F.struct(F.length(part).alias("length"), counts(part, k).alias("counts")))
    found = bind(measured, lambda parts: F.when(F.exists(parts, lambda part: part["counts"]), spans(parts)))
    return F.coalesce(found, F.array().cast("array<struct<start:int,order:int,end:int,name:string>>"))


def scan(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Every document's doc_id and ``spans``: array of (start, order, end, name), sorted.

    Needs doc_id and text; null texts hold nothing. ``order`` is the rule's place in ``rules``.
    Repeated rows are reported each.
    """
    queries = {rule.name: trigram_query(rule.pattern) for rule in rules}
    indexed = {name: query for name, query in queries.items() if all(query)}
    docs = docs.select("doc_id", "text")
    asked = sorted({t for query in indexed.values() for a in query for t in a})
    found = candidates(build_postings(docs, asked), indexed)
    joined = docs.withColumn("row", document_key()).join(found, "row", "left")
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,end:int,name:string>>")
    each = [
        F.when(F.array_contains("rules", rule.name), matches(text, rule, k)).otherwise(none) if rule.name in indexed else matches(text, rule, k)
        for k, rule in enumerate(rules)
    ]
    return joined.select("doc_id", F.array_sort(F.concat(*each)).alias("spans"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    found = scan(read_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(order: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["order"] == order)).cast("long")

    counts = [count(k).alias(f"n_{rule.name}") for k, rule in enumerate(BASE_RULES)]
    base = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
