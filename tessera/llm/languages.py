"""Language identification by pieces of words, summed over every way to cut a word into pieces.

Each language has its own probability for every piece of a fixed public vocabulary. A word can be
cut into such pieces in many ways; its probability in a language is the sum over all of them, which
a forward pass over the word's letters adds up without listing them. The piece probabilities are
learnt by expectation maximisation over the same cuts: each round counts how often each piece is
expected to take part, and the next round uses these counts.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tessera.llm.quality import held_out
from tessera.session import materialise, run_folder
from tessera.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
UNKNOWN = "und"
#: About this many labelled documents of each language are learnt from.
TRAINING_ROWS = 2_000
ROUNDS = 3
#: Starts a word, as in the vocabulary.
MARK = "▁"
LETTERS = re.compile(r"[^\W\d_]+")
#: Longer runs of letters are cut, which keeps their probabilities within the range of a double.
RUN = 32
#: Ids of what isn't a piece, and of any letter that the vocabulary lacks.
NO_PIECE, OTHER_LETTER = 0, 1
SMOOTHING = 0.1
LEAST_CHANCE = 1e-9
CACHED_WORDS = 500_000


def read_pieces(folder: str | None = None) -> dict[str, int]:
    """Ids of the vocabulary's lower-case pieces, from ``folder`` or the folder in TOKENIZER_DIR."""
    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))
    pieces = (model.id_to_piece(k) for k in range(model.get_piece_size()))
    usable = [p for p in pieces if p == MARK or p == p.lower() and p.removeprefix(MARK).isalpha()]
    return {piece: k for k, piece in enumerate(usable, OTHER_LETTER + 1)}


def split_words(text: str) -> list[str]:
    """The lower-case runs of letters of a text; other characters say nothing about its language."""
    return LETTERS.findall(text.lower())


def parts(word: str) -> list[str]:
    """The marked word, cut every ``RUN`` characters."""
    word = MARK + word
    return [word[k : k + RUN] for k in range(0, len(word), RUN)]


def spans(length: int, longest: int) -> list[tuple[int, int]]:
    """Where a piece may lie in a run of ``length`` letters, by its end."""
    return [(a, b) for b in range(1, length + 1) for a in range(max(0, b - longest), b)]


def letters(runs: list[str], length: int) -> np.ndarray:
    """Code points of runs of one length, a row each."""
    return np.array(runs, dtype=f"U{length}").view(np.uint32).reshape(len(runs), length).astype(np.uint64)


def window_hashes(codes: np.ndarray, sizes: Iterable[int]) -> Iterator[np.ndarray]:
    """For each size in ascending order, a 64-bit hash of every window of that many letters."""
    hashes, done = np.zeros((len(codes), codes.shape[1] + 1), dtype=np.uint64), 0
    for size in sizes:
        for done in range(done + 1, size + 1):
            hashes = (hashes[:, :-1] + codes[:, done - 1 :] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        yield hashes


@dataclass
class PieceModel:
    """``chances[piece, language]`` over the pieces of a vocabulary, and each language's share of documents."""

    pieces: dict[str, int]
    languages: list[str]
    shares: np.ndarray
    chances: np.ndarray

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.pieces), default=1)
        self.lookup = []  # for each length, the pieces' hashes in order and their ids
        for length in range(1, self.longest + 1):
            own = [piece for piece in self.pieces if len(piece) == length]
            hashes = next(window_hashes(letters(own, length), [length]))[:, 0]
            order = hashes.argsort()
            last = np.uint64(0xFFFFFFFFFFFFFFFF)  # so that every search ends at an entry
            ids = np.array([self.pieces[piece] for piece in own], dtype=np.int32)
            self.lookup.append((np.append(hashes[order], last), np.append(ids[order], NO_PIECE)))

    def lattice(self, runs: list[str]) -> np.ndarray:
        """Piece ids by span and run, for runs of one length."""
        length = len(runs[0])
        where = {span: k for k, span in enumerate(spans(length, self.longest))}
        ids = np.zeros((len(where), len(runs)), dtype=np.int32)
        sizes = range(1, min(length, self.longest) + 1)
        for size, hashes in zip(sizes, window_hashes(letters(runs, length), sizes)):
            known, pieces = self.lookup[size - 1]
            at = np.searchsorted(known, hashes)
            found = np.where(known[at] == hashes, pieces[at], OTHER_LETTER if size == 1 else NO_PIECE)
            ids[[where[a, a + size] for a in range(length - size + 1)]] = found.T
        return ids

    def forward(self, length: int, chances: np.ndarray) -> list[np.ndarray]:
        """For each place in the runs, the summed probability of all cuts of what comes before it."""
        ways, chance = [np.ones(chances.shape[1:])], iter(chances)
        for end in range(1, length + 1):
            ways.append(sum(ways[a] * next(chance) for a in range(max(0, end - self.longest), end)))
        return ways

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        scores = np.zeros((len(words), len(self.languages)))
        for length, members in by_length((part, k) for k, word in enumerate(words) for part in parts(word)):
            for at in range(0, len(members), 4096):
                runs, rows = zip(*members[at : at + 4096])
                total = self.forward(length, self.chances[self.lattice(list(runs))])[-1]
                np.add.at(scores, list(rows), np.log(total))
        return scores

    def expected(self, words: Iterable[tuple[str, int]], language: int) -> np.ndarray:
        """How often each piece is expected in (word, count) pairs of one language."""
        counts = np.zeros(len(self.chances))
        for length, members in by_length((part, n) for word, n in words for part in parts(word)):
            for at in range(0, len(members), 4096):
                runs, times = zip(*members[at : at + 4096])
                ids, where = self.lattice(list(runs)), spans(length, self.longest)
                chances = self.chances[ids, language]
                before = self.forward(length, chances)
                after = [np.zeros(len(runs)) for _ in range(length)] + [np.ones(len(runs))]
                for (a, b), chance in zip(reversed(where), chances[::-1]):
                    after[a] += chance * after[b]
                starts, ends = zip(*where)
                shares = np.stack(before)[list(starts)] * chances * np.stack(after)[list(ends)] * (np.array(times) / before[-1])
                counts += np.bincount(ids.ravel(), shares.ravel(), len(counts))
        return counts


def by_length(runs: Iterable[tuple[str, int]]) -> Iterable[tuple[int, list[tuple[str, int]]]]:
    groups = defaultdict(list)
    for run in runs:
        groups[len(run[0])].append(run)
    return groups.items()


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each language's texts: lang, word, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = defaultdict(Counter)
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                counts[lang].update(split_words(text))
            rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["lang", "word", "n"]).astype({"n": "int64"}), preserve_index=False)

    counted = docs.select("lang", "text").mapInArrow(run, "lang string, word string, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def improve(model: PieceModel, words: DataFrame) -> PieceModel:
    """One round of learning: new piece probabilities from the cuts that the present ones expect."""
    shared = words.sparkSession.sparkContext.broadcast(model)  # as large as the vocabulary times the languages

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = shared.value
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                language = now.languages.index(lang)
                counts = now.expected(zip(own["word"], own["n"]), language)
                found = np.flatnonzero(counts)
                yield pd.DataFrame({"piece": found, "language": language, "n": counts[found]})

    sums = words.mapInPandas(run, "piece int, language int, n double").groupBy("piece", "language").agg(F.sum("n").alias("n"))
    table = sums.toPandas()
    counts = np.zeros_like(model.chances)
    counts[table["piece"], table["language"]] = table["n"]
    return PieceModel(model.pieces, model.languages, model.shares, smoothed(counts))


def smoothed(counts: np.ndarray) -> np.ndarray:
    """Probabilities by language that leave every piece possible, and nothing else."""
    counts = counts + SMOOTHING + LEAST_CHANCE * counts.sum(axis=0)
    counts[NO_PIECE] = 0
    return counts / counts.sum(axis=0)


def learn(docs: DataFrame, pieces: dict[str, int], rows: int = TRAINING_ROWS, rounds: int = ROUNDS) -> PieceModel:
    """Learn from doc_id, text and lang, leaving the held-out quarter aside.

    Of a language with more than ``rows`` labelled documents, a hash picks about that many. Null
    languages and texts teach nothing, and repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "lang", "text")
    known = sorted((r["lang"], r["count"]) for r in labelled.groupBy("lang").count().collect())  # one row per language
    sizes = F.create_map(*[F.lit(x) for pair in known for x in pair]) if known else F.create_map(F.lit(""), F.lit(1))
    draw = F.pmod(F.xxhash64("doc_id", "text"), sizes[F.col("lang")])
    words = count_words(labelled.where(draw < rows))
    words = materialise(words, run_folder(spark, "language_words"))
    total = sum(n for _, n in known)
    start = smoothed(np.zeros((len(pieces) + OTHER_LETTER + 1, len(known))))
    model = PieceModel(pieces, [lang for lang, _ in known], np.array([n / total for _, n in known]), start)
    for _ in range(rounds if known else 0):
        model = improve(model, words)
    return model


class WordCache(dict):
    """Numbers words as they come, so that each is scored once however often it occurs."""

    def __missing__(self, word: str) -> int:
        self[word] = len(self)
        return self[word]


def identify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language given the text.

    A null text, or one without a letter, is ``und`` with score 0, and so is every text if the model
    knows no language. Columns of these names are replaced; all others stay as they are. Every
    letter of a text counts, however long it is. Ties go to the language that comes first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def likeliest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        index, scores = WordCache(), np.zeros((0, len(model.languages)))
        start = np.log(model.shares)
        for texts in batches:
            if len(index) > CACHED_WORDS:
                index, scores = WordCache(), scores[:0]
            words = [np.fromiter(map(index.__getitem__, split_words(t or "")), np.int32) for t in texts]
            new = list(index)[len(scores) :]
            scores = np.concatenate([scores, model.word_scores(new)])
            total = np.array([start + scores[own].sum(axis=0) for own in words])
            best = total.argmax(axis=1)
            chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            yield pd.DataFrame({"lang": [model.languages[k] for k in best], "score": chance})

    rest = docs.drop("lang_pred", "score")
    if not model.languages:
        return rest.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    told, found = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)), likeliest("text")
    return rest.withColumns({
        "lang_pred": F.when(told, found["lang"]).otherwise(UNKNOWN),
        "score": F.when(told, found["score"]).otherwise(0.0),
    })


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model learnt outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify(docs.select("doc_id", "text"), learn(docs, read_pieces()))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
