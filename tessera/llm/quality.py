"""Quality classifier: a generalised additive model with pairwise interactions.

Each feature of a text falls into a bin, and each bin holds a number learnt by boosting: round
after round, one shallow tree per feature in turn corrects what the others leave over. The trees
of a feature add up to one lookup table, and a few two-feature tables catch interactions, so that
scoring a text is a handful of lookups and additions, and every table can be read and plotted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tessera.llm.rules import STOP_WORDS
from tessera.session import materialise, run_folder
from tessera.sources.tables import read_table

#: At most this many labelled documents are brought together to fit the model.
TRAINING_ROWS = 20_000
ACCEPT = 0.7

FEATURES = (
    "log_words", "word_bytes", "distinct_words", "stop_words", "symbols", "capitals",
    "punctuation", "digits", "stutter", "repeated_lines", "line_words",
)
STOP = frozenset(form.encode() for word in STOP_WORDS for form in (word, word.capitalize()))
SYMBOLS, DIGITS = b"#*$%&|<>@^~_=+\\{}[]", b"0123456789"
CAPITALS, PUNCTUATION = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:!?\"'()-"


def describe(text: str | None) -> list[float]:
    """The features of one text; null counts as empty and gives zeros."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, letters = len(words), sum(map(len, words))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    share = lambda chars: (len(raw) - len(raw.translate(None, chars))) / letters
    return [
        float(np.log1p(n)), letters / n, len(set(words)) / n, sum(w in STOP for w in words) / n,
        share(SYMBOLS), share(CAPITALS), share(PUNCTUATION), share(DIGITS),
        sum(map(bytes.__eq__, words, words[1:])) / n, 1 - len(set(lines)) / len(lines), n / len(lines),
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def text_features(texts: pd.Series) -> pd.Series:
    return texts.map(describe)


def best_cuts(gain: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """Leaf values per bin of the greedy tree with up to ``leaves`` leaves over ordered bins."""
    value = lambda a, b: gain[a:b].sum() ** 2 / (weight[a:b].sum() + 1.0)
    cuts = [0, len(gain)]
    for _ in range(leaves - 1):
        options = []
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                g, w = np.cumsum(gain[a:b]), np.cumsum(weight[a:b])
                score = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
                options.append((score.max() - value(a, b), a + int(score.argmax()) + 1))
        if not options or max(options)[0] <= 1e-9:
            break
        cuts = sorted([*cuts, max(options)[1]])
    out = np.zeros(len(gain))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = gain[a:b].sum() / (weight[a:b].sum() + 1.0)
    return out


def best_quadrants(gain: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts both features of a pair once."""
    g, w = gain.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    corners = lambda t: (t[:-1, :-1], t[:-1, -1:] - t[:-1, :-1], t[-1:, :-1] - t[:-1, :-1], t[-1, -1] - t[:-1, -1:] - t[-1:, :-1] + t[:-1, :-1])
    parts = list(zip(corners(g), corners(w)))
    score = sum(a**2 / (b + 1) for a, b in parts)
    i, j = np.unravel_index(int(score.argmax()), score.shape)
    leaf = [a[i, j] / (b[i, j] + 1) for a, b in parts]
    values = np.empty(gain.shape)
    values[: i + 1, : j + 1], values[: i + 1, j + 1 :], values[i + 1 :, : j + 1], values[i + 1 :, j + 1 :] = leaf
    return float(score[i, j] - g[-1, -1] ** 2 / (w[-1, -1] + 1)), values


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``scores`` adds up a row's bins and squashes the sum to 0..1."""

    start: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        for k, (edge, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edge, rows[:, k], "right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.pair_edges[i], rows[:, i], "right"), np.searchsorted(self.pair_edges[j], rows[:, j], "right")]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, good: np.ndarray, rounds: int = 150, rate: float = 0.15, bins: int = 32, pair_bins: int = 8, pairs: int = 5) -> AdditiveModel:
    """Fit the model to feature rows and 0/1 labels.

    With labels of one kind only there is nothing to tell apart: every text then scores as that
    kind, and without any label as good.
    """
    if not len(good) or good.min() == good.max():
        return AdditiveModel(start=-30.0 if len(good) and not good.max() else 30.0)
    edges = lambda count: [np.unique(np.quantile(rows[:, k], np.linspace(0, 1, count + 1)[1:-1])) for k in range(rows.shape[1])]
    place = lambda edge: [np.searchsorted(e, rows[:, k], "right") for k, e in enumerate(edge)]
    share = good.mean()
    model = AdditiveModel(float(np.log(share / (1 - share))), edges(bins), pair_edges=edges(pair_bins))
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    single, coarse = place(model.edges), place(model.pair_edges)
    total = np.full(len(rows), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            gain, weight = (np.bincount(single[k], s, len(table)) for s in slopes())
            step = rate * best_cuts(gain, weight, leaves=3)
            table += step
            total += step[single[k]]

    def grid(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1
        cell = coarse[i] * shape[1] + coarse[j]
        return best_quadrants(*(np.bincount(cell, s, shape[0] * shape[1]).reshape(shape) for s in slopes()))

    cuttable = [k for k, e in enumerate(model.pair_edges) if len(e)]
    chosen = sorted(combinations(cuttable, 2), key=lambda ij: -grid(*ij)[0])[:pairs]
    model.pairs = {(i, j): np.zeros((len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1)) for i, j in chosen}
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            step = rate * grid(i, j)[1]
            table += step
            total += step[coarse[i], coarse[j]]
    return model


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learn(features: DataFrame, labels: DataFrame, sample_rows: int = TRAINING_ROWS, **settings) -> AdditiveModel:
    """Fit a model to (doc_id, features) and (doc_id, quality), leaving the held-out quarter aside.

    A hash of the id picks ``sample_rows`` labelled documents if there are more.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").cast("int"))
    labelled = features.select("doc_id", "features").join(known, "doc_id").withColumn("draw", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)))
    # thinned out first, so that sorting and the driver see little more than the sample however large the corpus
    share = min(1.0, 1.5 * sample_rows / max(1, labelled.count()))
    picked = labelled.where(F.col("draw") < int(share * (1 << 30))).orderBy("draw", "doc_id", "features", "quality").limit(sample_rows)
    table = picked.select("features", "quality").toPandas()
    rows = np.array(table["features"].tolist(), dtype=float).reshape(len(table), len(FEATURES))
    return fit(rows, table["quality"].to_numpy(dtype=float), **settings)


def score_udf(model: AdditiveModel):
    """Column function from features to a score between 0 and 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for features in batches:
            yield pd.Series(model.scores(np.array(features.tolist(), dtype=float).reshape(len(features), len(FEATURES))))

    return score


def described(docs: DataFrame) -> DataFrame:
    """doc_id and features of every row, written to shared storage so that texts are read once."""
    return materialise(docs.select("doc_id", text_features("text").alias("features")), run_folder(docs.sparkSession, "quality_features"))


def keep_good(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """The rows of ``docs`` that a model learnt from ``labels`` scores at ``accept`` or above, columns unchanged."""
    score = score_udf(learn(described(docs), labels))
    return docs.where(score(text_features("text")) >= accept)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model learnt from the labels outside the held-out quarter."""
    features = described(read_table(spark, tables_dir, "documents"))
    score = score_udf(learn(features, read_table(spark, tables_dir, "labels")))
    scored = features.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("features").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
