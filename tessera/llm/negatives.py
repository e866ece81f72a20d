"""Hard negatives: for an anchor and a similar row of its own label, rows of other labels that come close to it.

Anchors are clustered by direction. No row can score higher with a member of a cluster than the
angle between the row and the cluster's centre allows, less the cluster's own spread. So each
cluster sorts the rows it meets by this bound once, and every member walks down the shared list until the bound of the next
row proves that nothing further down can enter its result. What is found is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.whitening import usable_rows
from tessera.operators.ranking import top_n_per_group
from tessera.session import materialise, run_folder

POSITIVES = NEGATIVES = 5
#: A negative scores between this many hundredths of the positive's score and all of it.
NEAR = 80
#: Entries become whole numbers floor(SCALE * entry), so that scores are exact and ties are real.
SCALE = 256
#: Vectors with larger entries take no part; products of theirs might not be exact.
LARGEST = 4096
#: Anchors are sent to the tasks in parts of about this many.
ANCHORS_AT_ONCE = 50_000
STEP = 512
NO_ID = np.iinfo(np.int64).max


def whole_rows(embeddings: DataFrame) -> DataFrame:
    """vec_id, label and ``x``, the vector as whole numbers, of the rows that can take part.

    Rows with a null id or label, or without a usable vector, are left out.
    """
    rows = usable_rows(embeddings.where("vec_id IS NOT NULL AND label IS NOT NULL"), LARGEST)
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("double"))
    return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("x"))


def lengths(x: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", x, x))


@dataclass
class Search:
    """Anchors and, for each, one or more ranges of scores to fill with the best rows.

    ``low`` and ``high`` bound the scores of each range; ``same`` asks for rows of the anchor's
    label, else for rows of others.
    """

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool
    wanted: int
    clusters: list[tuple[np.ndarray, np.ndarray, float]] = field(default_factory=list)

    def cluster(self, rounds: int = 4) -> Search:
        """Group the anchors by direction: (members, centre, widest angle) for about the square root of their number."""
        unit = self.x / np.maximum(lengths(self.x), 1e-300)[:, None]
        centres = unit[:: max(1, int(len(unit) ** 0.5))]
        for _ in range(rounds):
            own = (unit @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, own, unit)
            centres = sums / np.maximum(lengths(sums), 1e-300)[:, None]
        for k in np.unique(own):
            members = np.flatnonzero(own == k)
            self.clusters.append((members, centres[k], float(np.arccos(np.clip(unit[members] @ centres[k], -1, 1)).max())))
        return self

    def start(self) -> None:
        """Nothing found yet; ``floor`` is the least score that can still enter a range."""
        self.norms = lengths(self.x)
        self.floor = self.low.copy()
        self.scores = np.full((*self.low.shape, self.wanted), -np.inf)
        self.found = np.full(self.scores.shape, NO_ID)

    def walk(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> None:
        """Compare a batch of rows with all anchors, cluster by cluster."""
        norms = lengths(x)
        unit = x / np.maximum(norms, 1e-300)[:, None]
        for members, centre, spread in self.clusters:
            angle = np.arccos(np.clip(unit @ centre, -1, 1)) - spread
            reach = norms * (np.cos(np.maximum(angle, 0)) + 1e-7)  # a little more, for rounding
            order = np.argsort(-reach)
            for at in range(0, len(order), STEP):
                members = members[reach[order[at]] * self.norms[members] >= self.floor[members].min(axis=1)]
                if not len(members):
                    break
                rows = order[at : at + STEP]
                scores = self.x[members] @ x[rows].T
                fits = (labels[rows] == self.labels[members][:, None]) == self.same
                fits &= ids[rows] != self.ids[members][:, None]
                for k in range(self.low.shape[1]):
                    who, which = np.nonzero(fits & (scores >= self.floor[members, k, None]) & (scores <= self.high[members, k, None]))
                    if len(who):
                        self.enter(k, members[who], scores[who, which], ids[rows[which]])

    def enter(self, k: int, who: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge new rows into the anchors' ``k``-th ranges: higher scores first, then smaller ids."""
        touched = np.unique(who)
        who = np.concatenate([np.repeat(touched, self.wanted), who])
        scores = np.concatenate([self.scores[touched, k].ravel(), scores])
        ids = np.concatenate([self.found[touched, k].ravel(), ids])
        order = np.lexsort((ids, -scores, who))
        firsts = np.searchsorted(who[order], touched)
        best = order[firsts[:, None] + np.arange(self.wanted)]
        self.scores[touched, k], self.found[touched, k] = scores[best], ids[best]
        self.floor[touched, k] = np.maximum(self.low[touched, k], scores[best[:, -1]])


def best_rows(vectors: DataFrame, search: Search) -> DataFrame:
    """The best rows for each range of each anchor: anchor and range number, ``found_id``, ``score`` and ``rank``.

    Each task keeps the best of all the rows it reads; what the tasks found is then merged.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(search.cluster())  # at most one part of the anchors

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = shared.value
        search.start()
        for batch in batches:
            if len(batch):
                search.walk(batch["vec_id"].to_numpy(), batch["label"].to_numpy(), np.stack(batch["x"].to_numpy()))
        who, k, place = np.nonzero(search.found != NO_ID)
        yield pd.DataFrame({"anchor": who, "range": k, "found_id": search.found[who, k, place], "score": search.scores[who, k, place].astype(np.int64)})

    found = vectors.mapInPandas(run, "anchor int, range int, found_id long, score long")
    return top_n_per_group(found, ["anchor", "range"], [F.desc("score"), F.asc("found_id")], search.wanted, "rank")


def mine_part(vectors: DataFrame, anchors: pd.DataFrame, positives: int, negatives: int, near: int) -> DataFrame:
    """Hard negatives of a bounded number of anchors, in two passes over all rows."""
    ids, labels, x = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), np.stack(anchors["x"].to_numpy())
    any_score = np.full((len(ids), 1), np.inf)
    similar = best_rows(vectors, Search(ids, labels, x, -any_score, any_score, True, positives)).toPandas()
    who, k = similar["anchor"].to_numpy(), similar["rank"].to_numpy() - 1
    high, low = np.full((len(ids), positives), -np.inf), np.full((len(ids), positives), np.inf)
    high[who, k], low[who, k] = similar["score"], -(-near * similar["score"] // 100)
    found = best_rows(vectors, Search(ids, labels, x, low, high, False, negatives))
    similar = similar.assign(anchor_id=ids[who], range=k)[["anchor", "range", "anchor_id", "found_id", "score"]]
    pairs = vectors.sparkSession.createDataFrame(similar, "anchor int, range int, anchor_id long, positive_id long, positive_score long")
    return found.join(pairs, ["anchor", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, near: int = NEAR, at_once: int = ANCHORS_AT_ONCE
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score no higher than the positive.

    Both tables have vec_id, label and ``x`` as ``whole_rows`` returns them, all vectors of one
    length. A row's score is its inner product with the anchor; of equal scores, the smaller id
    comes first. Positives share the anchor's label; negatives don't, and score at least ``near``
    hundredths of the positive's score. Positives without such rows don't appear. An anchor is
    never its own positive; of anchors with one id, one counts. Returns anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "negatives")
    first = F.min(F.struct("label", "x")).alias("first")
    anchors = materialise(anchors.groupBy("vec_id").agg(first).select("vec_id", "first.*"), f"{folder}/anchors")
    parts = -(-anchors.count() // at_once)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    mined = spark.createDataFrame([], schema)
    for part in range(parts):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toPandas()
        if len(own):
            mined = mined.unionByName(materialise(mine_part(vectors, own, positives, negatives, near), f"{folder}/{part}"))
    return mined
