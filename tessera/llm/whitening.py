"""Whiten embeddings: project them on their main directions, each scaled to variance one.

Every task grows a spectrum over its own rows, a vector at a time. The spectra, each as small as a
square of the vectors' length, are merged in groups until one is left. Its directions are right but
for rounding, which a last pass over all rows takes out: it measures the covariance along these
directions, where it is all but diagonal, and turns them by what is left off the diagonal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.spectra import Spectrum
from tessera.session import materialise, run_folder
from tessera.sources.tables import read_table

COMPONENTS = 8
#: An entry c becomes the whole number floor(SCALE * c) + SHIFT, so that sums are exact.
SCALE, SHIFT = 1024, 100_000
#: Larger entries don't fit the whole numbers.
LARGEST = float(1 << 24)
MERGED_AT_ONCE = 16


def usable_rows(embeddings: DataFrame, largest: float) -> DataFrame:
    """The rows of ``embeddings`` whose vector can be reckoned with.

    Null vectors and vectors with null, infinite, undefined or larger entries go, and so do empty
    ones and those of another length than most.
    """
    fits = F.forall("embedding", lambda c: F.coalesce(F.abs(c) <= largest, F.lit(False)))
    rows = embeddings.where(F.coalesce(fits, F.lit(False)) & (F.size("embedding") > 0))
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    most = lengths.first()
    return rows.where(F.size("embedding") == (most["length"] if most else 0))


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """The usable rows of ``embeddings`` with ``x``, their vectors as whole numbers; a column of that name is replaced."""
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT)
    return usable_rows(embeddings, LARGEST).withColumn("x", whole)


@dataclass
class Whitening:
    """Sums over all rows, and the variance and unit direction (a column) of each component."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates; 0 along a direction in which all vectors agree."""
        spread = self.variances > 1e-12 * self.total_variance
        scale = np.where(spread, 1 / np.sqrt(np.where(spread, self.variances, 1)), 0)
        return (x - self.sums / self.rows) @ self.directions * scale

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sums of ``(rows * x - sums) ** 2``; None where one doesn't fit a long."""
        gaps = self.rows * x - self.sums
        exact = (gaps * gaps).sum(axis=1)
        fits = (gaps.astype(float) ** 2).sum(axis=1) < 2.0**63 - 2.0**20
        return [int(v) if ok else None for v, ok in zip(exact, fits)]


def packed(spectrum: Spectrum, part: int) -> pd.DataFrame:
    fields = {"part": part, "n": spectrum.rows, "sums": spectrum.sums, "roots": spectrum.values, "axes": spectrum.vectors.ravel()}
    return pd.DataFrame([fields])


def unpacked(row) -> Spectrum:
    return Spectrum(int(row.n), np.array(row.sums), np.array(row.roots), np.array(row.axes).reshape(len(row.sums), -1))


SPECTRUM = "part int, n long, sums array<long>, roots array<double>, axes array<double>"


def partition_spectra(vectors: DataFrame) -> DataFrame:
    """One spectrum for each partition of ``x`` that has rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        spectrum = None
        for batch in batches:
            for row in batch["x"]:
                spectrum = spectrum or Spectrum.empty(len(row))
                spectrum.add(row)
        if spectrum:
            yield packed(spectrum, TaskContext.get().partitionId())

    return vectors.select("x").mapInPandas(run, SPECTRUM)


def merged_spectrum(vectors: DataFrame) -> Spectrum | None:
    """The spectrum of all rows of ``x``; None if there are none."""

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        first, *others = (unpacked(row) for row in group.sort_values("part").itertuples())
        for other in others:
            first.merge(other)
        return packed(first, int(group["part"].min()) // MERGED_AT_ONCE)

    folder = run_folder(vectors.sparkSession, "spectra")
    spectra, turn = materialise(partition_spectra(vectors), f"{folder}/0"), 0
    while spectra.count() > 1:
        turn += 1
        spectra = spectra.groupBy(F.expr(f"part div {MERGED_AT_ONCE}")).applyInPandas(merge, SPECTRUM)
        spectra = materialise(spectra, f"{folder}/{turn}")
    found = spectra.first()
    return unpacked(found) if found else None


def scatter_along(vectors: DataFrame, center: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Sum of the outer products of all centred rows, measured along ``axes``."""
    size = axes.shape[1]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                along = (np.stack(batch["x"].to_numpy()) - center) @ axes
                total += along.T @ along
        yield pd.DataFrame({"cell": np.arange(size * size), "value": total.ravel()})

    cells = vectors.select("x").mapInPandas(run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    table = cells.toPandas()  # a square of the vectors' length
    total = np.zeros(size * size)
    total[table["cell"]] = table["value"]
    return total.reshape(size, size)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from every row of ``x``; None without rows. Vectors shorter than ``components`` give fewer."""
    spectrum = merged_spectrum(vectors)
    if spectrum is None:
        return None
    axes, _ = np.linalg.qr(spectrum.vectors[:, ::-1])
    covariance = scatter_along(vectors, spectrum.sums / spectrum.rows, axes) / spectrum.rows
    variances, turn = np.linalg.eigh((covariance + covariance.T) / 2)
    leading = np.argsort(-variances, kind="stable")[:components]
    return Whitening(spectrum.rows, spectrum.sums, variances[leading].clip(min=0), axes @ turn[:, leading], float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``deviation`` and ``whitened`` (one number for each component) instead of ``x``; columns of these names are replaced."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)  # the vectors' length times the components

    @F.pandas_udf("deviation long, whitened array<double>")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for rows in batches:
            x = np.stack(rows.to_numpy())
            yield pd.DataFrame({"deviation": pd.array(model.deviations(x), dtype="Int64"), "whitened": list(model.project(x))})

    found = place("x")
    return vectors.withColumns({"deviation": found["deviation"], "whitened": found["whitened"]}).drop("x")


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest difference between the covariance of ``whitened`` and the identity."""
    at = lambda k: F.col("whitened")[k]
    pairs = list(combinations_with_replacement(range(components), 2))
    measured = whitened.agg(*[F.covar_pop(at(i), at(j)).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(measured, pairs))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding along the eight main directions, a row each, with how well whitening worked."""
    embeddings = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    folder = run_folder(spark, "whitening")
    vectors = materialise(whole_vectors(embeddings).select("vec_id", "x"), f"{folder}/vectors")
    model = fit(vectors)
    if model is None:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    placed = materialise(whiten(vectors, model), f"{folder}/whitened")
    explained = model.variances / (model.total_variance or 1.0)
    rows = placed.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*map(F.lit, explained.tolist()))[F.col("at")].alias("explained"),
        F.lit(float(identity_error(placed, len(explained)))).alias("identity_error"),
    )
