"""Language identification: the forward pass against listing every cut, and accuracy on held-out texts."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import languages


def cuts(word, pieces):
    """Every way to cut a word into pieces; a letter that is no piece counts as one."""
    for size in range(len(word)):
        for places in combinations(range(1, len(word)), size):
            parts = [word[a:b] for a, b in zip((0, *places), (*places, len(word)))]
            if all(p in pieces or len(p) == 1 for p in parts):
                yield [pieces.get(p, languages.OTHER_LETTER) for p in parts]


def test_forward_pass_sums_all_cuts():
    pieces = {p: k for k, p in enumerate(["▁", "▁a", "a", "b", "ab", "ba", "abab"], 2)}
    chances = languages.smoothed(np.random.default_rng(3).random((len(pieces) + 2, 2)))
    model = languages.PieceModel(pieces, ["x", "y"], np.array([0.5, 0.5]), chances)
    words = ["a", "abab", "bazab", "é"]
    for word, scores in zip(words, model.word_scores(words)):
        ways = [chances[cut].prod(axis=0) for cut in cuts("▁" + word, pieces)]
        assert np.exp(scores) == pytest.approx(sum(ways))
        expected = np.zeros(len(chances))
        for cut, way in zip(cuts("▁" + word, pieces), ways):
            np.add.at(expected, cut, 3 * way[1] / sum(ways)[1])
        assert model.expected([(word, 3)], 1) == pytest.approx(expected)


def test_long_runs_stay_within_range():
    model = languages.PieceModel({"▁": 2, "a": 3}, ["x"], np.ones(1), languages.smoothed(np.array([[0.0], [0.0], [1e9], [1e9]])))
    assert np.isfinite(model.word_scores(["é" * 5000, "a" * 5000])).all()


@pytest.fixture(scope="module")
def model(spark, odd_docs):
    # made-up labelled texts in two languages, and odd rows without a language
    kinds = {"it": "della casa sono andati con il gatto nella strada", "sv": "och jag har inte sett några människor här på vägen"}
    rows = [(k, " ".join(text.split()[k % 4 : k % 4 + 5]), lang) for k in range(80) for lang, text in kinds.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = odd_docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang"))
    pieces = languages.read_pieces()
    return languages.learn(docs.unionByName(odd), pieces, rounds=2)


def test_predictions_and_odd_rows(spark, odd_docs, model):
    assert model.languages == ["it", "sv"]
    texts = ["il gatto sono", "jag har sett", "12 !?", "", None, "IL GATTO " * 20_000, "²"]
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in languages.identify(docs, model).collect()}
    assert [got[k].lang_pred for k in range(7)] == ["it", "sv", "und", "und", "und", "it", "und"]
    assert got[0].score > 0.9 and got[2].score == 0 and all(0 <= r.score <= 1 for r in got.values())
    found = languages.identify(odd_docs, model)
    assert found.count() == odd_docs.count() and set(odd_docs.columns) < set(found.columns)


def test_nothing_to_learn_from(spark, odd_docs):
    empty = odd_docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang"))
    model = languages.learn(empty, {"▁": 2})
    assert {r.lang_pred for r in languages.identify(odd_docs, model).collect()} == {"und"}


def test_held_out_accuracy(spark, sf01):
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang").where("lang IS NOT NULL")
    found = languages.document_languages(spark, sf01)
    right = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
