import pytest
from pyspark.sql import functions as F


def prose(seed: int, words: int) -> str:
    """Made-up words, different for each seed."""
    state, out = seed * 7919 + 17, []
    for _ in range(words):
        state = (state * 1103515245 + 12345) % (1 << 31)
        out.append("".join("bcdfglmnprst"[state >> k & 7] + "aeiou"[(state >> k + 3) % 5] for k in (3, 9, 15)))
    return " ".join(out)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls in every column, repeated rows and ids, blank and long texts, and clashing columns."""
    a, b = prose(1, 60), prose(2, 80)
    rows = [
        (1, a, "x"), (2, a.upper(), "x"), (3, b, None), (3, b, None), (4, None, "y"), (5, "", "y"), (6, " \n\t", None),
        (None, b, "x"), (None, prose(3, 40), None), (7, prose(4, 50), "y"), (7, prose(5, 50), "y"), (8, prose(6, 9000), "x"),
        (9, "É" + a[1:], "z"), (10, "one", "z"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for clash in ("mix", "shard", "slot", "size", "row", "bin", "hash", "sha256", "cluster", "root", "fingerprint", "features", "spans"):
        df = df.withColumn(clash, F.lit("own"))
    return df


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
