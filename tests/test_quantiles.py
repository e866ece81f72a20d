import random

import pytest

from tessera.operators.quantiles import values_at_ranks


@pytest.mark.parametrize("partitions", [None, 1, 7])
def test_values_at_ranks_equal_sorting(spark, partitions):
    # Made-up heavy-tailed latencies with many repeats, in three groups.
    rnd = random.Random(7)
    rows = [(g, float(round(rnd.paretovariate(1.5) * 10, 1))) for g in ("a", "b", "c") for _ in range(500)]
    rows += [("d", 5.0)] * 50
    df = spark.createDataFrame(rows, "g string, v double")
    by = {}
    for g, v in rows:
        by.setdefault(g, []).append(v)
    targets = [(g, k) for g, vs in by.items() for k in (0, len(vs) // 2, len(vs) - 1, len(vs) * 95 // 100)]
    got = {(r.g, r.k): r.value for r in values_at_ranks(
        df, ["g"], "v", spark.createDataFrame(targets, "g string, k long"), partitions=partitions).collect()}
    assert got == {(g, k): sorted(by[g])[k] for g, k in targets}
