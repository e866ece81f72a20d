"""Yearly releases: whole versions, one served, and only one of two rival rebuilds gets in."""

import threading
from collections import Counter

import pytest

from tessera.plans import releases as R
from tessera.sources.versions import VersionConflict, add_version, served, version_log


def test_editions_add_up(spark, sf01, tmp_path):
    per_year = Counter(r.ano for r in spark.read.parquet(f"{sf01}/questions.parquet").select("ano").collect())
    want, total = [], 0
    for version, ano in enumerate(sorted(per_year), 1):
        total += per_year[ano]
        want.append((version, ano, per_year[ano], total, ano == max(per_year)))
    root = str(tmp_path / "r")
    assert sorted(tuple(r) for r in R.release_editions(spark, sf01, root).collect()) == want
    assert all(spark.read.parquet(r.folder).count() == r.rows for r in version_log(spark, root).collect())


def test_conflicts_and_wrong_counts_leave_the_served_version_alone(spark, tmp_path):
    root, one = str(tmp_path / "v"), spark.range(5)
    R.release(one, root, "1")
    before = served(spark, root)
    with pytest.raises(VersionConflict):
        add_version(spark.range(7), root, 1, 7)
    with pytest.raises(ValueError):
        add_version(spark.range(7), root, 2, 8)
    assert served(spark, root) == before
    results = []

    def rebuild():
        try:
            add_version(spark.range(9), root, 2, 9)
            results.append("in")
        except VersionConflict:
            results.append("refused")

    rivals = [threading.Thread(target=rebuild) for _ in range(3)]
    [t.start() for t in rivals]
    [t.join() for t in rivals]
    assert sorted(results) == ["in", "refused", "refused"]
    assert R.release(spark.range(1), root, "3", drop_old=True) == 3 and spark.read.parquet(served(spark, root)[1]).count() == 10
