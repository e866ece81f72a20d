"""Bitmaps give back exactly the rows they were made from."""

from tessera.operators.bitmaps import bitmaps, members


def test_members_come_back_in_all_buckets_and_places(spark):
    numbers = {"first": [1, 2, 8, 9, 57, 64, 65, 32_768], "later": [32_769, 65_536, 65_537, 1_000_000], "word": list(range(129, 193))}
    rows = spark.createDataFrame([(k, n) for k, ns in numbers.items() for n in ns + ns[:1]], "name string, number long")
    sets = bitmaps(rows, ["name"])
    assert sorted((r.name, r.bucket) for r in sets.collect()) == [("first", 1), ("later", 2), ("later", 3), ("later", 31), ("word", 1)]
    assert sorted((r.name, r.number) for r in members(sets).collect()) == sorted((k, n) for k, ns in numbers.items() for n in ns)
