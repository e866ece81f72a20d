"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialise, run_folder


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: (node, root), from links (a, b) of long ids.

    Each round points every node at its lowest neighbour and redraws the links between those
    neighbours, until no link is left; the pointers are then followed back. The lowest neighbour
    combines before the shuffle, so a node with very many links is no burden for one task. Every
    round is written to shared storage and the driver sees only whether links remain. Ids in
    random order, such as hashes, need a number of rounds that grows with the logarithm of the
    largest component. ``root`` is a member of the component; nodes without links don't appear.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    links = materialise(links.where("a <> b").select("a", "b").distinct(), f"{folder}/links0")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        ends = links.union(links.select("b", "a"))
        lowest = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("other"))
        step = materialise(lowest.select("node", F.least("node", "other").alias("root")), f"{folder}/step{len(rounds)}")
        rounds.append(step)
        moved = (
            links.join(step.select(F.col("node").alias("a"), F.col("root").alias("new_a")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("root").alias("new_b")), "b")
            .where("new_a <> new_b")
            .select(F.greatest("new_a", "new_b").alias("a"), F.least("new_a", "new_b").alias("b"))
            .distinct()
        )
        links = materialise(moved, f"{folder}/links{len(rounds)}")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("final"))
        found = rounds.pop().join(later, "root", "left").select("node", F.coalesce("final", "root").alias("root"))
    return found
