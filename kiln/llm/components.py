"""Connected components of a table of links, as repeated joins on stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import materialize


def connect(links: DataFrame, folder: str) -> DataFrame:
    """``id, component`` for every id in ``links`` (a, b); a component's name is its smallest id.

    Each turn gives an id the smallest name among its neighbours and then the name's own name, so
    names travel twice as far each time. Every turn is stored, which survives lost executors.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    names = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("component"))
    names = materialize(names, f"{folder}/0")
    turn = 0
    while True:
        turn += 1
        heard = (
            both.join(names.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("heard"))
        )
        nearer = names.join(heard, "id").select("id", "component", F.least("component", "heard").alias("new"))
        jump = names.select(F.col("id").alias("new"), F.col("component").alias("far"))
        moved = nearer.join(jump, "new").select(
            "id", F.least("new", "far").alias("component"), (F.least("new", "far") < F.col("component")).alias("moved")
        )
        stored = materialize(moved, f"{folder}/{turn}")
        names = stored.select("id", "component")
        if stored.filter("moved").isEmpty():
            return names

