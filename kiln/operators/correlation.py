"""Pearson correlations of every pair of many columns with missing values, in two passes over the table.

Each task lays its rows out as a matrix and a mask of the values present, and sums matrix products: these hold the
counts, sums and products of every pair over the rows where both values are present. Only these sums are shuffled, so
hundreds of columns cost matrix products, not one aggregate per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.arrays import assemble

SUMS = ["n", "x", "y", "xx", "yy", "xy"]
#: A column whose variance is this share of its mean square around the centre, or less, counts as constant.
ROUNDING = 1e-13


def correlations(df: DataFrame, cols: list[str], by: str) -> DataFrame:
    """``by``, col_a, col_b and corr for every ordered pair of ``cols`` in every group of ``by``.

    NULL and NaN are missing. A pair takes part in the rows that hold both values; ``corr`` is NULL where there are
    fewer than two of them or where one of the columns is constant. ``by`` must have few values. An infinite value
    makes the pairs of its column NaN.
    """
    values = df.select(F.col(by).cast("string").alias("part"), F.transform(assemble(cols), lambda x: F.nanvl(x, F.lit(None))).alias("values"))
    # Sums of products lose digits far from zero, so they are taken around a value of each column's own size.
    means = values.agg(*[F.avg(F.when(F.abs(F.col("values")[i]) < float("inf"), F.col("values")[i])).alias(f"m{i}") for i in range(len(cols))]).first()
    centre = np.array([m or 0.0 for m in means])
    size = len(cols)
    above = np.triu_indices(size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str | None, np.ndarray] = {}
        for batch in batches:
            parts = np.array(batch.column(0).to_pylist(), object)
            table = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size) - centre
            for part in set(parts):
                own = table[parts == part] if part is not None else table[[p is None for p in parts]]
                there = ~np.isnan(own)
                own = np.where(there, own, 0.0)
                mask = there.astype(float)
                with np.errstate(invalid="ignore"):
                    x, xx = own.T @ mask, (own * own).T @ mask
                    sums = np.stack([m[above] for m in (mask.T @ mask, x, x.T, xx, xx.T, own.T @ own)])
                held[part] = held[part] + sums if part in held else sums
        for part, sums in held.items():
            columns = [pa.array([part] * len(above[0]), pa.string()), *(pa.array(a.astype(np.int32)) for a in above), *map(pa.array, sums)]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "a", "b", *SUMS])

    sums = values.mapInArrow(add, "part string, a int, b int, " + ", ".join(f"{s} double" for s in SUMS))
    total = sums.groupBy("part", "a", "b").agg(*[F.sum(s).alias(s) for s in SUMS])
    n, x, y, xx, yy, xy = map(F.col, SUMS)
    spread_x, spread_y = xx - x * x / n, yy - y * y / n
    varied = (n >= 2) & (spread_x > ROUNDING * xx) & (spread_y > ROUNDING * yy)
    total = total.withColumn("corr", F.when(F.isnan(xx + yy + xy) | (F.abs(xx + yy) == float("inf")), F.lit(float("nan"))).when(varied, (xy - x * y / n) / F.sqrt(spread_x) / F.sqrt(spread_y)))
    both_ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    pairs = total.select("part", "corr", F.explode(F.array_distinct(both_ways)).alias("pair"))
    names = F.array(*map(F.lit, cols))
    return pairs.select(F.col("part").alias(by), names[F.col("pair.a")].alias("col_a"), names[F.col("pair.b")].alias("col_b"), "corr")
