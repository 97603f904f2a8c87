"""Exact, reproducible splits, permutations and minibatches.

Every function assigns rows by a global rank (see ``kiln.plans.ranking``), so part sizes are exact
rather than approximate as with ``randomSplit`` or ``sampleBy``, and seeded assignments depend only
on the seed and the row key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.random import seeded_bits
from kiln.plans.ranking import rank_by_hash, rank_by_order
from kiln.session import materialize, run_folder


def holdout_size(n: int, fraction: float) -> int:
    """Rows in the held-out part: the ceiling of ``fraction * n`` in double arithmetic."""
    return int(math.ceil(float(fraction) * n))


def stratum_quotas(counts: DataFrame, strata: list[str], test_fraction: float) -> DataFrame:
    """``counts`` (the ``strata`` columns and ``rows``) with ``quota``, the train rows of each stratum.

    A stratum's exact share is its rows times all train rows, divided by all rows. It gets the floor of that. The train
    rows still missing go one each to the largest remainders, ties to the smaller stratum, NULL last. Shares are whole
    numbers throughout, and remainders are ranked across tasks, so there can be any number of strata.
    """
    n = counts.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    n_train = n - holdout_size(n, test_fraction)
    product = f"CAST(rows AS DECIMAL(19)) * {n_train}BD"
    shares = counts.selectExpr("*", f"{product} DIV {max(n, 1)} AS floor", f"{product} % {max(n, 1)} AS remainder")
    missing = n_train - (shares.agg(F.sum("floor")).first()[0] or 0)
    order = [F.col("remainder").desc(), *[F.col(c).asc_nulls_last() for c in strata]]
    ranked = rank_by_order(shares, order, name="place")
    return ranked.select(*strata, "rows", (F.col("floor") + (F.col("place") < missing).cast("int")).alias("quota"))


def stratified_split(
    df: DataFrame,
    key: list[str],
    strata: str | list[str],
    test_fraction: float,
    seed: int,
    purpose: str = "split",
    name: str = "split",
    train: str = "train",
    test: str = "test",
) -> DataFrame:
    """Add ``name`` = train/test so that the test part holds ceil(f * n) rows and the shares of all strata are kept.

    A stratum is a combination of the values of one or several columns; NULL is a value. Within a stratum, rows
    ordered by a seeded hash of ``key`` fill the train quota first.
    """
    strata = [strata] if isinstance(strata, str) else list(strata)
    counts = df.groupBy(*strata).agg(F.count(F.lit(1)).alias("rows"))
    counts = materialize(counts, f"{run_folder(df.sparkSession, 'strata')}/counts")
    quotas = stratum_quotas(counts, strata, test_fraction).select(*[F.col(c).alias(f"_s{i}") for i, c in enumerate(strata)], "quota")
    ranked = rank_by_hash(df, seeded_bits(seed, purpose, *key), key, strata, name="_srank")
    same = [ranked[c].eqNullSafe(quotas[f"_s{i}"]) for i, c in enumerate(strata)]
    part = F.when(F.col("_srank") < F.col("quota"), F.lit(train)).otherwise(F.lit(test)).alias(name)
    return ranked.join(quotas, same).select(*[F.col(c) for c in df.columns if c != name], part)


def random_split(df: DataFrame, key: list[str], parts: list[tuple[str, float]], seed: int, name: str = "part") -> DataFrame:
    """Disjoint random parts of exact sizes. Every part but the first gets ceil(fraction * n) rows,
    the first part takes the rest. Membership depends only on the seed and the keys."""
    n = df.count()
    sizes = [holdout_size(n, f) for _, f in parts[1:]]
    first = n - sum(sizes)
    bounds = []
    acc = 0
    for (label, _), size in zip(parts, [first, *sizes]):
        acc += size
        bounds.append((label, acc))
    ranked = rank_by_hash(df, seeded_bits(seed, "random_split", *key), key, name="_r")
    expr = None
    for label, upper in reversed(bounds):
        expr = F.when(F.col("_r") < upper, F.lit(label)) if expr is None else F.when(F.col("_r") < upper, F.lit(label)).otherwise(expr)
    return ranked.withColumn(name, expr).drop("_r")


def tail_holdout(df: DataFrame, order: list[str], fraction: float, name: str = "part", head: str = "train", tail: str = "val") -> DataFrame:
    """The last floor(fraction * n) rows in ``order`` go to ``tail``; no randomness."""
    n = df.count()
    n_tail = int(math.floor(float(fraction) * n))
    ranked = rank_by_order(df, order, name="_r")
    return ranked.withColumn(name, F.when(F.col("_r") >= n - n_tail, F.lit(tail)).otherwise(F.lit(head))).drop("_r")


def epoch_shuffle(df: DataFrame, key: list[str], epochs: int, seed: int) -> DataFrame:
    """One row per (epoch, row) with ``position``: a fresh seeded permutation of 0..n-1 per epoch."""
    expanded = df.select(F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"), *key)
    bits = seeded_bits(seed, "epoch_shuffle", "epoch", *key)
    return rank_by_hash(expanded, bits, key, ["epoch"], name="position")


def assign_batches(
    ranked: DataFrame,
    rank_col: str,
    batch_size: int,
    drop_last: bool,
    partition_cols: list[str] | tuple = (),
    batch_col: str = "batch_id",
    slot_col: str = "slot",
) -> DataFrame:
    """Consecutive fixed-size batches from a dense rank: batch = rank div size, slot = rank mod size.

    With ``drop_last`` the rows of a short last batch (per group) get no batch and are removed.
    """
    out = ranked.withColumn(batch_col, F.floor(F.col(rank_col) / batch_size).cast("long")).withColumn(
        slot_col, F.pmod(F.col(rank_col), F.lit(batch_size)).cast("int")
    )
    if drop_last:
        # group sizes come from an aggregate (one row per group), never a whole-group window
        if partition_cols:
            sizes = ranked.groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("_n"))
            out = out.join(sizes, list(partition_cols))
        else:
            out = out.withColumn("_n", F.lit(ranked.count()))
        out = out.filter(F.col(batch_col) < F.floor(F.col("_n") / batch_size)).drop("_n")
    return out
