"""Profiling aggregates: describe, missing counts, bincount, grouped counts, histograms, levels, quantiles.

Each one is a single hash aggregate (partial on the map side, final after one shuffle), or a
distributed sort where exact order statistics are required. Wide per-column results are produced by
unpivoting one aggregated row, so there is one pass over the data whatever the column count.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.plans.ranking import running_sum

FLOATING = (T.FloatType, T.DoubleType)


def is_floating(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, FLOATING)


def is_numeric(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, T.NumericType)


def present(df: DataFrame, col: str):
    """True where the value is neither NULL nor (for floating columns) NaN."""
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) if is_floating(df, col) else c.isNotNull()


def missing(df: DataFrame, col: str):
    return ~present(df, col)


def long_values(df: DataFrame, cols: list[str], by: list[str] = (), name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` to (by..., column, value double), keeping only present values."""
    by = list(by)
    stacked = df.select(
        *by,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("c"), F.when(present(df, c), F.col(c).cast("double")).alias("v")) for c in cols])
        ).alias("_kv"),
    )
    return stacked.select(*by, F.col("_kv.c").alias(name), F.col("_kv.v").alias(value)).filter(F.col(value).isNotNull())


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """One row per column: rows where the value is NULL or, for floating columns, NaN; plus row count."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(missing(df, c)).alias(f"m_{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("column"), F.col(f"m_{i}").alias("missing")) for i, c in enumerate(df.columns)]
    return row.select(F.lit(table).alias("table"), F.explode(F.array(*pairs)).alias("_p"), F.col("_rows").alias("rows")).select(
        "table", "_p.column", "_p.missing", "rows"
    )


def group_nonnull_counts(df: DataFrame, by: str) -> DataFrame:
    """Per non-NULL value of ``by``: non-NULL count of every other column."""
    cols = [c for c in df.columns if c != by]
    agg = df.filter(F.col(by).isNotNull()).groupBy(by).agg(*[F.count(F.col(c)).alias(f"n_{i}") for i, c in enumerate(cols)])
    pairs = [F.struct(F.lit(c).alias("column"), F.col(f"n_{i}").alias("nonnull")) for i, c in enumerate(cols)]
    return agg.select(by, F.explode(F.array(*pairs)).alias("_p")).select(by, "_p.column", "_p.nonnull")


def exact_quantiles(values: DataFrame, group: list[str], value: str, qs: list[float]) -> DataFrame:
    """Exact quantiles with linear interpolation at position q*(count-1), for a small number of groups.

    Equal values are counted first, so a value that fills half a column is one row. Running counts over a
    distributed range sort of the distinct values then tell which value stands at a position.
    """
    counts = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = running_sum(counts, [value], "_n", group, name="_before")
    keys = [F.col(g).alias(f"_g{i}") for i, g in enumerate(group)]
    sizes = placed.groupBy(*keys).agg(F.sum("_n").alias("_size"))
    targets = sizes.withColumn("_q", F.explode(F.array(*[F.lit(float(q)) for q in qs]))).withColumn("_at", F.col("_q") * (F.col("_size") - 1))

    def holds(position: Column) -> Column:
        return (F.col("_before") <= position) & (position < F.col("_before") + F.col("_n"))

    low, high = holds(F.floor("_at")), holds(F.ceil("_at"))
    same = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)]
    near = placed.join(F.broadcast(targets), reduce(and_, same, low | high))  # one row per group and quantile
    ends = near.groupBy(*group, "_q", "_at").agg(F.max(F.when(low, F.col(value))).alias("_low"), F.max(F.when(high, F.col(value))).alias("_high"))
    between = F.col("_low") + (F.col("_high") - F.col("_low")) * (F.col("_at") - F.floor("_at"))
    return ends.select(*group, "_q", between.alias("_val"))


def describe(df: DataFrame, cols: list[str], exact: bool = True, rel_error: float = 0.001) -> DataFrame:
    """Per column: count, mean, sample std, min, interpolated quartiles and max over present values.

    Exact quartiles sort the distinct values across the cluster. With ``exact=False`` they come
    from a mergeable sketch within ``rel_error`` of the rank instead: one aggregate pass, no sort.
    """
    values = long_values(df, cols)
    stats = values.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    if exact:
        qs = exact_quantiles(values, ["column"], "value", [0.25, 0.5, 0.75])
        wide = qs.groupBy("column").agg(
            *[F.max(F.when(F.col("_q") == q, F.col("_val"))).alias(n) for q, n in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]]
        )
    else:
        sketch = values.groupBy("column").agg(F.percentile_approx("value", [0.25, 0.5, 0.75], int(max(1, round(1.0 / rel_error)))).alias("_q"))
        wide = sketch.select("column", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75"])])
    spark = df.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _ord int")
    out = F.broadcast(names).join(stats, "column", "left").join(wide, "column", "left")
    return out.select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def bincount(df: DataFrame, col: str, by: list[str] = ()) -> DataFrame:
    """Count of every integer 0..max per group, zeros included; NULL values are not counted and a
    negative value makes the job fail."""
    by = list(by)
    vals = df.filter(F.col(col).isNotNull()).select(
        *by, F.when(F.col(col) < 0, F.raise_error(F.lit("bincount: negative value"))).otherwise(F.col(col)).cast("long").alias("value")
    )
    counts = vals.groupBy(*by, "value").agg(F.count(F.lit(1)).alias("count"))
    tops = counts.groupBy(*by).agg(F.max("value").alias("_max"))
    grid = tops.select(*by, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_max"))).alias("value"))
    return grid.join(counts, [*by, "value"], "left").select(*by, "value", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def histogram(df: DataFrame, cols: list[str], by: list[str], bins: int) -> DataFrame:
    """Equal-width histogram of each column per group; a constant group spans value +- 0.5; the last
    bin is closed; empty bins are listed with count 0."""
    values = long_values(df, cols, by)
    ranges = values.groupBy(*by, "column").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    ranges = ranges.select(
        *by,
        "column",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    # one row per group and column, so small enough to send to every task
    binned = values.join(F.broadcast(ranges), [*by, "column"]).withColumn(
        "bin", F.least(F.greatest(F.floor((F.col("value") - F.col("_lo")) / F.col("_w")), F.lit(0)), F.lit(bins - 1)).cast("int")
    )
    counts = binned.groupBy(*by, "column", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select(*by, "column", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, [*by, "column", "bin"], "left").select(
        "column",
        *by,
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lo_edge"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("hi_edge"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def category_levels(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sorted distinct non-NULL levels of each column with a 0-based ``level_index``."""
    levels = None
    for c in cols:
        part = df.select(F.lit(c).alias("column"), F.col(c).alias("level")).filter(F.col("level").isNotNull()).distinct()
        levels = part if levels is None else levels.unionByName(part)
    # levels per column are few; a window partitioned by column sorts only the distinct levels
    w = Window.partitionBy("column").orderBy("level")
    return levels.withColumn("level_index", (F.row_number().over(w) - 1).cast("int"))


def dataset_summary(df: DataFrame, split: str, label: str, payload_len, batch_size: int, drop_last_splits: set) -> DataFrame:
    """Per split: rows, distinct labels, smallest and largest payload length, batch count."""
    agg = df.groupBy(split).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(label)).alias("classes"),
        F.min(payload_len).cast("int").alias("min_len"),
        F.max(payload_len).cast("int").alias("max_len"),
    )
    drop = F.col(split).isin(list(drop_last_splits)) if drop_last_splits else F.lit(False)
    batches = F.when(drop, F.floor(F.col("rows") / batch_size)).otherwise(F.ceil(F.col("rows") / batch_size)).cast("long")
    return agg.withColumn("batches", batches).select(split, "rows", "classes", "min_len", "max_len", "batches")


def approx_quantile_profile(values: DataFrame, group: list[str], measure: str, value: str, rel_error: float = 0.01) -> DataFrame:
    """Per (group, measure): exact count, min and max; approximate quartiles within ``rel_error`` rank.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches, so a hot group
    does not need one task to hold its values.
    """
    # a sketch four times finer than promised leaves room for rank conventions at the boundary
    accuracy = int(max(1, round(4.0 / rel_error)))
    agg = values.groupBy(*group, measure).agg(
        F.count(F.lit(1)).alias("count"),
        F.min(value).cast("double").alias("min"),
        F.percentile_approx(F.col(value).cast("double"), [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max(value).cast("double").alias("max"),
    )
    return agg.select(
        *group,
        measure,
        F.col("count").cast("long").alias("count"),
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        "max",
    )
