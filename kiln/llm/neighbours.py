"""Nearest vectors by cosine: a forest of random-projection trees, one shared queue, exact reranking.

1. Trees are grown on a bounded sample (``SAMPLE_ROWS``): each node splits by a random direction between two
   sample vectors, at the median. Then every vector is put into one leaf per tree.
2. A query walks all trees through one priority queue, nearest side of the nearest split first, and lists the
   leaves it reaches until they hold enough candidates. How many are enough is measured on the sample, so
   that ``RECALL`` of the true neighbours is found there: few where vectors cluster, most where they don't.
3. Each leaf compares its queries with its members on the original vectors in double precision.

Equal vectors are one class with equal scores, of which only the few smallest ids can be among the nearest;
so a vector that fills a third of the table costs no more than another. Large leaves are cut into blocks.
Equal scores are ordered by id. Vectors are scaled by powers of two only, and a cosine is the root of one quotient,
so small whole or quantized components, whose products are exact, give equal scores wherever the cosines are equal.
A row that repeats the id and vector of another counts once. An id with several vectors is as near as its nearest one,
and may take more than one of the places that a query has to give.
Vectors that are NULL or zero, or hold NULL or non-finite components, take no part. Vectors of different lengths
have no cosine, so each length has trees of its own and is searched by itself.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.session import materialize, read_table, run_folder

SAMPLE_ROWS = 8192
TREES = 4
LEAF_ROWS = 1024
RECALL = 0.97
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Forest:
    """Complete binary trees: node i splits into 2i+1 and 2i+2. ``budget`` is a share of all rows, over all trees."""

    directions: np.ndarray  # tree, node, component
    borders: np.ndarray  # tree, node
    depth: int
    budget: float = 1.0

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        out = np.zeros((len(self.borders), len(vectors)), np.int64)
        for t, at in enumerate(out):
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors, self.directions[t][at]) > self.borders[t][at]
                at[:] = 2 * at + 1 + side
        return out - (2**self.depth - 1)

    def walk(self, vector: np.ndarray) -> Iterator[tuple[int, int]]:
        """Leaves (tree, leaf) in the order in which the shared queue reaches them."""
        queue = [(-np.inf, t, 0) for t in range(len(self.borders))]
        inner = 2**self.depth - 1
        while queue:
            far, t, node = heapq.heappop(queue)
            if node >= inner:
                yield t, node - inner
                continue
            margin = float(vector @ self.directions[t, node] - self.borders[t, node])
            heapq.heappush(queue, (max(far, margin), t, 2 * node + 1))
            heapq.heappush(queue, (max(far, -margin), t, 2 * node + 2))


def grow(sample: np.ndarray, rows: int, nearest: int, seed: int = 5) -> Forest:
    """A forest for ``rows`` vectors, with the search budget measured on unit vectors of the ``sample``."""
    rng = np.random.default_rng(seed)
    depth = max(0, min(round(log2(max(1, rows) / LEAF_ROWS)), int(log2(max(1, len(sample)) / 16))))
    nodes = max(1, 2**depth - 1)
    directions, borders = np.zeros((TREES, nodes, sample.shape[1])), np.zeros((TREES, nodes))
    for t in range(TREES):
        held = {0: np.arange(len(sample))}
        for node in range(2**depth - 1):
            own = held.pop(node)
            if len(own) > 1:
                a, b = sample[rng.choice(own, 2, replace=False)]
                directions[t, node] = (a - b) / max(np.linalg.norm(a - b), 1e-12)
            along = sample[own] @ directions[t, node]
            borders[t, node] = np.median(along) if len(own) else 0
            held[2 * node + 1], held[2 * node + 2] = own[along <= borders[t, node]], own[along > borders[t, node]]
    forest = Forest(directions, borders, depth)
    if len(sample) < 2 or not depth:
        return Forest(directions, borders, depth, float(TREES))
    leaves = forest.leaves(sample)
    share = np.stack([np.bincount(own, minlength=2**depth) for own in leaves]) / len(sample)
    needed = []
    for i in rng.choice(len(sample), min(200, len(sample)), replace=False):
        near = sample @ sample[i]
        near[i] = -np.inf
        missing = set(np.argsort(-near)[:nearest].tolist())
        spent = 0.0
        for t, leaf in forest.walk(sample[i]):
            spent += share[t, leaf]
            found = {j for j in missing if leaves[t, j] == leaf}
            needed += [spent] * len(found)
            missing -= found
            if not missing:
                break
    return Forest(directions, borders, depth, float(np.quantile(needed, RECALL)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _units(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length in the column: the length, the places of its vectors and the vectors at norm 1."""
    lengths = column.value_lengths().to_numpy()
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        yield length, at, _unit(_matrix(column.take(pa.array(at))))


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The cosine of each vector on the left with each on the right."""
    dots = left @ right.T
    squares = np.einsum("ij,ij->i", left, left)[:, None] * np.einsum("ij,ij->i", right, right)
    return np.copysign(np.sqrt(dots * dots / squares), dots)


def nearest(rows: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each id in ``queries`` its ``k`` nearest found rows: query_id, rank, vec_id and the cosine as score."""
    spark = rows.sparkSession
    work = run_folder(spark, "neighbours")
    fine = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("vector", lambda x: x != 0)
    valid = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).filter("id IS NOT NULL").filter(fine)
    largest = F.array_max(F.transform("vector", F.abs))
    power = F.greatest(F.floor(F.log2(largest) + 1e-9), F.lit(-1022))  # the same for vectors that differ by a power of two
    valid = valid.withColumn("scale", F.pow(F.lit(2.0), -power)).withColumn("vector", F.transform("vector", lambda x: x * F.col("scale"))).drop("scale")
    valid = valid.withColumn("same", F.struct(F.size("vector"), F.xxhash64("vector"), F.hash("vector")))
    valid = valid.dropDuplicates(["same", "id"])
    place = F.row_number().over(Window.partitionBy("same").orderBy("id"))
    few = valid.withColumn("place", place).filter(F.col("place") <= k + 1)
    classes = few.groupBy("same").agg(F.array_sort(F.collect_list("id")).alias("ids"), F.first("vector").alias("vector"))
    classes = materialize(classes.select(F.element_at("ids", 1).alias("name"), "same", "ids", "vector"), f"{work}/classes")
    asked = valid.join(queries.select(F.col(queries.columns[0]).alias("id")).distinct(), "id", "left_semi").select("id", "same")
    asked = materialize(asked.join(classes.select("same", "name"), "same").select("id", "name"), f"{work}/asked")

    length = F.size("vector").alias("length")
    counts = {r.length: r.n for r in classes.groupBy(length).agg(F.count("*").alias("n")).collect()}
    grown = {}
    for size, count in counts.items():
        sample = []
        if count > LEAF_ROWS:  # fewer are one leaf
            share = min(1.0, SAMPLE_ROWS / count)
            drawn = F.pmod(F.xxhash64("name", F.lit("sample")), F.lit(1 << 20)) < int(share * (1 << 20))
            sample = [r.vector for r in classes.filter(drawn & (length == size)).select("vector").collect()]
        grown[size] = astuple(grow(_unit(np.array(sample, float).reshape(-1, size)), count, k + 1))
    forests = spark.sparkContext.broadcast(grown)  # plain arrays, which workers can read without this package

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = np.empty((batch.num_rows, TREES), np.int64)
                for size, at, vectors in _units(batch.column(1)):
                    leaves[at] = Forest(*forests.value[size]).leaves(vectors).T
                lengths = batch.column(1).value_lengths()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), lengths, pa.array(leaves.tolist(), pa.list_(pa.int64()))], names=["name", "length", "leaves"]
                )

    homes = classes.select("name", "vector").mapInArrow(put, "name long, length int, leaves array<long>")
    members = homes.select("name", "length", F.posexplode("leaves").alias("tree", "leaf"))
    members = materialize(members, f"{work}/members")
    sizes = members.groupBy("length", "tree", "leaf").agg(F.count("*").alias("n"))
    held = {(r.length, r.tree, r.leaf): r.n for r in sizes.collect()}  # as many as the forests have leaves, which the samples bound

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visits = []
            names = batch.column(0).to_pylist()
            for size, at, vectors in _units(batch.column(1)) if batch.num_rows else []:
                forest = Forest(*forests.value[size])
                enough = max(forest.budget * counts[size], k + 1)
                for i, own in zip(at.tolist(), vectors, strict=True):
                    found = 0
                    for tree, leaf in forest.walk(own):
                        visits.append((names[i], size, tree, leaf))
                        found += held.get((size, tree, leaf), 0)
                        if found >= enough:
                            break
            columns = list(zip(*visits, strict=True)) or [[]] * 4
            kinds = {"name": pa.int64(), "length": pa.int32(), "tree": pa.int32(), "leaf": pa.int64()}
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], names=list(kinds))

    seekers = classes.join(asked.select("name").distinct(), "name", "left_semi").select("name", "vector")
    visits = seekers.repartition(8 * spark.sparkContext.defaultParallelism).mapInArrow(search, "name long, length int, tree int, leaf long")

    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    there = members.join(sizes, ["length", "tree", "leaf"]).withColumn("block", F.pmod(F.xxhash64("name"), blocks)).drop("n")
    here = visits.join(sizes, ["length", "tree", "leaf"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).drop("n")
    vectors = classes.select("name", "vector")
    key = ["length", "tree", "leaf", "block"]

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        empty = pa.table({"seeker": pa.array([], pa.int64()), "found": pa.array([], pa.list_(pa.int64())), "scores": pa.array([], pa.list_(pa.float64()))})
        if not left.num_rows or not right.num_rows:
            return empty
        right = right.sort_by("name")  # the stable sort below then keeps the smallest ids among equal scores
        asking, holding = (_matrix(t["vector"].combine_chunks()) for t in (left, right))
        names = right["name"].to_numpy()
        found, scores = [], []
        for at in range(0, len(asking), 512):
            near = _cosines(asking[at : at + 512], holding)
            top = np.argsort(-near, axis=1, kind="stable")[:, : k + 1]
            found += names[top].tolist()
            scores += np.take_along_axis(near, top, axis=1).tolist()
        return pa.table({"seeker": left["name"], "found": pa.array(found, pa.list_(pa.int64())), "scores": pa.array(scores, pa.list_(pa.float64()))})

    pairs = here.join(vectors, "name").groupBy(*key).cogroup(there.join(vectors, "name").groupBy(*key))
    pairs = pairs.applyInArrow(compare, "seeker long, found array<long>, scores array<double>")
    pairs = pairs.select("seeker", F.explode(F.arrays_zip("found", "scores")).alias("x"))
    pairs = pairs.groupBy("seeker", F.col("x.found").alias("name")).agg(F.max("x.scores").alias("score"))
    order = Window.partitionBy("seeker").orderBy(F.desc("score"), "name")
    best = pairs.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k + 1)
    best = best.join(classes.select("name", "ids"), "name").select("seeker", "score", F.explode("ids").alias("vec_id"))
    answers = asked.select(F.col("id").alias("query_id"), F.col("name").alias("seeker")).join(best, "seeker").filter("vec_id <> query_id")
    answers = answers.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest other rows of every fiftieth embedding."""
    rows = read_table(spark, tables, "embeddings")
    return nearest(rows, rows.filter("vec_id % 50 = 0").select("vec_id"))
