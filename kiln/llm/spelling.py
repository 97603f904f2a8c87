"""Spelling variants: words that differ in one letter, each led back to the commoner way to write it.

Two words that are one edit apart have nearly the same letters: the squared distance of their letter counts is 1
when a letter is added and 2 when one is replaced. So words are dealt into blocks by length and by how many of their
letters fall into each of ``LETTER_GROUPS`` groups. Words one edit apart lie in the same block or in one next to
it. A task gets a block with its neighbours' words, multiplies the letter counts of both as NumPy matrices, which
gives all squared distances at once, and compares letter by letter only the pairs at a distance of 1 or 2.

Blocks with many letters are cut into tiles, so that no task holds more than ``TILE_LETTERS`` of either side. No
word, pair or block is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators.slices import slices
from kiln.session import materialize, run_folder

#: A maximal run of basic and Latin-1 letters.
WORD = r"[A-Za-zÀ-ÿ]+"
LETTER_GROUPS = 5
TILE_LETTERS = 1 << 20
DISTANCES_AT_ONCE = 1 << 22
WORDS_AT_ONCE = 1 << 14
#: Where a word's neighbours lie when it is the shorter one, or has the replaced letter: one more letter in a group,
#: or one more in a group and one less in an earlier one.
MOVES = [np.eye(LETTER_GROUPS, dtype=np.int32)[i] for i in range(LETTER_GROUPS)]
MOVES += [MOVES[i] - MOVES[j] for i, j in permutations(range(LETTER_GROUPS), 2) if i > j]
HOME, SAME_BLOCK, VISITOR = 0, 1, 2


def _joined(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """A join of two tables that grow with the words. Stored words take far more room in memory than in their files,
    by which Spark would judge a table small enough to send it whole through the driver."""
    return left.join(right.hint("merge"), key, how)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(texts: DataFrame, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """``word, n``: every word of the column ``text`` with at least ``shortest`` letters and ``rarest`` occurrences."""
    words = texts.select(F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(WORD), F.lit(0))).alias("word"))
    return words.filter(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= rarest)


def _letters(words: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words, one after the other, and each word's length."""
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32), pc.utf8_length(words).to_numpy()


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word once for its own block, as a member and as a word to compare, and once for each neighbouring block."""
    for batch in slices(batches, WORDS_AT_ONCE):
        flat, lengths = _letters(batch.column("word"))
        rows = len(lengths)
        owner = np.repeat(np.arange(rows), lengths)
        counts = np.bincount(owner * LETTER_GROUPS + flat % LETTER_GROUPS, minlength=rows * LETTER_GROUPS)
        counts = counts.reshape(rows, LETTER_GROUPS).astype(np.int32)
        for kind, move in [(HOME, 0), (SAME_BLOCK, 0), *((VISITOR, move) for move in MOVES)]:
            blocks = counts + move
            real = np.flatnonzero((blocks >= 0).all(axis=1))
            names = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(4 * LETTER_GROUPS), len(real), [None, pa.py_buffer(np.ascontiguousarray(blocks[real]))]
            )
            columns = [names.cast(pa.binary()), pa.array(np.full(len(real), kind, np.int32)), *batch.take(pa.array(real)).columns]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "kind", "word", "n"])


def _one_edit(long: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which rows of two tables of code points are one edit apart; ``other`` has as many columns or one less."""
    if long.shape[1] == other.shape[1]:
        return (long != other).sum(axis=1) == 1
    differs = np.ones((len(long), 1), bool)
    head = np.hstack([long[:, :-1] != other, differs]).argmax(axis=1)
    tail = np.hstack([(long[:, 1:] != other)[:, ::-1], differs]).argmax(axis=1)
    return head + tail >= other.shape[1]


def _near_pairs(members: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``members`` and ``others`` (tables of code points) that are one edit apart."""
    alphabet = np.unique(np.concatenate([members.ravel(), others.ravel()]))
    exact = np.float32 if members.shape[1] < 2048 else np.float64  # sums of squared counts stay whole numbers

    def counts(table: np.ndarray) -> np.ndarray:
        places = np.searchsorted(alphabet, table) + len(alphabet) * np.arange(len(table))[:, None]
        return np.bincount(places.ravel(), minlength=len(table) * len(alphabet)).reshape(len(table), -1).astype(exact)

    right = counts(others)
    right_squares = (right * right).sum(axis=1)
    step = max(1, DISTANCES_AT_ONCE // max(1, len(others)))
    found = []
    for start in range(0, len(members), step):
        left = counts(members[start : start + step])
        distances = (left * left).sum(axis=1)[:, None] + right_squares - 2 * (left @ right.T)
        a, b = np.nonzero((distances > 0) & (distances <= 2))
        for at in range(0, len(a), size := max(1, DISTANCES_AT_ONCE // members.shape[1])):
            i, j = a[at : at + size] + start, b[at : at + size]
            near = _one_edit(members[i], others[j])
            found.append((i[near], j[near]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _compare(tile: pa.Table) -> pa.Table:
    """For every word of a tile that has near words there: how many, and the one of largest n (then the smallest)."""
    tile = tile.sort_by([("n", "descending"), ("word", "ascending")])
    flat, lengths = _letters(tile["word"])
    starts = np.cumsum(lengths) - lengths
    kind = tile["kind"].to_numpy()
    home = np.flatnonzero(kind == HOME)
    near, best = np.zeros(len(kind), np.int64), np.full(len(kind), len(kind))
    for length in np.unique(lengths[kind != HOME]) if len(home) else ():
        others = np.flatnonzero((kind != HOME) & (lengths == length))
        table = lambda rows: flat[starts[rows][:, None] + np.arange(lengths[rows[0]])]
        i, j = _near_pairs(table(home), table(others))
        i, j = home[i], others[j]
        elsewhere = kind[j] == VISITOR  # pairs of one block are found from both sides
        for word, other in ((i, j), (j[elsewhere], i[elsewhere])):
            near += np.bincount(word, minlength=len(kind))
            np.minimum.at(best, word, other)
    rows = np.flatnonzero(near)
    forms = tile.take(pa.array(best[rows]))
    return pa.table({"word": tile["word"].take(pa.array(rows)), "near": near[rows], "form": forms["word"], "form_n": forms["n"]})


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n`` for every word with near words: their number and the commonest of them.

    ``words`` has word and n, every word once. It is read several times, so it should be stored.
    """
    dealt = words.select("word", "n").mapInArrow(_deal, "block binary, kind int, word string, n long")
    home = F.col("kind") == HOME
    sides = [F.ceil(F.sum(F.when(side, F.length("word")).otherwise(0)) / TILE_LETTERS).cast("int") for side in (home, ~home)]
    tiles = dealt.groupBy("block").agg(sides[0].alias("rows"), sides[1].alias("columns")).filter("rows > 0")
    own = lambda count: F.array(F.pmod(F.xxhash64("word"), F.col(count)).cast("int"))
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    placed = (
        _joined(dealt, tiles, "block")
        .withColumn("row", F.explode(F.when(home, own("rows")).otherwise(every("rows"))))
        .withColumn("column", F.explode(F.when(home, every("columns")).otherwise(own("columns"))))
    )
    tile = ["block", "row", "column"]
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # by work, not by size: tiles are small
    found = placed.select(*tile, "kind", "word", "n").repartition(tasks, *tile).groupBy(*tile)
    found = found.applyInArrow(lambda tile: _compare(tile), "word string, near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    merged = found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n_near", "best.form", (-F.col("best.order")).alias("form_n"))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``word, root``: where each word's forms lead in the end. Every turn doubles the steps taken and is stored."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), f"{folder}/roots-0")
    turn = 0
    while True:
        turn += 1
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("far"))
        moved = _joined(roots, onward, "root", "left").select("word", F.coalesce("far", "root").alias("root"), F.col("far").isNotNull().alias("moved"))
        stored = materialize(moved, f"{folder}/roots-{turn}")
        roots = stored.select("word", "root")
        if stored.filter("moved").isEmpty():
            return roots


def group_variants(texts: DataFrame, shortest: int = 5, rarest: int = 3, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the column ``text``.

    A word's form is the commonest of the words one edit away (the smallest of equally common ones), if it is at
    least ``times`` as common as the word; else form and form_n are NULL. The root is where the forms lead, the word
    itself if it has none. NULL and empty texts have no words, repeated texts count each time, texts may be of any
    length, and other columns are ignored. Without words the result is empty.
    """
    folder = run_folder(texts.sparkSession, "spelling")
    words = materialize(count_words(texts, shortest, rarest), f"{folder}/words")
    common = F.col("form_n") >= times * F.col("n")
    found = _joined(words, near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(common, F.col(c)).alias(c) for c in ("form", "form_n")]
    )
    found = materialize(found, f"{folder}/found")
    roots = _roots(found.filter(F.col("form").isNotNull()), folder)
    return _joined(found, roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
