"""The best few segmentations of a text into the scored pieces of a SentencePiece model, and decoding.

Pieces never run across a word start (a space, written as a low line), so a text's segmentations combine those of
its words. For a word, a forward pass finds the best score up to every position; these scores are exact
heuristics for an A-star search backwards from the end, which yields segmentations from best to worst. The best
``n`` of a text differ from its best one in at most n - 1 words, those that lose least by a second choice. The
search goes beyond the best path and that loss in these words only. The forward passes over all different words of
a group of texts run together in NumPy, one letter further at a time.

Characters outside the vocabulary become byte pieces. Equal scores are ordered by place: later words change
first. Whole texts are segmented; an empty or NULL text has one segmentation without pieces. Each row is segmented by
itself, so repeated rows give repeated results.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from itertools import count
from operator import itemgetter
from struct import pack
from zlib import crc32

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import read_table

SPACE = "▁"
N_BEST = 3
#: What the id for unknown characters is decoded to.
UNKNOWN = " \u2047 ".encode()
#: Each task keeps the searches of this many words of at most so many letters, about 30 MB.
CACHE_WORDS = 50_000
CACHED_LETTERS = 32
#: Letters of the texts that are segmented together, about. So many words of similar length take their steps together.
GROUP_LETTERS = 1 << 21
BLOCK_WORDS = 1 << 12
#: A character takes so many bits; this one is none.
LETTER_BITS = 21
NO_LETTER = 0x110000
#: A search drops the paths it can't need whenever it holds more than this.
QUEUED_PATHS = 256
#: Bytes of ids that a task collects before it passes them on, about.
HELD_BYTES = 4 << 20
#: Ids that are decoded at a time.
BLOCK_IDS = 1 << 14
#: How much worse than the worst piece a byte piece scores.
BYTE_PENALTY = 10.0


class Tree:
    """The beginnings of all pieces as numbered nodes, to follow many texts at once. Node 0 is no piece.

    ``scores`` has minus infinity for beginnings that are not pieces themselves.
    """

    def __init__(self, pieces: dict[str, tuple[float, int]]):
        starts = sorted({p[:k] for p in pieces for k in range(1, len(p) + 1)})
        number = {"": 0} | {p: i for i, p in enumerate(starts, 1)}
        self.steps = pd.Index([number[p[:-1]] << LETTER_BITS | ord(p[-1]) for p in starts])
        self.scores, self.ids = map(np.array, zip((-np.inf, 0), *(pieces.get(p, (-np.inf, 0)) for p in starts), strict=True))
        self.depths = np.array([1, *map(len, starts)])

    def walk(self, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For every size from 1 the places in ``letters`` where a piece of that many letters starts, and its node.

        ``letters`` goes by place, then text, and ends in a row of ``NO_LETTER``.
        """
        flat, places, node, ahead = letters.ravel(), np.flatnonzero(letters != NO_LETTER), 0, 0
        while len(places):
            node = self.steps.get_indexer(node << LETTER_BITS | flat[places + ahead]) + 1
            known = node > 0
            places, node = places[known], node[known]
            whole = self.scores[node] > -np.inf
            yield places[whole], node[whole]
            ahead += letters.shape[1]


class Lattice(dict):
    """Word -> its ``n`` best segmentations as (score, ids), kept for short words searched before.

    The forward pass keeps three numbers per position. The pieces that end at a position are looked
    up again where a path comes by, so time and memory grow with the length of a text that has no spaces.
    """

    def __init__(self, model: bytes, n: int):
        super().__init__()
        self.n = n
        read = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(read.get_piece_size())
        self.pieces = {read.id_to_piece(i): (read.get_score(i), pack("<I", i)) for i in every if not (read.is_byte(i) or read.is_control(i) or read.is_unknown(i))}
        self.bytes = {int(read.id_to_piece(i)[1:-1], 16): pack("<I", i) for i in every if read.is_byte(i)}
        self.letters = {p for p in self.pieces if len(p) == 1}
        self.finder = ahocorasick.Automaton()
        for piece, (score, _) in self.pieces.items():
            self.finder.add_word(piece, (len(piece) - 1, score))
        self.finder.make_automaton()
        #: The pieces, and all other endings of pieces with an empty value.
        self.endings = dict.fromkeys((p[k:] for p in self.pieces for k in range(1, len(p))), ()) | self.pieces
        self.byte_score = min(s for s, _ in self.pieces.values()) - BYTE_PENALTY
        self.tree = Tree({p: (score, read.piece_to_id(p)) for p, (score, _) in self.pieces.items()})
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("the model has pieces that run across a word start")

    def __missing__(self, word: str) -> list[tuple[float, bytes]]:
        found = self.search(SPACE + word)
        if len(word) <= CACHED_LETTERS:
            if len(self) >= CACHE_WORDS:
                self.clear()
            self[word] = found
        return found

    def best(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each word the score of its best segmentation, what the second best loses, where its ids start and how many
        they are; then the ids of all words."""
        sizes = np.array([len(w) for w in words], np.int64)
        order, short = np.argsort(sizes, kind="stable"), np.count_nonzero(sizes <= CACHED_LETTERS)
        scores, losses = np.empty((2, len(words)))
        starts, lengths = np.zeros((2, len(words)), np.int64)
        found = [np.zeros(0, np.int64)]
        for at in range(0, short, BLOCK_WORDS):
            block = order[at : min(at + BLOCK_WORDS, short)]
            scores[block], losses[block], lengths[block], ids = self.best_of_block([words[i] for i in block])
            found.append(ids)
        for i in order[short:]:
            scores[i], losses[i], ids = self.best_of_long(SPACE + words[i])
            lengths[i] = len(ids)
            found.append(ids)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        return scores, losses, starts, lengths, np.concatenate(found)

    def best_of_block(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Scores, losses, numbers of ids and all ids for words sorted by length. Arrays go by place, then word."""
        sizes, column = np.array([len(w) + 1 for w in words]), np.arange(len(words))
        rows = sizes[-1] + 1
        letters = np.array([SPACE + w for w in words], f"<U{rows}").view("<u4").reshape(-1, rows).T.astype(np.int64)
        letters[np.arange(rows)[:, None] >= sizes] = NO_LETTER
        widths = 1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF)  # in bytes
        pieces = []
        for places, node in self.tree.walk(letters):
            score = self.tree.scores[node]
            if not pieces:  # of one letter: those outside the vocabulary are spelled in bytes
                every, known = np.zeros(letters.size, np.int64), self.byte_score * widths.ravel()
                every[places], known[places] = node, score
                places, node, score = np.arange(letters.size), every, known
            pieces.append((places % len(words), node, score, np.searchsorted(places, np.arange(rows + 1) * len(words))))
        best, second = np.full((2, rows, len(words)), -np.inf)
        last = np.zeros((rows, len(words)), np.int64)
        best[0] = 0.0
        for end in range(1, rows):
            for start in range(max(0, end - len(pieces)), end):
                where, node, score, bounds = pieces[end - start - 1]
                here = slice(bounds[start], bounds[start + 1])
                if here.start == here.stop:
                    continue
                word = where[here]
                total, before = best[start, word] + score[here], best[end, word]
                won = total >= before
                second[end, word] = np.where(won, before, np.maximum(second[end, word], total))
                best[end, word] = np.maximum(before, total)
                last[end, word[won]] = node[here][won]

        at, losses, lengths, found, there = sizes, np.full(len(words), np.inf), np.zeros(len(words), np.int64), [], []
        while at.any():
            node, letter = last[at, column], at - 1
            losses = np.minimum(losses, best[at, column] - second[at, column])
            found.append(np.where(node > 0, self.tree.ids[node], ~letters[letter, column]))
            there.append(at > 0)
            lengths += there[-1] * np.where(node > 0, 1, widths[letter, column])
            at = np.maximum(at - self.tree.depths[node], 0)
        ids = np.array(found[::-1]).T[np.array(there[::-1]).T]
        outside = (~ids[ids < 0]).astype("<u4").tobytes().decode("utf-32-le")
        if outside:
            places = np.ones(len(ids), np.int64)
            places[ids < 0] = [len(c.encode()) for c in outside]
            ids = np.repeat(ids, places)
            ids[ids < 0] = np.frombuffer(self.spell(outside), "<u4")
        return best[sizes, column], losses, lengths, ids

    def best_of_long(self, word: str) -> tuple[float, float, np.ndarray]:
        """Score, loss and ids of one word of any length."""
        best, second, starts = self.forward(word)
        at, ids, loss = len(word), [], np.inf
        while at:
            loss = min(loss, best[at] - second[at])
            start = starts[at]
            part = word[start:at]
            ids.append(self.pieces[part][1] if part in self.pieces else self.spell(part))
            at = start
        return best[-1], loss, np.frombuffer(b"".join(reversed(ids)), "<u4")

    def spell(self, chars: str) -> bytes:
        """The byte pieces of characters outside the vocabulary."""
        return b"".join([self.bytes[b] for b in chars.encode()])

    def forward(self, word: str) -> tuple[list[float], list[float], list[int]]:
        """For every position the best score up to it, the best by another last piece, and where the best one's begins."""
        size = len(word) + 1
        best, second, starts = [-np.inf] * size, [-np.inf] * size, [0] * size
        best[0] = 0.0
        places = self.finder.iter(word)  # by their ends, for equal ends the longest first
        if not self.letters.issuperset(word):
            spelled = ((i, (0, self.byte_score * len(c.encode()))) for i, c in enumerate(word) if c not in self.letters)
            places = heapq.merge(places, spelled, key=itemgetter(0))
        for end, (before, score) in places:
            start = end - before
            end += 1
            total = best[start] + score
            if total >= best[end]:
                second[end], best[end], starts[end] = best[end], total, start
            elif total > second[end]:
                second[end] = total
        return best, second, starts

    def into(self, word: str, end: int, best: list[float]) -> list[tuple[float, int, float, bytes]]:
        """The pieces that end at a position: best score up to it by this piece, start, own score and id; the best first."""
        look_up, start, found = self.endings.get, end - 1, []
        char = word[start]
        piece = look_up(char)
        if not piece:
            score = self.byte_score * len(char.encode())
            found.append((best[start] + score, start, score, self.spell(char)))
        while piece is not None:
            if piece:
                score, name = piece
                found.append((best[start] + score, start, score, name))
            if not start:
                break
            start -= 1
            piece = look_up(word[start:end])
        if len(found) > 1:
            found.sort(reverse=True)
        return found

    def search(self, word: str) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations of one word, by A-star from its end.

        The forward scores are exact, so a partial path costs what its best completion costs. A path taken from the
        queue is therefore followed along its best edges to the start, and only the edges beside it are queued. Each
        queued path stands for one segmentation, so no more of them are kept than are still wanted. Paths share their
        ends: each is a piece and the path behind it.
        """
        best, order, found = self.forward(word)[0], count(), []
        queue: list[tuple] = [(0.0, next(order), len(word), 0.0, None)]
        while queue:
            _, _, at, behind, path = queue.pop(0)
            wanted = self.n - len(found) - 1
            while at:
                (_, start, score, piece), *others = self.into(word, at, best)
                for total, other, own, spelled in others[:wanted]:
                    queue.append((-(total + behind), next(order), other, behind + own, (spelled, path)))
                if len(queue) > QUEUED_PATHS:
                    queue = heapq.nsmallest(wanted, queue)
                at, behind, path = start, behind + score, (piece, path)
            ids = []
            while path:
                piece, path = path
                ids.append(piece)
            found.append((behind, b"".join(ids)))
            queue = heapq.nsmallest(wanted, queue)
        return found

    def segment(self, text: str) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations of a text as (score, little-endian 32-bit ids), best first."""
        return next(self.segment_all([text]))

    def segment_all(self, texts: list[str]) -> Iterator[list[tuple[float, bytes]]]:
        """The ``n`` best segmentations of each text. Words that are equal are looked at once."""
        split = [words_of(text) if text else [] for text in texts]
        words = pa.array([word for part in split for word in part], pa.string()).dictionary_encode()
        scores, losses, starts, lengths, ids = self.best(words.dictionary.to_pylist())
        which = words.indices.to_numpy()
        lengths = lengths[which]
        ends = np.cumsum(lengths)
        begins = ends - lengths
        ids = ids[np.arange(lengths.sum()) + np.repeat(starts[which] - begins, lengths)].astype("<u4")
        at = 0
        for part in split:
            if not part:
                yield [(0.0, b"")]
                continue
            here = slice(at, at + len(part))
            at = here.stop
            first, own = begins[here.start], which[here]
            best = ids[first : ends[at - 1]].tobytes()
            yield self.choose(part, scores[own].tolist(), losses[own], best, 4 * (begins[here] - first), 4 * (ends[here] - first))

    def choose(self, words: list[str], scores: list[float], loss: np.ndarray, ids: bytes, begins: np.ndarray, ends: np.ndarray) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations of a text from the best of each word, whose ids are the bytes from begin to end."""
        score = sum(scores)
        few = min(self.n - 1, len(words))
        border = np.partition(loss, few - 1)[few - 1] if few else -np.inf
        open_words = np.flatnonzero((loss <= border) & np.isfinite(loss))
        open_words = sorted(open_words[np.argsort(loss[open_words], kind="stable")][:few].tolist())
        found = {at: self[words[at]] for at in open_words}
        choices: list[tuple[float, tuple]] = [(0.0, ())]
        for at in open_words:
            options = enumerate(found[at])
            mixed = [(lost + scores[at] - s, (*taken, k)) for k, (s, _) in options for lost, taken in choices]
            choices = heapq.nsmallest(self.n, mixed)
        between = [ids[a:b] for a, b in zip([0, *ends[open_words]], [*begins[open_words], len(ids)], strict=True)]
        out = []
        for lost, taken in choices:
            spelled = [found[at][k][1] for at, k in zip(open_words, taken, strict=True)]
            out.append((score - lost, b"".join([x for pair in zip(between, [*spelled, b""], strict=True) for x in pair])))
        return out


class Speller:
    """The bytes that each id of a model stands for, end to end. Control pieces stand for nothing."""

    def __init__(self, model: bytes):
        read = sentencepiece.SentencePieceProcessor(model_proto=model)
        spelled = []
        for i in range(read.get_piece_size()):
            piece = read.id_to_piece(i)
            if read.is_byte(i):
                spelled.append(bytes([int(piece[1:-1], 16)]))
            else:
                spelled.append(b"" if read.is_control(i) else UNKNOWN if read.is_unknown(i) else piece.replace(SPACE, " ").encode())
        self.sizes = np.array([len(x) for x in spelled], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(spelled), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids spell, without the space that every text is taken to begin with."""
        parts = []
        for at in range(0, len(ids), BLOCK_IDS):
            some = ids[at : at + BLOCK_IDS]
            sizes = self.sizes[some]
            ends = np.cumsum(sizes)
            parts.append(self.letters[np.arange(ends[-1]) + np.repeat(self.starts[some] - ends + sizes, sizes)].tobytes())
        return b"".join(parts).decode("utf-8", "replace").removeprefix(" ")


def words_of(text: str) -> list[str]:
    """A text cut before every run of spaces. The first space of a run is left out, further ones are low lines.

    The text counts as if it began with a space.
    """
    parts = text.replace(SPACE, " ").split(" ")
    if "" not in parts:
        return parts
    words, spaces = [], ""
    for part in parts:
        if part:
            words.append(spaces + part)
            spaces = ""
        else:
            spaces += SPACE
    return words + [spaces[1:]] if spaces else words


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """The ids and texts of each batch, cut where the texts have enough letters."""
    for batch in batches:
        names, texts, letters = [], [], 0
        for name, body in zip(*batch.columns, strict=True):
            names.append(name.as_py())
            texts.append(body.as_py() or "")
            letters += len(texts[-1])
            if letters > GROUP_LETTERS:
                yield names, texts
                names, texts, letters = [], [], 0
        yield names, texts


def segment(docs: DataFrame, model: str, n: int = N_BEST, doc_id: str = "doc_id", text: str = "text", ids: bool = True) -> DataFrame:
    """Up to ``n`` rows per row of ``docs``: doc_id, rank (from 1), score, n_pieces, ids_crc32 and, if asked for, the ids.

    ``model`` is the path of a SentencePiece model. It is read here and travels with the tasks.
    """
    with open(model, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = {"doc_id": pa.int64(), "rank": pa.int32(), "score": pa.float64(), "n_pieces": pa.int64(), "ids_crc32": pa.int64()}
    fields |= {"ids": pa.list_(pa.int32())} if ids else {}

    def table(rows: list[tuple], found: list[bytes]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[] for _ in range(5)]
        arrays = [pa.array(c, k) for c, k in zip(columns, fields.values(), strict=False)]
        if ids:
            ends = np.cumsum([0, *columns[3]]).astype(np.int32)
            arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4"))))
        return pa.RecordBatch.from_arrays(arrays, names=list(fields))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(definition.value, n)
        for names, texts in groups(batches):
            rows, every, held = [], [], 0
            for name, segmentations in zip(names, lattice.segment_all(texts), strict=True):
                for rank, (score, found) in enumerate(segmentations, 1):
                    rows.append((name, rank, score, len(found) // 4, crc32(found)))
                    if ids:
                        every.append(found)
                        held += len(found)
                if held > HELD_BYTES:
                    yield table(rows, every)
                    rows, every, held = [], [], 0
            yield table(rows, every)

    schema = "doc_id long, rank int, score double, n_pieces long, ids_crc32 long" + ", ids array<int>" * ids
    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(task, schema)


def decode(rows: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``rows`` with the column ``text`` that the token ids in the column ``ids`` spell; NULL ids give NULL.

    ``model`` is the path of a SentencePiece model. It is read here and travels with the tasks.
    """
    with open(model, "rb") as file:
        definition = rows.sparkSession.sparkContext.broadcast(file.read())

    def spell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        speller = Speller(definition.value)
        for batch in batches:
            lists = (row.values for row in batch)
            yield pa.array([None if x is None else speller.decode(x.to_numpy(zero_copy_only=False)) for x in lists], pa.string())

    return rows.withColumn(text, F.arrow_udf(spell, "string")(F.col(ids)))


def segment_documents(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """The three best segmentations of every document with their ids, and the text that the best one decodes to."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = segment(read_table(spark, tables, "documents"), model)
    return decode(found.withColumn("best", F.when(F.col("rank") == 1, F.col("ids"))), model, "best").drop("best")
