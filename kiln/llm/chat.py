"""Chat conversations as training text: turns marked by a template, with a mask for what the model learns.

Turns are put together column by column: lengths of all segments, their running offsets, and one copy of
headers and contents into a single buffer that becomes the Arrow column. No text is built turn by turn.

A turn reads ``<|im_start|>role``, line feed, text, ``<|im_end|>``, line feed. Control strings inside roles and
texts get a backslash after their first character (one more, if they have some), which ``read_back`` removes.
The loss mask covers the texts of assistant turns.

Turns of one conversation go to one task in order, and a long conversation comes out in several parts, so no
conversation is held whole. NULL texts and roles are empty. Repeated rows are turns of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

START, BREAK, END = b"<|im_start|>", b"\n", b"<|im_end|>\n"
LEARNED_ROLE = "assistant"
#: Control strings of common chat templates and tokenizers, after their first character.
CONTROL = r"(\||/?s>|/?INST\]|/?SYS>>|<SYS>>|</SYS>>)"
ESCAPED = re.compile(rb"([<\[])\\(\\*)" + CONTROL.encode())
TURN = re.compile(re.escape(START) + rb"([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)


def _escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(texts, ""), rf"([<\[])(\\*){CONTROL}", r"\1\\\2\3")


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The contents of a text column as one byte array, and each text's length."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return flat, np.diff(offsets)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one byte buffer; where each turn starts (and the last ends), where its text starts, and its length."""
    role_bytes, role_sizes = _bytes_of(_escaped(pc.replace_substring(pc.fill_null(roles, ""), "\n", " ")))
    text_bytes, text_sizes = _bytes_of(_escaped(texts))
    sizes = len(START) + role_sizes + len(BREAK) + text_sizes + len(END)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(starts[-1], np.uint8)
    role_at = starts[:-1] + len(START)
    text_at = role_at + role_sizes + len(BREAK)
    for mark, at in ((START, starts[:-1]), (BREAK, role_at + role_sizes), (END, text_at + text_sizes)):
        out[at[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    for flat, size, at in ((role_bytes, role_sizes, role_at), (text_bytes, text_sizes, text_at)):
        shift = at - (np.cumsum(size) - size)
        out[np.repeat(shift, size) + np.arange(len(flat))] = flat
    return out, starts, text_at, text_sizes


def format_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``text`` and the ``learned`` spans (start, length in bytes), one or more rows per conversation.

    ``turns`` has conv_id, turn, role and text. The rows of one conversation are next to each other and in order.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            names, roles, texts = (batch.column(c) for c in ("conv_id", "role", "text"))
            out, starts, text_at, text_sizes = assemble(roles, texts)
            keys = np.stack([pc.fill_null(names, 0).to_numpy(), names.is_valid().to_numpy(zero_copy_only=False)])
            first = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1])
            ends = np.append(first, batch.num_rows)
            offsets = pa.py_buffer(starts[ends].astype(np.int32))
            text = pa.StringArray.from_buffers(len(first), offsets, pa.py_buffer(out))
            learned = np.flatnonzero(pc.fill_null(pc.equal(roles, LEARNED_ROLE), False).to_numpy(zero_copy_only=False))
            conversation = np.searchsorted(first, learned, side="right") - 1
            spans = pa.StructArray.from_arrays(
                [pa.array(text_at[learned] - starts[first][conversation]), pa.array(text_sizes[learned])], names=["start", "length"]
            )
            bounds = pa.array(np.searchsorted(learned, ends).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(first)), text, pa.ListArray.from_arrays(bounds, spans)], names=["conv_id", "text", "learned"]
            )

    order = ["conv_id", "turn", "role", "text"]
    rows = turns.selectExpr("CAST(conv_id AS long) AS conv_id", "turn", "role", "text")
    rows = rows.repartition("conv_id").sortWithinPartitions(*order)
    return rows.mapInArrow(task, "conv_id long, text string, learned array<struct<start: long, length: long>>")


def read_back(text: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Role and text of every turn in a formatted text, without the escapes."""
    for found in TURN.finditer(text):
        yield plain(found[1]), plain(found[2])


def plain(text: bytes) -> bytes:
    return ESCAPED.sub(rb"\1\2\3", text)


def digests(formatted: DataFrame) -> DataFrame:
    """What a formatted conversation says when read back: turns, learned text and their SHA-256 digests.

    ``formatted`` is the direct result of ``format_turns``, whose parts follow each other within a partition.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: list = []

        def row() -> pa.RecordBatch:
            name, turns, said, chars, learned, total = state
            values = [name, turns, said.hexdigest(), chars, learned.hexdigest(), total]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=names)

        done: list[pa.RecordBatch] = []
        for batch in batches:
            columns = (batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist())
            for name, text, spans in zip(*columns, strict=True):
                if state and state[0] != name:
                    done.append(row())
                    state = []
                state = state or [name, 0, sha256(), 0, sha256(), 0]
                for role, said in read_back(text):
                    state[1] += 1
                    state[2].update(role + b"\n" + said + b"\n")
                for span in spans:
                    learned = plain(text[span["start"] : span["start"] + span["length"]])
                    state[3] += len(learned.decode())
                    state[4].update(learned)
                state[5] += len(text.decode())
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
                done = []
        if state:
            yield row()

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(task, schema)
