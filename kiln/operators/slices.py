"""Bounded slices of Arrow record batches for work inside ``mapInArrow`` tasks.

Arrow batches can hold thousands of rows, and what a task derives from them (decoded images,
spectra, token lists, embedding matrices) can be far larger than the stored bytes. Slicing is
zero-copy, so cutting batches into slices bounds the memory a task holds at once at no cost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Every batch cut into consecutive slices of at most ``rows`` rows, in order."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def finder(known: pa.Array) -> Callable[[pa.Array], np.ndarray]:
    """A function that gives the place of every value in ``known`` (distinct values), or -1.

    Its hash table is built once and serves all slices of a task.
    """
    if pa.types.is_integer(known.type):
        index, absent = pd.Index(known.to_numpy(zero_copy_only=False)), np.iinfo(np.int64).min
        return lambda values: index.get_indexer(values.cast(pa.int64()).fill_null(absent).to_numpy(zero_copy_only=False))
    index = pd.Index(known.to_numpy(zero_copy_only=False), dtype=object)
    return lambda values: index.get_indexer(pd.Index(values.to_numpy(zero_copy_only=False), dtype=object))
