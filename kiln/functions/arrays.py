"""Column functions over labels, id sequences and frame sequences.

All are built-in Spark expressions, so they run inside whole-stage code generation; errors are
raised with ``raise_error`` in the executor that meets the bad value, not checked on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binarize(c, threshold: float) -> Column:
    """1 when the value is strictly above ``threshold``, else 0; NULL and NaN give NULL."""
    x = _col(c).cast("double")
    return F.when(x.isNotNull() & ~F.isnan(x), (x > F.lit(float(threshold))).cast("int"))


def label_encode(c, names: list[str]) -> Column:
    """Position (from 0) of the value in ``names``; a value not in the list fails the job. NULL stays NULL."""
    pos = F.array_position(F.array(*[F.lit(n) for n in names]), _col(c))
    bad = F.raise_error(F.concat(F.lit("label_encode: unknown label "), _col(c).cast("string")))
    return F.when(_col(c).isNull(), F.lit(None).cast("long")).when(pos == 0, bad.cast("long")).otherwise(pos - 1)


def add_boundaries(ids, sos: int, eos: int) -> Column:
    """The sequence wrapped in a start id and an end id."""
    return F.concat(F.array(F.lit(sos).cast("long")), _col(ids).cast("array<long>"), F.array(F.lit(eos).cast("long")))


def sequence_lengths(ids, pad_id: int) -> Column:
    """Number of entries that are not ``pad_id``."""
    return F.size(F.filter(_col(ids), lambda t: t != F.lit(pad_id)))


def pad_or_truncate(frames, max_frames: int | None, width: int) -> Column:
    """The first ``max_frames`` frames, or the frames followed by all-zero frames of ``width`` values up
    to ``max_frames``. With ``max_frames`` 0 or None the frames are returned unchanged."""
    col = _col(frames)
    if not max_frames:
        return col
    zero = F.array(*[F.lit(0.0) for _ in range(width)])
    head = F.slice(col, 1, max_frames)
    return F.concat(head, F.array_repeat(zero, F.greatest(F.lit(max_frames) - F.size(head), F.lit(0))))


def assemble(cols: list) -> Column:
    """Numeric columns and numeric arrays concatenated, in order, into one array of doubles."""
    parts = []
    for c in cols:
        col = _col(c)
        parts.append(col if not isinstance(c, str) else F.array(col.cast("double")))
    return F.concat(*[p.cast("array<double>") for p in parts])
