"""Image and audio feature jobs: decoding stored bytes, resizing, channel normalization, WAV parsing
and short-time spectra (magnitude, mel, cepstral, chroma).

Each is a ``mapInArrow`` over the media table: a task receives an Arrow batch of rows, turns the
binary column into NumPy arrays and returns feature rows. Rows never cross into Python one by one,
nothing is shuffled, and the work scales with the number of tasks.
"""

from __future__ import annotations

import io
import math
import wave
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kiln.operators.slices import slices

# --------------------------------------------------------------------------- images


# Rows handed to NumPy at a time: decoded images and spectra are far larger than their stored bytes.
ROWS_PER_CHUNK = 32


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return slices(batches, ROWS_PER_CHUNK)


def _binary_values(col: pa.Array) -> list[bytes | None]:
    return col.to_pylist()


def decode_fixed_bytes(df: DataFrame, keep: list[str], col: str, width: int, out: str, scale: float = 1.0, shift: float = 0.0, as_float: bool = True) -> DataFrame:
    """Turn a binary column of exactly ``width`` bytes into an array: value = byte * scale + shift.

    Rows must already be filtered to the right length.
    """
    in_schema = df.select(*keep).schema
    elem = T.FloatType() if as_float else T.IntegerType()
    schema = T.StructType([*in_schema.fields, T.StructField(out, T.ArrayType(elem))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            n = batch.num_rows
            if n == 0:
                continue
            raw = batch.column(batch.schema.get_field_index(col))
            buf = b"".join(_binary_values(raw))
            pix = np.frombuffer(buf, dtype=np.uint8).reshape(n, width)
            if as_float:
                vals = (pix.astype(np.float32) * np.float32(scale) + np.float32(shift)).astype(np.float32)
                typ = pa.float32()
            else:
                vals = pix.astype(np.int32)
                typ = pa.int32()
            offs = pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32))
            arr = pa.ListArray.from_arrays(offs, pa.array(vals.reshape(-1), type=typ))
            cols = [batch.column(batch.schema.get_field_index(c)) for c in keep] + [arr]
            yield pa.RecordBatch.from_arrays(cols, names=[*keep, out])

    return df.select(*keep, col).mapInArrow(run, schema)


def rgb_pixels(df: DataFrame, keep: list[str]) -> DataFrame:
    """Three bytes a pixel, red, green and blue, from images as the JVM image reader stores them: gray values
    are repeated, BGR is turned round and an alpha channel is dropped. One NumPy pass per image."""
    in_schema = df.select(*keep).schema
    schema = T.StructType([*in_schema.fields, T.StructField("pixels", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            if batch.num_rows == 0:
                continue
            g = batch.schema.get_field_index
            channels = batch.column(g("channels")).to_pylist()
            out = []
            for raw, c in zip(_binary_values(batch.column(g("pixels"))), channels):
                px = np.frombuffer(raw, dtype=np.uint8).reshape(-1, c)
                out.append((np.repeat(px, 3, axis=1) if c == 1 else px[:, 2::-1]).tobytes())
            cols = [batch.column(g(c)) for c in keep] + [pa.array(out, type=pa.binary())]
            yield pa.RecordBatch.from_arrays(cols, names=[*keep, "pixels"])

    return df.select(*keep, *([] if "pixels" in keep else ["pixels"])).mapInArrow(run, schema)


def bilinear_resize(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Half-pixel-centre bilinear resize of an (h, w, c) image, sampling clamped to the image."""
    h, w = img.shape[:2]
    ys = np.clip((np.arange(height) + 0.5) * h / height - 0.5, 0, h - 1)
    xs = np.clip((np.arange(width) + 0.5) * w / width - 0.5, 0, w - 1)
    y0 = np.floor(ys).astype(int)
    x0 = np.floor(xs).astype(int)
    y1 = np.minimum(y0 + 1, h - 1)
    x1 = np.minimum(x0 + 1, w - 1)
    wy = (ys - y0)[:, None, None]
    wx = (xs - x0)[None, :, None]
    f = img.astype(np.float64)
    top = f[y0][:, x0] * (1 - wx) + f[y0][:, x1] * wx
    bottom = f[y1][:, x0] * (1 - wx) + f[y1][:, x1] * wx
    return top * (1 - wy) + bottom * wy


def to_rgb(flat: bytes, h: int, w: int, c: int) -> np.ndarray:
    """Row-major channel-last bytes to an (h, w, 3) RGB array: gray repeated, alpha dropped."""
    img = np.frombuffer(flat, dtype=np.uint8).reshape(h, w, c)
    if c == 1:
        return np.repeat(img, 3, axis=2)
    return img[:, :, :3]


def resize_images(
    df: DataFrame,
    keep: list[str],
    height: int,
    width: int,
    out: str,
    mean: tuple | None = None,
    std: tuple | None = None,
    channel_first: bool = False,
    as_float: bool = False,
) -> DataFrame:
    """Resize images stored as (height, width, channels, pixels) to RGB ``height`` x ``width``.

    Without ``mean``/``std`` the output is resized 0..255 values, channel-last. With them each value
    becomes (p/255 - mean[c]) / std[c]; ``channel_first`` lays the output out as C, H, W.
    Rows must already hold pixels of length height*width*channels.
    """
    in_schema = df.select(*keep).schema
    elem = T.FloatType() if as_float else T.DoubleType()
    schema = T.StructType([*in_schema.fields, T.StructField(out, T.ArrayType(elem))])
    m = None if mean is None else np.asarray(mean, dtype=np.float64)
    s = None if std is None else np.asarray(std, dtype=np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            n = batch.num_rows
            if n == 0:
                continue
            g = batch.schema.get_field_index
            hs = batch.column(g("height")).to_numpy(zero_copy_only=False)
            ws = batch.column(g("width")).to_numpy(zero_copy_only=False)
            cs = batch.column(g("channels")).to_numpy(zero_copy_only=False)
            pix = _binary_values(batch.column(g("pixels")))
            rows = np.empty((n, height * width * 3), dtype=np.float64)
            for i in range(n):
                img = bilinear_resize(to_rgb(pix[i], int(hs[i]), int(ws[i]), int(cs[i])), height, width)
                if m is not None:
                    img = (img / 255.0 - m) / s
                rows[i] = (np.transpose(img, (2, 0, 1)) if channel_first else img).reshape(-1)
            typ = pa.float32() if as_float else pa.float64()
            k = height * width * 3
            offs = pa.array(np.arange(0, (n + 1) * k, k, dtype=np.int32))
            arr = pa.ListArray.from_arrays(offs, pa.array(rows.reshape(-1).astype(np.float32 if as_float else np.float64), type=typ))
            cols = [batch.column(g(c)) for c in keep] + [arr]
            yield pa.RecordBatch.from_arrays(cols, names=[*keep, out])

    return df.select(*keep, *[c for c in ("height", "width", "channels", "pixels") if c not in keep]).mapInArrow(run, schema)


def denormalize_images(df: DataFrame, keep: list[str], col: str, height: int, width: int, mean: tuple, std: tuple, out: str) -> DataFrame:
    """Channel-first normalized features back to viewable values: v * std[c] + mean[c], clipped to
    [0, 1], laid out height, width, channel. One NumPy pass per Arrow batch."""
    in_schema = df.select(*keep).schema
    schema = T.StructType([*in_schema.fields, T.StructField(out, T.ArrayType(T.DoubleType()))])
    m = np.asarray(mean, dtype=np.float64)
    s = np.asarray(std, dtype=np.float64)
    k = height * width * len(mean)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            n = batch.num_rows
            if n == 0:
                continue
            feats = batch.column(batch.schema.get_field_index(col))
            flat = feats.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            cube = flat.reshape(n, len(mean), height, width).transpose(0, 2, 3, 1)
            vals = np.clip(cube * s + m, 0.0, 1.0).reshape(-1)
            offs = pa.array(np.arange(0, (n + 1) * k, k, dtype=np.int32))
            arr = pa.ListArray.from_arrays(offs, pa.array(vals, type=pa.float64()))
            cols = [batch.column(batch.schema.get_field_index(c)) for c in keep] + [arr]
            yield pa.RecordBatch.from_arrays(cols, names=[*keep, out])

    return df.select(*keep, *([] if col in keep else [col])).mapInArrow(run, schema)


def stroke_box(img: np.ndarray, side: int, threshold: float) -> np.ndarray:
    """Shift- and scale-free features of one gray image: bright pixels (above ``threshold``) without a
    bright 4-neighbour are dropped as speckle; the box of rows and columns holding at least two bright
    pixels is cut out, scaled to 0..1 and resized to ``side`` x ``side``; the box height, width (as
    shares of the image) and its height share of height + width are appended."""
    lo, hi = float(img.min()), float(img.max())
    bright = img > threshold
    near = np.zeros(bright.shape, dtype=np.int32)
    near[1:] += bright[:-1]
    near[:-1] += bright[1:]
    near[:, 1:] += bright[:, :-1]
    near[:, :-1] += bright[:, 1:]
    bright &= near > 0
    rows = np.nonzero(bright.sum(axis=1) >= 2)[0]
    cols = np.nonzero(bright.sum(axis=0) >= 2)[0]
    if len(rows) == 0 or len(cols) == 0:
        return np.zeros(side * side + 3)
    clean = np.where(bright, img, lo)
    box = clean[rows[0] : rows[-1] + 1, cols[0] : cols[-1] + 1]
    box = (box - lo) / (hi - lo) if hi > lo else np.zeros_like(box)
    h, w = box.shape
    grid = bilinear_resize(box[:, :, None], side, side)[:, :, 0].reshape(-1)
    return np.concatenate([grid, [h / img.shape[0], w / img.shape[1], h / (h + w)]])


def stroke_box_features(df: DataFrame, keep: list[str], col: str, height: int, width: int, side: int, threshold: float, out: str) -> DataFrame:
    """``stroke_box`` features of every single-channel image in the fixed-size array column ``col``."""
    in_schema = df.select(*keep).schema
    schema = T.StructType([*in_schema.fields, T.StructField(out, T.ArrayType(T.DoubleType()))])
    k = side * side + 3

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            n = batch.num_rows
            if n == 0:
                continue
            flat = batch.column(batch.schema.get_field_index(col)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            images = flat.reshape(n, height, width)
            feats = np.stack([stroke_box(images[i], side, threshold) for i in range(n)])
            offs = pa.array(np.arange(0, (n + 1) * k, k, dtype=np.int32))
            arr = pa.ListArray.from_arrays(offs, pa.array(feats.reshape(-1), type=pa.float64()))
            cols = [batch.column(batch.schema.get_field_index(c)) for c in keep] + [arr]
            yield pa.RecordBatch.from_arrays(cols, names=[*keep, out])

    return df.select(*keep, *([] if col in keep else [col])).mapInArrow(run, schema)


# --------------------------------------------------------------------------- audio

N_FFT = 2048
HOP = 512
#: Frames that a task computes at a time, so a long clip takes no more memory than its samples and this.
BLOCK_FRAMES = 1024


def wav_values(content: bytes) -> tuple[int, np.ndarray] | None:
    """(sample rate, 16-bit values by sample and channel) of a 16-bit PCM WAV, or None when unreadable."""
    try:
        with wave.open(io.BytesIO(content)) as w:
            if w.getsampwidth() != 2 or w.getcomptype() != "NONE":
                return None
            rate = w.getframerate()
            channels = w.getnchannels()
            frames = w.readframes(w.getnframes())
    except (wave.Error, EOFError, ValueError):
        return None
    whole = len(frames) // (2 * channels) * channels
    return rate, np.frombuffer(frames, dtype="<i2", count=whole).reshape(-1, channels)


def as_samples(values: np.ndarray) -> np.ndarray:
    """Samples as floats in [-1, 1), channels averaged; samples that are floats already stay as they are."""
    if values.dtype != np.int16:
        return values
    return (values / 32768.0).mean(axis=1)


def read_wav(content: bytes) -> tuple[int, np.ndarray] | None:
    """(sample rate, samples as float in [-1, 1)) of a 16-bit PCM WAV, or None when unreadable."""
    found = wav_values(content)
    return None if found is None else (found[0], as_samples(found[1]))


def wav_samples(content: bytes) -> tuple[int, int] | None:
    """(sample rate, 16-bit values over all channels) of a 16-bit PCM WAV, or None when unreadable."""
    try:
        with wave.open(io.BytesIO(content)) as w:
            if w.getsampwidth() != 2 or w.getcomptype() != "NONE":
                return None
            return w.getframerate(), len(w.readframes(w.getnframes())) // 2
    except (wave.Error, EOFError, ValueError):
        return None


def wav_header(df: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``rate`` and ``samples`` (NULL when the content is not a readable 16-bit PCM WAV)."""
    in_schema = df.select(*keep).schema
    schema = T.StructType([*in_schema.fields, T.StructField("rate", T.IntegerType()), T.StructField("samples", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            if batch.num_rows == 0:
                continue
            contents = _binary_values(batch.column(batch.schema.get_field_index("content")))
            rates, counts = [], []
            for c in contents:
                parsed = wav_samples(c) if c is not None else None
                rates.append(None if parsed is None else parsed[0])
                counts.append(None if parsed is None else parsed[1])
            cols = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            cols += [pa.array(rates, type=pa.int32()), pa.array(counts, type=pa.int64())]
            yield pa.RecordBatch.from_arrays(cols, names=[*keep, "rate", "samples"])

    return df.select(*keep, *([] if "content" in keep else ["content"])).mapInArrow(run, schema)


def magnitude_frames(samples: np.ndarray, n_fft: int = N_FFT, hop: int = HOP, first: int = 0, last: int | None = None) -> np.ndarray:
    """Centred STFT magnitudes, shape (frames, n_fft/2 + 1): reflect padding of n_fft/2 on each side,
    periodic Hann window, frames = 1 + len // hop. With ``first`` and ``last`` only the frames from one to
    before the other, which read the samples below them and no more."""
    size = len(samples)
    last = frames_for(size, hop) if last is None else last
    span = np.arange(first * hop, max(last - 1, first) * hop + n_fft) - n_fft // 2
    if size > 1:
        turn = 2 * (size - 1)  # reflection repeats after this many samples
        span = np.abs((span + size - 1) % turn - (size - 1))
        low = span.min()
        x = as_samples(samples[low : span.max() + 1])[span - low]
    else:
        x = np.zeros(len(span))
    window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(n_fft) / n_fft)
    return np.abs(np.fft.rfft(np.lib.stride_tricks.sliding_window_view(x, n_fft)[::hop][: last - first] * window, axis=1))


def _hz_to_mel(f):
    f = np.asarray(f, dtype=np.float64)
    lin = f / (200.0 / 3)
    log_start = 1000.0 / (200.0 / 3)
    return np.where(f >= 1000.0, log_start + np.log(np.maximum(f, 1e-10) / 1000.0) / (np.log(6.4) / 27.0), lin)


def _mel_to_hz(m):
    m = np.asarray(m, dtype=np.float64)
    log_start = 1000.0 / (200.0 / 3)
    return np.where(m >= log_start, 1000.0 * np.exp((np.log(6.4) / 27.0) * (m - log_start)), m * (200.0 / 3))


def mel_filters(rate: int, n_fft: int = N_FFT, n_mels: int = 128) -> np.ndarray:
    """Slaney-style triangular mel filters with area normalization, shape (n_mels, n_fft/2 + 1)."""
    corners = _mel_to_hz(np.linspace(0.0, _hz_to_mel(rate / 2.0), n_mels + 2))
    bins = np.linspace(0.0, rate / 2.0, n_fft // 2 + 1)
    bands = np.empty((n_mels, len(bins)))
    for band, (left, peak, right) in enumerate(zip(corners, corners[1:], corners[2:])):
        # a triangle of area one: it rises from left to peak and falls to right
        bands[band] = np.interp(bins, [left, peak, right], [0.0, 2.0 / (right - left), 0.0], left=0.0, right=0.0)
    return bands


def dct_ortho(n_out: int, n_in: int) -> np.ndarray:
    """Orthonormal DCT-II matrix, shape (n_out, n_in)."""
    k = np.arange(n_out)[:, None]
    n = np.arange(n_in)[None, :]
    m = np.cos(np.pi * k * (2 * n + 1) / (2 * n_in)) * np.sqrt(2.0 / n_in)
    m[0] /= np.sqrt(2.0)
    return m


def chroma_filters(rate: int, n_fft: int = N_FFT, n_chroma: int = 12) -> np.ndarray:
    """Each FFT bin's energy assigned to its nearest pitch class (A = 9 with C = 0), tuning fixed at 440 Hz."""
    freqs = np.linspace(0, rate / 2, n_fft // 2 + 1)
    out = np.zeros((n_chroma, len(freqs)))
    valid = freqs > 0
    pitch = np.round(12 * np.log2(freqs[valid] / 440.0)).astype(int) + 9
    out[np.mod(pitch, n_chroma), np.nonzero(valid)[0]] = 1.0
    return out


def feature_blocks(samples: np.ndarray, rate: int, kind: str, n_mels: int = 128, n_mfcc: int = 10, frames: int | None = None) -> Iterator[np.ndarray]:
    """Per-frame features of one clip, ``BLOCK_FRAMES`` frames at a time: 'spectrogram', 'mel', 'mfcc' or 'chroma'.

    Neighbouring blocks read overlapping samples, so the frames are those of the whole clip. ``frames`` stops after so
    many. The floor of 'mfcc' hangs on the loudest band of the clip, which is found in a pass of its own.
    """
    total = frames_for(len(samples))

    def magnitudes(end: int) -> Iterator[np.ndarray]:
        for first in range(0, end, BLOCK_FRAMES):
            yield magnitude_frames(samples, first=first, last=min(first + BLOCK_FRAMES, end))

    wanted = magnitudes(total if frames is None else min(frames, total))
    if kind == "spectrogram":
        yield from wanted
        return
    if kind == "chroma":
        pitches = chroma_filters(rate).T
        for mag in wanted:
            c = mag**2 @ pitches
            peak = c.max(axis=1, keepdims=True)
            yield np.divide(c, peak, out=np.zeros_like(c), where=peak > 0)
        return
    bands = mel_filters(rate, n_mels=n_mels).T
    if kind == "mel":
        yield from (mag**2 @ bands for mag in wanted)
        return
    if total <= BLOCK_FRAMES:
        mels = [mag**2 @ bands for mag in magnitudes(total)]
        loudest, mels = mels[0].max(), [mels[0][:frames]]
    else:
        loudest = max((mag**2 @ bands).max() for mag in magnitudes(total))
        mels = (mag**2 @ bands for mag in wanted)
    floor = 10.0 * np.log10(max(loudest, 1e-10)) - 80.0
    for mel in mels:
        yield np.maximum(10.0 * np.log10(np.maximum(mel, 1e-10)), floor) @ dct_ortho(n_mfcc, n_mels).T


def frame_features(samples: np.ndarray, rate: int, kind: str, n_mels: int = 128, n_mfcc: int = 10) -> np.ndarray:
    """Per-frame features of one whole clip: 'spectrogram', 'mel', 'mfcc' or 'chroma'."""
    return np.concatenate(list(feature_blocks(samples, rate, kind, n_mels, n_mfcc)))


def audio_features(df: DataFrame, key: str, kind: str, long_form: bool = True, pad_frames: int | None = None) -> DataFrame:
    """Frame features of every readable clip in ``df`` (key, content).

    ``long_form`` gives one row per (key, frame, values); otherwise one row per clip with all frames,
    optionally truncated or zero-padded to ``pad_frames``.
    """
    key_type = df.schema[key].dataType
    if long_form:
        schema = T.StructType(
            [T.StructField(key, key_type), T.StructField("frame", T.IntegerType()), T.StructField("values", T.ArrayType(T.DoubleType()))]
        )
    else:
        schema = T.StructType([T.StructField(key, key_type), T.StructField("frames", T.ArrayType(T.ArrayType(T.DoubleType())))])

    def nested(rows: np.ndarray) -> pa.ListArray:
        """Arrow lists straight from a NumPy matrix, without an object per value."""
        ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.reshape(-1).astype(np.float64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            keys = batch.column(batch.schema.get_field_index(key))
            for i, content in enumerate(batch.column(batch.schema.get_field_index("content"))):
                parsed = wav_values(content.as_py()) if content.is_valid else None
                if parsed is None:
                    continue
                blocks = feature_blocks(parsed[1], parsed[0], kind, frames=None if long_form else pad_frames)
                if long_form:
                    first = 0
                    for feats in blocks:
                        frame = pa.array(np.arange(first, first + len(feats), dtype=np.int32))
                        first += len(feats)
                        yield pa.RecordBatch.from_arrays([keys.take(pa.array([i] * len(feats))), frame, nested(feats)], names=[key, "frame", "values"])
                else:
                    feats = np.concatenate(list(blocks))
                    if pad_frames:
                        feats = np.vstack([feats, np.zeros((pad_frames - len(feats), feats.shape[1]))])
                    whole = pa.ListArray.from_arrays(pa.array([0, len(feats)], pa.int32()), nested(feats))
                    yield pa.RecordBatch.from_arrays([keys.slice(i, 1), whole], names=[key, "frames"])

    return df.select(key, "content").mapInArrow(run, schema)


def frames_for(samples: int, hop: int = HOP) -> int:
    """Frame count of a centred STFT: 1 + samples // hop."""
    return 1 + samples // hop


def pure_tone(rate: int, seconds: float, freq: float) -> np.ndarray:
    """A sine tone as 16-bit-range floats, for checks of band placement."""
    t = np.arange(int(rate * seconds)) / rate
    return np.sin(2 * math.pi * freq * t)
