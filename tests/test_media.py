"""Image resizing and short-time audio features on generated images and tones."""

import io
import tracemalloc
import wave

import numpy as np
import pytest

from kiln.operators import media
from kiln.operators.media import (
    audio_features,
    bilinear_resize,
    dct_ortho,
    decode_fixed_bytes,
    frame_features,
    frames_for,
    magnitude_frames,
    mel_filters,
    pure_tone,
    read_wav,
    resize_images,
    wav_header,
)


def _wav(samples: np.ndarray, rate: int) -> bytes:
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(1)
        w.setsampwidth(2)
        w.setframerate(rate)
        w.writeframes((np.clip(samples, -1, 1) * 32767).astype("<i2").tobytes())
    return buf.getvalue()


def test_resize_identity_and_constant():
    img = np.arange(2 * 3 * 3, dtype=np.uint8).reshape(2, 3, 3)
    assert np.allclose(bilinear_resize(img, 2, 3), img)
    flat = np.full((5, 7, 3), 9, dtype=np.uint8)
    assert np.allclose(bilinear_resize(flat, 11, 4), 9)


def test_resize_job_converts_gray_and_alpha(spark):
    gray = bytes([10, 20, 30, 40])
    rgba = bytes([1, 2, 3, 255] * 4)
    df = spark.createDataFrame([("g", 2, 2, 1, gray), ("a", 2, 2, 4, rgba)], "k string, height int, width int, channels int, pixels binary")
    got = {r["k"]: r["p"] for r in resize_images(df, ["k"], 2, 2, "p").collect()}
    assert got["g"] == [10.0] * 3 + [20.0] * 3 + [30.0] * 3 + [40.0] * 3
    assert got["a"] == [1.0, 2.0, 3.0] * 4


def test_decode_fixed_bytes(spark):
    df = spark.createDataFrame([(1, bytes([0, 255, 51]))], "k int, b binary")
    r = decode_fixed_bytes(df, ["k"], "b", 3, "v", scale=1 / 255.0).first()
    assert r["v"] == pytest.approx([0.0, 1.0, 0.2], abs=1e-6)


def test_read_wav_and_header(spark):
    tone = pure_tone(16000, 0.25, 440.0) * 0.5
    content = _wav(tone, 16000)
    rate, samples = read_wav(content)
    assert rate == 16000 and len(samples) == 4000
    assert np.allclose(samples, tone, atol=1e-4)
    df = spark.createDataFrame([("ok", content), ("broken", content[:20]), ("none", None)], "k string, content binary")
    got = {r["k"]: (r["rate"], r["samples"]) for r in wav_header(df, ["k"]).collect()}
    assert got == {"ok": (16000, 4000), "broken": (None, None), "none": (None, None)}


def test_spectrum_peaks_at_the_tone():
    rate = 22050
    mag = magnitude_frames(pure_tone(rate, 0.5, 1000.0))
    assert mag.shape == (frames_for(int(rate * 0.5)), 1025)
    peak_bin = int(np.argmax(mag[len(mag) // 2]))
    assert abs(peak_bin * rate / 2048 - 1000.0) < rate / 2048
    assert frames_for(158558) == 310


def test_filter_banks():
    d = dct_ortho(10, 128)
    assert np.allclose(d @ d.T, np.eye(10), atol=1e-12)
    fb = mel_filters(16000)
    assert fb.shape == (128, 1025) and (fb >= 0).all()


def test_audio_feature_job_pads_frames(spark):
    content = _wav(pure_tone(16000, 0.2, 300.0) * 0.3, 16000)
    df = spark.createDataFrame([("a", content), ("bad", b"xx")], "k string, content binary")
    rows = audio_features(df, "k", "mfcc", long_form=False, pad_frames=12).collect()
    assert [r["k"] for r in rows] == ["a"]
    frames = np.array(rows[0]["frames"])
    direct = frame_features(read_wav(content)[1], 16000, "mfcc")
    assert frames.shape == (12, 10)
    assert np.allclose(frames[: len(direct)], direct)
    assert np.allclose(frames[len(direct) :], 0.0)


def test_denormalize_inverts_normalization(spark):
    from kiln.operators.media import denormalize_images

    mean, std = (0.5, 0.4, 0.3), (0.2, 0.25, 0.5)
    img = np.arange(2 * 3 * 3, dtype=np.float64).reshape(2, 3, 3) / 20.0  # h, w, c in 0..1
    norm = ((img - mean) / std).transpose(2, 0, 1).reshape(-1).tolist()
    df = spark.createDataFrame([("a", norm), ("b", [100.0] * 18)], "k string, f array<double>")
    got = {r["k"]: r["p"] for r in denormalize_images(df, ["k"], "f", 2, 3, mean, std, "p").collect()}
    assert np.allclose(got["a"], img.reshape(-1))
    assert got["b"] == [1.0] * 18


def test_stroke_box_ignores_position_and_speckle():
    from kiln.operators.media import stroke_box

    def canvas(top, left, speckle):
        img = np.zeros((28, 28))
        img[top : top + 10, left : left + 2] = 1.0  # a vertical bar two pixels wide
        img[top : top + 2, left : left + 8] = 1.0  # and a top bar
        for y, x in speckle:
            img[y, x] = 1.0
        return img

    a = stroke_box(canvas(3, 4, []), 8, 0.5)
    b = stroke_box(canvas(15, 17, [(0, 0), (27, 5)]), 8, 0.5)
    assert np.allclose(a, b)
    assert not np.allclose(a[:64], 0.0)
    assert np.allclose(stroke_box(np.zeros((28, 28)), 8, 0.5), 0.0)


def test_long_form_frames_match_direct_features(spark):
    tone = _wav(pure_tone(16000, 0.1, 500.0) * 0.4, 16000)
    other = _wav(pure_tone(22050, 0.05, 900.0) * 0.2, 22050)
    df = spark.createDataFrame([("a", tone), ("skip", None), ("b", other)], "k string, content binary")
    rows = audio_features(df, "k", "mel", long_form=True).collect()
    for name, content in (("a", tone), ("b", other)):
        rate, samples = read_wav(content)
        direct = frame_features(samples, rate, "mel")
        mine = sorted((r["frame"], r["values"]) for r in rows if r["k"] == name)
        assert [f for f, _ in mine] == list(range(len(direct)))
        assert np.allclose(np.array([v for _, v in mine]), direct)


@pytest.mark.parametrize("kind", ["spectrogram", "mel", "mfcc", "chroma"])
@pytest.mark.parametrize("size", [0, 1, 2, 700, 2048, 20_001])
def test_blocks_give_the_frames_of_the_whole_clip(monkeypatch, kind, size):
    samples = np.random.default_rng(size).normal(size=size) * np.linspace(0, 1, size)
    whole = frame_features(samples, 16000, kind)
    assert len(whole) == 1 + size // 512
    monkeypatch.setattr(media, "BLOCK_FRAMES", 7)
    blocks = list(media.feature_blocks(samples, 16000, kind))
    assert max(map(len, blocks)) <= 7 and np.allclose(np.concatenate(blocks), whole)
    assert np.allclose(np.concatenate(list(media.feature_blocks(samples, 16000, kind, frames=9))), whole[:9])
    if size > 1:
        padded = np.pad(samples, 1024, mode="reflect")
        window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(2048) / 2048)
        plain = [np.abs(np.fft.rfft(padded[at : at + 2048] * window)) for at in range(0, size + 1, 512)]
        assert np.allclose(magnitude_frames(samples), plain)


def test_long_clip_in_bounded_memory():
    """Ten minutes of two channels: the frames alone would take 460 MB at once."""
    values = np.random.default_rng(0).integers(-9000, 9000, (600 * 48_000, 2)).astype(np.int16)
    tracemalloc.start()
    frames = sum(map(len, media.feature_blocks(values, 48_000, "mel")))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert frames == 1 + len(values) // 512 and peak < 100e6
