from fractions import Fraction

import numpy as np
import pytest

from fundusflow.operators import images as im
from fundusflow.operators import pixels as px
from fundusflow.operators.png import decode_png, encode_png
from fundusflow.plans import images as jobs


def test_resize_laws():
    row = np.array([[[0], [100]]], dtype=np.uint8)
    for aa in (True, False):
        assert px.resize(np.repeat(row, 3, 2), 1, 4, aa)[0, :, 0].tolist() == [0, 25, 75, 100]
    row = np.array([[[0], [0], [100], [100]]], dtype=np.uint8)
    assert px.resize(np.repeat(row, 3, 2), 1, 2, True)[0, :, 0].tolist() == [14, 86]
    assert px.resize(np.repeat(row, 3, 2), 1, 2, False)[0, :, 0].tolist() == [0, 100]


def exact_weights(n_in, n_out, i, antialias):
    scale = Fraction(n_in, n_out)
    reach = max(scale, Fraction(1)) if antialias else Fraction(1)
    found = {j: 1 - abs(j + Fraction(1, 2) - (i + Fraction(1, 2)) * scale) / reach for j in range(n_in)}
    total = sum(v for v in found.values() if v > 0)
    return {j: v / total for j, v in found.items() if v > 0}


@pytest.mark.parametrize("antialias", [True, False])
@pytest.mark.parametrize("size", [(1, 1, 3, 5), (90, 7, 40, 9), (12, 80, 6, 70), (8, 8, 4, 4), (5, 200, 2, 3)])
def test_resize_equals_exact_fractions(size, antialias):
    h, w, out_h, out_w = size
    img = np.random.default_rng(h).integers(0, 256, (h, w, 1), dtype=np.uint8)
    down = [exact_weights(h, out_h, i, antialias) for i in range(out_h)]
    across = [exact_weights(w, out_w, i, antialias) for i in range(out_w)]
    want = [[int(sum(a * b * int(img[y, x, 0]) for y, a in wy.items() for x, b in wx.items()) + Fraction(1, 2))
             for wx in across] for wy in down]
    assert px.resize(img, out_h, out_w, antialias)[:, :, 0].tolist() == want


def test_affine_turns_clockwise_and_shears_rows():
    img = np.random.default_rng(1).integers(1, 256, (5, 5, 3), dtype=np.uint8)
    assert (px.affine(img, 90.0, 0.0) == np.rot90(img, -1)).all()
    assert (px.affine(img, 180.0, 0.0) == img[::-1, ::-1]).all()
    sheared = np.zeros_like(img)
    for y in range(5):
        for x in range(5):
            if 0 <= x + y - 2 < 5:
                sheared[y, x] = img[y, x + y - 2]
    assert (px.affine(img, 0.0, 45.0) == sheared).all()


def test_augmentation_flips_crops_brightens_and_shifts(spark, sf001):
    same = dict(crop_fraction=1.0, brightness=(1.0, 1.0), contrast=(1.0, 1.0), saturation=(1.0, 1.0), translate=(0.0, 0.0))
    plain = {r.path: px.as_array(r.height, r.width, 3, r.data) for r in jobs.to_rgb(spark, sf001).limit(400).collect()}

    def made(**changed):
        rows = jobs.flip_crop_jitter_augment(spark, sf001, **{"p_flip": 0.0, **same, **changed}).collect()
        return [(plain[r.path], px.as_array(r.height, r.width, 3, r.data)) for r in rows if r.path in plain]

    turned = made(p_flip=1.0)
    assert turned and all((new == old[::-1, ::-1]).all() for old, new in turned)
    assert all((new == np.minimum(2 * old.astype(int), 255)).all() for old, new in made(brightness=(2.0, 2.0)) if old.max() < 128)
    for old, new in made(crop_fraction=0.5):
        h, w = new.shape[:2]
        assert (h, w) == (max(1, round(old.shape[0] / 2)), max(1, round(old.shape[1] / 2)))
        windows = np.lib.stride_tricks.sliding_window_view(old[:, :, 0], (h, w))[:, :, 0, 0]
        starts = np.argwhere(windows == new[0, 0, 0])
        assert any((old[y:y + h, x:x + w] == new).all() for y, x in starts)


def test_gray_crop_and_tensor_laws():
    assert px.to_gray(np.array([[[255, 0, 0]]], dtype=np.uint8))[0, 0, 0] == 76
    grey = np.array([[0, 0, 0, 0], [0, 9, 0, 8], [0, 7, 0, 0], [0, 20, 0, 0]], dtype=np.uint8)[:, :, None]
    assert px.crop_dark(grey)[:, :, 0].tolist() == [[9, 8], [20, 0]]
    dark_grey = np.full((3, 3, 1), 7, dtype=np.uint8)
    assert px.crop_dark(dark_grey).shape == (0, 0, 1)
    dark_rgb = np.full((3, 3, 3), 7, dtype=np.uint8)
    assert px.crop_dark(dark_rgb).shape == (3, 3, 3)
    t = px.to_tensor(np.array([[[255, 0, 0]]], dtype=np.uint8))
    assert t[:, 0, 0] == pytest.approx([2.168675, -1.789855, -0.987654], abs=1e-5)
    back = px.denormalize(px.to_tensor(np.array([[[10, 200, 30]]], dtype=np.uint8)))
    assert back[0, 0] == pytest.approx(np.array([10, 200, 30]) / 255.0, abs=1e-6)


def test_affine_identity_and_sheet_size():
    img = np.arange(5 * 7 * 3, dtype=np.uint8).reshape(5, 7, 3)
    assert (px.affine(img, 0.0, 0.0) == img).all()
    sheet = px.contact_sheet([np.zeros((320, 320, 3), dtype=np.uint8)] * 16)
    assert sheet.shape[:2] == (646, 2578)


@pytest.mark.parametrize("channels", [1, 2, 3, 4])
def test_png_round_trip_and_truncation(channels):
    rng = np.random.default_rng(channels)
    data = rng.integers(0, 256, size=(9, 11, channels), dtype=np.uint8).tobytes()
    blob = encode_png(9, 11, channels, data)
    assert decode_png(blob) == (9, 11, channels, data)
    assert decode_png(blob[:-20]) is None
    assert decode_png(b"not a png") is None


def test_png_filters_are_undone():
    import struct
    import zlib
    # A 2 x 3 RGB image whose rows use the Sub and Paeth filters (made up for the test).
    pixels = np.array([[[10, 20, 30], [40, 50, 60], [70, 80, 90]],
                       [[15, 25, 35], [45, 55, 65], [75, 85, 95]]], dtype=np.int32)
    sub = pixels[0].copy()
    sub[1:] = (pixels[0][1:] - pixels[0][:-1]) % 256

    def paeth(a, b, c):
        p = a + b - c
        pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
        return a if pa <= pb and pa <= pc else (b if pb <= pc else c)

    row1 = []
    for x in range(3):
        for c in range(3):
            a = pixels[1][x - 1][c] if x else 0
            b = pixels[0][x][c]
            cc = pixels[0][x - 1][c] if x else 0
            row1.append((pixels[1][x][c] - paeth(a, b, cc)) % 256)
    scan = bytes([1] + sub.reshape(-1).tolist() + [4] + row1)

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    blob = (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", 3, 2, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(scan)) + chunk(b"IEND", b""))
    h, w, c, data = decode_png(blob)
    assert np.frombuffer(data, dtype=np.uint8).reshape(2, 3, 3).tolist() == pixels.tolist()


def _images(spark, arrays):
    rows = [(f"p{i}", a.shape[0], a.shape[1], a.shape[2], a.tobytes()) for i, a in enumerate(arrays)]
    return spark.createDataFrame(rows, "path string, height int, width int, channels int, data binary")


def test_image_jobs_on_odd_images(spark):
    grey = np.array([[0, 0, 0, 0], [0, 9, 0, 8], [0, 7, 0, 0], [0, 20, 0, 0]], dtype=np.uint8)[:, :, None]
    rgba = np.dstack([np.full((2, 2, 3), 200, dtype=np.uint8), np.zeros((2, 2, 1), dtype=np.uint8)])
    grey_alpha = np.dstack([np.full((2, 3, 1), 50, dtype=np.uint8), np.full((2, 3, 1), 9, dtype=np.uint8)])
    dark = np.full((2, 2, 1), 3, dtype=np.uint8)
    df = _images(spark, [grey, rgba, grey_alpha, dark])
    rgb = {r.path: r for r in im.to_rgb(df).collect()}
    assert rgb["p1"].data == np.full((2, 2, 3), 200, dtype=np.uint8).tobytes()
    assert rgb["p2"].data == np.full((2, 3, 3), 50, dtype=np.uint8).tobytes()
    twice = {r.path: r.data for r in im.to_rgb(im.to_rgb(df)).collect()}
    assert twice == {p: r.data for p, r in rgb.items()}
    crops = {r.path: r for r in im.crop_dark_margin(df).collect()}
    assert (crops["p0"].height, crops["p0"].width, crops["p0"].channels) == (2, 2, 1)
    assert (crops["p3"].height, crops["p3"].width, crops["p3"].data) == (0, 0, b"")
    resized = im.crop_then_resize(df, size=8).collect()
    assert {r.path for r in resized} == {"p0", "p1", "p2"}
    aug = im.random_affine(im.to_rgb(df), seed=1, p=0.0).collect()
    assert all(not r.applied and r.angle is None for r in aug)


def test_channel_moments_are_exact(spark):
    from pyspark.sql import functions as F
    a = np.arange(2 * 3 * 3, dtype=np.uint8).reshape(2, 3, 3)
    df = _images(spark, [a, a]).withColumn("g", F.lit(1))
    sums = im.channel_moments(df, ["g"]).groupBy("g", "channel").agg(
        F.sum("n").alias("n_values"), F.sum("s").alias("s"), F.sum("ss").alias("ss"))
    stats = {r.channel: r for r in im.moments_to_stats(sums, ["g", "channel"]).collect()}
    for c in range(3):
        v = a[:, :, c].astype(float).ravel()
        assert stats[c].mean == pytest.approx(v.mean())
        assert stats[c].std == pytest.approx(v.std())
