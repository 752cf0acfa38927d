"""PNG decoding against a plain, pixel-by-pixel filter written here, on made-up noise images."""

import struct
import time
import zlib

import numpy as np
import pytest

from fundusflow.operators import pixels as px
from fundusflow.operators.png import PASSES, decode_png, encode_png, png_shape


def chunk(kind, body):
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def predicted(kind, left, up, corner):
    if kind == 4:
        guess = left + up - corner
        return min((left, up, corner), key=lambda v: abs(guess - v))
    return (0, left, up, (left + up) // 2)[kind]


def filtered(pixels, kinds):
    """Scan lines of an image (height, width, channels), row y filtered by kinds[y % len(kinds)]."""
    height, width, channels = pixels.shape
    p = np.zeros((height + 1, width + 1, channels), dtype=int)
    p[1:, 1:] = pixels
    lines = b""
    for y in range(height):
        kind = kinds[y % len(kinds)]
        row = [(p[y + 1, x + 1, c] - predicted(kind, p[y + 1, x, c], p[y, x + 1, c], p[y, x, c])) % 256
               for x in range(width) for c in range(channels)]
        lines += bytes([kind, *row])
    return lines


def png(pixels, lines, interlace=0):
    height, width, channels = pixels.shape
    colour = {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    header = struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, interlace)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(lines)) + chunk(b"IEND", b""))


@pytest.mark.parametrize("kinds", [[0], [1], [2], [3], [4], [4, 1, 3, 0, 2]])
@pytest.mark.parametrize("shape", [(1, 1, 1), (7, 5, 3), (3, 11, 4), (600, 2, 2)])
def test_every_filter_is_undone(kinds, shape):
    pixels = np.random.default_rng(1).integers(0, 256, shape, dtype=np.uint8)
    blob = png(pixels, filtered(pixels, kinds))
    assert decode_png(blob) == (*shape, pixels.tobytes())
    assert png_shape(blob) == shape


@pytest.mark.parametrize("shape", [(1, 1, 3), (2, 3, 1), (9, 13, 3)])
def test_interlaced_images(shape):
    pixels = np.random.default_rng(2).integers(0, 256, shape, dtype=np.uint8)
    parts = [pixels[y::dy, x::dx] for x, y, dx, dy in PASSES]
    lines = b"".join(filtered(part, [4, 3]) for part in parts if part.size)
    assert decode_png(png(pixels, lines, interlace=1)) == (*shape, pixels.tobytes())


def test_damaged_files_are_refused():
    pixels = np.zeros((2, 2, 1), dtype=np.uint8)
    lines = filtered(pixels, [0])
    for bad in (png(pixels, lines[:-1]), png(pixels, lines + b"\0"), png(pixels, b"\x05" + lines[1:]), png(pixels, lines)[:-1], b"", None):
        assert decode_png(bad) is None and png_shape(bad) is None


def test_a_full_size_photo_decodes_in_seconds():
    lines = np.random.default_rng(3).integers(0, 256, (2000, 9001), dtype=np.uint8)
    lines[:, 0] = 4
    blob = png(np.empty((2000, 3000, 3), dtype=np.uint8), lines.tobytes())
    start = time.perf_counter()
    assert decode_png(blob)[:3] == (2000, 3000, 3)
    assert time.perf_counter() - start < 10


def test_resized_photos_are_stored_without_repeating_rows():
    rng = np.random.default_rng(4)
    image = px.resize(rng.integers(0, 256, (50, 60, 3), dtype=np.uint8), 320, 320, antialias=False)
    stored = encode_png(*image.shape, image.tobytes())
    assert decode_png(stored) == (*image.shape, image.tobytes())
    assert len(stored) < 0.65 * image.size
