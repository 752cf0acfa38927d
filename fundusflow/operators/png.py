"""Minimal PNG codec for 8-bit grey, grey+alpha, RGB and RGBA images (zlib + numpy).

Runs inside Arrow tasks; it is the per-image helper behind ``decode_image_files``. A file is
decoded only when it is complete: signature, chunk CRCs, IHDR, IDAT, IEND, a finished zlib
stream and exactly the expected number of bytes. Palette and 16-bit images are reported as not
decodable.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# PNG colour type -> samples per pixel, for the 8-bit types we read.
CHANNELS_OF_COLOUR_TYPE = {0: 1, 4: 2, 2: 3, 6: 4}
COLOUR_TYPE_OF_CHANNELS = {v: k for k, v in CHANNELS_OF_COLOUR_TYPE.items()}


# Interlaced files hold seven smaller images: first column, first row, column step, row step.
PASSES = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]
ROWS_AT_ONCE = 512


def _undo_by_diagonals(raw: np.ndarray, kinds: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Undo any mix of filters in some rows, one anti-diagonal of pixels at a time.

    A pixel depends on its left, upper and upper-left neighbours, which all lie on the two diagonals
    before its own. So each diagonal is one array operation, over all rows.
    """
    raw = np.concatenate([above[None], raw])
    kinds = np.concatenate([[0], kinds]).astype(np.intp)[:, None]
    height, width, channels = raw.shape
    steps = height + width - 1
    # Cutting one pixel less per row than was laid out shifts each row by one against the row above.
    skewed = np.zeros((height, steps + 1, channels), dtype=np.uint8)
    skewed[:, :width] = raw
    skewed = skewed.reshape(-1, channels)[:height * steps].reshape(height, steps, channels)
    # Two empty diagonals and an empty row in front stand for the pixels outside the image.
    done = np.zeros((steps + 2, height + 1, channels), dtype=np.int16)
    done[2:, 1:] = skewed.transpose(1, 0, 2)
    for step in range(steps):
        first, last = max(0, step - width + 1), min(height, step + 1)
        left, up = done[step + 1, first + 1:last + 1], done[step + 1, first:last]
        corner = done[step, first:last]
        off_left, off_up = np.abs(up - corner), np.abs(left - corner)
        off_corner = np.abs(left + up - 2 * corner)
        nearest = np.where((off_left <= off_up) & (off_left <= off_corner), left,
                           np.where(off_up <= off_corner, up, corner))
        guess = np.choose(kinds[first:last], [np.zeros_like(left), left, up, (left + up) >> 1, nearest])
        here = done[step + 2, first + 1:last + 1]
        here[:] = (here + guess) & 0xFF
    flat = np.zeros((height * (steps + 1), channels), dtype=np.uint8)
    flat[:height * steps] = done[2:, 1:].transpose(1, 0, 2).reshape(-1, channels)
    return flat.reshape(height, steps + 1, channels)[1:, :width]


def _unfilter(rows: np.ndarray, channels: int) -> np.ndarray:
    """Pixels (height, width, channels) of filtered rows, each led by its filter type."""
    kinds, raw = rows[:, 0], rows[:, 1:].reshape(len(rows), -1, channels)
    out = np.empty_like(raw)
    above = np.zeros_like(raw[0])
    for top in range(0, len(rows), ROWS_AT_ONCE):
        end = min(top + ROWS_AT_ONCE, len(rows))
        if kinds[top:end].max() > 2:
            out[top:end] = _undo_by_diagonals(raw[top:end], kinds[top:end], above)
        else:
            for y in range(top, end):
                if kinds[y] == 1:
                    out[y] = np.cumsum(raw[y], axis=0, dtype=np.uint8)
                else:
                    out[y] = raw[y] + out[y - 1] if kinds[y] == 2 and y else raw[y]
        above = out[end - 1]
    return out


def _scanlines(buf: bytes | None):
    """(height, width, channels, parts) of a complete file, else None; a part is a pass and its filtered rows."""
    if buf is None or bytes(buf[:8]) != SIGNATURE:
        return None
    buf = bytes(buf)
    pos, header, idat, ended = 8, None, [], False
    while pos + 12 <= len(buf) and not ended:
        length, kind = struct.unpack(">I4s", buf[pos:pos + 8])
        end = pos + 12 + length
        if end > len(buf):
            return None
        body = buf[pos + 8:end - 4]
        if zlib.crc32(kind + body) != struct.unpack(">I", buf[end - 4:end])[0]:
            return None
        if kind == b"IHDR":
            if length != 13:
                return None
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            idat.append(body)
        ended = kind == b"IEND"
        pos = end
    if not ended or header is None or not idat:
        return None
    width, height, depth, colour, compression, filter_method, interlace = header
    if depth != 8 or colour not in CHANNELS_OF_COLOUR_TYPE or compression or filter_method or interlace > 1:
        return None
    if width == 0 or height == 0:
        return None
    channels = CHANNELS_OF_COLOUR_TYPE[colour]
    passes = PASSES if interlace else [(0, 0, 1, 1)]
    shapes = [(-(-(height - y) // dy), -(-(width - x) // dx) * channels + 1) for x, y, dx, dy in passes]
    shapes = [(rows, stride) if rows > 0 and stride > 1 else (0, 0) for rows, stride in shapes]
    expected = sum(rows * stride for rows, stride in shapes)
    inflater = zlib.decompressobj()
    try:
        scan = inflater.decompress(b"".join(idat), expected + 1)
    except zlib.error:
        return None
    if not inflater.eof or len(scan) != expected:
        return None
    parts, at = [], 0
    for where, (rows, stride) in zip(passes, shapes):
        if rows:
            lines = np.frombuffer(scan, np.uint8, rows * stride, at).reshape(rows, stride)
            if lines[:, 0].max() > 4:
                return None
            parts.append((where, lines))
            at += rows * stride
    return height, width, channels, parts


def png_shape(buf: bytes | None):
    """(height, width, channels) of a file that decodes, else None; checks the file without building pixels."""
    found = _scanlines(buf)
    return found and found[:3]


def decode_png(buf: bytes | None):
    """Return (height, width, channels, pixel bytes row-major) or None when not decodable."""
    found = _scanlines(buf)
    if found is None:
        return None
    height, width, channels, parts = found
    pixels = np.empty((height, width, channels), dtype=np.uint8)
    for (x, y, dx, dy), lines in parts:
        pixels[y::dy, x::dx] = _unfilter(lines, channels)
    return height, width, channels, pixels.tobytes()


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def encode_png(height: int, width: int, channels: int, data: bytes) -> bytes:
    """Lossless PNG of 8-bit pixels in row-major, interleaved order.

    Every row holds its difference from the row above (filter 2). Photos take about half the space that way.
    """
    rows = np.frombuffer(data, dtype=np.uint8).reshape(height, width * channels)
    scan = np.full((height, 1 + width * channels), 2, dtype=np.uint8)
    scan[:1, 1:] = rows[:1]
    np.subtract(rows[1:], rows[:-1], out=scan[1:, 1:])
    ihdr = struct.pack(">IIBBBBB", width, height, 8, COLOUR_TYPE_OF_CHANNELS[channels], 0, 0, 0)
    return SIGNATURE + _chunk(b"IHDR", ihdr) + _chunk(b"IDAT", zlib.compress(scan, 4)) + _chunk(b"IEND", b"")
