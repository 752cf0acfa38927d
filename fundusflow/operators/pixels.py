"""Per-image numpy kernels used inside Arrow tasks by the image operators.

Images are (height, width, channels) uint8 arrays, row-major, channels interleaved. Each kernel
states its rule exactly because results are compared pixel for pixel.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Per-channel normalising constants (R, G, B) of the grading images: mean and deviation of v/255.
NORM_MEAN = (0.460, 0.247, 0.080)
NORM_STD = (0.249, 0.138, 0.081)

# Integer weights of the grey conversion (per mille of R, G, B).
GRAY_WEIGHTS = (299, 587, 114)

# Rows or columns that a resize makes in one matrix product.
BAND = 32


def as_array(height: int, width: int, channels: int, data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)


def to_rgb(img: np.ndarray) -> np.ndarray:
    """Three channels in R, G, B order: grey repeated, alpha dropped (never blended)."""
    c = img.shape[2]
    if c == 3:
        return img
    if c in (1, 2):
        return np.repeat(img[:, :, :1], 3, axis=2)
    return img[:, :, :3]


def to_gray(rgb: np.ndarray) -> np.ndarray:
    """(299 R + 587 G + 114 B + 500) div 1000, in integers."""
    x = rgb.astype(np.int32)
    g = (GRAY_WEIGHTS[0] * x[:, :, 0] + GRAY_WEIGHTS[1] * x[:, :, 1]
         + GRAY_WEIGHTS[2] * x[:, :, 2] + 500) // 1000
    return g.astype(np.uint8)[:, :, None]


def crop_dark(img: np.ndarray, tol: int = 7) -> np.ndarray:
    """Keep every row and column that holds a pixel brighter than ``tol`` (not a bounding box).

    Grey input stays grey and may become 0 x 0; colour input with no bright pixel is returned
    unchanged.
    """
    if img.shape[2] == 1:
        mask = img[:, :, 0] > tol
        return img[np.ix_(mask.any(axis=1), mask.any(axis=0))]
    mask = to_gray(img)[:, :, 0] > tol
    rows, cols = mask.any(axis=1), mask.any(axis=0)
    if not rows.any():
        return img
    return img[np.ix_(rows, cols)]


@lru_cache(maxsize=256)
def resize_bands(n_in: int, n_out: int, antialias: bool) -> tuple[tuple[slice, slice, np.ndarray], ...]:
    """Triangle-filter weights at half-pixel centres as (outputs, inputs, weights) blocks.

    s = n_in / n_out; the filter half-width is max(s, 1) when antialiased (widened when
    shrinking) and 1 for plain bilinear interpolation. The weights of an output sum to 1. A block
    covers ``BAND`` outputs and only the inputs near them, so large photos need no full matrix.
    """
    s = n_in / n_out
    f = max(s, 1.0) if antialias else 1.0
    bands = []
    for start in range(0, n_out, BAND):
        centres = (np.arange(start, min(start + BAND, n_out)) + 0.5) * s
        low, high = max(0, int(centres[0] - f)), min(n_in, int(centres[-1] + f) + 1)
        j = np.arange(low, high) + 0.5
        w = np.maximum(0.0, 1.0 - np.abs(j[None, :] - centres[:, None]) / f)
        bands.append((slice(start, start + len(centres)), slice(low, high), w / w.sum(axis=1, keepdims=True)))
    return tuple(bands)


def resize(img: np.ndarray, out_h: int, out_w: int, antialias: bool = True) -> np.ndarray:
    """Separable resize: rows then columns, no rounding between, round half up once, clip."""
    h, w, c = img.shape
    rows = np.empty((out_h, w * c))
    for made, used, weights in resize_bands(h, out_h, antialias):
        rows[made] = weights @ img[used].reshape(-1, w * c).astype(np.float64)
    across = np.ascontiguousarray(rows.reshape(out_h, w, c).transpose(0, 2, 1)).reshape(out_h * c, w)
    cols = np.empty((out_h * c, out_w))
    for made, used, weights in resize_bands(w, out_w, antialias):
        cols[:, made] = across[:, used] @ weights.T
    out = cols.reshape(out_h, c, out_w).transpose(0, 2, 1)
    # Sums of fractions may end just below an exact half.
    return np.clip(np.floor(out + 0.5 + 1e-9), 0, 255).astype(np.uint8)


def affine_matrix(angle_deg: float, shear_deg: float) -> np.ndarray:
    """Rotation by ``angle`` times an x-shear by ``shear`` (x right, y down)."""
    a, s = np.deg2rad(angle_deg), np.deg2rad(shear_deg)
    rot = np.array([[np.cos(a), -np.sin(a)], [np.sin(a), np.cos(a)]])
    shear = np.array([[1.0, -np.tan(s)], [0.0, 1.0]])
    return rot @ shear


def affine(img: np.ndarray, angle_deg: float, shear_deg: float) -> np.ndarray:
    """Inverse-warp about the centre: nearest input pixel, black outside, same size."""
    h, w = img.shape[:2]
    inv = np.linalg.inv(affine_matrix(angle_deg, shear_deg))
    cx, cy = w / 2.0, h / 2.0
    ys, xs = np.mgrid[0:h, 0:w]
    qx, qy = xs + 0.5 - cx, ys + 0.5 - cy
    sx = np.floor(inv[0, 0] * qx + inv[0, 1] * qy + cx).astype(np.int64)
    sy = np.floor(inv[1, 0] * qx + inv[1, 1] * qy + cy).astype(np.int64)
    inside = (sx >= 0) & (sx < w) & (sy >= 0) & (sy < h)
    out = np.zeros_like(img)
    out[inside] = img[sy[inside], sx[inside]]
    return out


def to_tensor(rgb: np.ndarray, mean=NORM_MEAN, std=NORM_STD) -> np.ndarray:
    """Channel-first float32: (v / 255 - mean[c]) / std[c]."""
    if rgb.dtype == np.uint8 and len(rgb) and rgb.shape[2] == len(mean):  # look up each of the 256 values
        table = ((np.arange(256) / 255.0 - np.asarray(mean)[:, None]) / np.asarray(std)[:, None]).astype(np.float32)
        return np.stack([values[rgb[:, :, channel]] for channel, values in enumerate(table)])
    x = rgb.astype(np.float64) / 255.0
    x = (x - np.asarray(mean)) / np.asarray(std)
    return np.ascontiguousarray(x.transpose(2, 0, 1)).astype(np.float32)


def denormalize(tensor: np.ndarray, mean=NORM_MEAN, std=NORM_STD) -> np.ndarray:
    """Channel-first tensor back to height-width-channel values clipped to [0, 1]."""
    x = tensor.astype(np.float64).transpose(1, 2, 0)
    return np.clip(x * np.asarray(std) + np.asarray(mean), 0.0, 1.0).astype(np.float32)


def contact_sheet(images: list[np.ndarray], per_row: int = 8, pad: int = 2) -> np.ndarray:
    """Tile equally sized images left to right, top to bottom, with zero padding."""
    n = len(images)
    h, w, c = images[0].shape
    cols = min(per_row, n)
    rows = -(-n // cols)
    sheet = np.zeros((rows * (h + pad) + pad, cols * (w + pad) + pad, c), dtype=np.uint8)
    for i, img in enumerate(images):
        top = pad + (i // cols) * (h + pad)
        left = pad + (i % cols) * (w + pad)
        sheet[top:top + h, left:left + w] = img
    return sheet


def channel_moments(rgb: np.ndarray):
    """Per channel: (count, sum, sum of squares) as exact Python integers."""
    x = rgb.reshape(-1, rgb.shape[2]).astype(np.int64)
    n = x.shape[0]
    return [(n, int(x[:, c].sum()), int((x[:, c] * x[:, c]).sum())) for c in range(rgb.shape[2])]
