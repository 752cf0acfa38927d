"""Image-table jobs: each maps a table of pixel rows to another, distributed by row.

A pixel row is ``height int, width int, channels int, data binary`` (uint8, row-major, channels
interleaved) plus whatever key columns the caller keeps. These jobs keep the partitioning of
their input (the decode job spreads a scan over the cluster once). The work per image is a numpy kernel
from ``pixels``; Spark spreads the rows over tasks through Arrow batches. Keys and random
parameters (seeded hashes) are computed as Spark columns before the Python stage, so the Python
side only does pixel arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundusflow.functions.keys import seeded_uniform
from fundusflow.operators import image_pass
from fundusflow.operators import pixels as px
from fundusflow.operators.arrow_rows import list_column, map_rows

PIXEL_FIELDS = list(image_pass.PIXELS)
# Tensors turned back at a time; one of 3 x 320 x 320 values has 1.2 MB.
TENSORS_AT_ONCE = 16


def _schema_with(df: DataFrame, keep: list[str], extra: str) -> str:
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if f.name in keep]
    return ", ".join(fields + [extra])


def _img(row: dict):
    return px.as_array(row["height"], row["width"], row["channels"], row["data"])


def _pixel_row(keep: list[str], row: dict, img, **extra) -> dict:
    out = {k: row[k] for k in keep}
    out.update(height=int(img.shape[0]), width=int(img.shape[1]), channels=int(img.shape[2]),
               data=img.tobytes())
    out.update(extra)
    return out


def _map_images(images: DataFrame, keep: list[str], kernel, extra_in: list[str] = (),
                extra_out: str = "") -> DataFrame:
    """Apply ``kernel(img, row) -> img | (img, extras dict)`` to each pixel row."""
    cols = list(dict.fromkeys(list(keep) + PIXEL_FIELDS + list(extra_in)))
    schema = _schema_with(images, keep, "height int, width int, channels int, data binary"
                          + (", " + extra_out if extra_out else ""))

    def fn(row):
        res = kernel(_img(row), row)
        if isinstance(res, tuple):
            img, extras = res
        else:
            img, extras = res, {}
        return [_pixel_row(keep, row, img, **extras)]

    return map_rows(images.select(*cols), fn, schema)


def _keys(images: DataFrame, keep) -> list[str]:
    if keep is not None:
        return list(keep)
    return [c for c in images.columns if c not in PIXEL_FIELDS]


def to_rgb(images: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Three channels, R, G, B: grey repeated, alpha dropped."""
    keep = _keys(images, keep)
    return _map_images(images, keep, lambda img, row: px.to_rgb(img))


def to_gray(rgb: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One grey channel: (299 R + 587 G + 114 B + 500) div 1000."""
    keep = _keys(rgb, keep)
    return _map_images(rgb, keep, lambda img, row: px.to_gray(px.to_rgb(img)))


def crop_dark_margin(images: DataFrame, tol: int = 7, keep: list[str] | None = None) -> DataFrame:
    """Drop every dark row and column; grey stays grey, other images are made RGB first."""
    keep = _keys(images, keep)

    def kernel(img, row):
        if img.shape[2] != 1:
            img = px.to_rgb(img)
        return px.crop_dark(img, tol)

    return _map_images(images, keep, kernel)


def resize(images: DataFrame, height: int = 320, width: int = 320, antialias: bool = True,
           keep: list[str] | None = None) -> DataFrame:
    """Resize to a fixed size, aspect ratio not kept (triangle filter; widened when antialiased)."""
    keep = _keys(images, keep)
    return _map_images(images, keep, lambda img, row: px.resize(px.to_rgb(img), height, width, antialias))


def crop_then_resize(images: DataFrame, tol: int = 7, size: int = 320, keep: list[str] | None = None) -> DataFrame:
    """Dark-margin crop, then plain bilinear resize of the non-empty results to RGB size x size."""
    keep = _keys(images, keep)

    def fn(row):
        img = _img(row)
        if img.shape[2] != 1:
            img = px.to_rgb(img)
        img = px.crop_dark(img, tol)
        if img.shape[0] == 0 or img.shape[1] == 0:
            return []
        return [_pixel_row(keep, row, px.resize(px.to_rgb(img), size, size, antialias=False))]

    cols = list(dict.fromkeys(keep + PIXEL_FIELDS))
    schema = _schema_with(images, keep, "height int, width int, channels int, data binary")
    return map_rows(images.select(*cols), fn, schema)


def affine_parameters(key: Column, seed: int, epoch: int = 0, p: float = 0.5,
                      degrees: tuple[float, float] = (-360.0, 360.0),
                      shear: tuple[float, float] = (-45.0, 45.0)) -> list[Column]:
    """Seeded per-image gate, angle and shear (degrees) as Spark columns."""
    tag_key = F.concat_ws(":", F.lit(str(epoch)), key.cast("string"))
    applied = seeded_uniform(seed, "affine-apply", tag_key) < F.lit(p)
    angle = F.lit(degrees[0]) + F.lit(degrees[1] - degrees[0]) * seeded_uniform(seed, "affine-angle", tag_key)
    sh = F.lit(shear[0]) + F.lit(shear[1] - shear[0]) * seeded_uniform(seed, "affine-shear", tag_key)
    return [applied.alias("applied"), F.when(applied, angle).alias("angle"), F.when(applied, sh).alias("shear")]


def random_affine(images: DataFrame, key: str = "path", seed: int = 42, epoch: int = 0, p: float = 0.5,
                  degrees=(-360.0, 360.0), shear=(-45.0, 45.0), keep: list[str] | None = None) -> DataFrame:
    """Rotate and shear each image with probability p (nearest pixel, black fill, same size)."""
    keep = _keys(images, keep)
    params = images.select("*", *affine_parameters(F.col(key), seed, epoch, p, degrees, shear))

    def kernel(img, row):
        img = px.to_rgb(img)
        if row["applied"]:
            img = px.affine(img, row["angle"], row["shear"])
        return img, {"applied": row["applied"], "angle": row["angle"], "shear": row["shear"]}

    return _map_images(params, keep, kernel, extra_in=["applied", "angle", "shear"],
                       extra_out="applied boolean, angle double, shear double")


def image_tensors(images: DataFrame, keep: list[str] | None = None, mean=px.NORM_MEAN,
                  std=px.NORM_STD) -> DataFrame:
    """Channel-first normalised float tensor: shape [3, h, w], (v/255 - mean[c]) / std[c]."""
    return apply_steps(images, [px.to_rgb, lambda img: px.to_tensor(img, mean, std)], keep)


def resize_to(height: int, width: int, antialias: bool = True) -> Callable:
    """A step for ``apply_steps`` that resizes an RGB image."""
    return lambda img: px.resize(img, height, width, antialias)


MODEL_INPUT_STEPS = (px.to_rgb, resize_to(320, 320), px.to_tensor)


def apply_steps(images: DataFrame, steps: Sequence[Callable], keep: list[str] | None = None) -> DataFrame:
    """Run any image steps in order, in one pass, and return ``shape`` and ``tensor`` (see ``image_pass.tensors``)."""
    return image_pass.tensors(images, steps, _keys(images, keep))


def denormalize_tensors(tensors: DataFrame, mean=px.NORM_MEAN, std=px.NORM_STD,
                        keep: list[str] | None = None) -> DataFrame:
    """Back to height-width-channel values in [0, 1]: min(1, max(0, std[c] t + mean[c]))."""
    keep = [c for c in tensors.columns if c not in ("shape", "tensor")] if keep is None else list(keep)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, TENSORS_AT_ONCE):
                part = batch.slice(start, TENSORS_AT_ONCE)
                shapes = part.column("shape").to_pylist()
                values = [t.values.to_numpy(zero_copy_only=False) for t in part.column("tensor")]
                pixels = [px.denormalize(v.reshape(shape), mean, std) for v, shape in zip(values, shapes)]
                turned = pa.array([[*shape[1:], shape[0]] for shape in shapes], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.select(keep).columns, turned, list_column(pixels, np.float32)],
                                                 [*keep, "shape", "pixels"])

    schema = _schema_with(tensors, keep, "shape array<int>, pixels array<float>")
    return tensors.select(*keep, "shape", "tensor").mapInArrow(run, schema)


def channel_moments(images: DataFrame, group_cols: list[str] = (), size: tuple[int, int] | None = None,
                    antialias: bool = True) -> DataFrame:
    """Per image and channel: exact count, sum and sum of squares of the RGB values.

    Optionally after a resize. Emitting integer moments lets Spark add them up with partial
    aggregation; no image or pixel list is ever gathered in one place.
    """
    group_cols = list(group_cols)
    cols = list(dict.fromkeys(group_cols + PIXEL_FIELDS))
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in images.schema.fields if f.name in group_cols]
    schema = ", ".join(fields + ["channel int", "n bigint", "s bigint", "ss bigint"])

    def fn(row):
        img = px.to_rgb(_img(row))
        if size is not None:
            img = px.resize(img, size[0], size[1], antialias)
        base = {k: row[k] for k in group_cols}
        return [dict(base, channel=c, n=n, s=s, ss=ss) for c, (n, s, ss) in enumerate(px.channel_moments(img))]

    return map_rows(images.select(*cols), fn, schema)


def moments_to_stats(moments: DataFrame, group_cols: list[str], scale: float = 1.0) -> DataFrame:
    """Pixel-weighted mean and population deviation from summed integer moments.

    The variance numerator n*ss - s*s is computed in 38-digit decimals, so it stays exact for any
    realistic pixel count before the final division.
    """
    n = F.col("n_values").cast("decimal(38,0)")
    var_num = n * F.col("ss").cast("decimal(38,0)") - F.col("s").cast("decimal(38,0)") * F.col("s").cast("decimal(38,0)")
    var = var_num.cast("double") / (F.col("n_values").cast("double") * F.col("n_values").cast("double"))
    return moments.select(
        *group_cols, "n_values",
        (F.col("s").cast("double") / F.col("n_values") / F.lit(scale)).alias("mean"),
        (F.sqrt(F.greatest(var, F.lit(0.0))) / F.lit(scale)).alias("std"),
        *[c for c in moments.columns if c not in group_cols + ["n_values", "s", "ss"]])
