"""Image preparation jobs: decoding, colour conversion, crop, resizes, augmentation, tensors,
contact sheets and pixel statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundusflow.functions.keys import seeded_uniform
from fundusflow.operators import image_pass
from fundusflow.operators import images as im
from fundusflow.operators import pixels as px
from fundusflow.operators import sampling
from fundusflow.operators.arrow_rows import map_rows
from fundusflow.plans import grading
from fundusflow.session import work_dir
from fundusflow.sources import files as fl
from fundusflow.sources.tables import read_table

SEED = sampling.DEFAULT_SEED


def _files(spark, tables_dir):
    return read_table(spark, tables_dir, "fundus_files")


def _decoded(spark, tables_dir):
    return fl.decode_image_files(_files(spark, tables_dir))


def _rgb(spark, tables_dir):
    return im.to_rgb(_decoded(spark, tables_dir).select("path", *im.PIXEL_FIELDS), keep=["path"])


def list_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.list_image_files(_files(spark, tables_dir))


def decode_image_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode every PNG; the files that do not decode are written to a quarantine table."""
    out = (out_dir or work_dir(spark, "decode")).rstrip("/")
    fl.unreadable_image_files(_files(spark, tables_dir)).write.mode("overwrite").parquet(f"{out}/unreadable")
    return _decoded(spark, tables_dir)


def unreadable_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.unreadable_image_files(_files(spark, tables_dir))


def read_class_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.read_class_folders(_files(spark, tables_dir))


def read_one_grade(spark: SparkSession, tables_dir: str, grade_folder: str = "4") -> DataFrame:
    return fl.read_one_grade(_files(spark, tables_dir), grade_folder)


def to_rgb(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rgb(spark, tables_dir).select("path", "height", "width", "data")


def to_gray(spark: SparkSession, tables_dir: str) -> DataFrame:
    return im.to_gray(_rgb(spark, tables_dir), keep=["path"]).select("path", "height", "width", "data")


def crop_dark_margin(spark: SparkSession, tables_dir: str, tol: int = 7) -> DataFrame:
    images = _decoded(spark, tables_dir).select("path", *im.PIXEL_FIELDS)
    return im.crop_dark_margin(images, tol, keep=["path"]).select("path", "height", "width", "channels", "data")


def crop_then_resize(spark: SparkSession, tables_dir: str, tol: int = 7, size: int = 320) -> DataFrame:
    images = _decoded(spark, tables_dir).select("path", *im.PIXEL_FIELDS)
    return im.crop_then_resize(images, tol, size, keep=["path"]).select("path", "height", "width", "data")


def resize_antialiased(spark: SparkSession, tables_dir: str, height: int = 320, width: int = 320) -> DataFrame:
    return im.resize(_rgb(spark, tables_dir), height, width, True, keep=["path"]).select("path", "height", "width", "data")


def resize_bilinear(spark: SparkSession, tables_dir: str, height: int = 320, width: int = 320) -> DataFrame:
    return im.resize(_rgb(spark, tables_dir), height, width, False, keep=["path"]).select("path", "height", "width", "data")


def random_affine_augment(spark: SparkSession, tables_dir: str, seed: int = SEED, epoch: int = 0,
                          p: float = 0.5) -> DataFrame:
    out = im.random_affine(_rgb(spark, tables_dir), "path", seed, epoch, p, keep=["path"])
    return out.select("path", "height", "width", "applied", "angle", "shear", "data")


def image_tensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return im.image_tensors(_rgb(spark, tables_dir), keep=["path"])


def denormalize_tensors(spark: SparkSession, tables_dir: str, mean=px.NORM_MEAN, std=px.NORM_STD) -> DataFrame:
    return im.denormalize_tensors(image_tensors(spark, tables_dir), mean, std, keep=["path"])


def model_input_tensors(spark: SparkSession, tables_dir: str, size: int = 320, augment: bool = False,
                        seed: int = SEED, epoch: int = 0) -> DataFrame:
    """RGB, antialiased resize, optional seeded affine augmentation, normalised CHW tensor, all in one Python pass."""
    files, steps = grading.attached_files(spark, tables_dir), [px.to_rgb, im.resize_to(size, size), px.to_tensor]
    if augment:
        files = files.select("*", *im.affine_parameters(F.col("id_code"), seed, epoch))
        steps.insert(2, image_pass.TURN)
    return im.apply_steps(files, steps, keep=["id_code", "diagnosis"])


def contact_sheets(spark: SparkSession, tables_dir: str, per_grade: int = 16, per_row: int = 8, pad: int = 2,
                   size: int = 320) -> DataFrame:
    """One sheet per grade from its first ``per_grade`` images by id.

    The first ids are chosen on keys alone before any pixel work, and each task passes on only its own
    first ``per_grade`` ids of a grade; each sheet then gathers at most that many images.
    """
    usable = grading.usable_labelled_keys(spark, tables_dir)
    place = F.row_number().over(Window.partitionBy("diagnosis").orderBy("id_code"))
    first = usable.withColumn("slot", place - 1).where(F.col("slot") < per_grade)
    images = grading.with_pixels(first, grading.flat_png_files(spark, tables_dir))
    resized = im.resize(images, size, size, True, keep=["id_code", "diagnosis", "slot"])

    def sheet(pdf):
        import pandas as pd
        pdf = pdf.sort_values("slot")
        imgs = [px.as_array(h, w, 3, d) for h, w, d in zip(pdf["height"], pdf["width"], pdf["data"])]
        s = px.contact_sheet(imgs, per_row, pad)
        return pd.DataFrame({"diagnosis": [int(pdf["diagnosis"].iloc[0])], "n_images": [len(imgs)],
                             "height": [s.shape[0]], "width": [s.shape[1]], "data": [s.tobytes()]})

    return (resized.select("diagnosis", "slot", "height", "width", "data").groupBy("diagnosis")
            .applyInPandas(sheet, "diagnosis int, n_images int, height int, width int, data binary"))


def channel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grade and overall (diagnosis null): pixel-weighted mean and population std per channel."""
    att = grading.attached_images(spark, tables_dir).select("diagnosis", *im.PIXEL_FIELDS)
    moments = im.channel_moments(att, ["diagnosis"])
    sums = moments.rollup("channel", "diagnosis").agg(
        F.sum("n").alias("n_values"), F.sum("s").alias("s"), F.sum("ss").alias("ss"))
    sums = sums.where(F.col("channel").isNotNull())
    return im.moments_to_stats(sums, ["diagnosis", "channel"]).select("diagnosis", "channel", "n_values", "mean", "std")


def grade_channel_stats(spark: SparkSession, tables_dir: str, grade_folder: str = "4", size: int = 320,
                        out_dir: str | None = None) -> DataFrame:
    """Per-channel statistics of one grade folder after RGB and a plain bilinear resize.

    Files that do not decode are skipped and counted; the count is written beside the result.
    """
    files = fl.files_in_folder(_files(spark, tables_dir), f"{fl.SORTED_SET}/{grade_folder}")
    ok = fl.decode_attempts(files).where("ok").select(*im.PIXEL_FIELDS)
    moments = im.channel_moments(ok, [], size=(size, size), antialias=False)
    sums = moments.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_images"), F.sum("n").alias("n_values"), F.sum("s").alias("s"), F.sum("ss").alias("ss"))
    result = im.moments_to_stats(sums, ["channel"]).select("channel", "n_images", "n_values", "mean", "std")
    out = (out_dir or work_dir(spark, "grade-stats")).rstrip("/")
    skipped = fl.unreadable_image_files(files).groupBy("reason").agg(F.count(F.lit(1)).alias("files"))
    skipped.write.mode("overwrite").parquet(f"{out}/skipped")
    result.write.mode("overwrite").parquet(f"{out}/stats")
    return spark.read.parquet(f"{out}/stats")


def estimate_normalization_constants(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                                     seed: int = SEED, size: int = 320) -> DataFrame:
    """Per-channel mean and std of v/255 over a seeded sample of resized training images."""
    usable = grading.usable_labelled(spark, tables_dir)
    sample = usable.where(seeded_uniform(seed, "norm-sample", F.col("id_code")) < F.lit(fraction))
    images = grading.with_pixels(sample, grading.flat_png_files(spark, tables_dir))
    moments = im.channel_moments(images.select(*im.PIXEL_FIELDS), [], size=(size, size), antialias=True)
    sums = moments.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_images"), F.sum("n").alias("n_values"), F.sum("s").alias("s"), F.sum("ss").alias("ss"))
    return im.moments_to_stats(sums, ["channel"], scale=255.0).select("channel", "n_images", "mean", "std")


def flip_crop_jitter_augment(spark: SparkSession, tables_dir: str, seed: int = SEED, epoch: int = 0,
                             p_flip: float = 0.33, crop_fraction: float = 0.9, brightness=(1.0, 3.0),
                             contrast=(1.0, 3.0), saturation=(1.0, 2.0), translate=(0.0, 0.1)) -> DataFrame:
    """Seeded flips, random crop, colour jitter and small translation of every RGB image.

    Per image: horizontal and vertical flips each with probability ``p_flip``; a crop of
    ``crop_fraction`` of each side at a random offset; brightness, contrast and saturation
    factors uniform in their ranges (contrast and saturation about the grey mean, as usual);
    a shift of up to translate[0] of the width and translate[1] of the height, black fill.
    """
    rgb = _rgb(spark, tables_dir)
    k = F.concat_ws(":", F.lit(str(epoch)), F.col("path"))

    def u(tag):
        return seeded_uniform(seed, f"jitter-{tag}", k)

    params = rgb.select(
        "path", *im.PIXEL_FIELDS,
        (u("hflip") < p_flip).alias("hflip"), (u("vflip") < p_flip).alias("vflip"),
        u("crop-y").alias("cy"), u("crop-x").alias("cx"),
        (F.lit(brightness[0]) + F.lit(brightness[1] - brightness[0]) * u("brightness")).alias("brightness"),
        (F.lit(contrast[0]) + F.lit(contrast[1] - contrast[0]) * u("contrast")).alias("contrast"),
        (F.lit(saturation[0]) + F.lit(saturation[1] - saturation[0]) * u("saturation")).alias("saturation"),
        ((u("tx") * 2 - 1) * F.lit(translate[0])).alias("tx"), ((u("ty") * 2 - 1) * F.lit(translate[1])).alias("ty"))

    def fn(row):
        import numpy as np
        img = px.as_array(row["height"], row["width"], 3, row["data"]).astype(np.float64)
        if row["hflip"]:
            img = img[:, ::-1]
        if row["vflip"]:
            img = img[::-1]
        h, w = img.shape[:2]
        ch, cw = max(1, int(round(h * crop_fraction))), max(1, int(round(w * crop_fraction)))
        top, left = int(row["cy"] * (h - ch + 1)), int(row["cx"] * (w - cw + 1))
        img = img[top:top + ch, left:left + cw]
        img = img * row["brightness"]
        gray = px.to_gray(np.clip(np.floor(img + 0.5), 0, 255).astype(np.uint8))[:, :, 0].astype(np.float64)
        img = (img - gray.mean()) * row["contrast"] + gray.mean()
        img = (img - gray[:, :, None]) * row["saturation"] + gray[:, :, None]
        dy, dx = int(round(row["ty"] * ch)), int(round(row["tx"] * cw))
        shifted = np.zeros_like(img)
        ys, xs = slice(max(0, dy), min(ch, ch + dy)), slice(max(0, dx), min(cw, cw + dx))
        ys_src, xs_src = slice(max(0, -dy), min(ch, ch - dy)), slice(max(0, -dx), min(cw, cw - dx))
        shifted[ys, xs] = img[ys_src, xs_src]
        out = np.clip(np.floor(shifted + 0.5), 0, 255).astype(np.uint8)
        return [{"path": row["path"], "height": ch, "width": cw, "hflip": row["hflip"], "vflip": row["vflip"],
                 "brightness": row["brightness"], "contrast": row["contrast"], "saturation": row["saturation"],
                 "data": out.tobytes()}]

    schema = ("path string, height int, width int, hflip boolean, vflip boolean, brightness double, "
              "contrast double, saturation double, data binary")
    return map_rows(params, fn, schema)


# ---------------------------------------------------------------- reference SQL (DuckDB)

LIST_IMAGE_FILES_SQL = r"""
SELECT path, regexp_extract(path, '^file:/data/retina/(.*)/[^/]*$', 1) AS folder,
       regexp_extract(path, '([^/]*)$', 1) AS file_name, length, modification_time
FROM fundus_files
"""

READ_CLASS_FOLDERS_SQL = r"""
WITH f AS (
  SELECT path, regexp_extract(path, '^file:/data/retina/graded/([^/]+)/[^/]+$', 1) AS class_name
  FROM fundus_files WHERE starts_with(path, 'file:/data/retina/graded/')),
p AS (SELECT * FROM f WHERE class_name <> '' AND lower(regexp_extract(path, '([^/]*)$', 1)) LIKE '%.png'),
c AS (SELECT class_name, (dense_rank() OVER (ORDER BY class_name) - 1)::INT AS label FROM (SELECT DISTINCT class_name FROM p))
SELECT regexp_replace(regexp_extract(path, '([^/]*)$', 1), '(?i)\.png$', '') AS id_code, class_name, label
FROM p JOIN c USING (class_name)
"""

READ_ONE_GRADE_SQL = r"""
SELECT path, regexp_replace(substr(path, length('file:/data/retina/graded/4/') + 1), '\.png$', '') AS id_code
FROM fundus_files
WHERE starts_with(path, 'file:/data/retina/graded/4/')
  AND NOT contains(substr(path, length('file:/data/retina/graded/4/') + 1), '/')
  AND ends_with(path, '.png')
"""
