"""Image file listings: folders, class folders, PNG decoding and the quarantine of bad files.

The input is a binary-file listing (``path, modification_time, length, content``), as Spark's
``binaryFile`` source produces it; ``read_image_root`` builds one from a folder. Listing-only jobs
select no ``content``, so Parquet never reads the image bytes for them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundusflow.operators.arrow_rows import map_rows
from fundusflow.operators.png import decode_png, png_shape
from fundusflow.session import default_parallelism, spread

DEFAULT_ROOT = "file:/data/retina"
FLAT_TRAIN = "train_images"
FLAT_TEST = "test_images"
SORTED_SET = "graded"

# Compressed bytes in a task that decodes them. Their pixels, and tensors made of these, take many times as much memory.
BYTES_PER_TASK = 8 << 20

IMAGE_SCHEMA = "path string, id_code string, folder string, height int, width int, channels int, data binary"


def read_image_root(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """List (and load) every file under ``root`` recursively with Spark's binaryFile source."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root)


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def folder_of(path: Column, root: str = DEFAULT_ROOT) -> Column:
    """Folder of a file relative to the image root, e.g. 'train_images' or 'graded/4'."""
    pattern = "^" + re.escape(root.rstrip("/") + "/") + r"(.*)/[^/]*$"
    return F.regexp_extract(path, pattern, 1)


def is_png_name(path: Column) -> Column:
    return F.lower(file_name(path)).endswith(".png")


def id_of(path: Column) -> Column:
    """File name without its extension (a '.png' of any case)."""
    return F.regexp_replace(file_name(path), r"(?i)\.png$", "")


def list_image_files(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Every file with its folder, name, size and time; never reads the content column."""
    return files.select(
        "path", folder_of(F.col("path"), root).alias("folder"),
        file_name(F.col("path")).alias("file_name"), "length", "modification_time")


def files_in_folder(files: DataFrame, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Files directly inside one folder; the prefix filter is pushed to the Parquet scan."""
    prefix = f"{root.rstrip('/')}/{folder}/"
    rest = F.expr(f"substr(path, {len(prefix) + 1})")
    return files.where(F.col("path").startswith(prefix) & ~rest.contains("/"))


def files_in_class_folders(files: DataFrame, root: str = DEFAULT_ROOT, sorted_set: str = SORTED_SET) -> DataFrame:
    """'.png' files directly in the class folders of the sorted set, with their folder as ``class_name``."""
    prefix = f"{root.rstrip('/')}/{sorted_set}/"
    class_name = F.regexp_extract("path", "^" + re.escape(prefix) + r"([^/]+)/[^/]+$", 1)
    return (files.where(F.col("path").startswith(prefix)).withColumn("class_name", class_name)
            .where((F.col("class_name") != "") & is_png_name(F.col("path"))))


def read_class_folders(files: DataFrame, root: str = DEFAULT_ROOT, sorted_set: str = SORTED_SET) -> DataFrame:
    """Index the sorted image set: label = position of the class folder name in sorted order."""
    pngs = files_in_class_folders(files, root, sorted_set).select("path", "class_name")
    # One row per class folder present: a tiny table, ranked in one task.
    classes = (pngs.select("class_name").distinct()
               .withColumn("label", (F.dense_rank().over(Window.orderBy("class_name")) - 1).cast("int")))
    return (pngs.join(classes, "class_name")
            .select(id_of(F.col("path")).alias("id_code"), "class_name", "label"))


def read_one_grade(files: DataFrame, grade_folder: str = "4", root: str = DEFAULT_ROOT,
                   sorted_set: str = SORTED_SET) -> DataFrame:
    """Files directly under <sorted set>/<grade_folder>/ named '*.png' (lower case, as a glob)."""
    prefix = f"{root.rstrip('/')}/{sorted_set}/{grade_folder}/"
    rest = F.expr(f"substr(path, {len(prefix) + 1})")
    return (files.where(F.col("path").startswith(prefix))
            .where(~rest.contains("/") & rest.endswith(".png"))
            .select("path", F.regexp_replace(rest, r"\.png$", "").alias("id_code")))


def _in_small_tasks(files: DataFrame) -> DataFrame:
    """Files in tasks of about ``BYTES_PER_TASK``, and in one for each core at least, whatever the size of the table."""
    size = files.agg(F.sum("length")).first()[0] or 0
    return files.repartition(max(default_parallelism(files.sparkSession), -(-size // BYTES_PER_TASK)), "path")


def decode_attempts(files: DataFrame, keep: list[str] = (), from_scan: bool = True, pixels: bool = True) -> DataFrame:
    """Try to decode every '.png' file; ``ok`` tells whether it worked. Extra columns are kept.

    Without ``pixels``, files are only checked: the same ``ok``, height, width and channels, but no
    data. ``from_scan`` says the input comes straight from a file scan; then files are dealt into small
    tasks first, or, without ``pixels``, a tiny number of input splits is spread over the cluster. Inputs that come out of a join are already spread
    by the shuffle and are left as they are.
    """
    keep = [c for c in keep if c not in ("path", "length")]
    extra = [f"{f.name} {f.dataType.simpleString()}" for f in files.schema.fields if f.name in keep]
    found = ["height", "width", "channels"] + (["data"] if pixels else [])
    schema = ", ".join(["path string", "length bigint"] + extra
                       + ["ok boolean", "height int", "width int", "channels int"] + (["data binary"] if pixels else []))
    read = decode_png if pixels else png_shape

    def fn(row):
        out = {k: row[k] for k in ["path", "length"] + keep}
        decoded = read(row["content"])
        out["ok"] = decoded is not None
        out.update(zip(found, decoded or ()))
        return [out]

    pngs = files.where(is_png_name(F.col("path"))).select("path", "length", *keep, "content")
    if from_scan:
        pngs = _in_small_tasks(pngs) if pixels else spread(pngs)
    return map_rows(pngs, fn, schema)


def decode_image_files(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Decode every '.png' (any case) file that is a complete 8-bit PNG into a pixel row.

    data holds height*width*channels bytes, row-major, channels in stored order (R, G, B, A).
    """
    decoded = decode_attempts(files).where("ok")
    return decoded.select(
        "path", id_of(F.col("path")).alias("id_code"), folder_of(F.col("path"), root).alias("folder"),
        "height", "width", "channels", "data")


def unreadable_image_files(files: DataFrame) -> DataFrame:
    """Files that do not decode: 'not_png' by name, else 'corrupt'."""
    not_png = (files.where(~is_png_name(F.col("path")))
               .select("path", "length", F.lit("not_png").alias("reason")))
    corrupt = (decode_attempts(files, pixels=False).where(~F.col("ok"))
               .select("path", "length", F.lit("corrupt").alias("reason")))
    return not_png.unionByName(corrupt)
