"""An index of image files by id: which part file of the listing holds an image.

With it, a few images are read from the part files that hold them instead of from a scan over the whole folder.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundusflow.sources.files import id_of, is_png_name

BUCKETS = 256


def _bucket(id_code: Column) -> Column:
    return F.pmod(F.xxhash64(id_code), F.lit(BUCKETS)).cast("int")


def write_image_index(files: DataFrame, path: str) -> None:
    """Index the '.png' files of a listing that is read from Parquet. Only file names are read."""
    names = files.where(is_png_name(F.col("path"))).select(
        id_of(F.col("path")).alias("id_code"), "path", F.col("_metadata.file_path").alias("part"))
    (names.withColumn("bucket", _bucket(F.col("id_code"))).repartition("bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(path))


def files_of(ids: DataFrame, index_path: str, files: DataFrame, most: int = 10_000) -> DataFrame:
    """The rows of the listing ``files`` that may belong to the given ids (``id_code``).

    Up to ``most`` images are looked up in the index, and only their part files are read. For more of them the
    whole listing is returned, as one scan is then cheaper. Either way, the caller joins the rows with its ids.
    """
    spark = ids.sparkSession
    buckets = [row["bucket"] for row in ids.select(_bucket(F.col("id_code")).alias("bucket")).distinct().collect()]
    if not buckets:
        return files.limit(0)
    index = spark.read.schema("id_code string, path string, part string, bucket int").parquet(index_path)
    hits = index.where(F.col("bucket").isin(buckets)).join(ids, "id_code", "left_semi").select("path", "part").limit(most + 1).collect()
    if len(hits) > most:
        return files
    if not hits:
        return files.limit(0)
    parts = sorted({unquote(row["part"]) for row in hits})
    return spark.read.schema(files.schema).parquet(*parts).where(F.col("path").isin([row["path"] for row in hits]))
