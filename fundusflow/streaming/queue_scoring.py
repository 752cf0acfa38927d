"""Score screening images as their queue rows arrive, each id once, surviving restarts.

Each micro-batch writes its own partition (batch_id=N) of three tables with overwrite: the
queue rows seen, the predictions of ids not scored by an earlier batch, and the ids without a
decodable image. A batch that is re-run after a failure rewrites exactly its own partitions,
so no id is lost or scored twice.

Each start first indexes the test images by id, so that a batch reads only the part files that hold its images.
Images that arrive later are found from the next start on.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundusflow.functions.keys import is_valid_id, normalise_id
from fundusflow.session import parquet_exists
from fundusflow.sources import files as fl
from fundusflow.sources.image_index import files_of, write_image_index
from fundusflow.sources.tables import read_table, stream_rows


def images_to_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.files_in_folder(read_table(spark, tables_dir, "fundus_files"), fl.FLAT_TEST)


def score_batch(batch: DataFrame, batch_id: int, out_dir: str, tables_dir: str, weight: np.ndarray,
                bias: np.ndarray) -> None:
    from fundusflow.plans.grading import with_ids
    from fundusflow.plans.training import queue_images, score_queue_rows

    spark = batch.sparkSession
    out = out_dir.rstrip("/")
    queued = (batch.select(normalise_id(F.col("id_code")).alias("id_code"), "queued_at")
              .where(is_valid_id(F.col("id_code"))))
    queued.write.mode("overwrite").parquet(f"{out}/queued/batch_id={batch_id}")
    ids = queued.select("id_code").distinct()
    scored_path = f"{out}/scored"
    if parquet_exists(spark, scored_path):
        earlier = spark.read.parquet(scored_path).where(F.col("batch_id") < batch_id).select("id_code")
        ids = ids.join(earlier, "id_code", "left_anti")
    ids = ids.checkpoint(eager=True)
    pngs = with_ids(files_of(ids, f"{out}/image_index", images_to_score(spark, tables_dir)))
    images, missing = queue_images(spark, tables_dir, queue=ids, pngs=pngs)
    score_queue_rows(images, weight, bias).write.mode("overwrite").parquet(f"{scored_path}/batch_id={batch_id}")
    missing.write.mode("overwrite").parquet(f"{out}/without_image/batch_id={batch_id}")


def start_queue_stream(spark: SparkSession, source: str, tables_dir: str, out_dir: str, weight, bias,
                       max_files_per_trigger: int | None = None):
    """Start scoring queue rows from ``source``: a Parquet file, or a folder of them."""
    stream = stream_rows(spark, "screening_queue", source, max_files_per_trigger)
    out = out_dir.rstrip("/")
    write_image_index(images_to_score(spark, tables_dir), f"{out}/image_index")
    return (stream.writeStream.option("checkpointLocation", f"{out}/_progress")
            .foreachBatch(lambda df, bid: score_batch(df, bid, out, tables_dir, weight, bias))
            .trigger(availableNow=True).start())


def scored_queue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final predictions: one row per scored id with its first queued time."""
    out = out_dir.rstrip("/")
    if not parquet_exists(spark, f"{out}/scored"):
        return spark.createDataFrame([], "id_code string, diagnosis int, first_queued_at timestamp")
    scored = spark.read.parquet(f"{out}/scored").select("id_code", "diagnosis")
    first = spark.read.parquet(f"{out}/queued").groupBy("id_code").agg(F.min("queued_at").alias("first_queued_at"))
    return scored.join(first, "id_code").select("id_code", "diagnosis", "first_queued_at")


def score_queue_incrementally(spark: SparkSession, source: str, tables_dir: str, out_dir: str,
                              run_id: int | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    from fundusflow.plans.training import load_image_head

    weight, bias = load_image_head(spark, tables_dir, run_id)
    start_queue_stream(spark, source, tables_dir, out_dir, weight, bias, max_files_per_trigger).awaitTermination()
    return scored_queue(spark, out_dir)
