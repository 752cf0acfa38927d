"""Keep the current grading manifest up to date while delivery rows stream in.

Per id, the manifest keeps the latest (graded_at, delivered_at) and the lowest and highest grade given at that time; where
they differ, the id is in conflict and readers do not see it. Such rows can be merged in any order and more
than once. So a micro-batch only writes a small delta with its own ids, without reading what is stored, and a batch that is
run again after a failure changes nothing. Late rows are never dropped by age: a row graded long ago can still be
the current grade.

Readers merge the base table with its deltas. Once the deltas have grown to half the size of the base, or there are many
of them, they are merged into a new base:

    manifest/<version>/base                   all ids up to that version
    manifest/<version>/deltas/batch_id=<n>    what later batches delivered

A version counts once its base is complete (``_SUCCESS``). Earlier versions stay for readers that have begun with them, and can
be cleared at any time. Together they are at most a few times as large as the deliveries.

All delivered rows are kept by batch, since a later batch can turn an id's earlier rows into
conflicts; the quarantine is read from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundusflow.session import parquet_exists
from fundusflow.sources import manifest as mf
from fundusflow.sources.storage import folder_size, matching_paths
from fundusflow.sources.tables import stream_rows

STATE = "id_code string, graded_at timestamp, delivered_at timestamp, lowest int, highest int"


def merge_grades(rows: DataFrame) -> DataFrame:
    """One row per id: its latest (graded_at, delivered_at), with the lowest and highest grade given at that time."""
    key = F.struct(F.col("graded_at").isNotNull().alias("has_time"), "graded_at", "delivered_at").alias("k")
    latest = rows.groupBy("id_code").agg(
        F.max(F.struct(key, F.col("highest").alias("g"))).alias("hi"),
        F.max(F.struct(key, (-F.col("lowest")).alias("g"))).alias("lo"))
    return latest.select("id_code", "hi.k.graded_at", "hi.k.delivered_at", (-F.col("lo.g")).alias("lowest"),
                         F.col("hi.g").alias("highest"))


def _version(spark: SparkSession, out: str) -> int:
    """The last batch in the newest complete base; -1 before the first."""
    complete = matching_paths(spark, f"{out}/manifest/*/base/_SUCCESS")
    return max((int(path.split("/")[-3]) for path in complete), default=-1)


def _current(spark: SparkSession, out: str) -> DataFrame:
    """All ids with their latest grades, those in conflict included."""
    folder = f"{out}/manifest/{_version(spark, out)}"
    base, deltas = f"{folder}/base", f"{folder}/deltas"
    rows = spark.read.schema(STATE).parquet(base) if parquet_exists(spark, base) else spark.createDataFrame([], STATE)
    if not parquet_exists(spark, deltas):
        return rows  # A base holds each id once.
    return merge_grades(rows.union(spark.read.parquet(deltas).select(rows.columns)))


def upsert_batch(batch: DataFrame, batch_id: int, out_dir: str, share: float = 0.5, most_deltas: int = 200) -> None:
    """Add one micro-batch of raw grading rows to the deliveries and the manifest.

    A new base is written once the deltas hold ``share`` as many bytes as the base, or number ``most_deltas``.
    """
    spark = batch.sparkSession
    out = out_dir.rstrip("/")
    mf.with_problems(batch).write.mode("overwrite").parquet(f"{out}/deliveries/batch_id={batch_id}")
    delivered = spark.read.parquet(f"{out}/deliveries/batch_id={batch_id}").where(F.col("reason").isNull())
    grades = delivered.select(F.col("_nid").alias("id_code"), "graded_at", "delivered_at",
                              F.col("diagnosis").alias("lowest"), F.col("diagnosis").alias("highest"))
    newest = _version(spark, out)
    if newest == batch_id:
        return  # The base holds this batch already: it ran before, and only its progress was lost.
    version = f"{out}/manifest/{newest}"
    merge_grades(grades).write.mode("overwrite").parquet(f"{version}/deltas/batch_id={batch_id}")
    base_bytes, _ = folder_size(spark, f"{version}/base")
    delta_bytes, folders = folder_size(spark, f"{version}/deltas")
    if delta_bytes >= share * base_bytes or folders > most_deltas:
        (_current(spark, out).repartitionByRange("id_code").sortWithinPartitions("id_code")
         .write.mode("overwrite").parquet(f"{out}/manifest/{batch_id}/base"))


def start_manifest_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Start the streaming upsert of grading rows from ``source``: a Parquet file, or a folder of them."""
    stream = stream_rows(spark, "grading_rows", source, max_files_per_trigger)
    out = out_dir.rstrip("/")
    writer = (stream.writeStream.option("checkpointLocation", f"{out}/_progress")
              .foreachBatch(lambda df, bid: upsert_batch(df, bid, out)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current manifest: one row per id whose latest grades agree."""
    return (_current(spark, out_dir.rstrip("/")).where(F.col("lowest") == F.col("highest"))
            .select("id_code", F.col("highest").alias("diagnosis"), "graded_at", "delivered_at"))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The delivered rows that cannot be used so far, with the reason, as bad_manifest_rows gives them."""
    out = out_dir.rstrip("/")
    conflicts = _current(spark, out).where(F.col("lowest") != F.col("highest")).select(F.col("id_code").alias("_nid"))
    return mf.rejected(spark.read.parquet(f"{out}/deliveries"), conflicts)


def ingest_manifest(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream until every available file is processed; return the current manifest."""
    query = start_manifest_stream(spark, source, out_dir, max_files_per_trigger)
    query.awaitTermination()
    return read_manifest(spark, out_dir)
