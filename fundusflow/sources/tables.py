"""Explicit schemas of the input tables and a reader that enforces them.

Ids are always strings (some ids are all digits with a leading zero) and timestamps are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "fundus_files": T.StructType([
        T.StructField("path", T.StringType(), False),
        T.StructField("modification_time", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]),
    "grading_rows": T.StructType([
        T.StructField("id_code", T.StringType()),
        T.StructField("diagnosis", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("graded_at", T.TimestampType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]),
    "screening_queue": T.StructType([
        T.StructField("id_code", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("queued_at", T.TimestampType()),
    ]),
    "question_rows": T.StructType([
        T.StructField("qid", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("tokens", T.ArrayType(T.LongType())),
        T.StructField("label", T.FloatType()),
    ]),
    "batch_losses": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("phase", T.StringType()),
        T.StructField("iteration", T.IntegerType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]),
    "epoch_metrics": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("phase", T.StringType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("metric", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]),
    "fold_scores": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("qid", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("prob", T.DoubleType()),
    ]),
    "image_scores": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("id_code", T.StringType()),
        T.StructField("logits", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.IntegerType()),
    ]),
    "checkpoints": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("shape", T.ArrayType(T.IntegerType())),
        T.StructField("param_values", T.ArrayType(T.DoubleType())),
    ]),
    "backbone_layers": T.StructType([
        T.StructField("layer", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("source", T.LongType()),
        T.StructField("plus", T.LongType()),
        T.StructField("relu", T.BooleanType()),
        T.StructField("stride", T.IntegerType()),
        T.StructField("padding", T.IntegerType()),
        T.StructField("shape", T.ArrayType(T.IntegerType())),
        T.StructField("weight", T.ArrayType(T.FloatType())),
        T.StructField("bias", T.ArrayType(T.FloatType())),
    ]),
    "convnet_units": T.StructType([
        T.StructField("unit_id", T.LongType()),
        T.StructField("layer", T.StringType()),
        T.StructField("unit", T.IntegerType()),
        T.StructField("bias", T.FloatType()),
        T.StructField("positions", T.ArrayType(T.IntegerType())),
        T.StructField("weights", T.ArrayType(T.FloatType())),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (column pruning and pushdown stay intact)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_rows(spark: SparkSession, name: str, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream from ``source``: one Parquet file, or a folder of part files that may grow."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a single file only as a pattern; this one matches exactly the given path.
    source = source.rstrip("/")
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")
