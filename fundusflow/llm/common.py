"""Helpers shared by the corpus operators: stored intermediate tables and Arrow columns."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from fundusflow.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts lineage: work done once is not repeated when an executor is lost, and file names or
    identifiers made during the job stay fixed for all later reads.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def column_bytes(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A string column as UTF-8 bytes, with null as empty."""
    column = batch.column(batch.schema.get_field_index(name))
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [value or b"" for value in column.cast(kind).to_pylist()]
