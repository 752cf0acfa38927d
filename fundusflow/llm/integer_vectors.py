"""Vectors as whole numbers: the common input of the clustering and compression operators.

Whole numbers make sums exact, so that results don't depend on the order in which tasks add them up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Larger components have squares whose sums could pass 64 bits.
LARGEST = 1 << 24


def scaled(batch: pa.RecordBatch, vector: str, dims: int, scale: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """The usable rows of a batch without their vectors, and floor(scale * component) of those vectors.

    Usable vectors have ``dims`` components, none of them null, non-finite or beyond ``LARGEST`` when scaled.
    """
    rows = batch.filter(pc.equal(pc.list_value_length(batch.column(vector)), dims).fill_null(False))
    values = rows.column(vector).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)
    with np.errstate(over="ignore"):
        values = np.floor(values * scale)
    usable = (np.abs(values) <= LARGEST).all(axis=1)  # false for nan
    return rows.filter(pa.array(usable)).drop_columns([vector]), values[usable].astype(np.int64)


def chunks(
    batches: Iterable[pa.RecordBatch], vector: str, dims: int, scale: int, rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Usable rows and their scaled vectors, about ``rows`` at a time."""
    kept, values, held = [], [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            other, x = scaled(batch.slice(start, rows), vector, dims, scale)
            if len(x):
                kept.append(other)
                values.append(x)
                held += len(x)
            if held >= rows:
                yield pa.concat_batches(kept), np.concatenate(values)
                kept, values, held = [], [], 0
    if held:
        yield pa.concat_batches(kept), np.concatenate(values)


def as_list(column: pa.Array) -> pa.ListArray:
    """A whole column as the single value of a list column."""
    return pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)


def first_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, dims: int, scale: int, count: int, order: Sequence[Column]
) -> np.ndarray:
    """The scaled form of the first ``count`` usable vectors by ``order``, then by their values."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, x in chunks(batches, vector_col, dims, scale, 4096):
            components = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), dims).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([rows.column(id_col), components], [id_col, "components"])

    schema = f"{id_col} {vectors.schema[id_col].dataType.simpleString()}, components array<bigint>"
    rows = vectors.select(id_col, vector_col).mapInArrow(run, schema)
    found = rows.orderBy(*order, "components").limit(count).collect()
    return np.array([row["components"] for row in found], dtype=np.int64).reshape(-1, dims)


def summed(parts: DataFrame, by: Sequence[str], width: int) -> DataFrame:
    """Add up ``n`` and the arrays ``sums``, which have ``width`` values, in one row per group."""
    totals = F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)])
    return parts.groupBy(*by).agg(F.sum("n").alias("n"), totals.alias("sums"))
