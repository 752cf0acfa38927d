"""Run a per-row Python function over Arrow batches (``mapInArrow``).

Used only where built-in expressions cannot do the work (pixels, model maths). Output batches are
cut by row count and by bytes, because image rows can be hundreds of kilobytes each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_MAX_ROWS = 256
_MAX_BYTES = 8 << 20
# Rows turned into Python objects at a time.
_ROWS_AT_ONCE = 32


def arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.BinaryType):
        return pa.binary()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    if isinstance(dt, T.FloatType):
        return pa.float32()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(dt, T.ArrayType):
        return pa.list_(arrow_type(dt.elementType))
    raise TypeError(f"no Arrow mapping for {dt}")


def arrow_schema(schema: T.StructType) -> pa.Schema:
    return pa.schema([pa.field(f.name, arrow_type(f.dataType), f.nullable) for f in schema.fields])


def list_column(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    """A list column with the values of each array, without a Python object per value."""
    ends = np.cumsum([0, *(array.size for array in arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([array.ravel() for array in arrays]).astype(dtype, copy=False))


def in_slices(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches into smaller ones, so that what is built from each stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _size(v) -> int:
    if isinstance(v, (bytes, bytearray)):
        return len(v)
    if isinstance(v, list):
        return 8 * len(v)
    return 8


def map_rows(df: DataFrame, fn: Callable[[dict], Iterable[dict] | None], schema: T.StructType | str,
             columns: list[str] | None = None) -> DataFrame:
    """Apply ``fn(row dict) -> iterable of output dicts`` to every row, on executors."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    out_schema = arrow_schema(schema)
    names = schema.fieldNames()
    cols = columns or df.columns
    source = df.select(*cols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buf = {n: [] for n in names}
        rows = size = 0
        for batch in in_slices(batches, _ROWS_AT_ONCE):
            data = {c: batch.column(c).to_pylist() for c in cols}
            for i in range(batch.num_rows):
                produced = fn({c: data[c][i] for c in cols})
                if produced is None:
                    continue
                for rec in produced:
                    for n in names:
                        v = rec.get(n)
                        buf[n].append(v)
                        size += _size(v)
                    rows += 1
                    if rows >= _MAX_ROWS or size >= _MAX_BYTES:
                        yield pa.RecordBatch.from_pydict(buf, schema=out_schema)
                        buf = {n: [] for n in names}
                        rows = size = 0
        if rows:
            yield pa.RecordBatch.from_pydict(buf, schema=out_schema)

    return source.mapInArrow(run, schema)
