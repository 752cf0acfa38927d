"""Approximate nearest neighbours by cross-polytope hashing.

A table rotates every vector pseudo-randomly (three rounds of random signs and a fast Hadamard
transform) and files it under the signed axis nearest to it. A query looks into the cells of the
axes nearest to it in each table, and what it finds there is ranked by the exact inner product.

Cells depend on directions alone. A vector much longer than most can have a large product with queries
far from its direction, so every query is compared with all such vectors.

Of equal vectors, a query can only need those with the smallest ids, so the others are set aside
before anything is compared, and one vector shared by many rows makes no large cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundusflow.llm.common import stored

#: Most candidates and queries that are compared at once.
CANDIDATES, QUERIES = 20_000, 5_000
#: Vectors longer than this many times the median length are compared with every query, in a cell of their own.
LONG, LONG_CELL = 1.5, -1


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The normalised Hadamard transform of each row; the width is a power of two."""
    rows, width = x.shape
    step = 1
    while step < width:
        halves = x.reshape(rows, -1, 2, step)
        x = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(rows, width) / np.sqrt(width)


def nearest_axes(x: np.ndarray, tables: int, probes: int, seed: int = 7) -> np.ndarray:
    """The cells of each row: the ``probes`` nearest signed axes in each of ``tables`` rotations."""
    width = 1 << max(0, x.shape[1] - 1).bit_length()
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, width))
    cells = []
    for table in range(tables):
        turned = np.pad(x, ((0, 0), (0, width - x.shape[1])))
        for sign in signs[table]:
            turned = _hadamard(turned * sign)
        both = np.concatenate([turned, -turned], axis=1)
        cells.append(np.argsort(-both, axis=1, kind="stable")[:, :probes] + table * 2 * width)
    return np.concatenate(cells, axis=1).astype(np.int32)


def _with_cells(rows: DataFrame, tables: int, probes: int) -> DataFrame:
    """``id``, ``vector`` and ``cells``, the array of the cells of each vector."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column("vector")
                x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1)
                cells = nearest_axes(x, tables, probes)
                cells = pa.FixedSizeListArray.from_arrays(pa.array(cells.ravel()), cells.shape[1]).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("id"), vectors, cells], ["id", "vector", "cells"])

    schema = f"id long, vector {rows.schema['vector'].dataType.simpleString()}, cells array<int>"
    return rows.select("id", "vector").mapInArrow(hashed, schema)


def best_of_cell(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Compares the queries and candidates of one cell: at least the k best of each query, with exact scores."""

    def compared(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            ids, x = candidates["id"].to_numpy(), np.stack(candidates["vector"]).astype(float)
            for start in range(0, len(queries), 256):
                part = queries.iloc[start : start + 256]
                own, q = part["id"].to_numpy(), np.stack(part["vector"]).astype(float)
                scores = q @ x.T
                scores[own[:, None] == ids] = -np.inf
                # Equal products may differ in the last digits here, so near ties pass as well.
                least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -np.inf)
                a, b = np.nonzero((scores >= (least - 1e-9 * np.abs(least).clip(1e-300))[:, None]) & (scores > -np.inf))
                exact = np.einsum("ij,ij->i", q[a], x[b])
                found.append(pd.DataFrame({"query_id": own[a], "vec_id": ids[b], "score": exact}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return compared


def _search(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The k best candidates of each query among those that share a ``cell``; large cells are split."""
    sizes = candidates.groupBy("cell").agg(F.ceil(F.count("*") / CANDIDATES).alias("candidate_parts"))
    sizes = sizes.join(queries.groupBy("cell").agg(F.ceil(F.count("*") / QUERIES).alias("query_parts")), "cell")
    sizes = F.broadcast(stored(sizes, "cells"))  # one row per cell: tables x signed axes, or blocks

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.join(sizes, "cell").select(
            "cell",
            F.pmod(F.xxhash64("id"), F.col(own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other),
            "id",
            "vector",
        )

    group = ["cell", "candidate_parts", "query_parts"]
    asked = dealt(queries, "query_parts", "candidate_parts").groupBy(*group)
    found = asked.cogroup(dealt(candidates, "candidate_parts", "query_parts").groupBy(*group)).applyInPandas(
        best_of_cell(k), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, tables: int = 10, probes: int = 14,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, its own id left out.

    Returns ``query_id, rank`` (from 1), ``vec_id, score`` (in double precision); ties go to the smaller id. Every
    query gets ``k`` rows, or all there are: those that find fewer in their cells are compared with all, in blocks.

    Rows without an id take no part, nor do vectors that are null, empty, all zero, hold a null or a non-finite
    value, or have another width than most. Of repeated ids, each vector is a candidate and the best counts.
    """
    def number(value: Column) -> Column:
        return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))

    vector = F.col("vector")
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks")).where(
        F.col("id").isNotNull() & F.forall(vector, number) & F.exists(vector, lambda v: v != 0)
    )
    widths = usable.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    if not widths:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size(vector) == widths[0]["width"])
    equal = Window.partitionBy("vector").orderBy("id")
    distinct = usable.select("id", "vector").distinct()  # a repeated row takes no other id's place
    candidates = stored(distinct.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    queries = usable.where("asks").select("id", "vector")
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))
    median = candidates.select(F.percentile_approx(length, 0.5)).first()[0]
    asked = F.array_append("cells", F.lit(LONG_CELL))
    filed = F.when(length > LONG * median, F.array(F.lit(LONG_CELL))).otherwise(F.col("cells"))
    found = stored(
        _search(
            _with_cells(queries, tables, probes).select("id", "vector", F.explode(asked).alias("cell")),
            _with_cells(candidates, tables, 1).select("id", "vector", F.explode(filed).alias("cell")),
            k,
        ),
        "neighbours",
    )
    full = min(k, usable.select("id").distinct().count() - 1)
    complete = found.groupBy("query_id").count().where(F.col("count") >= full)
    short = stored(queries.join(complete, queries["id"] == complete["query_id"], "left_anti"), "queries")
    if short.isEmpty():
        return found
    blocks = -(-candidates.count() // CANDIDATES)
    everywhere = short.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    in_blocks = candidates.withColumn("cell", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return found.join(complete, "query_id", "left_semi").union(_search(everywhere, in_blocks, k))
