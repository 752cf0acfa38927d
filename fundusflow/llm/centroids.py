"""Centroid clustering over dictionary-encoded vectors.

Vectors are taken as whole numbers and cut into short blocks of neighbouring dimensions. Among many vectors, few
different subvectors occur in a block. Each chunk of rows is stored once in that form: a dictionary of the distinct
subvectors of every block, and a code per vector and block, without loss.

A round works on codes: each distinct subvector's exact squared distance to every centroid is computed once, a
vector's distances are the sums of its codes' distances, and a cluster's sum is its code counts times the dictionary.
Only one sum per cluster leaves a task. Dictionaries belong to their chunk and never grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundusflow.llm.common import stored
from fundusflow.llm.integer_vectors import as_list, chunks, first_vectors, summed

CHUNK_ROWS = 16_384


def encode(x: np.ndarray, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Codes (one row per block) and, for each block, its distinct subvectors."""
    coded = [np.unique(x[:, at : at + width], axis=0, return_inverse=True) for at in range(0, x.shape[1], width)]
    return np.stack([codes.ravel() for _, codes in coded]).astype(np.int32), [entries for entries, _ in coded]


def assign(codes: np.ndarray, dictionaries: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the first on ties) and its squared distance."""
    distances, at = np.zeros((codes.shape[1], len(centroids)), np.int64), 0
    for own, entries in zip(codes, dictionaries):
        block = centroids[:, at : at + entries.shape[1]]
        distances += ((entries[:, None] - block) ** 2).sum(axis=2)[own]
        at += entries.shape[1]
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(nearest)), nearest]


def cluster_sums(codes: np.ndarray, dictionaries: list[np.ndarray], nearest: np.ndarray, k: int) -> np.ndarray:
    """The sum of each cluster's vectors, from the counts of their codes."""
    sums = []
    for own, entries in zip(codes, dictionaries):
        counts = np.bincount(nearest * len(entries) + own, minlength=k * len(entries))
        sums.append(counts.reshape(k, -1) @ entries)
    return np.concatenate(sums, axis=1)


def _encoded(vectors: DataFrame, id_col: str, vector_col: str, dims: int, scale: int, width: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, x in chunks(batches, vector_col, dims, scale, CHUNK_ROWS):
            codes, dictionaries = encode(x, width)
            sizes = pa.array([[len(entries) for entries in dictionaries]], pa.list_(pa.int32()))
            entries = b"".join(entries.tobytes() for entries in dictionaries)
            yield pa.RecordBatch.from_arrays(
                [as_list(rows.column(id_col)), pa.array([codes.tobytes()]), sizes, pa.array([entries])],
                ["ids", "codes", "sizes", "entries"],
            )

    kind = vectors.schema[id_col].dataType.simpleString()
    return vectors.select(id_col, vector_col).mapInArrow(run, f"ids array<{kind}>, codes binary, sizes array<int>, entries binary")


def _decoded(batches: Iterable[pa.RecordBatch], dims: int, width: int) -> Iterator[tuple[pa.Array, np.ndarray, list[np.ndarray]]]:
    """Ids, codes and dictionaries of each stored chunk."""
    for batch in batches:
        for row in range(batch.num_rows):
            sizes = batch.column("sizes")[row].as_py()
            codes = np.frombuffer(batch.column("codes")[row].as_py(), np.int32).reshape(len(sizes), -1)
            values, dictionaries, at = np.frombuffer(batch.column("entries")[row].as_py(), np.int64), [], 0
            for block, size in enumerate(sizes):
                wide = min(width, dims - block * width)
                dictionaries.append(values[at : at + size * wide].reshape(size, wide))
                at += size * wide
            yield batch.column("ids")[row].values, codes, dictionaries


def cluster(
    vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1, width: int = 2,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to ``k`` centroids by squared distance between floor(``scale`` * component) values.

    The first centroids are the vectors whose ids have the smallest hashes with ``seed``. Each round assigns all vectors and
    moves every centroid to the mean of its own, rounded down; a centroid without vectors stays. Ties go to
    the smaller number. Returns the assignments (the id, ``cluster`` and ``distance``) and the final centroids.

    Vectors take no part if they are null, have another number of components than ``dims``, or hold components that are null,
    non-finite or, scaled, beyond 2^24. Rows with repeated or missing ids count one by one. An empty table gives an
    empty result. Other columns are not read.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256).asc_nulls_last()
    centroids = first_vectors(vectors, id_col, vector_col, dims, scale, k, [order])
    k = len(centroids)
    coded = stored(_encoded(vectors, id_col, vector_col, dims, scale, width), "encoded-vectors")

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, counts = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for _, codes, dictionaries in _decoded(batches, dims, width):
            nearest, _ = assign(codes, dictionaries, centroids)
            total += cluster_sums(codes, dictionaries, nearest, k)
            counts += np.bincount(nearest, minlength=k)
        yield pa.RecordBatch.from_pydict(
            {"cluster": pa.array(range(k), pa.int32()), "n": counts, "sums": pa.array(total.tolist(), pa.list_(pa.int64()))}
        )

    for _ in range(rounds if k else 0):
        moved = centroids.copy()
        for row in summed(coded.mapInArrow(sums, "cluster int, n long, sums array<bigint>"), ["cluster"], dims).collect():
            if row["n"]:
                moved[row["cluster"]] = [total // row["n"] for total in row["sums"]]
        centroids = moved

    def assigned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, codes, dictionaries in _decoded(batches, dims, width):
            nearest, distance = assign(codes, dictionaries, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest.astype(np.int32)), pa.array(distance)], [id_col, "cluster", "distance"])

    schema = f"{id_col} {vectors.schema[id_col].dataType.simpleString()}, cluster int, distance long"
    return coded.mapInArrow(assigned, schema), centroids
