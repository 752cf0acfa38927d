"""Compress vectors to short codes: product quantisation with codebooks fitted by Lloyd's algorithm on cover trees.

Vectors are taken as whole numbers and cut into equal parts; each part has a codebook. Every chunk of rows is stored once
as cover trees, one per part. A node covers a run of points within a radius around its first point, and halves
that radius for its children. Sums over any run come from cumulative sums.

To assign points to entries, a tree is walked from its root, level by level. If, by the triangle inequality, a node's
nearest entry is nearest to all that it covers, the whole subtree goes there with its sum. Only ambiguous
nodes go on to their children, and in leaves to exact comparisons. Trees belong to their chunk, so that memory is
bounded and a lost task is repeated alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundusflow.llm.common import stored
from fundusflow.llm.integer_vectors import as_list, chunks, first_vectors, summed

CHUNK_ROWS = 4096
LEAF = 16


def _squares(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return ((points - others) ** 2).sum(axis=-1)


class CoverTree(NamedTuple):
    """Nodes in breadth-first order: each covers points start to end, and has ``children`` nodes from ``child`` on."""

    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        order = np.arange(len(points))
        start, end, radius, child, children = [0], [len(points)], [], [], []
        for node, first in enumerate(start):  # which grows on the way
            rest = order[first : end[node]].copy()
            away = np.sqrt(_squares(points[rest], points[rest[0]]))
            radius.append(away.max())
            child.append(len(start))
            while len(rest) and radius[node] and end[node] - start[node] > LEAF:
                near = away <= radius[node] / 2
                start.append(first)
                first += int(near.sum())
                end.append(first)
                order[start[-1] : first] = rest[near]
                if len(rest := rest[~near]):
                    away = np.sqrt(_squares(points[rest], points[rest[0]]))
            children.append(len(start) - child[node])
        return cls(points[order], order, *map(np.array, (start, end, radius, child, children)))

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each point's nearest entry (the first on ties), in tree order, with the count and sum of each entry's points."""
        cumulated = np.concatenate([np.zeros((1, self.points.shape[1]), np.int64), self.points.cumsum(axis=0)])
        nearest = np.empty(len(self.points), np.int64)
        counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
        nodes = np.zeros(1, np.int64)
        while len(nodes):
            start, end = self.start[nodes], self.end[nodes]
            away = np.sqrt(_squares(self.points[start][:, None], entries))
            best = away.argmin(axis=1)
            least = away[np.arange(len(nodes)), best]
            away[np.arange(len(nodes)), best] = np.inf
            # The small factor keeps rounding from hiding a tie.
            whole = (least + 2 * self.radius[nodes]) * (1 + 1e-9) < away.min(axis=1)
            nearest[_runs(start[whole], end[whole])] = np.repeat(best[whole], (end - start)[whole])
            np.add.at(sums, best[whole], cumulated[end[whole]] - cumulated[start[whole]])
            np.add.at(counts, best[whole], (end - start)[whole])
            leaf = ~whole & (self.children[nodes] == 0)
            single = _runs(start[leaf], end[leaf])
            nearest[single] = own = _squares(self.points[single][:, None], entries).argmin(axis=1)
            np.add.at(sums, own, self.points[single])
            np.add.at(counts, own, 1)
            nodes = nodes[~whole & ~leaf]
            nodes = _runs(self.child[nodes], self.child[nodes] + self.children[nodes])
        return nearest, counts, sums


def _runs(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The numbers of all ranges start to end, one after the other."""
    lengths = end - start
    return np.arange(lengths.sum()) + np.repeat(start - lengths.cumsum() + lengths, lengths)


def _trees(vectors: DataFrame, kept: list[str], vector_col: str, dims: int, scale: int, parts: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, x in chunks(batches, vector_col, dims, scale, CHUNK_ROWS):
            trees = [CoverTree.build(np.ascontiguousarray(part)) for part in np.split(x, parts, axis=1)]
            fields = [pa.array([[getattr(tree, name).tobytes() for tree in trees]]) for name in CoverTree._fields]
            yield pa.RecordBatch.from_arrays(
                [*(as_list(rows.column(name)) for name in kept), *fields], [*(f"kept_{name}" for name in kept), *CoverTree._fields]
            )

    types = [f"`kept_{name}` array<{vectors.schema[name].dataType.simpleString()}>" for name in kept]
    schema = ", ".join([*types, *(f"{name} array<binary>" for name in CoverTree._fields)])
    return vectors.select(*kept, vector_col).mapInArrow(run, schema)


def _read(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, int, list[CoverTree]]]:
    """Each stored chunk's batch and row in it, and its trees."""
    for batch in batches:
        for row in range(batch.num_rows):
            trees = []
            for values in zip(*(batch.column(name)[row].as_py() for name in CoverTree._fields)):
                fields = [np.frombuffer(v, float if name == "radius" else np.int64) for name, v in zip(CoverTree._fields, values)]
                trees.append(CoverTree(fields[0].reshape(-1, width), *fields[1:]))
            yield batch, row, trees


def compress(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, dims: int = 64, scale: int = 4096,
    id_col: str = "vec_id", vector_col: str = "embedding", keep: Sequence[str] = (),
) -> tuple[DataFrame, np.ndarray]:
    """Code each vector by the nearest codebook entry of each of its ``parts``, on floor(``scale`` * component) values.

    Codebooks start from the vectors with the smallest ids. Each round assigns all parts and moves every entry to the mean
    of its own, rounded down; unused entries stay. Ties go to the first entry. Returns a row per vector, with its id, the
    columns in ``keep``, ``code`` (one byte per part) and ``error`` (the squared distance to what the code
    stands for), and the codebooks (part, entry, component). At most 256 entries fit into a byte.

    Vectors take no part if they are null, have another number of components than ``dims``, or hold components that are null,
    non-finite or, scaled, beyond 2^24. Rows with repeated or missing ids count one by one, and start no codebook entry
    before others do. An empty table gives an empty result. Columns outside ``keep`` are not read.
    """
    width, kept = dims // parts, [id_col, *keep]
    first = first_vectors(vectors, id_col, vector_col, dims, scale, entries, [F.col(id_col).asc_nulls_last()])
    codebooks = np.stack(np.split(first, parts, axis=1))
    entries = len(first)
    trees = stored(_trees(vectors, kept, vector_col, dims, scale, parts), "cover-trees")

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for _, _, own in _read(batches, width):
            for part, tree in enumerate(own):
                _, count, summed_points = tree.assign(codebooks[part])
                counts[part] += count
                total[part] += summed_points
        yield pa.RecordBatch.from_pydict(
            {
                "entry": pa.array(range(parts * entries), pa.int32()),
                "n": counts.ravel(),
                "sums": pa.array(total.reshape(-1, width).tolist(), pa.list_(pa.int64())),
            }
        )

    for _ in range(rounds if entries else 0):
        moved = codebooks.copy()
        for row in summed(trees.mapInArrow(sums, "entry int, n long, sums array<bigint>"), ["entry"], width).collect():
            if row["n"]:
                moved[divmod(row["entry"], entries)] = [total // row["n"] for total in row["sums"]]
        codebooks = moved

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, own in _read(batches, width):
            codes = np.empty((len(own[0].points), parts), np.uint8)
            error = np.zeros(len(codes), np.int64)
            for part, tree in enumerate(own):
                nearest, _, _ = tree.assign(codebooks[part])
                codes[tree.order, part] = nearest
                error[tree.order] += _squares(tree.points, codebooks[part][nearest])
            columns = [batch.column(f"kept_{name}")[row].values for name in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(error)], [*kept, "code", "error"]
            )

    types = [f"`{name}` {vectors.schema[name].dataType.simpleString()}" for name in kept]
    return trees.mapInArrow(coded, ", ".join([*types, "code binary", "error long"])), codebooks
