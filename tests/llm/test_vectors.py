"""Clustering and compression of vectors against plain loops over small tables."""

import hashlib
import math

import numpy as np
import pytest

from fundusflow.llm import centroids, queries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, cluster int, error int"


def rows():
    rng = np.random.default_rng(7)
    x = (rng.normal(size=(9, 64))[rng.integers(0, 9, 700)] + rng.normal(size=(700, 64)) * 0.3).astype("f4")
    x[100:300] = x[99]  # one vector that many rows share
    x[300:330] = 0
    found = [(i, v.tolist(), [None, 1, 2][min(i % 7, 2)], 0, 0) for i, v in enumerate(x)]
    odd = [None, [], [1.0], [None] * 64, [math.nan] * 64, [math.inf] * 64, [1.0] * 65, [1.0] * 63 + [None]]
    return found + [(-i, v, 1, 0, 0) for i, v in enumerate(odd, 1)] + [found[5], found[5]]


def usable(table):
    return [r for r in table if r[1] and len(r[1]) == 64 and all(v is not None and math.isfinite(v) for v in r[1])]


def plain_lloyd(points, entries, rounds):
    """Nearest entries and their squared distances after some rounds, by Python's whole numbers."""
    for last in range(rounds + 1):
        squares = [[sum((a - b) ** 2 for a, b in zip(p, e)) for e in entries] for p in points]
        nearest = [s.index(min(s)) for s in squares]
        if last == rounds:
            return nearest, [min(s) for s in squares], entries
        own = [[p for p, n in zip(points, nearest) if n == e] for e in range(len(entries))]
        entries = [[sum(c) // len(o) for c in zip(*o)] if o else entry for o, entry in zip(own, entries)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows(), SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_clusters_equal_a_plain_loop(spark, tables, monkeypatch):
    monkeypatch.setattr(centroids, "CHUNK_ROWS", 100)
    used = usable(rows())
    points = [[math.floor(64 * v) for v in r[1]] for r in used]
    order = sorted(range(len(used)), key=lambda i: hashlib.sha256(f"1:{used[i][0]}".encode()).hexdigest())
    nearest, distances, found = plain_lloyd(points, [points[i] for i in order[:16]], 3)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found]
    inertia = [sum(d for d, n in zip(distances, nearest) if n == c) for c in range(16)]
    want = [(r[0], n, d, inertia[n], sum(inertia), digests[n]) for r, n, d in zip(used, nearest, distances)]
    assert sorted(map(tuple, queries.cluster_embeddings(spark, tables).collect())) == sorted(want)


def test_codes_equal_a_plain_loop(spark, tables, monkeypatch):
    monkeypatch.setattr(vector_codes, "CHUNK_ROWS", 250)
    used = sorted(usable(rows()), key=lambda r: r[0])
    points = [[math.floor(4096 * v) for v in r[1]] for r in used]
    codes, errors, books = [""] * len(used), [0] * len(used), []
    for at in range(0, 64, 8):
        part = [p[at : at + 8] for p in points]
        nearest, distances, entries = plain_lloyd(part, part[:16], 6)
        codes = [c + f"{n:02x}" for c, n in zip(codes, nearest)]
        errors = [e + d for e, d in zip(errors, distances)]
        books += [value for entry in entries for value in entry]
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    of_label = {label: sum(e for r, e in zip(used, errors) if r[2] == label) for label in (None, 1, 2)}
    want = [(r[0], c, e, of_label[r[2]], digest) for r, c, e in zip(used, codes, errors)]
    assert sorted(map(tuple, queries.compress_embeddings(spark, tables).collect())) == sorted(want)


def test_whole_subtrees_are_assigned():
    rng = np.random.default_rng(1)
    points = (rng.integers(0, 4, (1000, 1)) * 10_000 + rng.integers(0, 50, (1000, 8))).astype(np.int64)
    tree = vector_codes.CoverTree.build(points)
    entries = np.arange(4)[:, None] * np.full(8, 10_000)
    nearest, counts, sums = tree.assign(entries)
    assert (nearest == tree.points[:, 0] // 10_000).all() and counts.sum() == 1000 and (sums.sum(axis=0) == points.sum(axis=0)).all()
    assert (np.sort(tree.order) == np.arange(1000)).all() and (tree.points == points[tree.order]).all()
    for start, end, radius in zip(tree.start, tree.end, tree.radius):
        assert np.sqrt(((tree.points[start:end] - tree.points[start]) ** 2).sum(axis=1)).max() <= radius


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame(rows()[:3], SCHEMA)
    for found, fitted in (centroids.cluster(few), vector_codes.compress(few)):
        assert found.count() == 3 and fitted.size == 3 * 64
    for found, fitted in (centroids.cluster(few.limit(0)), vector_codes.compress(few.limit(0))):
        assert found.count() == 0 and fitted.size == 0
