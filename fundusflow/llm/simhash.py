"""SimHash near-duplicates through a segment-popcount embedding.

A text's fingerprint has 64 bits, each the majority vote of that bit over the hashes of its word
shingles. Fingerprints that differ in few bits belong together. To find them without comparing all:

1. Each fingerprint is embedded as the bit counts of its sixteen 4-bit segments. The Manhattan distance
   of two such vectors never exceeds the number of differing bits.
2. Vectors within distance ``d`` differ in at most ``d`` groups of segments. For each choice of the groups
   that agree, the vector's part there is a grid cell, and vectors in range share at least one cell.
3. Fingerprints that share a cell are compared bit by bit. Large cells, such as those of thousands of
   edited copies of one text, are linked through common neighbours at half the distance instead of pair
   by pair.

The links lead to connected components by spreading the smallest label and jumping along labels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundusflow.llm.common import column_bytes, stored
from fundusflow.operators.arrow_rows import in_slices

SEED = 42
SEGMENTS = 16
#: Groups of segments; the grid uses every choice of all but ``max_bits`` of them.
GROUPS = 6
#: Cells with more fingerprints than this are linked through common neighbours.
PAIRWISE = 32
#: Cells with more fingerprints than this are linked by the cluster instead of one task.
LARGEST_CELL = 50_000


def fingerprint(text: bytes, words: int = 3) -> int:
    """Majority vote over the XXH64 hashes of all word shingles; 0 if there are no words.

    ASCII letters are lower-cased and words end at ASCII white space. Fewer words than a shingle has
    form one shingle.
    """
    found = text.lower().split()
    if not found:
        return 0
    width = min(words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(width)), strict=False))
    digests = b"".join(map(partial(xxhash.xxh64_digest, seed=SEED), shingles))
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 50_000):
        votes += np.unpackbits(hashes[start : start + 50_000], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) of every row; null counts as empty."""

    def made(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 2000):
            values = [fingerprint(text, words) for text in column_bytes(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fp"])

    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return rows.mapInArrow(made, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fp long")


def _cells(fp: Column, max_bits: int) -> Column:
    """The grid cells of a fingerprint: segment bit counts of each choice of groups, with its number."""
    # Bit counts of all 4-bit segments at once: of neighbouring bits (without a carry into the sign), then of pairs.
    odd = F.lit(0x5555555555555555)
    pairs = F.lit(0x3333333333333333)
    next_bit = F.shiftrightunsigned(fp, 1)
    twos = fp.bitwiseXOR(next_bit).bitwiseAND(odd).bitwiseOR(F.shiftleft(fp.bitwiseAND(next_bit).bitwiseAND(odd), 1))
    counts = twos.bitwiseAND(pairs) + F.shiftrightunsigned(twos, 2).bitwiseAND(pairs)
    bounds = [SEGMENTS * i // GROUPS for i in range(GROUPS + 1)]
    masks = [sum(0xF << (4 * s) for s in range(a, b)) for a, b in zip(bounds, bounds[1:], strict=False)]
    cells = []
    for number, chosen in enumerate(combinations(masks, GROUPS - max_bits)):
        mask = reduce(int.__or__, chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        cells.append(F.struct(F.lit(number).alias("choice"), counts.bitwiseAND(F.lit(signed)).alias("counts")))
    return F.array(*cells)


def _linked(values: np.ndarray) -> np.ndarray:
    """Links (two rows: a, b) that connect the distinct ``values`` of a large cell, in linear space."""
    # Two values are within 2 bits exactly if they share a neighbour within 1 bit.
    flips = np.concatenate([np.zeros(1, np.uint64), np.uint64(1) << np.arange(64, dtype=np.uint64)])
    around = (values[:, None] ^ flips).ravel()
    owner = np.repeat(values, len(flips))
    order = np.argsort(around, kind="stable")
    around, owner = around[order], owner[order]
    same = np.flatnonzero(around[1:] == around[:-1])
    return np.stack([owner[same], owner[same + 1]])


def _compare(cell: np.ndarray, fp: np.ndarray, max_bits: int) -> np.ndarray:
    """Links among fingerprints sorted by cell; ``cell`` numbers the cells from 0."""
    found = []
    size = np.bincount(cell)
    small = size[cell] <= PAIRWISE if max_bits == 2 else np.ones(len(cell), bool)
    near_cell, near_fp = cell[small], fp[small]
    for step in range(1, int(size[near_cell].max(initial=0))):
        a, b = near_fp[:-step], near_fp[step:]
        near = (near_cell[:-step] == near_cell[step:]) & (np.bitwise_count(a ^ b) <= max_bits)
        found.append(np.stack([a[near], b[near]]))
    ends = np.cumsum(size)
    for large in np.flatnonzero(size > PAIRWISE) if max_bits == 2 else ():
        found.append(_linked(fp[ends[large] - size[large] : ends[large]]))
    return np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.uint64)


def links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints ``fp`` of at most ``max_bits`` (up to 2) differing bits.

    Not every such pair is returned, but enough to connect all that belong together.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    cells = distinct.select("fp", F.explode(_cells(F.col("fp"), max_bits)).alias("cell")).select("fp", "cell.*")
    shared = stored(cells.groupBy("choice", "counts").count().where("count > 1"), "cells")
    large = shared.where(F.col("count") > LARGEST_CELL)
    # Spark takes exploded rows for as few as there were before. The hints to sort and merge keep it from sending them to every task.
    small = shared.where(F.col("count") <= LARGEST_CELL).drop("count").hint("merge")

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(choice: np.ndarray, counts: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
            new = (choice[1:] != choice[:-1]) | (counts[1:] != counts[:-1])
            pairs = _compare(np.concatenate([[0], np.cumsum(new)]), fp.view(np.uint64), max_bits).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

        rest: list[np.ndarray] = []
        for batch in batches:
            columns = [batch.column(i).to_numpy() for i in range(3)]
            if rest:
                columns = [np.concatenate(pair) for pair in zip(rest, columns, strict=True)]
            # The last cell may go on in the next batch.
            last = (columns[0] == columns[0][-1]) & (columns[1] == columns[1][-1]) if len(columns[0]) else []
            end = len(last) - int(np.sum(last))
            if end:
                yield out(*(c[:end] for c in columns))
            rest = [c[end:] for c in columns]
        if rest and len(rest[0]):
            yield out(*rest)

    in_tasks = (
        cells.join(small, ["choice", "counts"])
        .repartition("choice", "counts")
        .sortWithinPartitions("choice", "counts")
        .select("choice", "counts", "fp")
        .mapInArrow(compared, "a long, b long")
    )
    flips = F.array(F.lit(0), *[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    around = (
        cells.join(large.drop("count"), ["choice", "counts"], "left_semi")
        .select("fp")
        .distinct()
        .select("fp", F.explode(flips).alias("flip"))
        .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("at"))
    )
    if max_bits == 0 or large.isEmpty():  # distinct fingerprints differ
        return in_tasks.distinct()
    if max_bits == 1:
        members = around.where("flip = 0").select(F.col("fp").alias("b")).hint("merge")
        return in_tasks.union(around.join(members, F.col("at") == F.col("b")).where("fp < b").select(F.col("fp").alias("a"), "b")).distinct()
    nearest = around.groupBy("at").agg(F.min("fp").alias("b")).hint("merge")
    across = around.join(nearest, "at").where("fp != b").select(F.col("fp").alias("a"), "b")
    return in_tasks.union(across).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The connected components of ``edges`` (``a``, ``b``): ``node`` and ``label``, its component's smallest node.

    In each round a node takes the smallest label among its neighbours, and then the label that this
    label has itself, so that the rounds grow with the logarithm of the longest path rather than its length.
    Links and labels grow with the rows they come from, so both sides of a join are sorted and never sent to every task.
    """
    both = stored(edges.union(edges.select("b", "a")), "edges")
    state = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(state.hint("merge"), both["b"] == state["node"]).groupBy("a").agg(F.min("label").alias("near"))
        spread = state.join(near.hint("merge"), state["node"] == near["a"]).select(
            "node", F.col("label").alias("before"), F.least("label", "near").alias("label")
        )
        jump = state.select(F.col("node").alias("label"), F.col("label").alias("onward")).hint("merge")
        state = stored(spread.join(jump, "label").select("node", "before", F.col("onward").alias("label")), "labels")
        if state.where("label < before").isEmpty():
            return state.select("node", "label")
        state = state.select("node", "label")


def near_duplicates(
    docs: DataFrame, words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id, fp, component_id`` (the smallest id in the group). Texts without
    words have fingerprint 0 and are linked like any other. Repeated rows are returned each. Rows without an
    id take part; a group in which no row has an id gets a null component.
    """
    marked = stored(fingerprints(docs, words, id_col, text_col), "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct")
    edges = stored(links(distinct, max_bits), "links")
    grouped = components(edges)
    named = distinct.join(grouped.hint("merge"), distinct["fp"] == grouped["node"], "left").select(
        "fp", "first", F.coalesce("label", "fp").alias("label")
    )
    smallest = named.groupBy("label").agg(F.min("first").alias("component_id")).hint("merge")
    groups = named.join(smallest, "label").select("fp", "component_id").hint("merge")
    return marked.join(groups, "fp").select("doc_id", "fp", "component_id")
