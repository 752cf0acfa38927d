"""Packing of tokenised documents into fixed-length sequences, best-two-fit.

A sequence is first filled greedily, always with the longest piece that still fits. If a gap is left,
its shortest piece is taken out again and replaced by the two unpacked pieces that fill the larger
gap most tightly, provided that they fill it better than the piece did.

Pieces are dealt by hash into blocks of about equal size and each block is packed by itself. A block
makes thousands of sequences, of which only the last few have room, so that blocks cost next to
nothing in sequences while any number of them can run at once.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundusflow.llm.bpe import encoder, read_tokenizer
from fundusflow.llm.common import column_bytes, stored
from fundusflow.operators.arrow_rows import in_slices

PIECE_COLUMNS = "doc_id {kind}, piece int, start long, length long, ids_crc32 long"


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode whole texts, append ``end_id`` and cut only documents longer than ``capacity``.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32`` (checksum of the ids as
    little-endian unsigned 32-bit integers). A null or empty text is the single id ``end_id``.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = encoder(vocabulary.value)
        for batch in in_slices(batches, 1000):
            owners, rows = [], []
            for owner, ids in enumerate(worker.encode(column_bytes(batch, "text"))):
                data = ids.tobytes() + end_id.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at : at + 4 * capacity]
                    owners.append(owner)
                    rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True)
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int32())), *map(pa.array, columns, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return rows.mapInArrow(cut, PIECE_COLUMNS.format(kind=rows.schema["doc_id"].dataType.simpleString()))


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; every length is from 1 to ``capacity``."""
    waiting: dict[int, list[int]] = {}
    for index in np.argsort(lengths, kind="stable")[::-1].tolist():
        waiting.setdefault(int(lengths[index]), []).append(index)
    sizes = sorted(waiting)
    left = np.array(sizes)  # the same lengths, for searching all at once
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(size: int) -> int:
        nonlocal left
        index = waiting[size].pop()
        if not waiting[size]:
            at = bisect_right(sizes, size) - 1
            del sizes[at], waiting[size]
            left = np.delete(left, at)
        return index

    number = 0
    while sizes:
        packed, gap = [], capacity
        while sizes and sizes[0] <= gap:
            size = sizes[bisect_right(sizes, gap) - 1]
            packed.append((size, take(size)))
            gap -= size
        if gap and len(sizes):
            shortest, index = packed[-1]
            pair = _tightest_pair(left, waiting, shortest + gap)
            if sum(pair) > shortest:
                packed[-1:] = [(size, take(size)) for size in pair]
                if shortest not in waiting:
                    at = bisect_right(sizes, shortest)
                    sizes.insert(at, shortest)
                    left = np.insert(left, at, shortest)
                    waiting[shortest] = []
                waiting[shortest].append(index)
        at = 0
        for size, index in packed:
            sequence[index], offset[index] = number, at
            at += size
        number += 1
    return sequence, offset


def _tightest_pair(left: np.ndarray, waiting: dict[int, list[int]], room: int) -> tuple[int, ...]:
    """The two waiting lengths with the largest sum up to ``room``; empty if no two fit."""
    shorter = left[left <= room // 2]
    if not len(shorter):
        return ()
    partner = left[np.searchsorted(left, room - shorter, side="right") - 1]
    # The same length twice needs two pieces of it.
    alone = np.array([s == p and len(waiting[s]) < 2 for s, p in zip(shorter.tolist(), partner.tolist(), strict=True)])
    sums = np.where(alone, 0, shorter + partner)
    best = int(sums.argmax())
    return (int(partner[best]), int(shorter[best])) if sums[best] else ()


def pack(pieces: DataFrame, capacity: int = 4096, block_rows: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``capacity``.

    Sequences hold whole pieces without gaps between them. Repeated rows are packed each. An empty
    table gives an empty result. ``pieces`` is stored first, as it is counted and then read again.
    """
    pieces = stored(pieces, "pieces")
    blocks = -(-pieces.count() // block_rows) or 1

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_two_fit(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="block").assign(sequence_id=(key[0] << 32) + sequence, offset=offset)

    schema = StructType([*pieces.schema.fields]).add("sequence_id", "long").add("offset", "long")
    return (
        pieces.withColumn("block", F.pmod(F.xxhash64(*pieces.columns), F.lit(blocks)))
        .groupBy("block")
        .applyInPandas(packed, schema)
    )
