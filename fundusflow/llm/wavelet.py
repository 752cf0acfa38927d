"""Token shards as wavelet matrices.

A shard file holds the ids of consecutive documents as a wavelet matrix: one plane of bits per binary
digit of the ids, each plane ordered stably by the digits before it. With the running counts of set
bits stored beside the planes, one compressed file answers which token stands
at a place, how often a token occurs before it, and where its n-th occurrence is.

Layout, little-endian: magic, then unsigned 64-bit numbers of tokens, planes and documents; documents'
first token (64-bit each, one more than documents); for each plane its zeros and the size of its compressed bits
(64-bit each), the running counts (32-bit, one per block of 512 bits and one more) and the packed bits as a Zstandard frame.
Frequent tokens give long runs of bits in the later planes, which compress well.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundusflow.llm.bpe import encoder, read_tokenizer
from fundusflow.llm.common import column_bytes, stored
from fundusflow.operators.arrow_rows import in_slices
from fundusflow.session import work_dir
from fundusflow.sources.storage import open_filesystem, qualified

MAGIC = b"WAVELET2"
BLOCK = 512
CODEC = pa.Codec("zstd")


class WaveletMatrix:
    """A sequence of ids with rank and select."""

    def __init__(self, planes: list[np.ndarray], counts: list[np.ndarray], zeros: list[int], length: int, starts: np.ndarray):
        self.planes, self.counts, self.zeros, self.length, self.starts = planes, counts, zeros, length, starts

    @classmethod
    def build(cls, ids: np.ndarray, starts: np.ndarray, digits: int) -> WaveletMatrix:
        planes, counts, zeros = [], [], []
        ids = np.asarray(ids).astype("<u2" if digits <= 16 else "<u4")
        for digit in reversed(range(digits)):
            bits = ids & ids.dtype.type(1 << digit) != 0
            packed = np.packbits(np.pad(bits, (0, -len(bits) % BLOCK)), bitorder="little")
            in_block = np.bitwise_count(packed.view("<u8")).reshape(-1, BLOCK // 64).sum(axis=1, dtype=np.int64)
            planes.append(packed)
            counts.append(np.concatenate([[0], np.cumsum(in_block)]).astype("<u4"))
            zeros.append(len(bits) - int(counts[-1][-1]))
            ids = ids.take(np.concatenate([np.flatnonzero(~bits), np.flatnonzero(bits)]))  # faster than masks
        return cls(planes, counts, zeros, len(ids), np.asarray(starts, "<u8"))

    def to_bytes(self) -> bytes:
        head = np.array([self.length, len(self.planes), len(self.starts) - 1], "<u8").tobytes()
        planes = []
        for zeros, counts, bits in zip(self.zeros, self.counts, self.planes, strict=True):
            packed = CODEC.compress(bits.tobytes(), asbytes=True)
            planes += [np.array([zeros, len(packed)], "<u8").tobytes(), counts.tobytes(), packed]
        return b"".join([MAGIC, head, self.starts.tobytes(), *planes])

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:8] != MAGIC:
            raise ValueError("not a wavelet matrix file")
        length, digits, documents = np.frombuffer(data, "<u8", 3, 8).tolist()
        starts, at = np.frombuffer(data, "<u8", documents + 1, 32), 32 + 8 * (documents + 1)
        blocks = -(-length // BLOCK)
        planes, counts, zeros = [], [], []
        for _ in range(digits):
            zero, size = np.frombuffer(data, "<u8", 2, at).tolist()
            zeros.append(zero)
            counts.append(np.frombuffer(data, "<u4", blocks + 1, at + 16))
            at += 20 + 4 * blocks
            planes.append(np.frombuffer(CODEC.decompress(data[at : at + size], blocks * BLOCK // 8), np.uint8))
            at += size
        return cls(planes, counts, zeros, length, starts)

    def _ones(self, plane: int, end: int) -> int:
        """Set bits before ``end``."""
        block, bits = divmod(end, BLOCK)
        part = self.planes[plane][block * BLOCK // 8 :]
        ones = int(self.counts[plane][block]) + int(np.bitwise_count(part[: bits // 8]).sum())
        return ones + (int(part[bits // 8]) & ((1 << bits % 8) - 1)).bit_count() if bits % 8 else ones

    def access(self, place: int) -> int:
        """The token at a place."""
        if not 0 <= place < self.length:
            raise IndexError(place)
        token = 0
        for plane, zeros in enumerate(self.zeros):
            bit = int(self.planes[plane][place >> 3]) >> (place & 7) & 1
            ones = self._ones(plane, place)
            place = zeros + ones if bit else place - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for plane, zeros in enumerate(self.zeros):
            a, b = self._ones(plane, start), self._ones(plane, end)
            start, end = (zeros + a, zeros + b) if token >> (len(self.planes) - 1 - plane) & 1 else (start - a, end - b)
        return start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before ``end``."""
        if not 0 <= token < 1 << len(self.planes):
            return 0
        start, end = self._range(token, self.length if end is None else end)
        return end - start

    def select(self, token: int, n: int) -> int:
        """The place of a token's n-th occurrence, from 0."""
        start, end = self._range(token, self.length) if 0 <= token < 1 << len(self.planes) else (0, 0)
        if not 0 <= n < end - start:
            raise IndexError(n)
        place = start + n  # among the ids as the last plane leaves them; each plane leads one order back
        for plane in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - plane) & 1
            place = self._place(plane, bit, place - self.zeros[plane] if bit else place)
        return place

    def _place(self, plane: int, bit: int, n: int) -> int:
        """The place of the n-th set (or unset) bit, from 0: its block by the running counts, then the bit in it."""
        counts = self.counts[plane]

        def before(block: int) -> int:
            return int(counts[block]) if bit else block * BLOCK - int(counts[block])

        block = bisect_right(range(len(counts)), n, key=before) - 1
        bits = np.unpackbits(self.planes[plane][block * BLOCK // 8 : (block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == bit)[n - before(block)])

    def tokens(self) -> np.ndarray:
        """All ids in order, undoing one plane after the other."""
        ids = np.zeros(self.length, np.uint32)
        for digit, plane in enumerate(reversed(range(len(self.planes)))):
            bits = np.unpackbits(self.planes[plane], count=self.length, bitorder="little").astype(bool)
            before = np.empty_like(ids)
            unset, set_ = np.flatnonzero(~bits), np.flatnonzero(bits)  # faster than masks
            before[unset], before[set_] = ids[: self.zeros[plane]], ids[self.zeros[plane] :] | np.uint32(1 << digit)
            ids = before
        return ids


def write_shards(
    docs: DataFrame, tokenizer_path: str, folder: str | None = None, end_id: int = 2, shard_tokens: int = 2_000_000,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Encode whole texts, append ``end_id`` to each, and write them to shard files in ascending order of their ids.

    Returns one row per shard: ``part, shard`` (their order), ``path``, ``doc_ids`` (array, in order), ``n_tokens`` and
    ``start`` (ids in all shards before it). A file that a lost or repeated task left behind is not listed. A null or
    empty text is the single id ``end_id``; rows without an id come first; repeated rows are written each.
    ``folder`` defaults to a new one under the checkpoint folder.
    """
    spark = docs.sparkSession
    root = qualified(spark, folder or work_dir(spark, "tokens"))
    vocabulary = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    kind = docs.schema[id_col].dataType.simpleString()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = encoder(vocabulary.value)
        digits = max(end_id, len(worker.tokens) - 1).bit_length()
        files, base = open_filesystem(root)
        files.create_dir(base, recursive=True)
        owners, held, shard = [], [], 0

        def flush() -> pa.RecordBatch:
            starts = np.concatenate([[0], np.cumsum([len(ids) for ids in held])])
            name = f"{uuid.uuid4().hex}.tokens"
            with files.open_output_stream(f"{base}/{name}") as out:
                out.write(WaveletMatrix.build(np.concatenate(held), starts, digits).to_bytes())
            ids = pa.array([pa.concat_arrays(owners).to_pylist()], pa.list_(owners[0].type))
            columns = [pa.array([shard], pa.int32()), pa.array([f"{root}/{name}"]), ids, pa.array([int(starts[-1])])]
            return pa.RecordBatch.from_arrays(columns, ["shard", "path", "doc_ids", "n_tokens"])

        for batch in in_slices(batches, 500):
            owners.append(batch.column(0))
            held += [np.append(ids, np.uint32(end_id)) for ids in worker.encode(column_bytes(batch, "text"))]
            if sum(map(len, held)) >= shard_tokens:
                yield flush()
                owners, held, shard = [], [], shard + 1
        if held:
            yield flush()

    ordered = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")).repartitionByRange("doc_id")
    written = ordered.sortWithinPartitions("doc_id").mapInArrow(
        write, f"shard int, path string, doc_ids array<{kind}>, n_tokens long"
    )
    shards = stored(written.select(F.spark_partition_id().alias("part"), "*"), "shards")
    # One total per range of documents; the starts inside a range are running sums.
    totals, start = [], 0
    for row in shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect():
        totals.append((row["part"], start))
        start += row["n"]
    before = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (
        shards.join(F.broadcast(spark.createDataFrame(totals, "part int, first long")), "part")
        .withColumn("start", F.col("first") + F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
        .drop("first")
    )


def read_shards(shards: DataFrame) -> DataFrame:
    """Read every document back from the shard files: ``doc_id``, ``start`` (place among all ids) and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers.
    """
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in in_slices([batch], 1)):
            files, path = open_filesystem(row.column("path")[0].as_py())
            with files.open_input_stream(path) as source:
                matrix = WaveletMatrix.from_bytes(source.read())
            offsets = pa.py_buffer((4 * matrix.starts).astype(np.int32))
            ids = pa.Array.from_buffers(pa.binary(), len(matrix.starts) - 1, [None, offsets, pa.py_buffer(matrix.tokens())])
            start = pa.array(matrix.starts[:-1].astype(np.int64) + row.column("start")[0].as_py())
            columns = [row.column("doc_ids").flatten(), start, ids]
            yield from in_slices([pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])], 1000)

    # One shard is a task's worth of work.
    spread = shards.select("path", "doc_ids", "start").repartition(max(1, min(shards.count(), 10_000)))
    return spread.mapInArrow(read, f"doc_id {kind}, start long, ids binary")
