"""Exact de-duplication by a tree merge of sorted digest runs.

Rows are dealt into runs by a hash of their id. A run holds each digest once, in order, with its number of rows and the id
that stays. Runs are then exchanged in binomial rounds: in each, a run whose number has the next bits set goes to the run
without them, which merges what it gets with its own, digest by digest, again keeping one entry for equal ones. A single
run is left at the end. Every run is cut into parts by a hash of its digests; the trees of the parts are merged side by side.

Copies of one text, however many, are thus combined in small steps, and the result goes back to the rows by (digest, run),
so that no task receives a whole group.

Digests are made of several columns, such as a hash and the length. Entries merge only if all of them agree, at every level.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundusflow.llm.common import stored

#: Entries of one part of all runs together, about.
PART_ENTRIES = 10_000


def _place(value: Any) -> tuple:
    """Orders ids of any type like Spark does: nulls first, structs by their fields."""
    if value is None:
        return ()
    return tuple(map(_place, value.values())) if isinstance(value, dict) else (value,)


def merge_sorted(runs: Iterable[list[dict]], keep: str) -> list[dict]:
    """Merge runs of entries (digest, keep_id, group_size), each sorted by digest, into one."""
    merged: list[dict] = []
    for entry in heapq.merge(*runs, key=lambda e: tuple(e["digest"].values())):
        if not merged or merged[-1]["digest"] != entry["digest"]:
            merged.append(entry)
            continue
        last = merged[-1]
        last["group_size"] += entry["group_size"]
        own, other = last["keep_id"], entry["keep_id"]
        if own is None or (other is not None and (_place(other) < _place(own)) == (keep == "smallest")):
            last["keep_id"] = other
    return merged


def merge_runs(
    rows: DataFrame, digest: list[str], id_col: str, keep: str = "smallest", runs: int = 256, fan: int = 16
) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` to each row: the id that stays of its equals, and their number.

    ``digest`` columns must not be null. Rows without an id count in their group, and are named as the
    one that stays (null) only if no other row of the group has an id. ``rows`` is read three times.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    rows = rows.withColumn("_run", F.pmod(F.xxhash64(id_col), F.lit(runs)).cast("int"))
    first = stored(rows.groupBy(*digest, "_run").agg(best(id_col).alias("keep_id"), F.count("*").alias("group_size")), "runs")
    parts = -(-first.count() // PART_ENTRIES)
    entry = F.struct(F.struct(*digest).alias("digest"), "keep_id", "group_size")
    level = (
        first.withColumn("_part", F.pmod(F.xxhash64(*digest), F.lit(max(parts, 1))))
        .groupBy("_part", "_run")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )

    def merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                exchanged = batch.column("runs").slice(row, 1)
                entries = merge_sorted(exchanged[0].as_py(), keep)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(row, 1).select(["_part", "_run"]).columns, pa.array([entries], exchanged.type.value_type)],
                    ["_part", "_run", "entries"],
                )

    schema = level.schema
    while runs > 1:
        runs = -(-runs // fan)
        level = level.groupBy("_part", F.floor(F.col("_run") / fan).cast("int").alias("_run")).agg(F.collect_list("entries").alias("runs"))
        level = level.mapInArrow(merged, schema)
    last = level.select(F.explode("entries").alias("entry")).select("entry.digest.*", "entry.keep_id", "entry.group_size")
    of_run = first.select(*digest, "_run").join(last, digest)
    return rows.join(of_run, [*digest, "_run"]).drop("_run")


def text_digests(docs: DataFrame, id_col: str = "doc_id", text: Column | None = None) -> DataFrame:
    """``doc_id``, ``sha256`` (binary) and ``n_bytes`` of each text; null counts as empty."""
    text = F.coalesce(docs["text"] if text is None else text, F.lit(""))
    return docs.select(
        docs[id_col].alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("sha256"), F.octet_length(text).alias("n_bytes")
    )


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text: Column | None = None, keep: str = "largest") -> DataFrame:
    """Find documents with identical texts, and which of each group stays.

    Returns one row per input row: ``doc_id, sha256, n_bytes, keep_id, group_size, kept``. Texts are compared
    unchanged unless ``text`` gives a normalised form. Null and empty texts equal each other. Rows that
    repeat both id and text of the one that stays are all marked as kept.
    """
    digests = stored(text_digests(docs, id_col, text), "digests")
    return merge_runs(digests, ["sha256", "n_bytes"], "doc_id", keep).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))
    )
