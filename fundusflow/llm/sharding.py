"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of cells. Every shard owns several cells (its virtual nodes); a row
belongs to the next virtual node clockwise from the cell of its key. Each shard has a capacity. What
overflows a full shard continues clockwise to the next shard with room, so that the loads are bounded
by construction and rows near their own shard stay there when shards are added.

Only the number of rows per cell reaches the driver, which is bounded by the number of cells. It plans
there which ranks of a cell go to which shard; the rows follow the plan in one window and one join
with the broadcast plan.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CELLS = 4096
#: Parts of a cell that are ranked apart, so that a key that many rows share is no single group.
PARTS = 16


def ring(shards: int, virtual_nodes: int, cells: int = CELLS) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    return sorted(
        (int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], "big") % cells, shard)
        for shard in range(shards)
        for node in range(virtual_nodes)
    )


def plan_ring(counts: dict[int, int], nodes: list[tuple[int, int]], capacity: list[int], parts: int = PARTS) -> list[tuple]:
    """Segments (unit, first rank, end rank, shard, first slot) that place all rows within capacity.

    A unit is a part of a cell. Rows take their own shard first; the overflow then moves on clockwise.
    """
    cells = [cell for cell, _ in nodes]
    used, segments, overflow = [0] * len(capacity), [], []

    def place(unit: int, start: int, end: int, shard: int) -> int:
        taken = min(end - start, capacity[shard] - used[shard])
        if taken:
            segments.append((unit, start, start + taken, shard, used[shard]))
            used[shard] += taken
        return start + taken

    for unit, count in sorted(counts.items()):
        home = bisect_left(cells, unit // parts) % len(nodes)
        if (start := place(unit, 0, count, nodes[home][1])) < count:
            overflow.append((unit, start, count, home))
    for unit, start, count, at in overflow:
        while start < count:
            at = (at + 1) % len(nodes)
            start = place(unit, start, count, nodes[at][1])
    return segments


def assign_shards(
    rows: DataFrame, key: str, shards: int = 24, slack: float = 0.0, virtual_nodes: int = 64, spread_by: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to every row.

    No shard holds more than ``1 + slack`` times the mean number of rows, rounded up; without slack, counts
    differ by one at most. Null keys share one place on the ring, as rows with equal keys do.
    ``spread_by`` names further columns that tell such rows apart, and ranks them in parallel.
    An empty table gives an empty result. Columns of the input named ``shard`` or ``slot`` are replaced, also
    where one of them is the key; names that start with ``_ring_`` are reserved.
    """
    cell = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(CELLS))
    part = F.pmod(F.xxhash64(key, *spread_by), F.lit(PARTS))
    placed = rows.withColumn("_ring_unit", (cell * PARTS + part).cast("int"))
    counts = {r["_ring_unit"]: r["count"] for r in placed.groupBy("_ring_unit").count().collect()}
    total = sum(counts.values())
    if slack:
        capacity = [int(-(-total * (1 + slack) // shards))] * shards
    else:
        capacity = [total // shards + (shard < total % shards) for shard in range(shards)]
    plan = rows.sparkSession.createDataFrame(
        plan_ring(counts, ring(shards, virtual_nodes), capacity),
        "_ring_unit int, _ring_first long, _ring_end long, shard int, _ring_slot long",
    )
    ranked = placed.withColumn("_ring_rank", F.row_number().over(Window.partitionBy("_ring_unit").orderBy(key, *spread_by)) - 1)
    inside = (F.col("_ring_rank") >= F.col("_ring_first")) & (F.col("_ring_rank") < F.col("_ring_end"))
    # The plan has one row per unit and a few more where shards fill up.
    return (
        ranked.drop("shard", "slot")
        .join(F.broadcast(plan), "_ring_unit")
        .where(inside)
        .withColumn("slot", F.col("_ring_slot") + F.col("_ring_rank") - F.col("_ring_first"))
        .drop("_ring_unit", "_ring_rank", "_ring_first", "_ring_end", "_ring_slot")
    )
