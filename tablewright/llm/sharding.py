"""Sharding on a consistent-hash ring with bounded loads.

Every row hashes to a point of a ring that is cut into cells. Each shard owns cells in many
places (its virtual nodes), and a cell without an owner belongs to the next owner clockwise.
A shard takes rows up to its capacity; rows that find it full go on clockwise to the next
shard with room. So the shards are balanced by construction, and when their number changes,
most rows stay with the owner of their cell.

Only DataFrame operations touch the rows. The walk around the ring needs no rows, only how
many each cell has, and its result is a table of at most a few ranges for each cell.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The fewest cells of a ring, and the virtual nodes of each shard.
CELLS, VIRTUAL_NODES = 4096, 64


def ring_cells(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> int:
    """Cells for so many shards: CELLS, doubled until each virtual node has four.

    Fibonacci hashing keeps n nodes at least 0.44 / n of the ring apart, so no two share a cell.
    """
    cells = CELLS
    while cells < 4 * shards * virtual_nodes:
        cells *= 2
    return cells


def ring_owners(shards: int, cells: int = CELLS, virtual_nodes: int = VIRTUAL_NODES) -> list[int]:
    """The shard that owns each cell. A shard's virtual nodes do not depend on the number of shards."""
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for k in range(virtual_nodes):
            # Fibonacci hashing spreads the nodes; a taken cell stays with the earlier shard.
            nodes.setdefault((shard * virtual_nodes + k + 1) * 0x9E3779B97F4A7C15 % 2 ** 64 * cells >> 64, shard)
    owners, owner = [0] * cells, nodes[min(nodes)]
    for cell in range(2 * cells - 1, -1, -1):  # the second lap settles the cells before the first node
        owner = nodes.get(cell % cells, owner)
        owners[cell % cells] = owner
    return owners


def walk_ring(rows_in: dict[int, int], shards: int, slack: float, owners: list[int]) -> list[dict]:
    """Deal the rows of every cell to shards: ranges of a cell's rows with their shard and first slot.

    Capacities are ``(1 + slack)`` times the mean, and exact without slack: they then differ
    by one at most and add up to the number of rows. In each cell the owner takes the cell's
    own rows first, then those that earlier shards had no room for, in their order.
    """
    total = sum(rows_in.values())
    if slack > 0:
        room = [math.ceil((1 + slack) * total / shards)] * shards
    else:
        room = [total // shards + (k < total % shards) for k in range(shards)]
    filled, ranges, waiting = [0] * shards, [], []
    for step in range(2 * len(owners)):  # after one lap nothing new comes, after two nothing waits
        cell = step % len(owners)
        shard = owners[cell]
        if step < len(owners) and rows_in.get(cell):
            waiting.insert(0, (cell, 0, rows_in[cell]))
        while waiting and filled[shard] < room[shard]:
            home, first, end = waiting.pop(0)
            cut = min(end, first + room[shard] - filled[shard])
            ranges.append({"cell": home, "first": first, "end": cut, "shard": shard, "slot": filled[shard]})
            filled[shard] += cut - first
            if cut < end:
                waiting.insert(0, (home, cut, end))
    if waiting:
        raise ValueError(f"{sum(end - first for _, first, end in waiting)} rows found no shard: some shards own no cell")
    return ranges


def assign_shards(rows: DataFrame, shards: int, slack: float = 0.0) -> DataFrame:
    """Give every row a ``shard`` from 0 on and a ``slot``, gapless from 0 within its shard.

    With no ``slack`` the shards' row counts differ by one at most; with more, a shard may hold
    that share above the mean and fewer rows leave their home. All columns decide a row's place
    and are returned, so pass those that name and describe the rows, and leave long texts to a
    join. Equal rows, nulls included, are counted as one group until they are dealt, so a row
    repeated a billion times costs one row of the sort; they fill neighbouring slots. An empty
    table gives an empty result. Columns named ``shard`` or ``slot`` are replaced.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    columns = [F.col(f"`{c}`") for c in names]
    point, cells = F.xxhash64(*columns), ring_cells(shards)
    # More cells divide each of the first ones, so rows keep their place on the ring when it grows.
    cell = (F.pmod(F.shiftrightunsigned(point, 13), F.lit(CELLS)) * (cells // CELLS)
            + F.pmod(F.shiftrightunsigned(point, 25), F.lit(cells // CELLS)))
    groups = (rows.groupBy(*columns).agg(F.count("*").alias("_copies"))
              .withColumns({"_point": point, "_cell": cell.cast("int")}))
    counts = {r._cell: r.n for r in groups.groupBy("_cell").agg(F.sum("_copies").alias("n")).collect()}
    dealt = walk_ring(counts, shards, slack, ring_owners(shards, cells))

    kind = "array<struct<cell:int,first:long,end:long,shard:int,slot:long>>"
    ranges = (rows.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(dealt)), kind)))
              .withColumnsRenamed({"cell": "_cell", "first": "_first", "end": "_end", "slot": "_slot"}))
    order = Window.partitionBy("_cell").orderBy("_point", *columns)
    placed = groups.withColumn("_until", F.sum("_copies").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    # The ranges are a few for each cell, whatever the number of rows, so they fit every task.
    here = F.greatest("_first", F.col("_until") - F.col("_copies"))
    return (placed.join(F.broadcast(ranges), "_cell").withColumn("_from", here).withColumn("_to", F.least("_end", "_until"))
            .where("_from < _to")
            .withColumn("_at", F.explode(F.sequence("_from", F.col("_to") - 1)))
            .select(*columns, "shard", (F.col("_slot") + F.col("_at") - F.col("_first")).alias("slot")))


def text_bytes(text: str = "text") -> Column:
    """The text's length in UTF-8; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
