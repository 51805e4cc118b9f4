"""Documents dealt to shards by a consistent-hash ring with bounded loads.

Each shard owns many points of a ring. A document belongs to the next point clockwise of its own hash; when that
point's shard is full, it goes on clockwise to the next shard with room. A full shard holds its even part of the
rows, so shard sizes differ by one row at most, and only what overflows ever leaves its own shard.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The ring is cut into this many equal cells; rows are counted and placed by cell.
CELLS = 4096


def ring_owners(shards: int, points: int = 64) -> list[int]:
    """The shard that owns each cell: the one whose point is next clockwise. A new shard only takes cells over."""
    found = {int.from_bytes(hashlib.blake2b(f"{s}/{k}".encode(), digest_size=8).digest(), "big"): s
             for s in range(shards) for k in range(points)}
    places = sorted(found)
    return [found[places[bisect.bisect_left(places, cell * (2**64 // CELLS)) % len(places)]] for cell in range(CELLS)]


def fill_ring(owners: list[int], rows: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where each cell's rows go: (cell, first rank, last rank, shard, slot of the first) for every stretch of ranks.

    Rows take their own shard first; then, cell by cell, the rest take the next shards clockwise that have room.
    """
    total = sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, left, stretches = [0] * shards, list(rows), []

    def place(cell: int, shard: int) -> None:
        n = min(left[cell], room[shard] - used[shard])
        if n > 0:
            first = rows[cell] - left[cell]
            stretches.append((cell, first, first + n - 1, shard, used[shard]))
            used[shard] += n
            left[cell] -= n

    for cell, shard in enumerate(owners):
        place(cell, shard)
    for cell in range(len(owners)):
        step = cell
        while left[cell]:
            step = (step + 1) % len(owners)
            place(cell, owners[step])
    return stretches


def assign_shards(docs: DataFrame, shards: int = 40, points: int = 64) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot and grown_shard.

    ``size`` is the text's UTF-8 bytes plus 16 (a null text has none) and ``slot`` numbers a shard's rows from 0.
    Row counts of shards differ by one at most (``law`` is ``rows``), however long or alike the texts are;
    ``grown_shard`` is null, since room depends on all rows. Repeated rows each get a place of their own, null ids
    share one cell, an empty table gives no rows, and further columns of ``docs`` are ignored. The driver sees one
    count for each of the ring's cells, never rows.
    """
    cell = F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("string")), 52).cast("int")
    counts = dict(docs.groupBy(cell.alias("cell")).count().collect())
    stretches = docs.sparkSession.createDataFrame(
        fill_ring(ring_owners(shards, points), [counts.get(c, 0) for c in range(CELLS)], shards),
        "cell int, first long, last long, shard int, first_slot long")
    ranked = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), cell.alias("cell"),
    ).withColumn("rank", F.row_number().over(
        Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size")).cast("long") - 1)
    return ranked.join(stretches, (ranked["cell"] == stretches["cell"]) & F.col("rank").between(
        F.col("first"), F.col("last"))).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
