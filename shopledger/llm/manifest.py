"""A Merkle manifest of a dataset: one root hash that stands for all rows, and for each row a proof that it belongs.

The rows of each group form a tree, and the roots of the groups form one more. Every FAN neighbours are hashed into a
node above them. Only every second level is stored, in blocks of FAN * FAN neighbours. A proof needs the levels between
too: each block regenerates its own from what is stored, emits the siblings, and forgets them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.texts import once, stored

#: Nodes hashed into one, and levels from one stored level to the next.
FAN, LEVELS = 16, 2
BLOCK = FAN**LEVELS
_PROOF = "array<struct<left:string,right:string>>"


@dataclass(frozen=True)
class Manifest:
    """``rows`` and ``groups``: the stored levels of the groups' trees and of the tree of groups, lowest first."""

    rows: list[DataFrame]
    groups: list[DataFrame]
    root: str | None


def row_hash(*fields: str | Column) -> Column:
    """The SHA-256 of a row's fields: each its length in bytes, a colon and its text; a null is a hyphen."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf's hash and the siblings in its proof; it differs if the row was changed."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def _above(size: Column, levels: int) -> Column:
    """How many nodes a tree of ``size`` leaves has some levels higher."""
    return F.ceil(size / FAN**levels)


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, key, hash, data) with their position in the tree by key, and the tree's size.

    Rows are sorted across tasks; a task learns how many rows of a tree the tasks before it hold, so large trees are
    spread like small ones.
    """
    at = F.col("at").bitwiseAND((1 << 33) - 1)
    rows = stored(rows.repartitionByRange("tree", "key", "hash").sortWithinPartitions("tree", "key", "hash").select(
        "tree", "hash", "data", F.monotonically_increasing_id().alias("at")), "sorted-hashes").withColumn(
        "part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    parts = rows.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min(at).alias("first")).select(
        "tree", "part", F.sum("n").over(tree).alias("size"),
        (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("ahead"))
    return rows.join(parts, ["tree", "part"]).select("tree", "size", (F.col("ahead") + at).alias("position"), "hash", "data")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Neighbouring nodes of a tree together in one row, in order."""
    return nodes.groupBy("tree", "size", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("position", "hash", "data"))).alias("nodes"))


def _with_interior(blocks: DataFrame) -> DataFrame:
    """``blocks`` with the hashes of their own levels, level_0 (the stored one) to level_LEVELS.

    A tree that has come down to one node stays as it is.
    """
    blocks = blocks.withColumn("level_0", F.col("nodes.hash"))
    for k in range(LEVELS):
        nodes = F.col(f"level_{k}")
        runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FAN).cast("int")),
                           lambda run: F.sha2(F.array_join(F.slice(nodes, run * FAN + 1, FAN), ""), 256))
        blocks = blocks.select("*", once(F.when(_above(F.col("size"), k) > 1, runs).otherwise(nodes)).alias(f"level_{k + 1}"))
    return blocks


def _grow(rows: DataFrame, what: str) -> tuple[list[DataFrame], DataFrame]:
    """The stored levels above ``rows``, and the root (tree, hash) of each tree."""
    nodes, levels = _placed(rows), []
    size = None
    while not levels or size > BLOCK:
        levels.append(stored(_blocks(nodes), f"{what}-{len(levels)}"))
        size = (levels[0].agg(F.max("size")).first()[0] or 0) if size is None else -(-size // BLOCK)
        nodes = _with_interior(levels[-1]).select(
            "tree", _above(F.col("size"), LEVELS).alias("size"), F.col("block").alias("position"),
            F.get(f"level_{LEVELS}", F.lit(0)).alias("hash"), F.lit(None).cast("string").alias("data"))
    return levels, nodes.select("tree", "hash")


def _siblings(k: int, place: Column) -> Column:
    """The proof's entry at one level of a block: the hashes of the run around the node, before and after it."""
    nodes, own = F.col(f"level_{k}"), F.floor(place / FAN**k).cast("int")
    left, right = F.slice(nodes, own - own % FAN + 1, own % FAN), F.slice(nodes, own + 2, FAN - 1 - own % FAN)
    return F.when(_above(F.col("size"), k) > 1, F.array(F.struct(
        F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right")))).otherwise(F.array().cast(_PROOF))


def _descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """data, root and proof of every leaf, from the ``roots`` (tree, root, proof) down."""
    above = roots.withColumn("block", F.lit(0).cast("long"))
    # Blocks are small and their proofs large, so Spark would give all blocks to a few tasks.
    tasks = int(roots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for blocks in reversed(levels):
        blocks = _with_interior(blocks.repartition(tasks, "tree", "block").join(above.hint("shuffle_hash"), ["tree", "block"]))
        above = blocks.select("tree", "root", F.inline(F.transform("nodes", lambda node, place: F.struct(
            node["position"].alias("block"), node["data"].alias("data"),
            F.concat(*[_siblings(k, place) for k in range(LEVELS)], F.col("proof")).alias("proof")))))
    return above.select("data", "root", "proof")


def build_manifest(rows: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> Manifest:
    """The manifest of ``rows``, of which ``leaf`` is the hash. Groups are ordered by name, in bytes, a null first.

    All columns of ``rows`` are stored with it, so leave out texts. Rows with equal ``order`` stand in the order of their
    hashes; nulls come first. An empty table has no root.
    """
    rows = stored(rows, "hashed-rows")  # sorting reads its input twice
    # A null group needs a name that joins.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    levels, roots = _grow(rows.select(name.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("hash"),
                                      F.struct(*rows.columns).alias("data")), "row-hashes")
    top, root = _grow(roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "hash",
                                   F.struct("tree", F.col("hash").alias("root")).alias("data")), "group-hashes")
    found = root.first()
    return Manifest(levels, top, found and found["hash"])


def prove_rows(manifest: Manifest) -> DataFrame:
    """Every row of the manifest with subroot (its group's root), root and proof: for each level, lowest first, the
    hashes left and right of its own node, joined. Columns of these three names give way."""
    start = manifest.groups[-1].select("tree").distinct().select(
        "tree", F.lit(manifest.root).alias("root"), F.array().cast(_PROOF).alias("proof"))
    roots = _descend(manifest.groups, start).select("data.tree", "data.root", "proof")
    rows = _descend(manifest.rows, roots)
    names = rows.schema["data"].dataType.names
    return rows.select(*[F.col("data")[n].alias(n) for n in names if n not in ("subroot", "root", "proof")],
                       F.col("root").alias("subroot"), F.lit(manifest.root).alias("root"), "proof")
