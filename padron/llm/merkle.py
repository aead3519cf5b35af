"""Digest tree over a table's rows, with a proof of membership for each row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from padron.llm.text import stored, with_small

PROOF = "array<struct<place:int,others:string>>"
_STEP = pa.list_(pa.struct([("place", pa.int32()), ("others", pa.string())]))


def field(column: Column) -> Column:
    """A value as its length in bytes, a colon and its text; ``-`` for null."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' fields end to end, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*map(field, columns)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""

    def up(node: Column, step: Column) -> Column:
        cut = step["place"] * 64
        return F.sha2(F.concat(step["others"].substr(F.lit(1), cut), node, step["others"].substr(cut + 1, F.lit(2**31 - 1) - cut)), 256)

    return F.aggregate(proof, leaf, up)


def level_sizes(size: int, fan: int) -> list[int]:
    """Number of nodes on each level, from the leaves to the root."""
    sizes = [size]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // fan))
    return sizes


def missing_nodes(places: Iterable[int], level: int, size: int, fan: int) -> Iterator[tuple[int, int]]:
    """``(level, place)`` of the fewest nodes that lead from the given ones to the root.

    Nodes that can be derived from the given ones are not among them, and one
    that several of them need is named once.
    """
    own = sorted(set(places))
    for at, nodes in enumerate(level_sizes(size, fan)[level:-1], level):
        above = sorted({place // fan for place in own})
        known = set(own)
        for parent in above:
            for place in range(parent * fan, min(parent * fan + fan, nodes)):
                if place not in known:
                    yield at, place
        own = above


def _parents(nodes: dict[int, str], size: int, fan: int) -> dict[int, str]:
    """The nodes above those whose whole run is known; ``size`` is the number of nodes on their level."""
    found = {}
    for parent in {place // fan for place in nodes}:
        run = [nodes.get(place) for place in range(parent * fan, min(parent * fan + fan, size))]
        if None not in run:
            found[parent] = hashlib.sha256("".join(run).encode()).hexdigest()
    return found


def _numbered(leaves: DataFrame) -> DataFrame:
    """Adds each leaf's ``place`` in its tree, from 0, and the tree's ``size``.

    The rows are dealt into ranges of their whole order and numbered there; the
    ranges' sizes, one row per range and tree, give the places before them.
    """
    ranged = leaves.repartitionByRange("tree", "key", "leaf").sortWithinPartitions("tree", "key", "leaf")
    ranged = stored(ranged.withColumn("number", F.monotonically_increasing_id()), "leaves").withColumn("part", F.expr("number >> 33"))
    parts = ranged.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    placed = with_small(ranged, stored(parts, "ranges"), ["tree", "part"])
    return placed.withColumn("place", F.col("number") + F.col("shift")).drop("number", "part", "shift")


def _upper_nodes(leaves: DataFrame, fan: int, depth: int) -> DataFrame:
    """``tree, size, level, place, digest`` of the tops of all blocks and of every node above them.

    A block is ``fan ** depth`` nodes in a row; each pass works ``depth`` levels up.
    """
    wide = fan**depth
    schema = "tree string, size long, level int, place long, digest string"

    def climb(block: pa.Table) -> pa.Table:
        tree, size, level = (block[name][0].as_py() for name in ("tree", "size", "level"))
        nodes, rows = dict(zip(block["place"].to_pylist(), block["digest"].to_pylist())), []
        sizes = level_sizes(size, fan)
        for at in range(level, min(level + depth, len(sizes) - 1)):
            nodes = _parents(nodes, sizes[at], fan)
            if at + 1 >= depth or at + 2 == len(sizes):
                rows += [(tree, size, at + 1, place, digest) for place, digest in nodes.items()]
        return pa.Table.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.string()))],
            names=["tree", "size", "level", "place", "digest"])

    nodes = leaves.select("tree", "size", F.lit(0).alias("level"), "place", F.col("leaf").alias("digest"))
    found, level = nodes.where("size = 1"), 0
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        left = nodes.where((F.col("level") == level) & (F.col("size") > fan**level))
        nodes = stored(left.groupBy("tree", F.expr(f"place div {wide}")).applyInArrow(climb, schema), "nodes")
        found, level, largest = found.union(nodes), level + depth, -(-largest // wide)
    return found


def prove(leaves: DataFrame, fan: int, depth: int) -> DataFrame:
    """``leaf, row, tree, root, proof`` for leaves ``tree, key, leaf, row``.

    The leaves of a tree stand in the order of ``key``, equal ones by digest.
    Runs of ``fan`` nodes are hashed together until one is left.  A step of a
    proof holds the run's other digests end to end and the own node's ``place``
    among them.

    Leaves are handled in blocks of ``fan ** depth``.  Each block names the
    fewest nodes that it lacks, gets them at once, derives the nodes that its
    rows share and writes out the proof of every row.
    """
    wide = fan**depth
    placed = _numbered(leaves)
    upper = stored(_upper_nodes(placed, fan, depth), "nodes")

    def lack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(tree, place, *node) for tree, size, place in zip(*(batch[n].to_pylist() for n in ("tree", "size", "place")))
                    for node in missing_nodes([place], depth, size, fan)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 4, (pa.string(), pa.int64(), pa.int32(), pa.int64()))],
                names=["tree", "block", "level", "place"])

    tops = upper.where((F.col("level") == depth) & (F.col("size") > wide)).select("tree", "size", "place")
    wanted = tops.mapInArrow(lack, "tree string, block long, level int, place long")
    fetched = with_small(wanted, upper.drop("size"), ["tree", "level", "place"]).select("tree", "block", "level", "place", "digest")
    placed = placed.withColumn("block", F.expr(f"place div {wide}"))

    def expand(block: pa.Table, others: pa.Table) -> pa.Table:
        places, sizes = block["place"].to_pylist(), level_sizes(block["size"][0].as_py(), fan)
        levels: list[dict[int, str]] = [dict(zip(places, block["leaf"].to_pylist()))]
        given: dict[int, dict[int, str]] = {}
        for level, place, digest in zip(*(others[name].to_pylist() for name in ("level", "place", "digest"))):
            given.setdefault(level, {})[place] = digest
        for level, size in enumerate(sizes[:-1]):
            levels[level] |= given.get(level, {})
            levels.append(_parents(levels[level], size, fan))
        ways: dict[int, list[dict]] = {0: []}
        for level in range(len(sizes) - 2, -1, -1):
            below = {}
            for parent, way in ways.items():
                run = [levels[level].get(place) for place in range(parent * fan, min(parent * fan + fan, sizes[level]))]
                if None not in run:
                    for i in range(len(run)):
                        below[parent * fan + i] = [{"place": i, "others": "".join(run[:i] + run[i + 1 :])}, *way]
            ways = below
        root = levels[-1][0]
        return block.select(["leaf", "row", "tree"]).append_column("root", pa.array([root] * len(places))).append_column(
            "proof", pa.array([ways[place] for place in places], _STEP))

    kinds = StructType([*leaves.select("leaf", "row", "tree").schema, *StructType.fromDDL(f"root string, proof {PROOF}")])
    by_block = lambda df: df.groupBy("tree", "block")
    return by_block(placed).cogroup(by_block(fetched)).applyInArrow(expand, kinds)


def dataset_manifest(rows: DataFrame, tree: Column, key: Column, leaf: Column, fan: int = 8, depth: int = 4) -> DataFrame:
    """The rows with ``leaf``, ``subroot``, ``root`` and ``proof``, to show later that a row belongs to the table.

    ``leaf`` is the digest of a row, ``tree`` the name of its tree, where the
    leaves stand in the order of ``key``.  The roots of all trees are the leaves
    of one more, in the order of their names (null first), whose root stands for the
    whole table; a proof leads through both, see ``folded``.

    Repeated rows each have a leaf of their own, and an empty table gives no
    rows.  Columns with the names of the added ones are replaced, all others
    are kept and pass through two shuffles: select what is needed first.
    """
    leaves = rows.select(field(tree).alias("tree"), tree.alias("name"), key.alias("key"), leaf.alias("leaf"), F.struct("*").alias("row"))
    names = stored(leaves.select("tree", "name").distinct(), "trees")
    own = stored(prove(leaves.drop("name"), fan, depth).withColumnRenamed("root", "subroot"), "proofs")
    tops = with_small(own.select("tree", "subroot").distinct(), names, "tree").select(
        F.lit("").alias("tree"), F.col("name").alias("key"), F.col("subroot").alias("leaf"), F.struct("tree").alias("row"))
    above = prove(tops, fan, depth).select("row.tree", "root", F.col("proof").alias("rest"))
    added = ("leaf", "subroot", "root", "proof")
    return with_small(own, stored(above, "roots"), "tree").select(
        *[F.col("row")[c].alias(c) for c in rows.columns if c not in added],
        "leaf", "subroot", "root", F.concat("proof", "rest").alias("proof"))
