"""A Merkle tree over documents, and proofs that single documents belong to it.

Each document is a leaf: the digest of its fields. Documents with the same value of a
group column (such as their language) form a tree, in which every FAN_OUT consecutive
nodes have their digest as parent, and the trees' roots form another tree in the same
way. Its root stands for the whole data set.

A proof gives what is needed to get from one leaf to the root: the digests of its
siblings, level by level. All documents are proved at once, as octopus multiproofs:

1. Leaves lie in partitions of BLOCK consecutive ones of a tree. Each partition works out
   the least set of nodes that it can't derive from its own leaves (missing_nodes).
2. It fetches these nodes once, for all its leaves, by a join on their coordinates.
3. It derives the nodes that its leaves share, and takes each leaf's own proof from them.

Trees are built and positions counted in parts, too: no task holds more than BLOCK nodes
of a tree, whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficsentry.operators.ordering import with_positions
from trafficsentry.session import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8
BLOCK_LEVELS = 3
BLOCK = FAN_OUT**BLOCK_LEVELS
# The tree whose leaves are the roots of all others.
TOP = -1

_NODE = pa.schema([("tree", pa.int64()), ("level", pa.int32()), ("place", pa.int64()), ("digest", pa.string())])
_NODE_TYPES = "tree long, level int, place long, digest string"
_WANTED = pa.schema([("tree", pa.int64()), ("block", pa.int64()), ("of_tree", pa.int64()), ("level", pa.int32()), ("place", pa.int64())])


def leaf_digest(values: list[Column]) -> Column:
    """The digest of a row's values: '-' for a null, else its length in bytes, a colon and the value as text."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def height(leaves: int) -> int:
    """The number of levels above the leaves."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN_OUT), levels + 1
    return levels


def missing_nodes(held: np.ndarray, leaves: int, level: int = 0) -> list[tuple[int, int]]:
    """The nodes (level, place) that are needed to reach the root of a tree from the held nodes of a level.

    held are ascending places; leaves is the number of nodes on their level.
    """
    missing = []
    while leaves > 1:
        above = np.unique(held // FAN_OUT)
        runs = (above[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        missing += [(level, place) for place in np.setdiff1d(runs[runs < leaves], held, assume_unique=True).tolist()]
        held, leaves, level = above, -(-leaves // FAN_OUT), level + 1
    return missing


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _run(nodes: dict, tree: int, level: int, place: int) -> list[str]:
    """The digests of a node and its siblings, in order. Only a tree's last run is shorter than the others."""
    begin, found = place - place % FAN_OUT, []
    while len(found) < FAN_OUT and (node := nodes.get((tree, level, begin + len(found)))) is not None:
        found.append(node)
    return found


def _derive(nodes: dict, tree: int, places: list[int], leaves: int, level: int = 0, levels: int = 99) -> None:
    """Adds the nodes above the given ones, up to the root or for so many levels."""
    while leaves > 1 and levels:
        above = sorted({place // FAN_OUT for place in places})
        for place in above:
            nodes[tree, level + 1, place] = digest(_run(nodes, tree, level, place * FAN_OUT))
        places, leaves, level, levels = above, -(-leaves // FAN_OUT), level + 1, levels - 1


def with_places(rows: DataFrame, group: Column, order: list[Column]) -> DataFrame:
    """Adds tree, place and leaves: the number of each row's group, the row's place in it from 0, and the group's rows.

    Trees are numbered in order: a group that sorts earlier has a smaller number.
    """
    numbered = with_positions(rows.withColumn("_group", group), [F.col("_group").asc_nulls_first(), *order], "_at")
    groups = materialize(
        numbered.groupBy(F.col("_group").alias("_of")).agg(F.min("_at").alias("tree"), F.count(F.lit(1)).alias("leaves")), "groups")
    return (
        numbered.join(groups, F.col("_group").eqNullSafe(F.col("_of")))
        .withColumn("place", F.col("_at") - F.col("tree")).drop("_group", "_of", "_at"))


def _fold_blocks(level: int):
    def fold(table: pa.Table) -> pa.Table:
        tree, leaves, places = table["tree"][0].as_py(), table["leaves"][0].as_py(), table["place"].to_pylist()
        nodes = {(tree, level, place): node for place, node in zip(places, table["digest"].to_pylist(), strict=True)}
        _derive(nodes, tree, places, leaves, level, BLOCK_LEVELS)
        made = [(tree, at, place, node) for (_, at, place), node in nodes.items() if at > level]
        return pa.Table.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*made, strict=True), _NODE.types, strict=True)], schema=_NODE)
    return fold


def build_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes (tree, level, place, digest) of the trees whose leaves have tree, leaves, place and digest.

    Each pass adds BLOCK_LEVELS levels and leaves a BLOCK-th of the nodes for the next.
    """
    parts = [leaves.select("tree", F.lit(0).alias("level"), "place", "digest")]
    row, level = leaves.select("tree", "leaves", "place", "digest").where("leaves > 1"), 0
    while not row.isEmpty():
        block = F.floor(F.col("place") / BLOCK)
        sizes = row.groupBy("tree").agg(F.first("leaves").alias("leaves"))
        made = materialize(row.groupBy("tree", block.alias("block")).applyInArrow(_fold_blocks(level), _NODE_TYPES), "nodes")
        parts.append(made)
        level += BLOCK_LEVELS
        row = (
            made.where(F.col("level") == level).join(sizes, "tree")
            .select("tree", F.ceil(F.col("leaves") / BLOCK).alias("leaves"), "place", "digest").where("leaves > 1"))
    return reduce(DataFrame.unionByName, parts)


def tree_roots(nodes: DataFrame) -> DataFrame:
    """The root (digest) of each tree."""
    return nodes.groupBy("tree").agg(F.max(F.struct("level", "digest")).alias("root")).select("tree", F.col("root.digest").alias("digest"))


def _missing_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that each block of leaves can't derive, in its own tree and among the trees' roots."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            held = np.unique(np.array(row["places"]))
            wanted = [(row["tree"], *node) for node in missing_nodes(held, row["leaves"])]
            wanted += [(TOP, *node) for node in missing_nodes(np.array([row["top_place"]]), row["trees"])]
            found += [(row["tree"], row["block"], *node) for node in wanted]
        columns = zip(*found, strict=True) if found else [[]] * len(_WANTED)
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, _WANTED.types, strict=True)], schema=_WANTED)


def _prove_block(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Each leaf's proof and the root that its present digest leads to, from the block's leaves and the fetched nodes."""
    rows = leaves.to_pylist()
    tree, size, top_place, trees = (rows[0][name] for name in ("tree", "leaves", "top_place", "trees"))
    nodes = {(n["of_tree"], n["level"], n["place"]): n["digest"] for n in fetched.to_pylist()}
    nodes |= {(tree, 0, row["place"]): row["leaf"] for row in rows}
    _derive(nodes, tree, sorted({row["place"] for row in rows}), size)
    top = height(size)
    subroot = nodes[tree, top, 0]
    nodes[TOP, 0, top_place] = subroot
    _derive(nodes, TOP, [top_place], trees)
    root = nodes[TOP, height(trees), 0]

    def upwards(tree: int, level: int, place: int) -> tuple[int, int, int]:
        """A node's place on the way up: its tree's root goes on as a leaf of the top tree."""
        return (TOP, 0, top_place) if tree != TOP and level == top else (tree, level, place)

    @cache
    def siblings(node: tuple[int, int, int]) -> str:
        tree, level, place = upwards(*node)
        if tree == TOP and level == height(trees):
            return ""
        run = _run(nodes, tree, level, place)
        del run[place % FAN_OUT]
        return "".join(run) + siblings((tree, level + 1, place // FAN_OUT))

    @cache
    def folded(node: tuple[int, int, int], value: str) -> str:
        tree, level, place = upwards(*node)
        if tree == TOP and level == height(trees):
            return value
        run = _run(nodes, tree, level, place)
        run[place % FAN_OUT] = value
        return folded((tree, level + 1, place // FAN_OUT), digest(run))

    proofs = [digest([siblings((tree, 0, row["place"]))]) for row in rows]
    reached = [folded((tree, 0, row["place"]), row["current_leaf"]) for row in rows]
    return pa.Table.from_arrays(
        [leaves["id"], leaves["leaf"], pa.array([subroot] * len(rows)), pa.array([root] * len(rows)), pa.array(proofs), pa.array(reached),
         pa.array([r == root for r in reached])],
        ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])


def proved_documents(
    docs: DataFrame, current: dict[str, str] | None = None, fields: tuple[str, ...] = FIELDS, group_column: str = "lang", id_column: str = "doc_id",
) -> DataFrame:
    """Every document with its proof, and whether what is there now still leads to the root.

    The tree is built over the fields of docs. current names, for fields that may have
    changed since (by a transfer, say), the columns that hold their present values.

    Returns one row per input row: the id, leaf, subroot (root of its group's tree), root,
    proof_sha256 (digest of all its siblings up to the root), folded_root (what the present
    values and the siblings lead to) and verified (whether that is the root). Nulls have a
    leaf text of their own, so a null differs from an empty text; rows without a group form
    a group. Rows that repeat an id are leaves of their own, ordered by digest. An empty
    table gives an empty result. Other columns are ignored.
    """
    now = [docs[(current or {}).get(field, field)] for field in fields]
    # Written before they are sorted, because a sort reads its input twice.
    leaves = materialize(docs.select(
        docs[id_column].alias("id"), docs[group_column].alias("group"),
        leaf_digest([docs[field] for field in fields]).alias("leaf"), leaf_digest(now).alias("current_leaf")), "leaf-digests")
    placed = materialize(with_places(leaves, F.col("group"), [F.col("id").asc_nulls_first(), F.col("leaf").asc()]).drop("group"), "leaves")
    nodes = build_nodes(placed.withColumnRenamed("leaf", "digest"))

    roots = with_places(tree_roots(nodes).withColumnRenamed("tree", "of_tree"), F.lit(TOP), [F.col("of_tree").asc()]).withColumn("tree", F.lit(TOP).cast("long"))
    top = materialize(roots, "tree-roots")
    nodes = nodes.unionByName(build_nodes(top))
    trees = top.select(F.col("of_tree").alias("tree"), F.col("place").alias("top_place"), F.col("leaves").alias("trees"))

    blocks = placed.join(trees, "tree").withColumn("block", F.floor(F.col("place") / BLOCK))
    held = blocks.groupBy("tree", "block").agg(
        F.collect_list("place").alias("places"), *(F.first(name).alias(name) for name in ("leaves", "top_place", "trees")))
    wanted = held.mapInArrow(_missing_batches, "tree long, block long, of_tree long, level int, place long")
    fetched = wanted.join(nodes.withColumnRenamed("tree", "of_tree"), ["of_tree", "level", "place"])
    found = blocks.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(
        _prove_block,
        f"id {docs.schema[id_column].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    return found.withColumnRenamed("id", id_column)
