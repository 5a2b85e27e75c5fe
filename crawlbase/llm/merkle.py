"""A Merkle manifest of a dataset: one hash stands for all rows, and short proofs tie each row to it.

Every row is a leaf. The leaves of each group (such as a source) are hashed in runs of three,
level by level, up to the group's subroot; the subroots are hashed in the same way up to the root.
Nodes are lower-case SHA-256 digests in hexadecimal and are hashed as that text.

Trees are built and proofs are made in blocks of consecutive leaves, so a group may hold any share
of the rows. To prove its rows, a block works out the smallest set of nodes that it needs and can't
derive from its own leaves (an octopus multiproof), fetches each of them once, derives all nodes
that its rows share, and then spells out each row's own proof.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FAN = 3
# A block has three to this power leaves at most: 6,561.
BLOCK_LEVELS = 8
# Trees of groups are named "=" and the group's value, or "" for null; this is the tree above them.
TOP = "top"

NODE = "tree string, level int, place long, size long, node string"


@dataclass(frozen=True)
class Manifest:
    """``leaves``: the rows given, each with its place in its tree and its block. ``nodes``: all nodes of all trees."""

    leaves: DataFrame
    nodes: DataFrame
    root: str


def leaf(*fields: Column) -> Column:
    """The digest of a row: per field its bytes, preceded by their number and a colon, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def _digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _place(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, a row's number in its ``tree`` by ``order``, from 0, and ``size``, the tree's rows.

    Rows are sorted across all tasks. A row's place is its place within its task plus the rows of
    its tree in earlier tasks, so no task needs a whole tree. ``rows`` must read stored data.
    """
    sorted_rows = (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("_at", F.monotonically_increasing_id())
                   .withColumn("_task", F.shiftright("_at", 33)).checkpoint())
    counts = sorted_rows.groupBy("tree", "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    starts = counts.select("tree", "_task", F.sum("_rows").over(tree).alias("size"),
                           (F.sum("_rows").over(tree.orderBy("_task")) - F.col("_rows") - F.col("_first")).alias("_shift"))
    return (sorted_rows.join(starts, ["tree", "_task"]).withColumn("place", F.col("_at") + F.col("_shift"))
            .drop("_at", "_task", "_shift"))


def _climb(block: pa.Table, height: int) -> pa.Table:
    """The nodes above a block of ``(tree, level, place, size, node)``, up to its own top or that of the tree."""
    block = block.sort_by("place")
    tree, level, place, size = (block[name][0].as_py() for name in ("tree", "level", "place", "size"))
    nodes, found = block["node"].to_pylist(), []
    for _ in range(height):
        if size == 1:
            break
        nodes = [_digest(nodes[k:k + FAN]) for k in range(0, len(nodes), FAN)]
        level, place, size = level + 1, place // FAN, -(-size // FAN)
        found += [(tree, level, place + k, size, node) for k, node in enumerate(nodes)]
    columns = zip(*found) if found else [[]] * 5
    kinds = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string())
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                    ["tree", "level", "place", "size", "node"])


def _build(leaves: DataFrame, height: int) -> DataFrame:
    """All nodes of the trees whose leaves ``(tree, place, size, node)`` are given, as ``NODE``."""
    nodes = current = leaves.select("tree", F.lit(0).alias("level"), "place", "size", "node")
    level = 0
    while not (current := current.where("size > 1")).isEmpty():
        blocks = current.groupBy("tree", F.floor(F.col("place") / FAN ** height))
        above = blocks.applyInArrow(lambda block: _climb(block, height), NODE).checkpoint()
        nodes = nodes.union(above)
        level += height
        current = above.where(F.col("level") == level)
    return nodes


def build(rows: DataFrame, group: str, *order: str, height: int = BLOCK_LEVELS) -> Manifest:
    """The manifest of ``rows``, whose column ``node`` holds their leaves; its root is empty if there are no rows.

    Leaves are ordered by ``order`` within each value of ``group``, nulls first; rows that tie are
    ordered by their leaf, so that rows in another order give the same root. Groups are ordered by
    their bytes, null first. The other columns of ``rows`` stay with their leaves. A task hashes up to
    ``height`` levels above a block of leaves.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    # Copies of one row tie in all columns; their numbers let them spread over tasks.
    stored = rows.withColumn("tree", tree).withColumn("_copy", F.monotonically_increasing_id()).checkpoint()
    leaves = _place(stored, *order, "node", "_copy").drop("_copy").checkpoint()
    nodes = _build(leaves, height)
    subroots = nodes.where("size = 1").select(F.col("tree").alias("of"), F.lit(TOP).alias("tree"), "node").checkpoint()
    tops = _place(subroots, "of").checkpoint()
    top_nodes = _build(tops, height)
    root = top_nodes.where("size = 1").first()
    places = tops.select(F.col("of").alias("tree"), F.col("place").alias("top_place"), F.col("size").alias("top_size"))
    leaves = leaves.join(places, "tree").withColumn("block", F.floor(F.col("place") / FAN ** height))
    return Manifest(leaves, nodes.union(top_nodes), root["node"] if root else "")


def missing(places: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Levels and places of the nodes that prove leaves ``places`` of a tree and can't be derived from them."""
    found, level, known = [], 0, np.unique(places)
    while size > 1:
        runs = np.unique(known // FAN)
        members = (runs[:, None] * FAN + np.arange(FAN)).ravel()
        found += [(level, int(place)) for place in np.setdiff1d(members[members < size], known)]
        known, level, size = runs, level + 1, -(-size // FAN)
    return found


def _runs(nodes: dict[int, str], size: int, fetched: dict[tuple[int, int], str]) -> tuple[list[dict[int, list[str]]], str]:
    """Per level the runs of three that hold a known node, with all their members; and the top node."""
    levels = []
    while size > 1:
        runs = {run: [nodes.get(k) or fetched[len(levels), k] for k in range(run * FAN, min(run * FAN + FAN, size))]
                for run in {place // FAN for place in nodes}}
        levels.append(runs)
        nodes, size = {run: _digest(members) for run, members in runs.items()}, -(-size // FAN)
    return levels, next(iter(nodes.values()))


def _way_up(levels: list[dict[int, list[str]]], place: int) -> list[tuple[list[str], list[str]]]:
    """The siblings before and after the node at each level on the way up from a leaf."""
    found = []
    for runs in levels:
        members, own = runs[place // FAN], place % FAN
        found.append((members[:own], members[own + 1:]))
        place //= FAN
    return found


def prove(manifest: Manifest, rows: DataFrame) -> DataFrame:
    """For every row: ``leaf, subroot, root, proof_sha256, folded_root, verified``, after its ``doc_id``.

    ``rows`` are all or some of the manifest's leaves. Their column ``claimed`` holds the leaf of the
    copy to be checked; it is folded with the siblings of the original up to ``folded_root``, which
    is the manifest's root only if the copy is unchanged. ``proof_sha256`` is the digest of those
    siblings, from the leaf upwards.
    """
    trusted = manifest.root

    def wanted(block: pa.Table) -> pa.Table:
        tree, number, size, top_place, top_size = (
            block[name][0].as_py() for name in ("tree", "block", "size", "top_place", "top_size"))
        found = [(tree, *node) for node in missing(block["place"].to_numpy(), size)]
        found += [(TOP, *node) for node in missing(np.array([top_place]), top_size)]
        trees, levels, places = zip(*found) if found else [[]] * 3
        return pa.table({"of": pa.array([tree] * len(found), pa.string()), "block": pa.array([number] * len(found), pa.int64()),
                         "tree": pa.array(trees, pa.string()), "level": pa.array(levels, pa.int32()),
                         "place": pa.array(places, pa.int64())})

    needs = (rows.select("tree", "block", "place", "size", "top_place", "top_size").groupBy("tree", "block")
             .applyInArrow(wanted, "of string, block long, tree string, level int, place long"))
    fetched = (needs.join(manifest.nodes.drop("size"), ["tree", "level", "place"])
               .select("of", "block", (F.col("tree") == TOP).alias("top"), "level", "place", "node"))

    def expand(block: pa.Table, others: pa.Table) -> pa.Table:
        if not block.num_rows:
            return pa.table({name: pa.array([], kind) for name, kind in PROOF.items()})
        size, top_place, top_size = (block[name][0].as_py() for name in ("size", "top_place", "top_size"))
        own, above = {}, {}
        for node in others.to_pylist():
            (above if node["top"] else own)[node["level"], node["place"]] = node["node"]
        places, leaves = block["place"].to_pylist(), block["node"].to_pylist()
        levels, subroot = _runs(dict(zip(places, leaves)), size, own)
        top_levels, root = _runs({top_place: subroot}, top_size, above)
        rest = _way_up(top_levels, top_place)
        proofs, folded = [], []
        for place, node in zip(places, block["claimed"].to_pylist()):
            way = _way_up(levels, place) + rest
            proofs.append(_digest([sibling for before, after in way for sibling in before + after]))
            for before, after in way:
                node = _digest([*before, node, *after])
            folded.append(node)
        n = len(places)
        return pa.table([block["doc_id"].cast(pa.int64()), block["node"].cast(pa.string()), [subroot] * n, [root] * n, proofs, folded,
                         pa.array([node == trusted for node in folded])], list(PROOF))

    return (rows.select("tree", "block", "doc_id", "place", "size", "top_place", "top_size", "node", "claimed")
            .groupBy("tree", "block").cogroup(fetched.groupBy("of", "block")).applyInArrow(
        expand, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"))


PROOF = {"doc_id": pa.int64(), "leaf": pa.string(), "subroot": pa.string(), "root": pa.string(),
         "proof_sha256": pa.string(), "folded_root": pa.string(), "verified": pa.bool_()}
