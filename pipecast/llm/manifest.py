"""A hash tree over a dataset, from which any row can be verified without reading the others.

Rows are the leaves, one tree per group (such as a source), and the groups' roots are the
leaves of a tree of their own. Up to 16 neighbours make a parent. A parent keeps a copy of
its SHA-256 state before each child's slot, so that verifying a changed child resumes
there and hashes only the new digest and the siblings to its right.

Tasks build three levels at a time, over up to 4,096 neighbours. What is left of each such block
goes through the same steps until one node remains, however many rows a group has. The
way up from each block then comes back down to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipecast.operators.joins import broadcast_if_small
from pipecast.operators.ranking import ordered_running_totals
from pipecast.session import new_work_path

FANOUT = 16
_WAY_UP = "tree string, position long, path array<struct<left: string, right: string>>"
_PATH_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(columns: Sequence[Column]) -> Column:
    """Lower-case hex SHA-256 of a row's values: each is ``-`` if null, or its length in UTF-8 bytes, a colon and itself."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def n_levels(n_nodes: int) -> int:
    """How many times n nodes are joined by sixteens until one remains."""
    levels = 0
    while n_nodes > 1:
        n_nodes, levels = -(-n_nodes // FANOUT), levels + 1
    return levels


class Subtree:
    """Some levels of a tree over neighbouring nodes. ``top`` is the digest of the last parent, or of a lone node."""

    def __init__(self, digests: list[str], levels: int) -> None:
        self.runs: list[list[str]] = []
        self.states = []
        for _ in range(levels):
            runs, states, parents = [], [], []
            for k in range(0, len(digests), FANOUT):
                state = hashlib.sha256()
                for digest in digests[k : k + FANOUT]:
                    states.append(state.copy())
                    state.update(digest.encode())
                runs.append("".join(digests[k : k + FANOUT]))
                parents.append(state.hexdigest())
            self.runs.append(runs)
            self.states.append(states)
            digests = parents
        (self.top,) = digests

    def siblings(self, at: int) -> list[tuple[str, str]]:
        """What stands left and right of a node and of each of its ancestors, from the bottom up."""
        out = []
        for runs in self.runs:
            run, slot = runs[at // FANOUT], at % FANOUT * 64
            out.append((run[:slot], run[slot + 64 :]))
            at //= FANOUT
        return out

    def fold(self, at: int, digest: str, siblings: list[tuple[str, str]]) -> str:
        """The top as it is with another digest at this node."""
        for states, (_, right) in zip(self.states, siblings, strict=True):
            digest = resume(states[at], digest, right)
            at //= FANOUT
        return digest


def resume(state, digest: str, right: str) -> str:
    """A parent's digest, from its state before the child's slot, the child and the siblings to its right."""
    state = state.copy()
    state.update((digest + right).encode())
    return state.hexdigest()


def _subtree(nodes: pa.Table, levels: int) -> tuple[pa.Table, Subtree]:
    """A block's nodes in order, and their subtree; a tree of one block ends where one node remains."""
    nodes = nodes.sort_by("position")
    return nodes, Subtree(nodes.column("digest").to_pylist(), min(levels, n_levels(nodes.column("n")[0].as_py())))


def _top(nodes: pa.Table, levels: int) -> pa.Table:
    nodes, subtree = _subtree(nodes, levels)
    first = nodes.slice(0, 1).select(["tree", "position", "n"]).to_pylist()[0]
    return pa.Table.from_pylist([first | {"position": first["position"] // FANOUT**levels, "n": -(-first["n"] // FANOUT**levels), "digest": subtree.top}])


def _ways_up(nodes: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """The way up of each node, given that of its block."""
    nodes, subtree = _subtree(nodes, levels)
    rest = [(step["left"], step["right"]) for step in above.column("path")[0].as_py()]
    paths = [[{"left": a, "right": b} for a, b in subtree.siblings(i) + rest] for i in range(len(nodes))]
    return nodes.select(["tree", "position"]).append_column("path", pa.array(paths, _PATH_TYPE))


def _verified(nodes: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """Proofs of a block's rows, and the root that each row gives as it is now."""
    nodes, subtree = _subtree(nodes, levels)
    rest = [(step["left"], step["right"]) for step in above.column("path")[0].as_py()]
    states = [hashlib.sha256(left.encode()) for left, _ in rest]
    upper = "".join(left + right for left, right in rest).encode()
    proofs, roots = [], []
    for at, now in enumerate(nodes.column("now").to_pylist()):
        siblings = subtree.siblings(at)
        proofs.append(hashlib.sha256("".join([a + b for a, b in siblings]).encode() + upper).hexdigest())
        digest = subtree.fold(at, now, siblings)
        for state, (_, right) in zip(states, rest, strict=True):
            digest = resume(state, digest, right)
        roots.append(digest)
    return nodes.select(["tree", "row_id", "digest"]).append_column("proof_sha256", pa.array(proofs)).append_column("folded_root", pa.array(roots))


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _numbered(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each row's position in its tree and the tree's number of rows."""
    placed = ordered_running_totals(rows, [F.col(c) for c in order_by], group_by=["tree"])
    return placed.join(broadcast_if_small(rows.groupBy("tree").agg(F.count("*").alias("n"))), "tree")


def _tiers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of blocks of those, and so on until each tree has one node."""
    tiers, most = [nodes], nodes.agg(F.max("n")).first()[0] or 0
    while len(tiers) == 1 or most > 1:
        blocks = tiers[-1].select("tree", "position", "digest", "n").groupBy("tree", F.expr(f"position div {FANOUT**levels}"))
        tops = blocks.applyInArrow(lambda block: _top(block, levels), "tree string, position long, digest string, n long")
        tiers.append(_written(tops, "manifest_nodes"))
        most = -(-most // FANOUT**levels)
    return tiers


def _with_ways_up(nodes: DataFrame, above: DataFrame, found: Callable[..., pa.Table], schema: str, levels: int) -> DataFrame:
    """Apply a function to each block of nodes and the way up from that block."""
    held = above.select(F.col("tree").alias("of"), F.col("position").alias("block"), "path").groupBy("of", "block")
    blocks = nodes.groupBy("tree", F.expr(f"position div {FANOUT**levels}"))
    return blocks.cogroup(held).applyInArrow(lambda block, way: found(block, way, levels), schema)


def _down(tiers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The way up (tree, position, path) of each block of the lowest tier, given that of each tree's last node."""
    for tier in reversed(tiers[1:-1]):
        above = _written(_with_ways_up(tier, above, _ways_up, _WAY_UP, levels), "manifest_paths")
    return above


def verify_rows(rows: DataFrame, levels: int = 3) -> DataFrame:
    """Check rows against the hash tree of the dataset they were taken from.

    ``rows`` has row_id, ``group``, ``recorded`` (the digest that the tree was built from, see
    ``row_digest``) and ``now`` (the digest of the row as it is found). Groups are ordered by
    name, null first, and rows by row_id within a group, null first; equal ids follow their
    digests. Other columns are left out.

    Returns for each row: row_id, leaf, subroot (of its group), root (of all), proof_sha256
    (digest of all siblings on its way to the root), folded_root (the root that the row as
    found gives with those siblings) and verified. Repeated rows are leaves of their own;
    an empty table stays empty. A task builds ``levels`` levels at a time, which changes no result.
    """
    # A group's name gets a letter before it, so that null has a name as well and stays first.
    tree = F.coalesce(F.concat(F.lit("g"), F.col("group")), F.lit(""))
    leaves = _written(rows.select(tree.alias("tree"), "row_id", F.col("recorded").alias("digest"), "now"), "manifest_leaves")
    own = _tiers(_written(_numbered(leaves, ["row_id", "digest", "now"]), "manifest_order"), levels)
    subroots = own[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    groups = _tiers(_written(_numbered(subroots, ["group"]), "manifest_groups"), levels)
    root = groups[-1].first()
    no_way = F.expr("cast(array() as array<struct<left: string, right: string>>)")
    above = _down(groups, groups[-1].withColumn("path", no_way), levels)
    of_group = _with_ways_up(groups[0].select("tree", "position", "digest", "n"), above, _ways_up, _WAY_UP, levels)
    named = groups[0].select("position", F.col("group").alias("tree")).join(of_group.select("position", "path"), "position")
    above = _down(own, _written(named.withColumn("position", F.lit(0).cast("long")), "manifest_paths"), levels)
    schema = f"tree string, row_id {rows.schema['row_id'].dataType.simpleString()}, digest string, proof_sha256 string, folded_root string"
    checked = _with_ways_up(own[0], above, _verified, schema, levels).withColumn("root", F.lit(root and root["digest"]).cast("string"))
    return checked.join(broadcast_if_small(own[-1].select("tree", F.col("digest").alias("subroot"))), "tree").select(
        "row_id", F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
