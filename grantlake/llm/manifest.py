"""A hash tree over the rows of a dataset, kept as copied hash states.

Every row is a leaf. The leaves of a group (for instance a language) form a
tree of their own, whose root is the group's; the groups' roots, in order,
form one more tree on top. A parent is the hash of its children's digests in
a row, so hashing it passes a state before each child's slot. These states
are kept. To see what a changed row does to the root, folding starts at the
state before its slot and feeds only the new digest and the siblings to its
right; what stands to the left is in the state already.

A tree is cut into blocks of ``BLOCK`` neighbouring nodes. A task builds or
folds one block, so a group that holds most rows is spread like any other,
and a tree over any number of rows takes a few rounds of grouped tasks.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlake.sources.storage import shared_dir

#: Children of a parent.
FAN_OUT = 2
#: Levels that one task builds.
LEVELS = 12
BLOCK = FAN_OUT**LEVELS

PATH = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in a row, each with its size in bytes in front, a null as a dash."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


class Tree:
    """The nodes over some neighbouring ``digests``, and the hash states before each of them.

    It rises until one node is left, and at least ``height`` levels.
    """

    def __init__(self, digests: list[str], height: int = 0):
        self.levels, self.states = [digests], []
        while len(self.levels[-1]) > 1 or len(self.states) < height:
            below, before, above = self.levels[-1], [], []
            for at in range(0, len(below), FAN_OUT):
                state = sha256()
                for child in below[at : at + FAN_OUT]:
                    before.append(state.copy())
                    state.update(child.encode())
                above.append(state.hexdigest())
            self.levels.append(above)
            self.states.append(before)
        self.root = self.levels[-1][0]

    def path(self, at: int) -> list[tuple[str, str]]:
        """The siblings left and right of leaf ``at``, from its own level up."""
        found = []
        for level in self.levels[:-1]:
            first = at - at % FAN_OUT
            found.append(("".join(level[first:at]), "".join(level[at + 1 : first + FAN_OUT])))
            at //= FAN_OUT
        return found

    def fold(self, at: int, digest: str) -> str:
        """The root if leaf ``at`` were ``digest``."""
        for level, states in zip(self.levels, self.states, strict=False):
            state = states[at].copy()
            state.update("".join([digest, *level[at + 1 : at - at % FAN_OUT + FAN_OUT]]).encode())
            digest = state.hexdigest()
            at //= FAN_OUT
        return digest


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their place ``at`` (from 0) within ``group`` and the group's size ``n``.

    Rows are first dealt to ranges; only a range's rows are sorted in one task.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(ranges, "group", *order).withColumn("range", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy("group")
    before = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("group", "range").agg(F.count("*").alias("here"))
    sizes = sizes.select("group", "range", F.coalesce(F.sum("here").over(before), F.lit(0)).alias("before"), F.sum("here").over(group).alias("n"))
    nth = F.row_number().over(Window.partitionBy("group", "range").orderBy(*order))
    return dealt.withColumn("nth", nth).join(sizes, ["group", "range"]).withColumn("at", F.col("before") + F.col("nth") - 1).drop("range", "before", "nth")


def _block(table: pa.Table) -> tuple[pa.Table, Tree]:
    """The nodes of one block in order, and their tree, which reaches the level of the other blocks' trees."""
    table = table.sort_by("at")
    return table, Tree(table.column("digest").to_pylist(), LEVELS if table.column("n")[0].as_py() > BLOCK else 0)


def _roots(table: pa.Table) -> pa.Table:
    _, tree = _block(table)
    first = table.slice(0, 1)
    n, block = (first.column(c)[0].as_py() for c in ("n", "block"))
    columns = [first.column("group"), pa.array([block]), pa.array([-(-n // BLOCK)]), pa.array([tree.root])]
    return pa.Table.from_arrays(columns, ["group", "at", "n", "digest"])


def _in_blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.floor(F.col("at") / BLOCK)).groupBy("group", "block")


def climb(leaves: DataFrame) -> list[DataFrame]:
    """The nodes (``group``, ``at``, ``n``, ``digest``) of every ``LEVELS``-th level, up to one node a group."""
    rounds = [leaves.select("group", "at", "n", "digest")]
    largest = leaves.agg(F.max("n")).first()[0] or 0
    while largest > 1:
        rounds.append(_in_blocks(rounds[-1]).applyInArrow(_roots, "group string, at long, n long, digest string").checkpoint())
        largest = -(-largest // BLOCK)
    return rounds


def _paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes, tree = _block(nodes)
    rest = above.column("path")[0].as_py()
    paths = [[{"left": a, "right": b} for a, b in tree.path(i)] + rest for i in range(len(nodes))]
    path_type = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    kept = [nodes.column("group"), nodes.column("at"), pa.array(paths, path_type)]
    same = [pa.repeat(above.column(c)[0], len(nodes)) for c in ("subroot", "root")]
    return pa.Table.from_arrays(kept + same, ["group", "block", "path", "subroot", "root"])


def _descend(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The paths of all nodes of the first of ``rounds``, given those of the nodes above the last."""
    schema = f"group string, block long, path {PATH}, subroot string, root string"
    for nodes in reversed(rounds):
        tops = _in_blocks(nodes).cogroup(tops.groupBy("group", "block")).applyInArrow(_paths, schema)
    return tops


def _folded(leaves: pa.Table, above: pa.Table) -> pa.Table:
    """Proof and folded root of the leaves of one block."""
    leaves, tree = _block(leaves)
    path = above.column("path")[0].as_py()
    upper = "".join(step["left"] + step["right"] for step in path)
    states = [sha256(step["left"].encode()) for step in path]
    proofs, roots = [], []
    for at, digest in enumerate(leaves.column("replacement").to_pylist()):
        siblings = "".join(a + b for a, b in tree.path(at))
        proofs.append(sha256((siblings + upper).encode()).hexdigest())
        digest = tree.fold(at, digest)
        for before, step in zip(states, path, strict=True):
            state = before.copy()
            state.update((digest + step["right"]).encode())
            digest = state.hexdigest()
        roots.append(digest)
    same = [pa.repeat(above.column(c)[0], len(leaves)) for c in ("subroot", "root")]
    columns = [leaves.column("id"), leaves.column("digest"), *same, pa.array(proofs), pa.array(roots)]
    return pa.Table.from_arrays(columns, ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def fold_rows(rows: DataFrame) -> DataFrame:
    """What the root of a dataset becomes if single rows change.

    ``rows`` has ``id`` (long), ``group`` (string), ``digest`` (of the row as
    it was listed) and ``replacement`` (of the row as it is now; the same if
    unchanged). Returns for each row ``id``, ``leaf``, ``subroot`` (root of
    its group), ``root`` (of all), ``proof_sha256`` (hash of all siblings on
    the way to the root) and ``folded_root``, the root if only this row had
    changed.

    Leaves follow each other by ``id`` within a group, and groups by the bytes
    of their name; null comes first in both. Rows that share an id follow each
    other by digest. The root of a single row is its own digest. An empty
    table gives no rows.
    """
    shared_dir(rows.sparkSession)
    # Names with a mark in front, so that null is a group that joins and comes first.
    key = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))
    leaves = numbered(rows.select("id", key.alias("group"), "digest", "replacement"), "id", "digest").checkpoint()
    rounds = climb(leaves)
    subroots = rounds[-1].select(F.lit("").alias("group"), F.col("group").alias("of"), "digest")
    subroots = numbered(subroots, "of").checkpoint()
    top = climb(subroots)
    block = F.lit(0).cast("long").alias("block")
    whole = top[-1].select("group", block, F.array().cast(PATH).alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    over = _descend(top[:-1], whole).select(F.col("block").alias("at"), "path", "root")
    groups = subroots.join(over, "at").select(F.col("of").alias("group"), block, "path", F.col("digest").alias("subroot"), "root").checkpoint()
    blocks = _descend(rounds[1:-1], groups)
    schema = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return _in_blocks(leaves).cogroup(blocks.groupBy("group", "block")).applyInArrow(_folded, schema)


def document_digest(n_chars: Column) -> Column:
    """The digest of a document's row, with its size as given."""
    return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
