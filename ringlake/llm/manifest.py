"""A Merkle manifest of a table: one root digest for all rows, and a proof for each.

Rows with equal group values form a tree, in order; runs of ``FAN`` nodes hash to
their parent until one is left.  The trees' tops form the last tree in the same way.

A tree is worked through in stretches of a few levels, each a whole subtree, so no task
holds a large tree.  Within a stretch, nodes carry labels in the order in which
they can be computed.  A priority queue by label hands digests forward to parents; a
sweep back hands each child its siblings and its parent's proof.  Between stretches,
Spark's shuffles carry the same messages.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringlake.llm.common import encoded, packed
from ringlake.operators.keys import with_ids

FAN = 8
_PROVEN = "before array<string>, after array<string>, subroot string, root string"


def record_digest(*values: Column) -> Column:
    """SHA-256 (hex) of a row's values, nulls told apart from texts."""
    return F.sha2(encoded(*values), 256)


def _labels(n: int, size: int, levels: int) -> list[int]:
    """For each of ``n`` neighbouring nodes of a tree level with ``size`` nodes, and for each node
    above them in their stretch, the label of its parent; the last node has none."""
    parents: list[int] = []
    for _ in range(levels):
        if size <= 1:
            break
        first = len(parents) + n
        parents += [first + i // FAN for i in range(n)]
        n, size = -(-n // FAN), -(-size // FAN)
    return [*parents, -1]


def _forward(digests: list[str], parents: list[int]) -> list[str]:
    """Digests of all nodes, the given lowest ones first."""
    found, queue = list(digests), []
    for label, parent in enumerate(parents):
        if label >= len(digests):
            children = []
            while queue and queue[0][0] == label:
                children.append(heapq.heappop(queue)[2])
            found.append(sha256("".join(children).encode()).hexdigest())
        heapq.heappush(queue, (parent, label, found[label]))
    return found


def _backward(digests: list[str], parents: list[int], before: list[str], after: list[str],
              n: int) -> tuple[list[list[str]], list[list[str]]]:
    """Proofs of the ``n`` lowest nodes; ``before`` and ``after`` prove the stretch's top."""
    proofs = [(before, after)] * len(parents)
    end = len(parents) - 1
    while end > 0:
        start = end - 1
        while start and parents[start - 1] == parents[end - 1]:
            start -= 1
        run, (above_before, above_after) = digests[start:end], proofs[parents[start]]
        for i in range(len(run)):
            proofs[start + i] = (["".join(run[:i]), *above_before], ["".join(run[i + 1:]), *above_after])
        end = start
    return [b for b, _ in proofs[:n]], [a for _, a in proofs[:n]]


def _top(levels: int, nodes: pa.Table) -> pa.Table:
    stretch = FAN ** levels
    nodes = nodes.sort_by("place")
    size = nodes["size"][0].as_py()
    digests = nodes["digest"].to_pylist()
    top = _forward(digests, _labels(len(digests), size, levels))[-1]
    return pa.table({"tree": nodes["tree"][:1], "size": pa.array([-(-size // stretch)], pa.int64()),
                     "place": pa.array([nodes["place"][0].as_py() // stretch], pa.int64()), "digest": [top]})


def _prove(levels: int, nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    digests = nodes["digest"].to_pylist()
    parents = _labels(len(digests), nodes["size"][0].as_py(), levels)
    proof = _backward(_forward(digests, parents), parents, above["before"][0].as_py(), above["after"][0].as_py(), len(digests))
    for name, column in zip(("before", "after"), proof):
        nodes = nodes.append_column(name, pa.array(column, pa.list_(pa.string())))
    for name in ("subroot", "root"):
        nodes = nodes.append_column(name, pa.repeat(above[name][0], len(digests)))
    return nodes


def _proven(nodes: DataFrame, largest: int, levels: int, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` (tree, size of the tree's level, place in it, digest, and more) with their proofs.

    ``crown`` gives the proof of each tree's top.  No tree's level has over ``largest`` nodes."""
    width = FAN ** levels
    stretch = F.floor(F.col("place") / width).alias("stretch")
    tops = nodes.select("tree", "size", "place", "digest").groupBy("tree", stretch).applyInArrow(
        lambda part: _top(levels, part), "tree string, size long, place long, digest string").checkpoint()
    above = crown(tops) if largest <= width else _proven(tops, -(-largest // width), levels, crown)
    schema = StructType(nodes.schema.fields + StructType.fromDDL(_PROVEN).fields)
    above = above.select("tree", "place", "before", "after", "subroot", "root")
    return nodes.groupBy("tree", stretch).cogroup(above.groupBy("tree", "place")).applyInArrow(
        lambda part, top: _prove(levels, part, top), schema)


def _crown(subroots: DataFrame, levels: int) -> DataFrame:
    """Proofs of the trees' tops in the tree that they form themselves."""
    none = F.array().cast("array<string>")
    count = subroots.count()
    ranked = with_ids(subroots.select(F.col("tree").alias("name"), F.col("digest").alias("top")), ["name"])
    nodes = ranked.select(F.lit("").alias("tree"), F.lit(count).cast("long").alias("size"), (F.col("id") - 1).alias("place"),
                          F.col("top").alias("digest"), "name")
    found = _proven(nodes, count, levels, lambda root: root.select(
        "tree", "place", none.alias("before"), none.alias("after"), F.col("digest").alias("subroot"), F.col("digest").alias("root")))
    return found.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after",
                        F.col("digest").alias("subroot"), "root")


def manifest(rows: DataFrame, leaf: Column, group: Column, order: Column, levels: int = 4) -> DataFrame:
    """Root and proof of every row: its columns in the struct ``row``, beside ``leaf``, ``subroot``
    (the top of its group's tree), ``root`` and ``proof``, the digests ``before`` and ``after`` it
    on each level from the leaves to the root.

    Rows follow ``order`` within their group and groups their value, as text, nulls first; ties
    follow the leaf, so copies of a row are neighbours.  An empty table has no root and no rows.
    A task takes ``levels`` levels of a tree at a time, ``FAN ** levels`` rows.
    """
    named = packed(rows, tree=F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("")), rank=order, digest=leaf)
    # checkpointed, since the sort reads its input twice
    placed = with_ids(named.checkpoint(), ["tree", "rank", "digest"])
    trees = placed.groupBy("tree").agg(F.min("id").alias("first"), F.count("*").alias("size")).checkpoint()
    largest = trees.agg(F.max("size")).first()[0] or 0
    # joined a part at a time, so that a large tree's rows don't meet in one task
    part = lambda place: F.floor(place / FAN ** levels)
    parts = trees.withColumn("part", F.explode(F.sequence(part(F.col("first")), part(F.col("first") + F.col("size") - 1))))
    nodes = placed.withColumn("part", part(F.col("id"))).join(parts, ["tree", "part"]).select(
        "tree", "size", (F.col("id") - F.col("first")).alias("place"), "digest", "row")
    return _proven(nodes, largest, levels, lambda tops: _crown(tops, levels)).select(
        "row", F.col("digest").alias("leaf"), "subroot", "root", F.arrays_zip("before", "after").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))
