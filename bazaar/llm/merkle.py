"""A hash tree over the rows of a dataset, with an inclusion proof for every row.

Rows are the leaves.  Each group of rows (a language, say) is a tree of its own, and the
roots of these trees, in the order of their groups, are the leaves of one last tree.  A
tree is built level by level: up to eight neighbours become the hash of their joined hex
digests, until one node is left.

Four levels, or 4096 neighbouring nodes, form a superblock.  Superblocks are first reduced
to their roots, layer upon layer; then, from the top down, the nodes of each superblock meet
the part of the proof that lies above them, so no task sees more than one superblock.

A proof is a text with one part a level, divided by ``/``: the digests left of the node, a
dot, and those right of it.  ``fold`` recomputes the root from a digest and its proof.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.columns import if_small, stored

WIDTH, LEVELS = 8, 4
BLOCK = WIDTH**LEVELS

NODES = "tree string, position long, size long, digest string"


def digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value's byte count, a colon and the value; ``-`` for a null."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def join_digests(digests: list[str]) -> str:
    """The node above some neighbours."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def fold(own: str, proof: str) -> str:
    """The root that follows from a leaf's digest and its proof."""
    for level in proof.split("/") if proof else ():
        left, right = level.split(".")
        own = join_digests([left, own, right])
    return own


def local_levels(nodes: list[str], size: int) -> Iterator[list[str]]:
    """The levels of one superblock, its own nodes first, in a layer of ``size`` nodes."""
    yield nodes
    for _ in range(LEVELS):
        if size <= 1:
            return
        nodes = [join_digests(nodes[i : i + WIDTH]) for i in range(0, len(nodes), WIDTH)]
        size = -(-size // WIDTH)
        yield nodes


def _proofs(nodes: list[str], size: int, above: str) -> list[str]:
    """The proof of each node of a superblock, given the proof of the superblock's root."""
    parts: list[list[str]] = [[] for _ in nodes]
    for depth, level in enumerate(list(local_levels(nodes, size))[:-1]):
        beside = []
        for i in range(len(level)):
            first = i - i % WIDTH
            beside.append("".join(level[first:i]) + "." + "".join(level[i + 1 : first + WIDTH]))
        for i, own in enumerate(parts):
            own.append(beside[i // WIDTH**depth])
    return ["/".join([*own, above] if above else own) for own in parts]


def _block_root(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("position")
    first = nodes.iloc[0]
    *_, top = local_levels(nodes["digest"].tolist(), int(first["size"]))
    return pd.DataFrame({"tree": [first["tree"]], "position": [first["position"] // BLOCK], "size": [-(-first["size"] // BLOCK)], "digest": top})


def _prove_block(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("position")
    nodes["proof"] = _proofs(nodes["digest"].tolist(), int(nodes["size"].iloc[0]), above["proof"].iloc[0])
    return nodes.assign(subroot=above["subroot"].iloc[0], root=above["root"].iloc[0])


def _prove_rows(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    nodes = _prove_block(nodes, above)
    nodes["folded_root"] = [fold(own, proof) for own, proof in zip(nodes["found"], nodes["proof"])]
    return nodes.drop(columns=["tree", "position", "size"])


def _superblock(nodes: DataFrame):
    return nodes.groupBy("tree", F.expr(f"position div {BLOCK}").alias("block"))


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the roots of their superblocks, and so on, until each tree has one node."""
    layers = [nodes]
    while (layers[-1].agg(F.max("size")).first()[0] or 1) > 1:
        roots = _superblock(layers[-1].select("tree", "position", "size", "digest")).applyInPandas(_block_root, NODES)
        layers.append(stored(roots, "tree-layer"))
    return layers


def _prove_layers(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Carries the proofs of the topmost nodes down to the nodes of the lowest of ``layers``."""
    for nodes in reversed(layers):
        pairs = _superblock(nodes).cogroup(above.groupBy("tree", "position"))
        above = pairs.applyInPandas(_prove_block, NODES + ", proof string, subroot string, root string")
    return above


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds each row's ``position`` in its ``tree`` by ``order``, and the tree's ``size``.

    Rows are sorted in ranges and numbered there; one count for each range and tree then
    tells how many rows lie before.  The ranges are written, as they may fall differently
    when they are computed again.
    """
    keys = [F.col("tree"), *(F.col(c).asc_nulls_first() for c in order)]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    ranged = stored(ranged.withColumn("range", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "tree-rows")
    counts = ranged.groupBy("range", "tree").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first")
    starts = counts.select("range", "tree", before.alias("before"), F.sum("n").over(tree).alias("size"))
    placed = ranged.join(if_small(stored(starts, "tree-starts")), ["range", "tree"])
    return placed.withColumn("position", F.col("row") + F.col("before")).drop("range", "row", "before")


def prove_rows(rows: DataFrame) -> DataFrame:
    """Builds the trees over ``rows`` and proves every row.

    ``rows`` has the columns ``group`` (string), ``id``, ``digest`` and ``found``: the digest
    that the row has now, which differs from ``digest`` if the row was changed since.

    Returns ``id``, ``digest``, ``found``, the group's ``subroot``, the ``root``, the
    ``proof``, and ``folded_root``, which follows from ``found`` and the proof: the row is
    unchanged if it equals ``root``.  Rows are ordered by id, and by digest where they share
    one; a null id or group comes first.  Repeated rows are leaves of their own.  No rows
    give no rows.
    """
    kind = dict(rows.dtypes)["id"]
    key = F.coalesce(F.concat(F.lit("."), F.col("group")), F.lit(""))
    leaves = _numbered(rows.select(key.alias("tree"), "id", "digest", "found"), ["id", "digest"])
    layers = _layers(leaves.withColumn("id", F.col("id").cast("string")))
    groups = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    groups = stored(_numbered(groups, ["name"]), "tree-groups")
    upper = _layers(groups)
    root = upper[-1].select("tree", "position", F.lit("").alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    proved = _prove_layers([g.select("tree", "position", "size", "digest") for g in upper[:-1]], root)
    above = groups.join(proved.select("position", "proof", "root"), "position")
    above = above.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "proof", F.col("digest").alias("subroot"), "root")
    above = _prove_layers(layers[1:-1], stored(above, "tree-proofs"))
    pairs = _superblock(layers[0]).cogroup(above.groupBy("tree", "position"))
    found = pairs.applyInPandas(_prove_rows, "id string, digest string, found string, proof string, subroot string, root string, folded_root string")
    return found.withColumn("id", F.col("id").cast(kind))


def siblings(proof: Column) -> Column:
    """All digests of a proof, level by level and from left to right, as one text."""
    return F.regexp_replace(proof, "[./]", "")
