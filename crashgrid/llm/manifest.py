"""Merkle manifests: one digest for a whole table, and a short proof for every row.

The rows of a group form a hash tree, and the groups' roots form another one
above them.  Trees are built in aligned blocks.  A block keeps each level of its
part of a tree as one string of concatenated hex digests: the parents of a level
are the hashes of its fixed-width substrings, and what stands beside a node in
its substring are its siblings.  The blocks' own roots are the leaves of the
next round, so no task ever holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashgrid.llm.rows import column
from crashgrid.llm.sharding import number_rows
from crashgrid.session import materialize

DIGEST = 64  # hex digits
BLOCK = 1024  # nodes of a block, at most


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and its text, or ``-`` if it is null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its ``path`` of siblings."""
    return F.aggregate(path, leaf, lambda node, at: F.sha2(F.concat(at["left"], node.cast("binary"), at["right"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a ``path`` as one string: level by level, left to right."""
    return F.array_join(F.transform(path, lambda at: F.concat(at["left"], at["right"]).cast("string")), "")


def _parents(level: Column, fanout: int) -> Column:
    """The level above: the hash of every ``fanout`` consecutive digests, the last of which may be fewer."""
    width = fanout * DIGEST
    starts = F.sequence(F.lit(1), F.octet_length(level), F.lit(width))
    return F.array_join(F.transform(starts, lambda at: F.sha2(level.substr(at, F.lit(width)), 256)), "").cast("binary")


def _beside(level: Column, place: Column, fanout: int) -> Column:
    """The digests before and after a node in its run of ``fanout``."""
    first = place - place % fanout
    return F.struct(level.substr(first * DIGEST + 1, (place - first) * DIGEST).alias("left"),
                    level.substr((place + 1) * DIGEST + 1, (first + fanout - 1 - place) * DIGEST).alias("right"))


def _trees(nodes: DataFrame, most: int, fanout: int) -> DataFrame:
    """Blocks of the trees whose leaves are ``nodes`` (``tree``, ``leaves``, ``place``, ``node``, ``row``).

    ``most`` is the largest number of leaves of a tree.  Every block has its
    ``members`` in order, its ``levels`` below its own root, the path ``above``
    that, and the ``root`` of the whole tree.
    """
    spans = [1]
    while spans[-1] * fanout <= max(BLOCK, fanout):
        spans.append(spans[-1] * fanout)
    size = spans.pop()
    blocks = nodes.groupBy("tree", "leaves", F.floor(F.col("place") / size).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct((F.col("place") % size).cast("int").alias("at"), "node", "row"))).alias("members"))
    # A tree that fits a block ends at its root; in larger ones every block climbs equally high.
    climbs = F.filter(F.array(*map(F.lit, spans)), lambda span: span < F.col("leaves"))
    lowest = F.array(F.array_join(F.transform("members", lambda m: m["node"]), "").cast("binary"))
    levels = F.aggregate(climbs, lowest, lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1), fanout))))
    blocks = materialize(blocks.withColumn("levels", levels).withColumns({
        "top": F.element_at("levels", -1).cast("string"), "levels": F.slice("levels", 1, F.size("levels") - 1)}))
    none = F.array().cast("array<struct<left:binary,right:binary>>")
    if most <= size:
        return blocks.select("tree", "block", "members", "levels", none.alias("above"), F.col("top").alias("root"))
    higher = blocks.where(F.col("leaves") > size).select(
        "tree", F.ceil(F.col("leaves") / size).alias("leaves"), F.col("block").alias("place"), F.col("top").alias("node"), F.col("block").alias("row"))
    parents = _rows(_trees(higher, -(-most // size), fanout), fanout).select(
        F.col("tree").alias("of_tree"), F.col("row").alias("of_block"), "path", F.col("root").alias("of_root"))
    return blocks.join(parents, F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("block") == F.col("of_block")), "left").select(
        "tree", "block", "members", "levels", F.coalesce("path", none).alias("above"), F.coalesce("of_root", "top").alias("root"))


def _rows(trees: DataFrame, fanout: int) -> DataFrame:
    """Every leaf's ``row`` with its ``path`` to the ``root`` of its tree."""
    each = trees.select(*(c for c in trees.columns if c != "members"), F.explode("members").alias("member"))
    own = F.transform("levels", lambda level, i: _beside(level, F.floor(F.col("member.at") / F.pow(F.lit(fanout), i)).cast("int"), fanout))
    return each.select(*(c for c in trees.columns if c not in ("members", "levels", "above")), F.col("member.node").alias("node"),
                       F.col("member.row").alias("row"), F.concat(own, "above").alias("path"))


def _numbered(rows: DataFrame) -> tuple[DataFrame, int]:
    """Rows (``tree``, ``key``, ``node``, ``row``) with their ``place`` in their tree and its number of ``leaves``, and the largest such number."""
    numbered = materialize(number_rows(rows, ["tree", "key", "node"], "number"))
    # Rows stand in the order of their trees, so a tree's places begin at its lowest number.
    sizes = materialize(numbered.groupBy(F.col("tree").alias("of_tree")).agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("leaves")))
    placed = numbered.join(sizes, F.col("tree").eqNullSafe(F.col("of_tree"))).select(
        "tree", "leaves", (F.col("number") - F.col("first")).alias("place"), "node", "row")
    return placed, sizes.agg(F.max("leaves")).first()[0] or 0


def build_manifest(rows: DataFrame, key: str, group: str, leaf: str, fanout: int = 2, name: str = "manifest") -> DataFrame:
    """Add struct ``name`` with ``subroot``, ``root`` and ``path`` to every row.

    ``leaf`` is the column of the rows' own digests (see :func:`leaf_digest`).
    Rows of equal ``group`` form a tree in the order of ``key``: while there are
    several nodes, every ``fanout`` consecutive ones are replaced by the SHA-256
    of their digests' text.  What remains is the ``subroot``; the subroots, in
    the order of their groups, form ``root`` likewise.  ``path`` lists what
    stands to the ``left`` and ``right`` of each node on the way up, so that
    ``fold(leaf, path)`` gives the root.

    Null groups and keys come first.  Rows with equal keys are ordered by their
    digests, so repeated rows never change a root.  An empty table gives no rows.
    All columns pass through, so give narrow rows: they are shuffled twice.
    """
    inner = rows.select(column(group).alias("tree"), column(key).alias("key"), column(leaf).alias("node"),
                        F.struct(*map(column, rows.columns)).alias("row"))
    trees = _trees(*_numbered(inner), fanout)
    subroots = trees.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("root").alias("node"), F.col("tree").alias("row"))
    tops = _rows(_trees(*_numbered(subroots), fanout), fanout).select(
        F.col("row").alias("of_group"), F.col("path").alias("last"), F.col("root").alias("whole"))
    joined = trees.join(tops, F.col("tree").eqNullSafe(F.col("of_group"))).select(
        "members", "levels", F.concat("above", "last").alias("above"), "root", "whole")
    return _rows(joined, fanout).select("row.*", F.struct(F.col("root").alias("subroot"), F.col("whole").alias("root"), "path").alias(name))

