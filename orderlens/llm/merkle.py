"""A Merkle manifest of a dataset: one digest for everything, and a proof for every row.

Rows are leaves of a tree per group, and the groups' roots are leaves of the
tree above. Each tree is cut into aligned blocks of leaves. A block hashes its
own subtree; then blocks exchange roots in a butterfly: in every round the
aligned groups of `fanout` subtrees swap their roots, and every block hashes
the parent itself. Ancestors are so hashed more than once, but after the last
round each block holds the tree's root and all siblings on its way up, and no
second pass down the tree is needed. Only a few digests per block ever move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import store
from orderlens.session import materialize

FANOUT = 2
BLOCK_LEAVES = 1 << 14


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each written as its byte count, a colon and the value, or as '-' if null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]).cast("binary"), 256)


def group_key(column: Column) -> Column:
    """A text that is never null and sorts like the column, nulls first."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit("-"))


def numbered_leaves(leaves: DataFrame, order: Sequence[str], block_leaves: int) -> DataFrame:
    """Number the leaves of every tree from 0 in `order`, and give the block of each.

    `leaves` is a stored table with the columns tree and leaf. Rows are sorted
    in ranges; only the row count of each range and tree is summed up.
    """
    keys = ["tree", *order]
    rows = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = store(rows.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "sorted-leaves")
    runs = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    per_tree = Window.partitionBy("tree").orderBy("part")
    before = F.coalesce(F.sum("size").over(per_tree.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"),
                       F.sum("size").over(Window.partitionBy("tree")).alias("leaves"))
    numbered = rows.join(runs, ["tree", "part"]).withColumn("number", F.col("at") + F.col("shift"))
    return numbered.withColumns({
        "block": F.floor(F.col("number") / block_leaves),
        "blocks": F.ceil(F.col("leaves") / block_leaves),
    }).drop("part", "at", "shift", "leaves")


def levels_of(leaves: list[str], fanout: int, height: int | None) -> list[list[str]]:
    """The nodes of a subtree, level by level from its leaves to its root.

    `height` is the number of levels above the leaves that a block of a larger
    tree has; a tree of its own ends at its first lone node.
    """
    levels = [leaves]
    while len(levels) <= height if height is not None else len(levels[-1]) > 1:
        nodes = levels[-1]
        levels.append([digest("".join(nodes[at:at + fanout])) for at in range(0, len(nodes), fanout)])
    return levels


def block_height(fanout: int, block_leaves: int) -> int:
    height, size = 0, 1
    while size < block_leaves:
        height, size = height + 1, size * fanout
    if size != block_leaves:
        raise ValueError(f"a block must hold a power of {fanout} leaves, not {block_leaves}")
    return height


def exchange_roots(blocks: DataFrame, fanout: int) -> DataFrame:
    """Carry every block from its own root to the tree's root.

    `blocks` has tree, block, blocks (their number in the tree) and root. Adds
    `lefts` and `rights`: for each level above the block, the digests before
    and after its own node among the children of their parent. In the round of
    span s a block holds the root of its s neighbours and hears the root of
    each other subtree of its group from the block at the same place there, or
    from the last block if the tree ends before it.
    """
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    none = F.expr("CAST(array() AS array<string>)")
    state = blocks.withColumns({"lefts": none, "rights": none})
    span = 1
    while span < most:
        own = F.floor(F.col("block") / span)
        begin = (F.floor(own / fanout) * fanout + F.col("child")) * span
        asked = state.where(F.col("blocks") > span).select(
            "tree", "block", "blocks", F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))).alias("child"),
        ).withColumn("begin", begin).where("begin < blocks").select(
            "tree", "block", "child", F.least(F.col("begin") + F.col("block") % span, F.col("blocks") - 1).alias("sender"))
        sent = state.select("tree", F.col("block").alias("sender"), F.col("root").alias("heard"))
        heard = asked.join(sent, ["tree", "sender"]).groupBy("tree", "block").agg(
            F.array_sort(F.collect_list(F.struct("child", "heard"))).alias("family"))

        def joined(part: Column) -> Column:
            return F.concat_ws("", F.transform(part, lambda node: node["heard"]))

        place = (own % fanout).cast("int")
        family = F.col("family")
        state = materialize(state.join(heard, ["tree", "block"], "left").withColumn("place", place).select(
            "tree", "block", "blocks",
            F.when(family.isNull(), F.col("root")).otherwise(F.sha2(joined(family).cast("binary"), 256)).alias("root"),
            F.when(family.isNull(), F.col("lefts")).otherwise(F.concat("lefts", F.array(
                joined(F.filter(family, lambda node: node["child"] < F.col("place")))))).alias("lefts"),
            F.when(family.isNull(), F.col("rights")).otherwise(F.concat("rights", F.array(
                joined(F.filter(family, lambda node: node["child"] > F.col("place")))))).alias("rights")))
        span *= fanout
    return state


def fold(leaf: str, lefts: Sequence[str], rights: Sequence[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    for left, right in zip(lefts, rights):
        leaf = digest(left + leaf + right)
    return leaf


def climb(leaves: DataFrame, order: Sequence[str], fanout: int = FANOUT,
          block_leaves: int = BLOCK_LEAVES) -> tuple[DataFrame, DataFrame]:
    """Number the leaves of every tree and work out each block's way to the tree's root.

    Returns the numbered leaves, and the blocks as `exchange_roots` leaves them.
    """
    height = block_height(fanout, block_leaves)
    numbered = numbered_leaves(leaves, order, block_leaves)

    def subtree_root(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        nodes = rows.sort_values("number")["leaf"].tolist()
        root = levels_of(nodes, fanout, height if first["blocks"] > 1 else None)[-1][0]
        return pd.DataFrame({"tree": [first["tree"]], "block": [first["block"]], "blocks": [first["blocks"]], "root": [root]})

    roots = numbered.select("tree", "block", "blocks", "number", "leaf").groupBy("tree", "block").applyInPandas(
        subtree_root, "tree string, block long, blocks long, root string")
    return numbered, exchange_roots(materialize(roots), fanout)


def siblings_in_block(rows: pd.DataFrame, fanout: int, height: int) -> Iterator[tuple[list[str], list[str]]]:
    """For each leaf of a sorted block, the digests before and after its node on every level of the block."""
    levels = levels_of(rows["leaf"].tolist(), fanout, height if rows["blocks"].iloc[0] > 1 else None)
    for at in range(len(rows)):
        lefts, rights = [], []
        for nodes in levels[:-1]:
            begin = at - at % fanout
            lefts.append("".join(nodes[begin:at]))
            rights.append("".join(nodes[at + 1:begin + fanout]))
            at //= fanout
        yield lefts, rights


def manifest(rows: DataFrame, order: str, fanout: int = FANOUT, block_leaves: int = BLOCK_LEAVES) -> DataFrame:
    """Subtree root, root and proof for every row.

    `rows` has tree (see `group_key`), leaf (see `row_digest`), the column
    `order`, and `presented`: the digest of the row as someone presents it now,
    which is checked against the tree. Leaves of a tree ascend by `order`,
    equal ones by leaf. Returns `order`, leaf, subroot, root, proof_sha256 (of
    all siblings from the leaf to the root, left to right), folded_root (from
    `presented` and the siblings) and verified. Nulls in `order` come first,
    repeated rows are leaves of their own, and an empty table has no proofs.
    """
    height = block_height(fanout, block_leaves)
    stored = store(rows.select("tree", "leaf", "presented", F.col(order).alias("id")), "leaves")
    numbered, blocks = climb(stored, ["id", "leaf"], fanout, block_leaves)

    subroots = store(blocks.where("block = 0").select("tree", F.col("root").alias("leaf")), "subroots")
    # The groups are the leaves of a single tree, in the order of their keys.
    top_numbered, top_blocks = climb(
        subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "leaf"), ["group"], fanout, block_leaves)

    def ways_up(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("number", ignore_index=True)
        ways = list(siblings_in_block(part, fanout, height))
        return pd.DataFrame({
            "tree": part["group"], "top_root": part["root"],
            "top_lefts": [own + list(above) for (own, _), above in zip(ways, part["lefts"])],
            "top_rights": [own + list(above) for (_, own), above in zip(ways, part["rights"])]})

    tops = top_numbered.join(top_blocks.drop("blocks"), ["tree", "block"]).groupBy("tree", "block").applyInPandas(
        ways_up, "tree string, top_root string, top_lefts array<string>, top_rights array<string>")
    ways = materialize(blocks.join(tops, "tree").select(
        "tree", "block", F.col("root").alias("subroot"), F.col("top_root").alias("root"),
        F.concat("lefts", "top_lefts").alias("lefts"), F.concat("rights", "top_rights").alias("rights")))

    id_type = stored.schema["id"].dataType.simpleString()

    def prove(key, part: pd.DataFrame, way: pd.DataFrame) -> pd.DataFrame:
        part, way = part.sort_values("number", ignore_index=True), way.iloc[0]
        proofs, folded = [], []
        for presented, (lefts, rights) in zip(part["presented"], siblings_in_block(part, fanout, height)):
            lefts, rights = lefts + list(way["lefts"]), rights + list(way["rights"])
            proofs.append(digest("".join(left + right for left, right in zip(lefts, rights))))
            folded.append(fold(presented, lefts, rights))
        return pd.DataFrame({"id": part["id"], "leaf": part["leaf"], "subroot": way["subroot"], "root": way["root"],
                             "proof_sha256": proofs, "folded_root": folded})

    proved = numbered.groupBy("tree", "block").cogroup(ways.groupBy("tree", "block")).applyInPandas(
        prove, f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proved.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("id", order)
