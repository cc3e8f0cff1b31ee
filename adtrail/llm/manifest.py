"""Merkle trees over a table's rows, by which any row can be checked against one digest.

Rows of a group are the leaves of a tree, in order; the groups' roots are the leaves of one
more tree.  Only every second level is stored, as runs of nodes that one stored parent
covers.  A proof needs the levels between too: they are recomputed from the run below,
used for the siblings on the way up, and not kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm.tables import sized
from adtrail.operators.joins import join_null_safe
from adtrail.session import materialize

FANOUT = 16
# Nodes below one stored parent, two levels up.
BLOCK = FANOUT * FANOUT


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values as text, each with its length in bytes; a null is a dash.

    The lengths keep rows apart whose values run together to the same text.
    """
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-"))
                             for v in values)), 256)


def _parents(nodes: Column) -> Column:
    """The digest of each run of up to ``FANOUT`` nodes."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda r: F.sha2(
        F.array_join(F.slice(nodes, r * FANOUT + 1, F.lit(FANOUT)), ""), 256))


def _above_block(nodes: Column, width: Column) -> Column:
    """The node that covers a whole block of a level with ``width`` nodes."""
    return F.when(width > FANOUT, _parents(_parents(nodes))[0]).when(
        width > 1, _parents(nodes)[0]).otherwise(nodes[0])


def _siblings(nodes: Column, place: Column) -> Column:
    return F.struct(F.array_join(F.slice(nodes, F.lit(1), place), "").alias("before"),
                    F.array_join(F.slice(nodes, place + 2, F.lit(FANOUT)), "").alias("after"))


def _store_levels(nodes: DataFrame) -> list[DataFrame]:
    """Every second level of all trees, in blocks: tree, width, block, members.

    ``nodes`` has tree, width (nodes of the tree), place and member, a struct with ``node``.
    """
    levels: list[DataFrame] = []
    while True:
        block = F.floor(F.col("place") / BLOCK).alias("block")
        members = F.array_sort(F.collect_list(F.struct("place", "member"))).alias("placed")
        levels.append(materialize(nodes.groupBy("tree", "width", block).agg(members).select(
            "tree", "width", "block", F.col("placed.member").alias("members"))))
        if (levels[-1].agg(F.max("width")).first()[0] or 0) <= BLOCK:
            return levels
        nodes = levels[-1].select(
            "tree", F.ceil(F.col("width") / BLOCK).alias("width"), F.col("block").alias("place"),
            F.struct(_above_block(F.col("members.node"), F.col("width")).alias("node")
                     ).alias("member"))


def _roots(levels: list[DataFrame]) -> DataFrame:
    return levels[-1].select(
        "tree", _above_block(F.col("members.node"), F.col("width")).alias("node"))


def _paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Each leaf's member and path, from ``roots`` (tree, path above the tree's root).

    A path lists the siblings before and after a node at each level, upwards.
    """
    above = roots.withColumn("block", F.lit(0).cast("long"))
    for depth, blocks in enumerate(reversed(levels), 1):
        upper = _parents(F.col("members.node"))
        runs = F.sequence(F.lit(0), F.floor((F.size("members") - 1) / FANOUT).cast("int"))
        split = F.transform(runs, lambda r: F.struct(
            r.alias("number"), F.slice("members", r * FANOUT + 1, F.lit(FANOUT)).alias("members"),
            F.when(F.col("width") > FANOUT, F.array(_siblings(upper, r))).otherwise(
                F.array().cast("array<struct<before:string,after:string>>")).alias("path")))
        run = blocks.join(sized(above, "100 + size(path) * 1100"), ["tree", "block"]).select(
            "tree", "width", "block", F.col("path").alias("above"), F.explode(split).alias("run"))
        below = run.select(
            "tree", "width", "block", "run.number", F.col("run.members.node").alias("nodes"),
            F.concat("run.path", "above").alias("above"), F.posexplode("run.members"))
        own = F.when(F.col("width") > 1, F.array(_siblings(F.col("nodes"), F.col("pos")))).otherwise(
            F.array().cast("array<struct<before:string,after:string>>"))
        place = F.col("block") * BLOCK + F.col("number") * FANOUT + F.col("pos")
        above = below.select("tree", place.alias("block"), F.col("col").alias("member"),
                             F.concat(own, "above").alias("path"))
        if depth < len(levels):
            above = materialize(above.drop("member"))
    return above.drop("block")


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add tree (the group's place among groups), place (in the group) and width (its rows).

    Rows are sorted over all tasks, so a group may be larger than any one of them.
    """
    rows = materialize(rows.repartitionByRange(group, *order).sortWithinPartitions(
        group, *order).withColumns({"_task": F.spark_partition_id(),
                                    "_nth": F.monotonically_increasing_id()}))
    pieces = rows.groupBy("_task", group).agg(F.min("_nth").alias("_first"), F.count("*").alias("_n"))
    own = Window.partitionBy(group)
    pieces = materialize(pieces.withColumns({
        "tree": F.dense_rank().over(Window.orderBy(group)).cast("long") - 1,
        "_before": F.sum("_n").over(own.orderBy("_task")) - F.col("_n"),
        "width": F.sum("_n").over(own)}))
    return join_null_safe(rows, sized(pieces, f"64 + coalesce(octet_length(`{group}`), 0)"),
                          ["_task", group]).withColumn(
        "place", F.col("_nth") - F.col("_first") + F.col("_before")).drop(
        "_task", "_nth", "_first", "_n", "_before")


def prove_rows(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Build the trees over ``leaves`` and return each leaf with its proof.

    ``leaves`` has ``leaf`` (a row's digest), the string column ``group``, the column
    ``order`` and any others, none of them named subroot, root or path.  Leaves of a group
    are ordered by ``order``, then by digest; groups by their bytes, null first.  Adds
    subroot (of the leaf's group), root (of the table) and path, from which ``fold_path``
    recomputes the root.  A lone leaf is its group's root, and a lone group's root is the
    table's.  Repeated rows are leaves of their own; an empty table has no rows and no root.
    """
    names = leaves.columns
    carried = F.struct(F.col("leaf").alias("node"), *(
        F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(names) if c != "leaf"))
    plain = leaves.select(F.col(f"`{group}`").alias("group"), F.col(f"`{order}`").alias("key"),
                          "leaf", carried.alias("member"))
    levels = _store_levels(_numbered(plain, "group", ["key", "leaf"]))
    subroots = materialize(_roots(levels))
    groups = _store_levels(subroots.select(
        F.lit(0).cast("long").alias("tree"), F.lit(subroots.count()).alias("width"),
        F.col("tree").alias("place"), F.struct("node", "tree").alias("member")))
    top = _roots(groups).select("tree", F.array().cast(
        "array<struct<before:string,after:string>>").alias("path"))
    root = _roots(groups).first()
    above = materialize(_paths(groups, top).select("member.tree", "path"))
    proved = _paths(levels, above).join(
        sized(subroots.withColumnRenamed("node", "subroot"), 96), "tree")
    return proved.select(
        *(F.col("member.node" if c == "leaf" else f"member.c{k}").alias(c)
          for k, c in enumerate(names)),
        "subroot", F.lit(root.node if root else None).cast("string").alias("root"), "path")


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(
        F.concat(level["before"], node, level["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, level by level upwards, each from left to right."""
    return F.sha2(F.array_join(F.transform(
        path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def verify_texts(docs: DataFrame) -> DataFrame:
    """Check received texts against the manifest of the original documents.

    ``docs`` has doc_id, source, lang, n_chars, text and received, the text as it arrived.
    Trees are built by source from the original rows.  Returns doc_id, leaf, subroot, root,
    proof_sha256 (see ``path_digest``), folded_root (from the received text and the original
    siblings) and verified: whether the two roots agree.
    """
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = materialize(docs.select(
        "doc_id", "source", row_digest(*others, F.col("text")).alias("leaf"),
        F.when(F.col("text").eqNullSafe(F.col("received")), F.lit(None)).otherwise(
            row_digest(*others, F.col("received"))).alias("changed")))
    proved = prove_rows(leaves, "source", "doc_id")
    folded = fold_path(F.coalesce("changed", "leaf"), F.col("path"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
