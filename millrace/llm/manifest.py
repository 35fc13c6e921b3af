"""A Merkle manifest of a table: one digest for all rows, and a proof for each of them.

Rows are leaves.  In each group (a language, a source) the leaves stand in the
order of their key, and every ``fanout`` consecutive nodes become one parent
until a single node, the group's subroot, remains; the subroots, ordered by
group, become the root in the same way.  A level is made by a slot pivot:
conditional aggregates spread the children of each parent into one column per
slot.  The columns in a row, hashed, are the parent; the columns without a
node's own slot are its siblings.  Proofs are then handed down level by level,
so a leaf never meets more than its own parent's row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import written
from millrace.operators.ranking import ordered_row_number

FANOUT = 8
SALTS = 64


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts in a row."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(values: Sequence[Column]) -> Column:
    """Digest of a row's values; lengths keep neighbouring values apart, and null differs from empty."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def proof_digest(path: Column) -> Column:
    """Digest of all sibling digests of a path, from the leaf's level up to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``; it is the manifest's root only if the leaf is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def _climb(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of parents above ``nodes(_group, _position, _size, _child)``, and each group's last node.

    A level holds ``_group, _position, _size`` and a column for each slot.
    The last nodes are ``_group, _depth, _top``: how many levels lie below them, and their digest.
    """
    levels, tops = [], []
    most = nodes.agg(F.max("_size")).first()[0] or 1
    while True:
        tops.append(nodes.where("_size = 1").select("_group", F.lit(len(levels)).alias("_depth"), F.col("_child.digest").alias("_top")))
        if most == 1:
            break
        slot = F.col("_position") % fanout
        slots = [F.first(F.when(slot == i, F.col("_child")), ignorenulls=True).alias(f"_slot{i}") for i in range(fanout)]
        above = F.floor(F.col("_position") / fanout).alias("_position")
        size = F.ceil(F.first("_size") / fanout).alias("_size")
        level = written(nodes.where("_size > 1").groupBy("_group", above).agg(size, *slots), "manifest")
        levels.append(level)
        children = [F.coalesce(F.col(f"_slot{i}.digest"), F.lit("")) for i in range(fanout)]
        nodes = level.select("_group", "_position", "_size", F.struct(digest(*children).alias("digest")).alias("_child"))
        most = -(-most // fanout)
    all_tops = tops[0]
    for more in tops[1:]:
        all_tops = all_tops.unionByName(more)
    return levels, all_tops


def _descend(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``_child, _path, _above`` of every node in ``nodes``, from ``tops(_group, _depth, _path, _above)`` down."""
    digests = [F.coalesce(F.col(f"_slot{i}.digest"), F.lit("")) for i in range(fanout)]
    steps = [
        F.struct(
            (F.col("_position") * fanout + i).alias("_position"),
            F.col(f"_slot{i}").alias("_child"),
            F.struct(F.concat(F.lit(""), *digests[:i]).alias("left"), F.concat(F.lit(""), *digests[i + 1 :]).alias("right")).alias("_step"),
        )
        for i in range(fanout)
    ]
    lone = tops.where("_depth = 0").join(nodes.where("_size = 1").select("_group", "_child"), "_group")
    out = lone.select("_child", "_path", "_above")
    known = None
    for depth in range(len(levels), 0, -1):
        new = tops.where(F.col("_depth") == depth).select("_group", F.lit(0).cast("long").alias("_position"), "_path", "_above")
        known = new if known is None else known.unionByName(new)
        children = levels[depth - 1].join(known, ["_group", "_position"]).select("_group", "_path", "_above", F.inline(F.array(*steps)))
        children = children.where("_child IS NOT NULL").withColumn("_path", F.concat(F.array("_step"), "_path"))
        known = children.select("_group", "_position", "_path", "_above")
        if depth == 1:
            out = out.unionByName(children.select("_child", "_path", "_above"))
    return out


def build_manifest(rows: DataFrame, group: str, key: str, leaf: str = "leaf", fanout: int = FANOUT) -> DataFrame:
    """The columns of ``rows`` with ``subroot, root`` and ``path``, one row for each row.

    ``path`` lists, from the leaf's level up to the root, the digests to the
    ``left`` and ``right`` of the node under the same parent; see :func:`fold`.

    Rows without a group form a group of their own that comes first, and rows
    without a key come first in their group.  Rows with equal keys follow in
    the order of their leaves, so that repeated rows are leaves each.  An
    empty table has no root and gives no rows.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(named.alias("_group"), F.col(key).alias("_key"), F.struct(F.col(leaf).alias("digest"), F.struct(*rows.columns).alias("row")).alias("_child"))
    leaves = ordered_row_number(leaves, ["_key", "_child.digest"], ["_group"], "_number", kind="long")
    # a group meets its size in as many parts as there are salts
    leaves = leaves.withColumn("_salt", F.col("_number") % SALTS)
    sizes = leaves.groupBy("_group").agg(F.max("_number").alias("_size"))
    sizes = sizes.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    leaves = leaves.join(sizes, ["_group", "_salt"]).select("_group", (F.col("_number") - 1).alias("_position"), "_size", "_child")
    levels, subroots = _climb(leaves, fanout)

    heads = subroots.select("_group", F.struct(F.col("_top").alias("digest"), F.struct("_group", "_depth").alias("row")).alias("_child"))
    heads = ordered_row_number(heads, ["_group"], (), "_number", kind="long")
    heads = heads.select(F.lit("").alias("_group"), (F.col("_number") - 1).alias("_position"), F.lit(heads.count()).cast("long").alias("_size"), "_child")
    upper, root = _climb(heads, fanout)
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    root = root.select("_group", "_depth", no_steps.alias("_path"), F.col("_top").alias("_above"))
    tops = _descend(heads, upper, root, fanout).select(
        "_child.row.*", "_path", F.struct(F.col("_child.digest").alias("subroot"), F.col("_above").alias("root")).alias("_above")
    )
    return _descend(leaves, levels, written(tops, "manifest"), fanout).select("_child.row.*", "_above.*", F.col("_path").alias("path"))
