"""A Merkle manifest: one root digest for a dataset and a proof for every row.

Rows become leaves, ordered by id within their group. Every two neighbours are
hashed to a parent, level by level, until one node is left for the group; a node
without a neighbour is hashed alone. The groups' nodes, ordered by group, are joined
in the same way. Whoever holds a row, its proof and the root can tell whether the
row was changed, without the other rows.

Leaves stand in blocks of complete subtrees, so no task holds a whole group. In a
block, lag and lead at fixed offsets give each node its neighbour: level ``k`` looks
``2 ** k`` rows away, the rows where nodes begin count, and those where a parent
begins hash it. The nodes that blocks end in form the next, far smaller tier.

A digest is the SHA-256 of its joined inputs in lower-case hex, digests joined as hex
text. A null differs from empty text. Rows with a null group are a group of their own,
the first. Null ids come first. Repeated ids and rows all count: equal leaves may swap
places without changing a digest. An empty table has no rows and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inventa.session import materialize

#: Levels of the tree that one block holds: it has up to ``2 ** LEVELS`` leaves.
LEVELS = 10


def row_digest(*columns: str | Column) -> Column:
    """The leaf of a row: each value as its length in bytes, a colon and the text, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: str, proof: str) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.expr(f"aggregate({proof}, {leaf}, (node, s) -> sha2(concat(s.left, node, s.right), 256))")


def proof_digest(proof: str) -> Column:
    return F.expr(f"sha2(concat_ws('', transform({proof}, s -> concat(s.left, s.right))), 256)")


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``grp, id, node`` and others) with ``pos``, their place in the group, and its ``size``."""
    order = ["grp", "id", "node", "tie"]  # the last spreads repeated rows over partitions
    placed = leaves.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(placed.drop("tie").withColumn("at", F.monotonically_increasing_id()), "merkle-leaves")
    part = F.expr("shiftright(at, 33)").alias("part")
    runs = placed.groupBy(part, "grp").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    group = Window.partitionBy("grp")  # one row for each partition that the group reaches into
    before = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("part", "grp", (F.col("start") - F.coalesce(F.sum("n").over(before), F.lit(0))).alias("start"), F.sum("n").over(group).alias("size"))
    rows = placed.withColumn("part", part).alias("p").join(runs.alias("r"), F.expr("p.part = r.part AND p.grp <=> r.grp"))
    return rows.select("p.*", (F.col("at") - F.col("start")).alias("pos"), "size").drop("at", "part")


def _tier(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with the ``top`` of their block and the ``proof`` that leads there."""
    block = Window.partitionBy("grp", "block").orderBy("pos")
    rows = nodes.withColumn("block", F.expr(f"shiftright(pos, {levels})")).withColumn("top", F.col("node"))
    for k in range(levels):
        step = 1 << k
        rows = rows.withColumns({"before": F.lag("top", step).over(block), "after": F.coalesce(F.lead("top", step).over(block), F.lit(""))})
        rows = rows.withColumns({
            f"side{k}": F.expr(f"IF(pos % {step} = 0 AND size > {step}, IF(pos & {step} = 0, named_struct('left', '', 'right', after), "
                               "named_struct('left', before, 'right', '')), NULL)"),
            "top": F.expr(f"IF(pos % {2 * step} = 0 AND size > {step}, sha2(concat(top, after), 256), top)")})
    so_far = block.rowsBetween(Window.unboundedPreceding, 0)
    sides = F.array(*(F.last(f"side{k}", ignorenulls=True).over(so_far) for k in range(levels)))
    return rows.withColumns({"proof": F.array_compact(sides), "top": F.first("top").over(so_far)}).select(*nodes.columns, "block", "top", "proof")


def _trees(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with the ``top`` of their group's tree and the ``proof`` that leads there."""
    tier = _tier(nodes, levels)
    if nodes.where(F.col("size") > 1 << levels).isEmpty():
        return tier.drop("block")
    above = tier.where(F.col("pos") % (1 << levels) == 0).select(
        "grp", F.col("top").alias("node"), F.col("block").alias("pos"), F.expr(f"shiftright(size + {(1 << levels) - 1}, {levels})").alias("size"))
    above = _trees(materialize(above, "merkle-nodes"), levels)
    rows = tier.alias("t").join(above.alias("a"), F.expr("t.grp <=> a.grp AND t.block = a.pos"))
    return rows.select(*(f"t.{c}" for c in nodes.columns), "a.top", F.concat("t.proof", "a.proof").alias("proof"))


def merkle_proofs(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """For ``leaves`` with ``id``, ``grp`` and ``leaf``, and other columns that are kept:
    the group's ``subroot``, the dataset's ``root`` and the ``proof``, an array of what
    stands ``left`` and ``right`` of the row's node on each level, up to the root."""
    kept = [c for c in leaves.columns if c not in ("id", "grp", "leaf")]
    rows = leaves.select("id", "grp", F.col("leaf").alias("node"), F.struct(F.lit(0).alias("none"), *(F.col(f"`{c}`") for c in kept)).alias("kept"))
    trees = _trees(_numbered(rows), levels)
    groups = materialize(trees.where("pos = 0").select("grp", "top"), "merkle-subroots")
    joined = _trees(_numbered(groups.select(F.lit(0).alias("grp"), F.col("grp").alias("id"), F.col("top").alias("node"))), levels)
    rows = trees.alias("t").join(joined.alias("j"), F.expr("t.grp <=> j.id"))
    return rows.select("t.id", "t.grp", F.col("t.node").alias("leaf"), *(F.col(f"t.kept.`{c}`").alias(c) for c in kept),
                       F.col("t.top").alias("subroot"), F.col("j.top").alias("root"), F.concat("t.proof", "j.proof").alias("proof"))
