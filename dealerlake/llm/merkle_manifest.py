"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every document is a leaf. The leaves of a source, in the order of their ids, form
a tree in which every three neighbours become the digest of their digests, until
one node is left: the source's own root. These roots form a tree in the same way.
Whoever has the root can check a single document with its proof, the digests beside
its path, without reading the others.

The tree is built with windows. On the rows of a block, the nodes of level k stand
3^k rows apart, so ``lag`` and ``lead`` with fixed offsets reach a node's siblings.
Masks by slot (first, second or third child) tell which of them are in its run. The
row of a first child also holds the digest of the parent. A block has a fixed number
of leaves, so a source with a third of all documents is spread over many tasks; the
nodes left at the end of all blocks are the leaves of the next, much smaller, pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.llm.working import checkpointed, stored

FANOUT = 3
# Levels that one pass builds. A block has FANOUT ** LEVELS = 2187 rows.
LEVELS = 7


def digest(*inputs: Column) -> Column:
    return F.sha2(F.concat(*inputs), 256)


def _framed(value: Column) -> Column:
    """A value with its length in bytes before it, so that no two rows give the same input."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(text: Column) -> Column:
    """Digest of a document's id, source, language, size and ``text``."""
    return digest(*[_framed(v) for v in (F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)])


def numbered(nodes: DataFrame, tree: str, *order: str) -> DataFrame:
    """Adds ``at``, the place of each row within its ``tree`` (from 0) by ``order``,
    NULL first, and ``size``, the tree's number of rows. Rows are dealt by ranges of
    the whole order, so that a large tree is spread over many partitions."""
    keys = [F.col(c).asc_nulls_first() for c in (tree, *order)]
    dealt = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()})
    dealt = checkpointed(dealt)  # the ranges are sampled and must not be drawn twice
    parts = dealt.groupBy(F.col(tree).alias("of"), F.col("part").alias("in")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("of").orderBy("in")
    shifts = stored(parts.select("of", "in", (F.sum("n").over(before) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("of")).alias("size")), "places")
    return dealt.join(shifts, (F.col("part") == F.col("in")) & F.col(tree).eqNullSafe(F.col("of"))).withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "of", "in", "shift")


def _block_levels(nodes: DataFrame, tree: str) -> DataFrame:
    """Builds LEVELS levels above ``nodes`` (``tree``, ``at``, ``size``, ``node``).

    Adds ``block``, ``path`` (an array with the siblings to the left and right of the row's
    ancestor on each level that has any node to join) and ``top`` (on the first row of a block, the last digest)."""
    within = Window.partitionBy(tree, "block").orderBy("at")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows, node = nodes.withColumn("block", F.floor(F.col("at") / FANOUT**LEVELS)), "node"
    for level in range(LEVELS):
        apart = FANOUT**level
        slot = F.floor(F.col("at") / apart) % FANOUT
        stands, joins = F.col("at") % apart == 0, F.col("size") > apart  # a node of this level; a level with more than one node

        def sibling(offset: int) -> Column:
            found = (F.lead if offset > 0 else F.lag)(node, abs(offset) * apart).over(within)
            return F.when((slot + offset >= 0) & (slot + offset < FANOUT), F.coalesce(found, F.lit(""))).otherwise(F.lit(""))

        left, right = (F.concat(*[sibling(k) for k in side]) for side in (range(1 - FANOUT, 0), range(1, FANOUT)))
        rows = rows.withColumn(f"beside{level}", F.when(stands & joins, F.struct(left.alias("left"), right.alias("right"))))
        parent = F.when(stands & (slot == 0), F.when(joins, digest(F.col(node), F.col(f"beside{level}.right"))).otherwise(F.col(node)))
        rows, node = rows.withColumn(f"node{level + 1}", parent), f"node{level + 1}"
    # The first leaf below a node is the last row so far that has the node's siblings.
    path = F.array_compact(F.array(*[F.when(F.col("size") > FANOUT**k, F.last(f"beside{k}", ignorenulls=True).over(so_far)) for k in range(LEVELS)]))
    return rows.select(*nodes.columns, "block", path.alias("path"), F.col(node).alias("top"))


def build_trees(nodes: DataFrame, tree: str) -> DataFrame:
    """Merkle trees of ``nodes`` (``tree``, ``at``, ``size``, ``node`` and more), one for each value of ``tree``.

    Adds ``path``, the siblings of every node on its way to the top as an array of (left,
    right), and ``top``, the digest that is left. Further columns are kept.
    """
    levels = checkpointed(_block_levels(nodes, tree))
    blocks = levels.where(F.col("top").isNotNull()).select(tree, F.col("block").alias("at"), F.ceil(F.col("size") / FANOUT**LEVELS).alias("size"), F.col("top").alias("node"))
    if not blocks.where("size > 1").isEmpty():
        above = build_trees(blocks, tree)
    else:
        above = blocks.select(tree, "at", F.array().cast(levels.schema["path"].dataType).alias("path"), F.col("node").alias("top"))
    above = stored(above.select(F.col(tree).alias("of"), F.col("at").alias("of_block"), F.col("path").alias("further"), F.col("top").alias("end")), "blocks")
    joined = levels.join(above, F.col(tree).eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")))
    return joined.select(*nodes.columns, F.concat("path", "further").alias("path"), F.col("end").alias("top"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path give."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def proof(path: Column) -> Column:
    """The siblings on a path as one text, level by level, left to right."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "")


def manifest(documents: DataFrame, received: Column | None = None) -> DataFrame:
    """Leaf, proof and roots of every document, and whether a received copy is genuine.

    ``documents`` needs ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; other columns
    are ignored. ``received`` is the text of the copy to check, by default the text itself.
    Returns one row per input row: ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root``, ``path``,
    ``folded_root`` (from the received text and the path) and ``verified``. NULL is a source of its
    own and comes first, as NULL ids do. Rows with the same id are ordered by their digests. An empty table gives an
    empty result.
    """
    leaves = documents.select("doc_id", "source", leaf_digest(F.col("text")).alias("node"), leaf_digest(F.col("text") if received is None else received).alias("copy"))
    trees = build_trees(numbered(leaves, "source", "doc_id", "node"), "source")
    subroots = trees.where("at = 0").select(F.lit(0).alias("all"), "source", F.col("top").alias("node"))
    sources = stored(build_trees(numbered(subroots, "all", "source"), "all").select(F.col("source").alias("of"), F.col("path").alias("further"), F.col("top").alias("root")), "sources")
    rows = trees.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn("path", F.concat("path", "further"))
    rows = rows.withColumn("folded_root", folded(F.col("copy"), F.col("path")))
    return rows.select("doc_id", F.col("node").alias("leaf"), F.col("top").alias("subroot"), "root", "path", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def verify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Manifest of the whole ``documents`` table, checked against a copy in which
    every document with an even checksum has lost its line breaks."""
    lost = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    rows = manifest(spark.read.parquet(f"{sf_dir}/documents.parquet"), lost)
    return rows.select("doc_id", "leaf", "subroot", "root", F.sha2(proof(F.col("path")), 256).alias("proof_sha256"), "folded_root", "verified")
