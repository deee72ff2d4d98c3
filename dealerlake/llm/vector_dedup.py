"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors with cosine c lie at squared distance 2 (1 - c). Vectors are
rotated, so that their differences spread evenly, and split into blocks of
WIDTH dimensions. If a pair is within the whole distance, at least one block is within
that block's proportional part of it. Each block is therefore range-joined under its own
budget over a grid; what a cell brings together is verified on whole vectors.

A pair counts only in the first block that admits it, so links are counted
without listing pairs, and each cell returns one link per vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.working import checkpointed, components, stored, usable

COSINE = 0.98
# Dimensions of a block, and how many of them make the grid; more axes give smaller cells and more copies.
WIDTH, AXES = 8, 2
# Vectors of a cell that one task compares with as many others.
PART = 2048
NODE = ("vec_id", "mark", "check")
CELLS = "label bigint, dims int, block int, cell string, home boolean, vec_id bigint, mark bigint, check bigint, n bigint, vector binary"


@lru_cache(8)
def rotation(dims: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0]


def budgets(dims: int, cosine: float) -> list[tuple[slice, float]]:
    """Blocks of dimensions and the squared distance that each admits."""
    whole = 2 * (1 - cosine) * (1 + 1e-9) + 1e-12
    return [(slice(a, min(a + WIDTH, dims)), whole * (min(a + WIDTH, dims) - a) / dims) for a in range(0, dims, WIDTH)]


def grid_cells(points: np.ndarray, radius: float) -> list[list[tuple[int, ...]]]:
    """Cells of each point: its own first, then those with points within ``radius`` of it."""
    width = 4 * radius
    own, at = np.floor(points / width).astype(np.int64), np.mod(points, width)
    sides = np.where(at <= radius * (1 + 1e-9), -1, np.where(at >= width - radius * (1 + 1e-9), 1, 0))
    return [[tuple(c + s for c, s in zip(cell, move, strict=True)) for move in product(*[(0, s) if s else (0,) for s in side])]
            for cell, side in zip(own.tolist(), sides.tolist(), strict=True)]


def link_cell(asking: np.ndarray, known: np.ndarray, same: np.ndarray, block: int, cosine: float) -> np.ndarray:
    """Links between unit vectors that ``block`` is the first to admit."""
    linked = (asking @ known.T >= cosine) & ~same
    a, b = asking @ rotation(asking.shape[1]), known @ rotation(asking.shape[1])
    for at, (dims, budget) in enumerate(budgets(asking.shape[1], cosine)[: block + 1]):
        apart = (a[:, dims] ** 2).sum(1)[:, None] + (b[:, dims] ** 2).sum(1) - 2 * a[:, dims] @ b[:, dims].T
        linked &= apart <= budget if at == block else apart > budget
    return linked


def link_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    ``embeddings`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Returns one row
    per input row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    ``vec_id`` reachable) and ``kept`` (whether that is its own). Vectors without a label, NULL, zero,
    or with NULL or non-finite components, link with nothing. Equal vectors are compared once and counted as often as they occur.
    """
    embedding = F.when(usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull(), F.col("embedding").cast("array<double>"))
    rows = embeddings.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), embedding.alias("embedding")).withColumn(
        "mark", F.when(F.col("embedding").isNotNull(), F.xxhash64("label", "embedding"))).withColumn("check", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding", "label", F.lit(1))))
    classes = rows.where("mark is not null").groupBy("mark", "check").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array(v, float) for v in batch.column("embedding").to_pylist()]
            units = [v / np.abs(v).max() for v in vectors]
            units = [v / np.sqrt(v @ v) for v in units]
            for dims in {len(u) for u in units}:
                rows = [k for k, u in enumerate(units) if len(u) == dims]
                turned = np.stack([units[k] for k in rows]) @ rotation(dims)
                for block, (part, budget) in enumerate(budgets(dims, cosine)):
                    places = grid_cells(turned[:, part][:, :AXES], float(np.sqrt(budget)))
                    found = [(k, ",".join(map(str, cell)), not at) for k, own in zip(rows, places, strict=True) for at, cell in enumerate(own)]
                    pick = pa.array([f[0] for f in found])
                    same = {c: batch.column(c).take(pick) for c in ("label", "vec_id", "mark", "check", "n")}
                    yield pa.record_batch({
                        "label": same["label"], "dims": pa.array([dims] * len(found), pa.int32()), "block": pa.array([block] * len(found), pa.int32()), "cell": pa.array([f[1] for f in found]),
                        "home": pa.array([f[2] for f in found]), **{c: same[c] for c in (*NODE, "n")}, "vector": pa.array([units[f[0]].tobytes() for f in found], pa.binary())})

    placed = classes.mapInArrow(cells, CELLS)
    where = ["label", "dims", "block", "cell"]
    large = placed.groupBy(*where).count().where(F.col("count") > PART).select(*where, F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    dealt = placed.join(large, where, "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", F.pmod("check", "parts").cast("int"))
    # Part i asks part j. A vector of part p is known to all that ask p, and asks all parts if the cell is its own.
    meetings = F.expr("""concat(transform(sequence(0, parts - 1), i -> struct(i as i, part as j, home and i = part as asks, true as known)),
                                transform(filter(sequence(0, parts - 1), j -> home and j <> part), j -> struct(part as i, j as j, true as asks, false as known)))""")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in NODE])
        dims, block = table.column("dims")[0].as_py(), table.column("block")[0].as_py()
        units = np.frombuffer(b"".join(table.column("vector").to_pylist()), float).reshape(-1, dims)
        asks, known = (np.flatnonzero(table.column(c).to_numpy()) for c in ("asks", "known"))
        counts = table.column("n").to_numpy()
        linked = link_cell(units[asks], units[known], asks[:, None] == known, block, cosine)
        lowest, before = np.arange(len(units)), None
        while linked.any() and not np.array_equal(before, lowest):
            before = lowest.copy()
            lowest[asks] = np.minimum(lowest[asks], np.where(linked, lowest[known], len(units)).min(1))
            lowest[known] = np.minimum(lowest[known], np.where(linked, lowest[asks][:, None], len(units)).min(0))
        links = np.zeros(len(units), np.int64)
        links[asks] = linked @ counts[known]
        told = np.flatnonzero((links > 0) | (lowest != np.arange(len(units))))
        own = {c: table.column(c).take(pa.array(told)) for c in NODE}
        other = {f"to_{c}": table.column(c).take(pa.array(lowest[told])) for c in NODE}
        return pa.table({**own, **other, "links": pa.array(links[told])})

    node, other = F.struct(*NODE), F.struct(*[F.col(f"to_{c}").alias(c) for c in NODE])
    found = checkpointed(dealt.withColumn("meeting", F.explode(meetings)).select(*where, "meeting.*", *NODE, "n", "vector").groupBy(*where, "i", "j").applyInArrow(
        compare, "vec_id bigint, mark bigint, check bigint, to_vec_id bigint, to_mark bigint, to_check bigint, links bigint"))
    groups = components(found.select(node.alias("a"), other.alias("b"))).select(F.col("node.mark").alias("mark"), F.col("node.check").alias("check"), F.col("component.vec_id").alias("component_id"))
    links = found.groupBy("mark", "check").agg(F.sum("links").alias("links"))
    known = classes.select("mark", "check", "n", F.col("vec_id").alias("first")).join(links, ["mark", "check"], "left").join(groups, ["mark", "check"], "left")
    known = stored(known, "vector-groups")  # read from files, so that the join can split the rows of a very common vector
    joined = rows.select("vec_id", "mark", "check").join(known, ["mark", "check"], "left")
    return joined.select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("n") - 1, F.lit(0))).alias("n_links"), F.coalesce("component_id", "first", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def group_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
