"""Helpers that several operators share: reliable checkpoints, connected
components and the byte rules for words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.session import new_run_folder, shared_folder

# Lower-cases A-Z and leaves every other byte alone.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words ``[^\\x20\\x09-\\x0D]+`` of a text with A-Z in lower case.
    ``bytes.split`` breaks on exactly those six white-space bytes."""
    return text.encode("utf-8", "replace").translate(LOWER).split() if text else []


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint
    folder, so that a lost executor never loses it."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back. Unlike a checkpoint, a
    written table has a known size when later joins are planned."""
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def slices(texts: list, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose texts hold about ``limit`` characters;
    a longer text is a range of its own."""
    start = size = 0
    for at, text in enumerate(texts):
        n = len(text or "")
        if size and size + n > limit:
            yield start, at
            start, size = at, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def usable(embedding: Column) -> Column:
    """True for vectors without NULL, NaN or infinite components."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(embedding) > 0), F.lit(False))


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, parent))")).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected links ``(a, b)``.

    Returns ``(node, component)`` for every node that has a link to another
    node; ``component`` is the smallest node it can reach. Each pass hangs
    every node's neighbours below the smallest of them, first the larger
    ones, then the smaller ones, which ends in one star per component after
    a number of passes that grows with the logarithm of its size. A node with very many
    neighbours is pre-aggregated before the shuffle, and its join can be split.
    """
    smaller: Column = F.least("a", "b")
    stars = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("node"), smaller.alias("parent")).distinct())
    before, now = None, _fingerprint(stars)
    while now[0] and now != before:
        both = stars.union(stars.select(F.col("parent"), F.col("node")))
        least = both.groupBy("node").agg(F.min("parent").alias("low")).withColumn("low", F.least("node", "low"))
        hung = both.join(least, "node").where("parent > node").select(F.col("parent").alias("node"), F.col("low").alias("parent")).distinct()
        least = hung.groupBy("node").agg(F.min("parent").alias("low"))
        lower = hung.join(least, "node").where("parent <> low").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
        stars = checkpointed(lower.union(least.select("node", F.col("low").alias("parent"))).distinct())
        before, now = now, _fingerprint(stars)
    return stars.withColumnRenamed("parent", "component")
