"""Near-duplicate documents by SuperMinHash signatures.

1. Each text becomes its set of distinct word shingles and a SuperMinHash
   signature (Ertl 2017). Slots of one element get ranks 0, 1, 2, ... in a
   random order, which makes the slots negatively correlated and the
   similarity estimate less noisy than with independent minima; a rank is
   only looked at while some slot could still improve.
2. Texts with equal sets collapse into one class.
3. Classes that agree in all rows of a band share a bucket. Within a bucket,
   links are confirmed on the full sets and leave as a star per connected group.
4. Stars are merged to components over the whole corpus.

Buckets above ``BLOCK`` classes are dealt into blocks at random, differently in each
band. Blocks are searched alone first, which connects almost all of a large
group. Classes of a dealt bucket that are then still outside its largest
component are compared with every block, so no link between components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.working import LOWER, checkpointed, components, mixed, slices, stored

WIDTH = 5
THRESHOLD = (75, 100)
ROWS, BANDS = 3, 22
BLOCK = 1000
SLICE = 1_000_000

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(0, 2**64, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base % 2**64, np.uint64)]))


_UP, _DOWN = _powers(_BASE, 2 * SLICE), _powers(pow(_BASE, -1, 2**64), 2 * SLICE)


def word_hashes(raw: bytes) -> np.ndarray:
    """64-bit hashes of the white-space separated words of ``raw``, in order."""
    found, at = [], 0
    while at < len(raw):
        end = min(len(raw), at + SLICE)
        while end < len(raw) and not _SPACE[raw[end]]:
            end += 1
        data = np.frombuffer(raw, np.uint8, end - at, at)
        up, down = (_UP, _DOWN) if len(data) < len(_UP) else (_powers(_BASE, len(data)), _powers(pow(_BASE, -1, 2**64), len(data)))
        edges = np.flatnonzero(np.diff(~_SPACE[data], prepend=False, append=False))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up[: len(data)])])
        found.append(mixed((sums[edges[1::2]] - sums[edges[::2]]) * down[edges[::2]]))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct hashes of a text's ``width``-word shingles. A text of
    fewer words has its whole sequence as one; without words the set is empty."""
    words = word_hashes((text or "").encode("utf-8", "replace").translate(LOWER))
    n = min(width, len(words))
    if not n:
        return words
    total = words[: len(words) - n + 1] + np.uint64(n)
    for k in range(1, n):
        total = total * _STEP + words[k : len(words) - n + 1 + k]
    total = np.sort(mixed(total))
    return total[np.diff(total, prepend=~total[:1]) != 0]


def signatures(elements: np.ndarray, sizes: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signatures (one row per set) of sets that lie one after
    another in ``elements``. A value holds the rank in its top byte and random
    bits below, so comparing values compares rank first."""
    best = np.full((len(sizes), slots), np.iinfo(np.uint64).max)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = None
    for rank in range(slots):
        draw = mixed(elements + np.uint64((rank + 1) * 0xA0761D6478BD642F % 2**64))
        pick = (rank + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots - rank) >> np.uint64(32))).astype(np.int64)
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(elements))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[rows, rank]
        np.minimum.at(best.reshape(-1), owner * slots + slot, np.uint64(rank << 56) | (mixed(draw) >> np.uint64(8)))
        live = (best.max(1) >= np.uint64((rank + 1) << 56))[owner]
        if not live.any():
            break
        if order is None:
            elements, owner, slot = elements[live], owner[live], slot[live]
            order = np.tile(np.arange(slots, dtype=np.uint8), (len(elements), 1))
            order[np.arange(len(elements)), slot] = 0
        elif live.mean() < 0.7:
            elements, owner, order = elements[live], owner[live], order[live]
    return best


SIGNED = "doc_id bigint, n_shingles bigint, class binary, bands array<bigint>"


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salt = np.arange(1, ROWS * BANDS + 1, dtype=np.uint64) * _STEP
    for batch in batches:
        ids, texts = batch.column("doc_id"), batch.column("text")
        for start, end in _ranges(texts):
            sets = [shingle_set(t) for t in texts.slice(start, end - start).to_pylist()]
            sizes = np.array([len(s) for s in sets])
            marks = signatures(np.concatenate(sets), sizes, ROWS * BANDS)
            bands = mixed(mixed(marks + salt).reshape(len(sets), BANDS, ROWS).sum(2, dtype=np.uint64)).view(np.int64)
            yield pa.record_batch({
                "doc_id": ids.slice(start, end - start),
                "n_shingles": pa.array(sizes, pa.int64()),
                "class": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                "bands": pa.array([b if n else None for b, n in zip(bands, sizes, strict=True)], pa.list_(pa.int64()))})


def _ranges(texts: pa.Array) -> Iterator[tuple[int, int]]:
    import pyarrow.compute as pc

    return slices([range(n or 0) for n in pc.binary_length(texts).to_pylist()], SLICE)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for start, end in _ranges(texts):
            sets = [shingle_set(t).tobytes() for t in texts.slice(start, end - start).to_pylist()]
            yield pa.record_batch({"class": pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()), "elements": pa.array(sets, pa.binary())})


def linked(sets: list[np.ndarray], first: np.ndarray, share: tuple[int, int] = THRESHOLD) -> list[tuple[int, int]]:
    """Links that connect what is connected among ``sets``, each confirmed on
    the full sets: ``(member, member through which it was reached)``.

    Searches breadth first and compares each reached set only with those not
    reached yet. A pair without a member in ``first`` isn't compared.
    """
    sizes = np.array([len(s) for s in sets])
    values, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    rest, links, queue = np.arange(len(sets)), [], []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        now, queue = np.array(queue[:16]), queue[16:]
        if not len(rest):
            break
        has = np.zeros((len(values), len(now)), np.uint8)
        for k, x in enumerate(now):
            has[tokens[starts[x] : starts[x + 1]], k] = 1
        near = np.empty((len(rest), len(now)), bool)
        for part in np.array_split(np.arange(len(rest)), max(1, int(sizes[rest].sum()) // 500_000)):
            own = rest[part]
            rows = np.concatenate([tokens[starts[x] : starts[x + 1]] for x in own])
            common = np.add.reduceat(has[rows], np.concatenate([[0], np.cumsum(sizes[own])[:-1]]), axis=0, dtype=np.int64)
            near[part] = common * share[1] >= (sizes[own][:, None] + sizes[now] - common) * share[0]
        near &= first[rest][:, None] | first[now]
        reached = near.any(1)
        links += [(x, now[k]) for x, k in zip(rest[reached], near[reached].argmax(1), strict=True)]
        queue += list(rest[reached])
        rest = rest[~reached]
    return links


def _link_block(table: pa.Table) -> pa.Table:
    table = table.sort_by("class")
    names = table.column("class").to_pylist()
    found = linked([np.frombuffer(x, np.uint64) for x in table.column("elements").to_pylist()], np.array(table.column("first").to_pylist()))
    return pa.table({"a": pa.array([names[a] for a, _ in found], pa.binary()), "b": pa.array([names[b] for _, b in found], pa.binary())})


def _links(blocks: DataFrame, sets: DataFrame) -> DataFrame:
    return (blocks.join(sets, "class").groupBy("bucket", "block", "part").applyInArrow(_link_block, "a binary, b binary"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose shingle sets overlap by 75 % or more.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    ``doc_id`` reachable over links) and ``kept`` (whether that is the document
    itself). NULL texts and texts without words have no shingle and stay alone.
    Repeated rows are in one group. An empty table gives an empty result.
    """
    signed = checkpointed(documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_signed, SIGNED))
    classes = signed.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    banded = classes.select("class", "doc_id", F.posexplode("bands").alias("band", "value"))
    # Buckets with the same members in several bands are searched once.
    buckets = (banded.groupBy("band", "value").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(class))").alias("x"), F.expr("bit_xor(xxhash64(class, 1))").alias("y"))
               .where("n > 1").groupBy("n", "x", "y").agg(F.min(F.struct("band", "value")).alias("bucket")).select("n", "bucket.*"))
    members = checkpointed(banded.join(buckets, ["band", "value"]).select(
        F.struct("band", "value").alias("bucket"), "class", "doc_id", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
        .withColumn("block", F.pmod(F.xxhash64("class", "bucket"), F.col("blocks")).cast("int")))
    wanted = members.select("doc_id").distinct()
    sets = checkpointed(documents.select(F.col("doc_id").cast("bigint"), "text").join(wanted, "doc_id", "left_semi").select("text")
                        .mapInArrow(_sets, "class binary, elements binary").dropDuplicates(["class"]))
    links = checkpointed(_links(members.select("bucket", "block", "class", F.lit(0).alias("part"), F.lit(True).alias("first")), sets))
    groups = components(links)
    dealt = members.where("blocks > 1").join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    largest = dealt.groupBy("bucket", "component").count().groupBy("bucket").agg(F.max(F.struct("count", "component")).alias("top"))
    dealt = dealt.join(largest, "bucket").withColumn("outside", F.col("component") != F.col("top.component"))
    outside = dealt.where("outside").select("bucket", "class", F.col("block").alias("part"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("first"))
    parts = outside.select("bucket", "block", "part").distinct()
    against = dealt.select("bucket", "block", "class").join(parts, ["bucket", "block"]).select("bucket", "block", "class", "part", F.lit(False).alias("first"))
    across = outside.unionByName(against).groupBy("bucket", "block", "part", "class").agg(F.max("first").alias("first"))
    more = checkpointed(_links(across, sets))
    if not more.isEmpty():
        groups = components(links.union(more))
    placed = signed.select("doc_id", "n_shingles", "class").join(groups.withColumnRenamed("node", "class"), "class", "left")
    placed = placed.withColumn("group", F.coalesce("component", "class"))
    lowest = classes.join(groups.withColumnRenamed("node", "class"), "class", "left").groupBy(F.coalesce("component", "class").alias("group")).agg(F.min("doc_id").alias("component_id"))
    lowest = stored(lowest, "text-groups")  # read from files, so that the join can split the documents of a large group
    return placed.join(lowest, "group", "left").withColumn("component_id", F.coalesce("component_id", "doc_id")).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
