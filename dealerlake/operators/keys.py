"""Keys: first row per natural key, insert-if-absent, dense generated keys
and lookup joins.

None of these moves a whole table into one task. The first-row rule is a
``row_number() == 1`` window, which Spark limits per partition before the
shuffle, so a key holding a third of all rows is cut down map-side. Dense
keys come from a range partitioning plus per-partition offsets, not from a
single global window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerlake.session import new_run_folder

# Up to this many repeated keys are sent to the rows; with more, all rows are dealt by key.
FEW_REPEATED = 2_000_000


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, into files of the cluster's shared folder.

    Every later use reads these files, so all uses see the same rows and the loss of an
    executor never forces a recomputation from the inputs. Later uses read only the
    columns they need, and joins are planned by the known size.
    """
    folder = new_run_folder(rows.sparkSession, "rows")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def first_per_key(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (a total order)."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_rank", F.row_number().over(window)).filter(F.col("_rank") == 1).drop("_rank")


def version(columns: list[str]) -> Column:
    """A 64-bit digest of a row's values, to tell versions of one key apart without moving the values. NULL differs from every value."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())])


def first_per_rare_repeat(rows: DataFrame, key: str, order: list[Column], among: DataFrame | None = None) -> DataFrame:
    """:func:`first_per_key` for keys that seldom repeat and are never NULL.

    ``among`` has all keys of ``rows``, and maybe others, where they can be read without deriving ``rows``.

    Keys are counted first. Rows whose key is unique stay where they are; only
    the others are dealt by key and sorted. Keys pack so well that adaptive execution would
    put many millions of them into one task, so they are dealt into a fixed number of parts.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repeated = materialize((rows if among is None else among).select(key).repartition(parts, key).groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(key))
    if repeated.count() > FEW_REPEATED:
        return first_per_key(rows, [key], order)
    repeated = F.broadcast(repeated)
    return rows.join(repeated, key, "left_anti").unionByName(first_per_key(rows.join(repeated, key, "left_semi"), [key], order))


def lowest_per_value(rows: DataFrame, by: str) -> DataFrame:
    """Distinct rows but for ``by``, each with its lowest ``by``. Repeats are combined before they travel, without sorting."""
    return rows.groupBy(*[c for c in rows.columns if c != by]).agg(F.min(by).alias(by))


def insert_if_absent(stored: DataFrame, incoming: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Rows of ``incoming`` to add: one per key, none whose key is stored.

    Stored rows are never updated; repeats inside the batch keep the first
    row under ``order``.
    """
    firsts = first_per_key(incoming, keys, order)
    return firsts.join(stored.select(*keys), on=keys, how="left_anti")


def max_key(stored: DataFrame, key: str) -> int:
    """Largest stored key, 0 for an empty table (one small aggregate)."""
    value = stored.agg(F.max(key)).first()[0]
    return int(value or 0)


def max_keys(tables: dict[str, DataFrame], keys: dict[str, str]) -> dict[str, int]:
    """Largest stored key of several tables in one job; 0 when empty."""
    parts = [tables[t].agg(F.max(k).cast("bigint").alias("m")).select(F.lit(t).alias("t"), "m")
             for t, k in keys.items()]
    rows = reduce(DataFrame.unionByName, parts).collect()
    return {r["t"]: int(r["m"] or 0) for r in rows}


def assign_keys(new_rows: DataFrame, key: str, order: list[str], start_after: int) -> DataFrame:
    """Give ``new_rows`` keys ``start_after + 1 .. start_after + n`` in ``order``.

    ``order`` must be unique per row. Rows are range-partitioned and sorted on
    it; each partition numbers its rows and adds the count of all earlier
    partitions. The numbered rows are materialised before use, because range
    boundaries are sampled and must not be drawn twice. Partition sizes, one
    row per partition, are the only thing brought to the driver. The result
    does not depend on input order or partition count.
    """
    ranged = (new_rows.repartitionByRange(*order)
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id()))
    ranged = materialize(ranged)
    sizes = sorted(tuple(r) for r in ranged.groupBy("_part")
                   .agg(F.count(F.lit(1)).alias("n"), F.min("_seq").alias("first")).collect())
    if not sizes:
        return ranged.withColumn(key, F.lit(None).cast("bigint")).drop("_part", "_seq")
    base, shifts = start_after + 1, ["0"] * (sizes[-1][0] + 1)
    for part, n, first in sizes:
        shifts[part] = str(base - first)
        base += n
    # One constant array, read by partition number.
    shift = F.get(F.split(F.lit(" ".join(shifts)), " ").cast("array<bigint>"), F.col("_part"))
    return ranged.withColumn(key, (F.col("_seq") + shift).cast("bigint")).drop("_part", "_seq")


def assign_keys_small(new_rows: DataFrame, key: str, order: list[str], start_after: int) -> DataFrame:
    """:func:`assign_keys` for row sets with a fixed small bound (the lookup
    lists): one sorted window, deterministic, nothing materialised."""
    window = Window.orderBy(*order)
    return new_rows.withColumn(key, (F.row_number().over(window) + F.lit(start_after)).cast("bigint"))


def join_lookup(facts: DataFrame, lookup: DataFrame, on, how: str = "inner", bounded: bool = False) -> DataFrame:
    """Join a lookup table. Adaptive execution chooses the join from measured
    sizes and splits skewed keys. ``bounded`` marks lookups built only from
    the shop's fixed lists (a few dozen rows), which are broadcast as is."""
    if bounded:
        return facts.join(F.broadcast(lookup), on=on, how=how)
    return facts.join(lookup, on=on, how=how)
