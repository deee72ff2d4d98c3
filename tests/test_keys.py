"""Dense key generation and first-row-per-key selection."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dealerlake.operators import keys
from dealerlake.operators.keys import assign_keys, assign_keys_small, first_per_key, first_per_rare_repeat, insert_if_absent, join_lookup, lowest_per_value, materialize, version
from dealerlake.sources import schemas
from dealerlake.sources.store import TableStore


def test_dense_keys_follow_byte_order_for_any_partitioning(spark):
    phones = [f"+{random.Random(i).randint(1, 99)}-{i:05d}" for i in range(2000)] + ["+1 5", "+1-5", "1-5", ""]
    expected = {p: 100 + i + 1 for i, p in enumerate(sorted(phones, key=lambda s: s.encode()))}
    for parts in (1, 3, 17):
        df = spark.createDataFrame([(p,) for p in random.Random(parts).sample(phones, len(phones))], "phone string")
        keyed = assign_keys(df.repartition(parts), "customer_id", ["phone"], 100)
        assert {r["phone"]: r["customer_id"] for r in keyed.collect()} == expected


def test_dense_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "phone string")
    assert assign_keys(df, "customer_id", ["phone"], 5).count() == 0


def test_small_keys(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "name string")
    assert sorted(tuple(r) for r in assign_keys_small(df, "k", ["name"], 10).collect()) == [
        ("a", 11), ("b", 12), ("c", 13)]


def test_first_per_key_breaks_ties_by_order(spark):
    rows = [(1, 5, "x"), (1, 3, "y"), (1, 3, "a"), (2, 9, "z")]
    df = spark.createDataFrame(rows, "k int, o int, v string")
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], [F.col("o"), F.col("v")]).collect())
    assert got == [(1, 3, "a"), (2, 9, "z")]


def test_insert_if_absent_never_updates(spark):
    stored = spark.createDataFrame([("a", 1)], "name string, pos int")
    incoming = spark.createDataFrame([("a", 0), ("b", 3), ("b", 2)], "name string, pos int")
    got = sorted(tuple(r) for r in insert_if_absent(stored, incoming, ["name"], [F.col("pos")]).collect())
    assert got == [("b", 2)]


def test_hot_key_is_limited_before_the_shuffle(spark, capsys):
    df = spark.range(1000).select((F.col("id") % 2).alias("k"), "id")
    first_per_key(df, ["k"], [F.col("id")]).explain()
    plan = capsys.readouterr().out
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_rows_with_a_unique_key_stay_where_they_are(spark, monkeypatch):
    df = spark.range(400, numPartitions=4).select(F.when(F.col("id") < 3, 0).otherwise(F.col("id")).alias("k"), "id").withColumn("place", F.spark_partition_id())
    expected = [0, *range(3, 400)]
    firsts = first_per_rare_repeat(df, "k", [F.col("id")]).withColumn("now", F.spark_partition_id())
    assert sorted(r["id"] for r in firsts.collect()) == expected
    assert firsts.where("k > 0 and place <> now").count() == 0
    monkeypatch.setattr(keys, "FEW_REPEATED", 0)
    assert sorted(r["id"] for r in first_per_rare_repeat(df, "k", [F.col("id")]).collect()) == expected


def test_repeats_are_combined_without_sorting(spark, capsys):
    df = spark.createDataFrame([("a", "x", 3), ("a", "x", 2), ("a", None, 5), ("a", None, 4)], "k string, v string, id long")
    lowest = lowest_per_value(df, "id")
    assert {tuple(r) for r in lowest.collect()} == {("a", "x", 2), ("a", None, 4)}
    lowest.explain()
    assert "Sort" not in capsys.readouterr().out


def test_a_small_new_lookup_is_sent_to_the_rows(spark, capsys, tmp_path):
    """Rows are not dealt by the key of a lookup whose table is still empty and whose new rows are few."""
    stored = TableStore(spark, str(tmp_path)).no_rows(schemas.CUSTOMERS).select("customer_id", "phone")
    new = materialize(spark.createDataFrame([(1, "+1")], "customer_id long, phone string"))
    sales = materialize(spark.range(1000).select(F.lit("+1").alias("phone"), "id"))
    joined = join_lookup(sales, stored.unionByName(new), "phone")
    joined.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out and joined.count() == 1000


def test_repeated_keys_are_counted_in_a_fixed_number_of_parts(spark, monkeypatch):
    parts = []

    def watched(rows):
        parts.append(rows.select(F.spark_partition_id()).distinct().count())
        return materialize(rows)

    monkeypatch.setattr(keys, "materialize", watched)
    rows = spark.range(1000).select((F.col("id") % 500).alias("k"), "id")
    assert first_per_rare_repeat(rows, "k", [F.col("id")]).count() == 500
    assert parts == [int(spark.conf.get("spark.sql.shuffle.partitions"))]


def test_versions_of_a_row_differ_where_a_null_moves(spark):
    rows = [("a", None, "b"), ("a", "b", None), (None, "a", "b"), ("a", None, "b")]
    found = [r["v"] for r in spark.createDataFrame(rows, "x string, y string, z string").select(version(["x", "y", "z"]).alias("v")).collect()]
    assert len(set(found)) == 3 and found[0] == found[3]
