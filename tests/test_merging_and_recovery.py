"""Customers merged into one, and sales recovered from badly typed labels. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dealerlake.operators import constraints
from dealerlake.plans import analyses, corrections, deliveries, jobs, merging, pipeline, recovery, withdrawals
from dealerlake.sources.store import TableStore
from tests import helpers
from tests.test_stored_loads import LATER, loaded, sale


def merge_all(store: TableStore):
    tables = pipeline.read_shop(store)
    return merging.merge(store, analyses.merge_candidates(tables["customers"], tables["sales"]))


def phones(store: TableStore) -> dict:
    return {r["phone"]: (r["person_name"], r["phones"], r["sales"]) for r in merging.customers_with_phones(store).collect()}


def test_merged_customers_stay_one_in_later_loads(spark):
    store, lists = helpers.store(spark), helpers.lists(spark)
    first = helpers.feed(spark, [sale(1, phone="+1-5", name="Ann Lee"), sale(2, phone="+1-5", name="Ann Lee"), sale(3, phone="15", name="ann  lee"), sale(4, phone="9", name="Bob")])
    deliveries.load_delivery(store, first, lists)
    before = loaded(store)
    assert merge_all(store).count() == 1
    assert phones(store) == {"+1-5": ("Ann Lee", ["+1-5", "15"], 3), "9": ("Bob", ["9"], 1)}
    after = loaded(store)
    assert {i: r["sale_id"] for i, r in after.items()} == {i: r["sale_id"] for i, r in before.items()}
    assert merge_all(store).isEmpty()

    more = first.union(helpers.feed(spark, [sale(5, phone="15", name="ann  lee"), *(sale(10 + k, phone="1 5", name="ANN LEE") for k in range(5))]))
    deliveries.load_delivery(store, more, lists)
    pipeline.normalize(store, lists, skip_loaded=True)
    assert phones(store)["+1-5"] == ("Ann Lee", ["+1-5", "15"], 4)
    assert len({r["customer_id"] for r in pipeline.read_shop(store)["customers"].collect()}) == 3
    merge_all(store)  # the customer who stayed is now merged into another, with all phones
    assert phones(store) == {"1 5": ("ANN LEE", ["+1-5", "1 5", "15"], 9), "9": ("Bob", ["9"], 1)}
    assert constraints.foreign_key_violations(pipeline.read_shop(store)).isEmpty()


def test_a_rerun_moves_no_raw_rows_to_find_merged_customers(spark, monkeypatch):
    store, lists = helpers.store(spark), helpers.lists(spark)
    deliveries.load_delivery(store, helpers.feed(spark, [sale(1, phone="+1-5", name="Ann Lee"), sale(2, phone="15", name="ann lee")]), lists)
    merge_all(store)
    pipeline.land(store, helpers.feed(spark, [sale(3, phone="15", name="ann lee")]))
    monkeypatch.setattr(pipeline, "lead_phones", lambda store, raw: pytest.fail("raw rows were joined with merged phones"))
    pipeline.normalize(store, lists, skip_loaded=True)
    assert [p[1:] for p in phones(store).values()] == [(["+1-5", "15"], 3)]


def test_corrections_and_withdrawals_know_merged_customers(spark):
    store, lists = helpers.store(spark), helpers.lists(spark)
    feed = helpers.feed(spark, [sale(1, phone="+1-5", name="Ann Lee"), sale(2, phone="+1-5", name="Ann Lee"), sale(3, phone="15", name="ann lee"), sale(4, phone="15", name="ann lee", received=LATER)])
    deliveries.load_delivery(store, feed, lists)
    merge_all(store)
    corrections.apply_corrections(store, helpers.feed(spark, [sale(3, price="5.00", phone="15", name="ann lee", received=LATER)]))
    assert phones(store) == {"+1-5": ("Ann Lee", ["+1-5", "15"], 4)}
    withdrawals.withdraw(store, feed, LATER, LATER + dt.timedelta(days=1))
    assert phones(store) == {"+1-5": ("Ann Lee", ["+1-5", "15"], 3)}


def test_merging_keeps_all_sales_and_phones(spark, data_dir):
    found = merging.merge_customers(spark, os.path.join(data_dir, "sf0.001"))
    raw, sales = jobs.landed_raw(spark, os.path.join(data_dir, "sf0.001")), jobs.normalize_car_shop(spark, os.path.join(data_dir, "sf0.001"))
    leading = found.select(F.explode("phones").alias("phone"))
    assert sorted(r[0] for r in leading.collect()) == sorted(r[0] for r in raw.select("phone").distinct().collect())
    assert found.agg(F.sum("sales")).first()[0] == sales.count()
    assert found.where(F.size("phones") > 1).count() > 0


@pytest.mark.parametrize(("label", "expected"), [
    ("kia Rio, red", ("Kia", "Rio,", "red")),
    ("Kia  Rio X ,RED ", ("Kia", "Rio X,", "red")),
    ("Kia Rio dark red", ("Kia", "Rio, dark", "dark red")),
    ("Kia Rio, sport, Dark  Red", ("Kia", "Rio, sport, dark", "dark red")),
    ("kia sport Rio, red", ("Kia Sport", "Rio,", "red")),
    ("KIA Rio, red", ("KIA", "Rio,", "red")),
    ("Kia red", None), ("Kia, red", None), ("Kiax Rio, red", None), ("kia Rio, mauve", None), ("kia Rio", None), ("", None), ("red", None),
])
def test_labels_are_read_whatever_their_typing(spark, label, expected):
    lists = helpers.lists(spark, colors=["red", "dark red"], brands=[("Kia", "USA"), ("KIA", "USA"), ("Kia Sport", "USA")])
    loaded_names = [lists[t].select("name", F.col("list_pos").alias("key")) for t in ("brands", "colors")]
    names = [recovery._names(n, "key", lists[t]) for n, t in zip(loaded_names, ("brands", "colors"), strict=True)]
    found = recovery.read_labels(spark.createDataFrame([(label,)], "auto string"), *names).collect()
    brands, colors = {1: "Kia", 2: "KIA", 3: "Kia Sport"}, {1: "red", 2: "dark red"}
    assert [(brands[r["brand_id"]], r["model_name"], colors[r["color_id"]]) for r in found] == ([expected] if expected else [])


def test_recovery_adds_sales_once_and_changes_none(spark):
    store, lists = helpers.store(spark), helpers.lists(spark)
    deliveries.load_delivery(store, helpers.feed(spark, [sale(1), sale(2, auto="kia Rio RED"), sale(3, auto="kia Ceed, red"), sale(4, auto="Nobody X, red")]), lists)
    before = loaded(store)
    assert sorted(r[0] for r in recovery.recover(store, lists).collect()) == [2, 3]
    after = loaded(store)
    assert after[1] == before[1] and {i: (r["sale_id"], r["model_name"]) for i, r in after.items()} == {1: (1, "Rio,"), 2: (2, "Rio,"), 3: (3, "Ceed,")}
    assert recovery.recover(store, lists).isEmpty() and loaded(store) == after
    assert {r["auto"] for r in pipeline.read_raw(store).collect()} == {"Kia Rio, red", "kia Rio RED", "kia Ceed, red", "Nobody X, red"}


def test_recovery_reads_each_label_once(spark, monkeypatch):
    store, lists, read = helpers.store(spark), helpers.lists(spark), []
    deliveries.load_delivery(store, helpers.feed(spark, [sale(1), *(sale(k, auto="kia Rio RED") for k in range(2, 30))]), lists)
    read_labels = recovery.read_labels

    def watched(rows, *names):
        read.extend((r["auto"], len(rows.inputFiles()) > 0) for r in rows.collect())
        return read_labels(rows, *names)

    monkeypatch.setattr(recovery, "read_labels", watched)
    assert recovery.recover(store, lists).count() == 28
    assert read == [("kia Rio RED", True)]


def test_a_recovery_that_breaks_a_rule_writes_nothing(spark):
    store, lists = helpers.store(spark), helpers.lists(spark)
    deliveries.load_delivery(store, helpers.feed(spark, [sale(1), sale(2, auto="kia Rio, red"), sale(3, auto="kia Rio, red", price="0.00")]), lists)
    before = loaded(store)
    with pytest.raises(pipeline.LoadRejected):
        recovery.recover(store, lists)
    assert loaded(store) == before
