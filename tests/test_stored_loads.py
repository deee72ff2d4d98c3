"""Lasting stores: loads that become visible in one step, deliveries, corrections and stored reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from dealerlake.operators import constraints, dimensions, ingest
from dealerlake.operators.keys import first_per_key, materialize
from dealerlake.plans import analyses, corrections, deliveries, jobs, pipeline, withdrawals
from dealerlake.session import new_run_folder
from dealerlake.sources import schemas
from dealerlake.sources.store import RAW_NS, SHOP_NS, TableStore
from dealerlake.streaming import feed as feed_stream
from tests import helpers

LATER = helpers.ARRIVAL + dt.timedelta(days=3)


def sale(rid, auto="Kia Rio, red", price="900.00", phone="+1-1", name="Ann", date="2022-05-01", received=helpers.ARRIVAL):
    return (rid, auto, "6.1", price, date, name, phone, "0", "Korea", received)


def loaded(store: TableStore) -> dict:
    tables = pipeline.read_shop(TableStore(store.spark, store.root))
    return {r["source_id"]: r for r in pipeline.flat_sales(tables["sales"], tables).collect()}


def test_a_stopped_load_shows_nothing(spark, monkeypatch):
    store = helpers.store(spark)
    pipeline.land(store, helpers.feed(spark, helpers.SEED_ROWS))

    def stop(*_, **__):
        raise OSError("stopped before publishing")

    with monkeypatch.context() as stopped:
        stopped.setattr(store, "publish", stop)
        with pytest.raises(OSError):
            pipeline.normalize(store, helpers.lists(spark))
    other = TableStore(spark, store.root)
    assert all(rows.isEmpty() for rows in pipeline.read_shop(other).values())
    pipeline.normalize(store, helpers.lists(spark), skip_loaded=True)
    assert len(loaded(store)) == 10


def test_deliveries_load_only_what_is_new(spark):
    store, lists = helpers.store(spark), helpers.lists(spark)
    first = helpers.feed(spark, [sale(5), sale(7, auto="Kia Rio, blue", phone="+1-2", name="Bob")])
    deliveries.load_delivery(store, first, lists)
    keys = {i: r["sale_id"] for i, r in loaded(store).items()}
    grown = first.union(helpers.feed(spark, [sale(5, price="1.00"), sale(1, name="Other"), sale(2, auto="BMW X, red", phone="+1-3", name="Cid")]))
    landed = pipeline.land(store, grown)
    assert sorted(r["id"] for r in landed.collect()) == [1, 2]
    load = deliveries.load_waiting(store, lists)  # as after a stop between landing and loading
    assert sorted(r["source_id"] for r in load.new["sales"].collect()) == [1, 2]
    now = loaded(store)
    assert {i: now[i]["sale_id"] for i in keys} == keys and sorted(now) == [1, 2, 5, 7]
    assert now[1]["person_name"] == "Ann" and now[5]["price"] == D("900.00")
    assert deliveries.load_delivery(store, grown, lists) is None and len(loaded(store)) == 4
    with pytest.raises(FileNotFoundError):
        deliveries.load_waiting(helpers.store(spark), lists)


def test_corrections_rewrite_only_the_files_that_hold_them(spark):
    store, lists = helpers.store(spark), helpers.lists(spark)
    deliveries.load_delivery(store, helpers.feed(spark, [sale(1), sale(2), sale(3, auto="Nobody Car, red")]), lists)
    deliveries.load_delivery(store, helpers.feed(spark, [sale(4), sale(5)]), lists)
    before, files = loaded(store), {t: set(store.files(*t)) for t in ((RAW_NS, "sales"), (SHOP_NS, "sales"))}
    sent_again = helpers.feed(spark, [sale(1, price="800.00", received=LATER), sale(2, auto="Nobody Car, red", received=LATER),
                                      sale(3, auto="BMW X, red", phone="+1-9", name="New", received=LATER), sale(4, received=LATER), sale(5, price=None, received=LATER)])
    assert sorted(r["id"] for r in corrections.apply_corrections(store, sent_again).collect()) == [1, 2, 3]
    after = loaded(store)
    assert sorted(after) == [1, 3, 4, 5]
    assert (after[1]["price"], after[1]["sale_id"], after[3]["person_name"]) == (D("800.00"), before[1]["sale_id"], "New")
    assert len({r["sale_id"] for r in after.values()}) == 4 and after[4] == before[4]
    for table, old in files.items():
        now = set(store.files(*table))
        assert len(old & now) >= 1, "files without a corrected row stay as they are"
    assert corrections.apply_corrections(store, sent_again).count() == 0 and loaded(store) == after
    assert deliveries.load_delivery(store, sent_again, lists) is None, "corrected rows aren't new ones"


def test_a_correction_that_breaks_a_rule_changes_nothing(spark):
    store = helpers.store(spark)
    deliveries.load_delivery(store, helpers.feed(spark, [sale(1), sale(2)]), helpers.lists(spark))
    before = loaded(store)
    with pytest.raises(pipeline.LoadRejected):
        corrections.apply_corrections(store, helpers.feed(spark, [sale(1, price="0.00", received=LATER), sale(2, price="5.00", received=LATER)]))
    assert loaded(store) == before and {r["price"] for r in pipeline.read_raw(store).collect()} == {D("900.00")}


def test_reports_come_from_stored_tables_or_fail(spark):
    store = helpers.store(spark)
    pipeline.land(store, helpers.feed(spark, helpers.SEED_ROWS))
    with pytest.raises(FileNotFoundError):
        jobs.stored_reports(spark, store.root)
    pipeline.normalize(store, helpers.lists(spark))
    found = {}
    for r in jobs.stored_reports(spark, store.root).collect():
        found.setdefault(r["report"], []).append(tuple(r)[1:])
    assert len(found) == 12
    assert found["prefix_buyers_raw"] == [(None, None, None, D("4.00"), None, None)]
    assert ("Tesla", 2022, None, D("47817.92"), None, None) in found["brand_year_price_norm"]
    assert ("Unknown", None, None, D("106219.60"), D("106219.60"), None) in found["origin_price_range_raw"]
    assert ("Ivan Petrov", None, None, None, None, "Lada Vesta, grey") in found["customer_cars_raw"]


@pytest.mark.parametrize("published", [False, True])
def test_a_stream_stopped_around_its_write_counts_each_row_once(spark, monkeypatch, published):
    root = new_run_folder(spark, "stream-stop")
    arrivals = f"{root}/arrivals"
    rows = [sale(1), sale(1), sale(2, price=None), sale(3, phone="+1-4")]
    helpers.feed(spark, rows).repartition(3).write.parquet(arrivals)
    publish = TableStore.publish

    def stop(store, *args, **kwargs):
        if published:
            publish(store, *args, **kwargs)
        raise OSError("stopped")

    def run() -> TableStore:
        store = TableStore(spark, root)
        feed_stream.run_landing(spark, arrivals, store, f"{root}/_progress/landing", downstream=feed_stream.customers_downstream)
        return TableStore(spark, root)

    with monkeypatch.context() as stopped:
        stopped.setattr(TableStore, "publish", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    store = run()
    assert [tuple(r) for r in feed_stream.quarantine_counts(store).collect()] == [(2023, 4, 2, 1, 1)]
    assert sorted(r["id"] for r in feed_stream.landed_raw(store).collect()) == [1, 3]
    assert store.read(RAW_NS, "quarantine", schemas.QUARANTINE).count() == 1
    assert pipeline.read_shop(store)["customers"].count() == 2


def test_moves_follow_each_customer_over_partition_borders(spark):
    """A made-up buyer with most purchases, spread over all partitions."""
    start = dt.date(2022, 1, 1)
    rows = [(1, start + dt.timedelta(days=k // 3), k, k * 7 % 5) for k in range(500)] + [(c, start, 1000 + c, 1) for c in range(2, 30)] + [(2, start, 999, 3)]
    history = spark.createDataFrame(rows, "customer_id long, sale_date date, source_id long, brand_id long").repartition(4)
    ordered = sorted(rows)
    expected = sorted((b[0], a[3], b[3], (b[1] - a[1]).days) for a, b in zip(ordered, ordered[1:]) if a[0] == b[0])
    assert sorted(map(tuple, analyses.purchase_moves(history).collect())) == expected


def test_text_dates_land_if_they_are_dates(spark):
    batch = helpers.feed(spark, [sale(1), sale(2)]).withColumn("date", F.when(F.col("id") == 1, "2022-05-01").otherwise("first of May"))
    store = helpers.store(spark)
    pipeline.land(store, batch)
    assert [(r["id"], r["date"]) for r in pipeline.read_raw(store).collect()] == [(1, dt.date(2022, 5, 1))]
    assert [r["reason"] for r in store.read(RAW_NS, "quarantine", schemas.QUARANTINE).collect()] == ["overflow:date"]


def test_broken_keys_and_references_are_found(spark):
    store = helpers.store(spark)
    deliveries.load_delivery(store, helpers.feed(spark, [sale(1), sale(2, phone="+1-2")]), helpers.lists(spark))
    tables = pipeline.read_shop(store)
    assert constraints.foreign_key_violations(tables).isEmpty() and constraints.unique_key_violations(tables).isEmpty()
    tables["sales"] = tables["sales"].withColumn("model_id", F.when(F.col("source_id") == 2, 77)).withColumn("color_id", F.col("color_id") * 1)
    tables["customers"] = tables["customers"].union(tables["customers"].where("phone = '+1-2'"))
    orphans = {(r["child_table"], r["reference"], r["missing_value"]) for r in constraints.foreign_key_violations(tables).collect()}
    assert orphans == {("sales", "model_id", None), ("sales", "model_id", 77)}
    repeated = {(r["table_name"], r["key_name"], r["copies"]) for r in constraints.unique_key_violations(tables).collect()}
    assert repeated == {("customers", "customer_id", 2), ("customers", "phone", 2)}


def test_lookup_lists_load_once_in_name_order(spark):
    store = helpers.store(spark)
    names = spark.createDataFrame([(1, "red"), (2, "blue"), (3, "red")], schemas.COLOR_LIST)
    for _ in range(2):
        pipeline.load_lookup(store, "colors", names)
    assert sorted((r["color_id"], r["name"]) for r in store.read(SHOP_NS, "colors", schemas.COLORS).collect()) == [(1, "blue"), (2, "red")]


def test_a_year_is_read_from_its_own_files(spark):
    rows = [sale(k, date=f"{2015 + k % 8}-03-{1 + k % 28:02d}") for k in range(1, 200)]
    store = helpers.store(spark)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # these few rows would fit one file
    try:
        deliveries.load_delivery(store, helpers.feed(spark, rows), helpers.lists(spark))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = pipeline.read_shop(store)["sales"].groupBy(F.col("_metadata.file_path")).agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
    spans = files.orderBy("first", "last").collect()
    assert len(spans) > 4 and all(a["last"] < b["first"] for a, b in zip(spans, spans[1:]))


def test_merge_candidates_share_digits_and_folded_names(spark):
    """Made-up customers whose names and phones differ in how they were typed."""
    customers = spark.createDataFrame([(1, "+1-555", "Ann  Lee"), (2, "1 555", " ann\u00a0LEE"), (3, "1555", "Ann L\u00e9e"), (4, "x", "Ann Lee"), (5, "y", "Ann Lee"), (6, "(1)555", "\uff21nn Lee")],
                                      "customer_id long, phone string, person_name string")
    sales = spark.createDataFrame([(2,), (2,), (6,), (1,), (3,)], "customer_id long")
    found = {r["customer_id"]: (r["digits"], r["folded_name"], r["sales"], r["group_sales"], r["rank"]) for r in analyses.merge_candidates(customers, sales).collect()}
    assert found == {2: ("1555", "ann lee", 2, 4, 1), 1: ("1555", "ann lee", 1, 4, 2), 6: ("1555", "ann lee", 1, 4, 2)}


def test_only_ids_that_came_in_another_version_are_searched_for_corrections(spark, monkeypatch):
    landed = helpers.feed(spark, [sale(1), sale(2), sale(3)]).select(*schemas.RAW_COLUMNS)
    sent_again = helpers.feed(spark, [sale(1), sale(2, price="7.00"), sale(2), sale(3), sale(4)])
    searched = []

    def watched(rows, *args):
        searched.extend(r["id"] for r in rows.collect())
        return first_per_key(rows, *args)

    monkeypatch.setattr(corrections, "first_per_key", watched)
    raw, _ = ingest.split_valid(landed)
    corrections.find_corrections(raw.select(*schemas.RAW_COLUMNS), sent_again).collect()
    assert sorted(searched) == [2, 2, 4]


def test_a_withdrawal_compares_landed_rows_by_their_digest(spark, monkeypatch, capsys):
    """Landed rows have many columns; only two of them are moved to find what a delivery brought."""
    store, plans = helpers.store(spark), []
    feed = helpers.feed(spark, [sale(1), sale(2)])
    pipeline.land(store, feed)
    pipeline.normalize(store, helpers.lists(spark))

    def watched(rows):
        plans.append(rows)
        return materialize(rows)

    monkeypatch.setattr(withdrawals, "materialize", watched)
    assert withdrawals.withdraw(store, feed, dt.datetime(1999, 1, 1), dt.datetime(1999, 1, 2)).count() == 0
    plans[-1].explain()
    plan = capsys.readouterr().out
    assert "xxhash64" in plan and "struct(" not in plan


def test_sales_are_matched_once(spark):
    matched = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            matched.add(batch.num_rows)
            yield batch

    schema = "id long, customer_id long, model_id long, color_id long, price decimal(10,2), date date, discount decimal(3,1)"
    rows = spark.createDataFrame([(k, 1, 1, 1, D("5.00"), dt.date(2022, 1, 1), D("0.0")) for k in (7, 3, 9)], schema).mapInArrow(count, schema)
    keyed = pipeline.keyed_sales(rows, helpers.store(spark).no_rows(schemas.SALES), helpers.ARRIVAL)
    assert sorted((r["source_id"], r["sale_id"]) for r in keyed.collect()) == [(3, 1), (7, 2), (9, 3)]
    assert matched.value == 3


def test_loaded_sales_are_left_out_after_the_split_of_labels(spark, capsys):
    """An anti join would move below the split, where whole labels are shuffled."""
    store = helpers.store(spark)
    pipeline.land(store, helpers.feed(spark, helpers.SEED_ROWS))
    pipeline.normalize(store, helpers.lists(spark))
    tables = pipeline.read_shop(store)
    missing = dimensions.match_sales(pipeline.read_raw(store), tables, tables["sales"].where("source_id <> 4"))
    assert [r["id"] for r in missing.collect()] == [4]
    missing.explain()
    assert "LeftAnti" not in capsys.readouterr().out


def test_loaded_sales_are_found_by_their_ids_alone(spark, monkeypatch):
    store, compared = helpers.store(spark), []
    pipeline.land(store, helpers.feed(spark, helpers.SEED_ROWS))
    pipeline.normalize(store, helpers.lists(spark))
    tables = pipeline.read_shop(store)

    def watched(rows):
        compared.append((rows.columns, rows.count()))
        return materialize(rows)

    monkeypatch.setattr(dimensions, "materialize", watched, raising=False)
    assert dimensions.match_sales(pipeline.read_raw(store), tables, tables["sales"].where("source_id <> 4")).count() == 1
    assert compared == [(["id"], 1)]
