"""Edge cases of landing and normalising, each starting from the seed rows
and empty tables. Added rows have id 11 unless stated."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from dealerlake.plans import pipeline, reports
from dealerlake.sources import schemas
from tests import helpers


def run(spark, rows, lists=None, **kwargs):
    store = helpers.store(spark)
    pipeline.land(store, helpers.feed(spark, rows))
    pipeline.normalize(store, lists or helpers.lists(spark), **kwargs)
    return store, pipeline.read_raw(store), pipeline.read_shop(store)


def sizes(shop):
    return {t: df.count() for t, df in shop.items()}


def row(rid=11, auto="Tesla Model X, black", cons=None, price="50000.00", date="2022-06-01", name="New Buyer",
        phone="+44-555-000-0011", disc="0", origin="USA"):
    return (rid, auto, cons, price, date, name, phone, disc, origin)


def test_repeat_buyer(spark):
    _, raw, shop = run(spark, helpers.SEED_ROWS + [row(name="John Smith", phone="+1-555-123-4567")])
    assert helpers.rows(reports.electric_share_raw(raw)) == [(D("36.36"),)]
    assert helpers.rows(reports.electric_share_norm(shop)) == [(D("30.00"),)]
    assert helpers.rows(reports.prefix_buyers_raw(raw)) == [(5,)]
    assert helpers.rows(reports.prefix_buyers_norm(shop)) == [(4,)]
    assert dict(helpers.rows(reports.customer_cars_norm(shop)))["John Smith"] == "Tesla Model X,, Tesla Model X,"


def test_unknown_brand_keeps_buyer_drops_sale(spark):
    _, raw, shop = run(spark, helpers.SEED_ROWS + [row(auto="Volvo XC60, red", phone="+1-555-999-0000")])
    s = sizes(shop)
    assert (s["customers"], s["car_models"], s["sales"]) == (11, 10, 10)
    assert helpers.rows(reports.prefix_buyers_norm(shop)) == [(5,)]
    assert "New Buyer" in dict(helpers.rows(reports.customer_cars_raw(raw)))
    assert "New Buyer" not in dict(helpers.rows(reports.customer_cars_norm(shop)))


def test_unknown_colour_keeps_model(spark):
    _, _, shop = run(spark, helpers.SEED_ROWS + [row(auto="Kia Ceed, silver", cons="6.0", origin="South Korea")])
    s = sizes(shop)
    assert (s["car_models"], s["sales"]) == (11, 10)
    assert helpers.rows(reports.electric_share_norm(shop)) == [(D("27.27"),)]


def test_shared_phone_keeps_first_name(spark):
    _, _, shop = run(spark, helpers.SEED_ROWS + [row(name="Jon Smyth", phone="+1-555-123-4567")])
    s = sizes(shop)
    assert (s["customers"], s["sales"]) == (10, 11)
    names = dict(helpers.rows(reports.customer_cars_norm(shop)))
    assert names["John Smith"] == "Tesla Model X,, Tesla Model X," and "Jon Smyth" not in names


def test_namesakes_merge_in_reports(spark):
    _, raw, shop = run(spark, helpers.SEED_ROWS + [row(name="John Smith", phone="+44-555-000-0001")])
    assert sizes(shop)["customers"] == 11
    assert len(helpers.rows(reports.customer_cars_raw(raw))) == 10
    assert len(helpers.rows(reports.customer_cars_norm(shop))) == 10


def test_conflicting_consumption_keeps_lowest_id(spark):
    _, _, shop = run(spark, helpers.SEED_ROWS + [row(auto="BMW F80, red", origin="Germany")])
    models = shop["car_models"].filter("model_name = 'F80,'").collect()
    assert sizes(shop)["car_models"] == 10 and models[0]["gasoline_consumption"] == D("8.3")


def test_duplicate_id_in_second_batch_is_skipped(spark):
    store = helpers.store(spark)
    pipeline.land(store, helpers.feed(spark, helpers.SEED_ROWS))
    added = pipeline.land(store, helpers.feed(spark, [row(rid=1, auto="Kia Rio, red")]))
    assert added.count() == 0
    first = pipeline.read_raw(store).filter("id = 1").collect()
    assert pipeline.read_raw(store).count() == 10 and first[0]["auto"] == "Tesla Model X, red"


def test_repeats_inside_a_batch_first_arrival_wins(spark):
    early = helpers.ARRIVAL.replace(hour=8)
    rows = [row(rid=20, auto="Kia Rio, red") + (helpers.ARRIVAL,), row(rid=20, auto="Kia Rio, blue") + (early,),
            row(rid=21, auto="Kia Rio, red") + (early,), row(rid=21, auto="Kia Rio, black") + (early,)]
    store = helpers.store(spark)
    pipeline.land(store, helpers.feed(spark, rows))
    got = {r["id"]: r["auto"] for r in pipeline.read_raw(store).collect()}
    assert got == {20: "Kia Rio, blue", 21: "Kia Rio, black"}


def test_invalid_rows_are_quarantined_and_claim_no_id(spark):
    rows = [row(rid=30, price=None), row(rid=30, auto="Kia Rio, red"), row(rid=31, disc="100"),
            row(rid=32, price="100000000.00"), row(rid=33, name=None, phone=None)]
    store = helpers.store(spark)
    pipeline.land(store, helpers.feed(spark, rows))
    assert [r["id"] for r in pipeline.read_raw(store).collect()] == [30]
    reasons = {r["id"]: r["reason"] for r in store.read("raw_data", "quarantine", schemas.QUARANTINE).collect()}
    assert reasons == {30: "missing:price", 31: "overflow:discount", 32: "overflow:price",
                       33: "missing:person_name;missing:phone"}


def test_literal_unknown_origin_is_a_second_row(spark):
    _, raw, _ = run(spark, helpers.SEED_ROWS + [row(auto="Kia Rio, red", origin="Unknown")])
    labels = [r[0] for r in helpers.rows(reports.origin_price_range_raw(raw))]
    assert labels.count("Unknown") == 2


@pytest.mark.parametrize("price", ["0.00", "10000000.00"])
def test_price_out_of_range_fails_the_load(spark, price):
    store = helpers.store(spark)
    pipeline.land(store, helpers.feed(spark, helpers.SEED_ROWS + [row(auto="Kia Rio, red", price=price)]))
    assert pipeline.read_raw(store).count() == 11
    with pytest.raises(pipeline.LoadRejected) as failed:
        pipeline.normalize(store, helpers.lists(spark))
    assert ("sales", "price_range", 1) in [tuple(r) for r in failed.value.violations.collect()]
    assert sizes(pipeline.read_shop(store)) == {t: 0 for t in schemas.SHOP_TABLES}


def test_discount_limits(spark):
    _, raw, _ = run(spark, helpers.SEED_ROWS + [row(auto="Kia Rio, red", price="10.00", disc="99.9",
                                                    origin="Nowhere")])
    assert dict((r[0], r[1]) for r in helpers.rows(reports.origin_price_range_raw(raw)))["Nowhere"] == D("10000.00")
    store = helpers.store(spark)
    pipeline.land(store, helpers.feed(spark, [row(disc="100")]))
    assert pipeline.read_raw(store).count() == 0


def test_omitted_discount_defaults_but_null_fails(spark):
    store = helpers.store(spark)
    batch = helpers.feed(spark, [row(rid=40), row(rid=41)]).drop("discount", "brand_origin")
    pipeline.land(store, batch)
    assert {r["discount"] for r in pipeline.read_raw(store).collect()} == {D("0.0")}
    store = helpers.store(spark)
    pipeline.land(store, helpers.feed(spark, [row(rid=42, disc=None)]))
    assert pipeline.read_raw(store).count() == 0


def test_long_name_lands_but_fails_the_customer_load(spark):
    store = helpers.store(spark)
    pipeline.land(store, helpers.feed(spark, helpers.SEED_ROWS + [row(auto="Kia Rio, red", name="x" * 101)]))
    assert pipeline.read_raw(store).count() == 11
    with pytest.raises(pipeline.LoadRejected):
        pipeline.normalize(store, helpers.lists(spark))


def test_rerun(spark):
    store, _, shop = run(spark, helpers.SEED_ROWS)
    keys = sorted(helpers.rows(shop["customers"].select("customer_id", "phone")))
    lists = helpers.lists(spark)
    pipeline.normalize(store, lists)
    assert sizes(pipeline.read_shop(store))["sales"] == 20
    pipeline.normalize(store, lists, skip_loaded=True)
    after = pipeline.read_shop(store)
    assert sizes(after) == {"countries": 4, "colors": 10, "brands": 7, "customers": 10, "car_models": 10,
                            "sales": 20}
    assert sorted(helpers.rows(after["customers"].select("customer_id", "phone"))) == keys


def test_empty_input(spark):
    _, raw, shop = run(spark, [])
    assert helpers.rows(reports.electric_share_raw(raw)) == [(None,)]
    assert helpers.rows(reports.electric_share_norm(shop)) == [(None,)]
    assert helpers.rows(reports.prefix_buyers_raw(raw)) == [(0,)]
    assert helpers.rows(reports.prefix_buyers_norm(shop)) == [(0,)]
    assert reports.brand_year_price_raw(raw).count() == 0 and reports.customer_cars_norm(shop).count() == 0


def test_mean_is_rounded_once(spark):
    n_high, n_low = 10_000, 10_001
    rows = [(i, "Kia Rio, red", "5.0", "100.01" if i <= n_high else "100.00", "2022-03-01", "A", "+1", "0", "X")
            for i in range(1, n_high + n_low + 1)]
    raw = helpers.feed(spark, rows).drop("received_at")
    got = helpers.rows(reports.monthly_price_raw(raw.withColumn("price", raw["price"].cast("decimal(10,2)"))))
    assert got == [(3, 2022, D("100.00"))]


def test_prewrite_checks_count_orphans_and_repeated_keys(spark):
    store = helpers.store(spark)
    pipeline.land(store, helpers.feed(spark, helpers.SEED_ROWS))
    load = pipeline.plan_load(store, pipeline.read_raw(store), helpers.lists(spark))
    bad_model = F.when(F.col("source_id") <= 2, F.lit(999)).otherwise(F.col("model_id"))
    load.new["sales"] = load.new["sales"].withColumn("model_id", bad_model)
    load.new["customers"] = load.new["customers"].unionByName(load.new["customers"].limit(1))
    got = {(r["table_name"], r["rule"]): r["violations"] for r in pipeline.load_violations(load).collect()}
    assert got == {("sales", "foreign_key"): 2, ("customers", "unique_key"): 2}
