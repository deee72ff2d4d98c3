"""Answers follow the input as it is now, and steps leave what they promise."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from dealerlake.functions.labels import parse_labels
from dealerlake.plans import jobs, pipeline
from dealerlake.session import new_run_folder
from dealerlake.sources import readers, schemas
from dealerlake.sources.store import RAW_NS, TableStore


def sale(number: int, **other) -> tuple:
    row = {"id": number, "auto": "Kia Rio, red", "gasoline_consumption": Decimal("6.1"), "price": Decimal("900.00"), "date": dt.date(2022, 5, 1),
           "person_name": "Ann", "phone": f"+1{number}", "discount": Decimal("0.0"), "brand_origin": "Korea", "received_at": dt.datetime(2022, 5, 2)}
    return tuple((row | other)[f.name] for f in schemas.FEED.fields)


@pytest.fixture
def shop(spark, tmp_path):
    """A small made-up shop: two sales, one of them without a price."""
    def write(table, rows, schema, mode="errorifexists"):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(f"{tmp_path}/{table}.parquet")

    write("car_sale_rows", [sale(1), sale(2, price=None)], schemas.FEED)
    write("country_list", [(1, "Korea")], schemas.COUNTRY_LIST)
    write("color_list", [(1, "red")], schemas.COLOR_LIST)
    write("brand_list", [(1, "Kia", "Korea"), (2, "Fiat", "Italy")], schemas.BRAND_LIST)
    return str(tmp_path), write


def test_second_answer_includes_an_appended_file(spark, shop):
    folder, write = shop
    assert jobs.prefix_buyers_raw(spark, folder).first()[0] == 1
    write("car_sale_rows", [sale(3)], schemas.FEED, "append")
    assert jobs.prefix_buyers_raw(spark, folder).first()[0] == 2


def test_kept_store_takes_only_new_rows(spark, shop):
    folder, write = shop
    store = TableStore(spark, new_run_folder(spark, "kept"))
    jobs.use_store(spark, folder, store)
    write("car_sale_rows", [sale(3)], schemas.FEED, "append")
    jobs.use_store(spark, folder, store)
    assert sorted(r["id"] for r in jobs.landed_raw(spark, folder).collect()) == [1, 3]
    assert jobs.landed_store(spark, folder).root == store.root


def test_conforming_rows_land_and_violations_are_stored(spark, shop):
    rows = jobs.conform_raw_schema(spark, shop[0]).collect()
    assert [(r["id"], r["column_name"], r["problem"]) for r in rows] == [(2, "price", "missing")]


def test_all_reports_and_the_failed_strict_load_are_stored(spark, shop):
    store = TableStore(spark, new_run_folder(spark, "flat"))
    jobs.land_and_report_raw(spark, shop[0], store=store)
    log = spark.read.parquet(store.path("results", "load_log")).first()
    assert log["outcome"] == "failed" and log["message"].startswith("1 brands")
    assert spark.read.parquet(store.path("results", "customer_cars")).count() == 1


def test_normalising_without_a_raw_table_fails(spark, shop):
    with pytest.raises(FileNotFoundError):
        pipeline.normalize(TableStore(spark, new_run_folder(spark, "none")), readers.read_lists(spark, shop[0]))


def test_clean_model_ends_at_the_first_comma(spark):
    labels = ["Kia, red", "Istova\u00a0F82, blue", "Ardan K4, dark blue", "Ardan K4,red", "Ardan", ""]
    rows = parse_labels(spark.createDataFrame([(x,) for x in labels], "auto string"), clean_model=True).collect()
    assert {r["auto"]: r["model_name"] for r in rows} == dict(zip(labels, ["", "", "K4", "K4", "", None], strict=True))
