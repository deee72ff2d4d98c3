"""Golden results of all twelve reports on the shop's ten seed rows."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from dealerlake.plans import pipeline, reports
from tests import helpers


@pytest.fixture(scope="module")
def seeded(spark):
    store = helpers.store(spark)
    pipeline.land(store, helpers.feed(spark, helpers.SEED_ROWS))
    pipeline.normalize(store, helpers.lists(spark))
    return pipeline.read_raw(store), pipeline.read_shop(store)


def test_table_sizes(seeded):
    _, shop = seeded
    sizes = {t: df.count() for t, df in shop.items()}
    assert sizes == {"countries": 4, "colors": 10, "brands": 7, "customers": 10, "car_models": 10, "sales": 10}


def test_electric_share(seeded):
    raw, shop = seeded
    assert helpers.rows(reports.electric_share_raw(raw)) == [(D("30.00"),)]
    assert helpers.rows(reports.electric_share_norm(shop)) == [(D("30.00"),)]


BRAND_YEAR = [("Audi", 2022, D("26491.50")), ("BMW", 2022, D("45032.40")), ("Hyundai", 2022, D("42584.06")),
              ("Kia", 2022, D("21674.40")), ("Lada", 2022, D("10572.92")), ("Porsche", 2022, D("106219.60")),
              ("Tesla", 2019, D("71164.60")), ("Tesla", 2022, D("47817.92"))]


def test_brand_year_price(seeded):
    raw, shop = seeded
    assert helpers.rows(reports.brand_year_price_raw(raw)) == BRAND_YEAR
    assert helpers.rows(reports.brand_year_price_norm(shop)) == BRAND_YEAR


MONTHLY = [(1, 2022, D("11243.44")), (2, 2022, D("9902.40")), (3, 2022, D("26491.50")), (5, 2022, D("42584.06")),
           (7, 2022, D("53533.13")), (8, 2022, D("42102.70")), (10, 2022, D("45032.40")), (11, 2022, D("21674.40")),
           (12, 2022, D("106219.60"))]


def test_monthly_price(seeded):
    raw, shop = seeded
    assert helpers.rows(reports.monthly_price_raw(raw)) == MONTHLY
    assert helpers.rows(reports.monthly_price_norm(shop)) == MONTHLY
    assert helpers.rows(reports.monthly_price_raw(raw, 2019)) == [(2, 2019, D("71164.60"))]


def test_customer_cars(seeded):
    raw, shop = seeded
    flat = helpers.rows(reports.customer_cars_raw(raw))
    norm = helpers.rows(reports.customer_cars_norm(shop))
    assert [p for p, _ in flat] == sorted(r[5] for r in helpers.SEED_ROWS)
    assert dict(flat)["John Smith"] == "Tesla Model X, red"
    assert dict(norm)["John Smith"] == "Tesla Model X,"
    assert dict(norm)["Olga Ivanova"] == "Lada Samara,"
    assert len(norm) == 10


def test_origin_price_range(seeded):
    raw, shop = seeded
    assert helpers.rows(reports.origin_price_range_raw(raw)) == [
        ("Germany", D("45032.40"), D("26491.50")), ("Russia", D("14054.30"), D("9902.40")),
        ("South Korea", D("42584.06"), D("21674.40")), ("USA", D("71164.60"), D("44318.63")),
        ("Unknown", D("106219.60"), D("106219.60"))]
    assert helpers.rows(reports.origin_price_range_norm(shop)) == [
        ("Germany", D("106219.60"), D("26491.50")), ("Russia", D("14054.30"), D("9902.40")),
        ("South Korea", D("42584.06"), D("21674.40")), ("USA", D("71164.60"), D("44318.63"))]


def test_prefix_buyers(seeded):
    raw, shop = seeded
    assert helpers.rows(reports.prefix_buyers_raw(raw)) == [(4,)]
    assert helpers.rows(reports.prefix_buyers_norm(shop)) == [(4,)]
    assert helpers.rows(reports.prefix_buyers_raw(raw, "+7")) == [(2,)]


def test_report_types(seeded):
    raw, shop = seeded
    assert reports.brand_year_price_raw(raw).dtypes == [("brand", "string"), ("year", "int"),
                                                        ("avg_price_with_discount", "decimal(18,2)")]
    assert reports.monthly_price_norm(shop).dtypes == [("month", "int"), ("year", "int"),
                                                       ("price_avg", "decimal(18,2)")]
    assert reports.prefix_buyers_raw(raw).dtypes == [("persons_from_usa_count", "bigint")]
