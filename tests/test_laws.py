"""Laws that hold between jobs, checked on the sf0.001 and odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dealerlake.operators import ingest
from dealerlake.plans import analyses, checks, jobs, reports
from dealerlake.sources import readers


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_landing_ignores_input_order_and_partitioning(spark, folder):
    feed = readers.read_feed(spark, folder)
    base = sorted(tuple(r) for r in ingest.landed_rows(feed).collect())
    for parts in (1, 7):
        shuffled = feed.orderBy(F.rand(parts)).repartition(parts)
        assert sorted(tuple(r) for r in ingest.landed_rows(shuffled).collect()) == base


def test_reconciliation_laws(spark, folder):
    stages = dict(tuple(r) for r in checks.load_reconciliation(spark, folder).collect())
    assert stages["received"] == stages["invalid"] + stages["repeat_skipped"] + stages["landed"]
    assert stages["landed"] == stages["loaded"] + stages["dropped_unknown_brand"] + stages["dropped_unknown_color"]
    assert stages["received"] == readers.read_feed(spark, folder).count()


def test_daily_counts_add_up(spark, folder):
    rows = checks.daily_ingest_counts(spark, folder).collect()
    assert all(r["received"] == r["invalid"] + r["repeats"] + r["landed"] for r in rows)
    assert sum(r["landed"] for r in rows) == jobs.landed_raw(spark, folder).count()


def test_loaded_and_dropped_partition_the_landed_rows(spark, folder):
    loaded = {r["source_id"] for r in jobs.normalize_car_shop(spark, folder).collect()}
    dropped = {r["id"] for r in jobs.dropped_sale_rows(spark, folder).collect()}
    landed = {r["id"] for r in jobs.landed_raw(spark, folder).collect()}
    assert not loaded & dropped and loaded | dropped == landed


def test_drift_marks_equal_groups(spark, folder):
    for r in checks.report_drift_raw_vs_norm(spark, folder).collect():
        assert r["same"] == (r["raw_avg"] is not None and r["raw_avg"] == r["norm_avg"])
        if r["norm_rows"] == r["raw_rows"] and r["raw_rows"] > 0:
            assert r["same"]


def test_all_years_agree_with_single_year(spark, folder):
    every = analyses.monthly_price_all_years(spark, folder).collect()
    raw = jobs.landed_raw(spark, folder)
    for year in sorted({r["year"] for r in every})[:3]:
        single = [tuple(r) for r in reports.monthly_price_raw(raw, year).collect()]
        assert single == [(r["month"], r["year"], r["price_avg"]) for r in every if r["year"] == year]


def test_prefix_counts_bound_calling_codes(spark, folder):
    raw = jobs.landed_raw(spark, folder)
    for r in analyses.phone_prefix_buyer_counts(spark, folder).collect():
        if r["calling_code"]:
            prefix = reports.prefix_buyers_raw(raw, "+" + r["calling_code"]).first()[0]
            assert r["sale_rows"] <= prefix
