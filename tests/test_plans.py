"""Physical plans: filters reach the scan, no Python in hot paths, no
cartesian products, lookups broadcast."""

from __future__ import annotations

import os

import pytest

from dealerlake.plans import analyses, jobs, reports


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def plan_of(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_prefix_filter_is_pushed_to_the_scan(spark, sf, capsys):
    plan = plan_of(reports.prefix_buyers_norm(jobs.shop_tables(spark, sf)), capsys)
    assert "StringStartsWith(phone,+1)" in plan


def test_year_filter_is_pushed_to_the_scan(spark, sf, capsys):
    plan = plan_of(reports.monthly_price_raw(jobs.landed_raw(spark, sf)), capsys)
    assert "GreaterThanOrEqual(date,2022-01-01)" in plan and "LessThan(date,2023-01-01)" in plan


def test_only_needed_columns_are_read(spark, sf, capsys):
    plan = plan_of(reports.prefix_buyers_raw(jobs.landed_raw(spark, sf)), capsys)
    assert "ReadSchema: struct<phone:string>" in plan


@pytest.mark.parametrize("name", ["brand_year_price_norm", "customer_cars_norm", "origin_price_range_norm",
                                  "normalize_car_shop", "dropped_sale_rows"])
def test_no_python_no_cartesian(spark, sf, capsys, name):
    plan = plan_of(getattr(jobs, name)(spark, sf), capsys)
    assert "EvalPython" not in plan and "CartesianProduct" not in plan


def test_lookup_lists_are_broadcast(spark, sf, capsys):
    plan = plan_of(analyses.unknown_brand_labels(spark, sf), capsys)
    assert "BroadcastHashJoin" in plan
