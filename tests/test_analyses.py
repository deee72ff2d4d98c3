"""Jobs without a SQL statement: label folding, approximate counts and
quantiles, checked against brute force or exact counts."""

from __future__ import annotations

import collections
import math
import os

import pytest
from pyspark.sql import functions as F

from dealerlake.functions.text import fold_text
from dealerlake.plans import analyses, approx, jobs, reports

# Made-up labels with the kinds of variation the feed shows.
LABELS = ["Ardan K4, red", "ardan K4, red", "Ardan  K4, red", "Ardan K4,red", "Ardan K4 , red",
          "Ardan K4, red", "Ａrdan K4, red", "Ardan K4, Red ", " Ardan K4, red", "Ardan K4, dark blue",
          "Ardan K4, dark  blue", "Belvor Z2", "belvor z2", "", "", "Corsel X, white", "Ardan K4, red"]


def test_fold_text():
    assert fold_text("Ａrdan  K4 ,red ") == "ardan k4, red"
    assert fold_text("") == ""


def test_label_variants_against_brute_force(spark):
    raw = spark.createDataFrame([(i, a) for i, a in enumerate(LABELS)], "id long, auto string")
    got = {r["folded"]: (r["variants"], r["rows"], r["variant_list"])
           for r in analyses.label_variants_of(raw).collect()}
    groups = collections.defaultdict(list)
    for a in LABELS:
        groups[fold_text(a)].append(a)
    expected = {f: (len(set(v)), len(v), sorted(set(v), key=str.encode)) for f, v in groups.items()
                if len(set(v)) >= 2}
    assert got == expected


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_electric_share(spark, sf):
    est = approx.approx_electric_share_raw(spark, sf).first()
    raw = jobs.landed_raw(spark, sf)
    t = raw.select("auto").distinct().count()
    e = raw.filter(F.col("gasoline_consumption").isNull()).select("auto").distinct().count()
    assert abs(est["labels_estimate"] - t) <= 0.03 * t
    assert abs(est["electric_estimate"] - e) <= 0.03 * e
    exact = float(reports.electric_share_raw(raw).first()[0])
    assert abs(est["electric_cars_percentage"] - exact) <= 0.06 * exact


def test_approx_buyers_by_calling_code(spark, sf):
    est = {r["calling_code"]: r for r in approx.approx_buyers_by_calling_code(spark, sf).collect()}
    exact = {r["calling_code"]: r for r in analyses.phone_prefix_buyer_counts(spark, sf).collect()}
    raw = jobs.landed_raw(spark, sf)
    from dealerlake.functions.phones import calling_code
    distinct = {r["c"]: (r["p"], r["n"]) for r in raw.groupBy(calling_code(F.col("phone")).alias("c"))
                .agg(F.count_distinct("phone").alias("p"), F.count_distinct("person_name").alias("n")).collect()}
    assert set(est) == set(distinct)
    for code, row in est.items():
        assert row["sale_rows"] == exact[code]["sale_rows"]
        phones, names = distinct[code]
        assert abs(row["phones_estimate"] - phones) <= 0.03 * phones
        assert abs(row["names_estimate"] - names) <= 0.03 * names


def test_approx_price_quantiles(spark, sf):
    sales = reports.sales_with_brand(jobs.shop_tables(spark, sf)).filter(F.col("discount") < 100)
    lp = F.round(sales["price"] / (F.lit(1) - sales["discount"] / F.lit(100)), 2)
    prices = collections.defaultdict(list)
    for r in sales.select("brand", lp.alias("lp")).collect():
        prices[r["brand"]].append(r["lp"])
    for r in approx.approx_price_quantiles_by_brand(spark, sf).collect():
        values = sorted(prices[r["brand"]])
        n = len(values)
        assert r["sales"] == n and r["min_list"] == values[0] and r["max_list"] == values[-1]
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= max(1.0, 0.01 * n)
