"""Every job with a plain SQL statement of its result, compared with DuckDB
over the sf0.001 tables and the odd-rows tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from dealerlake.plans import analyses, checks, corrections, jobs, loads, recovery, statements, withdrawals

JOBS = {
    "ingest_raw_sales": jobs.ingest_raw_sales,
    "parse_vehicle_labels": jobs.parse_vehicle_labels,
    "parse_vehicle_labels_clean": jobs.parse_vehicle_labels_clean,
    "conform_raw_schema": jobs.conform_raw_schema,
    "check_not_null_raw": jobs.check_not_null_raw,
    "check_unique_raw_ids": jobs.check_unique_raw_ids,
    "electric_share_raw": jobs.electric_share_raw,
    "brand_year_price_raw": jobs.brand_year_price_raw,
    "monthly_price_raw": jobs.monthly_price_raw,
    "customer_cars_raw": jobs.customer_cars_raw,
    "origin_price_range_raw": jobs.origin_price_range_raw,
    "prefix_buyers_raw": jobs.prefix_buyers_raw,
    "electric_share_norm": jobs.electric_share_norm,
    "brand_year_price_norm": jobs.brand_year_price_norm,
    "monthly_price_norm": jobs.monthly_price_norm,
    "customer_cars_norm": jobs.customer_cars_norm,
    "origin_price_range_norm": jobs.origin_price_range_norm,
    "prefix_buyers_norm": jobs.prefix_buyers_norm,
    "normalize_car_shop": jobs.normalize_car_shop,
    "load_brands": jobs.load_brands,
    "load_brands_strict": jobs.load_brands_strict,
    "load_customers": jobs.load_customers,
    "load_car_models": jobs.load_car_models,
    "load_sales": jobs.load_sales,
    "dropped_sale_rows": jobs.dropped_sale_rows,
    "ingest_legacy_sales": checks.ingest_legacy_sales,
    "check_sale_ranges": checks.check_sale_ranges,
    "check_text_lengths": checks.check_text_lengths,
    "normalize_with_legacy": checks.normalize_with_legacy,
    "assign_customer_keys": checks.assign_customer_keys,
    "daily_ingest_counts": checks.daily_ingest_counts,
    "load_reconciliation": checks.load_reconciliation,
    "report_drift_raw_vs_norm": checks.report_drift_raw_vs_norm,
    "origin_mismatch": analyses.origin_mismatch,
    "monthly_price_all_years": analyses.monthly_price_all_years,
    "late_arrivals_report": analyses.late_arrivals_report,
    "customer_cars_by_phone": analyses.customer_cars_by_phone,
    "namesake_names": analyses.namesake_names,
    "shared_phones": analyses.shared_phones,
    "conflicting_consumption_models": analyses.conflicting_consumption_models,
    "unknown_brand_labels": analyses.unknown_brand_labels,
    "unknown_colors": analyses.unknown_colors,
    "phone_digit_duplicates": analyses.phone_digit_duplicates,
    "legacy_id_conflicts": analyses.legacy_id_conflicts,
    "stored_name_conflicts": analyses.stored_name_conflicts,
    "inactive_stored_customers": analyses.inactive_stored_customers,
    "electric_share_by_brand": analyses.electric_share_by_brand,
    "discount_by_brand": analyses.discount_by_brand,
    "color_popularity": analyses.color_popularity,
    "model_catalog": analyses.model_catalog,
    "top_models_by_revenue": analyses.top_models_by_revenue,
    "customer_purchase_summary": analyses.customer_purchase_summary,
    "repeat_buyers": analyses.repeat_buyers,
    "phone_prefix_buyer_counts": analyses.phone_prefix_buyer_counts,
    "normalize_onto_stored_customers": loads.normalize_onto_stored_customers,
    "quarantine_reasons": analyses.quarantine_reasons,
    "sales_by_country_year": analyses.sales_by_country_year,
    "model_name_variants": analyses.model_name_variants,
    "brand_switching": analyses.brand_switching,
    "customer_cohorts": analyses.customer_cohorts,
    "monthly_price_revisions": analyses.monthly_price_revisions,
    "apply_sale_corrections": corrections.apply_sale_corrections,
    "recover_dropped_sales": recovery.recover_dropped_sales,
}


def _canon(rows):
    def value(v):
        if v is None:
            return "<NULL>"
        if isinstance(v, (list, tuple)):
            return "[" + ",".join(value(x) for x in v) + "]"
        return str(v)
    return sorted(tuple(value(v) for v in r) for r in rows)


def _duck(folder):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return _duck(folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, folder, duck, name):
    got = JOBS[name](spark, folder).collect()
    expected = duck.execute(getattr(statements, name.upper() + "_SQL")).fetchall()
    assert _canon(got) == _canon(expected)


def test_ordered_reports_keep_their_order(spark, folder):
    rows = [tuple(r) for r in jobs.brand_year_price_raw(spark, folder).collect()]
    assert rows == sorted(rows, key=lambda r: (r[0].encode(), r[1]))
    people = [r["person"] for r in jobs.customer_cars_raw(spark, folder).collect()]
    assert people == sorted(people, key=str.encode)


def test_a_withdrawn_delivery_never_arrived(spark, folder, duck):
    got = withdrawals.withdraw_delivery(spark, folder)
    kept = statements.NORMALIZE_CAR_SHOP_SQL.replace("FROM car_sale_rows", "FROM (SELECT * FROM car_sale_rows WHERE received_at < '2022-06-01' OR received_at >= '2022-07-01')")
    expected = duck.execute(f"SELECT * EXCLUDE (sale_id) FROM ({kept})").fetchall()
    assert _canon(got.drop("sale_id", "relanded").collect()) == _canon(expected)
    assert got.select("sale_id").distinct().count() == got.count()
