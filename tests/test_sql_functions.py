"""The label rules and stored tables through the SQL interface."""

from __future__ import annotations

import os

from dealerlake.functions.labels import parse_labels
from dealerlake.functions.sql_functions import register_label_functions, register_tables
from dealerlake.plans import jobs, reports
from tests.test_labels import CASES


def test_sql_functions_equal_column_rules(spark):
    register_label_functions(spark)
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, auto string")
    df.createOrReplaceTempView("label_cases")
    got = {r["i"]: tuple(r)[1:] for r in spark.sql(
        "SELECT i, extract_brand(auto), extract_model(auto), extract_color(auto) FROM label_cases").collect()}
    expected = {r["i"]: (r["brand"], r["model_name"], r["color"]) for r in parse_labels(df).collect()}
    assert got == expected


def test_report_in_sql_equals_dataframe_report(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    register_label_functions(spark)
    views = register_tables(jobs.normalized_store(spark, folder))
    assert "car_shop_sales" in views
    sql = spark.sql("""
        SELECT extract_brand(auto) AS brand, year(date) AS year,
               CAST(round(sum(price) / CAST(count(price) AS DECIMAL(20,0)), 2) AS DECIMAL(18,2))
                 AS avg_price_with_discount
        FROM raw_data_sales GROUP BY 1, 2 ORDER BY 1, 2""").collect()
    assert [tuple(r) for r in sql] == [tuple(r) for r in reports.brand_year_price_raw(jobs.landed_raw(spark, folder)).collect()]
    counts = spark.sql("SELECT count(*) FROM car_shop_sales s JOIN car_shop_customers c USING (customer_id)").first()[0]
    assert counts == jobs.normalize_car_shop(spark, folder).count()
