"""Approximate versions of reports for feeds too large to count exactly.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct`` with a
1% relative standard deviation) and quantiles use Greenwald-Khanna
summaries (``percentile_approx``); both merge partial results map-side, so
no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.functions.money import list_price, round2
from dealerlake.functions.phones import calling_code
from dealerlake.plans import jobs, reports

RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_electric_share_raw(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct labels, electric labels and their percentage."""
    raw = jobs.landed_raw(spark, source)
    electric = F.when(F.col("gasoline_consumption").isNull(), F.col("auto"))
    est = raw.agg(F.approx_count_distinct("auto", RSD).cast("double").alias("labels_estimate"),
                  F.approx_count_distinct(electric, RSD).cast("double").alias("electric_estimate"),
                  F.count(F.lit(1)).alias("n"))
    pct = F.when(F.col("n") > 0, F.lit(100.0) * F.col("electric_estimate") / F.col("labels_estimate"))
    return est.select("labels_estimate", "electric_estimate", pct.alias("electric_cars_percentage"))


def approx_buyers_by_calling_code(spark: SparkSession, source: str) -> DataFrame:
    """Exact rows and estimated distinct phones and names per calling code."""
    raw = jobs.landed_raw(spark, source)
    return (raw.groupBy(calling_code(F.col("phone")).alias("calling_code"))
            .agg(F.count(F.lit(1)).alias("sale_rows"),
                 F.approx_count_distinct("phone", RSD).cast("double").alias("phones_estimate"),
                 F.approx_count_distinct("person_name", RSD).cast("double").alias("names_estimate")))


def approx_price_quantiles_by_brand(spark: SparkSession, source: str) -> DataFrame:
    """Exact count, min and max and approximate 50/90/99th percentile of the
    list price per brand of loaded sales."""
    sales = reports.sales_with_brand(jobs.shop_tables(spark, source)).filter(F.col("discount") < 100)
    lp = round2(list_price(F.col("price"), F.col("discount")))
    q = F.percentile_approx(lp, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_brand = sales.groupBy("brand").agg(F.count(F.lit(1)).alias("sales"), F.min(lp).alias("min_list"),
                                           q.alias("q"), F.max(lp).alias("max_list"))
    return per_brand.select("brand", "sales", "min_list", *[F.col("q")[i].cast("decimal(18,2)").alias(n)
                                                            for i, n in enumerate(["p50", "p90", "p99"])],
                            "max_list")
