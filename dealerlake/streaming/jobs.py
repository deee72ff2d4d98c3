"""Streaming jobs over a folder of arriving feed files.

Each job can be called again whenever new files have arrived, or after a
stop: progress and state live under ``root`` and the run resumes from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.functions.labels import label_brand
from dealerlake.functions.money import exact_mean
from dealerlake.plans import pipeline
from dealerlake.plans.reports import year_range
from dealerlake.sources.store import SHOP_NS, TableStore
from dealerlake.sources import schemas
from dealerlake.streaming import feed


def ingest_raw_sales_stream(spark: SparkSession, feed_folder: str, root: str) -> DataFrame:
    """Land every arrived feed file; returns the landed raw table."""
    store = TableStore(spark, root)
    feed.run_landing(spark, feed_folder, store, f"{root}/_progress/landing")
    return feed.landed_raw(store)


def stream_quarantine_counts(spark: SparkSession, feed_folder: str, root: str) -> DataFrame:
    """Land every arrived feed file; returns what became of each micro-batch's rows."""
    store = TableStore(spark, root)
    feed.run_landing(spark, feed_folder, store, f"{root}/_progress/landing")
    return feed.quarantine_counts(store)


def customer_dimension_stream(spark: SparkSession, feed_folder: str, root: str) -> DataFrame:
    """Land arrivals and add one customer per new phone."""
    store = TableStore(spark, root)
    feed.run_landing(spark, feed_folder, store, f"{root}/_progress/customers", downstream=feed.customers_downstream)
    return store.read(SHOP_NS, "customers", schemas.CUSTOMERS).select("customer_id", "person_name", "phone")


def normalize_stream(spark: SparkSession, feed_folder: str, lists: dict[str, DataFrame], root: str) -> DataFrame:
    """Land arrivals and load each into the six normalised tables."""
    store = TableStore(spark, root)
    feed.run_landing(spark, feed_folder, store, f"{root}/_progress/normalize",
                     downstream=feed.normalize_downstream(lists))
    tables = pipeline.read_shop(store)
    return pipeline.flat_sales(tables["sales"], tables)


def _totals(spark: SparkSession, feed_folder: str, root: str, name: str, keys, where=None) -> DataFrame:
    store = TableStore(spark, root)
    feed.run_landing(spark, feed_folder, store, f"{root}/_progress/landing")
    output = f"{root}/reports/{name}"
    feed.run_totals(spark, store, keys, f"{root}/_progress/{name}", output, where)
    return feed.latest_totals(spark, output)


def monthly_price_stream(spark: SparkSession, feed_folder: str, root: str, year: int = 2022) -> DataFrame:
    """Running mean paid price per month of ``year``."""
    keys = [F.month("date").alias("month"), F.year("date").alias("year")]
    totals = _totals(spark, feed_folder, root, f"monthly_price_{year}", keys, year_range("date", year))
    return totals.select("month", "year", exact_mean(F.col("total"), F.col("rows")).alias("price_avg")).orderBy("month")


def brand_year_price_stream(spark: SparkSession, feed_folder: str, root: str) -> DataFrame:
    """Running mean paid price by label brand and year."""
    keys = [label_brand(F.col("auto")).alias("brand"), F.year("date").alias("year")]
    totals = _totals(spark, feed_folder, root, "brand_year_price", keys)
    return (totals.select("brand", "year", exact_mean(F.col("total"), F.col("rows")).alias("avg_price_with_discount"))
            .orderBy("brand", "year"))
