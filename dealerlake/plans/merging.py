"""Merging customers who are one person.

One customer of each group stays and takes over the others' sales. The phones
of the others are remembered, so that rows which still carry them, stored or yet to
come, belong to the customer who stayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.operators.keys import materialize
from dealerlake.plans import analyses, jobs, pipeline
from dealerlake.sources import readers, schemas
from dealerlake.sources.store import SHOP_NS, TableStore


def merge(store: TableStore, groups: DataFrame) -> DataFrame:
    """Merge each group of :func:`~dealerlake.plans.analyses.merge_candidates` into its first customer by rank, then phone.

    Returns ``phone``, ``customer_id`` (who stayed) and ``former_id`` of the customers removed. Sales change
    nothing but their customer, and raw rows stay as they are. All changes become visible in one step.
    """
    ranked = Window.partitionBy("digits", "folded_name").orderBy("rank", "phone")
    leads = groups.select("phone", F.first("customer_id").over(ranked).alias("stays"), F.col("customer_id").alias("former_id"))
    merged = materialize(leads.where("stays <> former_id").withColumnRenamed("stays", "customer_id"))
    if merged.isEmpty():
        return merged
    tables = pipeline.read_shop(store)
    moves = merged.select(F.col("former_id").alias("customer_id"), F.col("customer_id").alias("stays"))

    def moved(rows: DataFrame) -> DataFrame:
        return rows.join(moves, "customer_id").withColumn("customer_id", F.col("stays")).drop("stays")

    changes = [*store.stage_replacement(SHOP_NS, "sales", "customer_id", moves, moved(tables["sales"]), schemas.SALES),
               *store.stage_replacement(SHOP_NS, "customers", "customer_id", moves, tables["customers"].limit(0), schemas.CUSTOMERS)]
    if store.exists(SHOP_NS, "merged_customers"):  # phones that led to a customer removed now
        changes += store.stage_replacement(SHOP_NS, "merged_customers", "customer_id", moves, moved(pipeline.read_merged(store)), schemas.MERGED_CUSTOMERS)
    store.publish([*changes, store.stage(SHOP_NS, "merged_customers", merged, schemas.MERGED_CUSTOMERS)])
    return merged


def customers_with_phones(store: TableStore) -> DataFrame:
    """Stored customers with all phones that lead to them and the number of their sales."""
    tables = pipeline.read_shop(store)
    own = tables["customers"].select("customer_id", "phone", "person_name")
    leading = own.select("customer_id", "phone").union(pipeline.read_merged(store).select("customer_id", "phone"))
    phones = leading.groupBy("customer_id").agg(F.array_sort(F.collect_set("phone")).alias("phones"))
    sold = tables["sales"].groupBy("customer_id").agg(F.count(F.lit(1)).alias("sales"))
    return own.join(phones, "customer_id").join(sold, "customer_id", "left").withColumn("sales", F.coalesce("sales", F.lit(0)))


def merge_customers(spark: SparkSession, source: str) -> DataFrame:
    """Land and normalise the feed, merge the customers who are probably one person, and load again,
    which adds nothing: every customer with the phones that lead there."""
    store, lists = jobs.fresh_store(spark, "merged"), readers.read_lists(spark, source)
    pipeline.land(store, readers.read_feed(spark, source))
    pipeline.normalize(store, lists)
    tables = pipeline.read_shop(store)
    merge(store, analyses.merge_candidates(tables["customers"], tables["sales"]))
    pipeline.normalize(store, lists, skip_loaded=True)
    return customers_with_phones(store)
