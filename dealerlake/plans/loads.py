"""Repeated and incremental loads: reruns, stored customers and list changes.

These jobs exercise what makes the normalising load safe to run again:
dimension loads skip stored natural keys, stored keys never change, and the
sales load can skip raw ids it already loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.plans import jobs, pipeline
from dealerlake.sources import readers, schemas
from dealerlake.sources.store import SHOP_NS


def normalize_rerun_skip_loaded(spark: SparkSession, source: str) -> DataFrame:
    """Row counts of the six tables after a first load, a plain rerun and a
    rerun with ``skip_loaded``: dimensions never grow, sales double once."""
    store = jobs.fresh_store(spark, "rerun")
    pipeline.land(store, readers.read_feed(spark, source))
    lists = readers.read_lists(spark, source)
    counts = []
    for skip in (False, False, True):
        pipeline.normalize(store, lists, skip_loaded=skip)
        tables = pipeline.read_shop(store)
        counts.append({t: tables[t].count() for t in schemas.SHOP_WRITE_ORDER})
    rows = [(t, counts[0][t], counts[1][t], counts[2][t]) for t in schemas.SHOP_WRITE_ORDER]
    return spark.createDataFrame(rows, "table_name string, rows_after_first bigint, rows_after_second bigint, "
                                       "rows_after_third bigint")


def seed_customers(store, stored_customers: DataFrame) -> None:
    """Start the customers table from customers kept by an earlier load."""
    store.append(SHOP_NS, "customers", stored_customers, schemas.CUSTOMERS)


def normalize_onto_stored_customers(spark: SparkSession, source: str) -> DataFrame:
    """Normalise onto an existing customers table: stored customers keep
    keys and names; new phones get keys above every stored one."""
    store = jobs.fresh_store(spark, "onto-stored")
    stored = readers.read_stored_customers(spark, source)
    seed_customers(store, stored)
    pipeline.land(store, readers.read_feed(spark, source))
    pipeline.normalize(store, readers.read_lists(spark, source))
    customers = pipeline.read_shop(store)["customers"]
    stored_ids = stored.select("customer_id", F.lit(True).alias("is_stored"))
    return (customers.join(stored_ids, "customer_id", "left")
            .select("customer_id", "person_name", "phone", F.coalesce("is_stored", F.lit(False)).alias("is_stored")))


def with_brand_entry(brand_list: DataFrame, name: str, country: str) -> DataFrame:
    """The brand list with one entry appended after its last position."""
    last = brand_list.agg(F.coalesce(F.max("list_pos"), F.lit(0)).alias("last"))
    entry = last.select((F.col("last") + 1).alias("list_pos"), F.lit(name).alias("name"),
                        F.lit(country).alias("country_name"))
    return brand_list.unionByName(entry)


def normalize_after_list_change(spark: SparkSession, source: str, brand: str = "Quorra",
                                country: str = "Veruna") -> DataFrame:
    """Load, add a brand to the list, load again with ``skip_loaded``: the
    sales the second load adds, joined back to names."""
    store = jobs.fresh_store(spark, "list-change")
    pipeline.land(store, readers.read_feed(spark, source))
    lists = readers.read_lists(spark, source)
    pipeline.normalize(store, lists)
    changed = dict(lists, brands=with_brand_entry(lists["brands"], brand, country))
    second = pipeline.normalize(store, changed, skip_loaded=True)
    return pipeline.flat_sales(second.new["sales"], pipeline.read_shop(store))
