"""Integrity and reconciliation jobs around the landing and the load.

They answer "is every row accounted for, and does every table keep its
promises?" without changing any table: the checks of the normalised tables,
the checks a load with the legacy export would run, and per-stage counts of
the feed from arrival to loaded sale.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.operators import constraints, ingest, validity
from dealerlake.operators.keys import assign_keys, max_key
from dealerlake.functions.labels import label_brand
from dealerlake.functions.money import exact_mean
from dealerlake.plans import jobs, pipeline, reports
from dealerlake.sources import readers, schemas
from dealerlake.sources.store import TableStore


def check_unique_dimension_keys(spark: SparkSession, source: str) -> DataFrame:
    """Key values held by more than one row in the normalised tables."""
    return constraints.unique_key_violations(jobs.shop_tables(spark, source))


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Child rows of the normalised tables whose reference resolves nowhere."""
    return constraints.foreign_key_violations(jobs.shop_tables(spark, source))


# ---------------------------------------------------------------- feed plus legacy export


def legacy_store(spark: SparkSession, source: str) -> TableStore:
    """Raw table holding the feed, then the legacy export, once per session."""

    def build(store: TableStore) -> None:
        pipeline.land(store, readers.read_feed(spark, source))
        pipeline.land(store, readers.read_legacy(spark, source))

    return jobs.shared_store(spark, source, "legacy", build, jobs.FEED_FILES + ("legacy_sale_rows",))


def ingest_legacy_sales(spark: SparkSession, source: str) -> DataFrame:
    """Land the feed, then the legacy export with defaults for its omitted
    columns; returns the whole raw table."""
    store = jobs.fresh_store(spark, "legacy-ingest")
    pipeline.land(store, readers.read_feed(spark, source))
    pipeline.land(store, readers.read_legacy(spark, source))
    return pipeline.read_raw(store)


_PLANS: dict[tuple, pipeline.ShopLoad] = {}


def legacy_load_plan(spark: SparkSession, source: str) -> pipeline.ShopLoad:
    """The rows a load of feed plus legacy export would add to empty tables,
    planned once per session and state of the input."""
    tables = jobs.FEED_FILES + jobs.LIST_FILES + ("legacy_sale_rows",)
    key = (spark.sparkContext.applicationId, source.rstrip("/"), jobs.input_state(spark, source, tables))
    if key not in _PLANS:
        raw = pipeline.read_raw(legacy_store(spark, source))
        _PLANS[key] = pipeline.plan_load(jobs.fresh_store(spark, "legacy-plan"), raw,
                                         readers.read_lists(spark, source))
    return _PLANS[key]


def check_sale_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Candidate sales of feed plus legacy export breaking a price or
    discount rule; rows dropped by the lookups are never candidates."""
    return constraints.range_violations(legacy_load_plan(spark, source).new["sales"])


def check_text_lengths(spark: SparkSession, source: str) -> DataFrame:
    """Distinct dimension values of feed plus legacy export that are longer
    than the normalised tables allow."""
    new = legacy_load_plan(spark, source).new
    tables = sorted({t for t, _ in schemas.TEXT_LIMITS})
    return reduce(DataFrame.unionByName, [constraints.over_long_values(t, new[t]) for t in tables])


def normalize_with_legacy(spark: SparkSession, source: str) -> DataFrame:
    """Load feed plus legacy export: (table_name, rule, violations) of every
    broken rule. Only when nothing is returned are the tables written."""
    store = jobs.fresh_store(spark, "legacy-normalize")
    raw = pipeline.read_raw(legacy_store(spark, source))
    try:
        pipeline.normalize(store, readers.read_lists(spark, source), raw=raw)
    except pipeline.LoadRejected as rejected:
        return rejected.violations
    return spark.createDataFrame([], "table_name string, rule string, violations bigint")


# ---------------------------------------------------------------- keys and reconciliation


def assign_customer_keys(spark: SparkSession, source: str) -> DataFrame:
    """Dense keys for landed phones not among the stored customers: stored
    maximum + 1 upwards, in byte order of phone."""
    stored = readers.read_stored_customers(spark, source)
    phones = jobs.landed_raw(spark, source).select("phone").distinct()
    new = phones.join(stored.select("phone"), "phone", "left_anti")
    return assign_keys(new, "customer_id", ["phone"], max_key(stored, "customer_id")).select("phone", "customer_id")


def _arrivals(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Feed rows flagged invalid, and the rows the landing keeps, each with
    its arrival date."""
    flagged = validity.conform(ingest.apply_defaults(feed)).withColumn(
        "invalid", F.size("_problems") > 0)
    landed = ingest.land_batch(feed).new_rows
    return flagged, landed


def daily_ingest_counts(spark: SparkSession, source: str) -> DataFrame:
    """Per arrival date: received, invalid, repeats and landed rows."""
    flagged, landed = _arrivals(readers.read_feed(spark, source))
    day = F.to_date("received_at").alias("received_date")
    arrived = flagged.groupBy(day).agg(F.count(F.lit(1)).alias("received"), F.count_if("invalid").alias("invalid"))
    kept = landed.groupBy(day).agg(F.count(F.lit(1)).alias("landed"))
    joined = arrived.join(kept, arrived["received_date"].eqNullSafe(kept["received_date"]), "left").drop(
        kept["received_date"])
    landed_n = F.coalesce(F.col("landed"), F.lit(0))
    return joined.select("received_date", "received", "invalid",
                         (F.col("received") - F.col("invalid") - landed_n).alias("repeats"),
                         landed_n.alias("landed"))


def _stages(counts: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Turn a one-row aggregate into (stage, row_count) rows."""
    stack = ", ".join(f"'{stage}', CAST({expr} AS BIGINT)" for stage, expr in pairs)
    return counts.selectExpr(f"stack({len(pairs)}, {stack}) AS (stage, row_count)")


def load_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Rows per stage from arrival to loaded sale; every stage present.

    Each source contributes signed counts to its stages (a landed row counts
    +1 for 'landed' and -1 against the valid rows of 'repeat_skipped'), and
    one small aggregate adds them up.
    """
    feed = readers.read_feed(spark, source)
    flagged = validity.conform(ingest.apply_defaults(feed))
    arrival = flagged.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.size("_problems") > 0).alias("bad"))
    landed = jobs.landed_raw(spark, source).agg(F.count(F.lit(1)).alias("n"))
    loaded = jobs.shop_tables(spark, source)["sales"].agg(F.count(F.lit(1)).alias("n"))
    unlisted = jobs.dropped_sale_rows(spark, source)
    dropped = unlisted.agg(F.count_if(F.col("reason") == "unknown_brand").alias("brand"),
                           F.count_if(F.col("reason") == "unknown_color").alias("color"))
    parts = [
        _stages(arrival, [("received", "n"), ("invalid", "bad"), ("repeat_skipped", "n - bad")]),
        _stages(landed, [("landed", "n"), ("repeat_skipped", "-n")]),
        _stages(loaded, [("loaded", "n")]),
        _stages(dropped, [("dropped_unknown_brand", "brand"), ("dropped_unknown_color", "color")]),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("stage").agg(F.sum("row_count").alias("row_count"))


def report_drift_raw_vs_norm(spark: SparkSession, source: str) -> DataFrame:
    """Mean price by brand and year on raw rows beside loaded sales."""
    raw = jobs.landed_raw(spark, source)
    tables = jobs.shop_tables(spark, source)
    flat = (raw.groupBy(label_brand(F.col("auto")).alias("brand"), F.year("date").alias("year"))
            .agg(exact_mean(F.sum("price"), F.count("price")).alias("raw_avg"),
                 F.count(F.lit(1)).alias("raw_rows")))
    norm = (reports.sales_with_brand(tables).groupBy("brand", F.year("sale_date").alias("year"))
            .agg(exact_mean(F.sum("price"), F.count("price")).alias("norm_avg"),
                 F.count(F.lit(1)).alias("norm_rows")))
    both = flat.join(norm, ["brand", "year"], "full")
    return both.select("brand", "year", "raw_avg", "norm_avg",
                       F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
                       F.coalesce("norm_rows", F.lit(0)).alias("norm_rows"),
                       F.coalesce(F.col("raw_avg") == F.col("norm_avg"), F.lit(False)).alias("same"))
