"""Corrections: sales that the dealer system sent again with other values.

The normal load keeps what it stored first. This job is the opt-in way to bring
stored rows up to date: the raw row and its sale are replaced, the sale keeps its key,
and only the files that hold such rows are written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.operators import dimensions, ingest
from dealerlake.operators.keys import first_per_key, materialize, version
from dealerlake.plans import jobs, pipeline
from dealerlake.sources import readers, schemas
from dealerlake.sources.store import RAW_NS, SHOP_NS, TableStore


def find_corrections(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """The last received valid version of every landed id, where it differs from the landed row.
    Only ids that arrived in a version other than the landed one are looked at in full."""
    valid, _ = ingest.split_valid(feed)
    versions = ["id", version(schemas.RAW_COLUMNS).alias("version")]
    changed = materialize(valid.select(*versions).join(raw.select(*versions), ["id", "version"], "left_anti").select("id").distinct())
    valid, raw = valid.join(changed, "id", "left_semi"), raw.join(changed, "id", "left_semi")
    last_first = [F.col("received_at").desc_nulls_last(), *ingest.landing_order()[1:]]
    latest = first_per_key(valid, ["id"], last_first).select(*schemas.RAW_COLUMNS)
    values = [c for c in schemas.RAW_COLUMNS if c != "id"]
    stored = raw.select("id", F.struct(*values).alias("stored"))
    return latest.join(stored, "id").where(~F.struct(*values).eqNullSafe(F.col("stored"))).select(*schemas.RAW_COLUMNS)


def derived_sales(raw: DataFrame, load: pipeline.ShopLoad) -> DataFrame:
    """Sales of changed raw rows against the tables of a planned load. Those already stored keep their keys."""
    derived = dimensions.match_sales(raw, load.combined())
    before = load.stored["sales"].select(F.col("source_id").alias("id"), "sale_id", "created_at")
    kept = derived.join(before, "id").withColumns({"sale_date": F.col("date"), "source_id": F.col("id")})
    added = pipeline.keyed_sales(derived.join(before, "id", "left_anti"), load.stored["sales"], load.load_ts)
    return materialize(kept.select(*schemas.SALES.fieldNames()).unionByName(added))


def apply_corrections(store: TableStore, feed: DataFrame) -> DataFrame:
    """Bring stored raw rows and sales up to date with ``feed``; returns the corrected raw rows.

    Each corrected sale is derived anew. It keeps its ``sale_id``, is removed if its
    brand or colour is now unknown, and is added if only the correction makes both known. New phones
    and models are added first, from the lowest corrected id; stored customers and models never change.
    Raises :class:`~dealerlake.plans.pipeline.LoadRejected`, with nothing changed, when a
    corrected row breaks a rule. All changes become visible in one step. Applying the same feed again changes nothing.
    """
    if pipeline.waiting_files(store):
        raise ValueError("landed rows have to be loaded before they can be corrected")
    corrected = materialize(find_corrections(pipeline.read_raw(store), feed))
    if corrected.isEmpty():
        return corrected
    load = pipeline.plan_load(store, corrected, None, only={"customers", "car_models"})
    sales = derived_sales(pipeline.lead_phones(store, corrected), load)
    load.new["sales"], load.key_starts["sales"] = sales, 0
    pipeline.raise_if_rejected(load)

    raw_changes = store.stage_replacement(RAW_NS, "sales", "id", corrected, corrected, schemas.RAW)
    outdated = corrected.select(F.col("id").alias("source_id"))
    sale_changes = store.stage_replacement(SHOP_NS, "sales", "source_id", outdated, sales, schemas.SALES)
    loaded = pipeline.loaded_marks([c.path for c in raw_changes if c.change == "add"])
    store.publish([*pipeline.stage_load(store, load), *raw_changes, *sale_changes], loaded)
    return corrected


def apply_sale_corrections(spark: SparkSession, source: str) -> DataFrame:
    """Land and normalise the feed, then apply its corrections: all sales joined
    back to names, with ``corrected`` for those whose raw row changed."""
    store = jobs.fresh_store(spark, "corrected")
    feed = readers.read_feed(spark, source)
    pipeline.land(store, feed)
    pipeline.normalize(store, readers.read_lists(spark, source))
    corrected = apply_corrections(store, feed).select(F.col("id").alias("source_id"), F.lit(True).alias("corrected"))
    tables = pipeline.read_shop(store)
    flat = pipeline.flat_sales(tables["sales"], tables).join(corrected, "source_id", "left")
    return flat.withColumn("corrected", F.coalesce("corrected", F.lit(False)))
