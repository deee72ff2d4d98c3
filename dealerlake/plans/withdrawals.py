"""Taking back a bad delivery: the stored tables become what they would be if the feed
rows received in a period had never arrived.

Only rows that the delivery touched are derived anew, and only the files that hold
them are written again. Whatever stays keeps its key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.operators import dimensions, ingest
from dealerlake.operators.keys import first_per_key, materialize, version
from dealerlake.plans import corrections, jobs, pipeline
from dealerlake.sources import readers, schemas
from dealerlake.sources.store import RAW_NS, SHOP_NS, TableStore


def _renewed(stored: DataFrame, current: DataFrame, touched: DataFrame, natural: list[str], key: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored rows that the withdrawal touched, what they are now (keys kept), and rows that are new.
    ``current`` has one row per natural key that is still carried."""
    outdated = stored.join(touched, natural, "left_semi")
    kept = current.join(outdated.select(*natural, key, "created_at"), natural)
    return outdated, kept, current.join(stored.select(*natural), natural, "left_anti")


def withdraw(store: TableStore, feed: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Undo what the rows of ``feed`` received from ``start`` to before ``end`` brought into the store.

    An id that landed from such a row lands anew from its other valid rows, if it has any. Customers and
    models that no raw row carries any more are removed; the others take name and consumption from their lowest
    remaining id. Returns the ids that had landed from a withdrawn row. Raises
    :class:`~dealerlake.plans.pipeline.LoadRejected`, with nothing changed, when a row breaks a rule.
    """
    if pipeline.waiting_files(store):
        raise ValueError("landed rows have to be loaded before a delivery can be withdrawn")
    raw, stored = pipeline.read_raw(store), pipeline.read_shop(store)
    in_period = (F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end))
    came = ingest.land_batch(feed).new_rows.where(in_period).select(*schemas.RAW_COLUMNS)
    # A row that a correction or an earlier withdrawal has replaced no longer stands in the raw table as it came.
    as_is = version(schemas.RAW_COLUMNS)
    gone = materialize(came.withColumn("version", as_is).join(raw.select("id", as_is.alias("version")), ["id", "version"], "left_semi").select(*schemas.RAW_COLUMNS))
    ids = gone.select("id")
    if gone.isEmpty():
        return ids
    again = materialize(ingest.landed_rows(feed.where(~in_period).join(ids, "id", "left_semi")))
    remaining = raw.join(ids, "id", "left_anti").unionByName(again)

    moved = gone.unionByName(again)
    phones = pipeline.lead_phones(store, moved).select("phone").distinct()
    named = pipeline.lead_phones(store, remaining.select("phone", "person_name", "id", F.col("phone").alias("typed"))).join(phones, "phone", "left_semi")
    # Rows under the phone of a merged customer give the name only if no others are left.
    buyers = first_per_key(named, ["phone"], [F.col("typed") != F.col("phone"), F.col("id")]).select("phone", "person_name")
    pairs = dimensions.parsed_with_brand(moved, stored["brands"]).where("brand_id is not null").select("brand_id", "model_name").distinct()
    carried = dimensions.parsed_with_brand(remaining, stored["brands"]).join(pairs, ["brand_id", "model_name"], "left_semi")
    models = first_per_key(carried.select("brand_id", "model_name", "gasoline_consumption", "id"), ["brand_id", "model_name"], [F.col("id")]).drop("id")

    load = pipeline.plan_load(store, None, None, only=set())
    outdated = {}
    for table, current, touched in (("customers", buyers, phones), ("car_models", models, pairs)):
        key, natural = schemas.SHOP_KEYS[table]
        outdated[table], kept, added = _renewed(stored[table], materialize(current), touched, natural, key)
        added = pipeline.keyed(added, table, natural, stored[table], load.load_ts)
        load.new[table] = materialize(kept.select(*added.columns).unionByName(added))
        load.stored[table] = stored[table].join(touched, natural, "left_anti")
    load.new["sales"] = corrections.derived_sales(pipeline.lead_phones(store, again), load)
    load.key_starts = dict.fromkeys(schemas.SHOP_TABLES, 0)
    pipeline.raise_if_rejected(load)

    raw_changes = store.stage_replacement(RAW_NS, "sales", "id", ids, again, schemas.RAW)
    changes = [*raw_changes, *store.stage_replacement(SHOP_NS, "sales", "source_id", ids.withColumnRenamed("id", "source_id"), load.new["sales"], schemas.SALES)]
    for table, rows in outdated.items():
        changes += store.stage_replacement(SHOP_NS, table, schemas.SHOP_KEYS[table][0], rows, load.new[table], schemas.SHOP_TABLES[table])
    store.publish(changes, pipeline.loaded_marks([c.path for c in raw_changes if c.change == "add"]))
    return ids


def withdraw_delivery(spark: SparkSession, source: str, start: dt.datetime = dt.datetime(2022, 6, 1), end: dt.datetime = dt.datetime(2022, 7, 1)) -> DataFrame:
    """Land and normalise the feed, then withdraw what was received in a period: all sales joined
    back to names, with ``relanded`` for those that now come from another row."""
    store = jobs.fresh_store(spark, "withdrawn")
    feed = readers.read_feed(spark, source)
    pipeline.land(store, feed)
    pipeline.normalize(store, readers.read_lists(spark, source))
    relanded = withdraw(store, feed, start, end).select(F.col("id").alias("source_id"), F.lit(True).alias("relanded"))
    tables = pipeline.read_shop(store)
    flat = pipeline.flat_sales(tables["sales"], tables).join(relanded, "source_id", "left")
    return flat.withColumn("relanded", F.coalesce("relanded", F.lit(False)))
