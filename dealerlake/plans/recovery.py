"""Sales that the normal load leaves out only because of how their label was typed.

The normal load splits labels by fixed positions and compares names exactly. Here
brand and colour are looked for in the label instead, whatever their case and spacing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.operators import dimensions
from dealerlake.operators.keys import insert_if_absent, materialize
from dealerlake.plans import jobs, pipeline
from dealerlake.sources import readers
from dealerlake.sources.store import TableStore


def _names(loaded: DataFrame, key: str, listed: DataFrame) -> Column:
    """Loaded names with key and list position, as one constant. They come from the shop's fixed lists, a few dozen rows."""
    places = listed.groupBy("name").agg(F.min("list_pos").alias("place"))
    rows = loaded.join(places, "name", "left").select("name", F.col(key).alias("key"), F.coalesce("place", F.lit(2**62)).alias("place"))
    names = rows.agg(F.to_json(F.collect_list(F.struct("name", "key", "place")))).first()[0]
    return F.from_json(F.lit(names), "array<struct<name string, key bigint, place bigint>>")


def _find(names: Column, written: Callable[[Column], Column], stands_alone: Callable[[Column], Column]) -> Column:
    """The longest name that is written in the label in any case; of equally long ones that in exact
    spelling, then the first of the list."""
    found = F.filter(names, lambda n: (F.lower(written(n["name"])) == F.lower(n["name"])) & stands_alone(n["name"]))
    return F.array_max(F.transform(found, lambda n: F.struct(
        F.length(n["name"]).alias("length"), (written(n["name"]) == n["name"]).alias("exact"), (-n["place"]).alias("place"), n["name"].alias("name"), n["key"].alias("key"))))


def read_labels(rows: DataFrame, brands: Column, colors: Column) -> DataFrame:
    """Rows whose label names a brand, a model and a colour, with ``brand_id``, ``color_id`` and the ``model_name`` that the
    shop's own split gives a well-typed label: ``ardan K4 Red`` gives ``K4,``.

    The brand starts the label. The colour follows the last comma, or ends a label without one.
    """
    label, comma = F.col("_label"), F.contains(F.col("_label"), F.lit(","))
    last = F.substring_index(label, ",", -1)
    brand = _find(brands, lambda n: F.left(label, F.length(n)), lambda n: F.substring(label, F.length(n) + 1, F.lit(1)) == " ")
    color = _find(colors, lambda n: F.when(comma, F.trim(last)).otherwise(F.right(label, F.length(n))),
                  lambda n: comma | F.endswith(F.left(label, F.length(label) - F.length(n)), F.lit(" ")))
    tail = F.when(comma, F.length(last)).otherwise(F.col("_color.length"))
    between = F.substring(label, F.col("_brand.length") + 1, F.length(label) - F.col("_brand.length") - tail)
    typed = F.concat("_model", F.lit(", "), "_color.name")
    found = (rows.withColumn("_label", F.trim(F.regexp_replace("auto", r"\p{IsWhite_Space}+", " "))).withColumns({"_brand": brand, "_color": color})
             .where("_brand is not null and _color is not null").withColumn("_model", F.btrim(between, F.lit(" ,"))).where("_model <> ''"))
    return found.withColumns({"brand_id": F.col("_brand.key"), "color_id": F.col("_color.key"),
                              "model_name": F.left(typed, F.length(typed) - F.length(F.substring_index(typed, " ", -1)) - 1)}).drop("_label", "_brand", "_color", "_model")


def recover(store: TableStore, lists: dict[str, DataFrame]) -> DataFrame:
    """Load the landed rows that only a tolerant reading of their label makes sales; returns their ``source_id``.

    Their new models are added first, with the consumption of the lowest recovered id. Stored rows and keys never change, and
    a second run adds nothing. Raises :class:`~dealerlake.plans.pipeline.LoadRejected`, with nothing written, when a row breaks a rule.
    """
    load = pipeline.plan_load(store, None, None, only=set())
    stored = load.stored
    raw = pipeline.read_raw(store)
    # Reading a label tolerantly is slow, so each is read once, however many rows carry it. The labels are
    # stored first, as Spark would otherwise read them before it drops the repeats.
    dropped = materialize(dimensions.unlisted_rows(raw.select("auto").distinct(), stored["brands"], stored["colors"]).select("auto"))
    readable = materialize(read_labels(dropped, _names(stored["brands"], "brand_id", lists["brands"]), _names(stored["colors"], "color_id", lists["colors"])))
    carried = materialize(pipeline.lead_phones(store, raw.join(readable, "auto")))
    found = materialize(carried.join(stored["sales"].select(F.col("source_id").alias("id")), "id", "left_anti"))
    pair = ["brand_id", "model_name"]
    models = insert_if_absent(stored["car_models"], found.select(*pair, "gasoline_consumption", "id"), pair, [F.col("id")]).drop("id")
    load.new["car_models"] = pipeline.keyed(models, "car_models", pair, stored["car_models"], load.load_ts, load.key_starts)
    matched = dimensions.with_model_and_customer(found, load.combined())
    load.new["sales"] = pipeline.keyed_sales(matched, stored["sales"], load.load_ts, load.key_starts)
    load.tables = ("car_models", "sales")
    pipeline.raise_if_rejected(load)
    pipeline.write_load(store, load)
    return load.new["sales"].select("source_id")


def recover_dropped_sales(spark: SparkSession, source: str) -> DataFrame:
    """Land and normalise the feed, then load what a tolerant reading of labels recovers: those sales, joined back to names."""
    store, lists = jobs.fresh_store(spark, "recovered"), readers.read_lists(spark, source)
    pipeline.land(store, readers.read_feed(spark, source))
    pipeline.normalize(store, lists)
    recovered = recover(store, lists)
    tables = pipeline.read_shop(store)
    return pipeline.flat_sales(tables["sales"].join(recovered, "source_id", "left_semi"), tables)
