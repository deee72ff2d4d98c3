"""Ready-to-run jobs: each takes a session and the folder holding the input
tables, and returns a DataFrame.

Jobs that need landed raw rows or loaded normalised tables share one landing
and one normalising load of the input as it is now: the shop lands its feed
once and answers many reports over the stored tables. When a file of the input
appears or changes, the next job lands the input again. Each shared load
writes into its own fresh folder under the session's shared folder
(``spark.checkpoint.dir``), or into the store that :func:`use_store` names.
Jobs whose result is the effect of a load on
empty tables (``load_countries`` and the like) write into a fresh folder of
their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.functions.labels import parse_labels
from dealerlake.operators import dimensions, validity
from dealerlake.plans import pipeline, reports
from dealerlake.session import new_run_folder
from dealerlake.sources import readers, schemas
from dealerlake.sources.store import RAW_NS, SHOP_NS, TableStore

RESULTS_NS = "results"
FEED_FILES = ("car_sale_rows",)
LIST_FILES = ("country_list", "color_list", "brand_list")

# Stores by what they hold. A kept store remembers its tables, so that reports don't look for them again.
_SHARED: dict[tuple, TableStore] = {}


def input_state(spark: SparkSession, source: str, tables: tuple[str, ...]) -> tuple:
    """Count and fingerprint of the tables' files by path, size and time of
    change. File contents are not read."""
    paths = [f"{source.rstrip('/')}/{t}.parquet" for t in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return tuple(files.coalesce(1).agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(path, length, modificationTime))")).first())


def fresh_store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_run_folder(spark, purpose))


def shared_store(spark: SparkSession, source: str, stage: str, build,
                 tables: tuple[str, ...] = FEED_FILES) -> TableStore:
    """A store that ``build`` fills once per session and state of the input
    ``tables``."""
    key = (stage, source.rstrip("/"), input_state(spark, source, tables))
    if key not in _SHARED or _SHARED[key].spark.sparkContext is not spark.sparkContext:
        store = fresh_store(spark, stage)
        build(store)
        _SHARED[key] = store
    return _SHARED[key]


def landed_store(spark: SparkSession, source: str) -> TableStore:
    """A raw table holding the feed of ``source`` as it is now."""
    return shared_store(spark, source, "landed",
                        lambda store: pipeline.land(store, readers.read_feed(spark, source)))


def normalized_store(spark: SparkSession, source: str) -> TableStore:
    """The shared landed feed of ``source``, normalised in the same folder
    with the lists as they are now. A load cut short is finished by the next
    call, which skips sales already stored."""
    store = landed_store(spark, source)
    key = ("normalized", store.root, input_state(spark, source, LIST_FILES))
    if any(k[:2] == key[:2] and k != key for k in _SHARED):
        # Stored dimension rows always win, so changed lists need empty tables.
        store = fresh_store(spark, "relisted")
        pipeline.land(store, readers.read_feed(spark, source))
        _SHARED[("landed", source.rstrip("/"), input_state(spark, source, FEED_FILES))] = store
        key = ("normalized", store.root, key[2])
    if _SHARED.get(key) is not store:
        pipeline.normalize(store, readers.read_lists(spark, source), skip_loaded=True)
        _SHARED[key] = store
    return store


def use_store(spark: SparkSession, source: str, store: TableStore) -> None:
    """Answer the jobs over ``source`` from a kept store. Only feed rows whose
    id the store lacks are landed, and only new sales are loaded."""
    pipeline.land(store, readers.read_feed(spark, source))
    pipeline.normalize(store, readers.read_lists(spark, source), skip_loaded=True)
    _SHARED[("landed", source.rstrip("/"), input_state(spark, source, FEED_FILES))] = store
    _SHARED[("normalized", store.root, input_state(spark, source, LIST_FILES))] = store


def landed_raw(spark: SparkSession, source: str) -> DataFrame:
    return pipeline.read_raw(landed_store(spark, source))


def shop_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return pipeline.read_shop(normalized_store(spark, source))


# ---------------------------------------------------------------- landing and parsing


def ingest_raw_sales(spark: SparkSession, source: str) -> DataFrame:
    """Land the feed into a fresh raw table; returns the whole raw table."""
    store = fresh_store(spark, "ingest")
    pipeline.land(store, readers.read_feed(spark, source))
    return pipeline.read_raw(store)


def conform_raw_schema(spark: SparkSession, source: str) -> DataFrame:
    """Land the feed's conforming rows, quarantine the others, and store and
    return every feed value that is missing or does not fit its raw type."""
    store = fresh_store(spark, "conform")
    feed = readers.read_feed(spark, source)
    pipeline.land(store, feed)
    violations = validity.conform_violations(feed)
    store.append(RAW_NS, "violations", violations, violations.schema)
    return store.read(RAW_NS, "violations", violations.schema)


def check_not_null_raw(spark: SparkSession, source: str) -> DataFrame:
    """Feed rows with NULL in a required raw column."""
    return validity.null_required_columns(readers.read_feed(spark, source))


def check_unique_raw_ids(spark: SparkSession, source: str) -> DataFrame:
    """Ids arriving more than once, with copies and distinct versions."""
    feed = readers.read_feed(spark, source)
    values = [c for c in feed.columns if c != "received_at"]
    # Versions: distinct rows per id, NULL equal to NULL, counted in two
    # aggregation steps so a hot id is combined map-side.
    per_version = feed.groupBy(*values).agg(F.count(F.lit(1)).alias("n"), F.min("received_at").alias("lo"),
                                            F.max("received_at").alias("hi"))
    return (per_version.groupBy("id")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"),
                 F.min("lo").alias("first_received"), F.max("hi").alias("last_received"))
            .filter(F.col("copies") > 1)
            .select("id", F.col("copies").cast("bigint"), "versions", "first_received", "last_received"))


def parse_vehicle_labels(spark: SparkSession, source: str) -> DataFrame:
    """Brand, model name and colour of every landed label."""
    return parse_labels(landed_raw(spark, source)).select("id", "auto", "brand", "model_name", "color")


def parse_vehicle_labels_clean(spark: SparkSession, source: str) -> DataFrame:
    """The opt-in split whose model name has no comma or colour words."""
    return parse_labels(landed_raw(spark, source), clean_model=True).select("id", "auto", "brand", "model_name",
                                                                            "color")


# ---------------------------------------------------------------- flat reports


def electric_share_raw(spark: SparkSession, source: str) -> DataFrame:
    return reports.electric_share_raw(landed_raw(spark, source))


def brand_year_price_raw(spark: SparkSession, source: str) -> DataFrame:
    return reports.brand_year_price_raw(landed_raw(spark, source))


def monthly_price_raw(spark: SparkSession, source: str, year: int = 2022) -> DataFrame:
    return reports.monthly_price_raw(landed_raw(spark, source), year)


def customer_cars_raw(spark: SparkSession, source: str) -> DataFrame:
    return reports.customer_cars_raw(landed_raw(spark, source))


def origin_price_range_raw(spark: SparkSession, source: str) -> DataFrame:
    return reports.origin_price_range_raw(landed_raw(spark, source))


def prefix_buyers_raw(spark: SparkSession, source: str, prefix: str = "+1") -> DataFrame:
    return reports.prefix_buyers_raw(landed_raw(spark, source), prefix)


# ---------------------------------------------------------------- lookups and dimension loads


def load_countries(spark: SparkSession, source: str) -> DataFrame:
    """The countries table after one load of the list into an empty table."""
    store = fresh_store(spark, "countries")
    pipeline.load_lookup(store, "countries", readers.read_lists(spark, source)["countries"])
    return store.read(SHOP_NS, "countries", schemas.COUNTRIES)


def load_colors(spark: SparkSession, source: str) -> DataFrame:
    """The colours table after one load of the list into an empty table."""
    store = fresh_store(spark, "colors")
    pipeline.load_lookup(store, "colors", readers.read_lists(spark, source)["colors"])
    return store.read(SHOP_NS, "colors", schemas.COLORS)


def _brands_with_country(store: TableStore) -> DataFrame:
    brands = store.read(SHOP_NS, "brands", schemas.BRANDS)
    countries = store.read(SHOP_NS, "countries", schemas.COUNTRIES).select("country_id",
                                                                            F.col("name").alias("country"))
    return brands.join(F.broadcast(countries), "country_id").select("brand_id", "name", "country")


def load_brands(spark: SparkSession, source: str) -> DataFrame:
    """Brands after one lenient load: entries without a country skipped."""
    lists = readers.read_lists(spark, source)
    store = fresh_store(spark, "brands")
    pipeline.load_lookup(store, "countries", lists["countries"])
    pipeline.load_brand_list(store, lists["brands"])
    return _brands_with_country(store)


def load_brands_strict(spark: SparkSession, source: str) -> DataFrame:
    """Entries that fail the strict brand load (empty when it succeeds)."""
    lists = readers.read_lists(spark, source)
    store = fresh_store(spark, "brands-strict")
    pipeline.load_lookup(store, "countries", lists["countries"])
    try:
        pipeline.load_brand_list(store, lists["brands"], strict=True)
    except pipeline.StrictBrandLoadFailed as failed:
        return failed.missing
    return spark.createDataFrame([], "list_pos bigint, name string, country_name string")


def load_customers(spark: SparkSession, source: str) -> DataFrame:
    """Customers after one load of the landed raw rows into an empty table."""
    store = fresh_store(spark, "customers")
    pipeline.load_tables(store, landed_raw(spark, source), None, only={"customers"})
    return store.read(SHOP_NS, "customers", schemas.CUSTOMERS).select("customer_id", "person_name", "phone")


def load_car_models(spark: SparkSession, source: str) -> DataFrame:
    """Models after one load (countries and brands first) into empty tables."""
    store = fresh_store(spark, "models")
    pipeline.load_tables(store, landed_raw(spark, source), readers.read_lists(spark, source),
                         only={"countries", "brands", "car_models"})
    models = store.read(SHOP_NS, "car_models", schemas.CAR_MODELS)
    brands = store.read(SHOP_NS, "brands", schemas.BRANDS).select("brand_id", F.col("name").alias("brand"))
    return models.join(F.broadcast(brands), "brand_id").select("model_id", "brand", "model_name",
                                                               "gasoline_consumption")


def load_sales(spark: SparkSession, source: str) -> DataFrame:
    """Sales after one load into empty tables, with their lookup texts."""
    flat = normalize_car_shop(spark, source)
    return flat.select("source_id", "sale_id", "phone", "brand", "model_name", "color", "price", "sale_date",
                       "discount")


# ---------------------------------------------------------------- normalising


def normalize_car_shop(spark: SparkSession, source: str) -> DataFrame:
    """Land and normalise; the loaded sales joined back to names."""
    tables = shop_tables(spark, source)
    return pipeline.flat_sales(tables["sales"], tables)


def dropped_sale_rows(spark: SparkSession, source: str) -> DataFrame:
    """Landed raw rows the sales load drops, with the reason."""
    store = normalized_store(spark, source)
    tables = pipeline.read_shop(store)
    return dimensions.unlisted_sales(pipeline.read_raw(store), tables["brands"], tables["colors"])


# ---------------------------------------------------------------- normalised reports


def electric_share_norm(spark: SparkSession, source: str) -> DataFrame:
    return reports.electric_share_norm(shop_tables(spark, source))


def brand_year_price_norm(spark: SparkSession, source: str) -> DataFrame:
    return reports.brand_year_price_norm(shop_tables(spark, source))


def monthly_price_norm(spark: SparkSession, source: str, year: int = 2022) -> DataFrame:
    return reports.monthly_price_norm(shop_tables(spark, source), year)


def customer_cars_norm(spark: SparkSession, source: str) -> DataFrame:
    return reports.customer_cars_norm(shop_tables(spark, source))


def origin_price_range_norm(spark: SparkSession, source: str) -> DataFrame:
    return reports.origin_price_range_norm(shop_tables(spark, source))


def prefix_buyers_norm(spark: SparkSession, source: str, prefix: str = "+1") -> DataFrame:
    return reports.prefix_buyers_norm(shop_tables(spark, source), prefix)


# ---------------------------------------------------------------- entry points of the two versions


def _store_results(store: TableStore, results: dict[str, DataFrame]) -> None:
    for name, result in results.items():
        result.write.parquet(store.path(RESULTS_NS, name))


def land_and_report_raw(spark: SparkSession, source: str, year: int = 2022, prefix: str = "+1",
                        store: TableStore | None = None) -> DataFrame:
    """The flat version end to end: land, seed lookups strictly, six reports.

    Each step succeeds or fails alone. All six reports and the ``load_log``,
    which says whether the strict brand load failed and why, are kept in the
    ``results`` folder of the store; the stored mean price by brand and year is returned.
    """
    store = store or fresh_store(spark, "flat")
    lists = readers.read_lists(spark, source)
    pipeline.land(store, readers.read_feed(spark, source))
    pipeline.load_lookup(store, "countries", lists["countries"])
    pipeline.load_lookup(store, "colors", lists["colors"])
    try:
        pipeline.load_brand_list(store, lists["brands"], strict=True)
        outcome = ("brands", "loaded", None)
    except pipeline.StrictBrandLoadFailed as failed:
        outcome = ("brands", "failed", str(failed))
    raw = pipeline.read_raw(store)
    _store_results(store, {
        "load_log": spark.createDataFrame([outcome], "step string, outcome string, message string"),
        "electric_share": reports.electric_share_raw(raw),
        "brand_year_price": reports.brand_year_price_raw(raw),
        "monthly_price": reports.monthly_price_raw(raw, year),
        "customer_cars": reports.customer_cars_raw(raw),
        "origin_price_range": reports.origin_price_range_raw(raw),
        "prefix_buyers": reports.prefix_buyers_raw(raw, prefix),
    })
    return spark.read.parquet(store.path(RESULTS_NS, "brand_year_price"))


def normalize_and_report(spark: SparkSession, source: str, year: int = 2022, prefix: str = "+1",
                         store: TableStore | None = None) -> DataFrame:
    """The normalised version end to end: land, normalise into empty tables,
    six reports. All are kept in the ``results`` folder of the store; the
    stored mean price by brand and year is returned."""
    store = store or fresh_store(spark, "normalized-report")
    pipeline.land(store, readers.read_feed(spark, source))
    pipeline.normalize(store, readers.read_lists(spark, source))
    tables = pipeline.read_shop(store)
    _store_results(store, {
        "electric_share": reports.electric_share_norm(tables),
        "brand_year_price": reports.brand_year_price_norm(tables),
        "monthly_price": reports.monthly_price_norm(tables, year),
        "customer_cars": reports.customer_cars_norm(tables),
        "origin_price_range": reports.origin_price_range_norm(tables),
        "prefix_buyers": reports.prefix_buyers_norm(tables, prefix),
    })
    return spark.read.parquet(store.path(RESULTS_NS, "brand_year_price"))


def stored_reports(spark: SparkSession, root: str, year: int = 2022, prefix: str = "+1") -> DataFrame:
    """All twelve reports from the tables stored under ``root``. Nothing is landed or loaded; an absent table is an error."""
    return reports.all_reports(*pipeline.read_stored(TableStore(spark, root)), year, prefix)


def report_from_store(spark: SparkSession, source: str) -> DataFrame:
    """Store the landed and normalised feed, then answer all reports from the stored tables alone."""
    return stored_reports(spark, normalized_store(spark, source).root)
