"""Landing and normalising: the jobs that write tables.

``land`` adds a batch to the raw table. ``normalize`` derives the new rows
of the six normalised tables from the raw rows and the lookup lists, gives
them keys after the stored maxima, checks them all, and only then writes
them. All tables of a load become visible in one step; a load that
fails a check writes nothing, and one that stops shows nothing.

Reruns are safe: every dimension load skips natural keys already stored, and
with ``skip_loaded`` the sales load skips raw ids already stored as
``source_id``. A load stopped at any point and started again with
``skip_loaded`` therefore ends with exactly the rows of one uninterrupted
load, and keys written before the stop keep their values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.operators import constraints, dimensions, ingest
from dealerlake.operators.keys import assign_keys, assign_keys_small, join_lookup, materialize, max_key, max_keys
from dealerlake.sources import schemas
from dealerlake.sources.store import RAW_NS, SHOP_NS, Change, TableStore


T = TypeVar("T")


class LoadRejected(RuntimeError):
    """A load failed its checks; nothing was written. ``violations`` holds
    (table_name, rule, violations) rows."""

    def __init__(self, violations: DataFrame, summary: list[tuple]):
        self.violations = violations
        super().__init__(f"load rejected, nothing written: {summary}")


class StrictBrandLoadFailed(RuntimeError):
    """The strict brand load found brands whose country is missing."""

    def __init__(self, missing: DataFrame, names: list[str], total: int):
        self.missing = missing
        super().__init__(f"{total} brands without a stored country, first {names}")


def load_time() -> dt.datetime:
    """One timestamp for every row a load creates."""
    return dt.datetime.now().replace(microsecond=0)


def at_once(steps: list[Callable[[], T]]) -> list[T]:
    """Results of independent steps. Their Spark jobs run side by side, so that small tables don't wait for large ones."""
    if not steps:
        return []
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]


# ---------------------------------------------------------------- landing


def new_quarantine(store: TableStore, rejected: DataFrame) -> DataFrame:
    """Rejected rows that the quarantine does not hold yet."""
    stored = store.read(RAW_NS, "quarantine", schemas.QUARANTINE)
    same = (F.col("n.id").eqNullSafe(F.col("s.id")) & F.col("n.received_at").eqNullSafe(F.col("s.received_at"))
            & (F.col("n.reason") == F.col("s.reason")))
    return rejected.alias("n").join(stored.alias("s"), same, "left_anti")


def stage_landing(store: TableStore, batch: DataFrame) -> list[Change]:
    """Write the batch's new ids and its invalid rows, unseen until published."""
    plan = ingest.land_batch(batch, store.read(RAW_NS, "sales", schemas.RAW))
    return at_once([lambda: store.stage(RAW_NS, "sales", plan.new_rows, schemas.RAW),
                    lambda: store.stage(RAW_NS, "quarantine", new_quarantine(store, plan.quarantine), schemas.QUARANTINE)])


def land(store: TableStore, batch: DataFrame) -> DataFrame:
    """Add the batch's new ids to the raw table and its invalid rows to
    the quarantine. Returns the rows landed by this call."""
    landed = stage_landing(store, batch)
    store.publish(landed)
    return store.read_files([landed[0].path], schemas.RAW)


def read_raw(store: TableStore) -> DataFrame:
    return store.read(RAW_NS, "sales", schemas.RAW)


def read_raw_files(store: TableStore, files: list[str]) -> DataFrame:
    return store.read_files(files, schemas.RAW)


def loaded_marks(files: list[str]) -> tuple[str, ...]:
    """Marks of a load that has taken the raw rows of ``files``."""
    return tuple(f"loaded {f}" for f in files)


def waiting_files(store: TableStore) -> list[str]:
    """Files of landed raw rows that no load has taken. A store without a raw
    table is an error, not an empty load."""
    if not store.exists(RAW_NS, "sales"):
        raise FileNotFoundError(f"no raw table to normalise: {store.path(RAW_NS, 'sales')}")
    return [f for f in store.files(RAW_NS, "sales") if not store.marked(f"loaded {f}")]


def is_loaded(store: TableStore) -> bool:
    return store.exists(SHOP_NS, "sales")


def read_shop(store: TableStore) -> dict[str, DataFrame]:
    return {t: store.read(SHOP_NS, t, s) for t, s in schemas.SHOP_TABLES.items()}


def read_stored(store: TableStore) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The raw table and the six normalised tables, each of which has to be stored."""
    return (store.read_stored(RAW_NS, "sales", schemas.RAW),
            {t: store.read_stored(SHOP_NS, t, s) for t, s in schemas.SHOP_TABLES.items()})


def read_merged(store: TableStore) -> DataFrame:
    """Phones of merged customers, with the customer that each leads to."""
    return store.read(SHOP_NS, "merged_customers", schemas.MERGED_CUSTOMERS)


def lead_phones(store: TableStore, raw: DataFrame) -> DataFrame:
    """Raw rows under the phone of the stored customer they belong to: that of
    the customer who stayed where theirs was merged, their own otherwise."""
    if not store.exists(SHOP_NS, "merged_customers"):
        return raw
    customers = store.read(SHOP_NS, "customers", schemas.CUSTOMERS).select("customer_id", F.col("phone").alias("lead_phone"))
    leads = read_merged(store).join(customers, "customer_id").select("phone", "lead_phone")
    phone = F.coalesce("lead_phone", "phone").alias("phone")
    return raw.join(leads, "phone", "left").select(*[phone if c == "phone" else F.col(c) for c in raw.columns])


# ---------------------------------------------------------------- planning a load


@dataclass
class ShopLoad:
    """New rows of one load, per table, keyed and materialised."""

    new: dict[str, DataFrame]
    load_ts: dt.datetime
    stored: dict[str, DataFrame] = field(repr=False, default_factory=dict)
    key_starts: dict[str, int] = field(default_factory=dict)
    tables: tuple[str, ...] = tuple(schemas.SHOP_WRITE_ORDER)

    def combined(self) -> dict[str, DataFrame]:
        """Stored plus new rows. Valid only until the new rows are written."""
        return {t: self.stored[t].unionByName(self.new[t]) for t in schemas.SHOP_TABLES}


def keyed(rows: DataFrame, table: str, order: list[str], stored: DataFrame, load_ts: dt.datetime,
          starts: dict[str, int] | None = None) -> DataFrame:
    """New rows of a table with keys after the stored ones, in ``order``. ``starts`` has the largest
    stored keys already known."""
    starts = {} if starts is None else starts
    key = schemas.SHOP_KEYS[table][0]
    if table not in starts:
        starts[table] = max_key(stored, key)
    assign = assign_keys_small if table in schemas.LIST_TABLES else assign_keys
    keyed = assign(rows, key, order, starts[table])
    columns = [f.name for f in schemas.SHOP_TABLES[table].fields]
    keyed = keyed.withColumn("created_at", F.lit(load_ts).cast("timestamp_ntz"))
    return keyed.select(*[F.col(c).cast(schemas.SHOP_TABLES[table][c].dataType) for c in columns])


def keyed_sales(matched: DataFrame, stored: DataFrame, load_ts: dt.datetime, starts: dict[str, int] | None = None) -> DataFrame:
    """New sales from matched raw rows, with keys after the stored ones in the order of the raw ids.

    Numbering reads its rows twice, so they are matched once before it."""
    sales = matched.select(F.col("id").alias("source_id"), "customer_id", "model_id", "color_id", "price",
                           F.col("date").alias("sale_date"), "discount")
    return keyed(materialize(sales), "sales", ["source_id"], stored, load_ts, starts)


def plan_load(store: TableStore, raw: DataFrame | None, lists: dict[str, DataFrame] | None,
              skip_loaded: bool = False, load_ts: dt.datetime | None = None,
              only: set[str] | None = None, first_by: tuple[str, ...] = ("id",)) -> ShopLoad:
    """Compute, but do not write, every row one normalising load adds.

    ``only`` restricts the load to some tables; the others are taken as
    stored. Parents must be stored already or be loaded in the same call.
    ``first_by`` orders the raw rows that compete for a new customer's name
    or a new model's consumption (lowest id by default).
    """
    load_ts = load_ts or load_time()
    only = set(schemas.SHOP_TABLES) if only is None else set(only)
    stored = read_shop(store)
    new: dict[str, DataFrame] = {t: store.no_rows(s) for t, s in schemas.SHOP_TABLES.items()}
    starts = max_keys({t: stored[t] for t in only}, {t: schemas.SHOP_KEYS[t][0] for t in only}) if only else {}
    if "customers" in only and store.exists(SHOP_NS, "merged_customers"):
        starts["customers"] = max(starts["customers"], max_key(read_merged(store), "former_id"))  # keys are never given twice

    def full(table: str) -> DataFrame:
        return stored[table] if table not in only else stored[table].unionByName(new[table])

    def with_merged(customers: DataFrame) -> DataFrame:
        """Customers by every phone that leads to them, so that raw rows need not be moved to find their customer's own."""
        known = customers.select("phone", "customer_id")
        if not store.exists(SHOP_NS, "merged_customers"):
            return known
        merged = read_merged(store).join(stored["customers"].select("customer_id"), "customer_id", "left_semi")
        return known.unionByName(merged.select("phone", "customer_id"))

    if "countries" in only:
        rows = dimensions.new_countries(stored["countries"], lists["countries"]).select("name")
        new["countries"] = keyed(rows, "countries", ["name"], stored["countries"], load_ts, starts)
    if "colors" in only:
        rows = dimensions.new_colors(stored["colors"], lists["colors"]).select("name")
        new["colors"] = keyed(rows, "colors", ["name"], stored["colors"], load_ts, starts)
    if "brands" in only:
        rows = dimensions.new_brands(stored["brands"], lists["brands"], full("countries"))
        new["brands"] = keyed(rows.select("name", "country_id"), "brands", ["name"], stored["brands"], load_ts, starts)

    def customers() -> DataFrame:
        rows = dimensions.new_customers(with_merged(stored["customers"]), raw, first_by).select("phone", "person_name")
        return keyed(rows, "customers", ["phone"], stored["customers"], load_ts, starts)

    def car_models() -> DataFrame:
        rows = dimensions.new_models(stored["car_models"], raw, full("brands"), first_by)
        return keyed(rows.select("brand_id", "model_name", "gasoline_consumption"), "car_models",
                      ["brand_id", "model_name"], stored["car_models"], load_ts, starts)

    derived = {t: derive for t, derive in (("customers", customers), ("car_models", car_models)) if t in only}
    new.update(zip(derived, at_once(list(derived.values())), strict=True))

    if "sales" in only:
        tables = {t: full(t) for t in schemas.SHOP_TABLES} | {"customers": with_merged(full("customers"))}
        candidates = dimensions.match_sales(raw, tables, stored["sales"] if skip_loaded and starts["sales"] else None)
        new["sales"] = keyed_sales(candidates, stored["sales"], load_ts, starts)
    # Rows of the list tables are deterministic and re-evaluate to the same
    # keys; customers, models and sales were materialised while keyed.
    loaded = tuple(t for t in schemas.SHOP_WRITE_ORDER if t in only)
    return ShopLoad(new=new, load_ts=load_ts, stored=stored, key_starts=starts, tables=loaded)


def load_violations(load: ShopLoad) -> DataFrame:
    """(table_name, rule, violations) for every rule the new rows break.

    Only new rows are scanned in full. One aggregate per table counts
    not-null, text-length and sale-range violations and key clashes among
    the new rows (repeated generated or natural keys, generated keys not
    above the stored maximum); a semi join finds natural keys already
    stored, and per reference the new rows are counted per value and the
    values anti-joined with stored plus new parents. New sale ids are not
    re-counted for repeats:
    they come from one dense numbering above the stored maximum, and a
    distinct count would shuffle every new sale once more.
    """
    combined = load.combined()
    parts = []
    for table, (id_col, natural) in schemas.SHOP_KEYS.items():
        new = load.new[table]
        counts = constraints.row_rule_exprs(table, new)
        clash = F.count_if(F.col(id_col) <= F.lit(load.key_starts.get(table, 0)))
        repeated = F.lit(0) if table == "sales" else F.count(F.lit(1)) - F.count_distinct(id_col)
        if natural:
            repeated = repeated + F.count(F.lit(1)) - F.count_distinct(*natural)
        counts["unique_key"] = clash + repeated
        agg = new.agg(*[v.cast("bigint").alias(k) for k, v in counts.items()])
        stack = ", ".join(f"'{k}', `{k}`" for k in counts)
        parts.append(agg.selectExpr(f"'{table}' AS table_name", f"stack({len(counts)}, {stack}) AS (rule, violations)"))
        if natural and load.key_starts.get(table, 1):  # stored keys start at 1
            taken = join_lookup(new, load.stored[table].select(*natural), natural, "left_semi",
                                bounded=table in schemas.LIST_TABLES)
            parts.append(taken.agg(F.count(F.lit(1)).alias("violations"))
                         .select(F.lit(table).alias("table_name"), F.lit("unique_key").alias("rule"), "violations"))
    refs = constraints.foreign_key_counts(combined, children=load.new)
    rules = reduce(DataFrame.unionByName, parts).unionByName(refs)
    return (rules.groupBy("table_name", "rule").agg(F.sum("violations").cast("bigint").alias("violations"))
            .filter(F.col("violations") > 0))


def stage_load(store: TableStore, load: ShopLoad) -> list[Change]:
    """Write the new rows of the loaded tables, unseen until published. Sales are
    dealt by sale date, so that a report on one year reads the files of that year."""

    def stage(table: str) -> Change:
        rows = load.new[table]
        if table == "sales":
            rows = rows.repartitionByRange("sale_date").sortWithinPartitions("sale_date", "sale_id")
        return store.stage(SHOP_NS, table, rows, schemas.SHOP_TABLES[table])

    return at_once([partial(stage, table) for table in load.tables])


def write_load(store: TableStore, load: ShopLoad, marks: tuple[str, ...] = ()) -> None:
    """Add the new rows of all loaded tables in one step."""
    store.publish(stage_load(store, load), marks)


def raise_if_rejected(load: ShopLoad) -> None:
    """Raise :class:`LoadRejected` when a new row breaks a rule."""
    violations = load_violations(load)
    found = violations.collect()  # at most one row per table and rule
    if found:
        raise LoadRejected(load.new["sales"].sparkSession.createDataFrame(found, violations.schema), [tuple(r) for r in found])


def load_tables(store: TableStore, raw: DataFrame | None, lists: dict[str, DataFrame] | None,
                only: set[str] | None = None, skip_loaded: bool = False,
                load_ts: dt.datetime | None = None, first_by: tuple[str, ...] = ("id",), marks: tuple[str, ...] = ()) -> ShopLoad:
    """Plan, check and write a load of some or all normalised tables. ``marks`` are left with it.

    Raises :class:`LoadRejected`, with nothing written, when any check fails.
    """
    load = plan_load(store, raw, lists, skip_loaded=skip_loaded, load_ts=load_ts, only=only, first_by=first_by)
    raise_if_rejected(load)
    write_load(store, load, marks)
    return load


def normalize(store: TableStore, lists: dict[str, DataFrame], skip_loaded: bool = False,
              load_ts: dt.datetime | None = None, raw: DataFrame | None = None) -> ShopLoad:
    """Load the raw table (or ``raw``) into all six normalised tables. A
    store without a raw table is an error, not an empty load."""
    waiting = waiting_files(store) if raw is None else []
    raw = read_raw(store) if raw is None else raw
    return load_tables(store, raw, lists, skip_loaded=skip_loaded, load_ts=load_ts, marks=loaded_marks(waiting))


# ---------------------------------------------------------------- lookups on their own


def load_lookup(store: TableStore, table: str, names: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """Load the countries or colours list on its own; returns the new rows."""
    load_ts = load_ts or load_time()
    schema = schemas.SHOP_TABLES[table]
    stored = store.read(SHOP_NS, table, schema)
    derive = dimensions.new_countries if table == "countries" else dimensions.new_colors
    new = keyed(derive(stored, names).select("name"), table, ["name"], stored, load_ts)
    _raise_if_broken(table, new)
    store.append(SHOP_NS, table, new, schema)
    return new


def load_brand_list(store: TableStore, brand_list: DataFrame, strict: bool = False,
                    load_ts: dt.datetime | None = None) -> DataFrame:
    """Load brands against the stored countries.

    Lenient (default): entries whose country is missing are skipped. Strict:
    any such entry fails the load before a brand is written.
    """
    load_ts = load_ts or load_time()
    countries = store.read(SHOP_NS, "countries", schemas.COUNTRIES)
    if strict:
        missing = materialize(dimensions.missing_brand_countries(brand_list, countries))
        names = [r["name"] for r in missing.orderBy("list_pos").limit(20).collect()]
        if names:
            raise StrictBrandLoadFailed(missing, names, missing.count())
    stored = store.read(SHOP_NS, "brands", schemas.BRANDS)
    new = keyed(dimensions.new_brands(stored, brand_list, countries).select("name", "country_id"),
                 "brands", ["name"], stored, load_ts)
    _raise_if_broken("brands", new)
    store.append(SHOP_NS, "brands", new, schemas.BRANDS)
    return new


def _raise_if_broken(table: str, new: DataFrame) -> None:
    counts = materialize(constraints.row_rule_counts(table, new).filter(F.col("violations") > 0))
    found = counts.collect()
    if found:
        raise LoadRejected(counts, [tuple(r) for r in found])


# ---------------------------------------------------------------- flat views


def flat_sales(sales: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Sales joined back to customer, brand, model, colour and country."""
    customers = tables["customers"].select("customer_id", "person_name", "phone")
    models = tables["car_models"].select("model_id", "brand_id", "model_name", "gasoline_consumption")
    brands = tables["brands"].select("brand_id", F.col("name").alias("brand"), "country_id")
    countries = tables["countries"].select("country_id", F.col("name").alias("country"))
    colors = tables["colors"].select("color_id", F.col("name").alias("color"))
    joined = (sales.join(models, "model_id").join(brands, "brand_id").join(countries, "country_id")
              .join(colors, "color_id").join(customers, "customer_id"))
    return joined.select("source_id", "sale_id", "person_name", "phone", "brand", "model_name", "color", "country",
                         "gasoline_consumption", "price", "sale_date", "discount")
