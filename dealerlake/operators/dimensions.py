"""Deriving the normalised tables' candidate rows from raw rows and lists.

Each function returns the rows a load would add to one table, before keys
are generated: natural keys not yet stored, one row per key. Which row wins
a natural key is fixed: list position for the lookups, the lowest raw id for
customers and models. Stored rows always win over new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.labels import parse_labels
from dealerlake.operators.keys import first_per_key, insert_if_absent, join_lookup, lowest_per_value, materialize


def new_countries(stored: DataFrame, country_list: DataFrame) -> DataFrame:
    """Country names of the list not yet stored, compared exactly."""
    return insert_if_absent(stored, country_list.select("name", "list_pos"), ["name"], [F.col("list_pos")])


def new_colors(stored: DataFrame, color_list: DataFrame) -> DataFrame:
    """Colour names of the list not yet stored; a name listed twice once."""
    return insert_if_absent(stored, color_list.select("name", "list_pos"), ["name"], [F.col("list_pos")])


def resolve_brand_countries(brand_list: DataFrame, countries: DataFrame, how: str = "inner") -> DataFrame:
    """brand_list entries with the stored country id of their country_name."""
    lookup = countries.select(F.col("name").alias("country_name"), "country_id")
    return join_lookup(brand_list.select("list_pos", "name", "country_name"), lookup, "country_name", how,
                       bounded=True)


def missing_brand_countries(brand_list: DataFrame, countries: DataFrame) -> DataFrame:
    """brand_list entries whose country is not stored: the strict load's
    failures."""
    lookup = countries.select(F.col("name").alias("country_name"))
    return brand_list.join(lookup, "country_name", "left_anti").select("list_pos", "name", "country_name")


def new_brands(stored: DataFrame, brand_list: DataFrame, countries: DataFrame) -> DataFrame:
    """Brands whose country is stored, lowest list position per name, not yet
    stored by name. Entries with a missing country are skipped."""
    resolved = resolve_brand_countries(brand_list, countries)
    return insert_if_absent(stored, resolved, ["name"], [F.col("list_pos")])


def new_customers(stored: DataFrame, raw: DataFrame, first_by: tuple[str, ...] = ("id",)) -> DataFrame:
    """One customer per raw phone not yet stored, named from its first row
    under ``first_by`` (the lowest id by default)."""
    buyers = raw.select("phone", "person_name", *first_by)
    if len(first_by) == 1:
        buyers = lowest_per_value(buyers, *first_by)
    return insert_if_absent(stored, buyers, ["phone"], [F.col(c) for c in first_by])


def parsed_with_brand(raw: DataFrame, brands: DataFrame, clean_model: bool = False) -> DataFrame:
    """Parsed raw rows with the id of their brand; NULL for unknown brands."""
    lookup = brands.select(F.col("name").alias("brand"), "brand_id")
    return join_lookup(parse_labels(raw, clean_model=clean_model), lookup, "brand", "left", bounded=True)


def new_models(stored: DataFrame, raw: DataFrame, brands: DataFrame,
               first_by: tuple[str, ...] = ("id",)) -> DataFrame:
    """One model per (listed brand, parsed model name), consumption from its
    first row under ``first_by`` (the lowest id by default); pairs already
    stored are skipped."""
    rows = (parsed_with_brand(raw, brands).filter(F.col("brand_id").isNotNull())
            .select("brand_id", "model_name", "gasoline_consumption", *first_by))
    if len(first_by) == 1:
        rows = lowest_per_value(rows, *first_by)
    return insert_if_absent(stored, rows, ["brand_id", "model_name"], [F.col(c) for c in first_by])


def match_sales(raw: DataFrame, tables: dict[str, DataFrame], loaded: DataFrame | None = None) -> DataFrame:
    """Raw rows whose brand, colour, model and customer are stored, with their keys. Sales ``loaded`` before are left out.

    The small lookups are broadcast and drop the rows that the shop doesn't know
    before any shuffle; only the columns of a sale that is not loaded yet go on to the model and customer joins.
    """
    colors = tables["colors"].select(F.col("name").alias("color"), "color_id")
    known = join_lookup(parsed_with_brand(raw, tables["brands"]).filter(F.col("brand_id").isNotNull()), colors, "color", bounded=True)
    if loaded is not None:
        # Only ids are compared; the other columns are read for what is left. An anti join would be moved
        # before the split, and would shuffle the labels of all raw rows.
        is_loaded = loaded.select(F.col("source_id").alias("id"), F.lit(True).alias("is_loaded"))
        waiting = materialize(known.select("id").join(is_loaded, "id", "left").where("is_loaded is null").select("id"))
        known = known.join(waiting.distinct(), "id")
    return with_model_and_customer(known, tables)


def with_model_and_customer(known: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of known brand and colour with the keys of their model and customer."""
    models = tables["car_models"].select("brand_id", "model_name", "model_id")
    customers = tables["customers"].select("phone", "customer_id")
    sales = known.select("id", "phone", "brand_id", "model_name", "color_id", "price", "date", "discount")
    return join_lookup(join_lookup(sales, models, ["brand_id", "model_name"]), customers, "phone")


def unlisted_rows(raw: DataFrame, brands: DataFrame, colors: DataFrame) -> DataFrame:
    """Raw rows whose brand or colour the shop does not know, with the reason.
    Every landed row has a model and a customer, so the two lists decide."""
    listed = colors.select(F.col("name").alias("color"), "color_id")
    parsed = join_lookup(parsed_with_brand(raw, brands), listed, "color", "left", bounded=True)
    reason = (F.when(F.col("brand_id").isNull(), F.lit("unknown_brand"))
              .when(F.col("color_id").isNull(), F.lit("unknown_color")))
    return parsed.withColumn("reason", reason).filter("reason is not null")


def unlisted_sales(raw: DataFrame, brands: DataFrame, colors: DataFrame) -> DataFrame:
    """What the sales load leaves out, and why."""
    return unlisted_rows(raw, brands, colors).select("id", "auto", "brand", "color", "reason")


def listed_brands(brand_list: DataFrame, country_list: DataFrame) -> DataFrame:
    """(brand, country) as the lenient brand load resolves them from the
    lists alone: entries whose country is listed, lowest position per name."""
    countries = country_list.select(F.col("name").alias("country_name")).distinct()
    resolved = join_lookup(brand_list.select("list_pos", "name", "country_name"), countries, "country_name",
                           bounded=True)
    firsts = first_per_key(resolved, ["name"], [F.col("list_pos")])
    return firsts.select(F.col("name").alias("brand"), F.col("country_name").alias("country"))


def listed_colors(color_list: DataFrame) -> DataFrame:
    """Distinct colour names of the list."""
    return color_list.select(F.col("name").alias("color")).distinct()
