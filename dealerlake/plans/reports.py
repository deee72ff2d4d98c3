"""The shop's six business reports, over the flat raw table and over the
normalised tables.

The two versions of a report do not always mean the same thing: the flat
electric share counts distinct labels while the normalised one counts
models; the flat buyer count counts sale rows while the normalised one
counts customers; the flat price range groups by the recorded origin while
the normalised one uses the brand's listed country. Both are kept.

Money and percentages are exact decimals rounded once, half away from zero,
to two places. Ordered reports sort text in byte order.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.labels import label_brand
from dealerlake.functions.money import exact_mean, list_price, percentage, round2

# ---------------------------------------------------------------- helpers


def year_range(date_col: str, year: int):
    """A half-open date range; unlike ``year(d) = y`` it reaches the scan."""
    return (F.col(date_col) >= F.lit(dt.date(year, 1, 1))) & (F.col(date_col) < F.lit(dt.date(year + 1, 1, 1)))


def joined_items(items: Column) -> Column:
    """Text of an array of (item, n): each item ``n`` times, joined by ', '.
    The array never holds an element per repeat."""
    return F.array_join(F.transform(items, lambda p: F.concat(
        F.repeat(F.concat(p["item"], F.lit(", ")), (p["n"] - 1).cast("int")), p["item"])), ", ")


def _cars_by_person(counted: DataFrame) -> DataFrame:
    """Join every car of a person, repeats kept, ascending in byte order.

    ``counted`` has one row per (person, car) with its count ``n``, so a buyer
    with many repeated cars, such as the fleet buyer, is collapsed map-side.
    """
    gathered = counted.groupBy("person").agg(F.sort_array(F.collect_list(F.struct(F.col("car").alias("item"), "n"))).alias("items"))
    return gathered.select("person", joined_items(F.col("items")).alias("cars")).orderBy("person")


# ---------------------------------------------------------------- flat reports


def electric_share_raw(raw: DataFrame) -> DataFrame:
    """Percentage of distinct labels seen at least once without consumption."""
    per_label = raw.groupBy("auto").agg(F.max(F.col("gasoline_consumption").isNull()).alias("electric"))
    return per_label.agg(percentage(F.count_if("electric"), F.count(F.lit(1))).alias("electric_cars_percentage"))


def brand_year_price_raw(raw: DataFrame) -> DataFrame:
    """Mean paid price by first word of the label and calendar year."""
    return (raw.groupBy(label_brand(F.col("auto")).alias("brand"), F.year("date").alias("year"))
            .agg(exact_mean(F.sum("price"), F.count("price")).alias("avg_price_with_discount"))
            .orderBy("brand", "year"))


def monthly_price_raw(raw: DataFrame, year: int = 2022) -> DataFrame:
    """Mean paid price per month of one calendar year."""
    return _monthly(raw, "date", year)


def _monthly(rows: DataFrame, date_col: str, year: int) -> DataFrame:
    return (rows.filter(year_range(date_col, year))
            .groupBy(F.month(date_col).alias("month"), F.year(date_col).alias("year"))
            .agg(exact_mean(F.sum("price"), F.count("price")).alias("price_avg"))
            .orderBy("month"))


def customer_cars_raw(raw: DataFrame) -> DataFrame:
    """Every label bought per buyer name, sorted, joined by ', '."""
    return _cars_by_person(raw.groupBy(F.col("person_name").alias("person"), F.col("auto").alias("car")).agg(F.count(F.lit(1)).alias("n")))


def origin_price_range_raw(raw: DataFrame) -> DataFrame:
    """Highest and lowest list price per recorded origin; NULL shown as
    'Unknown' after grouping, so a stored 'Unknown' is a second row."""
    lp = list_price(F.col("price"), F.col("discount"))
    return (raw.filter(F.col("discount") < 100)
            .groupBy("brand_origin")
            .agg(round2(F.max(lp)).alias("price_max"), round2(F.min(lp)).alias("price_min"))
            .select(F.coalesce("brand_origin", F.lit("Unknown")).alias("brand_origin"), "price_max", "price_min")
            .orderBy("brand_origin"))


def prefix_buyers_raw(raw: DataFrame, prefix: str = "+1") -> DataFrame:
    """Number of sale rows whose phone starts with ``prefix``."""
    return raw.agg(F.count_if(F.col("phone").startswith(prefix)).alias("persons_from_usa_count"))


# ---------------------------------------------------------------- normalised reports


def with_brand(rows: DataFrame, shop: dict[str, DataFrame]) -> DataFrame:
    """``rows`` by ``model_id`` with model name, consumption and brand name attached.
    Reports aggregate sales per model first, so that only the totals are joined."""
    models = shop["car_models"].select("model_id", "brand_id", "model_name", "gasoline_consumption")
    brands = shop["brands"].select("brand_id", F.col("name").alias("brand"), "country_id")
    return rows.join(models, "model_id").join(brands, "brand_id")


def sales_with_brand(shop: dict[str, DataFrame]) -> DataFrame:
    """Sales with model name, consumption and brand name attached."""
    return with_brand(shop["sales"], shop)


def electric_share_norm(shop: dict[str, DataFrame]) -> DataFrame:
    """Percentage of stored models without consumption, sold or not."""
    models = shop["car_models"]
    return models.agg(percentage(F.count_if(F.col("gasoline_consumption").isNull()), F.count(F.lit(1)))
                      .alias("electric_cars_percentage"))


def brand_year_price_norm(shop: dict[str, DataFrame]) -> DataFrame:
    """Mean paid price by brand and calendar year of loaded sales."""
    per_model = (shop["sales"].groupBy("model_id", F.year("sale_date").alias("year"))
                 .agg(F.sum("price").alias("total"), F.count("price").alias("n")))
    return (with_brand(per_model, shop).groupBy("brand", "year")
            .agg(exact_mean(F.sum("total").cast("decimal(22,2)"), F.sum("n")).alias("avg_price_with_discount"))
            .orderBy("brand", "year"))


def monthly_price_norm(shop: dict[str, DataFrame], year: int = 2022) -> DataFrame:
    """Mean paid price per month of one calendar year of loaded sales."""
    return _monthly(shop["sales"], "sale_date", year)


def customer_cars_norm(shop: dict[str, DataFrame]) -> DataFrame:
    """Brand and model of every loaded sale per stored customer name."""
    customers = shop["customers"].select("customer_id", F.col("person_name").alias("person"))
    bought = shop["sales"].groupBy("customer_id", "model_id").agg(F.count(F.lit(1)).alias("n"))
    car = F.concat("brand", F.lit(" "), "model_name").alias("car")
    return _cars_by_person(with_brand(bought, shop).join(customers, "customer_id").groupBy("person", car).agg(F.sum("n").alias("n")))


def origin_price_range_norm(shop: dict[str, DataFrame]) -> DataFrame:
    """Highest and lowest list price per brand country of loaded sales."""
    countries = shop["countries"].select("country_id", F.col("name").alias("brand_origin"))
    lp = list_price(F.col("price"), F.col("discount"))
    per_model = (shop["sales"].filter(F.col("discount") < 100).groupBy("model_id")
                 .agg(F.max(lp).alias("highest"), F.min(lp).alias("lowest")))
    return (with_brand(per_model, shop).join(countries, "country_id")
            .groupBy("brand_origin")
            .agg(round2(F.max("highest")).alias("price_max"), round2(F.min("lowest")).alias("price_min"))
            .orderBy("brand_origin"))


def prefix_buyers_norm(shop: dict[str, DataFrame], prefix: str = "+1") -> DataFrame:
    """Number of stored customers whose phone starts with ``prefix``."""
    customers = shop["customers"]
    return (customers.filter(F.col("phone").startswith(prefix))
            .agg(F.count_distinct("customer_id").alias("persons_from_usa_count")))


# ---------------------------------------------------------------- all reports in one table

REPORT_COLUMNS = {"label": "string", "year": "int", "month": "int", "value": "decimal(18,2)", "value_min": "decimal(18,2)", "cars": "string"}


def all_reports(raw: DataFrame, shop: dict[str, DataFrame], year: int = 2022, prefix: str = "+1") -> DataFrame:
    """Every row of the twelve reports, with the report's name. Columns that a report lacks are NULL."""
    shown = {
        "electric_share": (electric_share_raw(raw), electric_share_norm(shop), {"value": "electric_cars_percentage"}),
        "brand_year_price": (brand_year_price_raw(raw), brand_year_price_norm(shop), {"label": "brand", "year": "year", "value": "avg_price_with_discount"}),
        "monthly_price": (monthly_price_raw(raw, year), monthly_price_norm(shop, year), {"year": "year", "month": "month", "value": "price_avg"}),
        "customer_cars": (customer_cars_raw(raw), customer_cars_norm(shop), {"label": "person", "cars": "cars"}),
        "origin_price_range": (origin_price_range_raw(raw), origin_price_range_norm(shop), {"label": "brand_origin", "value": "price_max", "value_min": "price_min"}),
        "prefix_buyers": (prefix_buyers_raw(raw, prefix), prefix_buyers_norm(shop, prefix), {"value": "persons_from_usa_count"}),
    }
    parts = []
    for name, (flat, normalised, columns) in shown.items():
        for suffix, report in (("raw", flat), ("norm", normalised)):
            values = [(F.col(columns[c]) if c in columns else F.lit(None)).cast(t).alias(c) for c, t in REPORT_COLUMNS.items()]
            parts.append(report.select(F.lit(f"{name}_{suffix}").alias("report"), *values))
    return reduce(DataFrame.unionByName, parts)
