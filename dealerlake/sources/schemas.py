"""Declared types of every table the shop reads or writes.

Money is exact decimal throughout; generated and supplied integer keys are
64-bit so that they keep growing with the data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(10, 2)
CONSUMPTION = DecimalType(4, 1)
DISCOUNT = DecimalType(3, 1)
MONEY_OUT = DecimalType(18, 2)
MONEY_SUM = DecimalType(20, 2)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


# The sale feed as it arrives: wider decimals than the raw table declares, so
# values that do not fit can still be read and reported.
FEED = _schema(
    ("id", LongType(), True),
    ("auto", StringType(), True),
    ("gasoline_consumption", CONSUMPTION, True),
    ("price", DecimalType(12, 2), True),
    ("date", DateType(), True),
    ("person_name", StringType(), True),
    ("phone", StringType(), True),
    ("discount", DecimalType(4, 1), True),
    ("brand_origin", StringType(), True),
    ("received_at", TimestampNTZType(), True),
)

# The previous system's export: no discount, origin or arrival time.
LEGACY = _schema(
    ("id", LongType(), True),
    ("auto", StringType(), True),
    ("gasoline_consumption", CONSUMPTION, True),
    ("price", PRICE, True),
    ("date", DateType(), True),
    ("person_name", StringType(), True),
    ("phone", StringType(), True),
)

# The typed raw table: one row per sale id.
RAW = _schema(
    ("id", LongType(), False),
    ("auto", StringType(), False),
    ("gasoline_consumption", CONSUMPTION, True),
    ("price", PRICE, False),
    ("date", DateType(), False),
    ("person_name", StringType(), False),
    ("phone", StringType(), False),
    ("discount", DISCOUNT, False),
    ("brand_origin", StringType(), True),
)
RAW_COLUMNS = [f.name for f in RAW.fields]
RAW_REQUIRED = [f.name for f in RAW.fields if not f.nullable]

# Omitted raw columns take these defaults; an explicit NULL is not replaced.
RAW_DEFAULTS = {"discount": "0.0", "brand_origin": None}

QUARANTINE = _schema(
    ("id", LongType(), True),
    ("received_at", TimestampNTZType(), True),
    ("reason", StringType(), False),
)

COUNTRY_LIST = _schema(("list_pos", LongType(), True), ("name", StringType(), True))
COLOR_LIST = _schema(("list_pos", LongType(), True), ("name", StringType(), True))
BRAND_LIST = _schema(
    ("list_pos", LongType(), True),
    ("name", StringType(), True),
    ("country_name", StringType(), True),
)

STORED_CUSTOMERS = _schema(
    ("customer_id", LongType(), True),
    ("person_name", StringType(), True),
    ("phone", StringType(), True),
    ("created_at", TimestampNTZType(), True),
)

# The six normalised tables.
COUNTRIES = _schema(
    ("country_id", LongType(), False),
    ("name", StringType(), False),
    ("created_at", TimestampNTZType(), True),
)
BRANDS = _schema(
    ("brand_id", LongType(), False),
    ("name", StringType(), False),
    ("country_id", LongType(), False),
    ("created_at", TimestampNTZType(), True),
)
CAR_MODELS = _schema(
    ("model_id", LongType(), False),
    ("brand_id", LongType(), False),
    ("model_name", StringType(), False),
    ("gasoline_consumption", CONSUMPTION, True),
    ("created_at", TimestampNTZType(), True),
)
COLORS = _schema(
    ("color_id", LongType(), False),
    ("name", StringType(), False),
    ("created_at", TimestampNTZType(), True),
)
CUSTOMERS = _schema(
    ("customer_id", LongType(), False),
    ("person_name", StringType(), False),
    ("phone", StringType(), False),
    ("created_at", TimestampNTZType(), True),
)
SALES = _schema(
    ("sale_id", LongType(), False),
    ("customer_id", LongType(), False),
    ("model_id", LongType(), False),
    ("color_id", LongType(), False),
    ("price", PRICE, False),
    ("sale_date", DateType(), False),
    ("discount", DISCOUNT, False),
    ("created_at", TimestampNTZType(), True),
    ("source_id", LongType(), True),
)

# Phones of customers who were merged into another one. Not part of a load.
MERGED_CUSTOMERS = _schema(
    ("phone", StringType(), False),
    ("customer_id", LongType(), False),
    ("former_id", LongType(), False),
)

SHOP_TABLES = {
    "countries": COUNTRIES,
    "colors": COLORS,
    "brands": BRANDS,
    "customers": CUSTOMERS,
    "car_models": CAR_MODELS,
    "sales": SALES,
}

# Dependency order of the normalised tables: parents before children.
SHOP_WRITE_ORDER = ["countries", "colors", "brands", "customers", "car_models", "sales"]

# Generated key and natural key of each normalised table.
SHOP_KEYS = {
    "countries": ("country_id", ["name"]),
    "colors": ("color_id", ["name"]),
    "brands": ("brand_id", ["name"]),
    "customers": ("customer_id", ["phone"]),
    "car_models": ("model_id", ["brand_id", "model_name"]),
    "sales": ("sale_id", []),
}

# Tables filled only from the fixed lookup lists: their rows are bounded by
# the lists' few dozen entries, so they are always safe to broadcast.
LIST_TABLES = {"countries", "colors", "brands"}

# Text limits of the normalised tables, in characters.
TEXT_LIMITS = {
    ("customers", "person_name"): 100,
    ("customers", "phone"): 50,
    ("car_models", "model_name"): 100,
    ("colors", "name"): 30,
    ("brands", "name"): 50,
    ("countries", "name"): 50,
}

# References between the normalised tables: (child, column, parent, parent key).
SHOP_REFERENCES = [
    ("brands", "country_id", "countries", "country_id"),
    ("car_models", "brand_id", "brands", "brand_id"),
    ("sales", "customer_id", "customers", "customer_id"),
    ("sales", "model_id", "car_models", "model_id"),
    ("sales", "color_id", "colors", "color_id"),
]
