"""Builders for small hand-made inputs used across the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from dealerlake.session import new_run_folder
from dealerlake.sources import schemas
from dealerlake.sources.store import TableStore

ARRIVAL = dt.datetime(2023, 1, 1, 12, 0, 0)

# The ten sale rows that seed the shop's original scripts, as
# (id, auto, consumption, price, date, person_name, phone, discount, origin).
SEED_ROWS = [
    (1, "Tesla Model X, red", None, "71164.60", "2019-02-20", "John Smith", "+1-555-123-4567", "0", "USA"),
    (2, "BMW F80, blue", "8.3", "45032.40", "2022-10-04", "Maria Garcia", "+1-555-234-5678", "0", "Germany"),
    (3, "Tesla Model Y, grey", None, "53533.13", "2022-07-24", "David Brown", "+1-555-345-6789", "0", "USA"),
    (4, "Audi A3, blue", "5.7", "26491.50", "2022-03-15", "Emma Wilson", "+49-155-123456", "0", "Germany"),
    (5, "Hyundai Elantra, red", "5.0", "42584.06", "2022-05-29", "James Miller", "+82-10-1234-5678", "0",
     "South Korea"),
    (6, "Lada Vesta, grey", "7.3", "11243.44", "2022-01-15", "Ivan Petrov", "+7-916-123-4567", "20", "Russia"),
    (7, "Tesla Model 3, white", None, "42102.70", "2022-08-30", "Sarah Johnson", "+1-555-456-7890", "5", "USA"),
    (8, "Kia Rio, black", "3.1", "21674.40", "2022-11-08", "Kim Lee", "+82-10-2345-6789", "0", "South Korea"),
    (9, "Porsche 911, green", "12.0", "106219.60", "2022-12-09", "Thomas Weber", "+49-155-234567", "0", None),
    (10, "Lada Samara, pink", "7.8", "9902.40", "2022-02-28", "Olga Ivanova", "+7-916-234-5678", "0", "Russia"),
]

# The seed lookup lists: countries, colours, and brands with their country.
SEED_COUNTRIES = ["Russia", "Germany", "South Korea", "USA"]
SEED_COLORS = ["grey", "red", "pink", "blue", "yellow", "green", "purple", "orange", "white", "black"]
SEED_BRANDS = [("Lada", "Russia"), ("BMW", "Germany"), ("Hyundai", "South Korea"), ("Audi", "Germany"),
               ("Tesla", "USA"), ("Kia", "South Korea"), ("Porsche", "Germany")]


def _dec(value):
    return None if value is None else Decimal(value)


def feed(spark: SparkSession, rows, arrival: dt.datetime = ARRIVAL) -> DataFrame:
    """Feed rows from (id, auto, consumption, price, date, name, phone,
    discount, origin[, received_at]) tuples; text values are decimals."""
    out = []
    for row in rows:
        rid, auto, cons, price, date, name, phone, disc, origin = row[:9]
        received = row[9] if len(row) > 9 else arrival
        out.append((rid, auto, _dec(cons), _dec(price), None if date is None else dt.date.fromisoformat(date),
                    name, phone, _dec(disc), origin, received))
    return spark.createDataFrame(out, schemas.FEED)


def lists(spark: SparkSession, countries=SEED_COUNTRIES, colors=SEED_COLORS, brands=SEED_BRANDS):
    return {
        "countries": spark.createDataFrame([(i + 1, n) for i, n in enumerate(countries)], schemas.COUNTRY_LIST),
        "colors": spark.createDataFrame([(i + 1, n) for i, n in enumerate(colors)], schemas.COLOR_LIST),
        "brands": spark.createDataFrame([(i + 1, n, c) for i, (n, c) in enumerate(brands)], schemas.BRAND_LIST),
    }


def store(spark: SparkSession) -> TableStore:
    return TableStore(spark, new_run_folder(spark, "test"))


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
