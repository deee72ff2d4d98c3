"""Readers for the shop's input tables, each with its declared schema.

Inputs are Parquet datasets named after the table inside one folder. An
explicit schema keeps types stable whatever the files carry and lets the
scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealerlake.sources import schemas

_INPUTS = {
    "car_sale_rows": schemas.FEED,
    "legacy_sale_rows": schemas.LEGACY,
    "stored_customers": schemas.STORED_CUSTOMERS,
    "country_list": schemas.COUNTRY_LIST,
    "color_list": schemas.COLOR_LIST,
    "brand_list": schemas.BRAND_LIST,
}


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one input table from ``folder`` with its declared schema."""
    return spark.read.schema(_INPUTS[table]).parquet(f"{folder.rstrip('/')}/{table}.parquet")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "car_sale_rows")


def read_legacy(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "legacy_sale_rows")


def read_stored_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "stored_customers")


def read_lists(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three lookup lists: countries, colours and brands."""
    return {
        "countries": read_input(spark, folder, "country_list"),
        "colors": read_input(spark, folder, "color_list"),
        "brands": read_input(spark, folder, "brand_list"),
    }
