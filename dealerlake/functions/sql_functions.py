"""The label rules as SQL functions, and the stored tables as SQL views.

``register_label_functions`` makes ``extract_brand``, ``extract_model`` and
``extract_color`` callable from Spark SQL in the session. They are SQL-bodied
temporary functions, which Catalyst inlines, so a query using them stays as
fast as one using the column expressions of :mod:`dealerlake.functions.labels`.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from dealerlake.sources import schemas
from dealerlake.sources.store import RAW_NS, SHOP_NS, TableStore

# Bodies of the three label functions, in Spark SQL, over the argument auto.
LABEL_FUNCTIONS = {
    "extract_brand": "split_part(auto, ' ', 1)",
    "extract_model": ("CASE WHEN auto = '' THEN NULL ELSE array_join(slice(split(auto, ' ', -1), 2, "
                      "greatest(size(split(auto, ' ', -1)) - 2, 0)), ' ') END"),
    "extract_color": "trim(split_part(auto, ',', 2))",
}


def register_label_functions(spark: SparkSession) -> None:
    for name, body in LABEL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(auto STRING) RETURNS STRING RETURN {body}")


def register_tables(store: TableStore) -> list[str]:
    """Temporary views over a store's tables: ``raw_data_sales``,
    ``raw_data_quarantine`` and ``car_shop_<table>`` for the six normalised
    tables. Returns the view names."""
    views = {f"{RAW_NS}_sales": store.read(RAW_NS, "sales", schemas.RAW),
             f"{RAW_NS}_quarantine": store.read(RAW_NS, "quarantine", schemas.QUARANTINE)}
    for table, schema in schemas.SHOP_TABLES.items():
        views[f"{SHOP_NS}_{table}"] = store.read(SHOP_NS, table, schema)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
