"""Car dealer sales analytics on Spark.

Lands a raw sale feed in a typed table, splits vehicle labels into brand,
model and colour, normalises the rows into six keyed tables and answers the
shop's reports over either layer. Every job is a DataFrame plan; the package
holds no data of its own beyond the shop's fixed lookup rules.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
