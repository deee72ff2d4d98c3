"""Integrity checks that the normalised tables' declarations promise.

Parquet tables enforce no key, reference or range, so each rule is a
DataFrame job that returns offending rows or counts. A NULL result of a
range rule passes, as a SQL CHECK does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.operators.keys import join_lookup
from dealerlake.sources import schemas

PRICE_LOW = 0
PRICE_HIGH = 10_000_000


def price_rule_broken(price: Column) -> Column:
    """0 < price < 10,000,000 fails (NULL passes)."""
    return F.coalesce(~((price > PRICE_LOW) & (price < PRICE_HIGH)), F.lit(False))


def discount_rule_broken(discount: Column) -> Column:
    """0 <= discount <= 100 fails (NULL passes)."""
    return F.coalesce(~((discount >= 0) & (discount <= 100)), F.lit(False))


def range_violations(sales: DataFrame, id_col: str = "source_id") -> DataFrame:
    """One row per sale and broken rule: id, price, discount, rule."""
    rules = F.filter(F.array(F.when(price_rule_broken(F.col("price")), F.lit("price")),
                             F.when(discount_rule_broken(F.col("discount")), F.lit("discount"))),
                     lambda r: r.isNotNull())
    return (sales.select(F.col(id_col).alias("source_id"), "price", "discount", F.explode(rules).alias("rule")))


def text_length_rules(table: str) -> dict[str, int]:
    return {column: limit for (name, column), limit in schemas.TEXT_LIMITS.items() if name == table}


def row_rule_counts(table: str, rows: DataFrame) -> DataFrame:
    """Counts of row-level violations of one table in a single aggregate:
    not-null, text length, and for sales the price and discount ranges."""
    counts = row_rule_exprs(table, rows)
    agg = rows.agg(*[v.alias(k) for k, v in counts.items()])
    stack = ", ".join(f"'{k}', `{k}`" for k in counts)
    return agg.selectExpr(f"'{table}' AS table_name", f"stack({len(counts)}, {stack}) AS (rule, violations)")


def row_rule_exprs(table: str, rows: DataFrame) -> dict[str, Column]:
    """Aggregate expressions counting each row-level rule's violations."""
    schema = schemas.SHOP_TABLES[table]
    required = [f.name for f in schema.fields if not f.nullable and f.name in rows.columns]
    counts = {"not_null": F.count_if(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required]))}
    limits = text_length_rules(table)
    if limits:
        counts["text_length"] = F.count_if(reduce(lambda a, b: a | b,
                                                  [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in limits.items()]))
    if table == "sales":
        counts["price_range"] = F.count_if(price_rule_broken(F.col("price")))
        counts["discount_range"] = F.count_if(discount_rule_broken(F.col("discount")))
    return counts


def duplicate_keys(table: str, rows: DataFrame, columns: list[str]) -> DataFrame:
    """Key values held by more than one row: table_name, key_name,
    key_value (values as text joined by '|'), copies."""
    value = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in columns])
    return (rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select(F.lit(table).alias("table_name"), F.lit("+".join(columns)).alias("key_name"),
                    value.alias("key_value"), "copies"))


def unique_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every generated id and natural key of the six tables, checked."""
    parts = []
    for table, (id_col, natural) in schemas.SHOP_KEYS.items():
        rows = tables[table]
        parts.append(duplicate_keys(table, rows, [id_col]))
        if natural:
            parts.append(duplicate_keys(table, rows, natural))
    return reduce(DataFrame.unionByName, parts)


def orphans(child_table: str, child: DataFrame, reference: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose reference is NULL or matches no parent key. The distinct
    references are checked first; only rows that hold a missing one are fetched."""
    id_col = schemas.SHOP_KEYS[child_table][0]
    parent_table = next(p for c, r, p, _ in schemas.SHOP_REFERENCES if c == child_table and r == reference)
    parents = parent.select(F.col(parent_key).alias(reference))
    missing = join_lookup(child.select(reference).distinct(), parents, reference, "left_anti", bounded=parent_table in schemas.LIST_TABLES)
    rows = child.join(missing.withColumnRenamed(reference, "missing"), F.col(reference).eqNullSafe(F.col("missing")), "left_semi")
    return rows.select(F.lit(child_table).alias("child_table"), F.col(id_col).alias("child_key"),
                          F.lit(reference).alias("reference"), F.col(reference).cast("bigint").alias("missing_value"))


def orphan_counts(child_table: str, child: DataFrame, reference: str, parent: DataFrame,
                  parent_key: str) -> DataFrame:
    """Number of child rows whose reference is NULL or matches no parent.

    Child rows are first counted per reference value, combined map-side, so
    only distinct values meet the parent keys: a fact table is never
    shuffled in full for this check.
    """
    parent_table = next(p for c, r, p, _ in schemas.SHOP_REFERENCES if c == child_table and r == reference)
    per_value = child.groupBy(reference).agg(F.count(F.lit(1)).alias("n"))
    parents = parent.select(F.col(parent_key).alias(reference))
    missing = join_lookup(per_value, parents, reference, "left_anti", bounded=parent_table in schemas.LIST_TABLES)
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(
        F.lit(child_table).alias("table_name"), F.lit("foreign_key").alias("rule"), "violations")


def foreign_key_counts(tables: dict[str, DataFrame], children: dict[str, DataFrame]) -> DataFrame:
    """Orphan counts of the five references, children limited to ``children``."""
    parts = [orphan_counts(child, children[child], column, tables[parent], key)
             for child, column, parent, key in schemas.SHOP_REFERENCES]
    return reduce(DataFrame.unionByName, parts)


def foreign_key_violations(tables: dict[str, DataFrame], children: dict[str, DataFrame] | None = None) -> DataFrame:
    """The five references of the normalised tables. ``children`` limits the
    child side (for instance to new rows); parents are the whole tables."""
    children = children or tables
    parts = [orphans(child, children[child], column, tables[parent], key)
             for child, column, parent, key in schemas.SHOP_REFERENCES]
    return reduce(DataFrame.unionByName, parts)


def over_long_values(table: str, rows: DataFrame) -> DataFrame:
    """Distinct values longer than the table allows: table_name,
    column_name, value, length (characters)."""
    parts = []
    for column, limit in text_length_rules(table).items():
        parts.append(rows.select(F.col(column).alias("value")).filter(F.length("value") > limit).distinct()
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value",
                             F.length("value").alias("length")))
    return reduce(DataFrame.unionByName, parts)
