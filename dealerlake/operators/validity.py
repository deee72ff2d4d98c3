"""Conforming feed rows to the declared raw types.

A feed value is a problem when a required column is NULL ('missing') or when
the value does not fit its declared raw type ('overflow': a price of
100,000,000 or more, a discount of 100 or more, in absolute value). Rows
with any problem are quarantined and never land.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.sources import schemas

_PROBLEM = "struct<column_name:string,problem:string>"


def _declared_types() -> dict[str, object]:
    return {f.name: f.dataType for f in schemas.RAW.fields}


def _rules(rows: DataFrame) -> list[tuple[str, str, Column]]:
    """(column_name, problem, condition under which a row has it), in declared column order."""
    declared = _declared_types()
    rules = []
    for name in schemas.RAW_COLUMNS:
        if name not in rows.columns:
            continue
        value = F.col(name)
        if name in schemas.RAW_REQUIRED:
            rules.append((name, "missing", value.isNull()))
        if rows.schema[name].dataType != declared[name]:
            rules.append((name, "overflow", value.isNotNull() & value.try_cast(declared[name]).isNull()))
    return rules


def is_valid(rows: DataFrame) -> Column:
    """True for rows without a problem. Cheaper than listing the problems."""
    return ~reduce(lambda a, b: a | b, [broken for _, _, broken in _rules(rows)], F.lit(False))


def value_problems(rows: DataFrame) -> Column:
    """Array of (column_name, problem) for one row, in declared column order."""
    checks = [F.when(broken, F.struct(F.lit(name).alias("column_name"), F.lit(problem).alias("problem")))
              for name, problem, broken in _rules(rows)]
    if not checks:
        return F.array().cast(f"array<{_PROBLEM}>")
    return F.filter(F.array(*checks), lambda p: p.isNotNull())


def conform(rows: DataFrame) -> DataFrame:
    """Add ``_problems``; the declared columns are cast once the row is valid."""
    return rows.withColumn("_problems", value_problems(rows))


def typed_raw_columns(rows: DataFrame) -> list[Column]:
    """The raw columns cast to their declared types (valid rows only)."""
    declared = _declared_types()
    return [F.col(name).cast(declared[name]).alias(name) for name in schemas.RAW_COLUMNS]


def conform_violations(feed: DataFrame) -> DataFrame:
    """One row per problem value of a feed row: id, received_at, column_name,
    problem. A repeated row reports once per copy."""
    return (conform(feed)
            .select("id", "received_at", F.explode("_problems").alias("p"))
            .select("id", "received_at", "p.column_name", "p.problem"))


def null_required_columns(feed: DataFrame) -> DataFrame:
    """Feed rows with a NULL in a required raw column, with those columns."""
    names = [n for n in schemas.RAW_REQUIRED if n in feed.columns]
    nulls = F.filter(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in names]), lambda n: n.isNotNull())
    return (feed.select("id", "received_at", nulls.alias("null_columns"))
            .filter(F.size("null_columns") > 0))


def quarantine_reason(problems: Column) -> Column:
    """'missing:auto;overflow:price' style text for the quarantine table."""
    return F.array_join(F.transform(problems, lambda p: F.concat(p["problem"], F.lit(":"), p["column_name"])), ";")
