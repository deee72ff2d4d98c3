"""Splitting a vehicle label into brand, model name and colour.

A label reads ``<brand> <model words>, <colour>`` by convention. The shop's
split is fixed text surgery, quirks included, and runs as native column
expressions so it stays inside whole-stage code generation:

* brand: the text before the first plain space (U+0020), or the whole label;
* model name: the label cut at every single space, first and last piece
  dropped, the rest joined by single spaces. The comma stays, so
  ``Ardan K4, red`` gives ``K4,`` and a two-word colour leaks its first word
  into the model. Fewer than three pieces give ``''``; the empty label gives
  NULL;
* colour: the second comma-separated field with surrounding spaces removed,
  ``''`` when the label has no comma.

Only U+0020 and the comma split; tabs and no-break spaces are ordinary text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label_brand(auto: Column) -> Column:
    return F.substring_index(auto, " ", 1)


def label_model(auto: Column) -> Column:
    # The inner pieces joined again are the text between the first and the last space;
    # with fewer than two spaces the length is negative, which gives ''.
    first, last = F.length(label_brand(auto)), F.length(F.substring_index(auto, " ", -1))
    return F.when(auto == "", F.lit(None).cast("string")).otherwise(F.substring(auto, first + 2, F.length(auto) - first - last - 2))


def label_color(auto: Column) -> Column:
    return F.trim(F.split_part(auto, F.lit(","), F.lit(2)))


def label_model_clean(auto: Column) -> Column:
    """Text between the first space and the label's first comma, spaces trimmed.

    An opt-in alternative to :func:`label_model` whose result carries neither
    the comma nor colour words. ``''`` when no space comes before the comma,
    as in ``Kia, red``.
    """
    vehicle = F.substring_index(auto, ",", 1)
    first_space = F.instr(vehicle, " ")
    model = F.when(first_space > 0, F.trim(F.substring(vehicle, first_space + 1, 1 << 30))).otherwise(F.lit(""))
    return F.when(auto.isNull() | (auto == ""), F.lit(None).cast("string")).otherwise(model)


def parse_labels(rows: DataFrame, label: str = "auto", clean_model: bool = False) -> DataFrame:
    """Add ``brand``, ``model_name`` and ``color`` parsed from ``label``."""
    auto = F.col(label)
    model = label_model_clean(auto) if clean_model else label_model(auto)
    return rows.withColumns({"brand": label_brand(auto), "model_name": model, "color": label_color(auto)})
