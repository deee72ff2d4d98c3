"""Text folding for finding label variants.

Folding a label: Unicode NFKC form, lower case, every run of Unicode white
space (no-break spaces included) made one space, spaces before a comma
removed, exactly one space after each comma, leading and trailing spaces
removed. Spark has no NFKC function, so the fold is a vectorised pandas UDF;
callers apply it to distinct labels only, not to every row.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_WHITE = re.compile(r"\s+")
_COMMA = re.compile(r" *, *")


def fold_text(label: str | None) -> str | None:
    if label is None:
        return None
    folded = unicodedata.normalize("NFKC", label).lower()
    folded = _WHITE.sub(" ", folded)
    folded = _COMMA.sub(", ", folded)
    return folded.strip(" ")


@pandas_udf(StringType())
def fold_label(labels: pd.Series) -> pd.Series:
    return labels.map(fold_text, na_action="ignore")


def fold_person(name: str | None) -> str | None:
    """A name without differences of case, width or spacing; accents stay."""
    return None if name is None else _WHITE.sub(" ", unicodedata.normalize("NFKC", name).lower()).strip(" ")


@pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    return names.map(fold_person, na_action="ignore")
