"""Landing sale batches in the typed raw table.

Rules of a landing:

* omitted columns take their defaults (discount 0.0, brand_origin NULL); an
  explicit NULL stays NULL and makes the row invalid;
* invalid rows (a required value missing or a value that does not fit its
  declared type) are quarantined and never claim an id;
* among valid rows, each id lands once: the earliest ``received_at`` wins,
  further ties go to the smallest row comparing auto, price, date,
  person_name, phone, discount, brand_origin, gasoline_consumption with
  NULLs first;
* ids already in the raw table are skipped, never updated, so a rerun lands
  nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.operators import validity
from dealerlake.operators.keys import first_per_rare_repeat
from dealerlake.sources import schemas

# Tie-break of rows carrying the same id, after the arrival time.
VALUE_ORDER = ["auto", "price", "date", "person_name", "phone", "discount", "brand_origin", "gasoline_consumption"]


def landing_order() -> list[Column]:
    return [F.col("received_at").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in VALUE_ORDER]


def apply_defaults(batch: DataFrame) -> DataFrame:
    """Fill raw columns the batch omits with their defaults; give a batch
    without arrival times a NULL ``received_at``."""
    added = {}
    for name, default in schemas.RAW_DEFAULTS.items():
        if name not in batch.columns:
            added[name] = F.lit(default).cast(schemas.RAW[name].dataType)
    if "received_at" not in batch.columns:
        added["received_at"] = F.lit(None).cast("timestamp_ntz")
    return batch.withColumns(added) if added else batch


@dataclass
class Landing:
    """Result of landing one batch: typed rows to append (with their
    ``received_at``) and quarantined rows (id, received_at, reason)."""

    new_rows: DataFrame
    quarantine: DataFrame
    valid: DataFrame


def split_valid(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows cast to the raw types, and quarantined rows."""
    batch = apply_defaults(batch)
    fits = validity.is_valid(batch)
    valid = batch.filter(fits).select(*validity.typed_raw_columns(batch), "received_at")
    quarantine = (validity.conform(batch.filter(~fits))
                  .select("id", "received_at", validity.quarantine_reason(F.col("_problems")).alias("reason")))
    return valid, quarantine


def land_batch(batch: DataFrame, landed: DataFrame | None = None) -> Landing:
    """Plan the landing of ``batch`` on top of the already ``landed`` rows."""
    valid, quarantine = split_valid(batch)
    firsts = first_per_rare_repeat(valid, "id", landing_order(), among=batch)
    if landed is not None:
        firsts = firsts.join(landed.select("id"), "id", "left_anti")
    return Landing(new_rows=firsts, quarantine=quarantine, valid=valid)


def landed_rows(batch: DataFrame) -> DataFrame:
    """The raw table a landing of ``batch`` into an empty table produces."""
    return land_batch(batch).new_rows.select(*schemas.RAW_COLUMNS)
