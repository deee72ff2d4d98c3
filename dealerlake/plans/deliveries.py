"""Daily loads into a lasting store: land what is new, load what has landed.

Each landing leaves a folder of raw rows, and each normalising load marks the
folders it has taken. A run therefore reads the new raw rows only, however many
are stored, and one that stopped between landing and loading is made up for by the next.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from dealerlake.plans import pipeline
from dealerlake.sources.store import TableStore


def load_delivery(store: TableStore, feed: DataFrame, lists: dict[str, DataFrame],
                  load_ts: dt.datetime | None = None) -> pipeline.ShopLoad | None:
    """Land the rows of ``feed`` whose ids the store lacks and load them into the
    normalised tables. Stored rows and keys never change. The feed may repeat all
    earlier deliveries. Returns the load, or None if nothing was waiting."""
    pipeline.land(store, feed)
    return load_waiting(store, lists, load_ts)


def load_waiting(store: TableStore, lists: dict[str, DataFrame], load_ts: dt.datetime | None = None) -> pipeline.ShopLoad | None:
    """Load the landed raw rows that no load has taken yet."""
    waiting = pipeline.waiting_files(store)
    raw = pipeline.read_raw_files(store, waiting)
    if raw.isEmpty() and pipeline.is_loaded(store):
        return None
    return pipeline.load_tables(store, raw, lists, load_ts=load_ts, marks=pipeline.loaded_marks(waiting))
