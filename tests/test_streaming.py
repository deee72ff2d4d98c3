"""Streamed landing on hand-built arrival files."""

from __future__ import annotations

import datetime as dt

from dealerlake.session import new_run_folder
from dealerlake.sources.store import TableStore
from dealerlake.streaming import feed, jobs
from tests import helpers

DAY1 = dt.datetime(2024, 1, 1, 9, 0)
DAY2 = dt.datetime(2024, 1, 2, 9, 0)


def row(rid, auto, received, price="100.00", phone="+1-1"):
    return (rid, auto, None, price, "2023-12-30", "A Buyer", phone, "0", "X", received)


def test_stream_lands_each_id_once_across_restarts(spark):
    root = new_run_folder(spark, "stream-test")
    arrivals = f"{root}/arrivals"
    helpers.feed(spark, [row(1, "Kia Rio, red", DAY1), row(2, "Kia Rio, blue", DAY1),
                         row(3, "Kia Rio, red", DAY1, price=None)]).coalesce(1).write.parquet(arrivals)
    first = {r["id"]: r["auto"] for r in jobs.ingest_raw_sales_stream(spark, arrivals, root).collect()}
    assert first == {1: "Kia Rio, red", 2: "Kia Rio, blue"}

    # A later arrival repeats id 1 with other values and brings id 3 valid.
    helpers.feed(spark, [row(1, "Kia Rio, black", DAY2), row(3, "Kia Rio, grey", DAY2)]).coalesce(1).write.mode(
        "append").parquet(arrivals)
    second = {r["id"]: r["auto"] for r in jobs.ingest_raw_sales_stream(spark, arrivals, root).collect()}
    assert second == {1: "Kia Rio, red", 2: "Kia Rio, blue", 3: "Kia Rio, grey"}
    # Running again with nothing new changes nothing.
    assert jobs.ingest_raw_sales_stream(spark, arrivals, root).count() == 3


def test_continuous_trigger_runs_until_stopped(spark):
    root = new_run_folder(spark, "stream-continuous")
    arrivals = f"{root}/arrivals"
    helpers.feed(spark, [row(7, "Kia Rio, red", DAY1)]).coalesce(1).write.parquet(arrivals)
    store = TableStore(spark, root)
    query = feed.run_landing(spark, arrivals, store, f"{root}/_progress", every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [r["id"] for r in feed.landed_raw(store).collect()] == [7]
