"""Landing the sale feed as a stream, and keeping derived tables current.

The feed arrives as Parquet files in a folder, oldest arrivals first. A
Structured Streaming query reads them with a progress checkpoint and, per
micro-batch (``foreachBatch``):

1. lands the batch against the raw table (first row per id
   by arrival, ids already landed skipped, invalid rows quarantined);
2. optionally plans a downstream load of the rows this batch lands (new
   customers, or the whole normalised load) and checks it;
3. publishes the raw rows, the quarantine, the downstream rows and the batch's
   counts in one step, with a mark that names the micro-batch.

A stop before that step leaves nothing that readers see. A micro-batch replayed after it
finds its mark and does nothing. So any stops and restarts end with
the same tables as one uninterrupted run, and each arrival is counted once.

Running report totals are a second streaming query over the store's list of
loads: each new load of raw rows adds its totals per group, so late rows of any
age update their old group and no row is read twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from dealerlake.operators import ingest
from dealerlake.plans import pipeline
from dealerlake.sources import schemas
from dealerlake.sources.store import LOADS, RAW_NS, Change, TableStore

# The raw table of a streamed landing keeps each row's arrival time and the
# micro-batch that landed it.
STREAM_RAW = StructType(schemas.RAW.fields + [StructField("received_at", TimestampNTZType(), True),
                                              StructField("landed_batch", LongType(), True)])


def feed_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The feed files of ``folder`` as a stream: all waiting files in one
    micro-batch, or a number of them, oldest first."""
    reader = spark.readStream.schema(schemas.FEED).option("latestFirst", "false")
    return (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader).parquet(folder)


# What became of a micro-batch's rows, and when they arrived.
BATCH_COUNTS = StructType([StructField("landed_batch", LongType()), StructField("first_received", TimestampNTZType()), StructField("last_received", TimestampNTZType()),
                           *(StructField(c, LongType()) for c in ("arrivals", "landed", "repeats", "quarantined"))])

# Receives the store and the raw rows that a batch lands; returns what to publish with them, or raises to stop the stream.
Downstream = Callable[[TableStore, DataFrame], list[Change]]


def land_micro_batch(store: TableStore, batch: DataFrame, batch_id: int, stream: str = "landing",
                     downstream: Downstream | None = None) -> None:
    """Land one micro-batch of ``stream`` with any downstream load, in one step. A batch already landed is skipped."""
    mark = f"{stream}#{batch_id}"
    if store.marked(mark):
        return
    plan = ingest.land_batch(batch, store.read(RAW_NS, "sales", STREAM_RAW))
    rows = store.stage(RAW_NS, "sales", plan.new_rows.withColumn("landed_batch", F.lit(batch_id)), STREAM_RAW)
    quarantine = store.stage(RAW_NS, "quarantine", plan.quarantine, schemas.QUARANTINE)
    landed = store.read_files([rows.path], STREAM_RAW)
    more = downstream(store, landed) if downstream else []
    first, last, arrivals = batch.agg(F.min("received_at"), F.max("received_at"), F.count(F.lit(1))).first()
    n_landed, invalid = landed.count(), store.read_files([quarantine.path], schemas.QUARANTINE).count()
    counts = store.spark.createDataFrame([(batch_id, first, last, arrivals, n_landed, arrivals - n_landed - invalid, invalid)], BATCH_COUNTS)
    store.publish([rows, quarantine, *more, store.stage(RAW_NS, "batch_counts", counts, BATCH_COUNTS)], marks=[mark])


def _start(writer, every: str | None):
    """Start a stream: catch up and stop (``every`` None), or keep running
    with a micro-batch every ``every`` (for example '5 minutes')."""
    if every is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=every).start()


def run_landing(spark: SparkSession, feed_folder: str, store: TableStore, checkpoint: str,
                downstream: Downstream | None = None, files_per_trigger: int | None = None, every: str | None = None):
    """Land feed files not yet processed.

    By default every waiting file is processed and the call returns; with
    ``every`` the query keeps running and is returned. Progress is kept in
    ``checkpoint``; starting again after new files arrive, or after a stop,
    resumes where the last run ended.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        land_micro_batch(store, batch, batch_id, checkpoint.rstrip("/").rsplit("/", 1)[-1], downstream)

    writer = (feed_stream(spark, feed_folder, files_per_trigger).writeStream
              .foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    return _start(writer, every)


def landed_raw(store: TableStore) -> DataFrame:
    """The streamed raw table in the columns of the batch raw table."""
    return store.read(RAW_NS, "sales", STREAM_RAW).select(*schemas.RAW_COLUMNS)


def quarantine_counts(store: TableStore) -> DataFrame:
    """One row per micro-batch: the year in which it began to arrive, its rows, and how many
    landed, repeated a landed id, or were quarantined."""
    counts = store.read(RAW_NS, "batch_counts", BATCH_COUNTS).where("arrivals > 0")
    return counts.select(F.year("first_received").alias("arrival_year"), "arrivals", "landed", "repeats", "quarantined")


# ---------------------------------------------------------------- downstream loads


ARRIVAL_ORDER = ("received_at", "id")


def customers_downstream(store: TableStore, rows: DataFrame) -> list[Change]:
    """New phones of the batch become customers, named from their earliest
    arrival (ties to the lowest id); stored customers never change."""
    load = pipeline.plan_load(store, rows, None, only={"customers"}, first_by=ARRIVAL_ORDER)
    pipeline.raise_if_rejected(load)
    return pipeline.stage_load(store, load)


def normalize_downstream(lists: dict[str, DataFrame]) -> Downstream:
    """The whole normalising load of the batch's rows, stored rows winning.
    A raw row lands in one batch only, so no stored sale has to be looked up."""

    def plan(store: TableStore, rows: DataFrame) -> list[Change]:
        load = pipeline.plan_load(store, rows, lists, first_by=ARRIVAL_ORDER)
        pipeline.raise_if_rejected(load)
        return pipeline.stage_load(store, load)

    return plan


# ---------------------------------------------------------------- running totals


def run_totals(spark: SparkSession, store: TableStore, keys: list[Column], checkpoint: str, output: str,
               where: Column | None = None, every: str | None = None):
    """Keep price totals and row counts per group of the streamed raw table.

    The stream follows the store's list of loads. After every micro-batch the totals of the
    raw rows loaded since are appended to ``output``, tagged with the batch id; :func:`latest_totals`
    adds them up. A replayed batch appends the same rows again, which the reader folds away.
    """

    def publish(loads: DataFrame, batch_id: int) -> None:
        is_landing = (F.col("namespace") == RAW_NS) & (F.col("table") == "sales") & (F.col("change") == "add")
        rows = store.read_files([r["path"] for r in loads.where(is_landing).select("path").collect()], STREAM_RAW)
        rows = rows if where is None else rows.filter(where)
        totals = rows.groupBy(*keys).agg(F.sum("price").alias("total"), F.count(F.lit(1)).alias("rows"))
        totals.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(output)

    writer = (spark.readStream.schema(LOADS).parquet(store.loads_path).writeStream
              .foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _start(writer, every)


def latest_totals(spark: SparkSession, output: str) -> DataFrame:
    """Totals of all raw rows loaded so far."""
    published = spark.read.parquet(output).distinct()
    keys = [c for c in published.columns if c not in ("batch_id", "total", "rows")]
    return published.groupBy(*keys).agg(F.sum("total").cast("decimal(22,2)").alias("total"), F.sum("rows").alias("rows"))
