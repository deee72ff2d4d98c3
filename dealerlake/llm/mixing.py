"""Mixing sources to target weights.

Every source gets a share of the corpus by weight. A source whose share is
larger than its text is read in complete epochs first; what is left of the
share is filled by weighted random selection without replacement: a document
draws an exponential key scaled by its quality weight (Efraimidis and
Spirakis), and the documents with the smallest keys are taken until their
words fill the budget.

Everything is DataFrame work. No source is sorted as a whole: keys fall into
ordered buckets, bucket totals are summed first, and only the one bucket per
source in which the budget ends is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.llm.working import checkpointed, stored

MAX_EPOCHS = 3
KEY_BUCKETS = 16384


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Weight of a document in the draw: the share of its characters that are
    not punctuation, symbols or digits, at least 0.05. NULL and empty texts get 1."""
    noise = F.regexp_count(text, F.lit(r"[!-@\[-`{-~]"))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - noise / F.nullif(F.length(text), F.lit(0))), F.lit(1.0))


def selection_key(weight: Column, *identity: Column) -> Column:
    """The exponential key E = -ln(u) / weight as 1 - exp(-E), which has the
    same order and lies in [0, 1). ``u`` depends on the document alone, so
    reruns and retried tasks draw the same keys."""
    u = (F.pmod(F.xxhash64(F.lit("mixing"), *identity), F.lit(2**52)) + 0.5) / float(2**52)
    return 1 - F.pow(u, 1 / weight)


def source_targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target words per source from ``(source, source_size)``.

    Sources in code-point order, NULL last, weigh 1, 2, 3 and again 1, 2, 3.
    A target never exceeds ``max_epochs`` times its source; the excess goes to the others
    by weight. With sources sorted by how soon they fill up, that level
    follows from running sums.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1).withColumn("most", F.col("source_size") * max_epochs)
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    ahead, everything = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(ahead), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(ahead), F.lit(0)))
    levels = weighed.withColumn("level", level).withColumn("free", F.col("level") * F.col("weight") < F.col("most"))
    share = F.min(F.when(F.col("free"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)["level"]
    return levels.withColumn("share", share).select(
        "source", "source_size", F.least(F.col("most").cast("double"), F.coalesce(F.col("share") * F.col("weight"), F.col("most").cast("double"))).alias("target"))


def _keyed(documents: DataFrame) -> DataFrame:
    text = F.col("text")
    return documents.withColumn("size", word_count(text)).withColumn("key", selection_key(quality_weight(text), F.col("doc_id"), F.length(text)))


def _order() -> Column:
    return F.struct("key", "doc_id", "size")


def _plans(keyed: DataFrame, max_epochs: int) -> DataFrame:
    """One row per source: its size, target, complete epochs, and the last
    document in key order that the fractional epoch takes."""
    keyed = keyed.withColumn("bucket", F.floor(F.col("key") * KEY_BUCKETS).cast("int"))
    targets = source_targets(keyed.groupBy("source").agg(F.sum("size").alias("source_size")), max_epochs)
    plans = (targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
             .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")).withColumnRenamed("source", "of"))
    of_source = F.col("source").eqNullSafe(F.col("of"))
    running = Window.partitionBy("source").orderBy("bucket")
    buckets = keyed.groupBy("source", "bucket").agg(F.sum("size").alias("words")).withColumn("before", F.sum("words").over(running) - F.col("words"))
    # One row per source. Written, its size is known, so that it is sent to the documents and no source has to fit one task.
    edges = stored(buckets.join(plans, of_source).where(F.col("before") <= F.col("budget")).groupBy("of", "budget")
                   .agg(F.max(F.struct("before", "bucket")).alias("edge")), "mix-edges")
    within = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    last = keyed.join(edges, of_source).where("bucket = edge.bucket").withColumn("over", F.col("edge.before") + F.sum("size").over(within) - F.col("budget"))
    cuts = last.where((F.col("over") <= 0) | (F.col("over") <= F.col("size") - F.col("over"))).groupBy("of").agg(F.max(_order()).alias("cut"))
    first = edges.select("of", (F.col("edge.bucket") / KEY_BUCKETS).alias("from_key"))
    planned = plans.withColumnRenamed("of", "source").join(cuts, of_source, "left").drop("of").join(first, of_source, "left").drop("of")
    return stored(planned.withColumnRenamed("source", "of"), "mix-plan")


def _decided(keyed: DataFrame, plans: DataFrame) -> DataFrame:
    chosen = F.coalesce(_order() <= F.col("cut"), F.col("key") < F.col("from_key"), F.lit(False))
    return keyed.join(plans, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "copies", F.when(F.col("size") > 0, F.col("epochs") + chosen.cast("long")).otherwise(0).cast("long"))


def mix_sources(documents: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Choose how often the mix takes each document.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. Returns one row per input row: ``doc_id``, ``size`` (words),
    ``source_size``, ``target`` (both of its source), ``copies`` and ``taken``
    (``copies * size``). The document in which a budget ends is taken when that
    brings the source nearer to its target. Texts that are NULL or have no word
    have size 0 and no copy. NULL is a source of its own. Rows repeated with
    their ``doc_id`` are taken or left together. An empty table gives an empty result.
    """
    keyed = checkpointed(_keyed(documents.select("doc_id", "source", "text")).drop("text"))
    return _decided(keyed, _plans(keyed, max_epochs)).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def repeat_to_mix(documents: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mix itself: every document as often as ``mix_sources`` takes it,
    with all columns of ``documents``. Texts stay where they are; only one row per source is joined to them."""
    plans = _plans(checkpointed(_keyed(documents.select("doc_id", "source", "text")).drop("text")), max_epochs)
    rows = _decided(_keyed(documents.select("doc_id", "source", "text", F.struct("*").alias("row"))), plans)
    return rows.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "size", "source_size", "target", "taken", "copies")
