"""Quality rules whose limits follow the corpus.

Every document is measured once: words, word lengths, symbols, repeated lines
and repeated passages. The limits that its rates must keep are not fixed
numbers. They come from quantile sketches of each language and source, so that
a source of program listings may hold more symbols than a source of novels.

A sketch is a histogram with logarithmic bins: the count of documents per bin.
Sketches merge by adding counts, in any order and with the same result. A source
with few documents in a language merges its sketch with that of the language.
All of it is DataFrame functions; no row passes through Python.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.llm.working import stored

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 20
MOST_REPEATED = 0.30

# Bins grow by this factor, so a quantile is right to about 2 %.
BIN_GROWTH = 1.04
# Sources with fewer documents in a language are judged by the language as a whole.
FEWEST_DOCUMENTS = 100
# A rate is out of line beyond median + REACH * (90 % quantile - median), and beyond the tolerance in any case:
# in a group where nearly all rates are 0, a single symbol is no fault.
REACH = 4.0
TOLERANCE = {"symbol_rate": 0.10, "repeated_line_rate": 0.30, "repeated_word_rate": 0.15, "word_length": 9.0, "shortness": 0.40}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_in_repeats(words: Column, width: int = 8) -> Column:
    """Number of words that lie in a window of ``width`` words (a power of two)
    found at least twice in ``words``. Windows are compared by 64-bit hashes."""

    def doubled(hashes: Column, step: int) -> Column:
        return _with(hashes, lambda h: F.zip_with(h, F.slice(h, F.lit(1 + step), F.size(h)), lambda a, b: F.xxhash64(a, b)))

    hashes, step = F.transform(words, lambda w: F.xxhash64(w)), 1
    while step < width:
        hashes, step = doubled(hashes, step), 2 * step
    windows = F.slice(hashes, F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(0)))

    def covered(starts: Column) -> Column:
        steps = F.zip_with(starts, F.slice(starts, F.lit(2), F.size(starts)), lambda a, b: F.coalesce(F.least(b - a, F.lit(width)), F.lit(width)))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, n: total + n)

    def starts(ordered: Column) -> Column:
        twins = F.zip_with(ordered, F.slice(ordered, F.lit(2), F.size(ordered)), lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False)))
        return _with(twins, lambda twin: F.sort_array(F.transform(
            F.filter(ordered, lambda _, i: F.get(twin, i) | F.coalesce(F.get(twin, i - 1), F.lit(False))), lambda w: w["at"])))

    def count(all_windows: Column) -> Column:
        ordered = F.sort_array(F.transform(all_windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(all_windows)) == F.size(all_windows), F.lit(0).cast("bigint")).otherwise(
            _with(_with(ordered, starts), covered))

    return _with(windows, count)


def measure(documents: DataFrame) -> DataFrame:
    """What the rules look at: one row per row of ``documents`` with ``doc_id``,
    ``lang``, ``source``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``
    (lines with a word), ``n_dup_lines`` and ``n_repeat_words``. NULL texts measure 0."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    counts = F.struct(
        _with(words, lambda w: F.struct(F.size(w).alias("n_words"), words_in_repeats(w).alias("n_repeat_words"))).alias("words"),
        _with(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("lines"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"))
    columns = ["words.n_words", "word_chars", "n_symbols", "lines.n_lines", "lines.n_dup_lines", "words.n_repeat_words"]
    return documents.select("doc_id", "lang", "source", counts.alias("counts")).select(
        "doc_id", "lang", "source", *[F.col(f"counts.{c}").cast("bigint").alias(c.split(".")[-1]) for c in columns])


def base_failed() -> Column:
    """The two rules that hold for every language and source."""
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > round(100 * MOST_REPEATED) * F.col("n_words"))


def _rates() -> dict[str, Column]:
    """Rates that are higher the worse a text is. One repeated line is no fault, however short the text."""
    words = F.nullif(F.col("n_words"), F.lit(0))
    return {"symbol_rate": F.col("n_symbols") / words, "repeated_line_rate": F.greatest(F.col("n_dup_lines") - 1, F.lit(0)) / F.nullif(F.col("n_lines"), F.lit(0)),
            "repeated_word_rate": F.col("n_repeat_words") / words, "word_length": F.col("word_chars") / words, "shortness": words / F.col("word_chars")}


def sketches(measured: DataFrame) -> DataFrame:
    """Quantile sketches ``(lang, source, rate, bin, n)`` of the documents that pass the base rules."""
    rates = F.explode(F.create_map(*[x for name, rate in _rates().items() for x in (F.lit(name), rate)])).alias("rate", "value")
    bins = F.when(F.col("value") > 0, F.ceil(F.log("value") / F.log(F.lit(BIN_GROWTH)))).cast("int")
    return measured.where(~base_failed()).select("lang", "source", rates).groupBy("lang", "source", "rate", bins.alias("bin")).agg(F.count("*").alias("n"))


def _highest(sketch: DataFrame, *group: str) -> DataFrame:
    """The highest value of each rate that a text of a ``group`` may have, as a
    map ``highest``, and the number of documents in its merged sketch."""
    ordered = Window.partitionBy(*group, "rate").orderBy(F.col("bin").asc_nulls_first())
    merged = sketch.groupBy(*group, "rate", "bin").agg(F.sum("n").alias("n")).select(
        *group, "rate", F.coalesce(F.pow(F.lit(BIN_GROWTH), "bin"), F.lit(0.0)).alias("value"), F.sum("n").over(ordered).alias("up_to"),
        F.sum("n").over(Window.partitionBy(*group, "rate")).alias("documents"))

    def quantile(q: float) -> Column:
        return F.min(F.when(F.col("up_to") >= q * F.col("documents"), F.col("value")))

    tolerated = F.create_map(*[F.lit(x) for item in TOLERANCE.items() for x in item])
    spread = merged.groupBy(*group, "rate").agg((quantile(0.5) + REACH * (quantile(0.9) - quantile(0.5))).alias("reach"), F.max("documents").alias("documents"))
    highest = F.struct("rate", F.greatest("reach", F.get(F.map_values(F.map_filter(tolerated, lambda k, _: k == F.col("rate"))), F.lit(0))))
    return spread.groupBy(*group).agg(F.map_from_entries(F.collect_list(highest)).alias("highest"), F.max("documents").alias("documents"))


def limits(sketch: DataFrame) -> DataFrame:
    """``highest`` by ``lang`` and ``source``: from the source's own sketch, or
    from the merged sketch of its language if it has few documents."""
    own, of_language = _highest(sketch, "lang", "source"), _highest(sketch, "lang").select(F.col("lang").alias("of"), F.col("highest").alias("usual"))
    chosen = F.when(F.col("documents") >= FEWEST_DOCUMENTS, F.col("highest")).otherwise(F.col("usual"))
    return own.join(of_language, F.col("lang").eqNullSafe(F.col("of"))).select("lang", "source", chosen.alias("highest"))


def judge(documents: DataFrame) -> DataFrame:
    """Measure every document and say whether it is ``kept``.

    ``documents`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored. Returns the columns of ``measure``, ``base_failed`` and ``kept``, one
    row per input row. NULL texts and texts without words fail. NULL is a language and
    a source of its own. Rows repeated with their ``doc_id`` get the same verdict.
    An empty table gives an empty result.
    """
    measured = stored(measure(documents), "measured")
    # Written first, so that Spark knows its size: one row per language and source is sent to the documents, which stay in place.
    ends = stored(limits(sketches(measured)), "limits").select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "highest")
    joined = measured.withColumn("base_failed", base_failed()).join(
        ends, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    in_line = [F.coalesce(rate <= F.col("highest")[name], F.lit(True)) for name, rate in _rates().items()]
    kept = ~F.col("base_failed") & reduce(and_, in_line)
    return joined.select(*measured.columns, "base_failed", kept.alias("kept"))


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of the whole ``documents`` table."""
    return judge(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "source")
