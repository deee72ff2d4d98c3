"""Language identification by multinomial naive Bayes over hashed character n-grams.

Counting runs as a Spark aggregation; the model, one log probability per
n-gram bucket and language, is bounded by those two numbers and is broadcast.
Texts are scored in numpy, many at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.working import slices

BUCKETS, ORDERS = 2**16, 3
TRAINING_DOCUMENTS = 20_000
UNDETERMINED = "und"
MIN_SCORE = 0.5
SLICE = 500_000
_letters: np.ndarray | None = None


@dataclass
class Model:
    languages: list[str]
    prior: np.ndarray  # languages
    weight: np.ndarray  # buckets + 1, languages; the last row is for n-grams across two texts


def _letter_table() -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters


def _ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram buckets of all texts (orders by rows), the first position of each
    text, and its number of letters. All but letters counts as one space character."""
    points = np.frombuffer("".join(f" {(t or '').lower()} \0" for t in texts).encode("utf-32-le", "replace"), "<u4")
    sizes = np.array([len((t or "").lower()) + 3 for t in texts])
    starts = np.cumsum(sizes) - sizes
    letter = _letter_table()[points]
    code = np.where(letter, points, 32).astype(np.uint32)
    code[starts + sizes - 1] = 0
    grams, key, across = [], np.zeros(len(code), np.uint32), np.zeros(len(code), bool)
    for order in range(ORDERS):
        ahead = np.concatenate([code[order:], np.zeros(order, np.uint32)])
        key = (key ^ ahead) * np.uint32(0x9E3779B1)
        key ^= key >> np.uint32(15)
        across |= ahead == 0
        grams.append(np.where(across, BUCKETS, (key + np.uint32(order)) & np.uint32(BUCKETS - 1)))
    return np.stack(grams), starts, np.add.reduceat(letter, starts, dtype=np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        texts, languages = (np.array(batch.column(c).to_pylist(), object) for c in ("text", "lang"))
        for language in set(languages):
            own = list(texts[languages == language])
            total = totals.setdefault(language, np.zeros(BUCKETS + 1, np.int64))
            for a, b in slices(own, SLICE):
                total += np.bincount(_ngrams(own[a:b])[0].reshape(-1), minlength=BUCKETS + 1)
    for language, total in totals.items():
        seen = np.flatnonzero(total[:BUCKETS])
        yield pa.record_batch({"lang": pa.array([language] * len(seen), pa.string()), "bucket": pa.array(seen, pa.int32()), "n": pa.array(total[seen], pa.int64())})


def train(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> Model:
    """Fit the model to ``text`` and ``lang``; rows without one of them are
    ignored. Of more than ``max_documents`` rows, about so many are used, picked by a hash
    of the id: all of the rarer languages, and equally many of each of the others."""
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang", "doc_id")
    priors = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    left, shares = max_documents, []
    for k, (language, n) in enumerate(sorted(priors.items(), key=lambda x: x[1])):
        used = min(n, max(1.0, left / (len(priors) - k)))
        shares += [F.lit(language), F.lit(used / n * 1_000_000)]
        left -= used
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.create_map(*shares)[F.col("lang")]) if shares else labelled
    rows = picked.select("text", "lang").mapInArrow(_counted, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(rows.column("lang").to_pylist()))
    counts = np.full((BUCKETS, len(languages)), 0.5)
    place = {x: k for k, x in enumerate(languages)}
    counts[rows.column("bucket").to_numpy(), [place[x] for x in rows.column("lang").to_pylist()]] += rows.column("n").to_numpy()
    weight = np.zeros((BUCKETS + 1, len(languages)), np.float32)
    weight[:BUCKETS] = np.log(counts / counts.sum(0))
    prior = np.array([priors[x] for x in languages], float)
    return Model(languages, np.log(prior / max(prior.sum(), 1)), weight)


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (posterior probability of the language,
    with the n-grams' evidence weighed down as they overlap) to ``documents``.

    NULL texts, texts without a letter, and all texts if nothing was learned get
    ``und`` and 0. Of equally likely languages the first by name is taken. All other columns pass through.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts, found, scores = batch.column("text").to_pylist(), [], []
            for a, b in slices(texts, SLICE):
                grams, starts, letters = _ngrams(texts[a:b])
                total = np.zeros((b - a, len(known.languages)))
                for row in grams:
                    for k in range(len(known.languages)):
                        total[:, k] += np.add.reduceat(known.weight[:, k][row], starts, dtype=np.float64)
                if known.languages:
                    total = total / ORDERS + known.prior
                    best = total.argmax(1)
                    chance = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
                    found += [known.languages[k] if n else UNDETERMINED for k, n in zip(best, letters, strict=True)]
                    scores += np.where(letters > 0, chance, 0.0).tolist()
                else:
                    found, scores = found + [UNDETERMINED] * (b - a), scores + [0.0] * (b - a)
            columns = [batch.column(c) for c in range(batch.num_columns) if batch.schema.names[c] not in ADDED]
            names = [c for c in batch.schema.names if c not in ADDED]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())], [*names, *ADDED])

    kept = [c for c in documents.columns if c not in ADDED]
    schema = documents.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return documents.select(*kept).mapInArrow(score, schema)


ADDED = ("lang_pred", "score")


def fold(doc_id: Column, folds: int) -> Column:
    """Remainder of the CRC-32 of an id's decimal text; NULL ids are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of all ``documents`` by what four fifths of them teach."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", fold(F.col("doc_id"), 5) == 0)
    model = train(documents.where("not held_out"))
    return identify(documents.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
