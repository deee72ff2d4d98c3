"""Ask something about every distinct word of a corpus once, and have the
answers back at each position where the word stands.

``number_words`` turns documents into chunks. A chunk lists its distinct words
once, dealt into buckets by their hash, and holds its texts as word numbers by
position. Buckets of all chunks meet by word, so that each distinct word is
handled once for the whole corpus; the answers meet the word numbers again by
chunk. A word that stands in a third of all positions travels once per chunk,
so no word makes a task large.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words or positions after which a chunk ends.
CHUNK_WORDS, CHUNK_POSITIONS = 125_000, 1_000_000
# Bytes of text whose words make one bucket in a large corpus.
BUCKET_TEXT = 128 * 2**20
SCHEMA = "place string, chunk string, bucket int, words binary, counts binary, body binary"
_codec = pa.Codec("zstd")


def pack(array: np.ndarray | bytes) -> bytes:
    """Compressed bytes of numbers, equal-weight bytes side by side."""
    raw = array if isinstance(array, bytes) else np.ascontiguousarray(array.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()
    return len(raw).to_bytes(8, "little") + _codec.compress(raw, asbytes=True)


def unpack_bytes(packed: bytes) -> bytes:
    n = int.from_bytes(packed[:8], "little")
    return _codec.decompress(packed[8:], n, asbytes=True) if n else b""


def unpack(packed: bytes) -> np.ndarray:
    raw = np.frombuffer(unpack_bytes(packed), np.uint8)
    return np.ascontiguousarray(raw.reshape(4, -1).T).reshape(-1).view("<u4")


def pack_strings(words: list[bytes]) -> bytes:
    sizes = pack(np.fromiter(map(len, words), np.uint32, len(words)))
    return len(sizes).to_bytes(8, "little") + sizes + pack(b"".join(words))


def unpack_strings(packed: bytes) -> list[bytes]:
    cut = 8 + int.from_bytes(packed[:8], "little")
    ends = np.cumsum(unpack(packed[8:cut]), dtype=np.int64).tolist()
    raw = unpack_bytes(packed[cut:])
    return [raw[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)] if ends else []


class _Chunk:
    def __init__(self) -> None:
        self.numbers: dict = defaultdict(count().__next__)
        self.ids, self.learn, self.texts, self.size = [], [], [], 0

    def add(self, doc_id: int | None, learn: bool | None, words: list) -> None:
        self.ids.append(doc_id)
        self.learn.append(bool(learn))
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, words), np.uint32, len(words)))
        self.size += len(words)

    def rows(self, name: str, buckets: int) -> pa.RecordBatch:
        words = [w if isinstance(w, bytes) else w.encode() for w in self.numbers]
        of = np.fromiter((zlib.crc32(w) % buckets for w in words), np.int64, len(words))
        order = np.argsort(of, kind="stable")
        number = np.empty(len(words), np.uint32)
        number[order] = np.arange(len(words), dtype=np.uint32)
        flat = number[np.concatenate([*self.texts, np.zeros(0, np.uint32)])]
        sizes = np.array([len(t) for t in self.texts], np.uint32)
        counts = np.bincount(flat[np.repeat(np.array(self.learn, bool), sizes)], minlength=len(words))
        cuts = np.searchsorted(of[order], np.arange(buckets + 1)).tolist()
        rows = [("w%d" % b, name, b, pack_strings([words[k] for k in order[i:j]]), pack(counts[i:j]), None)
                for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if j > i]
        known = np.array([x is not None for x in self.ids])
        ids = np.array([x or 0 for x in self.ids], np.int64)
        parts = [pack(ids.view(np.uint32)), pack(known), pack(np.array(self.learn)), pack(sizes), pack(flat)]
        rows.append((name, name, -1, None, None, pack_strings(parts)))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)], _NAMES)


_NAMES = ["place", "chunk", "bucket", "words", "counts", "body"]
_TYPES = [pa.string(), pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]


def number_words(documents: DataFrame, split: Callable[[str | None], list]) -> DataFrame:
    """Chunks of ``documents`` (``doc_id`` bigint, ``text``, ``learn`` boolean).

    ``split`` gives a text's words. ``counts`` has how often each word stands
    in the chunk's texts with ``learn``. The number of buckets grows with the texts, so that none outgrows a task.
    """
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(partitions, -(-size // BUCKET_TEXT))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, names, chunk = TaskContext.get().partitionId(), count(), _Chunk()
        for batch in batches:
            for doc_id, text, learn in zip(*(batch.column(c) for c in ("doc_id", "text", "learn")), strict=True):
                chunk.add(doc_id.as_py(), learn.as_py(), split(text.as_py()))
                if len(chunk.numbers) > CHUNK_WORDS or chunk.size > CHUNK_POSITIONS:
                    yield chunk.rows(f"c{task}-{next(names)}", buckets)
                    chunk = _Chunk()
        if chunk.ids:
            yield chunk.rows(f"c{task}-{next(names)}", buckets)

    numbered = documents.select("doc_id", "text", "learn").mapInArrow(chunks, SCHEMA)
    return numbered.repartition(buckets, "place") if buckets > partitions else numbered


def read_body(body: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's document ids, learn flags, words per document and word numbers."""
    ids, known, learn, sizes, flat = map(unpack, unpack_strings(body))
    names = [x if k else None for x, k in zip(ids.view(np.int64).tolist(), known, strict=True)]
    return names, learn.astype(bool), sizes, flat


def ask_by_word(chunks: DataFrame, answer: Callable[[list[bytes], np.ndarray], list[bytes]],
                summary: Callable[[list[bytes], np.ndarray], bytes] | None = None) -> DataFrame:
    """One answer per distinct word, sent back to each chunk that has it.

    ``answer`` gets a bucket's distinct words and their counts over the corpus.
    Returns ``(chunk, bucket, answers)``, the answers in the chunk's word order. With
    ``summary``, a row without a chunk holds what it makes of a bucket's answers and counts.
    """

    def at_bucket(table: pa.Table) -> pa.Table:
        rows = [r for r in table.select(["chunk", "bucket", "words", "counts"]).to_pylist() if r["words"] is not None]
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        own = [np.fromiter(map(numbers.__getitem__, w := unpack_strings(r["words"])), np.int64, len(w)) for r in rows]
        total = np.zeros(len(numbers), np.int64)
        for r, at in zip(rows, own, strict=True):
            total[at] += unpack(r["counts"])
        known = answer(list(numbers), total) if rows else []
        more = [summary(known, total)] if summary and rows else []
        return pa.table({"chunk": pa.array([r["chunk"] for r in rows] + [None] * len(more), pa.string()), "bucket": pa.array([r["bucket"] for r in rows] + [-1] * len(more), pa.int32()),
                         "answers": pa.array([pack_strings([known[k] for k in at.tolist()]) for at in own] + more, pa.binary())})

    return chunks.groupBy("place").applyInArrow(at_bucket, "chunk string, bucket int, answers binary")


def meet_again(chunks: DataFrame, answers: DataFrame, finish: Callable[[bytes, list[bytes]], pa.Table], schema: str) -> DataFrame:
    """Bring every chunk's texts and answers together. ``finish`` gets the body
    and the answers by word number."""
    empty = finish(_Chunk().rows("", 1).column("body")[0].as_py(), [])

    def at_chunk(left: pa.Table, right: pa.Table) -> pa.Table:
        body = next((b for b in left.column("body").to_pylist() if b is not None), None)
        if body is None:
            return empty
        return finish(body, [a for packed in right.sort_by("bucket").column("answers").to_pylist() for a in unpack_strings(packed)])

    return chunks.groupBy("place").cogroup(answers.groupBy("chunk")).applyInArrow(at_chunk, schema)
