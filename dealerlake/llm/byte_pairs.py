"""Byte-level BPE encoding and decoding of a whole corpus.

Texts are split into pre-tokens with their positions. Each distinct pre-token of
the corpus is encoded once; its ids join back at every position, where they are
put together in order. Decoding joins ids with the bytes they stand for, a table
of one row per vocabulary entry.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.word_exchange import ask_by_word, meet_again, number_words, read_body

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Documents that are put together or decoded at a time.
PART = 500
ENCODED = "doc_id bigint, ids array<int>"
DECODED = f"{ENCODED}, id_bytes binary, decoded binary"
_ENCODED = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})
_DECODED = pa.schema([*_ENCODED, ("id_bytes", pa.binary()), ("decoded", pa.binary())])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file. Bounded by the vocabulary."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _splitter():
    import regex

    return regex.compile(PATTERN).findall


def _pre_tokens(text: str | None) -> list[str]:
    return _splitter()(text) if text else []


def _token_table(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes that each id stands for."""
    table: list[bytes] = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def _with_bytes(part: pa.RecordBatch, table: list[bytes]) -> pa.RecordBatch:
    token = table.__getitem__
    ids = [np.array(x.values) if x.values is not None else np.zeros(0, np.int32) for x in part.column("ids")]
    return pa.record_batch({"doc_id": part.column("doc_id"), "ids": part.column("ids"), "id_bytes": pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                            "decoded": pa.array([b"".join(map(token, x.tolist())) for x in ids], pa.binary())})


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], decode: bool = False) -> DataFrame:
    """Token ids of whole texts: ``doc_id``, ``ids`` (array of int).

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    NULL and empty texts have no ids. Repeated rows stay repeated. There are no special tokens.
    With ``decode``, the ids are also decoded, with the columns of ``decode_documents``. That spares each
    task a second Python process beside the one that encodes.
    """
    context = documents.sparkSession.sparkContext
    shared, table = context.broadcast(ranks), context.broadcast(_token_table(ranks))

    def encode(words: list[bytes], counts: np.ndarray) -> list[bytes]:
        import tiktoken

        model = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        return [np.array(model.encode_ordinary(w.decode()), "<u4").tobytes() for w in words]

    def put_together(body: bytes, answers: list[bytes]) -> pa.Table:
        names, _, sizes, flat = read_body(body)
        words = np.array([len(a) // 4 for a in answers], np.int64)
        starts, ids = np.cumsum(words) - words, np.frombuffer(b"".join(answers), "<i4")
        edges = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        parts = []
        for a in range(0, len(names), PART):
            within = edges[a : a + PART + 1]
            own = flat[within[0] : within[-1]]
            ends = np.concatenate([[0], np.cumsum(words[own])])
            at = np.repeat(starts[own] - ends[:-1], words[own]) + np.arange(ends[-1])
            lists = pa.ListArray.from_arrays(pa.array(ends[within - within[0]], pa.int32()), pa.array(ids[at], pa.int32()))
            part = pa.record_batch({"doc_id": pa.array(names[a : a + PART], pa.int64()), "ids": lists})
            parts.append(_with_bytes(part, table.value) if decode else part)
        return pa.Table.from_batches(parts, _DECODED if decode else _ENCODED)

    chunks = number_words(documents.select(F.col("doc_id").cast("bigint"), "text", F.lit(False).alias("learn")), _pre_tokens)
    return meet_again(chunks, ask_by_word(chunks, encode), put_together, DECODED if decode else ENCODED)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Bytes of token ids: adds ``decoded`` (binary) and ``id_bytes`` (the ids
    as little-endian unsigned 32-bit integers) to ``doc_id`` and ``ids``. No ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(_token_table(ranks))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PART):
                yield _with_bytes(batch.slice(at, PART), shared.value)

    return encoded.select("doc_id", "ids").mapInArrow(decode, DECODED)


def encode_and_decode(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the ids and of the decoded bytes of every document."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    decoded = encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks, decode=True)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2("id_bytes", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
