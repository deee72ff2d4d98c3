"""Token ids of a corpus as Parquet list columns.

Files follow each other in document order. Ids are dictionary-encoded (a
vocabulary fits one dictionary page), counts and offsets delta-encoded. Row groups and pages are
small, and page indexes let a reader fetch single documents, or only their
lengths, without the rest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.session import new_run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "true", "parquet.dictionary.page.size": str(2 * 2**20),
    "parquet.block.size": str(32 * 2**20), "parquet.page.size": str(256 * 2**10), "parquet.page.row.count.limit": "2000",
}
# Bytes of text that are encoded at once, and chunks whose ids a process remembers.
SLICE, KNOWN_CHUNKS = 8_000_000, 800_000
# Unicode white space. No pre-token of a byte-level tokenizer reaches from a word into the space after
# it, or from an ASCII letter or digit into the punctuation after it. Texts are cut into chunks there.
_SPACES = (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
WHITE = "".join(map(chr, _SPACES))
_white_byte, _wide_end, _letter_or_digit, _mark = np.zeros(2**8, bool), np.zeros(2**16, bool), np.zeros(2**8, bool), np.zeros(2**8, bool)
_white_byte[[c for c in _SPACES if c < 128]] = True
_wide_end[[int.from_bytes(chr(c).encode()[-2:], "big") for c in _SPACES if c >= 128]] = True
_letter_or_digit[list((ascii_letters + digits).encode())] = True
_mark[list(punctuation.encode())] = True
_loaded: dict = {}
_known: dict[str, tuple[pa.StringArray, pa.LargeBinaryArray]] = {}


def _tokenizer(model: str):
    """The tokenizer and the number of bytes that each id stands for."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    if model not in _loaded:
        _loaded.clear()
        _known.clear()
        tokenizer = Tokenizer.from_str(model)
        tokenizer.encode_special_tokens = True
        lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
        for token, at in tokenizer.get_vocab().items():
            lengths[at] = len(token)  # byte-level vocabularies write each byte as one character
        _loaded[model] = tokenizer, lengths
        _known[model] = pa.array([], pa.string()), pa.array([], pa.large_binary())
    return _loaded[model]


def _binaries(ids: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
    """Little-endian 32-bit ``ids`` as one value up to each of ``ends``."""
    offsets = np.concatenate([[0], 4 * ends]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])


def _encode_joined(chunks: pa.StringArray, model: str) -> pa.LargeBinaryArray:
    """Encode many chunks as one text, and cut its ids where the chunks' bytes end."""
    tokenizer, lengths = _tokenizer(model)
    edges = np.frombuffer(chunks.buffers()[1], np.int32)[chunks.offset : chunks.offset + len(chunks) + 1]
    raw, ids = memoryview(chunks.buffers()[2]), []
    for at in range(0, len(chunks), 1000):
        text = str(raw[edges[at] : edges[min(at + 1000, len(chunks))]], "utf-8")
        ids.append(np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"))
    found = np.concatenate(ids)
    return _binaries(found, np.searchsorted(np.cumsum(lengths[found]), edges[1:] - edges[0]) + 1)


def _encode_chunks(chunks: pa.StringArray, model: str) -> pa.LargeBinaryArray:
    """Ids of different chunks, each as if it were encoded alone."""
    first, last = pc.utf8_slice_codeunits(chunks, 0, 1), pc.utf8_slice_codeunits(chunks, -1)
    closed = pc.invert(pc.is_in(last, pa.array(list(WHITE))))
    spaced = pc.and_(closed, pc.is_in(first, pa.array(list(WHITE))))
    marked = pc.and_(closed, pc.is_in(first, pa.array(list(punctuation))))
    parts, places = [], []
    for own in (spaced, marked, pc.invert(pc.or_(spaced, marked))):
        at = np.flatnonzero(own.to_numpy(zero_copy_only=False))
        if not len(at):
            continue
        some = chunks.take(pa.array(at))
        if own is spaced:
            found = _encode_joined(some, model)
        elif own is marked:
            # A letter before each keeps its punctuation apart from that of the chunk before.
            pairs = pa.array([" a", ""]).take(pa.array(np.zeros(2 * len(at), np.int64)))
            pairs = pc.replace_with_mask(pairs, pa.array(np.arange(2 * len(at)) % 2 == 1), some)
            found = _encode_joined(pairs, model).take(pa.array(np.arange(1, 2 * len(at), 2)))
        else:
            ids = [x.ids for x in _tokenizer(model)[0].encode_batch_fast(some.to_pylist(), add_special_tokens=False)]
            found = _binaries(np.array([i for x in ids for i in x], "<u4"), np.cumsum([len(x) for x in ids]))
        parts.append(found)
        places.append(at)
    return pa.concat_arrays(parts).take(pa.array(np.argsort(np.concatenate(places))))


def _cut(raw: np.ndarray, edges: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Chunks of the UTF-8 texts that lie in ``raw`` between ``edges``, and how many each text has.

    White space of several bytes starts no chunk, and the space after it belongs to the same run.
    """
    white = _white_byte[raw]
    starts = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    begins = np.zeros(len(raw), bool)
    begins[1:] = _mark[raw[1:]] & _letter_or_digit[raw[:-1]]
    begins[starts[~_wide_end[raw[starts - 2].astype(np.uint16) << 8 | raw[starts - 1]]]] = True
    begins[edges[:-1][np.diff(edges) > 0]] = True
    starts = np.flatnonzero(begins)
    offsets = np.append(starts, len(raw)).astype(np.int32)
    chunks = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(raw))
    return chunks.dictionary_encode(), np.diff(np.searchsorted(starts, edges))


def _spell(chunks: pa.StringArray, model: str) -> pa.LargeBinaryArray:
    """Ids of each of these different chunks as little-endian 32-bit integers. A chunk is
    encoded when it is new to this Python process and then looked up."""
    _tokenizer(model)
    known, spelled = _known[model]
    at = pc.index_in(chunks, known)
    new = chunks.filter(at.is_null())
    if len(new):
        at = at.to_numpy(zero_copy_only=False)
        at = np.where(np.isnan(at), len(known) + np.cumsum(np.isnan(at)) - 1, at).astype(np.int64)
        known, spelled = pa.concat_arrays([known, new]), pa.concat_arrays([spelled, _encode_chunks(new, model)])
    found = spelled.take(pa.array(at))
    # Common chunks are among these; most others were met once.
    _known[model] = (known, spelled) if len(known) <= KNOWN_CHUNKS else (chunks, found)
    return found


def token_ids(texts: pa.StringArray, model: str, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of some texts after another, each with ``end_id`` behind it, and the number of ids of each text."""
    texts = texts.fill_null("")
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    raw, a = np.frombuffer(texts.buffers()[2] or b"", np.uint8), 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(edges, int(edges[a]) + SLICE, "right")) - 1)
        chunks, count = _cut(raw[edges[a] : edges[b]], edges[a : b + 1] - edges[a])
        spelled = pa.concat_arrays([_spell(chunks.dictionary, model), pa.array([end_id.to_bytes(4, "little")], pa.large_binary())])
        at = np.insert(chunks.indices.to_numpy(), np.cumsum(count), len(spelled) - 1)
        found = spelled.take(pa.array(at))
        ends = np.frombuffer(found.buffers()[1], np.int64)[np.cumsum(count + 1)] // 4
        yield np.frombuffer(found.buffers()[2], "<i4")[: ends[-1]], np.diff(ends, prepend=0)
        a = b


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode whole texts and write them to a new ``folder`` in ascending
    ``doc_id`` order, NULL first.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Every
    document ends with ``end_id``, so NULL and empty texts have that id alone.
    Rows repeated with their id are stored as often as they occur, ordered by text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            a = 0
            for ids, sizes in token_ids(batch.column("text"), model.value, end_id):
                ends = np.concatenate([[0], np.cumsum(sizes)])
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.record_batch({"part": pa.array(np.full(len(sizes), part), pa.int32()), "doc_id": batch.column("doc_id").slice(a, len(sizes)), "before": pa.array(before + ends[:-1]),
                                       "n_tokens": pa.array(sizes), "tokens": tokens})
                before += int(ends[-1])
                a += len(sizes)

    ordered = documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, "part int, doc_id bigint, before bigint, n_tokens bigint, tokens array<int>").write.options(**LAYOUT).parquet(folder)


def read_positions(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``tokens``; a reader that leaves out ``tokens`` doesn't touch their pages."""
    files = spark.read.parquet(folder)
    upto = F.sum("n").over(Window.orderBy("part"))
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", (upto - F.col("n")).alias("offset"))
    # One row per written partition, so small enough for every task.
    return files.join(F.broadcast(parts), "part").select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "tokens")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        edges, ids = tokens.offsets.to_numpy(), memoryview(np.ascontiguousarray(tokens.values.to_numpy(), "<i4")).cast("B")
        sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "start": batch.column("start"), "n_tokens": batch.column("n_tokens"), "ids_crc32": pa.array(sums, pa.int64())})


def store_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Store the ids of all ``documents`` and describe what the files hold."""
    folder = new_run_folder(spark, "tokens")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_positions(spark, folder).mapInArrow(_checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
