"""Mining collocations: phrases whose words stand together more often than by chance.

Counting. A phrase can only be frequent if all pairs of neighbours in it are. So each
chunk of texts first sends the hashes of its distinct words and pairs, with counts, to
buckets that add them up over the corpus and send back one bit for each: frequent or
not. Hashes that collide can only make a rare pair look frequent. Each chunk then
counts its phrases of up to five words between rare pairs as text, and buckets of phrases add these counts.

Comparing. The frequent phrases are kept as two sorted streams. In prefix order a phrase
comes right after its own first words, so one pass that remembers the open phrase has
the counts of all its beginnings; in suffix order, those of all its endings. The same
passes see when a phrase is never found without one more word. The two streams are then
merged phrase by phrase.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.llm.word_exchange import pack, pack_strings, unpack, unpack_bytes, unpack_strings
from dealerlake.llm.working import checkpointed, mixed, stored

LONGEST, FEWEST, REPORTED = 5, 100, 2000
NO_LANGUAGE = "und"
# Words after which a chunk ends, and characters of text for each bucket of hashes.
CHUNK_WORDS, BUCKET_CHARACTERS = 2_000_000, 10_000_000
HASH_BITS = 40

# Lower-cases A-Z, makes tabs spaces, and marks the ends of pieces with a byte that UTF-8 never has.
BREAK = b"\xff"
_plain = bytes(255 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_CHUNKS = pa.schema([("place", pa.string()), ("chunk", pa.string()), ("bucket", pa.int32()), ("lang", pa.string()), ("hashes", pa.binary()), ("counts", pa.binary()), ("body", pa.binary())])
_PHRASES = pa.schema([("phrase", pa.string()), ("f", pa.int64())])
_PACKED = pa.schema([("lang", pa.string()), ("bucket", pa.int32()), ("phrases", pa.binary())])


def pieces(text: str | None) -> list[bytes]:
    """The words of a text, with BREAK between its pieces."""
    return text.encode("utf-8", "replace").translate(_plain).replace(BREAK, b" " + BREAK + b" ").split() if text else []


class Chunk:
    """Texts of one language as numbers of their distinct words. Number 0 is the end of a piece."""

    def __init__(self, lang: str, words: list[bytes], flat: np.ndarray) -> None:
        self.lang, self.words, self.flat = lang, words, flat
        size = np.uint64(len(words))
        first, second = flat[:-1].astype(np.uint64), flat[1:].astype(np.uint64)
        self.together = (first > 0) & (second > 0)
        self.pairs, self.pair_at, pair_counts = np.unique((first * size + second)[self.together], return_inverse=True, return_counts=True)
        # A single word is asked for as a pair with the end of a piece.
        asked = np.concatenate([self.pairs, np.arange(1, len(words), dtype=np.uint64) * size])
        self.word_counts = np.bincount(flat, minlength=len(words))
        counts = np.concatenate([pair_counts, self.word_counts[1:]])
        salt = zlib.crc32(lang.encode())
        self.marks = np.fromiter((zlib.crc32(w, salt) for w in words), np.uint64, len(words))
        hashes = mixed(self.marks[asked // size] << np.uint64(32) | self.marks[asked % size]) >> np.uint64(64 - HASH_BITS)
        self.order = np.argsort(hashes, kind="stable")
        self.hashes, self.counts = hashes[self.order], counts[self.order]

    def rows(self, name: str, buckets: int) -> pa.RecordBatch:
        """The chunk's questions by bucket, and the chunk itself."""
        ends = np.searchsorted(self.hashes, np.linspace(0, 2**HASH_BITS, buckets + 1).astype(np.uint64)).tolist()
        rows = [(f"b{b}", name, b, None, pack_hashes(self.hashes[i:j]), pack(self.counts[i:j]), None) for b, (i, j) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if j > i]
        rows.append((name, name, -1, self.lang, None, None, pack_strings([pack_strings(self.words), pack(self.flat)])))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _CHUNKS.types, strict=True)], schema=_CHUNKS)

    def phrases(self, frequent: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Table]]:
        """Counts of the frequent words, and of the phrases in which all neighbours are frequent
        pairs, each with a hash. ``frequent`` has the answers in the order of ``hashes``. The empty phrase counts all words."""
        known = np.empty(len(frequent), bool)
        known[self.order] = frequent
        words = pa.array([w.decode() if k else "" for k, w in enumerate(self.words)], pa.string())
        common = np.flatnonzero(known[len(self.pairs) :]) + 1
        named = np.concatenate([[0], common])
        counts = np.concatenate([[self.word_counts[1:].sum()], self.word_counts[common]])
        yield mixed(self.marks[named]), pa.table([words.take(pa.array(named)), pa.array(counts, pa.int64())], schema=_PHRASES)

        joined = np.zeros(len(self.flat), bool)  # this word and the next are a frequent pair
        joined[:-1][self.together] = known[: len(self.pairs)][self.pair_at]
        starts, groups = np.flatnonzero(joined), self.flat
        for length in range(2, LONGEST + 1):
            # A phrase is named by the number of its beginning and its last word.
            names = groups[starts].astype(np.uint64) * np.uint64(len(self.words)) + self.flat[starts + length - 1]
            _, first, group, counts = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
            at, hashes = starts[first], np.zeros(len(first), np.uint64)
            for k in range(length):
                hashes = mixed(hashes ^ self.marks[self.flat[at + k]])
            texts = pc.binary_join_element_wise(*[words.take(pa.array(self.flat[at + k])) for k in range(length)], " ")
            yield hashes, pa.table([texts, pa.array(counts, pa.int64())], schema=_PHRASES)
            groups = np.zeros(len(self.flat), np.uint32)
            groups[starts] = group
            starts = starts[joined[np.minimum(starts + length - 1, len(joined) - 1)]]

    def packed_phrases(self, frequent: np.ndarray, buckets: int) -> pa.Table:
        """``phrases`` dealt into buckets by their hashes, one compressed table for each."""
        hashes, tables = zip(*self.phrases(frequent), strict=True)
        of = np.concatenate(hashes) % np.uint64(buckets)
        order = np.argsort(of, kind="stable")
        table, ends = pa.concat_tables(tables).take(pa.array(order)), np.searchsorted(of[order], np.arange(buckets + 1)).tolist()
        rows = [(self.lang, b, pack_table(table.slice(i, j - i))) for b, (i, j) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if j > i]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PACKED.types, strict=True)], schema=_PACKED)


def pack_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def pack_hashes(hashes: np.ndarray) -> bytes:
    """Ascending hashes by their distances, equal-weight bytes side by side."""
    steps = np.diff(hashes, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8)
    return pack(np.ascontiguousarray(steps.T).tobytes())


def unpack_hashes(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(unpack_bytes(packed), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(steps.T).reshape(-1).view("<u8"), dtype=np.uint64)


def _chunked(documents: DataFrame, buckets: int) -> DataFrame:
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, names = TaskContext.get().partitionId(), count()
        numbers: dict[str, dict[bytes, int]] = {}
        texts: dict[str, list[np.ndarray]] = defaultdict(list)
        size = 0

        def full() -> Iterator[pa.RecordBatch]:
            for lang, own in numbers.items():
                yield Chunk(lang, list(own), np.concatenate(texts[lang])).rows(f"c{task}-{next(names)}", buckets)
            numbers.clear()
            texts.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                if lang not in numbers:
                    numbers[lang] = defaultdict(count().__next__)
                    numbers[lang][BREAK]
                words = pieces(text.as_py())
                texts[lang].append(np.fromiter(map(numbers[lang].__getitem__, [*words, BREAK]), np.uint32, len(words) + 1))
                size += len(words) + 1
                if size > CHUNK_WORDS:
                    yield from full()
                    size = 0
        yield from full()

    return documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").mapInArrow(chunks, "place string, chunk string, bucket int, lang string, hashes binary, counts binary, body binary")


def phrase_counts(documents: DataFrame, fewest: int = FEWEST) -> DataFrame:
    """``(lang, phrase, f)`` of all words and phrases of up to LONGEST words found
    ``fewest`` times or more, and of the empty phrase, which counts all words of a language."""
    characters = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + characters // BUCKET_CHARACTERS
    # The number of tasks grows with the corpus, so that what one of them reads does not.
    chunks = _chunked(documents, buckets).repartition(buckets, "place")

    def at_bucket(table: pa.Table) -> pa.Table:
        rows = [r for r in table.select(["chunk", "bucket", "hashes", "counts"]).to_pylist() if r["hashes"] is not None]
        own = [unpack_hashes(r["hashes"]) for r in rows]
        known = np.unique(np.concatenate([*own, np.zeros(0, np.uint64)]))
        total = np.zeros(len(known), np.int64)
        places = [np.searchsorted(known, h) for h in own]
        for r, at in zip(rows, places, strict=True):
            np.add.at(total, at, unpack(r["counts"]))
        bits = [np.packbits(total[at] >= fewest).tobytes() for at in places]
        return pa.table({"chunk": pa.array([r["chunk"] for r in rows], pa.string()), "bucket": pa.array([r["bucket"] for r in rows], pa.int32()),
                         "n": pa.array([len(h) for h in own], pa.int64()), "frequent": pa.array(bits, pa.binary())})

    def at_chunk(left: pa.Table, right: pa.Table) -> pa.Table:
        row = next((r for r in left.select(["lang", "body"]).to_pylist() if r["body"] is not None), None)
        if row is None:
            return _PACKED.empty_table()
        words, flat = unpack_strings(row["body"])
        bits = [np.unpackbits(np.frombuffer(a["frequent"], np.uint8), count=a["n"]) for a in right.sort_by("bucket").to_pylist()]
        return Chunk(row["lang"], unpack_strings(words), unpack(flat)).packed_phrases(np.concatenate([*bits, np.zeros(0, np.uint8)]).astype(bool), buckets)

    def add_up(key: tuple, table: pa.Table) -> pa.Table:
        parts = pa.concat_tables([pa.ipc.open_stream(packed.as_buffer()).read_all() for packed in table.column("phrases")])
        total = parts.group_by("phrase").aggregate([("f", "sum")])
        kept = total.filter(pc.or_(pc.greater_equal(total["f_sum"], fewest), pc.equal(total["phrase"], "")))
        return pa.table({"lang": pa.repeat(key[0], len(kept)), "phrase": kept["phrase"], "f": kept["f_sum"]})

    answers = chunks.groupBy("place").applyInArrow(at_bucket, "chunk string, bucket int, n bigint, frequent binary")
    counted = chunks.groupBy("place").cogroup(answers.groupBy("chunk")).applyInArrow(at_chunk, "lang string, bucket int, phrases binary")
    return counted.repartition(buckets, "lang", "bucket").groupBy("lang", "bucket").applyInArrow(add_up, "lang string, phrase string, f bigint")


def _stream(counts: DataFrame, from_end: bool) -> DataFrame:
    """One pass over the phrases in prefix order (or suffix order, ``from_end``).

    Returns ``lang``, ``phrase``, ``f``, ``parts`` (counts of its first, or last, 1, 2, ... words), and rows
    without ``f`` that name phrases found only with the next (or previous) word.
    """
    words = F.split("phrase", " ")
    key = ["lang", "words"]
    ranged = counts.where("phrase <> ''").select("lang", (F.reverse(words) if from_end else words).alias("words"), "f").repartitionByRange(*key)
    ranged = checkpointed(ranged.sortWithinPartitions(*key).withColumn("part", F.spark_partition_id()))
    # Where a partition begins within a phrase's continuations, it needs the counts of that phrase: a handful per partition.
    heads = ranged.groupBy("part").agg(F.min(F.struct(*key)).alias("head")).select("part", F.col("head.lang").alias("lang"), F.explode(
        F.transform(F.sequence(F.lit(1), F.size("head.words")), lambda k: F.slice("head.words", F.lit(1), k))).alias("words"))
    open_at: dict[int, list[int]] = defaultdict(list)
    for row in heads.join(ranged.drop("part"), key).orderBy("part", F.size("words")).select("part", "f").collect():
        open_at[row["part"]].append(row["f"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[int] | None = None
        for batch in batches:
            rows = []
            for lang, words, f, part in zip(*(batch.column(c).to_pylist() for c in ("lang", "words", "f", "part")), strict=True):
                stack = list(open_at[part]) if stack is None else stack
                del stack[len(words) - 1 :]
                if len(words) > 2 and stack[-1] == f:
                    rows.append((lang, " ".join(words[-2::-1] if from_end else words[:-1]), None, None))
                rows.append((lang, " ".join(words[::-1] if from_end else words), f, list(stack)))
                stack.append(f)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.string(), pa.string(), pa.int64(), pa.list_(pa.int64())), strict=True)], ["lang", "phrase", "f", "parts"])

    return ranged.mapInArrow(scan, "lang string, phrase string, f bigint, parts array<bigint>")


def collocations(documents: DataFrame, fewest: int = FEWEST, reported: int = REPORTED) -> DataFrame:
    """The phrases of each language whose words belong together most.

    ``documents`` needs ``text`` and ``lang``; other columns are ignored. A phrase has 2 to LONGEST words
    within a piece of text and is found ``fewest`` times or more. Its score is 1000 times the ratio of its count to the count
    expected if its parts were independent, at the cut where that is lowest. Phrases never found outside a longer one are left out.
    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (counts of the parts at the cut), ``n`` (words of the
    language) and ``score``: the ``reported`` best of each language. NULL languages count as 'und'; NULL and empty
    texts have no phrases; repeated rows count each time. An empty table gives an empty result.
    """
    counts = stored(phrase_counts(documents, fewest), "phrases")
    begun, ended = _stream(counts, False), _stream(counts, True)
    streams = begun.withColumnRenamed("parts", "lefts").withColumn("rights", F.lit(None).cast("array<bigint>")).unionByName(
        ended.withColumnRenamed("parts", "rights").withColumn("lefts", F.lit(None).cast("array<bigint>")))
    merged = streams.groupBy("lang", "phrase").agg(F.max("f").alias("a"), F.max("lefts").alias("lefts"), F.max("rights").alias("rights"), F.max(F.col("f").isNull()).alias("within"))
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    cuts = F.expr("""array_min(transform(lefts, (l, k) -> struct(
        (cast(1000 * a as decimal(38, 0)) * cast(n as decimal(20, 0))) div (cast(l as decimal(19, 0)) * cast(rights[size(rights) - 1 - k] as decimal(19, 0))) as score,
        k, l, rights[size(rights) - 1 - k] as r)))""")
    scored = merged.where("size(lefts) > 0 and not within").join(totals, "lang").select("lang", "phrase", "a", "n", cuts.alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= reported).select(
        "lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")


def mine_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collocations of the whole ``documents`` table."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
