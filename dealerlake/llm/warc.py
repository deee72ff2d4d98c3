"""WARC archives of raw pages in which repeated payloads are stored once.

Headers are grouped by payload digest; the record with the smallest page id of
a group is the response, the others become revisit records that refer to it.
Spark's text writer joins records with the blank lines that end them, so the archives
can lie in any store that Spark writes to.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.working import stored
from dealerlake.session import new_run_folder

SMALLEST_REVISIT = 100
RECORDS_PER_ARCHIVE = 2000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n\r\n"


def resolve_revisits(pages: DataFrame, smallest: int = SMALLEST_REVISIT) -> DataFrame:
    """Add ``payload``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``
    to pages (``page_id``, ``url``, ``html``). Of equal payloads of ``smallest`` bytes or more the one with the smallest
    page id is the response. NULL pages have an empty payload; a row with the response's own page id is a response too.
    """
    headed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).withColumn("payload_bytes", F.octet_length("payload").cast("bigint")).withColumn(
        "payload_digest", F.sha2(F.col("payload").cast("binary"), 256))
    originals = headed.where(F.col("payload_bytes") >= smallest).groupBy("payload_digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Only headers are shuffled for this. Written, their size is known: while repeats are few, they are sent to the pages, which stay in place.
    originals = stored(originals, "originals")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return headed.join(originals, "payload_digest", "left").withColumn("record_type", F.when(revisit, "revisit").otherwise("response")).withColumn(
        "refers_to", F.when(revisit, F.col("original"))).drop("original")


def _record_id(page_id: Column) -> Column:
    digest = F.md5(F.concat(F.lit("page "), F.coalesce(page_id.cast("string"), F.lit("none"))).cast("binary"))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def record_text() -> Column:
    """A resolved page as the text of a WARC 1.1 record, dated now, without its closing blank lines."""
    written = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    stored = F.when(F.col("record_type") == "response", F.col("payload")).otherwise("")
    fields = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.col("record_type")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")), F.concat(F.lit("WARC-Date: "), written),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
        F.when(F.col("record_type") == "revisit", F.concat_ws("\r\n", F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("refers_to"))), F.lit(f"WARC-Profile: {PROFILE}"))),
        F.concat(F.lit("Page-ID: "), F.col("page_id").cast("string")), F.concat(F.lit("Refers-To-Page-ID: "), F.col("refers_to").cast("string")),
        F.concat(F.lit("Payload-Length: "), F.col("payload_bytes").cast("string")), F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(stored).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *fields), F.lit(END), stored)


def write_archives(pages: DataFrame, folder: str, records: int = RECORDS_PER_ARCHIVE) -> None:
    """Write pages as gzipped WARC files of at most ``records`` records to a new ``folder``."""
    resolve_revisits(pages).select(record_text().alias("value")).write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", records).text(folder)


_LENGTH = re.compile(rb"\r\nContent-Length: (\d+)")
RECORD = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload string"


def read_records(raw: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record of an unpacked archive."""
    at, end = 0, END.encode()
    while at < len(raw):
        body = raw.index(end, at) + 4
        head = raw[at : body - 2]
        size = int(_LENGTH.search(head)[1])
        lines = (line.partition(": ") for line in head.decode().split("\r\n")[1:])
        yield {name: value for name, _, value in lines if name}, raw[body : body + size]
        at = body + size + 4


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of WARC files written here. The digest and size of responses are
    taken from the content found; a response that differs from its header is an error."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string())])
        for raw in (x.as_py() for batch in batches for x in batch.column("content")):
            rows = []
            for head, content in read_records(zlib.decompress(raw, 31)):
                digest, size = head["WARC-Payload-Digest"].removeprefix("sha256:"), int(head["Payload-Length"])
                response = head["WARC-Type"] == "response"
                if response and (hashlib.sha256(content).hexdigest(), len(content)) != (digest, size):
                    raise ValueError(f"damaged record of page {head.get('Page-ID')}")
                number = {k: int(head[k]) if k in head else None for k in ("Page-ID", "Refers-To-Page-ID")}
                rows.append((number["Page-ID"], head.get("WARC-Target-URI"), size, digest, head["WARC-Type"], number["Refers-To-Page-ID"], content.decode() if response else None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, RECORD)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and list the records read back."""
    folder = new_run_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
