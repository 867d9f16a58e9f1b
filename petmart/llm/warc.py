"""WARC archives written from a table and read back as a table of payload chunks.

Archives are gzip files that hold plain WARC 1.1. Of equal payloads one is
stored, and the other records refer to it. A payload above ``SEGMENT_BYTES`` is
written as a record and its continuation records, as the format provides, and
read back as rows of (record id, chunk number) whose digests carry on from chunk
to chunk. So neither side holds a long payload's archive record in memory.

Spark's own text writer and reader move the bytes, with the format's record end
as line separator, so archives can lie in any store that Spark reaches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.llm.tasks import stored

RECORD_END = "\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 1000
SEGMENT_BYTES = 1 << 20

CHUNKS = ("record_id string, record_type string, target_uri string, refers_to string, chunk_no long, chunk binary, "
          "payload_bytes long, payload_digest string, is_last boolean")


def record_id(key: Column, digest: Column) -> Column:
    """``urn:page:<key>:<SHA-1 of the payload>``; the same for repeated rows only."""
    return F.concat(F.lit("urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(":"), digest)


def record_key(uri: Column) -> Column:
    """The page key inside a record id; NULL if it had none."""
    return F.split(uri, ":")[2].try_cast("long")


def write_archives(pages: DataFrame, path: str, key_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   min_revisit_bytes: int = MIN_REVISIT_BYTES, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one record per row of ``pages`` as gzip WARC files in the new folder ``path``.

    Of records with equal payloads of at least ``min_revisit_bytes`` that with
    the largest key is a response and the others revisit it. A NULL payload is
    empty, a NULL URL leaves its header out. Rows that repeat both key and
    payload become records with the same id.
    """
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    rows = (pages.select(F.col(key_col).alias("key"), F.col(url_col).alias("url"), payload.alias("payload"))
            .withColumns({"digest": F.sha1("payload"), "bytes": F.octet_length("payload")}))
    # a table of its own, so that Spark can split the rows of a very common payload over several tasks of the join
    shared = stored(rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
                    .agg(F.max("key").alias("keeper"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "shared_payloads")
    typed = rows.join(shared, "digest", "left").withColumn(
        "revisits", F.col("keeper").isNotNull() & ~F.col("key").eqNullSafe(F.col("keeper")))
    _records(typed, segment_bytes).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def _records(typed: DataFrame, segment_bytes: int) -> DataFrame:
    """One text value per WARC record: header, empty line, block."""
    own_id, keeper_id = record_id(F.col("key"), F.col("digest")), record_id(F.col("keeper"), F.col("digest"))
    segments = F.greatest(F.ceil(F.col("bytes") / segment_bytes), F.lit(1))
    count = F.when(F.col("revisits"), F.lit(1)).otherwise(segments).cast("int")
    cut = typed.select("*", count.alias("segments"), F.explode(F.sequence(F.lit(1), count)).alias("segment"))
    body = F.substring("payload", (F.col("segment") - 1) * segment_bytes + 1, F.lit(segment_bytes))
    first, many = F.col("segment") == 1, F.col("segments") > 1
    block = F.when(F.col("revisits"), F.lit(HTTP_HEAD)).when(first, F.concat(F.lit(HTTP_HEAD), body)).otherwise(body)
    kind = F.when(~first, "continuation").when(F.col("revisits"), "revisit").otherwise("response")

    def line(name: str, value: Column, when: Column = F.lit(True)) -> Column:
        return F.when(when & value.isNotNull(), F.concat(F.lit(name + ": "), value.cast("string")))

    def uri(value: Column) -> Column:
        return F.concat(F.lit("<"), value, F.lit(">"))

    segment_id = F.when(first, own_id).otherwise(F.concat(own_id, F.lit(":"), F.col("segment").cast("string")))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), line("WARC-Type", kind), line("WARC-Record-ID", uri(segment_id)),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")), first),
        line("WARC-Profile", F.lit(REVISIT_PROFILE), F.col("revisits")),
        line("WARC-Refers-To", uri(keeper_id), F.col("revisits")),
        line("WARC-Segment-Number", F.col("segment"), many),
        line("WARC-Segment-Origin-ID", uri(own_id), ~first),
        line("WARC-Segment-Total-Length", F.col("bytes") + len(HTTP_HEAD), many & (F.col("segment") == F.col("segments"))),
        line("Content-Type", F.lit("application/http; msgtype=response"), first),
        line("Content-Length", F.octet_length(block)))
    return cut.select(F.concat(F.encode(head, "UTF-8"), F.lit(RECORD_END.encode()), block).cast("string").alias("value"))


def read_archives(spark: SparkSession, path: str, chunk_bytes: int = SEGMENT_BYTES, keep_data: bool = True) -> DataFrame:
    """The payloads of all records under ``path`` as rows of CHUNKS.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) cover the payload up
    to and with the chunk, so the row marked ``is_last`` has those of the whole
    payload; every record has one, an empty payload too. ``keep_data=False``
    leaves ``chunk`` NULL. Continuation records must follow their origin.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ChunkReader(chunk_bytes, keep_data)
        for batch in batches:
            for line in batch.column(0):
                reader.read(line.as_py() + b"\n")
                if reader.held >= chunk_bytes:
                    yield reader.take()
            yield reader.take()
        reader.finish()
        yield reader.take()

    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary").alias("line"))
    return lines.mapInArrow(run, CHUNKS)


class ChunkReader:
    """Turns the lines of an archive into chunk rows; holds one chunk of one payload at a time."""

    SCHEMA = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                        ("refers_to", pa.string()), ("chunk_no", pa.int64()), ("chunk", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("is_last", pa.bool_())])

    def __init__(self, chunk_bytes: int, keep_data: bool):
        self.chunk_bytes, self.keep_data = chunk_bytes, keep_data
        self.rows: list[tuple] = []
        self.held = 0
        self.head: dict[str, str] | None = None  # of the record whose header or block is being read
        self.left = 0  # bytes of its block to come
        self.in_http_head = False
        self.record: dict[str, str] | None = None  # the record that the payload belongs to

    def read(self, line: bytes) -> None:
        if self.left:
            part = line[:self.left]
            self.left -= len(part)
            if self.in_http_head:
                self.in_http_head = part != b"\r\n"
            else:
                self._add(part)
        elif self.head is None:
            if line.startswith(b"WARC/"):
                self.head = {}
            return
        elif line != b"\r\n":
            name, _, value = line.decode("utf-8", "replace").partition(":")
            self.head[name.strip().lower()] = value.strip()
            return
        else:
            self._begin()
        if not self.left:
            self.head = None

    def _begin(self) -> None:
        self.left = int(self.head.get("content-length", 0))
        if self.head.get("warc-type") == "continuation":
            return
        self.finish()
        self.in_http_head = self.head.get("content-type", "").startswith("application/http")
        self.record, self.chunk, self.chunk_no, self.bytes, self.digest = self.head, bytearray(), 0, 0, hashlib.sha1()

    def _add(self, part: bytes) -> None:
        while part:
            if len(self.chunk) == self.chunk_bytes:
                self._emit(False)
            now, part = part[:self.chunk_bytes - len(self.chunk)], part[self.chunk_bytes - len(self.chunk):]
            self.chunk += now
            self.bytes += len(now)
            self.digest.update(now)

    def _emit(self, is_last: bool) -> None:
        uri = {k: self.record[k].strip("<>") if k in self.record else None for k in ("warc-record-id", "warc-refers-to")}
        self.rows.append((uri["warc-record-id"], self.record.get("warc-type"), self.record.get("warc-target-uri"),
                          uri["warc-refers-to"], self.chunk_no, bytes(self.chunk) if self.keep_data else None, self.bytes,
                          self.digest.hexdigest(), is_last))
        self.held += len(self.chunk) * self.keep_data + 200
        self.chunk, self.chunk_no = bytearray(), self.chunk_no + 1

    def finish(self) -> None:
        """End the payload being read; called when another record or the input's end shows that it is whole."""
        if self.record is not None:
            self._emit(True)
            self.record = None

    def take(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [[]] * len(self.SCHEMA)
        batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, self.SCHEMA)], schema=self.SCHEMA)
        self.rows, self.held = [], 0
        return batch


def record_summaries(chunks: DataFrame) -> DataFrame:
    """One row per record: ``record_id, record_type, refers_to, payload_bytes, payload_digest``.

    A revisit has no payload of its own, so its size and digest are read from
    the record that it refers to.
    """
    ends = stored(chunks.where("is_last").drop("chunk", "chunk_no", "is_last"), "records")  # the archives are read once
    targets = stored(ends.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to"))
                     .agg(F.first("payload_bytes").alias("full_bytes"), F.first("payload_digest").alias("full_digest")), "revisited_records")
    own = ends.where("refers_to is null").select("record_id", "record_type", "refers_to", "payload_bytes", "payload_digest")
    others = ends.where("refers_to is not null").join(targets, "refers_to").select(
        "record_id", "record_type", "refers_to", F.col("full_bytes").alias("payload_bytes"),
        F.col("full_digest").alias("payload_digest"))
    return own.union(others)
