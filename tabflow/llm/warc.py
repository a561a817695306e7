"""Web archives (WARC 1.1) written and read as a table of chunks.

A record travels as rows of its id and chunk numbers, so no task holds a large payload whole: the
writer streams chunks into a compressed record, the reader yields them again, each with the number
of bytes and the SHA-1 digest of the payload up to there.  Of pages with equal payloads, one is
stored as a response and the others as revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.rows import ROW, numbered, pick
from tabflow.session import materialize, new_work_dir

#: Bytes of a payload in one row.
CHUNK = 1 << 16
#: Payloads below this size are always stored.
REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def plan_records(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``_row``, ``size``, ``digest`` (hex SHA-1), ``target_row`` and ``target_id`` (of the response, for revisits).

    ``pages`` has ``_row``, ``id`` and binary ``payload``.  Of equal payloads of at least
    ``revisit_bytes``, the page with the largest id is the response (the last such row if ids
    repeat; pages without an id come before all others).
    """
    sized = materialize(pages.select(ROW, "id", F.octet_length("payload").cast("long").alias("size"), F.sha1("payload").alias("digest")), "digests")
    last = sized.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(
        F.max(F.struct(F.col("id").isNotNull().alias("named"), "id", ROW)).alias("last"), F.count("*").alias("n")).where("n > 1")
    last = materialize(last.select("digest", F.col(f"last.{ROW}").alias("target_row"), F.col("last.id").alias("target_id")), "responses")
    joined = sized.join(last, "digest", "left")
    revisits = (F.col("size") >= revisit_bytes) & (F.col(ROW) != F.col("target_row"))
    return joined.select(ROW, "size", "digest", *[F.when(revisits, F.col(c)).alias(c) for c in ("target_row", "target_id")])


def record_id(row: dict, page: object) -> str:
    """A record's URI names its page; the row tells pages with equal ids apart."""
    return f"urn:page:{row['file']}.{row['row']}:{'' if page is None else page}"


def headers(row: dict, date: str) -> bytes:
    """The WARC header of a record and the HTTP header before its payload."""
    revisit = row["target_row"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{record_id(row[ROW], row['id'])}>", "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"], safe="!#$%&'()*+,/:;=?@[]~") if row["url"] else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "WARC-Refers-To": f"<{record_id(row['target_row'], row['target_id'])}>" if revisit else None,
        "WARC-Profile": PROFILE if revisit else None, "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row["size"])}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n" + http).encode()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str = "2024-01-01T00:00:00Z", chunk: int = CHUNK, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write one record per row into compressed archives below ``folder``; returns ``path, records, bytes``.

    A null payload is empty; a null URL leaves its header out.  Each attempt of a task writes a file
    of its own, and only files of attempts that succeeded are listed, so a lost executor does no
    harm.  An empty table gives no archives.
    """
    rows = numbered(pick(pages, id=id_col, url=url_col, html=html_col)).select(
        ROW, "id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    planned = rows.join(plan_records(rows, revisit_bytes), ROW)
    stored = F.when(F.col("target_row").isNull(), F.col("size")).otherwise(0)
    chunks = planned.select(ROW, "id", "url", "size", "digest", "target_row", "target_id", "payload", F.explode(
        F.sequence(F.lit(0), F.floor(F.greatest(stored - 1, F.lit(0)) / chunk))).alias("chunk")).select(
        ROW, F.col("id").cast("string").alias("id"), "url", "size", "digest", "target_row", F.col("target_id").cast("string").alias("target_id"),
        "chunk", F.when(F.col("target_row").isNull(), F.substring("payload", (F.col("chunk") * chunk + 1).cast("int"), F.lit(chunk))).alias("data"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        records, packer = 0, None
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    if row["chunk"] == 0:
                        if packer:
                            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                        packer, records = zlib.compressobj(6, zlib.DEFLATED, 31), records + 1
                        out.write(packer.compress(headers(row, date)))
                    out.write(packer.compress(row["data"] or b""))
            if packer:
                out.write(packer.compress(b"\r\n\r\n") + packer.flush())
            size = out.tell()
        if records:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records], "bytes": [size]})
        else:
            store.delete_file(f"{base}/{name}")

    return materialize(chunks.mapInArrow(write, "path string, records long, bytes long"), "archives")


def _inflated(stream, size: int) -> Iterator[bytes]:
    """The contents of a file of gzip members, a bounded piece at a time."""
    unpacker, data = zlib.decompressobj(31), b""
    while True:
        data = data or stream.read(size)
        if not data:
            return
        yield unpacker.decompress(data, size)
        data = unpacker.unconsumed_tail or unpacker.unused_data
        if unpacker.eof:
            unpacker = zlib.decompressobj(31)


def read_records(stream, chunk: int = CHUNK) -> Iterator[dict]:
    """The payload chunks of an archive, with the running size and digest of each record."""
    pieces, held = _inflated(stream, chunk), b""

    def until(mark: bytes) -> bytes | None:
        nonlocal held
        while (at := held.find(mark)) < 0:
            piece = next(pieces, None)
            if piece is None:
                return None
            held += piece
        head, held = held[:at], held[at + len(mark):]
        return head

    while (head := until(b"\r\n\r\n")) is not None:
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        http = until(b"\r\n\r\n")
        declared = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
        left = int(fields["Content-Length"]) - len(http) - 4
        revisit = fields["WARC-Type"] == "revisit"
        page, target = ([None, None] if x is None else x.strip("<>").split(":", 3)[2:] for x in (fields["WARC-Record-ID"], fields.get("WARC-Refers-To")))
        record = {"row": page[0], "id": page[1] or None, "record_type": fields["WARC-Type"], "refers_to": target[1] or None,
                  "url": fields.get("WARC-Target-URI")}
        digest, seen, number = hashlib.sha1(), 0, 0
        while True:
            while len(held) < min(left, chunk):
                held += next(pieces)
            data, held = held[:min(left, chunk)], held[min(left, chunk):]
            left, seen = left - len(data), seen + len(data)
            digest.update(data)
            yield record | {"chunk": number, "data": data, "last": left == 0, "payload_bytes": declared if revisit else seen,
                            "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex() if revisit else digest.hexdigest()}
            number += 1
            if not left:
                break
        if until(b"\r\n\r\n") != b"":
            raise ValueError(f"record {fields['WARC-Record-ID']} does not end where its header says")


def read_archives(spark: SparkSession, archives: DataFrame, with_data: bool = True, chunk: int = CHUNK) -> DataFrame:
    """The table of chunks of all archives listed in ``path``, one task per archive.

    Returns ``row`` (names the record), ``id`` (as text), ``url``, ``record_type``, ``refers_to`` (id of the response),
    ``chunk``, ``data`` (null unless ``with_data``), ``last``, and ``payload_bytes`` and
    ``payload_digest`` of the payload up to and with this chunk.  A revisit has one chunk without
    data and the size and digest of the full payload.
    """
    kinds = [("row", pa.string()), ("id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
             ("chunk", pa.int64()), ("data", pa.binary()), ("last", pa.bool_()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    schema = pa.schema(kinds)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, place = pa.fs.FileSystem.from_uri(path)
            with store.open_input_stream(place, compression=None) as stream:
                rows = []
                for row in read_records(stream, chunk):
                    rows.append(row if with_data else row | {"data": None})
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = max(1, archives.count())
    return archives.select("path").repartition(files, "path").mapInArrow(read, ", ".join(
        f"{n} {'string' if t == pa.string() else 'binary' if t == pa.binary() else 'boolean' if t == pa.bool_() else 'long'}" for n, t in kinds))


def archive_round_trip(pages: DataFrame, **settings) -> DataFrame:
    """Write the pages to archives in the shared scratch folder and read the chunks back, without data."""
    spark = pages.sparkSession
    return read_archives(spark, write_archives(pages, new_work_dir(spark, "archives"), **settings), with_data=False)
