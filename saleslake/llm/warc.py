"""Write pages as WARC archives and read them back, segmented records included.

Each page is a ``response`` record whose block is an HTTP response in chunked
transfer coding.  A page whose payload another page (the one with the smallest
id) already has becomes a ``revisit`` record that refers to it.  A record longer
than ``segment_bytes`` is stored in segments: the first record and
``continuation`` records that name its id, their number and, in the last, the
total length.  Segments may lie in different archives.

Reading parses every archive, groups the segments of a record by its id, puts
them in order, verifies the total length, and undoes the chunked coding.  What
is damaged (a missing segment, a wrong length or digest) raises an error.

A null html is an empty payload.  Rows may repeat; payloads below
``SHARED_BYTES`` are never revisits.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.staging import stage
from saleslake.llm.token_files import open_folder

SHARED_BYTES = 100
CHUNK = 8192
DATE = "2024-01-01T00:00:00Z"
RESULT = "page_id long, payload string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def with_first_copy(pages: DataFrame) -> DataFrame:
    """(page_id, url, html, digest, first_id): ``first_id`` is the page that has the same payload first, if another."""
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    copied = stage(
        hashed.where(F.octet_length("html") >= SHARED_BYTES)
        .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest", "first_id"),
        "copied-pages",
    )
    first = F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id"))
    return hashed.join(copied, "digest", "left").select("page_id", "url", "html", "digest", first.alias("first_id"))


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    raw = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(raw) + packer.flush()


def _chunked(payload: bytes) -> bytes:
    parts = [payload[i : i + CHUNK] for i in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def _unchunked(body: bytes) -> bytes:
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = 1 << 15) -> DataFrame:
    """Write the output of ``with_first_copy``; returns the archives' names (one row a file)."""

    def records(row: dict) -> Iterator[bytes]:
        payload = row["html"].encode()
        number = "none" if row["page_id"] is None else row["page_id"]
        own = f"<urn:page:{number}:{uuid.uuid4().hex}>"
        url = re.sub(r"\s", "%20", row["url"] or "") or None
        headers = {"WARC-Type": "response", "WARC-Record-ID": own, "WARC-Date": DATE, "WARC-Target-URI": url,
                   "Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": f"sha256:{row['digest']}"}
        if row["first_id"] is not None:
            headers |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{row['first_id']}>",
                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
            yield _record(headers, f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode())
            return
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + _chunked(payload)
        if len(block) <= segment_bytes:
            yield _record(headers, block)
            return
        parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
        yield _record(headers | {"WARC-Segment-Number": 1}, parts[0])
        for n, part in enumerate(parts[1:], 2):
            total = len(block) if n == len(parts) else None
            yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": DATE,
                           "WARC-Segment-Origin-ID": own, "WARC-Segment-Number": n, "WARC-Segment-Total-Length": total}, part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        files.create_dir(path, recursive=True)
        name, written = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for at in range(0, len(batch), 500):
                    for row in batch.slice(at, 500).to_pylist():
                        for record in records(row):
                            out.write(record)
                        written += 1
        if written:
            yield pa.record_batch([pa.array([name])], names=["archive"])

    return stage(pages.mapInArrow(run, "archive string"), "archives")


def _parsed(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record of an archive; memory is one record's."""
    reader, data = zlib.decompressobj(wbits=31), b""
    raw: list[bytes] = []
    while data or (data := source.read(1 << 20)):
        raw.append(reader.decompress(data))
        data = reader.unused_data
        if reader.eof:
            head, _, block = b"".join(raw).partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, block[: int(headers["Content-Length"])]
            reader, raw = zlib.decompressobj(wbits=31), []
    if raw:
        raise ValueError("the archive ends inside a record")


SEGMENT = "record_id string, kind string, refers_to long, digest string, segment int, total long, block binary"


def _segments(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        schema = pa.schema([("record_id", pa.string()), ("kind", pa.string()), ("refers_to", pa.int64()), ("digest", pa.string()),
                            ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])
        for name in (n for batch in batches for n in batch.column("archive").to_pylist()):
            rows: list[dict] = []
            size = 0
            with files.open_input_stream(f"{path}/{name}", compression=None) as source:
                for h, block in _parsed(source):
                    refers = h.get("WARC-Refers-To")
                    rows.append({
                        "record_id": h.get("WARC-Segment-Origin-ID", h["WARC-Record-ID"]), "kind": h["WARC-Type"],
                        "refers_to": int(refers.strip("<>").split(":")[2]) if refers else None,
                        "digest": h.get("WARC-Payload-Digest", "").removeprefix("sha256:") or None,
                        "segment": int(h["WARC-Segment-Number"]) if "WARC-Segment-Number" in h else None,
                        "total": int(h["WARC-Segment-Total-Length"]) if "WARC-Segment-Total-Length" in h else None, "block": block,
                    })
                    size += len(block)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def _reassembled(segments: DataFrame) -> DataFrame:
    """One row per record: its segments in order, as one block."""
    parts = F.sort_array(F.collect_list(F.struct("segment", "block")))
    joined = segments.where("segment is not null").groupBy("record_id").agg(
        F.max(F.when(F.col("kind") != "continuation", F.col("kind"))).alias("kind"), F.max("refers_to").alias("refers_to"),
        F.max("digest").alias("digest"), F.max("segment").alias("segment"), F.max("total").alias("total"),
        F.transform(parts, lambda p: p["block"]).alias("blocks"),
    )
    whole = segments.where("segment is null").withColumn("blocks", F.array("block")).drop("block")
    return whole.unionByName(joined)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 200):
            rows = []
            for r in batch.slice(at, 200).to_pylist():
                block = b"".join(r["blocks"])
                if r["segment"] is not None and (len(r["blocks"]) != r["segment"] or len(block) != r["total"]):
                    raise ValueError(f"record {r['record_id']} is incomplete: {len(block)} of {r['total']} bytes")
                head, _, body = block.partition(b"\r\n\r\n")
                number = r["record_id"].strip("<>").split(":")[2]
                payload, digest = None, r["digest"]
                if r["kind"] == "revisit":
                    size = int(re.search(rb"Content-Length: (\d+)", head)[1])
                else:
                    payload = _unchunked(body) if b"Transfer-Encoding: chunked" in head else body
                    size = len(payload)
                    if hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"record {r['record_id']} does not match its digest")
                rows.append((None if number == "none" else int(number), payload, size, digest, r["kind"], r["refers_to"]))
            columns = zip(*rows)
            types = [pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            arrays[1] = arrays[1].cast(pa.string())
            yield pa.record_batch(arrays, names=[c.split()[0] for c in RESULT.split(", ")])


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """(page_id, payload, payload_bytes, payload_digest, record_type, refers_to) of every page stored.

    A revisit has no payload of its own; its size and digest are those of the page it refers to.
    """
    files = archives.count()
    named = archives.repartition(max(files, 1))
    return _reassembled(named.mapInArrow(_segments(folder), SEGMENT)).mapInArrow(_decoded, RESULT)
