"""Web pages as dictionary-compressed WARC files, written and read by Spark.

Each file (``.warc.zst``) starts with a skippable Zstandard frame that holds a dictionary built from
archived records; every record follows as a frame of its own, compressed with that dictionary, and
an empty skippable frame stands between records. Any Zstandard reader that knows leading dictionary
frames can read the files, and a record can be read alone once its place is known.

The files go through Spark's text writer, with one "line" per frame and the empty skippable frame as
the line separator (its eight bytes are all ASCII). So they reach any storage that Spark reaches,
and a lost executor's files are written again by Spark's committer.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.joins import lookup_join

#: An empty skippable frame: magic number 0x184D2A50 and length 0, both little-endian.
BETWEEN = "P*M\x18\x00\x00\x00\x00"
#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
#: The dictionary is built from about so many records of at most so many bytes.
SAMPLE_ROWS, SAMPLE_BYTES = 400, 1 << 16
#: Equal payloads of at least so many bytes are stored once.
REVISIT_BYTES = 1000
#: An archive is read whole by one task, so each holds at most so many records (about 150 MB of usual pages).
RECORDS_PER_ARCHIVE = 10_000

RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _payloads(pages: DataFrame) -> DataFrame:
    payload = F.coalesce("html", F.lit("")).cast("binary")
    return pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    )


def with_revisits(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``pages`` (page_id, url, html) with the payload's bytes and SHA-1, and in ``refers_to`` the page
    that keeps the payload for it: the largest page_id among equal payloads. NULL html is empty."""
    rows = _payloads(pages)
    shared = (
        rows.where(F.col("payload_bytes") >= revisit_bytes).groupBy("payload_digest")
        .agg(F.max("page_id").alias("kept_by"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    revisit = F.col("kept_by") != F.coalesce("page_id", F.col("kept_by") - 1)
    return lookup_join(rows, shared, "payload_digest").select(
        "page_id", "url", "payload_bytes", "payload_digest", F.when(revisit, F.col("kept_by")).alias("refers_to"),
        F.when(revisit, F.lit(None)).otherwise(F.col("payload")).alias("payload"),
    )


def _record(page: int | None, url: str | None, size: int, digest: str, kept_by: int | None, payload: bytes | None) -> bytes:
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + (payload or b"")
    head = {
        "WARC-Type": "response" if kept_by is None else "revisit",
        "WARC-Record-ID": name(page),
        "WARC-Target-URI": quote(url or "urn:unknown", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http),
    }
    if kept_by is not None:
        head |= {
            "WARC-Refers-To": name(kept_by),
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head.items()), "\r\n"]).encode() + http + b"\r\n\r\n"


def _records(pages: pd.DataFrame) -> Iterator[bytes]:
    whole = lambda x: None if pd.isna(x) else int(x)
    for row in pages.itertuples():
        yield _record(whole(row.page_id), row.url, row.payload_bytes, row.payload_digest, whole(row.refers_to), row.payload)


def dictionary(pages: DataFrame) -> bytes:
    """A dictionary from a bounded sample of the records to be archived, each payload once; empty if they are
    too few. Pages are chosen by their ids and urls, so only the chosen ones leave their tasks."""
    every = max(1, pages.count() // SAMPLE_ROWS)
    chosen = pages.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(every)) == 0)
    small = _payloads(chosen).where(F.col("payload_bytes") <= SAMPLE_BYTES).withColumn("refers_to", F.lit(None).cast("long"))
    sample = list(_records(small.limit(2 * SAMPLE_ROWS).toPandas().drop_duplicates("payload_digest")))
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, sample)) // 10), sample).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, path: str, level: int = 3, records: int = RECORDS_PER_ARCHIVE) -> None:
    """Writes ``pages`` (page_id, url, html) as WARC files of at most ``records`` records below ``path``; see
    ``with_revisits``. Spark starts a file after every ``records + 1`` frames, so each of these runs begins with the dictionary."""
    words = dictionary(pages)

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(words) if words else None)
        start, n = struct.pack("<II", DICTIONARY_FRAME, len(words)) + words, 0
        for batch in batches:
            out = []
            for record in _records(batch):
                out += [start] * (n % records == 0) + [packer.compress(record)]
                n += 1
            yield pd.DataFrame({"value": out})

    lines = with_revisits(pages).mapInPandas(frames, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", BETWEEN).option("maxRecordsPerFile", records + 1).text(path)


def _read_record(source: io.BufferedReader) -> dict | None:
    if not source.readline():
        return None
    head = {}
    while line := source.readline().strip():
        key, _, value = line.decode().partition(": ")
        head[key] = value
    http = source.read(int(head["Content-Length"]))
    source.read(4)
    http_head, _, payload = http.partition(b"\r\n\r\n")
    page = lambda name: int(i) if (i := head.get(name, "")[len("<urn:page:") : -1]) else None
    out = {"page_id": page("WARC-Record-ID"), "record_type": head["WARC-Type"], "refers_to": page("WARC-Refers-To")}
    if out["record_type"] == "response":
        return out | {"payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(), "payload": payload}
    length = int(http_head.rpartition(b"Content-Length: ")[2])
    digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    return out | {"payload_bytes": length, "payload_digest": digest, "payload": None}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives below ``path``. A response's length and digest are taken from its
    payload as read; a revisit's from its headers. ``payloads`` adds the payload itself."""
    schema = RECORD + ", payload binary" * payloads
    names = [column.split()[0] for column in schema.split(", ")]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in filter(len, batch["content"]):
                size = struct.unpack_from("<II", content)[1]
                words = zstandard.ZstdCompressionDict(content[8 : 8 + size]) if size else None
                stream = zstandard.ZstdDecompressor(dict_data=words).stream_reader(io.BytesIO(content), read_across_frames=True)
                source, rows, held = io.BufferedReader(stream, 1 << 16), [], 0
                while row := _read_record(source):
                    rows.append(row)
                    held += len(row["payload"] or b"") if payloads else 100
                    if held > 8 << 20:
                        yield _frame(rows, names)
                        rows, held = [], 0
                yield _frame(rows, names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(records, schema)


def _frame(rows: list[dict], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})
