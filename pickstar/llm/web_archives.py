"""Write web pages into Zstandard-compressed WARC archives and read them back.

An archive begins with a skippable frame that holds a compression dictionary,
followed by one frame for each record, so that any record can be decoded alone.
Pages with equal payloads are stored once: one record is the response, the
others are revisits that refer to it.

Tasks build whole archives of bounded size in memory. Spark's text sink writes
each as one file and commits it, on any storage that Spark can reach.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickstar.llm.tables import read_table
from pickstar.session import materialize, scratch_path

#: Payloads of fewer bytes are stored each time.
LEAST_REVISIT = 1000
#: Compressed bytes after which the next archive begins.
ARCHIVE_BYTES = 8 << 20
#: The dictionary learns from the beginnings of this many pages. It changes the archives' size, never their content.
SAMPLE_PAGES, SAMPLE_CHARACTERS, DICTIONARY_BYTES = 1000, 8192, 64 << 10

VERSION = "WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
#: Frame types: the dictionary's, all skippable ones (without their last four bits), and those with data.
DICTIONARY_FRAME, SKIPPABLE_FRAMES, DATA_FRAME = 0x184D2A5D, 0x184D2A5, 0xFD2FB528
#: An empty skippable frame. The text sink ends each file with it, which readers pass over.
EMPTY_FRAME = struct.pack("<II", SKIPPABLE_FRAMES << 4, 0).decode("ascii")


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, kept_by: int | None, date: str) -> bytes:
    """A response with its payload or, where ``kept_by`` names another page, a revisit without it.

    Characters that a header line can't hold are percent-encoded in the URL.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = kept_by is not None and kept_by != page_id
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url)
    if revisit:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{RECORD_ID}{kept_by}>"}
    head = "".join([f"{VERSION}\r\n", *(f"{name}: {value}\r\n" for name, value in fields.items()), "\r\n"])
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


def _headers(head: bytes) -> dict[str, str]:
    fields = {}
    for line in head.decode("utf-8").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"header line without a colon: {line[:80]!r}")
        fields[name.lower()] = value.strip()
    return fields


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of a record; an error if its headers or lengths are wrong."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    if not gap or not head.startswith(f"{VERSION}\r\n".encode()):
        raise ValueError("record doesn't begin with a WARC header")
    fields = _headers(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"record lacks {sorted(missing)}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"record {fields['warc-record-id']} states {length} bytes and has {len(rest) - 4}")
    return fields, rest[:length]


def split_frames(archive: bytes) -> Iterator[tuple[int, bytes]]:
    """Type and bytes of each Zstandard frame; of skippable frames, only what they hold."""
    at, view = 0, memoryview(archive)
    while at < len(archive):
        if len(archive) - at < 8:
            raise ValueError("archive ends inside a frame")
        kind, size = struct.unpack_from("<II", archive, at)
        if kind >> 4 == SKIPPABLE_FRAMES:
            body, end = at + 8, at + 8 + size
        elif kind == DATA_FRAME:
            start = bytes(view[at:at + 18])
            body, end, last = at, at + zstandard.frame_header_size(start), 0
            while not last and end < len(archive):  # blocks: a bit for the last one, two for the type, then the size
                block = int.from_bytes(view[end:end + 3], "little")
                last = block & 1
                end += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
            end += 4 if zstandard.get_frame_parameters(start).has_checksum else 0
        else:
            raise ValueError(f"not a Zstandard frame at byte {at}")
        if end > len(archive):
            raise ValueError("archive ends inside a frame")
        yield kind, bytes(view[body:end])
        at = end


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an archive, decoded with the dictionary in its first frame."""
    decoder = zstandard.ZstdDecompressor()
    for number, (kind, frame) in enumerate(split_frames(archive)):
        if kind == DATA_FRAME:
            yield parse_record(decoder.decompress(frame))
        elif kind == DICTIONARY_FRAME and number == 0:
            plain = decoder.decompress(frame) if frame[:4] == struct.pack("<I", DATA_FRAME) else frame
            decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(plain))


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from a bounded sample of pages; where they are too few to train one, their own text."""
    rows = pages.select(F.substring("html", 1, SAMPLE_CHARACTERS).alias("html")).where("html != ''").take(SAMPLE_PAGES)
    texts = [row.html.encode("utf-8", "replace") for row in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b"".join([VERSION.encode(), *texts])[:DICTIONARY_BYTES]


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) into archives in a new folder.

    Of the records with equal payloads of at least ``LEAST_REVISIT`` bytes,
    that with the largest id is the response. NULL html is an empty payload.
    Rows without an id are responses, unless an equal payload has one;
    repeated rows of a response are responses, too.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    # Written first, so that Spark knows its size: small, it is broadcast; large, the join shuffles on the digest.
    shared = materialize(hashed.where(F.length("payload") >= LEAST_REVISIT).groupBy("digest")
                         .agg(F.max("page_id").alias("kept_by"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "shared-payloads")
    dictionary = train_dictionary(pages)
    packed = zstandard.ZstdCompressor(level=19).compress(dictionary)
    lead = struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
        frames, size = [lead], 0
        for batch in batches:
            for k in range(batch.num_rows):
                frames.append(encoder.compress(make_record(*(column[k].as_py() for column in batch.columns), date)))
                size += len(frames[-1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], names=["archive"])
                    frames, size = [lead], 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], names=["archive"])

    (hashed.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", "kept_by")
     .mapInArrow(archive, "archive binary").select(F.col("archive").cast("string").alias("value"))
     .write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 1).text(folder))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of a folder of archives, each checked against its headers, lengths and payload digest.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (of revisits),
    ``payload_bytes``, ``payload_digest`` (SHA-1 in hexadecimal) and, unless
    ``payloads`` is false, ``payload``, which is NULL for revisits. A damaged
    archive is an error.
    """
    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
              + ", payload binary" * payloads)
    number = lambda name: int(digits) if (digits := name.strip("<>").removeprefix(RECORD_ID)) else None

    def row_of(fields: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        kind, stated = fields["warc-type"], int(_headers(http)["content-length"])
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        if kind == "response" and (len(payload) != stated or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"record {fields['warc-record-id']} has another payload than its headers state")
        refers_to = number(fields["warc-refers-to"]) if kind == "revisit" else None
        return (number(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, refers_to, stated, digest,
                payload if kind == "response" else None)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()][:6 + payloads]
        names = [part.split()[0] for part in schema.split(", ")]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=names)

        for batch in batches:
            for k in range(batch.num_rows):
                rows, held = [], 0
                for fields, block in read_records(batch.column(0)[k].as_py()):
                    rows.append(row_of(fields, block)[:len(types)])
                    held += len(block) if payloads else 0
                    if held >= ARCHIVE_BYTES:
                        yield table(rows)
                        rows, held = [], 0
                yield table(rows)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then return what the archives hold about each."""
    path = scratch_path(spark, "web-archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
