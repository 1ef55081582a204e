"""Write and read web pages as Zstandard-compressed WARC files with a shared dictionary.

An archive begins with a skippable frame that holds the dictionary. Each record is compressed as a separate frame to
allow random access by offset, while the dictionary avoids repeating the markup that all pages share.
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.functions.sampling import uniform_draw
from auscult.llm.documents import text_bytes
from auscult.llm.scratch import checkpoint_result
from auscult.llm.tasks import Rows, iter_chunks, map_rows, batches_to_rows
from auscult.runtime import broadcast_if_small
from auscult.sources.files import Folder

EXTENSION = ".warc.zst"
ARCHIVE_BYTES = 16 * 2**20
DICTIONARY_BYTES = 110 * 2**10
DICTIONARY_RECORDS = 2000

# Zstandard magic numbers for skippable frames, the skippable frame that holds the dictionary, and data frames.
_SKIPPABLE_MAGIC = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_FRAME_HEADER = "<II"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_SAMPLE_BYTES = 16 * 2**10
_RECORD_SCHEMA = """archive string, offset long, record_id string, record_type string, page_id long, url string,
    payload_bytes long, payload_digest string, refers_to_record string, payload binary"""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
    dictionary_records: int = DICTIONARY_RECORDS,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response record and the others as revisit records. Null ids sort lowest, and duplicate rows produce duplicate
    records. Null html becomes an empty payload, a null url becomes ``about:blank``, and characters that are invalid in
    a URI are percent-encoded.

    The dictionary is trained on about ``dictionary_records`` records, truncated to 16 KB, and is omitted if there are
    too few to train on. Stored pages are never truncated, other columns are ignored, and empty input writes no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), text_bytes("html")
    )
    dictionary = _train_dictionary(pages, date, dictionary_records)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        header = (
            struct.pack(_FRAME_HEADER, _DICTIONARY_MAGIC, len(dictionary)) + dictionary
            if dictionary
            else b""
        )
        frames = (
            compressor.compress(_serialise_record(date, *page))
            for page in batches_to_rows(batches)
        )
        for chunk in iter_chunks(frames, archive_bytes):
            yield pa.record_batch({"archive": [b"".join(chain([header], chunk))]})

    _write_files(
        _with_originals(pages, min_revisit_bytes).mapInArrow(
            compress_partition, "archive binary"
        ),
        folder,
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records in ``folder``, each with its ``archive`` path and ``offset``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for revisit records, whose ``payload`` is
    null. A response whose payload doesn't match its declared digest raises an error.
    """

    def parse_files(files: Rows) -> Iterator[tuple]:
        for path, content in files:
            for offset, record in iter_records(content):
                if fields := _parse_record(record):
                    yield path, offset, *fields

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{EXTENSION}")
        .load(folder)
    )
    return map_rows(files.select("path", "content"), parse_files, _RECORD_SCHEMA)


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``read_archives`` without payloads, adding each revisit's original ``page_id`` as ``refers_to``."""
    records = checkpoint_result(read_archives(spark, folder).drop("payload"))
    responses = records.filter("record_type = 'response'")
    originals = checkpoint_result(
        responses.selectExpr(
            "record_id AS refers_to_record", "page_id AS refers_to"
        ).distinct()
    )
    revisits = records.filter("record_type = 'revisit'").join(
        originals, "refers_to_record", "left"
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def iter_records(archive: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed bytes of each record in an archive."""
    view = memoryview(archive)
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < len(view):
        magic, size = struct.unpack_from(_FRAME_HEADER, view, offset)
        if magic in _SKIPPABLE_MAGIC:
            offset += struct.calcsize(_FRAME_HEADER) + size
            if magic == _DICTIONARY_MAGIC:
                dictionary = archive[offset - size : offset]
                if dictionary.startswith(_FRAME_MAGIC):
                    dictionary = (
                        zstandard.ZstdDecompressor()
                        .decompressobj()
                        .decompress(dictionary)
                    )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        # Frames don't store their compressed size, so decompress in small chunks until the end of the frame.
        start = offset
        stream = decompressor.decompressobj()
        parts = []
        while not stream.eof:
            if not (chunk := view[offset : offset + 4096]):
                raise ValueError(
                    f"the archive ends inside the record at offset {start}"
                )
            parts.append(stream.decompress(chunk))
            offset += len(chunk)
        offset -= len(stream.unused_data)
        yield start, b"".join(parts)


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` page that each duplicate refers to, or null. The lookup holds only duplicated payloads."""
    page_key = F.struct("page_id", "url")
    hashed = pages.withColumn("content", F.unhex(F.sha2("bytes", 256)))
    duplicates = hashed.filter(F.length("bytes") >= min_bytes).groupBy("content")
    duplicates = checkpoint_result(
        duplicates.agg(F.max(page_key).alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    original = F.when(F.col("original") != page_key, F.col("original"))
    hashed = hashed.join(broadcast_if_small(duplicates), "content", "left")
    return hashed.select(*pages.columns, original.alias("original"))


def _train_dictionary(pages: DataFrame, date: str, n_records: int) -> bytes:
    candidates = pages.withColumn("draw", uniform_draw(["page_id", "url"]))
    candidates = candidates.filter(F.col("draw") < n_records / max(pages.count(), 1))
    truncated_cols = (
        F.substring(name, 1, _SAMPLE_BYTES).alias(name) for name in ("url", "bytes")
    )
    sample = (
        candidates.select("draw", "page_id", *truncated_cols)
        .orderBy("draw")
        .limit(n_records)
        .collect()
    )
    records = [
        _serialise_record(date, page_id, url, bytes(payload), None)
        for _, page_id, url, payload in sample
    ]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_files(archives: DataFrame, folder: str) -> None:
    """Write one file per row with Spark's writer, which supports any file system and discards failed task attempts.

    The text format writes bytes unchanged but appends a line separator, so an empty skippable frame is used for it.
    """
    empty_frame = struct.pack(_FRAME_HEADER, _SKIPPABLE_MAGIC[0], 0).decode("ascii")
    writer = archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(folder, compression="none", lineSep=empty_frame)

    output_folder = Folder(archives.sparkSession, folder)
    for name in output_folder.find("part-*.txt"):
        output_folder.rename(name, name.removesuffix(".txt") + EXTENSION)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URI_PUNCTUATION)


def _record_id(date: str, page_id: int | None, url: str | None, digest: str) -> str:
    """Return a deterministic record ID, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((date, page_id, url, digest))).urn}>"


def _serialise_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = _payload_digest(payload)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            date, original["page_id"], original["url"], digest
        )
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields, keyed by lower-case name, and its body."""
    header, _, body = message.partition(b"\r\n\r\n")
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_record(record: bytes) -> tuple | None:
    fields, body = _split_message(record)
    record_type = fields["warc-type"]
    if record_type not in ("response", "revisit"):
        return None
    http_fields, payload = _split_message(body[: int(fields["content-length"])])
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if record_type == "revisit":
        size = (
            int(http_fields["content-length"])
            if "content-length" in http_fields
            else None
        )
        payload = None
    else:
        size = len(payload)
        expected_digest = digest
        digest = _payload_digest(payload)
        if expected_digest not in ("", digest):
            raise ValueError(
                f"the payload of record {fields['warc-record-id']} doesn't match its digest"
            )
    page_id = int(fields["warc-page-id"]) if "warc-page-id" in fields else None
    url = fields["warc-target-uri"]
    refers_to = fields.get("warc-refers-to")
    return (
        fields["warc-record-id"],
        record_type,
        page_id,
        url,
        size,
        digest,
        refers_to,
        payload,
    )
