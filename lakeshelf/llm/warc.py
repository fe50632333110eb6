"""Web archives in WARC format, compressed with Zstandard and a dictionary.

An archive starts with a skippable frame that holds the dictionary; every record is a frame
of its own. Archives are written by Spark's text writer, so task retries leave no partial
files and any shared file system works: each row is a frame, and the line separator is an
empty skippable frame, which readers pass over.

Of records with equal payloads of at least ``MIN_REVISIT`` bytes, the one with the largest
page_id is a response and the others revisit it. Rows that share that page_id and payload are
all responses. Null html is an empty payload.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.components import saved
from lakeshelf.workspace import new_workspace

MIN_REVISIT = 1000
#: An archive ends after this many compressed bytes or rows, whichever comes first.
ARCHIVE_BYTES, ARCHIVE_ROWS = 256 << 20, 20_000
DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
FRAME_MAGIC = (0xFD2FB528).to_bytes(4, "little")
EMPTY_FRAME = (0x184D2A50).to_bytes(4, "little") + bytes(4)
#: Records that the dictionary of an archive is trained on, and its size in bytes.
SAMPLE_RECORDS, DICTIONARY_BYTES = 100, 16_384
#: The sample ends early where its records are long.
SAMPLE_BYTES = 16 << 20


def with_revisits(pages: DataFrame) -> DataFrame:
    """The pages with ``refers_to``: for a repeated payload, the page that holds it.

    A page_id may occur on many rows, with equal or different html; every row stays one row.
    The repeated payloads are saved before they meet their pages, so that the pages of a very
    common payload can be split over several tasks.
    """
    payload = F.when(F.octet_length("html") >= MIN_REVISIT, F.sha2(F.col("html").cast("binary"), 256))
    named = pages.select("page_id", "url", "html", payload.alias("payload"))
    held = named.where(F.octet_length("html") >= MIN_REVISIT).select("page_id", "payload").distinct()
    repeated = held.groupBy("payload").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    repeated = saved(repeated.where("n > 1").drop("n"))
    revisits = held.join(repeated, "payload").where("page_id != refers_to")
    return named.join(revisits, ["page_id", "payload"], "left").select("page_id", "url", "html", "refers_to")


def _record(page_id: int | None, url: str | None, html: bytes, refers_to: int | None, date: str) -> bytes:
    """A WARC record; a revisit has no block, but the digest and length of the payload."""
    block = b"" if refers_to is not None else html
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(html).hexdigest()}",
        "WARC-Payload-Length": str(len(html)),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _sample(records: Iterator[bytes]) -> list[bytes]:
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    return sample


def _dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Trained on the sample, or its first bytes where that is too small to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample)
    except zstandard.ZstdError:
        start = b"".join(sample)[:DICTIONARY_BYTES].ljust(8, b"\n")
        return zstandard.ZstdCompressionDict(start, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archives(
    pages: DataFrame, path: str, max_bytes: int = ARCHIVE_BYTES, max_rows: int = ARCHIVE_ROWS
) -> None:
    """Write one record per row of ``pages (page_id, url, html)``, in archives of bounded size.

    The writer starts a new file every ``max_rows`` rows. An archive that reaches ``max_bytes``
    earlier is filled up with empty rows, so that the next one starts with its own dictionary.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches):
        records = (
            _record(page_id.as_py(), url.as_py(), html.as_buffer().to_pybytes() if html.is_valid else b"", refers.as_py(), date)
            for batch in batches
            for page_id, url, html, refers in zip(*batch.columns, strict=True)
        )
        while sample := _sample(islice(records, min(SAMPLE_RECORDS, max_rows - 1))):
            dictionary = _dictionary(sample)
            content = dictionary.as_bytes()
            yield _rows([DICTIONARY_MAGIC + len(content).to_bytes(4, "little") + content], ["frame"])
            compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
            rows, size = 1, 0
            left = chain(sample, records)
            while rows < max_rows and (rows <= len(sample) or size < max_bytes):
                record = next(left, None)
                if record is None:
                    return
                frame = compressor.compress(record)
                rows, size = rows + 1, size + len(frame)
                yield _rows([frame], ["frame"])
            yield _rows([b""] * (max_rows - rows), ["frame"])

    (
        with_revisits(pages)
        .mapInArrow(frames, "frame binary")
        .select(F.col("frame").cast("string"))
        .write.option("lineSep", EMPTY_FRAME.decode("latin-1"))
        .option("maxRecordsPerFile", max_rows)
        .text(path)
    )


def _rows(frames: list[bytes], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names)


def frames_of(archive: memoryview) -> Iterator[tuple[bytes, memoryview]]:
    """(magic number, whole frame) of each frame; a damaged tail raises ``ValueError``."""
    at = 0
    while at < len(archive):
        magic, start = bytes(archive[at : at + 4]), at
        if magic == FRAME_MAGIC:
            flags = archive[at + 4]
            single = flags >> 5 & 1
            at += 5 + (not single) + (0, 1, 2, 4)[flags & 3] + (single, 2, 4, 8)[flags >> 6]
            last = False
            while not last:
                head = int.from_bytes(archive[at : at + 3], "little")
                last, kind = bool(head & 1), head >> 1 & 3
                at += 3 + (1 if kind == 1 else head >> 3)
                if at > len(archive):
                    raise ValueError("the archive ends inside a frame")
            at += 4 * (flags >> 2 & 1)
        elif magic[1:] == EMPTY_FRAME[1:4] and magic[0] >> 4 == 5:
            at += 8 + int.from_bytes(archive[at + 4 : at + 8], "little")
        else:
            raise ValueError(f"no frame starts at byte {at}")
        if at > len(archive):
            raise ValueError("the archive ends inside a frame")
        yield magic, archive[start:at]


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers, with names in lower case, and block of a record; ``ValueError`` says what is
    wrong with it.

    The digest is compared where the block is the payload; an HTTP response has headers first.
    """
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not gap or not re.fullmatch(r"WARC/1\.[01]", version):
        raise ValueError("no WARC version line")
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ValueError(f"missing {', '.join(sorted(missing))}")
    length = headers["content-length"]
    if not length.isdecimal() or rest[int(length) :] != b"\r\n\r\n":
        raise ValueError("Content-Length does not fit the block")
    block = rest[: int(length)]
    plain = headers["warc-type"] == "response" and not headers.get("content-type", "").startswith("application/http")
    kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if plain and kind.lower() == "sha1":
        own = hashlib.sha1(block)
        if digest.lower() not in (own.hexdigest(), b32encode(own.digest()).decode().lower()):
            raise ValueError("the payload does not fit its digest")
    return headers, block


def _read(archive: memoryview) -> Iterator[tuple]:
    """(headers, block, problem) of each record; damage is reported in a row of its own."""
    decompressor = zstandard.ZstdDecompressor()
    frames = frames_of(archive)
    first = True
    while True:
        try:
            magic, frame = next(frames)
            if magic == DICTIONARY_MAGIC and first:
                content = bytes(frame[8:])
                if content.startswith(FRAME_MAGIC):  # a dictionary may be compressed itself
                    content = decompressor.decompressobj().decompress(content)
                dictionary = zstandard.ZstdCompressionDict(content)
                decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
            elif magic == FRAME_MAGIC:  # its header need not tell the size
                yield *parse_record(decompressor.decompressobj().decompress(frame)), None
            first = False
        except StopIteration:
            return
        except (ValueError, zstandard.ZstdError) as error:
            yield {}, b"", str(error)


def read_archives(spark: SparkSession, path: str, blocks: bool = True) -> DataFrame:
    """One row per record: ``page_id, record_type, refers_to, url, payload_bytes,
    payload_digest, block`` and ``problem``, which is null for valid records.

    ``blocks=False`` checks the blocks but leaves the column null.
    """

    def page(reference: str) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", reference)
        return int(found[1]) if found else None

    def read(batches):
        for batch in batches:
            for content in batch.column(0):
                records, size = [], 0
                for headers, block, problem in _read(memoryview(content.as_buffer())):
                    get = headers.get
                    length = get("warc-payload-length", get("content-length"))
                    records.append(
                        (
                            page(get("warc-record-id", "")),
                            get("warc-type"),
                            page(get("warc-refers-to", "")),
                            get("warc-target-uri"),
                            int(length) if length else None,
                            get("warc-payload-digest", "").removeprefix("sha1:") or None,
                            block if blocks else None,
                            problem,
                        )
                    )
                    size += len(block)
                    if size > 8 << 20:
                        yield _record_rows(records)
                        records, size = [], 0
                yield _record_rows(records)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(
        read,
        "page_id long, record_type string, refers_to long, url string, payload_bytes long, "
        "payload_digest string, block binary, problem string",
    )


def _record_rows(records: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary(), pa.string())
    names = ("page_id", "record_type", "refers_to", "url", "payload_bytes", "payload_digest", "block", "problem")
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in records], t) for i, t in enumerate(types)], list(names)
    )


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and list the records read back."""
    path = new_workspace(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_archives(spark, path, blocks=False).drop("block")
