"""Web archives as seekable Zstandard bundles: records in independent frames, found through an index."""

from __future__ import annotations

import base64
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch, open_files

FRAME_BYTES = 1 << 20
#: Payloads shorter than this are stored again each time.
LEAST_REVISIT = 1000
#: Magic numbers of the Zstandard seekable format: of the skippable frame with the seek table, and of its footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1


def warc_record(page: dict, payload: bytes) -> bytes:
    """A response record, or a revisit record whose HTTP header still tells the length of the payload."""
    revisit = page["refers_to"] is not None
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    url = "".join(c for c in page["url"] or "" if c > " ")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        f"WARC-Target-URI: {url}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        *[f"WARC-Refers-To: <urn:page:{page['refers_to']}>"] * revisit,
        *["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] * revisit,
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields of a record, the length its HTTP header gives for the payload, and the payload it holds."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(line[16:]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    return fields, length, payload


class BundleWriter:
    """Writes records into frames of about ``FRAME_BYTES`` and ends the file with the table of frames."""

    def __init__(self, stream):
        import zstandard

        self.stream, self.compressor = stream, zstandard.ZstdCompressor(level=3)
        self.frame, self.filled, self.frames = [], 0, []

    def add(self, record: bytes) -> tuple[int, int]:
        """Add a record; returns its frame and its offset in the frame's content."""
        if self.filled and self.filled + len(record) > FRAME_BYTES:
            self.flush()
        place = len(self.frames), self.filled
        self.frame.append(record)
        self.filled += len(record)
        return place

    def flush(self) -> None:
        """End the current frame."""
        packed = self.compressor.compress(b"".join(self.frame))
        self.stream.write(packed)
        self.frames.append((len(packed), self.filled))
        self.frame, self.filled = [], 0

    def close(self) -> None:
        """Write the last frame and the seek table."""
        if self.frame:
            self.flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.stream.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.stream.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, stream):
        self.stream = stream
        size = stream.size()
        stream.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", stream.read(9))
        if magic != SEEKABLE:
            raise ValueError("not a seekable Zstandard file")
        stream.seek(size - 9 - 8 * count)
        self.starts = [0]
        for packed, _ in struct.iter_unpack("<II", stream.read(8 * count)):
            self.starts.append(self.starts[-1] + packed)

    def frame(self, number: int) -> bytes:
        """The content of one frame."""
        import zstandard

        self.stream.seek(self.starts[number])
        return zstandard.ZstdDecompressor().decompress(self.stream.read(self.starts[number + 1] - self.starts[number]))


def write_archives(pages: DataFrame, scratch: Scratch) -> DataFrame:
    """Write a record for every page; returns the index: ``page_id``, ``file``, ``frame``, ``at`` and ``size`` of each record.

    Each task writes files of its own under new names. Only the files that the
    index names count, so a task that ran twice does no harm.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.octet_length(payload).alias("size"), F.sha1(payload.cast("binary")).alias("digest"))
    repeated = digests.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    repeated = scratch.keep(repeated.where("n > 1").select("digest", "original"), "repeated")
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest")).join(repeated, "digest", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    rows = rows.select("page_id", "url", "digest", refers_to.alias("refers_to"), "html")
    folder = f"{scratch.path}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_files(folder)
        files.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        writer, index, id_kind = None, [], None
        for batch in batches:
            id_kind = batch["page_id"].type
            fields = batch.select(["page_id", "url", "digest", "refers_to"]).to_pylist()
            for page, html in zip(fields, batch["html"], strict=True):
                writer = writer or BundleWriter(files.open_output_stream(f"{path}/{name}", compression=None))
                record = warc_record(page, html.as_py().encode())
                index.append((page["page_id"], name, *writer.add(record), len(record)))
        if writer:
            writer.close()
            kinds = [id_kind, pa.string(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*index, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "file", "frame", "at", "size"])

    return scratch.keep(rows.mapInArrow(write, f"page_id {pages.schema['page_id'].dataType.simpleString()}, file string, frame long, at long, size long"), "index")


def read_archives(index: DataFrame, folder: str, id_type: str) -> DataFrame:
    """Read the records that ``index`` names: ``page_id``, payload length and SHA-1, record type and ``refers_to``.

    Files are dealt out over the tasks, and each is opened once. Each frame is read and unpacked once. The payload of a response is hashed again and compared with its record's digest.
    """
    frames = index.groupBy("file", "frame").agg(F.collect_list(F.struct("at", "size")).alias("records"))
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frames = frames.repartition(tasks, "file").sortWithinPartitions("file", "frame")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        files, path = open_files(folder)
        name, bundle = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] != name:
                    name, bundle = row["file"], BundleReader(files.open_input_file(f"{path}/{row['file']}"))
                content, found = bundle.frame(row["frame"]), []
                for r in row["records"]:
                    fields, length, payload = parse_record(content[r["at"] : r["at"] + r["size"]])
                    digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
                    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"payload of {fields['WARC-Record-ID']} in {name} is damaged")
                    ids = [fields.get(f, "")[10:-1] or None for f in ("WARC-Record-ID", "WARC-Refers-To")]
                    found.append((ids[0], length, digest, fields["WARC-Type"], ids[1]))
                kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
                names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names=names)

    records = frames.mapInArrow(read, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string")
    return records.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def read_page(index: DataFrame, folder: str, page_id: object) -> tuple[dict[str, str], bytes] | None:
    """The header fields and payload of one page, from the one frame that holds it; None if the index lacks the page.

    A page that refers to another with the same payload takes that one's.
    """
    row = index.where(F.col("page_id").cast("string") == str(page_id)).first()
    if row is None:
        return None
    files, path = open_files(folder)
    with files.open_input_file(f"{path}/{row['file']}") as stream:
        content = BundleReader(stream).frame(row["frame"])
    fields, _, payload = parse_record(content[row["at"] : row["at"] + row["size"]])
    if fields["WARC-Type"] == "revisit":
        original = read_page(index, folder, fields["WARC-Refers-To"][10:-1])
        payload = original[1] if original else payload
    return fields, payload


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives and read them back: one row per page.

    Takes ``page_id``, ``url`` and ``html`` (null: an empty payload); further columns
    are ignored. Of records with equal payloads of at least 1000 bytes, those of the
    largest ``page_id`` hold it and the others refer to it. An empty table gives no rows.
    """
    scratch = Scratch(pages.sparkSession, "archives")
    index = write_archives(pages, scratch)
    return read_archives(index, f"{scratch.path}/archives", pages.schema["page_id"].dataType.simpleString())
