"""Web archives with dictionary-compressed records.

An archive is a ``.warc.zst`` file: a skippable frame that holds a Zstandard
dictionary, then one frame per record, each compressed with that dictionary.
The dictionary is built from a sample of the pages being archived, so that the
markup they share costs almost nothing in each record.  Pages whose payload was
archived before become ``revisit`` records without a payload.
"""

from __future__ import annotations

import io
import struct
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.sampling import hash_fraction
from pricelens.session import fresh_dir

# A dictionary frame's magic number, as the .warc.zst format fixes it.
DICTIONARY_MAGIC = 0x184D2A5D

# Payloads below this size are always stored in full.
MIN_REVISIT_BYTES = 100

# Pages the dictionary is built from, and its size.
SAMPLE_PAGES = 1_000
DICTIONARY_BYTES = 64 * 1024

# Compressed bytes of records after which a new archive file begins.
ARCHIVE_BYTES = 32 * 1024 * 1024

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:warc:page")


def payload_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    html_col: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``id``, ``url``, ``payload``, ``digest`` and ``refers_to`` of every page.

    ``refers_to`` is the smallest id with an equal payload, for other pages of at
    least ``min_revisit_bytes``.  Only digests that occur more than once take part in
    the join, as hash, length and id.  A null page is an empty payload; a null
    id never holds the payload that others refer to.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.encode(html_col, "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = (rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
             .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("pages"))
             .where("pages > 1").drop("pages"))
    return rows.join(first, "digest", "left").select(
        "id", "url", "payload", "digest",
        F.when(F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")),
               F.col("first")).alias("refers_to"))


def build_dictionary(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                     sample_pages: int = SAMPLE_PAGES, size: int = DICTIONARY_BYTES) -> bytes:
    """A Zstandard dictionary from about ``sample_pages`` pages chosen by the hash of
    their id.  Too few or too small pages for training give a dictionary of their
    raw content; it may be empty."""
    import zstandard as zstd
    kept = pages.where(F.length(html_col) > 0)
    share = sample_pages / max(1, kept.count())
    rows = kept.where(hash_fraction(id_col) < share).select(F.encode(html_col, "UTF-8").alias("html")).collect()
    samples = sorted({bytes(row.html) for row in rows})
    try:
        return zstd.train_dictionary(size, samples).as_bytes()
    except (zstd.ZstdError, ValueError):
        return b"".join(samples)[:size]


def _headers(first_line: str, fields: list[tuple[str, object]]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields)]
    return "\r\n".join([*lines, "", ""]).encode("utf-8", "replace")


def _record_id(page_id) -> str:
    return f"<urn:uuid:{uuid.uuid5(_RECORD_SPACE, str(page_id))}>"


def page_record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record: the HTTP response, or its header alone for a revisit."""
    http = _headers("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"),
                                        ("Content-Length", len(payload))])
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", _record_id(page_id)), ("WARC-Date", date),
              ("WARC-Target-URI", " ".join((url or "about:blank").split())),
              ("WARC-Payload-Digest", f"sha256:{digest}"), ("WARC-Page-ID", "" if page_id is None else page_id)]
    if refers_to is not None:
        fields += [("WARC-Profile", _REVISIT_PROFILE), ("WARC-Refers-To", _record_id(refers_to)),
                   ("WARC-Refers-To-Page-ID", refers_to)]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    return _headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def write_files(batches, out_dir: str, dictionary: bytes, date: str, archive_bytes: int):
    """Writes batches of records as archives and yields each file's path, number of
    records and size.  A file ends with the record that reaches ``archive_bytes``, so
    every file holds at least one."""
    import zstandard as zstd
    from pyarrow import fs
    target, folder = fs.FileSystem.from_uri(out_dir)
    target.create_dir(folder, recursive=True)
    data = zstd.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstd.ZstdCompressor(level=3, dict_data=data, write_checksum=True).compress
    start = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
    rows = (row for batch in batches for row in _rows(batch))
    row = next(rows, None)
    while row is not None:
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        count = size = 0
        with target.open_output_stream(f"{folder}/{name}", compression=None) as out:
            out.write(start)
            while row is not None and (count == 0 or size < archive_bytes):
                frame = compress(page_record(*row, date))
                out.write(frame)
                count, size = count + 1, size + len(frame)
                row = next(rows, None)
        yield pa.RecordBatch.from_pydict(
            {"path": [f"{out_dir}/{name}"], "records": pa.array([count], pa.int64()),
             "bytes": pa.array([len(start) + size], pa.int64())})


def write_archives(records: DataFrame, out_dir: str, dictionary: bytes, date: str = "1970-01-01T00:00:00Z",
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes the rows of ``payload_records`` as archives under ``out_dir``, which every
    executor must reach, and returns their ``path``, ``records`` and ``bytes``.

    Every file name is new, so a task that runs again leaves its first attempt's
    files unlisted instead of mixing with them.
    """
    return records.select("id", "url", "payload", "digest", "refers_to").mapInArrow(
        lambda batches: write_files(batches, out_dir, dictionary, date, archive_bytes),
        "path string, records long, bytes long")


def _rows(batch: pa.RecordBatch):
    """Rows of a batch as Python tuples, a few at a time."""
    for start in range(0, batch.num_rows, 256):
        yield from zip(*(column.to_pylist() for column in batch.slice(start, 256).columns))


def read_records(archive: bytes):
    """Header fields, HTTP header fields and payload of every record of an archive."""
    import zstandard as zstd
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("not a .warc.zst archive: the leading dictionary frame is missing")
    data = zstd.ZstdCompressionDict(archive[8:8 + size]) if size else None
    stream = io.BufferedReader(zstd.ZstdDecompressor(dict_data=data).stream_reader(
        memoryview(archive)[8 + size:], read_across_frames=True), 1 << 20)
    while stream.readline():
        fields = _read_fields(stream)
        block = io.BytesIO(stream.read(int(fields["Content-Length"])))
        block.readline()
        http = _read_fields(block)
        stream.read(4)
        yield fields, http, block.read()


def _read_fields(stream) -> dict[str, str]:
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8").partition(": ")
        fields[name.rstrip(":")] = value
    return fields


def read_archives(spark: SparkSession, paths: list[str], id_type: str = "long") -> DataFrame:
    """Every record of the archives: ``id``, ``url``, ``record_type``, ``digest``,
    ``payload_bytes`` (of the full payload, also for revisits), ``refers_to`` and
    ``payload`` (null for revisits).  Raises when a stored payload does not
    match its digest."""
    schema = (f"id {id_type}, url string, record_type string, digest string, payload_bytes long, "
              f"refers_to {id_type}, payload binary")
    if not paths:
        return spark.createDataFrame([], schema)

    def parse(batches):
        import hashlib
        for batch in batches:
            for content in batch.column("content"):
                rows: list[tuple] = []
                held = 0
                for fields, http, payload in read_records(content.as_py()):
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    stored = fields["WARC-Type"] == "response"
                    if stored and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
                    rows.append((fields["WARC-Page-ID"] or None, fields["WARC-Target-URI"], fields["WARC-Type"],
                                 digest, int(http["Content-Length"]), fields.get("WARC-Refers-To-Page-ID"),
                                 payload if stored else None))
                    held += len(payload)
                    if held > 8 << 20:
                        yield _batch(rows)
                        rows, held = [], 0
                yield _batch(rows)

    texts = schema.replace(f"id {id_type}", "id string").replace(f"refers_to {id_type}", "refers_to string")
    return (spark.read.format("binaryFile").load(paths).select("content").mapInArrow(parse, texts)
            .withColumns({"id": F.col("id").cast(id_type), "refers_to": F.col("refers_to").cast(id_type)}))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"id": pa.string(), "url": pa.string(), "record_type": pa.string(), "digest": pa.string(),
             "payload_bytes": pa.int64(), "refers_to": pa.string(), "payload": pa.binary()}
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def archive_pages(pages: DataFrame, out_dir: str | None = None, id_col: str = "page_id",
                  url_col: str = "url", html_col: str = "html", **limits) -> DataFrame:
    """Archives every page and returns the archives' records as read back.

    ``out_dir`` defaults to a new folder under the session's shared work folder.  The
    list of files (one row for each 32 MB) is the only thing the driver holds.
    """
    spark = pages.sparkSession
    out_dir = out_dir or fresh_dir(spark, "warc")
    dictionary = build_dictionary(pages, id_col, html_col)
    written = write_archives(payload_records(pages, id_col, url_col, html_col), out_dir, dictionary, **limits)
    paths = [row.path for row in written.select("path").collect()]
    return read_archives(spark, paths, pages.schema[id_col].dataType.simpleString())

