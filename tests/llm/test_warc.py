import hashlib

import pyarrow as pa
import pytest

from pricelens.llm import warc
from tests.llm.rows import prose


def test_archives_return_every_page(spark):
    page = "<html>" + prose(1, 60) + "</html>"
    rows = [(5, "http://a/1", page), (3, "http://a/2", page), (9, None, page), (1, "u", None), (2, "u", ""),
            (4, "line\r\nbreak", "short"), (6, "u", "short"), (7, "ü", "é" * 40_000),
            (None, "n", page), (3, "http://a/2", page)]
    rows += [(i, f"http://b/{i}", f"<html><body>{prose(i, 30)}</body></html>") for i in range(20, 220)]
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows],
                                  "page_id long, url string, html string, payload string, digest string")
    got = warc.archive_pages(pages, archive_bytes=4_000).collect()
    assert len(got) == len(rows)
    html = {i: (h or "").encode() for i, _, h in rows}
    for r in got:
        data = html[r.id]
        revisit = data == page.encode() and r.id != 3
        assert (r.digest, r.payload_bytes) == (hashlib.sha256(data).hexdigest(), len(data))
        assert (r.record_type, r.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert (r.payload is None) if revisit else (bytes(r.payload) == data)
    assert warc.archive_pages(pages.where("page_id = -1")).count() == 0


def test_dictionary_frame_leads_and_records_are_separate_frames():
    import zstandard as zstd
    digest = hashlib.sha256(b"<p>x</p>").hexdigest()
    record = warc.page_record(1, "http://a", b"<p>x</p>", digest, None, "2024-01-01T00:00:00Z")
    dictionary = b"WARC/1.1\r\nWARC-Type: response"
    data = zstd.ZstdCompressionDict(dictionary)
    frame = zstd.ZstdCompressor(dict_data=data).compress(record)
    start = warc.DICTIONARY_MAGIC.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little")
    archive = start + dictionary + frame * 3
    assert [payload for _, _, payload in warc.read_records(archive)] == [b"<p>x</p>"] * 3
    assert zstd.ZstdDecompressor(dict_data=data).decompress(frame) == record


@pytest.mark.parametrize("archive_bytes, files", [(0, 5), (1, 5), (1 << 20, 1)])
def test_every_archive_holds_a_record(tmp_path, archive_bytes, files):
    batch = pa.RecordBatch.from_pydict({
        "id": [1, 2, 3, 4, 5], "url": ["http://a"] * 5, "payload": [b"x" * 300] * 5, "digest": ["00"] * 5,
        "refers_to": pa.array([None] * 5, pa.int64())})
    dictionary = b"<html><body>" * 50
    written = pa.Table.from_batches(warc.write_files([batch], str(tmp_path), dictionary, "2024-01-01T00:00:00Z",
                                                     archive_bytes)).to_pylist()
    assert [w["records"] for w in written] == [5 // files] * files
    assert len(list(tmp_path.iterdir())) == files
    for w in written:
        with open(w["path"], "rb") as file:
            data = file.read()
        assert len(data) == w["bytes"]
        assert [payload for _, _, payload in warc.read_records(data)] == [b"x" * 300] * w["records"]
