"""Archives: what is written is read back, in segments, chunks and revisits."""

import gzip
import hashlib
import os

import pytest

from paperlens.llm.web_archive import archive_index, http_payload, read_archives, write_archives

SHARED = "<p>" + "shared é text " * 20 + "</p>"


def pages(spark):
    rows = [(5, "http://a/x y", SHARED), (3, "http://b", SHARED), (9, "http://c", SHARED), (1, "http://d", "short"),
            (2, "http://e", "short"), (4, "http://f", None), (6, None, ""), (7, "http://g", "WARC/1.1\r\n\r\n\r\nx\n" * 30),
            (8, "http://h", "漢字\r\n" * 60000), (10, "http://i", "x" * 100), (11, "http://j", "x" * 100)]
    return rows, spark.createDataFrame(rows, "page_id long, url string, html string")


def test_the_index_lists_every_page(spark, scratch_dir):
    rows, table = pages(spark)
    path = os.path.join(scratch_dir, "archives")
    write_archives(table.repartition(3), path)
    out = {r.page_id: r for r in archive_index(spark, path).collect()}
    first = {}
    for i, _, html in sorted(rows):
        payload = (html or "").encode()
        r = out[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        origin = first.setdefault(payload, i) if len(payload) >= 100 else i
        assert (r.record_type, r.refers_to) == (("response", None) if origin == i else ("revisit", origin))
    assert len(out) == len(rows)


def test_payloads_come_back_whole(spark, scratch_dir):
    rows, table = pages(spark)
    path = os.path.join(scratch_dir, "archives")
    write_archives(table, path, segment_bytes=700)
    back = [bytes(r.payload) for r in read_archives(spark, path).where("type = 'response'").collect()]
    assert sorted(set(back)) == sorted({(html or "").encode() for _, _, html in rows})


def test_foreign_archives(spark, scratch_dir):
    def record(fields, block):
        head = "\r\n".join(["WARC/1.0", *(f"{k}: {v}" for k, v in fields.items()), f"Content-Length: {len(block)}"])
        return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    message = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3;x=y\r\nabc\r\nA\r\n0123456789\r\n0\r\n\r\n"
    parts = [message[:20], message[20:50], message[50:]]
    whole = [record({"WARC-Type": "response" if i == 0 else "continuation", "WARC-Record-ID": f"<r{i}>",
                     "WARC-Segment-Number": i + 1} | ({"WARC-Segment-Origin-ID": "<r0>"} if i else {})
                    | ({"WARC-Segment-Total-Length": len(message)} if i == 2 else {}), part)
             for i, part in enumerate(parts)]
    torn = record({"WARC-Type": "response", "WARC-Record-ID": "<t>", "WARC-Segment-Number": 1}, b"HTTP/1.1 200 OK\r\n\r\n")
    for name, content in (("a", whole[2] + whole[0]), ("b", torn + whole[1])):
        with gzip.open(os.path.join(scratch_dir, f"{name}.warc.gz"), "wb") as file:
            file.write(content)
    out = {r.record_id: r.payload for r in read_archives(spark, scratch_dir).collect()}
    assert out == {"<r0>": b"abc0123456789", "<t>": None}


def test_a_short_chunk_is_an_error():
    with pytest.raises(ValueError):
        http_payload(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n9\r\nabc")


def test_an_empty_table_gives_an_empty_index(spark, scratch_dir):
    path = os.path.join(scratch_dir, "archives")
    write_archives(pages(spark)[1].limit(0), path)
    assert archive_index(spark, path).count() == 0
