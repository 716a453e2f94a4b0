"""Records derived from small made-up responses."""

from __future__ import annotations

import json
import time

from skyledger.llm import archive

RESPONSES = "record_id string, target_uri string, date string, payload_digest string, message binary, block string"
PAGE = """<!DOCTYPE html><html><head><title>A &amp; B</title><style>p {}</style></head>
<body><!-- hidden <p>no</p> --><h1>Über   uns</h1><p>One<br>two &lt;3 <a class=x href="/a?b=1&amp;c=2">link</a>
goes on</p><script>if (a < b) { "</p>" }</script><a href='/d'>last</a> 1 < 2</body></html>"""


def parsed(record):
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    assert version == "WARC/1.1"
    fields = dict(line.split(": ", 1) for line in lines)
    block, end = rest[:int(fields["Content-Length"])], rest[int(fields["Content-Length"]):]
    assert end == b"\r\n\r\n" and fields["WARC-Block-Digest"] == archive.digest(block)
    return fields, block.decode()


def test_records_are_linked_to_their_source(spark):
    message = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Note: a: b\r\n\r\n" + PAGE).encode("latin-1")
    rows = [("urn:1", "http://a/", "2024-01-01T00:00:00Z", "sha1:GIVEN", message, "clash")]
    records = {r.record_type: r for r in archive.derive_records(spark.createDataFrame(rows, RESPONSES)).collect()}
    metadata, text = records["metadata"], records["conversion"]
    for record in records.values():
        fields, block = parsed(record.record)
        assert fields["WARC-Refers-To"] == "<urn:1>" and record.refers_to == "urn:1"
        assert fields["WARC-Target-URI"] == "http://a/" and record.source_digest == "sha1:GIVEN"
        assert fields["WARC-Record-ID"] == f"<{record.record_id}>" and block == record.block
    assert text.block == "Über uns\nOne\ntwo <3 link goes on\nlast 1 < 2"
    found = json.loads(metadata.block)
    assert found["title"] == "A & B" and found["links"] == ["/a?b=1&c=2", "/d"]
    assert found["headers"] == [["Content-Type", "text/html; charset=latin-1"], ["X-Note", "a: b"]]
    assert found["conversion"] == text.record_id and found["payload_digest"] == "sha1:GIVEN"


def test_odd_messages(spark):
    rows = [("urn:1", None, None, None, None, ""), ("urn:1", None, None, None, None, ""), (None, "u", "d", None, b"no header", ""),
            ("urn:2", "u\r\nInjected: x", "d", None, b"HTTP/1.1 200 OK\r\nContent-Type: a; charset=none\r\n\r\n\xff<p>" + b"x" * 10 ** 6, "")]
    records = archive.derive_records(spark.createDataFrame(rows, RESPONSES)).collect()
    assert len(records) == 8 and len({r.record_id for r in records}) == 6
    texts = sorted(r.block for r in records if r.record_type == "conversion")
    assert texts[:3] == ["", "", "no header"] and len(texts[3]) == 10 ** 6 + 2
    assert all("Injected" not in parsed(r.record)[0] for r in records)
    assert archive.derive_records(spark.createDataFrame([], RESPONSES)).count() == 0


def test_tags_that_are_never_closed_cost_little():
    for part in ("<a ", "<!", "<script", "<title>", "<a href", "</", "<p"):
        started = time.process_time()
        page = part * (10 ** 6 // len(part))
        archive.derived_pair({"record_id": "urn:1", "target_uri": "u", "date": "d", "payload_digest": None, "message": page.encode()})
        assert time.process_time() - started < 2, part


def test_a_response_without_an_id_is_not_referred_to():
    source = {"record_id": None, "target_uri": "u", "date": "d", "payload_digest": None, "message": b"text"}
    assert all("WARC-Refers-To" not in parsed(r["record"])[0] for r in archive.derived_pair(source))
