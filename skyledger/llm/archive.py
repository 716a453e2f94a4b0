"""Metadata and plain-text records derived from archived web responses.

For each WARC ``response`` record two new ones are made: a ``metadata`` record
with the response's headers, digest, title and links, and a ``conversion``
record with the page's text.  Both refer to the response by its record id, and
the metadata refers to the text, so each can be traced back to its source.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

RECORDS = ("record_id string, record_type string, refers_to string, target_uri string, "
           "source_digest string, block_digest string, block string, record binary")

# No tag reaches past the next "<", so a tag that is never closed costs no more than itself.
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|head)\b[^<>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
BREAK = re.compile(r"<(?:/?(?:p|div|h[1-6]|li|ul|ol|tr|table|section|article|header|footer|nav|main|aside"
                   r"|blockquote|pre|form|dl|dt|dd|title)|br|hr)\b[^<>]*>", re.I)
TAG = re.compile(r"</?[A-Za-z!?][^<>]*>")
TITLE = re.compile(r"<title\b[^<>]*>", re.I)
TITLE_END = re.compile(r"</title\b", re.I)
LINK = re.compile(r"<a\b[^<>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s<>]+))", re.S | re.I)
SPACES = re.compile(r"[^\S\n]+")
BREAKS = re.compile(r" ?\n[ \n]*")


def digest(block: bytes) -> str:
    """A digest as WARC headers state it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def page_text(page: str) -> str:
    """The visible text of a page, one line per block, without blank lines."""
    text = TAG.sub("", BREAK.sub("\n", SPACES.sub(" ", UNSEEN.sub(" ", page).replace("\n", " "))))
    return BREAKS.sub("\n", SPACES.sub(" ", html.unescape(text))).strip()


def page_title(page: str) -> str | None:
    start = TITLE.search(page)
    end = TITLE_END.search(page, start.end()) if start else None
    return page_text(page[start.end():end.start()]) if end else None


def split_message(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order and body of an HTTP message; all body if it
    has no header part."""
    head, gap, body = message.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"HTTP/"):
        return "", [], message
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(name.strip(), value.strip()) for name, _, value in (x.partition(":") for x in lines)], body


def decoded(body: bytes, headers: list[tuple[str, str]]) -> str:
    """The body's text in its declared character set, else in UTF-8."""
    declared = CHARSET.search(next((v for n, v in headers if n.lower() == "content-type"), ""))
    try:
        return body.decode(declared[1] if declared else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _record(kind: str, source: dict, record_id: str, content_type: str, block: str, **more: str) -> dict:
    content = block.encode("utf-8", "replace")
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Refers-To": source["record_id"] and f"<{source['record_id']}>",
              "WARC-Target-URI": source["target_uri"], "WARC-Date": source["date"], **more,
              "WARC-Block-Digest": digest(content), "Content-Type": content_type, "Content-Length": str(len(content))}
    head = "".join(f"{name}: {re.sub(r'[\r\n]+', ' ', value)}\r\n" for name, value in fields.items() if value)
    return {"record_id": record_id, "record_type": kind, "refers_to": source["record_id"],
            "target_uri": source["target_uri"], "source_digest": source["payload_digest"],
            "block_digest": fields["WARC-Block-Digest"], "block": block,
            "record": f"WARC/1.1\r\n{head}\r\n".encode("utf-8", "replace") + content + b"\r\n\r\n"}


def derived_pair(source: dict) -> list[dict]:
    """The metadata and the conversion record of one response."""
    status, headers, body = split_message(source["message"] or b"")
    page = decoded(body, headers)
    base = source["record_id"] or digest(source["message"] or b"")
    metadata_id, text_id = (uuid.uuid5(uuid.NAMESPACE_URL, f"{base}#{kind}").urn for kind in ("metadata", "conversion"))
    source = {**source, "payload_digest": source["payload_digest"] or digest(body)}
    metadata = {
        "status": status, "headers": headers, "payload_digest": source["payload_digest"], "conversion": text_id,
        "title": page_title(page),
        "links": [html.unescape(next(filter(None, found), "")) for found in LINK.findall(page)],
    }
    return [_record("metadata", source, metadata_id, "application/json", json.dumps(metadata, ensure_ascii=False)),
            _record("conversion", source, text_id, "text/plain", page_text(page))]


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for every row of ``responses``.

    Takes ``record_id``, ``target_uri``, ``date``, ``payload_digest`` and
    ``message``, the archived HTTP message.  Returns each new record's fields,
    its ``block`` as text and the whole serialized ``record``; records written
    one after the other are a valid WARC file.  Ids follow from the response's
    id, so a repeated run gives the same ones, and repeated rows repeat them.  A
    null message is an empty one; a missing digest is computed; other nulls
    stay null and their header is left out.
    """
    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sources = batch.astype(object).where(batch.notna(), None).to_dict("records")
            # A few pages at a time, as a page's records are larger than itself.
            for at in range(0, len(sources), 256):
                yield pd.DataFrame([r for source in sources[at:at + 256] for r in derived_pair(source)])

    return (responses.select("record_id", "target_uri", "date", "payload_digest", "message")
            .mapInPandas(derive, RECORDS))
