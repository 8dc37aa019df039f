"""Derivative records of web archives: metadata and plain text made from responses.

Every response record gives a ``metadata`` record (JSON with the source's headers, title and
links) and a ``conversion`` record (plain text).  Both name the response in
WARC-Refers-To, keep its target URI and date, and carry digests of their own blocks; the
metadata also keeps the digests of the source.
"""

from __future__ import annotations

from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from html import unescape
import json
import re
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.DOTALL | re.IGNORECASE)
_TAG = re.compile(r"</?([a-zA-Z!?]\w*)")
#: The rest of a tag; a ``>`` between quotes doesn't end it.
_REST = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
_TITLE_END = re.compile("</title", re.IGNORECASE)
_LINK = re.compile(r"""\bhref\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Elements that begin and end a line of text.
_BLOCKS = set("address article aside blockquote br dd div dl dt figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table td th title tr ul".split())

_FIELDS = "page_id long, warc_type string, record_id string, refers_to string, target_uri string, headers map<string,string>, block string"


def digest(block: bytes) -> str:
    """The labelled digest that archives use."""
    return f"sha1:{b32encode(sha1(block).digest()).decode()}"


def read_page(html: str) -> tuple[str | None, list[str], str]:
    """The title, the links and the visible text of a page, read once from start to end.

    The text has one line per block element and no blank lines."""
    html = _HIDDEN.sub(" ", html)
    parts, links, title, named, paired = [], [], None, False, True
    at, start = 0, html.find("<")
    while start >= 0:
        tag = _TAG.match(html, start)
        if not tag:
            start = html.find("<", start + 1)
            continue
        rest = _REST.match(html, tag.end()) if paired else None
        paired = bool(rest)  # behind a quote without its pair, quotes no longer hide a ">"
        end = rest.end() if rest else html.find(">", start) + 1
        if not end:
            break  # no tag is closed from here on
        name = tag[1].lower()
        parts.append(html[at:start] + "\n" * (name in _BLOCKS))
        if html[start + 1] != "/":
            if name == "a" and (link := _LINK.search(html, tag.end(), end)):
                links.append(unescape(next(filter(None, link.groups()), "")))
            elif name == "title" and not named:
                named, close = True, _TITLE_END.search(html, end)
                title = " ".join(unescape(html[end:close.start()]).split()) if close else None
        at, start = end, html.find("<", end)
    text = unescape("".join([*parts, html[at:]]))
    return title, links, "\n".join(filter(None, (" ".join(line.split()) for line in text.split("\n"))))


def _record(kind: str, uri: str | None, date: str | None, content_type: str, block: str, identity: str, **more: str) -> dict:
    data = block.encode()
    headers = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{kind} {identity}')}>", "WARC-Date": date,
               "WARC-Target-URI": uri, "Content-Type": content_type, "WARC-Block-Digest": digest(data), "Content-Length": str(len(data)), **more}
    headers = {name: value for name, value in headers.items() if value is not None}
    return {"warc_type": kind, "record_id": headers["WARC-Record-ID"], "refers_to": headers.get("WARC-Refers-To"), "target_uri": uri,
            "headers": list(headers.items()), "block": block}


def _responses(rows: list[dict], date: str) -> list[dict]:
    out = []
    for row in rows:
        html, uri = row["html"] or "", row["url"] or ""
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html.encode())}\r\n\r\n"
        out.append({"page_id": row["page_id"]} | _record("response", uri, date, "application/http; msgtype=response", head + html,
                                                         f"{row['page_id']} {uri}", **{"WARC-Payload-Digest": digest(html.encode())}))
    return out


def _derivatives(rows: list[dict]) -> list[dict]:
    out = []
    for row in rows:
        source, (http, _, html) = dict(row["headers"] or ()), (row["block"] or "").partition("\r\n\r\n")
        title, links, text = read_page(html)
        status, *lines = http.split("\r\n")
        about = {"source_headers": source, "http_status": status, "http_headers": [[name, value.strip()] for name, colon, value in (x.partition(":") for x in lines) if colon],
                 "title": title, "links": links}
        common = (row["target_uri"], source.get("WARC-Date"))
        refers = {"WARC-Refers-To": row["record_id"]}
        out.append({"page_id": row["page_id"]} | _record("metadata", *common, "application/json", json.dumps(about, ensure_ascii=False), row["record_id"], **refers))
        out.append({"page_id": row["page_id"]} | _record("conversion", *common, "text/plain", text, row["record_id"], **refers))
    return out


_SCHEMA = pa.schema([("page_id", pa.int64()), ("warc_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
                     ("target_uri", pa.string()), ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.string())])


def _by_slice(batches: Iterator[pa.RecordBatch], convert) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            yield pa.RecordBatch.from_pylist(convert(batch.slice(at, 500).to_pylist()), schema=_SCHEMA)


def page_responses(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Fetched ``pages(page_id, url, html)`` as response records of the fetch at ``date``.

    A null url or html counts as empty.  The same page always gets the same record id."""
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(lambda b: _by_slice(b, lambda rows: _responses(rows, date)), _FIELDS)


def derive_records(responses: DataFrame) -> DataFrame:
    """The metadata and the conversion record of each response record, in its columns.

    Records of other types are left out.  An empty response or one with a null block gives
    records with no title, no links and empty text; a header that it lacks is lacking there
    too.  HTTP headers are kept as name and value pairs, repeated ones as often as they occur.
    Repeated responses give repeated records with the same ids."""
    return responses.where("warc_type = 'response'").mapInArrow(lambda b: _by_slice(b, _derivatives), _FIELDS)
