"""Derive metadata and plain-text records from archived web responses.

Each WARC response record gives a metadata record, with what its headers say
and where its page links to, and a conversion record with the page's text.
Both refer to the response and to each other, and keep its address, date and
digests.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame

#: What starts a part of a page that isn't shown, and what ends it.
_HIDDEN = re.compile(r"<(?:!--|(script|style|template|noscript)\b)", re.IGNORECASE)
_HIDDEN_END = {
    name: re.compile(rf"</{name}\s*>" if name else "-->", re.IGNORECASE)
    for name in ("", "script", "style", "template", "noscript")
}
_BREAK = re.compile(
    r"</?(?:address|article|aside|blockquote|br|div|dd|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|"
    r"section|table|td|th|title|tr|ul)\b[^>]*>",
    re.IGNORECASE,
)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>", re.IGNORECASE)
_TITLE_END = re.compile(r"</title", re.IGNORECASE)
_ANCHOR = re.compile(r"<a\b[^>]*>", re.IGNORECASE)
_HREF = re.compile(r"""\bhref\s*=\s*["']?([^"'\s>]+)""", re.IGNORECASE)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)

#: Headers of the response record that its derivatives repeat.
KEPT_HEADERS = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address", "WARC-Warcinfo-ID")
#: Error of a response whose body is not all there.
ENDS_EARLY = "body ends early"
#: Media types, by their beginning or end, of pages with markup and of other texts.
MARKUP_TYPES = ("text/html", "text/xml", "application/xml", "+xml")
TEXT_TYPES = ("text/", "application/json", "application/javascript", "+json")

SCHEMA = (
    "response_id string, target_uri string, kind string, record_id string, refers_to string, "
    "payload_digest string, text string, record binary, error string"
)


Headers = list[tuple[str, str]]


def parse_headers(block: bytes) -> tuple[str, Headers]:
    """First line and headers in their order; a header can stand more than once."""
    lines = re.sub(rb"\r?\n[ \t]+", b" ", block).decode("utf-8", "replace").splitlines()
    headers = []
    for line in lines[1:]:
        name, colon, value = line.partition(":")
        if colon:
            headers.append((name.strip(), value.strip()))
    return (lines or [""])[0], headers


def split_head(data: bytes) -> tuple[bytes, bytes]:
    """What stands before and after the first empty line."""
    end = re.search(rb"\r?\n\r?\n", data)
    return (data[: end.start()], data[end.end() :]) if end else (data, b"")


def _header(headers: Headers, name: str) -> str:
    """The first value of a header, or an empty string."""
    return next((v for k, v in headers if k.lower() == name.lower()), "")


def _dechunked(body: bytes) -> tuple[bytes, str | None]:
    """The chunks of a body joined, and an error if the last one is missing."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = int(body[at:end].split(b";")[0] or b"0", 16)
        if not size:
            return b"".join(parts), None
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join(parts), ENDS_EARLY if body else None


def _inflated(body: bytes) -> tuple[bytes, str | None]:
    """All members of a compressed body joined, and an error if it breaks off."""
    parts = []
    while body:
        member = zlib.decompressobj(47)
        try:
            parts.append(member.decompress(body))
        except zlib.error as problem:
            return b"".join(parts), f"unreadable body: {problem}"
        if not member.eof:
            return b"".join(parts), ENDS_EARLY
        body = member.unused_data.lstrip(b"\0")
    return b"".join(parts), None


def decoded_body(http: Headers, body: bytes) -> tuple[str, str | None]:
    """The page as text, without transfer and content encodings, and an error
    if only a part of it, or nothing, could be read."""
    length, error, broken = _header(http, "Content-Length"), None, None
    if "chunked" in _header(http, "Transfer-Encoding").lower():
        body, error = _dechunked(body)
    elif length.isdigit() and 0 < len(body) < int(length):
        error = ENDS_EARLY
    # The last encoding named was applied last.
    for encoding in reversed(_header(http, "Content-Encoding").lower().split(",")):
        if encoding.strip() in ("gzip", "deflate", "x-gzip"):
            body, broken = _inflated(body)
        elif encoding.strip() not in ("", "identity"):
            return "", f"unknown encoding: {encoding.strip()}"
    error = broken or error
    named = _CHARSET.search(_header(http, "Content-Type")) or _CHARSET.search(body[:2048].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace"), error
    except LookupError:
        return body.decode("utf-8", "replace"), error


def media_type(http: Headers) -> str:
    """The type that a response says it has, without parameters."""
    return _header(http, "Content-Type").partition(";")[0].strip().lower()


def _is_one_of(found: str, types: tuple[str, ...]) -> bool:
    return any(found.endswith(t) if t.startswith("+") else found.startswith(t) for t in types)


def without_hidden_parts(page: str) -> str:
    """The page without comments, scripts and styles, in one pass from left to right.

    Parts that nothing ends stay, and their end is looked for only once.
    """
    shown, copied, at, endless = [], 0, 0, set()
    while start := _HIDDEN.search(page, at):
        name, at = (start[1] or "").lower(), start.end()
        end = None if name in endless else _HIDDEN_END[name].search(page, at)
        if end:
            shown += [page[copied : start.start()], " "]
            copied = at = end.end()
        else:
            endless.add(name)
    return "".join([*shown, page[copied:]])


def _with_tags_as(tags: re.Pattern, replacement: str, page: str) -> str:
    """No tag ends behind the last bracket, so none is looked for there."""
    end = page.rfind(">") + 1
    return tags.sub(replacement, page[:end]) + page[end:]


def plain_text(shown: str) -> str:
    """Visible text of a page without hidden parts, one line for each block of it."""
    text = _with_tags_as(_TAG, "", _with_tags_as(_BREAK, "\n", shown))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def page_title(page: str) -> str:
    start = _TITLE.search(page[: page.rfind(">") + 1])
    end = start and _TITLE_END.search(page, start.end())
    return " ".join(html.unescape(page[start.end() : end.start()]).split()) if end else ""


def page_links(shown: str) -> list[str]:
    """Targets of all links, in their order."""
    anchors = _ANCHOR.findall(shown[: shown.rfind(">") + 1])
    return [html.unescape(found[1]) for found in map(_HREF.search, anchors) if found]


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(headers: dict[str, str], block: bytes) -> bytes:
    """A record as it stands in an archive file."""
    headers = headers | {"WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _derived_id(response_id: str, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{response_id} {kind}')}>"


def derive(record: bytes | None) -> list[dict]:
    """The metadata and conversion rows of one response record."""
    head, block = split_head(record or b"")
    version, headers = parse_headers(head)
    response_id, address = _header(headers, "WARC-Record-ID"), _header(headers, "WARC-Target-URI")
    row = {"response_id": response_id or None, "target_uri": address or None}
    if not version.startswith("WARC/") or _header(headers, "WARC-Type") != "response" or not response_id:
        return [row | {"kind": "rejected", "error": "not a response record"}]
    length = _header(headers, "Content-Length")
    cut = length.isdigit() and len(block) < int(length)
    block = block[: int(length)] if length.isdigit() else block
    http_head, body = split_head(block)
    status, http = parse_headers(http_head)
    try:
        page, error = decoded_body(http, body)
    except ValueError as problem:
        page, error = "", f"unreadable body: {problem}"
    error = error or (ENDS_EARLY if cut else None)
    kind_of_page, shown = media_type(http), ""
    if _is_one_of(kind_of_page, MARKUP_TYPES) or (not kind_of_page and "<" in page):
        shown = without_hidden_parts(page)
        text = plain_text(shown)
    elif not kind_of_page or _is_one_of(kind_of_page, TEXT_TYPES):
        text = page
    else:
        text, error = "", error or f"not text: {kind_of_page}"
    payload_digest = _header(headers, "WARC-Payload-Digest") or digest(body)

    ids = {kind: _derived_id(response_id, kind) for kind in ("metadata", "conversion")}
    shared = {name: _header(headers, name) for name in KEPT_HEADERS}
    links = dict.fromkeys(_absolute(address, link) for link in page_links(shown))
    fields = [
        ("source-status", status),
        *((f"source-header-{name.lower()}", value) for name, value in http),
        ("source-payload-digest", payload_digest),
        ("source-block-digest", _header(headers, "WARC-Block-Digest")),
        ("title", page_title(page) if shown else ""),
        *(("outlink", link) for link in links),
    ]
    blocks = {
        "metadata": "".join(f"{name}: {value}\r\n" for name, value in fields if value).encode(),
        "conversion": text.encode("utf-8", "replace"),
    }
    types = {"metadata": "application/warc-fields", "conversion": "text/plain; charset=utf-8"}
    return [
        row
        | {
            "kind": kind,
            "record_id": ids[kind],
            "refers_to": response_id,
            "payload_digest": payload_digest,
            "text": blocks[kind].decode(),
            "record": warc_record(
                {
                    "WARC-Type": kind,
                    "WARC-Record-ID": ids[kind],
                    "WARC-Refers-To": response_id,
                    "WARC-Concurrent-To": ids["conversion" if kind == "metadata" else "metadata"],
                    **shared,
                    "Content-Type": types[kind],
                },
                blocks[kind],
            ),
            "error": error,
        }
        for kind in blocks
    ]


def _absolute(base: str, link: str) -> str:
    try:
        return urljoin(base, link)
    except ValueError:
        return link


def build_derivatives(responses: DataFrame, record: str = "record") -> DataFrame:
    """Derivatives of every response record in a binary column.

    Returns two rows for each response: kind ``metadata`` and ``conversion``,
    with the finished archive record and its content as text.  A row that is
    null, empty or no response record gives one row of kind ``rejected``; a
    body that can't be decoded, or ends early, gives the text that could be
    read and an ``error``, and so do images and other bodies that are no text.
    Texts without markup stay as they are.  Repeated rows are each derived, other columns are ignored, and an empty table gives
    an empty result.
    """
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    types = [pa.binary() if name == "record" else pa.string() for name in names]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = [row for x in batch.slice(first, 256)[record] for row in derive(x.as_py())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r.get(n) for r in rows], t) for n, t in zip(names, types, strict=True)], names=names
                )

    return responses.select(record).mapInArrow(build, SCHEMA)
