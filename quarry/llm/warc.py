"""Derivatives of WARC response records: linked metadata and plain-text conversion records.

A record is a map of WARC headers and a block of bytes. Both derivatives refer to the response by
its record id, keep its target, date and digests, and have ids that are the same in every run.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HIDDEN_START = re.compile(r"<!--|<(script|style|template|noscript)\b", re.I)
_HIDDEN_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "template", "noscript")} | {"": re.compile("-->")}
# Tags end before the next "<", so that a page full of unclosed ones is still read only once.
_TITLE = re.compile(r"<title[^<>]*>", re.I)
_TITLE_END = re.compile(r"</title", re.I)
_LINK = re.compile(r"<a\s[^<>]*?href\s*=\s*[\"']?([^\"'\s<>]+)", re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|nav|title|head|body|blockquote|pre)\b[^<>]*>", re.I)
_TAG = re.compile(r"<[^<>]*>")
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w-]+)", re.I)
_BLANKS = re.compile(r"[ \t\r\f\v\xa0]+")
_TEXT_TYPES = re.compile(r"text/|application/(?:[\w.-]+\+)?(?:xml|json|xhtml)|application/(?:javascript|rtf)", re.I)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def derived_id(source: str, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>"


def visible(page: str) -> str:
    """The page without comments, scripts and the like. One that is never closed reaches to the end of the page."""
    parts, at = [], 0
    while found := _HIDDEN_START.search(page, at):
        parts.append(page[at : found.start()])
        end = _HIDDEN_END[(found[1] or "").lower()].search(page, found.end())
        if not end:
            return " ".join(parts)
        at = end.end()
    return " ".join([*parts, page[at:]])


def title_of(page: str) -> str:
    start = _TITLE.search(page)
    end = start and _TITLE_END.search(page, start.end())
    return " ".join(html.unescape(page[start.end() : end.start()]).split()) if end else ""


def plain_text(page: str) -> str:
    """Text of the visible part of a page, one line for each block element."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", page)))
    return "\n".join(x for x in (_BLANKS.sub(" ", line).strip() for line in text.split("\n")) if x)


def http_parts(block: bytes) -> tuple[str, list[str], bytes]:
    """Status line, header lines and body of a response; a block without HTTP head is all body."""
    head, found, body = block.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"HTTP/"):
        return "", [], block
    status, *headers = head.decode("latin-1").split("\r\n")
    return status, headers, body


def header_value(headers: list[str], name: str) -> str:
    return next((h.partition(":")[2].strip() for h in headers if h.partition(":")[0].strip().lower() == name), "")


def unchunked(body: bytes) -> bytes:
    """A body sent in chunks, joined; what doesn't follow the format any more is left out."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            break
        if size <= 0:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join(parts)


def inflated(body: bytes) -> bytes:
    """A gzip or deflate body unpacked, as far as it is whole."""
    parts = []
    while body:
        unpack = zlib.decompressobj(47)  # finds out whether gzip or zlib
        try:
            parts.append(unpack.decompress(body))
        except zlib.error:
            if not parts:  # some servers send bare deflate data
                try:
                    parts.append(zlib.decompressobj(-15).decompress(body))
                except zlib.error:
                    pass
            break
        body = unpack.unused_data
    return b"".join(parts)


def content(headers: list[str], body: bytes) -> bytes | None:
    """What the server meant to send, without transfer and content encodings; None if it is packed in another way."""
    if "chunked" in header_value(headers, "transfer-encoding").lower() and re.match(rb"[0-9A-Fa-f]+\s*(;[^\r\n]*)?\r\n", body):
        body = unchunked(body)
    for packing in reversed(header_value(headers, "content-encoding").lower().replace(",", " ").split()):
        if packing in ("gzip", "x-gzip", "deflate"):
            body = inflated(body) if body[:2] == b"\x1f\x8b" or packing == "deflate" else body  # crawlers may have unpacked it
        elif packing != "identity":
            return None
    return body


def derive(headers: dict[str, str], block: bytes) -> list[tuple[dict[str, str], bytes]]:
    """The metadata record of one response and, if its content is text, the conversion record. Without
    a content type, content is text unless it holds zero bytes."""
    status, http_headers, body = http_parts(block)
    kind, sent = header_value(http_headers, "content-type"), content(http_headers, body)
    is_text = sent is not None and bool(_TEXT_TYPES.match(kind) if kind else b"\0" not in sent)
    page = ""
    if is_text:
        charset = _CHARSET.search(kind.encode()) or _CHARSET.search(sent[:2048])
        try:
            page = visible(sent.decode(charset[1].decode() if charset else "utf-8", "replace"))
        except LookupError:  # a charset that doesn't exist
            page = visible(sent.decode("utf-8", "replace"))
    source = headers.get("WARC-Record-ID") or derived_id(headers.get("WARC-Target-URI", ""), digest(block))
    link = {"WARC-Refers-To": source} | {k: headers[k] for k in ("WARC-Target-URI", "WARC-Date") if headers.get(k)}
    digests = {"source-block-digest": headers.get("WARC-Block-Digest") or digest(block), "source-payload-digest": headers.get("WARC-Payload-Digest") or digest(body)}
    title = title_of(page)
    fields = [*digests.items(), *([("http-status", status)] if status else []), *(("http-header", h) for h in http_headers)]
    fields += [("title", title)] if title else []
    fields += [("outlink", html.unescape(u)) for u in dict.fromkeys(_LINK.findall(page))]
    made = [("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields))]
    made += [("conversion", "text/plain; charset=utf-8", plain_text(page))] if is_text else []
    records = []
    for name, content_type, text in made:
        out = text.encode("utf-8", "replace")
        own = {"WARC-Type": name, "WARC-Record-ID": derived_id(source, name), "Content-Type": content_type, "Content-Length": str(len(out)), "WARC-Block-Digest": digest(out)}
        if name == "conversion":
            own["WARC-Source-Payload-Digest"] = digests["source-payload-digest"]
        records.append((own | link, out))
    return records


def derivatives(headers: Column | str, block: Column | str) -> Column:
    """Array of the derived records of a response; empty where its block is null."""
    record = pa.struct({"headers": pa.map_(pa.string(), pa.string()), "block": pa.binary()})

    @F.arrow_udf("array<struct<headers:map<string,string>,block:binary>>")
    def build(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for names, blocks in batches:
            rows = [derive({k: v for k, v in (h.as_py() or []) if v is not None}, b.as_py()) if b.is_valid else [] for h, b in zip(names, blocks)]
            yield pa.array([[{"headers": list(h.items()), "block": b} for h, b in r] for r in rows], pa.list_(record))

    return build(headers, block)


def serialised(headers: Column | str, block: Column | str) -> Column:
    """A record as it stands in a WARC/1.1 file."""
    fields = F.transform(F.map_entries(headers), lambda e: F.concat(e["key"], F.lit(": "), e["value"], F.lit("\r\n")))
    return F.concat(F.encode(F.concat(F.lit("WARC/1.1\r\n"), F.array_join(fields, ""), F.lit("\r\n")), "UTF-8"), F.col(block) if isinstance(block, str) else block, F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def derived_records(responses: DataFrame) -> DataFrame:
    """The derived records of each response (headers, block), other columns kept: the record's
    headers and block in place of the response's. Responses that hold no text have a metadata record only."""
    others = [c for c in responses.columns if c not in ("headers", "block")]
    return responses.select(*others, F.explode(derivatives("headers", "block")).alias("_record")).select(*others, "_record.headers", "_record.block")
