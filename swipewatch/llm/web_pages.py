"""Parse an HTTP response into its payload and, for HTML, extract the text, title and links."""

import codecs
import html
import re
import zlib
from dataclasses import dataclass

from swipewatch.llm.warc import Headers, headers_to_dict, parse_headers

# A payload that decompresses beyond this size is treated as a decompression bomb.
MAX_INFLATED_BYTES = 2**28

# HTML elements that start a new line of text.
_BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr li main nav ol option p pre section summary table td th title tr ul".split()
)
# HTML elements that link to another resource, mapped to the attribute holding the URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "link": "href",
    "iframe": "src",
    "img": "src",
}

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|template)\b.*?(?:</\1\s*>|\Z)
    |(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*(?:"[^"<]*+"|'[^'<]*+')?)*+)(?:>|\Z)
    |[!?][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
# A numeric character reference long enough that it could exceed Python's digit limit for str-to-int conversion.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{600,};?")
_ATTRIBUTE = re.compile(r"""([\w:-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")


@dataclass(frozen=True)
class Response:
    """A parsed HTTP response. Without a status line, ``status`` is None and the whole block is the ``payload``."""

    status: int | None
    headers: Headers
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> "Response":
        if not block.startswith(b"HTTP/"):
            return cls(None, [], block)
        header_bytes, *payload = _HEADER_END.split(block, maxsplit=1)
        status_line, headers = parse_headers(header_bytes)
        status_code = status_line.partition(" ")[2].lstrip()[:3]
        return cls(
            int(status_code) if status_code.isdecimal() else None,
            headers,
            b"".join(payload),
        )

    def page(self) -> "Page | None":
        """Return the parsed page for a decodable 2xx HTML or plain-text response, otherwise None."""
        fields = headers_to_dict(self.headers)
        content_type = fields.get("content-type", "text/html")
        media_type = content_type.partition(";")[0].strip().lower()
        if (self.status or 0) // 100 != 2 or media_type not in (
            "text/html",
            "application/xhtml+xml",
            "text/plain",
        ):
            return None
        body = (
            _decode_chunked(self.payload)
            if "chunked" in fields.get("transfer-encoding", "").lower()
            else self.payload
        )
        body = _decompress_body(body, fields.get("content-encoding", "").lower())
        if body is None:
            return None
        content = _decode_body(body, content_type)
        return (
            Page(content, None, [], [])
            if media_type == "text/plain"
            else Page.from_html(content)
        )


@dataclass(frozen=True)
class Page:
    """A page's visible ``text``, ``title``, meta element attributes and links. Relative URLs are not resolved."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]

    @classmethod
    def from_html(cls, markup: str) -> "Page":
        tokens = _MARKUP.split(markup)
        lines = [[tokens[0]]]
        title = None
        metas = []
        links = []
        for tag, attributes, text in zip(tokens[2::4], tokens[3::4], tokens[4::4]):
            tag = tag.lower() if tag else ""
            if tag.lstrip("/") in _BLOCK_ELEMENTS:
                lines.append([])
                if tag == "title" and title is None:
                    title = _normalize_text(text)
            elif tag == "meta":
                metas.append(_parse_attributes(attributes))
            elif tag in _LINK_ATTRIBUTES and (
                url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag])
            ):
                links.append(
                    {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
                )
            if text:
                lines[-1].append(text)
        return cls(
            "\n".join(
                filter(None, (_normalize_text("".join(line)) for line in lines if line))
            ),
            title,
            metas,
            links,
        )


def _normalize_text(text: str) -> str:
    return " ".join(_unescape_html(text).split())


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): _unescape_html("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(text))
    }


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers store the decoded body but keep the Transfer-Encoding header; such a body is returned unchanged.
    """
    chunks, offset = [], 0
    while (size_line := _CHUNK_SIZE.match(body, offset)) and (
        size := int(size_line[1], 16)
    ) <= len(body):
        if not size:
            return b"".join(chunks)
        offset = size_line.end() + size
        chunks.append(body[size_line.end() : offset])
    return body


def _decompress_body(body: bytes, encoding: str) -> bytes | None:
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        return None
    # Try a gzip or zlib header first, then fall back to the raw deflate stream that some servers send.
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            decompressed = decompressor.decompress(body, MAX_INFLATED_BYTES)
        except zlib.error:
            continue
        return None if decompressor.unconsumed_tail else decompressed
    return None


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode as browsers do: use the BOM, the HTTP charset or a charset in the first kilobyte, defaulting to UTF-8."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        body, 0, 1024
    )
    if charset_match and not body.startswith(codecs.BOM_UTF8):
        try:
            return body.decode(charset_match[1].decode(), "replace")
        except (LookupError, UnicodeError):
            pass
    return body.decode("utf-8-sig", "replace")
