"""Streaming parser for archived HTTP responses of any size, handling encodings, charsets and HTML markup."""

from __future__ import annotations

import codecs
import hashlib
import html
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain, repeat
from operator import add

SEGMENT_BYTES = 8 * 1024 * 1024

_TEXT_TYPES = ("text/html", "application/xhtml+xml", "text/plain")
_CHARSET_SNIFF_BYTES = 1_024

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})(?:[; ][^\r\n]*+)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)

# As in a browser, unclosed markup extends to the end of the page, so none of these patterns backtrack.
_ATTRIBUTE_VALUE = r"""=\s*+(?:"[^"]*+"?|'[^']*+'?)?+"""
_TAG_END = rf"(?:[^>=]++|{_ATTRIBUTE_VALUE})*+>?"
_MARKUP = re.compile(
    r"(<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\2\s*+>|\Z)"
    rf"|(/?[a-z][a-z0-9]*+){_TAG_END}|[/!?][^>]*+>?))",
    re.IGNORECASE | re.DOTALL,
)
_HREF = re.compile(
    rf"""<a(?:(?!\shref\s*+=)(?:{_ATTRIBUTE_VALUE}|[^>]))*+\shref\s*+=\s*+(?:"([^"]*+)|'([^']*+)|([^\s>]++))""",
    re.IGNORECASE,
)
_BLOCK_TAGS = "article blockquote br dd div dt footer h1 h2 h3 h4 h5 h6 header hr li nav p pre section td th title tr"
_BREAKS = {slash + name: "\n" for name in _BLOCK_TAGS.split() for slash in ("", "/")}
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


class Response:
    """An HTTP response streamed from a record block. A block without an HTTP status line is treated as the body.

    After ``texts`` has been consumed, ``title``, ``links``, ``body_bytes`` and ``body_sha1`` are populated, and
    ``unreadable`` indicates whether the content encoding is unsupported or the encoded body is corrupt.
    """

    def __init__(
        self, block: Iterable[bytes], segment_bytes: int = SEGMENT_BYTES
    ) -> None:
        parts = iter(block)
        first_part = next(parts, b"")
        self.head = ""
        self._segment_bytes = segment_bytes
        if first_part.startswith(b"HTTP/"):
            head, *rest = _HEADER_END.split(first_part, maxsplit=1)
            self.head = head.decode("latin-1")
            first_part = b"".join(rest)
        header_lines = (line.partition(":") for line in self.head.lower().split("\n"))
        self._fields = {name.strip(): value.strip() for name, _, value in header_lines}
        self._body = self._measured(chain([first_part], parts))
        self.title = None
        self.links = []
        self.body_bytes = 0
        self.body_sha1 = hashlib.sha1()
        self.unreadable = False

    def texts(self) -> Iterator[str]:
        """Yield the full text, one part per segment of the decompressed body. Non-text bodies yield nothing."""
        media_type = (
            self._fields.get("content-type", "").partition(";")[0].strip()
            or "text/html"
        )
        content_encoding = self._fields.get("content-encoding") or "identity"
        body = (
            _decode_chunked(self._body)
            if "chunked" in self._fields.get("transfer-encoding", "")
            else self._body
        )
        self.unreadable = content_encoding not in (
            "identity",
            "gzip",
            "x-gzip",
            "deflate",
        )
        if media_type in _TEXT_TYPES and not self.unreadable:
            decompressed = (
                body
                if content_encoding == "identity"
                else _decompress_body(body, self._segment_bytes)
            )
            parts = _decode_segments(
                _split_segments(decompressed, self._segment_bytes),
                self._fields.get("content-type", ""),
            )
            try:
                yield from _normalize_whitespace(
                    parts if media_type == "text/plain" else self._without_markup(parts)
                )
            except zlib.error:
                self.unreadable = True
        deque(self._body, maxlen=0)

    def _measured(self, body: Iterator[bytes]) -> Iterator[bytes]:
        for part in body:
            self.body_bytes += len(part)
            self.body_sha1.update(part)
            yield part

    def _without_markup(
        self, parts: Iterator[tuple[str, bool]]
    ) -> Iterator[tuple[str, bool]]:
        """Strip HTML. Markup or an entity that may span a segment boundary is carried over to the next segment."""
        pending = ""
        for part, is_last in parts:
            tokens, pending = _MARKUP.split(pending + part), ""
            if not is_last and len(tokens) > 1 and not tokens[-1]:
                *tokens, pending, hidden_tag, _, _ = tokens
                # For a comment or script, only the opening and a possible partial closing delimiter are needed.
                if len(pending) > 2 * _CHARSET_SNIFF_BYTES and (
                    hidden_tag or pending.startswith("<!--")
                ):
                    pending = f"{pending[:_CHARSET_SNIFF_BYTES]}_{pending[-_CHARSET_SNIFF_BYTES:]}"
            elif not is_last and (
                incomplete := re.search(r"(?:<|&#?\w*)\Z", tokens[-1][-40:])
            ):
                tokens[-1], pending = (
                    tokens[-1].removesuffix(incomplete[0]),
                    incomplete[0],
                )
            texts, tag_names = tokens[::4], [
                name and name.lower() for name in tokens[3::4]
            ]
            anchors = (
                _HREF.match(tag)
                for tag, name in zip(tokens[1::4], tag_names)
                if name == "a"
            )
            self.links += [
                _unescape_html(link[link.lastindex]) for link in anchors if link
            ]
            if self.title is None and "title" in tag_names:
                self.title = " ".join(
                    _unescape_html(texts[tag_names.index("title") + 1]).split()
                )
            yield _unescape_html(
                "".join(
                    map(add, texts, map(_BREAKS.get, [*tag_names, None], repeat("")))
                )
            ), is_last


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _decode_chunked(body: Iterator[bytes]) -> Iterator[bytes]:
    """Decode chunked transfer encoding, or pass the body through if the crawler already decoded it."""
    buffer, remaining, seen_chunk = b"", 0, False
    for part in body:
        buffer, offset = buffer + part, 0
        while True:
            yield (content := buffer[offset : offset + remaining])
            offset = offset + len(content)
            remaining = remaining - len(content)
            if not (size_match := _CHUNK_SIZE.match(buffer, offset)):
                break
            offset = size_match.end()
            remaining = int(size_match[1], 16)
            seen_chunk = True
            if not remaining:
                return
        if not seen_chunk:
            yield from chain([buffer], body)
        buffer = buffer[offset : offset + _CHARSET_SNIFF_BYTES]


def _decompress_body(body: Iterator[bytes], max_bytes: int) -> Iterator[bytes]:
    """Decompress gzip, zlib or raw deflate, up to ``max_bytes`` at a time. Raise if corrupt or truncated."""
    decompressor = None
    for part, _ in _split_segments(body, _CHARSET_SNIFF_BYTES * 64):
        has_header = part.startswith(b"\x1f\x8b") or (
            int.from_bytes(part[:2]) % 31 == 0 and part[:1].hex().endswith("8")
        )
        decompressor = decompressor or zlib.decompressobj(
            zlib.MAX_WBITS | 32 if has_header else -zlib.MAX_WBITS
        )
        while not decompressor.eof and (
            data := decompressor.decompress(part, max_bytes)
        ):
            yield data
            part = decompressor.unconsumed_tail
    if not decompressor.eof:
        raise zlib.error("The body is cut off.")


def _split_segments(parts: Iterator[bytes], size: int) -> Iterator[tuple[bytes, bool]]:
    """Split a byte stream into fixed-size segments, yielding at least one ``(segment, is_last)`` pair."""
    buffer = bytearray()
    for part in parts:
        buffer += part
        while len(buffer) > size:
            yield bytes(buffer[:size]), False
            del buffer[:size]
    yield bytes(buffer), True


def _decode_segments(
    segments: Iterator[tuple[bytes, bool]], content_type: str
) -> Iterator[tuple[str, bool]]:
    """Decode with the header's charset, falling back to one declared at the start of the page, then to UTF-8."""
    first_segment, is_last = next(segments)
    match = _CHARSET.search(content_type) or _CHARSET.search(
        first_segment[:_CHARSET_SNIFF_BYTES].decode("latin-1")
    )
    charset = match[1] if match else "utf-8"
    try:
        b"?".decode(charset, errors="replace")
        decoder = codecs.getincrementaldecoder(charset)("replace")
        first_text = decoder.decode(first_segment, is_last)
    except (LookupError, ValueError):
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        first_text = decoder.decode(first_segment, is_last)
    rest = (
        (decoder.decode(segment, is_last), is_last) for segment, is_last in segments
    )
    for text, is_last in chain(
        [(first_text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"), is_last)], rest
    ):
        yield text.encode(errors="replace").decode(), is_last


def _normalize_whitespace(parts: Iterator[tuple[str, bool]]) -> Iterator[str]:
    """Collapse each whitespace run to one newline or space and trim both ends, regardless of part boundaries."""
    trailing, seen_text = "", False
    for part, _ in parts:
        text = trailing + part
        normalized = "\n".join(
            filter(None, map(" ".join, map(str.split, filter(None, text.split("\n")))))
        )
        leading, trailing = (
            whitespace and ("\n" if "\n" in whitespace else " ")
            for whitespace in (
                text[: len(text) - len(text.lstrip())],
                text[len(text.rstrip()) :],
            )
        )
        yield leading + normalized if seen_text and normalized else normalized
        seen_text = seen_text or bool(normalized)
