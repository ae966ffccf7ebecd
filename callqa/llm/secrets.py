"""Secrets in text, also where they are wrapped in encodings.

A worklist starts with the text itself. URL and Unicode escapes, base64 and compressed
data found in a layer give new layers, until nothing new appears; a layer seen before is
not entered again. Every layer is searched for the same kinds of secret, and each character
of a layer remembers which part of the text it came from.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from callqa.llm.batches import id_and_text

KINDS = ("assign", "access", "hex")
_KEYWORDS = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
#: A further line of base64 data, which mail and key files wrap at a fixed width.
_NEXT_LINE = re.compile(r"\r?\n[\x20\t]*(?!--)([A-Za-z0-9+/_-]+={0,2})")
#: Decompressed bytes of one layer. What expands beyond it is counted, not searched.
LAYER_BYTES = 64_000_000


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """Secrets that stand openly in a text: (kind, start, end), by start, then kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def _unescape(match: re.Match) -> str | None:
    """The text behind a run of escapes, or None if it is not valid text."""
    run = match[0]
    try:
        if run.startswith("\\u"):
            units = b"".join(int(run[i + 2:i + 6], 16).to_bytes(2, "big") for i in range(0, len(run), 6))
            return units.decode("utf-16-be")
        return bytes.fromhex(run.replace("%", "").replace("\\x", "")).decode()
    except UnicodeDecodeError:
        return None


def _inflate(data: bytes) -> tuple[bytes, bool]:
    """Data without its compression, if it has one, and whether it outgrew a layer. Joined gzip
    members count as one."""
    if data[:2] != b"\x1f\x8b" and not (len(data) > 2 and data[0] == 0x78 and (data[0] * 256 + data[1]) % 31 == 0):
        return data, False
    members, room = [], LAYER_BYTES
    while not members or data[:2] == b"\x1f\x8b":
        try:
            stream = zlib.decompressobj(47)
            # One byte more than fits, as a limit of 0 would mean none.
            members.append(stream.decompress(data, room + 1))
        except zlib.error:
            break
        room -= len(members[-1])
        if room < 0:
            return b"", True
        data = stream.unused_data
    return (b"".join(members) if members else data), False


def _lines(text: str, first: re.Match) -> list[tuple[str, int]]:
    """Base64 data that goes on over several lines of one width, the last of which may be
    shorter: the data up to each line with the end of that line."""
    parts, ends, width = [first[0]], [first.end()], len(first[0])
    while len(parts[-1]) == width and parts[-1][-1] != "=":
        line = _NEXT_LINE.match(text, ends[-1])
        if not line or len(line[1]) > width:
            break
        parts.append(line[1])
        ends.append(line.end())
    # What follows full lines may be a word that is no part of the data.
    return [("".join(parts[:n]), ends[n - 1]) for n in (len(parts), len(parts) - 1) if n > 1]


def _decoded(run: str) -> tuple[str, bool] | None:
    """The text behind base64 data and whether it is too large, or None if it is no text."""
    run = run.rstrip("=").translate({45: 43, 95: 47})
    try:
        data, too_large = _inflate(base64.b64decode(run + "=" * (-len(run) % 4)))
        return data.decode(), too_large
    except (binascii.Error, UnicodeDecodeError):
        return None


def _unwrapped(text: str) -> Iterator[tuple[str, np.ndarray, np.ndarray] | None]:
    """Layers right below a text, each with the start and end in ``text`` of its characters;
    None for one that is too large."""
    if "%" in text or "\\" in text:
        parts, starts, ends, at = [], [], [], 0
        for match in _ESCAPES.finditer(text):
            plain = _unescape(match)
            if plain is None:
                continue
            between = np.arange(at, match.start())
            parts += [text[at:match.start()], plain]
            starts += [between, np.full(len(plain), match.start())]
            ends += [between + 1, np.full(len(plain), match.end())]
            at = match.end()
        if parts:
            rest = np.arange(at, len(text))
            yield "".join([*parts, text[at:]]), np.concatenate([*starts, rest]), np.concatenate([*ends, rest + 1])
    joined = 0
    for match in _BASE64.finditer(text):
        runs = [(_decoded(match[0]), match.end())]
        if match.start() >= joined and (longer := _lines(text, match)):
            joined = longer[0][1]
            # Lines can also be data of their own, so each is still read alone.
            runs += [(found, end) for run, end in longer if (found := _decoded(run))][:1]
        for found, end in runs:
            if found and found[1]:
                yield None
            elif found and found[0]:
                yield found[0], np.full(len(found[0]), match.start()), np.full(len(found[0]), end)


def find_secrets(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]], int]:
    """Open secrets of a text, all its secrets with unwrapped ones added, and the number of
    layers too large to search. A wrapped secret has the span of its wrapping; it is left
    out where an open one of its kind overlaps it."""
    plain = find_plain(text)
    spans, unread = set(plain), 0
    work: list[tuple[str, np.ndarray | None, np.ndarray | None]] = [(text, None, None)]
    seen = {text if len(text) < 64 else hashlib.sha256(text.encode()).digest()}
    while work:
        layer, first, last = work.pop()
        for lower in _unwrapped(layer):
            if lower is None:
                unread += 1
                continue
            inner, starts, ends = lower
            key = inner if len(inner) < 64 else hashlib.sha256(inner.encode("utf-8", "surrogatepass")).digest()
            place = (key, int(starts[0] if first is None else first[starts[0]])) if len(starts) else key
            if place in seen or key in seen:
                continue
            seen.add(place)
            if first is not None:
                starts, ends = first[starts], last[ends - 1]
            work.append((inner, starts, ends))
            for kind, a, b in find_plain(inner):
                span = kind, int(starts[a]), int(ends[b - 1])
                if not any(k == kind and s < span[2] and e > span[1] for k, s, e in plain):
                    spans.add(span)
    return plain, sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])), unread


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        found = [find_secrets(t) for t in batch.column("text").to_pylist()]
        as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([as_rows(f[0]) for f in found], pa.list_(span)),
            pa.array([as_rows(f[1]) for f in found], pa.list_(span)), pa.array([f[2] for f in found], pa.int64()),
        ], ["doc_id", "plain", "spans", "n_unread"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every text.

    Returns one row per document: doc_id, plain (secrets that stand openly), spans (all of
    them, wrapped ones included) and n_unread (compressed layers too large to search). Spans
    are structs of kind, start and end in characters, end exclusive. Kinds are assign (a value
    given to a password, secret, token or API key), access (a cloud access key id) and hex (24
    or more hexadecimal digits). Null and empty texts hold none; an empty table gives an
    empty result.
    """
    span = "array<struct<kind:string,start:long,end:long>>"
    return id_and_text(docs, id_col, text_col).mapInArrow(
        _scan, f"doc_id long, plain {span}, spans {span}, n_unread long")
