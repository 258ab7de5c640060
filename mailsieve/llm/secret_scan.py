"""Finds credentials in texts, confirming keys and tokens by their structure.

Patterns find assigned passwords, access key ids and long hexadecimal runs. Long base64
and hexadecimal runs are also decoded. They are reported as keys only if the bytes parse
as a private key, with nested lengths that add up, and as signed tokens only if their
header is a JSON object that names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from mailsieve.llm.texts import map_batches, narrow

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "signed_token")

ASSIGN = re.compile(r"((?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGN_LENGTH, ACCESS_LENGTH = 12, 18

_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}+={0,2}")
_HEX_BYTES = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9a-f]{80,}+|[0-9A-F]{80,}+)(?![0-9A-Fa-f])")
_ARMOUR = re.compile(r"-----BEGIN ((?:[A-Z]+ )*PRIVATE KEY)-----((?:(?!-----)(?s:.))++)-----END \1-----")
#: What JSON and source code write for line ends, and before slashes and padding.
_ESCAPE = re.compile(r"\\+(?:[nrt]|u00(?i:0a|0d|3d))?")
_HEADER = re.compile(r"^[\x20\t]*([A-Za-z][A-Za-z0-9-]*):(.*)$", re.MULTILINE)
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(e[wy][A-Za-z0-9_-]{8,}+)\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+")

_INTEGER, _OCTETS, _OBJECT_ID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30
_OPENSSH = b"openssh-key-v1\0"


def _decoded(run: str) -> bytes | None:
    """Bytes of a base64 run in either alphabet, padded or not."""
    body = re.sub(r"\s+", "", run).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except binascii.Error:
        return None


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of consecutive DER elements, or None if their lengths don't fill ``data``."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            size, at = int.from_bytes(data[at:at + n], "big"), at + n
        if at + size > len(data):
            return None
        found.append((tag, data[at:at + size]))
        at += size
    return found


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: PKCS #1, DSA, PKCS #8 (plain or encrypted), SEC 1 or OpenSSH."""
    if data.startswith(_OPENSSH):
        at = len(_OPENSSH)
        for _ in range(3):  # cipher, key derivation, its options
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at + 4 < len(data) and 1 <= int.from_bytes(data[at:at + 4], "big") <= 16
    if data[:1] != bytes([_SEQUENCE]):
        return False
    outer = _elements(data)
    inner = _elements(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner:
        return False
    tags = [tag for tag, _ in inner]
    named = [tag == _SEQUENCE and bool(x := _elements(body)) and x[0][0] == _OBJECT_ID for tag, body in inner]
    return (len(tags) >= 9 and tags[:9] == [_INTEGER] * 9
            or tags == [_INTEGER] * 6 and inner[0][1] == b"\0"
            or tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS] and named[1]
            or tags == [_SEQUENCE, _OCTETS] and named[0]
            or tags[:2] == [_INTEGER, _OCTETS] and inner[0][1] == b"\x01" and len(inner[1][1]) >= 16)


def is_armoured_key(body: str) -> bool:
    """Whether the text between a key's BEGIN and END lines is one.

    Line ends may be escaped. A body that its ``DEK-Info`` header calls encrypted has no
    structure to confirm.
    """
    lines = _ESCAPE.sub("\n", body)
    data = _decoded(_HEADER.sub("", lines)) or b""
    return is_private_key(data) or len(data) >= 16 and any(name == "DEK-Info" for name, _ in _HEADER.findall(lines))


def is_token_header(part: str) -> bool:
    """Whether a token's first part is a JSON object that names its algorithm."""
    data = _decoded(part)
    try:
        header = json.loads(data) if data else None
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _holds_secret(data: bytes | None) -> str | None:
    """The kind of secret that decoded bytes are."""
    if not data:
        return None
    if is_private_key(data):
        return "key"
    text = data.decode("latin-1")
    if (m := _ARMOUR.search(text)) and is_armoured_key(m[2]):
        return "key"
    return "signed_token" if (m := _TOKEN.fullmatch(text.strip())) and is_token_header(m[1]) else None


def confirmed_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Keys and signed tokens of a text whose structure parses."""
    for m in _ARMOUR.finditer(text):
        if is_armoured_key(m[2]):
            yield "key", m.start(), m.end()
    for m in _TOKEN.finditer(text):
        if is_token_header(m[1]):
            yield "signed_token", m.start(), m.end()
    for pattern, decode in ((_BASE64, _decoded), (_HEX_BYTES, lambda run: bytes.fromhex(run[:len(run) // 2 * 2]))):
        for m in pattern.finditer(text):
            if kind := _holds_secret(decode(m[0])):
                yield kind, m.start(), m.end()


def pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that patterns alone find, leftmost and without overlap within a kind."""
    for m in ASSIGN.finditer(text):
        if len(m[2]) >= ASSIGN_LENGTH:
            yield "assign", m.start(), m.end()
    for m in ACCESS.finditer(text):
        if m.end() - m.start() >= ACCESS_LENGTH:
            yield "access", m.start(), m.end()
    for m in HEX.finditer(text):
        yield "hex", m.start(), m.end()


def listed(spans: list[tuple[str, int, int]]) -> str:
    """``kind:start:end`` of spans by start, then kind, joined by commas."""
    order = sorted(set(spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in order)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, counts by pattern, ``base_sha256``, ``spans``.

    Positions count code points, ends are exclusive. ``base_sha256`` digests the spans that
    the patterns find; ``spans`` adds the confirmed keys and tokens. A null or empty text
    has no spans.
    """
    def start():
        def scan(ids, texts):
            rows = []
            for text in texts:
                base = list(pattern_spans(text))
                kinds = [kind for kind, _, _ in base]
                rows.append((*(kinds.count(k) for k in KINDS[:3]), hashlib.sha256(listed(base).encode()).hexdigest(),
                             listed(base + list(confirmed_spans(text)))))
            return ids, *(zip(*rows) if rows else [[]] * 5)
        return scan

    return map_batches(narrow(docs), start, "doc_id long, n_assign long, n_access long, n_hex long, "
                                            "base_sha256 string, spans string")
