"""Finding credentials in text, with structural confirmation of encoded keys and tokens.

Three plain patterns report assigned passwords and tokens, cloud access ids and long
hexadecimal strings. Everything else must prove itself: base64 and hexadecimal candidates
are decoded, and only those that parse as a private key (every nested length agrees) or as
a signed token (its header names an algorithm whose signature has the right size) count.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "pem", "key", "jwt")

ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
PEM = re.compile(r"-----BEGIN ([A-Z0-9 ]{0,40}PRIVATE KEY)-----((?:[^-]|-(?!----))+)-----END \1-----")
#: Line breaks, also those written as backslash-n in JSON, settings and source code.
LINE_BREAK = re.compile(r"(?:\\+r)?\\+n|\r\n?")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}={0,2}")
#: First line of a key wrapped over several lines: a DER sequence or an OpenSSH key.
WRAPPED = re.compile(r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\n))(?=M[A-P]|b3BlbnNzaC1rZXktdjE)[A-Za-z0-9+/_-]{40,}(?=\\|\s)")
NEXT_LINE = re.compile(r"(?:(?:\\+r)?\\+n|\r?\n)[ \t]*([A-Za-z0-9+/_-]+={0,2})(?![^\s\\\"'`,;)}\]<])")
LONG_HEX = re.compile(r"(?a)(?<!\w)[0-9A-Fa-f]{80,}(?!\w)")
JWT = re.compile(r"(?<![A-Za-z0-9_.-])e[wy][A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")

#: Bytes in the signature of each token algorithm; RSA signatures are at least this long.
SIGNATURE_BYTES = {
    "HS256": 32, "HS384": 48, "HS512": 64, "ES256": 64, "ES384": 96, "ES512": 132, "EdDSA": 64,
    "RS256": 128, "RS384": 128, "RS512": 128, "PS256": 128, "PS384": 128, "PS512": 128,
}

SECRET = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("structure", T.StringType()),
    ]
)


def decode_base64(text: str) -> bytes | None:
    """Bytes of plain or URL-safe base64, with or without padding; None if it isn't base64."""
    body = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of the DER values that fill ``data`` exactly; None if lengths disagree."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size > 127:
            more = size & 127
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size, at = int.from_bytes(data[at : at + more], "big"), at + more
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def der_key(data: bytes) -> str | None:
    """Name of the private-key encoding that ``data`` holds in DER, if any."""
    outer = der_items(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return None
    parts = der_items(outer[0][1])
    tags = [tag for tag, _ in parts or ()]
    if len(tags) >= 9 and set(tags[:9]) == {2} and parts[0][1] in (b"\0", b"\1"):
        return "rsa"
    if tags[:2] == [2, 4] and parts[0][1] == b"\1" and 16 <= len(parts[1][1]) <= 66:
        return "ec"
    starts_with_oid = lambda body: (der_items(body) or [(0, b"")])[0][0] == 6
    if tags[:3] == [2, 48, 4] and starts_with_oid(parts[1][1]):
        return "pkcs8"
    if tags == [48, 4] and starts_with_oid(parts[0][1]) and len(parts[1][1]) % 8 == 0:
        return "pkcs8-encrypted"
    return None


def ssh_key(data: bytes) -> str | None:
    """``openssh`` if ``data`` is an OpenSSH private key whose nested lengths add up."""
    magic = b"openssh-key-v1\0"
    if not data.startswith(magic):
        return None
    at, fields, keys = len(magic), 0, 1
    while at < len(data):
        if fields == 3:  # after cipher, key derivation and its options: the number of keys
            keys, at = int.from_bytes(data[at : at + 4], "big"), at + 4
        size = int.from_bytes(data[at : at + 4], "big")
        at, fields = at + 4 + size, fields + 1
    return "openssh" if at == len(data) and fields == keys + 4 else None


def key_structure(data: bytes | None) -> str | None:
    """Name of the private-key encoding in ``data``, or None."""
    return (der_key(data) or ssh_key(data)) if data else None


def pem_structure(body: str) -> str | None:
    """Key encoding inside an armoured block; an encrypted one must name its cipher."""
    lines = [line.strip() for line in LINE_BREAK.sub("\n", body).split("\n")]
    head, _, rest = "\n".join(lines).strip().rpartition("\n\n")
    data = decode_base64("".join(rest.split()))
    if head:
        return "rsa-encrypted" if "DEK-Info:" in head and data and len(data) % 8 == 0 else None
    return key_structure(data)


def wrapped_key(text: str, first: re.Match) -> tuple[int, str] | None:
    """End and encoding of the key whose base64 starts with the line ``first``, if it is one.

    A DER key says how long it is. An OpenSSH key ends with the first shorter line, or before
    it if that line is no part of it.
    """
    start = decode_base64(first[0][:20])
    need = None
    if start[0] == 0x30:
        more = start[1] & 127 if start[1] > 127 else 0
        inner = start[2 + more :]
        if more > 4 or not (inner[:3] in (b"\2\1\0", b"\2\1\1") or inner[:1] == b"\x30"):
            return None
        size = 2 + more + (int.from_bytes(start[2 : 2 + more], "big") if more else start[1])
        need = -(-size * 4 // 3)
    lines, length, ends = [first[0]], len(first[0]), [first.end()]
    while (need is None or length < need) and (line := NEXT_LINE.match(text, ends[-1])):
        if need is None and line[1].startswith(first[0][:19]):
            break
        lines.append(line[1])
        length += len(line[1])
        ends.append(line.end())
        if need is None and len(line[1]) < len(first[0]):
            break
    for count in (len(lines), len(lines) - 1)[: 1 if need else 2]:
        if count > 1 and (structure := key_structure(decode_base64("".join(lines[:count])))):
            return ends[count - 1], structure
    return None


def token_structure(text: str) -> str | None:
    """Algorithm of a signed token whose header parses and whose signature has its size."""
    head, payload, signature = text.split(".")
    try:
        fields = json.loads(decode_base64(head) or b"")
    except (ValueError, RecursionError):
        return None
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    need = SIGNATURE_BYTES.get(algorithm) if isinstance(algorithm, str) else None
    signed = decode_base64(signature)
    if not need or decode_base64(payload) is None or signed is None:
        return None
    right = len(signed) >= need if algorithm[0] in "RP" else len(signed) == need
    return algorithm if right else None


def secrets_in(text: str | None) -> list[tuple[str, int, int, str | None]]:
    """Spans ``(kind, start, end, structure)`` in code points, end exclusive, in order.

    The plain kinds have no structure. Spans of different kinds may overlap; a key inside an
    armoured block is reported once, as that block.
    """
    if not text:
        return []
    found = []
    lower = text.encode().lower()
    if any(word in lower for word in (b"passw", b"secret", b"token", b"apikey", b"api_key")):
        found += [("assign", *m.span(), None) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), None) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), None) for m in HEX.finditer(text)]
    blocks = []
    if "PRIVATE KEY-----" in text:
        for m in PEM.finditer(text):
            if structure := pem_structure(m[2]):
                found.append(("pem", *m.span(), structure))
                blocks.append(m.span())
    if ".e" in text or "ew" in text or "ey" in text:
        for m in JWT.finditer(text):
            if structure := token_structure(m[0]):
                found.append(("jwt", *m.span(), structure))
    for pattern, decode in ((BASE64, decode_base64), (LONG_HEX, _decode_hex)):
        for m in pattern.finditer(text):
            if not any(a <= m.start() < b for a, b in blocks) and (structure := key_structure(decode(m[0]))):
                found.append(("key", *m.span(), structure))
    for m in WRAPPED.finditer(text):
        if not any(a <= m.start() < b for a, b in blocks) and (key := wrapped_key(text, m)):
            found.append(("key", m.start(), *key))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _decode_hex(text: str) -> bytes | None:
    return bytes.fromhex(text) if len(text) % 2 == 0 else None


def redacted(text: str, mark: str = "[secret]") -> str:
    """``text`` with every secret, overlapping ones together, replaced by ``mark``."""
    parts, at = [], 0
    for _, start, end, _ in secrets_in(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_secrets(text: Column | str) -> Column:
    """Array of the secrets in each text, as ``kind, start, end, structure``.

    Null and empty texts have none.
    """

    def spans(texts: pa.Array) -> pa.Array:
        keys = SECRET.fieldNames()
        found = [[dict(zip(keys, s, strict=True)) for s in secrets_in(t)] for t in texts.to_pylist()]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("structure", pa.string())])
        return pa.array(found, pa.list_(kind))

    return arrow_udf(spans, T.ArrayType(SECRET))(text)


def redact_secrets(text: Column | str, mark: str = "[secret]") -> Column:
    """Each text with its secrets replaced by ``mark``; null stays null."""

    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([t and redacted(t, mark) for t in texts.to_pylist()], pa.string())

    return arrow_udf(clean, T.StringType())(text)
