"""Secrets in text: assigned values, access keys, hex runs, and encoded keys and tokens.

Three patterns report what looks like a secret. Runs of base64 and hex are also
decoded, and a run is reported as a key or signed token if its structure
confirms it: nested lengths that fill a key encoding to the last byte, the
fields of a key file, or a token header that names its algorithm. Encodings
that no pattern names are thereby found, and random text is not.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "der_key", "openssh_key", "signed_token"]
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: What parts two lines of a key: a line break, also one written as backslash-n, with white space around it.
BREAK = r"[\x20\t]*+(?:\r?\n|(?:\\++r)?\\++n)(?:[\x20\t]|\\++t)*+"
#: A run of base64, in lines of a key file or unbroken, whose first line has at least 40 characters.
#: The letter of an escape such as backslash-n does not begin a run.
ENCODED = re.compile(r"(?:(?<=\\[nrt])|(?<![A-Za-z0-9+/_-])(?!(?<=\\)[nrt]))[A-Za-z0-9+/_-]{40,}+(?:" + BREAK + r"[A-Za-z0-9+/]++)*+={0,2}")
BREAKS = re.compile(BREAK)
OPENSSH = b"openssh-key-v1\0"
HEX_BYTES = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){24,}(?![0-9A-Fa-f])")


def _decoded(run: str) -> bytes:
    """The bytes of a base64 run in either alphabet; empty if it is not base64."""
    run = "".join(run.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(run + "=" * (-len(run) % 4), validate=True)
    except ValueError:
        return b""


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, first and last byte of the content of a DER element."""
    if at + 2 > len(data):
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size & 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or at + width > len(data):
            return None
        size, at = int.from_bytes(data[at:at + width], "big"), at + width
    return (tag, at, at + size) if at + size <= len(data) else None


def is_der_key(data: bytes) -> bool:
    """Whether bytes are a private key in DER: a version and key fields, each length exact."""
    outer = _element(data, 0)
    if not outer or outer[0] != 0x30 or outer[2] != len(data):
        return False
    tags, at = [], outer[1]
    while at < outer[2]:
        if not (part := _element(data, at)):
            return False
        tags.append(part[0])
        at = part[2]
    version = data[outer[1]:outer[1] + 3]
    rsa = tags[:9] == [2] * 9
    curve = tags[:2] == [2, 4] and version == b"\x02\x01\x01"
    wrapped = tags[:3] == [2, 0x30, 4]
    return version[:2] == b"\x02\x01" and (rsa or curve or wrapped)


def is_openssh_key(data: bytes) -> bool:
    """Whether bytes are an OpenSSH private key: its magic, then fields whose lengths fit."""
    if not data.startswith(OPENSSH):
        return False
    at = len(OPENSSH)
    for _ in range(3):  # cipher, key derivation and its options
        size = int.from_bytes(data[at:at + 4], "big")
        at += 4 + size
        if at + 4 > len(data):
            return False
    return int.from_bytes(data[at:at + 4], "big") >= 1


def is_signed_token(token: str) -> bool:
    """Whether a dotted run is a signed token: a JSON header that names ``alg``, and a JSON body."""
    try:
        header, body = (json.loads(_decoded(part)) for part in token.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(body, dict)


def encoded_keys(run: str) -> Iterator[tuple[str, int, int]]:
    """``(kind, start, end)`` of the keys in lines of base64.

    A key is one line, or lines of one width of which the last may be shorter.
    Indentation and escaped line breaks are no part of the lines.
    Words on the lines after it do not hide it.
    """
    breaks = [b.span() for b in BREAKS.finditer(run)]
    lines = list(zip([0, *(end for _, end in breaks)], [*(start for start, _ in breaks), len(run)]))
    parts = [run[start:end] for start, end in lines]
    width = [end - start for start, end in lines]
    k = 0
    while k < len(lines):
        start, last = lines[k][0], k
        head = _decoded("".join(parts[k:k + 20])[:20])
        if head[:1] == b"\x30" or head == OPENSSH:
            while last + 1 < len(lines) and width[last] == width[k]:
                last += 1
            for stop in dict.fromkeys((last, max(last - 1, k), k)):
                data = _decoded("".join(parts[k:stop + 1]))
                if kind := "der_key" if is_der_key(data) else "openssh_key" if is_openssh_key(data) else None:
                    yield kind, start, lines[stop][1]
                    k = stop
                    break
        k += 1


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start and then kind as in ``KINDS``; end is exclusive."""
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    for run in ENCODED.finditer(text):
        found += [(kind, run.start() + a, run.start() + b) for kind, a, b in encoded_keys(run[0])]
    found += [("der_key", *m.span()) for m in HEX_BYTES.finditer(text) if is_der_key(bytes.fromhex(m[0]))]
    found += [("signed_token", *m.span()) for m in TOKEN.finditer(text) if is_signed_token(m[0])]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def secrets(text: Column) -> Column:
    """An array of ``(kind, start, end)`` in code points for a whole text; empty for null and empty texts."""
    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in batch])

    return of(text)
