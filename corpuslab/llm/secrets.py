"""Secrets in text: patterns for likely ones, and decoded structure for the rest.

Assignments, access keys and long hexadecimal runs are found by their form.
Encoded text is reported only if what it decodes to is a secret by structure:

* ``jwt``: three dot-separated parts whose first decodes to a JSON header with an algorithm;
* ``der_key``: a DER sequence whose nested lengths fill it exactly and that holds a key;
* ``ssh_key``: an SSH public key, or an OpenSSH private key, whose length-prefixed fields fill it exactly.

Keys are found in base64 and in hexadecimal of either case, on one line or wrapped,
also where line ends are escaped as in JSON. They may follow any text, and end where a line does.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.llm.common import read, whole_text

KINDS = ("assign", "access", "hex", "jwt", "der_key", "ssh_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
# A run that is too short has no longer match inside, so the length can be part of these patterns.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
DOTTED = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]++(?:\.[A-Za-z0-9_-]++){2,}+")
#: A brace and what may follow it, in base64.
HEADER_START = re.compile("e[wy]")
BRACE = re.compile(rb"[{}]")
LINE_END = r"[\x20\t]*(?:\\*\r?\n|\\+r\\+n|\\+n)[\x20\t]*"
WRAP = re.compile(LINE_END)
OPENSSH = b"openssh-key-v1\0"
#: Fields that follow the name in a public SSH key at most (DSA has four numbers).
SSH_FIELDS = 4
#: Characters of the shortest encoded key; a 32-byte public key takes 60 in base64.
SHORTEST = 32

Span = tuple[int, int, int]


def _decoded(text: str) -> bytes:
    """Base64 or base64url to bytes, padding optional; empty if it isn't either."""
    text = re.sub(r"\s|=", "", text).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _signed_tokens(text: str) -> Iterator[Span]:
    """Three parts of a dotted name, the first of which ends with a header in JSON; other text may stand right before it."""
    for chain in DOTTED.finditer(text):
        begin, done = chain.start(), 0
        parts = chain[0].split(".")
        for i, part in enumerate(parts[:-2]):
            if i >= done and (size := _header_size(part)):
                end = begin + sum(map(len, parts[i : i + 3])) + 2
                yield begin + len(part) - size, 3, end
                done = i + 3
            begin += len(part) + 1


def _header_size(part: str) -> int:
    """Characters at the end of ``part`` that decode to a JSON object naming an algorithm; 0 if there are none."""
    if not HEADER_START.search(part):
        return 0
    for skipped in range(4):  # where the header's first character falls among four isn't known
        data = _decoded(part[skipped:])
        depth = at = 0
        if data.endswith(b"}"):
            for brace in reversed(list(BRACE.finditer(data))):
                depth += 1 if brace[0] == b"}" else -1
                at = brace.start()
                if not depth:
                    break
        if not data.endswith(b"}") or depth or at % 3:
            continue
        try:
            header = json.loads(data[at:])
        except (ValueError, RecursionError):
            continue
        if isinstance(header, dict) and isinstance(header.get("alg"), str):
            return len(part) - skipped - at // 3 * 4
    return 0


def _der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER values that fill ``data`` exactly, else None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length > 127:
            width = length & 127
            if not 0 < width <= 4 or at + width > len(data):
                return None
            length, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + length > len(data):
            return None
        items.append((tag, data[at : at + length]))
        at += length
    return items


def _der_size(data: bytes) -> int:
    """Size of the DER value that ``data`` starts with; 0 if it gives none."""
    if len(data) < 6 or 127 < data[1] and not 0 < data[1] & 127 <= 4:
        return 0
    width = data[1] & 127 if data[1] > 127 else 0
    return 2 + width + (int.from_bytes(data[2 : 2 + width], "big") if width else data[1])


def _is_der_key(data: bytes) -> bool:
    """One sequence with the fields of a key in their order; certificates and requests have others."""
    outer = _der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _der_items(outer[0][1])
    if not inner:
        return False
    tags = [tag for tag, _ in inner]
    if set(tags) == {2}:  # RSA and DSA: numbers alone
        return len(tags) >= 2 and max(len(x) for _, x in inner) >= 16
    if tags[:2] == [2, 4]:  # elliptic curve, with the curve's name
        return 0xA0 in tags
    # A private key with its version, else an encrypted private or a public key: first the kind's object identifier.
    kind = 1 if tags[:3] == [2, 0x30, 4] else 0 if tags in ([0x30, 3], [0x30, 4]) else None
    return kind is not None and bool((x := _der_items(inner[kind][1])) and x[0][0] == 6)


def _names_ssh_key(data: bytes) -> bool:
    return data[:3] == b"\0\0\0" and data[4:].startswith((b"ssh-", b"ecdsa-", b"sk-"))


def _ssh_sizes(peek: Callable[[int, int], bytes], n_bytes: int) -> list[int]:
    """Sizes that an SSH key can have, largest first; ``peek`` gives bytes from a place on, so fields are passed over unread."""

    def after_field(at: int) -> int:
        """Where the length-prefixed field at ``at`` ends; beyond the data if it isn't whole."""
        return at + 4 + int.from_bytes(peek(at, 4), "big") if at + 4 <= n_bytes else n_bytes + 1

    if peek(0, len(OPENSSH)) == OPENSSH:  # cipher, key derivation and its options, number of keys, public keys, private keys
        at = len(OPENSSH)
        for _ in range(3):
            at = after_field(at)
        keys, at = int.from_bytes(peek(at, 4), "big"), at + 4
        if not keys or not _names_ssh_key(peek(at + 4, 12)):
            return []
        while keys >= 0 and at <= n_bytes:
            keys, at = keys - 1, after_field(at)
        return [at] if at <= n_bytes else []
    sizes, at = [], after_field(0)
    for _ in range(SSH_FIELDS):
        if (at := after_field(at)) > n_bytes:
            break
        sizes.append(at)
    return sizes[::-1]


class Encoding(NamedTuple):
    """How bytes are written: what a key's first bytes look like, a run of lines, bits of a character."""

    start: re.Pattern[str]
    lines: re.Pattern[str]
    bits: int
    decode: Callable[[str], bytes]

    def peek(self, run: str, start: int, at: int, n: int) -> bytes:
        """``n`` bytes from byte ``at`` on of what is written from ``start`` on."""
        group = at // 3 * 3  # three bytes are a whole number of characters in every encoding
        first = start + group * 8 // self.bits
        return self.decode(run[first : first + (at - group + n + 2) // 3 * 24 // self.bits])[at - group : at - group + n]


def _lines_of(characters: str) -> re.Pattern[str]:
    return re.compile(f"[{characters}]++(?:{LINE_END}[{characters}]++)*+")


# Every key starts with a DER sequence (byte 0x30), a field length from 4 to 255, or OpenSSH's name.
ENCODINGS = (
    Encoding(re.compile("M[A-P]|AAAA(?!A)|b3Bl"), _lines_of("A-Za-z0-9+/"), 6, lambda x: _decoded(x[: len(x) - (len(x) % 4 == 1)])),
    Encoding(re.compile("30|000000(?!00)|6[fF]7065"), _lines_of("0-9A-Fa-f"), 4, lambda x: bytes.fromhex(x[: len(x) // 2 * 2])),
)


def _encoded_keys(text: str, encoding: Encoding) -> Iterator[Span]:
    end = 0
    while first := encoding.start.search(text, end):
        begin, end = first.start(), encoding.lines.match(text, first.start()).end()
        if end - begin >= SHORTEST:
            yield from _keys_in_lines(text, begin, end, encoding)


def _keys_in_lines(text: str, begin: int, end: int, encoding: Encoding) -> Iterator[Span]:
    """Keys in a run of encoded lines, which may hold other words before and after them."""
    lines, ends, shifts = [], [], []  # where each line ends once joined, and how far that is from its place in the text
    joined = 0
    for stop, after in [*(m.span() for m in WRAP.finditer(text, begin, end)), (end, end)]:
        lines.append(text[begin:stop])
        shifts.append(begin - joined)
        joined += stop - begin
        ends.append(joined)
        begin = after
    run, at = "".join(lines), 0
    while m := encoding.start.search(run, at):
        start, at = m.start(), m.start() + 1
        head = encoding.decode(run[start : start + 32])
        if head[:1] == b"0":
            kind, sizes = 4, [_der_size(head)]
        elif _names_ssh_key(head) or head.startswith(OPENSSH):
            kind, sizes = 5, _ssh_sizes(lambda at, n: encoding.peek(run, start, at, n), (len(run) - start) * encoding.bits // 8)
        else:
            continue
        for size in sizes:
            stop = start - (-8 * size // encoding.bits)
            line = bisect_left(ends, stop)
            if size and line < len(ends) and ends[line] == stop and (kind == 5 or _is_der_key(encoding.decode(run[start:stop]))):
                padding = "=" * (-(stop - start) % 4) if encoding.bits == 6 else ""
                last = shifts[line] + stop
                yield shifts[bisect_right(ends, start)] + start, kind, last + len(padding) * text.startswith(padding, last)
                at = stop
                break


def find_secrets(text: str) -> list[Span]:
    """Start, kind (index in ``KINDS``) and end of every secret, in that order; code points, end exclusive."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans += _signed_tokens(text)
    for encoding in ENCODINGS:
        spans += _encoded_keys(text, encoding)
    return sorted(spans)


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, found`` for every row: kind, start and end of each secret in its whole text.

    Null and empty texts have none, repeated rows are scanned alike, a null doc_id
    stays null, and further columns aren't used.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(x.as_py())] for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "found"])

    rows = docs.select(F.col("doc_id").cast("long"), whole_text(F.col("text")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, found array<struct<kind:string,start:long,end:long>>")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three plain kinds, and all spans as ``kind:start:end``."""
    found = scan(read(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"].isin(*KINDS[:3]))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )
