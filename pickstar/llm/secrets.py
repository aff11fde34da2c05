"""Find credentials in texts and confirm encoded ones by their inner structure.

Three plain patterns find assignments (``password = ...``), access key ids and
long hex strings. Encoded candidates are then decoded: a signed token must
carry a JSON header that names its algorithm, and a base64 or hex blob must
hold a key encoding whose nested lengths add up exactly.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickstar.llm.tables import map_rows, read_table

ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{32,}")
#: Three base64url parts; a JSON object in base64 starts with "ey".
SIGNED = re.compile(rb"(?<![A-Za-z0-9_-])ey[A-Za-z0-9_-]{6,}\.[A-Za-z0-9_-]{4,}\.[A-Za-z0-9_-]*")
#: The first line of a blob that starts like a DER sequence or an OpenSSH key; a written-out line break may precede it.
BLOB = re.compile(rb"(?:(?<![A-Za-z0-9+/])|(?<=\\[nr]))(?:M[A-P]|b3Bl)[A-Za-z0-9+/]{22,}")
#: A further line of a blob, after a line break that may be indented or written out as in JSON strings.
NEXT_LINE = re.compile(rb"[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*([A-Za-z0-9+/]+)")
HEX_BLOB = re.compile(rb"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{46,}")

KINDS = ("assign", "access", "hex", "signed_token", "private_key")
_OPENSSH = b"openssh-key-v1\0"


def element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, content start and content end of the DER element at ``at``, if it fits before ``end``."""
    if at + 2 > end:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size >= 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or at + width > end:
            return None
        size, at = int.from_bytes(data[at:at + width], "big"), at + width
    return (tag, at, at + size) if at + size <= end else None


def key_size(data: bytes) -> int | None:
    """Length of the private key encoding at the start of ``data``, or None if it isn't one.

    PKCS#1, PKCS#8 and SEC1 keys are a sequence that starts with a small
    version integer and whose elements fill it exactly. OpenSSH keys start
    with a fixed name, followed by three counted strings.
    """
    if data.startswith(_OPENSSH):
        at = len(_OPENSSH)
        for _ in range(3):
            if at + 4 > len(data):
                return None
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at if at <= len(data) else None
    outer = element(data, 0, len(data))
    if not outer or outer[0] != 0x30:
        return None
    _, at, end = outer
    tags = []
    while at < end:
        inner = element(data, at, end)
        if not inner:
            return None
        if not tags and (inner[0] != 0x02 or inner[2] - inner[1] != 1 or data[inner[1]] > 1):
            return None
        tags.append(inner[0])
        at = inner[2]
    pkcs1, wrapped = len(tags) >= 9 and set(tags) == {0x02}, tags[1:3] in ([0x30, 0x04], [0x04, 0xA0], [0x04, 0xA1])
    return end if pkcs1 or wrapped else None


def is_signed_token(token: bytes) -> bool:
    """Whether the first part decodes to a JSON header that names an algorithm."""
    head = token.split(b".")[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + b"=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _starts_key(data: bytes) -> bool:
    """Whether a key encoding can start like this: with its fixed name, or a sequence with a version."""
    if data.startswith(_OPENSSH):
        return True
    at = 2 + (data[1] & 0x7F if data[1] >= 0x80 else 0)
    return data[0] == 0x30 and data[at:at + 2] == b"\x02\x01"


def _base64_keys(data: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of every base64 key; its lines may be indented or joined by written-out line breaks."""
    at = 0
    while match := BLOB.search(data, at):
        at = match.end()
        if not _starts_key(base64.b64decode(match[0][:24])):
            continue
        lines = [match.span()]
        while more := NEXT_LINE.match(data, lines[-1][1]):
            lines.append(more.span(1))
        marks = b"".join(data[start:end] for start, end in lines)
        size = key_size(base64.b64decode(marks + b"A" * (-len(marks) % 4))[:len(marks) * 3 // 4])
        if size is None:
            continue
        need = -(-size * 4 // 3)
        for start, end in lines:
            if need <= end - start:
                break
            need -= end - start
        at = start + need
        while data[at:at + 1] == b"=":
            at += 1
        yield match.start(), at


def _hex_keys(data: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of every key in hex digits."""
    for match in HEX_BLOB.finditer(data):
        size = key_size(bytes.fromhex(match[0][:len(match[0]) // 2 * 2].decode()))
        if size is not None:
            yield match.start(), match.start() + 2 * size


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """All secrets of a whole text as (start, end, kind), in code points, by start and then kind."""
    data = (text or "").encode("utf-8", "surrogatepass")
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(data) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(data) if len(m[0]) >= 16]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(data)]
    found += [(m.start(), m.end(), 3) for m in SIGNED.finditer(data) if is_signed_token(m[0])]
    found += [(start, end, 4) for keys in (_base64_keys, _hex_keys) for start, end in keys(data)]
    found.sort(key=lambda x: (x[0], x[2], x[1]))
    if found and not data.isascii():
        places, at, chars = {}, 0, 0
        for place in sorted({x for start, end, _ in found for x in (start, end)}):
            chars += len(data[at:place].decode("utf-8", "surrogatepass"))
            places[place], at = chars, place
        found = [(places[start], places[end], kind) for start, end, kind in found]
    return [(start, end, KINDS[kind]) for start, end, kind in found]


def write_spans(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's secrets: the id and ``spans`` (start, end, kind), end exclusive, in code points.

    NULL and empty texts have no spans. Each row is scanned on its own, so
    repeated rows and NULL ids give a row each; other columns are left out.
    """
    keep = dict(docs.dtypes)[id_column]
    return map_rows(
        docs.select(F.col(id_column), F.col(text_column)),
        lambda ids, texts: [ids, [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in find_secrets(t)]
                                  for t in texts]],
        f"`{id_column}` {keep}, spans array<struct<start: int, end: int, kind: string>>")


def redact(text: str | None) -> str | None:
    """The text with every secret replaced by ``[secret]``; overlapping spans are replaced as one."""
    if not text:
        return text
    parts, at = [], 0
    for start, end, _ in find_secrets(text):
        if end <= at:
            continue
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = end
    return "".join(parts) + text[at:] if parts else text


def redact_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns, with every secret in the text replaced by ``[secret]``."""
    return docs.withColumn(text_column, F.udf(redact, "string", useArrow=True)(F.col(text_column)))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern matches, and all spans."""
    def digest(ids: list, texts: list) -> list[list]:
        found = [find_secrets(t) for t in texts]
        base = [[s for s in spans if s[2] in KINDS[:3]] for spans in found]
        counts = [[sum(s[2] == kind for s in spans) for spans in base] for kind in KINDS[:3]]
        return [ids, *counts, [hashlib.sha256(write_spans(s).encode()).hexdigest() for s in base],
                [write_spans(s) for s in found]]

    return map_rows(read_table(spark, folder, "documents").select("doc_id", "text"), digest,
                    "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
