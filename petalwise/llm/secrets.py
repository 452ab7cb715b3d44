"""Find credentials in text and confirm encoded ones by their structure.

Three plain patterns are always reported: ``assign`` (a key word, a separator
and a value), ``access`` (access-key identifiers) and ``hex`` (long lower-case
hexadecimal runs). Longer encoded runs are reported only when decoding them
confirms what they are. An equals sign only ends a run, so a value is decoded
without the name it is assigned to:

* ``pem``: an armoured private key whose body decodes to a well-formed or, by
  its headers, encrypted key; line breaks and signs may be escaped, as in JSON strings
* ``jwt``: a dotted token whose header and payload decode to JSON and whose
  header names an algorithm
* ``der``: base64 or hex of a private key encoded as nested, length-prefixed fields
  that fill their parent exactly
* ``encoded``: base64 or hex of readable text that itself holds a credential

Spans count code points, end exclusive. Null and empty texts have no spans.
Only the text is read, so other columns, repeated rows and equal ids do not
matter.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalwise.sources.tables import read_table

KINDS = ("assign", "access", "hex", "pem", "jwt", "der", "encoded")
PLAIN_KINDS = KINDS[:3]
REDACTED = "[REDACTED]"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_LONG_RUN = re.compile(r"[A-Za-z0-9+/_-]{22,}=*")
# Possessive, and only from the start of a run, so that long runs are read once.
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(ey[A-Za-z0-9_-]{6,}+)\.([A-Za-z0-9_-]{4,}+)\.([A-Za-z0-9_-]*+)")
_ESCAPE = re.compile(r"\\+(?:u([0-9A-Fa-f]{4})|([nrt/]))")
_ARMOUR = re.compile(r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----((?:[^-]|-(?!----))*+)-----END \1PRIVATE KEY-----")
_INNER_KEY = re.compile("/(?=M[A-P])")  # base64 of a sequence's tag, after a path or another value
_OPENSSH = b"openssh-key-v1\x00"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _unbase64(run: str) -> bytes | None:
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    if "=" in body or len(body) % 4 == 1:
        return None
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def _is_armoured_key(body: str) -> bool:
    """Whether the text between the armour lines holds a private key, in the clear or encrypted."""
    plain = _ESCAPE.sub(lambda m: chr(int(m[1], 16)) if m[1] else "/" if m[2] == "/" else "\n", body)
    lines = [line.strip() for line in plain.split("\n")]
    data = _unbase64("".join("".join(line for line in lines if ":" not in line).split()))
    if not data:
        return False
    encrypted = any(line.startswith("DEK-Info:") for line in lines) and len(data) % 8 == 0
    return encrypted or is_key_encoding(data) or _is_openssh_key(data)


def _fields(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """Tag, content start and content end of each field; None unless they fill the range."""
    found = []
    while start < end:
        if start + 2 > end:
            return None
        tag, length, start = data[start], data[start + 1], start + 2
        if length >= 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or start + size > end:
                return None
            length, start = int.from_bytes(data[start : start + size], "big"), start + size
        if start + length > end:
            return None
        found.append((tag, start, start + length))
        start += length
    return found


def is_key_encoding(data: bytes) -> bool:
    """Whether bytes are a private key in nested length-prefixed (DER) form."""
    outer = _fields(data, 0, len(data))
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _fields(data, outer[0][1], outer[0][2])
    if not inner or len(inner) < 2:
        return False
    tags = [tag for tag, _, _ in inner]
    if any(tag == 0x30 and not _fields(data, a, b) for tag, a, b in inner):
        return False
    whole_numbers = (len(inner) == 6 or len(inner) >= 9) and set(tags[:9]) == {0x02}
    wrapped = tags[:3] == [0x02, 0x30, 0x04]
    curve = tags[:2] == [0x02, 0x04] and inner[1][2] - inner[1][1] >= 16
    encrypted = tags == [0x30, 0x04] and inner[1][2] - inner[1][1] >= 64
    return whole_numbers or wrapped or curve or encrypted


def _inner_keys(run: str) -> list[int]:
    """Places after a slash where a key begins that fills the rest of a base64 run, by its length field."""
    found, end = [], len(run.rstrip("="))
    for m in _INNER_KEY.finditer(run):
        head = _unbase64(run[m.end() : m.end() + 8]) or b""
        if len(head) == 6:
            size = head[1] & 0x7F if head[1] >= 0x80 else 0
            length = int.from_bytes(head[2 : 2 + size], "big") if size else head[1]
            if size <= 4 and 2 + size + length == (end - m.end()) * 3 // 4:
                found.append(m.end())
    return found


def _is_openssh_key(data: bytes) -> bool:
    if not data.startswith(_OPENSSH):
        return False
    at = len(_OPENSSH)
    for _ in range(3):  # cipher name, key derivation name and its options
        if at + 4 > len(data):
            return False
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    return at + 4 <= len(data)


def _is_json_object(segment: str, key: str | None = None) -> bool:
    data = _unbase64(segment)
    if not data or data[:1] != b"{":
        return False
    try:
        value = json.loads(data)
    except (ValueError, RecursionError):
        return False
    return isinstance(value, dict) and (key is None or isinstance(value.get(key), str))


def _plain_spans(text: str) -> list[Span]:
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in _ASSIGN_WORDS):
        spans += [Span("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [Span("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return spans


def _run_spans(text: str, start: int, end: int) -> list[Span]:
    """Hexadecimal spans of one long run, and what decoding the run confirms."""
    spans = [Span("hex", *m.span()) for m in _HEX.finditer(text, start, end) if m.end() - m.start() >= 24]
    run = text[start:end]
    decoded = [(start, _unbase64(run))] + [(start + at, _unbase64(run[at:])) for at in _inner_keys(run)]
    digits = run[2:] if run[:2].lower() == "0x" else run
    if len(digits) % 2 == 0 and re.fullmatch(r"[0-9A-Fa-f]+", digits):
        decoded.append((end - len(digits), bytes.fromhex(digits)))
    for first, data in decoded:
        if not data:
            continue
        if is_key_encoding(data):
            spans.append(Span("der", first, end))
        elif data.isascii() and _plain_spans(data.decode("ascii")):
            spans.append(Span("encoded", first, end))
    return spans


def scan(text: str | None) -> list[Span]:
    """All credential spans of a text, by start and then kind."""
    if not text:
        return []
    spans = _plain_spans(text)
    for m in _LONG_RUN.finditer(text):
        if len(m[0]) >= 24:  # with its padding
            spans += _run_spans(text, *m.span())
    if "ey" in text:  # base64 of the opening of a JSON object
        spans += [
            Span("jwt", *m.span())
            for m in _TOKEN.finditer(text)
            if _is_json_object(m[1], "alg") and _is_json_object(m[2])
        ]
    if "PRIVATE KEY-----" in text:
        spans += [Span("pem", *m.span()) for m in _ARMOUR.finditer(text) if _is_armoured_key(m[2])]
    return sorted(set(spans), key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def redact(text: str | None) -> str | None:
    """The text with every span (overlapping ones merged) replaced by a marker."""
    spans = scan(text)
    if not spans:
        return text
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at : span.start], REDACTED]
        at = max(at, span.end)
    return "".join(parts) + text[at:]


def _span_arrays(texts: pa.Array) -> pa.Array:
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    return pa.array([[s._asdict() for s in scan(t)] for t in texts.to_pylist()], pa.list_(item))


def _redacted(texts: pa.Array) -> pa.Array:
    return pa.array([redact(t) for t in texts.to_pylist()], pa.string())


def secret_spans(text: str | Column) -> Column:
    """Column of credential spans of a text column."""
    return F.arrow_udf(_span_arrays, "array<struct<kind:string,start:int,end:int>>")(text)


def redact_secrets(text: str | Column) -> Column:
    """A text column with its credentials replaced by a marker; null stays null."""
    return F.arrow_udf(_redacted, "string")(text)


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the credential ``spans`` of every row's whole ``text``."""
    return documents.select("doc_id", secret_spans("text").alias("spans"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credential counts and span digests of every document."""

    def listed(spans):
        return F.concat_ws(
            ",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        )

    spans = F.col("spans")
    plain = F.filter(spans, lambda s: s["kind"].isin(*PLAIN_KINDS))

    def count(kind):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    return find_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
