"""Find secrets in texts: plain patterns, and encoded keys confirmed by structure.

Patterns report what looks like a secret by its surroundings. Base64 and
hexadecimal strings are decoded as well and reported only if the bytes parse
as a private key or, for three dotted parts, as a signed token. A key in base64
may start anywhere and be broken into lines in any way; its own header says
where it ends.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
import sys
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrscope.llm.arrow import record, slices

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "token", "key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
HEX_KEY = re.compile(r"[0-9A-Fa-f]{64,}")
SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]{8,}")
#: The first bytes of a DER sequence, or of an OpenSSH key, in base64.
KEY_START = re.compile(r"M[A-I]|b3BlbnNzaC1rZXktdjEA")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]+")
#: What may break base64 up: white space, quotes, and line ends or slashes escaped as in JSON.
BREAK = re.compile(r"""(?:[\s"']|\\[nrt]?)*""")
#: Lines of base64, for an OpenSSH key whose parts don't say where it ends.
LINES = re.compile(r"[A-Za-z0-9+/_-]+(?:(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*[A-Za-z0-9+/]+)*")
PADDING = re.compile(r"={0,2}")
OPENSSH = b"openssh-key-v1\0"
#: Elements after the version in the longest layout of a private key, and public keys in an OpenSSH one, with room to spare.
MOST_ELEMENTS = 16

SPANS = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("spans", pa.list_(pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))])


def der_header(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the DER element at ``at``, which may end beyond ``data``."""
    if at + 2 > len(data):
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size >= 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or start + width > len(data):
            return None
        size, start = int.from_bytes(data[start:start + width], "big"), start + width
    return tag, start, start + size


def der_element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the DER element at ``at``, if it fits in ``data``."""
    found = der_header(data, at)
    return found if found and found[2] <= len(data) else None


def is_private_key(data: bytes | Base64) -> bool:
    """True for an OpenSSH key, or a DER sequence laid out like a private key.

    Private keys open with a small version number, followed by another
    number (RSA, DSA), a sequence (PKCS 8) or a byte string (elliptic
    curves); all lengths must nest exactly. Only the elements' headers are read.
    """
    if data[:len(OPENSSH)] == OPENSSH:
        return True
    outer = der_element(data, 0)
    if not outer or outer[0] != 0x30 or outer[2] != len(data):
        return False
    version = der_element(data, outer[1])
    if not version or version[0] != 0x02 or version[2] - version[1] != 1 or data[version[1]] > 1:
        return False
    at, tags = version[2], []
    while at < outer[2]:
        element = der_element(data, at)
        if not element or len(tags) == MOST_ELEMENTS:
            return False
        tags.append(element[0])
        at = element[2]
    return len(tags) >= 2 and tags[0] in (0x02, 0x04, 0x30) or tags == [0x04]


def decode_base64(text: str) -> bytes | None:
    """Bytes of standard or URL-safe base64 with or without padding; None if it is neither."""
    plain = re.sub(r"[\r\n=]", "", text).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


class Stretch:
    """Base64 of a text from one place on, joined over breaks, with the place of each letter.

    ``most`` letters are read, for where only a beginning is wanted.
    """

    def __init__(self, text: str, at: int, most: int = sys.maxsize):
        parts, size = [], 0
        self.starts, self.places = [], []
        while size < most and (found := BASE64.match(text, at, min(at + most - size, len(text)))):
            self.starts.append(size)
            self.places.append(at)
            parts.append(found[0])
            size += len(found[0])
            self.end = found.end()
            at = BREAK.match(text, self.end).end()
        self.letters = "".join(parts)

    def number(self, place: int) -> int:
        """Number of the letter at a place of the text."""
        run = bisect_right(self.places, place) - 1
        return self.starts[run] + place - self.places[run]

    def place(self, number: int) -> int:
        """Place of a letter in the text."""
        run = bisect_right(self.starts, number) - 1
        return self.places[run] + number - self.starts[run]


class Base64:
    """The bytes from one letter of a stretch on. Only those asked for are decoded."""

    def __init__(self, stretch: Stretch, first: int, size: int | None = None):
        self.stretch, self.first = stretch, first
        whole = (len(stretch.letters) - first) * 3 // 4
        self.size = whole if size is None else min(size, whole)

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, key: int | slice) -> int | bytes:
        start, stop, _ = (key if isinstance(key, slice) else slice(key, key + 1)).indices(self.size)
        first = self.first + start // 3 * 4
        letters = self.stretch.letters[first:self.first - (-stop // 3) * 4]
        # A single letter left over holds no whole byte.
        data = (decode_base64(letters[:-1] if len(letters) % 4 == 1 else letters) or b"")[start % 3:start % 3 + max(0, stop - start)]
        return data if isinstance(key, slice) else data[0]

    def text_end(self, size: int) -> int:
        """Where the text of the first ``size`` bytes ends."""
        return self.stretch.place(self.first - (-size * 4 // 3) - 1) + 1


def openssh_size(data: Base64) -> int | None:
    """Size of the OpenSSH key: cipher, its options, public keys and private part; None if it is cut short."""
    place, left, counted = len(OPENSSH), 3, False
    while left or not counted:
        head = data[place:place + 4]
        number, place = int.from_bytes(head, "big"), place + 4
        if len(head) < 4 or not left and number > MOST_ELEMENTS:
            return None
        if left:
            place, left = place + number, left - 1
        else:
            left, counted = number + 1, True  # the public keys and the private part
    return place if place <= len(data) else None


def find_encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every private key in base64."""
    at, stretch = 0, None
    while found := KEY_START.search(text, at):
        start = found.start()
        at = start + 1
        openssh = text.startswith("b3Bl", start)
        if not openssh:
            head = Base64(Stretch(text, start, 12), 0)[:9]  # enough for the longest header and the version
            outer = der_header(head, 0)
            if not outer or head[outer[1]:outer[1] + 2] != b"\2\1":
                continue
        if stretch is None or start >= stretch.end:
            stretch = Stretch(text, start)
        data = Base64(stretch, stretch.number(start))
        if openssh:
            size = openssh_size(data)
            end = data.text_end(size) if size else LINES.match(text, start).end()
        else:
            if outer[2] > len(data) or not is_private_key(Base64(stretch, data.first, outer[2])):
                continue
            end = data.text_end(outer[2])
        at = PADDING.match(text, end).end()
        yield start, at


def is_signed_token(text: str) -> bool:
    """True if the first part is a JSON header that names its algorithm."""
    try:
        header = json.loads(decode_base64(text.split(".")[0]) or b"")
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, in code points, by start, then kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("token", *m.span()) for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    found += [("key", *span) for span in find_encoded_keys(text)]
    for m in HEX_KEY.finditer(text):
        if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0])):
            found.append(("key", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str, spans: list[tuple[str, int, int]], mark: str = "[secret]") -> str:
    """Text with every span replaced by ``mark``; spans that touch or overlap share one."""
    out, at = [], 0
    for _, start, end in spans:
        if start > at or not out:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Secrets of every document: doc_id, text without them, and their spans.

    ``documents`` has ``doc_id`` (long) and ``text``; whole texts are
    searched. A null text stays null and has no spans. Repeated rows each
    give a row.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(1).to_pylist()
            found = [find_secrets(text or "") for text in texts]
            yield record(SPANS, {
                "doc_id": batch.column(0),
                "text": [redact(t, s) if s else t for t, s in zip(texts, found)],
                "spans": [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found],
            })

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(
        scan, "doc_id long, text string, spans array<struct<kind:string,start:long,end:long>>")


def redact_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with all columns and rows, and every secret in ``text`` replaced.

    ``n_chars``, if there, is set to the new length where a text changed.
    """
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            old = batch.column("text").to_pylist()
            new = [redact(text, spans) if text and (spans := find_secrets(text)) else text for text in old]
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["text"] = pa.array(new, batch.schema.field("text").type)
            if "n_chars" in columns:
                sizes = [size if a is b else len(b)
                         for size, a, b in zip(columns["n_chars"].to_pylist(), old, new)]
                columns["n_chars"] = pa.array(sizes, batch.schema.field("n_chars").type)
            yield pa.record_batch([*columns.values()], names=[*columns])

    return documents.mapInArrow(clean, documents.schema)
