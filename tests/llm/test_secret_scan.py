"""Secrets by pattern and by structure. All credentials here are made up for the tests."""

from __future__ import annotations

import base64
import json
import re
from hashlib import sha256
from time import process_time

from cdrscope.llm.queries import secrets
from cdrscope.llm.secret_scan import find_secrets, redact, redact_documents, scan_secrets
from cdrscope.sources.tables import read_table


def der(tag: int, *content: bytes) -> bytes:
    body = b"".join(content)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


RSA = der(0x30, der(2, b"\0"), *(der(2, b"\x01" + bytes(range(60))) for _ in range(8)))
ELLIPTIC = der(0x30, der(2, b"\1"), der(4, b"k" * 32), der(0xA0, b"x"))


def kinds(text: str) -> list[str]:
    return [kind for kind, *_ in find_secrets(text)]


def test_plain_patterns():
    assert find_secrets('API_key": "abc-123" x') == [("assign", 0, 18)]
    assert kinds("password: token: abcdefgh") == []  # the short value takes the second word with it
    assert kinds("pa\u017fsword = abcdefgh to\u212aen = abcdefgh") == []  # not A-Z in either case
    assert kinds("AKIA" + "A" * 15) == [] and kinds("xAKIA" + "A" * 16) == ["access"]
    assert find_secrets("é" + "0a" * 12 + "G") == [("hex", 1, 25)] and kinds("0a" * 11 + "b") == []


def test_encoded_keys_are_confirmed_by_structure():
    for data in (RSA, ELLIPTIC, b"openssh-key-v1\0" + b"n" * 40):
        text = base64.b64encode(data).decode()
        assert "key" in kinds(f"x {text} y") and "key" in kinds(f"x {data.hex().upper()} y")
        lines = "\n".join(text[i:i + 64] for i in range(0, len(text), 64))
        assert "key" in kinds(f"-----BEGIN KEY-----\n{lines}\n-----END KEY-----")
    broken = base64.b64encode(RSA[:5] + b"\x09" + RSA[6:]).decode()
    assert "key" not in kinds(broken) and kinds("Q" * 80) == []


def test_keys_are_found_however_their_lines_are_broken():
    ed25519 = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2b\x65\x70")), der(4, der(4, b"k" * 32)))
    part = lambda data: len(data).to_bytes(4, "big") + data
    openssh = (b"openssh-key-v1\0" + part(b"none") + part(b"none") + part(b"") + b"\0\0\0\1"
               + part(b"p" * 51) + part(b"s" * 136))
    slashes = der(0x30, der(2, b"\0"), der(4, b"\xff" * 1783))  # its length has a slash in base64, too
    for data in (RSA, ELLIPTIC, ed25519, openssh, slashes):
        text = base64.b64encode(data).decode()
        lines = [text[i:i + 64] for i in range(0, len(text), 64)]
        pem = "\n".join(["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----", ""])
        for whole in (json.dumps({"key": pem}), json.dumps(json.dumps({"key": pem})),
                      json.dumps(pem.replace("\n", "\r\n")), json.dumps(pem).replace("/", "\\/"),
                      "key: |\n    " + pem.replace("\n", "\n    "), pem.replace("\n", " "), pem.replace("\n", "")):
            (start, end), = [(a, b) for kind, a, b in find_secrets(whole) if kind == "key"]
            assert whole[start:].replace("\\/", "/").startswith(text[:20]) and whole[:end].replace("\\/", "/").endswith(text[-5:])
            assert whole[end:].lstrip("\\nr \n").startswith("-----END")
        for after in ("\nNext line of text", " next", "\n" + "Q" * 50):
            bare = text.rstrip("=")
            assert ("key", 2, 2 + len(bare)) in find_secrets(f"x\n{bare}{after}")


def test_signed_tokens_need_a_header():
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    assert kinds(f"{part({'alg': 'HS256'})}.{part({'sub': 1})}.{'s' * 43}") == ["token"]
    assert kinds(f"{part({'nothing': 'HS256'})}.{part({'sub': 1})}.{'s' * 43}") == []


def test_redaction():
    text = "a token=abcdefgh b"
    assert redact(text, find_secrets(text)) == "a [secret] b"
    assert redact("abcdef", [("x", 0, 2), ("y", 1, 3), ("z", 4, 5)]) == "[secret]d[secret]f"


def test_tables(spark, make_documents, odd_documents, no_documents):
    rows = {r["doc_id"]: r for r in scan_secrets(odd_documents).collect()}
    assert rows[0]["text"] is None and all(not r["spans"] for r in rows.values())
    clean = redact_documents(make_documents(["token=abcdefgh", None, "fine"]))
    assert [(r["text"], r["n_chars"]) for r in clean.orderBy("doc_id").collect()] == [
        ("[secret]", 8), (None, 1), ("fine", 1)]
    assert scan_secrets(no_documents).count() == 0 and redact_documents(no_documents).count() == 0


def test_time_grows_in_proportion_on_repeated_key_starts():
    # Made-up key headers whose lengths all fit but lead nowhere.
    start = base64.b64encode(b"\x30\x82\x3f\xff\x02\x01\x00\x02\x82\x1f\xff\x01").decode()

    def seconds(repeats: int) -> float:
        text, began = start * repeats, process_time()
        assert "key" not in kinds(text)
        return process_time() - began

    seconds(1000)
    assert seconds(40_000) < 3 * seconds(20_000)


def test_scan_equals_plain_patterns_on_documents(spark, corpus):
    found = {r["doc_id"]: r for r in secrets(spark, corpus).collect()}
    patterns = {
        "assign": r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"(AKIA[A-Z0-9]+)", "hex": r"([0-9a-f]+)"}
    least = {"assign": 6, "access": 20, "hex": 24}
    for row in read_table(spark, corpus, "documents").collect():
        spans = [(m.start(), order, kind, m.end()) for order, (kind, pattern) in enumerate(patterns.items())
                 for m in re.finditer(pattern, row["text"] or "") if len(m[1]) >= least[kind]]
        plain = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        answer = found[row["doc_id"]]
        assert answer["base_sha256"] == sha256(plain.encode()).hexdigest()
        assert [answer[f"n_{k}"] for k in least] == [sum(s[2] == k for s in spans) for k in least]
        assert set(filter(None, plain.split(","))) <= set(answer["spans"].split(","))
