"""All keys, tokens and passwords in these tests are dummy values that grant no access."""

import base64
import hashlib
import random
import re
import textwrap

import pyarrow.parquet as pq
import pytest

from fangrid.llm import queries, secret_scan
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_texts_df, with_edge_case_ids

RANDOM_BYTES = random.Random(0).randbytes(400)


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    return (
        bytes([tag])
        + (
            bytes([len(body)])
            if len(body) < 128
            else b"\x82" + len(body).to_bytes(2, "big")
        )
        + body
    )


def integers(*values: int) -> bytes:
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1, "big"))
        for value in values
    )


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_wrapped_base64(data: bytes, line_break: str = "\n") -> str:
    return line_break.join(textwrap.wrap(b64(data), 64))


def encode_pem(label: str, data: bytes, line_break: str = "\n") -> str:
    return line_break.join(
        [
            f"-----BEGIN {label}-----",
            encode_wrapped_base64(data, line_break),
            f"-----END {label}-----",
        ]
    )


def make_jwt(header: bytes, signature_length: int) -> str:
    parts = (header, b'{"sub":"nobody"}', RANDOM_BYTES[:signature_length])
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_ssh_strings(*values: bytes) -> bytes:
    return b"".join(len(value).to_bytes(4, "big") + value for value in values)


P, Q = 2**127 - 1, 2**521 - 1
RSA_KEY = encode_der(0x30, integers(0, P * Q, 65537, 5, P, Q, 7, 11, 13))
EC_KEY = encode_der(
    0x30,
    integers(1),
    encode_der(4, RANDOM_BYTES[:32]),
    encode_der(0xA0, encode_der(6, bytes.fromhex("2a8648ce3d030107"))),
)
ED25519_ALGORITHM_ID = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
PKCS8_KEY = encode_der(
    0x30,
    integers(0),
    ED25519_ALGORITHM_ID,
    encode_der(4, encode_der(4, RANDOM_BYTES[:32])),
)
ENCRYPTED_PKCS8_KEY = encode_der(
    0x30,
    encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
    encode_der(4, RANDOM_BYTES[:64]),
)
OPENSSH_KEY = (
    b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(RANDOM_BYTES[:51], RANDOM_BYTES[:136])
)

VALID_SECRETS = [
    ("rsa_key", encode_pem("RSA PRIVATE KEY", RSA_KEY)),
    ("rsa_key", encode_wrapped_base64(RSA_KEY, "\r\n  ")),
    ("dsa_key", b64(encode_der(0x30, integers(0, 6 * P + 1, P, 2, 3, 4)))),
    ("ec_key", EC_KEY.hex().upper()),
    ("pkcs8_key", b64(PKCS8_KEY)),
    ("pkcs8_key", encode_pem("PRIVATE KEY", PKCS8_KEY, "\\n")),
    ("encrypted_key", encode_pem("ENCRYPTED PRIVATE KEY", ENCRYPTED_PKCS8_KEY)),
    ("openssh_key", encode_pem("OPENSSH PRIVATE KEY", OPENSSH_KEY)),
    ("signed_token", make_jwt(b'{"alg":"HS256"}', 32)),
    ("encoded_assign", b64(b"password: not-a-real-one")),
    (
        "encoded_ec_key",
        b64(b64(encode_pem("EC PRIVATE KEY", EC_KEY).encode()).encode()),
    ),
]
NON_SECRETS = [
    b64(RANDOM_BYTES),
    encode_pem("RSA PRIVATE KEY", RSA_KEY[:-3]),
    encode_pem("RSA PRIVATE KEY", RSA_KEY + b"\0"),
    b64(encode_der(0x30, integers(0, P * Q + 2, 65537, 5, P, Q, 7, 11, 13))),
    b64(
        encode_der(
            0x30,
            integers(1),
            encode_der(4, RANDOM_BYTES[:32]),
            encode_der(0xA0, b"\x06\x7f"),
        )
    ),
    encode_pem(
        "PUBLIC KEY",
        encode_der(0x30, ED25519_ALGORITHM_ID, encode_der(3, RANDOM_BYTES[:33])),
    ),
    b64(OPENSSH_KEY[:-1]),
    make_jwt(b'{"alg":"HS256"}', 31),
    make_jwt(b'{"typ":"JWT","x":1}', 32),
    make_jwt(b'["alg","HS256"]', 32),
]


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("kind", "secret"), VALID_SECRETS, ids=[kind for kind, _ in VALID_SECRETS]
)
def test_well_formed_keys_and_tokens_are_reported_once(kind, secret):
    assert secret_scan.scan_text(f"é😀 {secret}\nand so on.") == [
        (kind, 3, 3 + len(secret), 3)
    ]


@pytest.mark.parametrize("text", NON_SECRETS, ids=range(len(NON_SECRETS)))
def test_non_secrets_are_not_reported(text):
    assert secret_scan.scan_text(f"see {text} here") == []


@pytest.mark.parametrize(
    "unit",
    ["eyJ", "A" * 64 + "\n", "-----BEGIN A-----", "token" + " " * 50, "Z" * 19 + "."],
)
def test_scans_repetitive_text_in_linear_time(unit):
    assert secret_scan.scan_text(unit * (300_000 // len(unit))) == []


def test_finds_and_redacts_secrets_in_spark(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "api_KEY",
        "ſecret",
        "passwd",
        "AKIA",
        "ABC123",
        "0af3" * 4,
        "x.y",
        ": ",
        *"=' 😀\n",
    ]
    long_text = "word " * 300_000 + "secret=12345678"
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
        long_text,
    ]
    rows = with_edge_case_ids([*texts, *(secret for _, secret in VALID_SECRETS)])
    docs_df = create_texts_df(spark, rows)
    result = docs_df.select(
        "text", secret_scan.find_secrets("text"), secret_scan.redact("text")
    ).collect()
    assert len(result) == len(rows)
    for text, findings, redacted in result:
        assert [tuple(finding) for finding in findings] == secret_scan.scan_text(
            text or ""
        )
        assert [
            finding[:3]
            for finding in findings
            if finding.kind in secret_scan.REGEX_KINDS
        ] == reference_spans(text)
        assert (redacted == text) == (not findings) and not secret_scan.scan_text(
            redacted or ""
        )
    assert docs_df.limit(0).select(secret_scan.find_secrets("text")).collect() == []


def test_query_matches_reference_on_sample_dataset(spark, datasets):
    expected = []
    for row in pq.read_table(f"{datasets['sf0.01']}/documents.parquet").to_pylist():
        spans = reference_spans(row["text"])
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in secret_scan.REGEX_KINDS
        )
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(serialized_spans for *_, serialized_spans in expected)
    assert_same_rows(queries.secret_spans(spark, datasets["sf0.01"]), expected)
