"""Structural validation of decoded private keys and signed tokens.

Random bytes almost never contain nested length fields that end exactly at the end of the data. Certificates and
public keys also parse, but have different structures and are not reported.
"""

import base64
import binascii
import json

# DER tags (ITU-T X.690).
INTEGER, OCTET_STRING, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
DER_CONSTRUCTED_BIT = 0x20

# Encoded OID prefixes for password-based encryption in PKCS #5 and PKCS #12.
PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature lengths in bytes for each JSON Web Signature algorithm (RFC 7518, RFC 8037).
RSA_BYTES = range(128, 2049)
SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "ES256K": (64,),
    "EdDSA": (64, 114),
    **dict.fromkeys(("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), RSA_BYTES),
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid base64."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except binascii.Error:
        return b""


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the key type if all of `data` parses as a private key, otherwise None."""
    try:
        return (
            _detect_openssh_kind(data)
            if data.startswith(OPENSSH_MAGIC)
            else _detect_der_kind(data)
        )
    except (ValueError, IndexError):
        return None


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Check that the header is a JSON object naming a known algorithm and that the signature length matches it."""
    try:
        valid_lengths = SIGNATURE_BYTES[json.loads(from_base64(header))["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    return bool(from_base64(payload)) and len(from_base64(signature)) in valid_lengths


def _parse_der_elements(data: memoryview) -> list[tuple[int, memoryview]]:
    """Parse consecutive DER elements into (tag, content) pairs. The elements must span `data` exactly."""
    elements, offset = [], 0
    while offset < len(data):
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length & 0x80:
            length, offset = (
                int.from_bytes(data[offset : offset + length - 0x80], "big"),
                offset + length - 0x80,
            )
        if offset + length > len(data):
            raise ValueError("an element runs past the end of its parent")
        elements.append((tag, data[offset : offset + length]))
        offset += length
    return elements


def _detect_der_kind(data: bytes) -> str | None:
    if data[0] != SEQUENCE:
        return None
    [(_, body)] = _parse_der_elements(memoryview(data))
    fields = _parse_der_elements(body)
    stack = list(fields)
    while stack:
        tag, content = stack.pop()
        stack += _parse_der_elements(content) if tag & DER_CONSTRUCTED_BIT else []

    tags = [tag for tag, _ in fields]
    integers = [
        int.from_bytes(content, "big") for tag, content in fields if tag == INTEGER
    ]
    if (
        tags == [INTEGER] * 9
        and integers[0] == 0
        and integers[1] == integers[4] * integers[5] > 0
    ):
        return "rsa_key"
    if (
        tags == [INTEGER] * 6
        and integers[0] == 0
        and integers[2]
        and integers[1] % integers[2] == 1
    ):
        return "dsa_key"
    if (
        tags[:2] == [INTEGER, OCTET_STRING]
        and integers[0] == 1
        and 20 <= len(fields[1][1]) <= 72
    ):
        return "ec_key"
    if (
        tags[:3] == [INTEGER, SEQUENCE, OCTET_STRING]
        and integers[0] <= 1
        and _get_algorithm_oid(fields[1][1])
    ):
        return "pkcs8_key"
    if tags == [SEQUENCE, OCTET_STRING] and _get_algorithm_oid(fields[0][1]).startswith(
        PBE_OID_PREFIXES
    ):
        return "encrypted_key"
    return None


def _get_algorithm_oid(identifier: memoryview) -> bytes:
    tag, content = _parse_der_elements(identifier)[0]
    return bytes(content) if tag == OBJECT_ID else b""


def _detect_openssh_kind(data: bytes) -> str | None:
    """Detect an OpenSSH key by its layout: cipher, KDF name, KDF options, key count, public keys, private section."""
    offset = len(OPENSSH_MAGIC)

    def read_uint32() -> int:
        nonlocal offset
        offset += 4
        if offset > len(data):
            raise ValueError("a length lies past the end of the key")
        return int.from_bytes(data[offset - 4 : offset], "big")

    def skip_strings(count: int) -> None:
        nonlocal offset
        for _ in range(count):
            length = read_uint32()
            offset += length

    skip_strings(3)
    key_count = read_uint32()
    skip_strings(key_count + 1)
    return "openssh_key" if key_count and offset == len(data) else None
