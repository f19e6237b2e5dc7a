"""Detect and redact secrets.

Three regexes match assignments, access key ids and long hexadecimal strings. In addition, every base64 or hexadecimal
candidate is decoded, and reported only if it parses as a private key, a signed token, or text that itself contains a
secret. The scan needs no shuffle, and a vectorized prefilter skips the Python scan for texts with no candidates.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when

from fangrid.functions.values import to_column
from fangrid.llm.arrays import to_list_array, lengths_to_offsets
from fangrid.llm.corpus import sanitize_text
from fangrid.llm.key_formats import (
    from_base64,
    is_signed_token,
    detect_private_key_kind,
)

REGEX_KINDS = ("assign", "access", "hex")
MASK = "[REDACTED]"

SECRET_NAME_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
ASSIGNMENT_PATTERN = re.compile(
    SECRET_NAME_PATTERN + r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
MIN_SECRET_LENGTH = 8
ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{12,}")
LOWER_HEX_PATTERN = re.compile("[0-9a-f]{32,}")

HEX_PATTERN = re.compile("[0-9A-Fa-f]{32,}")
BASE64_PATTERN = re.compile("[A-Za-z0-9+/_-]{20,}={0,2}")
DOTTED_TOKEN_PATTERN = re.compile(r"(?<![\w-])[\w-]{16,}(?:\.[\w-]+){2,}", re.ASCII)
# Encoders wrap lines at a fixed width, and inside a string literal the line breaks are escaped.
LINE_BREAK_PATTERN = re.compile(r"(?:\s|\\[rn])+", re.ASCII)
WRAPPED_BASE64_PATTERN = re.compile(
    rf"(?<![A-Za-z0-9+/])((?:[A-Za-z0-9+/]{{60,76}}{LINE_BREAK_PATTERN.pattern})+)([A-Za-z0-9+/]*={{0,2}})",
    re.ASCII,
)
PEM_BLOCK_PATTERN = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----([A-Za-z0-9+/=\s\\]+)-----END \1-----", re.ASCII
)

# Every finding contains a match of this pattern, so the prefilter has no false negatives.
PREFILTER_PATTERN = f"{SECRET_NAME_PATTERN}|{ACCESS_KEY_PATTERN.pattern}|-----BEGIN |{BASE64_PATTERN.pattern}"

FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
    }
)


class Finding(NamedTuple):
    """A detected secret, in 0-based code point offsets. `end` is exclusive and the value begins at `value_start`."""

    kind: str
    start: int
    end: int
    value_start: int


def find_secrets(text: Column | str) -> Column:
    """Return all findings in a text as an array of structs, ordered by start and then kind, regex kinds first.

    Findings of different kinds may overlap. Null or empty text yields an empty array.
    """

    @arrow_udf(
        "array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>"
    )
    def scan_batch(texts: pa.Array) -> pa.Array:
        has_candidate = pc.match_substring_regex(texts, PREFILTER_PATTERN)
        findings_per_text = [
            scan_text(text.as_py()) for text in texts.filter(has_candidate)
        ]
        counts = np.zeros(len(texts), int)
        counts[has_candidate.to_numpy(zero_copy_only=False)] = [
            len(findings) for findings in findings_per_text
        ]
        return to_list_array(
            pa.array(
                [finding for findings in findings_per_text for finding in findings],
                FINDING_TYPE,
            ),
            lengths_to_offsets(counts),
        )

    # Mark the UDF nondeterministic so Spark scans each text once, however many expressions use the result.
    return scan_batch.asNondeterministic()(sanitize_text(text))


def redact(text: Column | str, mask: str = MASK) -> Column:
    """Replace each secret, or each group of overlapping secrets, with `mask`. Nulls are preserved."""

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        has_candidate = pc.match_substring_regex(texts, PREFILTER_PATTERN)
        masked = [
            _mask_secrets(text.as_py(), mask) for text in texts.filter(has_candidate)
        ]
        return pc.replace_with_mask(texts, has_candidate, pa.array(masked, texts.type))

    return when(to_column(text).isNotNull(), redact_batch(sanitize_text(text)))


def scan_text(text: str) -> list[Finding]:
    """Return the findings in one text, sorted by start. The sort is stable, so ties stay in detection order."""
    assignments = (
        match
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[1]) >= MIN_SECRET_LENGTH
    )
    findings = [
        Finding("assign", *match.span(), match.start(1)) for match in assignments
    ]
    for kind, pattern in (("access", ACCESS_KEY_PATTERN), ("hex", LOWER_HEX_PATTERN)):
        findings += [
            Finding(kind, *match.span(), match.start())
            for match in pattern.finditer(text)
        ]
    max_end = 0
    for start, end, kind in sorted(
        _iter_validated_secrets(text), key=lambda span: (span[0], -span[1])
    ):
        if end > max_end:
            findings.append(Finding(kind, start, end, start))
            max_end = end
    return sorted(findings, key=lambda finding: finding.start)


def _iter_validated_secrets(text: str) -> Iterator[tuple[int, int, str]]:
    for start, end, data in _iter_decoded_candidates(text):
        if kind := detect_private_key_kind(data) or _detect_encoded_kind(data):
            yield start, end, kind
    for match in DOTTED_TOKEN_PATTERN.finditer(text):
        segments = match[0].split(".")
        start = match.start()
        for token in zip(segments, segments[1:], segments[2:]):
            if is_signed_token(*token):
                yield start, start + len(".".join(token)), "signed_token"
            start += len(token[0]) + 1


def _iter_decoded_candidates(text: str) -> Iterator[tuple[int, int, bytes]]:
    for block in PEM_BLOCK_PATTERN.finditer(text):
        yield *block.span(), from_base64(LINE_BREAK_PATTERN.sub("", block[2]))
    for block in WRAPPED_BASE64_PATTERN.finditer(text):
        # The full lines are followed by either a short final line or an unrelated word, so try both interpretations.
        full_lines = LINE_BREAK_PATTERN.sub("", block[1])
        last_break = LINE_BREAK_PATTERN.findall(block[1])[-1]
        yield block.start(), block.end(1) - len(last_break), from_base64(full_lines)
        if block[2]:
            yield *block.span(), from_base64(full_lines + block[2])
    for match in BASE64_PATTERN.finditer(text):
        yield *match.span(), from_base64(match[0])
    for match in HEX_PATTERN.finditer(text):
        if len(match[0]) % 2 == 0:
            yield *match.span(), bytes.fromhex(match[0])


def _detect_encoded_kind(data: bytes) -> str | None:
    """Return the kind of secret in UTF-8 `data`, if any. Each decoding shrinks the data, so recursion is shallow."""
    try:
        kinds = [
            finding.kind
            for finding in scan_text(data.decode())
            if finding.kind != "hex"
        ]
    except UnicodeDecodeError:
        return None
    return "encoded_" + kinds[0].removeprefix("encoded_") if kinds else None


def _mask_secrets(text: str, mask: str) -> str:
    parts, cursor = [], 0
    for finding in sorted(scan_text(text), key=lambda finding: finding.value_start):
        if finding.value_start >= cursor:
            parts += [text[cursor : finding.value_start], mask]
        cursor = max(cursor, finding.end)
    return "".join(parts) + text[cursor:]
