"""Separate a message's unquoted text from its `>`-prefixed quotations."""

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import xxhash

QUOTE_PREFIX_PATTERN = re.compile(r"(?:[ \t]*>)*")
ATTRIBUTION_PATTERN = re.compile(
    r"\b(wrote|writes|said|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$", re.IGNORECASE
)
SENTENCE_BREAK_PATTERN = re.compile(r"[.!?]\s|[。！？]|\n\s*\n")
NON_WORD_PATTERN = re.compile(r"[\W_]+")


class Passage(NamedTuple):
    """A sentence fingerprint: the hash and count of its alphanumeric characters, invariant to line wrapping and case.

    `level` is the quote depth: 0 for unquoted text, 1 for a quotation, 2 for a nested quotation, and so on.
    """

    hash: int
    level: int
    length: int


def parse(text: str) -> tuple[str, list[Passage]]:
    """Return the unquoted text and the distinct passages at every quote level.

    An attribution line such as `On Monday, Kim wrote:` is excluded from both if a deeper quotation follows it.
    """
    blocks = [
        (level, [line for _, line in lines])
        for level, lines in groupby(
            _iter_lines_with_level(text), key=lambda line: line[0]
        )
    ]
    unquoted_blocks, passages = [], {}
    for (level, lines), (next_level, _) in zip(blocks, [*blocks[1:], (0, [])]):
        block = "\n".join(lines).rstrip()
        body, _, last_line = block.rpartition("\n")
        if next_level > level and ATTRIBUTION_PATTERN.search(last_line[-100:]):
            block = body.rstrip()
        if level == 0 and block:
            unquoted_blocks.append(block.lstrip("\r\n"))
        for sentence in SENTENCE_BREAK_PATTERN.split(block.casefold()):
            if normalized := NON_WORD_PATTERN.sub("", sentence):
                passages[
                    Passage(
                        xxhash.xxh3_64_intdigest(normalized.encode()) >> 1,
                        level,
                        len(normalized),
                    )
                ] = None
    return "\n\n".join(unquoted_blocks), list(passages)


def _iter_lines_with_level(text: str) -> Iterator[tuple[int, str]]:
    for line in text.split("\n"):
        prefix = QUOTE_PREFIX_PATTERN.match(line)[0]
        yield prefix.count(">"), line[len(prefix) :]
