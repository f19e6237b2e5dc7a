"""Pre-tokenize texts into the words within which a byte-level tokenizer applies its merges."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from fangrid.llm.arrays import lengths_to_offsets

# The split pattern of GPT-2 and compatible vocabularies, and the contraction suffixes it matches after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

OTHER, WHITE_SPACE, LETTER, NUMBER = range(4)

# Control characters that Arrow treats as whitespace, but Unicode and the split pattern do not.
SEPARATORS = range(0x1C, 0x20)


def split_words(texts: pa.Array, pattern: str) -> pa.ListArray:
    """Return all matches of `pattern` in each text, using a much faster vectorized path for `SPLIT_PATTERN`."""
    if pattern != SPLIT_PATTERN:
        return pa.array(
            map(regex.compile(pattern).findall, texts.to_pylist()),
            pa.list_(pa.string()),
        )
    encoded = texts.cast(pa.binary()).to_pylist()
    data = b"".join(encoded)
    offsets = lengths_to_offsets(np.array([len(text) for text in encoded]))
    starts = np.flatnonzero(
        _find_word_starts(np.frombuffer(data + bytes(3), np.uint8), offsets)
    ).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets.astype(np.int32)).astype(np.int32), words
    )


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte offsets where words start, up to and including the end of the last text."""
    classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data), bool)
    is_text_boundary[offsets] = True
    is_start = is_text_boundary.copy()
    # A word is a run of one character class plus an optional leading space, which is split from preceding whitespace.
    class_changes = classes[1:] != classes[:-1]
    is_start[1:] |= class_changes & (data[:-1] != ord(" "))
    last_spaces = np.flatnonzero(
        class_changes & (classes[:-1] == WHITE_SPACE) & ~is_text_boundary[1:]
    )
    while (is_continuation_byte := data[last_spaces] >> 6 == 0b10).any():
        last_spaces -= is_continuation_byte
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero(is_start & (data == ord("'")))
    for suffix in CONTRACTIONS:
        positions = apostrophes[:, None] + np.arange(1, len(suffix) + 1)
        positions = positions[
            ((data[positions] == list(suffix)) & ~is_text_boundary[positions]).all(
                axis=1
            )
        ]
        is_start[positions[:, 0]], is_start[positions[:, -1] + 1] = False, True
    return is_start[: offsets[-1] + 1]


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each byte of valid UTF-8 to the class of the character it belongs to."""

    def classify_code_points(code_points: np.ndarray) -> np.ndarray:
        characters = pa.array(map(chr, code_points), pa.string())
        predicates = (pc.utf8_is_space, pc.utf8_is_alpha, pc.utf8_is_numeric)
        masks = [
            np.isin(code_points, SEPARATORS),
            *(
                predicate(characters).to_numpy(zero_copy_only=False)
                for predicate in predicates
            ),
        ]
        return np.select(masks, [OTHER, WHITE_SPACE, LETTER, NUMBER], OTHER).astype(
            np.uint8
        )

    classes = classify_code_points(np.arange(256))[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    classes[non_ascii] = classify_code_points(unique_code_points)[inverse][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return classes
