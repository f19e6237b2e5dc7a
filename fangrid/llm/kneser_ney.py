"""Interpolated Kneser-Ney character models, fitted with Spark and stored as sorted arrays of n-gram hashes.

Text is normalized to lowercase letters and marks. Each run of other characters is collapsed to a single space.
"""

import unicodedata
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_if,
    explode,
    left,
    lit,
    regexp_extract_all,
    substring,
)

from fangrid.llm.arrays import (
    distinct,
    iter_ngram_windows,
    lookup_sorted,
    lengths_to_offsets,
    segment_sums,
)

SPACE = ord(" ")
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The shortest context backs off to a uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16

# `grams` and `contexts` are hashes in ascending order. `own` is an n-gram's discounted probability given its context,
# and `rest` is the backoff weight that a context assigns to the next lower order.
CharacterModel = Mapping[str, np.ndarray]


def fit_character_models(texts: DataFrame, order: int) -> dict[str, CharacterModel]:
    """Fit one model per `lang` on the `text` column. The caller must bound the total text length."""

    @arrow_udf("string")
    def normalize_text(raw_texts: pa.Array) -> pa.Array:
        code_points, offsets = _to_code_points(raw_texts.to_pylist(), order)
        return pa.array(
            [
                part.tobytes().decode("utf-32-le")
                for part in np.split(code_points, offsets[1:-1])
            ]
        )

    ngrams = regexp_extract_all(normalize_text("text"), lit(f"(?=(.{{{order}}}))."))
    highest_order_df = (
        texts.select("lang", explode(ngrams).alias("gram"))
        .groupBy("lang", "gram")
        .count()
    )
    # Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
    suffixes = array(*(substring("gram", start, order) for start in range(1, order)))
    suffixes_df = highest_order_df.select(
        "lang", explode(suffixes).alias("gram")
    ).distinct()
    lower_order_df = suffixes_df.groupBy(
        "lang", substring("gram", 2, order).alias("gram")
    ).count()

    length, count = F.length("gram"), col("count")
    counts_df = highest_order_df.unionByName(lower_order_df).withColumn(
        "context", left("gram", length - 1)
    )
    n1, n2 = (
        count_if(count == frequency).over(Window.partitionBy("lang", length)) + 1
        for frequency in (1, 2)
    )
    counts_df = counts_df.withColumn("discount", n1 / (n1 + 2 * n2))
    context_window = Window.partitionBy("lang", "context")
    total = F.sum(count).over(context_window)
    discounted_prob = (count - col("discount")) / total
    backoff_weight = F.sum("discount").over(context_window) / total
    table = counts_df.select(
        "lang", "gram", discounted_prob.alias("own"), backoff_weight.alias("rest")
    ).toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    return {
        lang: _build_character_model(table.filter(pc.field("lang") == lang), order)
        for lang in languages
    }


def code_lengths(
    texts: Sequence[str], models: Sequence[CharacterModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (texts, models) matrix of code lengths in bits, and the number of characters scored in each text."""
    code_points, offsets = _to_code_points(texts, order)
    bits = np.zeros((len(texts), len(models)))
    for starts, bounds in iter_ngram_windows(offsets, order):
        windows = np.lib.stride_tricks.sliding_window_view(
            code_points[starts[0] : starts[-1] + order], order
        )
        starts = starts - starts[0]
        unique_hashes, inverse = distinct(_hash_ngrams(windows)[starts])
        unique_starts = np.empty(len(unique_hashes), np.intp)
        unique_starts[inverse] = starts
        for model_idx, probabilities in enumerate(
            _ngram_probabilities(windows[unique_starts], models)
        ):
            bits[:, model_idx] -= segment_sums(np.log2(probabilities)[inverse], bounds)
    return bits, np.diff(offsets) - (order - 1)


def _to_code_points(texts: Sequence[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized code points and per-text offsets. Each text starts with `order - 1` spaces of padding."""
    padded = [
        " " * (order - 1) + unicodedata.normalize("NFC", text.lower()) + " "
        for text in texts
    ]
    offsets = lengths_to_offsets(np.array([len(text) for text in padded]))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    is_word_char = np.zeros(code_points.max() + 1, bool)
    is_word_char[code_points] = True
    for code_point in np.flatnonzero(is_word_char):
        is_word_char[code_point] = unicodedata.category(chr(code_point))[0] in "LM"
    in_word = is_word_char[code_points]
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    keep_mask[offsets[:-1, None] + np.arange(order - 1)] = True
    return np.where(in_word, code_points, np.uint32(SPACE))[
        keep_mask
    ], lengths_to_offsets(segment_sums(keep_mask, offsets))


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Leading zeros do not affect the hash, and the empty n-gram hashes to 0."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for code_points in ngrams.T:
        hashes += code_points
        hashes *= HASH_MULTIPLIER
    return hashes


def _build_character_model(table: pa.Table, order: int) -> CharacterModel:
    padded = "".join(pc.utf8_lpad(table["gram"], order, "\0").to_pylist())
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(
        -1, order
    )
    ngram_hashes, ngram_rows = np.unique(_hash_ngrams(code_points), return_index=True)
    context_hashes, context_rows = np.unique(
        _hash_ngrams(code_points[:, :-1]), return_index=True
    )
    discounted_probs = table["own"].to_numpy()[ngram_rows]
    backoff_weights = table["rest"].to_numpy()[context_rows]
    return {
        "grams": ngram_hashes,
        "own": discounted_probs,
        "contexts": context_hashes,
        "rest": backoff_weights,
    }


def _ngram_probabilities(
    ngrams: np.ndarray, models: Sequence[CharacterModel]
) -> np.ndarray:
    """Compute P(last character | context) for each model and n-gram, interpolating from the lowest order up."""
    probabilities = np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    for start in reversed(range(ngrams.shape[1])):
        suffix_hashes, suffix_inverse = np.unique(
            _hash_ngrams(ngrams[:, start:]), return_inverse=True
        )
        context_hashes, context_inverse = np.unique(
            _hash_ngrams(ngrams[:, start:-1]), return_inverse=True
        )
        for row, model in zip(probabilities, models):
            row *= lookup_sorted(model["contexts"], model["rest"], context_hashes, 1.0)[
                context_inverse
            ]
            row += lookup_sorted(model["grams"], model["own"], suffix_hashes, 0.0)[
                suffix_inverse
            ]
    return probabilities
