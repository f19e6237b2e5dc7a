import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from fangrid.llm import queries, scoring
from fangrid.llm.corpus import MAX_CACHED_ENTRIES
from fangrid.llm.ppm import END, START, ALPHABET_SIZE, PpmModel, symbol_probabilities
from fangrid.llm.unigrams import UnigramModel
from tests.helpers import assert_same_rows, spark_conf
from tests.llm.corpora import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    generate_text,
    create_texts_df,
    with_edge_case_ids,
    words,
)


class ReferencePpm:
    """Reference PPM model that backs off from the longest context using escapes and symbol exclusion."""

    def __init__(self, train_texts: list[str | None], order: int):
        self.order = order
        self.trie = defaultdict(Counter)
        for (context, symbol), count in sum(
            map(self.events, train_texts), Counter()
        ).items():
            for start in range(order + 1):
                self.trie[context[start:]][symbol] += count

    def events(self, text: str | None) -> Counter:
        data = START * self.order + (text or "").translate(ASCII_LOWER).encode() + END
        return Counter(
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        )

    def probability(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.trie[context[start:]]:
                total = sum(
                    count for other, count in counts.items() if other not in excluded
                ) + len(counts)
                if symbol in counts:
                    return escape_prob * counts[symbol] / total
                escape_prob, excluded = escape_prob * len(
                    counts
                ) / total, excluded | set(counts)
        return escape_prob / (ALPHABET_SIZE - len(excluded))

    def log10(self, text: str | None) -> float:
        return sum(
            count * math.log10(self.probability(*event))
            for event, count in self.events(text).items()
        )


def build_unigram_scorer(train_texts: list[str | None]):
    counts = Counter(token for text in train_texts for token in [*words(text), None])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def score_text(text: str | None) -> tuple[int, int, float]:
        freqs = [counts[token] for token in [*words(text), None]]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 0.1) / smoothed_total) for count in freqs),
        )

    return score_text


def test_scores_match_reference_models_with_small_cache(spark):
    rng = random.Random(0)
    train_texts = [
        *EDGE_CASE_TEXTS[:5],
        *(generate_text(rng, 60, language) for language in ("north", "north", "south")),
    ]
    rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(rng, 30, "east"),
            (generate_text(rng, 50) + " ") * 3500,
            train_texts[-1],
        ]
    )
    train_df = create_texts_df(spark, enumerate(train_texts))
    with spark_conf(spark, {MAX_CACHED_ENTRIES.key: "400"}):
        models = {
            "words": UnigramModel(train_df),
            "short": PpmModel(train_df, order=2),
            "long": PpmModel(train_df, order=5),
        }
        scores_df = scoring.score(create_texts_df(spark, rows), **models)
    scores_df = scores_df.select("doc_id", "words.*", "short.log10", "long.log10")
    score_unigrams = build_unigram_scorer(train_texts)
    short_ppm = ReferencePpm(train_texts, 2)
    long_ppm = ReferencePpm(train_texts, 5)
    assert_same_rows(
        scores_df,
        [
            (doc_id, *score_unigrams(text), short_ppm.log10(text), long_ppm.log10(text))
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize("context", [b"ab", b"ra", b"za", b"zz", START * 2])
def test_symbol_probabilities_sum_to_one(context):
    trie = ReferencePpm(["abracadabra", "barbara"], 2).trie
    entries = [[], [], []]
    for prefix, counts in trie.items():
        entries[len(prefix)] += [
            (int.from_bytes(prefix, "big") * 256 + symbol, count)
            for symbol, count in counts.items()
        ]
    levels = [np.array(sorted(level)).T for level in entries]
    assert symbol_probabilities(
        levels, int.from_bytes(context, "big") * 256 + np.arange(ALPHABET_SIZE)
    ).sum() == pytest.approx(1)


def test_empty_training_set_and_empty_input(spark):
    empty_df = create_texts_df(spark, [])
    models = {"words": UnigramModel(empty_df), "bytes": PpmModel(empty_df)}
    scores_df = scoring.score(create_texts_df(spark, [(1, "ab")]), **models).select(
        "words.*", "bytes.*"
    )
    assert_same_rows(scores_df, [(2, 0, 0.0, 3, 0, -3 * math.log10(ALPHABET_SIZE))])
    assert scoring.score(empty_df, bytes=models["bytes"]).collect() == []


def test_query_trains_on_90_percent_and_scores_held_out_split(spark, datasets):
    docs = pq.read_table(f"{datasets['sf0.001']}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"] for row in docs}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    score_unigrams = build_unigram_scorer(train_texts)
    num_train_tokens = sum(len(words(text)) + 1 for text in train_texts)
    rows = queries.language_model_scores(spark, datasets["sf0.001"]).collect()
    expected = [
        (
            doc_id,
            doc_id in held_out_ids,
            *score_unigrams(text)[:2],
            num_train_tokens,
            score_unigrams(text)[2],
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 2.6
