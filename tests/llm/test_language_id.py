import math
import random
import string
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from fangrid.llm import kneser_ney, language_id, queries
from tests.llm.corpora import SYLLABLES, generate_text, table, create_texts_df

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def reference_ngram_bits(train_texts: list[str], text: str, order: int) -> float:
    def extract_ngrams(document: str) -> list[str]:
        padded = " " * (order - 1) + document + " "
        return [padded[i : i + order] for i in range(len(document) + 1)]

    counts = {
        order: Counter(
            ngram for train_text in train_texts for ngram in extract_ngrams(train_text)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / kneser_ney.ALPHABET_SIZE
        ngram_counts = counts[len(ngram)]
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        n1, n2 = (
            1 + list(ngram_counts.values()).count(frequency) for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return -sum(math.log2(probability(ngram)) for ngram in extract_ngrams(text))


def test_code_lengths_match_reference_kneser_ney(spark):
    rng = random.Random(0)
    train_texts = [generate_text(rng, 40, "south") + " 𝒶b" for _ in range(3)]
    models = kneser_ney.fit_character_models(
        table(spark, [(0, text, "south") for text in train_texts], LABELLED_SCHEMA),
        order=4,
    )
    normalized_texts = [generate_text(rng, 12, "south"), "zzz ñq 𝒶b", "la mi"]
    bits, lengths = kneser_ney.code_lengths(
        [*normalized_texts, "12 LA... Mi!"], list(models.values()), order=4
    )
    assert bits[:, 0] == pytest.approx(
        [
            reference_ngram_bits(train_texts, text, 4)
            for text in [*normalized_texts, "la mi"]
        ]
    )
    assert lengths.tolist() == [len(text) + 1 for text in [*normalized_texts, "la mi"]]


def test_identifies_known_languages_and_rejects_other_text(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 50, language), language)
        for language in SYLLABLES
        for doc_id in range(120)
    ]
    rows += [
        (None, None, "north"),
        (1, "1234", "digits"),
        (2, generate_text(rng, 50), None),
        rows[0],
        rows[0],
    ]
    identifier = language_id.train(
        table(spark, rows, LABELLED_SCHEMA), sample_chars=60_000
    )
    assert identifier.languages == sorted(SYLLABLES)

    cases = [
        (generate_text(rng, length, language), language, False)
        for language in SYLLABLES
        for length in (3, 200)
    ]
    cases += [(text, "und", True) for text in (None, "", "12 + ½ 😀")]
    # The prediction must reflect the whole text, not just its prefix.
    cases += [
        (
            generate_text(rng, 2000, "south")
            + " "
            + (generate_text(rng, 1000) + " ") * 200,
            "north",
            False,
        )
    ]
    unknown_texts = [
        "".join(rng.choices(string.ascii_lowercase + " ", k=400)),
        "αυτή η γλώσσα είναι άγνωστη " * 5,
    ]
    cases += [(text, None, True) for text in unknown_texts]
    docs = create_texts_df(
        spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    )
    for doc_id, prediction in docs.select(
        "doc_id", identifier.identify("text")
    ).collect():
        _, language, rejected = cases[doc_id]
        assert prediction.rejected == rejected and 0 <= prediction.score <= 1
        assert prediction.language in ([language] if language else SYLLABLES)


def test_rejects_related_language_even_below_twice_baseline_cross_entropy(spark):
    rng = random.Random(2)
    identifier = language_id.train(
        table(
            spark,
            [(doc_id, generate_text(rng, 50), "north") for doc_id in range(120)],
            LABELLED_SCHEMA,
        )
    )
    # Create a synthetic dialect by replacing one syllable.
    docs = create_texts_df(
        spark,
        [
            (0, generate_text(rng, 500)),
            (1, generate_text(rng, 500).replace("dag", "dog")),
        ],
    )
    predictions = dict(docs.select("doc_id", identifier.identify("text")).collect())
    assert predictions[1].cross_entropy < 2 * predictions[0].cross_entropy
    assert (predictions[0].rejected, predictions[1].rejected) == (False, True)


def test_ties_break_alphabetically_and_untrained_model_only_rejects_text_without_letters(
    spark,
):
    docs = table(
        spark,
        [(1, "the same words", "b"), (2, "the same words", "a"), (3, None, None)],
        LABELLED_SCHEMA,
    )
    prediction_cols = [
        language_id.train(train_docs).identify("text")
        for train_docs in (docs, docs.limit(0))
    ]
    (tied, untrained), _, (_, empty) = docs.select(*prediction_cols).collect()
    assert (tied.language, tied.score) == ("a", 0.5)
    assert (untrained.language, untrained.rejected, empty.rejected) == (
        "und",
        False,
        True,
    )
    assert docs.limit(0).select(prediction_cols[0]).collect() == []


def test_held_out_accuracy(spark, datasets):
    ground_truth = queries.read_table(spark, datasets["sf0.001"], "documents")
    held_out = (
        queries.document_languages(spark, datasets["sf0.001"])
        .filter("held_out")
        .join(ground_truth, "doc_id")
    )
    accuracy, rejection_rate = held_out.agg(
        expr("avg(int(lang = lang_pred))"), expr("avg(int(rejected))")
    ).first()
    assert accuracy >= 0.97 and rejection_rate <= 0.03
