"""Language identification by selecting the character model with the lowest cross-entropy (bits per character).

Held-out texts calibrate two things: how the margin over the other languages maps to a confidence score, and the
cross-entropy threshold above which a text is rejected as none of the known languages.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from fangrid.llm.arrays import chunk_by_bytes, flatten_lists, to_list_array
from fangrid.llm.corpus import sanitize_text
from fangrid.llm.kneser_ney import code_lengths, fit_character_models
from fangrid.operators.lookup import lookup
from fangrid.sources.scratch import materialize

UNDETERMINED = "und"
PREDICTION_SCHEMA = (
    "struct<language: string, score: double, cross_entropy: double, rejected: boolean>"
)

# Every Nth sampled text is held out from training and used for calibration.
CALIBRATION_STEP = 5

# Each sampled text counts as at least this many characters, which also bounds the sample's row count.
MIN_EFFECTIVE_LENGTH = 200

# Minimum rejection threshold as a multiple of the median calibration cross-entropy, even if the texts barely vary.
# Must stay well below 2, which is roughly the ratio for a related language.
MIN_REJECTION_THRESHOLD = 1.25

# Bits per character have a standard deviation of about 2.5. Allow three standard errors for length n: 7.5 / sqrt(n).
SHORT_TEXT_ALLOWANCE = 7.5

SHARPNESS_CHOICES = 2.0 ** np.arange(-6, 3.5, 0.5)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier. `models` and their cross-entropy thresholds (`limits`) are aligned with `languages`."""

    languages: Sequence[str]
    models: Broadcast
    order: int
    limits: np.ndarray
    sharpness: float = 1.0

    def identify(self, text: Column | str) -> Column:
        """Classify each text as a whole, returning a struct of `language`, `score`, `cross_entropy` and `rejected`.

        The score is the calibrated probability that the prediction is correct among the known languages. A rejected
        text still reports its closest language, and ties go to the first label in code point order. A null text or
        one without letters is rejected as `und` with score 0. If no language was trained, all other texts are `und`
        but not rejected.
        """

        @arrow_udf(PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._verdicts(texts[chunk].to_pylist())
                    for chunk in chunk_by_bytes(texts)
                ]
            )

        # Mark the UDF nondeterministic so that filtering on one field does not make Spark evaluate it twice.
        return predict.asNondeterministic()(sanitize_text(text))

    def _verdicts(self, texts: Sequence[str]) -> pa.StructArray:
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        min_entropies = np.full(len(texts), np.nan)
        rejected = ~has_letter
        if self.languages:
            entropies, lengths = (
                values[has_letter] for values in self._cross_entropies(texts)
            )
            best_idx = entropies.argmin(axis=1)
            labels[has_letter] = np.array(self.languages, object)[best_idx]
            scores[has_letter] = _language_probabilities(
                entropies, lengths, self.sharpness
            ).max(axis=1)
            min_entropies[has_letter] = entropies.min(axis=1)
            rejected[has_letter] = (
                _rejection_scores(entropies, lengths) > self.limits[best_idx]
            )
        fields = [
            pa.array(labels, pa.string()),
            scores,
            pa.array(min_entropies, from_pandas=True),
            rejected,
        ]
        return pa.StructArray.from_arrays(
            fields, ["language", "score", "cross_entropy", "rejected"]
        )

    def _cross_entropies(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        bits, lengths = code_lengths(texts, self.models.value, self.order)
        lengths = np.maximum(lengths, 1)
        return bits / lengths[:, None], lengths

    def calibrated(
        self, holdout_df: DataFrame, false_rejection_rate: float
    ) -> "LanguageIdentifier":
        """Fit `limits` and `sharpness` on a bounded holdout set of `text` rows, each labelled with a known `lang`."""

        def score_batches(batches):
            for batch in batches:
                for chunk in chunk_by_bytes(batch["text"]):
                    entropies, lengths = self._cross_entropies(
                        batch["text"][chunk].to_pylist()
                    )
                    entropy_lists = to_list_array(
                        entropies.ravel(),
                        np.arange(len(lengths) + 1) * len(self.languages),
                    )
                    yield pa.record_batch(
                        {
                            "lang": batch["lang"][chunk],
                            "entropies": entropy_lists,
                            "length": lengths,
                        }
                    )

        table = holdout_df.mapInArrow(
            score_batches, "lang string, entropies array<double>, length bigint"
        ).toArrow()
        if not len(table):
            return self
        entropies = flatten_lists(table["entropies"])[0].reshape(len(table), -1)
        lengths = table["length"].to_numpy()
        true_labels = np.array(
            [self.languages.index(lang) for lang in table["lang"].to_pylist()]
        )
        thresholds = self.limits.copy()
        for lang_idx in np.unique(true_labels):
            mask = true_labels == lang_idx
            quantile = np.quantile(
                _rejection_scores(entropies[mask], lengths[mask]),
                1 - false_rejection_rate,
                method="higher",
            )
            thresholds[lang_idx] = max(
                quantile, MIN_REJECTION_THRESHOLD * np.median(entropies[mask, lang_idx])
            )
        one_hot = np.eye(len(self.languages))[true_labels]
        errors = [
            np.square(
                _language_probabilities(entropies, lengths, sharpness) - one_hot
            ).sum()
            for sharpness in SHARPNESS_CHOICES
        ]
        return replace(
            self,
            limits=thresholds,
            sharpness=SHARPNESS_CHOICES[np.argmin(np.round(errors, 6))],
        )


def train(
    labelled_df: DataFrame,
    order: int = 4,
    sample_chars: int = 16_000_000,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Train on the `text` and `lang` of whole documents, sampled by a hash of `doc_id` and `text`.

    The `sample_chars` budget bounds the model size. It is split equally across languages, and each may exceed its
    quota by one text. At most about `false_rejection_rate` of the texts in a known language are rejected; a language
    with fewer than five distinct texts is not calibrated and rejects nothing. Rows with no label or no letters are
    skipped, and texts are deduplicated.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    sc = labelled_df.sparkSession.sparkContext
    sample_df = materialize(_sample_per_language(labelled_df, sample_chars))
    is_holdout = col("place") % CALIBRATION_STEP == 0
    models = fit_character_models(
        sample_df.where(~is_holdout).repartition(sc.defaultParallelism), order
    )
    thresholds = np.full(len(models), np.inf)
    identifier = LanguageIdentifier(
        list(models), sc.broadcast(list(models.values())), order, thresholds
    )
    return identifier.calibrated(sample_df.where(is_holdout), false_rejection_rate)


def _sample_per_language(labelled_df: DataFrame, sample_chars: int) -> DataFrame:
    """Sample texts in random order up to each language's quota, downsampling first to keep per-task sorts small."""
    text = sanitize_text("text")
    valid_df = labelled_df.where(col("lang").isNotNull()).select(
        col("lang").cast("string").alias("lang"),
        text.alias("text"),
        greatest(length("text"), lit(MIN_EFFECTIVE_LENGTH)).alias("chars"),
        (shiftrightunsigned(xxhash64("doc_id", "text"), 11) / 2.0**53).alias("draw"),
    )
    valid_df = valid_df.where(col("text").rlike(r"\p{L}"))
    totals_df = materialize(
        valid_df.groupBy("lang").agg(
            F.sum("chars").alias("total"), F.min("draw").alias("first")
        )
    )
    quota = sample_chars / max(totals_df.count(), 1)
    sampled_df = lookup(valid_df, totals_df, "lang").where(
        col("draw") <= greatest("first", 1.25 * quota / col("total"))
    )
    deduped_df = sampled_df.groupBy("lang", "text", "chars").agg(
        F.min("draw").alias("draw")
    )
    lang_window = Window.partitionBy("lang").orderBy("draw", "text")
    ranked_df = deduped_df.withColumns(
        {
            "place": row_number().over(lang_window),
            "so_far": F.sum("chars").over(lang_window),
        }
    )
    return ranked_df.where(col("so_far") - col("chars") < quota).select(
        "lang", "text", "place"
    )


def _rejection_scores(entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return entropies.min(axis=1) - SHORT_TEXT_ALLOWANCE / np.sqrt(lengths)


def _language_probabilities(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Compute a softmax over languages. Logits scale with sqrt(length) because characters are not independent."""
    weights = np.exp2(
        (entropies.min(axis=1, keepdims=True) - entropies)
        * np.sqrt(lengths)[:, None]
        * sharpness
    )
    return weights / weights.sum(axis=1, keepdims=True)
