"""A smoothed word unigram model, used as the baseline for evaluating context models."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from fangrid.llm.arrays import hash_words
from fangrid.llm.scoring import count_units

END_OF_TEXT = 0


class UnigramModel:
    """Unigram model with additive smoothing. Tokens are 64-bit word hashes followed by one end-of-text token.

    A token seen c times among N tokens has probability (c + s) / (N + s * (V + 1)), where V is the vocabulary size
    and s is `smoothing`.
    """

    def __init__(self, train_df: DataFrame, smoothing: float = 0.1):
        self.cutter = _tokenize
        self.counts = count_units(train_df, self.cutter)
        self.smoothing = smoothing
        self.kinds, self.tokens = self.counts.agg(
            F.count("*"), coalesce(F.sum("count"), lit(0))
        ).first()

    def price(self, units: DataFrame) -> DataFrame:
        count = coalesce("count", lit(0))
        log10 = F.log10(
            (count + self.smoothing) / (self.tokens + self.smoothing * (self.kinds + 1))
        )
        return units.join(self.counts, "unit", "left").select(
            "unit", log10.alias("log10"), (count > 0).alias("known")
        )


def _tokenize(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    word_hashes, offsets = hash_words(texts)
    yield np.insert(
        word_hashes.view(np.int64), offsets[1:], END_OF_TEXT
    ), offsets + np.arange(len(offsets))
