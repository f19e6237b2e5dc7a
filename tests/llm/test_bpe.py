import hashlib
import os
import random
import string

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken

from fangrid.llm import bpe, queries
from fangrid.llm.corpus import MAX_CACHED_ENTRIES
from fangrid.llm.word_splitting import SPLIT_PATTERN, split_words
from tests.helpers import assert_same_rows, create_dataframe, spark_conf
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_texts_df,
    with_edge_case_ids,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of vocabulary files")
    return bpe.Vocabulary.read(queries.VOCABULARY_FILE)


def build_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\w+|\W"])
def test_split_words_matches_regex_findall(pattern):
    rng = random.Random(0)
    fragments = [*"''   \n\t\x85\x1c\xa0strevmldSé星1½.😀\u0301\0", "'re", "'ll"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    assert split_words(pa.array(texts), pattern).to_pylist() == list(
        map(regex.compile(pattern).findall, texts)
    )
    assert split_words(pa.array(["", ""]), pattern).to_pylist() == [[], []]


def test_encoding_matches_tiktoken_and_round_trips_for_cached_repeated_and_long_words(
    spark, vocabulary
):
    rng = random.Random(0)
    characters = [
        chr(code_point) for code_point in [*range(0x3100), *range(0x1F600, 0x1F650)]
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|> they'LL   go\n\n\t 12345 aaaaa\x85\x1f  ",
        "".join(rng.choices(characters, k=2000)),
        "a" * 20_001
        + " " * 3000
        + "".join(rng.choices(string.ascii_lowercase, k=20_000))
        + " "
        + "b" * 511,
        generate_text(rng, 300, "east") + " the" * 50_000,
    ]
    rows = with_edge_case_ids(texts)
    encode = build_encoder(vocabulary)
    with spark_conf(spark, {MAX_CACHED_ENTRIES.key: "20"}):
        encoded = bpe.encode(create_texts_df(spark, rows), vocabulary)
    result = encoded.withColumn("decoded", bpe.decode("ids", vocabulary))
    assert_same_rows(
        result, [(doc_id, encode(text), (text or "").encode()) for doc_id, text in rows]
    )


def test_merges_by_rank_then_position_even_when_token_outranks_its_subtokens(spark):
    vocab = bpe.Vocabulary(
        SINGLE_BYTES | {b"aab": 256, b"aa": 257, b"ba": 258, b"xyz": 259}
    )
    rows = list(
        enumerate(["aaab", "aabaa", "baab", "xyz", "xyzxyz", "aab" * 300 + "aaab"])
    )
    assert_same_rows(
        bpe.encode(create_texts_df(spark, rows), vocab),
        [(doc_id, build_encoder(vocab)(text)) for doc_id, text in rows],
    )


def test_handles_empty_input_and_invalid_token_ids(spark):
    byte_vocab = bpe.Vocabulary(SINGLE_BYTES)
    assert bpe.encode(create_texts_df(spark, []), byte_vocab).collect() == []
    token_ids = create_dataframe(
        spark, [(None,), ([104, None, 999, -1, 105],)], "ids array<int>"
    )
    assert_same_rows(
        token_ids.select(bpe.decode("ids", byte_vocab)), [(None,), (b"hi",)]
    )


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_round_trip_query_digests(spark, datasets, vocabulary):
    encode, expected = build_encoder(vocabulary), []
    for row in pq.read_table(f"{datasets['sf0.001']}/documents.parquet").to_pylist():
        token_ids = np.array(encode(row["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (token_ids.tobytes(), row["text"].encode())
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, datasets["sf0.001"]), expected)
