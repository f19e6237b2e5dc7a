import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from fangrid.llm import bpe, queries
from fangrid.sources.scratch import materialize
from tests.helpers import create_dataframe
from tests.llm.corpora import apply_random_edits, generate_text, table, words

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the folder of vocabulary files"
)


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(0)
    languages = ["north", "south"] * 20
    clean_rows = [
        (doc_id, generate_text(rng, 80, lang), lang, f"source{doc_id % 3}", None)
        for doc_id, lang in enumerate(languages)
    ]
    # The password is a dummy test value.
    secret_row = (
        50,
        generate_text(rng, 80) + " password=hunter2hunter2",
        None,
        None,
        1,
    )
    null_id_row = (None, generate_text(rng, 20_000), None, "source0", 5)
    rejected_rows = [
        (60, None, "north", "source0", 0),
        (61, "", None, None, 0),
        (62, "άγνωστη γλώσσα " * 9, None, None, 9),
    ]
    duplicate_rows = [
        clean_rows[0],
        (70, apply_random_edits(rng, clean_rows[1][1], 1), "south", "source2", 7),
    ]

    docs_df = table(
        spark,
        [*clean_rows, secret_row, null_id_row, *rejected_rows, *duplicate_rows],
        DOCUMENTS_SCHEMA,
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert (
            not outputs
            or docs_df.dtypes == create_dataframe(spark, [], DOCUMENTS_SCHEMA).dtypes
        )
        docs_df = materialize(
            stage(spark, docs_df.selectExpr("*", "1 AS spare"), "unused")
        )
        outputs[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }

    assert id_counts["language_id"] == Counter([*range(40), 50, None, 0, 70])
    assert (
        id_counts["near_duplicates"]
        == id_counts["secret_scan"]
        == Counter([*range(40), 50, None])
    )
    redacted_by_id = {row.doc_id: tuple(row) for row in outputs["secret_scan"]}
    expected_text = secret_row[1].replace("hunter2hunter2", "[REDACTED]")
    assert redacted_by_id[50] == (50, expected_text, "north", None, len(expected_text))
    assert [redacted_by_id[doc_id] for doc_id in range(40)] == clean_rows

    words_before, words_after = (
        sum(len(words(row.text)) for row in outputs[name])
        for name in ("secret_scan", "source_mix")
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=0.01)
        and max(id_counts["source_mix"].values()) == 2
    )
    tokens_by_id = {
        rank: token
        for token, rank in bpe.Vocabulary.read(queries.VOCABULARY_FILE).ranks.items()
    }
    decoded = Counter(
        (row.doc_id, b"".join(map(tokens_by_id.get, row.ids)).decode())
        for row in outputs["bpe"]
    )
    assert decoded == Counter((row.doc_id, row.text) for row in outputs["source_mix"])


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_dataframe(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
