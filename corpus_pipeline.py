"""Transform raw documents into token ids for a weighted training mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Documents have `doc_id`,
`text`, `lang`, `source` and `n_chars`; all stages but the last return those columns and ignore any others. All columns
are nullable, duplicate rows are allowed, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from fangrid.llm import bpe, language_id, mixing, secret_scan
from fangrid.llm.corpus import limit_arrow_batch_size
from fangrid.llm.near_duplicates import drop_near_duplicates
from fangrid.llm.queries import TRAINING_MIX, VOCABULARY_FILE, read_documents
from fangrid.session import build_session
from fangrid.sources.files import write_parquet
from fangrid.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and predict `lang`, dropping documents with no letters or no language match."""
    limit_arrow_batch_size(spark)
    prediction = language_id.train(docs).identify("text")
    accepted_df = docs.select(*DOCUMENT_COLUMNS, prediction.alias("verdict")).filter(
        ~col("verdict.rejected")
    )
    return accepted_df.withColumn("lang", col("verdict.language")).drop("verdict")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per cluster with 80% five-word shingle overlap. Texts without words are never clustered."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for modified texts. No documents are dropped."""
    limit_arrow_batch_size(spark)
    redacted_df = docs.select(
        *DOCUMENT_COLUMNS, secret_scan.redact("text").alias("new_text")
    )
    return _replace_text(redacted_df)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mix, truncating text at quota boundaries."""
    sampled_df = mixing.take(docs.select(*DOCUMENT_COLUMNS), TRAINING_MIX)
    return _replace_text(sampled_df.select("document.*", col("text").alias("new_text")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token `ids`, token count and SHA-256 of the decoded bytes. Null text is treated as empty."""
    limit_arrow_batch_size(spark)
    vocabulary = bpe.Vocabulary.read(VOCABULARY_FILE)
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def _replace_text(docs: DataFrame) -> DataFrame:
    n_chars = when(col("new_text") != col("text"), length("new_text")).otherwise(
        col("n_chars")
    )
    return docs.withColumns({"text": col("new_text"), "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    write_parquet(
        run(build_session(), arguments.data_dir), arguments.output, replace=False
    )
