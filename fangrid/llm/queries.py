"""Named queries that run the corpus operators on a directory of `documents` and `embeddings` Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    log2,
    sha2,
    size,
    transform,
)

from fangrid.llm import (
    bpe,
    graph_search,
    language_id,
    mixing,
    scoring,
    secret_scan,
    threshold_search,
)
from fangrid.llm.near_duplicates import SimilarityConfig, find_duplicate_groups
from fangrid.llm.ppm import PpmModel
from fangrid.llm.unigrams import UnigramModel
from fangrid.parallel import repartition_small_scan

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
NEAR_DUPLICATE_CONFIG = SimilarityConfig(shingle_words=4, percent=80)
TRAINING_MIX = mixing.Recipe(weights=(3, 1, 2), volume=1.5, max_epochs=2)

# Vectors whose id is divisible by this value are used as search queries.
QUERY_STEP = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's findings as `kind:start:end`, plus counts and a digest of the regex-based findings."""

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda finding: finding["kind"].isin(*kinds))

    findings_df = read_documents(spark, data_dir).select(
        "doc_id", secret_scan.find_secrets("text").alias("found")
    )
    return findings_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.REGEX_KINDS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.REGEX_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("found")).alias("spans"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top five vectors by integer inner product for each query."""
    vectors = read_table(spark, data_dir, "embeddings")
    return threshold_search.top_inner_products(
        vectors, vectors.filter(col("vec_id") % QUERY_STEP == 0)
    )


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's five approximate nearest neighbors by cosine similarity, using a graph index."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = graph_search.build_index(vectors)
    return graph_search.nearest_neighbors(
        index, vectors.filter(col("vec_id") % QUERY_STEP == 0)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return find_duplicate_groups(read_documents(spark, data_dir), NEAR_DUPLICATE_CONFIG)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix 1.5 times the size of the corpus."""
    return mixing.mix(read_documents(spark, data_dir), TRAINING_MIX).drop("draw")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under word unigram and PPM models trained on 90% of the corpus."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(10, 0)
    unigrams = UnigramModel(docs.filter(~is_held_out))
    ppm = PpmModel(docs.filter(~is_held_out))
    return scoring.score(docs, words=unigrams, bytes=ppm).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("words.units").alias("n_tokens"),
        col("words.known").alias("n_known"),
        lit(unigrams.tokens).cast("bigint").alias("train_tokens"),
        col("words.log10").alias("base_score"),
        col("bytes.log10").alias("score"),
        (-col("bytes.log10") * log2(lit(10)) / col("bytes.units")).alias(
            "bits_per_byte"
        ),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, plus digests of its token ids and of the decoded bytes."""
    vocabulary = bpe.Vocabulary.read(VOCABULARY_FILE)
    token_id_bytes = [
        rank.to_bytes(4, "little") for rank in range(max(vocabulary.ranks.values()) + 1)
    ]
    return bpe.encode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(bpe.concat_pieces("ids", token_id_bytes), 256).alias("ids_sha256"),
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(4, 2)
    prediction = language_id.train(docs.filter(~is_held_out)).identify("text")
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("verdict")
    )
    return predictions_df.select("doc_id", "held_out", "verdict.*").withColumnRenamed(
        "language", "lang_pred"
    )
