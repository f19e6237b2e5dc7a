"""License detection for each file in a directory tree, using only DataFrame functions.

Headers and license files are matched to templates by the cosine similarity of sparse TF-IDF vectors. A file with no
declaration inherits from the license file in its nearest ancestor folder. Most trees repeat the same few notices, so
each distinct passage is scored once and each distinct folder is resolved once.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    desc_nulls_last,
    exists,
    explode,
    get,
    greatest,
    inline,
    lag,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from fangrid.llm.license_templates import built_in_templates
from fangrid.operators.lookup import LookupTable, lookup
from fangrid.operators.picking import first_per_key
from fangrid.sources.scratch import materialize, materialize_with_metrics

# SPDX value for a license that is present but could not be identified.
UNIDENTIFIED = "NOASSERTION"

LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying|copyright)([-_][\w-]*(\.\d+)*)?(\.(txt|md|rst|lesser))?$"

# A header is a line plus the comment lines and indented lines that follow it.
HEADER_BREAK_PATTERN = r"\n(?![ \t#*;%]|//|--)"
PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r]*\n"

# Copyright years and holders vary between files and do not help identify the license.
COPYRIGHT_PATTERN = r"(copyright|©|\(c\))[ ©(c)]{0,8}\d{4}[^\n]{0,200}?(?=\n|$|all rights|licen[cs]ed|released)"

# Matches words and version numbers, dropping a trailing `.0` from versions.
TOKEN_PATTERN = r"(\p{L}+|\d+(?:\.[1-9]\d*)?)(?:\.0\b)?"

# A term that occurs n times has a sublinear TF of 1 + ln(n), whose square is at most n times this constant.
MAX_SQUARED_TF_PER_OCCURRENCE = 4 / math.e

# Similarity bounds are relaxed by this amount so that rounding errors cannot drop a match.
ROUNDING_TOLERANCE = 1e-6


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.7
) -> DataFrame:
    """Detect each file's license, returning `doc_id`, `path`, `license`, `similarity`, `origin` and `declared_in`.

    `templates` has `license` and `text` columns. The origin is `header` for a notice anywhere in the file's own
    `text`, `license_file` for a license file itself, and `inherited` otherwise; `declared_in` is the path of the
    declaring file. The last four columns are null when no license applies. A license file that matches no template
    declares NOASSERTION instead of inheriting from an ancestor folder. If a file has several notices, the one with
    the most matching text is used; if a folder has several license files, the one with the highest similarity is
    used. Ties are broken by name.

    Null text is treated as empty. Paths are split on `/`, ignoring empty segments, and a null path inherits nothing.
    Every input row produces one output row, including duplicates and rows with null ids. Other columns are ignored.
    """
    templates = (
        built_in_templates(files.sparkSession) if templates is None else templates
    )
    files = _with_folder_and_notice_hash(files)
    metadata_df = materialize(files.drop("text"))
    passages = materialize(_extract_passages(files, templates, min_similarity))
    best_matches_df = match_best_templates(
        passages.select("passage", "text").distinct(), templates
    )
    matched_df = lookup(
        passages.drop("text"),
        best_matches_df.filter(col("similarity") >= min_similarity),
        "passage",
    )
    declared_df = first_per_key(
        matched_df, ["notices"], [desc("evidence"), "license", desc("similarity")]
    )

    file_licenses_df = lookup(
        metadata_df,
        declared_df.select("notices", "license", "similarity"),
        "notices",
        "left",
    )
    license_id = coalesce("license", when(col("is_license_file"), UNIDENTIFIED))
    declaration = struct(
        license_id.alias("license"), "similarity", col("path").alias("declared_in")
    )
    file_licenses_df = file_licenses_df.withColumn(
        "own", when(license_id.isNotNull(), declaration)
    )
    resolved_df = lookup(
        file_licenses_df,
        _resolve_inherited_licenses(file_licenses_df),
        "folder",
        "left",
    )

    origin = (
        when(col("is_license_file"), "license_file")
        .when(col("own").isNotNull(), "header")
        .when(col("inherited").isNotNull(), "inherited")
    )
    result_df = resolved_df.select(
        "doc_id",
        "path",
        origin.alias("origin"),
        coalesce("own", "inherited").alias("claim"),
    )
    return result_df.select(
        "doc_id",
        "path",
        "claim.license",
        "claim.similarity",
        "origin",
        "claim.declared_in",
    )


def match_best_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the closest `license` and its `similarity` for each `passage` whose `text` shares a term with a template.

    `evidence` is the unnormalized dot product. Terms are word unigrams and bigrams. Inverse document frequency is
    computed from the templates, so a result does not depend on which other files are scanned.
    """
    template_weights_df, template_count = _compute_template_weights(templates)
    postings = collect_list(struct("template", "license", "weight", "norm")).alias(
        "postings"
    )
    inverted_index = LookupTable(
        template_weights_df.groupBy("term").agg(postings), "term"
    )

    terms_df = inverted_index.join(_term_frequencies(passages, "passage"), "left")
    idf = _idf(coalesce(array_size("postings"), lit(0)), template_count)
    terms_df = terms_df.withColumn("own_weight", col("tf") * idf)
    passage_norm = sqrt(
        F.sum(col("own_weight") ** 2).over(Window.partitionBy("passage"))
    )
    weight_pairs_df = terms_df.withColumn("own_norm", passage_norm).select(
        "passage", "own_weight", "own_norm", inline("postings")
    )
    product = col("own_weight") * col("weight")
    # Round so that floating-point summation order cannot affect tie-breaking.
    scored_df = weight_pairs_df.groupBy("passage", "template", "license").agg(
        F.round(F.sum(product / (col("own_norm") * col("norm"))), 9).alias(
            "similarity"
        ),
        F.round(F.sum(product), 6).alias("evidence"),
    )
    return first_per_key(
        scored_df, ["passage"], [desc("similarity"), "license", "template"]
    ).drop("template")


def _compute_template_weights(templates: DataFrame) -> tuple[DataFrame, int]:
    """Return the TF-IDF `weight` per `template` and `term`, with `license` and `norm`, and the template count."""
    templates = templates.select("license", "text").dropna().distinct()
    count = templates.count()
    weights_df = _term_frequencies(
        templates.withColumn("template", xxhash64("license", "text")),
        "template",
        "license",
    )
    weights_df = weights_df.withColumn(
        "weight", col("tf") * _idf(F.count("*").over(Window.partitionBy("term")), count)
    )
    return (
        weights_df.withColumn(
            "norm", sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("template")))
        ),
        count,
    )


def _idf(document_frequency: Column, template_count: int) -> Column:
    return log((1 + template_count) / (1 + document_frequency)) + 1


def _with_folder_and_notice_hash(files: DataFrame) -> DataFrame:
    """Add `folder`, `is_license_file` and a `notices` hash that is shared by files with the same passages."""
    parts = array_remove(split(col("path").cast("string"), "/"), "")
    is_license_file = coalesce(
        try_element_at(parts, lit(-1)).rlike(LICENSE_FILE_PATTERN), lit(False)
    )
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    folder = _folder(parts, greatest(size(parts) - 1, lit(0))).alias("folder")
    enriched_df = files.select(
        "doc_id", "path", folder, is_license_file.alias("is_license_file"), text
    )
    return enriched_df.withColumn("notices", xxhash64("is_license_file", "text"))


def _extract_passages(
    files: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Extract candidate passages for each `notices` hash, with their `text` and a `passage` hash.

    Candidates are headers, paragraphs, legal spans and whole license files. Only those that cannot reach
    `min_similarity` are pruned. Squared cosine similarity is at most either vector's coverage, the fraction of its
    squared weight on shared terms. Template coverage is used to prune files, and passage coverage to prune passages.
    """
    min_coverage = max(min_similarity - ROUNDING_TOLERANCE, ROUNDING_TOLERANCE) ** 2
    template_weights_df, metrics = materialize_with_metrics(
        _compute_template_weights(templates)[0],
        vocabulary=collect_set(substring_index("term", " ", 1)),
    )
    vocabulary = metrics["vocabulary"]
    max_template_words = (
        templates.agg(F.max(array_size(_tokenize("text")))).first()[0] or 0
    )

    texts = lookup(
        files,
        _filter_by_template_coverage(
            files, template_weights_df, vocabulary, min_coverage
        ),
        "notices",
        "semi",
    )
    texts = texts.select("notices", "is_license_file", "text")
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_partitions, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    texts = materialize(texts.dropDuplicates(["notices"])).repartition(
        num_partitions, "notices"
    )

    full_text = array_compact(array(when(col("is_license_file"), col("text"))))
    segments = concat(
        split("text", HEADER_BREAK_PATTERN),
        split("text", PARAGRAPH_BREAK_PATTERN),
        full_text,
    )
    passages = texts.select("notices", explode(array_distinct(segments)).alias("text"))
    passages = passages.unionByName(
        _extract_legal_spans(
            texts, vocabulary, math.ceil(max_template_words / min_coverage)
        )
    )

    def may_match(words: Column) -> Column:
        # Each in-vocabulary token adds at most one known bigram, and each out-of-vocabulary word at least one unknown.
        oov_words = F.filter(words, lambda word: ~word.isin(vocabulary))
        max_known_weight = MAX_SQUARED_TF_PER_OCCURRENCE * (
            size(words) - size(oov_words)
        )
        return (
            max_known_weight * (1 - min_coverage)
            > size(array_distinct(oov_words)) * min_coverage
        )

    return passages.filter(exists(array(_tokenize("text")), may_match)).withColumn(
        "passage", xxhash64("text")
    )


def _filter_by_template_coverage(
    files: DataFrame,
    template_weights_df: DataFrame,
    vocabulary: Sequence[str],
    min_coverage: float,
) -> DataFrame:
    """Return the `notices` of files whose terms cover at least `min_coverage` of some template's squared weight."""
    words = transform(_tokenize("text"), lambda word: when(word.isin(vocabulary), word))
    file_terms_df = files.select("notices", words.alias("words")).select(
        "notices", array_distinct(_unigrams_and_bigrams()).alias("terms")
    )
    terms_df = (
        materialize(file_terms_df)
        .dropDuplicates(["notices"])
        .select("notices", explode("terms").alias("term"))
    )
    weight_shares_df = template_weights_df.select(
        "term", "template", ((col("weight") / col("norm")) ** 2).alias("share")
    )
    coverage_df = (
        lookup(terms_df, weight_shares_df, "term")
        .groupBy("notices", "template")
        .agg(F.sum("share").alias("share"))
    )
    return coverage_df.filter(col("share") >= min_coverage).select("notices").distinct()


def _extract_legal_spans(
    texts: DataFrame, vocabulary: Sequence[str], max_distance: int
) -> DataFrame:
    """Extract the `text` of spans that start and end with a legal block, for each `notices` hash.

    A line is legal if at least half of its words occur in the templates. A block is a group of adjacent lines that are
    all legal, all non-legal or all without words. Spans run from each legal block to itself and to every later one
    that starts within `max_distance` words. A span can therefore cross paragraph breaks and copyright holder names
    while excluding the surrounding code or prose.
    """
    lines_df = texts.select(
        "notices", posexplode(split("text", "\n")).alias("line", "text")
    )
    lines_df = lines_df.withColumn("words", _tokenize("text"))
    known_word_count = size(F.filter("words", lambda word: word.isin(vocabulary)))
    is_legal = when(size("words") > 0, 2 * known_word_count >= size("words"))
    lines_df = lines_df.select(
        "notices",
        "line",
        "text",
        size("words").alias("size"),
        is_legal.alias("is_legal"),
    )

    file_window = Window.partitionBy("notices")
    is_block_start = ~col("is_legal").eqNullSafe(
        lag("is_legal").over(file_window.orderBy("line"))
    )
    lines_df = lines_df.withColumn("starts", is_block_start.cast("int")).withColumns(
        {
            "block": F.sum("starts").over(file_window.orderBy("line")),
            "offset": F.sum("size").over(file_window.orderBy("line")) - col("size"),
        }
    )
    text = array_join(sort_array(collect_list(struct("line", "text")))["text"], "\n")
    blocks_df = lines_df.groupBy("notices", "block", "is_legal").agg(
        F.min("offset").alias("offset"), text.alias("text")
    )

    lookahead = collect_list(struct("block", "is_legal", "text")).over(
        file_window.orderBy("offset").rangeBetween(0, max_distance)
    )
    span_starts_df = blocks_df.withColumn("ahead", lookahead).filter("is_legal")
    span_starts_df = span_starts_df.withColumn(
        "ahead", F.filter(sort_array("ahead"), lambda x: x.block >= col("block"))
    )

    def build_span(end_block: Column, idx: Column) -> Column:
        return when(
            end_block.is_legal, array_join(F.slice("ahead", 1, idx + 1)["text"], "\n")
        )

    return span_starts_df.select(
        "notices", explode(array_compact(transform("ahead", build_span))).alias("text")
    )


def _folder(parts: Column, depth: Column) -> Column:
    return array_join(F.slice(parts, 1, depth), "/")


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(
        regexp_replace(lower(text_col), COPYRIGHT_PATTERN, " "), lit(TOKEN_PATTERN)
    )


def _unigrams_and_bigrams() -> Column:
    """Return the unigrams and bigrams of the `words` column, excluding nulls."""
    bigrams = transform(
        "words", lambda word, idx: concat(word, lit(" "), get("words", idx + 1))
    )
    return array_compact(concat("words", bigrams))


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    terms_df = texts.select(*keys, _tokenize("text").alias("words")).select(
        *keys, explode(_unigrams_and_bigrams()).alias("term")
    )
    return terms_df.groupBy(*keys, "term").agg((1 + log(F.count("*"))).alias("tf"))


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the nearest license file's declaration as `inherited` for each `folder` at or below a license file."""
    license_files_df = files.filter("is_license_file").select(
        col("folder").alias("ancestor"), "own"
    )
    sort_order = [desc_nulls_last("own.similarity"), "own.license", "own.declared_in"]
    folder_licenses_df = first_per_key(license_files_df, ["ancestor"], sort_order)

    parts = array_remove(split("folder", "/"), "")
    folders_df = files.select("folder").dropna().distinct()
    ancestors_df = folders_df.withColumn(
        "depth", explode(sequence(lit(0), size(parts)))
    )
    matched_df = lookup(
        ancestors_df.withColumn("ancestor", _folder(parts, col("depth"))),
        folder_licenses_df,
        "ancestor",
    )
    return matched_df.groupBy("folder").agg(max_by("own", "depth").alias("inherited"))
