"""Fuzzy matching of game titles to fandom tags, for cases where exact join keys are too strict or too loose.

The model trains on hand-labelled pairs when provided. Annotators also count a fandom for the game's series as a match.

Otherwise labels come from the archive's curated tag merges, which group each fandom's synonyms. When a game's title
exactly matches a tag of a video-game fandom, every tag merged into that fandom is a positive example and any other
candidate is a negative example. A tag whose fandom is labelled with another medium is also a negative example.

Features use only the two titles and the tag's popularity, so the model generalizes to unlabelled games. Exact matches
are trivial and are themselves a source of labels, so the model is evaluated on held-out pairs whose titles differ.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    desc,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    log1p,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)

from fangrid.functions import spellings
from fangrid.functions.titles import PLACEHOLDER_KEYS
from fangrid.functions.values import to_flag, safe_ratio
from fangrid.models.classifier import TEST, TRAIN, fit_and_score
from fangrid.operators.edit_join import edit_distance_join
from fangrid.operators.hubs import balanced_join
from fangrid.operators.lookup import lookup
from fangrid.operators.picking import first_per_key
from fangrid.plans.cleaning import clean_tags
from fangrid.plans.fandoms import fandom_lookup, works_per_tag
from fangrid.plans.synonyms import fandom_roots
from fangrid.sources.scratch import materialize

HOLDOUT_MODULUS = 4

# Shorter titles are within two edits of too many unrelated ones.
MIN_TYPO_LENGTH = 7


def find_best_title_matches(
    games: DataFrame,
    works: DataFrame,
    raw_tags: DataFrame,
    judgments: DataFrame | None = None,
) -> DataFrame:
    """Return the most likely fandom tag and its match `probability` for each game that has a candidate.

    `root_id` is the tag at the end of that tag's merge chain, whose title may be in another language. `judgments`
    has a game's `name`, a `fandom_name` and an `is_same` label.
    """
    normalized = _normalize_titles(games.select("appid", "name"))
    best = first_per_key(
        _score_candidates(normalized, works, raw_tags, judgments),
        ["title"],
        [desc("probability"), "fandom_id"],
    )
    return lookup(normalized.select("appid", "name", "title"), best, "title").drop(
        "title"
    )


def score_title_pairs(
    games: DataFrame,
    works: DataFrame,
    raw_tags: DataFrame,
    judgments: DataFrame | None = None,
) -> DataFrame:
    """Return every candidate pair of a distinct game `title` and a fandom tag, with its match `probability`."""
    return _score_candidates(
        _normalize_titles(games.select("appid", "name")), works, raw_tags, judgments
    )


def _score_candidates(
    games: DataFrame, works: DataFrame, raw_tags: DataFrame, judgments: DataFrame | None
) -> DataFrame:
    titles = first_per_key(games, ["title"], ["appid"]).select(
        "title", col("spelling").alias("game")
    )
    fandoms = _normalize_titles(_fandoms(works, raw_tags)).drop("title")
    pairs = _candidate_pairs(
        materialize(titles),
        fandoms.withColumnsRenamed({"name": "fandom_name", "spelling": "fandom"}),
    )
    # Hold out each series as a group, so that the test set measures generalization to unseen titles.
    is_holdout = pmod(xxhash64("game.keyword"), lit(HOLDOUT_MODULUS)) == 0
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(~is_holdout, TRAIN)
        .when(col("titles_differ"), TEST)
    )
    pairs = materialize(
        pairs.withColumn("titles_differ", col("title") != col("fandom.whole"))
    )
    labelled = (
        _label_from_mergers(pairs)
        if judgments is None
        else _label_from_judgments(pairs, judgments)
    )
    examples = _expand_acronyms(labelled).select(
        *("title", "fandom_id", "fandom_name", "root_id"),
        split.otherwise("equal titles").alias("split"),
        "label",
        array_to_vector(array(*_features())).alias("features"),
    )
    return fit_and_score(examples, "title match model", regParam=0.003)


def _fandoms(works: DataFrame, raw_tags: DataFrame) -> DataFrame:
    roots = raw_tags.select(
        col("id").alias("root_id"), spellings.medium("name").alias("root_medium")
    )
    work_counts = works_per_tag(works, fandom_lookup(clean_tags(raw_tags)))
    tags = (
        fandom_roots(raw_tags)
        .withColumnRenamed("id", "fandom_id")
        .join(work_counts, "fandom_id", "left")
    )
    return tags.join(roots, "root_id").fillna(0, ["work_count"])


def _normalize_titles(df: DataFrame) -> DataFrame:
    normalized = materialize(spellings.with_spelling(df, "name")).withColumn(
        "title", col("spelling.whole")
    )
    return normalized.filter(~col("title").isin(*PLACEHOLDER_KEYS))


def _explode_keys(df: DataFrame, id_column: str, keys: Column) -> DataFrame:
    return df.select(id_column, explode(array_distinct(keys)).alias("key")).filter(
        col("key") != ""
    )


def _blocking_keys(spelling: Column, acronym_prefix: str, core_prefix: str) -> Column:
    """Return a title's aliases plus two prefixed keys that match acronyms to core titles but not to other acronyms."""
    prefixed_forms = (
        (acronym_prefix, spelling["initials"]),
        (core_prefix, spelling["core"]),
    )
    acronym_keys = (
        when(length(form) > 1, concat(lit(prefix), form))
        for prefix, form in prefixed_forms
    )
    return concat(spellings.aliases(spelling), array(*acronym_keys))


def _candidate_pairs(titles: DataFrame, fandoms: DataFrame) -> DataFrame:
    """Return every pair that matches by alias, by acronym, or within an edit distance of two."""
    core_titles = titles.select("title", col("game.core").alias("text")).filter(
        length("text") >= MIN_TYPO_LENGTH
    )
    targets = fandoms.select(col("fandom.core").alias("target"))
    fuzzy_matches = edit_distance_join(
        core_titles.select("text").distinct(), targets.distinct()
    ).filter("distance > 0")
    fuzzy_keys = lookup(core_titles, fuzzy_matches, "text").select("title", "target")

    game_keys = _explode_keys(
        titles, "title", _blocking_keys(col("game"), "<", ">")
    ).union(fuzzy_keys)
    fandom_keys = _explode_keys(
        fandoms, "fandom_id", _blocking_keys(col("fandom"), ">", "<")
    )
    pairs = (
        balanced_join(materialize(game_keys), fandom_keys, "key")
        .select("title", "fandom_id")
        .distinct()
    )
    return lookup(lookup(materialize(pairs), titles, "title"), fandoms, "fandom_id")


def _label_from_judgments(pairs: DataFrame, judgments: DataFrame) -> DataFrame:
    label = to_flag(avg(col("is_same").cast("int")) > 0.5).alias("label")
    pair_key = concat_ws(" ", "title", "fandom_name").alias("pair")
    normalized = materialize(
        judgments.select(
            spellings.normalize_full_title("name").alias("title"),
            "fandom_name",
            "is_same",
        )
    )
    majority_labels = (
        normalized.filter(~col("title").isin(*PLACEHOLDER_KEYS))
        .groupBy(pair_key)
        .agg(label)
    )
    return lookup(pairs.select("*", pair_key), majority_labels, "pair", "left")


def _label_from_mergers(pairs: DataFrame) -> DataFrame:
    is_anchor = (col("title") == col("fandom.whole")) & (
        col("root_medium") == spellings.GAME
    )
    anchors = (
        pairs.filter(is_anchor)
        .groupBy("title")
        .agg(sort_array(collect_set("root_id")).alias("anchors"))
    )
    matches_anchor = array_contains("anchors", col("root_id")).cast("int")
    label = coalesce(
        matches_anchor, when(col("root_medium") == spellings.OTHER_MEDIUM, 0)
    )
    return lookup(pairs, anchors, "title", "left").withColumn("label", label)


def _expand_acronyms(pairs: DataFrame) -> DataFrame:
    """Treat two titles as identical when one is the other's acronym, and flag the pair as `abbreviated`."""
    game, fandom = col("game"), col("fandom")
    is_acronym = (game["initials"] == fandom["core"]) | (
        game["core"] == fandom["initials"]
    )
    has_min_length = least(length("game.core"), length("fandom.core")) > 1
    flagged = pairs.withColumn("abbreviated", is_acronym & has_min_length)
    aligned_spelling = game.withField("medium", fandom["medium"])
    return flagged.withColumn(
        "fandom", when(col("abbreviated"), aligned_spelling).otherwise(fandom)
    )


def _features() -> list[Column]:
    game, fandom = col("game"), col("fandom")

    def edit_similarity(form: str) -> Column:
        max_length = greatest(length(game[form]), length(fandom[form]))
        return 1 - safe_ratio(levenshtein(game[form], fandom[form]), max_length)

    shared_word_count = size(array_intersect(game["words"], fandom["words"]))
    features = [
        *(edit_similarity(form) for form in ("whole", "core", "series")),
        *(
            to_flag(game[form] == fandom[form])
            for form in ("whole", "core", "series", "number", "subtitle")
        ),
        safe_ratio(shared_word_count, size(game["words"])),
        safe_ratio(shared_word_count, size(fandom["words"])),
        to_flag(col("abbreviated")),
        to_flag(game["series"] == fandom["core"]),
        to_flag((fandom["number"] != "") & (fandom["number"] != game["number"])),
        to_flag((fandom["subtitle"] != "") & (fandom["subtitle"] != game["subtitle"])),
        to_flag(game["subtitle"] != ""),
        to_flag(fandom["subtitle"] != ""),
        to_flag(fandom["medium"] == spellings.GAME),
        to_flag(fandom["medium"] == spellings.OTHER_MEDIUM),
        log1p("work_count"),
    ]
    return [coalesce(feature, lit(0.0)) for feature in features]
