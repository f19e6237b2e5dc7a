"""Data quality checks on the inputs and row counts for reconciling a run."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lit,
    nvl,
    posexplode_outer,
    replace,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from fangrid.functions.games import is_paid
from fangrid.functions.values import to_date, to_number
from fangrid.functions.works import distinct_tags, tag_tokens
from fangrid.operators.lookup import lookup
from fangrid.plans.cleaning import (
    clean_games,
    clean_tags,
    clean_works,
    is_complete_game,
    is_complete_work,
    is_named_tag,
)
from fangrid.plans.fandoms import fandom_lookup, fandom_stats, works_per_tag
from fangrid.plans.linking import link_titles
from fangrid.sources.literals import unpivot_expressions
from fangrid.sources.scratch import materialize

# Valid formats: tag IDs delimited by single plus signs, and an owners range with commas removed.
WELL_FORMED_TAGS = r"\A\d++(?:\+\d++)*+\z"
WELL_FORMED_OWNERS = r"\A\d+ *\.\. *\d+\z"


def _validation_rules() -> dict[str, dict[str, Column]]:
    """Return a mapping of rule name to violation condition for each raw table."""
    return {
        "works_raw": {
            "work_incomplete": ~is_complete_work(),
            "work_bad_date": col("creation_date").isNotNull()
            & to_date("creation_date").isNull(),
            "work_bad_word_count": col("word_count").isNotNull()
            & (nvl(to_number("word_count"), lit(-1)) < 0),
            "work_bad_token": ~col("tags").rlike(WELL_FORMED_TAGS),
            "work_repeated_token": size(distinct_tags())
            < size(array_remove(tag_tokens(), "")),
            "work_repeated_row": col("copies") > 1,
        },
        "tags_raw": {
            "tag_unnamed_fandom": (col("type") == "Fandom") & col("name").isNull(),
            "tag_unknown_merger": col("merger_is_unknown"),
        },
        "games_raw": {
            "game_incomplete": ~is_complete_game(),
            "game_bad_owners": ~replace("owners", lit(",")).rlike(WELL_FORMED_OWNERS),
        },
    }


def _table_violations(
    table_name: str, df: DataFrame, columns: list[str], rules: Mapping[str, Column]
) -> DataFrame:
    violated_rules = array(
        *(when(condition, rule) for rule, condition in rules.items())
    )
    violations = df.withColumn("rule", explode(violated_rules)).filter(
        col("rule").isNotNull()
    )
    allowed_copies = (col("rule") == "work_repeated_row").cast("bigint")
    return violations.select(
        lit(table_name).alias("table_name"),
        "rule",
        (col("copies") - allowed_copies).alias("bad_rows"),
        to_json(struct(*columns), {"ignoreNullFields": "false"}).alias("row"),
    )


def find_rule_violations(
    raw_games: DataFrame, raw_works: DataFrame, raw_tags: DataFrame
) -> DataFrame:
    """Return each distinct invalid `row` as JSON, once per violated `rule`, with the `bad_rows` count it represents."""
    merger_ids = (
        raw_tags.select("merger_id").filter(col("merger_id").isNotNull()).distinct()
    )
    unknown_merger_ids = merger_ids.join(
        raw_tags.select(col("id").alias("merger_id")), "merger_id", "anti"
    )
    tags = lookup(
        raw_tags,
        unknown_merger_ids.withColumn("merger_is_unknown", lit(True)),
        "merger_id",
        "left",
    )
    tables = {
        "works_raw": (
            raw_works.groupBy(raw_works.columns).agg(F.count("*").alias("copies")),
            raw_works.columns,
        ),
        "tags_raw": (tags.withColumn("copies", lit(1)), raw_tags.columns),
        "games_raw": (raw_games.withColumn("copies", lit(1)), raw_games.columns),
    }
    return reduce(
        DataFrame.unionByName,
        (
            _table_violations(name, *tables[name], rules)
            for name, rules in _validation_rules().items()
        ),
    )


def rule_counts(
    violations: DataFrame,
    raw_games: DataFrame,
    raw_works: DataFrame,
    raw_tags: DataFrame,
) -> DataFrame:
    """Return the number of rows violating each rule, along with its table's total row count."""
    tables = {"works_raw": raw_works, "tags_raw": raw_tags, "games_raw": raw_games}
    table_counts = (
        tables[name]
        .agg(F.count("*").alias("table_rows"))
        .withColumn("rule", explode(lit(list(rules))))
        for name, rules in _validation_rules().items()
    )
    combined = reduce(DataFrame.unionByName, table_counts).unionByName(
        violations, allowMissingColumns=True
    )
    return combined.groupBy("rule").agg(
        coalesce(F.sum("bad_rows"), lit(0)).alias("bad_rows"),
        F.max("table_rows").alias("table_rows"),
    )


def unknown_tag_references(
    works: DataFrame, raw_tags: DataFrame, tag_updates: DataFrame
) -> DataFrame:
    """Find tokens in cleaned works that match no tag ID, and flag those that appear in a later dump."""
    # Sorting makes a work's duplicate tokens adjacent, so a first occurrence is one that differs from the previous token.
    sorted_tokens = works.select(sort_array(tag_tokens()).alias("tokens"))
    occurrences = sorted_tokens.select(
        "tokens", posexplode_outer("tokens").alias("at", "token")
    ).filter(col("token") != "")
    is_first_occurrence = ~col("token").eqNullSafe(get("tokens", col("at") - 1))
    counts = occurrences.groupBy("token").agg(
        F.count("*").alias("use_count"),
        count_if(is_first_occurrence).alias("work_count"),
    )
    update_tokens = tag_updates.select(
        col("id").alias("token"), lit(True).alias("in_later_dump")
    ).distinct()
    unknown_tokens = counts.join(
        raw_tags.select(col("id").alias("token")), "token", "anti"
    )
    return unknown_tokens.join(update_tokens, "token", "left").fillna(
        False, ["in_later_dump"]
    )


def cached_count_drift(works: DataFrame, fandom_tags: DataFrame) -> DataFrame:
    """Find fandom tags whose `cached_count` cannot be parsed or differs from their actual work count."""
    actual_counts = works_per_tag(works, fandom_lookup(fandom_tags)).withColumnRenamed(
        "fandom_id", "id"
    )
    tags = fandom_tags.select(
        "id", "name", to_number("cached_count").alias("cached_count")
    )
    joined = tags.join(actual_counts, "id", "left").fillna(0, ["work_count"])
    return joined.withColumn("drift", col("cached_count") - col("work_count")).filter(
        ~col("drift").eqNullSafe(0)
    )


def row_counts(df: DataFrame, **stage_aggs: Column) -> DataFrame:
    """Evaluate named aggregates over `df` in a single scan, returning one (`stage`, `row_count`) row for each."""
    totals = df.agg(
        *(coalesce(count, lit(0)).alias(stage) for stage, count in stage_aggs.items())
    )
    return totals.select(
        unpivot_expressions(
            {stage: col(stage) for stage in stage_aggs}, "stage", "row_count"
        )
    )


def match_counts(linked: DataFrame) -> DataFrame:
    """Count game-fandom pairs with matching keys, linked games, and linked paid games."""
    return row_counts(
        linked,
        title_matches=F.sum("candidate_count"),
        linked_games=F.count("*"),
        paid_games=count_if(is_paid()),
    )


def stage_row_counts(
    raw_games: DataFrame, raw_works: DataFrame, raw_tags: DataFrame
) -> DataFrame:
    """Count rows in the inputs and after each cleaning, join and deduplication stage."""
    fandoms = materialize(fandom_stats(clean_works(raw_works), clean_tags(raw_tags)))
    token_count = F.sum(when(is_complete_work(), size(tag_tokens())))
    row_count = F.count("*")
    counts = [
        row_counts(
            raw_games, games_raw=row_count, games_cleaned=count_if(is_complete_game())
        ),
        row_counts(
            raw_works,
            works_raw=row_count,
            works_cleaned=count_if(is_complete_work()),
            work_tokens=token_count,
        ),
        row_counts(raw_tags, tags_raw=row_count, tags_cleaned=count_if(is_named_tag())),
        row_counts(fandoms, work_fandom_pairs=F.sum("fic_count"), fandoms=row_count),
        match_counts(link_titles(clean_games(raw_games), fandoms)),
    ]
    return reduce(DataFrame.unionByName, counts)
