"""Queries for fandom statistics, tags and trends."""

from pyspark.sql import DataFrame, SparkSession

from fangrid.plans import fandoms, synonyms, tagging, trends
from fangrid.queries.dataset import Dataset
from fangrid.sources.files import write_parquet
from fangrid.sources.scratch import new_scratch_path


def fandom_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fan work volume per fandom, which is the metric used to compare games."""
    return Dataset(spark, data_dir).fandoms


def top_fandoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest fandoms as a sanity check that the archive loaded correctly."""
    return fandoms.top_fandoms(Dataset(spark, data_dir).fandoms)


def work_fandom_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write work-fandom pairs to Parquet so that ad hoc queries can skip parsing tag lists."""
    data = Dataset(spark, data_dir)
    return write_parquet(
        fandoms.work_fandom_pairs(data.works, data.fandom_tags),
        new_scratch_path(spark, "pairs"),
    )


def fandom_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each fandom's active period, language count, work length and completion rate."""
    data = Dataset(spark, data_dir)
    return fandoms.fandom_profile(data.spread_works, data.fandom_tags)


def fandom_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly activity per fandom, for comparison with releases and price changes."""
    data = Dataset(spark, data_dir)
    return trends.monthly_activity(data.works, data.fandom_tags)


def top_fandoms_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 20 fandoms by work count, with their previous year's rank."""
    data = Dataset(spark, data_dir)
    return trends.top_fandoms_per_year(data.works, data.fandom_tags)


def fandom_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each active fandom's trend and forecast its work count for the next month."""
    data = Dataset(spark, data_dir)
    return trends.activity_forecast(data.works, data.fandom_tags)


def works_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate works by every combination of year, language and completion, for use in dashboards."""
    return trends.works_cube(Dataset(spark, data_dir).works)


def fandom_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fandom's top five tags of each type: character, relationship and freeform."""
    data = Dataset(spark, data_dir)
    return tagging.fandom_top_tags(data.spread_works, data.raw_tags)


def tag_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine tag association rules with confidence and lift, for use in tag suggestions."""
    data = Dataset(spark, data_dir)
    return tagging.association_rules(data.spread_works, data.raw_tags)


def similar_fandoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fandoms that share most of their characters, as merge candidates that title matching would miss."""
    data = Dataset(spark, data_dir)
    return tagging.similar_fandoms(data.spread_works, data.raw_tags)


def resolve_tag_mergers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each tag's synonym chain to its root, flagging dangling references and cycles for manual review."""
    return synonyms.resolve_mergers(Dataset(spark, data_dir).raw_tags)


def canonical_fandom_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate works by canonical fandom, including works tagged with its synonyms."""
    data = Dataset(spark, data_dir)
    return synonyms.canonical_fandom_stats(data.spread_works, data.raw_tags)
