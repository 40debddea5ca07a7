"""Queries that cluster archived articles into story groups."""

from pyspark.sql import DataFrame, SparkSession

from twinsift.analysis import stories
from twinsift.plans.group_store import GroupStore
from twinsift.queries.inputs import article_changes, articles, resolve_work_dir
from twinsift.settings import Settings


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's group (its connected component in the LSH match graph) and the group size."""
    return stories.banded_groups(
        articles(spark, data_dir), Settings()
    ).withColumnRenamed("id", "article_id")


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each group's articles, edges and feeds, its central article, and the extent of its transitive matches."""
    return stories.group_summary(articles(spark, data_dir), Settings())


def groups_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's nested groups at exact similarity thresholds of 0.7, 0.8 and 0.9."""
    thresholds = {"group_70": 0.7, "group_80": 0.8, "group_90": 0.9}
    groups_df = stories.nested_groups(articles(spark, data_dir), Settings(), thresholds)
    return groups_df.withColumnRenamed("id", "article_id")


def centred_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article to a cluster centre that it matches directly, such that no two centres match."""
    return stories.centred_groups(
        articles(spark, data_dir), Settings()
    ).withColumnRenamed("id", "article_id")


def regroup_after_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the archive's groups, apply the change log, and return the articles whose group changed."""
    group_store = GroupStore(spark, resolve_work_dir(spark, work_dir))
    group_store.build(articles(spark, data_dir))
    return group_store.apply(article_changes(spark, data_dir)).withColumnRenamed(
        "id", "article_id"
    )
