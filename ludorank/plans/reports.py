"""Jobs that audit and summarize the stored ratings without using a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludorank.operators import audit, summaries
from ludorank.operators.catalog import POPULARITY_THRESHOLD
from ludorank.operators.components import find_rating_components
from ludorank.operators.ratings import USER_ITEM_KEY, get_latest_ratings
from ludorank.plans.inputs import read_valid_rating_events, read_rating_triples
from ludorank.sources.folders import resolve_output_folder
from ludorank.sources.store import Table
from ludorank.sources.tables import read_table


def validate_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all data quality violations to `rating_findings` and return the count per rule."""
    violations_df = audit.find_rule_violations(
        read_table(spark, data_dir, "item_ratings"),
        read_table(spark, data_dir, "item_catalog"),
    )
    findings_table = Table(
        resolve_output_folder(spark, out_dir) / "rating_findings"
    ).replace(violations_df)
    return audit.violations_by_rule(findings_table.read())


def latest_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate ratings from repeated fetches and write the latest to `current_ratings`."""
    latest_df = get_latest_ratings(
        read_table(spark, data_dir, "item_ratings").drop("user_name")
    )
    return (
        Table(resolve_output_folder(spark, out_dir) / "current_ratings")
        .replace(latest_df)
        .read()
    )


def rating_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crawl gaps by comparing each game's declared rating count to its stored rater count."""
    return audit.coverage_by_item(
        read_table(spark, data_dir, "item_catalog"),
        read_table(spark, data_dir, "item_ratings"),
    )


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each item's latest ratings: count, mean, spread, median and comments."""
    return summaries.summarize_items(read_table(spark, data_dir, "item_ratings"))


def user_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity, rating statistics and top-rated item."""
    return summaries.summarize_users(read_table(spark, data_dir, "item_ratings"))


def top_games_per_year(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 10,
    raters_above: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Return the `n` top-rated board games for each publication year."""
    ratings_df = read_table(spark, data_dir, "item_ratings")
    catalog_df = read_table(spark, data_dir, "item_catalog")
    return summaries.get_top_games_by_year(ratings_df, catalog_df, n, raters_above)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components. Predictions across them are not meaningful."""
    return find_rating_components(read_rating_triples(spark, data_dir))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per item and overall, across stored ratings and rating events."""
    stored_pairs_df = read_rating_triples(spark, data_dir).select(USER_ITEM_KEY)
    return summaries.estimate_raters(
        stored_pairs_df.union(
            read_valid_rating_events(spark, data_dir).select(USER_ITEM_KEY)
        )
    )


def approx_most_rated_items(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter items that cause data skew, using `share` of all ratings as the cutoff."""
    return summaries.find_heavy_hitter_items(
        read_table(spark, data_dir, "item_ratings"), share
    )
