"""Jobs that fully reload the catalog and ratings tables from the raw responses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ludorank.operators.extract import (
    CATALOG,
    RATINGS,
    ParsedResponses,
    ParseTarget,
    parse_responses,
    parse_single_item_ratings,
)
from ludorank.operators.ratings import build_ratings_table
from ludorank.operators.responses import cleaned_payloads
from ludorank.operators.users import assign_user_ids
from ludorank.sources.folders import Folder, resolve_output_folder
from ludorank.sources.store import Table
from ludorank.sources.tables import read_table, create_small_dataframe

log = logging.getLogger(__name__)

REFRESH_REPORT_SCHEMA = (
    "target string, n_responses bigint, n_bad bigint, first_bad_raw_id bigint, n_parsed bigint, "
    "published boolean, n_stored bigint"
)


def load_item_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite `item_catalog` with one row per item element, and quarantine bad responses."""
    out = resolve_output_folder(spark, out_dir)
    parsed = parse_with_quarantine(
        read_table(spark, data_dir, "raw_responses"), out, CATALOG
    )
    return publish_catalog(parsed, out).read()


def load_item_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite `item_ratings`, assigning rating and user ids in order of first appearance.

    The user dictionary is published in the same atomic write, and bad responses are quarantined.
    """
    out = resolve_output_folder(spark, out_dir)
    parsed = parse_with_quarantine(
        read_table(spark, data_dir, "raw_responses"), out, RATINGS
    )
    return publish_ratings(parsed, out).read()


def strict_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the catalog and ratings tables, skipping any table that has a bad response.

    Returns one report row per table. A skipped table keeps its existing rows, and its first bad
    response is logged and written to `quarantine/first_bad_responses`.
    """
    out = resolve_output_folder(spark, out_dir)
    parsed = parse_responses(
        read_table(spark, data_dir, "raw_responses"), CATALOG, RATINGS
    )
    report_rows, is_first_bad = [], lit(False)
    for target, table_name, publish in (
        (CATALOG, "item_catalog", publish_catalog),
        (RATINGS, "item_ratings", publish_ratings),
    ):
        stats = parsed.tally(target)
        if stats.n_bad:
            log.warning(
                "Refused to refresh %s: response %d is bad",
                table_name,
                stats.first_bad_raw_id,
            )
            is_first_bad |= (col("target") == target.name) & (
                col("raw_id") == stats.first_bad_raw_id
            )
            table = Table(out / table_name).seed(
                read_table(spark, data_dir, table_name)
            )
        else:
            table = publish(parsed, out)
        report_rows.append((target.name, *stats, not stats.n_bad, table.read().count()))
    Table(out / "quarantine/first_bad_responses").replace(
        parsed.rejects().filter(is_first_bad)
    )
    return create_small_dataframe(spark, report_rows, REFRESH_REPORT_SCHEMA)


def clean_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading dots and unprintable characters from the successful responses."""
    return cleaned_payloads(read_table(spark, data_dir, "raw_responses"))


def malformed_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine responses the catalog or ratings load would reject, without loading either."""
    raw_df = read_table(spark, data_dir, "raw_responses")
    return parse_with_quarantine(
        raw_df, resolve_output_folder(spark, out_dir), CATALOG, RATINGS
    ).rejects()


def extract_ratings_for_item(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract ratings from single-item responses, taking the item id from the request URL.

    Unparseable responses are written to `quarantine/single_item_responses`.
    """
    ratings_df, rejected_df = parse_single_item_ratings(
        read_table(spark, data_dir, "raw_responses")
    )
    Table(
        resolve_output_folder(spark, out_dir) / "quarantine/single_item_responses"
    ).replace(rejected_df)
    return ratings_df


def parse_with_quarantine(
    raw_df: DataFrame, out: Folder, *targets: ParseTarget
) -> ParsedResponses:
    """Parse `raw_df` and overwrite each target's quarantine table with its rejected responses."""
    parsed = parse_responses(raw_df, *targets)
    for target in targets:
        get_quarantine_table(target, out).replace(
            parsed.rejects().filter(col("target") == target.name)
        )
    return parsed


def get_quarantine_table(target: ParseTarget, out: Folder) -> Table:
    """Return the table of responses rejected for `target`."""
    return Table(out / f"quarantine/{target.name}_responses")


def publish_catalog(parsed: ParsedResponses, out: Folder) -> Table:
    """Overwrite `item_catalog` with the parsed items."""
    return Table(out / "item_catalog").replace(parsed.items())


def publish_ratings(parsed: ParsedResponses, out: Folder) -> Table:
    """Atomically overwrite `item_ratings` and its companion table `user_dictionary`."""
    user_dictionary_df = assign_user_ids(parsed.ratings())
    ratings_df = build_ratings_table(parsed, user_dictionary_df)
    return Table(out / "item_ratings").replace(
        ratings_df, user_dictionary=user_dictionary_df
    )
