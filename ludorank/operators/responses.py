"""Operators for ingesting fetch outcomes into the raw response table and reporting on the crawl."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline_outer,
    length,
    lit,
    octet_length,
    size,
    struct,
    transform,
    when,
    window,
    zeroifnull,
)

from ludorank.functions.markup import parse_document, root_name
from ludorank.functions.text import (
    clean_payload,
    parse_integer,
    strip_leading_dots,
    strip_unprintable,
)
from ludorank.functions.urls import requested_ids, requested_page
from ludorank.operators.ordering import last_per_key, with_row_numbers
from ludorank.operators.sizing import repartition_small_scan

HTTP_OK = 200

# Schema of the raw landing table. Rows from other sources lack the fetch attempt columns.
LANDED_SCHEMA = "raw_id bigint, fetch_id bigint, url string, status string, body string, finished_at timestamp"


def is_ok_response() -> Column:
    """Return whether a raw response succeeded. Status is a string, as it may be an error message."""
    return col("status") == str(HTTP_OK)


def is_ok_outcome() -> Column:
    """Return whether a fetch succeeded; an error takes precedence over any HTTP code received."""
    return col("error_text").isNull() & col("http_code").eqNullSafe(HTTP_OK)


def filter_ok_responses(raw_df: DataFrame) -> DataFrame:
    """Return the successful responses, partitioned for processing their bodies."""
    return repartition_small_scan(raw_df.filter(is_ok_response()), "raw_id")


def convert_outcomes_to_responses(outcomes: DataFrame) -> DataFrame:
    """Deduplicate batch or streaming outcomes, with one `status` and a `body` only on success."""
    status = coalesce("error_text", col("http_code").cast("string"), lit("unknown"))
    body = when(is_ok_outcome(), col("body"))
    return outcomes.select(
        "fetch_id", "url", status.alias("status"), body.alias("body"), "finished_at"
    ).dropDuplicates(["fetch_id"])


def land_responses(
    landed_df: DataFrame, outcomes: DataFrame, last_raw_id: int
) -> DataFrame:
    """Return `LANDED_SCHEMA` rows for the attempts whose `fetch_id` is not in `landed_df`.

    Only fetch ids are sorted to assign `raw_id`; bodies are shuffled once.
    """
    new_fetch_ids = (
        outcomes.select("fetch_id").distinct().join(landed_df, "fetch_id", "left_anti")
    )
    id_mapping = with_row_numbers(new_fetch_ids, ["fetch_id"], "raw_id", last_raw_id)
    attempts = convert_outcomes_to_responses(outcomes)
    return attempts.join(id_mapping, "fetch_id").select("raw_id", *attempts.columns)


def cleaned_payloads(raw_df: DataFrame) -> DataFrame:
    """Clean each successful response body and count the code points removed by each step."""
    cleaned_df = (
        filter_ok_responses(raw_df)
        .withColumn("undotted", strip_leading_dots(col("body")))
        .withColumn("clean_body", strip_unprintable(col("undotted")))
    )
    return cleaned_df.select(
        "raw_id",
        "clean_body",
        (length("body") - length("undotted")).alias("n_dots"),
        (length("undotted") - length("clean_body")).alias("n_unprintable"),
    )


def select_best_attempts(raw_df: DataFrame) -> DataFrame:
    """Return the latest attempt per URL, preferring readable ones, with `n_attempts` and no body.

    An attempt is `readable` if it succeeded and its cleaned body is well-formed XML.
    """
    document = parse_document(clean_payload(when(is_ok_response(), col("body"))), "")
    is_readable = root_name(col("document")).isNotNull()
    attempts = (
        repartition_small_scan(raw_df, "raw_id")
        .withColumn("document", document)
        .select("url", "raw_id", "status", is_readable.alias("readable"))
    )
    return last_per_key(
        attempts, ["url"], ["readable", "raw_id"], n_attempts=count("*")
    )


def compact_responses(raw_df: DataFrame) -> DataFrame:
    """Return full rows for `select_best_attempts`. Bodies are joined on unique id, never on URL."""
    return raw_df.join(
        select_best_attempts(raw_df).select("raw_id", "readable", "n_attempts"),
        "raw_id",
    )


def find_requests_to_retry(raw_df: DataFrame) -> DataFrame:
    """Return the URLs with no readable response, numbered by last attempt, oldest first."""
    failed_requests = (
        select_best_attempts(raw_df)
        .filter(~col("readable"))
        .select("url", "n_attempts", "raw_id", "status")
        .withColumnsRenamed({"raw_id": "last_raw_id", "status": "last_status"})
    )
    return with_row_numbers(failed_requests, ["last_raw_id"], "request_no")


def build_status_report(raw_df: DataFrame) -> DataFrame:
    """Count responses, URLs, ids and bytes per crawl pass and status, with the share of the pass."""
    url = col("url")
    page = requested_page(url)
    crawl_pass = when(page == 1, "items").when(page > 1, "ratings").otherwise("unknown")
    responses = raw_df.withColumn("crawl_pass", crawl_pass)
    status_totals = responses.groupBy("crawl_pass", "status").agg(
        count("*").alias("n_responses"),
        count_distinct(url).alias("n_urls"),
        F.sum(size(requested_ids(url))).alias("n_ids"),
        coalesce(F.sum(octet_length("body")), lit(0)).alias("body_bytes"),
    )
    pass_totals = responses.groupBy(
        "crawl_pass"
    ).count()  # At most three rows; safe to broadcast.
    return (
        status_totals.join(broadcast(pass_totals), "crawl_pass")
        .withColumn("share", col("n_responses") / col("count"))
        .drop("count")
    )


def aggregate_hourly_health(outcomes: DataFrame) -> DataFrame:
    """Count attempts by result for each UTC hour, from batch or streaming fetch outcomes.

    Bodies are reduced to their byte lengths before attempts are deduplicated.
    """
    attempts = outcomes.select(
        "fetch_id",
        "finished_at",
        is_ok_outcome().alias("ok"),
        col("error_text").isNotNull().alias("broken"),
        when(is_ok_outcome(), octet_length("body")).alias("ok_bytes"),
    ).dropDuplicates(["fetch_id"])
    is_ok, has_error = col("ok"), col("broken")
    hourly_stats = attempts.groupBy(window("finished_at", "1 hour")).agg(
        count("*").alias("n_attempts"),
        count_if(is_ok).alias("n_ok"),
        count_if(~is_ok & ~has_error).alias("n_refused"),
        count_if(has_error).alias("n_errors"),
        F.sum(zeroifnull("ok_bytes")).alias("ok_bytes"),
        (count_if(~is_ok) / count("*")).alias("failure_rate"),
    )
    return hourly_stats.select(col("window.start").alias("hour_start"), "*").drop(
        "window"
    )


def find_unanswered_ranges(raw_df: DataFrame) -> DataFrame:
    """Return ranges of consecutive ids that were requested but appear in no readable item list."""
    document = parse_document(
        clean_payload(col("body")), "item: array<struct<_id: string>>"
    )
    requested_items = transform(
        requested_ids(col("url")), lambda item_id: _item_status_struct(item_id, False)
    )
    returned_items = transform(
        coalesce("document.item._id", array()),
        lambda id_str: _item_status_struct(parse_integer(id_str), True),
    )
    item_statuses = when(
        root_name(col("document")) == "items", concat(requested_items, returned_items)
    )
    missing_ids = (
        filter_ok_responses(raw_df)
        .withColumn("document", document)
        .select(inline_outer(item_statuses))
        .dropna()
        .groupBy("id")
        .agg(bool_or("answered").alias("answered"))
        .filter(~col("answered"))
        .select("id")
    )
    # Gaps and islands: id minus row number is constant within a range of consecutive ids.
    return (
        with_row_numbers(missing_ids, ["id"], "position", after=-1)
        .groupBy((col("id") - col("position")).alias("run"))
        .agg(F.min("id"), F.max("id"), count("*"))
        .drop("run")
        .toDF("first_id", "last_id", "n_ids")
    )


def _item_status_struct(item_id: Column, is_answered: bool) -> Column:
    return struct(item_id.alias("id"), lit(is_answered).alias("answered"))
